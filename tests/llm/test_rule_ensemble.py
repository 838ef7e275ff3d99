from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from enrichkit.llm import rule_ensemble as R


def test_rules_are_weighed_as_one_column_that_says_which_hold(spark, monkeypatch):
    features = [F.col("id").cast("double").alias("n_words"), *[(F.col("id") % (i + 2) / 10).alias(n) for i, n in enumerate(R.SHARES)]]
    rows = spark.range(0, 200, numPartitions=2).select("id", *features)
    rules = [(("n_words", True, 50.0),), (("n_words", False, 120.0), ("repeat_share", True, 0.0)), (("line_words", False, 0.3),)]
    for row in rows.select(R.rule_marks(rules).alias("marks"), F.array(*[R.holds(r).cast("double") for r in rules]).alias("held")).collect():
        assert row.marks == row.held

    columns, fit = [], LogisticRegression.fit
    monkeypatch.setattr(LogisticRegression, "fit", lambda self, frame: columns.append(frame.columns) or fit(self, frame))
    found = R.fit(rows.select(F.col("id").alias("doc_id"), F.expr("int(id > 90)").alias("label"), *R.FEATURES))
    assert found.conditions and columns == [["label", "features"]]
