"""Text quality as a sparse ensemble of rules.

Trees are grown over statistics of the text.  Every path from a root to a
node is a rule, a conjunction of thresholds; a logistic regression with an L1
penalty keeps the few rules that matter.  The model is a Spark column
expression, so scoring needs no model object.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.service import ship_package
from ..sources import workspace
from .statistics import COUNTS, text_counts

#: Labelled rows that a model is fitted on at most, chosen by a hash of doc_id.
FIT_ROWS = 30_000
TREES = 12
DEPTH = 4
PENALTY = 0.0005
ACCEPT = 0.7
SHARES = {
    "repeat_share": ("n_repeat_words", "n_words"), "symbol_share": ("n_symbols", "word_chars"),
    "distinct_share": ("n_distinct_words", "n_words"), "top_share": ("n_top_word", "n_words"),
    "upper_share": ("n_upper", "word_chars"), "digit_share": ("n_digits", "word_chars"),
    "mark_share": ("n_marks", "word_chars"), "long_share": ("n_long_words", "n_words"),
    "word_length": ("word_chars", "n_words"), "dup_line_share": ("n_dup_lines", "n_lines"),
    "line_words": ("n_words", "n_lines"),
}
FEATURES = ("n_words", *SHARES)


@dataclass(frozen=True)
class Rules:
    """Conjunctions of ``(feature, is_above, threshold)`` with their weights."""

    conditions: tuple[tuple[tuple[str, bool, float], ...], ...]
    weights: tuple[float, ...]
    intercept: float

    def score(self, prefix: str = "") -> Column:
        """The probability of label 1, over columns named as in ``FEATURES`` after ``prefix``."""
        total = F.lit(self.intercept)
        for conditions, weight in zip(self.conditions, self.weights):
            total = total + F.when(holds(conditions, prefix), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(conditions: tuple[tuple[str, bool, float], ...], prefix: str = "") -> Column:
    out = F.lit(True)
    for feature, above, threshold in conditions:
        value = F.col(prefix + feature)
        out = out & (value > threshold if above else value <= threshold)
    return out


def rule_marks(rules: list[tuple[tuple[str, bool, float], ...]]) -> Column:
    """An array with 1 for each of ``rules`` that holds and else 0, over the columns ``FEATURES``.

    There are hundreds of rules.  As one column of arrays they cost the driver
    far less to plan than as columns of their own.
    """
    ship_package()

    @F.arrow_udf("array<double>")
    def marks(*columns: pa.Array) -> pa.Array:
        values = {name: column.to_numpy(zero_copy_only=False) for name, column in zip(FEATURES, columns)}
        out = np.ones((len(columns[0]), len(rules)), bool)
        for i, conditions in enumerate(rules):
            for feature, above, threshold in conditions:
                out[:, i] &= values[feature] > threshold if above else values[feature] <= threshold
        ends = np.arange(len(out) + 1, dtype=np.int32) * len(rules)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(out.ravel().astype(float)))

    return marks(*FEATURES)


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``FEATURES`` of its texts in the struct ``_stats``; shares of nothing are 0."""
    ship_package()

    @F.arrow_udf("struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">")
    def counts(text: pa.Array) -> pa.Array:
        rows = [text_counts(t or b"") for t in text.to_pylist()]
        columns = zip(*rows) if rows else [[] for _ in COUNTS]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(COUNTS))

    share = {name: F.when(F.col(f"_counts.{b}") > 0, F.col(f"_counts.{a}") / F.col(f"_counts.{b}")).otherwise(0.0)
             for name, (a, b) in SHARES.items()}
    words = F.col("_counts.n_words").cast("double").alias("n_words")
    return docs.withColumn("_counts", counts(F.col("text").cast("binary"))) \
        .withColumn("_stats", F.struct(words, *[c.alias(n) for n, c in share.items()])).drop("_counts")


def tree_rules(description: str, features: tuple[str, ...]) -> list[tuple[tuple[str, bool, float], ...]]:
    """Every path of the trees in a Spark model's ``toDebugString``."""
    rules, path = {}, []
    for line in description.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1])
            path = [step for step in path if step[0] < depth]
            path.append((depth, (features[int(found[2])], found[3] == ">", float(found[4]))))
            rules[tuple(step for _, step in path)] = None
        elif "Tree " in line:
            path = []
    return list(rules)


def fit(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> Rules:
    """Fit rules on ``FEATURES`` and a ``label`` of 0 or 1.

    At most ``fit_rows`` rows are used.  With labels of one class or none, the
    score is a constant: near that class, or a half.  If nothing tells the
    classes apart, it is the share of label 1.
    """
    spark = labelled.sparkSession
    path = workspace.run_folder(spark, "rule-ensemble")
    (labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
     .select(F.col("label").cast("double").alias("label"), *FEATURES).write.parquet(path))
    rows = spark.read.parquet(path)
    classes = {r[0] for r in rows.select("label").distinct().collect()}
    if len(classes) < 2:
        return Rules((), (), {0.0: -5.0, 1.0: 5.0}[classes.pop()] if classes else 0.0)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, subsamplingRate=0.7,
                                    featureSubsetStrategy="onethird")
    trees = forest.fit(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows))
    conditions = tree_rules(trees.toDebugString, FEATURES)
    if not conditions:
        share = rows.agg(F.avg("label")).first()[0]
        return Rules((), (), math.log(share / (1 - share)))
    marked = rows.select("label", array_to_vector(rule_marks(conditions)).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60)
    model = lasso.fit(marked)
    chosen = [(c, float(w)) for c, w in zip(conditions, model.coefficients.toArray()) if w]
    return Rules(tuple(c for c, _ in chosen), tuple(w for _, w in chosen), float(model.intercept))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def usable_labels(labels: DataFrame, label: str) -> DataFrame:
    """``(doc_id, label)`` of the documents that may be learnt from."""
    return (labels.where(F.col(label).isin(0, 1) & ~held_out())
            .groupBy("doc_id").agg(F.max(label).alias("label")))


def learn(known: DataFrame, labels: DataFrame, label: str = "quality") -> Rules:
    """Fit on the rows of ``(doc_id, *FEATURES)`` that have a label of 0 or 1 and are not held out."""
    return fit(known.join(usable_labels(labels, label), "doc_id"))


def score(docs: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """``(doc_id, held_out, score, predicted)``: how likely ``label`` is 1 for each text.

    Learns from labelled documents that are not held out.  Only the text is
    an input of the score; a null or empty one scores as a text without
    words.  A repeated row is scored again, and null labels are not used.
    """
    folder = workspace.run_folder(docs.sparkSession, "text-statistics")
    with_statistics(docs.select("doc_id", "text")).select("doc_id", "_stats.*").write.parquet(folder)
    known = docs.sparkSession.read.parquet(folder)
    return known.select("doc_id", held_out().alias("held_out"), learn(known, labels, label).score().alias("score")) \
        .withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def accepted(docs: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """The rows of ``docs`` whose text is predicted to have label 1; learns as ``score`` does."""
    # The same rows that ``fit`` would choose, at most FIT_ROWS: only their texts are described to learn from.
    chosen = (docs.select("doc_id").join(usable_labels(labels, label), "doc_id", "left_semi").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi")
    rules = learn(with_statistics(texts).select("doc_id", "_stats.*"), labels, label)
    whole = docs.select("text", F.struct(*docs.columns).alias("doc"))
    return with_statistics(whole).where(rules.score("_stats.") >= ACCEPT).select("doc.*")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of the ``documents`` table, learnt from ``labels.quality``."""
    return score(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                 spark.read.parquet(f"{tables_dir}/labels.parquet"))
