"""Predicting a name's gender from its spelling with Spark ML.

A name's endings carry its gender far better than the rest of it, and
features of the whole spelling let the model memorise frequent names
instead of learning endings that carry over to unseen names.  So a name
becomes its lower-cased suffixes of one to three letters, hashed into a
sparse vector for a weighted logistic regression.  Training rows are first
collapsed to one row per (name, gender) weighted by its row count, so the
model sees the data's distribution at a fraction of its size.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURE_BITS = 16
SUFFIX_LENGTHS = (1, 2, 3)


def spelling_features(name: Column) -> Column:
    """Array of suffix features of a name (``s1:a``, ``s2:ka``, ``s3:aka``)."""
    s = F.lower(F.trim(name))
    return F.array(*[F.concat(F.lit(f"s{k}:"), F.substring(s, -k, k)) for k in SUFFIX_LENGTHS])


def labelled_names(rows: DataFrame) -> DataFrame:
    """``(name, label, weight)``: label 1.0 for 'F', 0.0 for 'M', weighted by rows."""
    lab = rows.where(F.col("name").isNotNull() & F.col("gender").isin("F", "M"))
    return (lab.groupBy("name", "gender").agg(F.count("*").cast("double").alias("weight"))
            .select("name", (F.col("gender") == "F").cast("double").alias("label"), "weight"))


def train(labelled: DataFrame, reg: float = 0.01, iterations: int = 30) -> PipelineModel:
    data = labelled.withColumn("tokens", spelling_features(F.col("name")))
    pipe = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << FEATURE_BITS),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           regParam=reg, maxIter=iterations),
    ])
    return pipe.fit(data)


def score(model: PipelineModel, names: DataFrame) -> DataFrame:
    """``(name, p_female, predicted)`` for each row of ``names``."""
    scored = model.transform(names.withColumn("tokens", spelling_features(F.col("name"))))
    p = vector_to_array("probability")[1]
    return scored.select("name", p.alias("p_female"),
                         F.when(p >= 0.5, "F").otherwise("M").alias("predicted"))
