"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import workspace


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` has two columns of one type, ``a`` and ``b``; a link counts in
    both directions, repeats and self-links do no harm.  Returns ``(node,
    label)``, one row per node that has a link.

    Each round gives a node the smallest label among its neighbours, then the
    label of that label, which halves long chains.  Labels are written to the
    shared folder after each round, so lost executors cost one round at most.
    """
    spark = links.sparkSession
    folder = workspace.run_folder(spark, "components")
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both.distinct().write.parquet(f"{folder}/links")
    both = spark.read.parquet(f"{folder}/links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")) \
        .select("node", F.least("node", "low").alias("label"))
    turn = 0
    while True:
        path = f"{folder}/labels-{turn}"
        labels.write.parquet(path)
        labels = spark.read.parquet(path)
        near = both.join(labels.withColumnRenamed("node", "b"), "b") \
            .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("low"))
        lower = labels.join(near, "node").select("node", "label", F.least("label", "low").alias("low"))
        if lower.where("low < label").isEmpty():
            return labels
        jump = labels.select(F.col("node").alias("low"), F.col("label").alias("further"))
        labels = lower.join(jump, "low", "left") \
            .select("node", F.least("low", F.coalesce("further", "low")).alias("label"))
        turn += 1
