"""Prepare a training corpus: from raw documents to balanced shards.

Each stage takes the documents that the one before it kept.  All but the last
return documents with their columns unchanged; the last deals them into
shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.llm import decontamination, mixing, rule_ensemble, sharding, simhash
from enrichkit.sources import workspace


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ``doc_id`` values in ``dropped``; rows without a doc_id stay.

    Hashing those values spares a sort of all texts.
    """
    return docs.join(dropped.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return rule_ensemble.accepted(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates (all rows that have this doc_id)."""
    return without(docs, simhash.near_duplicates(docs).where("doc_id > component_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return without(docs, decontamination.leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the weights of its source ask for: not at all, once or twice.

    Rows that share a doc_id, or have none, are all taken as often as the one taken most.
    """
    copies = mixing.mix(docs).groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("n")).where("n > 0")
    whole = docs.select(F.struct(*docs.columns).alias("doc"))
    return (whole.join(copies.hint("shuffle_hash"), F.col("doc.doc_id").eqNullSafe(F.col("id")))
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("n")))).select("doc.*"))


def deal_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The shard and slot of every document of the mix."""
    return sharding.shard(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("simhash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written before the next stage reads it."""
    folder = workspace.run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
