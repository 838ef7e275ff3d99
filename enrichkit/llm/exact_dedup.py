"""Exact duplicates: texts that are the same once blanks are deleted.

Equal texts are combined in three stages, and each compares them in full: the
copies within a task, then the tasks' texts by digest, then, for the few
digests that hold many rows, the winners of several salts.  So no task
receives a hot group, however many copies it has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import workspace

BLANKS = r"[\x20\x09-\x0D]+"
#: A digest is hot if it holds more than one in HOT rows, so there are fewer than HOT of them.
HOT = 1000
SALTS = 64


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] | None = None) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row.

    Texts are equal if they are identical without blanks (space and 0x09 to
    0x0D).  Of equal texts the row with most code points stays, then the one
    with the smallest doc_id (none comes last); of rows that repeat each other
    entirely, one stays.  A null text is empty, and texts without other
    characters are equal.  Long texts are compared whole.  ``digest`` maps a
    text without blanks to the value that brings equal texts together
    (default: SHA-256); texts that share one but differ stay apart.
    """
    spark = docs.sparkSession
    folder = workspace.run_folder(spark, "exact-duplicates")
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.length(text).alias("chars"), F.regexp_replace(text, BLANKS, "").alias("body"))
    digest = digest or (lambda body: F.sha2(body, 256))
    texts = texts.withColumn("digest", digest(F.col("body")))

    (texts.select("doc_id", "chars", "digest", F.sha2("body", 256).alias("text_sha256"),
                  F.monotonically_increasing_id().alias("row")).write.parquet(f"{folder}/rows"))
    rows = spark.read.parquet(f"{folder}/rows")
    hot = F.broadcast(rows.groupBy("digest").count().where(F.col("count") * HOT > rows.count())
                      .select("digest", F.lit(True).alias("hot")))

    # max() takes most characters, then the smallest doc_id: "not" turns the order of numbers around.
    best = F.struct("chars", F.bitwise_not(F.col("doc_id").cast("bigint")).alias("not_id"))
    salted = (texts.join(hot, "digest", "left")
              .withColumn("salt", F.when(F.col("hot"), F.pmod(F.spark_partition_id(), F.lit(SALTS))))
              .groupBy("digest", "salt", "body").agg(F.max(best).alias("best"), F.count("*").alias("n")))
    # A digest that is not hot is complete here, so its text need not move again.
    (salted.withColumn("body", F.when(F.col("salt").isNotNull(), F.col("body")))
     .groupBy("digest", "body").agg(F.max("best").alias("best"), F.sum("n").alias("group_size"),
                                    F.when(F.col("body").isNull(), F.count("*")).otherwise(1).alias("texts"))
     .write.parquet(f"{folder}/groups"))
    groups = spark.read.parquet(f"{folder}/groups").drop("body")
    clashes = groups.groupBy("digest").agg(F.sum("texts").alias("texts")).where("texts > 1").select("digest")

    first = rows.groupBy("digest", "doc_id", "chars").agg(F.min("row").alias("keep_row"))
    winners = (groups.select("digest", "group_size", F.col("best.chars").alias("chars"),
                             F.bitwise_not("best.not_id").alias("keep_id")).alias("g")
               .join(first.alias("f"), F.expr("g.digest = f.digest and g.chars = f.chars and g.keep_id <=> f.doc_id"))
               .select("g.digest", "keep_id", "group_size", "keep_row"))
    marked = rows.join(hot, "digest", "left")
    few = F.broadcast(winners.join(hot.drop("hot"), "digest", "left_semi"))
    found = (marked.where("hot is null").join(winners, "digest")
             .unionByName(marked.where("hot").join(few, "digest")))
    result = found.select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
                          "text_sha256", "digest")
    if clashes.isEmpty():
        return result.drop("digest")
    apart = (docs.select("doc_id", "text", digest(F.regexp_replace(text, BLANKS, "")).alias("digest"))
             .join(clashes, "digest", "left_semi").select("doc_id", "text"))
    return (result.join(clashes, "digest", "left_anti").drop("digest")
            .unionByName(exact_duplicates(apart, lambda body: body)))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates in the ``documents`` table."""
    return exact_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
