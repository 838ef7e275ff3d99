"""Quality rules: form of the text, and lines that many documents of a host share.

A line found in many different texts of one host is boilerplate.  Such lines
are removed, and a document of which too little is left is rejected.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import workspace
from .hashing import map_texts
from .statistics import COUNTS, text_counts

BASE_COUNTS = COUNTS[:5]
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# A line is boilerplate if more texts of its host hold it.  Lines of few words recur by chance
# in a large host, so they must also exceed a share of its texts.
LINE_TEXTS = 20
SHORT_LINE = 3
LINE_SHARE = 0.02
MIN_LEFT = 0.2


def normal_lines(text: bytes) -> tuple[list[int], list[int]]:
    """Hashes and word counts of the lines with a word, in lower case with single blanks."""
    hashes, words = [], []
    for line in text.lower().split(b"\n"):
        parts = line.split()
        if parts:
            hashes.append(xxhash.xxh64_intdigest(b" ".join(parts)) - (1 << 63))
            words.append(len(parts))
    return hashes, words


def judge(docs: DataFrame, host: str = "source", line_texts: int = LINE_TEXTS, line_share: float = LINE_SHARE,
          min_left: float = MIN_LEFT) -> DataFrame:
    """One row per document with its counts, ``base_failed``, ``kept`` and ``n_left``.

    ``base_failed``: under 10 words, or over 20% of words in repeated 5-word
    windows.  ``n_left`` counts the words left without boilerplate lines;
    ``kept`` is false if the base rules fail or less than ``min_left`` of the
    words are left.  Copies of one text count once towards a line's
    frequency.  A null host is a host of its own, a null text is empty, and
    repeated rows are judged alike.
    """
    spark = docs.sparkSession
    folder = workspace.run_folder(spark, "quality-rules")

    def describe(doc_id, text, host):
        hashes, words = normal_lines(text)
        return [[v] for v in (doc_id, host, xxhash.xxh64_intdigest(text) - (1 << 63), hashes, words,
                              *text_counts(text)[:len(BASE_COUNTS)])]

    schema = "doc_id bigint, host string, text_hash bigint, lines array<bigint>, line_words array<int>, " \
        + ", ".join(f"{c} bigint" for c in BASE_COUNTS)
    rows = map_texts(docs.select("doc_id", "text", F.col(host).cast("string").alias("host")), describe, schema, "host")
    rows.write.parquet(f"{folder}/documents")
    rows = spark.read.parquet(f"{folder}/documents")

    texts = rows.select("host", "text_hash", F.array_distinct(F.arrays_zip("lines", "line_words")).alias("lines")).distinct()
    limits = texts.groupBy("host").agg(F.count("*").alias("n")) \
        .select("host", F.greatest(F.lit(line_texts), F.col("n") * line_share).alias("most"))
    common = (texts.select("host", F.explode("lines").alias("l"))
              .groupBy("host", F.col("l.lines").alias("line"), F.col("l.line_words").alias("words")).count()
              .where(F.col("count") > line_texts).alias("c")
              .join(limits.alias("m"), F.expr("c.host <=> m.host"))
              .where((F.col("words") > SHORT_LINE) | (F.col("count") > F.col("most"))).select("c.host", "line"))
    held = (rows.select("host", "text_hash", "lines", "line_words").distinct()
            .select("host", "text_hash", F.explode(F.arrays_zip("lines", "line_words")).alias("l"))
            .select("host", "text_hash", F.col("l.lines").alias("line"), F.col("l.line_words").alias("words")))
    cut = (held.alias("t").join(common.alias("c"), F.expr("t.line = c.line and t.host <=> c.host"))
           .groupBy("t.host", "text_hash").agg(F.sum("words").alias("n_cut")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (rows.alias("r").join(cut.alias("x"), F.expr("r.text_hash = x.text_hash and r.host <=> x.host"), "left")
            .select("doc_id", *BASE_COUNTS, failed.alias("base_failed"),
                    (F.col("n_words") - F.coalesce("n_cut", F.lit(0))).alias("n_left"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("n_left") >= min_left * F.col("n_words")))
            .select("doc_id", *BASE_COUNTS, "base_failed", "kept", "n_left"))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdicts for the ``documents`` table, with its source as host."""
    return judge(spark.read.parquet(f"{tables_dir}/documents.parquet"))
