"""Draw the documents that are most like a target corpus, by importance resampling.

Every word and pair of neighbouring words falls on one of a fixed number of
buckets.  A bucket gains what the target holds more of it than the corpus, as
a logarithm; a document's weight is the mean gain of its features.  Gumbel
noise on the weights turns "the highest scores" into a random draw without
replacement.  The cutoff is bracketed by a quantile sketch, the bracket is
checked by exact counts, and only rows inside it are sorted to find the cutoff.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.batching import number_within
from ..operators.service import ship_package
from ..sources import workspace
from .hashing import map_texts

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 25
SEED = 7
#: The sketch misses a rank by at most one in this many rows.
ACCURACY = 10_000
#: Maps A-Z to lower case and every other ASCII character but letters and digits to a space.
WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def features(text: bytes) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every word and every pair of neighbours."""
    words = text.translate(WORD_BYTES).split()
    single = list(map(crc32, words))
    pairs = map(crc32, words[1:], map(crc32, repeat(b" "), single))  # each goes on from the word before it
    return len(words), np.fromiter(chain(single, pairs), np.uint32) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` fall on each bucket."""
    ship_package()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total += np.bincount(features(text or b"")[1], minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    each = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket bigint, n bigint")
    for bucket, n in each.groupBy("bucket").sum("n").collect():
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed shares, rounded down."""
    all_corpus, all_target = float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + BUCKETS) / ((s + 1) * (all_target + BUCKETS))))
                     for s, t in zip(corpus.astype(float).tolist(), target.astype(float).tolist())])


def noise(doc_id: int | None, seed: int) -> int:
    """1000 times a Gumbel variate that depends on the document and the seed only, rounded down."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def bracket(scores: DataFrame, take: int, total: int, accuracy: int = ACCURACY) -> tuple[int | None, int | None, int]:
    """``(low, high, above)``: the ``take``-th highest of ``total`` scores lies from ``low`` to ``high``.

    ``above`` rows are higher than ``high``.  The sketch's bounds hold only if
    exact counts say so; otherwise they move apart, in the end to no bound (None).
    """
    at, margin = 1 - take / total, 2 / accuracy
    while True:
        ends = [at - margin, at + margin]
        found = scores.select(F.percentile_approx("score", [min(max(e, 0.0), 1.0) for e in ends], accuracy)).first()[0]
        low, high = (found[0] if ends[0] > 0 else None), (found[1] if ends[1] < 1 else None)
        higher = F.lit(False) if high is None else F.col("score") > high
        lower = F.lit(False) if low is None else F.col("score") < low
        above, below = scores.select(F.count_if(higher), F.count_if(lower)).first()
        if above < take <= total - below:
            return low, high, above
        margin *= 4


def draw(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
         seed: int = SEED) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` of every document.

    Of the documents with at least ``min_words`` words, ``percent`` percent
    with the highest scores are drawn, ranked from 1; on a tie the smaller
    doc_id goes first, after rows without one.  Others have a null rank.  Texts are read
    whole; null and empty ones have no features and weight 0.  Repeated rows
    have equal scores and ranks of their own.  An empty target gives gains
    that only set common buckets back.
    """
    spark = docs.sparkSession
    folder = workspace.run_folder(spark, "target-sampling")
    gain = gains(bucket_counts(docs), bucket_counts(target))

    def score(doc_id, text):
        n_words, found = features(text)
        weight = int(gain[found].sum()) // len(found) if len(found) else 0
        return [[v] for v in (doc_id, n_words, len(found), weight, weight + noise(doc_id, seed))]

    map_texts(docs, score, "doc_id bigint, n_words bigint, n_features bigint, weight bigint, score bigint") \
        .withColumn("fits", F.col("n_words") >= min_words).write.parquet(folder)
    scores = spark.read.parquet(folder).withColumn("order", -F.col("score"))
    fit = scores.where("fits")
    total = fit.count()
    take = percent * total // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not take:
        return scores.select(*columns, F.lit(None).cast("bigint").alias("rank"))
    low, high, above = bracket(fit, take, total)
    higher = F.lit(False) if high is None else F.col("score") > high
    lower = F.lit(False) if low is None else F.col("score") < low
    # The drawn rows above the bracket are sorted for their rank alone.
    first = number_within(fit.where(higher), (), ("order", "doc_id"), "rank")
    near = number_within(fit.where(~higher & ~lower), (), ("order", "doc_id"), "rank") \
        .withColumn("rank", F.when(F.col("rank") <= take - above, F.col("rank") + above))
    rest = scores.where(~F.col("fits") | lower).withColumn("rank", F.lit(None).cast("bigint"))
    return first.unionByName(near).unionByName(rest).select(*columns, F.col("rank").cast("bigint").alias("rank"))


def draw_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw from the ``documents`` table towards the ``benchmark`` table."""
    return draw(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
