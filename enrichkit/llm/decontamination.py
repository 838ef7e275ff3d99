"""Training documents that hold passages of a benchmark, a few words changed.

Seeds are hashes of six words picked by a fixed mask, which ignores the words
between them.  Seeds of benchmark and documents are joined; around each
common seed the words are compared in place.  A window of 13 words with at
most 2 replaced always keeps a seed of one of the two masks intact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .hashing import map_texts, mix, word_hashes

MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 4, 6, 9, 10))
WINDOW = 13
CHANGED = 2
#: Bits of the filter that spares the join most document seeds; its size is fixed (8 MB).
FILTER_BITS = 1 << 26
BUCKET_BITS = 1 << 15


def seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every seed, masks one after another."""
    found = []
    for number, mask in enumerate(MASKS):
        n = len(words) - mask[-1]
        if n > 0:
            total = np.full(n, number + 1, np.uint64)
            for place in mask:
                total = mix(total + words[place:place + n])
            found.append((total, np.arange(n)))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return tuple(np.concatenate(side) for side in zip(*found))


def around(words: np.ndarray, at: np.ndarray, edge: int) -> list[list[int]]:
    """The words from ``WINDOW - 1`` before to ``2 * WINDOW`` after each place; ``edge`` beyond the ends."""
    padded = np.concatenate((np.full(WINDOW - 1, edge), words.view(np.int64), np.full(2 * WINDOW, edge)))
    return [padded[p:p + 3 * WINDOW - 1].tolist() for p in at.tolist()]


def overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words around common seeds; keep the best overlap of each document and item in a batch.

    Columns: doc_id, item_id, word, needed, words, item_words.
    """
    for batch in batches:
        words, item_words = (batch.column(i).flatten().to_numpy().reshape(-1, 3 * WINDOW - 1) for i in (4, 5))
        same = np.zeros((len(words), 3 * WINDOW), np.int8)
        np.cumsum(words == item_words, axis=1, dtype=np.int8, out=same[:, 1:])
        matched = (same[:, WINDOW:] - same[:, :-WINDOW]).max(1, initial=0)
        rows = pa.table([*batch.columns[:3], pa.array(matched.astype(np.int32))], ["doc_id", "item_id", "word", "n_matched"])
        best = (rows.filter(pa.array(matched >= batch.column(3).to_numpy())).group_by(["doc_id", "item_id"])
                .aggregate([("n_matched", "max"), ("word", "min")]))
        yield from best.select([0, 1, 2, 3]).rename_columns(["doc_id", "item_id", "n_matched", "word"]).to_batches()


def seed_filter(test: DataFrame) -> np.ndarray:
    """A bit for each of ``FILTER_BITS`` values that some benchmark seed falls on."""
    slot = F.col("seed").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    rows = (test.select(F.bitmap_bucket_number(slot).alias("bucket"), F.bitmap_bit_position(slot).alias("place"))
            .groupBy("bucket").agg(F.bitmap_construct_agg("place").alias("bits")))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in rows.toLocalIterator():  # at most FILTER_BITS / BUCKET_BITS rows of 4 KB
        at = (row["bucket"] - 1) * BUCKET_BITS // 8
        bits[at:at + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return bits


def leaks(docs: DataFrame, benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """``(doc_id, item_id, n_matched, word)``: which documents hold which benchmark items.

    A document holds an item if 13 words of it stand in the document in the
    same order, at most 2 of them replaced; ``n_matched`` is the best such
    window, ``word`` where the first lies.  Words are compared with A-Z in
    lower case.  Items of 6 to 10 words must stand in the document as a whole,
    unchanged.  Shorter items, which prose may hold by chance, and null texts
    match nothing; repeated items are reported once.  A null doc_id or item_id
    is reported as such.  Documents are searched whole, however long.
    """
    def item_seeds(item_id, text):
        words = word_hashes(text.lower())
        found, at = seeds(words)
        return [[item_id] * len(found), found, [min(len(words), WINDOW - CHANGED)] * len(found), around(words, at, 1)]

    items = benchmark.select(F.col(item).cast("bigint").alias("doc_id"), F.col(text).alias("text")).dropna(subset="text").distinct()
    test = map_texts(items, item_seeds, "item_id bigint, seed bigint, needed int, item_words array<bigint>")
    bits = docs.sparkSession.sparkContext.broadcast(seed_filter(test))

    def document_seeds(doc_id, text):
        words = word_hashes(text.lower())
        found, at = seeds(words)
        slot = (found & np.uint64(FILTER_BITS - 1)).astype(np.int64)
        hit = (bits.value[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0
        return [[doc_id] * int(hit.sum()), found[hit], at[hit], around(words, at[hit], 2)]

    hits = map_texts(docs, document_seeds, "doc_id bigint, seed bigint, word bigint, words array<bigint>")
    return (hits.join(test, "seed").select("doc_id", "item_id", "word", "needed", "words", "item_words")
            .mapInArrow(overlaps, "doc_id bigint, item_id bigint, n_matched int, word bigint")
            .groupBy("doc_id", "item_id").agg(F.max("n_matched").alias("n_matched"), F.min("word").alias("word")))


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in the ``documents`` table."""
    return leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                 spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
