"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is embedded as 32 bit counts, one for each 2-bit segment.  The
Manhattan distance of two embeddings never exceeds the number of differing
bits, so it bounds the search: the segments are dealt into ``distance + 4``
blocks, and fingerprints within ``distance`` agree in all counts of at least
four blocks.  Every choice of four blocks is a grid over the embedding;
fingerprints are compared only within a grid cell, first by Manhattan
distance and then by their bits.

A large group of near copies meets in many cells.  So a few grids join groups
first, and the others only link fingerprints that are not in one group yet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.service import ship_package
from ..sources import workspace
from .components import components
from .hashing import map_texts

LOW_BITS = 0x5555555555555555
SAME_BLOCKS = 4
FIRST_GRIDS = 4
SHINGLE_WORDS = 4
DISTANCE = 4
SEED = 42
BLOCK = 1 << 15


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    Words are shingled with A-Z in lower case; a shorter text is one shingle,
    an empty one has fingerprint 0.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    if len(parts) > words:
        starts, ends = starts[:len(parts) - words + 1], ends[words - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), BLOCK):
        spans = zip(starts[at:at + BLOCK].tolist(), ends[at:at + BLOCK].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts)).view(">i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document."""
    return map_texts(docs, lambda doc_id, text: ([doc_id], [fingerprint(text, words)]),
                     "doc_id bigint, fingerprint bigint")


def embedding(bits):
    """The bit count of each 2-bit segment, in the segment's own two bits."""
    low, high = bits.bitwiseAND(F.lit(LOW_BITS)), F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(LOW_BITS))
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))


def grids(distance: int) -> list[int]:
    """A mask over the embedding for each choice of blocks that may agree."""
    blocks = np.array_split(np.arange(32), distance + SAME_BLOCKS)
    masks = [sum(3 << 2 * int(i) for b in chosen for i in b) for chosen in combinations(blocks, SAME_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def segment_counts(x: np.ndarray) -> np.ndarray:
    fields = (x[:, None] >> np.arange(0, 64, 2, dtype=np.uint64)) & np.uint64(3)
    return np.bitwise_count(fields).astype(np.int8)


def near(one: np.ndarray, many: np.ndarray, distance: int) -> np.ndarray:
    """Which of ``many`` differ from ``one`` in at most ``distance`` bits.

    The Manhattan distance of the segment counts rules out most; the rest are
    compared bit by bit.
    """
    close = np.abs(segment_counts(many) - segment_counts(one)).sum(1) <= distance
    close[close] = np.bitwise_count(many[close] ^ (one if len(one) == 1 else one[close])) <= distance
    return close


def cell_links(cell: np.ndarray, labels: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links between labels that join the groups of a cell wherever fingerprints are near.

    Walks each connected group once, comparing a member only with those not
    reached yet, so a cell gives fewer links than it has members.  It starts
    from the label with most members, so that many cells give the same links.
    """
    if (labels == labels[0]).all():
        return []
    _, at, count = np.unique(labels, return_inverse=True, return_counts=True)
    order = np.argsort(-count[at], kind="stable")
    found, left, of_left = [], cell[order], labels[order]
    while len(left):
        queue, left, of_left = [(left[:1], of_left[0])], left[1:], of_left[1:]
        while queue and len(left):
            one, label = queue.pop(0)
            hit = near(one, left, distance)
            if hit.any():
                reached, of_reached = left[hit], of_left[hit]
                left, of_left = left[~hit], of_left[~hit]
                new = of_reached[of_reached != label]
                found.append((np.full(len(new), label), new))
                queue.extend((reached[i:i + 1], of_reached[i]) for i in range(len(reached)))
    return found


def links(prints: DataFrame, masks: list[int], distance: int = DISTANCE) -> DataFrame:
    """Links ``(a, b)`` between the groups of near fingerprints.

    ``prints`` has distinct fingerprints, each with the ``label`` of the group it
    is in so far.  Not every near pair is listed, but the groups of any two near
    fingerprints that share a cell of ``masks`` are joined by a chain of links.
    """
    ship_package()
    grid = F.array(*[F.struct(F.lit(i).alias("grid"), F.lit(m).alias("mask")) for i, m in enumerate(masks)])
    cells = (prints.select("fingerprint", "label", F.explode(grid).alias("g"))
             .select(F.xxhash64("g.grid", embedding(F.col("fingerprint")).bitwiseAND(F.col("g.mask"))).alias("cell"),
                     "fingerprint", "label"))

    def compare(cell: np.ndarray, prints: np.ndarray, labels: np.ndarray) -> Iterator[pa.RecordBatch]:
        edges = np.flatnonzero(np.diff(cell)) + 1
        starts, ends = np.concatenate(([0], edges)), np.append(edges, len(cell))
        size = ends - starts
        two = starts[size == 2]
        two = two[labels[two] != labels[two + 1]]
        hit = two[near(prints[two], prints[two + 1], distance)] if len(two) else two
        found = [(labels[hit], labels[hit + 1])]
        for s, e in zip(starts[size > 2].tolist(), ends[size > 2].tolist()):
            found += cell_links(prints[s:e], labels[s:e], distance)
        pairs = np.unique(np.column_stack([np.concatenate(side) for side in zip(*found)]), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(side) for side in pairs.T], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, prints, labels = np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            cell = np.concatenate((cell, batch.column(0).to_numpy()))
            prints = np.concatenate((prints, batch.column(1).to_numpy().view(np.uint64)))
            labels = np.concatenate((labels, batch.column(2).to_numpy()))
            full = int(np.searchsorted(cell, cell[-1]))  # the last cell may go on
            if full:
                yield from compare(cell[:full], prints[:full], labels[:full])
                cell, prints, labels = cell[full:], prints[full:], labels[full:]
        if len(cell):
            yield from compare(cell, prints, labels)

    return (cells.repartition("cell").sortWithinPartitions("cell", "fingerprint").mapInArrow(run, "a bigint, b bigint")
            .distinct())


def near_groups(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """``(fingerprint, label)``: one label for all distinct fingerprints of ``prints`` that links connect."""
    masks = grids(distance)
    first = masks[::-(-len(masks) // FIRST_GRIDS)]
    rest = [m for m in masks if m not in first]
    labelled = prints.withColumn("label", F.col("fingerprint"))
    for some in (first, rest):
        merged = components(links(labelled, some, distance)).select(F.col("node").alias("label"), F.col("label").alias("low"))
        labelled = labelled.join(merged, "label", "left").select("fingerprint", F.coalesce("low", "label").alias("label"))
    return labelled


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: groups of near-duplicate documents.

    Documents are linked when their fingerprints differ in at most
    ``distance`` bits; ``component_id`` is the smallest doc_id reachable over
    links.  Texts without words have fingerprint 0 and link like others.  A
    repeated row gives a repeated row; a null doc_id joins groups and names
    one only if no other member does.
    """
    spark = docs.sparkSession
    folder = workspace.run_folder(spark, "simhash")
    fingerprints(docs, words).write.parquet(folder)
    prints = spark.read.parquet(folder)
    labels = near_groups(prints.select("fingerprint").distinct(), distance)
    grouped = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).join(labels, "fingerprint")
    smallest = grouped.groupBy("label").agg(F.min("first_id").alias("component_id"))
    ids = grouped.join(smallest, "label").select("fingerprint", "component_id")
    return prints.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table, fingerprints in hexadecimal."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
