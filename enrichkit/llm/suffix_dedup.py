"""Remove text that stands elsewhere earlier, by blockwise suffix sorting.

Suffixes are dealt into buckets by the anchor of their first 100 bytes and
its distance, and each task sorts a few buckets at a time, so memory is
bounded by a block and not by the corpus.  Anchors with more places than fill
a block are split further, by the text that all suffixes of a few neighbouring
distances hold.  Inside a bucket, suffixes are
compared by their first 32 bytes.  Longer ties are resolved by a difference
cover: ranks are computed beforehand for the suffixes at a sample of places,
chosen so that any two places have a common small shift to sampled ones,
whose ranks then decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.service import ship_package
from .hashing import byte_values, map_texts, mix
from .shared_runs import (NO_ID, Anchored, anchored,
                          identified, joined_spans, listed, shared_only, with_shared_anchors)
from .statistics import covered

SIZE = 100
PIECE = 24
#: Any difference modulo ``PERIOD`` is a difference of two members of ``COVER``.
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)
PREFIX = 32
BLOCK_BYTES = 4 << 20
#: Places of an anchor whose pieces surely fit in a block; anchors with more are split.
CROWDED = BLOCK_BYTES // (2 * SIZE)
STEP = 8


def shifts() -> np.ndarray:
    """For two places modulo ``PERIOD``, the smallest shift that takes both to sampled places."""
    table = np.zeros((PERIOD, PERIOD), np.int64)
    for a in range(PERIOD):
        for b in range(PERIOD):
            table[a, b] = next(k for k in range(PERIOD) if (a + k) % PERIOD in COVER and (b + k) % PERIOD in COVER)
    return table


def dense(values: np.ndarray) -> np.ndarray:
    """Ranks from 0 without gaps; equal values share one."""
    order = np.argsort(values)
    values = values[order]
    out = np.zeros(len(order), np.int64)
    out[order[1:]] = np.cumsum(values[1:] != values[:-1])
    return out


def ranks(*keys: np.ndarray) -> np.ndarray:
    """Dense ranks of rows by ``keys``, the first the most significant."""
    out = dense(keys[0])
    for key in keys[1:]:
        out = dense((out << 32) | dense(key))
    return out


def sample_ranks(words: np.ndarray, size: int) -> np.ndarray:
    """Ranks of the sampled suffixes by their first 125 bytes, at their places (0 elsewhere).

    ``words`` holds the 8 bytes from each place on.  Ranks by 32 bytes are
    joined in pairs, twice: a sampled place plus ``PERIOD`` is sampled too.
    """
    rows = -(-size // PERIOD)
    at = np.arange(rows)[None, :] * PERIOD + np.array(COVER)[:, None]
    rank = ranks(*(words[at.ravel() + 8 * i] for i in range(PREFIX // 8))).reshape(at.shape)
    for step in (1, 2):
        ahead = np.zeros_like(rank)
        ahead[:, :-step] = rank[:, step:] + 1
        rank = ranks(rank.ravel(), ahead.ravel()).reshape(at.shape)
    out = np.zeros(rows * PERIOD + PERIOD, np.int64)
    out[at] = rank
    return out


def sort_suffixes(text: np.ndarray, starts: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of a block that begin at ``starts``, bucket by bucket.

    Returns their order, and whether each shares its first ``SIZE`` bytes
    with the one before it.  All buckets are sorted at once: each round
    compares every suffix with the middle one of its part and splits the part
    in three, until nothing is left to split.
    """
    padded = np.zeros((len(text) // PERIOD + 8) * PERIOD + 2 * SIZE, np.uint8)
    padded[:len(text)] = text
    words = np.ndarray(len(padded) - 8, ">u8", padded, strides=(1,)).astype(np.uint64)
    rank = sample_ranks(words, len(text) + PERIOD)
    table = shifts()
    order = np.argsort(bucket, kind="stable")
    places, part = np.arange(len(order)), bucket[order]
    while True:
        first = np.flatnonzero(np.diff(part, prepend=-1))
        size = np.diff(np.append(first, len(part)))
        left = np.repeat(size > 1, size) & (part % 3 != 1)
        if not left.any():
            break
        places, part = places[left], part[left]
        first = np.flatnonzero(np.diff(part, prepend=-1))
        size = np.diff(np.append(first, len(part)))
        members = order[places]
        own, middle = starts[members], np.repeat(starts[members[first + size // 2]], size)
        shift = table[own % PERIOD, middle % PERIOD]
        side = np.sign(rank[own + shift] - rank[middle + shift])
        for i in reversed(range(0, PREFIX, 8)):
            a, b = words[own + i], words[middle + i]
            side = np.where(a == b, side, np.where(a < b, -1, 1))
        part = np.repeat(np.arange(len(first)) * 3, size) + side + 1
        by_part = np.argsort(part, kind="stable")
        order[places], part = members[by_part], part[by_part]
    at = starts[order]
    same = np.ones(len(at), bool)
    same[:1] = False
    for i in (*range(0, SIZE - 8, 8), SIZE - 8):
        same[1:] &= words[at[1:] + i] == words[at[:-1] + i]
    return order, same


def byte_anchors(texts: list[bytes]) -> Anchored:
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    return anchored(byte_values(np.frombuffer(b"".join(texts), np.uint8)), ends, SIZE, PIECE)


def by_core(found: Anchored, texts: list[bytes]) -> Anchored:
    """Rows split by distance to the anchor, and dealt into buckets of their own by their core.

    A part holds runs whose distances lie between two multiples of ``STEP``.
    All of them cover the same places around the anchor, the core: equal runs
    have equal cores, so they still meet.
    """
    nearest = found.ahead - (found.last - found.first)
    count = found.ahead // STEP - nearest // STEP + 1
    row = np.repeat(np.arange(len(count)), count)
    low = (found.ahead[row] // STEP - np.arange(len(row)) + np.repeat(np.cumsum(count) - count, count)) * STEP
    part, at = found.take(row), (found.first + found.ahead)[row]
    far, near = np.minimum(part.ahead, low + STEP - 1), np.maximum(nearest[row], low)

    def hashes(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        places = zip(part.text.tolist(), start.tolist(), end.tolist())
        return np.fromiter((xxhash.xxh64_intdigest(texts[n][a:b]) for n, a, b in places), np.uint64, len(row))

    core = hashes(at - low, at - low - STEP + 1 + SIZE)
    return replace(part, anchor=mix(part.anchor ^ core) + low.astype(np.uint64), first=at - far, last=at - near,
                   ahead=far, span=hashes(at - far, at - near + SIZE))


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Text around shared anchors, to be sorted with all other text of that anchor.

    Of equal pieces in a batch only the earliest travels; the others are
    known to stand earlier and pass as bare spans, so a passage that very
    many documents share is thinned out before the shuffle.
    """
    for batch in batches:
        found, texts = shared_only(batch, byte_anchors)
        crowded = listed(found.anchor, batch.column(3))
        if crowded.any():
            both = found.take(~crowded), by_core(found.take(crowded), texts)
            found = Anchored(*(np.concatenate(columns) for columns in zip(*(vars(f).values() for f in both))))
        doc = batch.column(0).to_numpy()[found.text]
        order = np.lexsort((found.first, doc, found.span, found.anchor))
        found, doc = found.take(order), doc[order]
        again = later_copies(found.anchor, found.span, doc, found.first)
        known = joined_spans(doc[again], found.first[again], found.last[again])
        found, doc = found.take(np.flatnonzero(~again)), doc[~again]
        text = [texts[n][a:b + SIZE] for n, a, b in zip(*(c.tolist() for c in (found.text, found.first, found.last)))]
        for columns in ((known[0] ^ known[1], *known, None, None),
                        (found.anchor.view(np.int64), doc, found.first, found.last, found.ahead, text)):
            kinds = [pa.int64()] * 5 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(columns[1]), k) if c is None else pa.array(c, k) for c, k in zip(columns, kinds)],
                ["bucket", "doc_id", "first", "last", "ahead", "text"])


def later_copies(anchor: np.ndarray, span: np.ndarray, doc: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which rows, sorted by all four columns, repeat a row before them at another place."""
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (span[1:] != span[:-1])
    home = np.flatnonzero(new)[np.cumsum(new) - 1]
    return (doc != doc[home]) | (first != first[home])


def repeated_spans(table: pa.Table) -> pa.RecordBatch:
    """Where in the pieces of a block runs of ``SIZE`` bytes begin that also begin earlier."""
    bucket, doc, first, last, ahead = (table[c].to_numpy() for c in ("bucket", "doc_id", "first", "last", "ahead"))
    code = table["text"].combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
    order = np.lexsort((first, doc, code, bucket))
    bucket, doc, first, last, ahead, code = (c[order] for c in (bucket, doc, first, last, ahead, code))
    again = later_copies(bucket, code, doc, first)
    spans = [(doc[again], first[again], last[again])]

    # A bucket with one piece left has nothing to compare.
    new = np.diff(bucket[~again], prepend=0) != 0
    new[:1] = True
    number = np.cumsum(new)
    keep = np.bincount(number)[number] > 1
    rows = np.flatnonzero(~again)[keep]
    if len(rows):
        texts = table["text"].take(pa.array(order[rows])).to_pylist()
        spans.append(sorted_spans(doc[rows], first[rows], last[rows], ahead[rows], number[keep], texts))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*spans)], ["doc_id", "first", "last"])


def sorted_spans(doc, first, last, ahead, anchor, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(doc, first, last)`` of the runs that begin earlier too, found by sorting all suffixes of ``texts``."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    offsets = np.cumsum(lengths) - lengths
    count = last - first + 1
    piece = np.repeat(np.arange(len(texts)), count)
    inside = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
    bucket = (anchor[piece] * SIZE + ahead[piece] - inside) * 3
    order, same = sort_suffixes(np.frombuffer(b"".join(texts), np.uint8), offsets[piece] + inside, bucket)
    _, number = np.unique(doc, return_inverse=True)
    place = (number[piece] << 32) + first[piece] + inside
    runs = np.flatnonzero(~same)
    earliest = np.minimum.reduceat(place[order], runs)
    late = np.zeros(len(order), bool)
    late[order] = place[order] > np.repeat(earliest, np.diff(np.append(runs, len(order))))
    edge = np.diff(late.astype(np.int8), prepend=0) == 1
    edge |= late & (inside == 0)
    over = np.append(~late[1:] | (inside[1:] == 0), True) & late
    begin, end = np.flatnonzero(edge), np.flatnonzero(over)
    return doc[piece[begin]], (first[piece] + inside)[begin], (first[piece] + inside)[end]


def sort_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort whole buckets, as many at a time as fill a block; rows arrive by bucket."""
    held: list[pa.RecordBatch] = []

    def rows(table: pa.Table) -> Iterator[pa.RecordBatch]:
        known = table.filter(table["text"].is_null()).select(["doc_id", "first", "last"]).combine_chunks()
        yield from known.to_batches()
        table = table.filter(table["text"].is_valid())
        if len(table):
            yield repeated_spans(table)

    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= BLOCK_BYTES:
            table = pa.Table.from_batches(held)
            bucket = table["bucket"].to_numpy()
            full = int(np.searchsorted(bucket, bucket[-1]))  # the last bucket may go on
            if full:
                for start, end in blocks(bucket[:full], table["text"].slice(0, full)):
                    yield from rows(table.slice(start, end - start))
                held = table.slice(full).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        for start, end in blocks(table["bucket"].to_numpy(), table["text"]):
            yield from rows(table.slice(start, end - start))


def blocks(bucket: np.ndarray, text: pa.ChunkedArray) -> list[tuple[int, int]]:
    """Cut rows into blocks of about ``BLOCK_BYTES`` that split no bucket."""
    import pyarrow.compute as pc
    total = np.cumsum(pc.fill_null(pc.binary_length(text), 0).to_numpy().astype(np.int64))
    edges = np.append(np.flatnonzero(np.diff(bucket)) + 1, len(bucket))
    filled = total[edges - 1] // BLOCK_BYTES
    cuts = edges[np.append(filled[1:] != filled[:-1], True)]
    return list(zip([0, *cuts[:-1].tolist()], cuts.tolist()))


def bucketed_pieces(docs: DataFrame, crowded: int) -> DataFrame:
    """The pieces of all texts that have to be compared, each with its bucket."""
    return (with_shared_anchors(docs, byte_anchors, f"total > {crowded}")
            .mapInArrow(pieces, "bucket bigint, doc_id bigint, first bigint, last bigint, ahead bigint, text binary"))


def remove_repeats(docs: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept)`` of every document.

    Removes every byte covered by a run of 100 bytes that also begins earlier:
    in a document with a smaller doc_id, or in the same one before.  ``kept``
    holds the bytes that are left, which may split a character.  A null text
    is empty; a null doc_id comes before all others; rows that share a doc_id
    count as one place, so copies of a row don't remove each other.
    ``crowded`` is the number of places from which on an anchor is split into
    several buckets; it changes how work spreads, not the result.
    """
    ship_package()
    docs = identified(docs)
    spans = (bucketed_pieces(docs, crowded)
             .repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(sort_blocks, "doc_id bigint, first bigint, last bigint"))
    lists = spans.groupBy("doc_id").agg(F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))

    def cut(doc_id, text, firsts, lasts):
        data = np.frombuffer(text, np.uint8)
        gone = np.zeros(len(data), bool)
        if firsts:
            ends = np.minimum(np.array(lasts) + SIZE, len(data))
            gone = covered(np.minimum(firsts, ends), ends, len(data))
        kept = data[~gone].tobytes()
        n_spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        return [[v] for v in (None if doc_id == NO_ID else doc_id, len(data), int(gone.sum()), n_spans,
                              hashlib.sha256(kept).hexdigest(), kept)]

    return map_texts(docs.join(lists, "doc_id", "left"), cut, "doc_id bigint, n_bytes bigint, n_removed bigint, "
                     "n_spans bigint, kept_sha256 string, kept binary", "firsts", "lasts")


def remove_repeats_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each text of the ``documents`` table, as counts and a hash."""
    return remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("kept")
