"""Find the documents, and the places in them, that may hold a repeated run.

Every run of a fixed size has an anchor: the short piece inside it with the
smallest hash.  Equal runs have equal anchors at the same distance from their
start, so a run can only be repeated if its anchor is.  Anchors are few (a few
percent of all places), which makes it cheap to count them over a whole
corpus before any text moves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.service import ship_package
from .hashing import Runs, mix

NO_ID = -(1 << 63)
CHUNK_BYTES = 1 << 17


@dataclass(frozen=True)
class Anchored:
    """Runs by anchor, for several texts.

    Each row is an anchor of text number ``text`` and stands for the runs that
    begin from ``first`` to ``last``; it lies ``ahead`` values after ``first``.
    ``span`` hashes all values these runs cover.
    """

    anchor: np.ndarray
    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    ahead: np.ndarray
    span: np.ndarray

    def take(self, rows: np.ndarray) -> "Anchored":
        return Anchored(*(getattr(self, name)[rows] for name in self.__dataclass_fields__))


def anchored(values: np.ndarray, ends: np.ndarray, size: int, piece: int) -> Anchored:
    """Anchors of ``piece`` values for all runs of ``size`` values.

    ``values`` holds the texts one after another, ``ends`` where each ends; no
    run crosses from one to the next.  Of equal hashes the leftmost is the anchor.
    """
    runs = Runs(values)
    pieces = runs.windows(piece)
    n, width = len(values) - size + 1, size - piece + 1
    if n <= 0:
        return Anchored(*(np.zeros(0, kind) for kind in (np.uint64, *[np.int64] * 4, np.uint64)))
    low = (pieces & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(pieces), dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    at = (np.minimum(low[:n], low[width - span:width - span + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.concatenate(([0], ends[:-1]))
    number = np.repeat(np.arange(len(ends), dtype=np.int32), ends - starts)
    whole = number[:n] == number[size - 1:]
    new = whole.copy()
    new[1:] &= (at[1:] != at[:-1]) | ~whole[:-1]
    first = np.flatnonzero(new)
    over = whole.copy()
    over[:-1] &= new[1:] | ~whole[1:]
    last = np.flatnonzero(over)
    text, at = number[first].astype(np.int64), at[first]
    return Anchored(mix(pieces[at]), text, first - starts[text], last - starts[text], at - first,
                    runs.of(first, last + size))


def text_chunks(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Texts a few at a time, with the number of the first, so that arrays stay in the cache."""
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= CHUNK_BYTES:
            yield start, texts[start:i + 1]
            start, total = i + 1, 0
    if start < len(texts):
        yield start, texts[start:]


def anchors_of(texts: list[bytes], anchors: Callable[[list[bytes]], Anchored]) -> Anchored:
    """Anchors of all texts, computed by ``anchors`` a few texts at a time."""
    found = [(start, anchors(some)) for start, some in text_chunks(texts)]
    columns = {name: [getattr(a, name) for _, a in found] for name in Anchored.__dataclass_fields__}
    columns["text"] = [a.text + start for start, a in found]
    return Anchored(**{name: np.concatenate(parts) for name, parts in columns.items()})


def identified(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` as bytes; a null text is empty, a null doc_id the smallest number, so that it joins."""
    return docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))


def with_shared_anchors(docs: DataFrame, anchors: Callable[[list[bytes]], Anchored], mark: str = "forked") -> DataFrame:
    """``(doc_id, text, anchors, marked)``: those anchors of each text that occur twice or more in all.

    ``marked`` lists the ones among them that meet the SQL condition ``mark``
    over ``total``, the number of their places, and ``forked``, whether the
    texts around them differ.
    """
    ship_package()

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            found = anchors_of(batch.column(1).to_pylist(), anchors)
            found = found.take(np.lexsort((found.span, found.anchor, found.text)))
            new = np.ones(len(found.text), bool)
            new[1:] = False
            for column in (found.text, found.anchor, found.span):
                new[1:] |= column[1:] != column[:-1]
            n = np.diff(np.append(np.flatnonzero(new), len(new)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[found.text[new]]), pa.array(found.anchor[new].view(np.int64)),
                 pa.array(found.span[new].view(np.int64)), pa.array(n)], ["doc_id", "anchor", "span", "n"])

    each = docs.mapInArrow(distinct, "doc_id bigint, anchor bigint, span bigint, n bigint")
    shared = (each.groupBy("anchor").agg(F.sum("n").alias("total"), (F.min("span") < F.max("span")).alias("forked"))
              .where("total > 1").select("anchor", F.expr(mark).alias("mark")))
    lists = (each.select("doc_id", "anchor").join(shared, "anchor").groupBy("doc_id")
             .agg(F.collect_list("anchor").alias("anchors"),
                  F.collect_list(F.when(F.col("mark"), F.col("anchor"))).alias("marked")))
    return docs.join(lists, "doc_id", "left")


def shared_only(batch: pa.RecordBatch, anchors: Callable[[list[bytes]], Anchored]) -> tuple[Anchored, list[bytes]]:
    """The anchors of a batch of ``with_shared_anchors`` that are shared, and its texts (empty if without any)."""
    lists = batch.column(2)
    texts = [t if some else b"" for t, some in zip(batch.column(1).to_pylist(), lists.is_valid().to_pylist())]
    found = anchors_of(texts, anchors)
    return found.take(np.flatnonzero(listed(found.anchor, lists))), texts


def joined_spans(doc: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of run starts with those that follow one another in a document made one."""
    order = np.lexsort((first, doc))
    doc, first, last = doc[order], first[order], last[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (first[1:] != last[:-1] + 1)
    begin = np.flatnonzero(new)
    return doc[begin], first[begin], last[np.append(begin[1:], len(doc)) - 1] if len(doc) else last


def listed(anchor: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Which anchors stand in any of the lists."""
    return np.isin(anchor, np.unique(lists.flatten().to_numpy()).view(np.uint64))
