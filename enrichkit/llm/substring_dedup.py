"""Remove passages that stand in more than one place, over a compacted De Bruijn graph.

Every window of 35 words is an edge between the 34 words it starts and ends
with.  Windows around a common anchor follow one another; where the text
around an anchor is the same everywhere, they form a path without branches,
which a join on the anchors settles as a whole.  Only at forks, where texts
part, are edges counted one by one.  The places of repeated paths and edges
in their documents then give the spans to remove.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.service import ship_package
from .hashing import Runs, map_texts, mix, word_hashes
from .shared_runs import (NO_ID, Anchored, anchored,
                          identified, joined_spans, listed, text_chunks, with_shared_anchors)
from .statistics import covered

WINDOW = 35
PIECE = 8


def words_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and where among them each text ends."""
    words = [word_hashes(text) for text in texts]
    return np.concatenate(words), np.cumsum([len(w) for w in words])


def word_anchors(texts: list[bytes]) -> Anchored:
    return anchored(*words_of(texts), WINDOW, PIECE)


def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated paths, and the single edges at forks.

    Rows with an ``edge`` still have to be counted.  An edge that a batch
    holds twice is repeated for certain: its places pass without an edge, and
    one row without a place tells the other batches.
    """
    for batch in batches:
        ids, lists, forks = batch.column(0).to_numpy(), batch.column(2), batch.column(3)
        texts = [t if some else b"" for t, some in zip(batch.column(1).to_pylist(), lists.is_valid().to_pylist())]
        paths, single = [], []
        for start, some in text_chunks(texts):
            values, ends = words_of(some)
            found = anchored(values, ends, WINDOW, PIECE)
            found = found.take(np.flatnonzero(listed(found.anchor, lists)))
            forked = listed(found.anchor, forks)
            doc = ids[found.text + start]
            paths.append((doc[~forked], found.first[~forked], found.last[~forked]))
            found, doc = found.take(np.flatnonzero(forked)), doc[forked]
            count = found.last - found.first + 1
            row = np.repeat(np.arange(len(count)), count)
            first = found.first[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            hashes = Runs(values).windows(WINDOW)
            text_starts = np.concatenate(([0], ends[:-1]))
            single.append((doc[row], first, found.anchor[row], mix(hashes[text_starts[found.text[row]] + first])))
        if not single:
            continue
        doc, first, anchor, edge = (np.concatenate(c) for c in zip(*single))
        order = np.lexsort((anchor, edge))
        doc, first, anchor, edge = doc[order], first[order], anchor[order], edge[order]
        new = np.ones(len(edge), bool)
        new[1:] = (edge[1:] != edge[:-1]) | (anchor[1:] != anchor[:-1])
        number = np.cumsum(new) - 1
        twice = np.bincount(number, minlength=1)[number] > 1
        tell = new & twice
        paths.append((doc[twice], first[twice], first[twice]))
        yield batch_of(*joined_spans(*(np.concatenate(c) for c in zip(*paths))), None, None, 0)
        yield batch_of(doc[~twice], first[~twice], first[~twice], anchor[~twice], edge[~twice], 1)
        yield batch_of(doc[tell], None, None, anchor[tell], edge[tell], 2)


def batch_of(doc, first, last, anchor, edge, n: int) -> pa.RecordBatch:
    size = len(doc)
    columns = [pa.nulls(size, pa.int64()) if c is None else pa.array(c.view(np.int64))
               for c in (doc, first, last, anchor, edge)]
    return pa.RecordBatch.from_arrays([*columns, pa.array(np.full(size, n))],
                                      ["doc_id", "first", "last", "anchor", "edge", "n"])


def remove_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_sha256, kept)`` of every document.

    Removes every word covered by a window of 35 words that also begins
    anywhere else, in another document or the same.  ``kept`` joins the words
    that are left by single spaces.  A null text has no words.  Repeated rows
    are places of their own, so they remove each other; rows that share a
    doc_id share the list of passages found in them.
    """
    ship_package()
    docs = identified(docs)
    found = with_shared_anchors(docs, word_anchors).mapInArrow(
        edges, "doc_id bigint, first bigint, last bigint, anchor bigint, edge bigint, n bigint")
    # Settled rows have no edge; dealing them by their place keeps them from crowding one task.
    spread = F.when(F.col("edge").isNull(), F.xxhash64("doc_id", "first")).otherwise(F.col("anchor"))
    same = Window.partitionBy("bucket", "edge")
    spans = (found.withColumn("bucket", spread).withColumn("total", F.sum("n").over(same))
             .where("first is not null and (edge is null or total > 1)"))
    lists = spans.groupBy("doc_id").agg(F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))

    def cut(doc_id, text, firsts, lasts):
        words = text.split()
        kept = b" ".join(words)
        removed = 0
        if firsts:
            ends = np.minimum(np.array(lasts) + WINDOW, len(words))
            gone = covered(np.minimum(firsts, ends), ends, len(words))
            removed = int(gone.sum())
            kept = b" ".join([w for w, g in zip(words, gone.tolist()) if not g])
        return [[v] for v in (None if doc_id == NO_ID else doc_id, len(words), removed,
                              hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "replace"))]

    return map_texts(docs.join(lists, "doc_id", "left"), cut, "doc_id bigint, n_words bigint, n_removed bigint, "
                     "kept_sha256 string, kept string", "firsts", "lasts")


def remove_passages_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each text of the ``documents`` table, as counts and a hash."""
    return remove_passages(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("kept")
