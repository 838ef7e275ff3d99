"""Word positions and hashes of runs, over whole texts as numpy arrays.

Everything here works on one text at a time inside a Spark task.  A word is a
run of bytes other than the six ASCII blanks (space and 0x09 to 0x0D), the
same words that ``bytes.split()`` gives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.service import ship_package

BASE = 0x9E3779B97F4A7C15
BLANKS = (9, 10, 11, 12, 13, 32)
ROWS_OUT = 200_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class Runs:
    """Polynomial hashes modulo 2**64 of any runs of a sequence.

    ``Runs(values).of(start, end)`` hashes ``values[start:end]`` for arrays of
    starts and ends; equal runs have equal hashes wherever they stand.
    """

    _powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))

    def __init__(self, values: np.ndarray):
        n = len(values) + 1
        if len(Runs._powers[0]) < n:
            size = max(1 << 16, 1 << n.bit_length())
            Runs._powers = tuple(
                np.concatenate(([np.uint64(1)], np.cumprod(np.full(size - 1, b, np.uint64))))
                for b in (BASE, pow(BASE, -1, 1 << 64)))
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(values * Runs._powers[0][:n - 1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * Runs._powers[1][start] + (end - start).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """Hashes of all runs of ``size`` values, by start (not mixed: only the high bits are random)."""
        n = len(self.sums) - size
        if n <= 0:
            return np.zeros(0, np.uint64)
        return (self.sums[size:] - self.sums[:n]) * Runs._powers[1][:n]


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def byte_values(data: np.ndarray) -> np.ndarray:
    """A 64-bit value for each byte."""
    return BYTE_VALUES[data]


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the words of a text given as bytes."""
    table = np.ones(258, np.int8)
    table[list(BLANKS)] = 0
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = table[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes) -> np.ndarray:
    """The hash of every word of a text, in order.

    Long words can be made up so that their hashes as :class:`Runs` agree, so
    words have XXH64 hashes.
    """
    return np.fromiter(map(xxhash.xxh64_intdigest, text.split()), np.uint64)


def map_texts(docs: DataFrame, per_text: Callable, schema: str, *more: str) -> DataFrame:
    """Run ``per_text(doc_id, text, *more)`` for every document.

    ``text`` arrives as UTF-8 bytes (null: empty).  The function returns a list of columns,
    each an array or list of one length (or ``None`` for no rows).
    """
    ship_package()
    names = [part.split()[0] for part in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, rows = [], 0
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                out = per_text(row[0], row[1] or b"", *row[2:])
                if out is None or not len(out[0]):
                    continue
                parts.append(out)
                rows += len(out[0])
                if rows >= ROWS_OUT:
                    yield _table(parts, names, kinds)
                    parts, rows = [], 0
            if parts:
                yield _table(parts, names, kinds)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    kinds = [f.type for f in to_arrow_schema(StructType.fromDDL(schema))]
    return docs.select("doc_id", F.col("text").cast("binary").alias("text"), *more).mapInArrow(run, schema)


def _table(parts: list, names: list[str], kinds: list) -> pa.RecordBatch:
    columns = []
    for i, kind in enumerate(kinds):
        values = [p[i] for p in parts]
        if isinstance(values[0], np.ndarray):
            values = np.concatenate(values)
            columns.append(pa.array(values.view(np.int64) if values.dtype == np.uint64 else values).cast(kind))
        else:
            columns.append(pa.array([x for v in values for x in v], kind))
    return pa.RecordBatch.from_arrays(columns, names)
