"""Batched calls to a lookup service from inside Spark tasks.

A *client factory* is a picklable callable returning a client with
``lookup(keys) -> answers`` (one answer or ``None`` per ``(name, year)`` key,
in order) and ``close()``.  :func:`map_batches` runs a user function over
chunks of at most ``batch_size`` rows of each partition through Arrow, with
one client per Python worker, created on first use and reused by later tasks.
Nothing is shuffled: the service path is a narrow ``mapInArrow`` stage.

Errors are never swallowed: a failing call, or an answer list of the wrong
length, fails the task, Spark retries it, and the job fails if it keeps
failing.  A batch is never silently dropped.
"""

from __future__ import annotations

import atexit
import sys
import types
from bisect import bisect_left
from collections.abc import Callable, Iterator
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

INT32_MIN = -(2 ** 31)
INT32_MAX = 2 ** 31 - 1
SHIP_BYTES = 1 << 30
#: The size of a row group of a lookup table: some ten thousand keys, read together.
PIECE_BYTES = 1 << 18
#: How many row groups a client keeps, of a few megabytes each.
KEPT_PIECES = 16

_CACHE_MODULE = "_enrichkit_worker_clients"


class LookupClient(Protocol):
    def lookup(self, keys: list[tuple[str, int]]) -> list[int | None]: ...

    def close(self) -> None: ...


def _worker_clients() -> dict:
    """Clients of this Python worker process.

    Held in a module registered in ``sys.modules`` so that they outlive a
    task: a reused worker finds the client an earlier task created, even
    though each task unpickles its own copy of this package's functions.
    """
    mod = sys.modules.get(_CACHE_MODULE)
    if mod is None:
        mod = types.ModuleType(_CACHE_MODULE)
        mod.clients = {}
        sys.modules[_CACHE_MODULE] = mod
        atexit.register(_close_all, mod.clients)
    return mod.clients


def _close_all(clients: dict) -> None:
    for client in clients.values():
        try:
            client.close()
        except Exception:
            pass
    clients.clear()


def shared_client(factory: Callable[[], Any]) -> Any:
    """The worker's client for ``factory``, created on first use.

    A worker holds one client; asking for another closes it, so a long
    session keeps none of its earlier runs.
    Clients are keyed by the factory's ``cache_key`` (falling back to its
    ``repr``), so a factory's key must differ whenever its clients would.
    """
    clients = _worker_clients()
    key = getattr(factory, "cache_key", None) or repr(factory)
    client = clients.get(key)
    if client is None:
        _close_all(clients)
        client = factory()
        clients[key] = client
    return client


def ship_package() -> None:
    """Send this package's code to Python workers inside the pickled functions,
    so executors need no installed copy of it."""
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])


def sendable(name: str = "name", year: str = "year"):
    """Rows a 32-bit service can be asked about: name and year set, year in range."""
    y = F.col(year)
    return F.col(name).isNotNull() & y.isNotNull() & y.between(INT32_MIN, INT32_MAX)


def map_batches(df: DataFrame, fn: Callable[[pa.Table, Any], pa.Table | None],
                schema: StructType | str, client_factory: Callable[[], Any] | None = None,
                batch_size: int = 1000) -> DataFrame:
    """Apply ``fn(batch, client)`` to chunks of at most ``batch_size`` rows.

    ``fn`` receives a ``pyarrow.Table`` and returns a table of ``schema`` with
    any number of rows (or ``None`` for none).
    """
    from . import batching
    batching.check_batch_size(batch_size)
    ship_package()
    out_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = None
        for rb in batches:
            for start in range(0, rb.num_rows, batch_size):
                if client is None and client_factory is not None:
                    client = shared_client(client_factory)  # first use only
                chunk = pa.Table.from_batches([rb.slice(start, batch_size)])
                result = fn(chunk, client)
                if result is not None and result.num_rows:
                    yield from result.to_batches()

    return df.mapInArrow(run, out_schema)


def _lookup_chunk(value: str) -> Callable[[pa.Table, Any], pa.Table]:
    def call(chunk: pa.Table, client: Any) -> pa.Table:
        names, years = (chunk.column(c).combine_chunks().dictionary_encode() for c in ("name", "year"))
        width = len(years.dictionary)
        codes, row = np.unique(names.indices.to_numpy().astype("int64") * width + years.indices.to_numpy(),
                               return_inverse=True)
        request = list(zip(names.dictionary.take(pa.array(codes // width)).to_pylist(),
                           years.dictionary.take(pa.array(codes % width)).to_pylist()))
        answers = list(client.lookup(request))
        if len(answers) != len(request):
            raise ValueError(f"service answered {len(answers)} values for {len(request)} keys")
        col = pa.array(answers, type=pa.int64()).take(pa.array(row))
        out = chunk.append_column(value, col)
        return out.filter(pc.is_valid(col))
    return call


def lookup_join_service(source: DataFrame, client_factory: Callable[[], Any],
                        batch_size: int = 1000, value: str = "refNumber") -> DataFrame:
    """Enrich rows by asking the service, at most ``batch_size`` keys a call.

    Each call is for ``batch_size`` rows and asks for each of their keys once.
    Rows that cannot be sent (null name or year, year outside 32 bits) never
    match; rows answered ``None`` are dropped; every other row keeps its five
    fields and gains ``value``.
    """
    fields = ["state", "gender", "year", "name", "number"]
    rows = source.where(sendable()).select(*fields)
    schema = StructType.fromDDL(
        "state string, gender string, year bigint, name string, number bigint, "
        f"{value} bigint")
    return map_batches(rows, _lookup_chunk(value), schema, client_factory, batch_size)


def by_key(rows: DataFrame) -> DataFrame:
    """Rows sorted by name and year, so that each call asks for neighbouring keys.

    Range partitions are cut by a unique third column, so a key with very
    many rows spreads over several tasks.
    """
    return (rows.withColumn("_tie", F.monotonically_increasing_id())
            .repartitionByRange("name", "year", "_tie").sortWithinPartitions("name", "year").drop("_tie"))


def write_lookup_table(lookup: DataFrame, path: str) -> str:
    """Write ``(name, year, ref)`` rows for :class:`TableLookupService`: by key, in small row groups."""
    (lookup.repartitionByRange("name", "year").sortWithinPartitions("name", "year")
     .write.option("parquet.block.size", PIECE_BYTES).parquet(path))
    return path


class TableLookupService:
    """Client factory for a lookup service backed by a Parquet table
    ``(name string, year int|bigint, ref bigint)``, sorted by unique ``(name, year)``
    (:func:`write_lookup_table`).

    It stands in for a remote key-value service.  Tables of up to ``SHIP_BYTES``
    may lie on any file system Spark reads: their files are sent to every
    executor.  Larger ones are read where they are, which takes a local or
    shared path or a scheme that Arrow knows.  A call reads only the row
    groups that can hold its names, one at a time, and the last ones are kept
    for the next calls.  So if requests come in key order (:func:`by_key`) or
    close to it, a task reads its part of the table once, however large the
    table is.
    """

    def __init__(self, path: str):
        from ..sources import workspace
        spark = SparkSession.active()
        self.source = workspace.local_path(path)
        self.shipped = []
        if workspace.folder_bytes(spark, path) <= SHIP_BYTES:
            files = workspace.list_files(spark, path, ".parquet")
            for file in files:
                spark.sparkContext.addFile(file)
            self.shipped = [file.rsplit("/", 1)[1] for file in files]
        self.cache_key = ("table-lookup", self.source)

    def __call__(self) -> "_TableLookupClient":
        return _TableLookupClient([SparkFiles.get(name) for name in self.shipped] or self.source)


class _TableLookupClient:
    def __init__(self, source: str | list[str]):
        import pyarrow.dataset as ds
        pieces = [(*_name_range(piece), piece) for file in ds.dataset(source, format="parquet").get_fragments()
                  for piece in file.split_by_row_group()]
        pieces = sorted((p for p in pieces if p[0] is not None), key=lambda p: p[:2])
        self.first, self.last, self.pieces = map(list, zip(*pieces)) if pieces else ([], [], [])
        self.kept: dict[int, dict] = {}  # answers by piece, in the order of last use

    def _read(self, at: int) -> dict[tuple[str, int], int]:
        answers = self.kept.pop(at, None)
        if answers is None:
            rows = self.pieces[at].to_table(columns=["name", "year", "ref"])
            names, years, refs = (rows.column(c).to_pylist() for c in ("name", "year", "ref"))
            answers = dict(zip(zip(names, years), refs))
            if len(self.kept) >= KEPT_PIECES:
                del self.kept[next(iter(self.kept))]
        self.kept[at] = answers
        return answers

    def lookup(self, keys: list[tuple[str, int]]) -> list[int | None]:
        asked: dict[int, list[tuple[str, int]]] = {}
        for key in set(keys):
            at = bisect_left(self.last, key[0])
            while at < len(self.pieces) and self.first[at] <= key[0]:  # the years of a name may go on in the next piece
                asked.setdefault(at, []).append(key)
                at += 1
        found = {}
        for at in sorted(asked):
            answers = self._read(at)
            found.update((key, answers[key]) for key in asked[at] if key in answers)
        return [found.get(k) for k in keys]

    def close(self) -> None:
        self.pieces, self.kept = [], {}


def _name_range(piece: Any) -> tuple[str | None, str | None]:
    """The least and greatest name of a row group; None if it has none."""
    known = piece.row_groups[0].statistics or {}
    if "name" in known:
        return known["name"]["min"], known["name"]["max"]
    found = pc.min_max(piece.to_table(columns=["name"]).column("name"))
    return found["min"].as_py(), found["max"].as_py()
