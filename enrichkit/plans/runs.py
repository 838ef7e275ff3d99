"""Operational runs: service call logs, retries, resumable and incremental
enrichment, per-batch user functions and the option-driven entry point."""

from __future__ import annotations

import argparse
import heapq
import importlib
import sys
import time
import uuid
from collections.abc import Callable
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators import batching, joins, service
from ..sources import avro, tables, workspace
from ..sources.tables import ENRICHED_FIELDS, ENRICHED_SCHEMA, SOURCE_FIELDS
from ..streaming.jobs import materialise_lookup
from . import enrichment
from .common import output_folder, publish_enriched, publish_table


def _stand_in(spark: SparkSession, tables_dir: str, folder: str, client_factory):
    if client_factory is not None:
        return client_factory
    return service.TableLookupService(enrichment.service_table(spark, tables_dir, folder))


def service_batch_calls(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                        batch_size: int = batching.BATCH_SIZE, client_factory=None) -> DataFrame:
    """Log of the service calls of per-state batched enrichment: one call per
    batch holding its sendable rows, with keys sent and answers found.

    Each batch is one group of at most ``batch_size`` rows, so one call per
    group keeps every call within the limit.  Batches are called in the order of
    their first names: neighbouring batches of all states ask for neighbouring
    keys, so a task needs only its part of what is served.
    """
    folder = output_folder(spark, "service_batch_calls", output_dir)
    factory = _stand_in(spark, tables_dir, folder, client_factory)
    source = tables.name_counts(spark, tables_dir, landed=False)
    service.ship_package()

    def call(batch: pa.Table) -> pa.Table:
        client = service.shared_client(factory)
        names, years, rows = (batch.column(c).to_pylist() for c in ("name", "year", "rows"))
        request = [key for *key, n in zip(names, years, rows) for key in [tuple(key)] * n]
        answers = list(client.lookup(request))
        if len(answers) != len(request):
            raise ValueError(f"service answered {len(answers)} values for {len(request)} keys")
        return pa.table({"state": batch.column("state")[:1], "batch_id": batch.column("batch_id")[:1],
                         "keys": [len(request)], "hits": [sum(a is not None for a in answers)]})

    with workspace.scratch_folder(spark, "batches") as scratch:
        first = F.min("name").over(Window.partitionBy("state", "batch_id"))
        calls = (batching.batch_counts(source, batch_size, scratch).where(service.sendable())
                 .select(first.alias("first"), "state", "batch_id", "name", "year", "rows")
                 .repartitionByRange("first", "state", "batch_id").groupBy("first", "state", "batch_id")
                 .applyInArrow(call, "state string, batch_id bigint, keys bigint, hits bigint"))
        return publish_table(calls, folder, "calls")


def key_summary(chunk: pa.Table, client: Any) -> pa.Table:
    """Example batch function: one row per distinct key of the batch with its
    rows in the batch and the service's answer (one call per batch, each
    distinct key sent once)."""
    keyed = chunk.group_by(["name", "year"]).aggregate([("name", "count")])
    request = list(zip(keyed.column("name").to_pylist(), keyed.column("year").to_pylist()))
    answers = client.lookup(request) if request else []
    if len(answers) != len(request):
        raise ValueError(f"service answered {len(answers)} values for {len(request)} keys")
    return pa.table({"name": keyed.column("name"), "year": keyed.column("year"),
                     "rows": keyed.column("name_count").cast(pa.int64()),
                     "refNumber": pa.array(answers, type=pa.int64())})


def batch_function_apply(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                         fn: Callable[[pa.Table, Any], pa.Table] = key_summary,
                         schema: str = "name string, year bigint, rows bigint, refNumber bigint",
                         client_factory=None, batch_size: int = batching.BATCH_SIZE) -> DataFrame:
    """Apply ``fn(batch, client)`` to every batch of at most ``batch_size``
    sendable name-count rows; the client is created once per worker and
    reused.  ``fn`` may return any number of rows per batch."""
    folder = output_folder(spark, "batch_function_apply", output_dir)
    factory = _stand_in(spark, tables_dir, folder, client_factory)
    rows = tables.name_counts(spark, tables_dir, landed=False).where(service.sendable())
    return service.map_batches(service.by_key(rows.select("name", "year")), fn, schema, factory, batch_size)


ATTEMPT_SCHEMA = "call_id string, keys bigint, attempts int"
#: How many failed calls of a task may wait for their next attempt while it goes on with others.
WAITING_CALLS = 32


def lookup_with_retries(source: DataFrame, client_factory, batch_size: int,
                        max_attempts: int, pause: float = 0.1) -> DataFrame:
    """Service lookups where a failed call is sent again, up to
    ``max_attempts`` times, before the task fails.  It waits ``pause`` seconds
    before the second attempt and twice as long before each further one; the
    task goes on with other calls meanwhile.

    Returns enriched rows and one attempt-log row per call in one frame
    (``record`` is 'row' or 'call') so both come from a single pass; a task
    rerun by Spark recomputes both together, so no row is counted twice.
    """
    batching.check_batch_size(batch_size)
    if max_attempts < 1:
        raise ValueError("max_attempts must be at least 1")
    service.ship_package()
    out_schema = StructType.fromDDL(
        "record string, state string, gender string, year bigint, name string, number bigint, "
        "refNumber bigint, call_id string, keys bigint, attempts int")

    def run(batches):
        client = None
        part = TaskContext.get().partitionId()
        n = 0
        waiting = []  # failed calls: when to send each again, its number, attempts so far, rows

        def send(n, attempts, chunk):
            request = list(zip(chunk.column("name").to_pylist(),
                               (int(y) for y in chunk.column("year").to_pylist())))
            attempts += 1
            try:
                answers = list(client.lookup(request))
                if len(answers) != len(request):
                    raise ValueError(f"service answered {len(answers)} values "
                                     f"for {len(request)} keys")
            except Exception as err:
                if attempts >= max_attempts:
                    raise RuntimeError(f"call {part}-{n} failed after {attempts} attempts") from err
                heapq.heappush(waiting, (time.monotonic() + pause * 2 ** (attempts - 1), n, attempts, chunk))
                return
            col = pa.array(answers, type=pa.int64())
            hits = chunk.append_column("refNumber", col).filter(pc.is_valid(col))
            size = hits.num_rows
            rows = pa.table({
                "record": pa.array(["row"] * size, pa.string()),
                **{c: hits.column(c) for c in ENRICHED_FIELDS},
                "call_id": pa.nulls(size, pa.string()), "keys": pa.nulls(size, pa.int64()),
                "attempts": pa.nulls(size, pa.int32())})
            call = pa.table({
                "record": ["call"], **{c: pa.nulls(1, f.type) for c, f in
                                      zip(ENRICHED_FIELDS, rows.select(ENRICHED_FIELDS).schema)},
                "call_id": [f"{part}-{n}"], "keys": pa.array([len(request)], pa.int64()),
                "attempts": pa.array([attempts], pa.int32())})
            yield from pa.concat_tables([rows, call]).to_batches()

        def send_again(most):
            """Send failed calls that are due, and wait for others while more than ``most`` are left."""
            while waiting and (len(waiting) > most or waiting[0][0] <= time.monotonic()):
                due, *call = heapq.heappop(waiting)
                time.sleep(max(0, due - time.monotonic()))
                yield from send(*call)

        for rb in batches:
            for start in range(0, rb.num_rows, batch_size):
                if client is None:
                    client = service.shared_client(client_factory)
                yield from send(n, 0, pa.Table.from_batches([rb.slice(start, batch_size)]))
                n += 1
                yield from send_again(WAITING_CALLS)
        yield from send_again(0)

    rows = source.where(service.sendable()).select(*SOURCE_FIELDS)
    return rows.mapInArrow(run, out_schema)


def retry_failed_batches(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                         client_factory=None, batch_size: int = batching.BATCH_SIZE,
                         max_attempts: int = 5) -> DataFrame:
    """Service enrichment that retries failed calls; the attempts of every call
    are written to ``attempts`` and the rows, by all tasks, below ``out.avro``."""
    folder = output_folder(spark, "retry_failed_batches", output_dir)
    factory = _stand_in(spark, tables_dir, folder, client_factory)
    source = service.by_key(tables.name_counts(spark, tables_dir, landed=False))
    mixed = lookup_with_retries(source, factory, batch_size, max_attempts)
    with workspace.scratch_folder(spark, "retried") as scratch:
        mixed.write.parquet(scratch)
        results = spark.read.parquet(scratch)
        results.where(F.col("record") == "call").select("call_id", "keys", "attempts") \
            .write.parquet(f"{folder}/attempts")
        rows = results.where(F.col("record") == "row").select(*ENRICHED_FIELDS)
        return publish_enriched(rows, folder, single_file=False)


# ---------------------------------------------------------------- unit runs

UNIT = "src_file"
LOG_SCHEMA = "src_file string, part string"


def _log(spark: SparkSession, path: str) -> DataFrame:
    """Finished files and the part that holds each one's rows.  The schema is
    given, so a log whose first write was cut short reads as empty."""
    if not workspace.exists(spark, path):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def _write_part(source: DataFrame, lookup: DataFrame, parts: str) -> str:
    """Enrich ``source`` into a new part below ``parts`` and return its name.

    A part counts only once the log names it, so what a stopped run leaves
    behind is never read.
    """
    part = f"part-{uuid.uuid4().hex}"
    joins.enrich(source.select(*SOURCE_FIELDS), lookup).write.parquet(f"{parts}/{part}")
    return part


def _read_parts(log: DataFrame, parts: str) -> DataFrame:
    """The rows of every part in the log (one name per job or run)."""
    spark = log.sparkSession
    names = [r[0] for r in log.select("part").distinct().collect()]
    if not names:
        return spark.createDataFrame([], ENRICHED_SCHEMA)
    return spark.read.schema(ENRICHED_SCHEMA).parquet(*[f"{parts}/{n}" for n in sorted(names)])


def _jobs(files: list[tuple[str, int]], units_per_job: int | None, least_rows: int) -> list[list[str]]:
    """Cut ``files`` and their row counts into jobs of ``units_per_job`` files, or else of ``least_rows`` rows or more."""
    jobs, rows = [], 0
    for unit, n in files:
        if not jobs or (len(jobs[-1]) >= units_per_job if units_per_job else rows >= least_rows):
            jobs.append([])
            rows = 0
        jobs[-1].append(unit)
        rows += n
    return jobs


def resumable_enrich(spark: SparkSession, source: DataFrame, lookup: DataFrame, work_dir: str,
                     units_per_job: int | None = None, max_units: int | None = None,
                     max_jobs: int = 64) -> DataFrame | None:
    """Row-key enrichment in units of landed files that survives stops.

    Pending files are enriched ``units_per_job`` at a time.  By default a job
    takes files with at least as many rows as the lookup has, since each job
    reads the lookup once, and a whole run takes at most ``max_jobs`` jobs.  Each
    job takes the pending files of a range of file names, which Parquet
    statistics can prune.  A job writes a new part and then names it in a durable progress
    log; a restart skips logged files.  The lookup is written once per run.
    ``max_units`` bounds the files done in this call.  Once every file is done
    the single ``out.avro`` is published and returned; until then the result
    is ``None``.
    """
    parts, progress = f"{work_dir}/parts", f"{work_dir}/progress"
    final = f"{work_dir}/out.avro"
    if workspace.exists(spark, final):
        return avro.read_avro(spark, final, ENRICHED_SCHEMA, "SourceWithRef")
    files = source.groupBy(UNIT).agg(F.count("*").alias("rows"))
    pending = [tuple(r) for r in files.join(_log(spark, progress), UNIT, "left_anti").orderBy(UNIT).collect()]
    lookup = materialise_lookup(lookup, f"{work_dir}/lookup")
    todo = pending[:max_units]
    for units in _jobs(todo, units_per_job, max(lookup.count(), -(-sum(n for _, n in pending) // max_jobs))):
        rows = source.where(F.col(UNIT).between(units[0], units[-1])).join(_log(spark, progress), UNIT, "left_anti")
        part = _write_part(rows, lookup, parts)
        spark.createDataFrame([(u, part) for u in units], LOG_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(progress)
    if len(todo) < len(pending):
        return None
    return publish_enriched(_read_parts(_log(spark, progress), parts), work_dir)


def incremental_enrich(spark: SparkSession, source: DataFrame, lookup: DataFrame,
                       state_dir: str, output_table: str) -> DataFrame:
    """One scheduled run: enrich rows of landed files no earlier run processed
    and add them to ``output_table``.

    New files are found by an anti-join with the processed-files log, all in
    Spark.  A run writes its rows as a new part of the output and then logs
    its files with that part; a run that stops in between is done again, and
    its part is never read.  Returns the rows of all logged parts.
    """
    log = f"{state_dir}/processed_files"
    new_files = source.select(UNIT).distinct().join(_log(spark, log), UNIT, "left_anti")
    with workspace.scratch_folder(spark, "new-files") as scratch:
        new_files.write.parquet(scratch)
        new_files = spark.read.parquet(scratch)
        if not new_files.isEmpty():
            part = _write_part(source.join(new_files, UNIT, "left_semi"), lookup, output_table)
            # One file, so that a run is logged whole or not at all.
            new_files.withColumn("part", F.lit(part)).coalesce(1).write.mode("append").parquet(log)
    return _read_parts(_log(spark, log), output_table)


# ------------------------------------------------------------- entry point

OPERATIONS = ("join", "batch", "rest", "grpc", "datastore")


def parse_options(argv: list[str]) -> argparse.Namespace:
    """Options of the entry point; bad options exit with status 2."""
    p = argparse.ArgumentParser(prog="enrichkit", description="Enrich name counts with reference numbers.")
    p.add_argument("--operation", default="batch", type=str.lower, choices=OPERATIONS)
    p.add_argument("--batch-size", type=int, default=batching.BATCH_SIZE)
    p.add_argument("--fill-datastore", action="store_true",
                   help="with datastore: load the load file into the entity store instead")
    p.add_argument("--input", help="folder holding the input tables")
    p.add_argument("--input-file", help="Avro files of name counts, a path or glob, in place of that table")
    p.add_argument("--load-file", help="with --fill-datastore: Avro or Parquet load file in place of that table")
    p.add_argument("--output", help="output folder (default: a new folder under spark.checkpoint.dir)")
    p.add_argument("--sharded", action="store_true", help="let every task write an Avro file of its own")
    p.add_argument("--client", help="with rest or grpc: your lookup client as module:function; the function "
                                    "takes host and port and returns a client factory")
    p.add_argument("--host", default="localhost")
    p.add_argument("--port", type=int, default=8080)
    opts = p.parse_args(argv)
    if opts.batch_size < 1:
        p.error("--batch-size must be at least 1")
    opts.client_factory = None
    if opts.client:
        try:
            module, _, name = opts.client.partition(":")
            make = getattr(importlib.import_module(module), name)
        except (ImportError, AttributeError, ValueError) as err:
            p.error(f"--client: {err}")
        opts.client_factory = make(opts.host, opts.port)
    return opts


def run(spark: SparkSession, opts: argparse.Namespace) -> DataFrame:
    """Run the lookup mode chosen by ``opts`` and return its enriched rows."""
    tables_dir, out = opts.input, opts.output
    files = {"input_file": opts.input_file, "single_file": not opts.sharded}
    if opts.operation == "join":
        return enrichment.enrich_join_cells(spark, tables_dir, out, **files)
    if opts.operation == "batch":
        return enrichment.enrich_batch_cells(spark, tables_dir, out, opts.batch_size, **files)
    if opts.operation in ("rest", "grpc"):
        return enrichment.enrich_service(spark, tables_dir, out, opts.batch_size, opts.client_factory, **files)
    if opts.fill_datastore:
        from .entity_jobs import load_entities
        load_entities(spark, tables_dir, out, opts.load_file)
        return spark.createDataFrame([], ENRICHED_SCHEMA)
    return enrichment.enrich_entities(spark, tables_dir, out, opts.batch_size, **files)


def enrich_entry(spark: SparkSession, tables_dir: str, argv: list[str] | None = None) -> DataFrame:
    """Entry point over a tables folder: options pick the mode (default batch)."""
    opts = parse_options(list(argv or []))
    opts.input = opts.input or tables_dir
    return run(spark, opts)


def main(argv: list[str] | None = None) -> int:
    opts = parse_options(sys.argv[1:] if argv is None else argv)
    if not opts.input:
        print("--input is required", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("enrichkit").getOrCreate()
    rows = run(spark, opts)
    print(f"{rows.count()} enriched rows")
    return 0
