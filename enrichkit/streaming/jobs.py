"""Streaming enrichment and checks over a folder where files land.

Each job reads the landing folder with the file source (files in arrival
order) and keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off.  A micro-batch takes up to ``BYTES_PER_TRIGGER``
of the files that wait, or ``files_per_trigger`` files if that is given.  Every
micro-batch reads the lookup side or earlier output again, so their number
must follow the volume that lands and not the number of files.  Per-batch
work reuses the batch operators through ``foreachBatch``; every micro-batch
is published as its own folder ``batch=<id>`` by an atomic rename, and an
already published batch is skipped on replay, so a restart neither loses
nor repeats rows.  Landing-hour counts keep window state in the checkpoint
and publish each batch's updated windows (readers take each window's latest
version); de-duplication uses the published output itself as its memory, and
per-file totals are summed over the batches that carried a file.

A row's ``src_file`` names the file it was delivered in.  The rows of one
``src_file`` may come in several physical files and micro-batches, in any order.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..operators import cells as C, entities as E, joins, quality, service
from ..sources import tables, workspace
from ..sources.tables import LANDED_SCHEMA, LOAD_SCHEMA, SOURCE_FIELDS

BATCH_COL = "batch"
BUCKET_COL = "bucket"
BYTES_PER_TRIGGER = 4 << 30


def landed(spark: SparkSession, landing_dir: str, schema: StructType = LANDED_SCHEMA,
           files_per_trigger: int | None = None) -> DataFrame:
    """Streaming rows of the Parquet files landing in ``landing_dir``."""
    most = {"maxFilesPerTrigger": files_per_trigger} if files_per_trigger else {"maxBytesPerTrigger": BYTES_PER_TRIGGER}
    return spark.readStream.schema(schema).options(latestFirst="false", **most).parquet(landing_dir)


def publish_batch(batch: DataFrame, out_dir: str, batch_id: int, bucketed: bool = False) -> None:
    """Write one micro-batch to ``out_dir/batch=<id>`` exactly once, if
    ``bucketed`` with a folder for each value of its column ``bucket``."""
    spark = batch.sparkSession
    target = f"{out_dir}/{BATCH_COL}={batch_id}"
    if workspace.exists(spark, target):
        return
    attempt = f"{out_dir}/_attempts/{batch_id}-{uuid.uuid4().hex[:8]}"
    if bucketed:  # rebalanced, so that a bucket is a few files and a large one is split
        batch.hint("rebalance", BUCKET_COL).write.partitionBy(BUCKET_COL).parquet(attempt)
    else:
        batch.write.parquet(attempt)
    workspace.rename(spark, attempt, target)


def _publish(fn: Callable[[DataFrame], DataFrame], out_dir: str) -> Callable[[DataFrame, int], None]:
    """Publish what ``fn`` makes of a micro-batch, exactly once."""
    return lambda batch, batch_id: publish_batch(fn(batch), out_dir, batch_id)


def _start(stream: DataFrame, each: Callable[[DataFrame, int], None], checkpoint: str,
           mode: str = "append", continuous: bool = False) -> StreamingQuery:
    """Run ``each`` on every micro-batch and its id.

    By default the query processes what has landed and stops (available-now
    trigger); ``continuous`` keeps it running with a one-minute trigger.
    """
    writer = (stream.writeStream.outputMode(mode).foreachBatch(each)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime="1 minute") if continuous else writer.trigger(availableNow=True)
    return writer.start()


def read_appended(spark: SparkSession, out_dir: str, schema: StructType,
                  with_batch: bool = False) -> DataFrame:
    """All rows a job appended (every published batch), optionally with the
    id of the micro-batch that published each row."""
    full = tables.extend(schema, f"{BATCH_COL} bigint")
    if not workspace.exists(spark, out_dir):
        return spark.createDataFrame([], full if with_batch else schema)
    rows = spark.read.schema(full).parquet(out_dir)
    return rows if with_batch else rows.select(*schema.fieldNames())


def read_latest(spark: SparkSession, out_dir: str, schema: StructType, key: list[str]) -> DataFrame:
    """Latest published version of every group of an updating job."""
    if not workspace.exists(spark, out_dir):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(tables.extend(schema, f"{BATCH_COL} bigint")).parquet(out_dir)
    values = [c for c in schema.fieldNames() if c not in key]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*values), BATCH_COL).alias("_v"))
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in values])


# ------------------------------------------------------------ enrichment

def enrich_with_lookup(spark: SparkSession, landing_dir: str, lookup: DataFrame, out_dir: str,
                       checkpoint: str, *, files_per_trigger: int | None = None,
                       continuous: bool = False) -> StreamingQuery:
    """Enrich landed rows with a ``(name, year, ref)`` lookup table, keeping
    every source row that matches.  Pass a materialised lookup (a table
    read from storage) so micro-batches do not recompute it."""
    def each(batch: DataFrame) -> DataFrame:
        return joins.enrich(batch.select(*SOURCE_FIELDS), lookup)

    return _start(landed(spark, landing_dir, files_per_trigger=files_per_trigger), _publish(each, out_dir),
                  checkpoint, continuous=continuous)


def materialise_lookup(lookup: DataFrame, folder: str) -> DataFrame:
    """Write the lookup table once per job (kept beside its checkpoint, so a
    restart reuses it) and return it read from storage."""
    spark = lookup.sparkSession
    if not workspace.exists(spark, f"{folder}/_SUCCESS"):
        staging = f"{folder}-{uuid.uuid4().hex[:8]}"
        lookup.write.parquet(staging)
        workspace.rename(spark, staging, folder)
    return spark.read.parquet(folder)


def stream_enrich_cells(spark: SparkSession, landing_dir: str, cells: DataFrame, out_dir: str,
                        checkpoint: str, *, files_per_trigger: int | None = None,
                        continuous: bool = False) -> StreamingQuery:
    """Row-key enrichment from the wide-column store as files land."""
    lookup = materialise_lookup(C.row_key_lookup(cells), f"{checkpoint}/lookup")
    return enrich_with_lookup(spark, landing_dir, lookup, out_dir, checkpoint,
                              files_per_trigger=files_per_trigger, continuous=continuous)


def stream_enrich_entities(spark: SparkSession, landing_dir: str, entities: DataFrame,
                           out_dir: str, checkpoint: str, *, files_per_trigger: int | None = None,
                           continuous: bool = False) -> StreamingQuery:
    """Entity-store enrichment (every source row kept) as files land."""
    lookup = materialise_lookup(E.keyed_numbers(entities), f"{checkpoint}/lookup")
    return enrich_with_lookup(spark, landing_dir, lookup, out_dir, checkpoint,
                              files_per_trigger=files_per_trigger, continuous=continuous)


def stream_enrich_service(spark: SparkSession, landing_dir: str, client_factory, out_dir: str,
                          checkpoint: str, batch_size: int = 1000, *, files_per_trigger: int | None = None,
                          continuous: bool = False) -> StreamingQuery:
    """Enrichment through the batched lookup service (at most ``batch_size``
    keys a call) as files land."""
    def each(batch: DataFrame) -> DataFrame:
        return service.lookup_join_service(service.by_key(batch), client_factory, batch_size)

    return _start(landed(spark, landing_dir, files_per_trigger=files_per_trigger), _publish(each, out_dir),
                  checkpoint, continuous=continuous)


# ---------------------------------------------------------------- checks

def stream_validate(spark: SparkSession, landing_dir: str, valid_dir: str, quarantine_dir: str,
                    checkpoint: str, *, files_per_trigger: int | None = None,
                    continuous: bool = False) -> list[StreamingQuery]:
    """Route valid rows and quarantined rows (with their reason) to two sinks.

    Two queries over the same landing folder, each with its own checkpoint,
    so each sink is exactly-once on its own.
    """
    def verdict(batch: DataFrame) -> DataFrame:
        checked = quality.with_verdict(batch.select(*SOURCE_FIELDS), quality.source_rules())
        return checked.select(*SOURCE_FIELDS, "valid", "reason")

    def valid(batch: DataFrame) -> DataFrame:
        return verdict(batch).where("valid")

    def quarantined(batch: DataFrame) -> DataFrame:
        return verdict(batch).where(~F.col("valid"))

    return [_start(landed(spark, landing_dir, files_per_trigger=files_per_trigger), _publish(fn, out),
                   f"{checkpoint}/{name}", continuous=continuous)
            for name, fn, out in (("valid", valid, valid_dir),
                                  ("quarantine", quarantined, quarantine_dir))]


def stream_late_rows(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                     lateness_seconds: int = 3600, *, files_per_trigger: int | None = None,
                     continuous: bool = False) -> StreamingQuery:
    """Rows that landed more than ``lateness_seconds`` after the earliest row of
    their file, with the delay in whole seconds; read them with
    :func:`read_late_rows`.

    Usually a file's rows come in one micro-batch.  If more of them come
    later, the file's late rows are worked out again from all its rows and
    published anew, since an earlier row makes others late.  A log of which
    landed files carried which ``src_file`` keeps that to the files concerned.
    """
    files = f"{out_dir}-files"

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        now = batch.select("src_file", "path").distinct()
        again = (read_appended(spark, files, FILE_SCHEMA, with_batch=True).where(F.col(BATCH_COL) < batch_id)
                 .join(now.select("src_file").distinct(), "src_file", "left_semi"))
        paths = [r.path for r in again.select("path").distinct().collect()]
        rows = batch.select(*LANDED_SCHEMA.fieldNames())
        if paths:
            before = (spark.read.schema(LANDED_SCHEMA).parquet(landing_dir)
                      .where(F.col("_metadata.file_path").isin(paths)))
            rows = rows.unionByName(before.join(now.select("src_file").distinct(), "src_file", "left_semi"))
        first = rows.groupBy("src_file").agg(F.min("landed_at").alias("_first"))
        gap = F.unix_micros("landed_at") - F.unix_micros("_first")
        late = (rows.join(first, "src_file").where(gap > lateness_seconds * 1_000_000)
                .withColumn("delay_seconds", F.floor(gap / 1_000_000).cast("long"))
                .select(*LATE_SCHEMA.fieldNames()))
        publish_batch(late, out_dir, batch_id)
        publish_batch(now, files, batch_id)

    source = landed(spark, landing_dir, files_per_trigger=files_per_trigger)
    return _start(source.select("*", F.col("_metadata.file_path").alias("path")), each, checkpoint,
                  continuous=continuous)


FILE_SCHEMA = tables.schema("src_file string, path string")
LATE_SCHEMA = tables.schema("src_file string, landed_at timestamp, state string, gender string, year bigint, "
                            "name string, number bigint, delay_seconds bigint")


def read_late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Late rows as last published for each file."""
    rows = read_appended(spark, out_dir, LATE_SCHEMA, with_batch=True)
    last = rows.groupBy("src_file").agg(F.max(BATCH_COL).alias(BATCH_COL))
    return rows.join(last, ["src_file", BATCH_COL], "left_semi").select(*LATE_SCHEMA.fieldNames())


def stream_dedup(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str, *,
                 files_per_trigger: int | None = None, continuous: bool = False) -> StreamingQuery:
    """Pass each distinct landed row on once, across micro-batches and restarts.

    The rows already passed on are the output itself, so no separate state is
    kept: each micro-batch is first made distinct (an aggregation with
    partial aggregation, so a row landed many times never crowds one task),
    then anti-joined with earlier output.  Copies share ``landed_at``, so only
    earlier output within the batch's landing-time range is read (file and
    row-group pruning on that column).
    """
    cols = list(LANDED_SCHEMA.fieldNames())

    def each(batch: DataFrame) -> DataFrame:
        distinct = batch.select(*cols).dropDuplicates()
        if not workspace.exists(spark, out_dir):
            return distinct
        lo, hi = distinct.agg(F.min("landed_at"), F.max("landed_at")).first()
        if lo is None:
            return distinct
        seen = (read_appended(spark, out_dir, LANDED_SCHEMA)
                .where(F.col("landed_at").between(F.lit(lo), F.lit(hi))))
        same = [distinct[c].eqNullSafe(seen[c]) for c in cols]
        return distinct.join(seen, same, "left_anti")

    return _start(landed(spark, landing_dir, files_per_trigger=files_per_trigger), _publish(each, out_dir),
                  checkpoint, continuous=continuous)


def stream_hourly_counts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str, *,
                         files_per_trigger: int | None = None, continuous: bool = False) -> StreamingQuery:
    """Rows and number totals per state and UTC landing hour, kept as state and
    published as updates; late rows update their own hour."""
    counts = (landed(spark, landing_dir, files_per_trigger=files_per_trigger)
              .groupBy("state", F.window("landed_at", "1 hour").start.alias("window_start"))
              .agg(F.count("*").alias("rows"), F.sum("number").alias("sum_number")))
    return _start(counts, _publish(lambda b: b, out_dir), checkpoint, mode="update", continuous=continuous)


def stream_match_rate_by_file(spark: SparkSession, landing_dir: str, cells: DataFrame,
                              out_dir: str, checkpoint: str, *, files_per_trigger: int | None = None,
                              continuous: bool = False) -> StreamingQuery:
    """Per landed file: rows, rows the wide-column store enriches, and first and
    last landing time.

    Each micro-batch is aggregated per file and key before the lookup join (so
    a hot key or a large file never lands in one task), then per file; a
    file's totals are the sums over the batches that carried its rows
    (:func:`read_file_totals`).
    """
    lookup = materialise_lookup(C.row_key_lookup(cells).select(*joins.KEY), f"{checkpoint}/lookup")

    def each(batch: DataFrame) -> DataFrame:
        per_key = (batch.groupBy("src_file", *joins.KEY)
                   .agg(F.count("*").alias("rows"), F.min("landed_at").alias("first_landed"),
                        F.max("landed_at").alias("last_landed")))
        flagged = joins.matched_flags(per_key, {"hit": lookup})
        return (flagged.groupBy("src_file")
                .agg(F.sum("rows").alias("rows"),
                     F.sum(F.when(F.col("hit"), F.col("rows")).otherwise(0)).alias("matched"),
                     F.min("first_landed").alias("first_landed"),
                     F.max("last_landed").alias("last_landed")))

    return _start(landed(spark, landing_dir, files_per_trigger=files_per_trigger), _publish(each, out_dir),
                  checkpoint, continuous=continuous)


FILE_TOTALS_SCHEMA = tables.schema(
    "src_file string, rows bigint, matched bigint, first_landed timestamp, last_landed timestamp")


def read_file_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per-file totals over all published micro-batches of the match-rate job."""
    parts = read_appended(spark, out_dir, FILE_TOTALS_SCHEMA)
    return (parts.groupBy("src_file")
            .agg(F.sum("rows").cast("long").alias("rows"), F.sum("matched").cast("long").alias("matched"),
                 F.min("first_landed").alias("first_landed"), F.max("last_landed").alias("last_landed")))


def stream_entity_upsert(spark: SparkSession, landing_dir: str, changes_dir: str, checkpoint: str, *,
                         files_per_trigger: int | None = None, continuous: bool = False) -> StreamingQuery:
    """Apply load files to the entity store as they land.

    Each micro-batch publishes only the entities its files bring (one per
    key: the row of the latest file, then the largest number), so a batch
    costs what its files hold, not what the store holds.  The store itself is
    :func:`entity_store_view`: the base snapshot with every key replaced whole
    by its winning change.  Each change carries its load row's file and number,
    which decide the winner, so the order in which files arrive doesn't matter.
    """
    def each(batch: DataFrame) -> DataFrame:
        winners = E.latest_load_rows(batch)
        order = winners.select("key", "src_file", "row_number")
        return E.to_entities(winners).join(order, "key").select(*CHANGE_SCHEMA.fieldNames())

    return _start(landed(spark, landing_dir, LOAD_SCHEMA, files_per_trigger), _publish(each, changes_dir),
                  checkpoint, continuous=continuous)


CHANGE_SCHEMA = tables.extend(tables.ENTITY_SCHEMA, "src_file string, row_number bigint")


def entity_store_view(spark: SparkSession, changes_dir: str, base: DataFrame) -> DataFrame:
    """The entity store after the streamed changes: ``base`` with each
    ``(kind, key)`` replaced by its change from the greatest load file, then
    the greatest number.
    Write it out (for example with :mod:`entity_store`) to compact the changes
    into a new base snapshot."""
    if not workspace.exists(spark, changes_dir):
        return base
    changes = read_appended(spark, changes_dir, CHANGE_SCHEMA)
    latest = (changes.groupBy("kind", "key")
              .agg(F.max_by(F.struct("properties", "unindexed"), F.struct("src_file", "row_number")).alias("_v"))
              .select("kind", "key", "_v.properties", "_v.unindexed"))
    return E.upsert(base, latest)


NUMBER_SCHEMA = tables.schema("name string, year bigint, src_file string, row_number bigint, bucket int")
WAITING_SCHEMA = tables.extend(tables.SOURCE_SCHEMA, "bucket int")
VERSION_SCHEMA = tables.extend(tables.ENRICHED_SCHEMA, "replaces boolean")


def stream_enrich_when_known(spark: SparkSession, landing_dir: str, load_dir: str, out_dir: str,
                             checkpoint: str, *, buckets: int = 64, files_per_trigger: int | None = None,
                             continuous: bool = False) -> StreamingQuery:
    """Enrich landed rows from load files that are still arriving; read the
    output with :func:`read_when_known`.

    One query reads both folders.  All rows and load rows are kept as tables
    next to the output, so a row waits as long as it has to.  When load files
    change a key's number, all rows of that key so far are published anew with
    a mark that voids the key's earlier ones.  The greatest load file, then the
    greatest number decides, in whatever order files arrive.

    Both tables lie in ``buckets`` folders by key.  A micro-batch reads the
    numbers in the buckets of its own keys, and earlier rows only in the
    buckets of the keys its load files bring.  Keep ``buckets`` the same
    for as long as the checkpoint is used.
    """
    rows_dir, numbers_dir = f"{out_dir}-rows", f"{out_dir}-numbers"

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bucket = F.pmod(F.xxhash64(*joins.KEY), F.lit(buckets)).cast("int")
        waiting = batch.where(~F.col("is_load")).dropna(subset=joins.KEY).withColumn(BUCKET_COL, bucket)
        brought = E.latest_load_rows(batch.where("is_load")).withColumn(BUCKET_COL, bucket)
        publish_batch(waiting.select(*WAITING_SCHEMA.fieldNames()), rows_dir, batch_id, bucketed=True)
        publish_batch(brought.select(*NUMBER_SCHEMA.fieldNames()), numbers_dir, batch_id, bucketed=True)
        if workspace.exists(spark, f"{out_dir}/{BATCH_COL}={batch_id}"):
            return
        is_new, is_earlier = F.col(BATCH_COL) == batch_id, F.col(BATCH_COL) < batch_id
        rows = read_appended(spark, rows_dir, WAITING_SCHEMA, with_batch=True)
        log = read_appended(spark, numbers_dir, NUMBER_SCHEMA, with_batch=True)
        loaded, waited = ({r[0] for r in t.where(is_new).select(BUCKET_COL).distinct().collect()} for t in (log, rows))
        keys = rows.where(is_new).select(*joins.KEY).unionByName(log.where(is_new).select(*joins.KEY)).distinct()
        order = F.struct("src_file", "row_number")
        numbers = (log.where(F.col(BUCKET_COL).isin(loaded | waited)).join(keys, joins.KEY, "left_semi")
                   .groupBy(*joins.KEY)
                   .agg(F.max(order)["row_number"].alias("ref"),
                        F.max(F.when(is_earlier, order))["row_number"].alias("before")))
        changed = numbers.where(~F.col("ref").eqNullSafe(F.col("before")))
        out = joins.project_enriched(rows.where(is_new).join(numbers, joins.KEY))
        if loaded:
            again = rows.where(is_earlier & F.col(BUCKET_COL).isin(loaded)).join(changed, joins.KEY)
            out = out.unionByName(joins.project_enriched(again))
        marks = (changed.where("before is not null")
                 .select(*[F.col(f.name) if f.name in joins.KEY else F.lit(None).cast(f.dataType).alias(f.name)
                           for f in tables.ENRICHED_SCHEMA], F.lit(True).alias("replaces")))
        publish_batch(out.where("refNumber is not null").withColumn("replaces", F.lit(False)).unionByName(marks),
                      out_dir, batch_id)

    source = landed(spark, landing_dir, tables.SOURCE_SCHEMA, files_per_trigger).withColumn("is_load", F.lit(False))
    loads = landed(spark, load_dir, LOAD_SCHEMA, files_per_trigger).withColumn("is_load", F.lit(True))
    return _start(source.unionByName(loads, allowMissingColumns=True), each, checkpoint, continuous=continuous)


def read_when_known(spark: SparkSession, out_dir: str) -> DataFrame:
    """Enriched rows of :func:`stream_enrich_when_known`, each with its key's latest number."""
    rows = read_appended(spark, out_dir, VERSION_SCHEMA, with_batch=True)
    last = rows.where("replaces").groupBy(*joins.KEY).agg(F.max(BATCH_COL).alias("_last"))
    return (rows.where("not replaces").join(last, joins.KEY, "left")
            .where(F.col("_last").isNull() | (F.col(BATCH_COL) >= F.col("_last")))
            .select(*tables.ENRICHED_FIELDS))
