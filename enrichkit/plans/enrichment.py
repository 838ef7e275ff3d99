"""Enrichment jobs: name-count rows gain the reference number of their key.

Four lookup sides, one result shape (five source fields plus ``refNumber``):

* full join on the decoded wide-column store (``enrich_join_cells``);
* row-key lookups in that store, keeping every row (``..._keep_all``) or as
  a per-batch multi-get, where a key repeated in a batch takes its last row
  (``enrich_batch_cells``);
* entity-store lookups, again keep-all or per-batch with de-duplicated keys;
* a batched lookup service (``enrich_service``).

The keep-all variants need no batching at all: the result cannot depend on
batch boundaries, so they are a plain equi-join that AQE can broadcast or
split for skew.  Only the per-batch variants pay for batch numbering.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import batching, cells as C, entities as E, joins, service, tap
from ..operators.quality import year_out_of_range
from ..sources import avro, tables, workspace
from .common import output_folder, publish_enriched
from .shared_sql import (BATCHES_CTES, ENTITY_NUMBERS_CTES, LOAD_WINNERS_CTES, LOOKUP_ROWS_CTES,
                         with_ctes)


def source_rows(spark: SparkSession, tables_dir: str, input_file: str | None = None) -> DataFrame:
    """Name-count rows of the tables folder, or of Avro files given by a path or glob."""
    if input_file:
        return avro.read_avro(spark, input_file, tables.SOURCE_SCHEMA)
    return tables.name_counts(spark, tables_dir, landed=False)


def enrich_join_cells(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                      names: str = "utf8", *,
                      input_file: str | None = None, single_file: bool = True) -> DataFrame:
    """Full join: scan and decode the whole wide-column store, join every
    name-count row on name and year, and publish ``out.avro``.

    The row key is ignored, so two row keys decoding to one key both match.
    ``names="escaped"`` decodes stored names as escaped text instead.
    """
    folder = output_folder(spark, "enrich_join_cells", output_dir)
    lookup = C.scanned_lookup(tables.name_cells(spark, tables_dir), names)
    return publish_enriched(joins.enrich(source_rows(spark, tables_dir, input_file), lookup), folder, single_file=single_file)


def enrich_join_cells_escaped(spark: SparkSession, tables_dir: str,
                              output_dir: str | None = None) -> DataFrame:
    """Full join with stored names rendered as escaped text (``\\xHH`` for every
    byte outside printable ASCII), so non-ASCII names never match."""
    lookup = C.scanned_lookup(tables.name_cells(spark, tables_dir), "escaped")
    return joins.enrich(source_rows(spark, tables_dir), lookup)


def enrich_batch_cells_keep_all(spark: SparkSession, tables_dir: str,
                                output_dir: str | None = None,
                                batch_size: int = batching.BATCH_SIZE, *,
                                input_file: str | None = None, single_file: bool = True) -> DataFrame:
    """Row-key lookups that keep every source row intact.

    A row matches when the row key ``name|year`` decodes back to its own name
    and year.  Batching cannot change this result, so the lookups are one
    equi-join; no request (join partition) depends on the batch size.
    """
    batching.check_batch_size(batch_size)
    folder = output_folder(spark, "enrich_batch_cells_keep_all", output_dir)
    lookup = C.row_key_lookup(tables.name_cells(spark, tables_dir))
    return publish_enriched(joins.enrich(source_rows(spark, tables_dir, input_file), lookup), folder, single_file=single_file)


def enrich_batch_cells(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                       batch_size: int = batching.BATCH_SIZE, *,
                       input_file: str | None = None, single_file: bool = True) -> DataFrame:
    """Per-batch multi-get from the wide-column store.

    Rows of each state are batched by name, year, gender, number; within a
    batch every matched row is replaced by the last row of its key (n rows
    give n copies of the last), as a multi-get keyed by row key behaves.
    """
    batching.check_batch_size(batch_size)
    folder = output_folder(spark, "enrich_batch_cells", output_dir)
    lookup = C.row_key_lookup(tables.name_cells(spark, tables_dir))
    with workspace.scratch_folder(spark, "batches") as scratch:
        enriched = joins.enrich_last_in_batch(source_rows(spark, tables_dir, input_file), lookup, True, batch_size, scratch)
        return publish_enriched(enriched, folder, single_file=single_file)


def enrich_load_file(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Plain-table lookup: enrich every name-count row from the load file itself,
    using each key's winning row (latest file, then largest number) and
    skipping keys whose winning number is null.  Publishes ``out.avro``."""
    folder = output_folder(spark, "enrich_load_file", output_dir)
    winners = E.latest_load_rows(tables.ref_names(spark, tables_dir))
    lookup = (winners.where(F.col("row_number").isNotNull())
              .select("name", "year", F.col("row_number").alias("ref")))
    return publish_enriched(joins.enrich(source_rows(spark, tables_dir), lookup), folder, single_file=False)


def enrich_batch_cells_last_once(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                                 batch_size: int = batching.BATCH_SIZE) -> DataFrame:
    """Per-batch row-key multi-get whose keys are de-duplicated within a batch:
    a key repeated in a batch yields its last row once.  Together with
    ``enrich_batch_cells`` (n copies of the last row) and the keep-all lookup
    it shows the three repeated-key behaviours on the same store."""
    batching.check_batch_size(batch_size)
    folder = output_folder(spark, "enrich_batch_cells_last_once", output_dir)
    lookup = C.row_key_lookup(tables.name_cells(spark, tables_dir))
    with workspace.scratch_folder(spark, "batches") as scratch:
        enriched = joins.enrich_last_in_batch(source_rows(spark, tables_dir), lookup, False, batch_size, scratch)
        return publish_enriched(enriched, folder, single_file=False)


def _entity_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.keyed_numbers(tables.name_entities(spark, tables_dir))


def non_integer_numbers(entities: DataFrame) -> DataFrame:
    """DistinctNames entities whose rowNumber is not a JSON integer: null, absent or of another type."""
    flat = E.flat_entities(entities)
    return (flat.where((F.col("kind") == E.DISTINCT_NAMES)
                       & F.col("row_number_state").isin("null", "absent", "other"))
            .select("kind", "key", "row_number_state"))


def enrich_entities(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                    batch_size: int = batching.BATCH_SIZE, *,
                    input_file: str | None = None, single_file: bool = True) -> DataFrame:
    """Per-batch entity lookups: a key repeated in a batch yields only its last
    row, since the store de-duplicates the keys of one get.  Entities whose
    rowNumber is not an integer are reported under ``non_integer_numbers``."""
    batching.check_batch_size(batch_size)
    folder = output_folder(spark, "enrich_entities", output_dir)
    entities = tables.name_entities(spark, tables_dir)
    non_integer_numbers(entities).write.parquet(f"{folder}/non_integer_numbers")
    with workspace.scratch_folder(spark, "batches") as scratch:
        enriched = joins.enrich_last_in_batch(source_rows(spark, tables_dir, input_file),
                                              E.keyed_numbers(entities), False, batch_size, scratch)
        return publish_enriched(enriched, folder, single_file=single_file)


def enrich_entities_keep_all(spark: SparkSession, tables_dir: str,
                             output_dir: str | None = None, *,
                             input_file: str | None = None, single_file: bool = True) -> DataFrame:
    """Entity lookups keeping every source row: one row per name-count row whose
    ``name|year`` is the key of a DistinctNames entity with an integer
    rowNumber."""
    folder = output_folder(spark, "enrich_entities_keep_all", output_dir)
    enriched = joins.enrich(source_rows(spark, tables_dir, input_file), _entity_lookup(spark, tables_dir))
    return publish_enriched(enriched, folder, single_file=single_file)


def service_table(spark: SparkSession, tables_dir: str, folder: str) -> str:
    """Materialise what the stand-in lookup service serves: the row-key lookup
    rows of the wide-column store."""
    return service.write_lookup_table(C.row_key_lookup(tables.name_cells(spark, tables_dir)), f"{folder}/service_table")


def enrich_service(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                   batch_size: int = batching.BATCH_SIZE, client_factory=None, *,
                   input_file: str | None = None, single_file: bool = True) -> DataFrame:
    """Enrich by calling a lookup service with at most ``batch_size`` keys a call.

    ``client_factory`` defaults to a stand-in backed by the wide-column
    store.  Rows with a year outside 32 bits are never sent; they are listed
    under ``year_out_of_range``.
    """
    batching.check_batch_size(batch_size)
    folder = output_folder(spark, "enrich_service", output_dir)
    if client_factory is None:
        client_factory = service.TableLookupService(service_table(spark, tables_dir, folder))
    source = source_rows(spark, tables_dir, input_file)
    source.where(year_out_of_range("year")).write.parquet(f"{folder}/year_out_of_range")
    enriched = service.lookup_join_service(service.by_key(source), client_factory, batch_size)
    return publish_enriched(enriched, folder, single_file=single_file, sort_by=())


def enrich_with_counters(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                         preview_rows: int = 20) -> DataFrame:
    """Row-key enrichment with a tap: counts rows entering and leaving the
    lookup while the output is written (observed metrics, no second pass),
    logs a preview of at most ``preview_rows`` rows, and returns the counters
    as one row ``(rows_in, rows_out)``."""
    folder = output_folder(spark, "enrich_with_counters", output_dir)
    lookup = C.row_key_lookup(tables.name_cells(spark, tables_dir))
    # A left join on unique keys keeps every source row once, so one tap sees both counts.
    looked_up, seen = tap.debug_tap(source_rows(spark, tables_dir).join(lookup, joins.KEY, "left"), "lookup",
                                    rows_in=F.count(F.lit(1)), rows_out=F.count("ref"))
    enriched = joins.project_enriched(looked_up.where(F.col("ref").isNotNull()))
    written = publish_enriched(enriched, folder)
    tap.log_preview(written, "enriched row", preview_rows)
    return spark.createDataFrame([(int(seen.get["rows_in"]), int(seen.get["rows_out"]))],
                                 "rows_in bigint, rows_out bigint")


def export_enriched_by_state(spark: SparkSession, tables_dir: str,
                             output_dir: str | None = None) -> DataFrame:
    """Write enriched rows to one folder per state and report each folder.

    Folder names encode the state's bytes in hex, so states that differ only
    in case or blanks, or are empty, still get folders of their own; the
    state itself stays in the data.  A complete export takes the place of the
    earlier one at ``<output>/by_state`` once it is written; the earlier one
    stays as ``<output>/_replaced-<time>``, which readers of the folder skip.
    Returns, per state, rows and ``sum_ref`` read back from the folders.
    """
    folder = output_folder(spark, "export_enriched_by_state", output_dir)
    lookup = C.row_key_lookup(tables.name_cells(spark, tables_dir))
    enriched = joins.enrich(source_rows(spark, tables_dir), lookup)
    final, now = f"{folder}/by_state", f"{time.time_ns():020d}"
    (enriched.withColumn("state_hex", F.concat(F.lit("s"), F.hex(F.col("state"))))
     # Range partitioning keeps each task to a few states (few files per
     # folder) while still splitting a large state over many tasks.
     .repartitionByRange("state_hex", "name", "year")
     .write.partitionBy("state_hex").parquet(f"{folder}/_staging-{now}"))
    if workspace.exists(spark, final):
        workspace.rename(spark, final, f"{folder}/_replaced-{now}")
    workspace.rename(spark, f"{folder}/_staging-{now}", final)
    back = spark.read.schema(tables.ENRICHED_SCHEMA).parquet(final)
    return (back.groupBy("state")
            .agg(F.count("*").alias("rows"),
                 F.sum(F.col("refNumber").cast("decimal(38,0)")).cast("decimal(38,0)").alias("sum_ref")))


# ------------------------------------- expected results, stated as DuckDB SQL

_ENRICHED = "s.state, s.gender, s.year, s.name, s.number"

ENRICH_JOIN_CELLS_SQL = with_ctes(LOOKUP_ROWS_CTES) + f"""
SELECT {_ENRICHED}, l.ref AS refNumber
FROM name_counts s JOIN lookup l ON s.name = l.name AND s.year = l.year
"""

ENRICH_JOIN_CELLS_ESCAPED_SQL = with_ctes(LOOKUP_ROWS_CTES, r"""
escaped AS (
  SELECT array_to_string(list_transform(range(0, octet_length(name_b)), lambda i:
           CASE WHEN substr(hex(name_b), 2 * i + 1, 2) BETWEEN '20' AND '7E'
                     AND substr(hex(name_b), 2 * i + 1, 2) <> '5C'
                THEN chr(CAST('0x' || substr(hex(name_b), 2 * i + 1, 2) AS INTEGER))
                ELSE '\x' || substr(hex(name_b), 2 * i + 1, 2) END), '') AS name,
         year, ref
  FROM lookup)
""") + f"""
SELECT {_ENRICHED}, l.ref AS refNumber
FROM name_counts s JOIN escaped l ON s.name = l.name AND s.year = l.year
"""

ENRICH_KEEP_ALL_SQL = with_ctes(LOOKUP_ROWS_CTES) + f"""
SELECT {_ENRICHED}, k.ref AS refNumber
FROM name_counts s JOIN row_key_lookup k ON s.name = k.name AND s.year = k.year
"""

ENRICH_BATCH_CELLS_SQL = with_ctes(LOOKUP_ROWS_CTES, BATCHES_CTES) + """
SELECT state, gender, year, name, number, refNumber FROM (
  SELECT l.state, l.gender, l.year, l.name, l.number, k.ref AS refNumber, unnest(range(l.n)) AS copy
  FROM last_rows l JOIN row_key_lookup k ON l.name = k.name AND l.year = k.year)
"""

ENRICH_BATCH_CELLS_LAST_ONCE_SQL = with_ctes(LOOKUP_ROWS_CTES, BATCHES_CTES) + """
SELECT l.state, l.gender, l.year, l.name, l.number, k.ref AS refNumber
FROM last_rows l JOIN row_key_lookup k ON l.name = k.name AND l.year = k.year
"""

ENRICH_ENTITIES_SQL = with_ctes(BATCHES_CTES, ENTITY_NUMBERS_CTES) + """
SELECT l.state, l.gender, l.year, l.name, l.number, e.row_number AS refNumber
FROM last_rows l JOIN entity_numbers e ON e.key = l.name || '|' || CAST(l.year AS VARCHAR)
WHERE e.row_number IS NOT NULL
"""

ENRICH_ENTITIES_KEEP_ALL_SQL = with_ctes(ENTITY_NUMBERS_CTES) + f"""
SELECT {_ENRICHED}, e.row_number AS refNumber
FROM name_counts s JOIN entity_numbers e ON e.key = s.name || '|' || CAST(s.year AS VARCHAR)
WHERE e.row_number IS NOT NULL
"""

ENRICH_SERVICE_SQL = with_ctes(LOOKUP_ROWS_CTES) + f"""
SELECT {_ENRICHED}, k.ref AS refNumber
FROM name_counts s JOIN row_key_lookup k ON s.name = k.name AND s.year = k.year
WHERE s.year BETWEEN -2147483648 AND 2147483647
"""

ENRICH_WITH_COUNTERS_SQL = with_ctes(LOOKUP_ROWS_CTES) + """
SELECT (SELECT count(*) FROM name_counts) AS rows_in,
       (SELECT count(*) FROM name_counts s JOIN row_key_lookup k
          ON s.name = k.name AND s.year = k.year) AS rows_out
"""

ENRICH_LOAD_FILE_SQL = with_ctes(LOAD_WINNERS_CTES) + f"""
SELECT {_ENRICHED}, w.row_number AS refNumber
FROM name_counts s JOIN load_winners w ON s.name = w.name AND s.year = w.year
WHERE w.row_number IS NOT NULL
"""

EXPORT_ENRICHED_BY_STATE_SQL = with_ctes(LOOKUP_ROWS_CTES) + """
SELECT s.state, count(*) AS rows, CAST(sum(k.ref) AS DECIMAL(38, 0)) AS sum_ref
FROM name_counts s JOIN row_key_lookup k ON s.name = k.name AND s.year = k.year
GROUP BY s.state
"""
