"""Jobs that keep lookup numbers, stores and enriched output up to date."""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import codec
from ..operators import cells as C, entities as E, joins, quality, service
from ..sources import avro, entity_store, tables, workspace
from .cell_reports import load_file_cells
from .common import output_folder, publish_enriched
from .entity_jobs import load_entities
from .enrichment import source_rows
from .shared_sql import ENTITY_NUMBERS_CTES, LOAD_WINNERS_CTES, with_ctes

NUMBER_SCHEMA = tables.schema("name string, year bigint, row_number bigint")


def assign_ref_numbers(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the next load file: a new number for every source key without one.

    A key has a number if the load file gives it one above 0.  Keys that a
    load would reject (a null part, a blank name, a year outside 32 bits) get
    none.  New numbers lie above all that the load file holds and may have
    gaps; if 64 bits leave no room there, the job fails.  The rows are written
    as Avro files ``load`` and returned as read from them.
    """
    folder = output_folder(spark, "assign_ref_numbers", output_dir)
    load = tables.ref_names(spark, tables_dir)
    fit = F.col("year").isNotNull() & ~quality.year_out_of_range("year") & (F.trim("name") != "")
    wanted = tables.name_counts(spark, tables_dir, landed=False).where(fit).select(*joins.KEY).distinct()
    new = wanted.join(load.where("row_number > 0").select(*joins.KEY).distinct(), joins.KEY, "left_anti")
    top = load.agg(F.max("row_number")).first()[0] or 0
    numbered = new.withColumn("row_number", F.lit(max(top, 0) + 1) + F.monotonically_increasing_id())
    path = avro.write_avro(numbered, f"{folder}/load", "Load")
    return avro.read_avro(spark, path, NUMBER_SCHEMA, "Load")


def cells_repair_from_load(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Bring the wide-column store in line with the load file by new cell versions.

    Only cells that are missing, or whose newest version holds other bytes,
    get a new version: the time of the run, or one above the newest if that
    lies in the future.  They are written as ``new_cells``, and the store with
    them, all older versions kept, as ``name_cells``.  Returns the new cells.
    """
    folder = output_folder(spark, "cells_repair_from_load", output_dir)
    cells = tables.name_cells(spark, tables_dir)
    recorded = cells.where((F.col("family") == C.RECORD_FAMILY) & F.col("qualifier").isin(*C.RECORD_QUALIFIERS))
    held = C.newest_cells(recorded).select("row_key", "qualifier", F.col("ts").alias("held_ts"),
                                           F.col("value").alias("held"))
    now = F.unix_micros(F.current_timestamp())
    (load_file_cells(tables.ref_names(spark, tables_dir)).join(held, ["row_key", "qualifier"], "left")
     .where(~F.col("value").eqNullSafe(F.col("held")))
     .select("row_key", "family", "qualifier", F.greatest(now, F.col("held_ts") + 1).alias("ts"), "value",
             F.col("held_ts").isNotNull().alias("existed"))
     .write.parquet(f"{folder}/new_cells"))
    new = spark.read.parquet(f"{folder}/new_cells")
    cells.unionByName(new.drop("existed")).write.parquet(f"{folder}/name_cells")
    return new.select(codec.hex_upper("row_key").alias("row_key_hex"), "qualifier",
                      codec.hex_upper("value").alias("value_hex"), "existed", "ts")


def load_and_enrich(spark: SparkSession, tables_dir: str, input_file: str, load_file: str,
                    output_dir: str | None = None, *, single_file: bool = True) -> DataFrame:
    """Load Avro lookup files into the entity store, then enrich Avro name counts from it.

    ``input_file`` and ``load_file`` are paths or globs; ``tables_dir`` holds
    the store before the load.  The loaded store is kept as ``store``
    and the enriched rows as ``out.avro``.
    """
    folder = output_folder(spark, "load_and_enrich", output_dir)
    load_entities(spark, tables_dir, folder, load_file)
    lookup = E.keyed_numbers(entity_store.read(spark, f"{folder}/store"))
    return publish_enriched(joins.enrich(source_rows(spark, tables_dir, input_file), lookup), folder,
                            single_file=single_file)


def refresh_enriched_output(spark: SparkSession, tables_dir: str, earlier: DataFrame,
                            output_dir: str | None = None) -> DataFrame:
    """Bring ``earlier``, an enriched output, up to date with the load file.

    Only rows of keys whose number appeared, changed or vanished are looked up
    again; all others are taken over.  Keys that the load file lacks keep
    their number.  The new output is written as ``enriched`` and leaves the
    earlier one alone.  Returns the affected rows with ``old_ref``,
    ``new_ref`` and ``change``; refreshing the new output again gives none.
    """
    folder = output_folder(spark, "refresh_enriched_output", output_dir)
    old = earlier.groupBy(*joins.KEY).agg(F.max("refNumber").alias("old_ref"))
    new = E.latest_load_rows(tables.ref_names(spark, tables_dir)).select(*joins.KEY, F.col("row_number").alias("new_ref"))
    changed = new.join(old, joins.KEY, "left").where(~F.col("old_ref").eqNullSafe(F.col("new_ref")))
    change = F.when(F.col("old_ref").isNull(), "added").when(F.col("new_ref").isNull(), "removed").otherwise("changed")
    (source_rows(spark, tables_dir).join(changed, joins.KEY)
     .select(*tables.SOURCE_FIELDS, "old_ref", "new_ref", change.alias("change"))
     .write.parquet(f"{folder}/changes"))
    changes = spark.read.parquet(f"{folder}/changes")
    kept = earlier.join(changes.select(*joins.KEY).distinct(), joins.KEY, "left_anti")
    staging = f"{folder}/_staging"
    (kept.select(*tables.ENRICHED_FIELDS)
     .unionByName(joins.project_enriched(changes.where("new_ref is not null"), "new_ref")).write.parquet(staging))
    workspace.rename(spark, staging, f"{folder}/enriched")
    return changes


def folded(name: str | None) -> str | None:
    """A name without accents, A-Z in lower case, outer spaces removed."""
    if name is None:
        return None
    bare = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in bare).strip(" ")


def suggest_key_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load-file names that an unmatched source key may have meant.

    For every source key the load file lacks, lists the names of the same year
    that differ only in accents, letter case of A-Z or outer spaces, with the
    source rows each would rescue.
    """
    service.ship_package()
    fold = F.udf(folded, "string", useArrow=True)
    load = tables.ref_names(spark, tables_dir).where("row_number is not null").select(*joins.KEY).distinct()
    missing = (tables.name_counts(spark, tables_dir, landed=False).dropna(subset=joins.KEY)
               .groupBy(*joins.KEY).agg(F.count("*").alias("rows")).join(load, joins.KEY, "left_anti"))
    known = load.select(F.col("name").alias("suggested_name"), "year", fold("name").alias("folded"))
    return (missing.withColumn("folded", fold("name")).where("folded != ''").join(known, ["folded", "year"])
            .withColumn("suggestions", F.count("*").over(Window.partitionBy(*joins.KEY)))
            .select(*joins.KEY, "suggested_name", "rows", "suggestions"))


# ------------------------------------- expected results, stated as DuckDB SQL

LOAD_AND_ENRICH_SQL = with_ctes(ENTITY_NUMBERS_CTES, LOAD_WINNERS_CTES) + """
, loaded AS (
  SELECT key, row_number FROM load_winners
  UNION ALL
  SELECT key, row_number FROM entity_numbers WHERE key NOT IN (SELECT key FROM load_winners))
SELECT s.state, s.gender, s.year, s.name, s.number, l.row_number AS refNumber
FROM name_counts s JOIN loaded l ON l.key = s.name || '|' || CAST(s.year AS VARCHAR)
WHERE l.row_number IS NOT NULL
"""

REFRESH_ENRICHED_OUTPUT_SQL = with_ctes(ENTITY_NUMBERS_CTES, LOAD_WINNERS_CTES) + """
, numbers AS (
  SELECT s.*, e.row_number AS old_ref,
         CASE WHEN w.key IS NULL THEN e.row_number ELSE w.row_number END AS new_ref
  FROM name_counts s
  LEFT JOIN entity_numbers e ON e.key = s.name || '|' || CAST(s.year AS VARCHAR)
  LEFT JOIN load_winners w ON w.key = s.name || '|' || CAST(s.year AS VARCHAR))
SELECT state, gender, year, name, number, old_ref, new_ref,
       CASE WHEN old_ref IS NULL THEN 'added' WHEN new_ref IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM numbers WHERE old_ref IS DISTINCT FROM new_ref
"""
