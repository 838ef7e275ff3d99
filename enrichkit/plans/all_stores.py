"""Jobs that ask all lookup stores at once: the wide-column store, the entity store and the load file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ..functions import keys
from ..operators import cells as C, entities as E, joins
from ..sources import avro, tables
from .common import output_folder
from .shared_sql import ENTITY_NUMBERS_CTES, LOAD_WINNERS_CTES, LOOKUP_ROWS_CTES, with_ctes


def load_numbers(load: DataFrame) -> DataFrame:
    """``(name, year, ref)`` of each key's winning load row that has a number."""
    return (E.latest_load_rows(load).where(F.col("row_number").isNotNull())
            .select("name", "year", F.col("row_number").alias("ref")))


#: How each store answers lookups, in the default order of asking.
STORES = {
    "cells": lambda spark, tables_dir: C.row_key_lookup(tables.name_cells(spark, tables_dir)),
    "entities": lambda spark, tables_dir: E.keyed_numbers(tables.name_entities(spark, tables_dir)),
    "load": lambda spark, tables_dir: load_numbers(tables.ref_names(spark, tables_dir)),
}


def enrich_with_fallback(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                         stores: tuple[str, ...] = tuple(STORES)) -> DataFrame:
    """Enrich every name-count row from the first of ``stores`` that has a number for its key.

    ``store`` names the one that answered.  The stores' answers are put together
    first, one for each key, so the rows take part in a single join.  Publishes ``out.avro``.
    """
    unknown = [s for s in stores if s not in STORES]
    if unknown or not stores:
        raise ValueError(f"stores must be some of {', '.join(STORES)}; got {', '.join(unknown) or 'none'}")
    folder = output_folder(spark, "enrich_with_fallback", output_dir)
    answers = [STORES[s](spark, tables_dir).withColumn("place", F.lit(i)).withColumn("store", F.lit(s))
               for i, s in enumerate(stores)]
    first = (reduce(DataFrame.unionByName, answers).groupBy(*joins.KEY)
             .agg(F.min(F.struct("place", "ref", "store")).alias("first")).select(*joins.KEY, "first.ref", "first.store"))
    rows = tables.name_counts(spark, tables_dir, landed=False).join(first, joins.KEY)
    path = avro.write_single_avro(rows.select(*tables.SOURCE_FIELDS, F.col("ref").alias("refNumber"), "store"), folder,
                                  sort_by=tables.ENRICHED_ORDER)
    return avro.read_avro(spark, path, StructType([*tables.ENRICHED_SCHEMA]).add("store", StringType()), "SourceWithRef")


def shared_ref_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reference numbers that stand for several keys across the stores, with the
    number of such keys and of the name-count rows they make ambiguous."""
    key = keys.composite_key("name", "year").alias("key")
    pairs = (tables.ref_names(spark, tables_dir).select(key, F.col("row_number").alias("ref_number"))
             .union(E.valid_entities(tables.name_entities(spark, tables_dir)))
             .union(C.lookup_rows(tables.name_cells(spark, tables_dir)).select(key, "ref"))
             .dropna().distinct())
    rows = tables.name_counts(spark, tables_dir, landed=False).groupBy(key).agg(F.count("*").alias("rows"))
    shared = pairs.groupBy("ref_number").agg(F.count("*").alias("keys")).where("keys > 1")
    return (pairs.join(shared, "ref_number").join(rows, "key", "left").groupBy("ref_number")
            .agg(F.first("keys").alias("keys"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows")))


# ------------------------------------- expected results, stated as DuckDB SQL

ENRICH_WITH_FALLBACK_SQL = with_ctes(LOOKUP_ROWS_CTES, ENTITY_NUMBERS_CTES, LOAD_WINNERS_CTES) + """
SELECT * FROM (
  SELECT s.state, s.gender, s.year, s.name, s.number, coalesce(k.ref, e.row_number, w.row_number) AS refNumber,
         CASE WHEN k.ref IS NOT NULL THEN 'cells' WHEN e.row_number IS NOT NULL THEN 'entities' ELSE 'load' END AS store
  FROM name_counts s
  LEFT JOIN row_key_lookup k ON s.name = k.name AND s.year = k.year
  LEFT JOIN entity_numbers e ON e.key = s.name || '|' || CAST(s.year AS VARCHAR)
  LEFT JOIN load_winners w ON s.name = w.name AND s.year = w.year)
WHERE refNumber IS NOT NULL
"""

SHARED_REF_NUMBERS_SQL = with_ctes(LOOKUP_ROWS_CTES, ENTITY_NUMBERS_CTES) + """
, pairs AS (
  SELECT name || '|' || CAST(year AS VARCHAR) AS key, row_number AS ref_number FROM ref_names WHERE row_number IS NOT NULL
  UNION SELECT key, row_number FROM entity_numbers WHERE row_number IS NOT NULL
  UNION SELECT name || '|' || CAST(year AS VARCHAR), ref FROM lookup),
landed AS (SELECT name || '|' || CAST(year AS VARCHAR) AS key, count(*) AS n FROM name_counts GROUP BY 1)
SELECT ref_number, count(DISTINCT p.key) AS keys, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows
FROM pairs p LEFT JOIN landed l ON p.key = l.key GROUP BY ref_number HAVING count(DISTINCT p.key) > 1
"""
