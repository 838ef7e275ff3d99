"""Reports over the wide-column store dump, alone or against other sides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import codec, keys
from ..operators import cells as C, entities as E
from ..operators.quality import year_out_of_range
from ..sources import tables
from .common import output_folder
from .shared_sql import ENTITY_NUMBERS_CTES, LOAD_WINNERS_CTES, LOOKUP_ROWS_CTES, with_ctes


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.name_cells(spark, tables_dir)


def cells_latest_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest value of every cell column of every row key, all families."""
    newest = C.newest_cells(_cells(spark, tables_dir))
    return newest.select(codec.hex_upper("row_key").alias("row_key_hex"), "family", "qualifier",
                         "ts", codec.hex_upper("value").alias("value_hex"), "versions")


def cells_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lookup rows, one per usable row key, with whether the key agrees."""
    rows = C.lookup_rows(_cells(spark, tables_dir))
    return rows.select(codec.hex_upper("row_key").alias("row_key_hex"), "name", "year", "ref",
                       "key_agrees")


def cells_decode_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row keys that cannot serve as lookup rows, with the first failing rule."""
    errors = C.decode_errors(_cells(spark, tables_dir))
    return errors.select(codec.hex_upper("row_key").alias("row_key_hex"), "reason")


def cells_profile_by_qualifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per family and qualifier: distinct cells, row keys, empty cells and value
    lengths.  Repeated identical cell rows count once.

    Nearly all cells are distinct, so a task holds all of its own in memory;
    rebalancing keeps that small however many cells a file packs together."""
    distinct_cells = (_cells(spark, tables_dir)
                      .select("family", "qualifier", "row_key", "ts", F.length("value").alias("len")).hint("rebalance")
                      .groupBy("family", "qualifier", "row_key", "ts")
                      .agg(F.min("len").alias("len")))
    return (distinct_cells.groupBy("family", "qualifier")
            .agg(F.count("*").alias("cells"),
                 F.count_distinct("row_key").alias("row_keys"),
                 F.sum((F.col("len") == 0).cast("long")).alias("empty"),
                 F.min("len").cast("int").alias("min_len"),
                 F.max("len").cast("int").alias("max_len")))


def row_key_mismatch_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup rows whose row key is not the UTF-8 of their own ``name|year``:
    a full scan finds them by their cells, a row-key lookup never does."""
    rows = C.lookup_rows(_cells(spark, tables_dir))
    return rows.where(~F.col("key_agrees")).select(
        codec.hex_upper("row_key").alias("row_key_hex"), "name", "year", "ref")


def stale_cell_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row keys whose ``cf1:refnumber`` has several versions, newest and oldest.

    Values are decoded before the aggregation, so it runs on fixed-width
    columns with hash aggregation and partial aggregation."""
    refs = (_cells(spark, tables_dir)
            .where((F.col("family") == C.RECORD_FAMILY) & (F.col("qualifier") == "refnumber")
                   & (F.length("value") >= 8))
            .select("row_key", "ts", codec.be_int64("value").alias("ref")))
    return (refs.groupBy("row_key")
            .agg(F.count_distinct("ts").alias("versions"),
                 F.max_by("ref", "ts").alias("newest_ref"),
                 F.min_by("ref", "ts").alias("oldest_ref"))
            .where(F.col("versions") >= 2)
            .select(codec.hex_upper("row_key").alias("row_key_hex"), "versions",
                    "newest_ref", "oldest_ref"))


def unused_lookup_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-key lookup rows that no name-count row ever asks for."""
    rows = C.lookup_rows(_cells(spark, tables_dir)).where("key_agrees")
    used = (tables.name_counts(spark, tables_dir, landed=False)
            .select("name", "year").where(F.col("name").isNotNull() & F.col("year").isNotNull())
            .distinct())  # one row per key, so that a hot key can't crowd the anti join
    unused = rows.join(used, (rows["name"] == used["name"])
                       & (rows["year"].cast("long") == used["year"]), "left_anti")
    return unused.select(codec.hex_upper("row_key").alias("row_key_hex"), "name", "year", "ref")


def load_file_cells(load: DataFrame) -> DataFrame:
    """The cells a load file asks for, ``(row_key, family, qualifier, value)``:
    three per key whose winning row has a number and a 32-bit year."""
    winners = E.latest_load_rows(load)
    ok = winners.where(F.col("row_number").isNotNull() & ~year_out_of_range("year"))
    triples = F.array(
        F.struct(F.lit("name").alias("qualifier"), F.col("name").cast("binary").alias("value")),
        F.struct(F.lit("year").alias("qualifier"), codec.int32_bytes("year").alias("value")),
        F.struct(F.lit("refnumber").alias("qualifier"), codec.int64_bytes("row_number").alias("value")))
    return ok.select(keys.key_bytes("name", "year").alias("row_key"), F.lit(C.RECORD_FAMILY).alias("family"),
                     F.inline(triples))


def names_to_cells(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                   version_ts: int | None = None) -> DataFrame:
    """Fill a cell table from the load file: three ``cf1`` cells per key
    (name, year, refnumber) from each key's winning load row.

    Keys whose winner has no number, or whose year does not fit 32 bits, get
    no cells.  The cells are written as a table ``name_cells`` under the
    output folder with version ``version_ts`` (microseconds; default: the
    time of the run).  Returns the cells with bytes shown as hex.
    """
    cells = load_file_cells(tables.ref_names(spark, tables_dir))
    folder = output_folder(spark, "names_to_cells", output_dir)
    ts = F.lit(version_ts) if version_ts is not None else F.unix_micros(F.current_timestamp())
    cells.select("row_key", "family", "qualifier", ts.cast("long").alias("ts"), "value") \
        .write.parquet(f"{folder}/name_cells")
    cells = spark.read.parquet(f"{folder}/name_cells")
    return cells.select(codec.hex_upper("row_key").alias("row_key_hex"), "family", "qualifier",
                        codec.hex_upper("value").alias("value_hex"))


def _cells_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agreeing row key: key text and ref."""
    rows = C.lookup_rows(_cells(spark, tables_dir)).where("key_agrees")
    return rows.select(keys.composite_key("name", "year").alias("key"), F.col("ref").alias("cells_ref"))


def _compare(left: DataFrame, right: DataFrame, lname: str, rname: str,
             only_left: str, only_right: str) -> DataFrame:
    both = left.join(right, "key", "full_outer")
    status = (F.when(F.col(rname).isNull() & F.col("_r").isNull(), only_left)
              .when(F.col(lname).isNull() & F.col("_l").isNull(), only_right)
              .otherwise("differ"))
    return (both.where(~F.col(lname).eqNullSafe(F.col(rname)))
            .select("key", lname, rname, status.alias("status")))


def load_file_vs_cells_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose latest load-file number and wide-column number differ, or
    that exist on one side only (status 'differ', 'load_only', 'cells_only')."""
    load = (E.latest_load_rows(tables.ref_names(spark, tables_dir))
            .where(F.col("row_number").isNotNull())
            .select("key", F.col("row_number").alias("load_ref"), F.lit(1).alias("_l")))
    cells = _cells_side(spark, tables_dir).withColumn("_r", F.lit(1))
    return _compare(load, cells, "load_ref", "cells_ref", "load_only", "cells_only")


def store_consistency_cells_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose wide-column number and entity number differ, or that exist in
    one store only (status 'differ', 'cells_only', 'entities_only')."""
    cells = _cells_side(spark, tables_dir).withColumn("_l", F.lit(1))
    ents = (E.valid_entities(tables.name_entities(spark, tables_dir))
            .select("key", F.col("row_number").alias("entity_ref"), F.lit(1).alias("_r")))
    return _compare(cells, ents, "cells_ref", "entity_ref", "cells_only", "entities_only")


# ------------------------------------- expected results, stated as DuckDB SQL

CELLS_LATEST_VALUES_SQL = """
SELECT hex(row_key) AS row_key_hex, family, qualifier, max(ts) AS ts,
       hex(arg_max(value, ts)) AS value_hex, count(DISTINCT ts) AS versions
FROM name_cells GROUP BY row_key, family, qualifier
"""

CELLS_DECODED_SQL = with_ctes(LOOKUP_ROWS_CTES) + """
SELECT hex(row_key) AS row_key_hex, name, year, ref, key_agrees FROM lookup
"""

CELLS_DECODE_ERRORS_SQL = """
WITH all_keys AS (
  SELECT row_key,
         arg_max(value, ts) FILTER (WHERE family = 'cf1' AND qualifier = 'name') AS n,
         arg_max(value, ts) FILTER (WHERE family = 'cf1' AND qualifier = 'year') AS y,
         arg_max(value, ts) FILTER (WHERE family = 'cf1' AND qualifier = 'refnumber') AS r
  FROM name_cells GROUP BY row_key),
reasons AS (
  SELECT hex(row_key) AS row_key_hex,
         CASE WHEN n IS NULL OR octet_length(n) = 0 THEN 'name_missing'
              WHEN y IS NULL OR octet_length(y) = 0 THEN 'year_missing'
              WHEN octet_length(y) < 4 THEN 'year_short'
              WHEN r IS NULL OR octet_length(r) = 0 THEN 'ref_missing'
              WHEN octet_length(r) < 8 THEN 'ref_short' END AS reason
  FROM all_keys)
SELECT row_key_hex, reason FROM reasons WHERE reason IS NOT NULL
"""

CELLS_PROFILE_BY_QUALIFIER_SQL = """
WITH d AS (SELECT family, qualifier, row_key, ts, min(octet_length(value)) AS len
           FROM name_cells GROUP BY family, qualifier, row_key, ts)
SELECT family, qualifier, count(*) AS cells, count(DISTINCT row_key) AS row_keys,
       CAST(sum(CASE WHEN len = 0 THEN 1 ELSE 0 END) AS BIGINT) AS empty,
       CAST(min(len) AS INTEGER) AS min_len, CAST(max(len) AS INTEGER) AS max_len
FROM d GROUP BY family, qualifier
"""

ROW_KEY_MISMATCH_CELLS_SQL = with_ctes(LOOKUP_ROWS_CTES) + """
SELECT hex(row_key) AS row_key_hex, name, year, ref FROM lookup WHERE NOT key_agrees
"""

STALE_CELL_VERSIONS_SQL = """
WITH refs AS (
  SELECT DISTINCT row_key, ts,
         CAST(CASE WHEN r >= 9223372036854775808 THEN CAST(r AS HUGEINT) - 18446744073709551616
                   ELSE r END AS BIGINT) AS ref
  FROM (SELECT row_key, ts, CAST('0x' || substr(hex(value), 1, 16) AS UBIGINT) AS r
        FROM name_cells
        WHERE family = 'cf1' AND qualifier = 'refnumber' AND octet_length(value) >= 8))
SELECT hex(row_key) AS row_key_hex, count(DISTINCT ts) AS versions,
       arg_max(ref, ts) AS newest_ref, arg_min(ref, ts) AS oldest_ref
FROM refs GROUP BY row_key HAVING count(DISTINCT ts) >= 2
"""

UNUSED_LOOKUP_KEYS_SQL = with_ctes(LOOKUP_ROWS_CTES) + """
SELECT hex(l.row_key) AS row_key_hex, l.name, l.year, l.ref FROM lookup l
WHERE l.key_agrees AND NOT EXISTS (
  SELECT 1 FROM name_counts s WHERE s.name = l.name AND s.year = l.year)
"""

NAMES_TO_CELLS_SQL = with_ctes(LOAD_WINNERS_CTES) + """
, keys AS (SELECT * FROM load_winners
           WHERE row_number IS NOT NULL AND year BETWEEN -2147483648 AND 2147483647)
SELECT hex(encode(key)) AS row_key_hex, 'cf1' AS family, 'name' AS qualifier,
       hex(encode(name)) AS value_hex FROM keys
UNION ALL
SELECT hex(encode(key)), 'cf1', 'year', lpad(hex(year & 4294967295), 8, '0') FROM keys
UNION ALL
SELECT hex(encode(key)), 'cf1', 'refnumber', lpad(hex(row_number), 16, '0') FROM keys
"""

LOAD_FILE_VS_CELLS_DIFF_SQL = with_ctes(LOOKUP_ROWS_CTES, LOAD_WINNERS_CTES) + """
, load_side AS (SELECT key, row_number AS load_ref FROM load_winners WHERE row_number IS NOT NULL),
cells_side AS (SELECT name || '|' || CAST(year AS VARCHAR) AS key, ref AS cells_ref
               FROM lookup WHERE key_agrees)
SELECT coalesce(l.key, c.key) AS key, l.load_ref, c.cells_ref,
       CASE WHEN c.key IS NULL THEN 'load_only' WHEN l.key IS NULL THEN 'cells_only'
            ELSE 'differ' END AS status
FROM load_side l FULL OUTER JOIN cells_side c ON l.key = c.key
WHERE l.load_ref IS DISTINCT FROM c.cells_ref
"""

STORE_CONSISTENCY_CELLS_ENTITIES_SQL = with_ctes(LOOKUP_ROWS_CTES, ENTITY_NUMBERS_CTES) + """
, cells_side AS (SELECT name || '|' || CAST(year AS VARCHAR) AS key, ref AS cells_ref
                 FROM lookup WHERE key_agrees),
ent_side AS (SELECT key, row_number AS entity_ref FROM entity_numbers WHERE row_number IS NOT NULL)
SELECT coalesce(c.key, e.key) AS key, c.cells_ref, e.entity_ref,
       CASE WHEN e.key IS NULL THEN 'cells_only' WHEN c.key IS NULL THEN 'entities_only'
            ELSE 'differ' END AS status
FROM cells_side c FULL OUTER JOIN ent_side e ON c.key = e.key
WHERE c.cells_ref IS DISTINCT FROM e.entity_ref
"""
