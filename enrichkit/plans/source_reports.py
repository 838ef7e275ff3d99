"""Reports over the landed name-count rows, alone or against the stores.

Reports that compare source keys with a lookup side first aggregate the
source by its key (partial aggregation before the shuffle), so the join
moves one row per key and group instead of every landed row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import cells as C, entities as E, joins, quality
from ..sources import avro, tables
from ..sources.tables import SOURCE_SCHEMA
from .common import output_folder
from .shared_sql import ENTITY_NUMBERS_CTES, LOOKUP_ROWS_CTES, with_ctes


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.name_counts(spark, tables_dir)


def _record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.name_counts(spark, tables_dir, landed=False)


def read_name_counts_avro(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Landed name-count Avro files (paths or globs) as five-field records.

    Fields resolve by name, 32-bit integers widen to 64 bits, extra fields are
    ignored, and a file lacking a field fails the read naming it.
    """
    return avro.read_avro(spark, path, SOURCE_SCHEMA, "Source")


def profile_name_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, nulls and distinct non-null values of every landed column."""
    df = _landed(spark, tables_dir)
    return quality.column_profile(df, df.columns)


def dirty_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-canonical (and null) state and gender values with their counts."""
    return quality.dirty_values(_record(spark, tables_dir))


def source_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows landed more than once, identical in all seven columns."""
    return quality.exact_duplicates(_landed(spark, tables_dir))


def year_overflow_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose year cannot be sent to a 32-bit service or stored in a cell."""
    return _record(spark, tables_dir).where(quality.year_out_of_range("year"))


def validate_name_counts(spark: SparkSession, tables_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Split rows into those fit for the non-null output record and a
    quarantine with the first failing rule.  The two parts are written as
    separate tables (``valid`` and ``quarantine``) from one pass over a
    written copy of the checked rows, which is returned."""
    base = output_folder(spark, "validate_name_counts", output_dir)
    checked = quality.with_verdict(_record(spark, tables_dir), quality.source_rules())
    checked.select(*tables.SOURCE_FIELDS, "valid", "reason").write.parquet(f"{base}/checked")
    out = spark.read.parquet(f"{base}/checked")
    out.where("valid").select(*tables.SOURCE_FIELDS).write.parquet(f"{base}/valid")
    out.where(~F.col("valid")).write.parquet(f"{base}/quarantine")
    return out


def lookup_key_skew_report(spark: SparkSession, tables_dir: str, tasks: int = 1000) -> DataFrame:
    """Per lookup key, its rows, its share of all rows, and over how many of
    ``tasks`` join tasks to spread it so that none gets more than its part."""
    if tasks < 1:
        raise ValueError("tasks must be at least 1")
    rows = tables.name_counts(spark, tables_dir, landed=False)
    per_key = rows.groupBy("name", "year").agg(F.count("*").alias("rows"))
    total = max(rows.count(), 1)
    return (per_key.where(F.col("name").isNotNull() & F.col("year").isNotNull())
            .select("name", "year", "rows", (F.col("rows") / total).alias("share"),
                    F.expr(f"(rows * {tasks} + {total - 1}) div {total}").alias("splits")))


LOOKUP_KEY_SKEW_REPORT_SQL = """
SELECT name, year, count(*) AS rows, count(*) / (SELECT count(*) FROM name_counts) AS share,
       (count(*) * 1000 + (SELECT count(*) FROM name_counts) - 1) // (SELECT count(*) FROM name_counts) AS splits
FROM name_counts WHERE name IS NOT NULL AND year IS NOT NULL GROUP BY name, year
"""


def top_source_keys(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` name and year keys with the most rows, and their states."""
    counts = (_record(spark, tables_dir)
              .where(F.col("name").isNotNull() & F.col("year").isNotNull())
              .groupBy("name", "year")
              .agg(F.count("*").alias("rows"), F.count_distinct("state").alias("states")))
    order = [F.col("rows").desc(), F.col("name").asc(), F.col("year").asc()]
    return E.top_k(counts, order, k).select("rank", "name", "year", "rows", "states")


def _key_weights(source: DataFrame, *group: str) -> DataFrame:
    """Rows, number sum and whether any number is set, per group and key."""
    return (source.groupBy(*group, "name", "year")
            .agg(F.count("*").alias("rows"), F.sum("number").alias("sum_number")))


def unmatched_source_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys the wide-column store cannot enrich, with rows and total number."""
    weights = _key_weights(_record(spark, tables_dir)
                           .where(F.col("name").isNotNull() & F.col("year").isNotNull()))
    lookup = C.row_key_lookup(tables.name_cells(spark, tables_dir))
    return (weights.join(lookup, joins.KEY, "left_anti")
            .select("name", "year", "rows", F.col("sum_number").alias("total_number")))


def match_rate_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: rows, rows the wide-column store and the entity store can
    enrich, and the wide-column match rate."""
    weights = _key_weights(_record(spark, tables_dir), "state")
    flagged = joins.matched_flags(weights, {
        "in_cells": C.row_key_lookup(tables.name_cells(spark, tables_dir)),
        "in_entities": E.keyed_numbers(tables.name_entities(spark, tables_dir)),
    })
    out = (flagged.groupBy("state")
           .agg(F.sum("rows").alias("rows"),
                F.sum(F.when(F.col("in_cells"), F.col("rows")).otherwise(0)).alias("matched_cells"),
                F.sum(F.when(F.col("in_entities"), F.col("rows")).otherwise(0)).alias("matched_entities")))
    return out.withColumn("rate_cells", F.col("matched_cells") / F.col("rows"))


def enrichment_summary_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per birth year: rows and totals, and how much of each the wide-column
    store enriches."""
    weights = _key_weights(_record(spark, tables_dir).where(F.col("year").isNotNull()))
    flagged = joins.matched_flags(weights, {"hit": C.row_key_lookup(tables.name_cells(spark, tables_dir))})
    return (flagged.groupBy("year")
            .agg(F.sum("rows").alias("rows"),
                 F.sum(F.when(F.col("hit"), F.col("rows")).otherwise(0)).alias("matched"),
                 F.sum("sum_number").alias("sum_number"),
                 F.sum(F.when(F.col("hit"), F.col("sum_number"))).alias("matched_number")))


def name_ranks_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names ranked by births within year and gender over all states, with the rank
    of the year before.  Equal births share a rank; rows with a null are left out.

    Ranks come from the distinct totals, which are far fewer than the names.
    """
    births = (_record(spark, tables_dir).dropna(subset=["gender", "year", "name", "number"])
              .groupBy("year", "gender", "name").agg(F.sum(F.col("number").cast("decimal(38,0)")).alias("births")))
    more = Window.partitionBy("year", "gender").orderBy(F.desc("births")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (births.groupBy("year", "gender", "births").agg(F.count("*").alias("names"))
             .withColumn("rank", F.coalesce(F.sum("names").over(more), F.lit(0)) + 1).drop("names"))
    before = Window.partitionBy("gender", "name").orderBy("year")
    follows = F.lag("year").over(before) == F.try_subtract(F.col("year"), F.lit(1))
    return (births.join(ranks, ["year", "gender", "births"])
            .select("year", "gender", "name", births["births"].cast("decimal(38,0)").alias("births"), "rank",
                    F.when(follows, F.lag("rank").over(before)).alias("previous_rank")))


def escaped_name_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source keys that match the store with names decoded as UTF-8 but whose
    escaped rendering differs (a backslash or a character outside
    U+0020..U+007E), so an escaping reader would miss them."""
    weights = (_record(spark, tables_dir)
               .where(F.col("name").isNotNull() & F.col("year").isNotNull())
               .where(F.col("name").rlike(r"[^\x20-\x7E]|\\"))
               .groupBy("name", "year").agg(F.count("*").alias("rows")))
    lookup = C.scanned_lookup(tables.name_cells(spark, tables_dir)).select(*joins.KEY)
    return weights.join(lookup, joins.KEY, "left_semi").select("name", "year", "rows")


# ------------------------------------- expected results, stated as DuckDB SQL

READ_NAME_COUNTS_AVRO_SQL = "SELECT state, gender, year, name, number FROM name_counts"

PROFILE_NAME_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(*) AS rows, count(*) - count({c}) AS nulls,
               count(DISTINCT {c}) AS distinct_values FROM name_counts"""
    for c in ("state", "gender", "year", "name", "number", "src_file", "landed_at"))

DIRTY_VALUE_REPORT_SQL = """
SELECT 'state' AS "column", state AS value, count(*) AS rows FROM name_counts
WHERE state IS NULL OR NOT regexp_full_match(state, '[A-Z]{2}') GROUP BY state
UNION ALL
SELECT 'gender', gender, count(*) FROM name_counts
WHERE gender IS NULL OR gender NOT IN ('F', 'M') GROUP BY gender
"""

SOURCE_EXACT_DUPLICATES_SQL = """
SELECT state, gender, year, name, number, src_file, landed_at, count(*) AS copies
FROM name_counts GROUP BY ALL HAVING count(*) >= 2
"""

YEAR_OVERFLOW_ROWS_SQL = """
SELECT state, gender, year, name, number FROM name_counts
WHERE year IS NOT NULL AND year NOT BETWEEN -2147483648 AND 2147483647
"""

VALIDATE_NAME_COUNTS_SQL = """
SELECT state, gender, year, name, number, reason IS NULL AS valid, reason FROM (
  SELECT *, CASE WHEN state IS NULL OR gender IS NULL OR year IS NULL OR name IS NULL
                      OR number IS NULL THEN 'null_field'
                 WHEN trim(name) = '' THEN 'empty_name'
                 WHEN year NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad_year' END AS reason
  FROM name_counts)
"""

TOP_SOURCE_KEYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, name, year) AS INTEGER) AS rank,
       name, year, rows, states
FROM (SELECT name, year, count(*) AS rows, count(DISTINCT state) AS states FROM name_counts
      WHERE name IS NOT NULL AND year IS NOT NULL GROUP BY name, year)
ORDER BY rank LIMIT 100
"""

UNMATCHED_SOURCE_KEYS_SQL = with_ctes(LOOKUP_ROWS_CTES) + """
SELECT s.name, s.year, count(*) AS rows, sum(s.number) AS total_number
FROM name_counts s
WHERE s.name IS NOT NULL AND s.year IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM row_key_lookup k WHERE k.name = s.name AND k.year = s.year)
GROUP BY s.name, s.year
"""

MATCH_RATE_BY_STATE_SQL = with_ctes(LOOKUP_ROWS_CTES, ENTITY_NUMBERS_CTES) + """
SELECT state, count(*) AS rows, count(k.ref) AS matched_cells, count(e.row_number) AS matched_entities,
       count(k.ref) / count(*) AS rate_cells
FROM name_counts s
LEFT JOIN row_key_lookup k ON s.name = k.name AND s.year = k.year
LEFT JOIN (SELECT * FROM entity_numbers WHERE row_number IS NOT NULL) e
       ON e.key = s.name || '|' || CAST(s.year AS VARCHAR)
GROUP BY state
"""

ENRICHMENT_SUMMARY_BY_YEAR_SQL = with_ctes(LOOKUP_ROWS_CTES) + """
SELECT s.year, count(*) AS rows, count(k.ref) AS matched, sum(s.number) AS sum_number,
       sum(CASE WHEN k.ref IS NOT NULL THEN s.number END) AS matched_number
FROM name_counts s LEFT JOIN row_key_lookup k ON s.name = k.name AND s.year = k.year
WHERE s.year IS NOT NULL GROUP BY s.year
"""

ESCAPED_NAME_MISMATCH_SQL = with_ctes(LOOKUP_ROWS_CTES) + r"""
SELECT s.name, s.year, count(*) AS rows FROM name_counts s
WHERE s.name IS NOT NULL AND s.year IS NOT NULL
  AND regexp_matches(s.name, '[^\x20-\x7E]|\\')
  AND EXISTS (SELECT 1 FROM lookup l WHERE l.name = s.name AND l.year = s.year)
GROUP BY s.name, s.year
"""

NAME_RANKS_BY_YEAR_SQL = """
WITH ranked AS (
  SELECT year, gender, name, CAST(sum(number) AS DECIMAL(38, 0)) AS births,
         rank() OVER (PARTITION BY year, gender ORDER BY sum(number) DESC) AS rank
  FROM name_counts WHERE gender IS NOT NULL AND year IS NOT NULL AND name IS NOT NULL AND number IS NOT NULL
  GROUP BY year, gender, name)
SELECT r.*, b.rank AS previous_rank
FROM ranked r LEFT JOIN ranked b ON b.year = r.year - 1 AND b.gender = r.gender AND b.name = r.name
"""
