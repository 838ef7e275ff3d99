"""Reports on per-state lookup batches and the lossy repeated-key behaviours."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import batching, cells as C, joins
from ..sources import tables, workspace
from .common import output_folder, publish_table
from .shared_sql import BATCHES_CTES, LOOKUP_ROWS_CTES, with_ctes


def _batch_report(spark: SparkSession, tables_dir: str, job: str, output_dir: str | None, size: int,
                  batches: Callable, report: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Put the rows into ``batches`` (single rows, or what :mod:`batching` counts), write the
    ``report`` on them as a table under the output folder and return that table."""
    batching.check_batch_size(size)
    folder = output_folder(spark, job, output_dir)
    with workspace.scratch_folder(spark, "batches") as scratch:
        rows = tables.name_counts(spark, tables_dir, landed=False)
        return publish_table(report(batches(rows, size, scratch=scratch)), folder)


def state_batches(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                  batch_size: int = batching.BATCH_SIZE) -> DataFrame:
    """Every batch's row count and number total."""
    def report(counts: DataFrame) -> DataFrame:
        return (counts.groupBy("state", "batch_id")
                .agg(F.sum("rows").alias("rows"), F.sum("sum_number").alias("sum_number")))
    return _batch_report(spark, tables_dir, "state_batches", output_dir, batch_size, batching.batch_counts, report)


def state_batches_nested(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                         batch_size: int = batching.BATCH_SIZE) -> DataFrame:
    """Every batch as one row holding its source rows in order."""
    return _batch_report(spark, tables_dir, "state_batches_nested", output_dir, batch_size,
                         batching.assign_batches, batching.nest_batches)


def flatten_state_batches(spark: SparkSession, batches: DataFrame) -> DataFrame:
    """Batches held as lists (``state``, ``items``) turned back into single rows."""
    return batching.flatten_batches(batches.select("state", "items")) \
        .select("state", "gender", "year", "name", "number")


def batch_last_rows(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                    batch_size: int = batching.BATCH_SIZE) -> DataFrame:
    """Per batch and key, the last row and the key's rows."""
    def report(groups: DataFrame) -> DataFrame:
        return groups.select("state", "batch_id", F.col("last_gender").alias("gender"), "year", "name",
                             F.col("last_number").alias("number"), "rows")
    return _batch_report(spark, tables_dir, "batch_last_rows", output_dir, batch_size, batching.key_groups, report)


def repeated_keys_in_batches(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                             batch_size: int = batching.BATCH_SIZE) -> DataFrame:
    """Keys occurring more than once in a batch, with their distinct genders."""
    def report(batched: DataFrame) -> DataFrame:
        return (batched.where(F.col("name").isNotNull() & F.col("year").isNotNull())
                .groupBy("state", "batch_id", "name", "year")
                .agg(F.count("*").alias("rows"), F.count_distinct("gender").alias("genders"))
                .where(F.col("rows") >= 2))
    return _batch_report(spark, tables_dir, "repeated_keys_in_batches", output_dir, batch_size,
                         batching.assign_batches, report)


def lossy_mode_row_diff(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                        batch_size: int = batching.BATCH_SIZE) -> DataFrame:
    """Per state, rows and totals of row-key lookups under the three
    repeated-key behaviours: keep all, n copies of the last row, last once."""
    lookup = C.row_key_lookup(tables.name_cells(spark, tables_dir)).select(*joins.KEY)

    def report(groups: DataFrame) -> DataFrame:
        matched = groups.join(lookup, joins.KEY, "left_semi")
        return (matched.groupBy("state")
                .agg(F.sum("rows").alias("rows_each"),
                     F.sum("sum_number").alias("sum_each"),
                     F.sum(F.col("rows") * F.col("last_number")).alias("sum_last_repeated"),
                     F.count("*").alias("rows_last_once"),
                     F.sum("last_number").alias("sum_last_once")))
    return _batch_report(spark, tables_dir, "lossy_mode_row_diff", output_dir, batch_size, batching.key_groups, report)


# ------------------------------------- expected results, stated as DuckDB SQL

STATE_BATCHES_SQL = with_ctes(BATCHES_CTES) + """
SELECT state, batch_id, count(*) AS rows, sum(number) AS sum_number FROM batched GROUP BY state, batch_id
"""

STATE_BATCHES_NESTED_SQL = with_ctes(BATCHES_CTES) + """
SELECT state, batch_id,
       list({'gender': gender, 'year': year, 'name': name, 'number': number} ORDER BY pos) AS items
FROM batched GROUP BY state, batch_id
"""

BATCH_LAST_ROWS_SQL = with_ctes(BATCHES_CTES) + """
SELECT state, batch_id, gender, year, name, number, n AS rows FROM last_rows
"""

REPEATED_KEYS_IN_BATCHES_SQL = with_ctes(BATCHES_CTES) + """
SELECT state, batch_id, name, year, count(*) AS rows, count(DISTINCT gender) AS genders
FROM batched WHERE name IS NOT NULL AND year IS NOT NULL
GROUP BY state, batch_id, name, year HAVING count(*) >= 2
"""

LOSSY_MODE_ROW_DIFF_SQL = with_ctes(LOOKUP_ROWS_CTES, BATCHES_CTES) + """
, groups AS (
  SELECT b.state, b.batch_id, b.name, b.year, count(*) AS rows, sum(b.number) AS sum_number,
         max(l.number) AS last_number
  FROM batched b JOIN last_rows l
    ON b.state = l.state AND b.batch_id = l.batch_id AND b.name = l.name AND b.year = l.year
  WHERE EXISTS (SELECT 1 FROM row_key_lookup k WHERE k.name = b.name AND k.year = b.year)
  GROUP BY b.state, b.batch_id, b.name, b.year)
SELECT state, CAST(sum(rows) AS BIGINT) AS rows_each, CAST(sum(sum_number) AS BIGINT) AS sum_each,
       CAST(sum(rows * last_number) AS BIGINT) AS sum_last_repeated, count(*) AS rows_last_once,
       CAST(sum(last_number) AS BIGINT) AS sum_last_once
FROM groups GROUP BY state
"""

SERVICE_BATCH_CALLS_SQL = with_ctes(LOOKUP_ROWS_CTES, BATCHES_CTES) + """
SELECT b.state, b.batch_id, count(*) AS keys, count(k.ref) AS hits
FROM batched b LEFT JOIN row_key_lookup k ON b.name = k.name AND b.year = k.year
WHERE b.name IS NOT NULL AND b.year BETWEEN -2147483648 AND 2147483647
GROUP BY b.state, b.batch_id
"""
