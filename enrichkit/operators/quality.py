"""Data-quality rules and profiles for landed rows and load files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .service import INT32_MAX, INT32_MIN


def year_out_of_range(year: Column | str = "year") -> Column:
    """Year set but outside the signed 32-bit range of cells and the service."""
    y = F.col(year) if isinstance(year, str) else year
    return y.isNotNull() & ~y.between(INT32_MIN, INT32_MAX)


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition holds, else null."""
    out = None
    for name, cond in rules:
        out = F.when(cond, name) if out is None else out.when(cond, name)
    return out


def any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def source_rules() -> list[tuple[str, Column]]:
    """Rules a landed row must pass to fit the non-null output record."""
    return [
        ("null_field", any_null(["state", "gender", "year", "name", "number"])),
        ("empty_name", F.trim(F.col("name")) == ""),
        ("bad_year", year_out_of_range("year")),
    ]


def load_rules() -> list[tuple[str, Column]]:
    """Rules a load-file row must pass before it is loaded."""
    return [
        ("null_field", any_null(["name", "year", "row_number"])),
        ("empty_name", F.trim(F.col("name")) == ""),
        ("bad_year", year_out_of_range("year")),
        ("bad_number", F.col("row_number") <= 0),
    ]


def with_verdict(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Add ``valid`` and ``reason`` (the first failing rule, null when valid)."""
    return (df.withColumn("reason", first_failure(rules))
              .withColumn("valid", F.col("reason").isNull()))


def canonical_state(c: Column) -> Column:
    return c.rlike(r"^[A-Z]{2}\z")


def canonical_gender(c: Column) -> Column:
    return c.isin("F", "M")


def dirty_values(df: DataFrame) -> DataFrame:
    """Non-canonical or null state and gender values with their row counts.

    Both columns are unpivoted into one ``(column, value)`` stream so a single
    aggregation (partial counts before the shuffle) covers them.
    """
    checks = {"state": canonical_state, "gender": canonical_gender}
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"),
                               F.coalesce(ok(F.col(c)), F.lit(False)).alias("ok"))
                      for c, ok in checks.items()])
    cells = df.select(F.inline(pairs))
    return (cells.where(~F.col("ok")).groupBy("column", "value")
            .agg(F.count("*").alias("rows")))


def column_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: rows, nulls and distinct non-null values (exact).

    Columns are unpivoted to ``(column, value-as-text)`` so one shuffle counts
    all of them; text keeps distinctness exact for strings and numbers, and
    timestamps count as microseconds, which no change of the clock repeats.
    """
    instants = {c for c, kind in df.dtypes if kind == "timestamp"}
    pairs = F.array(*[F.struct(F.lit(c).alias("column"),
                               (F.unix_micros(c) if c in instants else F.col(c)).cast("string").alias("value"))
                      for c in columns])
    cells = df.select(F.inline(pairs))
    per_value = cells.groupBy("column", "value").agg(F.count("*").alias("n"))
    return (per_value.groupBy("column")
            .agg(F.sum("n").alias("rows"),
                 F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
                 F.count("value").alias("distinct_values")))


def exact_duplicates(df: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (nulls equal), with ``copies``.

    Nearly all rows are distinct, so a task holds all of its own in memory;
    rebalancing keeps that small however many rows a file packs together.
    """
    cols = df.columns
    return (df.hint("rebalance").groupBy(*cols).agg(F.count("*").alias("copies"))
            .where(F.col("copies") >= 2))
