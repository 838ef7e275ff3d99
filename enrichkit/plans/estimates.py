"""Sizing estimates for lookups: distinct keys, heavy names, quantiles and a
sampled match rate.  Sketches (HyperLogLog++, quantile summaries) keep each
aggregate's state small however many rows there are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cells as C, entities as E, joins
from ..sources import tables


def approx_distinct_keys_by_state(spark: SparkSession, tables_dir: str,
                                  rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (name, year) keys per state (HyperLogLog++)."""
    df = tables.name_counts(spark, tables_dir, landed=False)
    key = F.when(F.col("name").isNotNull() & F.col("year").isNotNull(), F.struct("name", "year"))
    return (df.groupBy("state")
            .agg(F.approx_count_distinct(key, rsd).cast("double").alias("distinct_keys")))


def approx_top_names_by_number(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` names with the most births.

    Per-name sums are cheap to compute exactly (partial aggregation shrinks
    each task's rows to one per name before the shuffle), so the totals are
    exact; the top-k keeps ``k`` rows per partition."""
    df = tables.name_counts(spark, tables_dir, landed=False)
    totals = (df.where(F.col("name").isNotNull())
              .groupBy("name").agg(F.sum("number").cast("double").alias("total"))
              .where(F.col("total").isNotNull()))
    best = E.top_k(totals, [F.col("total").desc(), F.col("name").asc()], k)
    return best.select("name", "total")


def approx_number_quantiles_by_year(spark: SparkSession, tables_dir: str,
                                    accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of the name count per birth year
    (rank error at most 1/accuracy of the year's rows)."""
    df = tables.name_counts(spark, tables_dir, landed=False).where(F.col("year").isNotNull())
    q = F.percentile_approx("number", [0.5, 0.9, 0.99], accuracy)
    return (df.groupBy("year")
            .agg(F.count("number").alias("rows"), q.alias("q"))
            .select("year", "rows", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90"),
                    F.col("q")[2].cast("double").alias("p99")))


def approx_match_rate_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                             seed: int = 7) -> DataFrame:
    """Share of rows the wide-column store can enrich, from a Bernoulli sample
    of rows (each row drawn independently with probability ``fraction``)."""
    df = tables.name_counts(spark, tables_dir, landed=False)
    sample = df.sample(withReplacement=False, fraction=fraction, seed=seed)
    flagged = joins.matched_flags(sample.select("name", "year"),
                                  {"hit": C.row_key_lookup(tables.name_cells(spark, tables_dir))})
    return flagged.agg(F.count("*").alias("sampled"),
                       F.try_divide(F.sum(F.col("hit").cast("long")), F.count("*")).alias("rate"))
