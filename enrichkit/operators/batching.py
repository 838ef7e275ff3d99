"""Per-state lookup batches and what the lossy lookup modes do with them.

Batches cut each state's rows, in a fixed order, into runs of ``size`` rows;
the last may be shorter.

A ``row_number()`` window would put a whole state into one task and sort every
row.  Batches need less: where the rows of a name, year and gender lie follows
from how many rows come before these values, and most lie within one batch as
a whole.  So :func:`counted_rows` counts rows and adds up the counts; only rows
that share these values across the end of a batch are put in order
(:func:`split_rows`).

:func:`number_within` numbers single rows.  It sorts globally (range
partitioning splits a hot group over many tasks), writes the sorted rows once
to the shared working folder, and adds to each row's index within its
partition the count of the same group's rows in earlier partitions.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..sources import workspace

BATCH_SIZE = 1000
BATCH_GROUP = ("state",)
BATCH_ORDER = ("name", "year", "gender", "number")
# Span tables up to this many rows (a few tens of MB) are broadcast to the
# numbering join; a span table has one row per (partition, group) pair, so it
# stays near the partition count unless there are very many groups.
SPAN_BROADCAST_ROWS = 500_000


def check_batch_size(size: int) -> int:
    if not isinstance(size, int) or isinstance(size, bool) or size < 1:
        raise ValueError(f"batch size must be a positive integer, got {size!r}")
    return size


def number_within(df: DataFrame, by: tuple[str, ...], order: tuple[str, ...],
                  col: str = "position", scratch: str | None = None) -> DataFrame:
    """Add ``col``: 1, 2, ... within each group of ``by`` in ``order``
    (ascending, nulls first, strings by code point).

    Rows equal in all order columns are told apart by their input order,
    which makes the sort total and the numbering deterministic on rerun.
    The sorted copy goes to ``scratch`` (default: a new folder under the
    checkpoint root); the result reads it lazily, so a caller that passes
    ``scratch`` may delete it once everything built on the result is written.
    """
    spark = df.sparkSession
    tie = "_tie"
    sort_cols = [F.col(c).asc_nulls_first() for c in (*by, *order, tie)]
    ranked = (df.withColumn(tie, F.monotonically_increasing_id())
              .orderBy(*sort_cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_idx", F.monotonically_increasing_id()))
    # Written once: partition ids and indices must not change between the
    # two reads below, and the columnar copy lets the spans scan read 3 columns.
    path = scratch or workspace.run_folder(spark, "numbered")
    ranked.write.parquet(path)
    ranked = spark.read.parquet(path)

    spans = ranked.groupBy("_part", *by).agg(F.count("*").alias("_n"), F.min("_idx").alias("_first"))
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # Span columns get names of their own, so the join below never has to
    # tell two copies of one column apart.
    spans = spans.select(F.col("_part").alias("_s_part"), *[F.col(c).alias(f"_s_{c}") for c in by],
                         F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                         "_first")
    if spans.count() <= SPAN_BROADCAST_ROWS:
        spans = F.broadcast(spans)
    cond = [F.col("_part") == F.col("_s_part")] + [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in by]
    joined = ranked.join(spans, cond)
    position = F.col("_before") + F.col("_idx") - F.col("_first") + 1
    return joined.select(*df.columns, position.alias(col))


def _same(columns: list[str]) -> Column:
    """Equality of ``l`` and ``r`` in all ``columns``, nulls equal."""
    return reduce(and_, [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in columns])


def _rows_before(by: list[str], order: list[str]) -> Column:
    """The total ``rows`` of rows before each one within ``by``."""
    earlier = (Window.partitionBy(*by).orderBy(*[F.col(c).asc_nulls_first() for c in order])
               .rowsBetween(Window.unboundedPreceding, -1))
    return F.coalesce(F.sum("rows").over(earlier), F.lit(0))


def counted_rows(df: DataFrame, size: int, path: str, by: tuple[str, ...] = BATCH_GROUP,
                 order: tuple[str, ...] = BATCH_ORDER) -> DataFrame:
    """How many rows share each value of ``by`` and ``order`` but its last column, and where they lie.

    Columns: those, ``rows``, the greatest and total value of the last column
    (``last_<column>``, ``sum_<column>``), the rows before these in the group
    (``start``), and their ``first`` and ``last`` batch.  Rows are counted once;
    the counts go to ``path``.
    """
    spark = df.sparkSession
    *key, value = order
    text = isinstance(df.schema[key[0]].dataType, StringType)
    part = F.substring(key[0], 1, 2) if text else F.col(key[0])  # spreads the rows of a group over tasks
    (df.groupBy(*by, *key)
     .agg(F.count("*").alias("rows"), F.max(value).alias(f"last_{value}"), F.sum(value).alias(f"sum_{value}"))
     .withColumn("_part", part).withColumn("_before", _rows_before([*by, "_part"], key))
     .write.parquet(f"{path}/counts"))
    counts = spark.read.parquet(f"{path}/counts")
    (counts.groupBy(*by, "_part").agg(F.sum("rows").alias("rows")).withColumn("_start", _rows_before([*by], ["_part"]))
     .write.parquet(f"{path}/parts"))
    parts = spark.read.parquet(f"{path}/parts")
    start = F.col("l._before") + F.col("r._start")
    return (counts.alias("l").join(parts.alias("r"), _same([*by, "_part"])).select("l.*", start.alias("start"))
            .withColumn("first", F.expr(f"start div {size}"))
            .withColumn("last", F.expr(f"(start + rows - 1) div {size}")))


def split_rows(df: DataFrame, counts: DataFrame, size: int, on: list[str], value: str, path: str) -> DataFrame:
    """The rows of ``counts`` that lie in several batches: ``df`` counted again with ``batch_id``, equal rows as one.

    The values they share, at most one combination for each batch, are written to ``path``.
    """
    counts.where("first < last").select(*on, F.col("start").alias("_start")).write.parquet(path)
    crossing = df.sparkSession.read.parquet(path)
    order = [value, *[c for c in df.columns if c not in (*on, value)]]
    end, batch = F.col("_begin") + F.col("rows"), F.col("batch_id")
    return (df.alias("l").join(crossing.alias("r"), _same(on)).select("l.*", "_start")
            .groupBy(*on, "_start", *order).agg(F.count("*").alias("rows"))
            .withColumn("_begin", F.col("_start") + _rows_before([*on, "_start"], order))
            .withColumn("batch_id", F.explode(F.expr(f"sequence(_begin div {size}, (_begin + rows - 1) div {size})")))
            .withColumn("rows", F.least(end, (batch + 1) * size) - F.greatest("_begin", batch * size))
            .select(*df.columns, "rows", "batch_id"))


def assign_batches(df: DataFrame, size: int = BATCH_SIZE, by: tuple[str, ...] = BATCH_GROUP,
                   order: tuple[str, ...] = BATCH_ORDER, scratch: str | None = None) -> DataFrame:
    """Add ``batch_id``: 0, 1, ... for each ``size`` rows of a group in ``order``
    (ascending, nulls first, strings by code point; other columns decide ties).
    The last column of ``order`` is a number.  Counts go to ``scratch`` (default: a
    new folder under the checkpoint root), which a caller may delete once the
    result is written."""
    check_batch_size(size)
    path = scratch or workspace.run_folder(df.sparkSession, "batches")
    on = [*by, *order[:-1]]
    counts = counted_rows(df, size, path, by, order)
    whole = (df.alias("l").join(counts.where("first = last").alias("r"), _same(on))
             .select("l.*", F.col("r.first").alias("batch_id")))
    single = F.explode(F.array_repeat(F.lit(1), F.col("rows").cast("int"))).alias("_copy")  # at most size
    split = split_rows(df, counts, size, on, order[-1], f"{path}/crossing").select(*df.columns, "batch_id", single)
    return whole.unionByName(split.drop("_copy"))


def batch_counts(df: DataFrame, size: int = BATCH_SIZE, scratch: str | None = None) -> DataFrame:
    """What each batch holds, without giving each row its batch.

    One or more rows for each state, batch, name, year and gender: ``rows``,
    ``last_number`` and ``sum_number``.
    """
    check_batch_size(size)
    path = scratch or workspace.run_folder(df.sparkSession, "batches")
    df = df.select(*BATCH_GROUP, *BATCH_ORDER)
    on = [*BATCH_GROUP, *BATCH_ORDER[:-1]]
    counts = counted_rows(df, size, path)
    split = split_rows(df, counts, size, on, "number", f"{path}/crossing") \
        .withColumn("last_number", F.col("number")).withColumn("sum_number", F.col("number") * F.col("rows")) \
        .select(*on, "batch_id", "rows", "last_number", "sum_number")
    return counts.where("first = last").withColumn("batch_id", F.col("first")).select(*split.columns).unionByName(split)


def key_groups(df: DataFrame, size: int = BATCH_SIZE, scratch: str | None = None) -> DataFrame:
    """:func:`batch_key_groups` of rows not yet in batches."""
    last = F.max(F.struct("gender", "last_number")).alias("_last")
    return (batch_counts(df, size, scratch).groupBy("state", "batch_id", "name", "year")
            .agg(last, F.sum("rows").alias("rows"), F.sum("sum_number").alias("sum_number"))
            .select("state", "batch_id", "name", "year", F.col("_last.gender").alias("last_gender"), "_last.last_number",
                    "rows", "sum_number"))


def batch_key_groups(batched: DataFrame, by: tuple[str, ...] = BATCH_GROUP,
                     key: tuple[str, ...] = BATCH_ORDER[:2],
                     fields: tuple[str, ...] = BATCH_ORDER[2:]) -> DataFrame:
    """One row per key within a batch: its last row and its size.

    Columns: ``by``, batch_id, ``key``, ``last_<field>`` for each of
    ``fields`` (values of the row with the greatest ``fields``, nulls least), rows, and
    sum_number over the group.  A null key part groups as a value of its own.
    """
    last = F.max(F.struct(*fields)).alias("_last")
    return (batched.groupBy(*by, "batch_id", *key)
            .agg(last, F.count("*").alias("rows"), F.sum("number").alias("sum_number"))
            .select(*by, "batch_id", *key, *[F.col(f"_last.{f}").alias(f"last_{f}") for f in fields],
                    "rows", "sum_number"))


def last_per_key(batched: DataFrame, repeat: bool,
                 by: tuple[str, ...] = BATCH_GROUP) -> DataFrame:
    """Within a batch the last row of a key stands in for the key's rows.

    ``repeat=False``: the last row once.  ``repeat=True``: n copies of the last
    row for a key with n rows (at most the batch size, so bounded).
    Columns: the five record fields.
    """
    groups = batch_key_groups(batched, by)
    out = groups.select(*by, F.col("last_gender").alias("gender"), "year", "name",
                        F.col("last_number").alias("number"), "rows")
    if repeat:
        out = out.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("rows").cast("int"))))
    return out.select(*by, "gender", "year", "name", "number")


def nest_batches(batched: DataFrame, items: tuple[str, ...] = ("gender", "year", "name", "number"),
                 by: tuple[str, ...] = BATCH_GROUP) -> DataFrame:
    """One row per batch with its rows as an array of structs in batch order.

    A batch holds at most the batch size, so each collected array is bounded.
    """
    order = [c for c in BATCH_ORDER if c in items]
    collected = F.array_sort(F.collect_list(F.struct(*order, *[c for c in items if c not in order])))
    strip = F.transform(collected, lambda x: F.struct(*[x[c].alias(c) for c in items]))
    return batched.groupBy(*by, "batch_id").agg(strip.alias("items"))


def flatten_batches(nested: DataFrame, col: str = "items") -> DataFrame:
    """One row per array element (an empty array gives none)."""
    keep = [c for c in nested.columns if c != col]
    return nested.select(*keep, F.inline(col))
