"""The lookup joins.

Every lookup side is reduced to ``(name, year, ref)`` and joined on the two
key columns; :func:`enrich` appends ``ref`` to the five source fields as
``refNumber``.  Joining on ``(name, year)`` rather than on a key string means
each side is shuffled once on the same columns, and keys with a null part
never match (SQL equality).  Catalyst and AQE choose the physical join: a
broadcast hash join when the lookup side is measured small at run time,
otherwise a sort-merge join whose skewed partitions AQE splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import SOURCE_FIELDS
from . import batching

KEY = ["name", "year"]


def project_enriched(joined: DataFrame, value: str = "ref", alias: str = "refNumber") -> DataFrame:
    """The five source fields plus the looked-up number."""
    return joined.select(*SOURCE_FIELDS, F.col(value).alias(alias))


def enrich(source: DataFrame, lookup: DataFrame, on: list[str] = KEY) -> DataFrame:
    """Inner equi-join of source rows with ``(name, year, ref)`` lookup rows.

    A key with m source rows and n lookup rows gives m x n rows; with a
    unique lookup side every source row appears at most once.
    """
    return project_enriched(source.join(lookup, on, "inner"))


def enrich_last_in_batch(source: DataFrame, lookup: DataFrame, repeat: bool,
                         size: int = batching.BATCH_SIZE, scratch: str | None = None) -> DataFrame:
    """Batched lookups that key a per-batch map by the lookup key.

    Within a batch of a state, rows sharing ``(name, year)`` collapse to the
    last one in batch order: ``repeat=True`` keeps n copies of it (one
    result per get), ``repeat=False`` keeps it once (gets de-duplicated).
    The lookup side must be unique per key.  ``scratch`` is passed on to
    :func:`batching.key_groups`.
    """
    # Join once per (batch, key) group, then expand: the join never sees the
    # copies, and each group expands to at most the batch size.
    groups = batching.key_groups(source, size, scratch=scratch).join(lookup, KEY, "inner")
    if repeat:
        groups = groups.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("rows").cast("int"))))
    return groups.select("state", F.col("last_gender").alias("gender"), "year", "name",
                         F.col("last_number").alias("number"), F.col("ref").alias("refNumber"))


DUPLICATES = ("each", "last_repeated", "last_once")


def lookup_join(source: DataFrame, lookup: DataFrame, duplicates: str = "each",
                batch_size: int = batching.BATCH_SIZE, scratch: str | None = None) -> DataFrame:
    """Enrich ``source`` from a ``(name, year, ref)`` lookup side, choosing how
    rows that share a key within a per-state batch are treated:

    * ``"each"`` (default): every source row is kept; batches play no part.
    * ``"last_repeated"``: n rows of a key in a batch become n copies of the
      last one, as a multi-get returning one result per requested key does.
    * ``"last_once"``: they become the last one once, as a multi-get that
      de-duplicates its keys does.
    """
    if duplicates not in DUPLICATES:
        raise ValueError(f"duplicates must be one of {DUPLICATES}, got {duplicates!r}")
    batching.check_batch_size(batch_size)
    if duplicates == "each":
        return enrich(source, lookup)
    return enrich_last_in_batch(source, lookup, duplicates == "last_repeated", batch_size, scratch)


def matched_flags(keys_df: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Mark each row of ``keys_df`` with ``<name> = true`` when ``(name, year)``
    has a row in that unique lookup side (left joins, no row multiplied)."""
    out = keys_df
    for flag, lookup in lookups.items():
        hit = lookup.select(*KEY).distinct().withColumn(flag, F.lit(True))
        out = out.join(hit, KEY, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    return out
