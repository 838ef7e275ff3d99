"""The wide-column store as a table of cells.

A dump has one row per cell version: ``(row_key, family, qualifier, ts,
value)``.  Reading a column of a row means taking the value of its newest
version.  A *lookup row* is what a row key yields when its ``cf1`` cells hold
a usable name, year and reference number.

All of this is one shuffle on ``row_key`` with conditional ``max_by``
aggregates; family and qualifier filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import codec, keys

RECORD_FAMILY = "cf1"
RECORD_QUALIFIERS = ("name", "year", "refnumber")


def newest_cells(cells: DataFrame) -> DataFrame:
    """Newest version of every ``(row_key, family, qualifier)``.

    Columns: row_key, family, qualifier, ts (newest), value (at that ts),
    versions (distinct ts).  Repeated identical cell rows count once.
    """
    return (cells.groupBy("row_key", "family", "qualifier")
            .agg(F.max("ts").alias("ts"),
                 F.max_by("value", "ts").alias("value"),
                 F.count_distinct("ts").alias("versions")))


def _newest(qualifier: str) -> Column:
    hit = F.col("qualifier") == qualifier
    return F.max_by(F.when(hit, F.col("value")), F.when(hit, F.col("ts")))


def record_cells(cells: DataFrame, family: str = RECORD_FAMILY,
                 qualifiers: tuple[str, ...] = RECORD_QUALIFIERS,
                 every_row_key: bool = False) -> DataFrame:
    """One row per row key with the newest value of each record qualifier.

    Only cells of ``family`` count.  With ``every_row_key`` row keys that have
    no such cell are kept too (all values null); otherwise the scan is
    filtered to the family and qualifiers.
    """
    if every_row_key:
        cells = cells.withColumn(
            "qualifier", F.when(F.col("family") == family, F.col("qualifier")))
    else:
        cells = cells.where((F.col("family") == family) & F.col("qualifier").isin(*qualifiers))
    return cells.groupBy("row_key").agg(*[_newest(q).alias(q) for q in qualifiers])


def decode_reason(name: Column, year: Column, ref: Column) -> Column:
    """First rule a row key breaks, or null when it yields a lookup row."""
    return (F.when(name.isNull() | (F.length(name) == 0), "name_missing")
            .when(year.isNull() | (F.length(year) == 0), "year_missing")
            .when(F.length(year) < 4, "year_short")
            .when(ref.isNull() | (F.length(ref) == 0), "ref_missing")
            .when(F.length(ref) < 8, "ref_short"))


def decode_errors(cells: DataFrame) -> DataFrame:
    """Row keys that yield no lookup row, with the reason (row_key, reason)."""
    rec = record_cells(cells, every_row_key=True)
    reason = decode_reason(F.col("name"), F.col("year"), F.col("refnumber"))
    return rec.select("row_key", reason.alias("reason")).where(F.col("reason").isNotNull())


def lookup_rows(cells: DataFrame, names: str = "utf8") -> DataFrame:
    """Typed lookup rows: row_key, name, year (int), ref (long), key_agrees.

    ``names="utf8"`` decodes stored names as UTF-8 text; ``"escaped"`` renders
    them byte by byte as printable text, so non-ASCII names come out as
    ``\\xHH`` escapes.  ``key_agrees`` is true when the row key is exactly the
    UTF-8 of ``name|year`` of the decoded values; a row-key lookup can only
    ever find such rows.
    """
    rec = record_cells(cells)
    usable = decode_reason(F.col("name"), F.col("year"), F.col("refnumber")).isNull()
    text = codec.escaped_text("name") if names == "escaped" else codec.utf8_text("name")
    year = codec.be_int32("year")
    agrees = F.col("row_key") == keys.key_bytes(codec.utf8_text("name"), year)
    return rec.where(usable).select(
        "row_key",
        text.alias("name"),
        year.alias("year"),
        codec.be_int64("refnumber").alias("ref"),
        agrees.alias("key_agrees"))


def row_key_lookup(cells: DataFrame) -> DataFrame:
    """What a row-key lookup can find: ``(name, year, ref)`` per key.

    A source row with key ``name|year`` fetches the row key of those UTF-8
    bytes and matches when that row decodes to the same name and year, which
    is exactly a lookup row whose key agrees.  ``(name, year)`` is unique
    here, so joining on it never multiplies source rows.  ``year`` is a long
    so that it joins with source years directly.
    """
    return (lookup_rows(cells).where("key_agrees")
            .select("name", F.col("year").cast("long").alias("year"), "ref"))


def scanned_lookup(cells: DataFrame, names: str = "utf8") -> DataFrame:
    """What a full scan finds: ``(name, year, ref)`` of every lookup row.

    The row key is ignored, so two row keys decoding to one key give two rows.
    """
    return lookup_rows(cells, names).select(
        "name", F.col("year").cast("long").alias("year"), "ref")
