"""The composite key ``name|year`` and the ways it is spelled in each store."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "|"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def composite_key(name: Column | str = "name", year: Column | str = "year",
                  sep: str = KEY_SEPARATOR) -> Column:
    """``name|year`` with the year in decimal; null when either part is null.

    No trimming or case folding: the key is compared byte for byte.
    """
    return F.concat(_col(name), F.lit(sep), _col(year).cast("string"))


def key_bytes(name: Column | str = "name", year: Column | str = "year") -> Column:
    """UTF-8 bytes of the composite key: the row key of the wide-column store."""
    return composite_key(name, year).cast("binary")


def split_key(key: Column | str = "key") -> tuple[Column, Column]:
    """Inverse of :func:`composite_key` for canonical keys.

    Returns ``(name, year)``; both are null unless the text after the last
    ``|`` is the canonical decimal spelling of a 64-bit integer, so that
    ``composite_key(name, year) == key`` holds exactly whenever they are set.
    Joining on ``(name, year)`` instead of the key text lets every lookup side
    share one partitioning of the source rows.
    """
    k = _col(key)
    pattern = r"(?s)^(.*)\|(-?[0-9]+)\z"
    year_text = F.regexp_extract(k, pattern, 2)
    parsed = F.when(year_text != "", year_text).try_cast("bigint")
    canonical = parsed.isNotNull() & (parsed.cast("string") == year_text)
    return F.when(canonical, F.regexp_extract(k, pattern, 1)), F.when(canonical, parsed)
