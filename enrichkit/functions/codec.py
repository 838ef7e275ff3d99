"""Byte codecs of the wide-column store, as JVM-side column expressions.

Cell values are raw bytes: names are UTF-8 text, years big-endian signed
32-bit integers and reference numbers big-endian signed 64-bit integers.
Longer values are read by their leading bytes; shorter ones decode to null.
Everything here stays inside whole-stage code generation (no Python UDF).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_31 = 2 ** 31
_TWO_32 = 2 ** 32


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hex_upper(b: Column | str) -> Column:
    """Upper-case hex of a binary value ('' for empty bytes)."""
    return F.hex(_col(b))


def be_int32(b: Column | str) -> Column:
    """Leading 4 bytes as a signed big-endian int; null when shorter or null."""
    b = _col(b)
    unsigned = F.conv(F.hex(F.substring(b, 1, 4)), 16, 10).cast("long")
    signed = F.when(unsigned >= _TWO_31, unsigned - _TWO_32).otherwise(unsigned)
    return F.when(F.length(b) >= 4, signed.cast("int"))


def be_int64(b: Column | str) -> Column:
    """Leading 8 bytes as a signed big-endian long; null when shorter or null."""
    b = _col(b)
    # conv with a negative target base reads the 64 bits as two's complement.
    return F.when(F.length(b) >= 8, F.conv(F.hex(F.substring(b, 1, 8)), 16, -10).cast("long"))


def int32_bytes(v: Column | str) -> Column:
    """4-byte big-endian two's-complement encoding of a 32-bit value."""
    return F.unhex(F.lpad(F.hex(_col(v).cast("long").bitwiseAND(F.lit(_TWO_32 - 1))), 8, "0"))


def int64_bytes(v: Column | str) -> Column:
    """8-byte big-endian two's-complement encoding of a 64-bit value."""
    return F.unhex(F.lpad(F.hex(_col(v).cast("long")), 16, "0"))


def utf8_text(b: Column | str) -> Column:
    """Bytes read as UTF-8 text."""
    return _col(b).cast("string")


def escaped_text(b: Column | str) -> Column:
    """Bytes as printable text: bytes 0x20-0x7E other than backslash stay as
    characters, every other byte becomes ``\\x`` and two upper-case hex digits.

    This is how a binary-safe store client renders keys and values, so a
    stored ``José`` reads as ``Jos\\xC3\\xA9``.
    """
    pairs = F.regexp_extract_all(F.hex(_col(b)), F.lit("(..)"), 1)

    def render(h: Column) -> Column:
        # Two-digit upper-case hex sorts like the byte it spells.
        printable = (h >= F.lit("20")) & (h <= F.lit("7E")) & (h != F.lit("5C"))
        return F.when(printable, F.unhex(h).cast("string")).otherwise(F.concat(F.lit("\\x"), h))

    rendered = F.transform(pairs, render)
    return F.when(_col(b).isNotNull(), F.array_join(rendered, ""))
