"""Typed access to entity properties stored as JSON object text.

An entity store tells a property that is absent from one that is present but
null, and keeps the JSON type of each value.  Parsing the text into a VARIANT
keeps both distinctions, so a string ``"123"`` is never mistaken for the
integer ``123``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type names reported by schema_of_variant for the JSON types we test for.
VARIANT_INTEGER = "BIGINT"
VARIANT_STRING = "STRING"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_properties(text: Column | str = "properties") -> Column:
    """JSON text to VARIANT; malformed text gives null instead of failing."""
    return F.try_parse_json(_col(text))


def prop(variant: Column | str, name: str) -> Column:
    """The raw VARIANT of one top-level property (SQL null when absent)."""
    return F.variant_get(_col(variant), f"$.{name}", "variant")


def variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def integer_prop(variant: Column | str, name: str) -> Column:
    """The property as a long when it is a JSON integer, else null."""
    v = prop(variant, name)
    return F.when(variant_type(v) == VARIANT_INTEGER, v.cast("long"))


def string_prop(variant: Column | str, name: str) -> Column:
    """The property as text when it is a JSON string, else null."""
    v = prop(variant, name)
    return F.when(variant_type(v) == VARIANT_STRING, v.cast("string"))


def prop_state(variant: Column | str, name: str) -> Column:
    """'absent', 'null', 'integer' or 'other' for one property."""
    v = prop(variant, name)
    return (F.when(v.isNull(), "absent")
            .when(F.is_variant_null(v), "null")
            .when(variant_type(v) == VARIANT_INTEGER, "integer")
            .otherwise("other"))


def property_count(text: Column | str = "properties") -> Column:
    """Number of top-level properties of a JSON object text."""
    return F.size(F.json_object_keys(_col(text))).cast("int")
