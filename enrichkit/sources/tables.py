"""The four input tables of an enrichment job and their fixed schemas.

* ``name_counts``   - rows to enrich: counts of a given name per state, gender
  and year, with the landed file each row came from.
* ``ref_names``     - the lookup load file: a reference number per name and year.
* ``name_cells``    - a dump of the wide-column store, one row per cell version.
* ``name_entities`` - a snapshot of the entity store, properties as JSON text.

Readers select the needed columns by name, so Parquet scans read only those
columns, and they fail naming any required field a file lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DataType, DoubleType,
                               IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

_TYPES: dict[str, DataType] = {
    "string": StringType(), "bigint": LongType(), "int": IntegerType(), "binary": BinaryType(),
    "timestamp": TimestampType(), "boolean": BooleanType(), "double": DoubleType(),
    "array<string>": ArrayType(StringType()),
}


def extend(base: StructType, ddl: str) -> StructType:
    """A new schema: ``base`` followed by the fields of ``ddl`` (``base`` unchanged)."""
    return StructType(list(base.fields) + list(schema(ddl).fields))


def schema(ddl: str) -> StructType:
    """A flat schema from ``"name type, ..."`` text, without needing a session."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name]))
    return StructType(fields)


SOURCE_SCHEMA = schema(
    "state string, gender string, year bigint, name string, number bigint")
LANDED_SCHEMA = schema(
    "state string, gender string, year bigint, name string, number bigint, "
    "src_file string, landed_at timestamp")
LOAD_SCHEMA = schema("name string, year bigint, row_number bigint, src_file string")
CELL_SCHEMA = schema(
    "row_key binary, family string, qualifier string, ts bigint, value binary")
ENTITY_SCHEMA = schema(
    "kind string, key string, properties string, unindexed array<string>")
ENRICHED_SCHEMA = schema(
    "state string, gender string, year bigint, name string, number bigint, refNumber bigint")

SOURCE_FIELDS = [f.name for f in SOURCE_SCHEMA.fields]
ENRICHED_FIELDS = [f.name for f in ENRICHED_SCHEMA.fields]
#: In this order, neighbouring enriched rows have most in common.
ENRICHED_ORDER = ["name", "year", "gender", "state", "number"]


class MissingFieldError(ValueError):
    """An input lacks a field its record schema requires."""

    def __init__(self, field: str, path: str):
        super().__init__(f"required field '{field}' is missing from {path}")
        self.field = field
        self.path = path


def conform(df: DataFrame, schema: StructType, path: str = "input") -> DataFrame:
    """Select ``schema``'s fields by name, widening types; fail on a missing field."""
    present = set(df.columns)
    for f in schema.fields:
        if f.name not in present:
            raise MissingFieldError(f.name, path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType) -> DataFrame:
    path = table_path(folder, name)
    return conform(spark.read.parquet(path), schema, path)


def name_counts(spark: SparkSession, folder: str, landed: bool = True) -> DataFrame:
    """Landed name-count rows; with ``landed=False`` only the five record fields."""
    return read_table(spark, folder, "name_counts", LANDED_SCHEMA if landed else SOURCE_SCHEMA)


def ref_names(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ref_names", LOAD_SCHEMA)


def name_cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "name_cells", CELL_SCHEMA)


def name_entities(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "name_entities", ENTITY_SCHEMA)
