"""Avro record files: typed reads with required-field checks, and writes of
one unsharded file.

Reads use an explicit Avro reader schema whose fields have no defaults, so
Avro's schema resolution fails on any file lacking a field, with a message
naming it, instead of quietly yielding nulls.  Fields are matched by name and
``int`` widens to ``long``.  Globs over many files are read in parallel, and
every file is checked by the task that reads it.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BinaryType, BooleanType, DataType, DoubleType, IntegerType,
                               LongType, StringType, StructType)

from . import workspace

# The data source class; the short name "avro" resolves only when spark-avro
# is registered as a deployment package, the class name always does.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

#: The length of the marker that ends each block of an Avro file.
MARKER_BYTES = 16
COPY_BYTES = 1 << 24

_AVRO_TYPES = {StringType: "string", LongType: "long", IntegerType: "int",
               DoubleType: "double", BooleanType: "boolean", BinaryType: "bytes"}


def _avro_type(dt: DataType) -> str:
    for cls, name in _AVRO_TYPES.items():
        if isinstance(dt, cls):
            return name
    raise TypeError(f"no Avro type for {dt.simpleString()}")


def avro_schema(schema: StructType, record_name: str, namespace: str = "enrichkit") -> str:
    """Avro record schema for a flat struct; nullable fields become unions."""
    fields = []
    for f in schema.fields:
        t = _avro_type(f.dataType)
        fields.append({"name": f.name, "type": ["null", t] if f.nullable else t})
    return json.dumps({"type": "record", "name": record_name, "namespace": namespace,
                       "fields": fields})


def read_avro(spark: SparkSession, path: str | list[str], schema: StructType,
              record_name: str = "Source") -> DataFrame:
    """Read Avro files (paths or globs) as records of ``schema``.

    A file lacking one of the schema's fields fails the read with an error
    naming the field.  Extra fields in the files are ignored.
    """
    paths = [path] if isinstance(path, str) else list(path)
    reader = (spark.read.format(AVRO_FORMAT)
              .option("avroSchema", avro_schema(schema, record_name)))
    return reader.load(paths)


def write_single_avro(df: DataFrame, folder: str, file_name: str = "out.avro",
                      record_name: str = "SourceWithRef", sort_by: Sequence[str] = ()) -> str:
    """Write all rows of ``df`` to the single file ``<folder>/<file_name>``.

    All tasks encode their rows, each sorted by ``sort_by``, and then put them
    into the file side by side (:func:`join_parts`), so no task handles more
    than its part.  That takes a local or shared folder; elsewhere one task
    encodes the file.  The file is made in a staging folder and then renamed,
    so it appears only once complete.  An empty result still gives a readable
    file.
    """
    spark = df.sparkSession
    target = f"{folder.rstrip('/')}/{file_name}"
    if workspace.exists(spark, target):
        raise FileExistsError(target)
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex[:8]}"
    rows = df.sortWithinPartitions(*sort_by) if sort_by else df
    if workspace.is_local(spark, folder):
        parts = workspace.list_files(spark, write_avro(rows, f"{staging}/parts", record_name), ".avro")
        whole = f"{staging}/{file_name}"
        join_parts(spark, parts, whole)
    else:
        whole = _encode_in_one_task(rows, staging, record_name)
    workspace.rename(spark, whole, target)
    workspace.remove_own(spark, staging)
    return target


def join_parts(spark: SparkSession, parts: list[str], target: str) -> None:
    """Join Avro files of one write into the new file ``target``, one task for each.

    An Avro file is a header and blocks of rows, each ending with a random
    marker of 16 bytes that the file has for itself.  So the parts' blocks make
    one file once they follow the first part's header and have its marker.
    """
    paths = [workspace.local_path(part) for part in parts]
    before = [0, *accumulate(workspace.folder_bytes(spark, part) for part in parts)]
    first, target = paths[0], workspace.local_path(target)

    def marker_and_header(file) -> tuple[bytes, int]:
        file.seek(-MARKER_BYTES, os.SEEK_END)
        marker = file.read()
        file.seek(0)
        start = b""
        while marker not in start:
            start += file.read(1 << 16)
        return marker, start.index(marker) + MARKER_BYTES

    def put(number: int) -> None:
        with open(first, "rb") as file:
            marker, header = marker_and_header(file)
        with open(paths[number], "rb") as part, open(os.open(target, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as out:
            own, skipped = marker_and_header(part)
            if skipped != header:
                raise ValueError(f"{paths[number]} has another header than {first}")
            part.seek(header if number else 0)
            out.seek(before[number] - header * max(0, number - 1))
            rest = b""
            while piece := part.read(COPY_BYTES):
                piece = (rest + piece).replace(own, marker)
                rest = piece[1 - MARKER_BYTES:]  # a marker may go on in the next piece
                out.write(piece[:1 - MARKER_BYTES])
            out.write(rest)

    spark.sparkContext.parallelize(range(len(parts)), len(parts)).foreach(put)


def _encode_in_one_task(rows: DataFrame, staging: str, record_name: str) -> str:
    """Write one Avro file below ``staging`` and return its path.

    All tasks write the rows as compressed columns first.  These take a
    fraction of the bytes that the same rows take in a shuffle, above all if
    equal values stand together.
    """
    spark = rows.sparkSession
    with workspace.scratch_folder(spark, "encode") as columns:
        rows.write.option("compression", "zstd").parquet(columns)
        write_avro(spark.read.schema(rows.schema).parquet(columns).coalesce(1), staging, record_name)
    parts = workspace.list_files(spark, staging, ".avro")
    if len(parts) != 1:
        raise RuntimeError(f"expected one Avro part file in {staging}, found {len(parts)}")
    return parts[0]


def write_avro(df: DataFrame, folder: str, record_name: str = "SourceWithRef") -> str:
    """Sharded Avro output, one file per task: the scalable alternative."""
    (df.write.format(AVRO_FORMAT).option("recordName", record_name)
       .option("recordNamespace", "enrichkit").mode("errorifexists").save(folder))
    return folder
