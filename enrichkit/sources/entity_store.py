"""An entity store whose upserts rewrite only what they touch.

Entities lie in hash buckets by ``(kind, key)``.  A manifest names the folder
of each bucket, and every upsert adds a manifest: buckets with changed
entities get new folders, the others keep theirs.  A reader opens one
manifest, so it sees the store before an upsert or after it, never a mix, and
earlier versions stay readable.  Nothing is overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import workspace
from .tables import ENTITY_SCHEMA

BUCKETS = 64
KEY = ["kind", "key"]
#: The version that last wrote an entity; 0 for those the store began with.
VERSION = "version"


def bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64(*KEY), F.lit(buckets)).cast("int")


def manifest(spark: SparkSession, folder: str, version: int | None = None) -> dict:
    """The manifest of a version (default: the newest): ``version``, ``buckets``, and ``folders`` by bucket."""
    files = workspace.list_files(spark, f"{folder}/manifests", ".json")
    if version is not None:
        files = [f for f in files if f.endswith(f"/{version:010d}.json")]
    if not files:
        raise FileNotFoundError(f"no entity store, or not this version of it, in {folder}")
    return json.loads(spark.read.text(files[-1], wholetext=True).first()[0])


def exists(spark: SparkSession, folder: str) -> bool:
    return bool(workspace.list_files(spark, f"{folder}/manifests", ".json"))


def _read(spark: SparkSession, folder: str, folders: list[str]) -> DataFrame:
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in ENTITY_SCHEMA)}, {VERSION} int"
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{folder}/{f}" for f in sorted(folders)])


def read(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """All entities of a version of the store (default: the newest)."""
    return _read(spark, folder, list(manifest(spark, folder, version)["folders"].values()))


def upsert(spark: SparkSession, folder: str, incoming: DataFrame, base: DataFrame | None = None,
           removed: DataFrame | None = None, buckets: int = BUCKETS) -> dict:
    """Write ``incoming`` entities, each in place of the one with its ``(kind, key)``, and return the new manifest.

    ``incoming`` holds one entity per ``(kind, key)``; entities in ``removed`` (kind
    and key) go.  A new store begins with the entities of ``base`` and has
    ``buckets`` buckets, about as many as tasks should rewrite it.  Only touched
    buckets are read and written.  An upsert that is stopped leaves the store
    as it was.  One upsert may run at a time: a second one fails when it
    finds its version taken.
    """
    columns = ENTITY_SCHEMA.fieldNames()
    new = not exists(spark, folder)
    old = {"version": 0, "buckets": buckets, "folders": {}} if new else manifest(spark, folder)
    version, part = old["version"] + 1, bucket(old["buckets"])
    with workspace.scratch_folder(spark, "upsert") as scratch:
        changes = incoming.select(*columns, F.lit(version).alias(VERSION))
        if removed is not None:
            gone = removed.select(*KEY).distinct().join(incoming.select(*KEY), KEY, "left_anti")
            changes = changes.unionByName(gone, allowMissingColumns=True)  # without properties
        changes.write.parquet(scratch)
        changes = spark.read.parquet(scratch)
        if new:
            kept = (spark.createDataFrame([], ENTITY_SCHEMA) if base is None else base).select(*columns, F.lit(0).alias(VERSION))
            touched = set(range(buckets))
        else:
            touched = {r[0] for r in changes.select(part).distinct().collect()}  # at most one for each bucket
            kept = _read(spark, folder, [f for b, f in old["folders"].items() if int(b) in touched])
        run = f"data/{version:010d}-{uuid.uuid4().hex[:8]}"
        (kept.join(changes.select(*KEY), KEY, "left_anti").select(*columns, VERSION)
         .unionByName(changes.where("properties is not null"))
         .withColumn("bucket", part).repartition(old["buckets"], "bucket")
         .write.partitionBy("bucket").parquet(f"{folder}/{run}"))
    written = {f.rstrip("/").rsplit("=", 1)[1]: f"{run}/bucket={f.rstrip('/').rsplit('=', 1)[1]}"
               for f in workspace.list_folders(spark, f"{folder}/{run}")}
    folders = {b: f for b, f in old["folders"].items() if int(b) not in touched} | written
    result = {"version": version, "buckets": old["buckets"], "folders": folders}
    final = f"{folder}/manifests/{version:010d}.json"
    staged = f"{folder}/manifests/_{uuid.uuid4().hex}"  # readers skip names that begin with _
    workspace.write_text(spark, staged, json.dumps(result))
    if workspace.exists(spark, final):
        raise FileExistsError(f"another upsert wrote version {version} of {folder} first")
    workspace.rename(spark, staged, final)
    return result
