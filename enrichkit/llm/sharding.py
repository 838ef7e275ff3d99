"""Deal documents into shards of equal row counts, equal texts together.

Groups of equal texts are placed whole, the largest first, each in a shard
that still has room for it.  That takes only how many groups there are of each
size, which is a short list for any corpus.  A group larger than a shard is cut
into pieces that fill shards, or if that would split smaller groups, it fills
the room that they leave.  The other documents fill what is left then.
"""

from __future__ import annotations

import json
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.batching import number_within
from ..sources import workspace

SHARDS = 8
TEXT = ("hash", "text_crc32", "size")


def pack(groups: dict[tuple[bool, int], int], quota: list[int], pieces: bool,
         even: bool) -> tuple[int, dict[tuple[bool, int], list[int]]]:
    """Place ``groups`` in shards of ``quota`` rows.

    ``groups`` counts groups by size, and apart from them (key true) the
    pieces of groups larger than a shard, which get a place only with
    ``pieces``.  Returns the rows of whole groups that no shard had room for,
    and for each key how many go to each shard.  ``even`` fills the emptiest shard
    first, which gives all shards a like mix of sizes; otherwise shards fill up
    in turn, which leaves larger gaps for large groups.
    """
    room, over, placed = list(quota), 0, {}
    for piece, size in sorted(groups, reverse=True):
        left, counts = groups[piece, size], [0] * len(room)
        while left and max(room) >= size and (pieces or not piece):
            k = max(range(len(room)), key=room.__getitem__) if even else next(k for k, r in enumerate(room) if r >= size)
            n = min(room[k] // size, max(1, left // len(room)) if even else left)
            room[k] -= n * size
            counts[k] += n
            left -= n
        placed[piece, size] = counts
        over += 0 if piece else left * size
    return over, placed


def placed_groups(rows: DataFrame, quota: list[int], folder: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` with their ``piece`` of a group, and the shard of each piece (null if none has room).

    ``piece`` is 0 except in groups larger than a shard.
    """
    spark = rows.sparkSession
    rows.groupBy(*TEXT).count().where("count > 1").write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    full = max(1, min(quota))
    large = groups.where(F.col("count") > max(quota))
    cut = F.when(F.col("count") > max(quota), F.lit(full)).otherwise(F.col("count"))
    pieces = (groups.select("*", F.explode(F.sequence(F.lit(0), F.ceil(F.col("count") / cut).cast("int") - 1)).alias("piece"))
              .select(*TEXT, "piece", (F.col("count") > max(quota)).alias("cut"), F.least(cut, F.col("count") - F.col("piece") * cut).alias("rows")))
    pieces = number_within(pieces, ("cut", "rows"), (*TEXT, "piece"), "nth", f"{folder}/pieces")
    sizes = {(r[0], r[1]): r[2] for r in pieces.groupBy("cut", "rows").count().collect()}
    _, placed = min((pack(sizes, quota, first, even) for first in (True, False) for even in (True, False)),
                    key=lambda plan: plan[0])
    # The first groups of a size go to shard 0, the next to shard 1, and so on.
    ends = [{"cut": piece, "rows": size, "ends": list(accumulate(counts))} for (piece, size), counts in placed.items()]
    plan = spark.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(ends)), "array<struct<cut:boolean,rows:bigint,ends:array<bigint>>>")))
    shard = F.size(F.filter("ends", lambda end: end < F.col("nth")))
    pieces = pieces.join(F.broadcast(plan), ["cut", "rows"]) \
        .select(*TEXT, "piece", F.when(shard < len(quota), shard).alias("home"))

    if large.isEmpty():
        return rows.withColumn("piece", F.lit(0)), pieces
    large = F.broadcast(large.select(*TEXT))
    numbered = number_within(rows.join(large, [*TEXT], "left_semi"), TEXT, ("node",), "position", f"{folder}/large")
    inside = F.floor((F.col("position") - 1) / full).cast("int")
    return (rows.join(large, [*TEXT], "left_anti").withColumn("piece", F.lit(0))
            .unionByName(numbered.withColumn("piece", inside).drop("position")), pieces)


def shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``(doc_id, size, text_crc32, law, shard, slot, grown_shard)`` of every document.

    Documents with equal texts share a shard if they fit in one; a group is
    split only if it is larger, or if the groups placed before it leave no
    shard with enough room.  Row counts of the shards are at most one apart
    (law ``rows``); ``slot`` numbers the rows of a shard from 0.  ``size`` is
    the text's UTF-8 bytes plus 1.  Null texts count as empty; repeated rows
    are documents of their own.
    """
    spark = docs.sparkSession
    folder = workspace.run_folder(spark, "sharding")
    text = F.coalesce(F.col("text"), F.lit(""))
    (docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                 F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("hash"),
                 F.monotonically_increasing_id().alias("node"))
     .write.parquet(f"{folder}/documents"))
    rows = spark.read.parquet(f"{folder}/documents")
    total = rows.count()
    quota = [total // shards + (k < total % shards) for k in range(shards)]

    rows, pieces = placed_groups(rows, quota, folder)
    linked = pieces.withColumn("group", F.xxhash64(*TEXT, "piece"))
    group = F.coalesce("group", "node")
    # Whole groups come first in their shard, then groups without a home, then single documents.
    order = F.when(F.col("home").isNotNull(), 0).when(F.col("group").isNotNull(), 1).otherwise(2)
    (rows.join(linked, [*TEXT, "piece"], "left")
     .select("doc_id", "size", "text_crc32", "node", order.alias("order"), group.alias("group"),
             F.coalesce("home", F.pmod(F.xxhash64(group), F.lit(shards)).cast("int")).alias("shard"))
     .write.parquet(f"{folder}/placed"))
    placed = spark.read.parquet(f"{folder}/placed")

    # Each shard keeps its first rows up to the quota; the rest fill the gaps in turn.
    numbered = number_within(placed, ("shard",), ("order", "group", "node"), "position", f"{folder}/numbered")
    held = {r[0]: r[1] for r in placed.groupBy("shard").count().collect()}
    gaps, over, surplus, vacant = [], [], 0, 0
    for k in range(shards):
        over.append(surplus)
        surplus += max(0, held.get(k, 0) - quota[k])
        if held.get(k, 0) < quota[k]:
            gaps.append((vacant, k, held.get(k, 0)))
            vacant += quota[k] - held.get(k, 0)
    quotas, before = (F.array(*map(F.lit, v)) for v in (quota, over))
    own = F.element_at(quotas, F.col("shard") + 1)
    place = F.element_at(before, F.col("shard") + 1) + F.col("position") - own - 1
    free = F.array(*[F.struct(F.lit(v).alias("first"), F.lit(k).alias("shard"), F.lit(s).alias("slot"))
                     for v, k, s in gaps or [(0, 0, 0)]])
    gap = F.element_at(F.filter(free, lambda g: g["first"] <= place), -1)
    filled = F.struct(gap["shard"].alias("shard"), (gap["slot"] + place - gap["first"]).alias("slot"))
    kept = F.struct(F.col("shard"), (F.col("position") - 1).alias("slot"))
    return (numbered.withColumn("spot", F.when(F.col("position") <= own, kept).otherwise(filled))
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "spot.shard", "spot.slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards 0 to 7 for the ``documents`` table."""
    return shard(spark.read.parquet(f"{tables_dir}/documents.parquet"))
