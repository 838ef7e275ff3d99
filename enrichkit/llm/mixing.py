"""Mix sources to target weights by pivotal dependent rounding.

Every document of a source should appear ``target / source size`` times.  The
whole part is certain; the fraction is rounded so that the words taken hardly
vary.  Two fractional documents are paired and words pass at random from one
to the other until one of them is settled at 0 or 1; each keeps its expected
share, and the pair its total.  Groups of documents are folded this way side
by side, and what each group leaves open goes on to the next level of a tree,
so a source of any size ends with one open document.  A group is folded from
its largest document to its smallest, which leaves a small one open: rounding
the last one then hardly moves the total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources import workspace

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
TOTAL = 1.5
MOST = 2.0
GROUP = 64
#: Documents with more than this share of their source's words are settled before the others.
LARGE = 0.05
EDGE = 1e-9


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL,
            most: float = MOST) -> DataFrame:
    """``(source, source_size, target)``: words to take from every source.

    Sources in code point order, null last, get ``weights`` in turn and share
    ``total`` times all words by weight.  No target exceeds ``most`` times its
    source's words; what is over goes to the others by weight.
    """
    # One row per source from here on.  Sources fill up in the order of their limit per weight.
    every = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(every) - 1) % len(weights) + 1)
    by_limit = Window.orderBy("limit_per_weight", F.col("source").asc_nulls_last())
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    rate = (total * F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) \
        / F.sum("weight").over(after)
    full = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
            .withColumn("limit_per_weight", F.col("limit") / F.col("weight"))
            .withColumn("rate", rate))
    # The first source whose share stays below its limit sets the rate for all after it.
    set_rate = F.min(F.when(F.col("rate") < F.col("limit_per_weight"), F.struct("limit_per_weight", "rate"))) \
        .over(Window.partitionBy())["rate"]
    return full.select("source", "source_size", F.least(
        F.col("limit"), F.coalesce(set_rate * F.col("weight"), F.col("limit"))).alias("target"))


def chance(*columns: Column) -> Column:
    """A number from 0 to 1 that depends on the columns only."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def pivot(state: Column, item: Column) -> Column:
    """Pass words between the open document and the next one until one of the two is settled."""
    open_, taken = state["open"], state["taken"]
    up = F.least((1 - open_["part"]) * open_["size"], item["part"] * item["size"])
    down = F.least(open_["part"] * open_["size"], (1 - item["part"]) * item["size"])
    gain = F.when(chance(open_["unit"], item["unit"]) * (up + down) < down, up).otherwise(-down)
    first, second = open_["part"] + gain / open_["size"], item["part"] - gain / item["size"]
    first_done = (first <= EDGE) | (first >= 1 - EDGE)

    def with_part(which: Column, part: Column) -> Column:
        return F.struct(which["size"].alias("size"), which["unit"].alias("unit"), part.alias("part"))

    settled = F.when(first_done, with_part(open_, first)).otherwise(with_part(item, second))
    return F.struct(
        F.when(first_done, with_part(item, second)).otherwise(with_part(open_, first)).alias("open"),
        F.when(settled["part"] > 0.5, F.concat(taken, F.array(settled["unit"]))).otherwise(taken).alias("taken"))


def round_parts(units: DataFrame, folder: str) -> DataFrame:
    """The ``unit`` values rounded up, of ``(source_key, unit, size, part)`` with parts between 0 and 1.

    Writes each level of the reduction tree below ``folder``; levels shrink
    by a factor of about ``GROUP``.
    """
    spark = units.sparkSession
    taken = None
    level = 0
    while True:
        counts = units.groupBy("source_key").agg(F.ceil(F.count("*") / GROUP).alias("groups"))
        grouped = (units.join(counts, "source_key")
                   .withColumn("group", F.pmod(F.xxhash64("unit", F.lit(level)), "groups"))
                   # Without this, the join's partitioning by source would bring a whole source into one task.
                   .repartition("source_key", "group")
                   .groupBy("source_key", "group", "groups")
                   .agg(F.sort_array(F.collect_list(F.struct("size", "unit", "part")), asc=False).alias("items")))
        start = F.struct(F.col("items")[0].alias("open"), F.array().cast("array<bigint>").alias("taken"))
        folded = F.aggregate(F.slice("items", 2, F.greatest(F.size("items") - 1, F.lit(0))), start, pivot)
        grouped.select("source_key", "groups", folded.alias("state")).write.parquet(f"{folder}/level-{level}")
        done = spark.read.parquet(f"{folder}/level-{level}")
        new = done.select(F.explode("state.taken").alias("unit"))
        taken = new if taken is None else taken.union(new)
        last = done.select("source_key", "groups", "state.open.*")
        single = last.where("groups = 1")
        taken = taken.union(single.where(chance(F.col("unit"), F.lit("last")) < F.col("part")).select("unit"))
        units = last.where("groups > 1").drop("groups")
        if units.isEmpty():
            return taken
        level += 1


def settle(units: DataFrame, folder: str) -> DataFrame:
    """The ``unit`` values rounded up, of ``(source_key, unit, size, part, large)``.

    No small document can make up for the rounding of a very large one, but
    all of them together can: large ones are rounded first, and the words that
    this adds or takes away are spread over the parts of the rest.
    """
    large = units.where("large")
    taken = round_parts(large, f"{folder}/large")
    over = large.join(taken.withColumn("up", F.lit(1.0)), "unit", "left") \
        .groupBy("source_key").agg(F.sum(F.col("size") * (F.coalesce("up", F.lit(0.0)) - F.col("part"))).alias("over"))
    small = units.where("not large")
    shift = small.groupBy("source_key").agg(F.sum("size").alias("room")).join(over, "source_key", "left") \
        .select("source_key", (F.coalesce("over", F.lit(0.0)) / F.col("room")).alias("shift"))
    part = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("part") - F.col("shift")))
    # Written, so that the rounding doesn't build on this join's partitioning by source.
    small.join(shift, "source_key").select("source_key", "unit", "size", part.alias("part")) \
        .write.parquet(f"{folder}/shifted")
    return taken.union(round_parts(units.sparkSession.read.parquet(f"{folder}/shifted"), f"{folder}/small"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL, most: float = MOST) -> DataFrame:
    """``(doc_id, size, source_size, target, taken, copies)`` of every document.

    ``size`` counts words, ``target`` is what its source should give,
    ``copies`` how often the document is taken, ``taken`` the words that
    makes.  A source's taken words differ from its target by less than one
    document.  Null texts have no words and are taken as often as the whole
    part says; null sources are one source.  Repeated rows are documents of
    their own.
    """
    spark = docs.sparkSession
    folder = workspace.run_folder(spark, "mixing")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    docs.select("doc_id", "source", size.alias("size")).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    same = Window.partitionBy("doc_id").orderBy("source", "size")
    shares = targets(sizes, weights, total, most).withColumnRenamed("source", "from")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    (sizes.withColumn("unit", F.xxhash64("doc_id", F.row_number().over(same)))
     .join(shares, F.col("source").eqNullSafe(F.col("from"))).drop("from")
     .withColumn("whole", F.floor(rate + EDGE)).withColumn("part", F.greatest(rate - F.col("whole"), F.lit(0.0)))
     .write.parquet(f"{folder}/shares"))
    shares = spark.read.parquet(f"{folder}/shares")
    open_ = shares.where((F.col("part") > EDGE) & (F.col("size") > 0)) \
        .select(F.xxhash64("source").alias("source_key"), "unit", F.col("size").cast("double").alias("size"), "part",
                (F.col("size") > LARGE * F.col("source_size")).alias("large"))
    more = settle(open_, folder).withColumn("more", F.lit(1))
    copies = (F.col("whole") + F.coalesce("more", F.lit(0))).cast("int")
    return (shares.join(more, "unit", "left").withColumn("copies", copies)
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each text of the ``documents`` table a weighted mix takes."""
    return mix(spark.read.parquet(f"{tables_dir}/documents.parquet"))
