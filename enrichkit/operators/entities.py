"""The entity store as a table ``(kind, key, properties, unindexed)``.

``properties`` is a JSON object text, ``unindexed`` lists the properties kept
out of indexes.  The store is written as immutable snapshots: an upsert
produces a new table and never overwrites the one being read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import keys, properties as P

DISTINCT_NAMES = "DistinctNames"
NUMBER_PROPERTY = "rowNumber"


def to_entities(df: DataFrame, kind: str = DISTINCT_NAMES,
                props: dict[str, str] | None = None,
                unindexed: tuple[str, ...] = (NUMBER_PROPERTY,), more: tuple[str, ...] = ()) -> DataFrame:
    """Records to entities keyed by ``name|year``, with the columns ``more``.

    ``props`` maps property names to source columns (default: name, year and
    ``rowNumber`` from ``row_number``).  Null values stay present as JSON
    nulls, so every entity holds exactly these properties.
    """
    props = props or {"name": "name", "year": "year", NUMBER_PROPERTY: "row_number"}
    body = F.struct(*[F.col(src).alias(p) for p, src in props.items()])
    return df.select(
        F.lit(kind).alias("kind"),
        keys.composite_key("name", "year").alias("key"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("properties"),
        F.array(*[F.lit(u) for u in unindexed]).cast("array<string>").alias("unindexed"), *more)


def flat_entities(entities: DataFrame, *more: str) -> DataFrame:
    """Entities with typed properties, and the columns ``more``.

    Columns: kind, key, name (JSON string or null), year and row_number (JSON
    integers or null), row_number_state ('integer', 'null', 'absent',
    'other'), n_properties, n_unindexed, unindexed.
    """
    v = entities.select("*", P.parse_properties("properties").alias("_v"))
    return v.select(
        "kind", "key",
        P.string_prop("_v", "name").alias("name"),
        P.integer_prop("_v", "year").alias("year"),
        P.integer_prop("_v", NUMBER_PROPERTY).alias("row_number"),
        P.prop_state("_v", NUMBER_PROPERTY).alias("row_number_state"),
        P.property_count("properties").alias("n_properties"),
        F.size("unindexed").cast("int").alias("n_unindexed"),
        "unindexed", *more)


def valid_entities(entities: DataFrame, kind: str = DISTINCT_NAMES,
                   number: str = NUMBER_PROPERTY) -> DataFrame:
    """Usable numbers: ``(key, row_number)`` of entities of ``kind`` whose
    ``number`` property is a JSON integer.  Null, absent, text such as
    ``"123"`` or any other type is left out."""
    v = (entities.where(F.col("kind") == kind)
         .select("key", P.parse_properties("properties").alias("_v")))
    return (v.select("key", P.integer_prop("_v", number).alias("row_number"))
            .where(F.col("row_number").isNotNull()))


def keyed_numbers(entities: DataFrame, kind: str = DISTINCT_NAMES) -> DataFrame:
    """Valid numbers addressed by ``(name, year)`` parsed from the entity key.

    Only canonical keys parse, so ``(name, year)`` equality is exactly key
    equality; this lets entity lookups join on the same columns as every
    other lookup side.  Columns: name, year, ref.
    """
    name, year = keys.split_key("key")
    return (valid_entities(entities, kind)
            .select(name.alias("name"), year.alias("year"), F.col("row_number").alias("ref"))
            .where(F.col("year").isNotNull()))


def latest_load_rows(load: DataFrame, *by: str) -> DataFrame:
    """One winning load row per key ``name|year``, and per value of ``by`` if given.

    The row from the greatest ``src_file`` wins, then the greatest
    ``row_number`` with null least: the order of a struct comparison, so a
    single aggregation picks it with partial aggregation before the shuffle.
    Columns: key, name, year, row_number, src_file.
    """
    best = F.max(F.struct("src_file", "row_number", "name", "year")).alias("w")
    return (load.groupBy("name", "year", *by).agg(best)
            .select(keys.composite_key("name", "year").alias("key"),
                    "name", "year", F.col("w.row_number").alias("row_number"),
                    F.col("w.src_file").alias("src_file")))


def upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Store after writing ``incoming`` entities: each replaces the entity of
    the same ``(kind, key)`` whole, others are kept.  ``incoming`` must hold
    one entity per ``(kind, key)``.  Rerunning with the same input gives the
    same store."""
    cols = ["kind", "key", "properties", "unindexed"]
    kept = existing.join(incoming.select("kind", "key"), ["kind", "key"], "left_anti")
    return kept.select(*cols).unionByName(incoming.select(*cols))


def indexed_candidates(flat: DataFrame, kind: str = DISTINCT_NAMES) -> DataFrame:
    """Entities an index on name and year can return: both properties present
    with the right JSON type and neither listed as unindexed."""
    return flat.where(
        (F.col("kind") == kind) & F.col("name").isNotNull() & F.col("year").isNotNull()
        & ~F.array_contains("unindexed", "name") & ~F.array_contains("unindexed", "year"))


def top_k(frame: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """First ``k`` rows by ``order`` with their rank 1..k.

    ``orderBy`` + ``limit`` plans as a distributed top-k (each partition keeps
    its best ``k``); the rank window then runs over those ``k`` rows only.
    """
    best = frame.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
