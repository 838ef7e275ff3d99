# Names, numbers and files in these rows are made up for the tests.

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from enrichkit.operators import batching, joins

SOURCE = "state string, gender string, year long, name string, number long"


def _key(r):
    return (r.state, r.position, r.name, r.year, r.gender, r.number)


def test_numbering_matches_a_window_on_a_skewed_group(spark):
    rnd = random.Random(3)
    # One hot state holds most rows; names repeat so order ties are common.
    rows = [(rnd.choice(["CA"] * 8 + ["NY", "TX", " ca", ""]), rnd.choice(["F", "M", None]),
             rnd.choice([1990, 1991, None]), rnd.choice(["Ana", "Bo", "ana ", None, "Zoë"]),
             rnd.choice([1, 2, 3, None])) for _ in range(3000)]
    df = spark.createDataFrame(rows, SOURCE).repartition(7)
    got = batching.number_within(df, ("state",), batching.BATCH_ORDER)
    w = Window.partitionBy("state").orderBy(*[F.col(c).asc_nulls_first() for c in batching.BATCH_ORDER])
    expected = df.withColumn("position", F.row_number().over(w))
    # Tied rows may swap positions, so compare each position's sort key.
    assert sorted(map(_key, got.collect())) == sorted(map(_key, expected.collect()))


def test_batches_of_one_state_are_full_but_the_last(spark):
    df = spark.createDataFrame([("CA", "F", 1990, f"n{i:05d}", i) for i in range(2500)], SOURCE)
    sizes = (batching.assign_batches(df, 1000).groupBy("batch_id").count().orderBy("batch_id").collect())
    assert [(r.batch_id, r["count"]) for r in sizes] == [(0, 1000), (1, 1000), (2, 500)]


@pytest.mark.parametrize("size", [1, 7, 1000, 5000])
def test_batches_equal_a_numbered_window(spark, size):
    rnd = random.Random(4)
    # One name and year holds a third of the rows, one row is repeated very often, and any column may be null.
    rows = [(rnd.choice(["CA"] * 5 + ["NY", "", None]), rnd.choice(["F", "M", None]), rnd.choice([1990, 1991, None]),
             rnd.choice(["Ana", "An", "Anna", "ana ", None, "Zoë", "", "𐐷"]), rnd.choice([1, 2, 3, None])) for _ in range(2000)]
    rows += [("CA", "F", 1990, "Hot", rnd.randint(0, 90)) for _ in range(1000)] + [("CA", "M", 1990, "Hot", 5)] * 900
    df = spark.createDataFrame([(*r, i % 3) for i, r in enumerate(rows)], SOURCE + ", more int").repartition(7)
    w = Window.partitionBy("state").orderBy(*[F.col(c).asc_nulls_first() for c in (*batching.BATCH_ORDER, "more")])
    expected = df.withColumn("batch_id", F.floor((F.row_number().over(w) - 1) / size))
    assert Counter(batching.assign_batches(df, size).collect()) == Counter(expected.collect())
    assert Counter(batching.key_groups(df, size).collect()) == Counter(batching.batch_key_groups(expected).collect())


@pytest.mark.parametrize("size", [0, -1, 1.5])
def test_batch_size_below_one_is_an_error(spark, size):
    with pytest.raises(ValueError):
        batching.check_batch_size(size)


# The hand-worked repeated-key case: the lookup side holds Alex|1990 -> 7.
ROWS = [("CA", "F", 1990, "Alex", 10), ("CA", "M", 1990, "Alex", 20),
        ("NY", "F", 1990, "Alex", 5), ("CA", "F", 1991, "Bo", 1)]


def _lookup(spark):
    return spark.createDataFrame([("Alex", 1990, 7), ("Zed", 2000, 9)], "name string, year long, ref long")


def _enriched(df):
    return sorted((r.state, r.gender, r.number, r.refNumber) for r in df.collect())


def test_repeated_keys_under_each_behaviour(spark):
    src = spark.createDataFrame(ROWS, SOURCE)
    each = _enriched(joins.enrich(src, _lookup(spark)))
    assert each == [("CA", "F", 10, 7), ("CA", "M", 20, 7), ("NY", "F", 5, 7)]
    repeated = _enriched(joins.enrich_last_in_batch(src, _lookup(spark), True, 1000))
    assert repeated == [("CA", "M", 20, 7), ("CA", "M", 20, 7), ("NY", "F", 5, 7)]
    once = _enriched(joins.enrich_last_in_batch(src, _lookup(spark), False, 1000))
    assert once == [("CA", "M", 20, 7), ("NY", "F", 5, 7)]
    for repeat in (True, False):
        assert _enriched(joins.enrich_last_in_batch(src, _lookup(spark), repeat, 1)) == each


def test_last_per_key_once_or_repeated(spark):
    batched = batching.assign_batches(spark.createDataFrame(ROWS, SOURCE), 1000)
    once = sorted(map(tuple, batching.last_per_key(batched, repeat=False).collect()), key=repr)
    assert once == sorted([("CA", "M", 1990, "Alex", 20), ("NY", "F", 1990, "Alex", 5),
                           ("CA", "F", 1991, "Bo", 1)], key=repr)
    repeated = sorted(map(tuple, batching.last_per_key(batched, repeat=True).collect()), key=repr)
    assert repeated == sorted([("CA", "M", 1990, "Alex", 20)] * 2 + [("NY", "F", 1990, "Alex", 5),
                                                                    ("CA", "F", 1991, "Bo", 1)], key=repr)


def test_lookup_join_names_the_three_behaviours(spark):
    src = spark.createDataFrame(ROWS, SOURCE)
    for mode, expected in (("each", 3), ("last_repeated", 3), ("last_once", 2)):
        assert joins.lookup_join(src, _lookup(spark), mode).count() == expected
    with pytest.raises(ValueError):
        joins.lookup_join(src, _lookup(spark), "first")


def test_flattening_undoes_nesting(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["CA", "NY"]), rnd.choice(["F", None]), rnd.choice([1990, None]),
             rnd.choice(["Ana", "Bo", None]), rnd.randint(0, 3)) for _ in range(700)]
    df = spark.createDataFrame(rows, SOURCE)
    nested = batching.nest_batches(batching.assign_batches(df, 64))
    assert nested.agg(F.max(F.size("items"))).first()[0] <= 64
    flat = batching.flatten_batches(nested).select("state", "gender", "year", "name", "number")
    assert sorted(map(tuple, flat.collect()), key=repr) == sorted(rows, key=repr)
