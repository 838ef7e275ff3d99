# Names, numbers and files in these rows are made up for the tests.

from pyspark.sql import functions as F

from enrichkit.operators import entities as E

ENTITIES = "kind string, key string, properties string, unindexed array<string>"
LOAD = "name string, year long, row_number long, src_file string"


def test_to_entities_keeps_null_numbers_as_present_properties(spark):
    load = spark.createDataFrame([("Alex", 1990, 7, "f1"), ("Bo", 1991, None, "f1")], LOAD)
    flat = E.flat_entities(E.to_entities(load)).orderBy("key").collect()
    assert [(r.kind, r.key, r.row_number, r.row_number_state, r.n_properties, r.unindexed) for r in flat] == [
        ("DistinctNames", "Alex|1990", 7, "integer", 3, ["rowNumber"]),
        ("DistinctNames", "Bo|1991", None, "null", 3, ["rowNumber"])]


def test_valid_entities_need_an_integer_number_and_the_kind(spark):
    rows = [("DistinctNames", "A|1", '{"rowNumber": 1}', ["rowNumber"]),
            ("DistinctNames", "B|1", '{"rowNumber": "2"}', ["rowNumber"]),
            ("DistinctNames", "C|1", '{"rowNumber": null}', ["rowNumber"]),
            ("DistinctNames", "D|1", '{"name": "D"}', []),
            ("NameNote", "E|1", '{"rowNumber": 5}', [])]
    got = E.valid_entities(spark.createDataFrame(rows, ENTITIES)).collect()
    assert [(r.key, r.row_number) for r in got] == [("A|1", 1)]


def test_entities_match_on_their_key_not_their_properties(spark):
    rows = [("DistinctNames", "Alex|1990", '{"name": "ALEX", "year": 1991, "rowNumber": 7}', ["rowNumber"])]
    got = E.keyed_numbers(spark.createDataFrame(rows, ENTITIES)).collect()
    assert [(r.name, r.year, r.ref) for r in got] == [("Alex", 1990, 7)]


def test_latest_load_rows_prefer_later_files_then_larger_numbers(spark):
    load = spark.createDataFrame([("A", 1, 5, "f1"), ("A", 1, 3, "f2"), ("A", 1, None, "f2"),
                                  ("B", 2, None, "f1"), ("B", 2, 4, "f1")], LOAD)
    got = {r.key: r.row_number for r in E.latest_load_rows(load).collect()}
    assert got == {"A|1": 3, "B|2": 4}


def _rows(df):
    return sorted(tuple(r[:3]) for r in df.collect())


def test_upsert_replaces_whole_entities_and_is_idempotent(spark):
    old = spark.createDataFrame([("DistinctNames", "A|1", '{"name": "A", "year": 1, "rowNumber": 1, "legacy": true}', []),
                                 ("NameNote", "A|1", '{"note": "x"}', []),
                                 ("DistinctNames", "B|2", '{"name": "B", "year": 2, "rowNumber": 2}', [])], ENTITIES)
    load = spark.createDataFrame([("A", 1, 10, "f1")], LOAD)
    incoming = E.to_entities(E.latest_load_rows(load))
    once = E.upsert(old, incoming)
    twice = E.upsert(once, incoming)
    assert _rows(once) == _rows(twice)
    flat = {(r.kind, r.key): (r.row_number, r.n_properties) for r in E.flat_entities(once).collect()}
    assert flat == {("DistinctNames", "A|1"): (10, 3), ("NameNote", "A|1"): (None, 1),
                    ("DistinctNames", "B|2"): (2, 3)}


def test_top_k_ranks_in_order(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(50)], "a int, b int")
    got = E.top_k(df, [F.col("a").desc(), F.col("b").asc()], 5).collect()
    assert [(r["rank"], r.a, r.b) for r in got] == [(1, 6, 6), (2, 6, 13), (3, 6, 20), (4, 6, 27), (5, 6, 34)]
