# Entities in these rows are made up for the tests.

import pytest

from enrichkit.sources import entity_store, workspace
from enrichkit.sources.tables import ENTITY_SCHEMA


def entities(spark, **numbers):
    rows = [("DistinctNames", key, f'{{"rowNumber": {n}}}', ["rowNumber"]) for key, n in numbers.items()]
    return spark.createDataFrame(rows, ENTITY_SCHEMA)


def held(store):
    return {r.key: (r.properties, r.version) for r in store.collect()}


def test_an_upsert_rewrites_only_the_buckets_it_touches(spark, scratch):
    first = entity_store.upsert(spark, scratch, entities(spark, a=1), entities(spark, **{f"k{i}": i for i in range(40)}), buckets=8)
    before = entity_store.read(spark, scratch)
    second = entity_store.upsert(spark, scratch, entities(spark, k3=99, new=5))
    moved = {b for b in second["folders"] if second["folders"][b] != first["folders"].get(b)}
    touched = {str(r[0]) for r in entities(spark, k3=99, new=5).select(entity_store.bucket(8)).collect()}
    assert moved == touched and len(second["folders"]) == 8

    store = held(entity_store.read(spark, scratch))
    assert len(store) == 42
    assert store["k3"] == ('{"rowNumber": 99}', 2) and store["a"] == ('{"rowNumber": 1}', 1) and store["k4"][1] == 0
    # A reader that began before the upsert still sees the store of then.
    assert held(before) == held(entity_store.read(spark, scratch, 1)) and held(before)["k3"] == ('{"rowNumber": 3}', 0)


def test_removed_entities_go_and_others_stay(spark, scratch):
    entity_store.upsert(spark, scratch, entities(spark, a=1, b=2, c=3))
    entity_store.upsert(spark, scratch, entities(spark, c=4), removed=entities(spark, a=0, c=0, never=0))
    assert {k: v[0] for k, v in held(entity_store.read(spark, scratch)).items()} \
        == {"b": '{"rowNumber": 2}', "c": '{"rowNumber": 4}'}


def test_an_upsert_that_stops_or_comes_second_changes_nothing(spark, scratch, monkeypatch):
    entity_store.upsert(spark, scratch, entities(spark, a=1))
    old = entity_store.manifest(spark, scratch)
    entity_store.upsert(spark, scratch, entities(spark, a=2))
    monkeypatch.setattr(entity_store, "manifest", lambda *_: old)
    with pytest.raises(FileExistsError):
        entity_store.upsert(spark, scratch, entities(spark, a=3))
    monkeypatch.undo()
    monkeypatch.setattr(workspace, "write_text", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        entity_store.upsert(spark, scratch, entities(spark, a=4))
    assert held(entity_store.read(spark, scratch)) == {"a": ('{"rowNumber": 2}', 2)}
    with pytest.raises(FileNotFoundError):
        entity_store.read(spark, scratch, 9)
