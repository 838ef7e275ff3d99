# Names, numbers and files in these rows are made up for the tests.

import datetime as dt
from collections import Counter
from pathlib import Path

from enrichkit.sources import tables, workspace
from enrichkit.streaming import jobs

ENRICHED = tables.ENRICHED_SCHEMA


def _file_rows(f: int):
    base = dt.datetime(2026, 1, 1, 10 + f)
    rows = [("CA", "F", 1990, "Ana", i, f"land/f{f}", base + dt.timedelta(minutes=i)) for i in range(5)]
    rows.append(("NY", "M", 1991, "Bo", 9, f"land/f{f}", base + dt.timedelta(hours=3, seconds=7)))  # late
    rows.append(rows[0])  # landed twice, identical
    return rows


def _land(spark, folder: str, f: int) -> None:
    spark.createDataFrame(_file_rows(f), tables.LANDED_SCHEMA).coalesce(1) \
        .write.mode("append").parquet(folder)


def test_enrichment_stream_restarts_without_loss_or_repeats(spark, scratch):
    landing, out, chk = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/chk"
    lookup = spark.createDataFrame([("Ana", 1990, 7)], "name string, year long, ref long")
    _land(spark, landing, 0)
    jobs.enrich_with_lookup(spark, landing, lookup, out, chk).awaitTermination()
    _land(spark, landing, 1)
    jobs.enrich_with_lookup(spark, landing, lookup, out, chk).awaitTermination()
    jobs.enrich_with_lookup(spark, landing, lookup, out, chk).awaitTermination()  # nothing new
    got = Counter(map(tuple, jobs.read_appended(spark, out, ENRICHED).collect()))
    expected = Counter((s, g, y, n, num, 7) for f in (0, 1) for s, g, y, n, num, _, _ in _file_rows(f)
                       if n == "Ana")
    assert got == expected


def test_check_streams_match_brute_force(spark, scratch):
    landing = f"{scratch}/landing"
    for f in (0, 1):
        _land(spark, landing, f)
    rows = [r for f in (0, 1) for r in _file_rows(f)]

    jobs.stream_dedup(spark, landing, f"{scratch}/dedup", f"{scratch}/c1").awaitTermination()
    dedup = jobs.read_appended(spark, f"{scratch}/dedup", tables.LANDED_SCHEMA).collect()
    assert sorted(map(tuple, dedup)) == sorted(set(rows))

    jobs.stream_late_rows(spark, landing, f"{scratch}/late", f"{scratch}/c2").awaitTermination()
    late = jobs.read_appended(spark, f"{scratch}/late", tables.schema(
        "src_file string, landed_at timestamp, state string, gender string, year bigint, name string, "
        "number bigint, delay_seconds bigint")).collect()
    assert sorted((r.src_file, r.name, r.delay_seconds) for r in late) == [
        ("land/f0", "Bo", 3 * 3600 + 7), ("land/f1", "Bo", 3 * 3600 + 7)]

    jobs.stream_hourly_counts(spark, landing, f"{scratch}/hourly", f"{scratch}/c3").awaitTermination()
    hourly = jobs.read_latest(spark, f"{scratch}/hourly",
                              tables.schema("state string, window_start timestamp, rows bigint, sum_number bigint"),
                              ["state", "window_start"]).collect()
    expected = Counter()
    for s, _, _, _, num, _, t in rows:
        expected[(s, t.replace(minute=0, second=0))] += 1
    assert {(r.state, r.window_start): r.rows for r in hourly} == dict(expected)


def test_dedup_drops_a_file_delivered_again_in_a_later_batch(spark, scratch):
    landing, out, chk = f"{scratch}/landing", f"{scratch}/dedup", f"{scratch}/chk"
    _land(spark, landing, 0)
    jobs.stream_dedup(spark, landing, out, chk).awaitTermination()
    _land(spark, landing, 0)  # the same file's rows land once more
    _land(spark, landing, 1)
    jobs.stream_dedup(spark, landing, out, chk).awaitTermination()
    got = jobs.read_appended(spark, out, tables.LANDED_SCHEMA).collect()
    assert sorted(map(tuple, got)) == sorted(set(_file_rows(0)) | set(_file_rows(1)))


def test_streamed_upserts_keep_the_later_file_and_apply_each_once(spark, scratch):
    from enrichkit.operators import entities as E
    landing, changes, chk = f"{scratch}/landing", f"{scratch}/changes", f"{scratch}/chk"
    base = spark.createDataFrame([("DistinctNames", "Ana|1990", '{"name": "Ana", "year": 1990, "rowNumber": 1}',
                                   ["rowNumber"]),
                                  ("NameNote", "Ana|1990", '{"note": "kept"}', [])], tables.ENTITY_SCHEMA)
    first = [("Ana", 1990, 5, "loads/a"), ("Bo", 1991, 6, "loads/a")]
    second = [("Ana", 1990, 9, "loads/b")]
    for rows in (first, second):
        spark.createDataFrame(rows, tables.LOAD_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        jobs.stream_entity_upsert(spark, landing, changes, chk).awaitTermination()
    jobs.stream_entity_upsert(spark, landing, changes, chk).awaitTermination()  # nothing new
    store = E.flat_entities(jobs.entity_store_view(spark, changes, base))
    got = {(r.kind, r.key): (r.row_number, r.n_properties) for r in store.collect()}
    assert got == {("DistinctNames", "Ana|1990"): (9, 3), ("DistinctNames", "Bo|1991"): (6, 3),
                   ("NameNote", "Ana|1990"): (None, 1)}


def _spoil(folder: str, keep: str = "") -> int:
    """Overwrite the data files below ``folder`` with text made up for the test, so that reading one fails."""
    paths = [p for p in Path(folder.removeprefix("file:")).rglob("*.parquet") if p.is_file() and not (keep and keep in str(p))]
    for p in paths:
        p.write_text("no Parquet file")
    return len(paths)


def test_late_rows_reads_only_landed_files_that_go_on(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/late"
    start = dt.datetime(2026, 1, 1)
    for wave, (file, hour) in enumerate((("a", 2), ("b", 0), ("a", 0))):
        spark.createDataFrame([("CA", "F", 1990, "Ana", wave, file, start + dt.timedelta(hours=hour))],
                              tables.LANDED_SCHEMA).coalesce(1).write.parquet(f"{landing}/wave={wave}")
        jobs.stream_late_rows(spark, f"{landing}/*", out, f"{scratch}/chk").awaitTermination()
        if file == "b":
            assert _spoil(f"{landing}/wave={wave}") == 1
    assert [(r.number, r.delay_seconds) for r in jobs.read_late_rows(spark, out).collect()] == [(0, 7200)]


def test_a_correction_reads_only_the_buckets_of_its_keys(spark, scratch):
    landing, loads, out, chk = (f"{scratch}/{n}" for n in ("landing", "loads", "out", "chk"))

    def run(source, load):
        spark.createDataFrame([("CA", "F", 1990, n, 1) for n in source], tables.SOURCE_SCHEMA) \
            .write.mode("append").parquet(landing)
        spark.createDataFrame([(n, 1990, v, f) for n, v, f in load], tables.LOAD_SCHEMA) \
            .write.mode("append").parquet(loads)
        jobs.stream_enrich_when_known(spark, landing, loads, out, chk).awaitTermination()

    run(["Ana", "Bo", "Cy", "Di"], [(n, 1, "a") for n in ("Ana", "Bo", "Cy", "Di")])
    bucket = spark.sql("SELECT pmod(xxhash64('Ana', 1990L), 64)").first()[0]
    assert _spoil(f"{out}-rows", f"bucket={bucket}/") and _spoil(f"{out}-numbers", f"bucket={bucket}/")
    run([], [("Ana", 2, "b")])
    got = sorted((r.name, r.refNumber) for r in jobs.read_when_known(spark, out).collect())
    assert got == [("Ana", 2), ("Bo", 1), ("Cy", 1), ("Di", 1)]


def test_many_small_files_make_one_micro_batch(spark, scratch):
    rows = [r for f in range(3) for r in _file_rows(f)]
    spark.createDataFrame(rows, tables.LANDED_SCHEMA).repartition(20).write.parquet(f"{scratch}/landing")
    jobs.stream_dedup(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/c1").awaitTermination()
    assert sorted(map(tuple, jobs.read_appended(spark, f"{scratch}/out", tables.LANDED_SCHEMA).collect())) == sorted(set(rows))
    load = spark.createDataFrame([("Ana", 1990, i, f"loads/{i}") for i in range(4)], tables.LOAD_SCHEMA)
    load.repartition(4, "src_file").write.parquet(f"{scratch}/loads")
    jobs.stream_entity_upsert(spark, f"{scratch}/loads", f"{scratch}/changes", f"{scratch}/c2").awaitTermination()
    for out in ("out", "changes"):
        assert len([p for p in workspace.list_folders(spark, f"{scratch}/{out}") if "/batch=" in p]) == 1


def test_a_caller_may_bound_a_micro_batch_by_files(spark, scratch):
    for f in (0, 1):
        _land(spark, f"{scratch}/landing", f)
    jobs.stream_dedup(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/chk", files_per_trigger=1).awaitTermination()
    assert len([p for p in workspace.list_folders(spark, f"{scratch}/out") if "/batch=" in p]) == 2
