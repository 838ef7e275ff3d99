# Names, numbers and files in these rows are made up for the tests.

import datetime as dt

import pytest

from enrichkit.functions import keys
from enrichkit.operators import entities as E, quality
from enrichkit.plans import enrichment, runs, source_reports
from enrichkit.sources import avro, tables, workspace
from enrichkit.streaming import jobs

from helpers import spark_rows

NOON = dt.datetime(2026, 1, 1, 12)


def landed(spark, *rows):
    return spark.createDataFrame([("CA", "F", 1990, name, 1, src, NOON + dt.timedelta(minutes=m))
                                  for name, src, m in rows], tables.LANDED_SCHEMA)


def half_written(spark, folder):
    """What a job leaves that stops during its first write: a folder without data."""
    workspace.write_text(spark, f"{folder}/_started", "")


def test_runs_restart_from_a_half_written_log(spark, scratch):
    source = landed(spark, ("Ana", "a", 0), ("Bo", "b", 0), ("Ana", "b", 1))
    lookup = spark.createDataFrame([("Ana", 1990, 7)], "name string, year long, ref long")
    half_written(spark, f"{scratch}/one/progress")
    half_written(spark, f"{scratch}/one/parts/part-left")
    assert runs.resumable_enrich(spark, source, lookup, f"{scratch}/one").count() == 2
    half_written(spark, f"{scratch}/state/processed_files")
    for _ in range(2):
        assert runs.incremental_enrich(spark, source, lookup, f"{scratch}/state", f"{scratch}/out").count() == 2


def test_late_rows_of_a_file_delivered_in_two_parts(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/late"
    for rows in ([("Ana", "a", 120)], [("Bo", "a", 0), ("Cy", "b", 0)]):
        landed(spark, *rows).coalesce(1).write.mode("append").parquet(landing)
        jobs.stream_late_rows(spark, landing, out, f"{scratch}/chk").awaitTermination()
    late = jobs.read_late_rows(spark, out).collect()
    assert [(r.name, r.delay_seconds) for r in late] == [("Ana", 7200)]


def test_streamed_upserts_in_any_order(spark, scratch):
    landing, changes = f"{scratch}/landing", f"{scratch}/changes"
    for row in (("Ana", 1990, 9, "b"), ("Ana", 1990, 5, "b"), ("Ana", 1990, 99, "a")):
        spark.createDataFrame([row], tables.LOAD_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        jobs.stream_entity_upsert(spark, landing, changes, f"{scratch}/chk").awaitTermination()
    store = jobs.entity_store_view(spark, changes, spark.createDataFrame([], tables.ENTITY_SCHEMA))
    assert [r.row_number for r in E.flat_entities(store).collect()] == [9]


def write_tables(spark, folder, names, cells=True):
    rows = [(state, "F", 1990, name, 1) for state, name in names]
    spark.createDataFrame(rows, tables.SOURCE_SCHEMA).write.mode("overwrite").parquet(f"{folder}/name_counts.parquet")
    record = [("name", b"Ana"), ("year", (1990).to_bytes(4)), ("refnumber", (7).to_bytes(8))] if cells else []
    spark.createDataFrame([(b"Ana|1990", "cf1", q, 1, v) for q, v in record], tables.CELL_SCHEMA) \
        .write.mode("overwrite").parquet(f"{folder}/name_cells.parquet")


def test_an_export_drops_states_that_left_the_source(spark, scratch):
    for states in (["CA", "NY"], ["NY"]):
        write_tables(spark, f"{scratch}/tables", [(s, "Ana") for s in states])
        report = enrichment.export_enriched_by_state(spark, f"{scratch}/tables", f"{scratch}/out").collect()
        assert sorted(r.state for r in report) == states
        assert sorted(r.state for r in spark.read.parquet(f"{scratch}/out").collect()) == states


def test_a_run_over_several_files_is_logged_as_one(spark, scratch):
    source = spark.createDataFrame([("CA", "F", 1990, "Ana", i, f"f{i}") for i in range(9)], "state string, gender string, "
                                   "year long, name string, number long, src_file string").repartition(5)
    lookup = spark.createDataFrame([("Ana", 1990, 7)], "name string, year long, ref long")
    for _ in range(2):
        assert runs.incremental_enrich(spark, source, lookup, f"{scratch}/state", f"{scratch}/out").count() == 9
    assert len(workspace.list_files(spark, f"{scratch}/state/processed_files", ".parquet")) == 1


@pytest.mark.parametrize("cells, matched", [(True, 1), (False, 0)])
def test_counters_count_every_row_even_if_nothing_matches(spark, scratch, cells, matched):
    write_tables(spark, scratch, [("CA", "Ana"), ("CA", "Bo")], cells)
    assert [tuple(r) for r in enrichment.enrich_with_counters(spark, scratch).collect()] == [(2, matched)]


def test_a_final_newline_is_part_of_the_value(spark):
    key = spark.createDataFrame([("Ana|1990\n",)], "key string").select(*keys.split_key("key")).first()
    assert tuple(key) == (None, None)
    dirty = quality.dirty_values(spark.createDataFrame([("CA\n", "F")], "state string, gender string"))
    assert [r.value for r in dirty.collect()] == ["CA\n"]


def test_instants_an_hour_apart_stay_two_when_the_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.range(2).selectExpr("timestamp_micros((1762061400 + id * 3600) * 1000000) AS t")
        assert quality.column_profile(rows, ["t"]).first()["distinct_values"] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_avro_input_sharded_output_and_an_input_option(spark, scratch):
    write_tables(spark, f"{scratch}/tables", [("CA", "Ana"), ("CA", "Bo")])
    rows = tables.name_counts(spark, f"{scratch}/tables", landed=False)
    avro.write_avro(rows, f"{scratch}/landed")
    want = spark_rows(enrichment.enrich_join_cells(spark, f"{scratch}/tables"))
    for more in ([], ["--sharded"]):
        got = runs.enrich_entry(spark, "/nowhere", [f"--input={scratch}/tables", "--operation=join",
                                                    f"--input-file={scratch}/landed/*.avro", *more])
        assert spark_rows(got) == want
    avro.write_avro(rows.drop("number"), f"{scratch}/short")
    with pytest.raises(Exception, match="number"):
        enrichment.enrich_join_cells(spark, f"{scratch}/tables", input_file=f"{scratch}/short/*.avro").collect()


def test_an_unknown_client_fails_before_anything_is_read():
    with pytest.raises(SystemExit):
        runs.parse_options(["--client", "no_such_module:client"])


def test_scratch_copies_go_even_if_a_job_fails(spark):
    with pytest.raises(ZeroDivisionError):
        with workspace.scratch_folder(spark, "failing") as path:
            spark.range(1).write.parquet(path)
            1 / 0
    assert not workspace.exists(spark, path)


def test_skew_report_needs_a_task(spark, scratch):
    with pytest.raises(ValueError):
        source_reports.lookup_key_skew_report(spark, scratch, tasks=0)
