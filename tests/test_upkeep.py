# Names, numbers and cells in these rows are made up for the tests.

import os
from collections import Counter

import duckdb
import pytest

from enrichkit.operators import cells as C
from enrichkit.plans import enrichment, upkeep
from enrichkit.sources import avro, tables
from enrichkit.streaming import jobs
from helpers import TABLES, assert_same, spark_rows


@pytest.fixture(scope="module", params=["sf0.001", "small"])
def folder(request, spark, data_dir, tmp_path_factory):
    """The given tables, and a few rows with nulls, accents, corrections and a vanished number."""
    if request.param != "small":
        return f"{data_dir}/{request.param}"
    path = str(tmp_path_factory.mktemp("tables"))
    names = [("Ana", 1990), ("Ana", 1990), ("JOSÉ ", 1990), ("José", 1991), (None, 1990), ("Bo", None), ("  ", 1990),
             ("Bo", 1 << 40), ("Zoe", 1990), ("Kim", 1990), ("́", 1990), ("Lee", 1990), ("Øle", 1990)]
    source = [("CA", None, y, n, i, "f", None) for i, (n, y) in enumerate(names)]
    load = [("Ana", 1990, 5, "a"), ("Ana", 1990, 4, "b"), ("Jose", 1990, 6, "a"), ("jose", 1990, 7, "a"), ("Jose", 1990, 6, "a"),
            ("Kim", 1990, None, "b"), ("Kim", 1990, 8, "a"), ("Lee", 1990, 0, "a"), ("øle", 1990, 9, "a"), ("Bo", 1 << 40, 10, "a")]
    store = [("DistinctNames", f"{n}|1990", '{"rowNumber": %s}' % v, []) for n, v in
             (("Ana", 5), ("Kim", 8), ("Zoe", 3), ("Lee", '"0"'))]
    cells = [(b"Ana|1990", "cf1", "name", 1, b"Ana"), (b"Ana|1990", "cf1", "refnumber", 1 << 60, bytes(8)),
             (b"Ana|1990", "cf2", "year", 5, bytes(4))]
    for name, rows, schema in (("name_counts", source, tables.LANDED_SCHEMA), ("ref_names", load, tables.LOAD_SCHEMA),
                               ("name_entities", store, tables.ENTITY_SCHEMA), ("name_cells", cells, tables.CELL_SCHEMA)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


def sql_tables(folder):
    con = duckdb.connect()
    for name in TABLES:
        path = f"{folder}/{name}.parquet"
        files = f"{path}/*.parquet" if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return con


def test_every_key_without_a_number_gets_one(spark, folder, scratch):
    got = upkeep.assign_ref_numbers(spark, folder, scratch)
    rows = got.collect()
    want = sql_tables(folder).execute("""
        SELECT DISTINCT name, year FROM name_counts s
        WHERE trim(name) <> '' AND year BETWEEN -2147483648 AND 2147483647 AND NOT EXISTS (
          SELECT 1 FROM ref_names r WHERE r.name = s.name AND r.year = s.year AND r.row_number > 0)""").fetchall()
    assert Counter((r.name, r.year) for r in rows) == Counter(want)
    used = {n for n, in sql_tables(folder).execute("SELECT row_number FROM ref_names").fetchall()}
    numbers = {r.row_number for r in rows}
    assert len(numbers) == len(rows) and min(numbers) > 0 and not numbers & used
    assert spark_rows(avro.read_avro(spark, f"{scratch}/load", upkeep.NUMBER_SCHEMA)) == spark_rows(got)


def test_repaired_cells_hold_what_the_load_file_says(spark, folder, scratch):
    new = upkeep.cells_repair_from_load(spark, folder, scratch).collect()
    assert new and len({(r.row_key_hex, r.qualifier) for r in new}) == len(new)
    before, after = tables.name_cells(spark, folder), spark.read.parquet(f"{scratch}/name_cells")
    assert after.count() == before.count() + len(new)
    newest = {(r.row_key.hex().upper(), r.qualifier): (r.ts, r.value.hex().upper())
              for r in C.newest_cells(after.where("family = 'cf1'")).collect()}
    held = {(r.row_key.hex().upper(), r.qualifier) for r in before.where("family = 'cf1'").collect()}
    assert all(newest[r.row_key_hex, r.qualifier] == (r.ts, r.value_hex) for r in new)
    assert all(r.existed == ((r.row_key_hex, r.qualifier) in held) for r in new)
    wanted = upkeep.load_file_cells(tables.ref_names(spark, folder)).collect()
    assert all(newest[r.row_key.hex().upper(), r.qualifier][1] == r.value.hex().upper() for r in wanted)


def test_load_and_enrich_from_avro(spark, folder, scratch):
    avro.write_avro(tables.name_counts(spark, folder, landed=False).repartition(3), f"{scratch}/counts")
    avro.write_avro(tables.ref_names(spark, folder).repartition(3), f"{scratch}/loads")
    got = upkeep.load_and_enrich(spark, folder, f"{scratch}/counts/*.avro", f"{scratch}/loads/*.avro", f"{scratch}/out")
    assert_same(got, sql_tables(folder), upkeep.LOAD_AND_ENRICH_SQL)


def test_refresh_equals_a_new_enrichment(spark, folder, scratch):
    earlier = enrichment.enrich_entities_keep_all(spark, folder, f"{scratch}/earlier")
    got = upkeep.refresh_enriched_output(spark, folder, earlier, f"{scratch}/first")
    assert_same(got, sql_tables(folder), upkeep.REFRESH_ENRICHED_OUTPUT_SQL)
    fresh = spark.read.parquet(f"{scratch}/first/enriched")
    assert_same(fresh, sql_tables(folder), upkeep.LOAD_AND_ENRICH_SQL)
    assert upkeep.refresh_enriched_output(spark, folder, fresh, f"{scratch}/second").isEmpty()


def test_suggested_names_fold_to_the_source_name(spark, folder):
    got = Counter(tuple(r) for r in upkeep.suggest_key_repairs(spark, folder).collect())
    con = sql_tables(folder)
    known = con.execute("SELECT DISTINCT name, year FROM ref_names WHERE row_number IS NOT NULL").fetchall()
    by_fold = {}
    for name, year in known:
        by_fold.setdefault((upkeep.folded(name), year), []).append(name)
    want = Counter()
    for name, year, n in con.execute("SELECT name, year, count(*) FROM name_counts "
                                     "WHERE name IS NOT NULL AND year IS NOT NULL GROUP BY ALL").fetchall():
        found = by_fold.get((upkeep.folded(name), year), []) if (name, year) not in known and upkeep.folded(name) else []
        want.update((name, year, other, n, len(found)) for other in found)
    assert got == want and got


def test_folding_touches_accents_case_and_outer_spaces_only():
    assert upkeep.folded(" JOSÉ  Ñu ") == "jose  nu"
    assert upkeep.folded("Øle\t") == "Øle\t"
    assert upkeep.folded("́") == ""


def test_rows_wait_for_numbers_and_take_corrections(spark, scratch):
    landing, loads, out, chk = (f"{scratch}/{n}" for n in ("landing", "loads", "out", "chk"))
    seen = []
    for source, load in (([("Ana", 1), ("Bo", 2), (None, 3)], [("Cy", 1, "b")]),
                         ([("Ana", 1), ("Cy", 4)], [("Ana", 5, "b")]),
                         ([("Ana", 6)], [("Ana", 9, "a"), ("Bo", 7, "a")]),     # an older file must not win
                         ([("Bo", 8)], [("Ana", 3, "c"), ("Cy", None, "c")]),   # a correction and a vanished number
                         ([("Cy", 9)], [])):
        spark.createDataFrame([("CA", "F", 1990, n, i) for n, i in source], tables.SOURCE_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(landing)
        spark.createDataFrame([(n, 1990, v, f) for n, v, f in load], tables.LOAD_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(loads)
        jobs.stream_enrich_when_known(spark, landing, loads, out, chk).awaitTermination()
        seen.append(sorted((r.name, r.number, r.refNumber) for r in jobs.read_when_known(spark, out).collect()))
    assert seen == [[], [("Ana", 1, 5), ("Ana", 1, 5), ("Cy", 4, 1)],
                    [("Ana", 1, 5), ("Ana", 1, 5), ("Ana", 6, 5), ("Bo", 2, 7), ("Cy", 4, 1)],
                    *[[("Ana", 1, 3), ("Ana", 1, 3), ("Ana", 6, 3), ("Bo", 2, 7), ("Bo", 8, 7)]] * 2]
