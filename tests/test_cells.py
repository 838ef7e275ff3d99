# Names, numbers and files in these rows are made up for the tests.

import struct

from enrichkit.operators import cells as C

CELLS = "row_key binary, family string, qualifier string, ts long, value binary"


def record(name: str, year: int, ref: int, ts: int = 2, key: str | None = None, family: str = "cf1"):
    rk = (key or f"{name}|{year}").encode()
    return [(rk, family, "name", ts, name.encode()),
            (rk, family, "year", ts, struct.pack(">i", year)),
            (rk, family, "refnumber", ts, struct.pack(">q", ref))]


def test_lookup_rows_take_newest_cf1_values(spark):
    rows = record("Alex", 1990, 7)
    rows += [(b"Alex|1990", "cf1", "refnumber", 1, struct.pack(">q", -1)),   # stale version
             (b"Alex|1990", "cf2", "refnumber", 3, struct.pack(">q", 99))]   # other family, newer
    rows += rows[:1]  # a repeated cell row
    out = C.lookup_rows(spark.createDataFrame(rows, CELLS)).collect()
    assert [(r.name, r.year, r.ref, r.key_agrees) for r in out] == [("Alex", 1990, 7, True)]


def test_unusable_rows_and_their_reasons(spark):
    rows = []
    rows += [(b"NoName|1990", "cf1", "year", 2, struct.pack(">i", 1990)),
             (b"NoName|1990", "cf1", "refnumber", 2, struct.pack(">q", 1))]
    rows += record("Empty", 1991, 2) + [(b"Empty|1991", "cf1", "name", 5, b"")]  # newest name empty
    rows += [(b"Short|1992", "cf1", "name", 2, b"Short"), (b"Short|1992", "cf1", "year", 2, b"\x07\xc8"),
             (b"Short|1992", "cf1", "refnumber", 2, struct.pack(">q", 3))]
    rows += [(b"NoRef|1993", "cf1", "name", 2, b"NoRef"),
             (b"NoRef|1993", "cf1", "year", 2, struct.pack(">i", 1993))]
    rows += [(b"Meta|1994", "meta", "loaded_by", 2, b"loader")]
    cells = spark.createDataFrame(rows, CELLS)
    assert C.lookup_rows(cells).count() == 0
    reasons = {bytes(r.row_key).decode(): r.reason for r in C.decode_errors(cells).collect()}
    assert reasons == {"NoName|1990": "name_missing", "Empty|1991": "name_missing",
                       "Short|1992": "year_short", "NoRef|1993": "ref_missing",
                       "Meta|1994": "name_missing"}


def test_row_key_lookup_ignores_rows_whose_key_disagrees(spark):
    rows = record("Alex", 1990, 7) + record("Alex", 1990, 8, key="Alex|1991")
    cells = spark.createDataFrame(rows, CELLS)
    scanned = sorted((r.name, r.year, r.ref) for r in C.scanned_lookup(cells).collect())
    assert scanned == [("Alex", 1990, 7), ("Alex", 1990, 8)]
    assert [(r.name, r.year, r.ref) for r in C.row_key_lookup(cells).collect()] == [("Alex", 1990, 7)]


def test_reference_number_zero_is_a_match(spark):
    cells = spark.createDataFrame(record("Alex", 1990, 0), CELLS)
    assert [(r.name, r.year, r.ref) for r in C.row_key_lookup(cells).collect()] == [("Alex", 1990, 0)]


def test_escaped_names_do_not_match_non_ascii(spark):
    cells = spark.createDataFrame(record("José", 1990, 7), CELLS)
    assert [r.name for r in C.scanned_lookup(cells, "escaped").collect()] == ["Jos\\xC3\\xA9"]
    assert [r.name for r in C.scanned_lookup(cells).collect()] == ["José"]
