# Names, numbers and files in these rows are made up for the tests.

import struct

from hypothesis import given, settings, strategies as st

from enrichkit.functions import codec, keys, properties as P


def one(spark, rows, schema, *cols):
    return spark.createDataFrame(rows, schema).select(*cols).collect()


def test_be_int32_reads_leading_bytes_and_sign(spark):
    rows = [(bytes.fromhex("FFFFFFFF"),), (bytes.fromhex("00000000000007C6"),),
            (bytes.fromhex("07C6"),), (bytes.fromhex("000007C6"),), (b"",), (None,)]
    out = [r[0] for r in one(spark, rows, "b binary", codec.be_int32("b"))]
    assert out == [-1, 0, None, 1990, None, None]


def test_be_int64_extremes(spark):
    rows = [(bytes.fromhex("8000000000000000"),), (bytes.fromhex("7FFFFFFFFFFFFFFF"),),
            (bytes.fromhex("0000000000000007AA"),), (bytes.fromhex("00000007"),)]
    out = [r[0] for r in one(spark, rows, "b binary", codec.be_int64("b"))]
    assert out == [-(2 ** 63), 2 ** 63 - 1, 7, None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(-(2 ** 31), 2 ** 31 - 1), min_size=1, max_size=20),
       st.lists(st.integers(-(2 ** 63), 2 ** 63 - 1), min_size=1, max_size=20))
def test_integer_codecs_agree_with_struct(spark, ints, longs):
    n = min(len(ints), len(longs))
    rows = [(ints[i], longs[i]) for i in range(n)]
    df = spark.createDataFrame(rows, "i int, l long")
    got = df.select(codec.int32_bytes("i").alias("ib"), codec.int64_bytes("l").alias("lb")) \
        .select("ib", "lb", codec.be_int32("ib").alias("i"), codec.be_int64("lb").alias("l")).collect()
    for (i, l), r in zip(rows, got):
        assert bytes(r.ib) == struct.pack(">i", i)
        assert bytes(r.lb) == struct.pack(">q", l)
        assert (r.i, r.l) == (i, l)


def test_escaped_text_renders_non_printable_bytes(spark):
    rows = [("José".encode(),), (b"a\\b",), (b"Alex",), (b"\x00~ ",)]
    out = [r[0] for r in one(spark, rows, "b binary", codec.escaped_text("b"))]
    assert out == ["Jos\\xC3\\xA9", "a\\x5Cb", "Alex", "\\x00~ "]


def test_composite_key_is_null_when_a_part_is_null(spark):
    rows = [("Alex", 1990), ("A|B", 1990), (None, 1990), ("Alex", None), ("Alex ", -5)]
    out = [r[0] for r in one(spark, rows, "name string, year long", keys.composite_key())]
    assert out == ["Alex|1990", "A|B|1990", None, None, "Alex |-5"]


def test_split_key_accepts_only_canonical_years(spark):
    rows = [("Alex|1990",), ("A|B|1990",), ("Alex|01990",), ("Alex|+5",), ("Alex|-0",), ("Alex",),
            ("Alex|-7",), ("|1",), ("Alex| 5",)]
    name, year = keys.split_key("key")
    out = [tuple(r) for r in one(spark, rows, "key string", name, year)]
    assert out == [("Alex", 1990), ("A|B", 1990), (None, None), (None, None), (None, None),
                   (None, None), ("Alex", -7), ("", 1), (None, None)]


def test_properties_tell_null_absent_string_and_integer_apart(spark):
    # Made-up property bags covering each JSON shape a number can take.
    rows = [('{"rowNumber": 7}',), ('{"rowNumber": null}',), ('{}',), ('{"rowNumber": "7"}',),
            ('{"rowNumber": 7.5}',), ('not json',), ('{"rowNumber": -3, "x": 1}',)]
    df = spark.createDataFrame(rows, "properties string") \
        .select(P.parse_properties("properties").alias("v"), "properties")
    out = [tuple(r) for r in df.select(P.integer_prop("v", "rowNumber"), P.prop_state("v", "rowNumber"),
                                       P.property_count("properties")).collect()]
    assert out == [(7, "integer", 1), (None, "null", 1), (None, "absent", 0), (None, "other", 1),
                   (None, "other", 1), (None, "absent", None), (-3, "integer", 2)]
