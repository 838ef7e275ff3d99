"""With every stored key unique, the lookup sides agree row for row."""

# Names, numbers and files in these rows are made up for the tests.

import sys

from hypothesis import given, settings, strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from enrichkit.functions import codec, keys
from enrichkit.operators import cells as C, entities as E, joins, service

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SOURCE = "state string, gender string, year long, name string, number long"
NAMES = ["Ana", "ana", "Ana ", "Zoë", "A|B", "Bo"]


class DictLookup:
    """In-process stand-in service answering from fixed pairs."""

    def __init__(self, pairs):
        self.pairs = dict(pairs)
        self.cache_key = ("agreement", repr(sorted(self.pairs.items())))

    def __call__(self):
        return self

    def lookup(self, request):
        return [self.pairs.get(k) for k in request]

    def close(self):
        pass


def _cells(lookup):
    triples = F.array(
        F.struct(F.lit("name").alias("qualifier"), F.col("name").cast("binary").alias("value")),
        F.struct(F.lit("year").alias("qualifier"), codec.int32_bytes("year").alias("value")),
        F.struct(F.lit("refnumber").alias("qualifier"), codec.int64_bytes("ref").alias("value")))
    return lookup.select(keys.key_bytes("name", "year").alias("row_key"), F.lit("cf1").alias("family"),
                         F.lit(5).cast("long").alias("ts"), F.inline(triples))


def _rows(df):
    return sorted(map(tuple, df.select("state", "gender", "year", "name", "number", "refNumber").collect()),
                  key=repr)


@settings(max_examples=4, deadline=None)
@given(source=st.lists(st.tuples(st.sampled_from(["CA", "NY", "ca "]), st.sampled_from(["F", "M", None]),
                                 st.sampled_from([1990, 1991, None]), st.sampled_from(NAMES + [None]),
                                 st.integers(0, 50)), max_size=60),
       stored=st.dictionaries(st.tuples(st.sampled_from(NAMES), st.sampled_from([1990, 1991])),
                              st.integers(-(2 ** 63), 2 ** 63 - 1), max_size=8),
       size=st.integers(1, 7), parts=st.integers(1, 4))
def test_lookup_sides_agree(spark, source, stored, size, parts):
    src = spark.createDataFrame(source, SOURCE).repartition(parts)
    lookup = spark.createDataFrame([(n, y, r) for (n, y), r in stored.items()],
                                   "name string, year long, ref long")
    plain = _rows(joins.enrich(src, lookup))
    cells = _cells(lookup)
    assert _rows(joins.enrich(src, C.row_key_lookup(cells))) == plain
    assert _rows(joins.enrich(src, C.scanned_lookup(cells))) == plain
    entities = E.to_entities(lookup.withColumnRenamed("ref", "row_number"))
    assert _rows(joins.enrich(src, E.keyed_numbers(entities))) == plain
    got = service.lookup_join_service(src, DictLookup(stored), batch_size=size)
    assert _rows(got) == plain
    assert _rows(joins.enrich_last_in_batch(src, lookup, True, 1)) == plain
