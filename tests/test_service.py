# Names, numbers and files in these rows are made up for the tests.

import sys

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from enrichkit.operators import service
from enrichkit.plans import enrichment
from enrichkit.sources import workspace

# The stand-in service below travels to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SOURCE = "state string, gender string, year long, name string, number long"
ROWS = [("CA", "F", 1990, "Alex", 10), ("CA", "M", 1990, "Alex", 20), ("NY", "F", 1991, "Bo", 1),
        ("TX", "F", 4294969286, "Alex", 3), ("TX", None, None, "Alex", 3), ("TX", "F", 1990, None, 3)]


class DictService:
    """In-process stand-in: answers from a dict, refuses calls over ``limit`` keys."""

    def __init__(self, answers, limit=1000, wrong_length=False, fail=False):
        self.answers, self.limit, self.wrong_length, self.fail = answers, limit, wrong_length, fail
        self.cache_key = ("dict", repr(sorted(answers.items())), limit, wrong_length, fail)

    def __call__(self):
        return self

    def lookup(self, keys):
        if self.fail:
            raise ConnectionError("made-up service outage for the test")
        if len(keys) > self.limit:
            raise AssertionError(f"call of {len(keys)} keys over the limit {self.limit}")
        out = [self.answers.get(k) for k in keys]
        return out[:-1] if self.wrong_length else out

    def close(self):
        pass


def test_service_join_sends_only_sendable_rows_and_drops_misses(spark):
    src = spark.createDataFrame(ROWS, SOURCE).repartition(3)
    got = service.lookup_join_service(src, DictService({("Alex", 1990): 7}, limit=2), batch_size=2)
    assert sorted((r.state, r.number, r.refNumber) for r in got.collect()) == [("CA", 10, 7), ("CA", 20, 7)]


class OnceService(DictService):
    """Refuses calls that name a key more than once."""

    def lookup(self, keys):
        if len(set(keys)) < len(keys):
            raise AssertionError("a call repeats a key")
        return super().lookup(keys)


def test_a_call_asks_for_each_key_once(spark):
    rows = [("CA", "F", 1990 + i % 2, "AlexBo"[i % 3:], i) for i in range(60)]
    src = spark.createDataFrame(rows, SOURCE).coalesce(1)
    answers = {("AlexBo", 1990): 7, ("lexBo", 1991): 8, ("exBo", 1991): 9}
    got = service.lookup_join_service(src, OnceService(answers), batch_size=25).collect()
    assert sorted(map(tuple, got)) == sorted((*r, answers[r[3], r[2]]) for r in rows if (r[3], r[2]) in answers)


@pytest.mark.parametrize("kind", ["wrong_length", "fail"])
def test_service_errors_fail_the_job(spark, kind):
    src = spark.createDataFrame(ROWS, SOURCE)
    factory = DictService({("Alex", 1990): 7}, **{kind: True})
    with pytest.raises(Exception, match="answered|outage"):
        service.lookup_join_service(src, factory, batch_size=10).collect()


class RefusingFactory:
    """A factory that must never be asked for a client."""

    cache_key = ("refusing",)

    def __call__(self):
        raise AssertionError("a client was created for an empty input")


def test_empty_source_creates_no_client(spark):
    empty = spark.createDataFrame([], SOURCE).repartition(3)
    assert service.lookup_join_service(empty, RefusingFactory(), 10).count() == 0


def test_map_batches_chunks_and_returns_any_rows(spark):
    df = spark.range(0, 2500, numPartitions=2).selectExpr("id", "cast(id % 3 AS string) AS k")

    def sizes(chunk: pa.Table, client) -> pa.Table:
        return pa.table({"n": [chunk.num_rows, 0]})

    got = [r.n for r in service.map_batches(df, sizes, "n long", None, 400).collect()]
    assert sum(got) == 2500 and max(got) <= 400


def test_the_table_service_reads_only_what_a_call_asks_for(spark, scratch):
    keys = [(f"Name{i:05d}", 1990 + i % 3) for i in range(3000)]
    table = spark.createDataFrame([(n, y, i) for i, (n, y) in enumerate(keys)], "name string, year long, ref long")
    (table.repartitionByRange(4, "name", "year").sortWithinPartitions("name", "year")
     .write.option("parquet.block.size", 4096).option("parquet.page.row.count.limit", 100).parquet(scratch))
    client = service.TableLookupService(scratch)()
    asked = [keys[2500], ("Name02500", 2050), keys[7], keys[7], ("Zoë", 1990)]
    assert client.lookup(asked) == [2500, None, 7, 7, None]
    assert client.lookup([]) == []


def test_the_stand_in_works_with_a_folder_that_only_spark_can_open(spark, sf001, scratch):
    # viewfs maps a name of its own to a folder, so no other reader finds these paths.
    spark._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.remote.link./work", f"file:{scratch}")
    workspace.write_text(spark, f"{scratch}/made", "")
    rows = enrichment.enrich_service(spark, sf001, "viewfs://remote/work/out")
    assert rows.count() == enrichment.enrich_batch_cells_keep_all(spark, sf001).where("year < 2147483648").count() > 0


def test_calls_in_key_order_read_the_table_once(spark, scratch):
    keys = [(f"Name{i // 3:05d}", 1990 + i % 3) for i in range(60_000)]
    table = spark.createDataFrame([(n, y, i) for i, (n, y) in enumerate(keys)], "name string, year long, ref long")
    client = service.TableLookupService(service.write_lookup_table(table, f"{scratch}/table"))()
    reads = []

    class Piece:
        def __init__(self, at, piece):
            self.at, self.piece = at, piece

        def to_table(self, columns):
            reads.append(self.at)
            return self.piece.to_table(columns=columns)

    client.pieces = [Piece(i, p) for i, p in enumerate(client.pieces)]
    answers = [a for i in range(0, len(keys), 500) for a in client.lookup(keys[i:i + 500])]
    assert answers == list(range(len(keys)))
    assert len(client.pieces) > 1 and len(reads) <= 2 * len(client.pieces)


def test_calls_that_take_turns_between_parts_read_the_table_once(spark, scratch):
    keys = [(f"Name{i:05d}", 1990) for i in range(60_000)]
    table = spark.createDataFrame([(n, y, i) for i, (n, y) in enumerate(keys)], "name string, year long, ref long")
    client = service.TableLookupService(service.write_lookup_table(table, f"{scratch}/table"))()
    reads, read = [], client.pieces[0].__class__.to_table

    class Piece:
        def __init__(self, piece):
            self.piece = piece

        def to_table(self, columns):
            reads.append(self.piece)
            return read(self.piece, columns=columns)

    client.pieces = [Piece(p) for p in client.pieces]
    for i in range(0, 1000, 100):
        assert client.lookup(keys[i:i + 100]) == list(range(i, i + 100))
        assert client.lookup(keys[-i - 100:][:100]) == list(range(len(keys) - i - 100, len(keys) - i))
    assert len(client.pieces) > 1 and len(reads) == 2
