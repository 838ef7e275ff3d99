# Names, numbers and files in these rows are made up for the tests.

import pytest
from pyspark.sql import DataFrameWriter

from enrichkit.sources import avro, tables


def test_single_file_round_trip(spark, scratch):
    df = spark.createDataFrame([("CA", "F", 1990, "José", 10, 7), ("NY", None, 1991, "Bo", None, 8)],
                               tables.ENRICHED_SCHEMA)
    path = avro.write_single_avro(df.repartition(4), scratch)
    assert path.endswith("/out.avro")
    back = avro.read_avro(spark, path, tables.ENRICHED_SCHEMA, "SourceWithRef")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    with pytest.raises(FileExistsError):
        avro.write_single_avro(df, scratch)


def test_the_task_that_writes_a_single_file_gets_no_shuffled_rows(spark, scratch):
    joined = spark.range(0, 2000, numPartitions=4).selectExpr("concat('Name', id % 50) AS name", "id AS number")
    plans, write = [], DataFrameWriter.save

    def save(writer, *args):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return write(writer, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "save", save)
        path = avro.write_single_avro(joined, scratch)
    assert len(plans) == 1 and "Exchange" not in plans[0]
    back = spark.read.format(avro.AVRO_FORMAT).load(path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, joined.collect()))


def test_equal_values_stand_together_in_a_single_file(spark, scratch):
    rows = spark.range(0, 400, numPartitions=1).selectExpr("concat('Name', id % 7) AS name", "id % 5 AS year", "id AS number")
    path = avro.write_single_avro(rows, scratch, sort_by=("name", "year"))
    names = [tuple(r) for r in spark.read.format(avro.AVRO_FORMAT).load(path).select("name", "year").collect()]
    assert len(names) == 400 and names == sorted(names)


@pytest.mark.parametrize("local, writers", [(True, 5), (False, 1)])
def test_all_tasks_encode_a_single_file_in_a_local_folder(spark, scratch, monkeypatch, local, writers):
    rows = spark.range(0, 3000, numPartitions=5).selectExpr("concat('Name', id) AS name", "id AS number").where("number > 700")
    tasks, write = [], DataFrameWriter.save

    def save(writer, *args):
        tasks.append(writer._df.rdd.getNumPartitions())
        return write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "save", save)
    monkeypatch.setattr(avro.workspace, "is_local", lambda *_: local)
    monkeypatch.setattr(avro, "COPY_BYTES", 23)  # so that the marks between blocks lie across pieces
    path = avro.write_single_avro(rows, scratch, sort_by=["number"])
    assert tasks == [writers]
    back = spark.read.format(avro.AVRO_FORMAT).load(path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
    assert avro.workspace.list_folders(spark, scratch) == []


def test_sharded_output_reads_back_whole(spark, scratch):
    df = spark.range(0, 500, numPartitions=5).selectExpr(
        "'CA' AS state", "'F' AS gender", "1990L AS year", "cast(id AS string) AS name",
        "id AS number", "id * 2 AS refNumber")
    folder = avro.write_avro(df, f"{scratch}/sharded")
    back = avro.read_avro(spark, f"{folder}/*.avro", tables.ENRICHED_SCHEMA)
    assert sorted(r.number for r in back.collect()) == list(range(500))


def test_empty_result_still_writes_a_readable_file(spark, scratch):
    empty = spark.createDataFrame([], tables.ENRICHED_SCHEMA)
    path = avro.write_single_avro(empty, scratch)
    assert avro.read_avro(spark, path, tables.ENRICHED_SCHEMA).count() == 0


def test_missing_field_fails_naming_it_and_ints_widen(spark, scratch):
    spark.createDataFrame([("CA", "F", 1990, "Alex", 10, "extra")],
                          "state string, gender string, year int, name string, number long, note string") \
        .write.format(avro.AVRO_FORMAT).save(f"{scratch}/ok")
    got = avro.read_avro(spark, f"{scratch}/ok", tables.SOURCE_SCHEMA).collect()
    assert [tuple(r) for r in got] == [("CA", "F", 1990, "Alex", 10)]
    spark.createDataFrame([("CA", "F", 1990, "Alex")], "state string, gender string, year int, name string") \
        .write.format(avro.AVRO_FORMAT).save(f"{scratch}/bad")
    with pytest.raises(Exception, match="number"):
        avro.read_avro(spark, [f"{scratch}/ok", f"{scratch}/bad"], tables.SOURCE_SCHEMA).collect()


def test_parquet_reader_names_a_missing_field(spark, scratch):
    spark.createDataFrame([("CA", 1990)], "state string, year long").write.parquet(f"{scratch}/name_counts.parquet")
    with pytest.raises(tables.MissingFieldError, match="gender"):
        tables.name_counts(spark, scratch, landed=False)
