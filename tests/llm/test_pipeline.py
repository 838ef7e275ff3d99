from collections import Counter

import pytest

import corpus_pipeline


def test_each_stage_takes_effect(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).persist()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(docs.count())
    assert kept[0] > kept[1] > kept[2] > kept[3] > 0
    shards = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert shards.count() == kept[-1]


COLUMNS = "doc_id long, text string, source string, n int, copies string, _stats string, id string"


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_clashing_columns_and_empty_tables(spark, data_dir, name, stage):
    text = "every one of these words was made up for a test of odd rows " * 3
    rows = [(i, f"{text}{i} " + " ".join(f"w{i * j % 97}" for j in range(60)), "s", 1, "c", "x", "y") for i in range(40)]
    rows += [rows[5], (None, None, None, None, None, None, None), (None, text, "s", None, None, None, None), (90, "", "s", 1, "", "", "")]
    docs = spark.createDataFrame(rows, COLUMNS)
    out = stage(spark, docs, f"{data_dir}/sf0.001")
    assert stage(spark, docs.limit(0), f"{data_dir}/sf0.001").count() == 0
    got = out.collect()
    if name == "sharding":
        assert len(got) == len(rows)
    else:
        assert out.columns == docs.columns
        most = 2 if name == "source mixing" else 1
        given = Counter(rows)
        assert all(n <= most * given[row] for row, n in Counter(map(tuple, got)).items())
