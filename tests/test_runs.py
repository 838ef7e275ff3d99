# Names, numbers and files in these rows are made up for the tests.

import sys
import time
import uuid

import pytest
from pyspark import cloudpickle

from enrichkit.plans import runs

# The made-up flaky service below travels to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LANDED = ("state string, gender string, year long, name string, number long, src_file string, "
          "landed_at timestamp")


def _landed(spark, n_files=6):
    import datetime as dt
    rows = []
    for f in range(n_files):
        for i in range(40):
            rows.append(("CA" if i % 3 else "NY", "F", 1990 + i % 3, ["Ana", "Bo", "Zoë", None][i % 4],
                         i, f"landing/f{f:02d}.avro", dt.datetime(2026, 1, 1, f, i % 60)))
    rows.append(rows[0])  # a repeated row
    return spark.createDataFrame(rows, LANDED)


def _lookup(spark):
    return spark.createDataFrame([("Ana", 1990, 1), ("Bo", 1991, 2), ("Zoë", 1992, 3)],
                                 "name string, year long, ref long")


def _expected(spark):
    src, look = _landed(spark), _lookup(spark)
    return sorted(map(tuple, src.join(look, ["name", "year"]).select(
        "state", "gender", "year", "name", "number", "ref").collect()))


def test_resumable_run_equals_one_uninterrupted_run(spark, scratch):
    src, look = _landed(spark), _lookup(spark)
    assert runs.resumable_enrich(spark, src, look, scratch, units_per_job=2, max_units=3) is None
    assert runs.resumable_enrich(spark, src, look, scratch, units_per_job=2, max_units=1) is None
    out = runs.resumable_enrich(spark, src, look, scratch, units_per_job=2)
    assert sorted(map(tuple, out.collect())) == _expected(spark)
    again = runs.resumable_enrich(spark, src, look, scratch)
    assert again.count() == out.count()


def test_incremental_runs_add_each_file_once(spark, scratch):
    src, look = _landed(spark), _lookup(spark)
    files = [f"landing/f{f:02d}.avro" for f in range(6)]
    for visible in (files[:2], files[:5], files, files):
        out = runs.incremental_enrich(spark, src.where(src.src_file.isin(visible)), look,
                                      f"{scratch}/state", f"{scratch}/out")
    assert sorted(map(tuple, out.collect())) == _expected(spark)


class FlakyDict:
    """Made-up service that fails the first ``fails`` attempts of every call."""

    def __init__(self, fails=2):
        self.fails = fails
        # A key of its own, so workers never reuse a client of another instance.
        self.cache_key = ("flaky-dict", fails, uuid.uuid4().hex)

    def __call__(self):
        return _FlakyClient(self.fails)


class _FlakyClient:
    def __init__(self, fails):
        self.fails, self.attempts = fails, {}
        self.answers = {("Ana", 1990): 1, ("Bo", 1991): 2, ("Zoë", 1992): 3}

    def lookup(self, keys):
        sig = repr(keys)
        self.attempts[sig] = self.attempts.get(sig, 0) + 1
        if self.attempts[sig] <= self.fails:
            raise ConnectionError("made-up transient failure for the test")
        return [self.answers.get(k) for k in keys]

    def close(self):
        pass


def test_retries_recover_and_record_attempts(spark):
    src = _landed(spark).repartition(3)
    mixed = runs.lookup_with_retries(src, FlakyDict(), batch_size=25, max_attempts=3).collect()
    rows = sorted((r.state, r.gender, r.year, r.name, r.number, r.refNumber) for r in mixed if r.record == "row")
    assert rows == _expected(spark)
    calls = [r for r in mixed if r.record == "call"]
    assert calls and all(r.attempts == 3 and r.keys <= 25 for r in calls)
    with pytest.raises(Exception, match="failed after 2 attempts"):
        runs.lookup_with_retries(src, FlakyDict(), batch_size=25, max_attempts=2).collect()


def test_a_task_goes_on_with_other_calls_while_failed_ones_wait(spark):
    src = spark.range(0, 60, numPartitions=1).selectExpr(
        "'CA' AS state", "'F' AS gender", "id AS year", "'Bo' AS name", "id AS number")
    began = time.monotonic()
    mixed = runs.lookup_with_retries(src, FlakyDict(fails=1), batch_size=2, max_attempts=2, pause=1).collect()
    calls = [r for r in mixed if r.record == "call"]
    assert len(calls) == 30 and all(r.attempts == 2 for r in calls)
    assert time.monotonic() - began < len(calls) / 2


def test_retries_log_calls_that_find_nothing(spark):
    src = _landed(spark).where("name = 'Bo' AND year = 1990")
    mixed = runs.lookup_with_retries(src, FlakyDict(fails=0), batch_size=7, max_attempts=1).collect()
    assert [r for r in mixed if r.record == "row"] == []
    calls = [r for r in mixed if r.record == "call"]
    assert sum(r.keys for r in calls) == src.count() and all(r.attempts == 1 for r in calls)


@pytest.mark.parametrize("argv", [["--operation", "bogus"], ["--batch-size", "0"]])
def test_bad_options_exit_before_reading(argv):
    with pytest.raises(SystemExit) as err:
        runs.parse_options(argv)
    assert err.value.code != 0


def test_options_default_to_batch():
    opts = runs.parse_options(["--input", "/nowhere"])
    assert (opts.operation, opts.batch_size, opts.fill_datastore) == ("batch", 1000, False)


@pytest.mark.parametrize("operation,job", [("join", "enrich_join_cells"), ("batch", "enrich_batch_cells"),
                                           ("rest", "enrich_service"), ("grpc", "enrich_service"),
                                           ("datastore", "enrich_entities")])
def test_each_mode_runs_its_job(spark, data_dir, operation, job):
    from enrichkit.plans import enrichment
    tables_dir = f"{data_dir}/sf0.001"
    got = runs.run(spark, runs.parse_options(["--operation", operation, "--input", tables_dir]))
    want = getattr(enrichment, job)(spark, tables_dir)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_a_job_takes_as_many_rows_as_the_lookup_has(spark, scratch):
    from enrichkit.sources import workspace
    src = _landed(spark)  # 6 files of 40 rows, one of them with 41
    lookup = spark.range(100).selectExpr("'Ana' AS name", "1990 + id AS year", "id AS ref")
    assert runs.resumable_enrich(spark, src, lookup, scratch).count() == src.where("name = 'Ana'").count()
    assert len(workspace.list_folders(spark, f"{scratch}/parts")) == 2
