"""Physical plans: pushdown, one scan per table, Python only where needed."""

from enrichkit.operators import batching, cells as C, joins, quality, service
from enrichkit.plans import cell_reports
from enrichkit.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_keep_all_lookup_prunes_and_pushes_filters(spark, sf001):
    df = joins.enrich(tables.name_counts(spark, sf001, landed=False),
                      C.row_key_lookup(tables.name_cells(spark, sf001)))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(family), EqualTo(family,cf1), In(qualifier" in plan
    assert "ReadSchema: struct<state:string,gender:string,year:bigint,name:string,number:bigint>" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_service_lookup_is_a_narrow_python_stage(spark, sf001):
    class Never:
        cache_key = ("never",)

        def __call__(self):
            raise AssertionError("not called while planning")

    df = service.lookup_join_service(tables.name_counts(spark, sf001, landed=False), Never(), 100)
    plan = _plan(df)
    assert "MapInArrow" in plan or "PythonMapInArrow" in plan
    assert "Exchange" not in plan


def test_batches_sort_counted_values_never_rows(spark, sf001):
    src = tables.name_counts(spark, sf001, landed=False)
    for batches in (batching.assign_batches(src, 1000), batching.key_groups(src, 1000)):
        lines = _plan(batches).splitlines()
        windows = [i for i, line in enumerate(lines) if "Window [" in line]
        assert windows
        for i in windows:  # below each window: its sort, its exchange, then an aggregation, not the scan
            below = [line for line in lines[i + 1:] if not any(n in line for n in ("Sort [", "Exchange", "Project ["))]
            assert "HashAggregate" in below[0] or "SortAggregate" in below[0]


def _first_aggregation_input(df) -> str:
    """What the aggregation next to the scan reads."""
    lines = _plan(df).splitlines()
    last = max(i for i, line in enumerate(lines) if "HashAggregate" in line or "SortAggregate" in line)
    return lines[last + 1]


def test_duplicate_rows_are_counted_in_tasks_of_bounded_size(spark, sf001):
    plan = _first_aggregation_input(quality.exact_duplicates(tables.name_counts(spark, sf001)))
    assert "REBALANCE_PARTITIONS" in plan


def test_cells_are_profiled_in_tasks_of_bounded_size(spark, sf001):
    assert "REBALANCE_PARTITIONS" in _first_aggregation_input(cell_reports.cells_profile_by_qualifier(spark, sf001))
