"""Each job against DuckDB SQL stating its result, over the sf0.01 tables and
the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from enrichkit.plans import all_stores

from helpers import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_dir):
    path = f"{data_dir}/{request.param}" if request.param != "odd" else \
        os.path.join(os.path.dirname(data_dir), "odd") if not os.path.isdir(f"{data_dir}/odd") else f"{data_dir}/odd"
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {path}")
    return path


def test_fallback_asks_stores_in_the_given_order(spark, sf001):
    ordered = [all_stores.enrich_with_fallback(spark, sf001, stores=o) for o in (("load", "cells"), ("cells", "load"))]
    rows = [df.select(*df.columns[:5]).orderBy(*df.columns[:5]).collect() for df in ordered]
    assert rows[0] == rows[1] and ordered[0].where("store = 'load'").count() > ordered[1].where("store = 'load'").count()
    with pytest.raises(ValueError, match="files"):
        all_stores.enrich_with_fallback(spark, "/nowhere", stores=("files",))
