from enrichkit.llm import url_filter


def test_the_mined_combinations_travel_and_not_the_urls(spark):
    # Fewer URLs than combinations, so that sizes alone would choose the URLs.
    urls = spark.range(3).selectExpr("array('path:a', concat('path:', id)) AS tokens")
    mined = spark.range(5000).selectExpr("array(concat('path:', id)) AS needs", "concat('path:', id) AS id", "0.9 AS confidence")
    found = url_filter.matching(urls, mined)
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "BuildRight" in plan and "BuildLeft" not in plan
    assert sorted(r.id for r in found.collect()) == ["path:0", "path:1", "path:2"]
