"""The plan of address verdicts, and training on repeated addresses."""

from bankreports.llm.url_filter import judged_urls


def test_pages_are_not_shuffled_by_suffix(spark):
    """Made-up pages of which nearly all have one address."""
    urls = [f"https://site{i}.com/{('fr', 'de')[i % 2]}/{i}" for i in range(200)] + ["https://site.com/fr/same"] * 2000 + ["https://site.net/x", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        judged = judged_urls(spark, pages)
        plan = judged._jdf.queryExecution().executedPlan().toString()
        verdicts = {r["page_id"]: (r["rule"], r["verdict"]) for r in judged.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert len(verdicts) == len(urls)
    assert all(verdicts[i] == (("com/fr/", "allow"), ("com/de/", "block"))[i % 2] for i in range(200))
    assert verdicts[2200][0] is None and verdicts[2200][1] in ("allow", "block")
