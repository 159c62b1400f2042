"""Toxicity, quality rules and address verdicts on made-up rows."""

import random

from bankreports.llm import quality_rules, toxicity
from bankreports.llm.url_filter import judged_urls
from tests.llm.rows import by_id, documents, sentence


def test_toxicity_of_unlabelled_documents(spark):
    rng = random.Random(6)
    toxic = [i % 3 == 0 for i in range(400)]
    texts = [sentence(rng, 40) + (f" vile{rng.randrange(99)}" if t else "") for t in toxic]  # a made-up insult with many endings
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 2, int(toxic[i])) for i in range(300)], "doc_id long, low_quality int, toxic int")
    found = by_id(toxicity.with_toxicity(spark, docs, labels, ("low_quality", "toxic")), "toxic")
    assert all((found[i][0] > toxicity.LIKELY) == toxic[i] for i in range(300, 400))
    kept = {r["doc_id"] for r in toxicity.without_toxic(spark, docs, labels, ("low_quality", "toxic")).collect()}
    assert kept == {i for i in range(400) if not toxic[i]}


def test_quality_measures_and_order_of_rules(spark):
    texts = ["a b c d e f a b c d e g h i j", "x # y\nx # y\n\nz", "Ordinary words that nobody repeats here, in one longer line of text."]
    found = by_id(quality_rules.judged_quality(spark, documents(spark, texts)), *quality_rules.MEASURES, "base_failed", "kept")
    assert found[0] == (15, 15, 0, 0, 10, True, False)
    assert found[1] == (7, 7, 2, 1, 0, True, False)
    assert found[2][2:] == (0, 0, 0, False, True)
    slow = quality_rules.Rule("slow", lambda t: sum(range(20_000)) > 0 and t == b"1")
    quick = quality_rules.Rule("quick", lambda t: t != b"3")
    order = quality_rules.in_order_of_yield([slow, quick], [b"1", b"2", b"3"])
    assert [r.name for r in order] == ["quick", "slow"]
    assert quality_rules.first_rejection(order, b"1") == "quick"


def test_addresses(spark):
    urls = [None, "no scheme", "HTTP://WWW.Example.ORG/en/12?q=1", "http://example.org/es/x", "https://a.com/de/1#f", "x://shop.com/fr/", "http://a.net/1", "http://notexample.org"]
    urls += [f"http://s{i}.com/{'de' if i % 2 else 'fr'}/{i}" for i in range(60)]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r["page_id"]: tuple(r)[1:] for r in judged_urls(spark, pages).collect()}
    assert len(found) == len(urls)
    assert found[0][:3] == found[1][:3] == ("", "", None)
    assert found[2] == ("www.example.org", "/en/12", "example.org/en/1", "block")
    assert found[3] == ("example.org", "/es/x", "example.org/es/", "block")
    assert found[4] == ("a.com", "/de/1", "com/de/", "block")
    assert found[5] == ("shop.com", "/fr/", "com/fr/", "allow")
    assert found[6][:3] == ("a.net", "/1", None) and found[6][3] in ("allow", "block")
    assert found[7][:2] == ("notexample.org", "")
    assert judged_urls(spark, pages.limit(0)).count() == 0
