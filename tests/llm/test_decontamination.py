"""Benchmark windows in documents against a search at every position."""

import random
import re

from bankreports.llm.decontamination import contamination, without_contaminated
from tests.llm.rows import by_id, documents, sentence


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))


def brute_force(text, items):
    w, hit, named = words(text), set(), set()
    for item, passage in items:
        p = words(passage)
        n = min(13, len(p))
        for window in (p[i : i + n] for i in range(len(p) - n + 1 if n else 0)):
            for at in range(len(w) - n + 1):
                if w[at : at + n] == window:
                    hit |= set(range(at, at + n))
                    named.add(item)
    return len(w), len(hit), sorted(named), bool(hit) and 20 * len(hit) >= len(w)


def test_hits_equal_those_of_a_full_search(spark):
    rng = random.Random(3)
    items = [(f"i{k}", sentence(rng, n)) for k, n in enumerate((1, 4, 12, 13, 14, 40))] + [("i6", "w1 w2 w1 w2 w1 w2 w1 w2 w1 w2 w1 w2 w1 w2 w1")]
    texts = [sentence(rng, 50) for _ in range(5)]
    for _, passage in items:
        p = passage.split()
        texts.append(passage.upper())
        texts.append(f"{sentence(rng, 300)}, {' - '.join(p[:13])}! {sentence(rng, 40)}")
        texts.append(f"{sentence(rng, 20)} {' '.join(p[1:12])}")
    texts.append("w1 w2 " * 30)
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    expected = {i: brute_force(t, items) for i, t in enumerate(texts)}
    assert by_id(contamination(spark, docs, benchmark), "n_words", "n_hit", "item_ids", "contaminated") == expected
    assert {r["doc_id"] for r in without_contaminated(spark, docs, benchmark).collect()} == {i for i, e in expected.items() if not e[3]}
