"""Near-duplicate groups against a comparison of all pairs."""

import random

from bankreports.llm.near_duplicates import near_duplicates, without_near_duplicates
from tests.llm.rows import documents, sentence


def shingles(text):
    w = text.lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute_force(texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    texts = ["", "Short text", "short TEXT"]
    for _ in range(12):
        words = sentence(rng, rng.choice([6, 60, 250])).split()
        texts.append(" ".join(words))
        for _ in range(rng.randrange(6)):  # copies with a few changed words, each made from the last one
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [texts[5]] * 30
    docs = documents(spark, texts)
    expected = brute_force(texts)
    found = {r["id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(spark, docs).collect()}
    assert found == expected
    kept = {r["doc_id"] for r in without_near_duplicates(spark, docs).collect()}
    assert kept == {g for _, g in expected.values()}


def test_different_texts_with_the_same_id_stay(spark):
    rng = random.Random(5)
    first, second, third = (sentence(rng, 60) for _ in range(3))
    docs = documents(spark, [first, second, second, third, third], [1, 1, 1, 1, 2])
    assert sorted(r["text"] for r in without_near_duplicates(spark, docs).collect()) == sorted([first, second, third])


def test_every_id_comes_back(spark):
    """Ids up to the largest and down to the smallest, and groups with rows that have none."""
    rng = random.Random(6)
    first, second, third = (sentence(rng, 60) for _ in range(3))
    ids = [2**63 - 1, 2**63 - 2, -(2**63), 2**62 + 5, None, None, None, 2**62]
    texts = [first, first + " more", second, third + " more", third, "alone", "", ""]
    found = {(r["id"], r["component_id"]) for r in near_duplicates(spark, documents(spark, texts, ids)).collect()}
    assert found == {(2**63 - 1, 2**63 - 2), (2**63 - 2,) * 2, (-(2**63),) * 2, (2**62 + 5,) * 2, (None, 2**62 + 5), (None, None), (2**62,) * 2}
