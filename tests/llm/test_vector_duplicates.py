"""Near-duplicate vectors against a comparison of all pairs."""

import numpy as np
import pytest

from bankreports.llm import vector_duplicates as V

SCHEMA = "vec_id long, embedding array<float>, label int, node string, weight string"


def brute_force(rows):
    """Number of links and smallest linked id of each row, by id."""
    group, links = {r[0]: r[0] for r in rows}, {r[0]: 0 for r in rows}
    usable = lambda v: v and None not in v and np.isfinite(v).all() and any(v)
    for i, a in enumerate(rows):
        for b in rows[:i]:
            if a[2] is None or a[2] != b[2] or not usable(a[1]) or not usable(b[1]) or len(a[1]) != len(b[1]):
                continue
            x, y = np.array(a[1], np.float32).astype(float), np.array(b[1], np.float32).astype(float)
            if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
                links[a[0]] += 1
                links[b[0]] += 1
                old, new = max(group[a[0]], group[b[0]]), min(group[a[0]], group[b[0]])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (links[i], group[i]) for i in group}


@pytest.mark.parametrize("members", [V.BLOCK_MEMBERS, 8])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, members):
    monkeypatch.setattr(V, "BLOCK_MEMBERS", members)
    rng = np.random.default_rng(4)
    vectors = []
    for size in (1, 1, 2, 5, 40, 40):
        centre = rng.normal(size=32)
        vectors += [(centre + rng.normal(size=32) * 0.13).tolist() for _ in range(size)]
    chain = rng.normal(size=(2, 32))  # each vector is close to the next one only
    vectors += [(np.cos(a) * chain[0] / np.linalg.norm(chain[0]) + np.sin(a) * chain[1] / np.linalg.norm(chain[1])).tolist() for a in np.arange(0, 1.5, 0.12)]
    vectors += [vectors[9]] * 12 + [(np.array(vectors[9]) * 1e-20).tolist()]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None, 1.0], [float("inf"), 1.0], [1.0], [-1.0], [1.0], [2.0, 0.0], [1.0, -0.0]]
    rows = [(int(i), v, i % 7 and 1 or None, "clash", "clash") for i, v in enumerate(vectors + odd * 2)]
    rng.shuffle(rows := np.array(rows, object))
    rows = [tuple(r) for r in rows]
    found = V.near_duplicate_vectors(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["id"]: (r["n_links"], r["component_id"]) for r in found} == brute_force(rows)


def test_rows_without_an_id_and_with_the_same_one(spark):
    a, b = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0]
    rows = [(None, a, 1, "", ""), (None, a, 1, "", ""), (5, b, 1, "", ""), (5, a, 2, "", ""), (5, b, 1, "", "")]
    found = V.near_duplicate_vectors(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(str, map(tuple, found))) == ["(5, 0, 5)", "(5, 1, 5)", "(5, 1, 5)", "(None, 1, None)", "(None, 1, None)"]
    assert V.near_duplicate_vectors(spark, spark.createDataFrame([], SCHEMA)).collect() == []


def test_linked_pairs_share_a_cap():
    rng = np.random.default_rng(1)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    v = unit(rng.normal(size=(1000, 64)))
    away = rng.normal(size=(1000, 64))
    away = unit(away - (away * v).sum(1, keepdims=True) * v)
    w = 0.98 * v + np.sqrt(1 - 0.98**2) * away
    codewords = V._codewords(64, 128)
    first, second = (set(zip(*(x.tolist() for x in V.exceeded(x, codewords, V.MARGIN)))) for x in (v, w))
    assert len({row for row, _ in first & second}) >= 999
