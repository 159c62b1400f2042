"""Scores: plain frequencies against a count in Python, and properties of the hierarchical model."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from bankreports.llm import language_model as M
from tests.llm.rows import by_id, documents


def made_up_texts(n):
    """Words that mostly follow each other in a ring, so that contexts tell a lot."""
    rng = random.Random(2)
    out = []
    for _ in range(n):
        at, text = rng.randrange(40), []
        for _ in range(rng.randrange(5, 60)):
            at = (at + 1) % 40 if rng.random() < 0.9 else rng.randrange(40)
            text.append(f"Word{at}")
        out.append(" ".join(text))
    return out


def test_scores(spark):
    texts = [*made_up_texts(150), "never seen", None]
    held = {i for i in range(len(texts)) if i % 5 == 0 or i == 150}
    found = by_id(M.score_texts(spark, documents(spark, texts), F.col("doc_id").isin(held)), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    tokens = {i: [*(t or "").lower().split(), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, t in tokens.items() if i not in held for w in t)
    total = counts.total()
    for i, t in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in t)
        assert found[i][:4] == (i in held, len(t), sum(w in counts for w in t), total)
        assert math.isclose(found[i][4], base, rel_tol=1e-9)
        assert found[i][5] < 0
    unseen = [found[i] for i in held if i < 150]
    assert sum(f[5] for f in unseen) > 0.6 * sum(f[4] for f in unseen)  # contexts help on held-out texts


def test_every_word_before_tells_what_follows(spark):
    """Made-up names with the same last letter: each is followed by one of two words."""
    follows = {f"name{i}x": ("left", "right")[i * 7 % 13 % 2] for i in range(3000)}
    learned = [f"{name} {word} {name} {word}" for name, word in follows.items()]
    other = {"left": "right", "right": "left"}
    asked = [f"{name} {w}" for name, word in list(follows.items())[-200:] for w in (word, other[word])]
    found = by_id(M.score_texts(spark, documents(spark, learned + asked), F.col("doc_id") >= len(learned)), "score")
    scores = [found[i][0] for i in range(len(learned), len(learned) + len(asked))]
    assert all(seen > unseen + 0.3 for seen, unseen in zip(scores[::2], scores[1::2]))


def test_words_travel_as_numbers_or_codes():
    word = np.array([9, 2**63, 7], np.uint64)
    v = M.Vocabulary(10, 5, word, word[:0], word[:0])
    code = np.array([7, 5, 9, 2**64 - 1, 2**63, 9, 1], np.uint64)
    back, held = v.joined_words(*v.cut_words(code, np.array([0, 1, 5])))
    assert back.tolist() == code.tolist() and held.tolist() == [1, 4, 2]


def test_very_common_words_in_many_buckets(spark, monkeypatch):
    """The same scores of plain frequencies, and close ones of the model, whether common words are spread or not."""
    docs, columns = documents(spark, made_up_texts(200)), ("n_known", "base_score", "score")
    whole = by_id(M.score_texts(spark, docs, F.col("doc_id") % 5 == 0), *columns)
    monkeypatch.setattr(M, "SPREAD_TOKENS", 100)
    found = by_id(M.score_texts(spark, docs, F.col("doc_id") % 5 == 0), *columns)
    for i, (known, base, score) in whole.items():
        assert found[i][0] == known and math.isclose(found[i][1], base, rel_tol=1e-9)
        assert math.isclose(found[i][2], score, rel_tol=0.05)


def test_probabilities_of_a_context_add_up_to_one():
    rng = np.random.default_rng(1)
    words, contexts = 300, 5
    n = rng.poisson(rng.pareto(1, (words, 1)) * np.ones(contexts)).ravel()
    word, context = np.divmod(np.arange(len(n)), contexts)
    n[context == 0] += 1
    tables, above = np.minimum(n, 1), np.ones(words, int)
    for _ in range(20):
        customers = np.append(np.bincount(context, n), tables.sum())
        totals = M.Totals(customers, np.append(np.bincount(context, tables), above.sum()))
        mean, tables, above = M.seat(word, context, n, totals, words, 7)
    assert np.allclose(np.bincount(context, mean), 1, atol=0.03)
    assert (tables[n > 0] >= 1).all() and (tables <= n).all()
