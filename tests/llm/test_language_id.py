"""Languages on held-out texts, words of mixed texts, and messages against a plain recursion."""

import random

import numpy as np
from pyspark.sql import functions as F

from bankreports.llm import language_id as L
from bankreports.llm import words as W
from tests.llm.rows import as_array, by_id, documents

#: Syllables of three made-up languages.
SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["schen", "dorf", "ung", "ei"], "cc": ["ção", "lho", "que", "é"]}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n))


def test_held_out_texts(spark):
    rng = random.Random(1)
    langs = [rng.choice(sorted(SYLLABLES)) for _ in range(240)]
    texts = [text(rng, lang, rng.randrange(5, 80)) for lang in langs]
    docs = documents(spark, [*texts, "12 !", None], langs=[*langs, "aa", "aa"])
    found = by_id(L.with_language(spark, docs, F.col("doc_id") % 4 != 0), "lang_pred", "score")
    assert np.mean([found[i][0] == lang for i, lang in enumerate(langs) if i % 4 == 0]) > 0.97
    assert found[240] == found[241] == ("und", 0.0)
    assert all(0 <= score <= 1 for _, score in found.values())


def test_words_of_a_mixed_text():
    rng = random.Random(4)
    langs = sorted(SYLLABLES)
    label = [i % 3 for i in range(150)]
    field = L.fit(as_array([text(rng, langs[k], 40) for k in label]), np.array(label), langs)
    [block] = W.blocks(as_array([f"{text(rng, 'aa', 20)} {text(rng, 'cc', 20)} {text(rng, 'bb', 20)}"]))
    w = W.words(block, W.ALNUM)
    chances = field.chances(field.evidence(block, w), w.first)
    assert (chances.argmax(1) == np.repeat([0, 2, 1], 20)).mean() > 0.95


def test_messages_of_long_texts_equal_a_plain_recursion():
    rng = np.random.default_rng(0)
    first = np.array([0, 3, 3, 900, 901, 1157, 1413 + 257])
    evidence, change = rng.random((first[-1], 3)), rng.random((3, 3))
    expected = np.empty_like(evidence)
    for a, b in zip(first[:-1], first[1:]):
        now = np.full(3, 1 / 3)
        for i in range(a, b):
            expected[i] = now
            now = now * evidence[i] @ change
            now /= now.sum()
    assert np.allclose(L.messages(evidence, first, change), expected)
