"""Small invented corpora for the tests of the text operators."""

import random

import pyarrow as pa

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, word long"

#: Made up for the tests: null, empty, blank, wordless, tiny, non-Latin and repeated texts.
ODD_TEXTS = [None, "", " \n\t ", "!?", "a", "été — 東京 ñ", "one two three four five six seven", "one two three four five six seven", "x" * 5000]


def sentence(rng: random.Random, n: int, start: str = "w") -> str:
    return " ".join(f"{start}{rng.randrange(3000)}" for _ in range(n))


def documents(spark, texts, ids=None, langs=None):
    """Documents with two further columns whose names the operators use inside."""
    ids = list(range(len(texts))) if ids is None else ids
    langs = langs or ["en"] * len(texts)
    rows = [(i, t, lang, "made up", None if t is None else len(t), "clash", 7) for i, t, lang in zip(ids, texts, langs)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Odd texts with a null id and a repeated row."""
    ids = [*range(len(ODD_TEXTS) - 1), None]
    return documents(spark, [*ODD_TEXTS, ODD_TEXTS[4]], [*ids, 4])


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def as_array(texts):
    return pa.array(texts, pa.string())
