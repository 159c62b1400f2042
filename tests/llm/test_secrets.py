"""Secrets in made-up texts. None of the credentials is real."""

import random
import re
import string
import time

from bankreports.llm.secrets import find_secrets, without_secrets
from tests.llm.rows import by_id, documents

KEY = "AKIA" + "Q7" * 8


def test_patterns_inferred_formats_and_masks(spark):
    rng = random.Random(1)
    made_up = ["".join(rng.choices(string.ascii_uppercase + string.digits, k=16)) for _ in range(60)]
    texts = [f"words before AKIA{x} and after" for x in made_up]
    texts += [f'é api_key = "abcd1234efgh" and {KEY}', "Token: short", "0123456789abcdef" * 2, "plain words only, nothing else", "a " + "secret=" + "x" * 9]
    docs = documents(spark, texts)
    base = {i: [tuple(s) for s in spans] for i, (spans,) in by_id(find_secrets(spark, docs), "base").items()}
    assert base[60] == [(2, 25, "assign"), (31, 51, "access")]
    assert base[61] == [] and base[63] == []
    assert base[62] == [(0, 32, "hex")]
    assert base[64] == [(2, 18, "assign")]
    masked = {i: t for i, (t,) in by_id(without_secrets(spark, docs, "***"), "text").items()}
    assert masked[60] == 'é ***" and ***'
    assert masked[0] == "words before *** and after"
    assert masked[63] == texts[63]


def test_a_known_format_without_its_keyword(spark):
    rng = random.Random(8)

    def made_up():
        return "tk-" + "".join(rng.choices(string.ascii_lowercase + string.digits, k=20)) + "7x"

    texts = [f"some words and token={made_up()} then more ordinary words of the text" for _ in range(80)]
    bare = made_up()
    texts += [f"it was {bare} all along", "version-2-of-the-ordinary-words", "isn't section12ofthelongdocument a word"]
    found = by_id(find_secrets(spark, documents(spark, texts)), "spans")
    assert [tuple(s) for s in found[80][0]] == [(7, 7 + len(bare), "inferred")]
    assert found[81] == found[82] == ([],)


def test_a_short_format_with_dots_and_without_digits(spark):
    """Credentials made up of letters and dots: found without a keyword, also at the end of a sentence."""
    rng = random.Random(4)

    def made_up():
        return ".".join("".join(rng.choices("bcdfghjkqxz", k=4)) for _ in range(3))

    texts = [f"some words and secret={made_up()} then more ordinary words of the text" for _ in range(80)]
    bare = made_up()
    texts += [f"It was {bare}.", "additional ordinary sentences without anything remarkable........"]
    found = by_id(find_secrets(spark, documents(spark, texts)), "spans")
    assert [tuple(s) for s in found[80][0]] == [(7, 7 + len(bare), "inferred")]
    assert found[81] == ([],)


def test_patterns_equal_a_plain_search_of_each_text(spark):
    rng = random.Random(3)
    pieces = ["password", "Token", "api_key", "API-key", "apikey", "=", ": ", " ", "'", '"', "\n", "é", "AKIA", "AKIAAKIA", "0a1b2c3d" * 2, "0a1b2c3d" * 4, "Zz9/+", "....", "secret"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(300)]
    found = by_id(find_secrets(spark, documents(spark, texts)), "base", "spans")
    keyword = r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
    for i, text in enumerate(texts):
        expected = [(m.start(), m.end(), "assign") for m in re.finditer(keyword + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[1]) >= 8]
        expected += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        expected += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        base, spans = ([tuple(s) for s in column] for column in found[i])
        assert base == sorted(expected, key=lambda s: (s[0], ["assign", "access", "hex"].index(s[2])))
        assert set(base) <= set(spans)


def test_a_long_text_full_of_secrets_and_candidates(spark):
    """5 MB of made-up credentials in one text."""
    text = f"password={'Ab3' * 5} and {'Zq-81' * 4} or " * 110_000
    start = time.monotonic()
    (base,) = by_id(find_secrets(spark, documents(spark, [text])), "base")[0]
    assert len(base) == 110_000
    assert time.monotonic() - start < 60
