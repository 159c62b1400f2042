"""Token alignment against one made token by token with the public libraries."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from bankreports.llm import token_alignment as A
from tests.llm.rows import ODD_TEXTS, documents, sentence

#: Made up for the tests: blanks, line breaks, special tokens' strings, other scripts, and a sign that one side cannot spell.
TEXTS = [
    *ODD_TEXTS, "  two  blanks \n\n and\ttabs ", "<|endoftext|> and </s> or <s>", "naïve café — 東京タワー 🙂🙂", "a ▁ b", "12 345,67 don't WE'LL",
    " no break", "é ﬁ", "one two three four five six seven\x00", " ",
]


@pytest.fixture(scope="module")
def sides():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    return first, second, A.load(folder).strings


def by_token(sides, text):
    """Token numbers, groups as text and linked pairs."""
    first, second, strings = sides
    a = first.encode(" " + text, add_special_tokens=False).ids if text else []
    b = second.encode(text) if text else []
    spelled = [b"".join(s[i] for i in own) for s, own in zip(strings, (a, b))]
    if not text or spelled != [b" " + text.encode()] * 2:
        return 0, 0, "", []
    groups, links, rest = [], [], list(a)
    own_a, own_b = [], []
    for token in b:
        own_b.append(token)
        wanted = sum(len(strings[1][t]) for t in own_b)
        while sum(len(strings[0][t]) for t in own_a) < wanted:
            own_a.append(rest.pop(0))
        if sum(len(strings[0][t]) for t in own_a) == wanted:
            groups.append(",".join(map(str, own_a)) + "|" + ",".join(map(str, own_b)))
            links.append((own_a[-1], own_b[-1]))
            own_a, own_b = [], []
    return len(a), len(b), ";".join(groups), links


@pytest.mark.parametrize("frequent", [A.FREQUENT, 5, 0])
def test_rows_equal_those_made_token_by_token(spark, sides, monkeypatch, frequent):
    monkeypatch.setattr(A, "FREQUENT", frequent)
    rng = random.Random(2)
    texts = TEXTS + [sentence(rng, n, start) for n, start in ((40, "w"), (300, "über"), (40, "w"))] + TEXTS[9:12]
    expected = [by_token(sides, t or "") for t in texts]
    counts = Counter(link for *_, links in expected for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    ids = [None, 3, 3, *range(3, len(texts))]
    docs = documents(spark, texts, ids)
    found = A.align_tokenizers(spark, docs).select("id", "n_first", "n_second", "groups", "n_links", "n_best", "count_sum")
    rows = [
        (i, n_a, n_b, groups, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
        for i, (n_a, n_b, groups, links) in zip(ids, expected)
    ]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, rows))
    assert A.align_tokenizers(spark, docs.limit(0)).collect() == []


def test_forgetting_changes_nothing(sides, monkeypatch):
    monkeypatch.setattr(A, "REMEMBERED", 3)
    aligner = A.load()
    for text in [t or "" for t in TEXTS] * 2:
        ((n_first, n_second, groups, links),) = aligner.align([text])
        pairs = [(x >> 32, x & (1 << 32) - 1) for x in links.tolist()]
        assert (n_first, n_second, groups, pairs) == by_token(sides, text)
