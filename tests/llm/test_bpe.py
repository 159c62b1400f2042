"""Token ids and decoded texts against the public library, and token counts of lines."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from bankreports.llm import bpe
from bankreports.llm.token_counts import section_token_counts
from tests.llm.rows import ODD_TEXTS, documents

TEXTS = [*ODD_TEXTS, "It's  a\ttest\n\n of 12345 things,they'll say… ", "<|endoftext|> inside <|endoftext|>", "\u00a0\u2003 x\u0085", "été" * 300, "🙂👩‍👩‍👧 क्षि"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))


def test_ids_and_texts_equal_the_librarys(spark, library):
    found = bpe.encode(spark, documents(spark, TEXTS), decoded="decoded").collect()
    assert len(found) == len(TEXTS)
    for row in found:
        ids = library.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
        assert row["id"] == "clash"


def test_lines_add_up_to_the_whole_text(spark, library):
    texts = ["one\ntwo words\n\n\nthree", "a \n b", "no break", "ends\n", None]
    rows = section_token_counts(spark, documents(spark, texts)).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["section"])
        assert sum(r["n_tokens"] for r in own) == len(library.encode(text or "", add_special_tokens=False).ids)
        assert "".join((text or "")[r["char_start"] : r["char_end"]] for r in own) == (text or "")
