"""Quality rules over whole texts, as a short-circuit cascade.

Each rule is timed and tried on a bounded sample. Rules then run in the order
of documents rejected per second of work, and a document leaves the cascade
at the first rule that rejects it. The order changes the work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankreports.llm import words as W
from bankreports.llm.sampling import bounded_sample

#: Rows on which costs and rejections are estimated.
SAMPLE_ROWS = 2000
WINDOW_WORDS = 5

SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
#: Bytes of letters; other scripts count as lower case.
LETTERS = UPPER + bytes([*range(97, 123), *range(128, 256)])


@dataclass(frozen=True)
class Rule:
    """``rejects`` takes a text's UTF-8 bytes."""

    name: str
    rejects: Callable[[bytes], bool]


def _count(text: bytes, of: bytes) -> int:
    return len(text) - len(text.translate(None, of))


def _symbols(text: bytes) -> bool:
    return 20 * _count(text, SYMBOLS) > len(text)


def _capitals(text: bytes) -> bool:
    return 2 * _count(text, UPPER) > _count(text, LETTERS)


def _repeated_lines(text: bytes) -> bool:
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(lines) >= 4 and 2 * len(set(lines)) < len(lines)


def _few_different_words(text: bytes) -> bool:
    found = text.split()
    return 10 * len(set(found)) < min(len(found), 500)


#: More than a twentieth symbols; mostly capitals; over half of at least four lines repeated; hardly any different words.
RULES = (
    Rule("symbols", _symbols),
    Rule("capitals", _capitals),
    Rule("repeated_lines", _repeated_lines),
    Rule("few_different_words", _few_different_words),
)


def in_order_of_yield(rules: Iterable[Rule], sample: list[bytes]) -> list[Rule]:
    """The rules by rejections per second on the sample, most first."""

    def rejected_per_second(rule: Rule) -> float:
        began = time.perf_counter()
        rejected = sum(map(rule.rejects, sample))
        return rejected / max(time.perf_counter() - began, 1e-9)

    return sorted(rules, key=rejected_per_second, reverse=True)


def first_rejection(rules: list[Rule], text: bytes) -> str | None:
    """Name of the first rule that rejects the text; later rules are not run."""
    return next((rule.name for rule in rules if rule.rejects(text)), None)


def _repeated(w: W.Words, n: int) -> np.ndarray:
    """Words of each text that lie in a run of ``n`` words found more than once in it."""
    codes, at = W.runs(w.code, n), np.arange(max(len(w.code) - n + 1, 0))
    texts = w.texts()
    inside = texts[at] == texts[at + n - 1]
    codes, at = W.mix(codes[inside] + texts[at[inside]].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), at[inside]
    order = np.argsort(codes)
    same = codes[order][1:] == codes[order][:-1]
    again = np.zeros(len(codes), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    steps = np.zeros(len(w.code) + 1, np.int64)
    np.add.at(steps, at[again], 1)
    np.add.at(steps, at[again] + n, -1)
    return np.bincount(texts[np.cumsum(steps[:-1]) > 0], minlength=len(w.first) - 1)


def _measured(rules: list[Rule]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch["text"]):
                w = W.words(block, W.EXACT)
                texts = [block.data[a:b].tobytes() for a, b in zip(block.offsets[:-1], block.offsets[1:])]
                starts_character = (block.data & 0xC0) != 0x80
                characters = np.concatenate(([0], np.cumsum(starts_character & W.EXACT.inside[block.data])))[block.offsets]
                lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
                columns = [
                    np.diff(w.first),
                    np.diff(characters),
                    np.array([_count(t, SYMBOLS) for t in texts]),
                    np.array([len(x) - len(set(x)) for x in lines]),
                    _repeated(w, WINDOW_WORDS),
                ]
                ids = batch["id"].slice(block.first_row, len(block))
                rejected = pa.array([first_rejection(rules, t) for t in texts], pa.string())
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(c.astype(np.int64)) for c in columns), rejected], ["id", *MEASURES, "rejected_by"])

    return run


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judged_quality(spark: SparkSession, docs: DataFrame, rules: Iterable[Rule] = RULES) -> DataFrame:
    """Measures of each text, and the rule that rejects it, if any.

    Returns ``doc_id``, the measures, ``base_failed`` (under ten words, or over a fifth of them in
    repeated five-word runs), ``rejected_by`` and ``kept``. Null and empty texts have zero everywhere and
    fail. Every row of ``docs`` gives a row; columns other than ``doc_id`` and ``text`` are not read.
    """
    sample = bounded_sample(docs.select("doc_id", "text").where("text IS NOT NULL"), SAMPLE_ROWS, "doc_id")
    order = in_order_of_yield(rules, [t.encode() for t in sample.toArrow()["text"].to_pylist()])
    id_type = docs.schema["doc_id"].dataType.simpleString()
    measures = ", ".join(f"{m} long" for m in MEASURES)
    found = docs.select(F.col("doc_id").alias("id"), "text").mapInArrow(_measured(order), f"id {id_type}, {measures}, rejected_by string")
    failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return found.select(
        F.col("id").alias("doc_id"), *MEASURES, failed.alias("base_failed"), "rejected_by", (~failed & F.col("rejected_by").isNull()).alias("kept")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document of a corpus folder."""
    judged = judged_quality(spark, spark.read.parquet(f"{folder}/documents.parquet"))
    return judged.drop("rejected_by")
