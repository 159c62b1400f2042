"""Languages of texts by a linear-chain conditional random field over their words.

Every word gets a label. What speaks for a language are the word itself, its first and last
bytes and its byte pairs; learned transitions say how readily languages switch from one
word to the next. Forward and backward messages give each word's chances, so texts that
switch between languages are labelled word by word. A text's language is the one that most of
its words are expected to have.

The field is fitted on sequences spliced from pieces of labelled texts, which shows it both
words and switches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankreports.llm import words as W

#: Labelled texts that the field is fitted on, for each language at most.
EXAMPLES = 500
#: Sequences spliced from them, their words, and the words of a piece.
SEQUENCES, SEQUENCE_WORDS, PIECE_WORDS = 3000, 30, (4, 24)
STEPS, RATE, PENALTY = 40, 0.5, 1e-5
#: Word beginnings and ends that count as features, in bytes.
AFFIXES = ((2, False), (3, False), (4, False), (2, True), (3, True), (4, True))
#: log2 of the weights kept for each affix length, and for whole words.
AFFIX_BITS, LEXICON_BITS = 16, 18
PAIRS = 1 << 16
WEIGHTS = PAIRS + len(AFFIXES) * (1 << AFFIX_BITS) + (1 << LEXICON_BITS)
#: Words over which messages are passed step by step; longer texts are cut into such stretches.
STRETCH = 256
UNKNOWN = "und"


def _word_features(block: W.Block, w: W.Words) -> np.ndarray:
    """Weights of each word's affixes and of itself, a row for each word."""
    columns, at = [], PAIRS
    for length, from_end in AFFIXES:
        columns.append(at + (W.affixes(block, w, W.ALNUM, length, from_end) >> np.uint64(64 - AFFIX_BITS)).astype(np.int32))
        at += 1 << AFFIX_BITS
    columns.append(at + (w.code >> np.uint64(64 - LEXICON_BITS)).astype(np.int32))
    return np.stack(columns, 1)


def _byte_pairs(block: W.Block, w: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """Weights of all byte pairs in words, a blank before each word included, and each word's first entry."""
    length = w.end - w.start
    first = np.cumsum(length) - length
    inside = np.arange(length.sum()) - np.repeat(first - w.start, length)
    folded = W.ALNUM.folded[block.data[inside]].astype(np.int32)
    before = np.append(np.int32(32), folded[:-1])
    before[first] = 32
    return 256 * before + folded, first


@dataclass
class Field:
    """Weights of features for each language, and of switches from one (row) to another."""

    languages: list[str]
    weights: np.ndarray
    switches: np.ndarray

    def evidence(self, block: W.Block, w: W.Words) -> np.ndarray:
        """exp of each word's weights for each language, scaled to at most 1."""
        pairs, first = _byte_pairs(block, w)
        total = np.add.reduceat(self.weights[pairs], first) + self.weights[_word_features(block, w)].sum(1)
        return np.exp(total - total.max(1, keepdims=True)).astype(float)

    def chances(self, evidence: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Chance of each language for each word; texts start at ``first`` (one more entry at the end)."""
        change = np.exp(self.switches)
        found = evidence * messages(evidence, first, change) * messages(evidence[::-1], first[-1] - first[::-1], change.T)[::-1]
        return found / found.sum(1, keepdims=True)


def _scaled(x: np.ndarray) -> np.ndarray:
    return x / x.sum(-1, keepdims=True)


def messages(evidence: np.ndarray, first: np.ndarray, change: np.ndarray) -> np.ndarray:
    """What the words before each word say about its language.

    A long text's stretches are first summed up as matrices, all at the same time. Chaining those
    gives what arrives at each stretch, and then all stretches pass their messages at the same time.
    """
    k = evidence.shape[1]
    count = -(-np.diff(first) // STRETCH)
    number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    start = np.repeat(first[:-1], count) + number * STRETCH
    length = np.minimum(np.repeat(first[1:], count) - start, STRETCH)

    follows = np.flatnonzero(number > 0)
    passed = np.broadcast_to(np.eye(k), (len(follows), k, k))
    for i in range(STRETCH if len(follows) else 0):
        passed = passed * evidence[start[follows - 1] + i][:, None] @ change
        passed = passed / passed.sum((1, 2), keepdims=True)
    arriving = np.full((len(start), k), 1 / k)
    by_number = np.argsort(number[follows], kind="stable")
    for group in np.split(by_number, np.flatnonzero(np.diff(number[follows][by_number])) + 1):
        arriving[follows[group]] = _scaled((arriving[follows[group] - 1][:, None] @ passed[group])[:, 0])

    out = np.empty_like(evidence)
    order = np.argsort(-length, kind="stable")
    start, now = start[order], arriving[order]
    open_ = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), "left")
    for i, n in enumerate(open_):
        at = start[:n] + i
        out[at] = now = now[:n]
        now = _scaled(now * evidence[at] @ change)
    return out


def _spliced(texts: pa.Array, labels: np.ndarray, rng: np.random.Generator) -> tuple[pa.Array, np.ndarray]:
    """Sequences of pieces of random texts, and the label of each of their words."""
    pieces: list[tuple[bytes, int, int]] = []
    per_text = -(-SEQUENCES * SEQUENCE_WORDS * 2 // (sum(PIECE_WORDS) * len(texts)))
    for block in W.blocks(texts):
        w = W.words(block, W.ALNUM)
        for i, (a, b) in enumerate(zip(w.first[:-1], w.first[1:])):
            for _ in range(per_text if b > a else 0):
                n = min(b - a, rng.integers(*PIECE_WORDS))
                at = rng.integers(a, b - n + 1)
                pieces.append((block.data[w.start[at] : w.end[at + n - 1]].tobytes(), labels[block.first_row + i], n))
    order = rng.permutation(len(pieces))
    sequences, words = [], np.zeros(0, np.int64)
    per_sequence = 2 * SEQUENCE_WORDS // sum(PIECE_WORDS) + 1
    for at in range(0, len(order), per_sequence):
        own = [pieces[i] for i in order[at : at + per_sequence]]
        sequences.append(b" ".join(p[0] for p in own).decode("utf-8", "replace"))
        words = np.append(words, np.repeat([p[1] for p in own], [p[2] for p in own]))
    return pa.array(sequences, pa.string()), words


def fit(texts: pa.Array, labels: np.ndarray, languages: list[str]) -> Field:
    """Raise the likelihood of the labels by gradient steps of all weights."""
    k = len(languages)
    field = Field(languages, np.zeros((WEIGHTS, k), np.float32), np.zeros((k, k)))
    sequences, label = _spliced(texts, labels, np.random.default_rng(1))
    parts = [(block, W.words(block, W.ALNUM)) for block in W.blocks(sequences, 1 << 30)]
    if not parts or not len(label):
        return field
    block, w = parts[0]
    pairs, first = _byte_pairs(block, w)
    own = _word_features(block, w)
    feature = np.concatenate((pairs, own.ravel()))
    word = np.concatenate((np.repeat(np.arange(len(label)), np.diff(np.append(first, len(pairs)))), np.repeat(np.arange(len(label)), own.shape[1])))
    used, feature = np.unique(feature, return_inverse=True)
    right = np.eye(k)[label]
    inner = np.ones(len(label), bool)
    inner[w.first[:-1][np.diff(w.first) > 0]] = False
    inner = np.flatnonzero(inner)  # words with one before them
    slopes, slopes_of_switches = np.full((len(used), k), 1e-8), np.full((k, k), 1e-8)
    for _ in range(STEPS):
        evidence, change = field.evidence(block, w), np.exp(field.switches)
        before = messages(evidence, w.first, change)
        after = messages(evidence[::-1], w.first[-1] - w.first[::-1], change.T)[::-1]
        error = _scaled(evidence * before * after) - right
        left, here = (before * evidence)[inner - 1], (evidence * after)[inner]
        both = left[:, :, None] * change * here[:, None]
        both = (both / both.sum((1, 2), keepdims=True)).sum(0) - right[inner - 1].T @ right[inner]
        step = np.stack([np.bincount(feature, e[word], len(used)) for e in error.T], 1) / len(label) + PENALTY * field.weights[used]
        step_of_switches = both / len(label) + PENALTY * field.switches
        slopes += step**2
        slopes_of_switches += step_of_switches**2
        field.weights[used] -= (RATE * step / np.sqrt(slopes)).astype(np.float32)
        field.switches -= RATE * step_of_switches / np.sqrt(slopes_of_switches)
    return field


def _labelled(field: Callable[[], Field]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        f = field()
        names = pa.array(f.languages, pa.string())
        for batch in batches:
            for block in W.blocks(batch["text"]):
                rows = batch.slice(block.first_row, len(block))
                w = W.words(block, W.ALNUM)
                share = np.zeros((len(block), len(f.languages)))
                if len(w.code):
                    chances, filled = f.chances(f.evidence(block, w), w.first), np.flatnonzero(np.diff(w.first))
                    share[filled] = np.add.reduceat(chances, w.first[filled]) / np.diff(w.first)[filled, None]
                known = rows["lettered"].to_numpy(zero_copy_only=False)
                best = pa.array(share.argmax(1), mask=~known)
                score = np.where(known, np.clip(share.max(1), 0, 1), 0)
                yield pa.RecordBatch.from_arrays([rows["id"], names.take(best).fill_null(UNKNOWN), pa.array(score)], ["id", "lang_pred", "score"])

    return run


def with_language(spark: SparkSession, docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Language of each text, learned from the rows of ``docs`` where ``learn`` holds and a language is given.

    Returns the id, ``lang_pred`` and ``score``: the share of the text's words that are expected to be of that
    language. Texts that are null or have no letter are ``und`` with score 0, and so is every text if
    there is nothing to learn from. Every row of ``docs`` gives a row, also with a repeated or null
    id. Languages and ids serve for learning only; other columns are not read.
    """
    text = F.col(text_column)
    known = docs.where(learn & F.col(lang_column).isNotNull() & text.isNotNull()).select(F.col(id_column).alias("id"), text.alias("text"), F.col(lang_column).alias("lang"))
    count = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    if not count:
        return rows.select(F.col("id").alias(id_column), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    languages = sorted(count)
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, -(-count[lang] // EXAMPLES))))[F.col("lang")]
    chosen = known.where(F.pmod(F.xxhash64(F.lit("language"), "id"), share) == 0).limit(2 * EXAMPLES * len(languages)).toArrow().sort_by("id")
    labels = np.searchsorted(np.array(languages), chosen["lang"].to_pylist()) if chosen.num_rows else np.zeros(0, np.int64)
    field = spark.sparkContext.broadcast(fit(chosen["text"].combine_chunks(), labels, languages))  # WEIGHTS numbers a language
    id_type = docs.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(_labelled(lambda: field.value), f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_column)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document of a corpus folder; a quarter of them, by a hash of the id, is held out of the learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = with_language(spark, docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
