"""Toxicity of documents by a classifier chain of sparse linear models.

The chain judges the label categories one after the other. Each category has a
logistic model over the words and word beginnings that tell its examples apart, and
over the probabilities that the chain gave to the categories before it. Those come
from models fitted on other folds of the examples, so later models learn how far
earlier ones can be trusted on new documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankreports.llm import words as W
from bankreports.llm.sampling import bounded_sample

#: Labelled documents that the chain is fitted on, at most: with the last category, and without.
POSITIVE, NEGATIVE = 2000, 4000
#: Bytes of word beginnings that count as features besides whole words.
BEGINNINGS = (3, 4, 5, 6)
#: Features of each model, and examples that must have one.
FEATURES, LEAST_EXAMPLES = 2000, 4
FOLDS = 5
STEPS, RATE, PENALTY = 300, 0.3, 1e-3
#: Probability above which a document is held to be of a category.
LIKELY = 0.4


def _features(block: W.Block, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs of a block; with ``wanted`` (sorted), the features' places in it instead."""
    w = W.words(block, W.ALNUM)
    texts, rows, codes = w.texts(), [], []
    if wanted is not None:
        first_bits = np.zeros(1 << 16, bool)
        first_bits[wanted >> np.uint64(48)] = True
    for found in (w.code, *(W.affixes(block, w, W.ALNUM, n) for n in BEGINNINGS)):
        own = texts
        if wanted is not None:
            near = first_bits[found >> np.uint64(48)]
            found, own = found[near], texts[near]
            place = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
            known = wanted[place] == found
            found, own = place[known], own[known]
        rows.append(own)
        codes.append(found)
    row, code = np.concatenate(rows), np.concatenate(codes)
    order = np.lexsort((code, row))
    row, code = row[order], code[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (code[1:] != code[:-1])
    return row[new], code[new]


@dataclass
class Linear:
    """A logistic model over the presence of features and some dense inputs."""

    codes: np.ndarray
    weights: np.ndarray
    dense: np.ndarray
    bias: float

    def probability(self, row: np.ndarray, place: np.ndarray, dense: np.ndarray) -> np.ndarray:
        """``place``: features as places in ``codes``; ``dense`` has a row for each text."""
        z = np.bincount(row, self.weights[place], len(dense)) + dense @ self.dense + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _places(codes: np.ndarray, row: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(codes):
        return row[:0], row[:0]
    place = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
    known = codes[place] == code
    return row[known], place[known]


def fit(row: np.ndarray, feature: np.ndarray, dense: np.ndarray, label: np.ndarray) -> Linear:
    """Keep the features that differ most between the labels (chi-square), then fit by gradient steps.

    Features are numbered from 0; the model has their numbers as codes.
    """
    n, p = len(label), label.sum()
    held = np.bincount(feature).astype(float)
    expected = held * p / max(n, 1)
    chi = (np.bincount(feature, label[row]) - expected) ** 2 / np.maximum(expected * (1 - held / n) * (1 - p / n), 1e-9)
    chi[held < LEAST_EXAMPLES] = 0
    best = np.argsort(-chi, kind="stable")[:FEATURES]
    codes = np.sort(best[chi[best] > 4])
    rows, place = _places(codes, row, feature)
    model = Linear(codes, np.zeros(len(codes)), np.zeros(dense.shape[1]), 0.0)
    slopes = [np.full(len(codes), 1e-6), np.full(dense.shape[1], 1e-6), 1e-6]
    for _ in range(STEPS):
        error = (model.probability(rows, place, dense) - label) / n
        steps = (np.bincount(place, error[rows], len(codes)) + PENALTY * model.weights, error @ dense + PENALTY * model.dense, error.sum())
        slopes = [s + g * g for s, g in zip(slopes, steps)]
        moves = [RATE * g / np.sqrt(s) for s, g in zip(slopes, steps)]
        model = Linear(codes, model.weights - moves[0], model.dense - moves[1], model.bias - moves[2])
    return model


def _numbered(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, feature) pairs with numbered features, and the features' codes. Those of few texts are left out."""
    rows, codes = [np.zeros(0, np.int32)], [np.zeros(0, np.uint64)]
    for block in W.blocks(texts):
        row, code = _features(block)
        rows.append((row + block.first_row).astype(np.int32))
        codes.append(code)
    row, code = np.concatenate(rows), np.concatenate(codes)
    del rows, codes
    ordered = np.sort(code)
    often = W.distinct(ordered[LEAST_EXAMPLES - 1 :][ordered[LEAST_EXAMPLES - 1 :] == ordered[: 1 - LEAST_EXAMPLES]])
    del ordered
    return *(x.astype(np.int32) for x in _places(often, row, code)), often


def fit_chain(texts: pa.Array, labels: np.ndarray) -> list[Linear]:
    """A model for each column of ``labels`` (0 and 1), in their order."""
    row, feature, codes = _numbered(texts)
    fold = np.arange(len(texts)) % FOLDS
    earlier, chain = np.zeros((len(texts), 0)), []
    for label in labels.T.astype(float):
        chain.append(fit(row, feature, earlier, label))
        unseen = np.zeros(len(texts))
        for k in range(FOLDS):
            here = fold != k
            mine = here[row]
            model = fit((np.cumsum(here) - 1)[row[mine]], feature[mine], earlier[here], label[here])
            other = ~mine
            unseen[~here] = model.probability(*_places(model.codes, row[other], feature[other]), earlier)[~here]
        earlier = np.column_stack((earlier, unseen))
    return [Linear(codes[m.codes], m.weights, m.dense, m.bias) for m in chain]


def probabilities(chain: list[Linear], texts: pa.Array) -> np.ndarray:
    """Probability of each category (columns) for each text. Null and empty texts have 0 for all."""
    wanted, out = W.distinct(np.concatenate([m.codes for m in chain])), [np.zeros((0, len(chain)))]
    for block in W.blocks(texts):
        row, place = _features(block, wanted) if len(wanted) else (np.zeros(0, np.int64),) * 2
        found = np.zeros((len(block), 0))
        for model in chain:
            found = np.column_stack((found, model.probability(*_places(model.codes, row, wanted[place]), found)))
        found[np.diff(block.offsets) == 0] = 0
        out.append(found)
    return np.concatenate(out)


def learned_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str]) -> list[Linear] | None:
    """The chain fitted on a bounded sample of the labelled documents; None if there are none.

    ``labels`` has ``doc_id`` and a column of 0 and 1 for each category, in the order of the
    chain; the last one is what the examples are balanced by. Rows with a null are no examples,
    and a document labelled twice is two examples. Without examples of both kinds, a category's
    probability says nothing new: it is near 0 or 1 as its examples are.
    """
    labels = labels.select("doc_id", *(F.col(c).cast("int") for c in categories)).dropna()
    chosen = [bounded_sample(labels.where(F.col(categories[-1]) == v), most, "doc_id") for v, most in ((1, POSITIVE), (0, NEGATIVE))]
    # At most POSITIVE + NEGATIVE rows of three numbers.
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))
    examples = docs.select("doc_id", "text").join(sample, "doc_id").limit(POSITIVE + NEGATIVE).orderBy("doc_id", *categories).toArrow()
    if not examples.num_rows:
        return None
    return fit_chain(examples["text"].combine_chunks(), np.column_stack([examples[c].to_numpy() for c in categories]))


def with_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Probability of each category for each row of ``docs`` (``doc_id`` and ``text``; other columns are not read).

    See :func:`learned_chain` for ``labels``. Without examples all probabilities are 0.
    """
    rows, found = docs.select("doc_id", "text"), learned_chain(docs, labels, categories)
    if found is None:
        return rows.select("doc_id", *(F.lit(0.0).alias(c) for c in categories))
    chain = spark.sparkContext.broadcast(found)  # at most FEATURES weights a category

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, probabilities(chain.value, batch["text"]).T)], ["doc_id", *categories])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, " + ", ".join(f"{c} double" for c in categories))


def without_toxic(spark: SparkSession, docs: DataFrame, labels: DataFrame, categories: Sequence[str]) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose last category is not likely. Without examples all stay."""
    found = learned_chain(docs, labels, categories)
    if found is None:
        return docs
    chain = spark.sparkContext.broadcast(found)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(probabilities(chain.value, batch["text"])[:, -1] <= LIKELY))

    return docs.mapInArrow(run, docs.schema)


def corpus_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels of a corpus folder as categories: low quality, then toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


CATEGORIES = ("low_quality", "toxic")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document of a corpus folder is toxic, with the chain's probabilities."""
    scored = with_toxicity(spark, spark.read.parquet(f"{folder}/documents.parquet"), corpus_labels(spark, folder), CATEGORIES)
    return scored.select("doc_id", (F.col("toxic") > LIKELY).alias("toxic"), F.col("toxic").alias("p_toxic"), F.col("low_quality").alias("p_low_quality"))
