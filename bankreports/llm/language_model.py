"""Log probabilities of texts under a hierarchical Pitman-Yor model of words.

Each word is a dish, and each context a restaurant whose customers are the words that
followed it. Every word is a context, and so is the start of a text. All contexts share one
parent restaurant, whose parent gives every word the same chance. Gibbs sweeps seat each
dish's customers anew, given all other seats; probabilities are averages over the sweeps.

Given how many tables each restaurant has, the seats of different words do not depend on
each other. So pairs of a word and the word before are dealt out to buckets by word, and a
bucket seats its own words with nothing but the totals of the contexts that it holds. Those
are summed by context and sent to each bucket that needs them. Words that would fill a
large part of a bucket alone have their pairs spread over all buckets, and what the parent
restaurant has of them is summed over all. Each part of the texts asks for each of its
distinct pairs once, so a common pair does not fill a bucket either.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankreports.llm import words as W
from bankreports.llm.grouped import whole_groups
from bankreports.sources.tables import run_folder, write_table

#: The most common words travel as small numbers, by frequency, and all others as their codes.
NUMBERED = 1 << 17
#: Discount and strength of all restaurants.
DISCOUNT, STRENGTH = 0.75, 1.0
#: Sweeps over all seats, and those of them that are left out of the averages.
SWEEPS, UNUSED = 6, 2
#: Times that all words are seated anew with the totals of the last time, before the texts are scored.
SEATINGS = 1
#: Tokens handled at once in a text's task, and tokens of a bucket.
PART_TOKENS, BUCKET_TOKENS = 1 << 20, 2 << 20
#: A numbered word with more tokens than this is spread over all buckets.
SPREAD_TOKENS = BUCKET_TOKENS // 16
#: Additive smoothing of the plain word frequencies.
SMOOTHING = 0.1
#: Code of the token that ends every text.
END = np.uint64(1)


@dataclass
class Tokens:
    """Words of some texts, each text with an end token: word codes, texts, and the word before (the end token at a text's start)."""

    word: np.ndarray
    text: np.ndarray
    before: np.ndarray


def _tokens(block: W.Block) -> Tokens:
    w = W.words(block, W.FOLDED)
    word = np.insert(w.code, w.first[1:], END)
    text = np.repeat(np.arange(len(block)), np.diff(w.first) + 1)
    return Tokens(word, text, np.append(END, word[:-1]))


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
    """Rows with their tokens, in parts of about ``PART_TOKENS``."""
    for batch in batches:
        start, end, held = 0, 0, []
        for block in W.blocks(batch["text"]):
            found = _tokens(block)
            found.text += end - start
            held.append(found)
            end += len(block)
            if end == batch.num_rows or sum(len(t.word) for t in held) >= PART_TOKENS:
                yield batch.slice(start, end - start), Tokens(*(np.concatenate(x) for x in zip(*(vars(t).values() for t in held))))
                start, held = end, []


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed numbers after their size: first all their lowest bytes, last all their highest, which are mostly zero."""
    planes = numbers.view(np.uint8).reshape(-1, numbers.itemsize).T
    return numbers.nbytes.to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _cut(numbers: np.ndarray, first: np.ndarray) -> pa.Array:
    """A binary for each run of the numbers; runs begin at ``first``."""
    return pa.array(map(_packed, np.split(numbers, first[1:])), pa.binary())


def _joined(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of such binaries, and how many each row has."""
    rows = [_unpacked(x, kind) for x in column.to_pylist()]
    return np.concatenate(rows), np.array([len(x) for x in rows])


@dataclass
class Vocabulary:
    """What is known of the whole corpus before any seating: its size, and its most common words.

    ``numbered`` has those that travel as numbers, the most common first. ``common`` (sorted, with
    ``counts``) has those of them that are spread over all buckets.
    """

    tokens: int
    distinct: int
    numbered: np.ndarray
    common: np.ndarray
    counts: np.ndarray

    def __post_init__(self) -> None:
        self._order = np.argsort(self.numbered)
        self._sorted = self.numbered[self._order]

    @property
    def bucket_width(self) -> np.uint64:
        return np.uint64((1 << 64) // max(1, math.ceil(self.tokens / BUCKET_TOKENS)) - 1)

    def place(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each word among the common ones, and whether it is one."""
        if not len(self.common):
            return np.zeros(len(code), np.int64), np.zeros(len(code), bool)
        at = np.minimum(np.searchsorted(self.common, code), len(self.common) - 1)
        return at, self.common[at] == code

    def cut_words(self, code: np.ndarray, first: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Two binaries for each run of words: their numbers from 1 on, and the codes of those without one (0)."""
        number = np.zeros(len(code), np.uint32)
        if len(self._sorted):
            at = np.minimum(np.searchsorted(self._sorted, code), len(self._sorted) - 1)
            known = self._sorted[at] == code
            number[known] = self._order[at[known]] + 1
        other = number == 0
        return _cut(number, first), _cut(code[other], np.append(0, np.cumsum(other))[first])

    def joined_words(self, numbers: pa.Array, codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All words of two such columns, and how many each row has."""
        number, held = _joined(numbers, np.uint32)
        code = np.append(np.uint64(0), self.numbered)[number]
        code[number == 0] = _joined(codes, np.uint64)[0]
        return code, held

    def spread(self, word: np.ndarray, before: np.ndarray) -> np.ndarray:
        """What deals pairs out to buckets: the word, for common words the pair."""
        return np.where(self.place(word)[1], W.mix(word + W.mix(before)), word)

    def base_score(self, count: np.ndarray) -> np.ndarray:
        return np.log10((count + SMOOTHING) / (self.tokens + SMOOTHING * (self.distinct + 1)))


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, t in _parts(batches):
        word, count = np.unique(t.word[rows["learn"].to_numpy(zero_copy_only=False)[t.text]], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(count)], ["word", "n"])


def _vocabulary(spark: SparkSession, texts: DataFrame) -> Vocabulary:
    path = run_folder(spark, "language_model", uuid.uuid4().hex)
    write_table(texts.where("learn").mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), path)
    counts = spark.read.parquet(path)
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    most = counts.orderBy(F.desc("n"), "word").limit(NUMBERED).toArrow()
    word, n = most["word"].to_numpy().view(np.uint64), most["n"].to_numpy()
    common = np.flatnonzero(n > SPREAD_TOKENS)
    common = common[np.argsort(word[common])]
    return Vocabulary(size[0], size[1], word, word[common], n[common])


@dataclass
class Totals:
    """Customers and tables of some contexts' restaurants; the last entry is their parent's."""

    customers: np.ndarray
    tables: np.ndarray


def _tables(customers: np.ndarray, new: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Seat all customers of each dish in turn; ``new`` is a new table's weight.

    Returns each dish's tables, and how many were to be expected as each customer came: as many on average,
    with less chance in it.

    After the first 16 customers of a dish, a sixteenth more of them choose at the same time.
    """
    tables = np.minimum(customers, 1)
    expected = tables.astype(float)
    open_ = np.flatnonzero(customers > 1)
    seated = np.ones(len(open_), np.int64)
    while len(open_):
        coming = np.minimum(np.maximum(seated // 16, 1), customers[open_] - seated)
        weight = new[open_]
        chance = weight / (seated - DISCOUNT * tables[open_] + weight)
        tables[open_] += rng.binomial(coming, chance)
        expected[open_] += coming * chance
        seated += coming
        left = seated < customers[open_]
        open_, seated = open_[left], seated[left]
    return tables, expected


def seat(word: np.ndarray, context: np.ndarray, n: np.ndarray, totals: Totals, distinct: int, seed: int, spread: np.ndarray | int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gibbs sweeps over the seats of some words, given all restaurants' totals.

    ``word`` numbers the words from 0; there are ``n`` customers for each (word, context).
    ``spread`` has each word's customers in the parent restaurant if other buckets hold some of its pairs, else 0.
    Returns each pair's mean probability, its tables, and each word's tables in the parent restaurant.
    """
    rng = np.random.default_rng(seed)
    new = STRENGTH + DISCOUNT * totals.tables
    everywhere = new[-1] / (distinct + 1)
    tables, mean = np.minimum(n, 1), np.zeros(len(n))
    above = np.zeros(0, np.int64)
    for sweep in range(SWEEPS):
        sent = np.where(spread, spread, np.bincount(word, tables).astype(np.int64))
        above, _ = _tables(sent, np.full(len(sent), everywhere), rng)
        others = np.maximum(sent[word] - tables - DISCOUNT * above[word], 0) + everywhere
        tables, expected = _tables(n, new[context] * others / (STRENGTH + totals.customers[-1]), rng)
        if sweep >= UNUSED:
            sent = np.where(spread, spread, np.bincount(word, tables))
            parent = (np.maximum(sent - DISCOUNT * above, 0) + everywhere) / (STRENGTH + totals.customers[-1])
            mean += (n - DISCOUNT * expected + new[context] * parent[word]) / (STRENGTH + totals.customers[context])
    return mean / (SWEEPS - UNUSED), tables, above


def _pairs(code: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that puts equal (word, context) pairs together, each pair's start in it, and each pair's word number."""
    order = np.lexsort((context, code))
    code, context = code[order], context[order]
    new_word = np.ones(len(order), bool)
    new_word[1:] = code[1:] != code[:-1]
    new = new_word.copy()
    new[1:] |= context[1:] != context[:-1]
    start = np.flatnonzero(new)
    return order, start, np.cumsum(new_word)[start] - 1


_TEXTS = "array<struct<id: {}, held_out: boolean, n_tokens: long>>"
_WORDS = ("word", "word_code", "before", "before_code")
_DEALT = f"part long, bucket long, texts {{}}, {', '.join(f'{c} binary' for c in _WORDS)}, n binary, place binary, length binary"
_TOTALS = "home long, bucket long, customers binary, tables binary"


def _dealt(vocabulary: Callable[[], Vocabulary]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each part of the texts its distinct pairs for each bucket, and a row with its texts.

    ``n`` counts the pair's tokens to learn from. In the order of all the part's pairs, the row with the
    texts has each pair's number of tokens (``length``) and each token's text (``place``).
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary()
        task = TaskContext.get().partitionId() << 32
        for number, (rows, t) in enumerate(_parts(batches)):
            learn = rows["learn"].to_numpy(zero_copy_only=False)
            order, start, _ = _pairs(t.word, t.before)
            n = np.add.reduceat(learn[t.text[order]], start, dtype=np.uint32)
            word, before = t.word[order[start]], t.before[order[start]]
            bucket = v.spread(word, before) // v.bucket_width
            by_bucket = np.argsort(bucket, kind="stable")
            bucket, first = np.unique(bucket[by_bucket], return_index=True)
            length = np.diff(np.append(start, len(order)))
            rank = np.empty(len(start), np.int64)
            rank[by_bucket] = np.arange(len(start))
            place = t.text[order[np.argsort(np.repeat(rank, length), kind="stable")]]
            texts = pa.StructArray.from_arrays([rows["id"], pa.array(~learn), pa.array(np.bincount(t.text, minlength=rows.num_rows))], ["id", "held_out", "n_tokens"])
            some = len(bucket)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(some + 1, task + number)),
                    pa.array(np.append(bucket.astype(np.int64), -1 - task - number)),
                    pa.ListArray.from_arrays(pa.array([0] * (some + 1) + [len(texts)], pa.int32()), texts),
                    *(pa.concat_arrays([x, pa.nulls(1, pa.binary())]) for x in (*v.cut_words(word[by_bucket], first), *v.cut_words(before[by_bucket], first), _cut(n[by_bucket], first))),
                    *(pa.array([None] * some + [_packed(x.astype(np.uint32))], pa.binary()) for x in (place, length[by_bucket])),
                ],
                ["part", "bucket", "texts", *_WORDS, "n", "place", "length"],
            )

    return run


@dataclass
class Bucket:
    """Distinct pairs of a bucket, ordered by word: words (numbered from 0, and as codes), words before, customers.

    ``order`` and ``start`` lead from the rows' pairs to the distinct ones; ``held`` has the rows' lengths.
    """

    word: np.ndarray
    code: np.ndarray
    before: np.ndarray
    n: np.ndarray
    order: np.ndarray
    start: np.ndarray
    held: np.ndarray


def _bucket(rows: pa.RecordBatch, v: Vocabulary) -> Bucket:
    code, held = v.joined_words(rows["word"], rows["word_code"])
    before, n = v.joined_words(rows["before"], rows["before_code"])[0], _joined(rows["n"], np.uint32)[0]
    order, start, word = _pairs(code, before)
    first = order[start]
    return Bucket(word, code[first], before[first], np.add.reduceat(n[order].astype(np.int64), start), order, start, held)


@dataclass
class Above:
    """What all buckets together know: the parent restaurant's customers of each common word, and its totals."""

    common: np.ndarray
    totals: Totals


def _seated(own: Bucket, known: pa.RecordBatch, v: Vocabulary, above: Above, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """:func:`seat` for a bucket's words; ``known`` has the totals of its contexts."""
    context = np.unique(own.before, return_inverse=True)[1]  # in the order of the totals, which come by home
    totals = (np.append(_joined(known[c], np.int64)[0], x) for c, x in (("customers", above.totals.customers), ("tables", above.totals.tables)))
    place, common = v.place(own.code)
    spread = np.zeros(own.word[-1] + 1, np.int64)
    spread[own.word[common]] = above.common[place[common]]
    return seat(own.word, context, own.n, Totals(*totals), v.distinct, seed, spread)


def _restaurants(vocabulary: Callable[[], Vocabulary], above: Above | None) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Customers and tables of each context from the bucket's pairs: one table a dish at first, then seated given ``above``.

    Contexts are dealt out to homes, where they are summed. ``parent`` has the parent restaurant's
    customers of each common word, then all its customers and all its tables of other words.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary()
        for batch, first in whole_groups(batches, ["bucket"]):
            for a, b in zip(first[:-1], first[1:]):
                rows = batch.slice(a, b - a)
                own = _bucket(rows.filter(rows["word"].is_valid()), v)
                if above is None:
                    tables, higher = np.minimum(own.n, 1), np.minimum(np.bincount(own.word, own.n), 1)
                else:
                    _, tables, higher = _seated(own, rows.filter(rows["customers"].is_valid()), v, above, rows["bucket"][0].as_py())
                place, common = v.place(own.code)
                higher[own.word[common]] = 0
                parent = np.append(np.bincount(place[common], tables[common], len(v.common)), (tables.sum(), higher.sum())).astype(np.int64)
                context, at = np.unique(own.before, return_inverse=True)
                sums = [np.bincount(at, x).astype(np.int64) for x in (own.n, tables)]
                home, cut = np.unique(context // v.bucket_width, return_index=True)
                columns = [*(_cut(x, cut) for x in sums), *v.cut_words(context, cut)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(home.astype(np.int64)), pa.array(np.full(len(home), rows["bucket"][0].as_py())), *columns, pa.array([parent.tolist()] + [None] * (len(home) - 1), pa.list_(pa.int64()))],
                    ["home", "bucket", "customers", "tables", "before", "before_code", "parent"],
                )

    return run


def _summed_contexts(vocabulary: Callable[[], Vocabulary]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The same rows with each context's customers and tables summed over all buckets; the contexts keep their order."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, first in whole_groups(batches, ["home"]):
            for a, b in zip(first[:-1], first[1:]):
                own = batch.slice(a, b - a)
                context, held = vocabulary().joined_words(own["before"], own["before_code"])
                at = np.unique(context, return_inverse=True)[1]
                sums = (np.bincount(at, _joined(own[c], np.int64)[0]).astype(np.int64)[at] for c in ("customers", "tables"))
                cuts = [_cut(x, np.cumsum(held) - held) for x in sums]
                yield pa.RecordBatch.from_arrays([own["home"], own["bucket"], *cuts], ["home", "bucket", "customers", "tables"])

    return run


def _learned(spark: SparkSession, dealt: DataFrame, v: Vocabulary, vocabulary: Callable[[], Vocabulary]) -> tuple[DataFrame, Above]:
    """Totals of each bucket's contexts and of what lies above them, after each word was seated given those before."""
    rows, above = dealt.where("bucket >= 0").select("bucket", *_WORDS, "n"), None
    pairs = rows
    for _ in range(1 + SEATINGS):
        path = run_folder(spark, "language_model", uuid.uuid4().hex)
        order = ["bucket"] if above is None else ["bucket", "home"]
        seated = rows.repartition("bucket").sortWithinPartitions(*order).mapInArrow(_restaurants(vocabulary, above), f"{_TOTALS}, before binary, before_code binary, parent array<long>")
        write_table(seated, path)
        found = spark.read.parquet(path)
        sums = found.select(F.posexplode("parent").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n")).toArrow()  # at most NUMBERED + 2 rows
        parent = np.zeros(len(v.common) + 2, np.int64)
        parent[sums["at"].to_numpy()] = sums["n"].to_numpy()
        above = Above(parent[:-2], Totals(parent[-2:-1], parent[-1:] + len(v.common)))
        contexts = found.drop("parent").repartition("home").sortWithinPartitions("home").mapInArrow(_summed_contexts(vocabulary), _TOTALS)
        rows = pairs.unionByName(contexts, allowMissingColumns=True)
    return contexts, above


def _scored(vocabulary: Callable[[], Vocabulary], above: Above) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Seat each bucket's words and answer each part with its pairs' scores; rows that hold texts pass through."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary()
        passed = ["part", "bucket", "texts", "place", "length"]
        for batch, first in whole_groups(batches, ["bucket"]):
            for a, b in zip(first[:-1], first[1:]):
                rows = batch.slice(a, b - a)
                bucket = rows["bucket"][0].as_py()
                if bucket < 0:
                    nothing = pa.nulls(len(rows), pa.binary())
                    yield pa.RecordBatch.from_arrays([*(rows[c] for c in passed), nothing, nothing], [*passed, "count", "score"])
                    continue
                asked = rows.filter(rows["word"].is_valid())
                known = rows.filter(rows["customers"].is_valid())
                own = _bucket(asked, v)
                probability, *_ = _seated(own, known, v, above, bucket)
                place, common = v.place(own.code)
                count = np.bincount(own.word, own.n)[own.word]
                count[common] = v.counts[place[common]]
                length = np.diff(np.append(own.start, len(own.order)))
                answers = []
                for x in (count.astype(np.int64), np.log10(probability).astype(np.float32)):
                    values = np.empty(len(own.order), x.dtype)
                    values[own.order] = np.repeat(x, length)
                    answers.append(_cut(values, np.cumsum(own.held) - own.held))
                yield pa.RecordBatch.from_arrays([*(asked[c] for c in passed), *answers], [*passed, "count", "score"])

    return run


def _summed(vocabulary: Callable[[], Vocabulary]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each part's texts with the sums over their tokens. A part's first row holds the texts, the others answers in order."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary()
        for batch, first in whole_groups(batches, ["part"]):
            for a, b in zip(first[:-1], first[1:]):
                texts = batch["texts"][a].values
                place, length = (_joined(batch[c].slice(a, 1), np.uint32)[0] for c in ("place", "length"))
                answers = batch.slice(a + 1, b - a - 1)
                count, score = _joined(answers["count"], np.int64)[0], _joined(answers["score"], np.float32)[0]
                known, base, score = (np.bincount(place, np.repeat(x, length), len(texts)) for x in (count > 0, v.base_score(count), score))
                yield pa.RecordBatch.from_arrays(
                    [*texts.flatten(), pa.array(known.astype(np.int64)), pa.array(base), pa.array(score)], ["id", "held_out", "n_tokens", "n_known", "base_score", "score"]
                )

    return run


def score_texts(spark: SparkSession, docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of each text under a model of the texts that are not ``held_out``.

    Returns the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens that the learned texts have),
    ``train_tokens``, ``base_score`` (from plain word frequencies) and ``score`` (from the
    hierarchical model). Words are runs without blanks, A-Z taken as a-z; each text has an end
    token besides. Null and empty texts have only that. Every row of ``docs`` gives a row, also with a
    repeated or null id; a null in ``held_out`` counts as false. Without texts to learn from, every
    word has probability 1 in both scores. Other columns are not read.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), (~F.coalesce(held_out, F.lit(False))).alias("learn"))
    v = _vocabulary(spark, texts)
    sent = spark.sparkContext.broadcast(v)
    vocabulary = lambda: sent.value
    id_type = docs.schema[id_column].dataType.simpleString()
    kind = _TEXTS.format(id_type)
    dealt = texts.mapInArrow(_dealt(vocabulary), _DEALT.format(kind))
    contexts, above = _learned(spark, dealt, v, vocabulary)
    by_bucket = dealt.unionByName(contexts, allowMissingColumns=True).repartition("bucket").sortWithinPartitions("bucket", "home")
    answered = by_bucket.mapInArrow(_scored(vocabulary, above), f"part long, bucket long, texts {kind}, place binary, length binary, count binary, score binary")
    by_part = answered.repartition("part").sortWithinPartitions("part", "bucket")
    found = by_part.mapInArrow(_summed(vocabulary), f"id {id_type}, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return found.select(F.col("id").alias(id_column), "held_out", "n_tokens", "n_known", F.lit(v.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document of a corpus folder by a model of nine tenths of them, chosen by a hash of the id."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_texts(spark, docs, F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
