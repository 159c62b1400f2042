"""How the tokens of two public tokenizers correspond in each text.

A text is encoded whole by both. Wherever a token of each ends at the same byte, the text is
cut: the tokens between two cuts form a group, and the two that end there are linked.

Tokens that begin with a blank mark most of these places at once. If both tokenizers have
one at the same byte, the tokens before it end together, and the text is split there into windows of
few tokens. Windows recur all the time, so each is aligned once and then remembered by its token ids.

Links are counted over all texts. A text's own links meet these counts without moving them
all: the most frequent pairs go to every task, up to a fixed number, and only the rarer ones are joined.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankreports.llm import bpe
from bankreports.llm import words as W
from bankreports.sources.tables import run_folder, write_table

PIECES_FILE = "piece_bpe_32k.model"
#: How the byte-level tokenizer cuts a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Windows that a task remembers; beyond that it starts over.
REMEMBERED = 300_000
#: Added to the second tokenizer's ids where both stand in a row.
SECOND = 1 << 20
#: Most frequent pairs of linked ids that every task holds: 17 bytes each.
FREQUENT = 1 << 18


class Aligner(dict):
    """Both tokenizers. As a dictionary it remembers the alignment of each window of token ids."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.made_of = byte_level, pieces
        own = bpe.Coder(byte_level)
        special = {np.frombuffer(i, "<u4")[0] for i in own.special.values()}
        ranks = {token: i for i, token in enumerate(own.strings) if i not in special}
        self.first = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.strings = own.strings, [
            bytes([int(n[3:5], 16)]) if self.second.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)
        ]
        self.lengths = [np.array([len(s) for s in side]) for side in self.strings]
        self.signed = np.array([f"{i}{sign}" for sign in ",|;\n" for i in range(len(own.strings))], object)
        self.marked = [np.array([s[:1] == b" " for s in side]) for side in self.strings]

    def __reduce__(self):
        return Aligner, self.made_of

    def learn(self, windows: list[bytes]) -> None:
        """Align windows of ids that are new, all at once: their groups as text, and their links as packed pairs of ids."""
        both = np.frombuffer(b"".join(windows), np.int32)
        of_first = both < SECOND
        ids = both[of_first], both[~of_first] - SECOND
        # Both sides of a window spell the same bytes, so the windows stay aligned in a row.
        ends, other_ends = (np.cumsum(lengths[own]) for lengths, own in zip(self.lengths, ids))
        near = np.searchsorted(ends, other_ends)
        last = np.flatnonzero(ends[near] == other_ends)
        last = near[last], last
        links = (ids[0][last[0]].astype(np.int64) << 32 | ids[1][last[1]]).tobytes()
        closed = np.searchsorted(last[0], np.cumsum(of_first)[np.cumsum([len(w) // 4 for w in windows]) - 1] - 1)

        # Each group's ids in a row: the first side's, then the other's. A sign follows each id.
        count = len(self.lengths[0])
        sign = [np.zeros(len(own), np.int64) for own in ids]
        sign[0][last[0]], sign[1][last[1]], sign[1][last[1][closed]] = 1, 2, 3
        before = np.append(0, last[1][:-1] + 1), last[0] + 1
        text = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        for own, s, ended, others in zip(ids, sign, last, before):
            text[np.arange(len(own)) + np.repeat(others, np.diff(ended, prepend=-1))] = own + s * count
        groups = "".join(self.signed[text].tolist()).split("\n")

        if len(self) + len(windows) > REMEMBERED:
            self.clear()
        at = (8 * closed + 8).tolist()
        self.update(zip(windows, zip(groups, [links[i:j] for i, j in zip([0, *at], at)])))

    def tokens(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each text by both tokenizers; none if the pieces do not give back the text with a blank before it. Byte-level tokens always do."""
        first, second = [self.first.encode_ordinary(" " + t) if t else [] for t in texts], self.second.encode(texts, num_threads=1)
        for i, text in enumerate(texts):
            if b"".join(map(self.strings[1].__getitem__, second[i])) != b" " + text.encode():
                first[i], second[i] = [], []
        return first, second

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, str, np.ndarray]]:
        """For each text: the number of tokens on both sides, its groups and its links."""
        sides = self.tokens(texts)
        ids = [np.array(list(chain.from_iterable(side)), np.int32) for side in sides]
        starts = [np.cumsum(lengths[own]) - lengths[own] for lengths, own in zip(self.lengths, ids)]
        marked = [np.flatnonzero(m[own]) for m, own in zip(self.marked, ids)]
        # A text starts with a blank on both sides, so no window reaches over two texts.
        _, *at = np.intersect1d(*(s[m] for s, m in zip(starts, marked)), assume_unique=True, return_indices=True)
        cuts = [np.append(m[a], len(own)) for m, a, own in zip(marked, at, ids)]
        both = np.empty(len(ids[0]) + len(ids[1]), np.int32)
        for own, cut, others, mark in zip(ids, cuts, (cuts[1][:-1], cuts[0][1:]), (0, SECOND)):
            both[np.arange(len(own)) + np.repeat(others, np.diff(cut))] = own + mark
        packed, at = both.tobytes(), (4 * (cuts[0] + cuts[1])).tolist()
        windows = [packed[i:j] for i, j in zip(at, at[1:])]
        found = list(map(self.get, windows))
        if new := {w: None for w, known in zip(windows, found) if known is None}:
            self.learn(list(new))
            found = [f or self[w] for w, f in zip(windows, found)]
        sizes = [[len(own) for own in side] for side in sides]
        window = np.searchsorted(cuts[0], np.cumsum([0, *sizes[0]])).tolist()
        for n_first, n_second, start, end in zip(*sizes, window, window[1:]):
            own = found[start:end]
            yield n_first, n_second, ";".join([g for g, _ in own]), np.frombuffer(b"".join([x for _, x in own]), np.int64)


def load(folder: str | None = None) -> Aligner:
    """Both tokenizers from a folder of public vocabularies, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, bpe.VOCABULARY_FILE), encoding="utf-8") as first, open(os.path.join(folder, PIECES_FILE), "rb") as second:
        return Aligner(first.read(), second.read())


def _lists(values: list[np.ndarray]) -> pa.Array:
    sizes = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.concatenate(values) if values else np.zeros(0, np.int64)))


def _aligned(aligner, digest: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch["text"]):
                texts = [t or "" for t in batch["text"].slice(block.first_row, len(block)).to_pylist()]
                rows = []
                for n_first, n_second, groups, links in aligner.value.align(texts):
                    pairs, times = np.unique(links, return_counts=True)
                    if digest:
                        groups = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
                    rows.append((n_first, n_second, len(links), groups, pairs, times))
                n_first, n_second, n_links, groups, pairs, times = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(block.first_row, len(block)), *map(pa.array, (n_first, n_second, n_links, groups)), _lists(pairs), _lists(times)],
                    ["id", "n_first", "n_second", "n_links", "groups", "pairs", "times"],
                )

    return run


def _summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair is linked in a batch of texts."""
    for batch in batches:
        pairs, place = np.unique(batch["pairs"].flatten().to_numpy(), return_inverse=True)
        n = np.zeros(len(pairs), np.int64)
        np.add.at(n, place, batch["times"].flatten().to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])


def _looked_up(frequent) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums over each text's links with frequent pairs; the other pairs are handed on."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count, best = frequent.value
        for batch in batches:
            pairs, times = (batch[c].flatten().to_numpy() for c in ("pairs", "times"))
            text = np.repeat(np.arange(batch.num_rows), batch["pairs"].value_lengths().to_numpy())
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            hit = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            sums = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(sums[0], text[hit], times[hit] * best[at[hit]])
            np.add.at(sums[1], text[hit], times[hit] * count[at[hit]])
            left = np.split(np.flatnonzero(~hit), np.searchsorted(text[~hit], np.arange(1, batch.num_rows)))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], *map(pa.array, sums), _lists([pairs[i] for i in left]), _lists([times[i] for i in left])],
                ["row", "n_best", "count_sum", "pairs", "times"],
            )

    return run


def align_tokenizers(
    spark: SparkSession, docs: DataFrame, digest: bool = False, folder: str | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Align a byte-level and a piece tokenizer over each row of ``docs``.

    Returns for each row ``id``, its numbers of tokens ``n_first`` and ``n_second``, ``n_links`` (as many as
    groups, since no token is empty), and

    * ``groups``, the ids of each group such as ``5,6|7;8|9,10`` (``digest``: the SHA-256 of that, in hex);
    * ``n_best``: links whose pair is the most frequent one of its second id in all texts, ties included;
    * ``count_sum``: how often the pairs of its links are linked in all texts, summed over the links.

    Strings of special tokens are plain text. A text has no tokens if it is null or empty, or if the tokens of either
    side do not spell it with a blank before it: all numbers are 0 and ``groups`` is empty. Rows with the same or
    no id are texts of their own. Other columns are not read.
    """
    work = run_folder(spark, "token_alignment", uuid.uuid4().hex)

    def written(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{work}/{name}", compression="zstd")
        return spark.read.parquet(f"{work}/{name}")

    aligner = spark.sparkContext.broadcast(load(folder))  # as large as the vocabularies
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_first long, n_second long, n_links long, groups string, pairs array<long>, times array<long>"
    aligned = rows.mapInArrow(_aligned(aligner, digest), schema).withColumn("row", F.monotonically_increasing_id())
    aligned = written(aligned, "aligned")

    second = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)).alias("second")
    counts = aligned.select("pairs", "times").mapInArrow(_summed, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = written(counts, "counts")
    most = counts.groupBy(second).agg(F.max("n").alias("most"))  # a row for each id of the vocabulary at most
    counts = written(counts.select("*", second).join(most, "second").select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best")), "ranked")

    top = counts.orderBy(F.desc("n"), "pair").limit(FREQUENT).toArrow().sort_by("pair")
    frequent = spark.sparkContext.broadcast(tuple(top[c].to_numpy() for c in ("pair", "n", "best")))
    found = aligned.select("row", "pairs", "times").mapInArrow(
        _looked_up(frequent), "row long, n_best long, count_sum long, pairs array<long>, times array<long>"
    )
    found = written(found, "found")
    rare = found.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), "times"))).toDF("row", "pair", "times")
    rare = rare.join(counts, "pair").groupBy("row").agg(F.sum(F.expr("times * best")).alias("n_best"), F.sum(F.expr("times * n")).alias("count_sum"))
    sums = found.select("row", "n_best", "count_sum").unionByName(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("pairs", "times").join(sums, "row").drop("row")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token alignment of every document of a corpus folder."""
    found = align_tokenizers(spark, spark.read.parquet(f"{folder}/documents.parquet"), digest=True)
    return found.select(
        F.col("id").alias("doc_id"),
        F.col("n_first").alias("n_a"),
        F.col("n_second").alias("n_b"),
        F.col("n_links").alias("n_groups"),
        "n_links",
        "n_best",
        "count_sum",
        F.col("groups").alias("groups_sha256"),
    )
