"""Benchmark passages in training documents, by a prefix-filtered set join.

An item's windows are its runs of 13 consecutive words; a shorter item is one
window. A window is in a text only if all of its word shingles are, so one of them
suffices to find every candidate: the one that is rarest in the documents.

1. Count, over all documents, how many hold each of the benchmark's shingles.
2. Post each window under its rarest shingle. Windows with a shingle that no
   document has are done.
3. Join the documents' shingles to these postings. Positions and lengths rule out
   windows that would reach over the text's start or end; the words around the
   shingle then decide exactly.

A Bloom filter of fixed size keeps all other shingles of the documents out of
both shuffles, however large documents and benchmark are.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankreports.llm import membership
from bankreports.llm import words as W
from bankreports.sources.tables import run_folder, write_table

WINDOW_WORDS = 13
SHINGLE_WORDS = 5


def _shingles_at(w: W.Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the runs of ``k`` words that lie inside one text, and the word at which each starts."""
    codes = W.runs(w.code, k)
    at = np.arange(len(codes))
    inside = np.repeat(w.first[1:], np.diff(w.first))[: len(codes)] >= at + k
    return codes[inside], at[inside]


def _windows(size: int, shingle: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each window of each item: its words' codes, and its shingles with their offsets."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch["text"]):
                w = W.words(block, W.ALNUM)
                out: dict[str, list] = {"item_id": [], "n": [], "words": [], "shingle": []}
                ids = batch["id"].slice(block.first_row, len(block)).to_pylist()
                for row, (a, b) in enumerate(zip(w.first[:-1], w.first[1:])):
                    n = min(size, b - a)
                    for start in range(a, b - n + 1) if n else ():
                        own = w.code[start : start + n]
                        out["item_id"].append(ids[row])
                        out["n"].append(n)
                        out["words"].append(own.tobytes())
                        out["shingle"].append(W.runs(own, min(shingle, n)).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out["item_id"], batch["id"].type), pa.array(out["n"], pa.int64()), pa.array(out["words"], pa.binary()), pa.array(out["shingle"], pa.list_(pa.int64()))],
                    list(out),
                )

    return run


def _holders(cells: np.ndarray, lengths: list[int]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How many texts of each block hold each shingle that the filter may hold."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch["text"]):
                w = W.words(block, W.ALNUM)
                texts, found = w.texts(), []
                for k in lengths:
                    codes, at = _shingles_at(w, k)
                    hit = membership.may_hold(cells, codes)
                    order = np.lexsort((texts[at[hit]], codes[hit]))
                    codes, rows = codes[hit][order], texts[at[hit]][order]
                    new = np.ones(len(codes), bool)
                    new[1:] = (codes[1:] != codes[:-1]) | (rows[1:] != rows[:-1])
                    found.append(codes[new])
                codes = np.sort(np.concatenate(found))
                start = np.flatnonzero(np.concatenate((np.ones(min(1, len(codes)), bool), codes[1:] != codes[:-1])))
                count = np.diff(np.append(start, len(codes)))
                yield pa.RecordBatch.from_arrays([pa.array(codes[start].view(np.int64)), pa.array(count)], ["shingle", "holders"])

    return run


def _hits(cells: np.ndarray, lengths: list[int], size: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each text its shingles that the filter may hold, each with its position and the words around it."""
    around = np.arange(1 - size, size)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch["text"]):
                w = W.words(block, W.ALNUM)
                parts = []
                for k in lengths:
                    codes, at = _shingles_at(w, k)
                    hit = membership.may_hold(cells, codes)
                    parts.append((codes[hit], at[hit]))
                codes, at = (np.concatenate(x) for x in zip(*parts))
                order = np.argsort(at, kind="stable")
                codes, at = codes[order], at[order]
                offsets = np.searchsorted(at, w.first)
                padded = np.concatenate((np.zeros(size, np.uint64), w.code, np.zeros(size, np.uint64)))
                near = padded[at[:, None] + around + size]
                position = at - np.repeat(w.first[:-1], np.diff(offsets))
                hits = pa.StructArray.from_arrays(
                    [pa.array(codes.view(np.int64)), pa.array(position), pa.array([x.tobytes() for x in near], pa.binary())], ["shingle", "position", "around"]
                )
                keys = [
                    hashlib.blake2b(block.data[a:b], digest_size=16).digest() if n else None
                    for a, b, n in zip(block.offsets[:-1], block.offsets[1:], np.diff(offsets))
                ]
                ids = batch["id"].slice(block.first_row, len(block))
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), hits)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.diff(w.first)), pa.array(keys, pa.binary()), lists], ["id", "n_words", "text_key", "hits"]
                )

    return run


def contamination(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, shingle: int = SHINGLE_WORDS
) -> DataFrame:
    """Words of each document that lie in a benchmark window, and the items they come from.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other
    columns are not read. Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    occurrence of a window), ``item_ids`` (distinct, as sorted strings) and
    ``contaminated``: at least one word in twenty is hit.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z taken as a-z.
    A null, empty or wordless text has no words and is clean; such an item has no window.
    Every row of ``docs`` gives a row, also with a repeated or null id; items without an
    id count as hits, but are not listed.
    """
    work = run_folder(spark, "decontamination", uuid.uuid4().hex)

    def written(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    items = benchmark.select(F.col("item_id").alias("id"), "text")
    windows = written(items.mapInArrow(_windows(window, shingle), f"item_id {id_type}, n long, words binary, shingle array<long>"), "windows")
    lengths = sorted(r[0] for r in windows.select(F.least("n", F.lit(shingle))).distinct().collect()) or [shingle]
    texts = docs.select(F.col("doc_id").alias("id"), "text")

    shingles = windows.select("words", "n", F.posexplode("shingle").alias("offset", "shingle")).distinct()
    cells = membership.build(shingles, "shingle")
    holders = texts.mapInArrow(_holders(cells, lengths), "shingle long, holders long").groupBy("shingle").agg(F.sum("holders").alias("holders"))
    rarest = F.min(F.struct(F.coalesce("holders", F.lit(0)).alias("holders"), "shingle", "offset")).alias("rarest")
    posted = written(
        shingles.join(holders, "shingle", "left").groupBy("words", "n").agg(rarest).where("rarest.holders > 0").select("words", "n", "rarest.shingle", "rarest.offset"),
        "postings",
    )

    cells = membership.build(posted, "shingle")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    hit_type = "array<struct<shingle: long, position: long, around: binary>>"
    found = written(texts.mapInArrow(_hits(cells, lengths, window), f"id {id_type}, n_words long, text_key binary, hits {hit_type}"), "found")

    start = F.col("position") - F.col("offset")
    at_start = f"8 * ({window - 1} - offset) + 1"
    occurring = (
        found.where("text_key IS NOT NULL")
        .select("text_key", "n_words", F.explode("hits").alias("hit"))
        .select("text_key", "n_words", "hit.*")
        .distinct()
        .join(posted, "shingle")
        .where((start >= 0) & (start + F.col("n") <= F.col("n_words")))
        .where(F.expr(f"substring(around, CAST({at_start} AS INT), CAST(8 * n AS INT)) = words"))
        .select("text_key", "words", start.alias("start"), (start + F.col("n")).alias("end"))
    )
    occurring = written(occurring, "occurrences")
    before = Window.partitionBy("text_key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    covered = occurring.select("text_key", F.greatest(new, F.lit(0)).alias("new")).groupBy("text_key").agg(F.sum("new").alias("n_hit"))
    named = (
        occurring.select("text_key", "words").distinct()
        .join(windows.select("words", F.col("item_id").cast("string").alias("item_id")).distinct(), "words")
        .groupBy("text_key").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    results = written(covered.join(named, "text_key"), "results")
    none = F.array().cast("array<string>")
    clean = found.where("text_key IS NULL").select("id", "n_words", F.lit(0).cast("long").alias("n_hit"), none.alias("item_ids"))
    looked_up = found.where("text_key IS NOT NULL").join(results, "text_key", "left")
    judged = clean.unionByName(
        looked_up.select("id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", none).alias("item_ids"))
    )
    return judged.select(F.col("id").alias("doc_id"), "n_words", "n_hit", "item_ids", F.expr("n_hit > 0 AND 20 * n_hit >= n_words").alias("contaminated"))


def without_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that are not contaminated by ``benchmark``."""
    key = F.struct("doc_id", F.xxhash64("text").alias("hash"))
    judged = contamination(spark, docs.select(key.alias("doc_id"), "text"), benchmark)
    dropped = judged.where("contaminated").select(F.xxhash64("doc_id").alias("dropped")).distinct()
    return docs.join(dropped, F.xxhash64(key) == F.col("dropped"), "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of every document of a corpus folder by its benchmark; the items as a count and a digest."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return contamination(spark, docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )
