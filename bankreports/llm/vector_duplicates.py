"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; the vectors near it form its cap. Two vectors at a small angle
share a cap with a chance near one, so only vectors that do are compared.

1. Equal vectors collapse to one weighted representative.
2. Directions come from a structured random product code: a random codeword for each half
   of the coordinates makes a direction, so a few hundred codewords stand for tens of
   thousands of directions. List decoding finds all directions that a vector exceeds the
   threshold for, without trying each: halves that already fall short are not continued.
   The threshold is set ``margin`` under the vector's best direction, so every vector has
   caps; a fixed one would leave some without any.
3. A join on filters brings together what shares a cap. Filters with one vector
   drop out before any vector moves. Each cap hands on which of its vectors hang
   together, not its pairs.
4. Within each group that hangs together, every two vectors are compared once more, which
   gives exact numbers of links.

Large caps and groups are dealt out in pairs of bounded blocks, so no task holds a whole one.

The work for a large group of different vectors that are all linked grows with the square of
its size, as each has a number of links of its own.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankreports.llm.grouped import whole_groups
from bankreports.operators.components import connected_components
from bankreports.operators.joins import join_grouped
from bankreports.sources.tables import run_folder, write_table

#: How far under its best direction a vector's threshold lies. With 0.04, all of 4,000 random pairs of 64
#: dimensions at a cosine of 0.98 shared a cap; with 0.02, 97 to 99 % of them.
MARGIN = 0.04
#: Bounds of the number of codewords for each half.
CODEWORDS = (16, 4096)
#: Members of a block; a task compares two blocks at a time.
BLOCK_MEMBERS = 4096
#: Vectors of a block that are compared with the other block at once.
STRIPE = 512


def _codewords(dimensions: int, count: int) -> list[np.ndarray]:
    """``count`` random directions for each half of the coordinates, the same ones in every task."""
    rng = np.random.default_rng(dimensions)
    halves = [rng.normal(size=(count, len(part))) for part in np.array_split(np.arange(dimensions), min(2, dimensions))]
    return [h / np.linalg.norm(h, axis=1, keepdims=True) / math.sqrt(len(halves)) for h in halves]


def exceeded(vectors: np.ndarray, codewords: list[np.ndarray], margin: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows and filters of all directions that each unit vector exceeds its threshold for."""
    row, code, left, at = np.arange(len(vectors)), np.zeros(len(vectors), np.int64), np.full(len(vectors), margin), 0
    for words in codewords:
        score = vectors[:, at : at + words.shape[1]] @ words.T
        at += words.shape[1]
        short = (score.max(1, keepdims=True) - score)[row]
        i, word = np.nonzero(short <= left[:, None])
        row, code, left = row[i], code[i] * len(words) + word, left[i] - short[i, word]
    return row, code


def _unit(vectors: pa.Array) -> np.ndarray:
    """Rows of equally long vectors from their bytes, at length one."""
    x = np.frombuffer(b"".join(vectors.to_pylist()), np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(1, keepdims=True)  # so that squares neither vanish nor overflow
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _prints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes and fingerprint of each vector; null for one that links with nothing."""
    for batch in batches:
        out = []
        for vector in batch["vector"].to_pylist():
            x = np.array(vector if vector and None not in vector else [0], np.float64)
            x = (x + 0.0).tobytes() if np.isfinite(x).all() and x.any() else None  # -0.0 counts as 0.0
            out.append((x, x and hashlib.blake2b(x, digest_size=16).digest()))
        vectors, keys = zip(*out) if out else ((), ())
        yield pa.RecordBatch.from_arrays(
            [batch["id"], batch["label"], pa.array(vectors, pa.binary()), pa.array(keys, pa.binary())], ["id", "label", "vector", "key"]
        )


def _caps(count: int, margin: float) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Filters that each vector exceeds."""
    made: dict[int, list[np.ndarray]] = {}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, lengths = batch["node"].to_numpy(), np.array([len(v) for v in batch["vector"].to_pylist()], np.int64)
            for length in np.unique(lengths).tolist():
                own = np.flatnonzero(lengths == length)
                if length not in made:
                    made[length] = _codewords(length // 8, count)
                for at in range(0, len(own), STRIPE):
                    some = own[at : at + STRIPE]
                    row, code = exceeded(_unit(batch["vector"].take(pa.array(some))), made[length], margin)
                    labels = batch["label"].take(pa.array(some[row]))
                    size = pa.array(np.full(len(row), length // 8))
                    yield pa.RecordBatch.from_arrays([pa.array(node[some[row]]), labels, size, pa.array(code)], ["node", "label", "dimensions", "code"])

    return run


def _in_blocks(rows: DataFrame, key: str) -> DataFrame:
    """Deal each group out to cells (low, high) of two of its ``blocks``, so that any two members share one."""
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    rows = rows.select("*", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    rows = rows.select(key, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "weight", "vector")
    return rows.repartition(key, "low", "high").sortWithinPartitions(key, "low", "high", "block")


def _cells(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]]:
    """Members of each cell: nodes, weights, unit vectors; and where the second block starts (0: there is one)."""
    for batch, first in whole_groups(batches, [key, "low", "high"]):
        node, weight, block = (batch[c].to_numpy() for c in ("node", "weight", "block"))
        for start, end in zip(first[:-1], first[1:]):
            if end - start > 1:
                own = slice(start, end)
                second = int(np.searchsorted(block[own], block[start], "right"))
                one = batch["low"][int(start)] == batch["high"][int(start)]
                if one or second < end - start:
                    yield node[own], weight[own], _unit(batch["vector"].slice(start, end - start)), 0 if one else second


def _spanning(similarity: float) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links that keep together what links of each cap connect: at most one for each vector and stripe."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, _, x, second in _cells(batches, "cap"):
            root = np.arange(len(x))
            u, v = [], []
            others = x[second:]
            for at in range(0, second or len(x), STRIPE):
                linked = x[at : min(at + STRIPE, second or len(x))] @ others.T >= similarity
                for i in np.flatnonzero(linked.sum(1) > (0 if second else 1)):
                    near = np.flatnonzero(linked[i]) + second
                    apart = near[root[near] != root[at + i]]
                    if len(apart):
                        _, one = np.unique(root[apart], return_index=True)
                        u.append(node[apart[one]])
                        v.append(np.full(len(one), node[at + i]))
                        root[np.isin(root, root[apart[one]])] = root[at + i]
            if u:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(u)), pa.array(np.concatenate(v))], ["u", "v"])

    return run


def _counted(similarity: float) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How many vectors each member of a cell is linked with there."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, weight, x, second in _cells(batches, "component"):
            n = np.zeros(len(x), np.int64)
            others = x[second:]
            for at in range(0, second or len(x), STRIPE):
                end = min(at + STRIPE, second or len(x))
                linked = x[at:end] @ others.T >= similarity
                if second:
                    n[second:] += weight[at:end] @ linked
                else:
                    linked[np.arange(end - at), np.arange(at, end)] = False
                n[at:end] += linked @ weight[second:]
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(n)], ["node", "n"])

    return run


def near_duplicate_vectors(
    spark: SparkSession,
    vectors: DataFrame,
    similarity: float = 0.98,
    margin: float = MARGIN,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``similarity``.

    Returns a row for each row of ``vectors``: ``id``, ``n_links`` (other rows linked directly) and
    ``component_id``, the smallest id that links reach, itself included.

    A vector links with nothing if it is null, empty or zero, holds a null or a value that is
    not finite, or has no label. Vectors of different length are not linked. Rows that share an id count as
    rows of their own; one without an id has a null ``id``, and its group's smallest id is null if no member has one.
    Labels are whole numbers. Other columns are not read.
    """
    work = run_folder(spark, "vector_duplicates", uuid.uuid4().hex)

    def written(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), F.col(vector_column).cast("array<double>").alias("vector")
    )
    prints = rows.mapInArrow(_prints, "id long, label long, vector binary, key binary")
    linkable = prints.where("key IS NOT NULL AND label IS NOT NULL")
    grouped = linkable.groupBy("label", "key").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight"), F.first("vector").alias("vector"))
    distinct = written(grouped.withColumn("node", F.monotonically_increasing_id()), "distinct")

    low, high = CODEWORDS
    count = min(max(1 << math.ceil(math.log2(max(distinct.count(), 1)) / 2), low), high)
    caps = distinct.select("node", "label", "vector").mapInArrow(_caps(count, margin), "node long, label long, dimensions long, code long")
    caps = written(caps, "caps")
    cap = ["label", "dimensions", "code"]
    shared = caps.groupBy(*cap).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = written(shared.withColumn("cap", F.monotonically_increasing_id()), "shared_caps")
    blocks = F.ceil(F.col("members") / BLOCK_MEMBERS).alias("blocks")
    held = caps.join(shared, cap).select("node", "cap", blocks).join(distinct.select("node", "weight", "vector"), "node")
    edges = _in_blocks(held, "cap").mapInArrow(_spanning(similarity), "u long, v long")
    components = written(connected_components(spark, edges), "components")

    members = components.join(distinct, "node").select("component", "node", "id", "weight", "vector")
    sizes = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK_MEMBERS).alias("blocks"), F.min("id").alias("component_id"))
    sizes = written(sizes, "sizes")
    links = _in_blocks(join_grouped(members, sizes.drop("component_id"), "component"), "component").mapInArrow(_counted(similarity), "node long, n long")
    links = links.groupBy("node").agg(F.sum("n").alias("n"))
    smallest = join_grouped(components, sizes.drop("blocks"), "component").select("node", "component_id")
    found = distinct.drop("vector").join(links, "node", "left").join(smallest, "node", "left")
    found = found.select(
        "label", "key", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
    found = written(found, "found").withColumn("follows", F.hash("key"))
    # The second column lets Spark split the rows of a vector with very many copies over tasks.
    all_rows = prints.select("id", "label", "key", F.hash("key").alias("follows"))
    return all_rows.join(found, ["label", "key", "follows"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.when(F.col("n_links").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")
    )


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every vector of a corpus folder; ``kept`` marks one of each group."""
    found = near_duplicate_vectors(spark, spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
