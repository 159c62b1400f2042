"""Near-duplicate documents by an inverted join of MinHash signature coordinates.

Two documents are linked when their sets of word shingles have at least a given
Jaccard similarity. Groups are what links connect, directly or in steps.

1. Every text gets its shingle set's size and fingerprint and a MinHash
   signature. Equal sets collapse to one representative, so a text that makes up
   a third of all rows is one row from here on.
2. Each representative is posted under its (coordinate, value) pairs. Linked
   sets agree in at least ``match_threshold`` coordinates, except with a chance of
   1e-9 per link. So only the rarest ``coordinates - match_threshold + 1`` pairs of
   each need postings (prefix), pairs that only one set has need none, and the
   many documents without a near copy drop out before any comparison.
3. Inside a posting list, agreeing coordinates are counted for all members at
   once. A list hands on which members hang together, not its pairs: merging
   skips all further pairs between them.
4. Candidates that hang together meet once more with their full shingle sets, which
   confirm or reject each link exactly.

Lists and candidate groups of any size are dealt out in pairs of bounded blocks,
so no task holds a whole large group and no pair is left out.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankreports.llm import membership
from bankreports.llm import words as W
from bankreports.llm.grouped import whole_groups
from bankreports.operators.components import connected_components
from bankreports.operators.joins import join_grouped
from bankreports.sources.tables import run_folder, write_table

COORDINATES = 32
#: Members and shingles of a block; a task holds two blocks at a time.
BLOCK_MEMBERS = 1024
BLOCK_SHINGLES = 1 << 20
#: Ids made from texts, for rows without one, lie above this, so that they come after most ids in the data.
NO_ID = 1 << 62


def match_threshold(similarity: float, coordinates: int = COORDINATES, miss: float = 1e-9) -> int:
    """Most agreeing coordinates that a link of this similarity reaches with a chance of ``1 - miss``."""
    below = 0.0
    for t in range(coordinates + 1):
        below += math.comb(coordinates, t) * similarity**t * (1 - similarity) ** (coordinates - t)
        if below > miss:
            return max(t, 1)
    return coordinates


def _signatures(codes: np.ndarray, first: np.ndarray, coordinates: int) -> np.ndarray:
    """A row for each text with shingles: the smallest of its codes' values under each coordinate's mixing."""
    out = np.empty((len(first), coordinates), np.uint32)
    for k in range(coordinates):
        out[:, k] = np.minimum.reduceat((W.mix(codes, k + 1) >> np.uint64(32)).astype(np.uint32), first)
    return out


def _fingerprints(n: int, coordinates: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch["text"]):
                codes, first = W.shingles(W.words(block, W.FOLDED), n)
                sizes = np.zeros(len(block), np.int64)
                keys: list[bytes | None] = [None] * len(block)
                signs: list[bytes | None] = [None] * len(block)
                filled = np.flatnonzero(np.diff(first))
                if len(filled):
                    rows = _signatures(codes, first[filled], coordinates)
                    for row, signature in zip(filled.tolist(), rows):
                        own = W.distinct(codes[first[row] : first[row + 1]])
                        sizes[row] = len(own)
                        keys[row] = hashlib.blake2b(own.tobytes(), digest_size=16).digest()
                        signs[row] = signature.tobytes()
                ids = batch["id"].slice(block.first_row, len(block))
                own_id = batch["own_id"].slice(block.first_row, len(block))
                yield pa.RecordBatch.from_arrays(
                    [ids, own_id, pa.array(sizes), pa.array(keys, pa.binary()), pa.array(signs, pa.binary())],
                    ["id", "own_id", "n_shingles", "set_key", "signature"],
                )

    return run


def _hanging_together(linked: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from each member to the smallest id that it is connected to by ``linked`` (a symmetric matrix)."""
    open_, u, v = linked.any(1), [], []
    for i in np.argsort(ids, kind="stable"):
        if not open_[i]:
            continue
        open_[i] = False
        reached = [edge := np.array([i])]
        while len(edge := np.flatnonzero(linked[edge].any(0) & open_)):
            open_[edge] = False
            reached.append(edge)
        rest = ids[np.concatenate(reached)]
        rest = rest[rest != ids[i]]
        u.append(rest)
        v.append(np.full(len(rest), ids[i]))
    return (np.concatenate(u), np.concatenate(v)) if u else (ids[:0], ids[:0])


def _edges(u: list[np.ndarray], v: list[np.ndarray]) -> pa.RecordBatch:
    none = [np.zeros(0, np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(u or none)), pa.array(np.concatenate(v or none))], ["u", "v"])


def _similar_sizes(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * np.minimum(a, b) >= percent * np.maximum(a, b)


def _matches(least: int, percent: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Members of each posting cell that agree in ``least`` coordinates or hang together by such."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, first in whole_groups(batches, ["key", "low", "high"]):
            ids, sizes, block = (batch[c].to_numpy() for c in ("id", "n_shingles", "block"))
            across = batch["low"].to_numpy() != batch["high"].to_numpy()
            signs = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint32).reshape(len(ids), -1)
            count = np.diff(first)
            a = first[:-1][count == 2]
            same = (signs[a] == signs[a + 1]).sum(1) >= least
            same &= _similar_sizes(sizes[a], sizes[a + 1], percent) & (~across[a] | (block[a] != block[a + 1]))
            u, v = [np.maximum(ids[a], ids[a + 1])[same]], [np.minimum(ids[a], ids[a + 1])[same]]
            for i in np.flatnonzero(count > 2):
                own = slice(first[i], first[i + 1])
                agree = np.zeros((count[i], count[i]), np.uint8)
                for column in signs[own].T:
                    agree += column[:, None] == column
                linked = (agree >= least) & _similar_sizes(sizes[own, None], sizes[own], percent)
                if across[own.start]:
                    linked &= block[own, None] != block[own]
                np.fill_diagonal(linked, False)
                for side, part in zip((u, v), _hanging_together(linked, ids[own])):
                    side.append(part)
            yield _edges(u, v)

    return run


def _sets_of(cells: np.ndarray, n: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Full shingle sets of the documents that the filter may hold."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(membership.may_hold(cells, batch["hash"].to_numpy())))
            for block in W.blocks(batch["text"]):
                codes, first = W.shingles(W.words(block, W.FOLDED), n)
                sets = [W.distinct(codes[a:b]).tobytes() for a, b in zip(first[:-1], first[1:])]
                ids = batch["id"].slice(block.first_row, len(block))
                yield pa.RecordBatch.from_arrays([ids, pa.array(sets, pa.binary())], ["id", "shingles"])

    return run


def _confirmed(percent: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between the full sets of each candidate cell, as edges to the smallest id of what hangs together."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, first in whole_groups(batches, ["component", "low", "high"]):
            ids, block = batch["id"].to_numpy(), batch["block"].to_numpy()
            across = batch["low"].to_numpy() != batch["high"].to_numpy()
            u, v = [], []
            for start, end in zip(first[:-1], first[1:]):
                sets = [np.frombuffer(x, np.uint64) for x in batch["shingles"].slice(start, end - start).to_pylist()]
                shared = _shared(sets)
                sizes = np.array([len(x) for x in sets])
                linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
                if across[start]:
                    linked &= block[start:end, None] != block[start:end]
                np.fill_diagonal(linked, False)
                for side, part in zip((u, v), _hanging_together(linked, ids[start:end])):
                    side.append(part)
            yield _edges(u, v)

    return run


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of each two sets, from lists of the members that hold each value."""
    m = len(sets)
    if m == 2:
        values = np.sort(np.concatenate(sets))
        n = int((values[1:] == values[:-1]).sum())
        return np.array([[len(sets[0]), n], [n, len(sets[1])]])
    owner = np.repeat(np.arange(m), [len(x) for x in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    start = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    count = np.diff(np.append(start, len(values)))
    at, times = np.repeat(start, count), np.repeat(count, count)
    by_owner = np.argsort(owner, kind="stable")
    ends = np.searchsorted(owner[by_owner], np.arange(m + 1))
    out = np.zeros((m, m), np.int64)
    for i in range(m):
        own = by_owner[ends[i] : ends[i + 1]]
        n = times[own]
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(at[own], n)
        out[i] = np.bincount(owner[place], minlength=m)
    return out


def _in_cells(rows: DataFrame, blocks: str, key: str) -> DataFrame:
    """Deal each group out to cells (low, high) of two of its ``blocks``, so that any two members share one."""
    block = F.pmod(F.xxhash64("id"), F.col(blocks)).alias("block")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)).alias("other")
    rows = rows.select("*", block).select("*", other)
    rows = rows.select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    cell = [key, "low", "high"]
    return rows.drop("other", blocks).repartition(*cell).sortWithinPartitions(*cell)


def _own_id(id_column: str, text_column: str) -> Column:
    """The row's id, or one made from its text."""
    made = F.xxhash64(text_column).bitwiseAND(F.lit(NO_ID - 1)).bitwiseOR(F.lit(NO_ID))
    return F.coalesce(F.col(id_column).cast("long"), made)


def _grouped(spark: SparkSession, rows: DataFrame, percent: int, n: int) -> DataFrame:
    """``id``, ``own_id``, ``n_shingles``, ``component`` and ``smallest`` of each row of ``rows`` (``id``, ``own_id`` and ``text``).

    ``component`` is the smallest ``id`` of the group, ``smallest`` its smallest ``own_id``, which rows may lack.
    """
    work = run_folder(spark, "near_duplicates", uuid.uuid4().hex)

    def written(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    prints = written(
        rows.mapInArrow(_fingerprints(n, COORDINATES), "id long, own_id long, n_shingles long, set_key binary, signature binary"), "fingerprints"
    )
    sets = written(
        prints.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("id"), F.min("own_id").alias("smallest"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")),
        "sets",
    )

    least = match_threshold(percent / 100)
    pair = "shiftleft({k}L, 32) | CAST(conv(hex(reverse(substring(signature, {at}, 4))), 16, 10) AS BIGINT)"
    pairs = F.array(*(F.expr(pair.format(k=k, at=4 * k + 1)) for k in range(COORDINATES)))
    posted = sets.select("id", F.explode(pairs).alias("key"))
    shared = written(posted.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "shared_pairs")
    rarest = F.expr(f"slice(array_sort(collect_list(struct(members, key))), 1, greatest(count(1) - {least - 1}, 0))")
    prefix = posted.join(shared, "key").groupBy("id").agg(rarest.alias("prefix")).where("size(prefix) > 0")
    lists = prefix.join(sets, "id").select(
        "id", "n_shingles", "signature", F.explode("prefix").alias("p")
    ).select("id", "n_shingles", "signature", "p.key", F.ceil(F.col("p.members") / BLOCK_MEMBERS).alias("blocks"))
    matches = _in_cells(lists, "blocks", "key").mapInArrow(_matches(least, percent), "u long, v long")
    candidates = written(connected_components(spark, matches), "candidates")

    filtered = membership.build(candidates.select(F.xxhash64("node").alias("hash")), "hash")
    full = rows.select("id", "text", F.xxhash64("id").alias("hash")).mapInArrow(_sets_of(filtered, n), "id long, shingles binary")
    full = written(full.join(candidates.withColumnRenamed("node", "id"), "id"), "candidate_sets")
    held = F.greatest(F.count(F.lit(1)) / BLOCK_MEMBERS, F.sum(F.length("shingles")) / (8 * BLOCK_SHINGLES))
    groups = full.groupBy("component").agg(F.ceil(held).alias("blocks"))
    links = _in_cells(full.join(groups, "component"), "blocks", "component").mapInArrow(_confirmed(percent), "u long, v long")
    linked = written(connected_components(spark, links).withColumnRenamed("node", "id"), "linked")
    groups = linked.join(sets.select("id", "smallest"), "id").groupBy("component").agg(F.min("smallest").alias("group_smallest"))
    linked = join_grouped(linked, groups, "component")

    smallest = F.when(F.col("component").isNull(), F.col("smallest")).otherwise(F.col("group_smallest"))
    labels = sets.join(linked, "id", "left").select("set_key", F.coalesce("component", "id").alias("component"), smallest.alias("smallest"))
    grouped = prints.join(written(labels, "labels"), "set_key", "left")
    smallest = F.when(F.col("component").isNull(), F.col("own_id")).otherwise(F.col("smallest"))
    return grouped.select("id", "own_id", "n_shingles", F.coalesce("component", "id").alias("component"), smallest.alias("smallest"))


def near_duplicates(
    spark: SparkSession, docs: DataFrame, percent: int = 85, n: int = 5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents whose sets of ``n``-word shingles have a Jaccard similarity of ``percent`` hundredths.

    Returns a row for each row of ``docs``: ``id``, ``n_shingles``, and
    ``component_id``, the smallest id that links reach, itself included.

    Words are runs without blanks, A-Z taken as a-z. A text with fewer words is
    one shingle. Null, empty and blank texts have no shingles and link to nothing.
    Rows with the same id are one document, which links to what any of them does.
    A row without an id has a null id; its group's smallest id is null if no
    member has one. Other columns are not read.
    """
    rows = docs.select(_own_id(id_column, text_column).alias("id"), F.col(id_column).cast("long").alias("own_id"), F.col(text_column).alias("text"))
    return _grouped(spark, rows, percent, n).select(F.col("own_id").alias("id"), "n_shingles", F.col("smallest").alias("component_id"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = 85, n: int = 5) -> DataFrame:
    """One row of ``docs`` for each group, with all its columns: that of the smallest ``doc_id``.

    Groups are those of :func:`near_duplicates`, but rows with the same id and different texts are documents
    of their own. One text of such an id has the id's place in the order; the others come after all ids.
    """
    made = F.xxhash64("doc_id", "text").bitwiseAND(F.lit(NO_ID - 1)).bitwiseOR(F.lit(NO_ID))
    whole = docs.select(
        _own_id("doc_id", "text").alias("id"), F.xxhash64("text").alias("hash"), made.alias("made"), "text", F.struct(*(docs[c] for c in docs.columns)).alias("row")
    )
    repeated = whole.groupBy("id").agg(F.min("hash").alias("first"), F.max("hash").alias("last")).where("first < last").select("id", "first")
    whole = whole.join(repeated, "id", "left").withColumn("id", F.when(F.col("hash") != F.col("first"), F.col("made")).otherwise(F.col("id")))
    kept = _grouped(spark, whole.select("id", F.col("id").alias("own_id"), "text"), percent, n).where("id = component").select("id").distinct()
    return whole.select("id", "row").join(kept, "id", "left_semi").dropDuplicates(["id"]).select("row.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document of a corpus folder; ``kept`` marks one of each group."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(spark, docs).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )
