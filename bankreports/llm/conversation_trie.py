"""Prefix trie of conversations, to see which openings are shared and what training on them once would save.

A node stands for a distinct sequence of first turns, the root for none. The trie is
never walked level by level:

1. One sorted pass gives each prefix of each conversation a fingerprint that follows from
   the one before it. Long conversations are cut into pieces of bounded length.
2. Identical conversations collapse into one weighted sequence, whose members go into a
   list of ends. An opening that a third of all conversations repeat is one row from here on.
3. Sequences that are proper prefixes of others drop out by an anti-join; the rest are leaves.
4. Every node belongs to the smallest conversation that passes it, so a conversation's own
   nodes are the tail of its path. With that, each sequence knows what it adds to every
   node on its path, and one aggregation of the weighted prefixes gives all totals.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankreports.sources.tables import run_folder, write_table

#: Turns of a conversation that travel in one row.
PIECE_TURNS = 256
#: log2 of the range of conversation ids that share a row in a list of ends.
ENDS_BITS = 12

_NODES = pa.list_(pa.struct([("depth", pa.int32()), ("key", pa.binary()), ("before", pa.int64())]))
_PATHS = "conv_id long, last boolean, length int, total long, end binary, nodes array<struct<depth:int,key:binary,before:long>>"


@dataclass(frozen=True)
class Trie:
    """``nodes`` of the trie and ``ends``, the conversations that end at them."""

    nodes: DataFrame
    ends: DataFrame


def _paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes on the path of each conversation, from turns in order.

    ``before`` counts the words of the turns before the node's last one. ``length`` and ``total`` are
    the turns and words so far; of the whole conversation in its ``last`` piece.
    """
    rows: list[tuple] = []
    conv, depth, total, key, nodes = None, 0, 0, bytes(16), []

    def close(last: bool) -> None:
        rows.append((conv, last, depth, total, key, nodes))

    def batch_of_rows() -> pa.RecordBatch:
        columns = list(zip(*rows))
        types = [pa.int64(), pa.bool_(), pa.int32(), pa.int64(), pa.binary(), _NODES]
        names = ["conv_id", "last", "length", "total", "end", "nodes"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    for batch in batches:
        for own, digest, words in zip(*(batch[c].to_pylist() for c in ("conv_id", "digest", "n_words"))):
            if own != conv:
                if conv is not None:
                    close(True)
                conv, depth, total, key = own, 0, 0, bytes(16)
                nodes = [(0, key, 0)]
            if digest is None:
                continue  # only says that the conversation exists
            if len(nodes) == PIECE_TURNS:
                close(False)
                nodes = []
            depth += 1
            key = hashlib.blake2b(key + digest, digest_size=16).digest()
            nodes.append((depth, key, total))
            total += words
        if rows:
            yield batch_of_rows()
            rows = []
    if conv is not None:
        close(True)
        yield batch_of_rows()


def conversation_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` may name further ones in ``conv_id``, which have no turns. Turns are taken in the order of
    ``turn``, null first, then of ``role`` and of a fingerprint of the text. A null role or text is empty. Rows
    without a ``conv_id`` belong to no conversation and are left out, as are other columns.

    Columns of ``nodes``:

    * ``conv_id``, the smallest conversation that starts with the node's turns, and ``depth``, their number.
      The two name a node, and where to read its turns;
    * ``parent_conv_id``, the same of the node without its last turn (null for the root);
    * ``n_convs``, ``n_children`` and ``n_leaves`` (nodes below it, or itself, that nothing continues);
    * ``saved_words``: words that need no training when each node below it, or itself, is trained on once;
    * ``ends_id``, the smallest conversation that ends here, null if none does.

    ``ends`` lists under each ``ends_id`` the conversations that end there: arrays ``conv_ids`` in ascending
    order, in the order of ``part``. No conversations give no nodes.
    """
    work = run_folder(spark, "conversation_trie", uuid.uuid4().hex)

    def written(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.unhex(F.sha2(F.concat_ws(":", F.length(role), F.concat(role, text)).cast("binary"), 256)), 1, 16)
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        role.alias("role"),
        digest.alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("n_words"),
    )
    if conversations is not None:
        named = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"))
        rows = rows.unionByName(named, allowMissingColumns=True)
    # Dealt out by a hash: Spark can take a union of tables grouped by conversation for one that is, and then leave out the shuffle.
    ordered = rows.repartition(F.xxhash64("conv_id")).sortWithinPartitions("conv_id", "turn", "role", "digest")
    paths = written(ordered.select("conv_id", "digest", "n_words").mapInArrow(_paths, _PATHS), "paths")

    ended = paths.where("last")
    sequences = written(
        ended.groupBy("end").agg(
            F.min("conv_id").alias("seq"), F.count(F.lit(1)).alias("weight"), F.max("length").alias("length"), F.max("total").alias("total")
        ),
        "sequences",
    )
    part = F.shiftright("conv_id", ENDS_BITS).alias("part")
    lists = ended.groupBy("end", part).agg(F.array_sort(F.collect_list("conv_id")).alias("conv_ids"))
    ends = lists.join(sequences, "end").select(F.col("seq").alias("ends_id"), "part", "conv_ids")

    distinct = written(
        paths.select(F.col("conv_id").alias("seq"), "nodes").join(sequences.drop("end"), "seq"), "distinct_paths"
    )
    prefixes = distinct.select("seq", "weight", "length", F.inline("nodes"))
    nodes = written(
        prefixes.groupBy("key").agg(
            F.min("seq").alias("conv_id"),
            F.min("depth").alias("depth"),
            F.min("before").alias("before"),
            F.max(F.col("depth") < F.col("length")).alias("continued"),
        ),
        "nodes",
    )
    leaves = sequences.join(nodes.where("continued").select(F.col("key").alias("end")), "end", "left_anti")
    # Down a sequence's path, nodes of smaller conversations come first, then its own, if any.
    path = distinct.select("seq", F.inline("nodes")).join(nodes.select("key", "conv_id"), "key")
    own, foreign = F.col("conv_id") == F.col("seq"), F.col("conv_id") < F.col("seq")
    known = path.groupBy("seq").agg(
        F.min(F.when(own, F.struct("depth", "before"))).alias("own"), F.max(F.when(foreign, F.struct("depth", "conv_id"))).alias("above")
    )
    known = known.join(leaves.select("seq", F.lit(1).alias("leaf")), "seq", "left").select(
        "seq", F.col("own.depth").alias("own_from"), F.col("own.before").alias("own_before"), F.col("above.conv_id").alias("above"), "leaf"
    )
    known = written(known, "known")

    prefixes = distinct.join(known, "seq").select(*known.columns, "weight", "length", "total", F.inline("nodes"))
    since_own = F.when(F.col("depth") >= F.col("own_from"), F.col("before")).otherwise(F.col("own_before"))
    own_words = F.coalesce(F.col("total") - since_own, F.lit(0))
    totals = prefixes.groupBy("key").agg(
        F.min("seq").alias("conv_id"),
        F.min("depth").cast("long").alias("depth"),
        F.max(F.expr("CASE WHEN depth = own_from THEN above WHEN depth > own_from THEN seq END")).alias("parent_conv_id"),
        F.sum("weight").alias("n_convs"),
        F.count_if(F.expr("own_from <= depth + 1 AND depth < length")).alias("n_children"),
        F.count("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * (F.col("total") - F.col("before")) - own_words).alias("saved_words"),
        F.max(F.when(F.col("depth") == F.col("length"), F.col("seq"))).alias("ends_id"),
    )
    return Trie(totals.drop("key"), ends)


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each list of ends as comma-joined text, from its parts in order."""
    own, digest = None, hashlib.sha256()
    schema = pa.schema([("ends_id", pa.int64()), ("ends_sha256", pa.string())])
    for batch in batches:
        done = []
        for ends_id, ids in zip(batch["ends_id"].to_pylist(), batch["conv_ids"].to_pylist()):
            if ends_id != own:
                if own is not None:
                    done.append((own, digest.hexdigest()))
                own, digest = ends_id, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(",".join(map(str, ids)).encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], schema=schema)
    if own is not None:
        yield pa.RecordBatch.from_arrays([pa.array([own]), pa.array([digest.hexdigest()])], schema=schema)


def with_end_digests(trie: Trie) -> DataFrame:
    """The trie's nodes with ``ends_sha256``, a digest of the ids of all conversations that end there, in place of ``ends_id``."""
    parts = trie.ends.repartition("ends_id").sortWithinPartitions("ends_id", "part").select("ends_id", "conv_ids")
    digests = parts.mapInArrow(_digests, "ends_id long, ends_sha256 string")
    nodes = trie.nodes.join(digests, "ends_id", "left").drop("ends_id")
    return nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
