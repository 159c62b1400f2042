"""Byte-pair encoding and decoding with a public byte-level vocabulary.

Each piece of a text (a word with its blank, a number, ...) starts as a linked list
of single-byte symbols. A priority queue holds the ranks of all neighbouring pairs
that can merge; the lowest rank merges first, leftmost among equals. Merging makes
some queued pairs stale, which are skipped when they come up. Decoding
concatenates the vocabulary's strings.

Token ids travel as binary: unsigned 32-bit little-endian integers in a row.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Pieces whose ids a task remembers; beyond that it starts over.
REMEMBERED = 300_000
#: Texts handed back to Spark at once.
ROWS = 1000

PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


def vocabulary_path(path: str | None = None) -> str:
    """The given vocabulary file, else the default one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it prints, else the next from U+0100."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(rest)}


class Coder(dict):
    """Encodes and decodes texts. As a dictionary it remembers the ids of pieces as bytes."""

    def __init__(self, definition: str):
        self.definition = definition
        read = json.loads(definition)
        letters, vocabulary = _byte_letters(), read["model"]["vocab"]
        as_bytes = lambda token: bytes(letters[c] for c in token)
        size = 1 + max([*vocabulary.values(), *(t["id"] for t in read["added_tokens"])])
        self.strings = [b""] * size
        for token, i in vocabulary.items():
            self.strings[i] = as_bytes(token)
        self.of_byte = [0] * 256
        for letter, byte in letters.items():
            self.of_byte[byte] = vocabulary[letter]
        self.special = {t["content"]: np.uint32(t["id"]).tobytes() for t in read["added_tokens"]}
        for t in read["added_tokens"]:
            self.strings[t["id"]] = t["content"].encode()
        self.splitter = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        # pair of ids -> (rank, merged id)
        self.merges = {}
        for rank, (a, b) in enumerate(x if isinstance(x, list) else x.split(" ") for x in read["model"]["merges"]):
            self.merges.setdefault((vocabulary[a], vocabulary[b]), (rank, vocabulary[a + b]))

    def __reduce__(self):
        return Coder, (self.definition,)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = ids = np.array(self._merged([self.of_byte[b] for b in piece.encode()]), "<u4").tobytes()
        return ids

    def _merged(self, symbols: list[int | None]) -> list[int]:
        n, merges = len(symbols), self.merges
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(*found, i) for i in range(n - 1) if (found := merges.get((symbols[i], symbols[i + 1])))]
        heapq.heapify(queue)
        while queue:
            _, merged, i = heapq.heappop(queue)
            j = after[i] if symbols[i] is not None else n
            if j == n or merges.get((symbols[i], symbols[j]), (0, None))[1] != merged:
                continue  # stale: one of the two has merged with another
            symbols[i], symbols[j] = merged, None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := merges.get((merged, symbols[k])):
                    heapq.heappush(queue, (*found, i))
            if (h := before[i]) >= 0 and (found := merges.get((symbols[h], merged))):
                heapq.heappush(queue, (*found, h))
        return [s for s in symbols if s is not None]

    def encode(self, text: str) -> bytes:
        """The text's ids. Special tokens' strings in the text stand for those tokens."""
        if self.splitter is None or not (found := list(self.splitter.finditer(text))):
            return b"".join(map(self.__getitem__, PIECES.findall(text)))
        out, at = [], 0
        for m in found:
            out += [*map(self.__getitem__, PIECES.findall(text[at : m.start()])), self.special[m[0]]]
            at = m.end()
        return b"".join([*out, *map(self.__getitem__, PIECES.findall(text[at:]))])

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def load(path: str | None = None) -> Coder:
    with open(vocabulary_path(path), encoding="utf-8") as file:
        return Coder(file.read())


def pieces_of(batches: Iterable[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what a task returns at once stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def encode(
    spark: SparkSession, docs: DataFrame, text: str = "text", ids: str = "token_ids", path: str | None = None, decoded: str | None = None
) -> DataFrame:
    """Replace the column ``text`` by its token ids; ``decoded`` names a column for what these decode to, if wanted.

    A null text is empty and has no tokens. Other columns stay, but for those with the new names.
    """
    coder = spark.sparkContext.broadcast(load(path))  # as large as the vocabulary
    kept = [c for c in docs.columns if c not in (text, ids, decoded)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of(batches):
            found = [coder.value.encode(t or "") for t in batch[text].to_pylist()]
            new = [pa.array(found, pa.binary())] + ([pa.array(map(coder.value.decode, found), pa.string())] if decoded else [])
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *new], schema.names)

    schema = docs.select(*kept).schema.add(ids, "binary")
    if decoded:
        schema = schema.add(decoded, "string")
    return docs.select(*kept, text).mapInArrow(run, schema)


def decode(spark: SparkSession, tokens: DataFrame, ids: str = "token_ids", text: str = "decoded", path: str | None = None) -> DataFrame:
    """Add the column ``text`` with what the token ids stand for; null ids give an empty text."""
    coder = spark.sparkContext.broadcast(load(path))
    kept = [c for c in tokens.columns if c != text]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of(batches):
            found = [coder.value.decode(t or b"") for t in batch[ids].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(found, pa.string())], [*kept, text])

    return tokens.select(*kept).mapInArrow(run, tokens.select(*kept).schema.add(text, "string"))


def with_round_trip(spark: SparkSession, docs: DataFrame, path: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for each row of ``docs``."""
    tokens = encode(spark, docs.select("doc_id", "text"), path=path, decoded="decoded")
    return tokens.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document of a corpus folder."""
    return with_round_trip(spark, spark.read.parquet(f"{folder}/documents.parquet"))
