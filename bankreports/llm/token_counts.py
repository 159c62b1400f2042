"""Token counts of a text's sections, from one encoding of the whole text.

Encoding sections one by one gives other tokens than the whole text has, since
a token may reach over a border. Here the whole text is encoded once, each
token gets its span of characters, and the spans are joined to the sections'
spans. A token that reaches over a border counts for the section that holds
most of its characters, and for the earlier one if two hold equally many.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bankreports.llm import bpe


def token_spans(data: bytes, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character and end of each token in the UTF-8 text ``data``.

    A token that holds only some bytes of a character spans that character.
    """
    character = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80) - 1
    end = np.cumsum(lengths[ids])
    return character[end - lengths[ids]], character[end - 1] + 1


def attribute(start: np.ndarray, end: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Tokens of each section. Section i is ``borders[i]`` up to ``borders[i + 1]``; sections cover the text in order."""
    low = np.searchsorted(borders, start, "right") - 1
    high = np.searchsorted(borders, end - 1, "right") - 1
    for i in np.flatnonzero(low != high):
        over = np.arange(low[i], high[i] + 1)
        held = np.minimum(borders[over + 1], end[i]) - np.maximum(borders[over], start[i])
        low[i] = over[np.argmax(held)]
    return np.bincount(low, minlength=len(borders) - 1)


def section_token_counts(
    spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", path: str | None = None
) -> DataFrame:
    """Tokens of every line of every text: a row for each, with its number and its span of characters.

    A line holds its line break, so the lines cover the text and their counts add up to the whole
    text's tokens. A null or empty text has one empty line without tokens. Other columns are not read.
    """
    coder = spark.sparkContext.broadcast(bpe.load(path))  # as large as the vocabulary

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = np.array([len(s) for s in coder.value.strings])
        for batch in bpe.pieces_of(batches):
            count, starts, ends, tokens = [], [], [], []
            for text in batch["text"].to_pylist():
                text = text or ""
                lines = np.cumsum([0, *(len(x) + 1 for x in text.split("\n"))])
                lines[-1] -= 1  # the last has no line break
                if len(lines) > 2 and lines[-1] == lines[-2]:
                    lines = lines[:-1]
                ids = np.frombuffer(coder.value.encode(text), "<u4")
                spans = token_spans(text.encode(), ids, lengths) if len(ids) else (ids, ids)
                count.append(len(lines) - 1)
                starts.append(lines[:-1])
                ends.append(lines[1:])
                tokens.append(attribute(*(x.astype(np.int64) for x in spans), lines))
            n = np.array(count)
            number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            ids = batch["id"].take(pa.array(np.repeat(np.arange(len(n)), n)))
            columns = [number, *map(np.concatenate, (starts, ends, tokens))]
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(c.astype(np.int64)) for c in columns)], ["id", "section", "char_start", "char_end", "n_tokens"])

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    counted = rows.mapInArrow(run, f"id {kind}, section long, char_start long, char_end long, n_tokens long")
    return counted.withColumnRenamed("id", id_column)


def document_section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every line of every document of a corpus folder."""
    return section_token_counts(spark, spark.read.parquet(f"{folder}/documents.parquet"))
