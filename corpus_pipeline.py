"""Prepares the documents of a corpus folder for language-model training.

Toxic documents go; one document of each near-duplicate group stays; documents that
hold benchmark passages go; secrets are masked; and what is left becomes token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankreports.llm import bpe, decontamination, near_duplicates, secrets, toxicity
from bankreports.sources.tables import run_folder, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity models, fitted on the folder's labels, let pass."""
    return toxicity.without_toxic(spark, docs, toxicity.corpus_labels(spark, folder), toxicity.CATEGORIES)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(spark, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the folder's benchmark."""
    return decontamination.without_contaminated(spark, docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked and lengths brought up to date."""
    clean = secrets.without_secrets(spark, docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and as ``text`` what they decode to."""
    return bpe.encode(spark, docs, decoded="text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("bpe", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents. Each stage's result is written and read again."""
    work = run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        write_table(stage(spark, docs, folder), f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
