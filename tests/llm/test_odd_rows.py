"""Every operator gives each odd row a defined result, and an empty table an empty one."""

import pytest
from pyspark.sql import functions as F

from bankreports.llm import bpe, decontamination, language_id, language_model, near_duplicates, quality_rules, secrets, token_counts, toxicity
from tests.llm.rows import documents, odd_documents


def benchmark(spark):
    return spark.createDataFrame([("b1", "one two three four five"), ("b2", None), (None, "")], "item_id string, text string")


def labels(spark):
    return spark.createDataFrame([(4, 0, 1), (5, 1, 0), (None, 1, 0), (6, None, 1)], "doc_id long, low_quality int, toxic int")


OPERATORS = {
    "near duplicates": lambda s, d: near_duplicates.near_duplicates(s, d),
    "decontamination": lambda s, d: decontamination.contamination(s, d, benchmark(s)),
    "secrets": lambda s, d: secrets.find_secrets(s, d),
    "languages": lambda s, d: language_id.with_language(s, d, F.lit(True)),
    "quality": lambda s, d: quality_rules.judged_quality(s, d),
    "toxicity": lambda s, d: toxicity.with_toxicity(s, d, labels(s), ("low_quality", "toxic")),
    "round trip": lambda s, d: bpe.with_round_trip(s, d),
    "scores": lambda s, d: language_model.score_texts(s, d, F.col("doc_id") == 5),
    "masked secrets": lambda s, d: secrets.without_secrets(s, d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_a_row_for_each_row(spark, name):
    docs = odd_documents(spark)
    found = OPERATORS[name](spark, docs).collect()
    assert len(found) == docs.count()
    assert OPERATORS[name](spark, docs.limit(0)).collect() == []


FILTERS = {
    "near duplicates": (near_duplicates.without_near_duplicates, 8),
    "contaminated": (lambda s, d: decontamination.without_contaminated(s, d, benchmark(s)), 8),
    "toxic": (lambda s, d: toxicity.without_toxic(s, d, labels(s).limit(0), ("low_quality", "toxic")), 10),
}


@pytest.mark.parametrize("name", FILTERS)
def test_filters_keep_clean_rows_and_all_columns(spark, name):
    docs, (apply, n) = odd_documents(spark), FILTERS[name]
    kept = apply(spark, docs)
    assert kept.schema == docs.schema
    assert kept.count() == n
    assert apply(spark, docs.limit(0)).count() == 0


def test_sections_of_odd_texts(spark):
    found = token_counts.section_token_counts(spark, odd_documents(spark))
    assert found.select("doc_id").distinct().count() == 9
    assert token_counts.section_token_counts(spark, documents(spark, [])).count() == 0
