"""The AML extract as monthly text files."""

import datetime as dt
import glob
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from bankreports import entrypoints as Q
from bankreports.plans import filing as Fi
from bankreports.plans import reference_sql
from tests.conftest import sf_dir
from tests.oracle import assert_same

ODD = sf_dir("odd")
SCHEMA = "CUSTOMER_ID long, NAME string, ACCOUNT_ID long, TRANSACTION_ID long, AMOUNT decimal(15,2), TRANSACTION_TYPE string, TRANSACTION_DATE date"
#: Made up for the test: every character that a format could take for its own.
TEXTS = ["", None, " ", "\t a \t", "\n", "\r\n", "\\N", "\\", "\\\\n", "\\n", "\\\n\\t", '"', 'a "b", c;|d', "é — 東京 \x85x", "NULL", "\x00", ",", "\\\\", "#"]


def extract(spark, texts=TEXTS):
    rows = [(i, t, -i, i, None if i % 3 else D(i), t, None if i % 4 == 0 else dt.date(2024, i % 4, 1)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:5], SCHEMA)


def test_odd_texts_survive(spark, scratch_dir):
    rows = extract(spark)
    Fi.deliver(spark, rows, scratch_dir)
    assert sorted(map(str, Fi.delivered_rows(spark, scratch_dir, rows.schema).collect())) == sorted(map(str, rows.collect()))
    files = glob.glob(f"{scratch_dir}/files/run=*/*/month=2024-01/*.csv")
    with open(files[0], encoding="utf-8", newline="\n") as file:
        assert file.readline() == "\t".join(rows.columns) + "\n"


def test_manifest_of_the_extract(spark, scratch_dir):
    assert_same(Q.aml_filing_export(spark, ODD, scratch_dir), reference_sql("aml_filing_export"), ODD)
    rows = Q.aml_customer_transactions(spark, ODD)
    delivered = Fi.delivered_rows(spark, scratch_dir, rows.schema)
    assert delivered.exceptAll(rows).isEmpty() and rows.exceptAll(delivered).isEmpty()


def test_a_delivery_is_replaced_whole_or_not_at_all(spark, scratch_dir, monkeypatch):
    first = extract(spark)
    manifest = Fi.deliver(spark, first, scratch_dir, "a").collect()
    with pytest.raises(Exception, match="made up for the test"):
        Fi.deliver(spark, first.withColumn("NAME", F.raise_error(F.lit("made up for the test")).cast("string")), scratch_dir, "b")
    with monkeypatch.context() as changed:
        changed.setattr(Fi, "read_text", lambda *a, read=Fi.read_text: read(*a).where("CUSTOMER_ID > 0"))
        with pytest.raises(Fi.DeliveryDiffers):
            Fi.deliver(spark, first, scratch_dir, "b")
    assert sorted(map(str, Fi.delivered_manifest(spark, scratch_dir).collect())) == sorted(map(str, manifest))
    second = extract(spark, ["x"])
    assert [r["n_rows"] for r in Fi.deliver(spark, second, scratch_dir, "b").collect()] == [2]
    assert Fi.delivered_rows(spark, scratch_dir, second.schema).count() == 2
    assert Fi.deliver(spark, first.limit(0), scratch_dir, "c").collect() == []
    assert Fi.delivered_rows(spark, scratch_dir, first.schema).count() == 0
