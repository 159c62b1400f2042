"""Catalog tables: reports published by name, and declared source tables with defaults."""

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bankreports.contracts import AML_TABLE, SUMMARY_TABLE
from bankreports.plans import jobs as J
from bankreports.plans import reports as R
from bankreports.sources import catalog as C
from bankreports.sources import read_sources
from bankreports.sources.tables import SchemaMismatch
from tests.conftest import sf_dir
from tests.oracle import assert_same

ODD = sf_dir("odd")


@pytest.fixture()
def namespace(spark):
    name = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def names(spark, namespace):
    return {t.name for t in spark.catalog.listTables(namespace)}


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_reports_replace_older_tables_by_name(spark, namespace, fmt):
    sources = read_sources(spark, ODD, J.V2_SOURCES)
    older = R.branch_summary(sources["bank_txn"], sources["bank_account"], sources["bank_branch"])
    older.write.saveAsTable(f"{namespace}.{SUMMARY_TABLE}")
    spark.range(3).write.saveAsTable(f"{namespace}.other")
    for _ in range(2):
        assert_same(J.publish_report_tables(spark, sources, namespace, fmt=fmt), J.PUBLISHED_COLUMNS_SQL, ODD)
    found = spark.sql(f"SELECT count(*) n, count(DISTINCT CUSTOMER_ID) c FROM {namespace}.{AML_TABLE}").first()
    assert found.n > found.c > 0
    assert spark.table(f"{namespace}.other").count() == 3
    # The summary that held its own files is kept; tables published before are not.
    assert len(names(spark, namespace)) == 4


def test_unavailable_format_and_failed_write_change_nothing(spark, namespace):
    C.publish_tables(spark, {"a": spark.range(3), "b": spark.range(4)}, namespace)
    before = names(spark, namespace)
    with pytest.raises(Exception, match="DATA_SOURCE_NOT_FOUND"):
        C.publish_tables(spark, {"a": spark.range(5)}, namespace, fmt="no_such_format")
    broken = spark.range(5).select(F.raise_error(F.lit("made up for the test")).alias("id"))
    with pytest.raises(Exception, match="made up for the test"):
        C.publish_tables(spark, {"a": spark.range(5), "b": broken}, namespace)
    with pytest.raises(Exception):  # the second table's entry cannot be made: the first gets its rows back
        C.publish_tables(spark, {"a": spark.range(5), "b": spark.range(5)}, namespace, properties={"b": {"it's": "x"}})
    assert names(spark, namespace) == before
    assert [spark.table(f"{namespace}.{t}").count() for t in "ab"] == [3, 4]


def test_source_tables_take_defaults_and_reject_missing_values(spark, namespace):
    sources = read_sources(spark, ODD)
    for _ in range(2):  # a later load replaces the rows
        counts = {r["table_name"]: r for r in C.load_source_tables(spark, sources, namespace).collect()}
    assert list(counts) == ["CUSTOMER", "BRANCH", "ACCOUNT", "TRANSACTION", "BRANCH_OPERATIONAL_DETAILS"]
    assert all(r["n_loaded"] + r["n_rejected"] == r["n_source"] == sources[s].count() for s, r in zip(C.SOURCE_TABLES, counts.values()))
    assert counts["CUSTOMER"]["n_rejected"] > 0 == counts["ACCOUNT"]["n_rejected"]
    both = spark.table(f"{namespace}.TRANSACTION").unionByName(spark.table(f"{namespace}.TRANSACTION_REJECTED"))
    assert both.exceptAll(sources["bank_txn"].drop("loaded_at")).isEmpty()

    today = {dt.date.today() + dt.timedelta(days=d) for d in (-1, 0, 1)}
    insert = f"INSERT INTO {namespace}.{{}} ({{}}) VALUES ({{}})"
    spark.sql(insert.format("ACCOUNT", "ACCOUNT_ID", "-1"))
    spark.sql(insert.format("ACCOUNT", "ACCOUNT_ID, BALANCE, OPENED_DATE", "-2, NULL, NULL"))
    spark.sql(insert.format("BRANCH_OPERATIONAL_DETAILS", "BRANCH_ID, REGION", "-1, 'North'"))
    spark.sql(insert.format("`TRANSACTION`", "TRANSACTION_ID", "-1"))
    row, nulls = (spark.table(f"{namespace}.ACCOUNT").where(f"ACCOUNT_ID = {i}").first() for i in (-1, -2))
    assert row.BALANCE == Decimal(0) and row.OPENED_DATE in today and row.CUSTOMER_ID is None
    assert nulls.BALANCE is None and nulls.OPENED_DATE is None
    assert spark.table(f"{namespace}.BRANCH_OPERATIONAL_DETAILS").where("BRANCH_ID = -1").first().IS_ACTIVE == "Y"
    assert spark.table(f"{namespace}.`TRANSACTION`").where("TRANSACTION_ID = -1").first().TRANSACTION_DATE in today


def test_source_tables_of_another_shape_are_refused(spark, namespace):
    spark.range(3).write.saveAsTable(f"{namespace}.BRANCH")
    with pytest.raises(SchemaMismatch):
        C.load_source_tables(spark, read_sources(spark, ODD), namespace)
    assert names(spark, namespace) == {"branch"}
