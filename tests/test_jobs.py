"""Jobs, publishing, snapshots, partitioned scans and column defaults."""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bankreports import entrypoints as Q
from bankreports.contracts import AML_TABLE, SOURCES, SUMMARY_TABLE, SUMMARY_TABLE_PROPERTIES
from bankreports.plans import jobs as J
from bankreports.plans import quality as Qc
from bankreports.plans import reports as R
from bankreports.sources import read_source, read_sources
from bankreports.sources import snapshots as Sn
from bankreports.sources import tables as T
from bankreports.sources.jdbc import read_partitioned
from tests.conftest import sf_dir
from tests.oracle import assert_same

ODD = sf_dir("odd")


def test_job_v1_publishes_both_reports(spark, scratch_dir):
    out = J.regulatory_job_v1(spark, read_sources(spark, ODD, J.V1_SOURCES), scratch_dir)
    assert_same(out, J.PUBLISHED_BY_V1_SQL, ODD)


def test_job_v2_replaces_the_summary_schema(spark, scratch_dir):
    sources = read_sources(spark, ODD, J.V2_SOURCES)
    J.regulatory_job_v1(spark, sources, scratch_dir, run_id="a")
    out = J.regulatory_job_v2(spark, sources, scratch_dir, run_id="b")
    assert_same(out, J.PUBLISHED_BY_V2_SQL, ODD)
    published = T.read_published(spark, scratch_dir, SUMMARY_TABLE)
    assert [f.simpleString() for f in published.schema.fields] == [
        "BRANCH_ID:bigint", "BRANCH_NAME:string", "TOTAL_TRANSACTIONS:bigint",
        "TOTAL_AMOUNT:double", "REGION:string", "LAST_AUDIT_DATE:string",
    ]


def test_audit_has_each_committed_run_once(spark, scratch_dir):
    sources = read_sources(spark, ODD, J.V2_SOURCES)
    begun = dt.datetime.now()
    J.regulatory_job_v2(spark, sources, scratch_dir, "a")
    first = J.run_audit(spark, scratch_dir).collect()
    with pytest.raises(RuntimeError):
        J.publish_reports(spark, scratch_dir, J.v2_reports(spark, sources, scratch_dir, "b") | {J.EXACT_SUMMARY: stop}, "b")
    J.regulatory_job_v2(spark, {n: df.limit(0) for n, df in sources.items()}, scratch_dir, "c")
    J.regulatory_job_v2(spark, sources, scratch_dir, "a")
    found = J.run_audit(spark, scratch_dir).orderBy("run_no").collect()
    rows = [J.v2_reports(spark, sources, scratch_dir, "a")[t] for t in (AML_TABLE, J.EXACT_SUMMARY)]
    assert [(r.run_no, r.run_id, r.tables, r.row_counts) for r in found] == [
        (1, "a", [AML_TABLE, SUMMARY_TABLE], [df.count() for df in rows]), (2, "c", [AML_TABLE, SUMMARY_TABLE], [0, 0]),
    ]
    assert found[:1] == first and begun <= found[0].committed_at <= found[1].committed_at <= dt.datetime.now()


def test_job_v1_refuses_to_change_the_summary_schema(spark, scratch_dir):
    sources = read_sources(spark, ODD, J.V2_SOURCES)
    J.regulatory_job_v2(spark, sources, scratch_dir, run_id="a")
    with pytest.raises(T.SchemaMismatch):
        J.regulatory_job_v1(spark, sources, scratch_dir, run_id="b")
    assert T.latest_run(spark, scratch_dir) == "a"


def stop():
    raise RuntimeError("stopped after the extract")


def test_stopped_run_leaves_previous_pair_and_rerun_completes(spark, scratch_dir):
    sources = read_sources(spark, ODD, J.V2_SOURCES)
    first = J.regulatory_job_v1(spark, sources, scratch_dir, run_id="first").collect()
    reports = J.v2_reports(spark, sources, scratch_dir, "second")
    with pytest.raises(RuntimeError):
        J.publish_reports(spark, scratch_dir, reports | {J.EXACT_SUMMARY: stop}, "second")
    assert T.latest_run(spark, scratch_dir) == "first"
    assert sorted(J.describe_published(spark, scratch_dir).collect()) == sorted(first)
    assert_same(J.regulatory_job_v2(spark, sources, scratch_dir, run_id="second"), J.PUBLISHED_BY_V2_SQL, ODD)


def test_rerun_of_a_committed_run_changes_nothing(spark, scratch_dir):
    sources = read_sources(spark, ODD, J.V2_SOURCES)
    J.regulatory_job_v2(spark, sources, scratch_dir, run_id="only")
    fewer = sources | {"bank_txn": sources["bank_txn"].limit(5)}
    reports = J.v2_reports(spark, fewer, scratch_dir, "only") | {SUMMARY_TABLE: stop}
    J.publish_reports(spark, scratch_dir, reports, "only")
    assert_same(J.describe_published(spark, scratch_dir), J.PUBLISHED_BY_V2_SQL, ODD)
    assert T.committed_runs(spark, scratch_dir).count() == 1


def test_reports_under_other_names(spark, scratch_dir):
    sources = read_sources(spark, ODD, J.V1_SOURCES)
    out = J.regulatory_job_v1(spark, sources, scratch_dir, targets={AML_TABLE: "extract"})
    assert {r["table_name"] for r in out.collect()} == {"extract", SUMMARY_TABLE}
    assert T.read_published(spark, scratch_dir, "extract").count() > 0


def test_only_a_missing_table_counts_as_none(spark, scratch_dir):
    assert not T.table_exists(spark, os.path.join(scratch_dir, "none"))
    broken = os.path.join(scratch_dir, "broken")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "w") as file:
        file.write("deliberately not a Parquet file")
    with pytest.raises(Exception):
        T.table_exists(spark, broken)


def test_guarded_overwrite_refuses_another_schema(spark, scratch_dir):
    s = read_sources(spark, ODD, ("bank_txn", "bank_account", "bank_branch", "branch_ops"))
    path = os.path.join(scratch_dir, "summary")
    v1 = R.branch_summary(s["bank_txn"], s["bank_account"], s["bank_branch"])
    T.guarded_overwrite(spark, v1, path)
    with pytest.raises(T.SchemaMismatch):
        T.guarded_overwrite(spark, R.branch_summary_enriched(
            s["bank_txn"], s["bank_account"], s["bank_branch"], s["branch_ops"]), path)
    assert_same(spark.read.parquet(path), R.BRANCH_SUMMARY_SQL, ODD)
    T.guarded_overwrite(spark, v1.where(F.col("BRANCH_ID") < 1100), path)
    assert_same(spark.read.parquet(path), f"SELECT * FROM ({R.BRANCH_SUMMARY_SQL}) WHERE BRANCH_ID < 1100", ODD)


def test_summary_publish_keeps_properties_and_compression(spark, scratch_dir):
    s = read_sources(spark, ODD, ("bank_txn", "bank_account", "bank_branch", "branch_ops"))
    path = os.path.join(scratch_dir, "BRANCH_SUMMARY_REPORT")
    T.write_table(R.branch_summary(s["bank_txn"], s["bank_account"], s["bank_branch"]), path)
    enriched = R.branch_summary_enriched(s["bank_txn"], s["bank_account"], s["bank_branch"], s["branch_ops"])
    out = J.publish_summary_table(spark, enriched, path, table="summary_publish_test")
    assert_same(out, R.CONFORMED_SUMMARY_SQL, ODD)
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES summary_publish_test").collect()}
    assert all(props.get(k) == v for k, v in SUMMARY_TABLE_PROPERTIES.items())
    files = glob.glob(os.path.join(path, "*.parquet"))
    assert files and all(pq.ParquetFile(f).metadata.row_group(0).column(0).compression == "ZSTD"
                         for f in files if pq.ParquetFile(f).metadata.num_row_groups)


def test_snapshot_is_reused_on_restart(spark, scratch_dir):
    calls = []

    def read(name):
        calls.append(name)
        return read_source(spark, ODD, name)

    snap = Sn.land_snapshot(spark, read, scratch_dir, "r1")
    assert len(calls) == 5
    for name, df in snap.items():
        assert sorted(map(repr, df.collect())) == sorted(map(repr, read_source(spark, ODD, name).collect()))
    again = Sn.land_snapshot(spark, lambda n: (_ for _ in ()).throw(AssertionError(n)), scratch_dir, "r1")
    assert_same(Sn.snapshot_stats(again), Sn.SNAPSHOT_STATS_SQL, ODD)


def test_incomplete_snapshot_is_not_read(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        Sn.read_snapshot(spark, scratch_dir, "never")


@pytest.mark.parametrize("n,lo,hi", [(1, 0, 10), (4, 5000000000000, 5000000100000), (7, 5000000050000, 5000000050010), (3, 10, 5), (5, 5000000000000, 5000000000001)])
def test_partitioned_scan_is_the_whole_table(spark, n, lo, hi):
    txn = read_source(spark, ODD, "bank_txn")
    got = read_partitioned(txn, "transaction_id", lo, hi, n)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, txn.collect()))


def test_column_defaults_fill_only_missing_columns(spark):
    # Made-up extract rows: one with an explicit NULL balance, one repeated.
    rows = [(1, 10, 100, "A1", "SAVINGS", None), (2, 11, 101, "A2", "CHECKING", "5.00"), (2, 11, 101, "A2", "CHECKING", "5.00")]
    extract = spark.createDataFrame(rows, "account_id bigint, customer_id bigint, branch_id bigint, "
                                          "account_number string, account_type string, balance string")
    out = Qc.apply_column_defaults(extract, "bank_account", "2025-01-01").collect()
    assert out[0].balance is None and str(out[1].balance) == "5.00" and len(out) == 3
    assert {str(r.opened_date) for r in out} == {"2025-01-01"}
    assert list(out[0].asDict()) == ["account_id", "customer_id", "branch_id", "account_number",
                                     "account_type", "balance", "opened_date"]


def test_partitioned_scan_has_more_ranges_for_more_rows(spark, scratch_dir, monkeypatch):
    schema = SOURCES["bank_txn"].schema
    ids = spark.range(20000).select(*(F.col("id") if f.name == "transaction_id" else F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
    ids.toDF(*schema.names).write.parquet(f"{scratch_dir}/bank_txn.parquet")
    monkeypatch.setattr(Q, "ROWS_PER_RANGE", 1000)
    got = Q.source_partitioned_scan(spark, scratch_dir)
    assert got.rdd.getNumPartitions() == 20
    assert got.select("transaction_id").distinct().count() == got.count() == 20000
