"""Every report, check and job as a function of (spark, location).

``location`` is a folder holding the source tables as ``<table>.parquet``.
Each function reads the sources it needs with their declared schemas and
returns a lazy DataFrame; jobs that write tables do so under a scratch folder
of the run (see :func:`bankreports.sources.tables.run_folder`) and return what
they read back.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankreports.operators import versions as V
from bankreports.plans import analytics as A
from bankreports.plans import balances as B
from bankreports.plans import entities as Ent
from bankreports.plans import filing as Fi
from bankreports.plans import history as H
from bankreports.plans import incremental as In
from bankreports.plans import jobs as J
from bankreports.plans import quality as Qc
from bankreports.plans import reconcile as Rc
from bankreports.plans import reports as R
from bankreports.plans import risk as Rk
from bankreports.plans import sketches as S
from bankreports.sources import read_source, read_sources
from bankreports.sources import snapshots as Sn
from bankreports.sources import tables as T
from bankreports.sources.jdbc import read_partitioned


def _src(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    return [read_source(spark, location, n) for n in names]


def _enriched(spark: SparkSession, location: str, how: str = "left") -> DataFrame:
    txn, account, branch, ops = _src(spark, location, "bank_txn", "bank_account", "bank_branch", "branch_ops")
    return R.branch_summary_enriched(txn, account, branch, ops, how)


# --- the two regulatory reports -------------------------------------------


def aml_customer_transactions(spark: SparkSession, location: str) -> DataFrame:
    customer, account, txn = _src(spark, location, "bank_customer", "bank_account", "bank_txn")
    return R.aml_customer_transactions(customer, account, txn)


def branch_summary(spark: SparkSession, location: str) -> DataFrame:
    txn, account, branch = _src(spark, location, "bank_txn", "bank_account", "bank_branch")
    return R.branch_summary(txn, account, branch)


def branch_summary_enriched(spark: SparkSession, location: str) -> DataFrame:
    return _enriched(spark, location)


def branch_summary_inner_details(spark: SparkSession, location: str) -> DataFrame:
    return _enriched(spark, location, how="inner")


def conform_report_schema(spark: SparkSession, location: str) -> DataFrame:
    return R.conform_summary(_enriched(spark, location))


# --- monitoring analytics -------------------------------------------------


def large_transactions(spark: SparkSession, location: str) -> DataFrame:
    txn, account = _src(spark, location, "bank_txn", "bank_account")
    return A.large_transactions(txn, account)


def structuring_candidates(spark: SparkSession, location: str) -> DataFrame:
    return A.structuring_candidates(*_src(spark, location, "bank_txn"))


def rapid_in_out(spark: SparkSession, location: str) -> DataFrame:
    return A.rapid_in_out(*_src(spark, location, "bank_txn"))


def dormant_reactivation(spark: SparkSession, location: str) -> DataFrame:
    return A.dormant_reactivation(*_src(spark, location, "bank_txn"))


def high_velocity_days(spark: SparkSession, location: str) -> DataFrame:
    return A.high_velocity_days(*_src(spark, location, "bank_txn"))


def round_amount_accounts(spark: SparkSession, location: str) -> DataFrame:
    return A.round_amount_accounts(*_src(spark, location, "bank_txn"))


def amount_outliers(spark: SparkSession, location: str) -> DataFrame:
    return A.amount_outliers(*_src(spark, location, "bank_txn"))


def description_search(spark: SparkSession, location: str) -> DataFrame:
    return A.description_search(*_src(spark, location, "bank_txn"))


def new_customer_first_activity(spark: SparkSession, location: str) -> DataFrame:
    return A.new_customer_first_activity(*_src(spark, location, "bank_customer", "bank_account", "bank_txn"))


def customers_multi_branch(spark: SparkSession, location: str) -> DataFrame:
    return A.customers_multi_branch(*_src(spark, location, "bank_account"))


def account_type_mix(spark: SparkSession, location: str) -> DataFrame:
    return A.account_type_mix(*_src(spark, location, "bank_account"))


def customer_profile(spark: SparkSession, location: str) -> DataFrame:
    return A.customer_profile(*_src(spark, location, "bank_customer", "bank_account", "bank_txn"))


def monthly_customer_activity(spark: SparkSession, location: str) -> DataFrame:
    return A.monthly_customer_activity(*_src(spark, location, "bank_customer", "bank_account", "bank_txn"))


def top_customers_per_branch(spark: SparkSession, location: str) -> DataFrame:
    return A.top_customers_per_branch(*_src(spark, location, "bank_customer", "bank_account", "bank_txn"))


def branch_summary_by_region(spark: SparkSession, location: str) -> DataFrame:
    return A.branch_summary_by_region(_enriched(spark, location))


def branch_flow_by_type(spark: SparkSession, location: str) -> DataFrame:
    return A.branch_flow_by_type(*_src(spark, location, "bank_txn", "bank_account"))


def daily_branch_activity(spark: SparkSession, location: str) -> DataFrame:
    return A.daily_branch_activity(*_src(spark, location, "bank_txn", "bank_account", "bank_branch"))


def branch_month_over_month(spark: SparkSession, location: str) -> DataFrame:
    return A.branch_month_over_month(*_src(spark, location, "bank_txn", "bank_account"))


def account_running_flow(spark: SparkSession, location: str) -> DataFrame:
    return A.account_running_flow(*_src(spark, location, "bank_txn"))


def branch_rank_in_region(spark: SparkSession, location: str) -> DataFrame:
    return A.branch_rank_in_region(_enriched(spark, location))


def region_branch_rollup(spark: SparkSession, location: str) -> DataFrame:
    return A.region_branch_rollup(_enriched(spark, location))


def monthly_type_pivot(spark: SparkSession, location: str) -> DataFrame:
    return A.monthly_type_pivot(*_src(spark, location, "bank_txn"))


def inactive_branch_activity(spark: SparkSession, location: str) -> DataFrame:
    return A.inactive_branch_activity(*_src(spark, location, "bank_txn", "bank_account", "branch_ops"))


def overdue_branch_audits(spark: SparkSession, location: str) -> DataFrame:
    return A.overdue_branch_audits(*_src(spark, location, "branch_ops"))


def branch_average_balances(spark: SparkSession, location: str) -> DataFrame:
    return B.branch_average_balances(*_src(spark, location, "bank_account", "bank_txn"))


def branch_restatements(spark: SparkSession, location: str) -> DataFrame:
    return B.branch_restatements(*_src(spark, location, "bank_txn", "bank_account"))


def branches_without_activity(spark: SparkSession, location: str) -> DataFrame:
    return A.branches_without_activity(*_src(spark, location, "bank_branch", "bank_account", "bank_txn"))



# --- data quality -----------------------------------------------------------


def check_not_null(spark: SparkSession, location: str) -> DataFrame:
    sources = read_sources(spark, location, ("bank_customer", "bank_branch", "bank_txn", "branch_ops"))
    return Qc.check_not_null(sources)


def check_primary_key(spark: SparkSession, location: str) -> DataFrame:
    return Qc.check_primary_key(*_src(spark, location, "branch_ops"))


def check_lengths(spark: SparkSession, location: str) -> DataFrame:
    return Qc.check_lengths(*_src(spark, location, "branch_ops"))


def source_profile(spark: SparkSession, location: str) -> DataFrame:
    return Qc.source_profile(read_sources(spark, location))


def duplicate_transaction_report(spark: SparkSession, location: str) -> DataFrame:
    return Qc.duplicate_transaction_report(*_src(spark, location, "bank_txn"))


def quarantine_bad_transactions(spark: SparkSession, location: str) -> DataFrame:
    """Write the clean and quarantine tables of one run; return the quarantine as written."""
    txn, account = _src(spark, location, "bank_txn", "bank_account")
    out = T.run_folder(spark, "quarantine_bad_transactions")
    clean, bad = Qc.split_quarantine(txn, account)
    T.write_table(clean, f"{out}/clean_transactions")
    T.write_table(bad, f"{out}/quarantined_transactions")
    return spark.read.parquet(f"{out}/quarantined_transactions")


def source_validation(spark: SparkSession, location: str) -> DataFrame:
    """Write this run's violation summary; return it as written."""
    out = T.run_folder(spark, "source_validation")
    T.write_table(Qc.source_validation(read_sources(spark, location)).coalesce(1), f"{out}/violations")
    return spark.read.parquet(f"{out}/violations")


# --- versions, history and reconciliation -----------------------------------


def branch_ops_merge(spark: SparkSession, location: str) -> DataFrame:
    """Write the details table with the change feed merged into it; return it as written."""
    out = T.run_folder(spark, "branch_ops_merge")
    T.write_table(V.merge_change_feed(*_src(spark, location, "branch_ops", "branch_ops_feed")), f"{out}/branch_ops")
    return spark.read.parquet(f"{out}/branch_ops")


def branch_ops_history(spark: SparkSession, location: str) -> DataFrame:
    """Write the validity intervals as a history table; return it as written."""
    out = T.run_folder(spark, "branch_ops_history")
    T.write_table(V.validity_intervals(*_src(spark, location, "branch_ops_feed")), f"{out}/branch_ops_history")
    return spark.read.parquet(f"{out}/branch_ops_history")


def txn_branch_status_asof(spark: SparkSession, location: str) -> DataFrame:
    return H.txn_branch_status_asof(*_src(spark, location, "bank_txn", "bank_account", "branch_ops_feed"))


def diff_tables(spark: SparkSession, location: str) -> DataFrame:
    ops, feed = _src(spark, location, "branch_ops", "branch_ops_feed")
    return V.multiset_diff(ops, V.merge_change_feed(ops, feed))


def summary_backward_compat_check(spark: SparkSession, location: str) -> DataFrame:
    return Rc.backward_compat_diff(_enriched(spark, location), branch_summary(spark, location))


def reconcile_branch_summary(spark: SparkSession, location: str) -> DataFrame:
    txn, account, branch = _src(spark, location, "bank_txn", "bank_account", "bank_branch")
    return Rc.reconcile_branch_summary(txn, account, branch, R.branch_summary(txn, account, branch))


def reconcile_aml_extract(spark: SparkSession, location: str) -> DataFrame:
    customer, account, txn = _src(spark, location, "bank_customer", "bank_account", "bank_txn")
    return Rc.reconcile_aml_extract(txn, account, customer, R.aml_customer_transactions(customer, account, txn))


# --- approximate monitoring -------------------------------------------------


def approx_distinct_customers_per_branch(spark: SparkSession, location: str) -> DataFrame:
    return S.approx_distinct_customers_per_branch(*_src(spark, location, "bank_txn", "bank_account"))


def approx_amount_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return S.approx_amount_quantiles(*_src(spark, location, "bank_txn", "bank_account"))


def heavy_hitter_accounts(spark: SparkSession, location: str) -> DataFrame:
    return S.heavy_hitter_accounts(*_src(spark, location, "bank_txn"))


def approx_daily_active_accounts(spark: SparkSession, location: str) -> DataFrame:
    return S.approx_daily_active_accounts(*_src(spark, location, "bank_txn"))


# --- jobs, publishing and snapshots -----------------------------------------


def regulatory_job_v1(
    spark: SparkSession, location: str, root: str | None = None, targets: dict[str, str] | None = None
) -> DataFrame:
    """Run the first-version job; describe what it published. ``targets`` gives its reports other names."""
    root = root or T.run_folder(spark, "regulatory_job_v1")
    return J.regulatory_job_v1(spark, read_sources(spark, location, J.V1_SOURCES), root, targets=targets or {})


def regulatory_job_v2(
    spark: SparkSession, location: str, root: str | None = None, targets: dict[str, str] | None = None
) -> DataFrame:
    """Run the second-version job; describe what it published. ``targets`` gives its reports other names."""
    root = root or T.run_folder(spark, "regulatory_job_v2")
    return J.regulatory_job_v2(spark, read_sources(spark, location, J.V2_SOURCES), root, targets=targets or {})


def aml_filing_export(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Deliver the AML extract as monthly text files; return the manifest of what was delivered."""
    root = root or _standing_root(spark, "aml_filing_export", location)
    return Fi.deliver(spark, aml_customer_transactions(spark, location), root)


def branch_summary_publish(spark: SparkSession, location: str) -> DataFrame:
    """Reload the published summary table in its declared types; return it as read back."""
    path = f"{T.run_folder(spark, 'branch_summary_publish')}/BRANCH_SUMMARY_REPORT"
    return J.publish_summary_table(spark, _enriched(spark, location), path)


def source_snapshot_landing(spark: SparkSession, location: str, run_id: str | None = None) -> DataFrame:
    """Land the five sources as this run's snapshot, or reuse the one that ``run_id`` has; describe it."""
    root = _standing_root(spark, "source_snapshot_landing", location)
    run_id = run_id or uuid.uuid4().hex
    snap = Sn.land_snapshot(spark, lambda n: read_source(spark, location, n), root, run_id)
    return Sn.snapshot_stats(snap)


# Transactions that one task of the partitioned scan reads, about 50 MB.
ROWS_PER_RANGE = 1_000_000


def source_partitioned_scan(
    spark: SparkSession, location: str, num_partitions: int | None = None, lower: int | None = None, upper: int | None = None
) -> DataFrame:
    """Read the transactions in id ranges between two bounds, by default the smallest and largest id.

    Unless told, there is a range for every ``ROWS_PER_RANGE`` rows, and at least one for each core.
    """
    txn = read_source(spark, location, "bank_txn")
    ranges = num_partitions or max(spark.sparkContext.defaultParallelism, -(-txn.count() // ROWS_PER_RANGE))
    if lower is None or upper is None:
        least, most = txn.agg(F.min("transaction_id"), F.max("transaction_id")).first()
        lower = lower if lower is not None else least or 0
        upper = upper if upper is not None else (most or 0) + 1
    return read_partitioned(txn, "transaction_id", lower, upper, ranges)


# --- incremental loads --------------------------------------------------------


def _standing_root(spark: SparkSession, job: str, location: str) -> str:
    """The folder in which a job keeps its state of one source location between runs."""
    return T.run_folder(spark, job, "of-" + hashlib.sha256(location.encode()).hexdigest()[:24])


def txn_current_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Merge every delivered row into a fresh current table; return it as written."""
    path = f"{T.run_folder(spark, 'txn_current_upsert')}/current"
    T.write_table(In.merge_current(None, read_source(spark, location, "bank_txn")), path)
    return spark.read.parquet(path)


def txn_incremental_load(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Merge what has arrived since the last run into the current transactions; return all of them."""
    root = root or _standing_root(spark, "txn_incremental_load", location)
    return In.load_current_transactions(spark, read_source(spark, location, "bank_txn"), root)


def branch_summary_incremental(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Add what has arrived since the last run to the branch totals; return the enriched summary."""
    root = root or _standing_root(spark, "branch_summary_incremental", location)
    return In.load_branch_summary(spark, *_src(spark, location, "bank_txn", "bank_account", "bank_branch", "branch_ops"), root)


def aml_extract_incremental(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Append what has arrived since the last run to the AML extract; return all its rows."""
    root = root or _standing_root(spark, "aml_extract_incremental", location)
    return In.load_aml_extract(spark, *_src(spark, location, "bank_customer", "bank_account", "bank_txn"), root)


# --- customer clusters and entities -----------------------------------------


def shared_contact_clusters(spark: SparkSession, location: str) -> DataFrame:
    return Ent.shared_contact_clusters(spark, read_source(spark, location, "bank_customer"))


def customer_entity_resolution(spark: SparkSession, location: str) -> DataFrame:
    return Ent.customer_entity_resolution(spark, read_source(spark, location, "bank_customer"))


def daily_cash_report(spark: SparkSession, location: str) -> DataFrame:
    return Ent.daily_cash_report(spark, *_src(spark, location, "bank_customer", "bank_account", "bank_txn"))


def review_sample_per_branch(spark: SparkSession, location: str) -> DataFrame:
    return A.review_sample_per_branch(*_src(spark, location, "bank_txn", "bank_account"))


# --- risk-based monitoring ----------------------------------------------------


def customer_behaviour_segments(spark: SparkSession, location: str) -> DataFrame:
    return Rk.customer_behaviour_segments(*_src(spark, location, "bank_customer", "bank_account", "bank_txn"))


def customer_segment_drift(spark: SparkSession, location: str) -> DataFrame:
    return Rk.customer_segment_drift(*_src(spark, location, "bank_customer", "bank_account", "bank_txn"))


def txn_anomaly_scores(spark: SparkSession, location: str) -> DataFrame:
    return Rk.txn_anomaly_scores(*_src(spark, location, "bank_txn", "bank_account"))
