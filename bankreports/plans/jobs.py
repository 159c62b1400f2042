"""The regulatory jobs: read the sources once, build both reports, publish them.

A job run is:

1. *one snapshot of the sources* -- each source is bound to a DataFrame once,
   which fixes its file listing for the whole run, so both reports read the
   same files; for sources that change in place (a database), land them first
   with :func:`bankreports.sources.snapshots.land_snapshot` and pass the
   snapshot's DataFrames;
2. *both reports staged, then committed together* -- the AML extract and the
   branch summary are written into the run's own version folders and a single
   commit row makes them visible (see :mod:`bankreports.sources.tables`), so a
   run that stops half way leaves the previous pair readable, and a rerun
   with the same run id completes it, or changes nothing if it was committed;
3. *a description of what was published*, read back from the committed
   tables: row count and exact amount total per report.

Every error propagates: a failed read or write ends the job with an
exception, never a normal exit.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankreports.contracts import (
    AML_TABLE,
    MONEY_SUM,
    MONEY_TOTAL,
    SUMMARY_COMPRESSION,
    SUMMARY_TABLE,
    SUMMARY_TABLE_PROPERTIES,
)
from bankreports.plans import reports as R
from bankreports.sources import catalog
from bankreports.sources import tables as T

V1_SOURCES = ("bank_customer", "bank_account", "bank_txn", "bank_branch")
V2_SOURCES = V1_SOURCES + ("branch_ops",)
#: The summary with decimal totals, kept beside the published one.
EXACT_SUMMARY = f"{SUMMARY_TABLE}_EXACT"
#: Reports are published under their own names unless a job is given others.
NAMES: Mapping[str, str] = {}


def v1_reports(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The first-version pair: AML extract and four-column branch summary."""
    s = sources
    return {
        AML_TABLE: R.aml_customer_transactions(s["bank_customer"], s["bank_account"], s["bank_txn"]),
        SUMMARY_TABLE: R.branch_summary(s["bank_txn"], s["bank_account"], s["bank_branch"]),
    }


def v2_reports(spark: SparkSession, sources: Mapping[str, DataFrame], root: str, run_id: str) -> dict[str, DataFrame | Callable[[], DataFrame]]:
    """The second-version pair: AML extract and enriched summary in the published types.

    The summary is first written with its decimal totals, from which the published one is converted.
    """
    s = sources
    enriched = R.branch_summary_enriched(s["bank_txn"], s["bank_account"], s["bank_branch"], s["branch_ops"])
    return {
        AML_TABLE: R.aml_customer_transactions(s["bank_customer"], s["bank_account"], s["bank_txn"]),
        EXACT_SUMMARY: enriched,
        SUMMARY_TABLE: lambda: R.conform_summary(spark.read.parquet(T.version_path(root, EXACT_SUMMARY, run_id))),
    }


def describe_published(spark: SparkSession, root: str, targets: Mapping[str, str] = NAMES) -> DataFrame:
    """``(table_name, n_rows, amount_sum)`` of both reports as last committed, the amount summed from decimals."""
    run_id = T.latest_run(spark, root)
    parts = []
    for report, amount in ((AML_TABLE, "AMOUNT"), (SUMMARY_TABLE, "TOTAL_AMOUNT")):
        name, exact = targets.get(report, report), T.version_path(root, EXACT_SUMMARY, run_id)
        table = T.read_published(spark, root, name)
        source = spark.read.parquet(exact) if report == SUMMARY_TABLE and T.table_exists(spark, exact) else table
        label = F.lit(name).alias("table_name")
        parts.append(table.select(label, F.lit(1).alias("row"), F.lit(None).cast(MONEY_SUM).alias("amount")))
        parts.append(source.select(label, F.lit(None).cast("int").alias("row"), F.col(amount).cast(MONEY_SUM).alias("amount")))
    every = reduce(DataFrame.unionByName, parts)
    # A table without rows has no group, but a line in the description.
    names = spark.createDataFrame([(targets.get(r, r),) for r in (AML_TABLE, SUMMARY_TABLE)], "table_name string")
    sums = every.groupBy("table_name").agg(F.count("row").alias("n_rows"), F.sum("amount").cast(MONEY_TOTAL).alias("amount_sum"))
    return names.join(sums, "table_name", "left").select("table_name", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "amount_sum")


def check_schema_kept(spark: SparkSession, root: str, reports: Mapping[str, DataFrame], tables: tuple[str, ...]) -> None:
    """Raise :class:`SchemaMismatch` if a new report would change a committed table's schema."""
    run_id = T.latest_run(spark, root)
    if run_id is None:
        return
    for name in tables:
        path = T.version_path(root, name, run_id)
        if T.table_exists(spark, path):
            current = spark.read.parquet(path).schema
            if not T.same_schema(current, reports[name].schema):
                raise T.SchemaMismatch(
                    f"{name}: new rows {reports[name].schema.simpleString()} do not match {current.simpleString()}"
                )


def publish_reports(
    spark: SparkSession,
    root: str,
    reports: Mapping[str, DataFrame | Callable[[], DataFrame]],
    run_id: str,
    keep_schema: tuple[str, ...] = (),
    targets: Mapping[str, str] = NAMES,
) -> DataFrame:
    """Stage every report of the run, commit them together, describe what was published.

    ``keep_schema`` names reports whose committed schema must not change: the run is
    refused before anything is written if it would. ``targets`` gives reports other names.
    """
    named = {targets.get(name, name): df for name, df in reports.items()}
    check_schema_kept(spark, root, named, tuple(targets.get(name, name) for name in keep_schema))
    T.publish(spark, root, named, run_id, {targets.get(SUMMARY_TABLE, SUMMARY_TABLE): SUMMARY_COMPRESSION})
    return describe_published(spark, root, targets)


def regulatory_job_v1(
    spark: SparkSession, sources: Mapping[str, DataFrame], root: str, run_id: str | None = None, targets: Mapping[str, str] = NAMES
) -> DataFrame:
    """First-version job: the extract and the four-column summary, the summary's schema kept."""
    return publish_reports(spark, root, v1_reports(sources), run_id or uuid.uuid4().hex, (SUMMARY_TABLE,), targets)


def regulatory_job_v2(
    spark: SparkSession, sources: Mapping[str, DataFrame], root: str, run_id: str | None = None, targets: Mapping[str, str] = NAMES
) -> DataFrame:
    """Second-version job: the extract and the enriched summary, replacing the summary's schema."""
    run_id = run_id or uuid.uuid4().hex
    return publish_reports(spark, root, v2_reports(spark, sources, root, run_id), run_id, targets=targets)


def run_audit(spark: SparkSession, root: str) -> DataFrame:
    """One row per committed run under ``root``: its number in order of commit, id, reports, their row counts and the commit's time.

    The counts were taken at the commit, so they still stand when later runs have replaced the tables.
    """
    reports = F.filter(F.arrays_zip("tables", "row_counts"), lambda t: t["tables"] != EXACT_SUMMARY)
    return T.committed_runs(spark, root).select(
        F.col("number").cast("int").alias("run_no"), "run_id", reports["tables"].alias("tables"), reports["row_counts"].alias("row_counts"), "committed_at"
    )


def publish_summary_table(
    spark: SparkSession, summary: DataFrame, path: str, table: str = SUMMARY_TABLE
) -> DataFrame:
    """Fully reload the published summary at ``path`` and register it as ``table``.

    The rows are conformed to the published types and written with the
    declared compression, replacing rows and schema. The catalog entry is
    an external table over ``path``; it is re-registered so that its schema
    follows the new files, and the declared table properties are set again.
    Returns the table as read back.
    """
    conformed = R.conform_summary(summary)
    T.write_table(conformed, path, "overwrite", SUMMARY_COMPRESSION)
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} holds its own data and is not replaced")
        spark.sql(f"DROP TABLE {table}")  # the files stay
    spark.catalog.createTable(table, path=path, source="parquet")
    props = ", ".join(f"'{k}' = '{v}'" for k, v in sorted(SUMMARY_TABLE_PROPERTIES.items()))
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({props})")
    return spark.table(table)


def publish_report_tables(
    spark: SparkSession, sources: Mapping[str, DataFrame], namespace: str, names: Mapping[str, str] = NAMES, fmt: str = "parquet"
) -> DataFrame:
    """Publish the extract and the enriched summary as catalog tables of ``namespace``, which any query can read by name.

    Each replaces the rows and schema of the table that had its name. ``names`` gives the reports other
    names; ``fmt`` is the tables' format. Returns a row for each column of what a reader now finds.
    """
    s = sources
    extract, summary = (names.get(report, report) for report in (AML_TABLE, SUMMARY_TABLE))
    tables = {
        extract: R.aml_customer_transactions(s["bank_customer"], s["bank_account"], s["bank_txn"]),
        summary: R.conform_summary(R.branch_summary_enriched(s["bank_txn"], s["bank_account"], s["bank_branch"], s["branch_ops"])),
    }
    options = {summary: {"compression": SUMMARY_COMPRESSION}} if fmt in ("parquet", "orc") else {}
    catalog.publish_tables(spark, tables, namespace, fmt, options, {summary: SUMMARY_TABLE_PROPERTIES})
    return catalog.describe_tables(spark, namespace, [extract, summary])


def _published_sql(summary_sql: str) -> str:
    return f"""
SELECT '{AML_TABLE}' AS table_name, count(*) AS n_rows, CAST(sum(AMOUNT) AS DECIMAL(38,2)) AS amount_sum
FROM ({R.AML_CUSTOMER_TRANSACTIONS_SQL})
UNION ALL
SELECT '{SUMMARY_TABLE}', count(*), CAST(sum(TOTAL_AMOUNT) AS DECIMAL(38,2)) FROM ({summary_sql})
"""


# Reference SQL of what each job publishes, over the source tables.
PUBLISHED_BY_V1_SQL = _published_sql(R.BRANCH_SUMMARY_SQL)
PUBLISHED_BY_V2_SQL = _published_sql(R.BRANCH_SUMMARY_ENRICHED_SQL)


def _columns_sql(table: str, columns: dict[str, str], report_sql: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, {i} AS position, '{c}' AS column_name, '{kind}' AS data_type, count(*) AS n_rows, count({c}) AS n_values "
        f"FROM ({report_sql})"
        for i, (c, kind) in enumerate(columns.items(), 1)
    )


_EXTRACT_TYPES = {
    "CUSTOMER_ID": "bigint", "NAME": "string", "ACCOUNT_ID": "bigint", "TRANSACTION_ID": "bigint",
    "AMOUNT": "decimal(15,2)", "TRANSACTION_TYPE": "string", "TRANSACTION_DATE": "date",
}
_SUMMARY_TYPES = {
    "BRANCH_ID": "bigint", "BRANCH_NAME": "string", "TOTAL_TRANSACTIONS": "bigint",
    "TOTAL_AMOUNT": "double", "REGION": "string", "LAST_AUDIT_DATE": "string",
}
# Reference SQL of what a reader finds in the published catalog tables, over the source tables.
PUBLISHED_COLUMNS_SQL = (
    _columns_sql(AML_TABLE, _EXTRACT_TYPES, R.AML_CUSTOMER_TRANSACTIONS_SQL)
    + " UNION ALL "
    + _columns_sql(SUMMARY_TABLE, _SUMMARY_TYPES, R.CONFORMED_SUMMARY_SQL)
)
