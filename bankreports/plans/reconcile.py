"""Reconciliation of the reports with their source transactions.

A report's totals equal the source transactions' minus what each inner join
dropped. The buckets below explain the difference; whatever is left is
``unexplained`` (negative when repeated dimension rows inflate the report).

Classification runs at account granularity: transactions are counted and
summed per account id first (a hot clearing account becomes one row in the
map-side partial aggregation), and each account id is classified once from
its account rows. The expensive inputs never meet a dimension row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankreports.functions import total
from bankreports.operators.versions import multiset_diff


def _account_class(account: DataFrame, ref_column: str, ref: DataFrame, ref_key: str, missing: str) -> DataFrame:
    """``(account_id, cls)``: ``missing`` when no account row of the id finds its reference."""
    keys = ref.select(F.col(ref_key).alias("ref_key")).where(F.col("ref_key").isNotNull()).distinct()
    acc = account.select("account_id", ref_column).where(F.col("account_id").isNotNull())
    found = acc.join(keys, acc[ref_column] == keys["ref_key"], "left")
    per_id = found.groupBy("account_id").agg(F.max(F.col("ref_key").isNotNull()).alias("ok"))
    return per_id.select("account_id", F.when(F.col("ok"), F.lit("ok")).otherwise(F.lit(missing)).alias("cls"))


def reconcile(
    txn: DataFrame,
    account: DataFrame,
    ref: DataFrame,
    ref_column: str,
    ref_key: str,
    missing_bucket: str,
    report_rows: DataFrame,
) -> DataFrame:
    """Buckets ``source``, ``report``, ``no_account``, ``missing_bucket`` and ``unexplained``.

    ``report_rows`` is a one-row DataFrame ``(n_rows, amount)`` of the report's
    totals. Amounts are exact decimal sums of non-NULL values, 0 if none.
    """
    per_account = txn.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt")
    )
    classes = _account_class(account, ref_column, ref, ref_key, missing_bucket)
    classified = per_account.join(classes, "account_id", "left").select(
        "n", "amt", F.coalesce(F.col("cls"), F.lit("no_account")).alias("cls")
    )
    rows = classified.select("cls", "n", "amt").unionByName(
        report_rows.select(F.lit("report").alias("cls"), F.col("n_rows").alias("n"), F.col("amount").alias("amt"))
    )

    def n_of(cls: str) -> F.Column:
        return F.sum(F.when(F.col("cls") == cls, F.col("n")).otherwise(F.lit(0)))

    def amt_of(cls: str) -> F.Column:
        return total(F.when(F.col("cls") == cls, F.col("amt")))

    is_source = F.col("cls") != "report"
    totals = rows.agg(
        F.sum(F.when(is_source, F.col("n")).otherwise(F.lit(0))).alias("n_source"),
        total(F.when(is_source, F.col("amt"))).alias("a_source"),
        n_of("report").alias("n_report"),
        amt_of("report").alias("a_report"),
        n_of("no_account").alias("n_no_account"),
        amt_of("no_account").alias("a_no_account"),
        n_of(missing_bucket).alias("n_missing"),
        amt_of(missing_bucket).alias("a_missing"),
    )
    n_unexplained = F.col("n_source") - F.col("n_report") - F.col("n_no_account") - F.col("n_missing")
    a_unexplained = F.col("a_source") - F.col("a_report") - F.col("a_no_account") - F.col("a_missing")
    buckets = [
        ("source", F.col("n_source"), F.col("a_source")),
        ("report", F.col("n_report"), F.col("a_report")),
        ("no_account", F.col("n_no_account"), F.col("a_no_account")),
        (missing_bucket, F.col("n_missing"), F.col("a_missing")),
        ("unexplained", n_unexplained, a_unexplained),
    ]
    exploded = totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(b).alias("bucket"),
                        n.cast("bigint").alias("n_rows"),
                        a.cast("decimal(38,2)").alias("amount"),
                    )
                    for b, n, a in buckets
                ]
            )
        ).alias("b")
    )
    return exploded.select("b.*")


def reconcile_branch_summary(txn: DataFrame, account: DataFrame, branch: DataFrame, summary: DataFrame) -> DataFrame:
    """Source transactions against the branch summary's totals."""
    report = summary.agg(
        F.coalesce(F.sum("TOTAL_TRANSACTIONS"), F.lit(0)).alias("n_rows"), total("TOTAL_AMOUNT").alias("amount")
    )
    return reconcile(txn, account, branch, "branch_id", "branch_id", "no_branch", report)


def reconcile_aml_extract(txn: DataFrame, account: DataFrame, customer: DataFrame, extract: DataFrame) -> DataFrame:
    """Source transactions against the rows of the AML extract."""
    report = extract.agg(F.count(F.lit(1)).alias("n_rows"), total("AMOUNT").alias("amount"))
    return reconcile(txn, account, customer, "customer_id", "customer_id", "no_customer", report)


def backward_compat_diff(enriched: DataFrame, first_version: DataFrame) -> DataFrame:
    """Surplus copies between the enriched summary's first four columns and the first version.

    One row per surplus copy: 'extra' for copies only the enriched side has,
    'missing' for copies it lacks. Empty means backward compatible.
    """
    cols = list(first_version.columns)
    diff = multiset_diff(enriched.select(*cols), first_version.select(*cols))
    copies = F.explode(F.array_repeat(F.lit(0), F.col("n_rows").cast("int")))
    return diff.select("side", *cols, copies.alias("copy")).drop("copy")
