"""Incremental loads of transactions by arrival day, restart-safe.

A load keeps its state under a root folder of its own: the current transactions, totals
per account, or the extract's rows. ``_done`` beside it is the high-water mark:
the last arrival day (calendar day of ``loaded_at``) of each completed run, appended
only after that run's state is fully written.

A run takes the arrival days after the mark, oldest first, writes their state into a
folder of its own and then sets the mark. The newest day in the source may still receive rows, so it stays
out of the state; so do rows without an arrival time, which cannot be told old from new. These *open* rows are
added from the source whenever the result is read, which therefore always covers every row there is.

A run stopped anywhere leaves at most a folder that no mark names, which nobody reads; the next run takes the same days
again. All days that wait are merged in one pass, which gives the same state as a pass for each.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankreports.contracts import MONEY_SUM, TRANSACTION
from bankreports.operators.joins import join_grouped, per_account_totals
from bankreports.operators.versions import current_versions
from bankreports.plans import reports as R
from bankreports.sources import tables as Tb

DONE_SCHEMA = T.StructType([T.StructField("last_day", T.DateType(), False), T.StructField("folder", T.StringType(), False)])


def merge_current(current: DataFrame | None, delivered: DataFrame) -> DataFrame:
    """Upsert delivered transaction rows into a current table keyed by transaction id.

    The latest delivery of each id wins (see
    :func:`bankreports.operators.versions.current_versions`), so merging the
    same rows again, a subset of them, or batches in any order gives the same
    table.
    """
    rows = delivered.select(*TRANSACTION.columns)
    if current is not None:
        rows = current.select(*TRANSACTION.columns).unionByName(rows)
    return current_versions(rows)


def done(spark: SparkSession, root: str) -> list[tuple[dt.date, str]]:
    """Last day and state folder of each completed run, in order."""
    path = f"{root}/_done"
    if not Tb.table_exists(spark, path):
        return []
    return [tuple(r) for r in spark.read.schema(DONE_SCHEMA).parquet(path).orderBy("last_day").collect()]


def pending_days(txn: DataFrame, after: dt.date | None, most: int | None = None) -> list[dt.date]:
    """Complete arrival days after ``after``, oldest first, and no more than ``most``: all but the newest day. One value a day is read back."""
    arrived = txn.where("loaded_at IS NOT NULL")
    if after is not None:
        arrived = arrived.where(F.col("loaded_at") >= _start(after + dt.timedelta(days=1)))
    days = sorted(r[0] for r in arrived.select(F.to_date("loaded_at")).distinct().collect())
    return days[:-1][:most]


def _start(day: dt.date) -> Column:
    return F.lit(day).cast("timestamp_ntz")


def _run(
    spark: SparkSession, txn: DataFrame, root: str, max_days: int | None, state: Callable[[DataFrame, str | None], Mapping[str, DataFrame]]
) -> tuple[list[str], DataFrame]:
    """Load the pending days. Returns the state folder of each completed run, and the open rows.

    ``state`` makes the tables of a run's folder from its rows and the folder before it.
    """
    before = done(spark, root)
    if days := pending_days(txn, before[-1][0] if before else None, max_days):
        rows = txn.where((F.col("loaded_at") >= _start(days[0])) & (F.col("loaded_at") < _start(days[-1] + dt.timedelta(days=1))))
        folder = f"{root}/state/{uuid.uuid4().hex}"
        for name, table in state(rows, before[-1][1] if before else None).items():
            Tb.write_table(table, f"{folder}/{name}")
        Tb.write_table(spark.createDataFrame([(days[-1], folder)], DONE_SCHEMA).coalesce(1), f"{root}/_done", "append")
        before.append((days[-1], folder))
    if not before:
        return [], txn
    loaded = F.col("loaded_at") < _start(before[-1][0] + dt.timedelta(days=1))
    return [folder for _, folder in before], txn.where(~F.coalesce(loaded, F.lit(False)))


def load_current_transactions(spark: SparkSession, txn: DataFrame, root: str, max_days: int | None = None) -> DataFrame:
    """Merge the pending arrival days (``max_days`` at most) into the current transactions; return those of all rows."""

    def merged(rows: DataFrame, before: str | None) -> DataFrame:
        return merge_current(spark.read.parquet(f"{before}/current") if before else None, rows)

    folders, open_rows = _run(spark, txn, root, max_days, lambda rows, before: {"current": merged(rows, before)})
    return merged(open_rows, folders[-1] if folders else None)


def load_branch_summary(
    spark: SparkSession, txn: DataFrame, account: DataFrame, branch: DataFrame, details: DataFrame, root: str, max_days: int | None = None
) -> DataFrame:
    """Add the pending days to the stored totals; return the enriched summary of all rows.

    The state has a row for each account. Accounts, branches and details are joined when the result is read, so
    one that arrives after its transactions counts from then on.
    """

    def added(rows: DataFrame, before: str | None) -> DataFrame:
        new = per_account_totals(rows)
        if before:
            new = spark.read.parquet(f"{before}/totals").unionByName(new)
        return new.groupBy("account_id").agg(F.sum("n_rows").alias("n_rows"), F.sum("amount").cast(MONEY_SUM).alias("amount"))

    folders, open_rows = _run(spark, txn, root, max_days, lambda rows, before: {"totals": added(rows, before)})
    summary = R.summarise_accounts(added(open_rows, folders[-1] if folders else None), account, branch)
    return R.enrich_with_details(summary, details)


def without_owner(customer: DataFrame, account: DataFrame, txn: DataFrame) -> DataFrame:
    """Transactions that no known customer owns through their account."""
    owned = R.join_customer_account(customer, account).select("account_id").distinct()
    return join_grouped(txn, owned, "account_id", "left_anti").select(*txn.columns)


def load_aml_extract(
    spark: SparkSession, customer: DataFrame, account: DataFrame, txn: DataFrame, root: str, max_days: int | None = None
) -> DataFrame:
    """Append the pending days' rows to the AML extract; return all its rows.

    Transactions whose account has no known owner yet wait in the state, and every later run and reader tries them again. Rows once
    appended stay as they were: a further owner of the same account counts for transactions that arrive with or after it.
    """

    def appended(rows: DataFrame, before: str | None) -> dict[str, DataFrame]:
        if before:
            rows = spark.read.parquet(f"{before}/waiting").unionByName(rows)
        return {"extract": R.aml_customer_transactions(customer, account, rows), "waiting": without_owner(customer, account, rows)}

    folders, open_rows = _run(spark, txn, root, max_days, appended)
    extract = appended(open_rows, folders[-1] if folders else None)["extract"]
    return extract.unionByName(spark.read.parquet(*(f"{folder}/extract" for folder in folders))) if folders else extract


# Reference SQL of the current transactions table over the delivered rows.
CURRENT_TRANSACTIONS_SQL = """
SELECT transaction_id, account_id, transaction_type, amount, transaction_date, description, loaded_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY loaded_at DESC NULLS LAST, amount DESC NULLS LAST, transaction_type DESC NULLS LAST,
             transaction_date DESC NULLS LAST, description DESC NULLS LAST, account_id DESC NULLS LAST) AS rn
  FROM bank_txn
) WHERE rn = 1
"""
