"""Branch details over time: current details, validity intervals and as-of status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankreports.operators.asof import asof_lookup
from bankreports.operators.versions import DETAIL_COLUMNS, change_history


def txn_branch_status_asof(txn: DataFrame, account: DataFrame, feed: DataFrame) -> DataFrame:
    """Each transaction-account pair with its branch's region and flag on the transaction date.

    The record in force is the last feed record of the branch changed before
    the start of the day after the transaction date; a delete record, no
    record, or a NULL date or branch gives NULL region and flag. Transactions
    and accounts join on the account id (NULLs never match, repeats
    multiply); where Spark shuffles that join, adaptive execution splits a hot
    account.
    """
    hist = change_history(feed).select(
        "branch_id",
        F.col("changed_at").alias("valid_from"),
        F.col("next_change").alias("valid_to"),
        *[F.when(F.col("change_type") != "D", F.col(c)).alias(c) for c in DETAIL_COLUMNS],
    )
    acc = account.select("account_id", "branch_id").where(F.col("account_id").isNotNull())
    facts = txn.select("transaction_id", "account_id", "amount", "transaction_date").join(acc, "account_id", "inner")
    day_end = F.date_add(F.col("transaction_date"), 1).cast("timestamp_ntz")
    looked = asof_lookup(facts, "branch_id", day_end, hist, "branch_id", ["region", "is_active"])
    return looked.select(
        "transaction_id", "account_id", "branch_id", "amount", "transaction_date", "region", "is_active"
    )
