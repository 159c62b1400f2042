"""Branch balances and monthly totals as they were at earlier moments.

Only current balances are stored. An earlier one is the current balance less what flowed in
since, so a branch's balance at any day follows from its accounts' current balances and
its flows after that day. Restatements compare a month's totals when the month was closed with
those that later deliveries and corrections have made of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankreports.contracts import MONEY_TOTAL
from bankreports.functions import month_text, norm_type, total
from bankreports.operators.versions import TIE_BREAK, current_versions

FIRST_DAY, LAST_DAY = "2021-01-01", "2024-12-31"
#: Days of the next month after which a month's totals are reported.
CLOSE_DAYS = 7


def current_accounts(account: DataFrame) -> DataFrame:
    """One row per account id: its row with the greatest balance, then branch. Accounts where either is NULL are left out."""
    best = account.groupBy("account_id").agg(F.max(F.struct("balance", "branch_id")).alias("a"))
    return best.select("account_id", "a.balance", "a.branch_id").where("balance IS NOT NULL AND branch_id IS NOT NULL")


def branch_average_balances(account: DataFrame, txn: DataFrame, first: str | dt.date = FIRST_DAY, last: str | dt.date = LAST_DAY) -> DataFrame:
    """Average daily balance and closing balance of each branch and calendar month from ``first`` to ``last``.

    Current balances hold at the end of ``last``. No row is made for an account and day, nor for a branch and day: a flow lowers the
    balance of every day before it, so each account's flows of a month are summed once as they are and once weighted
    by their number of earlier days in the month. Flows of later months lower all days of a month alike.
    """
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")
    month = F.trunc("transaction_date", "month")
    kind = norm_type("transaction_type")
    signed = F.when(kind == "DEPOSIT", F.col("amount")).when(kind == "WITHDRAWAL", -F.col("amount"))
    earlier_days = F.datediff("transaction_date", F.greatest(first, month)).cast("decimal(4,0)")
    flows = (
        current_versions(txn)
        .where((F.col("transaction_date") > first) & (F.col("transaction_date") <= last) & F.col("amount").isNotNull())
        .select("account_id", month.alias("month"), signed.alias("flow"), (signed * earlier_days).alias("weighted"))
        .where("flow IS NOT NULL AND account_id IS NOT NULL")
        .groupBy("account_id", "month")
        .agg(F.sum("flow").cast(MONEY_TOTAL).alias("flow"), F.sum("weighted").cast(MONEY_TOTAL).alias("weighted"))
    )
    accounts = current_accounts(account)
    of_branch = flows.join(accounts.select("account_id", "branch_id"), "account_id").groupBy("branch_id", "month").agg(
        total("flow").alias("flow"), total("weighted").alias("weighted")
    )
    months = F.explode(F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))).alias("month")
    branches = accounts.groupBy("branch_id").agg(F.count(F.lit(1)).alias("n_accounts"), total("balance").alias("balance"))
    later = Window.partitionBy("branch_id").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast(MONEY_TOTAL)
    days = F.datediff(F.least(last, F.last_day("month")), F.greatest(first, F.col("month"))) + 1
    end = (F.col("balance") - F.coalesce(F.sum("flow").over(later), zero)).cast(MONEY_TOTAL)
    rows = branches.select("*", months).join(of_branch, ["branch_id", "month"], "left")
    rows = rows.select("branch_id", "month", "n_accounts", end.alias("end_balance"), F.coalesce("weighted", zero).alias("weighted"), days.alias("days"))
    balance_days = F.col("end_balance") * F.col("days").cast("decimal(2,0)") - F.col("weighted")
    return rows.select(
        "branch_id", month_text("month").alias("month"), "n_accounts", (balance_days.cast("double") / F.col("days")).alias("average_balance"), "end_balance"
    )


def branch_restatements(txn: DataFrame, account: DataFrame, close_days: int = CLOSE_DAYS) -> DataFrame:
    """Each branch's monthly totals as reported at the month's close, as they are now, and the change.

    A month closes when ``close_days`` days of the next one have passed. Two time axes meet: the month that a version
    belongs to, and the time in which it was the latest one, from its arrival until the next version's. It is reported
    if that time holds the close of its month, and current if no version follows. So every transaction is
    looked at once, not once for each month's close. Repeated deliveries collapse before the shuffle.
    """
    version = F.struct("loaded_at", *TIE_BREAK)
    versions = txn.groupBy("transaction_id").agg(F.sort_array(F.collect_set(version)).alias("versions"))
    versions = versions.select("versions", F.posexplode("versions").alias("at", "v"))
    until = F.try_element_at("versions", F.col("at") + 2)["loaded_at"]
    month = F.trunc("v.transaction_date", "month")
    close = F.date_add(F.add_months(month, 1), close_days).cast("timestamp_ntz")
    replaced = F.col("at") + 1 < F.size("versions")
    marked = versions.select(
        F.col("v.account_id").alias("account_id"),
        month.alias("month"),
        F.col("v.amount").alias("amount"),
        ((F.col("v.loaded_at") < close) & (~replaced | (until >= close))).alias("reported"),
        (~replaced).alias("current"),
    ).where("month IS NOT NULL AND account_id IS NOT NULL AND (reported OR current)")

    per_account = marked.groupBy("account_id", "month").agg(
        *(F.count_if(c).alias(f"{c}_transactions") for c in ("reported", "current")),
        *(total(F.when(F.col(c), F.col("amount"))).alias(f"{c}_amount") for c in ("reported", "current")),
    )
    branches = account.where("account_id IS NOT NULL AND branch_id IS NOT NULL").select("account_id", "branch_id").distinct()
    sums = per_account.join(branches, "account_id").groupBy("branch_id", "month").agg(
        *(F.sum(f"{c}_transactions").alias(f"{c}_transactions") for c in ("reported", "current")),
        *(total(f"{c}_amount").alias(f"{c}_amount") for c in ("reported", "current")),
    )
    return sums.select(
        "branch_id",
        month_text("month").alias("month"),
        "reported_transactions",
        "reported_amount",
        "current_transactions",
        "current_amount",
        (F.col("current_amount") - F.col("reported_amount")).cast(MONEY_TOTAL).alias("restated_amount"),
    )
