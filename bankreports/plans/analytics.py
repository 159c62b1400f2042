"""Monitoring analytics over the transaction, account and branch tables.

Each function takes source DataFrames and returns a lazy DataFrame. Shared
patterns that keep them scalable:

* Totals are pre-aggregated per account (and per day or month where the
  report needs it) before any join to accounts, customers or branches, so the
  join input is bounded by the number of accounts x days, not transactions,
  and a hot clearing account collapses in the map-side partial aggregation.
* Per-account windows (running totals, gaps, 21-day clusters) run over one row
  per account and day, which bounds every window partition by the number of
  calendar days whatever the account's transaction volume.
* Top-k per group uses ``rank() <= k``, which Spark plans with a partial
  window-group limit before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankreports.contracts import MONEY_TOTAL
from bankreports.functions import exact_sum, is_active, month_text, norm_type, strip_blanks, total
from bankreports.operators.joins import join_grouped
from bankreports.operators.versions import current_versions
from bankreports.plans.reports import account_branch_totals

# Cash reporting threshold and the band just under it that structuring aims at.
REPORTING_THRESHOLD = "10000.00"
STRUCTURING_FLOOR = "8500.00"


def _money(v: str) -> F.Column:
    return F.lit(v).cast("decimal(15,2)")


def _days(c: str) -> F.Column:
    """Days since 1970-01-01 of a date column, for range windows."""
    return F.datediff(F.col(c), F.lit("1970-01-01").cast("date"))


# --------------------------------------------------------------------------
# Transaction-level AML screens
# --------------------------------------------------------------------------


def large_transactions(txn: DataFrame, account: DataFrame, threshold: str = REPORTING_THRESHOLD) -> DataFrame:
    """Transactions at or above ``threshold`` with owner and branch where known."""
    big = txn.where(F.col("amount") >= _money(threshold)).select(
        "transaction_id", "account_id", "transaction_type", "amount", "transaction_date"
    )
    acc = account.select("account_id", "customer_id", "branch_id").where(F.col("account_id").isNotNull())
    return big.join(acc, "account_id", "left").select(
        "transaction_id",
        "account_id",
        "customer_id",
        "branch_id",
        "transaction_type",
        "amount",
        "transaction_date",
    )


def structuring_candidates(txn: DataFrame, min_count: int = 3, window_days: int = 21) -> DataFrame:
    """Accounts with ``min_count``+ deposits in [8500, 10000) within ``window_days`` days.

    Windows start at each qualifying date d and cover d .. d + window_days - 1.
    Qualifying deposits are first counted per account and day, so the range
    window per account runs over at most one row per calendar day.
    """
    return structuring_accounts(current_versions(txn), min_count, window_days)


def structuring_accounts(current: DataFrame, min_count: int = 3, window_days: int = 21) -> DataFrame:
    """As :func:`structuring_candidates`, from current versions."""
    qual = current.where(
        F.col("account_id").isNotNull()
        & F.col("transaction_date").isNotNull()
        & (norm_type("transaction_type") == "DEPOSIT")
        & (F.col("amount") >= _money(STRUCTURING_FLOOR))
        & (F.col("amount") < _money(REPORTING_THRESHOLD))
    )
    daily = qual.groupBy("account_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt")
    )
    w = (
        Window.partitionBy("account_id")
        .orderBy(_days("transaction_date"))
        .rangeBetween(0, window_days - 1)
    )
    windows = daily.select(
        "account_id",
        "transaction_date",
        F.sum("n").over(w).alias("cnt"),
        F.sum("amt").over(w).alias("win_amt"),
    )
    best = windows.groupBy("account_id").agg(
        F.max(F.struct(F.col("cnt"), (-_days("transaction_date")).alias("neg_d"), F.col("transaction_date"), F.col("win_amt"))).alias("b")
    )
    return best.where(F.col("b.cnt") >= min_count).select(
        "account_id",
        F.col("b.cnt").cast("bigint").alias("max_in_window"),
        F.col("b.transaction_date").alias("window_start"),
        F.col("b.win_amt").cast(MONEY_TOTAL).alias("window_amount"),
    )


def rapid_in_out(txn: DataFrame, days: int = 2, ratio_tenths: int = 9) -> DataFrame:
    """Deposits followed within ``days`` days by a withdrawal of >= 90% of the amount.

    For each deposit the match is the withdrawal on the same account with the
    earliest date in [deposit date, deposit date + days], then the smallest id,
    among those with amount * 10 >= deposit * 9 (exact decimal arithmetic).

    No deposit x withdrawal pairs are formed. Each deposit becomes one probe
    per candidate day; probes and that day's withdrawals share a window keyed
    by (account, day), ordered by the scaled amount descending, and a running
    minimum over withdrawal ids gives every probe its best match in one sort.
    """
    cur = current_versions(txn).where(
        F.col("account_id").isNotNull()
        & F.col("transaction_date").isNotNull()
        & F.col("amount").isNotNull()
        & (F.col("amount") > 0)
    )
    typ = norm_type("transaction_type")
    is_dep = typ == "DEPOSIT"
    # One pass over the current versions: a withdrawal stays one row (offset
    # NULL), a deposit becomes one probe per candidate day.
    offsets = F.when(is_dep, F.sequence(F.lit(0), F.lit(days))).otherwise(F.array(F.lit(None).cast("int")))
    rows = cur.where(is_dep | (typ == "WITHDRAWAL")).select(
        "transaction_id",
        "account_id",
        "transaction_date",
        "amount",
        is_dep.alias("is_dep"),
        F.explode(offsets).alias("offset"),
    )
    dep_row = F.col("is_dep")
    both = rows.select(
        "account_id",
        F.when(dep_row, F.date_add("transaction_date", F.col("offset")))
        .otherwise(F.col("transaction_date"))
        .alias("day"),
        F.when(dep_row, F.col("amount") * ratio_tenths).otherwise(F.col("amount") * 10).alias("key"),
        F.when(dep_row, F.lit(1)).otherwise(F.lit(0)).alias("kind"),
        F.when(~dep_row, F.struct(F.col("transaction_id").alias("id"), F.col("amount").alias("amt"))).alias("w"),
        F.when(dep_row, F.col("transaction_id")).alias("deposit_id"),
        F.when(dep_row, F.col("transaction_date")).alias("deposit_date"),
        F.when(dep_row, F.col("amount")).alias("deposit_amount"),
        "offset",
    )
    # Withdrawals sort before probes at an equal key, so ">=" includes equality.
    w = (
        Window.partitionBy("account_id", "day")
        .orderBy(F.col("key").desc(), F.col("kind").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = (
        both.select(
            "kind",
            "account_id",
            "day",
            "deposit_id",
            "deposit_date",
            "deposit_amount",
            "offset",
            F.min("w").over(w).alias("best"),
        )
        .where((F.col("kind") == 1) & F.col("best").isNotNull())
    )
    # A deposit's own date and amount ride along in its probes, so the
    # matches need no join back to the deposits.
    first = matched.groupBy("deposit_id", "account_id", "deposit_date", "deposit_amount").agg(
        F.min(F.struct("offset", F.col("best.id").alias("id"), F.col("best.amt").alias("amt"), "day")).alias("m")
    )
    return first.select(
        "account_id",
        "deposit_id",
        "deposit_date",
        "deposit_amount",
        F.col("m.id").alias("withdrawal_id"),
        F.col("m.day").alias("withdrawal_date"),
        F.col("m.amt").alias("withdrawal_amount"),
    )


def dormant_reactivation(txn: DataFrame, min_gap_days: int = 180) -> DataFrame:
    """Account dates that follow a gap of at least ``min_gap_days`` days without activity."""
    days = (
        txn.where(F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull())
        .select("account_id", "transaction_date")
        .distinct()
    )
    w = Window.partitionBy("account_id").orderBy("transaction_date")
    gaps = days.select(
        "account_id",
        F.lag("transaction_date").over(w).alias("previous_date"),
        F.col("transaction_date").alias("reactivation_date"),
    ).withColumn("gap_days", F.datediff("reactivation_date", "previous_date").cast("int"))
    return gaps.where(F.col("gap_days") >= min_gap_days).select(
        "account_id", "previous_date", "reactivation_date", "gap_days"
    )


def high_velocity_days(txn: DataFrame, min_count: int = 20) -> DataFrame:
    """Account-days with at least ``min_count`` distinct transaction ids.

    ``amount`` sums distinct (transaction id, amount) pairs, so exact
    re-deliveries count once. A day with fewer rows than ``min_count`` has fewer ids
    too, so only the rows of the other, few days are compared.
    """
    day = ["account_id", "transaction_date"]
    rows = txn.where(F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull()).select(*day, "transaction_id", "amount")
    busy = rows.groupBy(*day).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") >= min_count).select(*day)
    pairs = join_grouped(rows, busy, day, "left_semi").distinct()
    per_id = pairs.groupBy("account_id", "transaction_date", "transaction_id").agg(
        F.sum("amount").alias("amt")
    )
    days = per_id.groupBy("account_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("n_txn"), exact_sum("amt").alias("amount")
    )
    return days.where(F.col("n_txn") >= min_count)


def round_amount_accounts(txn: DataFrame, min_txn: int = 5) -> DataFrame:
    """Share of round-thousand amounts per account with at least ``min_txn`` current transactions."""
    cur = current_versions(txn).where(F.col("account_id").isNotNull() & F.col("amount").isNotNull())
    is_round = (F.col("amount") > 0) & ((F.col("amount") % 1000) == 0)
    agg = cur.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_txn"), F.count_if(is_round).alias("n_round")
    )
    return agg.where(F.col("n_txn") >= min_txn).select(
        "account_id",
        "n_txn",
        "n_round",
        (F.col("n_round").cast("double") / F.col("n_txn").cast("double")).alias("round_share"),
    )


def amount_outliers(txn: DataFrame, min_txn: int = 10, sigmas: int = 3) -> DataFrame:
    """Current transactions more than ``sigmas`` population deviations above the account mean.

    Account statistics are one aggregate per account, joined back to the
    transactions, where Spark can split a hot account over tasks.
    """
    cur = current_versions(txn).where(F.col("account_id").isNotNull() & F.col("amount").isNotNull())
    stats = (
        cur.groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            (F.sum("amount") / F.count(F.lit(1))).cast("double").alias("account_mean"),
            F.stddev_pop(F.col("amount").cast("double")).alias("sd"),
        )
        .where((F.col("n") >= min_txn) & (F.col("sd") > 0))
    )
    joined = join_grouped(cur.select("transaction_id", "account_id", "amount"), stats, "account_id")
    amt = F.col("amount").cast("double")
    return joined.where(amt > F.col("account_mean") + F.lit(sigmas) * F.col("sd")).select(
        "transaction_id",
        "account_id",
        "amount",
        "account_mean",
        ((amt - F.col("account_mean")) / F.col("sd")).alias("z"),
    )


def mentioning(rows: DataFrame, keyword: str) -> DataFrame:
    """Rows whose description contains ``keyword`` under Unicode case folding.

    ASCII descriptions are matched with Spark's built-in ``lower``, which is
    the same as case folding for ASCII; only descriptions with other
    characters go through an Arrow-batched ``str.casefold`` helper.
    """
    from bankreports.functions.text import casefold_contains

    folded = keyword.casefold()
    base = rows.where(F.col("description").isNotNull())
    ascii_only = F.col("description").rlike(r"^[\x00-\x7F]*$")
    if folded.isascii():
        plain = base.where(ascii_only & F.lower(F.col("description")).contains(F.lit(folded)))
    else:
        plain = base.where(F.lit(False))
    other = base.where(~ascii_only).where(casefold_contains(F.col("description"), F.lit(folded)))
    return plain.unionByName(other)


def description_search(txn: DataFrame, keyword: str = "cash") -> DataFrame:
    """Transactions whose description contains ``keyword`` under Unicode case folding."""
    return mentioning(txn.select("transaction_id", "account_id", "amount", "transaction_date", "description"), keyword)


# --------------------------------------------------------------------------
# Customers and accounts
# --------------------------------------------------------------------------


def new_customer_first_activity(
    customer: DataFrame, account: DataFrame, txn: DataFrame, since: str = "2021-01-01"
) -> DataFrame:
    """Days from customer creation to first transaction, for customers created since ``since``."""
    created = (
        customer.groupBy("customer_id")
        .agg(F.min("created_date").alias("created"))
        .where(F.col("created") >= F.lit(since).cast("date"))
    )
    first_per_account = (
        txn.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.min("transaction_date").alias("first_date"))
    )
    owners = account.select("account_id", "customer_id").where(F.col("customer_id").isNotNull()).distinct()
    first = first_per_account.join(owners, "account_id").groupBy("customer_id").agg(
        F.min("first_date").alias("first_date")
    )
    return created.join(first, "customer_id", "left").select(
        "customer_id",
        "created",
        "first_date",
        F.datediff("first_date", "created").cast("int").alias("days_to_first"),
    )


def customers_multi_branch(account: DataFrame, min_branches: int = 3) -> DataFrame:
    """Customers with accounts at ``min_branches`` or more distinct branches."""
    agg = (
        account.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct("branch_id").alias("n_branches"),
            F.count_distinct("account_id").alias("n_accounts"),
        )
    )
    return agg.where(F.col("n_branches") >= min_branches)


def account_type_mix(account: DataFrame) -> DataFrame:
    """Distinct accounts and their share per branch and normalised account type."""
    acc = account.select("account_id", "branch_id", norm_type("account_type").alias("account_type")).distinct()
    per_type = acc.groupBy("branch_id", "account_type").agg(F.count_distinct("account_id").alias("n_accounts"))
    per_branch = acc.groupBy("branch_id").agg(F.count_distinct("account_id").alias("branch_accounts"))
    joined = per_type.join(
        per_branch.withColumnRenamed("branch_id", "b"),
        per_type["branch_id"].eqNullSafe(F.col("b")),
    )
    return joined.select(
        "branch_id",
        "account_type",
        "n_accounts",
        (F.col("n_accounts").cast("double") / F.col("branch_accounts").cast("double")).alias("share"),
    )


def customer_profile(customer: DataFrame, account: DataFrame, txn: DataFrame) -> DataFrame:
    """One row per customer: accounts, branches, current transactions and their amount."""
    ids = customer.select("customer_id").distinct()
    owned = account.where(F.col("customer_id").isNotNull()).select("customer_id", "account_id", "branch_id")
    acc_stats = owned.groupBy("customer_id").agg(
        F.count_distinct("account_id").alias("n_accounts"),
        F.count_distinct("branch_id").alias("n_branches"),
    )
    cur = current_versions(txn).where(F.col("account_id").isNotNull())
    per_account = cur.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("amt"),
        F.max("transaction_date").alias("last_date"),
    )
    pairs = owned.select("customer_id", "account_id").where(F.col("account_id").isNotNull()).distinct()
    txn_stats = pairs.join(per_account, "account_id").groupBy("customer_id").agg(
        F.sum("n").alias("n_txn"),
        F.sum("amt").alias("amt"),
        F.max("last_date").alias("last_transaction_date"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        ids.join(acc_stats, "customer_id", "left")
        .join(txn_stats, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("n_accounts", zero).alias("n_accounts"),
            F.coalesce("n_branches", zero).alias("n_branches"),
            F.coalesce("n_txn", zero).cast("bigint").alias("n_txn"),
            F.coalesce(F.col("amt").cast(MONEY_TOTAL), F.lit(0).cast(MONEY_TOTAL)).alias("amount"),
            "last_transaction_date",
        )
    )


def monthly_customer_activity(customer: DataFrame, account: DataFrame, txn: DataFrame) -> DataFrame:
    """Per customer and month: AML extract rows, distinct accounts used, gross amount.

    Repeated account and customer rows are counted before the join and multiply the sums. Each
    account then has one row per owner and month, so accounts are counted without a distinct aggregate.
    """
    per_account = (
        txn.where(F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("account_id", F.trunc("transaction_date", "month").alias("first_day"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt"))
    )
    owners = account.where(F.col("customer_id").isNotNull()).groupBy("account_id", "customer_id").agg(F.count(F.lit(1)).alias("a"))
    people = customer.groupBy("customer_id").agg(F.count(F.lit(1)).alias("c"))
    owned = owners.join(people, "customer_id").select("account_id", "customer_id", (F.col("a") * F.col("c")).alias("copies"))
    totals = (
        per_account.join(owned, "account_id")
        .groupBy("customer_id", "first_day")
        .agg(
            F.sum(F.col("n") * F.col("copies")).alias("n_rows"),
            F.count(F.lit(1)).alias("n_accounts"),
            exact_sum(F.col("amt") * F.col("copies").cast("decimal(10,0)")).alias("amount"),
        )
    )
    return totals.select("customer_id", month_text("first_day").alias("month"), "n_rows", "n_accounts", "amount")


def top_customers_per_branch(
    customer: DataFrame, account: DataFrame, txn: DataFrame, k: int = 10
) -> DataFrame:
    """The ``k`` customers with the largest gross amount per branch, ties included."""
    per_account = (
        txn.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.sum("amount").alias("amt"))
    )
    owners = account.select("account_id", "customer_id", "branch_id").where(
        F.col("customer_id").isNotNull() & F.col("branch_id").isNotNull()
    )
    people = customer.select("customer_id")
    totals = (
        per_account.join(owners, "account_id")
        .join(people, "customer_id")
        .groupBy("branch_id", "customer_id")
        .agg(exact_sum("amt").alias("total_amount"))
        .where(F.col("total_amount").isNotNull())
    )
    w = Window.partitionBy("branch_id").orderBy(F.col("total_amount").desc())
    return (
        totals.withColumn("rank", F.rank().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("branch_id", "customer_id", "total_amount", "rank")
    )


# --------------------------------------------------------------------------
# Branch and region analytics
# --------------------------------------------------------------------------


def branch_summary_by_region(enriched: DataFrame) -> DataFrame:
    """Roll the enriched summary up to the normalised region (NULL region is one group)."""
    keyed = enriched.withColumn("region_key", F.upper(strip_blanks("REGION")))
    return keyed.groupBy("region_key").agg(
        F.count_distinct("BRANCH_ID").alias("n_branches"),
        F.sum("TOTAL_TRANSACTIONS").cast("bigint").alias("total_transactions"),
        exact_sum("TOTAL_AMOUNT").alias("total_amount"),
    )


def branch_flow_by_type(txn: DataFrame, account: DataFrame) -> DataFrame:
    """Deposits, withdrawals, other rows and net flow per account branch (NULL branch is a group)."""
    typed = txn.withColumn("t", norm_type("transaction_type"))
    totals = account_branch_totals(typed, account, "t")
    dep, wd = F.col("t") == "DEPOSIT", F.col("t") == "WITHDRAWAL"
    other = ~F.coalesce(dep | wd, F.lit(False))
    zero = F.lit(0).cast("bigint")
    agg = totals.groupBy("branch_id").agg(
        F.coalesce(F.sum(F.when(dep, F.col("n_rows"))), zero).alias("n_deposits"),
        total(F.when(dep, F.col("amount"))).alias("deposit_amount"),
        F.coalesce(F.sum(F.when(wd, F.col("n_rows"))), zero).alias("n_withdrawals"),
        total(F.when(wd, F.col("amount"))).alias("withdrawal_amount"),
        F.coalesce(F.sum(F.when(other, F.col("n_rows"))), zero).alias("n_other"),
    )
    return agg.withColumn(
        "net_flow", (F.col("deposit_amount") - F.col("withdrawal_amount")).cast(MONEY_TOTAL)
    )


def daily_branch_activity(txn: DataFrame, account: DataFrame, branch: DataFrame) -> DataFrame:
    """Joined-row count and gross amount per branch and transaction date."""
    dated = txn.where(F.col("transaction_date").isNotNull())
    totals = account_branch_totals(dated, account, "transaction_date").where(F.col("branch_id").isNotNull())
    branches = branch.select("branch_id")
    return (
        totals.join(branches, "branch_id")
        .groupBy("branch_id", "transaction_date")
        .agg(F.sum("n_rows").alias("n_rows"), exact_sum("amount").alias("amount"))
    )


def branch_month_over_month(txn: DataFrame, account: DataFrame) -> DataFrame:
    """Monthly gross amount per branch with the previous calendar month's amount and change."""
    dated = txn.where(F.col("transaction_date").isNotNull()).withColumn(
        "month", month_text("transaction_date")
    )
    totals = account_branch_totals(dated, account, "month").where(F.col("branch_id").isNotNull())
    monthly = totals.groupBy("branch_id", "month").agg(exact_sum("amount").alias("amount"))
    idx = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")
    w = Window.partitionBy("branch_id").orderBy("month")
    with_prev = monthly.withColumn("idx", idx).withColumn("prev_idx", F.lag("idx").over(w)).withColumn(
        "prev", F.lag("amount").over(w)
    )
    prev = F.when(F.col("prev_idx") == F.col("idx") - 1, F.col("prev"))
    return with_prev.select(
        "branch_id",
        "month",
        "amount",
        prev.cast(MONEY_TOTAL).alias("prev_amount"),
        (F.col("amount") - prev).cast(MONEY_TOTAL).alias("change"),
    )


def account_running_flow(txn: DataFrame) -> DataFrame:
    """Daily net flow per account and its running total (deposits add, withdrawals subtract)."""
    t = norm_type("transaction_type")
    signed = (
        F.when(t == "DEPOSIT", F.col("amount"))
        .when(t == "WITHDRAWAL", -F.col("amount"))
        .otherwise(F.lit(0).cast("decimal(15,2)"))
    )
    daily = (
        txn.where(
            F.col("account_id").isNotNull()
            & F.col("transaction_date").isNotNull()
            & F.col("amount").isNotNull()
        )
        .groupBy("account_id", "transaction_date")
        .agg(exact_sum(signed).alias("day_net"))
    )
    w = (
        Window.partitionBy("account_id")
        .orderBy("transaction_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("running_net", F.sum("day_net").over(w).cast(MONEY_TOTAL))


def branch_rank_in_region(enriched: DataFrame) -> DataFrame:
    """Rank active branches by gross amount within their region, with their share of it."""
    rows = (
        enriched.where(F.col("REGION").isNotNull() & F.col("TOTAL_AMOUNT").isNotNull())
        .select("REGION", "BRANCH_ID", "BRANCH_NAME", "TOTAL_TRANSACTIONS", "TOTAL_AMOUNT", "LAST_AUDIT_DATE")
        .distinct()
    )
    by_amount = Window.partitionBy("REGION").orderBy(F.col("TOTAL_AMOUNT").desc())
    region = Window.partitionBy("REGION")
    region_sum = F.sum("TOTAL_AMOUNT").over(region)
    return rows.select(
        "REGION",
        "BRANCH_ID",
        "BRANCH_NAME",
        "TOTAL_AMOUNT",
        F.rank().over(by_amount).cast("int").alias("rank"),
        F.when(region_sum != 0, F.col("TOTAL_AMOUNT").cast("double") / region_sum.cast("double")).alias("share"),
    )


def region_branch_rollup(enriched: DataFrame) -> DataFrame:
    """Totals per (region, branch), per region and overall, told apart by ``level``."""
    agg = enriched.rollup("REGION", "BRANCH_ID").agg(
        F.sum("TOTAL_TRANSACTIONS").cast("bigint").alias("total_transactions"),
        exact_sum("TOTAL_AMOUNT").alias("total_amount"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "branch").when(F.col("gid") == 1, "region").otherwise("total")
    return agg.select(level.alias("level"), "REGION", "BRANCH_ID", "total_transactions", "total_amount")


def monthly_type_pivot(txn: DataFrame) -> DataFrame:
    """One row per month with deposit, withdrawal and other amounts side by side."""
    t = norm_type("transaction_type")
    dep, wd = t == "DEPOSIT", t == "WITHDRAWAL"
    other = ~F.coalesce(dep | wd, F.lit(False))
    return (
        txn.where(F.col("transaction_date").isNotNull())
        .groupBy(month_text("transaction_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            total(F.when(dep, F.col("amount"))).alias("deposit_amount"),
            total(F.when(wd, F.col("amount"))).alias("withdrawal_amount"),
            total(F.when(other, F.col("amount"))).alias("other_amount"),
        )
    )


def inactive_branch_activity(txn: DataFrame, account: DataFrame, details: DataFrame) -> DataFrame:
    """Activity at branches that have details rows and none flagged exactly 'Y'."""
    inactive = (
        details.groupBy("branch_id")
        .agg(F.max(is_active("is_active").cast("int")).alias("any_active"))
        .where(F.col("any_active") == 0)
        .select("branch_id")
    )
    per_account = (
        txn.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("amount").alias("amt"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )
    acc = account.select("account_id", "branch_id").where(F.col("account_id").isNotNull())
    return (
        per_account.join(acc, "account_id")
        .join(inactive, "branch_id")
        .groupBy("branch_id")
        .agg(
            F.sum("n").alias("n_rows"),
            exact_sum("amt").alias("amount"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def overdue_branch_audits(details: DataFrame, as_of: str | dt.date = "2025-01-01", max_days: int = 365) -> DataFrame:
    """Active branches whose last audit is missing or more than ``max_days`` before ``as_of``."""
    ref = F.lit(str(as_of)).cast("date")
    rows = details.where(is_active("is_active")).distinct()
    days_since = F.datediff(ref, F.col("last_audit_date")).cast("int")
    return rows.where(F.col("last_audit_date").isNull() | (days_since > max_days)).select(
        "branch_id", "region", "last_audit_date", days_since.alias("days_since")
    )


def branches_without_activity(branch: DataFrame, account: DataFrame, txn: DataFrame) -> DataFrame:
    """Branches with no transaction through any of their accounts."""
    used_accounts = txn.select("account_id").where(F.col("account_id").isNotNull()).distinct()
    active_branches = (
        account.select("account_id", "branch_id")
        .where(F.col("branch_id").isNotNull())
        .join(used_accounts, "account_id", "left_semi")
        .select("branch_id")
        .distinct()
    )
    return (
        branch.select("branch_id", "branch_name")
        .distinct()
        .join(active_branches, "branch_id", "left_anti")
    )


# --------------------------------------------------------------------------
# Review sampling
# --------------------------------------------------------------------------

# Default number of transactions drawn per branch for manual review.
REVIEW_SAMPLE_SIZE = 50


def review_sample_per_branch(txn: DataFrame, account: DataFrame, k: int = REVIEW_SAMPLE_SIZE, seed: int = 0) -> DataFrame:
    """A reproducible uniform sample of min(k, n) current transactions per branch.

    Each eligible transaction gets the key ``xxhash64("<seed>:<transaction_id>")``;
    the sample of a branch is its k smallest keys (ties by id), which is a
    uniformly drawn k-subset for a well-mixed hash and depends only on the
    ids and the seed, never on row order or partitioning. Spark plans the
    per-branch ``row_number() <= k`` with a partial window-group limit before
    the shuffle, so a hot branch ships at most k rows per task.
    """
    owner = (
        account.where(F.col("account_id").isNotNull() & F.col("branch_id").isNotNull())
        .groupBy("account_id")
        .agg(F.min("branch_id").alias("branch_id"))
    )
    eligible = join_grouped(current_versions(txn), owner, "account_id")
    key = F.xxhash64(F.concat_ws(":", F.lit(str(seed)), F.col("transaction_id").cast("string")))
    w = Window.partitionBy("branch_id").orderBy(key, F.col("transaction_id"))
    return (
        eligible.withColumn("rk", F.row_number().over(w))
        .where(F.col("rk") <= k)
        .select("transaction_id", "branch_id", "account_id", "amount", "transaction_date")
    )
