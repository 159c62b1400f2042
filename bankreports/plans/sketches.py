"""Approximate monitoring over the full transaction history.

These reports trade a bounded, stated error for a fixed memory footprint per
group, so that a dashboard over years of transactions needs no exact
distinct sets or sorted amount lists:

* distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``,
  combined across days by ``hll_union_agg``);
* quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna summary that
  Spark combines map-side, so a hot branch only ships merged summaries).

Every aggregate here is a partial aggregate: rows of a hot account or branch
are folded on the map side before the shuffle, and the shuffled data is one
sketch per group and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# log2 of the HLL sketch bucket counts: 2^14 buckets (about 0.8% standard
# error) for per-branch customers, 2^16 (about 0.4%) for the bank-wide daily
# counts. Below a few thousand values the sketches keep exact hash coupons,
# so small groups are counted exactly.
BRANCH_HLL_LG_K = 14
HLL_LG_K = 16
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000
# Default share of all transaction rows that makes an account a heavy hitter.
HEAVY_HITTER_SHARE = 0.01


def approx_distinct_customers_per_branch(txn: DataFrame, account: DataFrame) -> DataFrame:
    """Per branch: transaction-account pairs and estimated distinct owning customers.

    Transactions are first counted per account (a partial aggregate that
    collapses hot accounts), so the join to accounts carries one row per
    account, and the branch aggregate folds account rows into one HLL sketch
    per branch and task.
    """
    per_account = (
        txn.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(F.count(F.lit(1)).alias("n"))
    )
    acc = account.where(
        F.col("account_id").isNotNull() & F.col("branch_id").isNotNull() & F.col("customer_id").isNotNull()
    ).select("account_id", "branch_id", "customer_id")
    return (
        per_account.join(acc, "account_id")
        .groupBy("branch_id")
        .agg(
            F.sum("n").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", BRANCH_HLL_LG_K)).cast("double").alias(
                "est_customers"
            ),
        )
    )


def approx_amount_quantiles(txn: DataFrame, account: DataFrame) -> DataFrame:
    """Per branch: pairs and approximate 50th, 90th and 99th percentile amounts.

    Each returned value is an amount of the branch; its rank is within
    n / QUANTILE_ACCURACY of the exact rank.
    """
    t = txn.where(F.col("amount").isNotNull() & F.col("account_id").isNotNull()).select("account_id", "amount")
    acc = account.where(F.col("account_id").isNotNull() & F.col("branch_id").isNotNull()).select(
        "account_id", "branch_id"
    )
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        t.join(acc, "account_id")
        .groupBy("branch_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
        .select(
            "branch_id",
            "n_rows",
            *(F.col("q")[i].cast("decimal(15,2)").alias(name) for i, name in enumerate(("p50", "p90", "p99"))),
        )
    )


def heavy_hitter_accounts(txn: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Accounts holding at least ``share`` of all transaction rows with an account.

    Counts per account are exact: the group-by is combined map-side, so its
    shuffle carries one row per account and task whatever the skew. The total
    N is a scalar subquery (a global count, partial per task), evaluated once
    and inlined into the filter as a constant, so no join is needed.
    """
    rows = txn.where(F.col("account_id").isNotNull())
    per_account = rows.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"))
    total = rows.agg(F.count(F.lit(1))).scalar()
    return per_account.where(F.col("n") >= F.lit(share) * total).select(
        "account_id",
        F.col("n").cast("double").alias("est_rows"),
        (F.col("n") / total).alias("est_share"),
    )


def approx_daily_active_accounts(txn: DataFrame, window_days: int = 30) -> DataFrame:
    """Per transaction date: rows, estimated distinct accounts that day and over the trailing window.

    One HLL sketch is built per day (partial aggregation, one sketch per day
    and task in the shuffle). The trailing estimate unions the sketches of the
    ``window_days`` days ending on each date with a range window over the day
    number, so days without rows fall inside the range. The window runs over
    one row per calendar day, not per transaction.
    """
    day = F.datediff(F.col("transaction_date"), F.lit("1970-01-01").cast("date"))
    daily = (
        txn.where(F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("transaction_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.hll_sketch_agg("account_id", HLL_LG_K).alias("sketch"),
        )
        .withColumn("day", day)
    )
    trailing = Window.orderBy("day").rangeBetween(-(window_days - 1), 0)
    return daily.select(
        "transaction_date",
        "n_rows",
        F.hll_sketch_estimate("sketch").cast("double").alias("est_accounts"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True).over(trailing)).cast("double").alias(
            "est_accounts_30d"
        ),
    )
