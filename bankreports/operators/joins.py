"""Joins of transactions with what is known per account, safe for hot accounts.

Transactions are summed per account wherever a report only needs totals. The join is
then account-sized, and a clearing account holding a large share of all rows becomes
a single row after the map-side partial aggregation, so it cannot skew a join task.
Where every transaction needs values of its account, :func:`join_grouped` lets Spark
split the account's rows over tasks.
Whether a join broadcasts a side is left to Spark, which knows its measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def per_account_totals(txn: DataFrame, *keys: str) -> DataFrame:
    """Row count and exact amount sum of transactions per account (and ``keys``).

    Output columns: ``account_id``, ``keys``, ``n_rows`` (all rows) and
    ``amount`` (sum of non-NULL amounts, NULL when all are NULL). Rows with a
    NULL account never match an account and are dropped here.
    """
    return (
        txn.where(F.col("account_id").isNotNull())
        .groupBy("account_id", *keys)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("amount").alias("amount"))
    )


def join_grouped(rows: DataFrame, grouped: DataFrame, key: str | list[str], how: str = "inner") -> DataFrame:
    """Join ``grouped``, which has one row per ``key`` (a column or several), to many rows of each key.

    Adaptive execution splits the partition of a hot key only if both sides are shuffled
    for this join. A side grouped by the same key would not be, so the join has a second
    column that follows from the key. ``grouped`` is then shuffled once more, at one row a key.
    """
    keys = [key] if isinstance(key, str) else key
    follows = F.hash(*keys).alias("_follows")
    return rows.select("*", follows).join(grouped.select("*", follows), [*keys, "_follows"], how).drop("_follows")
