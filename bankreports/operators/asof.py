"""As-of lookup: attach the state in force at each fact's time.

The state history is a set of half-open intervals per key,
``[valid_from, valid_to)`` with ``valid_to`` NULL for the open last one, as
built by :func:`bankreports.operators.versions.change_history`. Within a key
the intervals are consecutive, so at most one contains any instant and the
lookup is an equi-join on the key with a range condition: no fact pairs with
more than one interval and no pairs are enumerated.

The history does not grow with the facts (it is one row per change record),
so Spark, which measures it, broadcasts a small one and never shuffles the facts; a
larger history takes a shuffle on the key, where adaptive execution
splits the partitions of hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def asof_lookup(
    facts: DataFrame,
    fact_key: str,
    at: Column,
    history: DataFrame,
    key: str,
    values: list[str],
) -> DataFrame:
    """Left-join ``history[values]`` in force at instant ``at`` to every fact row.

    ``history`` has ``key``, ``valid_from``, ``valid_to`` and ``values``. An
    interval contains ``at`` when ``valid_from < at`` and ``valid_to`` is NULL
    or ``>= at``: the last record strictly before ``at``. Facts with a NULL key
    or instant, or before the first record, get NULL values.
    """
    h = history.select(
        F.col(key).alias("_h_key"),
        F.col("valid_from").alias("_h_from"),
        F.col("valid_to").alias("_h_to"),
        *[F.col(v).alias(f"_h_{v}") for v in values],
    )
    f = facts.withColumn("_at", at)
    cond = (
        (f[fact_key] == h["_h_key"])
        & (h["_h_from"] < f["_at"])
        & (h["_h_to"].isNull() | (h["_h_to"] >= f["_at"]))
    )
    joined = f.join(h, cond, "left")
    return joined.select(*facts.columns, *[F.col(f"_h_{v}").alias(v) for v in values])
