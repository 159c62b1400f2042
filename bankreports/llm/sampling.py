"""Bounded samples of rows, for fitting models and estimating costs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, most: int, *key: str) -> DataFrame:
    """About ``most`` rows, never more, chosen by a hash of ``key``: the same rows in every run."""
    share = max(1, math.ceil(rows.count() / most))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), *key), F.lit(share)) == 0).limit(most)
