"""Unicode case folding, which Spark SQL has no built-in for."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.BooleanType())
def casefold_contains(text: pd.Series, needle: pd.Series) -> pd.Series:
    """True where ``needle`` occurs in ``text`` after Unicode case folding.

    ``needle`` is expected to be case-folded already. NULL text never matches.
    """
    return pd.Series(
        [isinstance(t, str) and n in t.casefold() for t, n in zip(text, needle)], dtype=bool
    )
