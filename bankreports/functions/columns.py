"""Normalisation and money expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankreports.contracts import MONEY_TOTAL

# The only flag value that marks a branch as active; 'y', ' Y', 'YES' do not.
ACTIVE_FLAG = "Y"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_active(flag: str | Column = "is_active") -> Column:
    """True only for the exact flag 'Y'; NULL flags count as not active."""
    return F.coalesce(_col(flag) == F.lit(ACTIVE_FLAG), F.lit(False))


def strip_blanks(c: str | Column) -> Column:
    """Remove leading and trailing white space (blanks, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def norm_type(c: str | Column = "transaction_type") -> Column:
    """Transaction or account type trimmed of blanks and upper-cased."""
    return F.upper(strip_blanks(c))


def month_text(c: str | Column) -> Column:
    """Calendar month of a date as 'YYYY-MM'."""
    return F.date_format(_col(c), "yyyy-MM")


def exact_sum(c: str | Column) -> Column:
    """Exact decimal sum of non-NULL values, typed decimal(38,2); NULL if none."""
    return F.sum(_col(c)).cast(MONEY_TOTAL)


def total(c: str | Column) -> Column:
    """Exact decimal sum that is 0 rather than NULL when nothing is summed."""
    return F.coalesce(exact_sum(c), F.lit(0).cast(MONEY_TOTAL))


def _empty_to_null(c: Column) -> Column:
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def norm_email(c: str | Column = "email") -> Column:
    """Email trimmed and lower-cased; empty becomes NULL."""
    return _empty_to_null(F.lower(strip_blanks(c)))


def norm_phone(c: str | Column = "phone") -> Column:
    """Phone reduced to its digits, a leading 1 of an 11-digit number dropped."""
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    national = F.when(
        (F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)
    ).otherwise(digits)
    return _empty_to_null(national)


def norm_address(c: str | Column = "address") -> Column:
    """Address trimmed, lower-cased, runs of blanks and tabs made one space."""
    squeezed = F.regexp_replace(F.lower(_col(c)), r"[ \t]+", " ")
    return _empty_to_null(strip_blanks(squeezed))


@F.pandas_udf(T.StringType())
def _nfkc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFKC", v) if isinstance(v, str) else None)


def nfkc_name(c: str | Column = "name") -> Column:
    """Name in Unicode NFKC, trimmed, lower-cased, inner white space made one space.

    NFKC has no Spark SQL equivalent, so that single step is an Arrow-batched
    Pandas UDF; the rest are built-in expressions.
    """
    squeezed = F.regexp_replace(F.lower(_nfkc(_col(c))), r"\s+", " ")
    return _empty_to_null(strip_blanks(squeezed))
