"""Column expressions shared by the jobs.

All are built from Spark's built-in functions, so they stay inside whole-stage
code generation; the one exception is Unicode NFKC normalisation of names,
which Spark SQL lacks and which runs as an Arrow-batched Pandas UDF.
"""

from bankreports.functions.columns import (
    ACTIVE_FLAG,
    exact_sum,
    is_active,
    month_text,
    norm_address,
    norm_email,
    norm_phone,
    norm_type,
    nfkc_name,
    strip_blanks,
    total,
)

__all__ = [
    "ACTIVE_FLAG",
    "exact_sum",
    "is_active",
    "month_text",
    "nfkc_name",
    "norm_address",
    "norm_email",
    "norm_phone",
    "norm_type",
    "strip_blanks",
    "total",
]
