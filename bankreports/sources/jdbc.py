"""Relational sources read over JDBC, optionally in parallel id ranges.

A plain JDBC read is a single task. For the large fact table the reader splits
the id column into ranges, one partition and one database query each, the
same way Spark's ``partitionColumn`` option does: the first range also takes
ids below the lower bound and NULL ids, the last one ids at or above the upper
bound, so every stored row lands in exactly one partition whatever the bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankreports.contracts import TableContract


def range_predicates(column: str, lower: int, upper: int, num_partitions: int) -> list[str]:
    """SQL predicates that split ``column`` into ``num_partitions`` ranges.

    The predicates are disjoint and together cover every value including NULL.
    """
    if num_partitions < 1:
        raise ValueError("num_partitions must be at least 1")
    if num_partitions == 1 or upper <= lower:
        return ["1 = 1"]
    n = min(num_partitions, upper - lower)
    if n == 1:
        return ["1 = 1"]
    stride = (upper - lower) // n
    bounds = [lower + i * stride for i in range(1, n)]
    preds = []
    for i in range(n):
        lo = bounds[i - 1] if i > 0 else None
        hi = bounds[i] if i < n - 1 else None
        if lo is None:
            preds.append(f"{column} < {hi} OR {column} IS NULL")
        elif hi is None:
            preds.append(f"{column} >= {lo}")
        else:
            preds.append(f"{column} >= {lo} AND {column} < {hi}")
    return preds


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    contract: TableContract | None = None,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """Read a whole database table, in id ranges when a partition column is given.

    ``properties`` carries user, password and driver; the caller owns the
    credentials. With a contract the columns are renamed to the declared
    lower-case names and cast to the declared types, so a database that
    reports ``INT`` ids or upper-case names still yields the declared schema.
    Read errors propagate to the caller.
    """
    if partition_column is not None and lower is not None and upper is not None:
        preds = range_predicates(partition_column, lower, upper, num_partitions)
        df = spark.read.jdbc(url, table, predicates=preds, properties=properties)
    else:
        df = spark.read.jdbc(url, table, properties=properties)
    if contract is None:
        return df
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in contract.schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"{table}: columns missing from the database table: {missing}")
    return df.select(
        *[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in contract.schema.fields]
    )


def read_partitioned(df: DataFrame, column: str, lower: int, upper: int, num_partitions: int) -> DataFrame:
    """Deal a table that is read once out to partitions by ranges of ``column``.

    Values outside the bounds go to the first or last range and NULLs to the first,
    so the result is exactly the table, whatever the bounds and the number of ranges.
    """
    if num_partitions < 1:
        raise ValueError("num_partitions must be at least 1")
    width = max(1, -(-(upper - lower) // num_partitions))
    place = F.floor((F.col(column) - lower) / width)
    inside = F.least(F.greatest(F.coalesce(place, F.lit(0)), F.lit(0)), F.lit(num_partitions - 1))
    return df.repartitionByRange(num_partitions, inside)
