"""Per-run snapshots of the source tables.

Sources that can change while a run reads them (a database, a folder that
receives files) are landed once per run as immutable Parquet copies, and
every report of the run reads only the copies. A snapshot lives in
``<root>/snapshots/run=<run_id>/<table>`` and is *complete or absent*: the
tables are written first and a marker table ``_complete`` last, and readers
accept a snapshot only when the marker exists. A restarted run finds its
marker and reuses the rows of its first attempt instead of landing again; a
run stopped before its marker rewrites every table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankreports.contracts import REPORT_SOURCES, SOURCES
from bankreports.sources import tables as Tb

MARKER_SCHEMA = T.StructType([T.StructField("table_name", T.StringType(), False)])


def snapshot_root(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/snapshots/run={run_id}"


def is_complete(spark: SparkSession, root: str, run_id: str) -> bool:
    return Tb.table_exists(spark, f"{snapshot_root(root, run_id)}/_complete")


def read_snapshot(spark: SparkSession, root: str, run_id: str, names: Iterable[str] = REPORT_SOURCES) -> dict[str, DataFrame]:
    """The snapshot's tables with their declared schemas; raises if the snapshot is incomplete."""
    if not is_complete(spark, root, run_id):
        raise FileNotFoundError(f"no complete snapshot for run {run_id} under {root}")
    base = snapshot_root(root, run_id)
    return {n: spark.read.schema(SOURCES[n].schema).parquet(f"{base}/{n}") for n in names}


def land_snapshot(
    spark: SparkSession,
    read: Callable[[str], DataFrame],
    root: str,
    run_id: str,
    names: Iterable[str] = REPORT_SOURCES,
) -> dict[str, DataFrame]:
    """Land every source once for ``run_id`` (unless already complete) and return the snapshot.

    ``read(name)`` binds one source with its declared schema; it is called
    once per table and only when the snapshot is not yet complete.
    """
    names = tuple(names)
    if not is_complete(spark, root, run_id):
        base = snapshot_root(root, run_id)
        for n in names:
            Tb.write_table(read(n), f"{base}/{n}", "overwrite")
        marker = spark.createDataFrame([(n,) for n in names], MARKER_SCHEMA).coalesce(1)
        Tb.write_table(marker, f"{base}/_complete", "overwrite")
    return read_snapshot(spark, root, run_id, names)


def snapshot_stats(snapshot: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, n_rows, n_distinct_ids, n_columns)`` per snapshot table.

    The distinct count of the first column is exact; Spark plans it as a
    two-level aggregate (distinct ids per task, then per id), so the shuffle
    carries each id once per task.
    """
    parts = []
    for name, df in snapshot.items():
        first = df.columns[0]
        parts.append(
            df.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("n_rows"),
                F.countDistinct(first).alias("n_distinct_ids"),
                F.lit(len(df.columns)).cast("int").alias("n_columns"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL of the snapshot description, over the source tables.
SNAPSHOT_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS n_rows, count(DISTINCT {SOURCES[n].id_column}) AS n_distinct_ids, "
    f"{len(SOURCES[n].columns)} AS n_columns FROM {n}"
    for n in REPORT_SOURCES
)
