"""Directory tables the jobs write: run folders, guarded overwrites and commits.

Jobs write Parquet directory tables under a folder that every executor can
reach. The folder comes from the session: ``spark.checkpoint.dir``, a shared file
system or object store. Only a local session may do without it and gets the SQL
warehouse. A lost executor's tasks are simply re-run by Spark and rewrite their
own files.

Publishing several tables so that readers see all new or all old versions
uses *versioned folders with a commit log*: each run writes its tables into
``<root>/<table>/run=<run_id>``, and only after every table is written does
it append one numbered row to ``<root>/_commits``. Readers resolve the commit with
the highest number and read that run's folders, so a run that fails half way
leaves the previous set readable. Rerunning it rewrites its folders and commits
once; rerunning a committed run changes nothing.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("number", T.LongType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
        T.StructField("tables", T.ArrayType(T.StringType()), False),
        T.StructField("row_counts", T.ArrayType(T.LongType()), False),
    ]
)


class SchemaMismatch(ValueError):
    """The new rows of a guarded overwrite do not have the table's schema."""


def shared_root(spark: SparkSession) -> str:
    """Shared folder for job output: the checkpoint folder; in a local session else the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    root = root or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder of its own for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/bankreports/{job}/{run_id or uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite", compression: str | None = None) -> None:
    """Write a Parquet directory table."""
    w = df.write.mode(mode)
    if compression:
        w = w.option("compression", compression)
    w.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a Parquet table, False when there is no such path or no file. Other errors are raised."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def same_schema(a: T.StructType, b: T.StructType) -> bool:
    def shape(s: T.StructType) -> list[tuple[str, str]]:
        return [(f.name.lower(), f.dataType.simpleString()) for f in s.fields]

    return shape(a) == shape(b)


def guarded_overwrite(spark: SparkSession, df: DataFrame, path: str, compression: str | None = None) -> None:
    """Replace the table's rows only when ``df`` has the table's schema.

    Names (case-insensitive), order and types must match the stored table;
    otherwise :class:`SchemaMismatch` is raised before anything is written, so
    the old rows stay. A table that does not exist yet is created. ``df``
    must not read the table it replaces.
    """
    if table_exists(spark, path):
        current = spark.read.parquet(path).schema
        if not same_schema(current, df.schema):
            raise SchemaMismatch(
                f"{path}: new rows {df.schema.simpleString()} do not match {current.simpleString()}"
            )
    write_table(df, path, "overwrite", compression)


# --------------------------------------------------------------------------
# Versioned publishing
# --------------------------------------------------------------------------


def version_path(root: str, table: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{table}/run={run_id}"


def committed_runs(spark: SparkSession, root: str) -> DataFrame:
    """The commit log of a publishing root (empty when nothing was committed)."""
    path = f"{root.rstrip('/')}/_commits"
    if not table_exists(spark, path):
        return spark.createDataFrame([], COMMIT_SCHEMA)
    return spark.read.schema(COMMIT_SCHEMA).parquet(path)


def latest_run(spark: SparkSession, root: str) -> str | None:
    """Run id of the newest commit, or None. Reads one row back to the driver."""
    row = (
        committed_runs(spark, root)
        .orderBy(F.col("number").desc(), F.col("run_id").desc())
        .select("run_id")
        .first()
    )
    return row[0] if row else None


def publish(
    spark: SparkSession,
    root: str,
    tables: dict[str, DataFrame | Callable[[], DataFrame]],
    run_id: str,
    compression: dict[str, str] | None = None,
) -> None:
    """Write every table of the run, then commit the run. A run that is already committed stays as it is.

    Tables are written in their order. One given as a function is made when its turn
    comes, so it can read those before it at :func:`version_path`.
    """
    committed = committed_runs(spark, root)
    if not committed.where(F.col("run_id") == run_id).isEmpty():
        return
    compression = compression or {}
    for name, df in tables.items():
        write_table(df() if callable(df) else df, version_path(root, name, run_id), "overwrite", compression.get(name))
    names = sorted(tables)
    counts = [spark.read.parquet(version_path(root, name, run_id)).count() for name in names]  # from the files' footers
    number = committed.agg(F.coalesce(F.max("number"), F.lit(0))).first()[0] + 1
    commit = spark.createDataFrame([(run_id, number, dt.datetime.now(dt.timezone.utc), names, counts)], COMMIT_SCHEMA)
    write_table(commit.coalesce(1), f"{root.rstrip('/')}/_commits", "append")


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The newest committed version of ``table``."""
    run_id = latest_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"nothing committed under {root}")
    return spark.read.parquet(version_path(root, table, run_id))
