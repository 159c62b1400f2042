"""Parquet sources read with their declared schemas.

A source location holds one Parquet dataset per table, named
``<table>.parquet``. Reading with the declared schema (rather than the one in
the files) pins the column types every job relies on and lets Spark prune
columns and push filters into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from bankreports.contracts import REPORT_SOURCES, SOURCES, TableContract


def source_path(location: str, name: str) -> str:
    """Path of table ``name`` under a source location."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, location: str, table: str | TableContract) -> DataFrame:
    """Read one source table with its declared schema."""
    contract = SOURCES[table] if isinstance(table, str) else table
    return spark.read.schema(contract.schema).parquet(source_path(location, contract.name))


def read_sources(
    spark: SparkSession, location: str, names: Iterable[str] = REPORT_SOURCES
) -> dict[str, DataFrame]:
    """Read several source tables; returns ``{table name: DataFrame}``."""
    return {name: read_source(spark, location, name) for name in names}
