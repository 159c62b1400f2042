"""Catalog tables that queries read by name: the published reports and the declared source tables.

A table's new rows are first written whole into a folder of the run. Only then does
the catalog change, and only in what a name points to: a table with the same columns and format gets the
new location in one step; otherwise a new entry takes the name. A write that fails
therefore leaves every table as it was, readable. Files of earlier runs are not deleted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankreports.contracts import SOURCES, TableContract
from bankreports.sources.tables import SchemaMismatch, run_folder

#: Names that the source tables have in the catalog, in the order in which they are loaded.
SOURCE_TABLES = {
    "bank_customer": "CUSTOMER",
    "bank_branch": "BRANCH",
    "bank_account": "ACCOUNT",
    "bank_txn": "TRANSACTION",
    "branch_ops": "BRANCH_OPERATIONAL_DETAILS",
}
#: Columns that only the landing zone has.
LANDING_COLUMNS = ("loaded_at",)


def full_name(namespace: str, table: str) -> str:
    return f"`{namespace}`.`{table}`"


def _columns(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _provider(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Provider'").first()
    return rows["data_type"].lower() if rows else ""


def _kept_aside(spark: SparkSession, namespace: str, table: str, run: str) -> str | None:
    """Free the table's name; its rows stay readable under the returned one."""
    if not spark.catalog.tableExists(full_name(namespace, table)):
        return None
    aside = full_name(namespace, f"{table}_before_{run}")
    spark.sql(f"ALTER TABLE {full_name(namespace, table)} RENAME TO {aside}")
    return aside


def publish_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    namespace: str,
    fmt: str = "parquet",
    options: Mapping[str, Mapping[str, str]] | None = None,
    properties: Mapping[str, Mapping[str, str]] | None = None,
) -> None:
    """Make each DataFrame the whole content of the catalog table of its name, replacing rows and schema.

    ``fmt`` is any format that Spark can write; one that is not available raises before any table
    changes. ``options`` and ``properties`` hold, by table, options of the writer and properties of
    the catalog table. Other tables of the namespace are not touched.

    A replaced table that holds its own files stays as ``<name>_before_<run>``, since dropping it would delete
    them. If a new entry cannot be made, all names get their earlier tables back.
    """
    folder = run_folder(spark, "catalog")
    run = folder.rsplit("/", 1)[1][:12]
    for table, df in tables.items():
        df.write.format(fmt).options(**(options or {}).get(table, {})).save(f"{folder}/{table}")

    replaced: list[tuple[str, str | None]] = []
    try:
        for table, df in tables.items():
            name, location = full_name(namespace, table), f"{folder}/{table}"
            aside = _kept_aside(spark, namespace, table, run)
            replaced.append((name, aside))
            columns = ", ".join(f"`{c}` {kind}" for c, kind in _columns(df.schema))
            own = ", ".join(f"'{k}' = '{v}'" for k, v in sorted((properties or {}).get(table, {}).items()))
            spark.sql(f"CREATE TABLE {name} ({columns}) USING {fmt} LOCATION '{location}'" + (f" TBLPROPERTIES ({own})" if own else ""))
    except Exception:
        for name, aside in replaced:
            spark.sql(f"DROP TABLE IF EXISTS {name}")  # made above, over files that stay
            if aside:
                spark.sql(f"ALTER TABLE {aside} RENAME TO {name}")
        raise
    for _, aside in replaced:
        if aside and spark.catalog.getTable(aside).tableType == "EXTERNAL":
            spark.sql(f"DROP TABLE {aside}")  # its files stay


def describe_tables(spark: SparkSession, namespace: str, tables: list[str]) -> DataFrame:
    """What a reader finds under each name: a row for each column with its type, the table's rows and the column's values."""
    parts = []
    for table in tables:
        df = spark.table(full_name(namespace, table))
        counts = df.agg(F.count(F.lit(1)).alias("n_rows"), *(F.count(df[c]).alias(f"values_{i}") for i, c in enumerate(df.columns)))
        rows = (
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(i + 1).alias("position"),
                F.lit(name).alias("column_name"),
                F.lit(kind).alias("data_type"),
                F.col("n_rows"),
                F.col(f"values_{i}").alias("n_values"),
            )
            for i, (name, kind) in enumerate(_columns(df.schema))
        )
        parts.append(counts.select(F.inline(F.array(*rows))))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --------------------------------------------------------------------------
# Declared source tables
# --------------------------------------------------------------------------


def _default(contract: TableContract, field: T.StructField) -> str:
    value = contract.defaults.get(field.name)
    if value is None:
        return ""
    if value == "current_date":
        return " DEFAULT CURRENT_DATE()"
    return f" DEFAULT CAST('{value}' AS {field.dataType.simpleString()})"


def create_table(
    spark: SparkSession, contract: TableContract, name: str, location: str, defaults: bool = True, without: tuple[str, ...] = LANDING_COLUMNS
) -> None:
    """Create catalog table ``name`` with the contract's columns and column defaults over the Parquet files at ``location``.

    An insert that omits a column with a default stores that; an explicit NULL stays NULL. Spark does not
    enforce NOT NULL on such tables, so :func:`load_source_tables` keeps those rows out.
    """
    fields = [f for f in contract.schema.fields if f.name not in without]
    columns = ", ".join(f"`{f.name.upper()}` {f.dataType.simpleString()}{_default(contract, f) if defaults else ''}" for f in fields)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{location}'")


def load_source_tables(spark: SparkSession, sources: Mapping[str, DataFrame], namespace: str) -> DataFrame:
    """Load landed rows into the declared source tables, which are created where missing; return a row count for each.

    A row with NULL in a column declared NOT NULL goes unchanged to ``<table>_REJECTED``; all others are loaded
    unchanged, repeats included. A later load replaces the rows of both. All files are written before any table changes, and
    a table of the name with other columns or another format is refused before that.

    Returns ``table_name``, ``n_source``, ``n_loaded`` and ``n_rejected``, the last two read back from the tables.
    """
    folder = run_folder(spark, "source_tables")
    loads: list[tuple[str, TableContract, bool, DataFrame]] = []
    for source, table in SOURCE_TABLES.items():
        contract = SOURCES[source]
        rows = sources[source].select(*(F.col(f.name).alias(f.name.upper()) for f in contract.schema.fields if f.name not in LANDING_COLUMNS))
        rejected = F.lit(False)
        for column in contract.not_null:
            rejected |= F.col(column).isNull()
        loads.append((table, contract, True, rows.where(~rejected)))
        loads.append((f"{table}_REJECTED", contract, False, rows.where(rejected)))

    present = set()
    for table, _, _, rows in loads:
        name = full_name(namespace, table)
        if spark.catalog.tableExists(name):
            present.add(table)
            found = _columns(spark.table(name).schema)
            if found != _columns(rows.schema) or _provider(spark, name) != "parquet":
                raise SchemaMismatch(f"{name} has the columns {found} and is not the declared Parquet table")
    for table, _, _, rows in loads:
        rows.write.parquet(f"{folder}/{table}")
    for table, contract, defaults, _ in loads:
        name, location = full_name(namespace, table), f"{folder}/{table}"
        if table in present:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        else:
            create_table(spark, contract, name, location, defaults)

    counts = []
    for source, table in SOURCE_TABLES.items():
        loaded, rejected = (spark.table(full_name(namespace, t)).count() for t in (table, f"{table}_REJECTED"))
        counts.append((table, sources[source].count(), loaded, rejected))
    return spark.createDataFrame(counts, "table_name string, n_source long, n_loaded long, n_rejected long")
