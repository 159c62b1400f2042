"""Data quality checks of the sources against their declared contracts.

The sources land with nothing enforced, so every rule of
:mod:`bankreports.contracts` is measured rather than assumed. All checks read
stored rows as they are (repeats counted each time) and never change them.

Scale notes:

* Column rules of one table (NOT NULL counts, length limits, profiles) are a
  single aggregate over one scan of that table, so each source is read once
  per check however many rules it has.
* Distinct counts of a profile read each column once more, by itself.
* Key checks group by the key with a partial aggregation before the shuffle,
  which collapses exact repeats on the map side.
* Reference checks collapse the referenced table to its distinct keys first
  and join only the referencing column; a hot key is split by adaptive skew
  handling of the join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankreports.contracts import REFERENCES, SOURCES, TableContract
from bankreports.functions import norm_type
from bankreports.operators.joins import join_grouped

# Transaction types a delivered record may carry once trimmed and upper-cased.
VALID_TYPES = ("DEPOSIT", "WITHDRAWAL")

# Quarantine reasons, in the order they are reported.
REASONS = (
    "missing_account",
    "unknown_account",
    "missing_type",
    "bad_type",
    "missing_amount",
    "negative_amount",
    "missing_date",
)


def _contract(df_name: str | TableContract) -> TableContract:
    return SOURCES[df_name] if isinstance(df_name, str) else df_name


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _unpivot_counts(agg: DataFrame, names: list[str], id_cols: dict[str, Column]) -> DataFrame:
    """Turn a one-row aggregate with one column per rule into one row per rule."""
    row = agg.select(*[F.col(n) for n in names])
    long = row.unpivot([], names, "column_name", "violations")
    return long.select(*[c.alias(k) for k, c in id_cols.items()], "column_name", "violations")


# --------------------------------------------------------------------------
# Column rules
# --------------------------------------------------------------------------


def not_null_violations(df: DataFrame, contract: str | TableContract) -> DataFrame:
    """``(rule, table_name, column_name, violations)`` for one table's NOT NULL rules."""
    c = _contract(contract)
    cols = list(c.not_null)
    agg = df.agg(*[F.count_if(F.col(n).isNull()).alias(n) for n in cols])
    return _unpivot_counts(
        agg, cols, {"rule": F.lit("not_null"), "table_name": F.lit(c.name)}
    ).select("rule", "table_name", "column_name", F.col("violations").cast("bigint"))


def check_not_null(sources: Mapping[str, DataFrame]) -> DataFrame:
    """NOT NULL violations of every declared rule of the given sources.

    Empty strings and blanks are values. Every rule has a row, 0 when it holds.
    """
    parts = [not_null_violations(df, name) for name, df in sources.items() if SOURCES[name].not_null]
    return _union_all(parts)


def check_lengths(df: DataFrame, contract: str | TableContract = "branch_ops") -> DataFrame:
    """Values longer than the declared character limits, one row per limited column.

    Length is in Unicode characters with surrounding blanks counted; NULLs
    never violate a limit.
    """
    c = _contract(contract)
    limits = c.max_lengths
    agg = df.agg(*[F.count_if(F.length(F.col(n)) > F.lit(m)).alias(n) for n, m in limits.items()])
    long = _unpivot_counts(agg, list(limits), {"rule": F.lit("max_length")})
    lengths = F.create_map(*[x for n, m in limits.items() for x in (F.lit(n), F.lit(m))])
    return long.select(
        "rule",
        "column_name",
        lengths[F.col("column_name")].cast("int").alias("max_length"),
        F.col("violations").cast("bigint"),
    )


def check_primary_key(df: DataFrame, keys: tuple[str, ...] = ("branch_id",)) -> DataFrame:
    """Key values held by more than one row, and the NULL key if any row has it.

    ``n_rows`` counts rows with the key, exact copies included; ``n_distinct``
    counts distinct whole rows among them. Exact copies are collapsed by the
    first aggregation, which runs partially on the map side.
    """
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = rows.groupBy(*keys).agg(
        F.sum("copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_distinct")
    )
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return per_key.where((F.col("n_rows") > 1) | any_null)


def apply_column_defaults(
    df: DataFrame, contract: str | TableContract, as_of: str | dt.date
) -> DataFrame:
    """Add declared columns the extract omits, filled with their declared defaults.

    Present columns keep their values, NULLs included: a default never
    replaces an explicit NULL. ``as_of`` stands for the current date of the
    defaults declared as ``current_date``. Columns come out in declared order
    and types; an omitted column without a default is an error.
    """
    c = _contract(contract)
    out = []
    for f in c.schema.fields:
        if f.name in df.columns:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
            continue
        if f.name not in c.defaults:
            raise ValueError(f"{c.name}.{f.name} is missing and has no default")
        default = c.defaults[f.name]
        value = F.lit(str(as_of)) if default == "current_date" else F.lit(default)
        out.append(value.cast(f.dataType).alias(f.name))
    return df.select(*out)


# --------------------------------------------------------------------------
# Profiles
# --------------------------------------------------------------------------


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampNTZType | T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def profile_table(df: DataFrame, name: str) -> DataFrame:
    """Row, NULL and distinct counts, range and longest string of every column.

    Counts, ranges and lengths are one typed aggregate over the table. Exact
    distinct counts read and de-duplicate one column at a time, so a task holds
    the values of one column only, however many the table has.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs += [
            F.count_if(c.isNull()).alias(f"n{i}"),
            F.min(c).alias(f"lo{i}"),
            F.max(c).alias(f"hi{i}"),
            (F.max(F.length(c)) if isinstance(f.dataType, T.StringType) else F.lit(None).cast("int")).alias(f"len{i}"),
        ]
    stats = df.agg(*aggs)
    per_col = stats.select(
        "n_rows",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.lit(i).alias("pos"),
                        F.col(f"n{i}").cast("bigint").alias("n_nulls"),
                        _as_text(F.col(f"lo{i}"), f.dataType).alias("min_value"),
                        _as_text(F.col(f"hi{i}"), f.dataType).alias("max_value"),
                        F.col(f"len{i}").cast("int").alias("max_length"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        ).alias("s"),
    ).select("n_rows", "s.*")

    distinct = _union_all(
        [
            df.select(f.name)
            .where(F.col(f.name).isNotNull())
            .distinct()
            .agg(F.count(F.lit(1)).alias("n_distinct"))
            .select(F.lit(i).alias("pos"), "n_distinct")
            for i, f in enumerate(fields)
        ]
    )
    joined = per_col.join(F.broadcast(distinct), "pos", "left")
    return joined.select(
        F.lit(name).alias("table_name"),
        "column_name",
        F.col("n_rows").cast("bigint"),
        "n_nulls",
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"),
        "min_value",
        "max_value",
        "max_length",
    )


def source_profile(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Profile of every column of the given sources."""
    return _union_all([profile_table(df, name) for name, df in sources.items()])


# --------------------------------------------------------------------------
# Re-delivered transactions
# --------------------------------------------------------------------------


def duplicate_transaction_report(txn: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once: re-deliveries or conflicting versions.

    The first aggregation collapses identical versions (all columns but
    ``loaded_at``, NULL equal to NULL), the second counts versions per id.
    """
    version_cols = [c for c in txn.columns if c != "loaded_at"]
    versions = txn.groupBy(*version_cols).agg(
        F.count(F.lit(1)).alias("n"), F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")
    )
    per_id = versions.groupBy("transaction_id").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_versions"),
        F.min("lo").alias("first_loaded"),
        F.max("hi").alias("last_loaded"),
    )
    return per_id.where(F.col("n_rows") > 1).select(
        "transaction_id",
        "n_rows",
        "n_versions",
        F.when(F.col("n_versions") == 1, F.lit("redelivery")).otherwise(F.lit("conflict")).alias("kind"),
        "first_loaded",
        "last_loaded",
    )


def _known_accounts(account: DataFrame) -> DataFrame:
    return account.select("account_id").where(F.col("account_id").isNotNull()).distinct().withColumn("known", F.lit(True))


def quarantine_reasons(txn: DataFrame, account: DataFrame) -> DataFrame:
    """Every transaction row with ``reasons``: the rules it breaks, in rule order.

    The account lookup joins against distinct account ids, so a row never
    multiplies; an empty array means the row is clean.
    """
    marked = join_grouped(txn, _known_accounts(account), "account_id", "left")
    typ = norm_type("transaction_type")
    checks = {
        "missing_account": F.col("account_id").isNull(),
        "unknown_account": F.col("account_id").isNotNull() & F.col("known").isNull(),
        "missing_type": F.col("transaction_type").isNull(),
        "bad_type": F.col("transaction_type").isNotNull() & ~typ.isin(*VALID_TYPES),
        "missing_amount": F.col("amount").isNull(),
        "negative_amount": F.col("amount") < 0,
        "missing_date": F.col("transaction_date").isNull(),
    }
    reasons = F.array_compact(
        F.array(*[F.when(checks[r], F.lit(r)) for r in REASONS])
    )
    return marked.select(*txn.columns, reasons.alias("reasons"))


def split_quarantine(txn: DataFrame, account: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)``: rows without a reason unchanged, and rows with their reasons.

    Together they hold every input row exactly once.
    """
    marked = quarantine_reasons(txn, account)
    clean = marked.where(F.size("reasons") == 0).select(*txn.columns)
    bad = marked.where(F.size("reasons") > 0)
    return clean, bad


# --------------------------------------------------------------------------
# Whole-source validation
# --------------------------------------------------------------------------


def duplicate_key_violations(df: DataFrame, contract: str | TableContract) -> DataFrame:
    """Rows whose id (first column) appears on more than one row."""
    c = _contract(contract)
    key = c.id_column
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("violations")).select(
        F.lit(c.name).alias("table_name"),
        F.lit("duplicate_key").alias("rule"),
        F.lit(key).alias("column_name"),
        F.col("violations").cast("bigint"),
    )


def reference_violations(
    df: DataFrame, column: str, referenced: DataFrame, ref_column: str, table: str
) -> DataFrame:
    """``orphan`` (value absent from the referenced table) and ``missing_reference`` (NULL) counts.

    Values are counted per distinct value before the lookup, so the join runs
    over distinct values and a hot value costs one row.
    """
    per_value = df.groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    keys = (
        referenced.select(F.col(ref_column).alias("k")).where(F.col("k").isNotNull()).distinct()
    )
    looked = per_value.join(keys, per_value["v"] == keys["k"], "left")
    agg = looked.agg(
        F.coalesce(F.sum(F.when(F.col("v").isNotNull() & F.col("k").isNull(), F.col("n"))), F.lit(0)).alias("orphan"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("missing_reference"),
    )
    long = agg.unpivot([], ["orphan", "missing_reference"], "rule", "violations")
    return long.select(
        F.lit(table).alias("table_name"),
        "rule",
        F.lit(column).alias("column_name"),
        F.col("violations").cast("bigint"),
    )


def source_validation(sources: Mapping[str, DataFrame]) -> DataFrame:
    """One violation count per (table, rule, column) over the five report sources.

    Rules: ``not_null`` for declared NOT NULL columns, ``duplicate_key`` for
    each table's id, ``max_length`` for the details' limits, and ``orphan`` /
    ``missing_reference`` for each declared reference.
    """
    parts = []
    for name, df in sources.items():
        c = SOURCES[name]
        if c.not_null:
            parts.append(not_null_violations(df, c).select("table_name", "rule", "column_name", "violations"))
        parts.append(duplicate_key_violations(df, c))
        if c.max_lengths:
            parts.append(
                check_lengths(df, c).select(
                    F.lit(c.name).alias("table_name"), "rule", "column_name", "violations"
                )
            )
    for (table, column), (ref_table, ref_column) in REFERENCES.items():
        if table in sources and ref_table in sources:
            parts.append(reference_violations(sources[table], column, sources[ref_table], ref_column, table))
    return _union_all(parts)
