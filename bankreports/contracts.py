"""Declared schemas and rules of the source and report tables.

The sources arrive with nothing enforced: declared NOT NULL columns can hold
NULLs and no key is unique. The contracts below are what the sources *should*
satisfy; the quality jobs in :mod:`bankreports.plans.quality` measure how far
they are from it, and the readers use the schemas so that every job sees the
declared column types whatever the landing files carry.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
# Sum of a MONEY column as Spark types it, and the wider type used for totals
# of totals.
MONEY_SUM = T.DecimalType(25, 2)
MONEY_TOTAL = T.DecimalType(38, 2)


def _fields(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


@dataclass(frozen=True)
class TableContract:
    """What a table declares: column types, required columns, key, limits."""

    name: str
    schema: T.StructType
    not_null: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)
    defaults: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def id_column(self) -> str:
        return self.schema.fields[0].name


CUSTOMER = TableContract(
    name="bank_customer",
    schema=_fields(
        ("customer_id", T.LongType()),
        ("name", T.StringType()),
        ("email", T.StringType()),
        ("phone", T.StringType()),
        ("address", T.StringType()),
        ("created_date", T.DateType()),
    ),
    not_null=("name",),
    defaults={"created_date": "current_date"},
)

ACCOUNT = TableContract(
    name="bank_account",
    schema=_fields(
        ("account_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("branch_id", T.LongType()),
        ("account_number", T.StringType()),
        ("account_type", T.StringType()),
        ("balance", MONEY),
        ("opened_date", T.DateType()),
    ),
    defaults={"balance": "0.00", "opened_date": "current_date"},
)

TRANSACTION = TableContract(
    name="bank_txn",
    schema=_fields(
        ("transaction_id", T.LongType()),
        ("account_id", T.LongType()),
        ("transaction_type", T.StringType()),
        ("amount", MONEY),
        ("transaction_date", T.DateType()),
        ("description", T.StringType()),
        ("loaded_at", T.TimestampNTZType()),
    ),
    not_null=("transaction_type", "amount"),
    defaults={"transaction_date": "current_date"},
)

BRANCH = TableContract(
    name="bank_branch",
    schema=_fields(
        ("branch_id", T.LongType()),
        ("branch_name", T.StringType()),
        ("branch_code", T.StringType()),
        ("city", T.StringType()),
        ("state", T.StringType()),
        ("country", T.StringType()),
    ),
    not_null=("branch_name",),
)

BRANCH_OPS = TableContract(
    name="branch_ops",
    schema=_fields(
        ("branch_id", T.LongType()),
        ("region", T.StringType()),
        ("manager_name", T.StringType()),
        ("last_audit_date", T.DateType()),
        ("is_active", T.StringType()),
    ),
    not_null=("region",),
    key=("branch_id",),
    max_lengths={"region": 50, "manager_name": 100, "is_active": 1},
    defaults={"is_active": "Y"},
)

BRANCH_OPS_FEED = TableContract(
    name="branch_ops_feed",
    schema=T.StructType(
        BRANCH_OPS.schema.fields
        + [
            T.StructField("change_type", T.StringType(), True),
            T.StructField("changed_at", T.TimestampNTZType(), True),
        ]
    ),
)

SOURCES: dict[str, TableContract] = {
    c.name: c for c in (CUSTOMER, ACCOUNT, TRANSACTION, BRANCH, BRANCH_OPS, BRANCH_OPS_FEED)
}

# The five sources the reports read, in the order the jobs list them.
REPORT_SOURCES = ("bank_customer", "bank_account", "bank_txn", "bank_branch", "branch_ops")

# References checked by source validation: (table, column) -> (table, column).
REFERENCES: dict[tuple[str, str], tuple[str, str]] = {
    ("bank_account", "customer_id"): ("bank_customer", "customer_id"),
    ("bank_account", "branch_id"): ("bank_branch", "branch_id"),
    ("bank_txn", "account_id"): ("bank_account", "account_id"),
    ("branch_ops", "branch_id"): ("bank_branch", "branch_id"),
}

# Report tables.
AML_TABLE = "AML_CUSTOMER_TRANSACTIONS"
SUMMARY_TABLE = "BRANCH_SUMMARY_REPORT"

SUMMARY_V1_COLUMNS = ("BRANCH_ID", "BRANCH_NAME", "TOTAL_TRANSACTIONS", "TOTAL_AMOUNT")

# Declared types of the published branch summary.
SUMMARY_TARGET_SCHEMA = T.StructType(
    [
        T.StructField("BRANCH_ID", T.LongType(), True),
        T.StructField("BRANCH_NAME", T.StringType(), True),
        T.StructField("TOTAL_TRANSACTIONS", T.LongType(), True),
        T.StructField("TOTAL_AMOUNT", T.DoubleType(), True),
        T.StructField("REGION", T.StringType(), True),
        T.StructField("LAST_AUDIT_DATE", T.StringType(), True),
    ]
)

# Declared properties of the published branch summary, as the target table
# declares them. Delta-only features are passed through as properties; on
# Parquet they are recorded on the table, not acted on.
SUMMARY_TABLE_PROPERTIES = {
    "delta.enableDeletionVectors": "true",
    "delta.feature.appendOnly": "supported",
    "delta.feature.deletionVectors": "supported",
    "delta.feature.invariants": "supported",
    "delta.minReaderVersion": "3",
    "delta.minWriterVersion": "7",
    "delta.parquet.compression.codec": "zstd",
}
SUMMARY_COMPRESSION = "zstd"
