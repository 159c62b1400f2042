"""The two regulatory reports and the steps they are built from.

* The AML extract pairs every transaction with its account and the account's
  owner. Nothing is deduplicated or filtered: repeated source rows repeat
  output rows and rows with a NULL or unknown key drop out of the inner joins.
* The branch summary counts joined transaction rows and sums their amounts per
  branch id and name (first version). The second version enriches each
  summary row, after aggregation, with the region and last audit date of its
  branch's details rows, set only where the branch is flagged exactly 'Y'.

The summary is computed by eager aggregation: transactions are totalled per
account first, the totals are joined to accounts and branches, and totalled
again per branch. A repeated account or branch row multiplies the totals
exactly as the row-level join would, and the expensive join runs over one row
per account instead of one row per transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankreports.contracts import MONEY_SUM, SUMMARY_TARGET_SCHEMA
from bankreports.functions import is_active
from bankreports.operators.joins import per_account_totals


def join_customer_account(customer: DataFrame, account: DataFrame) -> DataFrame:
    """Each account row with every customer row of its owner (inner join)."""
    owners = customer.select("customer_id", "name")
    accounts = account.select("account_id", "customer_id")
    return accounts.join(owners, "customer_id", "inner")


def aml_customer_transactions(customer: DataFrame, account: DataFrame, txn: DataFrame) -> DataFrame:
    """AML extract: every transaction with its account and owning customer.

    Customers and accounts are joined first, so the transaction table is
    joined once; a hot account is split across tasks by adaptive skew-join
    handling, since the output is as large as the transaction table.
    """
    owned = join_customer_account(customer, account)
    facts = txn.select("transaction_id", "account_id", "amount", "transaction_type", "transaction_date")
    joined = facts.join(owned, "account_id", "inner")
    return joined.select(
        F.col("customer_id").alias("CUSTOMER_ID"),
        F.col("name").alias("NAME"),
        F.col("account_id").alias("ACCOUNT_ID"),
        F.col("transaction_id").alias("TRANSACTION_ID"),
        F.col("amount").alias("AMOUNT"),
        F.col("transaction_type").alias("TRANSACTION_TYPE"),
        F.col("transaction_date").alias("TRANSACTION_DATE"),
    )


def account_branch_totals(txn: DataFrame, account: DataFrame, *keys: str) -> DataFrame:
    """Per-account transaction totals attributed to each account row's branch.

    One row per (account row, ``keys`` group): ``branch_id``, ``keys``,
    ``n_rows``, ``amount``. Repeated account rows repeat their totals, which is
    what the row-level join of transactions to accounts would count.
    """
    return _of_branches(per_account_totals(txn, *keys), account)


def _of_branches(per_account: DataFrame, account: DataFrame) -> DataFrame:
    accounts = account.select("account_id", "branch_id").where(F.col("account_id").isNotNull())
    return per_account.join(accounts, "account_id", "inner")


def branch_summary(txn: DataFrame, account: DataFrame, branch: DataFrame) -> DataFrame:
    """First-version branch summary: joined-row count and gross amount per branch.

    One row per distinct (BRANCH_ID, BRANCH_NAME) among transaction-account-
    branch joined rows. Branch names are taken as stored; a NULL name forms its
    own group. Branches without joined rows have no row.
    """
    return summarise_accounts(per_account_totals(txn), account, branch)


def summarise_accounts(per_account: DataFrame, account: DataFrame, branch: DataFrame) -> DataFrame:
    """The first-version summary from transaction totals per account (``account_id``, ``n_rows``, ``amount``)."""
    totals = _of_branches(per_account, account).where(F.col("branch_id").isNotNull())
    branches = branch.select("branch_id", "branch_name")
    joined = totals.join(branches, "branch_id", "inner")
    return joined.groupBy("branch_id", "branch_name").agg(
        F.sum("n_rows").alias("TOTAL_TRANSACTIONS"),
        F.sum("amount").cast(MONEY_SUM).alias("TOTAL_AMOUNT"),
    ).select(
        F.col("branch_id").alias("BRANCH_ID"),
        F.col("branch_name").alias("BRANCH_NAME"),
        "TOTAL_TRANSACTIONS",
        "TOTAL_AMOUNT",
    )


def enrich_with_details(summary: DataFrame, details: DataFrame, how: str = "left") -> DataFrame:
    """Add REGION and LAST_AUDIT_DATE of each branch's details rows.

    Runs after aggregation, so details never change the totals. Each summary
    row pairs with every details row of its branch; ``how="left"`` keeps
    branches without details (with NULLs), ``how="inner"`` drops them. The two
    columns carry the details' values only where ``is_active`` is exactly 'Y'.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    ops = (
        details.select(
            F.col("branch_id").alias("BRANCH_ID"), "region", "last_audit_date", "is_active"
        )
    )
    joined = summary.join(ops, "BRANCH_ID", how)
    active = is_active("is_active")
    return joined.select(
        "BRANCH_ID",
        "BRANCH_NAME",
        "TOTAL_TRANSACTIONS",
        "TOTAL_AMOUNT",
        F.when(active, F.col("region")).alias("REGION"),
        F.when(active, F.col("last_audit_date")).alias("LAST_AUDIT_DATE"),
    )


def branch_summary_enriched(
    txn: DataFrame, account: DataFrame, branch: DataFrame, details: DataFrame, how: str = "left"
) -> DataFrame:
    """Second-version branch summary: first-version rows plus active-branch details."""
    return enrich_with_details(branch_summary(txn, account, branch), details, how)


def conform_summary(summary: DataFrame) -> DataFrame:
    """Convert the enriched summary to the published column types.

    The exact decimal total becomes a double once, here, and the audit date
    becomes 'YYYY-MM-DD' text. A missing column raises; ANSI casts raise on a
    value that cannot be converted instead of yielding NULL.
    """
    missing = [f.name for f in SUMMARY_TARGET_SCHEMA.fields if f.name not in summary.columns]
    if missing:
        raise ValueError(f"summary lacks columns {missing}")
    out = []
    for f in SUMMARY_TARGET_SCHEMA.fields:
        c = F.col(f.name)
        if f.name == "LAST_AUDIT_DATE":
            c = F.date_format(c.cast("date"), "yyyy-MM-dd")
        out.append(c.cast(f.dataType).alias(f.name))
    return summary.select(*out)


# Reference SQL of the reports over the source tables, used to test them.
AML_CUSTOMER_TRANSACTIONS_SQL = """
SELECT c.customer_id AS CUSTOMER_ID, c.name AS NAME, t.account_id AS ACCOUNT_ID,
       t.transaction_id AS TRANSACTION_ID, t.amount AS AMOUNT,
       t.transaction_type AS TRANSACTION_TYPE, t.transaction_date AS TRANSACTION_DATE
FROM bank_txn t
JOIN bank_account a ON t.account_id = a.account_id
JOIN bank_customer c ON a.customer_id = c.customer_id
"""

BRANCH_SUMMARY_SQL = """
SELECT b.branch_id AS BRANCH_ID, b.branch_name AS BRANCH_NAME,
       count(*) AS TOTAL_TRANSACTIONS, CAST(sum(t.amount) AS DECIMAL(25,2)) AS TOTAL_AMOUNT
FROM bank_txn t
JOIN bank_account a ON t.account_id = a.account_id
JOIN bank_branch b ON a.branch_id = b.branch_id
GROUP BY b.branch_id, b.branch_name
"""

BRANCH_SUMMARY_ENRICHED_SQL = f"""
SELECT s.*,
       CASE WHEN d.is_active = 'Y' THEN d.region END AS REGION,
       CASE WHEN d.is_active = 'Y' THEN d.last_audit_date END AS LAST_AUDIT_DATE
FROM ({BRANCH_SUMMARY_SQL}) s
LEFT JOIN branch_ops d ON s.BRANCH_ID = d.branch_id
"""

BRANCH_SUMMARY_INNER_DETAILS_SQL = f"""
SELECT s.*,
       CASE WHEN d.is_active = 'Y' THEN d.region END AS REGION,
       CASE WHEN d.is_active = 'Y' THEN d.last_audit_date END AS LAST_AUDIT_DATE
FROM ({BRANCH_SUMMARY_SQL}) s
JOIN branch_ops d ON s.BRANCH_ID = d.branch_id
"""

CONFORMED_SUMMARY_SQL = f"""
SELECT CAST(BRANCH_ID AS BIGINT) AS BRANCH_ID, BRANCH_NAME,
       CAST(TOTAL_TRANSACTIONS AS BIGINT) AS TOTAL_TRANSACTIONS,
       CAST(TOTAL_AMOUNT AS DOUBLE) AS TOTAL_AMOUNT, REGION,
       strftime(LAST_AUDIT_DATE, '%Y-%m-%d') AS LAST_AUDIT_DATE
FROM ({BRANCH_SUMMARY_ENRICHED_SQL}) e
"""
