"""Customer records linked into clusters and entities by shared normalised values, and reports per person.

Both kinds of groups turn each customer row into normalised keys, link customers that
share a key with :func:`bankreports.operators.components.key_edges` (linear
in the rows, whatever a key's popularity) and label the connected groups with
:func:`bankreports.operators.components.connected_components`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankreports.contracts import MONEY_TOTAL
from bankreports.functions import exact_sum, nfkc_name, norm_address, norm_email, norm_phone, norm_type
from bankreports.operators.components import connected_components, key_edges, with_sizes
from bankreports.operators.versions import current_versions
from bankreports.plans.analytics import REPORTING_THRESHOLD, mentioning


def _holdings(customer: DataFrame, keys: dict[str, F.Column]) -> DataFrame:
    """One row per (customer_id, tagged key) with a non-NULL key."""
    tagged = [F.when(v.isNotNull(), F.concat(F.lit(f"{k}:"), v)) for k, v in keys.items()]
    return (
        customer.where(F.col("customer_id").isNotNull())
        .select("customer_id", F.explode(F.array(*tagged)).alias("key"))
        .where(F.col("key").isNotNull())
        .distinct()
    )


def shared_contact_clusters(spark: SparkSession, customer: DataFrame) -> DataFrame:
    """Customers linked, directly or through others, by a shared email, phone or address.

    One row per customer in a cluster of two or more ids: ``cluster_id`` (the
    smallest id) and ``cluster_size``.
    """
    held = _holdings(customer, {"e": norm_email("email"), "p": norm_phone("phone"), "a": norm_address("address")})
    labels = with_sizes(connected_components(spark, key_edges(held, "customer_id", "key")))
    return labels.where(F.col("size") >= 2).select(
        F.col("node").alias("customer_id"), F.col("component").alias("cluster_id"), F.col("size").alias("cluster_size")
    )


def customer_entity_resolution(spark: SparkSession, customer: DataFrame) -> DataFrame:
    """Every distinct customer id with its entity: records sharing a name and an email or phone.

    A match needs one row of each customer with the same normalised name and
    the same normalised email or phone, so the keys are (name, email) and
    (name, phone) pairs. Customers without a match are entities of one.
    """
    name = nfkc_name("name")
    sep = F.lit("\u0000")
    held = _holdings(
        customer,
        {
            "ne": F.when(name.isNotNull(), F.concat(name, sep, norm_email("email"))),
            "np": F.when(name.isNotNull(), F.concat(name, sep, norm_phone("phone"))),
        },
    )
    nodes = customer.where(F.col("customer_id").isNotNull()).select(F.col("customer_id").alias("node"))
    labels = with_sizes(connected_components(spark, key_edges(held, "customer_id", "key"), nodes))
    return labels.select(
        F.col("node").alias("customer_id"), F.col("component").alias("entity_id"), F.col("size").alias("entity_size")
    )


def daily_cash_report(
    spark: SparkSession, customer: DataFrame, account: DataFrame, txn: DataFrame, threshold: str = REPORTING_THRESHOLD
) -> DataFrame:
    """Persons whose cash deposits (``IN``) or withdrawals (``OUT``) of one day reach ``threshold`` over all their accounts and customer ids.

    A person is an entity of :func:`customer_entity_resolution`; a customer id without a customer row is a person of
    its own. A transaction counts once for every person who owns its account, however many of the account's rows
    or the person's ids say so. Cash is summed per account and day before it meets the owners.
    """
    people = customer_entity_resolution(spark, customer).select("customer_id", "entity_id")
    held = account.where("account_id IS NOT NULL AND customer_id IS NOT NULL").select("account_id", "customer_id").distinct()
    owners = held.join(people, "customer_id", "left").select("account_id", F.coalesce("entity_id", "customer_id").alias("entity_id")).distinct()

    direction = F.create_map(F.lit("DEPOSIT"), F.lit("IN"), F.lit("WITHDRAWAL"), F.lit("OUT"))[norm_type("transaction_type")]
    cash = mentioning(current_versions(txn).where("account_id IS NOT NULL AND transaction_date IS NOT NULL AND amount > 0"), "cash")
    per_account = (
        cash.select("account_id", "transaction_date", direction.alias("direction"), "amount")
        .where("direction IS NOT NULL")
        .groupBy("account_id", "transaction_date", "direction")
        .agg(F.count(F.lit(1)).alias("n_txn"), F.sum("amount").alias("amount"))
    )
    return (
        per_account.join(owners, "account_id")
        .groupBy("entity_id", "transaction_date", "direction")
        .agg(F.sum("n_txn").alias("n_txn"), F.count(F.lit(1)).alias("n_accounts"), exact_sum("amount").alias("amount"))
        .where(F.col("amount") >= F.lit(threshold).cast(MONEY_TOTAL))
    )
