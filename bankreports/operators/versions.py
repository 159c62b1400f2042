"""Current versions of re-delivered records.

Transactions can be delivered more than once: exact re-deliveries and
corrected versions share a transaction id. The *current* version of an id is
its row with the greatest ``loaded_at``; ties go to the greatest amount, then
type, date, description and account, NULL lowest. After those tie-breakers,
still-tied rows are identical, so the result is deterministic.

That is a single ``groupBy(transaction_id)`` with a ``max`` of a struct whose
field order is the tie-break order. Spark compares structs
field by field with NULL lowest, which is exactly the rule above, and the
partial aggregation collapses re-deliveries before the shuffle. No window sort
over the whole table is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankreports.contracts import TRANSACTION

# Tie-break order of the transaction columns after the version timestamp.
TIE_BREAK = ("amount", "transaction_type", "transaction_date", "description", "account_id")


def current_versions(txn: DataFrame) -> DataFrame:
    """One row per transaction id: its latest delivered version, columns unchanged."""
    picked = txn.groupBy("transaction_id").agg(F.max(F.struct("loaded_at", *TIE_BREAK)).alias("v"))
    return picked.select("transaction_id", *[F.col(f"v.{c}").alias(c) for c in ("loaded_at",) + TIE_BREAK]).select(
        *TRANSACTION.columns
    )


# --------------------------------------------------------------------------
# Branch details change feed
# --------------------------------------------------------------------------

DETAIL_COLUMNS = ("region", "manager_name", "last_audit_date", "is_active")


def _type_rank(order: tuple[str, ...]) -> Column:
    """Position of ``change_type`` in ``order`` (I, U, D records)."""
    rank = F.lit(None).cast("int")
    for i, t in enumerate(order):
        rank = F.when(F.col("change_type") == F.lit(t), F.lit(i)).otherwise(rank)
    return rank


def latest_changes(feed: DataFrame) -> DataFrame:
    """The winning change record of every branch in the feed.

    Greatest ``changed_at`` wins; on ties a delete beats an update beats an
    insert, then the greatest details (NULL lowest). One ``groupBy`` with a
    ``max`` of a struct in that order: exact repeats cannot change a maximum,
    so they count once without a separate de-duplication.
    """
    order = F.struct(
        F.col("changed_at"),
        _type_rank(("I", "U", "D")).alias("type_rank"),
        *[F.col(c) for c in DETAIL_COLUMNS],
        F.col("change_type"),
    )
    best = feed.groupBy("branch_id").agg(F.max(order).alias("r"))
    return best.select(
        "branch_id",
        *[F.col(f"r.{c}").alias(c) for c in DETAIL_COLUMNS],
        F.col("r.change_type").alias("change_type"),
        F.col("r.changed_at").alias("changed_at"),
    )


def merge_change_feed(details: DataFrame, feed: DataFrame) -> DataFrame:
    """Current details after applying the change feed.

    Branches without feed records keep their stored rows (repeats included);
    the others get their latest record's details, or no row if it deletes the
    branch. The result depends only on the set of feed records, so replaying
    the feed or applying it in another order gives the same table.
    """
    latest = latest_changes(feed)
    untouched = details.join(latest.select("branch_id"), "branch_id", "left_anti")
    changed = latest.where(F.col("change_type") != F.lit("D")).select("branch_id", *DETAIL_COLUMNS)
    return untouched.select("branch_id", *DETAIL_COLUMNS).unionByName(changed)


def change_history(feed: DataFrame) -> DataFrame:
    """Every distinct feed record with the time the next record of its branch starts.

    Records of a branch are ordered by ``changed_at``, then insert, update,
    delete, then details ascending with NULL first; ``next_change`` is the
    ``changed_at`` of the following record (NULL for the last). Exact repeats
    count once. The window is partitioned by branch and holds only that
    branch's change records.
    """
    distinct = feed.select("branch_id", *DETAIL_COLUMNS, "change_type", "changed_at").distinct()
    w = Window.partitionBy("branch_id").orderBy(
        F.col("changed_at").asc(),
        _type_rank(("I", "U", "D")).asc(),
        *[F.col(c).asc_nulls_first() for c in DETAIL_COLUMNS],
    )
    return distinct.withColumn("next_change", F.lead("changed_at").over(w))


def validity_intervals(feed: DataFrame) -> DataFrame:
    """Validity intervals of each branch's details: one row per insert or update.

    ``valid_to`` is when the next record (of any type) takes over; a delete
    ends an interval and opens none. Intervals of a branch never overlap.
    """
    hist = change_history(feed)
    return hist.where(F.col("change_type").isin("I", "U")).select(
        "branch_id",
        *DETAIL_COLUMNS,
        "change_type",
        F.col("changed_at").alias("valid_from"),
        F.col("next_change").alias("valid_to"),
        F.col("next_change").isNull().alias("is_current"),
    )


def multiset_diff(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Rows whose count differs between two tables with the same columns.

    ``side`` is 'missing' when ``expected`` holds the row more often, 'extra'
    when ``actual`` does; ``n_rows`` is the difference. Rows compare on all
    columns with NULL equal to NULL. One shuffle: both sides are tagged +1 /
    -1 and summed per distinct row, partially on the map side.
    """
    cols = actual.columns
    tagged = actual.select(*cols, F.lit(-1).alias("d")).unionByName(
        expected.select(*cols, F.lit(1).alias("d"))
    )
    diff = tagged.groupBy(*cols).agg(F.sum("d").alias("d")).where(F.col("d") != 0)
    return diff.select(
        F.when(F.col("d") > 0, F.lit("missing")).otherwise(F.lit("extra")).alias("side"),
        *cols,
        F.abs(F.col("d")).cast("bigint").alias("n_rows"),
    )
