"""Quality checks and change-feed plans against reference SQL, with odd rows and at sf0.001."""

import re

import pytest

from bankreports.operators import versions as V
from bankreports.plans import quality as Qc
from bankreports.plans import reference_sql
from bankreports.sources import read_sources
from tests.conftest import sf_dir
from tests.oracle import assert_same

SOURCES = ("bank_customer", "bank_account", "bank_txn", "bank_branch", "branch_ops", "branch_ops_feed")

PLANS = {
    "check_not_null": lambda s: Qc.check_not_null(
        {k: s[k] for k in ("bank_customer", "bank_branch", "bank_txn", "branch_ops")}
    ),
    "check_primary_key": lambda s: Qc.check_primary_key(s["branch_ops"]),
    "check_lengths": lambda s: Qc.check_lengths(s["branch_ops"]),
    "source_profile": lambda s: Qc.source_profile(
        {k: s[k] for k in ("bank_customer", "bank_account", "bank_txn", "bank_branch", "branch_ops")}
    ),
    "duplicate_transaction_report": lambda s: Qc.duplicate_transaction_report(s["bank_txn"]),
    "quarantine_bad_transactions": lambda s: Qc.split_quarantine(s["bank_txn"], s["bank_account"])[1],
    "source_validation": lambda s: Qc.source_validation(
        {k: s[k] for k in ("bank_customer", "bank_account", "bank_txn", "bank_branch", "branch_ops")}
    ),
    "branch_ops_merge": lambda s: V.merge_change_feed(s["branch_ops"], s["branch_ops_feed"]),
    "branch_ops_history": lambda s: V.validity_intervals(s["branch_ops_feed"]),
}


@pytest.mark.parametrize("data", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_matches_reference_sql(spark, name, data):
    d = sf_dir(data)
    s = read_sources(spark, d, SOURCES)
    assert_same(PLANS[name](s), reference_sql(name), d)


def test_clean_and_quarantine_partition_the_input(spark):
    s = read_sources(spark, sf_dir("odd"), SOURCES)
    clean, bad = Qc.split_quarantine(s["bank_txn"], s["bank_account"])
    assert clean.count() + bad.count() == s["bank_txn"].count()
    assert clean.columns == s["bank_txn"].columns


def test_profile_compares_the_values_of_one_column_at_a_time(spark):
    rows = spark.range(6).selectExpr("id", "id % 2 AS odd", "IF(id < 3, NULL, 'x') AS note")
    found = Qc.profile_table(rows, "made_up")
    assert {r.column_name: r.n_distinct for r in found.collect()} == {"id": 6, "odd": 2, "note": 1}
    keys = set(re.findall(r"HashAggregate\(keys=\[([^\]]+)\]", found._jdf.queryExecution().executedPlan().toString()))
    assert keys and not any("," in k for k in keys)
