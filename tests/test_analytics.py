"""Analytics plans against reference SQL on two data sets, one with odd rows."""

import pytest

from bankreports.plans import analytics as A
from bankreports.plans.reports import branch_summary_enriched
from bankreports.sources import read_sources
from tests.conftest import sf_dir

SOURCES = ("bank_customer", "bank_account", "bank_txn", "bank_branch", "branch_ops")


def _enriched(s):
    return branch_summary_enriched(s["bank_txn"], s["bank_account"], s["bank_branch"], s["branch_ops"])


PLANS = {
    "large_transactions": lambda s: A.large_transactions(s["bank_txn"], s["bank_account"]),
    "structuring_candidates": lambda s: A.structuring_candidates(s["bank_txn"]),
    "rapid_in_out": lambda s: A.rapid_in_out(s["bank_txn"]),
    "dormant_reactivation": lambda s: A.dormant_reactivation(s["bank_txn"]),
    "high_velocity_days": lambda s: A.high_velocity_days(s["bank_txn"]),
    "round_amount_accounts": lambda s: A.round_amount_accounts(s["bank_txn"]),
    "amount_outliers": lambda s: A.amount_outliers(s["bank_txn"]),
    "description_search": lambda s: A.description_search(s["bank_txn"]),
    "new_customer_first_activity": lambda s: A.new_customer_first_activity(
        s["bank_customer"], s["bank_account"], s["bank_txn"]
    ),
    "customers_multi_branch": lambda s: A.customers_multi_branch(s["bank_account"]),
    "account_type_mix": lambda s: A.account_type_mix(s["bank_account"]),
    "customer_profile": lambda s: A.customer_profile(s["bank_customer"], s["bank_account"], s["bank_txn"]),
    "monthly_customer_activity": lambda s: A.monthly_customer_activity(
        s["bank_customer"], s["bank_account"], s["bank_txn"]
    ),
    "top_customers_per_branch": lambda s: A.top_customers_per_branch(
        s["bank_customer"], s["bank_account"], s["bank_txn"]
    ),
    "branch_summary_by_region": lambda s: A.branch_summary_by_region(_enriched(s)),
    "branch_flow_by_type": lambda s: A.branch_flow_by_type(s["bank_txn"], s["bank_account"]),
    "daily_branch_activity": lambda s: A.daily_branch_activity(s["bank_txn"], s["bank_account"], s["bank_branch"]),
    "branch_month_over_month": lambda s: A.branch_month_over_month(s["bank_txn"], s["bank_account"]),
    "account_running_flow": lambda s: A.account_running_flow(s["bank_txn"]),
    "branch_rank_in_region": lambda s: A.branch_rank_in_region(_enriched(s)),
    "region_branch_rollup": lambda s: A.region_branch_rollup(_enriched(s)),
    "monthly_type_pivot": lambda s: A.monthly_type_pivot(s["bank_txn"]),
    "inactive_branch_activity": lambda s: A.inactive_branch_activity(
        s["bank_txn"], s["bank_account"], s["branch_ops"]
    ),
    "overdue_branch_audits": lambda s: A.overdue_branch_audits(s["branch_ops"]),
    "branches_without_activity": lambda s: A.branches_without_activity(
        s["bank_branch"], s["bank_account"], s["bank_txn"]
    ),
}


def test_monthly_activity_counts_accounts_without_a_distinct_aggregate(spark):
    s = read_sources(spark, sf_dir("sf0.001"))
    found = A.monthly_customer_activity(s["bank_customer"], s["bank_account"], s["bank_txn"])
    assert "distinct" not in found._jdf.queryExecution().executedPlan().toString()
