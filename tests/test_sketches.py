"""Approximate monitoring checked against exact answers within the stated error."""

import bisect
from collections import defaultdict

import pytest

from bankreports.plans import reference_sql
from bankreports.plans import sketches as S
from bankreports.sources import read_sources
from tests.conftest import sf_dir
from tests.oracle import duck

DATA = ["odd", "sf0.01"]


def _sources(spark, data):
    return read_sources(spark, sf_dir(data), ("bank_txn", "bank_account"))


@pytest.mark.parametrize("data", DATA)
def test_distinct_customers_within_five_percent(spark, data):
    s = _sources(spark, data)
    got = {r.branch_id: r for r in S.approx_distinct_customers_per_branch(s["bank_txn"], s["bank_account"]).collect()}
    _, exact = duck(reference_sql("distinct_customers_per_branch"), sf_dir(data))
    assert set(got) == {b for b, _, _ in exact}
    for branch, n_rows, n_customers in exact:
        assert got[branch].n_rows == n_rows
        assert abs(got[branch].est_customers - n_customers) <= 0.05 * n_customers


@pytest.mark.parametrize("data", DATA)
def test_daily_active_accounts_within_two_percent(spark, data):
    s = _sources(spark, data)
    got = {r.transaction_date: r for r in S.approx_daily_active_accounts(s["bank_txn"]).collect()}
    _, exact = duck(reference_sql("daily_active_accounts"), sf_dir(data))
    assert len(got) == len(exact)
    for day, n_rows, n_day, n_30 in exact:
        r = got[day]
        assert r.n_rows == n_rows
        assert abs(r.est_accounts - n_day) <= 0.02 * n_day
        assert abs(r.est_accounts_30d - n_30) <= 0.02 * n_30


@pytest.mark.parametrize("data", DATA)
@pytest.mark.parametrize("share", [0.01, 0.001])
def test_heavy_hitters_hold_every_heavy_account(spark, data, share):
    s = _sources(spark, data)
    got = {r.account_id: r for r in S.heavy_hitter_accounts(s["bank_txn"], share).collect()}
    _, counts = duck(reference_sql("account_row_counts"), sf_dir(data))
    total = sum(n for _, n, _ in counts)
    for account, n, frac in counts:
        if n >= share * total:
            assert account in got
        if n < share * total / 2:
            assert account not in got
        if account in got:
            assert abs(got[account].est_rows - n) <= 0.02 * n
            assert abs(got[account].est_share - frac) <= 0.02 * frac


def test_heavy_hitters_find_a_hot_account(spark):
    # Made-up rows: one account holds a third of all transactions.
    rows = [(i, 7 if i % 3 == 0 else 1000 + i) for i in range(3000)]
    txn = spark.createDataFrame(rows, "transaction_id bigint, account_id bigint")
    got = S.heavy_hitter_accounts(txn).collect()
    assert [(r.account_id, r.est_rows) for r in got] == [(7, 1000.0)]


@pytest.mark.parametrize("data", DATA)
def test_quantiles_within_rank_error(spark, data):
    s = _sources(spark, data)
    got = S.approx_amount_quantiles(s["bank_txn"], s["bank_account"]).collect()
    _, pairs = duck(reference_sql("branch_amounts"), sf_dir(data))
    amounts = defaultdict(list)
    for branch, amount in pairs:
        amounts[branch].append(amount)
    assert {r.branch_id for r in got} == set(amounts)
    for r in got:
        xs = sorted(amounts[r.branch_id])
        n = len(xs)
        assert r.n_rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = bisect.bisect_left(xs, v) + 1, bisect.bisect_right(xs, v)
            assert lo <= hi, (r.branch_id, q, v)
            best = min(abs(k - q * n) for k in (lo, hi, min(max(round(q * n), lo), hi)))
            assert best <= 0.01 * n + 1, (r.branch_id, q, v)
