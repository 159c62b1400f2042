"""Review sample: per-branch counts, eligibility, no repeats, reproducibility and uniformity."""

from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from bankreports.plans import analytics as A
from bankreports.plans import reference_sql
from bankreports.sources import read_sources
from tests.conftest import sf_dir
from tests.oracle import duck


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_sample_counts_and_eligibility(spark, data):
    s = read_sources(spark, sf_dir(data), ("bank_txn", "bank_account"))
    _, eligible = duck(reference_sql("review_eligible"), sf_dir(data))
    by_id = {r[0]: r for r in eligible}
    per_branch = Counter(r[1] for r in eligible)
    got = [tuple(r) for r in A.review_sample_per_branch(s["bank_txn"], s["bank_account"], k=5, seed=7).collect()]
    assert len({r[0] for r in got}) == len(got)
    assert all(by_id[r[0]] == r for r in got)
    assert Counter(r[1] for r in got) == {b: min(5, n) for b, n in per_branch.items()}
    again = A.review_sample_per_branch(s["bank_txn"].repartition(3), s["bank_account"], k=5, seed=7).collect()
    assert sorted(got) == sorted(map(tuple, again))


def test_sample_is_uniform_over_seeds(spark):
    # Made-up accounts: branch 1 holds 10 transactions, branch 2 holds 2.
    txn = spark.createDataFrame(
        [(i, 100 if i < 10 else 200, "DEPOSIT", None, None, None, None) for i in range(12)],
        "transaction_id bigint, account_id bigint, transaction_type string, amount decimal(15,2), "
        "transaction_date date, description string, loaded_at timestamp_ntz",
    )
    account = spark.createDataFrame([(100, 1), (200, 2)], "account_id bigint, branch_id bigint")
    seeds = 100
    draws = reduce(DataFrame.unionByName, [A.review_sample_per_branch(txn, account, k=3, seed=s) for s in range(seeds)])
    seen = Counter(r.transaction_id for r in draws.collect())
    for i in range(10):
        assert abs(seen[i] / seeds - 0.3) < 0.15
    assert seen[10] == seen[11] == seeds
