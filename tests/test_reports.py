"""The reports on small hand-built tables: golden scenarios and edge cases.

Every case starts from a two-branch sample and changes one thing. Tables come
in two typings: the declared source types (bigint ids, decimal money, dates)
and the types Spark infers from plain Python values (bigint ids, double money,
text dates), as a caller building rows by hand would get.
"""

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bankreports.contracts import ACCOUNT, BRANCH, BRANCH_OPS, CUSTOMER, TRANSACTION
from bankreports.plans import quality, reconcile, reports

# Values of the sample: customers, branches, accounts, transactions, details.
CUSTOMERS = [(1, "Alice"), (2, "Bob")]
BRANCHES = [(100, "Central"), (200, "West")]
ACCOUNTS = [(1000, 1, 100), (1001, 2, 200)]
TXNS = [
    (5001, 1000, "DEPOSIT", "1000.00", "2023-02-01"),
    (5002, 1001, "WITHDRAWAL", "2000.00", "2023-02-02"),
]
DETAILS = [
    (100, "North Region", "2023-01-10", "Y"),
    (200, "West Region", "2023-01-12", "N"),
]


def _date(v):
    return None if v is None else dt.date.fromisoformat(v)


def _money(v):
    return None if v is None else Decimal(v)


class Declared:
    """Tables in the declared source types, unused columns NULL."""

    @staticmethod
    def tables(spark, customers, branches, accounts, txns, details):
        def make(contract, rows):
            width = len(contract.columns)
            return spark.createDataFrame([r + (None,) * (width - len(r)) for r in rows], contract.schema)

        return dict(
            bank_customer=make(CUSTOMER, customers),
            bank_branch=make(BRANCH, branches),
            bank_account=make(ACCOUNT, accounts),
            bank_txn=make(TRANSACTION, [(i, a, t, _money(m), _date(d)) for i, a, t, m, d in txns]),
            branch_ops=make(BRANCH_OPS, [(b, r, None, _date(d), f) for b, r, d, f in details]),
        )


class Inferred:
    """Tables with only the used columns, typed by Spark from Python values."""

    @staticmethod
    def tables(spark, customers, branches, accounts, txns, details):
        def make(names, rows, schema_hint):
            if rows:
                return spark.createDataFrame(rows, names)
            return spark.createDataFrame([], schema_hint)

        return dict(
            bank_customer=make(["CUSTOMER_ID", "NAME"], customers, "CUSTOMER_ID bigint, NAME string"),
            bank_branch=make(["BRANCH_ID", "BRANCH_NAME"], branches, "BRANCH_ID bigint, BRANCH_NAME string"),
            bank_account=make(
                ["ACCOUNT_ID", "CUSTOMER_ID", "BRANCH_ID"], accounts,
                "ACCOUNT_ID bigint, CUSTOMER_ID bigint, BRANCH_ID bigint",
            ),
            bank_txn=make(
                ["TRANSACTION_ID", "ACCOUNT_ID", "TRANSACTION_TYPE", "AMOUNT", "TRANSACTION_DATE"],
                [(i, a, t, None if m is None else float(m), d) for i, a, t, m, d in txns],
                "TRANSACTION_ID bigint, ACCOUNT_ID bigint, TRANSACTION_TYPE string, AMOUNT double, "
                "TRANSACTION_DATE string",
            ),
            branch_ops=make(
                ["BRANCH_ID", "REGION", "LAST_AUDIT_DATE", "IS_ACTIVE"], details,
                "BRANCH_ID bigint, REGION string, LAST_AUDIT_DATE string, IS_ACTIVE string",
            ),
        )


TYPINGS = [Declared, Inferred]


def _sample(**changes):
    data = dict(customers=CUSTOMERS, branches=BRANCHES, accounts=ACCOUNTS, txns=TXNS, details=DETAILS)
    data.update(changes)
    return data


def _summary(spark, typing, how="left", **changes):
    t = typing.tables(spark, **_sample(**changes))
    enriched = reports.branch_summary_enriched(t["bank_txn"], t["bank_account"], t["bank_branch"], t["branch_ops"], how)
    return sorted(
        (tuple(r) for r in reports.conform_summary(enriched).collect()),
        key=lambda r: (r[0], r[4] is None, r[4] or ""),
    )


def _aml(spark, typing, **changes):
    t = typing.tables(spark, **_sample(**changes))
    rows = reports.aml_customer_transactions(t["bank_customer"], t["bank_account"], t["bank_txn"]).collect()
    return sorted((r.CUSTOMER_ID, r.NAME, r.ACCOUNT_ID, r.TRANSACTION_ID, float(r.AMOUNT)) for r in rows)


SAMPLE_SUMMARY = [
    (100, "Central", 1, 1000.0, "North Region", "2023-01-10"),
    (200, "West", 1, 2000.0, None, None),
]
SAMPLE_AML = [(1, "Alice", 1000, 5001, 1000.0), (2, "Bob", 1001, 5002, 2000.0)]


@pytest.mark.parametrize("typing", TYPINGS)
def test_golden_insert_and_update_scenarios(spark, typing):
    insert = _summary(
        spark, typing, customers=[], branches=[(300, "South")], accounts=[(2000, 3, 300)],
        txns=[(6001, 2000, "DEPOSIT", "3000.00", "2023-03-01")],
        details=[(300, "South Region", "2023-03-10", "Y")],
    )
    assert insert == [(300, "South", 1, 3000.0, "South Region", "2023-03-10")]
    update = _summary(
        spark, typing, customers=[], branches=[(100, "Central")], accounts=[(1000, 1, 100)],
        txns=[(7001, 1000, "DEPOSIT", "500.00", "2023-04-01")],
        details=[(100, "North Region", "2023-05-10", "Y")],
    )
    assert update == [(100, "Central", 1, 500.0, "North Region", "2023-05-10")]


@pytest.mark.parametrize("typing", TYPINGS)
def test_sample_reports(spark, typing):
    assert _summary(spark, typing) == SAMPLE_SUMMARY
    assert _aml(spark, typing) == SAMPLE_AML


@pytest.mark.parametrize("typing", TYPINGS)
@pytest.mark.parametrize("account", [None, 9999])
def test_transaction_without_account_reaches_neither_report(spark, typing, account):
    txns = TXNS + [(5003, account, "DEPOSIT", "70.00", "2023-02-03")]
    assert _summary(spark, typing, txns=txns) == SAMPLE_SUMMARY
    assert _aml(spark, typing, txns=txns) == SAMPLE_AML
    t = typing.tables(spark, **_sample(txns=txns))
    extract = reports.aml_customer_transactions(t["bank_customer"], t["bank_account"], t["bank_txn"])
    got = {r.bucket: (r.n_rows, float(r.amount)) for r in reconcile.reconcile_aml_extract(
        t["bank_txn"], t["bank_account"], t["bank_customer"], extract).collect()}
    assert got["no_account"] == (1, 70.0)
    assert got["unexplained"] == (0, 0.0)


@pytest.mark.parametrize("typing", TYPINGS)
def test_missing_customer_or_branch_affects_one_report_only(spark, typing):
    assert _aml(spark, typing, customers=CUSTOMERS[:1]) == SAMPLE_AML[:1]
    assert _summary(spark, typing, customers=CUSTOMERS[:1]) == SAMPLE_SUMMARY
    assert _summary(spark, typing, branches=BRANCHES[:1]) == SAMPLE_SUMMARY[:1]
    assert _aml(spark, typing, branches=BRANCHES[:1]) == SAMPLE_AML


@pytest.mark.parametrize("typing", TYPINGS)
def test_branch_without_accounts_has_no_row(spark, typing):
    assert _summary(spark, typing, branches=BRANCHES + [(300, "South")]) == SAMPLE_SUMMARY


@pytest.mark.parametrize("typing", TYPINGS)
def test_withdrawals_add_to_gross_amount(spark, typing):
    txns = TXNS + [(5003, 1000, "WITHDRAWAL", "250.00", "2023-02-03")]
    assert _summary(spark, typing, txns=txns)[0] == (100, "Central", 2, 1250.0, "North Region", "2023-01-10")


@pytest.mark.parametrize("typing", TYPINGS)
def test_null_amount_is_counted_not_summed(spark, typing):
    txns = [(5001, 1000, "DEPOSIT", None, "2023-02-01"), TXNS[1]]
    assert _summary(spark, typing, txns=txns)[0] == (100, "Central", 1, None, "North Region", "2023-01-10")
    t = typing.tables(spark, **_sample(txns=txns))
    got = {r.column_name.lower(): r.violations for r in quality.not_null_violations(t["bank_txn"], "bank_txn").collect()}
    assert got["amount"] == 1 and got["transaction_type"] == 0


@pytest.mark.parametrize("typing", TYPINGS)
def test_repeated_account_or_branch_row_inflates_totals(spark, typing):
    doubled = (100, "Central", 2, 2000.0, "North Region", "2023-01-10")
    assert _summary(spark, typing, accounts=ACCOUNTS + [ACCOUNTS[0]])[0] == doubled
    assert _summary(spark, typing, branches=BRANCHES + [BRANCHES[0]])[0] == doubled


@pytest.mark.parametrize("typing", TYPINGS)
def test_repeated_details_row_repeats_the_report_row(spark, typing):
    details = DETAILS + [DETAILS[0]]
    assert _summary(spark, typing, details=details) == [SAMPLE_SUMMARY[0]] * 2 + [SAMPLE_SUMMARY[1]]
    t = typing.tables(spark, **_sample(details=details))
    keys = [(r[0], r.n_rows) for r in quality.check_primary_key(t["branch_ops"], (t["branch_ops"].columns[0],)).collect()]
    assert keys == [(100, 2)]


@pytest.mark.parametrize("typing", TYPINGS)
@pytest.mark.parametrize("flag", ["N", "y", "", " Y", None])
def test_only_exact_y_is_active(spark, typing, flag):
    details = [(100, "North Region", "2023-01-10", flag), DETAILS[1]]
    assert _summary(spark, typing, details=details) == [(100, "Central", 1, 1000.0, None, None), SAMPLE_SUMMARY[1]]


@pytest.mark.parametrize("typing", TYPINGS)
def test_missing_details_row_left_keeps_inner_drops(spark, typing):
    details = DETAILS[1:]
    assert _summary(spark, typing, details=details) == [(100, "Central", 1, 1000.0, None, None), SAMPLE_SUMMARY[1]]
    assert _summary(spark, typing, how="inner", details=details) == [SAMPLE_SUMMARY[1]]


@pytest.mark.parametrize("typing", TYPINGS)
def test_empty_transactions_give_empty_reports_with_full_schema(spark, typing):
    t = typing.tables(spark, **_sample(txns=[]))
    summary = reports.conform_summary(
        reports.branch_summary_enriched(t["bank_txn"], t["bank_account"], t["bank_branch"], t["branch_ops"])
    )
    extract = reports.aml_customer_transactions(t["bank_customer"], t["bank_account"], t["bank_txn"])
    assert summary.count() == 0 and extract.count() == 0
    assert summary.columns == ["BRANCH_ID", "BRANCH_NAME", "TOTAL_TRANSACTIONS", "TOTAL_AMOUNT", "REGION", "LAST_AUDIT_DATE"]
    assert extract.columns == [
        "CUSTOMER_ID", "NAME", "ACCOUNT_ID", "TRANSACTION_ID", "AMOUNT", "TRANSACTION_TYPE", "TRANSACTION_DATE"
    ]


def test_region_length_limit_is_inclusive(spark):
    def region_violations(region):
        t = Declared.tables(spark, **_sample(details=[(100, region, "2023-01-10", "Y")]))
        got = {r.column_name: r.violations for r in quality.check_lengths(t["branch_ops"]).collect()}
        return got["region"]

    assert region_violations("R" * 50) == 0
    assert region_violations("R" * 51) == 1


# Random small sources: ids from narrow ranges so that keys repeat, go missing
# and collide, with NULLs, non-'Y' flags and NULL amounts mixed in.
_ids = st.one_of(st.none(), st.integers(1, 4))
_sources = st.fixed_dictionaries(
    dict(
        customers=st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["Ann", "Ben", None])), max_size=5),
        branches=st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["North", "South", None])), max_size=5),
        accounts=st.lists(st.tuples(st.integers(1, 6), _ids, _ids), max_size=8),
        txns=st.lists(
            st.tuples(
                st.integers(1, 30),
                st.one_of(st.none(), st.integers(1, 7)),
                st.sampled_from(["DEPOSIT", "WITHDRAWAL"]),
                st.one_of(st.none(), st.decimals("0.01", "9999.99", places=2).map(str)),
                st.sampled_from(["2023-01-01", "2023-06-30", None]),
            ),
            max_size=25,
        ),
        details=st.lists(
            st.tuples(st.integers(1, 4), st.sampled_from(["East", None]), st.just("2023-01-10"),
                      st.sampled_from(["Y", "N", None])),
            max_size=5,
        ),
    )
)

_settings = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _order(row):
    return row[0], row[1], row[2], -1.0 if row[3] is None else float(row[3])


def _brute_force_summary(data):
    """The first-version summary by nested loops over the raw rows."""
    names = {}
    for tid, acc, _typ, amount, _d in data["txns"]:
        for a_id, _cust, branch in data["accounts"]:
            if acc is None or a_id != acc or branch is None:
                continue
            for b_id, b_name in data["branches"]:
                if b_id == branch:
                    n, s = names.get((b_id, b_name), (0, None))
                    if amount is not None:
                        s = (s or Decimal(0)) + Decimal(amount)
                    names[(b_id, b_name)] = (n + 1, s)
    return sorted(((k[0], k[1] or "", n, s) for k, (n, s) in names.items()), key=_order)


@_settings
@given(data=_sources)
def test_summary_equals_brute_force_and_reconciles(spark, data):
    t = Declared.tables(spark, **data)
    summary = reports.branch_summary(t["bank_txn"], t["bank_account"], t["bank_branch"])
    got = sorted(((r[0], r[1] or "", r[2], r[3]) for r in summary.collect()), key=_order)
    assert got == _brute_force_summary(data)
    buckets = {r.bucket: (r.n_rows, r.amount) for r in reconcile.reconcile_branch_summary(
        t["bank_txn"], t["bank_account"], t["bank_branch"], summary).collect()}
    unique_keys = len({a[0] for a in data["accounts"]}) == len(data["accounts"]) and len(
        {b[0] for b in data["branches"]}) == len(data["branches"])
    if unique_keys:
        assert buckets["unexplained"] == (0, 0)


@_settings
@given(data=_sources, parts=st.integers(1, 5))
def test_enriched_summary_ignores_partitioning_and_keeps_first_version(spark, data, parts):
    t = Declared.tables(spark, **data)
    spread = {k: v.repartition(parts) for k, v in t.items()}

    def enriched(src):
        return reports.branch_summary_enriched(src["bank_txn"], src["bank_account"], src["bank_branch"], src["branch_ops"])

    a = enriched(t)
    b = enriched(spread)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    unique_details = len({d[0] for d in data["details"]}) == len(data["details"])
    if unique_details:
        first = reports.branch_summary(t["bank_txn"], t["bank_account"], t["bank_branch"])
        assert reconcile.backward_compat_diff(a, first).count() == 0
