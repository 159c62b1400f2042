"""Balances and restatements at earlier moments, against SQL that looks at every day and every close."""

import datetime as dt
from decimal import Decimal as D

import pytest

from bankreports.contracts import ACCOUNT, TRANSACTION
from bankreports.plans import balances as B
from bankreports.plans import reference_sql
from bankreports.sources import read_source
from tests.conftest import sf_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_average_balances(spark, tables):
    folder = sf_dir(tables)
    found = B.branch_average_balances(read_source(spark, folder, "bank_account"), read_source(spark, folder, "bank_txn"))
    assert_same(found, reference_sql("branch_average_balances"), folder)


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_restatements(spark, tables):
    folder = sf_dir(tables)
    found = B.branch_restatements(read_source(spark, folder, "bank_txn"), read_source(spark, folder, "bank_account"))
    assert_same(found, reference_sql("branch_restatements"), folder)


def accounts(spark, *rows):
    return spark.createDataFrame([(i, None, branch, None, None, balance and D(balance), None) for i, branch, balance in rows], ACCOUNT.schema)


def transactions(spark, *rows):
    return spark.createDataFrame(
        [(i, account, kind, amount and D(amount), date, None, loaded) for i, account, kind, amount, date, loaded in rows], TRANSACTION.schema
    )


def test_balances_of_part_of_a_month(spark):
    load = dt.datetime(2024, 5, 1)
    day = lambda d: dt.date(2024, 4, d)
    txn = transactions(
        spark,
        (1, 1, " deposit", "30.00", day(12), load), (2, 1, "WITHDRAWAL", "5.00", day(11), load), (3, 1, "FEE", "9.00", day(12), load),
        (4, 1, "DEPOSIT", "7.00", day(10), load), (5, 1, "DEPOSIT", "7.00", day(14), load), (6, 2, "DEPOSIT", "1.00", day(12), load),
    )
    account = accounts(spark, (1, 7, "100.00"), (1, 8, "90.00"), (2, None, "50.00"), (3, 7, None), (4, 7, "1.00"))
    found = B.branch_average_balances(account, txn, "2024-04-10", "2024-04-13").collect()
    # Account 1 held 75 on the 10th, 70 on the 11th and 100 on the 12th and 13th.
    assert [tuple(r) for r in found] == [(7, "2024-04", 2, (75 + 70 + 100 + 100) / 4 + 1, D("101.00"))]


def test_a_correction_moves_between_months_and_branches(spark):
    at = dt.datetime
    txn = transactions(
        spark,
        (1, 1, "DEPOSIT", "10.00", dt.date(2024, 1, 31), at(2024, 2, 7, 23, 59)),
        (1, 2, "DEPOSIT", "12.00", dt.date(2024, 2, 1), at(2024, 2, 8)),
        (2, 1, "DEPOSIT", None, dt.date(2024, 1, 5), at(2024, 2, 8)),
    )
    found = {tuple(r[:2]): tuple(r[2:]) for r in B.branch_restatements(txn, accounts(spark, (1, 7, "0"), (1, 7, "1"), (2, 8, "0"))).collect()}
    assert found == {
        (7, "2024-01"): (1, D("10.00"), 1, D("0.00"), D("-10.00")),
        (8, "2024-02"): (1, D("12.00"), 1, D("12.00"), D("0.00")),
    }
