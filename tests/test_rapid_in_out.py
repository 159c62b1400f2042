"""Rapid in-and-out on hand-built rows, checked against a brute-force match."""

import datetime as dt
from decimal import Decimal

from bankreports.contracts import TRANSACTION
from bankreports.plans.analytics import rapid_in_out

D = dt.date(2024, 3, 1)
T0 = dt.datetime(2024, 3, 1, 8)
T1 = dt.datetime(2024, 3, 2, 8)


def _day(n):
    return D + dt.timedelta(days=n)


# (id, account, type, amount, day offset, loaded_at)
ROWS = [
    (1, 10, "DEPOSIT", "1000.00", 0, T0),
    (2, 10, "withdrawal ", "900.00", 2, T0),  # exactly 90%, last day of the window
    (3, 10, "WITHDRAWAL", "899.99", 0, T0),  # just under 90%
    (4, 10, "WITHDRAWAL", "950.00", 3, T0),  # one day too late
    (5, 10, "WITHDRAWAL", "2000.00", 2, T0),  # same day as id 2, larger id
    (6, 11, "DEPOSIT", "500.00", 0, T0),
    (7, 11, "WITHDRAWAL", "450.00", 1, T0),
    (8, 11, "WITHDRAWAL", "460.00", 1, T0),  # same day as id 7: smaller id wins
    (9, 12, "WITHDRAWAL", "450.00", 1, T0),  # other account
    (10, 12, "DEPOSIT", "300.00", 5, T0),
    (10, 12, "DEPOSIT", "100.00", 5, T1),  # corrected re-delivery replaces 300.00
    (11, 12, "WITHDRAWAL", "95.00", 5, T0),
    (12, None, "DEPOSIT", "100.00", 0, T0),
    (13, 13, "DEPOSIT", "100.00", None, T0),
    (14, 13, "WITHDRAWAL", "100.00", 0, T0),
    (15, 14, "DEPOSIT", "100.00", 0, T0),
    (16, 14, "DEPOSIT", "100.00", 1, T0),
    (17, 14, "WITHDRAWAL", "95.00", 1, T0),  # matches both deposits
]


def _brute(rows):
    latest = {}
    for r in rows:
        if r[0] not in latest or r[5] > latest[r[0]][5]:
            latest[r[0]] = r
    cur = [r for r in latest.values() if r[1] is not None and r[4] is not None]
    out = set()
    for d in cur:
        if d[2].strip().upper() != "DEPOSIT":
            continue
        amt = Decimal(d[3])
        cands = [
            (w[4], w[0], w)
            for w in cur
            if w[2].strip().upper() == "WITHDRAWAL"
            and w[1] == d[1]
            and d[4] <= w[4] <= d[4] + 2
            and Decimal(w[3]) * 10 >= amt * 9
        ]
        if cands:
            w = min(cands)[2]
            out.add((d[1], d[0], _day(d[4]), amt, w[0], _day(w[4]), Decimal(w[3])))
    return out


def test_rapid_in_out_matches_brute_force(spark):
    data = [
        (i, a, t, Decimal(m), None if o is None else _day(o), None, ts) for i, a, t, m, o, ts in ROWS
    ]
    txn = spark.createDataFrame(data, TRANSACTION.schema)
    got = {
        (r.account_id, r.deposit_id, r.deposit_date, r.deposit_amount, r.withdrawal_id, r.withdrawal_date, r.withdrawal_amount)
        for r in rapid_in_out(txn).collect()
    }
    assert got == _brute(ROWS)
    assert {g[1]: g[4] for g in got} == {1: 2, 6: 7, 10: 11, 15: 17, 16: 17}
