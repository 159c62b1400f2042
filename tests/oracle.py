"""Compare a Spark result with DuckDB running reference SQL over the same files."""

import datetime
import decimal
import math
import os

import duckdb

TABLES = (
    "bank_customer",
    "bank_account",
    "bank_txn",
    "bank_branch",
    "branch_ops",
    "branch_ops_feed",
)


def duck(sql: str, data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    """A tagged value: only floats ("f") are compared with a tolerance, ids, counts and money exactly."""
    if v is None:
        return None
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, decimal.Decimal)):
        return ("n", decimal.Decimal(v))
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("f", v)
    if isinstance(v, (datetime.datetime, datetime.date)):
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", v)


def _key(row):
    return tuple((0,) if v is None else (1, v) for v in row)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _close(a, b, rel):
    if a == b:
        return True
    if a is None or b is None:
        return False
    if "f" in (a[0], b[0]) and {a[0], b[0]} <= {"f", "n"}:
        x, y = float(a[1]), float(b[1])
        return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    if a[0] == "l" and b[0] == "l" and len(a[1]) == len(b[1]):
        return all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return False


def assert_same(df, sql: str, data_dir: str, rel: float = 1e-9):
    """Assert the DataFrame holds exactly the rows of the SQL (as multisets)."""
    cols, expected = duck(sql, data_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = normalise([tuple(r) for r in df.collect()])
    exp = normalise(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert len(g) == len(e) and all(_close(x, y, rel) for x, y in zip(g, e)), (g, e)
