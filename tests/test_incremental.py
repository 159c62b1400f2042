"""Loads by arrival day: new arrivals, rows without one, stopped runs and empty tables. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bankreports.contracts import TRANSACTION
from bankreports.plans import incremental as In
from bankreports.plans import reports as R
from bankreports.sources import read_source
from tests.conftest import sf_dir

ODD = sf_dir("odd")


@pytest.fixture(scope="module")
def sources(spark):
    txn = read_source(spark, ODD, "bank_txn")
    undated = txn.limit(3).select(*(F.lit(None).cast("timestamp_ntz").alias(c) if c == "loaded_at" else F.col(c) for c in TRANSACTION.columns))
    undated = undated.withColumn("transaction_id", F.col("transaction_id") + 10**15)
    return {"txn": txn.unionByName(undated), **{n: read_source(spark, ODD, n) for n in ("bank_customer", "bank_account", "bank_branch", "branch_ops")}}


def loads(spark, s):
    others = s["bank_account"], s["bank_branch"], s["branch_ops"]
    return {
        "current": (lambda t, root, n=None: In.load_current_transactions(spark, t, root, n), lambda t: In.merge_current(None, t)),
        "summary": (lambda t, root, n=None: In.load_branch_summary(spark, t, *others, root, n), lambda t: R.branch_summary_enriched(t, *others)),
        "extract": (
            lambda t, root, n=None: In.load_aml_extract(spark, s["bank_customer"], s["bank_account"], t, root, n),
            lambda t: R.aml_customer_transactions(s["bank_customer"], s["bank_account"], t),
        ),
    }


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("name", ["current", "summary", "extract"])
def test_later_arrivals_are_added_once(spark, sources, scratch_dir, name):
    load, whole = loads(spark, sources)[name]
    txn = sources["txn"]
    days = In.pending_days(txn, None)
    early = txn.where(F.col("loaded_at").isNull() | (F.to_date("loaded_at") < F.lit(days[len(days) // 2])))
    load(early, scratch_dir, 7)  # a run that takes a week only
    assert rows(load(early, scratch_dir)) == rows(whole(early))
    assert rows(load(txn, scratch_dir)) == rows(whole(txn))
    assert rows(load(txn, scratch_dir)) == rows(whole(txn))
    assert [d for d, _ in In.done(spark, scratch_dir)] == [days[6], days[len(days) // 2 - 2], days[-1]]


@pytest.mark.parametrize("name", ["current", "summary", "extract"])
def test_rows_that_arrive_later_the_same_day_are_loaded(spark, sources, scratch_dir, name):
    load, whole = loads(spark, sources)[name]
    txn = sources["txn"]
    newest = txn.agg(F.max(F.to_date("loaded_at"))).first()[0]
    moment = F.lit(dt.datetime.combine(newest - dt.timedelta(days=30), dt.time(2, 30))).cast("timestamp_ntz")
    morning = txn.where(F.col("loaded_at").isNull() | (F.col("loaded_at") < moment))
    for delivered in (morning, txn):
        assert rows(load(delivered, scratch_dir)) == rows(whole(delivered))


@pytest.mark.parametrize("name", ["summary", "extract"])
def test_accounts_that_arrive_after_their_transactions_count(spark, sources, scratch_dir, name):
    txn, account = sources["txn"], sources["bank_account"]
    early = account.where("account_id % 3 > 0")
    loads(spark, sources | {"bank_account": early})[name][0](txn, scratch_dir)
    load, whole = loads(spark, sources)[name]
    assert rows(load(txn, scratch_dir)) == rows(whole(txn))


@pytest.mark.parametrize("name", ["current", "summary", "extract"])
def test_a_run_stopped_before_its_mark_repeats_nothing(spark, sources, scratch_dir, name, monkeypatch):
    load, whole = loads(spark, sources)[name]
    write, written = In.Tb.write_table, []

    def stops_at_the_mark(df, path, *mode):
        if path.endswith("_done"):
            raise RuntimeError("stopped before the mark")
        written.append(path)
        write(df, path, *mode)

    monkeypatch.setattr(In.Tb, "write_table", stops_at_the_mark)
    with pytest.raises(RuntimeError):
        load(sources["txn"], scratch_dir, 9)
    assert written
    monkeypatch.undo()
    assert rows(load(sources["txn"], scratch_dir)) == rows(whole(sources["txn"]))


@pytest.mark.parametrize("name", ["current", "summary", "extract"])
def test_an_empty_table_loads(spark, sources, scratch_dir, name):
    load, _ = loads(spark, sources)[name]
    assert load(sources["txn"].limit(0), scratch_dir).count() == 0
    assert In.pending_days(sources["txn"], dt.date(2999, 1, 1)) == []
