"""Clusters and entities against a union-find over independently normalised rows."""

import os
import re
import unicodedata

import pyarrow.parquet as pq
import pytest

from bankreports.plans import entities as E
from bankreports.sources import read_source
from tests.conftest import sf_dir


def _strip(s):
    return re.sub(r"^\s+|\s+$", "", s)


def _email(v):
    return (_strip(v).lower() or None) if v is not None else None


def _phone(v):
    if v is None:
        return None
    d = re.sub(r"[^0-9]", "", v)
    if len(d) == 11 and d.startswith("1"):
        d = d[1:]
    return d or None


def _address(v):
    return (_strip(re.sub(r"[ \t]+", " ", v.lower())) or None) if v is not None else None


def _name(v):
    if v is None:
        return None
    return _strip(re.sub(r"\s+", " ", unicodedata.normalize("NFKC", v).lower())) or None


def _groups(ids, keys_of):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    holder = {}
    for cid, keys in keys_of:
        for k in keys:
            if k in holder:
                a, b = find(cid), find(holder[k])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                holder[k] = cid
    members = {}
    for i in ids:
        members.setdefault(find(i), []).append(i)
    return {i: (min(m), len(m)) for m in members.values() for i in m}


def _rows(data):
    return pq.read_table(os.path.join(sf_dir(data), "bank_customer.parquet")).to_pylist()


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_shared_contact_clusters(spark, data):
    rows = [r for r in _rows(data) if r["customer_id"] is not None]
    keys = [(r["customer_id"], [k for k in (("e", _email(r["email"])), ("p", _phone(r["phone"])),
                                             ("a", _address(r["address"]))) if k[1] is not None]) for r in rows]
    expect = {i: g for i, g in _groups({r["customer_id"] for r in rows}, keys).items() if g[1] >= 2}
    got = E.shared_contact_clusters(spark, read_source(spark, sf_dir(data), "bank_customer")).collect()
    assert {r.customer_id: (r.cluster_id, r.cluster_size) for r in got} == expect
    assert len(got) == len(expect)


def _entities(data):
    rows = [r for r in _rows(data) if r["customer_id"] is not None]
    keys = []
    for r in rows:
        n = _name(r["name"])
        ks = []
        if n is not None:
            ks += [("ne", n, e) for e in [_email(r["email"])] if e is not None]
            ks += [("np", n, p) for p in [_phone(r["phone"])] if p is not None]
        keys.append((r["customer_id"], ks))
    return _groups({r["customer_id"] for r in rows}, keys)


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_customer_entity_resolution(spark, data):
    expect = _entities(data)
    got = E.customer_entity_resolution(spark, read_source(spark, sf_dir(data), "bank_customer")).collect()
    assert {r.customer_id: (r.entity_id, r.entity_size) for r in got} == expect
    assert len(got) == len(expect)


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_daily_cash_report(spark, data):
    read = lambda name: pq.read_table(os.path.join(sf_dir(data), f"{name}.parquet")).to_pylist()
    lowest_first = lambda v: (v is not None, v)
    current = {}
    for t in read("bank_txn"):
        order = [lowest_first(t[c]) for c in ("loaded_at", "amount", "transaction_type", "transaction_date", "description", "account_id")]
        if t["transaction_id"] not in current or order > current[t["transaction_id"]][0]:
            current[t["transaction_id"]] = order, t
    people, owners = _entities(data), {}
    for a in read("bank_account"):
        if a["customer_id"] is not None:
            owners.setdefault(a["account_id"], set()).add(people.get(a["customer_id"], (a["customer_id"],))[0])
    sums = {}
    for _, t in current.values():
        way = {"DEPOSIT": "IN", "WITHDRAWAL": "OUT"}.get(_strip(t["transaction_type"] or "").upper())
        if way and t["transaction_date"] and (t["amount"] or 0) > 0 and "cash" in (t["description"] or "").casefold():
            for person in owners.get(t["account_id"], ()):
                one = sums.setdefault((person, t["transaction_date"], way), [0, set(), 0])
                one[0] += 1
                one[1].add(t["account_id"])
                one[2] += t["amount"]
    expect = {(*k, n, len(accounts), amount) for k, (n, accounts, amount) in sums.items() if amount >= 10_000}
    got = E.daily_cash_report(spark, *(read_source(spark, sf_dir(data), n) for n in ("bank_customer", "bank_account", "bank_txn"))).collect()
    assert expect and {tuple(r) for r in got} == expect and len(got) == len(expect)


def test_components_of_a_long_chain_and_a_hot_key(spark):
    # Made-up customers: a chain linked pairwise by phones, and one email held by many.
    # Customer i shares phone i with customer i + 1, so ids 1..40 form one chain.
    chain = [(i, None, f"7{i:05d}", None) for i in range(1, 41)] + [(i + 1, None, f"7{i:05d}", None) for i in range(1, 40)]
    hot = [(100 + i, "Shared@Example.org ", None, None) for i in range(300)]
    df = spark.createDataFrame(chain + hot, "customer_id bigint, email string, phone string, address string")
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in E.shared_contact_clusters(spark, df).collect()}
    assert got[399] == (100, 300)
    rows = [{"customer_id": c, "email": e, "phone": p, "address": a} for c, e, p, a in chain + hot]
    keys = [(r["customer_id"], [k for k in (("e", _email(r["email"])), ("p", _phone(r["phone"]))) if k[1]]) for r in rows]
    expect = {i: g for i, g in _groups({r["customer_id"] for r in rows}, keys).items() if g[1] >= 2}
    assert got == expect
