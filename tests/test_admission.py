"""Ordered admission against a plain sequential loop on small random cases."""

import random

import pytest
from decimal import Decimal

from pyspark.sql import types as T

from shelfbook.operators.admission import admit

EPS = Decimal("0.000001")

SCHEMA = T.StructType([
    T.StructField("group", T.LongType()), T.StructField("seq", T.LongType()),
    T.StructField("key", T.LongType()), T.StructField("start_on_hand", T.DecimalType(28, 6)),
    T.StructField("start_locked", T.DecimalType(28, 6)),
    T.StructField("d_on_hand", T.DecimalType(28, 6)), T.StructField("d_locked", T.DecimalType(28, 6)),
    T.StructField("need_available", T.DecimalType(28, 6)),
    T.StructField("check_on_hand", T.BooleanType()), T.StructField("own_locked", T.DecimalType(28, 6)),
])


def brute_force(rows):
    """Judge requests one by one, in seq order, straight from the rules."""
    by_seq = {}
    for r in rows:
        by_seq.setdefault(r["seq"], []).append(r)
    on_hand, locked, verdict = {}, {}, {}
    for seq in sorted(by_seq):
        lines = by_seq[seq]
        ok = True
        for r in lines:
            k = (r["group"], r["key"])
            oh = on_hand.get(k, r["start_on_hand"])
            lk = locked.get(k, r["start_locked"])
            if r["need_available"] is not None and oh - (lk - r["own_locked"]) < r["need_available"] - EPS:
                ok = False
            if r["check_on_hand"] and oh + r["d_on_hand"] < -EPS:
                ok = False
        if ok:
            for r in lines:
                k = (r["group"], r["key"])
                on_hand[k] = on_hand.get(k, r["start_on_hand"]) + r["d_on_hand"]
                locked[k] = locked.get(k, r["start_locked"]) + r["d_locked"]
        verdict[seq] = ok
    return verdict


def random_case(rng, n_requests, n_keys, mode):
    start = {k: Decimal(rng.randint(-2, 12)) for k in range(n_keys)}
    start_lk = {k: Decimal(rng.randint(0, 4)) for k in range(n_keys)}
    rows = []
    for seq in rng.sample(range(1, 10 * n_requests), n_requests):
        group = rng.randint(0, 1)
        keys = rng.sample(range(n_keys), rng.randint(1, min(3, n_keys)))
        for k in keys:
            qty = Decimal(rng.randint(0, 8))
            if mode == "reserve":
                rows.append(dict(group=group, seq=seq, key=k, start_on_hand=start[k],
                                 start_locked=start_lk[k], d_on_hand=Decimal(0), d_locked=qty,
                                 need_available=qty, check_on_hand=False, own_locked=Decimal(0)))
            else:
                signed = qty if rng.random() < 0.3 else -qty
                rows.append(dict(group=group, seq=seq, key=k, start_on_hand=start[k],
                                 start_locked=Decimal(0), d_on_hand=signed, d_locked=Decimal(0),
                                 need_available=None, check_on_hand=signed < 0,
                                 own_locked=Decimal(0)))
    # keys are per group in the operator; make the brute force see the same
    for r in rows:
        r["start_on_hand"] = start[r["key"]]
    return rows


def test_sequential_example(spark):
    rows = [dict(group=1, seq=s, key=7, start_on_hand=Decimal(10), start_locked=Decimal(0),
                 d_on_hand=-q, d_locked=Decimal(0), need_available=None, check_on_hand=True,
                 own_locked=Decimal(0)) for s, q in [(1, Decimal(8)), (2, Decimal(5)), (3, Decimal(2))]]
    got = {r.seq: r.accepted for r in admit(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: True, 2: False, 3: True}


def test_matches_brute_force_on_random_cases(spark):
    rng = random.Random(7)
    cases = []
    for i in range(40):
        mode = "reserve" if i % 2 else "post"
        rows = random_case(rng, rng.randint(1, 14), rng.randint(1, 4), mode)
        for r in rows:
            r["group"] = r["group"] + 10 * i
            r["key"] = r["key"] + 100 * i
            r["seq"] = r["seq"] + 1000 * i
        cases.append(rows)
    all_rows = [r for c in cases for r in c]
    got = {r.seq: r.accepted for r in admit(spark.createDataFrame(all_rows, SCHEMA)).collect()}
    want = {}
    for c in cases:
        want.update(brute_force(c))
    assert got == want


def brute_force_reserve(folder):
    """Reserve pending orders one by one in (created_at, id) order."""
    import os

    import pyarrow.parquet as pq

    orders = pq.read_table(os.path.join(folder, "sales_orders.parquet")).to_pylist()
    moves = pq.read_table(os.path.join(folder, "stock_movements.parquet")).to_pylist()
    wh = min(w["id"] for w in pq.read_table(os.path.join(folder, "warehouses.parquet")).to_pylist())
    stock, locked = {}, {}
    for m in moves:
        if m["status"] == "active":
            k = (m["item_id"], m["warehouse_id"])
            stock[k] = stock.get(k, 0) + m["quantity"]
    for o in orders:
        for lk in o["locks"]:
            if lk["status"] == "locked":
                k = (lk["item_id"], lk["warehouse_id"])
                locked[k] = locked.get(k, 0) + lk["quantity"]
    verdict = {}
    pending = sorted((o for o in orders if o["status"] == "pending_review"),
                     key=lambda o: (o["created_at"], o["id"]))
    for o in pending:
        if not o["lines"]:
            verdict[o["id"]] = ("rejected", "no_lines")
            continue
        w = o["warehouse_id"] or wh
        demand = {}
        for ln in o["lines"]:
            demand[ln["item_id"]] = demand.get(ln["item_id"], 0) + ln["quantity"]
        ok = all(stock.get((i, w), 0) - locked.get((i, w), 0) >= q - EPS
                 for i, q in demand.items())
        if ok:
            for i, q in demand.items():
                locked[(i, w)] = locked.get((i, w), 0) + q
            verdict[o["id"]] = ("locked", None)
        else:
            verdict[o["id"]] = ("rejected", "insufficient_stock")
    return verdict





@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_reserve_orders_matches_plain_loop(spark, request, which):
    from shelfbook.plans import order_jobs

    folder = request.getfixturevalue(which)
    got = {r.order_id: (r.status, r.reason)
           for r in order_jobs.reserve_orders(spark, folder).collect()}
    assert got == brute_force_reserve(folder)


def test_one_line_requests_match_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for case in range(30):
        key = 500 + case
        start = Decimal(rng.randint(-3, 10))
        for seq in range(1, rng.randint(2, 25)):
            q = Decimal(rng.randint(0, 6)) * (1 if rng.random() < 0.3 else -1)
            rows.append(dict(group=key, seq=case * 100 + seq, key=key, start_on_hand=start,
                             start_locked=Decimal(0), d_on_hand=q, d_locked=Decimal(0),
                             need_available=None, check_on_hand=q < 0, own_locked=Decimal(0)))
    got = {r.seq: r.accepted
           for r in admit(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_force(rows)
