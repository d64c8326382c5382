"""Return feed: parsing, batch ingest against a plain loop, and the stream."""

import json
import os
import tempfile
from datetime import datetime
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from shelfbook.operators import returns
from shelfbook.plans import return_jobs
from shelfbook.sources.tables import SCHEMAS, Tables
from shelfbook.streaming import returns_stream

AS_OF = datetime(2026, 7, 1)


def _text(v):
    if v is None:
        return ""
    if isinstance(v, str):
        return v.strip()
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False).strip()


def _quantity(v):
    if isinstance(v, bool) or v is None:
        return Decimal(1)
    if isinstance(v, (int, float)):
        return Decimal(str(v))
    if isinstance(v, str):
        try:
            return Decimal(v.strip())
        except InvalidOperation:
            return Decimal(1)
    return Decimal(1)


def brute_force_ingest(folder):
    """Judge every pushed event in arrival order, straight from the rules."""
    events = pq.read_table(os.path.join(folder, "return_events.parquet")).to_pylist()
    registry = {r["tracking_no"] for r in
                pq.read_table(os.path.join(folder, "return_inbounds.parquet")).to_pylist()}
    products = pq.read_table(os.path.join(folder, "products.parquet")).to_pylist()
    finished = sorted((p for p in products if p["is_active"] and p["item_type"] == "finished"),
                      key=lambda p: p["id"])
    warehouses = pq.read_table(os.path.join(folder, "warehouses.parquet")).to_pylist()
    fallback = min(w["id"] for w in warehouses)
    by_id = {p["id"]: p for p in products}

    def match(sku, barcode, name):
        for col, val in (("sku", sku), ("barcode", barcode), ("item_name", name)):
            if val:
                for p in finished:
                    if p[col] == val:
                        return p["id"]
        return None

    out, seen = [], set(registry)
    for ev in sorted(events, key=lambda e: (e["received_at"], e["body"])):
        try:
            payload = json.loads(ev["body"])
        except ValueError:
            payload = None
        if not isinstance(payload, dict):
            out.append((ev["received_at"], None, "rejected", None, None, None))
            continue
        tracking = _text(payload.get("tracking_no"))
        if not tracking:
            out.append((ev["received_at"], None, "rejected", None, None, None))
            continue
        if tracking in seen:
            out.append((ev["received_at"], tracking, "duplicate", None, None, None))
            continue
        seen.add(tracking)
        barcode = _text(payload.get("barcode")) or tracking
        item = match(_text(payload.get("sku")), barcode, _text(payload.get("product_name")))
        if item is None:
            out.append((ev["received_at"], tracking, "pending_match", None, None, None))
        else:
            wh = by_id[item]["default_warehouse_id"] or fallback
            qty = abs(_quantity(payload.get("quantity")))
            out.append((ev["received_at"], tracking, "matched_inbound", item, wh, float(qty)))
    return out


def _rows(df):
    return sorted(((r[0], r[1], r[2], r[3], r[4],
                    None if r[5] is None else float(r[5])) for r in df.collect()),
                  key=lambda t: tuple("" if x is None else str(x) for x in t))


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_ingest_matches_plain_loop(spark, request, which):
    folder = request.getfixturevalue(which)
    got = _rows(return_jobs.ingest_returns(spark, folder))
    want = sorted(brute_force_ingest(folder),
                  key=lambda t: tuple("" if x is None else str(x) for x in t))
    assert got == want


def test_parse_edge_cases(spark):
    # made-up pushes for the test: padded, null, numeric and broken payloads
    bodies = [
        '{"tracking_no": " YT1\\u3000", "quantity": "2.5 ", "barcode": null}',
        '{"tracking_no": "YT2", "quantity": -3, "barcode": "\\tB2 "}',
        '{"tracking_no": null}',
        '{"tracking_no": "YT3", "quantity": "lots"}',
        '{"tracking_no": "YT4"',
        '["YT5"]',
        '{"tracking_no": "YT6", "tracking_no": "YT7"}',
    ]
    ts = datetime(2026, 1, 1)
    df = spark.createDataFrame([(ts, b) for b in bodies], SCHEMAS["return_events"])
    rows = returns.parse_return_events(df).collect()
    got = [(r.tracking_no, r.barcode, None if r.quantity is None else float(r.quantity),
            r.reject_reason) for r in rows]
    assert got == [
        ("YT1", "YT1", 2.5, None),
        ("YT2", "B2", -3.0, None),
        (None, None, None, "missing_tracking_no"),
        ("YT3", "YT3", 1.0, None),
        (None, None, None, "invalid_json"),
        (None, None, None, "invalid_json"),
        ("YT7", "YT7", 1.0, None),
    ]


def _split_feed(folder, parts):
    table = pq.read_table(os.path.join(folder, "return_events.parquet"))
    feed = tempfile.mkdtemp(prefix="return-feed-")
    step = max(1, -(-table.num_rows // parts))
    for i in range(0, table.num_rows, step):
        pq.write_table(table.slice(i, step), os.path.join(feed, f"part-{i:08d}.parquet"))
    return feed


def test_stream_equals_batch_whatever_the_batches(spark, mid_dir):
    want = _rows(return_jobs.ingest_returns(spark, mid_dir))
    feed = _split_feed(mid_dir, 7)
    got = _rows(return_jobs.stream_returns(spark, mid_dir, events_path=feed,
                                           max_files_per_trigger=2))
    assert got == want


def test_stream_restart_resumes_without_repeats(spark, odd_dir):
    want = _rows(return_jobs.ingest_returns(spark, odd_dir))
    feed_all = _split_feed(odd_dir, 6)
    feed = tempfile.mkdtemp(prefix="return-feed-live-")
    files = sorted(os.listdir(feed_all))
    run = tempfile.mkdtemp(prefix="return-run-")
    for f in files[:3]:
        os.link(os.path.join(feed_all, f), os.path.join(feed, f))
    return_jobs.stream_returns(spark, odd_dir, events_path=feed, out_dir=run,
                               max_files_per_trigger=1)
    for f in files[3:]:
        os.link(os.path.join(feed_all, f), os.path.join(feed, f))
    got = _rows(return_jobs.stream_returns(spark, odd_dir, events_path=feed, out_dir=run,
                                           max_files_per_trigger=1))
    assert got == want
    t = Tables(spark, odd_dir)
    _, batch = returns.ingest_returns(t["return_events"], t["return_inbounds"], t["products"], t["warehouses"],
                                      t["stock_movements"], t["sales_orders"], AS_OF)
    _, streamed = returns_stream.stream_results(spark, f"{run}/out", t)
    assert streamed.keys() == batch.keys()
    for name, rows in batch.items():
        # New ids follow the batches; everything else is the same.
        columns = [c for c in rows.columns if c not in ("id", "return_id", "stock_movement_id")]
        assert sorted(map(repr, streamed[name].select(columns).collect())) == sorted(map(repr, rows.select(columns).collect()))
        if "id" in rows.columns:
            assert streamed[name].select("id").distinct().count() == streamed[name].count()
    moves = {r.id: r.source_no for r in streamed["stock_movements"].collect()}
    assert {r.stock_movement_id: r.tracking_no for r in streamed["return_inbounds"].where("stock_movement_id IS NOT NULL").collect()} == moves


def brute_force_sync(folder):
    """Merge scans one by one, newest first, straight from the rules."""
    scans = pq.read_table(os.path.join(folder, "scan_records.parquet")).to_pylist()
    registry = {r["tracking_no"]: dict(r) for r in
                pq.read_table(os.path.join(folder, "return_inbounds.parquet")).to_pylist()}
    products = pq.read_table(os.path.join(folder, "products.parquet")).to_pylist()
    finished = sorted((p for p in products if p["is_active"] and p["item_type"] == "finished"),
                      key=lambda p: p["id"])

    def by_name(name):
        for p in finished:
            if name and p["item_name"] == name:
                return p["id"]
        return None

    order = sorted(scans, key=lambda s: (s["first_scanned_at"] is None,
                                         -(s["first_scanned_at"].timestamp()
                                           if s["first_scanned_at"] else 0), -s["id"]))
    out = {}
    for s in order:
        tracking = (s["barcode"] or "").strip()
        if not tracking:
            continue
        name = (s["product_name"] or "").strip()
        item = by_name(name)
        status = "matched_inbound" if item and s["match_status"] == "normal_inbound" \
            else "pending_match"
        if s["match_status"] == "abnormal_inbound":
            status = "external_abnormal"
        if tracking in registry:
            row = registry[tracking]
            if row["status"] == "pending_match":
                row["status"] = status
            res = out.setdefault(tracking, {"action": "updated", "item_id": row["item_id"],
                                            "restock": False, "scans": 0})
            res["scans"] += 1
            res["status"] = row["status"]
            continue
        registry[tracking] = {"status": status, "item_id": item}
        out[tracking] = {"action": "created", "item_id": item, "status": status,
                         "restock": status == "matched_inbound", "scans": 1}
    return {k: (v["action"], v["status"], v["item_id"], v["restock"], v["scans"])
            for k, v in out.items()}


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_sync_matches_plain_loop(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.tracking_no: (r.action, r.status, r.item_id, r.restock, r.scans)
           for r in return_jobs.sync_returns(spark, folder).collect()}
    assert got == brute_force_sync(folder)
