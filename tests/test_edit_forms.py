"""Stored edit forms against plain loops over the same files, and changes that compete for one order.

Rows that are not read from the data folder are made up for the tests.
"""

import os
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfbook.operators import documents, edit_forms
from shelfbook.operators.stock import open_locks
from shelfbook.plans import catalog_reports, order_jobs
from tests.helpers import D, T0, empty, frame, products, warehouses
from tests.helpers import movements as ledger

AS_OF = datetime(2026, 7, 1)
SPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0                　"


def stored(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def clean(text):
    return (text or "").strip(SPACE)


def plain_header_edits(folder):
    """Forms applied one by one, each to what the accepted ones before it left."""
    order_rows = {o["id"]: o for o in stored(folder, "sales_orders")}
    lowest = min(w["id"] for w in stored(folder, "warehouses"))
    free, holders = defaultdict(Decimal), defaultdict(set)
    for row in stored(folder, "stock_movements"):
        if row["status"] == "active":
            free[row["item_id"], row["warehouse_id"]] += row["quantity"]
    for order in order_rows.values():
        holders[order["order_no"]].add(order["id"])
        for lock in order["locks"]:
            if lock["status"] == "locked":
                free[lock["item_id"], lock["warehouse_id"]] -= lock["quantity"]
    edited, taken, found = set(), set(), {}
    for form in sorted((f for f in stored(folder, "edit_forms") if f["form"] == "order"), key=lambda f: f["id"]):
        order, given, quoted = order_rows.get(form["order_id"]), clean(form["order_no"]), form["expected_version"]
        reason, own, need = None, defaultdict(Decimal), defaultdict(Decimal)
        if order is None:
            reason = "not_found"
        elif quoted and not (clean(quoted).lstrip("+-").isdigit() and int(clean(quoted)) == order["row_version"]):
            reason = "stale_version"
        elif order["status"] not in ("pending_review", "locked"):
            reason = "bad_status"
        elif order["id"] in edited:
            reason = "conflict"
        elif given and (holders[given] - {order["id"]} or given in taken):
            reason = "duplicate_order_no"
        else:
            place = form["warehouse_id"] if form["warehouse_id"] is not None else lowest
            if order["status"] == "locked":
                for lock in order["locks"]:
                    if lock["status"] == "locked":
                        own[lock["item_id"], lock["warehouse_id"]] += lock["quantity"]
                for line in order["lines"]:
                    need[line["item_id"], place] += line["quantity"]
                if any(free[key] + own[key] < quantity - Decimal("0.000001") for key, quantity in need.items()):
                    reason = "insufficient_stock"
        if reason:
            found[form["id"]] = (form["order_id"], *[None] * 7, "rejected", reason)
            continue
        edited.add(order["id"])
        number = given or order["order_no"]
        taken.add(number)
        for key in {*own, *need}:
            free[key] += own[key] - need[key]
        found[form["id"]] = (order["id"], number, clean(form["platform"]) or "拼多多", clean(form["shop_name"]), form["customer_id"],
                             clean(form["customer_name"]), place, clean(form["note"]), "accepted", None)
    return found


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_header_edits_match_a_plain_loop(spark, request, tmp_path, which):
    folder = request.getfixturevalue(which)
    output = str(tmp_path / "changes")
    found = {r.seq: tuple(r)[1:] for r in order_jobs.edit_order_headers(spark, folder, output=output).collect()}
    want = plain_header_edits(folder)
    assert found == want
    saved = {o.id: o for o in spark.read.parquet(f"{output}/sales_orders.parquet").collect()}
    before = {o["id"]: o for o in stored(folder, "sales_orders")}
    accepted = {x[0]: x for x in want.values() if x[8] == "accepted"}
    assert saved.keys() == accepted.keys()
    for key, order in saved.items():
        held = [(x.item_id, x.warehouse_id, x.quantity) for x in order.locks if x.status == "locked"]
        lines = [(x.item_id, accepted[key][6], x.quantity) for x in order.lines] if order.status == "locked" else held
        assert order.order_no == accepted[key][1] and order.row_version == before[key]["row_version"] + 1 and held == lines
    assert spark.read.parquet(f"{output}/operation_logs.parquet").count() == len(accepted)


def test_reservations_move_with_the_order(spark):
    base = dict(source_channel="manual", row_version=1, total_amount=0, created_at=T0, updated_at=T0, status="locked", warehouse_id=1)

    def order(i, quantity, **more):
        return dict(base, id=i, order_no=f"A{i}", lines=[dict(id=i, item_id=1, quantity=D(quantity), sale_price=D(0), line_amount=D(0), shipped_quantity=D(0))],
                    locks=[dict(id=i, item_id=1, warehouse_id=1, quantity=D(quantity), status="locked", created_at=T0, released_at=None)]) | more

    so = frame(spark, "sales_orders", [order(1, 4), order(2, 3), order(3, 5), order(4, 1, status="shipped")])
    stock = ledger(spark, [(1, 1, 12, "adjust_in", "manual"), (1, 2, 6, "adjust_in", "manual")])
    forms = [(1, 1, "", "B", 2), (2, 2, None, "B", 1), (3, 3, "1", "C", 2), (4, 2, " 1 ", "C", 2), (5, 1, "1", "A3", 1), (6, 2, "1", "D", 1),
             (7, 4, "", "", 1), (8, 3, "x", "", 1), (9, None, "", "", 1), (10, 3, " ", "", 1), (11, 3, "", "", None)]
    asked = spark.createDataFrame([(i, o, v, n, None, None, None, None, w, None) for i, o, v, n, w in forms], "id long, order_id long, "
        "expected_version string, order_no string, platform string, shop_name string, customer_id long, customer_name string, warehouse_id long, note string")
    result = edit_forms.edit_order_headers(asked, so, stock, warehouses(spark), AS_OF)
    assert {r.seq: r.reason for r in result.verdicts.collect()} == {
        1: None, 2: "duplicate_order_no", 3: "insufficient_stock", 4: "insufficient_stock", 5: "conflict", 6: None,
        7: "bad_status", 8: "stale_version", 9: "not_found", 10: "stale_version", 11: None}
    locks = {(r.order_id, r.warehouse_id, r.quantity) for r in open_locks(result.tables["sales_orders"]).collect()}
    assert locks == {(1, 2, D(4)), (2, 1, D(3)), (3, 1, D(5))}
    ids = [x.id for o in result.tables["sales_orders"].collect() for x in o.locks]
    assert len(set(ids)) == 6


def test_form_ids_may_be_large(spark):
    line = dict(id=1, item_id=1, quantity=D(1), sale_price=D(0), line_amount=D(0), shipped_quantity=D(0))
    so = frame(spark, "sales_orders", [dict(id=i, order_no=f"A{i}", source_channel="manual", row_version=1, total_amount=0, created_at=T0,
                                            updated_at=T0, status="locked", warehouse_id=1, lines=[line, line]) for i in (1, 2)])
    asked = spark.createDataFrame([(2 ** 62 + i, i) for i in (1, 2)], "id long, order_id long").selectExpr(
        "*", "'' expected_version", "'' order_no", "'' platform", "'' shop_name", "1L customer_id", "'' customer_name", "1L warehouse_id", "'' note")
    result = edit_forms.edit_order_headers(asked, so, ledger(spark, [(1, 1, 9, "adjust_in", "manual")]), warehouses(spark), AS_OF)
    assert {(r.seq, r.status) for r in result.verdicts.collect()} == {(2 ** 62 + 1, "accepted"), (2 ** 62 + 2, "accepted")}
    assert len({x.id for o in result.tables["sales_orders"].collect() for x in o.locks}) == 4


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_item_and_bom_forms_match_plain_loops(spark, request, tmp_path, which):
    folder = request.getfixturevalue(which)
    items = {p["id"]: p for p in stored(folder, "products")}
    lowest = min(w["id"] for w in stored(folder, "warehouses"))
    want, lines, added = {}, {}, defaultdict(int)
    for form in sorted(stored(folder, "edit_forms"), key=lambda f: f["id"]):
        if form["form"] == "item" and form["item_id"] in items:
            place = form["default_warehouse_id"]
            edits = want.get(form["item_id"], [0])[-1] + 1
            want[form["item_id"]] = (lowest if place is None else place, form["default_location_id"],
                                     *(form[x] == "1" for x in ("is_sellable", "is_producible", "is_packaging")), clean(form["note"]), edits)
        elif form["form"] == "bom":
            reason = ("missing_item" if form["product_id"] is None or form["component_item_id"] is None
                      else None if (form["quantity"] or 0) > 0 else "bad_quantity")
            added[form["product_id"]] += reason is None
            lines[form["id"]] = (form["product_id"], reason)
    output = str(tmp_path / "items")
    found = catalog_reports.apply_item_edits(spark, folder, output=output).collect()
    assert {r.item_id: tuple(r)[1:] for r in found} == want
    assert {r.id: r.note for r in spark.read.parquet(f"{output}/products.parquet").collect()} == {i: x[5] for i, x in want.items()}
    output = str(tmp_path / "lines")
    found = {r.seq: (r.product_id, r.reason, r.lines_after) for r in catalog_reports.add_bom_lines(spark, folder, output=output).collect()}
    assert found == {i: (p, reason, None if p is None else added[p] + len(items.get(p, {"bom": []})["bom"])) for i, (p, reason) in lines.items()}
    for row in spark.read.parquet(f"{output}/products.parquet").collect():
        assert len(row.bom) == added[row.id] + len(items[row.id]["bom"]) and len({x.id for x in row.bom}) == len(row.bom)


def one_order(spark, **more):
    line = dict(id=1, item_id=1, quantity=D(2), sale_price=D(3), line_amount=D(6), shipped_quantity=D(0))
    return frame(spark, "sales_orders", [dict(dict(id=1, order_no="A", source_channel="manual", status="pending_review", row_version=3, total_amount=6,
                                                   created_at=T0, updated_at=T0, lines=[line]), **more)])


def reasons(changes):
    return {r.seq: r.reason for r in changes.verdicts.collect()}


def test_documents_are_amended_and_reposted(spark):
    line = dict(id=1, item_id=1, warehouse_id=1, quantity=D(3), unit_price=D(2), line_amount=D(6), note=None)
    docs = frame(spark, "trade_documents", [dict(id=i, document_no=f"S{i + 1}", document_type="sale", source_channel="manual", partner_id=1, status="confirmed",
                                                 row_version=0, total_amount=D(6), paid_amount=0, created_at=T0, updated_at=T0, lines=[line]) for i in (1, 2)])
    stock = ledger(spark, [(1, 1, 8, "adjust_in", "manual"), (1, 1, -3, "sale_out", "sale"), (1, 1, -3, "sale_out", "sale")]).withColumn(
        "document_id", F.when(F.col("id") > 1, F.col("id") - 1))
    lines = "lines array<struct<item_id:long,warehouse_id:long,quantity:decimal(18,6),unit_price:decimal(18,6),note:string>>"
    asked = spark.createDataFrame([(1, 1, "0", "S9", None, None, [(1, 1, D(6), D(1), None)]), (2, 1, "0", "S9", None, None, [(1, 1, D(5), D(1), None)]),
                                   (3, 2, "0", "S9", None, None, [(1, 1, D(1), D(1), None)]), (4, 2, "0", "", None, "n", [(1, 1, D(4), D(1), None)]),
                                   (5, 2, "0", "", None, "n", [(1, 1, D(3), D(4), None)])],
                                  f"seq long, document_id long, expected_version string, document_no string, partner_id long, note string, {lines}")
    changes = documents.amend_documents(asked, docs, stock, empty(spark, "account_entries"), AS_OF)
    # 2 are on hand, and each document gives its own 3 back first.
    assert reasons(changes) == {1: "insufficient_stock", 2: None, 3: "duplicate_document_no", 4: "insufficient_stock", 5: None}
    assert {r.id: (r.document_no, r.total_amount) for r in changes.tables["trade_documents"].collect()} == {1: ("S9", D(5)), 2: ("S3", D(12))}
    assert {r.id for r in changes.deleted["stock_movements"].collect()} == {2, 3}
    assert sorted(r.quantity for r in changes.tables["stock_movements"].collect()) == [D(-5), D(-3)]
