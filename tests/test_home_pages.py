"""Import previews, team pages and other lists, against plain loops over the same files."""

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from shelfbook.operators import master
from shelfbook.plans import dashboard_reports, list_reports, return_jobs, stock_reports
from tests.helpers import T0, products, warehouses

SPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0　"


def stored(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def newest(rows, column):
    return [r[column] for r in sorted(rows, key=lambda r: (r["created_at"], r["id"]), reverse=True)[:8]]


def test_team_lists_and_tiles(spark, mid_dir):
    found = defaultdict(list)
    for row in dashboard_reports.team_lists(spark, mid_dir).orderBy("position").collect():
        found[row.team, row.list].append(row.reference)
        assert row.position == len(found[row.team, row.list])
    docs = stored(mid_dir, "trade_documents")
    orders = stored(mid_dir, "sales_orders")
    low = stock_reports.warehouse_low_stock(spark, mid_dir).orderBy("rank").collect()
    buy = sorted(stock_reports.purchase_suggestions(spark, mid_dir).collect(),
                 key=lambda r: (r.stock - r.safety_stock, -r.sales_30, r.item_id))
    assert found == {("warehouse", "orders"): newest(orders, "order_no"), ("sales", "orders"): newest(orders, "order_no"),
                     ("warehouse", "returns"): newest(stored(mid_dir, "return_inbounds"), "tracking_no"),
                     ("purchase", "documents"): newest([d for d in docs if d["document_type"] == "purchase"], "document_no"),
                     ("sales", "documents"): newest([d for d in docs if d["document_type"] == "sale"], "document_no"),
                     ("warehouse", "low_stock"): [r.item_code for r in low], ("purchase", "suggestions"): [r.item_code for r in buy[:8]]}

    tiles = {(r.team, r.metric): r.value for r in dashboard_reports.team_workload(spark, mid_dir).collect()}
    for status in ("pending_review", "locked", "shipped"):
        assert tiles["sales", status] == sum(o["status"] == status for o in orders)
    active = [p["partner_type"] for p in stored(mid_dir, "partners") if p["is_active"]]
    assert tiles["purchasing", "suppliers"] == active.count("supplier") and tiles["sales", "customers"] == active.count("customer")


def test_scans_take_missing_fields_from_announced_returns(spark, mid_dir):
    announced = {r["id"]: r for r in stored(mid_dir, "customer_returns")}
    found = {r.id: r for r in return_jobs.read_return_scans(spark, mid_dir).collect()}
    scans, filled = stored(mid_dir, "scan_records"), 0
    for scan in scans:
        other = announced.get(scan["customer_return_id"], {})
        row = found[scan["id"]]
        assert row.product_name == (scan["product_name"] or other.get("product_name") or "").strip(SPACE)
        assert row.order_no == (other.get("order_no") or "").strip(SPACE)
        filled += not scan["product_name"] and bool(row.product_name) or bool(row.order_no)
    assert len(found) == len(scans) and filled


def test_after_sales_list_names_product_and_order(spark, mid_dir):
    names = {p["id"]: p["item_name"] for p in stored(mid_dir, "products")}
    numbers = {o["order_no"] for o in stored(mid_dir, "sales_orders")}
    returns = {r["id"]: r for r in stored(mid_dir, "return_inbounds")}
    found = return_jobs.list_after_sales(spark, mid_dir).collect()
    assert {r.return_id for r in found} == set(returns)
    for row in found:
        source = returns[row.return_id]
        assert row.item_name == names.get(source["item_id"])
        assert row.order_no == (source["order_no"] if source["order_no"] in numbers else None)


def test_records_are_looked_up_in_any_status(spark, mid_dir):
    names = {p["id"]: p["item_name"] for p in stored(mid_dir, "products")}
    partners = {p["id"]: p["name"] for p in stored(mid_dir, "partners")}
    places = {w["id"]: w["name"] for w in stored(mid_dir, "warehouses")}
    want = {("movement", m["id"]): (" @ ".join(x for x in (names.get(m["item_id"]), places.get(m["warehouse_id"])) if x is not None), m["status"])
            for m in stored(mid_dir, "stock_movements")}
    want |= {("entry", e["id"]): (partners.get(e["partner_id"]), e["status"]) for e in stored(mid_dir, "account_entries")}
    found = {(r.kind, r.id): (r.display_name, r.status) for r in list_reports.lookup_records(spark, mid_dir).collect()}
    assert {key: x for key, x in found.items() if key[0] in ("movement", "entry")} == want
    assert {status for _, status in want.values()} == {"active", "voided"}


def test_product_updates_keep_what_the_form_lacks(spark):
    stored_items = products(spark).withColumn("is_sellable", F.col("id") == 1)
    form = stored_items.select("id", "item_code", F.lit("new name").alias("item_name"), "item_type", "unit", "sku", "barcode", "platform_sku", "spec",
                               "category", "supplier_id", "default_warehouse_id", "safety_stock", "purchase_price", "cost_price", "sale_price",
                               "lead_days", "is_active", F.col("id").alias("seq"))
    changed = master.upsert_items(form, stored_items, warehouses(spark), T0).tables["products"].collect()
    assert {r.id: (r.item_name, r.is_sellable, len(r.bom)) for r in changed} == {1: ("new name", True, 0), 2: ("new name", False, 1)}
