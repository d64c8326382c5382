"""Write operators on small made-up tables: rules, refusals and net effects."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from shelfbook.operators import (documents, master, movements, payments,
                                 production, versions)
from shelfbook.operators.stock import on_hand
from tests.helpers import D, T0, empty, frame, movements as mv_rows, products, warehouses

AS_OF = datetime(2026, 7, 1)


def _verdicts(changes, key="seq"):
    return {r[key]: (r.status, r.reason) for r in changes.verdicts.collect()}


def _stock(df):
    return {(r.item_id, r.warehouse_id): r.on_hand
            for r in on_hand(df, ["item_id", "warehouse_id"]).collect()}


def test_refused_outflow_uses_no_stock(spark):
    mv = mv_rows(spark, [(1, 1, 10, "adjust_in", "manual")])
    req = spark.createDataFrame(
        [(1, "adjust_out", 1, 1, D(8)), (2, "sale_out", 1, 1, D(5)),
         (3, "consume_out", 1, 1, D(-2)), (4, "teleport", 1, 1, D(1)),
         (5, "adjust_in", 9, 1, D(1))],
        "seq long, movement_type string, item_id long, warehouse_id long, quantity decimal(18,6)"
    ).withColumn("unit_cost", F.lit(1)).withColumn("source_type", F.lit("manual")) \
        .withColumn("source_no", F.lit("")).withColumn("note", F.lit(""))
    ch = movements.post_movements(req, mv, products(spark), AS_OF)
    assert _verdicts(ch) == {1: ("posted", None), 2: ("rejected", "insufficient_stock"),
                             3: ("posted", None), 4: ("rejected", "bad_movement_type"),
                             5: ("rejected", "item_not_found")}
    new = ch.tables["stock_movements"].collect()
    assert sorted(float(r.quantity) for r in new) == [-8.0, -2.0]
    assert len({r.id for r in new}) == 2 and min(r.id for r in new) > 1


def test_void_of_inflow_may_not_overdraw(spark):
    mv = mv_rows(spark, [(2, 1, 6, "adjust_in", "manual"), (2, 1, -4, "sale_out", "sales_order")])
    req = spark.createDataFrame([(1, 1, "0"), (2, 2, "0")],
                                "seq long, movement_id long, expected_version string")
    ch = movements.void_movements(req, mv, AS_OF)
    assert _verdicts(ch) == {1: ("rejected", "insufficient_stock"),
                             2: ("rejected", "not_manual_adjustment")}


def test_version_rules(spark):
    mv = mv_rows(spark, [(1, 1, 3, "adjust_in", "manual"), (1, 1, 3, "adjust_in", "manual")])
    req = spark.createDataFrame(
        [(1, "stock_movements", 1, "0"), (2, "stock_movements", 1, "0"),
         (3, "stock_movements", 2, "7"), (4, "stock_movements", 3, ""),
         (5, "stock_movements", 2, "x1")],
        "seq long, table string, target_id long, expected_version string")
    got = {r.seq: (r.status, r.reason)
           for r in versions.reject_stale_changes(req, {"stock_movements": mv}).collect()}
    assert got == {1: ("accepted", None), 2: ("rejected", "conflict"),
                   3: ("rejected", "stale"), 4: ("rejected", "not_found"),
                   5: ("rejected", "bad_version")}


def _doc_request(spark, rows):
    return spark.createDataFrame(
        rows, "seq long, document_type string, partner_id long, document_no string, "
              "source_channel string, note string, lines array<struct<item_id:long, "
              "warehouse_id:long, quantity:decimal(18,6), unit_price:decimal(18,6), note:string>>")


def test_documents_post_then_reverse_nets_to_zero(spark):
    mv = empty(spark, "stock_movements")
    docs = empty(spark, "trade_documents")
    ent = empty(spark, "account_entries")
    req = _doc_request(spark, [
        (1, "purchase", 1, "", "manual", "", [(1, 1, D(10), D(5), None), (1, 1, D(2), D(6), None)]),
        (2, "sale", 2, "SO-1", "manual", "", [(1, 1, D(13), D(9), None)]),
        (3, "sale", 2, "SO-1", "manual", "", [(1, 1, D(5), D(9), None)]),
    ])
    ch = documents.post_documents(req, docs, mv, ent, AS_OF)
    v = _verdicts(ch)
    assert v[1] == ("posted", None)
    assert v[2] == ("rejected", "insufficient_stock")
    assert v[3] == ("posted", None)   # the refused request did not use the number up
    heads = ch.tables["trade_documents"]
    assert {r.document_type: float(r.total_amount) for r in heads.collect()} == \
        {"purchase": 62.0, "sale": 45.0}
    mv2 = ch.tables["stock_movements"]
    ent2 = ch.tables["account_entries"]
    assert _stock(mv2) == {(1, 1): Decimal("7.000000")}
    purchase_id = [r.id for r in heads.collect() if r.document_type == "purchase"][0]
    rev = spark.createDataFrame([(1, purchase_id, "0", "void")],
                                "seq long, document_id long, expected_version string, action string")
    out = documents.reverse_documents(rev, heads, mv2, ent2, AS_OF)
    assert _verdicts(out) == {1: ("rejected", "insufficient_stock")}  # 7 on hand < 12
    sale_id = [r.id for r in heads.collect() if r.document_type == "sale"][0]
    rev = spark.createDataFrame([(1, sale_id, "0", "red_flush")],
                                "seq long, document_id long, expected_version string, action string")
    out = documents.reverse_documents(rev, heads, mv2, ent2, AS_OF)
    assert _verdicts(out) == {1: ("reversed", None)}
    all_mv = mv2.unionByName(out.tables["stock_movements"])
    all_en = ent2.unionByName(out.tables["account_entries"])
    sale_no = [r.document_no for r in heads.collect() if r.document_type == "sale"][0]
    sale_mv = all_mv.filter(F.col("document_id") == sale_id).agg(F.sum("quantity")).first()[0]
    assert sale_mv == 0
    signed = F.when(F.col("direction") == "increase", F.col("amount")).otherwise(-F.col("amount"))
    recv = all_en.filter(F.col("account_type") == "receivable").agg(F.sum(signed)).first()[0]
    assert recv == 0
    assert out.tables["trade_documents"].first().reversed_document_no == "RED-" + sale_no


def test_payment_and_settlement_rules(spark):
    ent = frame(spark, "account_entries", [
        dict(id=1, entry_no="AE1", status="active", row_version=0, partner_id=2,
             account_type="receivable", direction="increase", amount=D(100),
             source_type="sale", source_no="SO1", created_at=T0, updated_at=T0)])
    token = "1@2026-01-01 09:00:00.000000"
    req = spark.createDataFrame(
        [(1, "customer_receive", 2, D(50), "", "", token, False),
         (2, "customer_receive", 2, D(0), "", "", "", False),
         (3, "supplier_pay", 1, D(5), "", "", "0@", False),
         (4, "supplier_pay", 1, D(5), "", "", "0@", True),
         (5, "refund", 1, D(5), "", "", "", False)],
        "seq long, entry_type string, partner_id long, amount decimal(18,6), source_no string, "
        "note string, snapshot_token string, force_save boolean")
    ch = payments.post_payments(req, ent, AS_OF)
    assert _verdicts(ch) == {1: ("posted", None), 2: ("rejected", "bad_amount"),
                             3: ("rejected", "stale_snapshot"), 4: ("posted", None),
                             5: ("rejected", "bad_entry_type")}
    rows = {r.account_type: r for r in ch.tables["account_entries"].collect()}
    assert rows["receivable"].direction == "decrease" and rows["receivable"].note == "客户收款"
    st = empty(spark, "platform_settlements")
    sreq = spark.createDataFrame(
        [(1, "SET-1", "shop", D(100), D(3), D(5), D(200), "2026-06-01", "", "", False),
         (2, "SET-1", "shop", D(1), D(0), D(0), D(0), "", "", "", False),
         (3, "", "shop", D(10), D(0), D(0), D(0), "", "", "", False)],
        "seq long, settlement_no string, platform string, amount decimal(18,6), "
        "commission decimal(18,6), freight decimal(18,6), refund_amount decimal(18,6), "
        "settled_at string, note string, snapshot_token string, force_save boolean")
    sch = payments.post_settlements(sreq, st, ent, AS_OF)
    v = {r.seq: (r.status, r.reason, float(r.net_amount)) for r in sch.verdicts.collect()}
    assert v[1] == ("posted", None, -108.0)
    assert v[2] == ("rejected", "duplicate_settlement_no", 1.0)
    assert v[3][0] == "posted"


def test_production_consumes_all_or_nothing(spark):
    mv = mv_rows(spark, [(1, 1, 1, "adjust_in", "manual")])
    runs = spark.createDataFrame(
        [(1, "", 2, None, D(1)), (2, "", 2, None, D(1)), (3, "PD-X", 9, None, D(1))],
        "seq long, production_no string, finished_item_id long, warehouse_id long, "
        "quantity decimal(18,6)").withColumn("production_type", F.lit("")) \
        .withColumn("production_line", F.lit("")).withColumn("operator_name", F.lit("")) \
        .withColumn("note", F.lit(""))
    ch = production.post_production(runs, products(spark), mv, warehouses(spark), None, AS_OF)
    assert _verdicts(ch) == {1: ("posted", None), 2: ("rejected", "insufficient_stock"),
                             3: ("rejected", "item_not_found")}
    moves = sorted((r.movement_type, float(r.quantity))
                   for r in ch.tables["stock_movements"].collect())
    assert moves == [("consume_out", -1.0), ("production_in", 1.0)]


def test_partner_names_are_unique_per_type(spark):
    partners = frame(spark, "partners", [
        dict(id=1, partner_type="supplier", name="Acme", is_active=True, created_at=T0,
             updated_at=T0)])
    req = spark.createDataFrame(
        [(1, None, "supplier", " Acme "), (2, None, "customer", "Acme"),
         (3, None, "customer", "Acme"), (4, None, "vendor", "Zed"), (5, 1, "supplier", "Acme2")],
        "seq long, id long, partner_type string, name string")
    for c in ("phone", "contact_name", "address", "note"):
        req = req.withColumn(c, F.lit(None).cast("string"))
    req = req.withColumn("is_active", F.lit(True))
    ch = master.upsert_partners(req, partners, AS_OF)
    assert _verdicts(ch) == {1: ("rejected", "duplicate_name"), 2: ("inserted", None),
                             3: ("rejected", "duplicate_name"),
                             4: ("rejected", "bad_partner_type"), 5: ("updated", None)}
