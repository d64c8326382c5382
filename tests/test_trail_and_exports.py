"""The audit trail and exported reports.  All rows are made up for the tests."""

import csv
import glob
from datetime import datetime

from pyspark.sql import functions as F

from shelfbook.operators import audit
from shelfbook.sources.reports import export_report
from shelfbook.sources.tables import SCHEMAS, Tables
from tests.helpers import D, T0, empty, frame, movements, products, warehouses

AS_OF = datetime(2026, 7, 1)


def test_each_changed_field_has_a_log_row(spark):
    numbers = {"stock_movements": "movement_no", **{name: number for name, (_, number) in audit.LOGGED.items()}}
    for table, number in numbers.items():
        row = dict(status="active", row_version=0, created_at=T0, updated_at=T0)
        before = frame(spark, table, [dict(row, id=1, **{number: "A"}), dict(row, id=2, **{number: "B"})])
        after = frame(spark, table, [dict(row, id=1, status="voided", row_version=1, **{number: "C"}), dict(row, id=2, row_version=9, **{number: "B"}),
                                     dict(row, id=3, **{number: "D"})])
        found = {(r.entity_id, r.action, r.detail) for r in audit.field_changes(before, after, table, "me", AS_OF).collect()}
        assert found == {(1, "update", f"{number}: A -> C"), (1, "update", "status: active -> voided"), (3, "create", "")}
    line = dict(id=1, item_id=1, quantity=D(1), sale_price=D(1), line_amount=D(1), shipped_quantity=D(0))
    old, new = (frame(spark, "sales_orders", [dict(id=1, order_no="A", lines=lines)]) for lines in ([], [line]))
    assert [r.detail[:12] for r in audit.field_changes(old, new, "order", "me", AS_OF).collect()] == ["lines: [] ->"]


def test_history_of_stored_records(spark):
    rows = frame(spark, "sales_orders", [dict(id=1, order_no="A", status="shipped", row_version=3, created_at=T0, shipped_at=AS_OF),
                                         dict(id=2, order_no="B", status="locked", row_version=0, created_at=T0)])
    found = sorted((r.entity_id, r.action, r.detail, r.created_at) for r in audit.record_history(rows, "order", "order_no").collect())
    assert found == [(1, "create", "A", T0), (1, "status", "shipped", AS_OF), (1, "update", "version 1", T0), (1, "update", "version 2", T0), (2, "create", "B", T0)]


def test_line_breaks_do_not_change_the_row_count(spark, tmp_path):
    named = products(spark).withColumn("item_name", F.concat("item_name", F.lit("\nsecond line, \"quoted\"")))
    tables = {name: empty(spark, name) for name in SCHEMAS} | {
        "products": named, "warehouses": warehouses(spark), "stock_movements": movements(spark, [(1, 1, 4, "adjust_in", "manual")])}
    found = {r.report: r for r in export_report(Tables(spark, "", tables), str(tmp_path)).collect()}
    assert found["stock"].rows == 2 and found["orders"].rows == 0 and len(found) == 7
    written = [row for path in glob.glob(f"{found['stock'].path}/*.csv") for row in csv.reader(open(path, encoding="utf-8"), escapechar="\\")]
    assert any("second line" in cell for row in written for cell in row)
