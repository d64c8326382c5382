"""Builders for small made-up tables used by the write-operator tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from shelfbook.sources.tables import SCHEMAS

T0 = datetime(2026, 1, 1, 9, 0, 0)


def frame(spark, name, rows):
    """A table of ``name`` from partial rows; missing columns are null or empty."""
    schema = SCHEMAS[name]
    full = []
    for r in rows:
        row = {}
        for f in schema.fields:
            v = r.get(f.name)
            if v is None and f.dataType.typeName() == "array":
                v = []
            if isinstance(v, (int, float)) and f.dataType.typeName() == "decimal":
                v = Decimal(str(v))
            row[f.name] = v
        full.append(row)
    return spark.createDataFrame(full, schema)


def D(x) -> Decimal:
    return Decimal(str(x))


def products(spark):
    """Made up for the tests: a part that isn't sold, and a product made of it with a safety stock."""
    common = dict(unit="pc", is_active=True, is_packaging=False, safety_stock=0, lead_days=0,
                  default_warehouse_id=1, created_at=T0, updated_at=T0)
    part = dict(common, id=1, item_code="PART-OAK", item_name="oak board", item_type="material",
                is_producible=False, is_sellable=False, purchase_price=7, cost_price=7, sale_price=0)
    made = dict(common, id=2, item_code="SHELF-3", item_name="wall shelf", item_type="finished", sku="WS3",
                is_producible=True, is_sellable=True, purchase_price=0, cost_price=22, sale_price=45,
                safety_stock=2, bom=[dict(id=1, component_item_id=1, quantity=D(1), note=None, created_at=T0)])
    return frame(spark, "products", [part, made])


def warehouses(spark):
    return frame(spark, "warehouses", [
        dict(id=1, name="main", is_active=True, created_at=T0, updated_at=T0,
             locations=[dict(id=1, location_code="A-01", note=None, is_active=True)]),
    ])


def movements(spark, rows=()):
    base = []
    for i, (item, wh, qty, mtype, source) in enumerate(rows, start=1):
        base.append(dict(id=i, movement_no=f"M{i}", movement_type=mtype, status="active",
                         row_version=0, item_id=item, warehouse_id=wh, quantity=D(qty),
                         unit_cost=D(1), source_type=source, source_no=f"S{i}",
                         created_at=T0, updated_at=T0))
    return frame(spark, "stock_movements", base)


def empty(spark, name):
    return frame(spark, name, [])
