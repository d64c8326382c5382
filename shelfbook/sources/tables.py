"""Typed scans of the stored tables.

Every table is one Parquet dataset ``<folder>/<name>.parquet``.  Readers take
the folder as an argument; nothing here knows where data lives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEC = T.DecimalType(18, 6)
TS = T.TimestampNTZType()


def _f(name, dtype, nullable=True):
    return T.StructField(name, dtype, nullable)


LOCATION = T.StructType([_f("id", T.LongType()), _f("location_code", T.StringType()),
                         _f("note", T.StringType()), _f("is_active", T.BooleanType())])
BOM_LINE = T.StructType([_f("id", T.LongType()), _f("component_item_id", T.LongType()),
                         _f("quantity", DEC), _f("note", T.StringType()), _f("created_at", TS)])
ORDER_LINE = T.StructType([_f("id", T.LongType()), _f("item_id", T.LongType()),
                           _f("quantity", DEC), _f("sale_price", DEC),
                           _f("line_amount", DEC), _f("shipped_quantity", DEC)])
ORDER_LOCK = T.StructType([_f("id", T.LongType()), _f("item_id", T.LongType()),
                           _f("warehouse_id", T.LongType()), _f("quantity", DEC),
                           _f("status", T.StringType()), _f("created_at", TS),
                           _f("released_at", TS)])
DOCUMENT_LINE = T.StructType([_f("id", T.LongType()), _f("item_id", T.LongType()),
                              _f("warehouse_id", T.LongType()), _f("quantity", DEC),
                              _f("unit_price", DEC), _f("line_amount", DEC),
                              _f("note", T.StringType())])

S, L, I, B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()

SCHEMAS: dict[str, T.StructType] = {
    "warehouses": T.StructType([
        _f("id", L), _f("name", S), _f("note", S), _f("is_active", B), _f("created_at", TS),
        _f("updated_at", TS), _f("locations", T.ArrayType(LOCATION))]),
    "partners": T.StructType([
        _f("id", L), _f("partner_type", S), _f("name", S), _f("phone", S), _f("contact_name", S),
        _f("address", S), _f("note", S), _f("is_active", B), _f("created_at", TS),
        _f("updated_at", TS)]),
    "products": T.StructType([
        _f("id", L), _f("item_code", S), _f("item_name", S), _f("item_type", S), _f("category", S),
        _f("unit", S), _f("sku", S), _f("barcode", S), _f("spec", S),
        _f("default_warehouse_id", L), _f("default_location_id", L), _f("platform_sku", S),
        _f("supplier_id", L), _f("lead_days", I), _f("is_producible", B), _f("is_packaging", B),
        _f("is_sellable", B), _f("is_active", B), _f("safety_stock", DEC),
        _f("purchase_price", DEC), _f("cost_price", DEC), _f("sale_price", DEC), _f("note", S),
        _f("created_at", TS), _f("updated_at", TS), _f("bom", T.ArrayType(BOM_LINE))]),
    "stock_movements": T.StructType([
        _f("id", L), _f("movement_no", S), _f("movement_type", S), _f("status", S),
        _f("row_version", I), _f("reversed_movement_no", S), _f("voided_at", TS),
        _f("voided_by", S), _f("item_id", L), _f("warehouse_id", L), _f("quantity", DEC),
        _f("unit_cost", DEC), _f("source_type", S), _f("source_no", S), _f("document_id", L),
        _f("partner_id", L), _f("note", S), _f("created_by", S), _f("created_at", TS),
        _f("updated_at", TS)]),
    "sales_orders": T.StructType([
        _f("id", L), _f("order_no", S), _f("source_channel", S), _f("platform", S),
        _f("shop_name", S), _f("customer_id", L), _f("customer_name", S), _f("status", S),
        _f("row_version", I), _f("reversed_order_no", S), _f("warehouse_id", L),
        _f("total_amount", DEC), _f("locked_at", TS), _f("shipped_at", TS),
        _f("logistics_company", S), _f("tracking_no", S), _f("note", S), _f("created_by", S),
        _f("created_at", TS), _f("updated_at", TS), _f("lines", T.ArrayType(ORDER_LINE)),
        _f("locks", T.ArrayType(ORDER_LOCK))]),
    "trade_documents": T.StructType([
        _f("id", L), _f("document_no", S), _f("document_type", S), _f("source_channel", S),
        _f("partner_id", L), _f("status", S), _f("row_version", I), _f("reversed_from_id", L),
        _f("reversed_document_no", S), _f("voided_at", TS), _f("voided_by", S),
        _f("total_amount", DEC), _f("paid_amount", DEC), _f("note", S), _f("created_by", S),
        _f("created_at", TS), _f("updated_at", TS), _f("lines", T.ArrayType(DOCUMENT_LINE))]),
    "account_entries": T.StructType([
        _f("id", L), _f("entry_no", S), _f("status", S), _f("row_version", I),
        _f("reversed_entry_no", S), _f("voided_at", TS), _f("voided_by", S),
        _f("partner_id", L), _f("account_type", S), _f("direction", S), _f("amount", DEC),
        _f("source_type", S), _f("source_no", S), _f("note", S), _f("created_by", S),
        _f("created_at", TS), _f("updated_at", TS)]),
    "platform_settlements": T.StructType([
        _f("id", L), _f("settlement_no", S), _f("status", S), _f("row_version", I),
        _f("reversed_settlement_no", S), _f("voided_at", TS), _f("voided_by", S),
        _f("platform", S), _f("amount", DEC), _f("commission", DEC), _f("freight", DEC),
        _f("refund_amount", DEC), _f("net_amount", DEC), _f("settled_at", S), _f("note", S),
        _f("created_at", TS), _f("updated_at", TS)]),
    "return_inbounds": T.StructType([
        _f("id", L), _f("tracking_no", S), _f("order_no", S), _f("item_id", L),
        _f("raw_product_name", S), _f("raw_sku", S), _f("customer_name", S), _f("quantity", DEC),
        _f("status", S), _f("stock_movement_id", L), _f("raw_payload", S), _f("created_at", TS),
        _f("updated_at", TS)]),
    "return_events": T.StructType([_f("received_at", TS), _f("body", S)]),
    "scan_records": T.StructType([
        _f("id", L), _f("barcode", S), _f("product_name", S), _f("customer_name", S),
        _f("match_status", S), _f("anomaly_note", S), _f("first_scanned_at", TS),
        _f("customer_return_id", L), _f("quantity", T.DoubleType()), _f("qty", L),
        _f("return_qty", S), _f("product_qty", L)]),
    "import_rows": T.StructType([
        _f("file_name", S), _f("kind", S), _f("row_no", I), _f("cells", T.ArrayType(S))]),
}

# Defaults that older data may lack: a column added later is filled with
# these values when it is missing from the stored files.
COLUMN_DEFAULTS: dict[str, dict[str, object]] = {
    "stock_movements": {"status": "active", "row_version": 0},
    "account_entries": {"status": "active", "row_version": 0},
    "platform_settlements": {"status": "active", "row_version": 0},
    "trade_documents": {"status": "confirmed", "row_version": 0, "source_channel": "manual",
                        "paid_amount": 0},
    "sales_orders": {"status": "pending_review", "row_version": 0, "source_channel": "manual",
                     "total_amount": 0},
    "products": {"unit": "件", "lead_days": 0, "is_producible": False, "is_packaging": False,
                 "is_sellable": False, "is_active": True, "safety_stock": 0,
                 "purchase_price": 0, "cost_price": 0, "sale_price": 0},
    "partners": {"is_active": True},
    "warehouses": {"is_active": True},
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Plain Parquet scan of one stored table."""
    return spark.read.parquet(table_path(folder, name))


def conform(df: DataFrame, name: str) -> DataFrame:
    """Bring a scan to the current schema of ``name``.

    Columns missing from older files appear with their default (or null),
    existing columns are cast to the current type, and extra columns are
    dropped, so every reader downstream sees one layout.
    """
    schema = SCHEMAS[name]
    defaults = COLUMN_DEFAULTS.get(name, {})
    present = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            col = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                col = col.cast(field.dataType)
        else:
            col = F.lit(None).cast(field.dataType)
        if field.name in defaults:
            col = F.coalesce(col, F.lit(defaults[field.name]).cast(field.dataType))
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_conformed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Typed scan: the stored files read and conformed to the current schema."""
    return conform(read_table(spark, folder, name), name)


class Tables:
    """Lazy, memoised access to the tables of one folder.

    ``Tables(spark, folder)["stock_movements"]`` is a plain Parquet scan;
    Catalyst prunes columns and pushes filters into it per query.
    """

    def __init__(self, spark: SparkSession, folder: str, overrides: dict | None = None):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A copy where some tables are replaced, e.g. by the output of a write."""
        merged = dict(self._cache)
        merged.update(frames)
        return Tables(self.spark, self.folder, merged)
