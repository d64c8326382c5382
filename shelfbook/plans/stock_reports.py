"""Stock reports as jobs over a data folder."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfbook.operators import materials, stock, stock_history
from shelfbook.sources.tables import Tables

# The reports' standard "as of" instant: the day after the last stored day.
AS_OF = datetime(2026, 7, 1, 0, 0, 0)

# The months that the stored ledger spans.
FIRST_MONTH, LAST_MONTH = date(2025, 1, 1), date(2026, 6, 1)

SUMMARY_COLUMNS = ["item_id", "item_code", "item_name", "item_type", "warehouse_name", "on_hand",
                   "locked", "available"]


def _summary(t: Tables) -> DataFrame:
    return stock.stock_summary(t["products"], t["stock_movements"], t["sales_orders"],
                               t["warehouses"])


def warehouse_stock(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return stock.warehouse_stock(t["stock_movements"], t["sales_orders"])


def stock_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _summary(Tables(spark, folder)).select(*SUMMARY_COLUMNS)


def item_catalog(spark: SparkSession, folder: str, keyword: str = "") -> DataFrame:
    t = Tables(spark, folder)
    return stock.item_catalog(t["products"], t["stock_movements"], keyword=keyword)


def low_stock(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    t = Tables(spark, folder)
    return stock.low_stock(t["products"], t["stock_movements"], limit)


def negative_stock(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return stock.negative_stock(t["products"], t["stock_movements"])


def purchase_suggestions(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return stock.purchase_suggestions(t["products"], t["stock_movements"], t["partners"], as_of)


def warehouse_low_stock(spark: SparkSession, folder: str, limit: int = 8) -> DataFrame:
    return stock.warehouse_low_stock(_summary(Tables(spark, folder)), limit)


def stock_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return stock.stock_alerts(_summary(Tables(spark, folder)))


def monthly_stock(spark: SparkSession, folder: str, first: date = FIRST_MONTH, last: date = LAST_MONTH) -> DataFrame:
    return stock_history.monthly_stock(Tables(spark, folder)["stock_movements"], first, last)


def stock_valuation(spark: SparkSession, folder: str) -> DataFrame:
    return stock_history.stock_valuation(Tables(spark, folder)["stock_movements"])


def explode_materials(spark: SparkSession, folder: str) -> DataFrame:
    return materials.explode_materials(Tables(spark, folder)["products"])


def plan_materials(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return materials.plan_materials(t["products"], t["sales_orders"], t["stock_movements"])
