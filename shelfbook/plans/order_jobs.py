"""Order jobs over a data folder.

The request sets here follow standing warehouse rules, so they need no
input beyond the stored tables: reserve every pending order, number the
parcels of locked orders, ship the orders that already carry a parcel
number, cancel pending orders left untouched for too long.  Changed rows are
saved to ``output``, or a new folder under the checkpoint folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfbook.operators import edit_forms, orders
from shelfbook.operators.ids import with_positions
from shelfbook.plans.saving import saved
from shelfbook.sources.tables import Tables

AS_OF = datetime(2026, 7, 1, 0, 0, 0)


def _in_arrival_order(df: DataFrame) -> DataFrame:
    return with_positions(df, ["created_at", "id"]).withColumnRenamed("id", "order_id")


def normalize_lines(spark: SparkSession, folder: str) -> DataFrame:
    return orders.normalize_lines(Tables(spark, folder)["sales_orders"])


def assign_tracking_numbers(spark: SparkSession, folder: str, prefix: str = "YT2607",
                            start: int = 1, width: int = 3, given: str = "") -> DataFrame:
    return orders.assign_tracking_numbers(Tables(spark, folder)["sales_orders"], prefix, start,
                                          width, given)


def reserve_orders(spark: SparkSession, folder: str, as_of: datetime = AS_OF, output: str | None = None) -> DataFrame:
    """Reserve stock for every pending order, oldest first."""
    t = Tables(spark, folder)
    so = t["sales_orders"]
    requests = _in_arrival_order(so.filter(F.col("status") == "pending_review")
                                 .select("id", "created_at"))
    return saved(spark, orders.reserve_orders(requests, so, t["stock_movements"], t["warehouses"], as_of), output)


def ship_orders(spark: SparkSession, folder: str, as_of: datetime = AS_OF, output: str | None = None) -> DataFrame:
    """Ship every open order that already carries a parcel number, oldest first."""
    t = Tables(spark, folder)
    so = t["sales_orders"]
    labelled = so.filter(F.col("status").isin(*orders.OPEN_STATUSES)
                         & (F.coalesce(F.trim("tracking_no"), F.lit("")) != ""))
    requests = _in_arrival_order(labelled.select("id", "created_at", "logistics_company",
                                                 "tracking_no"))
    return saved(spark, orders.ship_orders(requests, so, t["stock_movements"], t["products"],
                                           t["account_entries"], t["warehouses"], as_of), output)


def cancel_orders(spark: SparkSession, folder: str, as_of: datetime = AS_OF, output: str | None = None) -> DataFrame:
    """Cancel pending orders and void locked ones.

    A void quotes the version read with the order, as a user's screen would.
    """
    t = Tables(spark, folder)
    so = t["sales_orders"]
    open_orders = so.filter(F.col("status").isin(*orders.OPEN_STATUSES))
    requests = _in_arrival_order(open_orders.select(
        "id", "created_at", F.when(F.col("status") == "locked", "void").otherwise("cancel")
        .alias("action"), F.col("row_version").cast("string").alias("expected_version")))
    return saved(spark, orders.cancel_orders(requests, so, as_of), output)


def edit_order_headers(spark: SparkSession, folder: str, as_of: datetime = AS_OF, output: str | None = None) -> DataFrame:
    """Apply the stored header forms to open orders."""
    t = Tables(spark, folder)
    return saved(spark, edit_forms.edit_order_headers(t["edit_forms"].where("form = 'order'"), t["sales_orders"],
                                                      t["stock_movements"], t["warehouses"], as_of), output)
