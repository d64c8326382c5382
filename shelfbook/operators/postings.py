"""Rows the ledgers and order tables gain when a request is accepted.

Shared by every write operator so that all postings have one layout: new
stock movements, money entries and order updates, projected from a frame of
accepted requests.  Numbers are derived from the request position and the
run's ``as_of`` stamp, never from the wall clock.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfbook.operators.ids import add_base, line_number

DEC = "decimal(18,6)"


def ts(value: datetime) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def stamp(as_of: datetime) -> str:
    return as_of.strftime("%Y%m%d%H%M%S")


def padded(seq: Column) -> Column:
    """A position as text of at least eight digits."""
    digits = seq.cast("string")
    return F.lpad(digits, F.greatest(F.lit(8), F.length(digits)), "0")


def number(prefix: str, as_of: datetime, seq: Column, suffix: Column | None = None) -> Column:
    """A document or ledger number: prefix, run stamp, zero-padded position."""
    parts = [F.lit(prefix + stamp(as_of)), padded(seq)]
    if suffix is not None:
        parts += [F.lit("-"), suffix.cast("string")]
    return F.concat(*parts)


def movement_rows(df: DataFrame, id_col: Column, movement_no: Column, source_type: Column,
                  source_no: Column, note: Column, as_of: datetime,
                  document_id: Column | None = None, partner_id: Column | None = None,
                  created_by: str = "import") -> DataFrame:
    """Project new stock-ledger rows from a frame with item_id, warehouse_id,
    movement_type, quantity (signed) and unit_cost."""
    now = ts(as_of)
    return df.select(
        id_col.cast("long").alias("id"), movement_no.alias("movement_no"), "movement_type",
        F.lit("active").alias("status"), F.lit(0).alias("row_version"),
        F.lit(None).cast("string").alias("reversed_movement_no"),
        F.lit(None).cast("timestamp_ntz").alias("voided_at"),
        F.lit(None).cast("string").alias("voided_by"), "item_id", "warehouse_id",
        F.col("quantity").cast(DEC).alias("quantity"),
        F.col("unit_cost").cast(DEC).alias("unit_cost"), source_type.alias("source_type"),
        source_no.alias("source_no"),
        (document_id if document_id is not None else F.lit(None)).cast("long")
        .alias("document_id"),
        (partner_id if partner_id is not None else F.lit(None)).cast("long").alias("partner_id"),
        note.alias("note"), F.lit(created_by).alias("created_by"), now.alias("created_at"),
        now.alias("updated_at"))


def entry_rows(df: DataFrame, id_col: Column, entry_no: Column, partner_id: Column,
               account_type: Column, direction: Column, amount: Column, source_type: Column,
               source_no: Column, note: Column, as_of: datetime,
               created_by: str = "import") -> DataFrame:
    """Project new money-ledger rows (amount stored unsigned)."""
    now = ts(as_of)
    return df.select(
        id_col.cast("long").alias("id"), entry_no.alias("entry_no"),
        F.lit("active").alias("status"), F.lit(0).alias("row_version"),
        F.lit(None).cast("string").alias("reversed_entry_no"),
        F.lit(None).cast("timestamp_ntz").alias("voided_at"),
        F.lit(None).cast("string").alias("voided_by"), partner_id.cast("long").alias("partner_id"),
        account_type.alias("account_type"), direction.alias("direction"),
        F.abs(amount).cast(DEC).alias("amount"), source_type.alias("source_type"),
        source_no.alias("source_no"), note.alias("note"), F.lit(created_by).alias("created_by"),
        now.alias("created_at"), now.alias("updated_at"))


def ship_changes(shipped: DataFrame, sales_orders: DataFrame, movements: DataFrame,
                 products: DataFrame, entries: DataFrame, as_of: datetime,
                 carrier: Column, tracking: Column) -> dict[str, DataFrame]:
    """Ledger rows and order updates for accepted shipments (``seq, order_id``)."""
    now = ts(as_of)
    checked = F.col("warehouse_id") if "warehouse_id" in shipped.columns else F.lit(None)
    picked = shipped.select("seq", "order_id", checked.cast("long").alias("_checked"), carrier.alias("_carrier"),
                            tracking.alias("_tracking"))
    orders = sales_orders.join(picked.withColumnRenamed("order_id", "id"), "id")
    lines = orders.select("seq", F.col("id").alias("order_id"), "order_no",
                          F.coalesce("_checked", "warehouse_id").alias("warehouse_id"),
                          "customer_id", F.posexplode("lines").alias("pos", "l"))
    costs = products.select(F.col("id").alias("item_id"), F.col("cost_price").alias("unit_cost"))
    issue = (add_base(lines.select("*", F.col("l.item_id").alias("item_id"),
                                   (-F.col("l.quantity")).alias("quantity"))
                      .join(costs, "item_id", "left"), movements, "_base")
             .withColumn("movement_type", F.lit("sale_out"))
             .withColumn("unit_cost", F.coalesce("unit_cost", F.lit(0).cast(DEC))))
    new_mv = movement_rows(
        issue, F.col("_base") + line_number(F.col("seq"), F.col("pos")),
        F.concat(F.lit("SMS" + stamp(as_of)), padded(F.col("seq")),
                 F.lit("-"), (F.col("pos") + 1).cast("string")),
        F.lit("sales_order"), F.col("order_no"), F.lit(None).cast("string"), as_of,
        partner_id=F.col("customer_id"))
    with_customer = add_base(orders.filter(F.col("customer_id").isNotNull()), entries, "_base")
    new_en = entry_rows(
        with_customer, F.col("_base") + F.col("seq"),
        F.concat(F.lit("AES" + stamp(as_of)), padded(F.col("seq"))),
        F.col("customer_id"), F.lit("receivable"), F.lit("increase"),
        F.col("total_amount"), F.lit("sales_order"), F.col("order_no"),
        F.lit(None).cast("string"), as_of)
    released = F.transform("locks", lambda k: F.when(
        k["status"] == "locked",
        k.withField("status", F.lit("released")).withField("released_at", now)).otherwise(k))
    new_orders = orders.select(
        *[F.col(c) for c in sales_orders.columns if c not in (
            "status", "row_version", "shipped_at", "logistics_company", "tracking_no",
            "updated_at", "locks")],
        F.lit("shipped").alias("status"), (F.col("row_version") + 1).alias("row_version"),
        now.alias("shipped_at"), F.col("_carrier").alias("logistics_company"),
        F.col("_tracking").alias("tracking_no"), now.alias("updated_at"),
        released.alias("locks")).select(*sales_orders.columns)
    return {"stock_movements": new_mv, "account_entries": new_en, "sales_orders": new_orders}
