"""Stock positions: on hand, reserved and available, and the reports built on them.

On hand is the sum of the signed quantities of active stock movements; a
reservation is an open lock entry on a sales order.  Balances are never
stored, so every figure here is one aggregate over the ledger followed by
joins to the (much smaller) product dimension.  Aggregating before joining
keeps the shuffle at one row per key per partition (map-side partial sums).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfbook.functions.text import apply_filters, keyword_filter
from shelfbook.operators.common import d28, ranked_top_k, zero


def active_movements(movements: DataFrame) -> DataFrame:
    return movements.filter(F.col("status") == "active")


def open_locks(sales_orders: DataFrame) -> DataFrame:
    """Lock entries with status 'locked', whatever the order's status."""
    return (sales_orders.select(F.col("id").alias("order_id"), F.explode("locks").alias("k"))
            .select("order_id", "k.id", "k.item_id", "k.warehouse_id", "k.quantity", "k.status")
            .filter(F.col("status") == "locked")
            .select(F.col("id").alias("lock_id"), "order_id", "item_id", "warehouse_id",
                    "quantity"))


def on_hand(movements: DataFrame, keys: list[str], name: str = "on_hand",
            include_voided: bool = False) -> DataFrame:
    src = movements if include_voided else active_movements(movements)
    return src.groupBy(*keys).agg(d28(F.sum("quantity")).alias(name))


def locked(sales_orders: DataFrame, keys: list[str], name: str = "locked") -> DataFrame:
    return open_locks(sales_orders).groupBy(*keys).agg(d28(F.sum("quantity")).alias(name))


def warehouse_stock(movements: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """On hand, locked and available per (item_id, warehouse_id).

    A pair appears when it has an active movement or an open lock; a missing
    side counts as 0.  Items without a product row are kept.
    """
    keys = ["item_id", "warehouse_id"]
    joined = on_hand(movements, keys).join(locked(sales_orders, keys), keys, "full_outer")
    oh = F.coalesce("on_hand", zero())
    lk = F.coalesce("locked", zero())
    return joined.select("item_id", "warehouse_id", d28(oh).alias("on_hand"),
                         d28(lk).alias("locked"), d28(oh - lk).alias("available"))


def stock_summary(products: DataFrame, movements: DataFrame, sales_orders: DataFrame,
                  warehouses: DataFrame) -> DataFrame:
    """Per active product: on hand, locked and available over all warehouses.

    ``warehouse_name`` is only the product's default warehouse.  Products with
    no movement stay with zeros; ledger rows of unknown products drop out.
    """
    items = products.filter(F.col("is_active"))
    oh = on_hand(movements, ["item_id"]).withColumnRenamed("item_id", "id")
    lk = locked(sales_orders, ["item_id"]).withColumnRenamed("item_id", "id")
    wh = F.broadcast(warehouses.select(F.col("id").alias("default_warehouse_id"),
                                       F.col("name").alias("warehouse_name")))
    joined = (items.join(oh, "id", "left").join(lk, "id", "left")
              .join(wh, "default_warehouse_id", "left"))
    o = F.coalesce("on_hand", zero())
    k = F.coalesce("locked", zero())
    return joined.select(F.col("id").alias("item_id"), "item_code", "item_name", "item_type",
                         "warehouse_name", d28(o).alias("on_hand"), d28(k).alias("locked"),
                         d28(o - k).alias("available"), "safety_stock")


def item_catalog(products: DataFrame, movements: DataFrame, keyword: str | None = None,
                 item_type: str | None = None, include_voided: bool = True) -> DataFrame:
    """Every product, active or not, with a stock sum.

    By default the stock figure includes voided movements, as the catalog
    page always has; pass ``include_voided=False`` for the ledger balance.
    """
    stock = on_hand(movements, ["item_id"], "stock", include_voided=include_voided)
    stock = stock.withColumnRenamed("item_id", "id")
    items = apply_filters(products,
                          (F.col("item_type") == item_type) if item_type else None,
                          keyword_filter(["item_code", "item_name", "sku", "barcode"], keyword))
    return (items.join(stock, "id", "left")
            .select(F.col("id").alias("item_id"), "item_code", "item_name", "item_type", "sku",
                    "barcode", "is_active", d28(F.coalesce("stock", zero())).alias("stock"),
                    "updated_at"))


def _active_items_with_on_hand(products: DataFrame, movements: DataFrame) -> DataFrame:
    oh = on_hand(movements, ["item_id"]).withColumnRenamed("item_id", "id")
    return (products.filter(F.col("is_active")).join(oh, "id", "left")
            .withColumn("on_hand", d28(F.coalesce("on_hand", zero()))))


def low_stock(products: DataFrame, movements: DataFrame, limit: int = 10) -> DataFrame:
    """Active products with safety stock whose on hand is at or below it, lowest first."""
    cand = (_active_items_with_on_hand(products, movements)
            .filter((F.col("safety_stock") > 0) & (F.col("on_hand") <= F.col("safety_stock"))))
    top = ranked_top_k(cand, limit, F.col("on_hand").asc(), F.col("id").asc())
    return top.select(F.col("rank").cast("int"), F.col("id").alias("item_id"), "item_code",
                      "item_name", "on_hand", "safety_stock")


def negative_stock(products: DataFrame, movements: DataFrame) -> DataFrame:
    """Active products whose all-warehouse on hand is strictly below zero."""
    oh = on_hand(movements, ["item_id"]).filter(F.col("on_hand") < 0)
    return (products.filter(F.col("is_active")).join(oh.withColumnRenamed("item_id", "id"), "id")
            .select(F.col("id").alias("item_id"), "item_code", "item_name", "on_hand"))


def purchase_suggestions(products: DataFrame, movements: DataFrame, partners: DataFrame,
                         as_of: datetime) -> DataFrame:
    """Replenishment suggestion per active product with safety stock.

    One pass over the ledger gives both the stock and the units sold in the
    30 days before ``as_of``; the window has no upper bound.  A product is
    listed when it is at or below safety stock or sold anything, and
    ``suggest_qty = max(0, round(safety + sales_30 / 30 * max(lead_days, 1) - stock, 2))``.
    """
    since = F.lit(as_of - timedelta(days=30)).cast("timestamp_ntz")
    sale = (F.col("movement_type") == "sale_out") & (F.col("created_at") >= since)
    agg = (active_movements(movements).groupBy("item_id")
           .agg(d28(F.sum("quantity")).alias("stock"),
                d28(F.sum(F.when(sale, -F.col("quantity")))).alias("sales_30"))
           .withColumnRenamed("item_id", "id"))
    suppliers = partners.select(F.col("id").alias("supplier_id"),
                                F.col("name").alias("supplier_name"))
    items = (products.filter(F.col("is_active") & (F.col("safety_stock") > 0))
             .join(agg, "id", "left")
             .withColumn("stock", d28(F.coalesce("stock", zero())))
             .withColumn("sales_30", d28(F.coalesce("sales_30", zero())))
             .filter((F.col("stock") <= F.col("safety_stock")) | (F.col("sales_30") > 0)))
    lead = F.greatest(F.col("lead_days"), F.lit(1))
    raw = (F.col("safety_stock") * 30 + F.col("sales_30") * lead - F.col("stock") * 30) / 30
    suggest = F.greatest(F.lit(0), F.round(raw, 2)).cast("decimal(28,2)")
    return (items.join(suppliers, "supplier_id", "left")
            .select(F.col("id").alias("item_id"), "item_code", "item_name", "stock",
                    "safety_stock", "sales_30", "lead_days", suggest.alias("suggest_qty"),
                    "supplier_name"))


def warehouse_low_stock(summary: DataFrame, limit: int = 8) -> DataFrame:
    """Workbench list: available at or below safety stock, in stock-page order."""
    cand = summary.filter((F.col("safety_stock") > 0)
                          & (F.col("available") <= F.col("safety_stock")))
    top = ranked_top_k(cand, limit, F.col("item_type").asc(), F.col("item_name").asc(),
                       F.col("item_id").asc())
    return top.select(F.col("rank").cast("int"), "item_id", "item_code", "item_name", "available",
                      "safety_stock")


def stock_alerts(summary: DataFrame) -> DataFrame:
    """Below-safety (strict) and oversold flags on available stock."""
    below: Column = (F.col("safety_stock") > 0) & (F.col("available") < F.col("safety_stock"))
    return summary.select("item_id", "available", below.alias("below_safety"),
                          (F.col("available") < 0).alias("oversold"))


# The same reports as SQL (DuckDB) over views named like the tables, used by the tests.
_LOCKS_CTE = """
lock_rows AS (
  SELECT k.item_id AS item_id, k.warehouse_id AS warehouse_id, k.quantity AS quantity
  FROM (SELECT unnest(locks) AS k FROM sales_orders) WHERE k.status = 'locked')"""

WAREHOUSE_STOCK_SQL = f"""
WITH oh AS (SELECT item_id, warehouse_id, SUM(quantity) AS q FROM stock_movements
            WHERE status = 'active' GROUP BY item_id, warehouse_id),
{_LOCKS_CTE},
lk AS (SELECT item_id, warehouse_id, SUM(quantity) AS q FROM lock_rows GROUP BY item_id, warehouse_id)
SELECT COALESCE(oh.item_id, lk.item_id) AS item_id,
       COALESCE(oh.warehouse_id, lk.warehouse_id) AS warehouse_id,
       CAST(COALESCE(oh.q, 0) AS DECIMAL(28,6)) AS on_hand,
       CAST(COALESCE(lk.q, 0) AS DECIMAL(28,6)) AS locked,
       CAST(COALESCE(oh.q, 0) - COALESCE(lk.q, 0) AS DECIMAL(28,6)) AS available
FROM oh FULL OUTER JOIN lk ON oh.item_id = lk.item_id AND oh.warehouse_id = lk.warehouse_id
"""

STOCK_SUMMARY_SQL = f"""
WITH oh AS (SELECT item_id, SUM(quantity) AS q FROM stock_movements WHERE status = 'active'
            GROUP BY item_id),
{_LOCKS_CTE},
lk AS (SELECT item_id, SUM(quantity) AS q FROM lock_rows GROUP BY item_id)
SELECT p.id AS item_id, p.item_code, p.item_name, p.item_type, w.name AS warehouse_name,
       CAST(COALESCE(oh.q, 0) AS DECIMAL(28,6)) AS on_hand,
       CAST(COALESCE(lk.q, 0) AS DECIMAL(28,6)) AS locked,
       CAST(COALESCE(oh.q, 0) - COALESCE(lk.q, 0) AS DECIMAL(28,6)) AS available
FROM products p LEFT JOIN oh ON oh.item_id = p.id LEFT JOIN lk ON lk.item_id = p.id
LEFT JOIN warehouses w ON w.id = p.default_warehouse_id
WHERE p.is_active
"""

ITEM_CATALOG_SQL = """
WITH s AS (SELECT item_id, SUM(quantity) AS q FROM stock_movements GROUP BY item_id)
SELECT p.id AS item_id, p.item_code, p.item_name, p.item_type, p.sku, p.barcode, p.is_active,
       CAST(COALESCE(s.q, 0) AS DECIMAL(28,6)) AS stock, p.updated_at
FROM products p LEFT JOIN s ON s.item_id = p.id
"""

LOW_STOCK_SQL = """
WITH oh AS (SELECT item_id, SUM(quantity) AS q FROM stock_movements WHERE status = 'active'
            GROUP BY item_id),
c AS (SELECT p.id, p.item_code, p.item_name, CAST(COALESCE(oh.q, 0) AS DECIMAL(28,6)) AS on_hand,
             p.safety_stock
      FROM products p LEFT JOIN oh ON oh.item_id = p.id
      WHERE p.is_active AND p.safety_stock > 0 AND COALESCE(oh.q, 0) <= p.safety_stock)
SELECT CAST(row_number() OVER (ORDER BY on_hand, id) AS INTEGER) AS rank, id AS item_id,
       item_code, item_name, on_hand, safety_stock
FROM c ORDER BY on_hand, id LIMIT 10
"""

NEGATIVE_STOCK_SQL = """
WITH oh AS (SELECT item_id, SUM(quantity) AS q FROM stock_movements WHERE status = 'active'
            GROUP BY item_id)
SELECT p.id AS item_id, p.item_code, p.item_name, CAST(oh.q AS DECIMAL(28,6)) AS on_hand
FROM products p JOIN oh ON oh.item_id = p.id
WHERE p.is_active AND oh.q < 0
"""

PURCHASE_SUGGESTIONS_SQL = """
WITH agg AS (
  SELECT item_id, SUM(quantity) AS stock,
         SUM(CASE WHEN movement_type = 'sale_out'
                   AND created_at >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 30 DAY
                  THEN -quantity END) AS sales_30
  FROM stock_movements WHERE status = 'active' GROUP BY item_id),
c AS (
  SELECT p.id, p.item_code, p.item_name, CAST(COALESCE(a.stock, 0) AS DECIMAL(28,6)) AS stock,
         p.safety_stock, CAST(COALESCE(a.sales_30, 0) AS DECIMAL(28,6)) AS sales_30, p.lead_days,
         p.supplier_id
  FROM products p LEFT JOIN agg a ON a.item_id = p.id
  WHERE p.is_active AND p.safety_stock > 0)
SELECT c.id AS item_id, c.item_code, c.item_name, c.stock, c.safety_stock, c.sales_30, c.lead_days,
       CAST(GREATEST(0, ROUND((c.safety_stock * 30 + c.sales_30 * GREATEST(c.lead_days, 1)
                               - c.stock * 30) / 30, 2)) AS DECIMAL(28,2)) AS suggest_qty,
       s.name AS supplier_name
FROM c LEFT JOIN partners s ON s.id = c.supplier_id
WHERE c.stock <= c.safety_stock OR c.sales_30 > 0
"""

WAREHOUSE_LOW_STOCK_SQL = f"""
WITH s AS ({STOCK_SUMMARY_SQL.replace("p.item_type, w.name", "p.item_type, p.safety_stock, w.name")})
SELECT CAST(row_number() OVER (ORDER BY item_type, item_name, item_id) AS INTEGER) AS rank,
       item_id, item_code, item_name, available, safety_stock
FROM s WHERE safety_stock > 0 AND available <= safety_stock
ORDER BY item_type, item_name, item_id LIMIT 8
"""

STOCK_ALERTS_SQL = f"""
WITH s AS ({STOCK_SUMMARY_SQL.replace("p.item_type, w.name", "p.item_type, p.safety_stock, w.name")})
SELECT item_id, available, (safety_stock > 0 AND available < safety_stock) AS below_safety,
       available < 0 AS oversold
FROM s
"""
