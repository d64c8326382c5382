"""Product catalog views: display labels, bills of materials and material needs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfbook.functions.labels import MOVEMENT_TYPE_LABELS, SOURCE_TYPE_LABELS, decode
from shelfbook.operators.common import d28, default_warehouse_id, zero
from shelfbook.operators.stock import on_hand


def decode_labels(movements: DataFrame) -> DataFrame:
    """Display labels of each movement's type and source type."""
    return movements.select("id",
                            decode("movement_type", MOVEMENT_TYPE_LABELS)
                            .alias("movement_type_label"),
                            decode("source_type", SOURCE_TYPE_LABELS).alias("source_type_label"))


def bom_lines(products: DataFrame) -> DataFrame:
    """One row per bill-of-materials edge (repeats stay separate)."""
    return (products.select(F.col("id").alias("product_id"),
                            F.col("item_name").alias("product_name"), F.explode("bom").alias("b"))
            .select(F.col("b.id").alias("bom_line_id"), "product_id", "product_name",
                    F.col("b.component_item_id").alias("component_item_id"),
                    F.col("b.quantity").alias("quantity"), F.col("b.note").alias("note"),
                    F.col("b.created_at").alias("created_at")))


def bom_catalog(products: DataFrame) -> DataFrame:
    """Every edge with product name and the component's name and type."""
    comps = products.select(F.col("id").alias("component_item_id"),
                            F.col("item_name").alias("component_name"),
                            F.col("item_type").alias("component_type"))
    return (bom_lines(products).join(comps, "component_item_id", "left")
            .select("bom_line_id", "product_id", "product_name", "component_item_id",
                    "component_name", "component_type", "quantity", "created_at"))


def material_requirements(products: DataFrame, movements: DataFrame, warehouses: DataFrame,
                          runs: DataFrame | None = None, run_quantity: float = 1) -> DataFrame:
    """One-level component needs of production runs against stock in the run's warehouse.

    ``runs`` holds ``(product_id, warehouse_id, quantity)``; by default every
    active producible product with a bill of materials is run once
    (``run_quantity``) in its default warehouse, else the lowest warehouse id.
    Components are consumed as they are, not exploded further.
    """
    edges = (bom_lines(products).groupBy("product_id", "component_item_id")
             .agg(d28(F.sum("quantity")).alias("usage")))
    if runs is None:
        fallback = F.broadcast(default_warehouse_id(warehouses))
        runs = (products.filter(F.col("is_active") & F.col("is_producible") & (F.size("bom") > 0))
                .crossJoin(fallback)
                .select(F.col("id").alias("product_id"),
                        F.coalesce("default_warehouse_id", "fallback_warehouse_id")
                        .alias("warehouse_id"),
                        F.lit(run_quantity).cast("decimal(18,6)").alias("quantity")))
    stock = on_hand(movements, ["item_id", "warehouse_id"]).withColumnRenamed(
        "item_id", "component_item_id")
    need = (runs.join(edges, "product_id")
            .withColumn("required", d28(F.col("quantity") * F.col("usage")))
            .join(stock, ["component_item_id", "warehouse_id"], "left")
            .withColumn("on_hand", d28(F.coalesce("on_hand", zero()))))
    return need.select("product_id", "component_item_id", "warehouse_id", "required", "on_hand",
                       (F.col("on_hand") < F.col("required")).alias("short"))


DECODE_LABELS_SQL = """
SELECT id,
  CASE WHEN movement_type IS NULL OR movement_type = '' THEN '-'
       WHEN movement_type = 'purchase_in' THEN '采购入库' WHEN movement_type = 'sale_out' THEN '销售出库'
       WHEN movement_type = 'return_in' THEN '退货入库' WHEN movement_type = 'adjust_in' THEN '盘盈入库'
       WHEN movement_type = 'adjust_out' THEN '盘亏出库' WHEN movement_type = 'production_in' THEN '生产入库'
       WHEN movement_type = 'consume_out' THEN '领用出库' ELSE movement_type END AS movement_type_label,
  CASE WHEN source_type IS NULL OR source_type = '' THEN '-'
       WHEN source_type = 'manual' THEN '手工录入' WHEN source_type = 'import' THEN '批量导入'
       WHEN source_type = 'api' THEN 'API推送' WHEN source_type = 'sync' THEN '系统同步'
       WHEN source_type = 'purchase' THEN '采购单' WHEN source_type = 'sale' THEN '销售单'
       WHEN source_type = 'sales_order' THEN '订单发货' WHEN source_type = 'sales_order_red' THEN '订单红冲'
       WHEN source_type = 'purchase_void' THEN '采购作废' WHEN source_type = 'sale_void' THEN '销售作废'
       WHEN source_type = 'purchase_red_flush' THEN '采购红冲' WHEN source_type = 'sale_red_flush' THEN '销售红冲'
       WHEN source_type = 'payment' THEN '收付款' WHEN source_type = 'manual_adjust' THEN '手工调整'
       WHEN source_type = 'return_system' THEN 'API推送' WHEN source_type = 'return_system_db' THEN '系统同步'
       WHEN source_type = 'return_match' THEN '人工匹配' ELSE source_type END AS source_type_label
FROM stock_movements
"""

BOM_CATALOG_SQL = """
WITH b AS (SELECT id AS product_id, item_name AS product_name, unnest(bom) AS x FROM products)
SELECT b.x.id AS bom_line_id, b.product_id, b.product_name, b.x.component_item_id AS component_item_id,
       c.item_name AS component_name, c.item_type AS component_type, b.x.quantity AS quantity,
       b.x.created_at AS created_at
FROM b LEFT JOIN products c ON c.id = b.x.component_item_id
"""

MATERIAL_REQUIREMENTS_SQL = """
WITH runs AS (SELECT id AS product_id, COALESCE(default_warehouse_id, (SELECT MIN(id) FROM warehouses))
                     AS warehouse_id
              FROM products WHERE is_active AND is_producible AND len(bom) > 0),
e AS (SELECT product_id, x.component_item_id AS component_item_id, SUM(x.quantity) AS usage
      FROM (SELECT id AS product_id, unnest(bom) AS x FROM products) GROUP BY 1, 2),
s AS (SELECT item_id, warehouse_id, SUM(quantity) AS q FROM stock_movements WHERE status = 'active'
      GROUP BY 1, 2)
SELECT r.product_id, e.component_item_id, r.warehouse_id, CAST(1 * e.usage AS DECIMAL(28,6)) AS required,
       CAST(COALESCE(s.q, 0) AS DECIMAL(28,6)) AS on_hand, COALESCE(s.q, 0) < 1 * e.usage AS short
FROM runs r JOIN e ON e.product_id = r.product_id
LEFT JOIN s ON s.item_id = e.component_item_id AND s.warehouse_id = r.warehouse_id
"""
