"""Labelled report exports written as distributed files.

Each report is a projection of an existing list with the column labels the
office uses.  Every report holds all rows; nothing is cut to a page size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfbook.functions.labels import ITEM_TYPE_LABELS, PARTNER_TYPE_LABELS, decode
from shelfbook.operators import finance, search, stock
from shelfbook.session import materialize
from shelfbook.sources.tables import Tables

# Column labels of each report, in order.
STOCK_LABELS = ["类型", "编号", "名称", "仓库", "库存", "锁定", "可用", "安全库存"]
ACCOUNT_LABELS = ["类型", "名称", "余额"]
RETURN_LABELS = ["时间", "状态", "快递单号", "订单号", "原始商品", "SKU", "匹配商品", "数量"]
PURCHASE_LABELS = ["时间", "单号", "供应商", "金额", "状态"]
SALES_LABELS = ["时间", "单号", "客户", "金额", "状态"]
ORDER_LABELS = ["时间", "订单号", "平台", "店铺", "客户", "金额", "状态", "物流", "快递单号"]
SETTLEMENT_LABELS = ["时间", "对账单号", "平台", "成交额", "佣金", "运费", "退款", "净额"]

REPORTS = ("stock", "accounts", "returns", "purchase", "sales", "orders", "settlements")


def _labelled(df: DataFrame, cols: list, labels: list[str]) -> DataFrame:
    return df.select(*[(F.col(c) if isinstance(c, str) else c).alias(label)
                       for c, label in zip(cols, labels)])


def report_frames(t: Tables) -> dict[str, DataFrame]:
    summary = stock.stock_summary(t["products"], t["stock_movements"], t["sales_orders"],
                                  t["warehouses"])
    balances = finance.partner_balances(t["partners"], t["account_entries"])
    returns = (t["return_inbounds"].join(
        t["products"].select(F.col("id").alias("item_id"), "item_name"), "item_id", "left"))
    docs = search.search_documents(t["trade_documents"], t["partners"], limit=None)
    orders = (t["sales_orders"].join(
        t["partners"].select(F.col("id").alias("customer_id"), F.col("name").alias("partner_name")),
        "customer_id", "left"))
    settlements = search.list_settlements(t["platform_settlements"], limit=None)
    return {
        "stock": _labelled(summary.orderBy("item_type", "item_name", "item_id"),
                           [decode("item_type", ITEM_TYPE_LABELS), "item_code", "item_name",
                            "warehouse_name", "on_hand", "locked", "available", "safety_stock"],
                           STOCK_LABELS),
        "accounts": _labelled(balances.orderBy("partner_type", "name", "partner_id"),
                              [decode("partner_type", PARTNER_TYPE_LABELS), "name", "balance"],
                              ACCOUNT_LABELS),
        "returns": _labelled(returns.orderBy(F.col("created_at").desc(), F.col("id").desc()),
                             ["created_at", "status", "tracking_no", "order_no",
                              "raw_product_name", "raw_sku", "item_name", "quantity"],
                             RETURN_LABELS),
        "purchase": _labelled(docs.filter(F.col("document_type") == "purchase"),
                              ["created_at", "document_no", "partner_name", "total_amount",
                               "status"], PURCHASE_LABELS),
        "sales": _labelled(docs.filter(F.col("document_type") == "sale"),
                           ["created_at", "document_no", "partner_name", "total_amount",
                            "status"], SALES_LABELS),
        "orders": _labelled(orders.orderBy(F.col("created_at").desc(), F.col("id").desc()),
                            ["created_at", "order_no", "platform", "shop_name",
                             F.coalesce(F.nullif(F.col("partner_name"), F.lit("")),
                                        F.col("customer_name")),
                             "total_amount", "status", "logistics_company", "tracking_no"],
                            ORDER_LABELS),
        "settlements": _labelled(settlements,
                                 ["created_at", "settlement_no", "platform", "amount",
                                  "commission", "freight", "refund_amount", "net_amount"],
                                 SETTLEMENT_LABELS),
    }


def export_report(t: Tables, out_dir: str, kinds: tuple[str, ...] = REPORTS,
                  fmt: str = "csv") -> DataFrame:
    """Write the chosen reports under ``out_dir/<report>`` and return a manifest ``(report, path, rows)``.

    Each report is computed once; its rows are counted, not the lines of its files.
    """
    frames = report_frames(t)
    manifest = []
    for kind in kinds:
        path, rows = f"{out_dir.rstrip('/')}/{kind}", materialize(frames[kind])
        rows.write.mode("overwrite").option("header", fmt == "csv").format(fmt).save(path)
        manifest.append((kind, path, rows.count()))
    return t.spark.createDataFrame(manifest, "report string, path string, rows long")
