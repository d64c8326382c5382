"""Dashboard figures: headline counts, quarter performance and return scans.

All figures are one-row aggregates or small top-k lists.  Each is a single
pass over its fact table with conditional aggregates; nothing is collected
to the driver.  The quarter window starts at the calendar quarter holding
``as_of`` and, like the owner's page, has no upper bound.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfbook.operators.common import d28, ranked_top_k, signed_entry_amount, top_k, zero
from shelfbook.operators.stock import active_movements, on_hand

NO_PRODUCT_NAME = "未填写商品"  # label for scans whose product name is blank


def quarter_start(as_of: datetime) -> datetime:
    month = ((as_of.month - 1) // 3) * 3 + 1
    return datetime(as_of.year, month, 1)


def _ts(value: datetime):
    return F.lit(value).cast("timestamp_ntz")


def _quarter_sales(movements: DataFrame, since: datetime) -> DataFrame:
    return (active_movements(movements)
            .filter((F.col("movement_type") == "sale_out") & (F.col("created_at") >= _ts(since))))


def dashboard_stats(products: DataFrame, movements: DataFrame, entries: DataFrame,
                    returns: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """The seven headline figures of the home page, as one row."""
    oh = on_hand(movements, ["item_id"]).withColumnRenamed("item_id", "id")
    items = (products.join(oh, "id", "left")
             .agg(F.count_if(F.col("is_active")).alias("active_items"),
                  F.count_if(F.col("item_type") == "finished").alias("finished_items"),
                  F.count_if(F.col("is_active") & (F.col("safety_stock") > 0)
                             & (F.coalesce("on_hand", zero()) <= F.col("safety_stock")))
                  .alias("low_stock_items")))
    signed = signed_entry_amount()
    act = entries.filter(F.col("status") == "active")
    money = act.agg(
        d28(F.coalesce(F.sum(F.when(F.col("account_type") == "receivable", signed)), zero()))
        .alias("receivable"),
        d28(F.coalesce(F.sum(F.when(F.col("account_type") == "payable", signed)), zero()))
        .alias("payable"))
    pend = returns.agg(F.count_if(F.col("status") == "pending_match").alias("pending_returns"))
    opened = sales_orders.agg(
        F.count_if(F.col("status").isin("pending_review", "locked")).alias("open_orders"))
    return items.crossJoin(money).crossJoin(pend).crossJoin(opened)


def quarter_performance(movements: DataFrame, sales_orders: DataFrame, scans: DataFrame,
                        as_of: datetime) -> DataFrame:
    """Quarter-to-date units, cost, orders, revenue, gross profit and return rate.

    Revenue counts orders of every status (cancelled and red-flush mirrors
    included) and cost counts every active sale_out, documents included; the
    return rate divides parcel scans by units sold.
    """
    since = quarter_start(as_of)
    sales = _quarter_sales(movements, since).agg(
        d28(F.coalesce(F.sum(-F.col("quantity")), zero())).alias("units"),
        d28(F.coalesce(F.sum(-F.col("quantity") * F.col("unit_cost")), zero())).alias("cost"))
    orders = (sales_orders.filter(F.col("created_at") >= _ts(since))
              .agg(F.count(F.lit(1)).alias("order_count"),
                   d28(F.coalesce(F.sum("total_amount"), zero())).alias("revenue")))
    scanned = (scans.filter(F.col("first_scanned_at") >= _ts(since))
               .agg(F.count(F.lit(1)).alias("scans")))
    rate = F.when(F.col("units") == 0, F.lit(0.0)).otherwise(
        F.col("scans").cast("double") * 100.0 / F.col("units").cast("double"))
    return (sales.crossJoin(orders).crossJoin(scanned)
            .select("units", "cost", "order_count", "revenue",
                    d28(F.col("revenue") - F.col("cost")).alias("gross_profit"), "scans",
                    rate.alias("return_rate")))


def top_sellers(movements: DataFrame, products: DataFrame, as_of: datetime,
                limit: int = 10) -> DataFrame:
    """The quarter's best sellers by units, then cost, then item id."""
    since = quarter_start(as_of)
    per_item = (_quarter_sales(movements, since).groupBy("item_id")
                .agg(d28(F.sum(-F.col("quantity"))).alias("units"),
                     d28(F.sum(-F.col("quantity") * F.col("unit_cost"))).alias("cost")))
    named = per_item.join(products.select(F.col("id").alias("item_id"), "item_code", "item_name"),
                          "item_id")
    top = ranked_top_k(named, limit, F.col("units").desc(), F.col("cost").desc(),
                       F.col("item_id").asc())
    return top.select(F.col("rank").cast("int"), "item_id", "item_code", "item_name", "units",
                      "cost")


def _quarter_scans(scans: DataFrame, as_of: datetime) -> DataFrame:
    return scans.filter(F.col("first_scanned_at") >= _ts(quarter_start(as_of)))


def return_stats(scans: DataFrame, as_of: datetime) -> DataFrame:
    """Quarter-to-date scan counts of the external return system."""
    return (_quarter_scans(scans, as_of)
            .agg(F.count(F.lit(1)).alias("scans_total"),
                 F.count_if(F.col("match_status") == "normal_inbound").alias("scans_normal"),
                 F.count_if(F.col("match_status") == "abnormal_inbound").alias("scans_abnormal"))
            .withColumn("available", F.lit(True)))


def top_returns(scans: DataFrame, as_of: datetime, limit: int = 10) -> DataFrame:
    """The quarter's most scanned product names; blank names are grouped together."""
    name = F.coalesce(F.nullif(F.col("product_name"), F.lit("")), F.lit(NO_PRODUCT_NAME))
    counts = (_quarter_scans(scans, as_of).groupBy(name.alias("product_name"))
              .agg(F.count(F.lit(1)).alias("scans")))
    top = ranked_top_k(counts, limit, F.col("scans").desc(), F.col("product_name").asc())
    return top.select(F.col("rank").cast("int"), "product_name", "scans")


def recent_returns(scans: DataFrame, limit: int = 12) -> DataFrame:
    """The latest scans, with no date filter."""
    return top_k(scans, limit, F.col("first_scanned_at").desc_nulls_last(),
                 F.col("id").desc()).select("id", "barcode", "product_name", "customer_name",
                                            "match_status", "first_scanned_at")


DASHBOARD_STATS_SQL = """
WITH oh AS (SELECT item_id, SUM(quantity) AS q FROM stock_movements WHERE status = 'active'
            GROUP BY item_id)
SELECT (SELECT COUNT(*) FROM products WHERE is_active) AS active_items,
       (SELECT COUNT(*) FROM products WHERE item_type = 'finished') AS finished_items,
       (SELECT COUNT(*) FROM products p LEFT JOIN oh ON oh.item_id = p.id
        WHERE p.is_active AND p.safety_stock > 0 AND COALESCE(oh.q, 0) <= p.safety_stock)
         AS low_stock_items,
       (SELECT CAST(COALESCE(SUM(CASE WHEN direction = 'increase' THEN amount ELSE -amount END), 0)
               AS DECIMAL(28,6)) FROM account_entries
        WHERE status = 'active' AND account_type = 'receivable') AS receivable,
       (SELECT CAST(COALESCE(SUM(CASE WHEN direction = 'increase' THEN amount ELSE -amount END), 0)
               AS DECIMAL(28,6)) FROM account_entries
        WHERE status = 'active' AND account_type = 'payable') AS payable,
       (SELECT COUNT(*) FROM return_inbounds WHERE status = 'pending_match') AS pending_returns,
       (SELECT COUNT(*) FROM sales_orders WHERE status IN ('pending_review', 'locked')) AS open_orders
"""

QUARTER_PERFORMANCE_SQL = """
WITH s AS (SELECT CAST(COALESCE(SUM(-quantity), 0) AS DECIMAL(28,6)) AS units,
                  CAST(COALESCE(SUM(-quantity * unit_cost), 0) AS DECIMAL(28,6)) AS cost
           FROM stock_movements
           WHERE status = 'active' AND movement_type = 'sale_out'
             AND created_at >= TIMESTAMP '2026-04-01 00:00:00'),
o AS (SELECT COUNT(*) AS order_count, CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(28,6)) AS revenue
      FROM sales_orders WHERE created_at >= TIMESTAMP '2026-04-01 00:00:00'),
r AS (SELECT COUNT(*) AS scans FROM scan_records
      WHERE first_scanned_at >= TIMESTAMP '2026-04-01 00:00:00')
SELECT s.units, s.cost, o.order_count, o.revenue, CAST(o.revenue - s.cost AS DECIMAL(28,6)) AS gross_profit,
       r.scans, CASE WHEN s.units = 0 THEN 0.0 ELSE 100.0 * r.scans / CAST(s.units AS DOUBLE) END AS return_rate
FROM s, o, r
"""

TOP_SELLERS_SQL = """
WITH s AS (SELECT item_id, CAST(SUM(-quantity) AS DECIMAL(28,6)) AS units,
                  CAST(SUM(-quantity * unit_cost) AS DECIMAL(28,6)) AS cost
           FROM stock_movements
           WHERE status = 'active' AND movement_type = 'sale_out'
             AND created_at >= TIMESTAMP '2026-04-01 00:00:00'
           GROUP BY item_id)
SELECT CAST(row_number() OVER (ORDER BY s.units DESC, s.cost DESC, s.item_id) AS INTEGER) AS rank,
       s.item_id, p.item_code, p.item_name, s.units, s.cost
FROM s JOIN products p ON p.id = s.item_id
ORDER BY s.units DESC, s.cost DESC, s.item_id LIMIT 10
"""

RETURN_STATS_SQL = """
SELECT COUNT(*) AS scans_total,
       COUNT(*) FILTER (WHERE match_status = 'normal_inbound') AS scans_normal,
       COUNT(*) FILTER (WHERE match_status = 'abnormal_inbound') AS scans_abnormal,
       TRUE AS available
FROM scan_records WHERE first_scanned_at >= TIMESTAMP '2026-04-01 00:00:00'
"""

TOP_RETURNS_SQL = """
WITH c AS (SELECT COALESCE(NULLIF(product_name, ''), '未填写商品') AS product_name, COUNT(*) AS scans
           FROM scan_records WHERE first_scanned_at >= TIMESTAMP '2026-04-01 00:00:00'
           GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY scans DESC, product_name) AS INTEGER) AS rank, product_name, scans
FROM c ORDER BY scans DESC, product_name LIMIT 10
"""

RECENT_RETURNS_SQL = """
SELECT id, barcode, product_name, customer_name, match_status, first_scanned_at
FROM scan_records ORDER BY first_scanned_at DESC NULLS LAST, id DESC LIMIT 12
"""


def team_workload(sales_orders: DataFrame, returns: DataFrame, summary: DataFrame,
                  suggestions: DataFrame, partners: DataFrame, documents: DataFrame,
                  recent_orders: int | None = None, recent_returns: int | None = None
                  ) -> DataFrame:
    """Per-team tiles as ``(team, metric, value)``.

    Warehouse: pending and locked orders, unresolved returns (pending or
    externally abnormal), products with available stock at or below safety.
    Purchasing: products to buy (suggestion > 0), active suppliers, recent
    purchase documents (at most 10).  Sales: pending, locked and shipped
    orders, active customers.  ``recent_orders`` / ``recent_returns`` count
    only the newest orders or returns, as the home page does with 100 and
    200; by default every row counts.
    """
    orders = (top_k(sales_orders, recent_orders, F.col("created_at").desc(), F.col("id").desc())
              if recent_orders else sales_orders)
    rets = (top_k(returns, recent_returns, F.col("created_at").desc(), F.col("id").desc())
            if recent_returns else returns)
    o = orders.agg(F.count_if(F.col("status") == "pending_review").alias("pending_review"),
                   F.count_if(F.col("status") == "locked").alias("locked"),
                   F.count_if(F.col("status") == "shipped").alias("shipped"))
    r = rets.agg(F.count_if(F.col("status").isin("pending_match", "external_abnormal"))
                 .alias("pending_returns"))
    low = summary.agg(F.count_if((F.col("safety_stock") > 0)
                                 & (F.col("available") <= F.col("safety_stock")))
                      .alias("low_stock"))
    buy = suggestions.agg(F.count_if(F.col("suggest_qty") > 0).alias("needs_buy"))
    act = partners.filter(F.col("is_active"))
    pt = act.agg(F.count_if(F.col("partner_type") == "supplier").alias("suppliers"),
                 F.count_if(F.col("partner_type") == "customer").alias("customers"))
    docs = documents.filter(F.col("document_type") == "purchase").agg(
        F.count(F.lit(1)).alias("recent_docs"))
    row = o.crossJoin(r).crossJoin(low).crossJoin(buy).crossJoin(pt).crossJoin(docs)
    tiles = [("warehouse", "pending_review"), ("warehouse", "locked"),
             ("warehouse", "pending_returns"), ("warehouse", "low_stock"),
             ("purchasing", "needs_buy"), ("purchasing", "suppliers"),
             ("purchasing", "recent_docs"), ("sales", "pending_review"), ("sales", "locked"),
             ("sales", "shipped"), ("sales", "customers")]
    stack = ", ".join(f"'{team}', '{metric}', CAST({metric} AS BIGINT)" for team, metric in tiles)
    return row.selectExpr(f"stack({len(tiles)}, {stack}) AS (team, metric, value)")


def owner_dashboard(movements: DataFrame, sales_orders: DataFrame, scans: DataFrame,
                    products: DataFrame, as_of: datetime) -> DataFrame:
    """The owner's page as one long frame ``(section, position, label, amount, count)``.

    Sections: quarter figures, top sellers, return figures, top returns,
    recent scans and low stock, each built by its own operator over the
    same tables.
    """
    q = quarter_performance(movements, sales_orders, scans, as_of)
    figures = q.selectExpr(
        "stack(7, 'units', CAST(units AS DECIMAL(28,6)), CAST(NULL AS BIGINT),"
        " 'cost', cost, NULL, 'order_count', NULL, order_count, 'revenue', revenue, NULL,"
        " 'gross_profit', gross_profit, NULL, 'scans', NULL, scans,"
        " 'return_rate', CAST(return_rate AS DECIMAL(28,6)), NULL) AS (label, amount, count)")
    figures = figures.select(F.lit("quarter").alias("section"),
                             F.lit(None).cast("int").alias("position"), "label", "amount", "count")
    sellers = top_sellers(movements, products, as_of).select(
        F.lit("top_sellers").alias("section"), F.col("rank").alias("position"),
        F.col("item_name").alias("label"), F.col("units").alias("amount"),
        F.lit(None).cast("bigint").alias("count"))
    rs = return_stats(scans, as_of).selectExpr(
        "stack(3, 'scans_total', scans_total, 'scans_normal', scans_normal,"
        " 'scans_abnormal', scans_abnormal) AS (label, count)").select(
        F.lit("returns").alias("section"), F.lit(None).cast("int").alias("position"), "label",
        F.lit(None).cast("decimal(28,6)").alias("amount"), "count")
    tr = top_returns(scans, as_of).select(
        F.lit("top_returns").alias("section"), F.col("rank").alias("position"),
        F.col("product_name").alias("label"), F.lit(None).cast("decimal(28,6)").alias("amount"),
        F.col("scans").alias("count"))
    recent = recent_returns(scans).withColumn("position", F.row_number().over(
        Window.orderBy(F.col("first_scanned_at").desc_nulls_last(), F.col("id").desc()))).select(
        F.lit("recent_scans").alias("section"), F.col("position").cast("int"),
        F.coalesce("barcode", F.lit("")).alias("label"),
        F.lit(None).cast("decimal(28,6)").alias("amount"), F.col("id").alias("count"))
    from shelfbook.operators.stock import low_stock
    low = low_stock(products, movements).select(
        F.lit("low_stock").alias("section"), F.col("rank").alias("position"),
        F.col("item_name").alias("label"), F.col("on_hand").alias("amount"),
        F.lit(None).cast("bigint").alias("count"))
    out = figures
    for part in (sellers, rs, tr, recent, low):
        out = out.unionByName(part)
    return out


def team_lists(sales_orders: DataFrame, returns: DataFrame, documents: DataFrame, low_stock: DataFrame,
               suggestions: DataFrame, limit: int = 8) -> DataFrame:
    """The short lists of the team pages as ``(team, list, position, reference)``.

    Orders, returns and documents are the latest ones of any status.
    ``low_stock`` comes ranked; purchase suggestions are listed by how far
    stock is below safety, then by recent sales.
    """
    latest = [F.col("created_at").desc(), F.col("id").desc()]
    short = [(F.col("safety_stock") - F.col("stock")).desc(), F.col("sales_30").desc(), F.col("item_id")]

    def entries(rows: DataFrame, name: str, reference: str, order: list, *teams: str) -> DataFrame:
        top = ranked_top_k(rows.select(reference, *[c for c in ("created_at", "id", "rank", "item_id", "safety_stock", "stock", "sales_30")
                                                    if c in rows.columns]), limit, *order, rank_col="position")
        return top.select(F.explode(F.array(*map(F.lit, teams))).alias("team"), F.lit(name).alias("list"),
                          F.col("position").cast("int").alias("position"), F.col(reference).alias("reference"))

    def of_type(kind: str) -> DataFrame:
        return documents.where(F.col("document_type") == kind)

    parts = [entries(sales_orders, "orders", "order_no", latest, "warehouse", "sales"),
             entries(returns, "returns", "tracking_no", latest, "warehouse"),
             entries(of_type("purchase"), "documents", "document_no", latest, "purchase"),
             entries(of_type("sale"), "documents", "document_no", latest, "sales"),
             entries(low_stock, "low_stock", "item_code", [F.col("rank")], "warehouse"),
             entries(suggestions, "suggestions", "item_code", short, "purchase")]
    return reduce(DataFrame.union, parts)
