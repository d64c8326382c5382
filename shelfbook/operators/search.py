"""Search lists and detail views over the ledgers, documents, orders and returns.

Every list takes optional filters; a blank filter is skipped.  Date bounds
are whole days on ``created_at`` (``date_to`` is inclusive).  Keywords are
LIKE patterns matched as substrings over the listed columns, ASCII letters
without regard to case.  Lists return the newest ``limit`` rows (ties by id,
newest first); Spark plans that as a per-partition top-k, so no list sorts
its whole input.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfbook.functions.text import apply_filters, keyword_filter
from shelfbook.operators.common import signed_entry_amount, top_k


def _day(value: str | date | None) -> datetime | None:
    if value in (None, ""):
        return None
    if isinstance(value, datetime):
        return datetime(value.year, value.month, value.day)
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    return datetime.strptime(str(value).strip()[:10], "%Y-%m-%d")


def date_bounds(col: str, date_from=None, date_to=None) -> list[Column | None]:
    start, end = _day(date_from), _day(date_to)
    return [
        (F.col(col) >= F.lit(start).cast("timestamp_ntz")) if start else None,
        (F.col(col) < F.lit(end + timedelta(days=1)).cast("timestamp_ntz")) if end else None,
    ]


def _eq(col: str, value) -> Column | None:
    return None if value in (None, "") else (F.col(col) == F.lit(value))


def newest(df: DataFrame, limit: int | None) -> DataFrame:
    return top_k(df, limit, F.col("created_at").desc(), F.col("id").desc())


def _names(df: DataFrame, id_col: str, name_col: str, alias: str) -> DataFrame:
    return df.select(F.col("id").alias(id_col), F.col(name_col).alias(alias))


def search_movements(movements: DataFrame, products: DataFrame, warehouses: DataFrame,
                     partners: DataFrame, keyword: str | None = None,
                     movement_type: str | None = None, date_from=None, date_to=None,
                     limit: int | None = 100) -> DataFrame:
    """Active movements with product and warehouse (both required) and partner name.

    The keyword is applied before the ledger meets the product table: the
    products whose code or name match are found first (a small set), and a
    movement is a candidate when its product is one of them or its own
    source number or note matches.  Only the newest ``limit`` candidates
    that have a product and a warehouse are joined to the names.
    """
    mv = apply_filters(movements.filter(F.col("status") == "active"),
                       _eq("movement_type", movement_type),
                       *date_bounds("created_at", date_from, date_to))
    items = products.select(F.col("id").alias("item_id"), "item_code", "item_name")
    wh = F.broadcast(_names(warehouses, "warehouse_id", "name", "warehouse_name"))
    own_match = keyword_filter(["source_no", "note"], keyword)
    if own_match is not None:
        hit_items = (products.filter(keyword_filter(["item_code", "item_name"], keyword))
                     .select(F.col("id").alias("item_id"), F.lit(True).alias("_item_hit")))
        mv = (mv.join(hit_items, "item_id", "left")
              .filter(F.coalesce("_item_hit", F.lit(False)) | own_match).drop("_item_hit"))
    cand = (mv.join(items.select("item_id"), "item_id", "left_semi")
            .join(wh.select("warehouse_id"), "warehouse_id", "left_semi"))
    top = newest(cand, limit)
    pt = _names(partners, "partner_id", "name", "partner_name")
    rows = top.join(items, "item_id").join(wh, "warehouse_id").join(pt, "partner_id", "left")
    return newest(rows, limit).select(
        "id", "movement_no", "movement_type", "item_code", "item_name", "warehouse_name",
        "partner_name", "quantity", "unit_cost", "source_type", "source_no", "created_at")


def search_documents(documents: DataFrame, partners: DataFrame, document_type: str | None = None,
                     keyword: str | None = None, source_channel: str | None = None,
                     date_from=None, date_to=None, limit: int | None = 100) -> DataFrame:
    """Documents of any status with partner name and line count."""
    docs = (documents.withColumn("source_channel", F.coalesce("source_channel", F.lit("manual")))
            .withColumn("line_count", F.size("lines").cast("int")))
    docs = apply_filters(docs, _eq("document_type", document_type),
                         _eq("source_channel", source_channel),
                         *date_bounds("created_at", date_from, date_to))
    rows = docs.join(_names(partners, "partner_id", "name", "partner_name"), "partner_id", "left")
    rows = apply_filters(rows, keyword_filter(["document_no", "partner_name", "note"], keyword))
    return newest(rows, limit).select("id", "document_no", "document_type", "status",
                                      "source_channel", "partner_name", "total_amount",
                                      "line_count", "created_at")


def search_orders(sales_orders: DataFrame, partners: DataFrame, status: str | None = None,
                  keyword: str | None = None, source_channel: str | None = None,
                  date_from=None, date_to=None, limit: int | None = 100) -> DataFrame:
    """Sales orders with the customer partner's name and line count."""
    orders = apply_filters(sales_orders.withColumn("line_count", F.size("lines").cast("int")),
                           _eq("status", status), _eq("source_channel", source_channel),
                           *date_bounds("created_at", date_from, date_to))
    rows = orders.join(_names(partners, "customer_id", "name", "partner_name"), "customer_id",
                       "left")
    rows = apply_filters(rows, keyword_filter(
        ["order_no", "customer_name", "partner_name", "tracking_no", "platform"], keyword))
    return newest(rows, limit).select("id", "order_no", "status", "platform", "customer_name",
                                      "partner_name", "tracking_no", "total_amount",
                                      "line_count", "created_at")


def search_account_entries(entries: DataFrame, partners: DataFrame, partner_id: int | None = None,
                           keyword: str | None = None, source_type: str | None = None,
                           date_from=None, date_to=None, limit: int | None = 200) -> DataFrame:
    """Active money-ledger entries with their partner (which must exist)."""
    ent = apply_filters(entries.filter(F.col("status") == "active"),
                        _eq("partner_id", partner_id), _eq("source_type", source_type),
                        *date_bounds("created_at", date_from, date_to))
    rows = ent.join(_names(partners, "partner_id", "name", "partner_name"), "partner_id")
    rows = apply_filters(rows, keyword_filter(["partner_name", "source_no", "note"], keyword))
    return newest(rows, limit).select("id", "entry_no", "partner_name", "account_type",
                                      "direction", "amount", "source_type", "source_no",
                                      "created_at")


def search_returns(returns: DataFrame, products: DataFrame, status: str | None = None,
                   keyword: str | None = None, date_from=None, date_to=None,
                   limit: int | None = 200) -> DataFrame:
    """Registered returns with the matched product's name."""
    ret = apply_filters(returns, _eq("status", status),
                        *date_bounds("created_at", date_from, date_to))
    ret = apply_filters(ret, keyword_filter(
        ["tracking_no", "order_no", "raw_product_name", "customer_name"], keyword))
    rows = ret.join(_names(products, "item_id", "item_name", "item_name"), "item_id", "left")
    return newest(rows, limit).select("id", "tracking_no", "order_no", "item_name",
                                      "raw_product_name", "customer_name", "quantity", "status",
                                      "created_at")


def search_partners(partners: DataFrame, partner_type: str | None = None,
                    keyword: str | None = None) -> DataFrame:
    """Active partners of a type, by type then name; no row limit."""
    rows = apply_filters(partners.filter(F.col("is_active")), _eq("partner_type", partner_type),
                         keyword_filter(["name", "contact_name", "phone", "address"], keyword))
    return rows.orderBy("partner_type", "name", "id").select(
        "id", "partner_type", "name", "contact_name", "phone", "address")


def list_sites(warehouses: DataFrame) -> DataFrame:
    """Active warehouses with their active bins (a warehouse without one shows once)."""
    wh = warehouses.filter(F.col("is_active"))
    bins = F.filter("locations", lambda b: F.coalesce(b["is_active"], F.lit(False)))
    return (wh.select(F.col("id").alias("warehouse_id"), F.col("name").alias("warehouse_name"),
                      F.explode_outer(bins).alias("b"))
            .select("warehouse_id", "warehouse_name", F.col("b.id").alias("location_id"),
                    F.col("b.location_code").alias("location_code"))
            .orderBy("warehouse_name", "location_code", "warehouse_id", "location_id"))


def list_settlements(settlements: DataFrame, limit: int | None = 100) -> DataFrame:
    """Active marketplace settlements, newest first; settled_at stays text."""
    return newest(settlements.filter(F.col("status") == "active"), limit).select(
        "id", "settlement_no", "platform", "amount", "commission", "freight", "refund_amount",
        "net_amount", "settled_at", "created_at")


def order_details(sales_orders: DataFrame, partners: DataFrame, warehouses: DataFrame,
                  products: DataFrame, order_ids: DataFrame | None = None) -> DataFrame:
    """Order lines with header, customer, warehouse and product (lines need a product)."""
    orders = sales_orders if order_ids is None else sales_orders.join(
        order_ids.select(F.col("id")), "id", "left_semi")
    lines = orders.select(F.col("id").alias("order_id"), "order_no", "status", "customer_id",
                          "warehouse_id", F.explode("lines").alias("l"))
    items = products.select(F.col("id").alias("item_id"), "item_code", "item_name")
    return (lines.select("*", F.col("l.id").alias("line_id"), F.col("l.item_id").alias("item_id"))
            .join(items, "item_id")
            .join(_names(partners, "customer_id", "name", "partner_name"), "customer_id", "left")
            .join(F.broadcast(_names(warehouses, "warehouse_id", "name", "warehouse_name")),
                  "warehouse_id", "left")
            .select("line_id", "order_id", "order_no", "status", "partner_name",
                    "warehouse_name", "item_id", "item_code", "item_name",
                    F.col("l.quantity").alias("quantity"),
                    F.col("l.sale_price").alias("sale_price"),
                    F.col("l.line_amount").alias("line_amount")))


def document_details(documents: DataFrame, partners: DataFrame, products: DataFrame,
                     warehouses: DataFrame, document_ids: DataFrame | None = None) -> DataFrame:
    """Document lines with header, partner, product and the line's own warehouse."""
    docs = documents if document_ids is None else documents.join(
        document_ids.select(F.col("id")), "id", "left_semi")
    lines = docs.select(F.col("id").alias("document_id"), "document_no", "document_type",
                        "status", "partner_id", F.explode("lines").alias("l"))
    items = products.select(F.col("id").alias("item_id"), "item_code", "item_name")
    wh = F.broadcast(_names(warehouses, "warehouse_id", "name", "warehouse_name"))
    return (lines.select("*", F.col("l.id").alias("line_id"), F.col("l.item_id").alias("item_id"),
                         F.col("l.warehouse_id").alias("warehouse_id"))
            .join(items, "item_id").join(wh, "warehouse_id")
            .join(_names(partners, "partner_id", "name", "partner_name"), "partner_id", "left")
            .select("line_id", "document_id", "document_no", "document_type", "status",
                    "partner_name", "item_code", "item_name", "warehouse_name",
                    F.col("l.quantity").alias("quantity"),
                    F.col("l.unit_price").alias("unit_price"),
                    F.col("l.line_amount").alias("line_amount")))


def ledger_lineage(sales_orders: DataFrame, documents: DataFrame, returns: DataFrame,
                   movements: DataFrame, entries: DataFrame, per_parent: int = 100) -> DataFrame:
    """Active ledger rows behind each order, document and return.

    Orders: both ledgers by (source_type 'sales_order', source_no).
    Documents: movements by document id (so reversal rows show) and entries
    by (document_type, document_no) (so reversal entries do not).  Returns:
    movements whose source_no is the tracking number, any source type.  Each
    parent keeps its newest ``per_parent`` rows per ledger.
    """
    mv = movements.filter(F.col("status") == "active").select(
        F.col("id").alias("row_id"), F.col("movement_no").alias("row_no"),
        F.col("quantity").alias("amount"), "created_at", "source_type", "source_no",
        "document_id")
    en = entries.filter(F.col("status") == "active").select(
        F.col("id").alias("row_id"), F.col("entry_no").alias("row_no"),
        signed_entry_amount().cast("decimal(18,6)").alias("amount"), "created_at", "source_type",
        "source_no")
    cols = ["row_id", "row_no", "amount", "created_at"]
    orders = sales_orders.select(F.col("order_no").alias("parent_no"))
    sales_mv = mv.filter(F.col("source_type") == "sales_order")
    sales_en = en.filter(F.col("source_type") == "sales_order")
    parts = [
        orders.join(sales_mv, orders["parent_no"] == sales_mv["source_no"])
        .select(F.lit("order").alias("parent_kind"), "parent_no", F.lit("stock").alias("ledger"),
                *cols),
        orders.join(sales_en, orders["parent_no"] == sales_en["source_no"])
        .select(F.lit("order").alias("parent_kind"), "parent_no",
                F.lit("accounts").alias("ledger"), *cols),
    ]
    docs = documents.select(F.col("id").alias("doc_id"), F.col("document_no").alias("parent_no"),
                            "document_type")
    parts.append(docs.join(mv, docs["doc_id"] == mv["document_id"])
                 .select(F.lit("document").alias("parent_kind"), "parent_no",
                         F.lit("stock").alias("ledger"), *cols))
    parts.append(docs.join(en, (docs["document_type"] == en["source_type"])
                           & (docs["parent_no"] == en["source_no"]))
                 .select(F.lit("document").alias("parent_kind"), "parent_no",
                         F.lit("accounts").alias("ledger"), *cols))
    ret = returns.select(F.col("tracking_no").alias("parent_no"))
    parts.append(ret.join(mv, ret["parent_no"] == mv["source_no"])
                 .select(F.lit("return").alias("parent_kind"), "parent_no",
                         F.lit("stock").alias("ledger"), *cols))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    w = Window.partitionBy("parent_kind", "parent_no", "ledger").orderBy(
        F.col("created_at").desc(), F.col("row_id").desc())
    return (rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= per_parent)
            .drop("_rn").select("parent_kind", "parent_no", "ledger", "row_id", "row_no",
                                "amount", "created_at"))


def lookup_records(ids: DataFrame, products: DataFrame, partners: DataFrame,
                   movements: DataFrame, entries: DataFrame, settlements: DataFrame,
                   returns: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Rows by ``(kind, id)`` in any status, with a display name and status.

    ``kind`` is one of item, partner, movement, entry, settlement, return.
    Unknown ids give no row.
    """
    items = products.select(F.lit("item").alias("kind"), "id", F.col("item_code").alias("number"),
                            F.col("item_name").alias("display_name"),
                            F.when(F.col("is_active"), "active").otherwise("inactive")
                            .alias("status"))
    pts = partners.select(F.lit("partner").alias("kind"), "id", F.col("partner_type")
                          .alias("number"), F.col("name").alias("display_name"),
                          F.when(F.col("is_active"), "active").otherwise("inactive")
                          .alias("status"))
    names = products.select(F.col("id").alias("item_id"), F.col("item_name").alias("_iname"))
    whn = F.broadcast(warehouses.select(F.col("id").alias("warehouse_id"),
                                        F.col("name").alias("_wname")))
    mvs = (movements.join(names, "item_id", "left").join(whn, "warehouse_id", "left")
           .select(F.lit("movement").alias("kind"), "id", F.col("movement_no").alias("number"),
                   F.concat_ws(" @ ", "_iname", "_wname").alias("display_name"), "status"))
    pn = partners.select(F.col("id").alias("partner_id"), F.col("name").alias("_pname"))
    ens = (entries.join(pn, "partner_id", "left")
           .select(F.lit("entry").alias("kind"), "id", F.col("entry_no").alias("number"),
                   F.col("_pname").alias("display_name"), "status"))
    sts = settlements.select(F.lit("settlement").alias("kind"), "id",
                             F.col("settlement_no").alias("number"),
                             F.col("platform").alias("display_name"), "status")
    rts = (returns.join(names, "item_id", "left")
           .select(F.lit("return").alias("kind"), "id", F.col("tracking_no").alias("number"),
                   F.coalesce("_iname", "raw_product_name").alias("display_name"), "status"))
    wanted = ids.select("kind", "id")
    out = None
    for part in (items, pts, mvs, ens, sts, rts):
        got = part.join(wanted, ["kind", "id"], "left_semi")
        out = got if out is None else out.unionByName(got)
    return out


SEARCH_MOVEMENTS_SQL = """
SELECT m.id, m.movement_no, m.movement_type, p.item_code, p.item_name, w.name AS warehouse_name,
       pt.name AS partner_name, m.quantity, m.unit_cost, m.source_type, m.source_no, m.created_at
FROM stock_movements m JOIN products p ON p.id = m.item_id JOIN warehouses w ON w.id = m.warehouse_id
LEFT JOIN partners pt ON pt.id = m.partner_id
WHERE m.status = 'active'
  AND (translate(p.item_code, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%保温杯%'
    OR translate(p.item_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%保温杯%'
    OR translate(m.source_no, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%保温杯%'
    OR translate(m.note, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%保温杯%')
ORDER BY m.created_at DESC, m.id DESC LIMIT 100
"""

SEARCH_DOCUMENTS_SQL = """
SELECT d.id, d.document_no, d.document_type, d.status, COALESCE(d.source_channel, 'manual') AS source_channel,
       p.name AS partner_name, d.total_amount, CAST(len(d.lines) AS INTEGER) AS line_count, d.created_at
FROM trade_documents d LEFT JOIN partners p ON p.id = d.partner_id
WHERE d.document_type = 'purchase'
ORDER BY d.created_at DESC, d.id DESC LIMIT 100
"""

SEARCH_ORDERS_SQL = """
SELECT o.id, o.order_no, o.status, o.platform, o.customer_name, p.name AS partner_name, o.tracking_no,
       o.total_amount, CAST(len(o.lines) AS INTEGER) AS line_count, o.created_at
FROM sales_orders o LEFT JOIN partners p ON p.id = o.customer_id
WHERE translate(o.order_no, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%red-%'
   OR translate(o.customer_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%red-%'
   OR translate(p.name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%red-%'
   OR translate(o.tracking_no, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%red-%'
   OR translate(o.platform, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%red-%'
ORDER BY o.created_at DESC, o.id DESC LIMIT 100
"""

SEARCH_ACCOUNT_ENTRIES_SQL = """
SELECT e.id, e.entry_no, p.name AS partner_name, e.account_type, e.direction, e.amount, e.source_type,
       e.source_no, e.created_at
FROM account_entries e JOIN partners p ON p.id = e.partner_id
WHERE e.status = 'active' AND e.partner_id = 1
ORDER BY e.created_at DESC, e.id DESC LIMIT 200
"""

SEARCH_RETURNS_SQL = """
SELECT r.id, r.tracking_no, r.order_no, p.item_name, r.raw_product_name, r.customer_name, r.quantity,
       r.status, r.created_at
FROM return_inbounds r LEFT JOIN products p ON p.id = r.item_id
WHERE r.status = 'pending_match'
ORDER BY r.created_at DESC, r.id DESC LIMIT 200
"""

SEARCH_PARTNERS_SQL = """
SELECT id, partner_type, name, contact_name, phone, address FROM partners
WHERE is_active AND partner_type = 'supplier'
  AND (translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%五金%'
    OR translate(contact_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%五金%'
    OR translate(phone, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%五金%'
    OR translate(address, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%五金%')
"""

LIST_SITES_SQL = """
WITH b AS (SELECT w.id AS warehouse_id, w.name AS warehouse_name, unnest(w.locations) AS l
           FROM warehouses w WHERE w.is_active),
a AS (SELECT warehouse_id, warehouse_name, l.id AS location_id, l.location_code AS location_code
      FROM b WHERE l.is_active)
SELECT * FROM a
UNION ALL
SELECT w.id, w.name, NULL, NULL FROM warehouses w
WHERE w.is_active AND NOT EXISTS (SELECT 1 FROM a WHERE a.warehouse_id = w.id)
"""

LIST_SETTLEMENTS_SQL = """
SELECT id, settlement_no, platform, amount, commission, freight, refund_amount, net_amount, settled_at,
       created_at
FROM platform_settlements WHERE status = 'active'
ORDER BY created_at DESC, id DESC LIMIT 100
"""

ORDER_DETAILS_SQL = """
WITH l AS (SELECT id AS order_id, order_no, status, customer_id, warehouse_id, unnest(lines) AS x
           FROM sales_orders)
SELECT l.x.id AS line_id, l.order_id, l.order_no, l.status, p.name AS partner_name,
       w.name AS warehouse_name, l.x.item_id AS item_id, i.item_code, i.item_name,
       l.x.quantity AS quantity, l.x.sale_price AS sale_price, l.x.line_amount AS line_amount
FROM l JOIN products i ON i.id = l.x.item_id LEFT JOIN partners p ON p.id = l.customer_id
LEFT JOIN warehouses w ON w.id = l.warehouse_id
"""

DOCUMENT_DETAILS_SQL = """
WITH l AS (SELECT id AS document_id, document_no, document_type, status, partner_id, unnest(lines) AS x
           FROM trade_documents)
SELECT l.x.id AS line_id, l.document_id, l.document_no, l.document_type, l.status,
       p.name AS partner_name, i.item_code, i.item_name, w.name AS warehouse_name,
       l.x.quantity AS quantity, l.x.unit_price AS unit_price, l.x.line_amount AS line_amount
FROM l JOIN products i ON i.id = l.x.item_id JOIN warehouses w ON w.id = l.x.warehouse_id
LEFT JOIN partners p ON p.id = l.partner_id
"""

LEDGER_LINEAGE_SQL = """
WITH mv AS (SELECT id AS row_id, movement_no AS row_no, quantity AS amount, created_at, source_type,
                   source_no, document_id FROM stock_movements WHERE status = 'active'),
en AS (SELECT id AS row_id, entry_no AS row_no,
              CAST(CASE WHEN direction = 'increase' THEN amount ELSE -amount END AS DECIMAL(18,6)) AS amount,
              created_at, source_type, source_no FROM account_entries WHERE status = 'active'),
r AS (
  SELECT 'order' AS parent_kind, o.order_no AS parent_no, 'stock' AS ledger, row_id, row_no, amount,
         mv.created_at
  FROM sales_orders o JOIN mv ON mv.source_type = 'sales_order' AND mv.source_no = o.order_no
  UNION ALL
  SELECT 'order', o.order_no, 'accounts', row_id, row_no, amount, en.created_at
  FROM sales_orders o JOIN en ON en.source_type = 'sales_order' AND en.source_no = o.order_no
  UNION ALL
  SELECT 'document', d.document_no, 'stock', row_id, row_no, amount, mv.created_at
  FROM trade_documents d JOIN mv ON mv.document_id = d.id
  UNION ALL
  SELECT 'document', d.document_no, 'accounts', row_id, row_no, amount, en.created_at
  FROM trade_documents d JOIN en ON en.source_type = d.document_type AND en.source_no = d.document_no
  UNION ALL
  SELECT 'return', t.tracking_no, 'stock', row_id, row_no, amount, mv.created_at
  FROM return_inbounds t JOIN mv ON mv.source_no = t.tracking_no)
SELECT parent_kind, parent_no, ledger, row_id, row_no, amount, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY parent_kind, parent_no, ledger
                               ORDER BY created_at DESC, row_id DESC) AS rn FROM r)
WHERE rn <= 100
"""
