"""Reconciliation findings and their triage state.

Four checks cross the ledgers with the documents that should have posted to
them: negative stock, shipped orders with an open receivable, returns that
are unmatched or lack their restock movement, and confirmed documents whose
total disagrees with their lines, entries or movements.  Each check is an
aggregate per key joined back to its parent; the newest 50 findings are kept
(negative stock has no limit).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfbook.functions.numbers import eps
from shelfbook.operators.common import SUM_DEC, d28, signed_entry_amount, top_k, zero
from shelfbook.operators.stock import active_movements, negative_stock

FINDING_LIMIT = 50
MARK_STATUSES = ("open", "resolved", "ignored")


def _newest(df: DataFrame, limit: int | None) -> DataFrame:
    return top_k(df, limit, F.col("created_at").desc(), F.col("id").desc())


def shipped_unpaid(sales_orders: DataFrame, entries: DataFrame,
                   limit: int | None = FINDING_LIMIT) -> DataFrame:
    """Shipped orders whose order receivable (source 'sales_order') is still open.

    Payments carry source type 'payment', so they never clear a finding.
    """
    owed = (entries.filter((F.col("status") == "active") & (F.col("source_type") == "sales_order"))
            .groupBy(F.col("source_no").alias("order_no"))
            .agg(d28(F.sum(signed_entry_amount())).alias("outstanding")))
    shipped = sales_orders.filter(F.col("status") == "shipped")
    found = shipped.join(owed, "order_no").filter(F.col("outstanding") > eps())
    return _newest(found, limit).select("order_no", F.col("id").alias("order_id"), "customer_id",
                                        "customer_name", "total_amount", "outstanding",
                                        "created_at")


def unresolved_returns(returns: DataFrame, movements: DataFrame,
                       limit: int | None = FINDING_LIMIT) -> DataFrame:
    """Returns not matched, or whose restock movement is missing."""
    mv = movements.select(F.col("id").alias("_mid"))
    joined = returns.join(mv, returns["stock_movement_id"] == mv["_mid"], "left")
    found = joined.filter((F.col("status") != "matched_inbound") | F.col("_mid").isNull())
    return _newest(found, limit).select("tracking_no", F.col("id").alias("return_id"), "status",
                                        "item_id", "stock_movement_id", "created_at")


def _line_total(lines: Column) -> Column:
    return F.aggregate(lines, zero(),
                       lambda acc, x: (acc + F.coalesce(x["line_amount"], F.lit(0))).cast(SUM_DEC))


def document_mismatch(documents: DataFrame, entries: DataFrame, movements: DataFrame,
                      limit: int | None = FINDING_LIMIT) -> DataFrame:
    """Confirmed documents whose total differs from lines, entries or movements by > 1e-6."""
    ent = (entries.filter(F.col("status") == "active")
           .groupBy(F.col("source_type").alias("document_type"),
                    F.col("source_no").alias("document_no"))
           .agg(d28(F.sum(signed_entry_amount())).alias("entry_total")))
    mov = (active_movements(movements).filter(F.col("document_id").isNotNull())
           .groupBy(F.col("document_id").alias("id"))
           .agg(d28(F.sum(F.abs("quantity") * F.col("unit_cost"))).alias("movement_total")))
    docs = (documents.filter(F.col("status") == "confirmed")
            .withColumn("line_total", _line_total(F.col("lines")))
            .join(ent, ["document_type", "document_no"], "left")
            .join(mov, "id", "left")
            .withColumn("entry_total", d28(F.coalesce("entry_total", zero())))
            .withColumn("movement_total", d28(F.coalesce("movement_total", zero()))))
    tol = eps()
    off = ((F.abs(F.col("total_amount") - F.col("line_total")) > tol)
           | (F.abs(F.col("total_amount") - F.col("entry_total")) > tol)
           | (F.abs(F.col("total_amount") - F.col("movement_total")) > tol))
    return _newest(docs.filter(off), limit).select(
        "document_no", F.col("id").alias("document_id"), "document_type", "total_amount",
        "line_total", "entry_total", "movement_total", "created_at")


def findings(products: DataFrame, movements: DataFrame, sales_orders: DataFrame,
             entries: DataFrame, returns: DataFrame, documents: DataFrame) -> DataFrame:
    """All findings as (exception_type, reference_key), each check with its own limit."""
    neg = negative_stock(products, movements).select(
        F.lit("negative_stock").alias("exception_type"), F.col("item_code").alias("reference_key"))
    unpaid = shipped_unpaid(sales_orders, entries).select(
        F.lit("shipped_unpaid").alias("exception_type"), F.col("order_no").alias("reference_key"))
    pend = unresolved_returns(returns, movements).select(
        F.lit("pending_returns").alias("exception_type"),
        F.col("tracking_no").alias("reference_key"))
    mism = document_mismatch(documents, entries, movements).select(
        F.lit("document_mismatch").alias("exception_type"),
        F.col("document_no").alias("reference_key"))
    return neg.unionByName(unpaid).unionByName(pend).unionByName(mism)


def exception_board(found: DataFrame, marks: DataFrame | None = None,
                    include_closed: bool = False) -> DataFrame:
    """Findings with their triage state and a count per exception type.

    Marks are looked up by (exception_type, reference_key); a finding without
    one is 'open' with a blank note.  Closed findings are dropped unless
    ``include_closed``.  As on the exceptions page, each check's row limit is
    applied before closed findings are removed.
    """
    keys = ["exception_type", "reference_key"]
    if marks is None:
        board = found.withColumn("status", F.lit("open")).withColumn("note", F.lit(""))
    else:
        m = marks.select(*keys, F.col("status").alias("_ms"), F.col("note").alias("_mn"))
        board = (found.join(m, keys, "left")
                 .withColumn("status", F.coalesce("_ms", F.lit("open")))
                 .withColumn("note", F.coalesce("_mn", F.lit(""))).drop("_ms", "_mn"))
    if not include_closed:
        board = board.filter(F.col("status") == "open")
    counts = board.groupBy("exception_type").agg(F.count(F.lit(1)).alias("summary_count"))
    return board.join(F.broadcast(counts), "exception_type").select(
        "exception_type", "reference_key", "status", "note", "summary_count")


def upsert_exception_marks(marks: DataFrame | None, requests: DataFrame, as_of) -> DataFrame:
    """Apply triage requests ``(seq, exception_type, reference_key, status, note, actor)``.

    A request with an unknown status is rejected.  Per key the last valid
    request wins; ``created_at`` of an existing mark is kept.  The finding
    need not exist.  Returns the new mark table with a ``verdict`` per
    request in a second frame (see :func:`mark_verdicts`).
    """
    keys = ["exception_type", "reference_key"]
    valid = requests.filter(F.col("status").isin(*MARK_STATUSES))
    last = (valid.groupBy(*keys)
            .agg(F.max_by(F.struct("status", "note", "actor"), "seq").alias("w"))
            .select(*keys, F.col("w.status").alias("status"), F.col("w.note").alias("note"),
                    F.col("w.actor").alias("updated_by")))
    now = F.lit(as_of).cast("timestamp_ntz")
    if marks is None:
        return last.select(*keys, "status", "note", "updated_by", now.alias("created_at"),
                           now.alias("updated_at"))
    old = marks.select(*keys, F.col("status").alias("o_status"), F.col("note").alias("o_note"),
                       F.col("updated_by").alias("o_by"), F.col("created_at").alias("o_created"),
                       F.col("updated_at").alias("o_updated"))
    merged = old.join(last, keys, "full_outer")
    changed = F.col("status").isNotNull()
    return merged.select(
        *keys,
        F.when(changed, F.col("status")).otherwise(F.col("o_status")).alias("status"),
        F.when(changed, F.col("note")).otherwise(F.col("o_note")).alias("note"),
        F.when(changed, F.col("updated_by")).otherwise(F.col("o_by")).alias("updated_by"),
        F.coalesce("o_created", now).alias("created_at"),
        F.when(changed, now).otherwise(F.col("o_updated")).alias("updated_at"))


def mark_verdicts(requests: DataFrame) -> DataFrame:
    """Per request: 'applied', 'superseded' (a later request won) or 'bad_status'."""
    keys = ["exception_type", "reference_key"]
    valid = F.col("status").isin(*MARK_STATUSES)
    last_seq = (requests.filter(valid).groupBy(*keys).agg(F.max("seq").alias("_last")))
    return (requests.join(last_seq, keys, "left")
            .select("seq", *keys,
                    F.when(~valid, "bad_status").when(F.col("seq") == F.col("_last"), "applied")
                    .otherwise("superseded").alias("verdict")))


SHIPPED_UNPAID_SQL = """
WITH e AS (SELECT source_no, SUM(CASE WHEN direction = 'increase' THEN amount ELSE -amount END) AS v
           FROM account_entries WHERE status = 'active' AND source_type = 'sales_order'
           GROUP BY source_no)
SELECT o.order_no, o.id AS order_id, o.customer_id, o.customer_name, o.total_amount,
       CAST(e.v AS DECIMAL(28,6)) AS outstanding, o.created_at
FROM sales_orders o JOIN e ON e.source_no = o.order_no
WHERE o.status = 'shipped' AND e.v > 0.000001
ORDER BY o.created_at DESC, o.id DESC LIMIT 50
"""

UNRESOLVED_RETURNS_SQL = """
SELECT r.tracking_no, r.id AS return_id, r.status, r.item_id, r.stock_movement_id, r.created_at
FROM return_inbounds r LEFT JOIN stock_movements m ON m.id = r.stock_movement_id
WHERE r.status <> 'matched_inbound' OR m.id IS NULL
ORDER BY r.created_at DESC, r.id DESC LIMIT 50
"""

DOCUMENT_MISMATCH_SQL = """
WITH l AS (SELECT id, SUM(COALESCE(x.line_amount, 0)) AS v
           FROM (SELECT id, unnest(lines) AS x FROM trade_documents) GROUP BY id),
e AS (SELECT source_type, source_no, SUM(CASE WHEN direction = 'increase' THEN amount ELSE -amount END) AS v
      FROM account_entries WHERE status = 'active' GROUP BY source_type, source_no),
m AS (SELECT document_id, SUM(abs(quantity) * unit_cost) AS v FROM stock_movements
      WHERE status = 'active' AND document_id IS NOT NULL GROUP BY document_id),
d AS (SELECT t.document_no, t.id AS document_id, t.document_type, t.total_amount,
             CAST(COALESCE(l.v, 0) AS DECIMAL(28,6)) AS line_total,
             CAST(COALESCE(e.v, 0) AS DECIMAL(28,6)) AS entry_total,
             CAST(COALESCE(m.v, 0) AS DECIMAL(28,6)) AS movement_total, t.created_at
      FROM trade_documents t LEFT JOIN l ON l.id = t.id
      LEFT JOIN e ON e.source_type = t.document_type AND e.source_no = t.document_no
      LEFT JOIN m ON m.document_id = t.id
      WHERE t.status = 'confirmed')
SELECT * FROM d
WHERE abs(total_amount - line_total) > 0.000001 OR abs(total_amount - entry_total) > 0.000001
   OR abs(total_amount - movement_total) > 0.000001
ORDER BY created_at DESC, document_id DESC LIMIT 50
"""

_NEGATIVE_FINDINGS = """
SELECT 'negative_stock' AS exception_type, p.item_code AS reference_key
FROM products p JOIN (SELECT item_id, SUM(quantity) AS q FROM stock_movements
                      WHERE status = 'active' GROUP BY item_id) oh ON oh.item_id = p.id
WHERE p.is_active AND oh.q < 0"""

EXCEPTION_BOARD_SQL = f"""
WITH f AS (
  {_NEGATIVE_FINDINGS}
  UNION ALL SELECT 'shipped_unpaid', order_no FROM ({SHIPPED_UNPAID_SQL})
  UNION ALL SELECT 'pending_returns', tracking_no FROM ({UNRESOLVED_RETURNS_SQL})
  UNION ALL SELECT 'document_mismatch', document_no FROM ({DOCUMENT_MISMATCH_SQL}))
SELECT exception_type, reference_key, 'open' AS status, '' AS note,
       COUNT(*) OVER (PARTITION BY exception_type) AS summary_count
FROM f
"""
