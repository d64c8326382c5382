"""Returned parcels: the push feed, the registry and after-sales cases.

A pushed event names a tracking number and what the customer sent back.  The
first accepted event per tracking number registers a return; a product
match restocks it into the product's default warehouse.  Every new return
opens an after-sales case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfbook.functions.jsontext import json_object
from shelfbook.functions.text import utrim
from shelfbook.operators.common import default_warehouse_id

EVENT_FIELDS = ["tracking_no", "order_no", "sku", "barcode", "product_name", "customer_name",
                "quantity"]


def parse_return_events(events: DataFrame) -> DataFrame:
    """Decode ``(received_at, body)`` events into trimmed fields with a reject reason.

    ``body`` must be a JSON object (else ``invalid_json``) with a non-blank
    tracking number (else ``missing_tracking_no``).  A JSON null or missing
    key reads as ''.  ``quantity`` is the given number (a JSON number or a
    numeric string), else 1; negative values are kept.  ``barcode`` falls back
    to the tracking number.  Rejected events keep their body and reason, with
    null parsed fields.
    """
    m = json_object("body")

    def text(key: str):
        return F.coalesce(utrim(F.col("_m")[key]), F.lit(""))

    parsed = events.select("*", m.alias("_m")).select(
        "*",
        text("tracking_no").alias("_tracking"),
        F.coalesce(utrim(F.col("_m")["quantity"]).try_cast("decimal(18,6)"),
                   F.lit(1).cast("decimal(18,6)")).alias("_qty"))
    reason = (F.when(F.col("_m").isNull(), F.lit("invalid_json"))
              .when(F.col("_tracking") == "", F.lit("missing_tracking_no")))
    ok = reason.isNull()

    def keep(c, name):
        return F.when(ok, c).alias(name)

    barcode = F.when(text("barcode") != "", text("barcode")).otherwise(F.col("_tracking"))
    return parsed.select(
        "received_at",
        keep(F.col("_tracking"), "tracking_no"), keep(text("order_no"), "order_no"),
        keep(text("sku"), "sku"), keep(barcode, "barcode"),
        keep(text("product_name"), "product_name"),
        keep(text("customer_name"), "customer_name"), keep(F.col("_qty"), "quantity"),
        F.col("body").alias("raw_payload"), reason.alias("reject_reason"))


def explode_return_payloads(returns: DataFrame) -> DataFrame:
    """One ``(key, value)`` row per top-level key of each stored JSON payload."""
    return (returns.select(F.col("id").alias("return_id"), "tracking_no",
                           F.explode(json_object("raw_payload")).alias("key", "value")))


def derive_after_sales(returns: DataFrame, sales_orders: DataFrame,
                       existing: DataFrame | None = None) -> DataFrame:
    """One case ``AS<tracking_no>`` per return; existing cases are never changed.

    The order is linked by exact order number.  A case is 'inbounded' when
    the return names a product, else 'pending_match'.
    """
    orders = sales_orders.select(F.col("order_no").alias("_ono"),
                                 F.col("id").alias("sales_order_id"))
    cases = (returns.join(orders, returns["order_no"] == orders["_ono"], "left")
             .select(F.concat(F.lit("AS"), "tracking_no").alias("after_sale_no"),
                     F.col("id").alias("return_id"), "tracking_no", "sales_order_id", "item_id",
                     "quantity", F.lit("good").alias("return_quality"),
                     F.when(F.col("item_id").isNotNull(), "inbounded")
                     .otherwise("pending_match").alias("status")))
    if existing is not None:
        cases = cases.join(existing.select("after_sale_no"), "after_sale_no", "left_anti")
    return cases


EXPLODE_RETURN_PAYLOADS_SQL = """
WITH j AS (SELECT id, tracking_no, CAST(raw_payload AS JSON) AS p
           FROM (SELECT id, tracking_no, raw_payload, try(json_valid(raw_payload)) AS ok FROM return_inbounds)
           WHERE ok AND json_type(CAST(raw_payload AS JSON)) = 'OBJECT'),
k AS (SELECT id, tracking_no, p, unnest(json_keys(p)) AS key FROM j)
SELECT DISTINCT id AS return_id, tracking_no, key,
       CASE json_type(json_extract(p, '$."' || replace(key, '"', '\\"') || '"'))
            WHEN 'NULL' THEN NULL
            WHEN 'VARCHAR' THEN json_extract_string(p, '$."' || replace(key, '"', '\\"') || '"')
            ELSE CAST(json_extract(p, '$."' || replace(key, '"', '\\"') || '"') AS VARCHAR) END AS value
FROM k
"""

DERIVE_AFTER_SALES_SQL = """
SELECT 'AS' || r.tracking_no AS after_sale_no, r.id AS return_id, r.tracking_no, o.id AS sales_order_id,
       r.item_id, r.quantity, 'good' AS return_quality,
       CASE WHEN r.item_id IS NOT NULL THEN 'inbounded' ELSE 'pending_match' END AS status
FROM return_inbounds r LEFT JOIN sales_orders o ON o.order_no = r.order_no
"""


# --------------------------------------------------------------------------- ingest

def first_events(parsed: DataFrame, registry: DataFrame) -> DataFrame:
    """The event that registers each new tracking number.

    Among accepted events, the earliest by (received_at, body) per tracking
    number wins; numbers already in ``registry`` register nothing.  One
    partial aggregate per tracking number: a number pushed many times is
    reduced before the shuffle.
    """
    accepted = parsed.filter(F.col("reject_reason").isNull())
    order_key = F.struct("received_at", F.col("raw_payload").alias("body"))
    fields = F.struct(*[c for c in parsed.columns if c != "reject_reason"])
    winners = (accepted.groupBy("tracking_no")
               .agg(F.min_by(fields, order_key).alias("w"))
               .select("w.*"))
    known = registry.select("tracking_no")
    return winners.join(known, "tracking_no", "left_anti")


def match_winners(winners: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Add item, warehouse and restock quantity to registering events."""
    from shelfbook.operators.matching import resolve_finished_items

    matched = resolve_finished_items(winners, products)
    defaults = products.select(F.col("id").alias("item_id"), "default_warehouse_id",
                               F.col("cost_price").alias("unit_cost"))
    fb = F.broadcast(default_warehouse_id(warehouses))
    return (winners.join(matched, ["sku", "barcode", "product_name"], "left")
            .join(defaults, "item_id", "left").crossJoin(fb)
            .withColumn("warehouse_id", F.when(F.col("item_id").isNotNull(), F.coalesce(
                "default_warehouse_id", "fallback_warehouse_id")))
            .withColumn("restock_quantity", F.when(F.col("item_id").isNotNull(),
                                                   F.abs("quantity")))
            .withColumn("outcome", F.when(F.col("item_id").isNotNull(), "matched_inbound")
                        .otherwise("pending_match"))
            .drop("default_warehouse_id", "fallback_warehouse_id"))


def event_outcomes(parsed: DataFrame, winners: DataFrame) -> DataFrame:
    """Outcome per event: rejected, duplicate, matched_inbound or pending_match."""
    w = winners.select("tracking_no", F.col("received_at").alias("_wr"),
                       F.col("raw_payload").alias("_wb"), "item_id", "warehouse_id",
                       "restock_quantity", F.col("outcome").alias("_wo"))
    joined = parsed.join(w, "tracking_no", "left")
    is_winner = ((F.col("_wo").isNotNull()) & (F.col("received_at") == F.col("_wr"))
                 & (F.col("raw_payload") == F.col("_wb")))
    # exact repeats of the winning event: only one of them registers
    rank = F.row_number().over(Window.partitionBy("tracking_no", "received_at", "raw_payload")
                               .orderBy(F.lit(1)))
    joined = joined.withColumn("_first_copy", F.when(is_winner, rank == 1).otherwise(False))
    win = is_winner & F.col("_first_copy")
    outcome = (F.when(F.col("reject_reason").isNotNull(), F.lit("rejected"))
               .when(win, F.col("_wo")).otherwise(F.lit("duplicate")))
    return joined.select("received_at", "tracking_no", outcome.alias("outcome"),
                         F.when(win, F.col("item_id")).alias("item_id"),
                         F.when(win, F.col("warehouse_id")).alias("warehouse_id"),
                         F.when(win, F.col("restock_quantity")).alias("restock_quantity"))


def registered_rows(winners: DataFrame, returns: DataFrame, movements: DataFrame,
                    sales_orders: DataFrame, as_of, first_id: int = 0) -> dict[str, DataFrame]:
    """New return, movement and after-sales rows for registering events.

    Ids follow the events' arrival order above the stored maxima and ``first_id``.
    """
    from shelfbook.operators.ids import add_base, with_positions
    from shelfbook.operators.postings import movement_rows, ts

    ordered = with_positions(winners, ["received_at", "raw_payload", "tracking_no"]).withColumn(
        "seq", F.col("seq") + F.lit(first_id))
    ordered = add_base(add_base(ordered, returns, "_base_ret"), movements, "_base_mv")
    now = ts(as_of)
    ordered = ordered.withColumn("return_id", F.col("_base_ret") + F.col("seq")).withColumn(
        "movement_id", F.when(F.col("item_id").isNotNull(), F.col("_base_mv") + F.col("seq")))
    new_returns = ordered.select(
        F.col("return_id").alias("id"), "tracking_no", "order_no", "item_id",
        F.col("product_name").alias("raw_product_name"), F.col("sku").alias("raw_sku"),
        "customer_name", "quantity", F.col("outcome").alias("status"),
        F.col("movement_id").alias("stock_movement_id"), "raw_payload",
        now.alias("created_at"), now.alias("updated_at"))
    restock = (ordered.filter(F.col("item_id").isNotNull())
               .withColumn("movement_type", F.lit("return_in"))
               .withColumn("quantity", F.col("restock_quantity"))
               .withColumn("unit_cost", F.coalesce("unit_cost", F.lit(0).cast("decimal(18,6)"))))
    new_mv = movement_rows(restock, F.col("movement_id"),
                           F.concat(F.lit("SMRT-"), F.col("tracking_no")),
                           F.lit("return_system"), F.col("tracking_no"),
                           F.concat(F.lit("return inbound: "), F.col("order_no")), as_of,
                           created_by="api")
    cases = derive_after_sales(new_returns, sales_orders)
    return {"return_inbounds": new_returns, "stock_movements": new_mv, "after_sales": cases}


def ingest_returns(events: DataFrame, returns: DataFrame, products: DataFrame,
                   warehouses: DataFrame, movements: DataFrame, sales_orders: DataFrame,
                   as_of) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Register pushed returns once per tracking number, in one batch.

    Returns ``(outcomes, tables)``: an outcome per event and the new rows of
    return_inbounds, stock_movements and after_sales.  Rejected events keep
    their reason in ``tables['rejected_events']``.
    """
    parsed = parse_return_events(events)
    winners = match_winners(first_events(parsed, returns), products, warehouses)
    tables = registered_rows(winners, returns, movements, sales_orders, as_of)
    tables["rejected_events"] = parsed.filter(F.col("reject_reason").isNotNull()).select(
        "received_at", "raw_payload", "reject_reason")
    return event_outcomes(parsed, winners), tables


# --------------------------------------------------------------------------- manual match

def match_returns(requests: DataFrame, returns: DataFrame, products: DataFrame,
                  warehouses: DataFrame, movements: DataFrame, as_of
                  ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Bind unmatched returns to a chosen finished product and restock it.

    ``requests``: ``seq, return_id, item_id``.  The return must exist and not
    be 'matched_inbound'; the product must be finished (active or not).  The
    first valid request per return wins.  Stock returns as ``abs(quantity)``
    at the product's cost into its default warehouse (else the lowest id),
    source 'return_match'.  The after-sales case is not touched.
    """
    from shelfbook.operators.ids import add_base
    from shelfbook.operators.postings import movement_rows, ts

    cur = returns.select(F.col("id").alias("return_id"), F.col("status").alias("_status"),
                         "tracking_no", F.col("quantity").alias("_qty"))
    fin = products.filter(F.col("item_type") == "finished").select(
        F.col("id").alias("item_id"), "default_warehouse_id",
        F.col("cost_price").alias("unit_cost"), F.lit(True).alias("_finished"))
    req = requests.join(cur, "return_id", "left").join(fin, "item_id", "left")
    pre = (F.when(F.col("_status").isNull(), F.lit("not_found"))
           .when(F.col("_status") == "matched_inbound", F.lit("already_matched"))
           .when(F.col("_finished").isNull(), F.lit("not_finished_item")))
    first = req.filter(pre.isNull()).groupBy("return_id").agg(F.min("seq").alias("_first"))
    req = req.join(first, "return_id", "left")
    reason = F.coalesce(pre, F.when(F.col("_first") < F.col("seq"), F.lit("conflict")))
    judged = req.withColumn("reason", reason)
    verdicts = judged.select("seq", "return_id", "item_id",
                             F.when(F.col("reason").isNull(), "matched_inbound")
                             .otherwise("rejected").alias("status"), "reason")
    fb = F.broadcast(default_warehouse_id(warehouses))
    ok = add_base(judged.filter(F.col("reason").isNull()).crossJoin(fb), movements, "_base")
    ok = (ok.withColumn("warehouse_id", F.coalesce("default_warehouse_id",
                                                   "fallback_warehouse_id"))
          .withColumn("movement_id", F.col("_base") + F.col("seq"))
          .withColumn("quantity", F.abs("_qty")).withColumn("movement_type", F.lit("return_in"))
          .withColumn("unit_cost", F.coalesce("unit_cost", F.lit(0).cast("decimal(18,6)"))))
    new_mv = movement_rows(ok, F.col("movement_id"), F.concat(F.lit("SMRM-"), "tracking_no"),
                           F.lit("return_match"), F.col("tracking_no"),
                           F.lit("manual return match"), as_of, created_by="manual")
    now = ts(as_of)
    bind = ok.select(F.col("return_id").alias("id"), F.col("item_id").alias("_item"),
                     F.col("movement_id").alias("_mv"))
    updated = returns.join(bind, "id").select(
        *[c for c in returns.columns if c not in ("item_id", "status", "stock_movement_id",
                                                   "updated_at")],
        F.col("_item").alias("item_id"), F.lit("matched_inbound").alias("status"),
        F.col("_mv").alias("stock_movement_id"), now.alias("updated_at")).select(*returns.columns)
    return verdicts, {"return_inbounds": updated, "stock_movements": new_mv}


# --------------------------------------------------------------------------- external scans

def _first_positive(*cols) -> F.Column:
    parsed = [F.col(c).cast("string").try_cast("double") for c in cols]
    out = F.lit(1.0)
    for p in reversed(parsed):
        out = F.when(p > 0, p).otherwise(out)
    return out


def read_return_scans(scans: DataFrame, registered: DataFrame | None = None) -> DataFrame:
    """External scans with the registered return's fields as fallbacks.

    ``registered`` is the external registry (``id, order_no, tracking_no,
    product_name, customer_name``), joined by ``customer_return_id``; without
    it the scan's own fields are used.  The tracking number is the trimmed
    barcode; quantity is the first positive of quantity, qty, return_qty and
    product_qty, else 1.  ``payload`` keeps the whole scan as JSON.
    """
    if registered is None:
        reg = scans.sparkSession.createDataFrame(
            [], "rid long, registered_order_no string, registered_tracking_no string, "
                "registered_product_name string, registered_customer_name string")
    else:
        reg = registered.select(F.col("id").alias("rid"),
                                F.col("order_no").alias("registered_order_no"),
                                F.col("tracking_no").alias("registered_tracking_no"),
                                F.col("product_name").alias("registered_product_name"),
                                F.col("customer_name").alias("registered_customer_name"))
    joined = scans.join(reg, scans["customer_return_id"] == reg["rid"], "left").drop("rid")

    def pick(own: str, fallback: str):
        return F.coalesce(utrim(F.coalesce(F.nullif(F.col(own), F.lit("")), F.col(fallback))),
                          F.lit(""))

    return joined.select(
        "id", F.coalesce(utrim(F.col("barcode")), F.lit("")).alias("tracking_no"),
        pick("product_name", "registered_product_name").alias("product_name"),
        pick("customer_name", "registered_customer_name").alias("customer_name"),
        F.coalesce(utrim(F.col("registered_order_no")), F.lit("")).alias("order_no"),
        "match_status", "first_scanned_at",
        _first_positive("quantity", "qty", "return_qty", "product_qty")
        .cast("decimal(18,6)").alias("quantity"),
        F.to_json(F.struct(*[F.col(c) for c in joined.columns])).alias("payload"))


def sync_returns(scans: DataFrame, returns: DataFrame, products: DataFrame,
                 warehouses: DataFrame, movements: DataFrame, sales_orders: DataFrame,
                 as_of) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """Merge external scans into the return registry, newest scan first.

    Per tracking number the newest scan creates an unknown return (matched
    by product name among active finished products; restocked when the
    scan is 'normal_inbound'), and every further scan refreshes order,
    product, customer and payload, so the oldest scan leaves the final
    text.  The status follows the scans only while it is 'pending_match'.
    Scans without a tracking number are skipped.

    Returns ``(per_return, summary, tables)``.
    """
    from shelfbook.operators.ids import add_base, with_positions
    from shelfbook.operators.matching import finished_products
    from shelfbook.operators.postings import movement_rows, ts

    rows = read_return_scans(scans)
    names = (finished_products(products).groupBy(F.col("item_name").alias("product_name"))
             .agg(F.min("id").alias("name_item_id")))
    rows = rows.join(names, "product_name", "left")
    status = (F.when(F.col("match_status") == "abnormal_inbound", F.lit("external_abnormal"))
              .when(F.col("name_item_id").isNotNull()
                    & (F.col("match_status") == "normal_inbound"), F.lit("matched_inbound"))
              .otherwise(F.lit("pending_match")))
    rows = rows.withColumn("scan_status", status)
    usable = rows.filter(F.col("tracking_no") != "")
    order = F.struct(F.col("first_scanned_at").isNotNull().alias("_has"), "first_scanned_at",
                     "id")
    fields = F.struct("product_name", "customer_name", "order_no", "payload", "scan_status",
                      "name_item_id", "quantity", "first_scanned_at", "match_status")
    not_pending = F.when(F.col("scan_status") != "pending_match", F.struct(order.alias("o"),
                                                                           "scan_status"))
    per = (usable.groupBy("tracking_no")
           .agg(F.max_by(fields, order).alias("newest"), F.min_by(fields, order).alias("oldest"),
                F.count(F.lit(1)).alias("scans"),
                F.max(not_pending).alias("first_settled")))
    stored = returns.select("tracking_no", F.col("id").alias("return_id"),
                            F.col("status").alias("stored_status"), "item_id")
    merged = per.join(stored, "tracking_no", "left")
    is_new = F.col("return_id").isNull()
    # status evolution: start from the stored (or newly created) status; while pending,
    # the next non-pending scan decides.
    first_status = F.coalesce(F.col("first_settled.scan_status"), F.lit("pending_match"))
    final_status = (F.when(is_new & (F.col("newest.scan_status") != "pending_match"),
                           F.col("newest.scan_status"))
                    .when(is_new, first_status)
                    .when(F.col("stored_status") == "pending_match", first_status)
                    .otherwise(F.col("stored_status")))
    restock = is_new & (F.col("newest.scan_status") == "matched_inbound")
    merged = merged.select(
        "tracking_no", "return_id", "scans", is_new.alias("is_new"),
        final_status.alias("status"), restock.alias("restock"),
        F.when(is_new, F.col("newest.name_item_id")).otherwise(F.col("item_id")).alias("item_id"),
        F.col("newest.quantity").alias("quantity"),
        F.col("newest.first_scanned_at").alias("created_at"),
        F.col("oldest.product_name").alias("raw_product_name"),
        F.col("oldest.customer_name").alias("customer_name"),
        F.col("oldest.order_no").alias("order_no"), F.col("oldest.payload").alias("raw_payload"))
    per_return = merged.select(
        "tracking_no", F.when(F.col("is_new"), "created").otherwise("updated").alias("action"),
        "status", "item_id", "restock", "scans")
    summary = rows.agg(
        F.count_if(F.col("tracking_no") == "").alias("skipped"))
    counts = merged.agg(F.count_if(F.col("is_new")).alias("created"),
                        F.coalesce(F.sum(F.when(F.col("is_new"), F.col("scans") - 1)
                                         .otherwise(F.col("scans"))), F.lit(0))
                        .cast("long").alias("updated"))
    summary = counts.crossJoin(summary)
    now = ts(as_of)
    created = with_positions(merged.filter("is_new"), ["created_at", "tracking_no"])
    created = add_base(add_base(created, returns, "_base_ret"), movements, "_base_mv")
    created = (created.withColumn("id", F.col("_base_ret") + F.col("seq"))
               .withColumn("stock_movement_id",
                           F.when(F.col("restock"), F.col("_base_mv") + F.col("seq"))))
    fb = F.broadcast(default_warehouse_id(warehouses))
    costs = products.select(F.col("id").alias("item_id"), "default_warehouse_id",
                            F.col("cost_price").alias("unit_cost"))
    restocked = (created.filter("restock").join(costs, "item_id", "left").crossJoin(fb)
                 .withColumn("warehouse_id", F.coalesce("default_warehouse_id",
                                                        "fallback_warehouse_id"))
                 .withColumn("movement_type", F.lit("return_in"))
                 .withColumn("unit_cost", F.coalesce("unit_cost", F.lit(0).cast("decimal(18,6)"))))
    new_mv = movement_rows(restocked, F.col("stock_movement_id"),
                           F.concat(F.lit("SMRS-"), "tracking_no"), F.lit("return_system_db"),
                           F.col("tracking_no"), F.concat(F.lit("return sync: "), "order_no"),
                           as_of, created_by="sync")
    new_rows = created.select(
        "id", "tracking_no", "order_no", "item_id", "raw_product_name",
        F.lit("").alias("raw_sku"), "customer_name", "quantity", "status",
        "stock_movement_id", "raw_payload",
        F.coalesce("created_at", now).alias("created_at"), now.alias("updated_at"))
    refresh = merged.filter(~F.col("is_new")).select(
        F.col("return_id").alias("id"), F.col("order_no").alias("_o"),
        F.col("raw_product_name").alias("_p"), F.col("customer_name").alias("_c"),
        F.col("status").alias("_s"), F.col("raw_payload").alias("_j"))
    refreshed = returns.join(refresh, "id").select(
        *[c for c in returns.columns if c not in ("order_no", "raw_product_name",
                                                   "customer_name", "status", "raw_payload",
                                                   "updated_at")],
        F.col("_o").alias("order_no"), F.col("_p").alias("raw_product_name"),
        F.col("_c").alias("customer_name"), F.col("_s").alias("status"),
        F.col("_j").alias("raw_payload"), now.alias("updated_at")).select(*returns.columns)
    registry = new_rows.select(*returns.columns).unionByName(refreshed)
    cases = derive_after_sales(registry, sales_orders)
    return per_return, summary, {"return_inbounds": registry, "stock_movements": new_mv,
                                 "after_sales": cases}


def list_after_sales(cases: DataFrame, products: DataFrame, sales_orders: DataFrame,
                     tracking_no: str | None = None, limit: int | None = 100) -> DataFrame:
    """After-sales cases with product name and order number (both optional)."""
    names = products.select(F.col("id").alias("item_id"), "item_name")
    orders = sales_orders.select(F.col("id").alias("sales_order_id"), "order_no")
    rows = cases.join(names, "item_id", "left").join(orders, "sales_order_id", "left")
    if tracking_no:
        rows = rows.filter(F.col("tracking_no") == tracking_no)
    ordered = rows.orderBy(F.col("return_id").desc(), F.col("after_sale_no").asc())
    ordered = ordered.limit(limit) if limit is not None else ordered
    return ordered.select("after_sale_no", "return_id", "tracking_no", "sales_order_id",
                          "order_no", "item_id", "item_name", "quantity", "return_quality",
                          "status")
