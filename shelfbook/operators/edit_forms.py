"""Stored edit forms: order headers, product fields and bill-of-materials lines.

Forms apply in id order.  Each function returns the outcome per form or product
and the table rows that change.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfbook.functions.text import clean_text, utrim
from shelfbook.operators import admission
from shelfbook.operators.audit import log_rows
from shelfbook.operators.common import d28, default_warehouse_id, zero
from shelfbook.operators.ids import add_base, with_positions
from shelfbook.operators.master import MasterChanges
from shelfbook.operators.orders import DEFAULT_PLATFORM, OPEN_STATUSES, OrderChanges, locked_orders, stock_start
from shelfbook.operators.postings import ts
from shelfbook.operators.stock import open_locks
from shelfbook.session import materialize

HEADER = ["order_no", "platform", "shop_name", "customer_id", "customer_name", "warehouse_id", "note"]


def _moved_reservations(req: DataFrame, sales_orders: DataFrame, movements: DataFrame) -> DataFrame:
    """Admission lines of locked orders: their locks leave the old warehouse, new ones are needed in the new one."""
    locked = req.where("reason IS NULL AND _status = 'locked'").select("seq", "order_id", "warehouse_id", "_lines")
    needed = (locked.select("seq", "warehouse_id", F.explode("_lines").alias("line")).where("line.item_id IS NOT NULL")
              .groupBy("seq", "warehouse_id", F.col("line.item_id").alias("item_id")).agg(d28(F.sum("line.quantity")).alias("demand")))
    own = (locked.select("seq", "order_id").join(open_locks(sales_orders), "order_id")
           .groupBy("seq", "warehouse_id", "item_id").agg(d28(F.sum("quantity")).alias("own")))
    on_hand, all_locks = stock_start(sales_orders, movements)
    place, own_now = ["item_id", "warehouse_id"], F.coalesce("own", zero())
    return (needed.join(own, ["seq", *place], "full").join(on_hand, place, "left").join(all_locks, place, "left")
            .select(F.col("warehouse_id").cast("string").alias("group"), "seq", F.col("item_id").cast("string").alias("key"),
                    "start_on_hand", "start_locked", zero().alias("d_on_hand"),
                    d28(F.coalesce("demand", zero()) - own_now).alias("d_locked"), F.col("demand").alias("need_available"),
                    F.lit(False).alias("check_on_hand"), own_now.alias("own_locked")))


def edit_order_headers(forms: DataFrame, sales_orders: DataFrame, movements: DataFrame, warehouses: DataFrame,
                       as_of: datetime, actor: str = "forms") -> OrderChanges:
    """Give pending and locked orders the number, platform, shop, customer, warehouse and note of a form.

    ``forms``: ``id, order_id, expected_version`` and the header fields.  Blank
    fields are taken as blank, but a blank number keeps the stored one, a blank
    platform is the default one and a missing warehouse the lowest id.  A locked
    order is reserved anew in its warehouse: what is on hand there less the locks
    of other orders must cover its lines, as earlier edits of the batch left
    them.  An order can be edited once in a batch, and a number taken once; a
    refused edit leaves no trace.
    """
    stored = sales_orders.select(F.col("id").alias("order_id"), F.col("status").alias("_status"), F.col("row_version").alias("_version"),
                                 F.col("order_no").alias("_number"), F.col("lines").alias("_lines"))
    holders = sales_orders.groupBy(F.col("order_no").alias("_given")).agg(F.min("id").alias("_first"), F.max("id").alias("_last"))
    req = (forms.select(F.col("id").alias("seq"), "order_id", "expected_version", *HEADER)
           .withColumn("_given", clean_text("order_no")).join(stored, "order_id", "left").join(holders, "_given", "left")
           .crossJoin(F.broadcast(default_warehouse_id(warehouses))))
    quoted = F.col("expected_version")
    stale = quoted.isNotNull() & (quoted != "") & ~F.coalesce(utrim(quoted).try_cast("long") == F.col("_version"), F.lit(False))
    taken = (F.col("_given") != "") & ((F.col("_first") != F.col("order_id")) | (F.col("_last") != F.col("order_id")))
    reason = (F.when(F.col("_status").isNull(), F.lit("not_found")).when(stale, F.lit("stale_version"))
              .when(~F.col("_status").isin(*OPEN_STATUSES), F.lit("bad_status")))
    values = {"order_no": F.when(F.col("_given") == "", F.col("_number")).otherwise(F.col("_given")),
              "platform": F.coalesce(F.nullif(clean_text("platform"), F.lit("")), F.lit(DEFAULT_PLATFORM)),
              "shop_name": clean_text("shop_name"), "customer_id": F.col("customer_id"), "customer_name": clean_text("customer_name"),
              "warehouse_id": F.coalesce("warehouse_id", "fallback_warehouse_id"), "note": clean_text("note")}
    req = materialize(req.withColumns({**values, "reason": reason, "_taken": F.coalesce(taken, F.lit(False))}))
    # A number that another order holds can't be had at all, but an order edited before is named first.
    free = req.withColumn("reason", F.coalesce("reason", F.when(F.col("_taken"), F.lit("duplicate_order_no"))))
    judged = admission.decide(free, {"conflict": "order_id", "duplicate_order_no": "order_no"},
                              _moved_reservations(free, sales_orders, movements))
    judged = materialize(judged)
    edited = judged.where("reason IS NULL").groupBy("order_id").agg(F.min("seq").alias("_edited"))
    judged = judged.join(edited, "order_id", "left").withColumn("reason", F.when(
        F.col("_taken") & (F.col("reason") == "duplicate_order_no") & (F.col("_edited") < F.col("seq")), F.lit("conflict"))
        .otherwise(F.col("reason")))
    accepted = F.col("reason").isNull()
    verdicts = judged.select("seq", "order_id", *[F.when(accepted, F.col(name)).alias(name) for name in HEADER],
                             F.when(accepted, "accepted").otherwise("rejected").alias("status"), "reason")

    ok = judged.where(accepted)
    header = ok.select(F.col("order_id").alias("id"), *[F.col(name).alias(f"_{name}") for name in HEADER])
    changed = sales_orders.join(header, "id").withColumns({name: F.col(f"_{name}") for name in HEADER}).select(sales_orders.columns)
    # New locks are numbered by the place of their form: form ids have gaps and may be too large to count from.
    locked = with_positions(ok.where("_status = 'locked'").select(F.col("seq").alias("_form"), "order_id",
                                                                  F.col("warehouse_id").alias("order_warehouse")), ["_form"])
    pending = changed.where("status <> 'locked'").withColumns({"row_version": F.col("row_version") + 1, "updated_at": ts(as_of)})
    rows = pending.unionByName(locked_orders(locked, changed, as_of, numbered=sales_orders))
    logs = log_rows(ok, "order", F.col("order_id"), "update", "order header edited", F.col("order_no"), actor, as_of)
    return OrderChanges(verdicts, {"sales_orders": rows, "operation_logs": logs})


def apply_item_edits(forms: DataFrame, products: DataFrame, warehouses: DataFrame, as_of: datetime) -> MasterChanges:
    """Set default warehouse, bin, note and flags of the products that forms name.

    Each form replaces all six values, so a product's last form decides alone.
    Flags are true only for the text '1'; a missing warehouse becomes the lowest id.
    """
    fields = ["default_warehouse_id", "default_location_id", "is_sellable", "is_producible", "is_packaging", "note"]
    last = (forms.groupBy("item_id").agg(F.max_by(F.struct(*fields), "id").alias("form"), F.count("*").alias("edits"))
            .join(products.select(F.col("id").alias("item_id")), "item_id")
            .crossJoin(F.broadcast(default_warehouse_id(warehouses))))

    def flag(name: str) -> Column:
        return F.coalesce(F.col(f"form.{name}") == "1", F.lit(False)).alias(name)

    values = materialize(last.select(
        "item_id", F.coalesce("form.default_warehouse_id", "fallback_warehouse_id").alias("default_warehouse_id"),
        "form.default_location_id", *[flag(name) for name in fields[2:5]], clean_text(F.col("form.note")).alias("note"), "edits"))
    new = values.select(F.col("item_id").alias("id"), *[F.col(name).alias(f"_{name}") for name in fields])
    rows = products.join(new, "id").withColumns({name: F.col(f"_{name}") for name in fields} | {"updated_at": ts(as_of)})
    return MasterChanges(values, {"products": rows.select(products.columns)})


def add_bom_lines(forms: DataFrame, products: DataFrame, as_of: datetime) -> MasterChanges:
    """Add bill-of-materials lines (``id, product_id, component_item_id, quantity, note``) to their products.

    Both items and a positive quantity are needed.  Lines are never merged: the
    same part may be asked for twice and then adds up.
    """
    reason = (F.when(F.col("product_id").isNull() | F.col("component_item_id").isNull(), F.lit("missing_item"))
              .when(~F.coalesce(F.col("quantity") > 0, F.lit(False)), F.lit("bad_quantity")))
    judged = forms.select(F.col("id").alias("seq"), "product_id", "component_item_id", "quantity", "note", reason.alias("reason"))
    added = judged.where("reason IS NULL").groupBy("product_id").agg(F.count("*").alias("_added"))
    stored = products.select(F.col("id").alias("product_id"), F.size("bom").alias("_stored"))
    after = F.coalesce("_added", F.lit(0)) + F.coalesce("_stored", F.lit(0))
    verdicts = (judged.join(added, "product_id", "left").join(stored, "product_id", "left")
                .select("seq", "product_id", "component_item_id", "quantity",
                        F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("status"), "reason",
                        F.when(F.col("product_id").isNotNull(), after).cast("long").alias("lines_after")))
    line_type = products.schema["bom"].dataType.elementType
    used = products.select(F.explode("bom.id").alias("id"))
    line = F.struct((F.col("_base") + F.col("seq")).alias("id"), "component_item_id", "quantity",
                    clean_text("note").alias("note"), ts(as_of).alias("created_at")).cast(line_type)
    lines = (add_base(judged.where("reason IS NULL"), used, "_base").groupBy(F.col("product_id").alias("id"))
             .agg(F.array_sort(F.collect_list(line)).alias("_new")))
    rows = products.join(lines, "id").withColumns({"bom": F.concat("bom", "_new"), "updated_at": ts(as_of)})
    return MasterChanges(verdicts, {"products": rows.select(products.columns)})
