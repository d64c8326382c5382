"""Production runs: consume one level of components, receive the product.

A run needs every component in its warehouse (demand summed per
component, so a component listed twice is checked once for the total).  A
run that fails uses no stock; later runs still get their turn.  Components
are consumed at cost 0 and the product is received at its cost price; a
product without a bill of materials is made from nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfbook.operators import admission
from shelfbook.functions.text import clean_text
from shelfbook.operators.audit import log_rows
from shelfbook.operators.catalog import bom_lines
from shelfbook.operators.common import SUM_DEC, d28, default_warehouse_id, zero
from shelfbook.operators.ids import add_base, line_number
from shelfbook.operators.postings import DEC, movement_rows, number, ts
from shelfbook.operators.stock import on_hand
from shelfbook.session import materialize

DEFAULT_TYPE = "成品组装"  # production type of a run form without one


@dataclass
class ProductionChanges:
    verdicts: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)


def post_production(requests: DataFrame, products: DataFrame, movements: DataFrame,
                    warehouses: DataFrame, production_orders: DataFrame | None,
                    as_of: datetime) -> ProductionChanges:
    """Post runs (``seq, production_no, finished_item_id, warehouse_id, quantity,
    production_type, production_line, operator_name, note``)."""
    fb = F.broadcast(default_warehouse_id(warehouses))
    req = (requests.crossJoin(fb)
           .withColumn("warehouse_id", F.coalesce("warehouse_id", "fallback_warehouse_id"))
           .withColumn("production_no", F.coalesce(F.nullif(clean_text(F.col("production_no")), F.lit("")),
                                                   number("PD", as_of, F.col("seq")))))
    known = products.select(F.col("id").alias("finished_item_id"),
                            F.col("cost_price").alias("_cost"), F.lit(True).alias("_known"))
    req = req.join(known, "finished_item_id", "left")
    taken = (production_orders.select("production_no", F.lit(True).alias("_stored")).distinct()
             if production_orders is not None else None)
    if taken is not None:
        req = req.join(taken, "production_no", "left")
    else:
        req = req.withColumn("_stored", F.lit(None).cast("boolean"))
    valid = (F.coalesce(F.col("quantity"), F.lit(0)) > 0) & F.col("_known").isNotNull()
    first = (req.filter(valid & F.col("_stored").isNull()).groupBy("production_no")
             .agg(F.min("seq").alias("_first")))
    req = req.join(first, "production_no", "left")
    pre = (F.when(~(F.coalesce(F.col("quantity"), F.lit(0)) > 0), F.lit("bad_quantity"))
           .when(F.col("_known").isNull(), F.lit("item_not_found"))
           .when(F.col("_stored") | (F.col("_first") < F.col("seq")),
                 F.lit("duplicate_production_no")))
    req = req.withColumn("_pre", pre)
    cand = req.filter(F.col("_pre").isNull())
    edges = (bom_lines(products).groupBy(F.col("product_id").alias("finished_item_id"),
                                         "component_item_id")
             .agg(d28(F.sum("quantity")).alias("usage")))
    need = (cand.join(edges, "finished_item_id")
            .select("seq", "warehouse_id", F.col("component_item_id").alias("item_id"),
                    d28(F.col("quantity") * F.col("usage")).alias("required")))
    start = on_hand(movements, ["item_id", "warehouse_id"], "start_on_hand")
    outflow = need.join(start, ["item_id", "warehouse_id"], "left").select(
        F.col("warehouse_id").cast("string").alias("group"), "seq",
        F.col("item_id").cast("string").alias("key"),
        d28(F.coalesce("start_on_hand", zero())).alias("start_on_hand"),
        zero().alias("start_locked"), d28(-F.col("required")).alias("d_on_hand"),
        zero().alias("d_locked"), F.lit(None).cast(SUM_DEC).alias("need_available"),
        F.lit(True).alias("check_on_hand"), zero().alias("own_locked"))
    inflow = (cand.select("seq", "warehouse_id", F.col("finished_item_id").alias("item_id"),
                          "quantity")
              .join(start, ["item_id", "warehouse_id"], "left")
              .select(F.col("warehouse_id").cast("string").alias("group"), "seq",
                      F.col("item_id").cast("string").alias("key"),
                      d28(F.coalesce("start_on_hand", zero())).alias("start_on_hand"),
                      zero().alias("start_locked"), d28(F.col("quantity")).alias("d_on_hand"),
                      zero().alias("d_locked"), F.lit(None).cast(SUM_DEC).alias("need_available"),
                      F.lit(False).alias("check_on_hand"), zero().alias("own_locked")))
    verdict = materialize(admission.admit(outflow.unionByName(inflow)))
    judged = (req.join(verdict, "seq", "left")
              .withColumn("reason", F.coalesce("_pre", F.when(~F.col("accepted"),
                                                              F.lit("insufficient_stock")))))
    verdicts = judged.select("seq", "production_no", "finished_item_id", "warehouse_id",
                             "quantity",
                             F.when(F.col("reason").isNull(), "posted").otherwise("rejected")
                             .alias("status"), "reason")
    ok = judged.filter(F.col("reason").isNull())
    now = ts(as_of)
    base_runs = production_orders if production_orders is not None else None
    runs = ok if base_runs is None else add_base(ok, base_runs, "_base_run")
    run_id = (F.col("_base_run") + F.col("seq")) if base_runs is not None else F.col("seq")
    new_runs = runs.select(
        run_id.cast("long").alias("id"), "production_no", "finished_item_id", "warehouse_id",
        F.col("quantity").cast(DEC).alias("quantity"),
        F.coalesce(F.nullif(F.col("production_type"), F.lit("")), F.lit(DEFAULT_TYPE))
        .alias("production_type"), "production_line", "operator_name", "note",
        F.lit("production").alias("created_by"), now.alias("created_at"))
    consume = (add_base(ok.select("seq", "production_no", "warehouse_id", "finished_item_id",
                                  "quantity").join(edges, "finished_item_id")
                        .withColumn("pos", F.row_number().over(
                            Window.partitionBy("seq").orderBy("component_item_id"))),
                        movements, "_base")
               .select("*", F.col("component_item_id").alias("item_id"),
                       (-(F.col("quantity") * F.col("usage"))).cast(DEC).alias("quantity_out"))
               .drop("quantity").withColumnRenamed("quantity_out", "quantity")
               .withColumn("movement_type", F.lit("consume_out"))
               .withColumn("unit_cost", F.lit(0).cast(DEC)))
    out_mv = movement_rows(consume, F.col("_base") + line_number(F.col("seq"), F.col("pos")),
                           number("SMC", as_of, F.col("seq"), F.col("pos")),
                           F.lit("production"), F.col("production_no"), F.lit(None).cast("string"),
                           as_of, created_by="production")
    receive = (add_base(ok, movements, "_base")
               .withColumn("item_id", F.col("finished_item_id"))
               .withColumn("movement_type", F.lit("production_in"))
               .withColumn("unit_cost", F.coalesce("_cost", F.lit(0).cast(DEC))))
    in_mv = movement_rows(receive, F.col("_base") + line_number(F.col("seq"), F.lit(0)),
                          number("SMC", as_of, F.col("seq"), F.lit(0)), F.lit("production"),
                          F.col("production_no"), F.lit(None).cast("string"), as_of,
                          created_by="production")
    logs = log_rows(new_runs, "production_order", F.col("id"), "create", "production posted",
                    F.col("production_no"), "production", as_of)
    return ProductionChanges(verdicts, {"production_orders": new_runs,
                                        "stock_movements": out_mv.unionByName(in_mv),
                                        "operation_logs": logs})


def list_production(runs: DataFrame, products: DataFrame, warehouses: DataFrame,
                    limit: int | None = 100) -> DataFrame:
    """Runs with product and warehouse names (both must exist), newest first."""
    names = products.select(F.col("id").alias("finished_item_id"), "item_code", "item_name")
    wh = F.broadcast(warehouses.select(F.col("id").alias("warehouse_id"),
                                       F.col("name").alias("warehouse_name")))
    rows = runs.join(names, "finished_item_id").join(wh, "warehouse_id")
    ordered = rows.orderBy(F.col("created_at").desc(), F.col("id").desc())
    ordered = ordered.limit(limit) if limit is not None else ordered
    return ordered.select("id", "production_no", "finished_item_id", "item_code", "item_name",
                          "warehouse_id", "warehouse_name", "quantity", "production_type",
                          "created_at")
