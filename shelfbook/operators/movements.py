"""Manual stock movements: posting, amending and voiding.

Signs come from the movement type; an outflow that would take on hand below
-1e-6 is refused, judged in arrival order (see admission).  Only active
manual adjustments (adjust_in / adjust_out) may be amended or voided; a void
marks the row and adds no opposite row.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfbook.functions.labels import label_map
from shelfbook.operators import admission
from shelfbook.operators.audit import log_rows
from shelfbook.operators.common import SUM_DEC, d28, zero
from shelfbook.operators.ids import add_base
from shelfbook.operators.postings import DEC, movement_rows, number, ts
from shelfbook.operators.stock import on_hand
from shelfbook.operators.versions import version_check
from shelfbook.session import materialize

MOVEMENT_SIGNS = {"purchase_in": 1, "return_in": 1, "adjust_in": 1, "production_in": 1,
                  "sale_out": -1, "adjust_out": -1, "consume_out": -1}
ADJUSTMENTS = ("adjust_in", "adjust_out")


@dataclass
class MovementChanges:
    verdicts: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)


def sign_of(movement_type: Column) -> Column:
    return F.try_element_at(label_map({k: str(v) for k, v in MOVEMENT_SIGNS.items()}),
                            movement_type).cast("int")


def _key(item: Column, wh: Column) -> Column:
    return F.concat_ws("/", item.cast("string"), wh.cast("string"))


def _admission_lines(df: DataFrame, movements: DataFrame, item: str, wh: str, delta: str) -> DataFrame:
    start = on_hand(movements, ["item_id", "warehouse_id"], "start_on_hand").select(
        F.col("item_id").alias(item), F.col("warehouse_id").alias(wh), "start_on_hand")
    return (df.join(start, [item, wh], "left")
            .select(F.lit("item").alias("group"), "seq", _key(F.col(item), F.col(wh)).alias("key"),
                    d28(F.coalesce("start_on_hand", zero())).alias("start_on_hand"),
                    zero().alias("start_locked"), d28(F.col(delta)).alias("d_on_hand"),
                    zero().alias("d_locked"), F.lit(None).cast(SUM_DEC).alias("need_available"),
                    (F.col(delta) < 0).alias("check_on_hand"), zero().alias("own_locked")))


def post_movements(requests: DataFrame, movements: DataFrame, products: DataFrame,
                   as_of: datetime) -> MovementChanges:
    """Post movement requests.

    ``requests``: ``seq, movement_type, item_id, warehouse_id, quantity,
    unit_cost, source_type, source_no, note, actor``.  The stored quantity is
    ``abs(quantity)`` with the type's sign; an unknown type, an unknown
    product or an overdraft is refused.
    """
    items = products.select(F.col("id").alias("item_id"), F.lit(True).alias("_known"))
    req = (requests.join(items, "item_id", "left")
           .withColumn("_sign", sign_of(F.col("movement_type")))
           .withColumn("signed", (F.abs("quantity") * F.col("_sign")).cast(DEC)))
    pre = (F.when(F.col("_sign").isNull(), F.lit("bad_movement_type"))
           .when(F.col("_known").isNull(), F.lit("item_not_found")))
    req = req.withColumn("_pre", pre)
    cand = req.filter(F.col("_pre").isNull())
    lines = _admission_lines(cand, movements, "item_id", "warehouse_id", "signed")
    verdict = materialize(admission.admit(lines))
    judged = (req.join(verdict, "seq", "left")
              .withColumn("reason", F.coalesce("_pre", F.when(~F.col("accepted"),
                                                              F.lit("insufficient_stock")))))
    verdicts = judged.select("seq", "movement_type", "item_id", "warehouse_id",
                             F.col("signed").alias("quantity"),
                             F.when(F.col("reason").isNull(), "posted").otherwise("rejected")
                             .alias("status"), "reason")
    ok = add_base(judged.filter(F.col("reason").isNull()), movements, "_base").withColumn(
        "quantity", F.col("signed"))
    new_rows = movement_rows(ok, F.col("_base") + F.col("seq"), number("SM", as_of, F.col("seq")),
                             F.coalesce("source_type", F.lit("manual")), F.col("source_no"),
                             F.col("note"), as_of, created_by="manual")
    logs = log_rows(new_rows, "stock_movement", F.col("id"), "create", "stock movement posted",
                    F.format_string("%s %s", F.col("movement_type"),
                                    F.col("quantity").cast("string")), "manual", as_of)
    return MovementChanges(verdicts, {"stock_movements": new_rows, "operation_logs": logs})


def _eligible(movements: DataFrame) -> DataFrame:
    return movements.select(F.col("id").alias("target_id"), F.col("status").alias("_status"),
                            F.col("source_type").alias("_source"),
                            F.col("movement_type").alias("_type"),
                            F.col("item_id").alias("_old_item"),
                            F.col("warehouse_id").alias("_old_wh"),
                            F.col("quantity").alias("_old_qty"),
                            F.col("movement_no").alias("_no"))


def _ineligible() -> Column:
    return (F.when(F.col("_status") != "active", F.lit("not_active"))
            .when((F.col("_source") != "manual") | ~F.col("_type").isin(*ADJUSTMENTS),
                  F.lit("not_manual_adjustment")))


def amend_movements(requests: DataFrame, movements: DataFrame, as_of: datetime
                    ) -> MovementChanges:
    """Edit active manual adjustments.

    ``requests``: ``seq, movement_id, expected_version, movement_type
    (adjust_in|adjust_out), item_id, warehouse_id, quantity, unit_cost,
    source_no, note``.  The old quantity leaves its key and the new one
    enters the (possibly different) new key; both keys are checked.
    """
    req = version_check(requests.withColumnRenamed("movement_id", "target_id"), movements)
    req = req.join(_eligible(movements), "target_id", "left")
    req = req.withColumn("signed", F.when(F.col("movement_type") == "adjust_in",
                                          F.abs("quantity")).otherwise(-F.abs("quantity"))
                         .cast(DEC))
    pre = F.coalesce(F.col("version_reason"), _ineligible(),
                     F.when(~F.col("movement_type").isin(*ADJUSTMENTS), F.lit("bad_movement_type")),
                     F.when(~(F.abs(F.coalesce("quantity", F.lit(0))) > 0), F.lit("bad_quantity")))
    req = req.withColumn("reason", pre)
    cand = req.filter(F.col("reason").isNull())
    old_side = cand.select("seq", F.col("_old_item").alias("item_id"),
                           F.col("_old_wh").alias("warehouse_id"),
                           (-F.col("_old_qty")).alias("delta"))
    new_side = cand.select("seq", "item_id", "warehouse_id", F.col("signed").alias("delta"))
    both = (old_side.unionByName(new_side).groupBy("seq", "item_id", "warehouse_id")
            .agg(F.sum("delta").alias("delta")))
    lines = _admission_lines(both, movements, "item_id", "warehouse_id", "delta")
    judged = admission.decide(req, {"conflict": "target_id"}, lines)
    verdicts = judged.select("seq", F.col("target_id").alias("movement_id"),
                             F.when(F.col("reason").isNull(), "amended").otherwise("rejected")
                             .alias("status"), "reason")
    ok = judged.filter(F.col("reason").isNull()).select(
        F.col("target_id").alias("id"), F.col("movement_type").alias("_nt"),
        F.col("item_id").alias("_ni"), F.col("warehouse_id").alias("_nw"),
        F.col("signed").alias("_nq"), F.col("unit_cost").alias("_nc"),
        F.col("source_no").alias("_ns"), F.col("note").alias("_nn"))
    now = ts(as_of)
    updated = movements.join(ok, "id").select(
        *[F.col(c) for c in movements.columns if c not in (
            "movement_type", "item_id", "warehouse_id", "quantity", "unit_cost", "source_no",
            "note", "updated_at", "row_version")],
        F.col("_nt").alias("movement_type"), F.col("_ni").alias("item_id"),
        F.col("_nw").alias("warehouse_id"), F.col("_nq").alias("quantity"),
        F.coalesce(F.col("_nc"), F.lit(0)).cast(DEC).alias("unit_cost"),
        F.col("_ns").alias("source_no"), F.col("_nn").alias("note"), now.alias("updated_at"),
        (F.col("row_version") + 1).alias("row_version")).select(*movements.columns)
    logs = log_rows(updated, "stock_movement", F.col("id"), "update", "stock movement edited",
                    F.format_string("%s %s", F.col("movement_type"),
                                    F.col("quantity").cast("string")), "manual", as_of)
    return MovementChanges(verdicts, {"stock_movements": updated, "operation_logs": logs})


def void_movements(requests: DataFrame, movements: DataFrame, as_of: datetime,
                   actor: str = "manual") -> MovementChanges:
    """Void active manual adjustments (``seq, movement_id, expected_version``).

    Voiding an inflow removes its stock, so it is refused when that would
    overdraw the key.  The row becomes 'voided' with ``VOID-<movement_no>``.
    """
    req = version_check(requests.withColumnRenamed("movement_id", "target_id"), movements)
    req = req.join(_eligible(movements), "target_id", "left")
    req = req.withColumn("reason", F.coalesce(F.col("version_reason"), _ineligible()))
    cand = req.filter(F.col("reason").isNull()).select(
        "seq", F.col("_old_item").alias("item_id"), F.col("_old_wh").alias("warehouse_id"),
        (-F.col("_old_qty")).alias("delta"))
    lines = _admission_lines(cand, movements, "item_id", "warehouse_id", "delta")
    judged = admission.decide(req, {"conflict": "target_id"}, lines)
    verdicts = judged.select("seq", F.col("target_id").alias("movement_id"),
                             F.when(F.col("reason").isNull(), "voided").otherwise("rejected")
                             .alias("status"), "reason")
    ok = judged.filter(F.col("reason").isNull()).select(F.col("target_id").alias("id"))
    now = ts(as_of)
    updated = movements.join(ok, "id").select(
        *[F.col(c) for c in movements.columns if c not in (
            "status", "row_version", "reversed_movement_no", "voided_at", "voided_by",
            "updated_at")],
        F.lit("voided").alias("status"), (F.col("row_version") + 1).alias("row_version"),
        F.concat(F.lit("VOID-"), "movement_no").alias("reversed_movement_no"),
        now.alias("voided_at"), F.lit(actor).alias("voided_by"), now.alias("updated_at")
    ).select(*movements.columns)
    logs = log_rows(updated, "stock_movement", F.col("id"), "void", "stock movement voided",
                    F.col("reversed_movement_no"), actor, as_of)
    return MovementChanges(verdicts, {"stock_movements": updated, "operation_logs": logs})
