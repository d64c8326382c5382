"""Audit trail: one log row per change, and the latest rows per entity.

Write operators describe each accepted change with a log row
``(entity_type, entity_id, action, summary, detail, created_by,
created_at)``.  The trail is append-only; reading it keeps the newest
``limit`` rows per entity.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOG_COLUMNS = ["entity_type", "entity_id", "action", "summary", "detail", "created_by",
               "created_at"]


def log_rows(changed: DataFrame, entity_type: str, entity_id: Column, action: str,
             summary: str, detail: Column, actor: Column | str, as_of: datetime | Column
             ) -> DataFrame:
    """Project log rows for changed rows."""
    who = F.lit(actor) if isinstance(actor, str) else actor
    when = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp_ntz")
    return changed.select(F.lit(entity_type).alias("entity_type"),
                          entity_id.cast("long").alias("entity_id"), F.lit(action).alias("action"),
                          F.lit(summary).alias("summary"), detail.cast("string").alias("detail"),
                          who.cast("string").alias("created_by"), when.alias("created_at"))


def movement_history(movements: DataFrame) -> DataFrame:
    """The trail a stock ledger implies: a create per row, an update per version
    step and a void per voided row."""
    created = log_rows(movements, "stock_movement", F.col("id"), "create", "stock movement",
                       F.format_string("%s %s", F.col("movement_type"),
                                       F.col("quantity").cast("string")),
                       F.coalesce("created_by", F.lit("")), F.col("created_at"))
    edits = F.col("row_version") - F.when(F.col("status") == "voided", 1).otherwise(0)
    steps = movements.filter(edits > 0).withColumn("_step", F.explode(F.sequence(F.lit(1), edits.cast("int"))))
    updated = log_rows(steps, "stock_movement", F.col("id"), "update", "stock movement edited",
                       F.format_string("version %d", F.col("_step")),
                       F.coalesce("created_by", F.lit("")),
                       F.coalesce("updated_at", "created_at"))
    voided = log_rows(movements.filter(F.col("status") == "voided"), "stock_movement",
                      F.col("id"), "void", "stock movement voided",
                      F.coalesce("reversed_movement_no", F.lit("")),
                      F.coalesce("voided_by", F.lit("")),
                      F.coalesce("voided_at", "updated_at", "created_at"))
    return created.unionByName(updated).unionByName(voided)


#: Tables whose changes are logged: the record kind and the column of its number.
LOGGED = {"sales_orders": ("order", "order_no"), "trade_documents": ("document", "document_no"),
          "account_entries": ("account_entry", "entry_no"), "platform_settlements": ("settlement", "settlement_no")}
#: Columns that every change touches.
BOOKKEEPING = ("row_version", "updated_at")


def record_history(rows: DataFrame, entity_type: str, number: str) -> DataFrame:
    """The trail that stored orders, documents, entries or settlements imply.

    A create per row, an update per version step, and one row for the status
    of what was voided, reversed, cancelled or shipped.
    """
    done = F.col("status").isin("voided", "reversed", "cancelled", "shipped")
    actor = F.coalesce("created_by", F.lit("")) if "created_by" in rows.columns else F.lit("")
    stamps = [F.col(c) for c in ("voided_at", "shipped_at", "updated_at", "created_at") if c in rows.columns]
    changed = F.coalesce("updated_at", "created_at")
    edits = F.greatest(F.col("row_version") - done.cast("int"), F.lit(0))
    steps = rows.withColumn("_step", F.explode(F.sequence(F.lit(0), edits.cast("int")))).where("_step > 0")
    return (log_rows(rows, entity_type, F.col("id"), "create", "created", F.col(number), actor, F.col("created_at"))
            .unionByName(log_rows(steps, entity_type, F.col("id"), "update", "edited", F.format_string("version %d", "_step"), actor, changed))
            .unionByName(log_rows(rows.where(done), entity_type, F.col("id"), "status", "status changed", F.col("status"), actor,
                                  F.coalesce(*stamps))))


def field_changes(before: DataFrame, after: DataFrame, entity_type: str, actor: str, as_of: datetime) -> DataFrame:
    """One log row per field that differs between two versions of a table's rows.

    ``after`` may hold only the rows that a write operator changed.  A row that
    ``before`` lacks is one 'create'; versions and update times don't count.
    """
    names = [c for c in after.columns if c not in ("id", *BOOKKEEPING)]

    def text(row: str, name: str) -> Column:
        nested = after.schema[name].dataType.typeName() in ("array", "struct", "map")
        return F.to_json(f"{row}.{name}") if nested else F.col(f"{row}.{name}").cast("string")

    old = before.select("id", F.struct(*names).alias("old"))
    both = after.select("id", F.struct(*names).alias("new")).join(old, "id", "left")
    fields = F.array(*[F.struct(F.lit(name).alias("name"), text("old", name).alias("was"), text("new", name).alias("now")) for name in names])
    changed = both.where("old IS NOT NULL").select("id", F.explode(F.filter(fields, lambda x: ~x["was"].eqNullSafe(x["now"]))).alias("field"))
    detail = F.concat("field.name", F.lit(": "), F.coalesce("field.was", F.lit("-")), F.lit(" -> "), F.coalesce("field.now", F.lit("-")))
    return (log_rows(changed, entity_type, F.col("id"), "update", "field changed", detail, actor, as_of)
            .unionByName(log_rows(both.where("old IS NULL"), entity_type, F.col("id"), "create", "created", F.lit(""), actor, as_of)))


def latest_logs(logs: DataFrame, limit: int = 50) -> DataFrame:
    """The newest ``limit`` log rows per entity (ties broken by action)."""
    w = Window.partitionBy("entity_type", "entity_id").orderBy(
        F.col("created_at").desc(), F.col("action").asc(), F.col("detail").asc())
    return (logs.withColumn("position", F.row_number().over(w))
            .filter(F.col("position") <= limit))
