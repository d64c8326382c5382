"""Whole-folder data jobs: the typed scan of every table and the report export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfbook.session import checkpoint_dir
from shelfbook.sources import reports
from shelfbook.sources.tables import SCHEMAS, Tables, conform, read_table

CONFORMED = ("products", "stock_movements", "trade_documents", "sales_orders",
             "account_entries", "platform_settlements")


def conform_tables(spark: SparkSession, folder: str,
                   names: tuple[str, ...] = CONFORMED) -> DataFrame:
    """Per table: rows read, columns stored, and columns filled in with defaults."""
    out = None
    for name in names:
        raw = read_table(spark, folder, name)
        missing = [f.name for f in SCHEMAS[name].fields if f.name not in raw.columns]
        typed = conform(raw, name)
        part = typed.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows",
            F.lit(len(raw.columns)).alias("stored_columns"),
            F.lit(",".join(missing)).alias("added_columns"))
        out = part if out is None else out.unionByName(part)
    return out


def export_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the seven reports as CSV under ``out_dir`` (default: a fresh folder
    under the checkpoint folder) and return their manifest."""
    import uuid

    target = out_dir or f"{checkpoint_dir(spark).rstrip('/')}/reports-{uuid.uuid4().hex[:12]}"
    return reports.export_report(Tables(spark, folder), target)
