"""Return-feed jobs over a data folder: batch ingest and the streaming run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfbook.operators import returns
from shelfbook.plans.saving import save_tables
from shelfbook.sources.tables import Tables, table_path
from shelfbook.streaming import returns_stream

AS_OF = datetime(2026, 7, 1, 0, 0, 0)


def ingest_returns(spark: SparkSession, folder: str, as_of: datetime = AS_OF, output: str | None = None) -> DataFrame:
    """Register the whole feed at once; the new rows are saved to ``output``."""
    t = Tables(spark, folder)
    outcomes, tables = returns.ingest_returns(t["return_events"], t["return_inbounds"], t["products"],
                                         t["warehouses"], t["stock_movements"],
                                         t["sales_orders"], as_of)
    save_tables(spark, tables, output)
    return outcomes


def stream_returns(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                   events_path: str | None = None, out_dir: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the return stream over the feed until it is drained, then read its outcomes.

    ``events_path`` defaults to the folder's return_events table; the run's
    output and progress go to a fresh folder under the checkpoint folder
    unless ``out_dir`` names one (reuse it to resume a stopped run).
    """
    t = Tables(spark, folder)
    run = out_dir or returns_stream.new_run_folder(spark, "return-stream")
    returns_stream.run_return_stream(spark, events_path or table_path(folder, "return_events"),
                                     t, f"{run}/out", f"{run}/progress", as_of, max_files_per_trigger)
    outcomes, _ = returns_stream.stream_results(spark, f"{run}/out", t)
    return outcomes


def read_return_scans(spark: SparkSession, folder: str) -> DataFrame:
    """External scans, with the fields of announced returns where a scan has none."""
    t = Tables(spark, folder)
    return returns.read_return_scans(t["scan_records"], t["customer_returns"])


def sync_returns(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Merge the external scans into the registry; one row per tracking number."""
    t = Tables(spark, folder)
    per_return, _, _ = returns.sync_returns(t["scan_records"], t["return_inbounds"],
                                            t["products"], t["warehouses"],
                                            t["stock_movements"], t["sales_orders"], as_of)
    return per_return


def list_after_sales(spark: SparkSession, folder: str, limit: int | None = None) -> DataFrame:
    """After-sales cases of every registered return, with product and order number."""
    t = Tables(spark, folder)
    cases = returns.derive_after_sales(t["return_inbounds"], t["sales_orders"])
    return returns.list_after_sales(cases, t["products"], t["sales_orders"], limit=limit)
