"""Catalog, matching and return-feed jobs over a data folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfbook.operators import catalog, edit_forms, matching, returns
from shelfbook.plans.saving import saved
from shelfbook.plans.stock_reports import AS_OF
from shelfbook.sources.tables import Tables


def decode_labels(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.decode_labels(Tables(spark, folder)["stock_movements"])


def bom_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.bom_catalog(Tables(spark, folder)["products"])


def material_requirements(spark: SparkSession, folder: str, run_quantity: float = 1) -> DataFrame:
    t = Tables(spark, folder)
    return catalog.material_requirements(t["products"], t["stock_movements"], t["warehouses"],
                                         run_quantity=run_quantity)


def resolve_import_items(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return matching.resolve_import_items(t["import_rows"], t["products"])


def parse_return_events(spark: SparkSession, folder: str) -> DataFrame:
    return returns.parse_return_events(Tables(spark, folder)["return_events"])


def resolve_finished_items(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    events = returns.parse_return_events(t["return_events"]).filter("reject_reason IS NULL")
    return matching.resolve_finished_items(events, t["products"])


def explode_return_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return returns.explode_return_payloads(Tables(spark, folder)["return_inbounds"])


def derive_after_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return returns.derive_after_sales(t["return_inbounds"], t["sales_orders"])


def apply_item_edits(spark: SparkSession, folder: str, as_of: datetime = AS_OF, output: str | None = None) -> DataFrame:
    """Apply the stored product forms; changed products are saved to ``output``."""
    t = Tables(spark, folder)
    return saved(spark, edit_forms.apply_item_edits(t["edit_forms"].where("form = 'item'"), t["products"],
                                                    t["warehouses"], as_of), output)


def add_bom_lines(spark: SparkSession, folder: str, as_of: datetime = AS_OF, output: str | None = None) -> DataFrame:
    """Add the stored requests for bill-of-materials lines; changed products are saved to ``output``."""
    t = Tables(spark, folder)
    return saved(spark, edit_forms.add_bom_lines(t["edit_forms"].where("form = 'bom'"), t["products"], as_of), output)
