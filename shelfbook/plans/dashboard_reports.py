"""Dashboard figures as jobs over a data folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfbook.operators import dashboards
from shelfbook.plans import stock_reports
from shelfbook.plans.stock_reports import AS_OF
from shelfbook.sources.tables import Tables

# Standard instant of the quarter reports: midday of the last stored day.
QUARTER_AS_OF = datetime(2026, 6, 30, 12, 0, 0)


def dashboard_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return dashboards.dashboard_stats(t["products"], t["stock_movements"], t["account_entries"],
                                      t["return_inbounds"], t["sales_orders"])


def quarter_performance(spark: SparkSession, folder: str,
                        as_of: datetime = QUARTER_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return dashboards.quarter_performance(t["stock_movements"], t["sales_orders"],
                                          t["scan_records"], as_of)


def top_sellers(spark: SparkSession, folder: str, as_of: datetime = QUARTER_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return dashboards.top_sellers(t["stock_movements"], t["products"], as_of)


def return_stats(spark: SparkSession, folder: str, as_of: datetime = QUARTER_AS_OF) -> DataFrame:
    return dashboards.return_stats(Tables(spark, folder)["scan_records"], as_of)


def top_returns(spark: SparkSession, folder: str, as_of: datetime = QUARTER_AS_OF) -> DataFrame:
    return dashboards.top_returns(Tables(spark, folder)["scan_records"], as_of)


def recent_returns(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.recent_returns(Tables(spark, folder)["scan_records"])


def team_workload(spark: SparkSession, folder: str, as_of: datetime = QUARTER_AS_OF
                  ) -> DataFrame:
    from shelfbook.operators import stock

    t = Tables(spark, folder)
    summary = stock.stock_summary(t["products"], t["stock_movements"], t["sales_orders"],
                                  t["warehouses"])
    suggestions = stock.purchase_suggestions(t["products"], t["stock_movements"], t["partners"],
                                             as_of)
    return dashboards.team_workload(t["sales_orders"], t["return_inbounds"], summary,
                                    suggestions, t["partners"], t["trade_documents"])


def owner_dashboard(spark: SparkSession, folder: str, as_of: datetime = QUARTER_AS_OF
                    ) -> DataFrame:
    t = Tables(spark, folder)
    return dashboards.owner_dashboard(t["stock_movements"], t["sales_orders"], t["scan_records"],
                                      t["products"], as_of)


def team_lists(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """What each team sees first: latest orders, returns and documents, low stock and what to buy."""
    t = Tables(spark, folder)
    return dashboards.team_lists(t["sales_orders"], t["return_inbounds"], t["trade_documents"],
                                 stock_reports.warehouse_low_stock(spark, folder),
                                 stock_reports.purchase_suggestions(spark, folder, as_of))
