"""Money-ledger and reconciliation reports as jobs over a data folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfbook.operators import finance, receivables, reconcile
from shelfbook.plans.stock_reports import AS_OF
from shelfbook.sources.tables import Tables


def partner_balances(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return finance.partner_balances(t["partners"], t["account_entries"])


def balance_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    balances = finance.partner_balances(t["partners"], t["account_entries"])
    return finance.balance_totals(balances, t["platform_settlements"])


def ledger_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return finance.ledger_snapshots(t["stock_movements"], t["account_entries"])


def shipped_unpaid(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reconcile.shipped_unpaid(t["sales_orders"], t["account_entries"])


def unresolved_returns(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reconcile.unresolved_returns(t["return_inbounds"], t["stock_movements"])


def document_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reconcile.document_mismatch(t["trade_documents"], t["account_entries"],
                                       t["stock_movements"])


def exception_board(spark: SparkSession, folder: str, include_closed: bool = False,
                    marks: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, folder)
    found = reconcile.findings(t["products"], t["stock_movements"], t["sales_orders"],
                               t["account_entries"], t["return_inbounds"], t["trade_documents"])
    return reconcile.exception_board(found, marks, include_closed)


def receivable_aging(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    return receivables.receivable_aging(Tables(spark, folder)["account_entries"], as_of)


def reconcile_payouts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return receivables.reconcile_payouts(t["sales_orders"], t["platform_settlements"])
