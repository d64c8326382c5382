"""Search lists, detail views and lineage as jobs over a data folder.

Defaults are the standard page settings of each list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfbook.operators import search
from shelfbook.sources.tables import Tables


def search_movements(spark: SparkSession, folder: str, keyword: str = "保温杯",
                     movement_type: str = "", date_from=None, date_to=None,
                     limit: int = 100) -> DataFrame:
    t = Tables(spark, folder)
    return search.search_movements(t["stock_movements"], t["products"], t["warehouses"],
                                   t["partners"], keyword, movement_type, date_from, date_to,
                                   limit)


def search_documents(spark: SparkSession, folder: str, document_type: str = "purchase",
                     keyword: str = "", source_channel: str = "", date_from=None, date_to=None,
                     limit: int = 100) -> DataFrame:
    t = Tables(spark, folder)
    return search.search_documents(t["trade_documents"], t["partners"], document_type, keyword,
                                   source_channel, date_from, date_to, limit)


def search_orders(spark: SparkSession, folder: str, status: str = "", keyword: str = "red-",
                  source_channel: str = "", date_from=None, date_to=None,
                  limit: int = 100) -> DataFrame:
    t = Tables(spark, folder)
    return search.search_orders(t["sales_orders"], t["partners"], status, keyword,
                                source_channel, date_from, date_to, limit)


def search_account_entries(spark: SparkSession, folder: str, partner_id: int = 1,
                           keyword: str = "", source_type: str = "", date_from=None,
                           date_to=None, limit: int = 200) -> DataFrame:
    t = Tables(spark, folder)
    return search.search_account_entries(t["account_entries"], t["partners"], partner_id,
                                         keyword, source_type, date_from, date_to, limit)


def search_returns(spark: SparkSession, folder: str, status: str = "pending_match",
                   keyword: str = "", date_from=None, date_to=None, limit: int = 200) -> DataFrame:
    t = Tables(spark, folder)
    return search.search_returns(t["return_inbounds"], t["products"], status, keyword,
                                 date_from, date_to, limit)


def search_partners(spark: SparkSession, folder: str, partner_type: str = "supplier",
                    keyword: str = "五金") -> DataFrame:
    return search.search_partners(Tables(spark, folder)["partners"], partner_type, keyword)


def list_sites(spark: SparkSession, folder: str) -> DataFrame:
    return search.list_sites(Tables(spark, folder)["warehouses"])


def list_settlements(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    return search.list_settlements(Tables(spark, folder)["platform_settlements"], limit)


def order_details(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return search.order_details(t["sales_orders"], t["partners"], t["warehouses"], t["products"])


def document_details(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return search.document_details(t["trade_documents"], t["partners"], t["products"],
                                   t["warehouses"])


def ledger_lineage(spark: SparkSession, folder: str, per_parent: int = 100) -> DataFrame:
    t = Tables(spark, folder)
    return search.ledger_lineage(t["sales_orders"], t["trade_documents"], t["return_inbounds"],
                                 t["stock_movements"], t["account_entries"], per_parent)


def lookup_records(spark: SparkSession, folder: str) -> DataFrame:
    """Display rows for every stored id of the looked-up tables."""
    from pyspark.sql import functions as F

    t = Tables(spark, folder)
    ids = None
    for kind, name in (("item", "products"), ("partner", "partners"),
                       ("movement", "stock_movements"), ("entry", "account_entries"),
                       ("settlement", "platform_settlements"), ("return", "return_inbounds")):
        part = t[name].select(F.lit(kind).alias("kind"), "id")
        ids = part if ids is None else ids.unionByName(part)
    return search.lookup_records(ids, t["products"], t["partners"], t["stock_movements"],
                                 t["account_entries"], t["platform_settlements"],
                                 t["return_inbounds"], t["warehouses"])


def audit_trail(spark: SparkSession, folder: str, limit: int = 50) -> DataFrame:
    """The trail that the stored records imply, newest ``limit`` rows per record."""
    from shelfbook.operators import audit

    t = Tables(spark, folder)
    logs = audit.movement_history(t["stock_movements"])
    for table, (entity_type, number) in audit.LOGGED.items():
        logs = logs.unionByName(audit.record_history(t[table], entity_type, number))
    return audit.latest_logs(logs, limit)
