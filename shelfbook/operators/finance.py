"""Money-ledger reports: partner balances, totals and ledger high-water marks.

Account entries store an unsigned amount with a direction; a balance is the
signed sum over active entries, whatever the account type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfbook.operators.common import d28, signed_entry_amount, zero


def active_entries(entries: DataFrame) -> DataFrame:
    return entries.filter(F.col("status") == "active")


def partner_balances(partners: DataFrame, entries: DataFrame) -> DataFrame:
    """Signed balance per active partner; partners without entries show 0."""
    sums = (active_entries(entries).groupBy("partner_id")
            .agg(F.sum(signed_entry_amount()).alias("balance")))
    return (partners.filter(F.col("is_active"))
            .join(sums, partners["id"] == sums["partner_id"], "left")
            .select(F.col("id").alias("partner_id"), "partner_type", "name",
                    d28(F.coalesce("balance", zero())).alias("balance")))


def balance_totals(balances: DataFrame, settlements: DataFrame) -> DataFrame:
    """Balances summed by partner type, with the count of active settlements."""
    totals = balances.agg(
        d28(F.coalesce(F.sum(F.when(F.col("partner_type") == "customer", F.col("balance"))),
                       zero())).alias("customer_total"),
        d28(F.coalesce(F.sum(F.when(F.col("partner_type") == "supplier", F.col("balance"))),
                       zero())).alias("supplier_total"))
    count = settlements.agg(F.count_if(F.col("status") == "active").alias("settlement_count"))
    return totals.crossJoin(count)


def ledger_snapshot(ledger: DataFrame, name: str) -> DataFrame:
    """High-water mark of one ledger: ``max(id)@max(created_at)`` over all rows.

    A write that quotes a different token was prepared against an older view
    of the ledger.  An empty ledger gives ``0@``.
    """
    agg = ledger.agg(F.max("id").alias("max_id"), F.max("created_at").alias("max_created_at"))
    max_id = F.coalesce(F.col("max_id"), F.lit(0).cast("bigint"))
    stamp = F.coalesce(F.date_format("max_created_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit(""))
    return agg.select(F.lit(name).alias("ledger"), max_id.alias("max_id"), "max_created_at",
                      F.concat(max_id.cast("string"), F.lit("@"), stamp).alias("token"))


def ledger_snapshots(movements: DataFrame, entries: DataFrame) -> DataFrame:
    return ledger_snapshot(movements, "stock").unionByName(ledger_snapshot(entries, "accounts"))


PARTNER_BALANCES_SQL = """
WITH b AS (SELECT partner_id, SUM(CASE WHEN direction = 'increase' THEN amount ELSE -amount END) AS v
           FROM account_entries WHERE status = 'active' GROUP BY partner_id)
SELECT p.id AS partner_id, p.partner_type, p.name, CAST(COALESCE(b.v, 0) AS DECIMAL(28,6)) AS balance
FROM partners p LEFT JOIN b ON b.partner_id = p.id WHERE p.is_active
"""

BALANCE_TOTALS_SQL = f"""
WITH pb AS ({PARTNER_BALANCES_SQL})
SELECT CAST(COALESCE((SELECT SUM(balance) FROM pb WHERE partner_type = 'customer'), 0) AS DECIMAL(28,6))
         AS customer_total,
       CAST(COALESCE((SELECT SUM(balance) FROM pb WHERE partner_type = 'supplier'), 0) AS DECIMAL(28,6))
         AS supplier_total,
       (SELECT COUNT(*) FROM platform_settlements WHERE status = 'active') AS settlement_count
"""

LEDGER_SNAPSHOTS_SQL = """
SELECT 'stock' AS ledger, COALESCE(MAX(id), 0) AS max_id, MAX(created_at) AS max_created_at,
       CAST(COALESCE(MAX(id), 0) AS VARCHAR) || '@' ||
       COALESCE(strftime(MAX(created_at), '%Y-%m-%d %H:%M:%S.%f'), '') AS token
FROM stock_movements
UNION ALL
SELECT 'accounts', COALESCE(MAX(id), 0), MAX(created_at),
       CAST(COALESCE(MAX(id), 0) AS VARCHAR) || '@' ||
       COALESCE(strftime(MAX(created_at), '%Y-%m-%d %H:%M:%S.%f'), '')
FROM account_entries
"""
