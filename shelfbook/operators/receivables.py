"""Open receivables by age, and marketplace payouts against what was shipped."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfbook.functions.text import clean_text, utrim
from shelfbook.operators.common import d28, zero

#: Upper ends of the age classes in days, both inclusive; what is older is a class of its own.
AGES = ((30, "days_0_30"), (60, "days_31_60"), (90, "days_61_90"))


def receivable_aging(entries: DataFrame, as_of: datetime) -> DataFrame:
    """Unpaid receivables per partner by age; money received pays the oldest debts first.

    Debts of one age class follow each other in time, so what is left of a
    class is known from sums alone: one aggregate per partner, no ordering.
    Partners whose balance is 0 stay, ``prepaid`` is what they paid too much.
    """
    at = F.col("created_at")
    due = entries.where((F.col("status") == "active") & (F.col("account_type") == "receivable")
                        & (at < F.lit(as_of).cast("timestamp_ntz")))

    def since(days: int) -> Column:
        return F.lit(as_of - timedelta(days=days)).cast("timestamp_ntz")

    age = F.lit("over_90")
    for days, name in reversed(AGES):
        age = F.when(at >= since(days), name).otherwise(age)
    classes = ["over_90", *[name for _, name in reversed(AGES)]]
    debt = F.col("direction") == "increase"
    sums = due.withColumn("age", age).groupBy("partner_id").agg(
        d28(F.coalesce(F.sum(F.when(~debt, F.col("amount"))), zero())).alias("paid"),
        *[d28(F.coalesce(F.sum(F.when(debt & (F.col("age") == name), F.col("amount"))), zero())).alias(name) for name in classes])
    open_now, older = {}, zero()
    for name in classes:  # from the oldest on
        older = d28(older + F.col(name))
        open_now[name] = d28(F.least(F.col(name), F.greatest(older - F.col("paid"), zero())))
    return sums.select("partner_id", d28(older - F.col("paid")).alias("balance"),
                       *[open_now[name].alias(name) for name in reversed(classes)],
                       d28(F.greatest(F.col("paid") - older, zero())).alias("prepaid"))


def written_date(col: Column | str) -> Column:
    """The date that a text gives as year-month-day or year/month/day; null for any other text."""
    text = utrim(col)
    parts = [F.regexp_extract(text, r"^([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})$", i) for i in (1, 3, 4)]
    padded = F.concat_ws("-", parts[0], F.lpad(parts[1], 2, "0"), F.lpad(parts[2], 2, "0"))
    return F.when((parts[0] != "") & (parts[0] != "0000"), padded.try_cast("date"))


def reconcile_payouts(sales_orders: DataFrame, settlements: DataFrame) -> DataFrame:
    """Per marketplace and month: value shipped, payouts, fees, and what the marketplace still owes.

    Shipped orders count in the month they were shipped, or created if that is
    not stored; payouts in the month of their settlement date, or of their
    entry if the date can't be read.  ``open`` runs on from month to month.
    """
    none = zero()
    shipped = sales_orders.where("status = 'shipped'").select(
        clean_text("platform").alias("platform"), F.coalesce("shipped_at", "created_at").cast("date").alias("on"),
        F.col("total_amount").alias("shipped"), *[none.alias(name) for name in ("settled", "fees", "refunds", "net")])
    paid = settlements.where("status = 'active'").select(
        clean_text("platform").alias("platform"), F.coalesce(written_date("settled_at"), F.col("created_at").cast("date")).alias("on"),
        none.alias("shipped"), F.col("amount").alias("settled"), (F.col("commission") + F.col("freight")).alias("fees"),
        F.col("refund_amount").alias("refunds"), F.col("net_amount").alias("net"))
    sums = shipped.union(paid).groupBy("platform", F.trunc("on", "month").alias("month")).agg(
        *[d28(F.sum(name)).alias(name) for name in ("shipped", "settled", "fees", "refunds", "net")])
    so_far = Window.partitionBy("platform").orderBy("month")
    return sums.withColumn("open", d28(F.sum(F.col("shipped") - F.col("settled")).over(so_far)))


RECEIVABLE_AGING_SQL = """
WITH e AS (SELECT * FROM account_entries WHERE status = 'active' AND account_type = 'receivable'
             AND created_at < TIMESTAMP '2026-07-01'),
p AS (SELECT partner_id, COALESCE(SUM(amount) FILTER (direction = 'increase'), 0) AS owed,
        COALESCE(SUM(amount) FILTER (direction <> 'increase'), 0) AS paid FROM e GROUP BY ALL),
d AS (SELECT e.partner_id, TIMESTAMP '2026-07-01' - e.created_at AS age, LEAST(e.amount, GREATEST(SUM(e.amount) OVER (
        PARTITION BY e.partner_id ORDER BY e.created_at, e.id ROWS UNBOUNDED PRECEDING) - p.paid, 0)) AS unpaid
      FROM e JOIN p USING (partner_id) WHERE e.direction = 'increase'),
a AS (SELECT partner_id, SUM(unpaid) FILTER (age <= INTERVAL 30 DAY) AS a0,
        SUM(unpaid) FILTER (age > INTERVAL 30 DAY AND age <= INTERVAL 60 DAY) AS a1,
        SUM(unpaid) FILTER (age > INTERVAL 60 DAY AND age <= INTERVAL 90 DAY) AS a2,
        SUM(unpaid) FILTER (age > INTERVAL 90 DAY) AS a3 FROM d GROUP BY ALL)
SELECT p.partner_id, CAST(p.owed - p.paid AS DECIMAL(28,6)) AS balance, CAST(COALESCE(a0, 0) AS DECIMAL(28,6)) AS days_0_30,
       CAST(COALESCE(a1, 0) AS DECIMAL(28,6)) AS days_31_60, CAST(COALESCE(a2, 0) AS DECIMAL(28,6)) AS days_61_90,
       CAST(COALESCE(a3, 0) AS DECIMAL(28,6)) AS over_90, CAST(GREATEST(p.paid - p.owed, 0) AS DECIMAL(28,6)) AS prepaid
FROM p LEFT JOIN a USING (partner_id)
"""
