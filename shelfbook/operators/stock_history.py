"""Stock over time: monthly roll-forward, and the value of what is left, first in, first out."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfbook.operators.common import d28, zero
from shelfbook.operators.stock import active_movements

PAIR = ["item_id", "warehouse_id"]


def monthly_stock(movements: DataFrame, first: date, last: date) -> DataFrame:
    """Opening, inflow, outflow and closing quantity per product, warehouse and month.

    ``first`` and ``last`` are first days of months.  A pair has a row for every
    month from its first movement on, or from ``first`` if that came earlier,
    also for months without movements.  The ledger is read once and summed per
    month before anything else, so a busy pair is a few rows like any other.
    """
    start = F.lit(first)
    month = F.trunc(F.col("created_at").cast("date"), "month")
    quantity = F.col("quantity")
    sums = (active_movements(movements).where(month <= F.lit(last))
            # What came before the range is one earlier month.
            .groupBy(*PAIR, F.greatest(month, F.add_months(start, -1)).alias("month"))
            .agg(d28(F.coalesce(F.sum(F.when(quantity > 0, quantity)), zero())).alias("inflow"),
                 d28(F.coalesce(F.sum(F.when(quantity < 0, -quantity)), zero())).alias("outflow")))
    begin = Window.partitionBy(*PAIR).orderBy("month")
    # Each month with movements also stands for the quiet ones up to the next.
    following = F.coalesce(F.lead("month").over(begin), F.add_months(F.lit(last), 1))
    running = d28(F.sum(F.col("inflow") - F.col("outflow")).over(begin))
    months = (sums.withColumn("closing", running).withColumn("following", following)
              .withColumn("shown", F.explode(F.sequence("month", F.add_months("following", -1), F.expr("interval 1 month"))))
              .where(F.col("shown") >= start))
    moved = F.col("shown") == F.col("month")
    inflow, outflow = F.when(moved, F.col("inflow")).otherwise(zero()), F.when(moved, F.col("outflow")).otherwise(zero())
    return months.select(*PAIR, F.col("shown").alias("month"), d28(F.col("closing") - inflow + outflow).alias("opening"),
                         d28(inflow).alias("inflow"), d28(outflow).alias("outflow"), "closing")


def stock_valuation(movements: DataFrame) -> DataFrame:
    """Value and age of the stock per product and warehouse when the oldest receipts leave first.

    Outflows use up receipts in the order of their time and id, whatever their
    own dates.  Receipts are summed per day first; only the day on which the
    outflows run out is looked at receipt by receipt, so no task has to sort a
    busy product's whole history.  ``uncovered`` is what left beyond all
    receipts; it has no cost.
    """
    active = active_movements(movements)
    quantity, cost = F.col("quantity"), F.col("unit_cost").cast("double")
    day = F.col("created_at").cast("date").alias("day")
    days = (active.groupBy(*PAIR, day)
            .agg(d28(F.coalesce(F.sum(F.when(quantity > 0, quantity)), zero())).alias("received"),
                 d28(F.coalesce(F.sum(F.when(quantity < 0, -quantity)), zero())).alias("issued"),
                 F.coalesce(F.sum(F.when(quantity > 0, quantity.cast("double") * cost)), F.lit(0.0)).alias("cost"),
                 F.min(F.when(quantity > 0, F.col("created_at"))).alias("oldest")))
    whole, so_far = Window.partitionBy(*PAIR), Window.partitionBy(*PAIR).orderBy("day")
    days = (days.withColumn("out", d28(F.sum("issued").over(whole)))
            .withColumn("before", d28(F.sum("received").over(so_far) - F.col("received"))))
    split = (F.col("before") < F.col("out")) & (F.col("before") + F.col("received") > F.col("out"))
    days = days.withColumn("split", split)
    used = F.col("before") + F.col("received") <= F.col("out")
    remains = ~used & ~F.col("split")

    order = Window.partitionBy(*PAIR, "day").orderBy("created_at", "id")
    receipts = (active.where(quantity > 0).withColumn("day", F.col("created_at").cast("date"))
                .join(days.where("split").select(*PAIR, "day", "out", "before"), [*PAIR, "day"])
                .withColumn("until", F.col("before") + F.sum("quantity").over(order)))
    left = F.least(quantity, F.greatest(F.col("until") - F.col("out"), zero()))
    parts = receipts.select(*PAIR, left.alias("left"), quantity, cost.alias("unit"), "created_at")
    parts = parts.groupBy(*PAIR).agg(
        F.sum(F.col("left").cast("double") * F.col("unit")).alias("split_value"),
        F.sum((F.col("quantity") - F.col("left")).cast("double") * F.col("unit")).alias("split_cost"),
        F.min(F.when(F.col("left") > 0, F.col("created_at"))).alias("split_oldest"))

    pairs = days.groupBy(*PAIR).agg(
        d28(F.sum("received")).alias("received"), F.max("out").alias("out"),
        F.coalesce(F.sum(F.when(remains, F.col("cost"))), F.lit(0.0)).alias("value"),
        F.coalesce(F.sum(F.when(used, F.col("cost"))), F.lit(0.0)).alias("issued_cost"),
        F.min(F.when(remains, F.col("oldest"))).alias("oldest"))
    return pairs.join(parts, PAIR, "left").select(
        *PAIR, d28(F.col("received") - F.col("out")).alias("on_hand"),
        (F.col("value") + F.coalesce("split_value", F.lit(0.0))).alias("stock_value"),
        (F.col("issued_cost") + F.coalesce("split_cost", F.lit(0.0))).alias("issued_cost"),
        d28(F.greatest(F.col("out") - F.col("received"), zero())).alias("uncovered"),
        F.coalesce("split_oldest", "oldest").alias("oldest_receipt"))


MONTHLY_STOCK_SQL = """
WITH m AS (SELECT item_id, warehouse_id, CAST(date_trunc('month', created_at) AS DATE) AS month, quantity
           FROM stock_movements WHERE status = 'active' AND created_at < TIMESTAMP '2026-07-01'),
p AS (SELECT item_id, warehouse_id, GREATEST(MIN(month), DATE '2025-01-01') AS first FROM m GROUP BY ALL),
c AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE) AS month),
s AS (SELECT p.item_id, p.warehouse_id, c.month,
        COALESCE(SUM(m.quantity) FILTER (m.month < c.month), 0) AS opening,
        COALESCE(SUM(m.quantity) FILTER (m.month = c.month AND m.quantity > 0), 0) AS inflow,
        COALESCE(-SUM(m.quantity) FILTER (m.month = c.month AND m.quantity < 0), 0) AS outflow
      FROM p JOIN c ON c.month >= p.first
      JOIN m ON m.item_id = p.item_id AND m.warehouse_id = p.warehouse_id AND m.month <= DATE '2026-06-01'
      GROUP BY ALL)
SELECT item_id, warehouse_id, month, CAST(opening AS DECIMAL(28,6)) AS opening, CAST(inflow AS DECIMAL(28,6)) AS inflow,
       CAST(outflow AS DECIMAL(28,6)) AS outflow, CAST(opening + inflow - outflow AS DECIMAL(28,6)) AS closing FROM s
"""

STOCK_VALUATION_SQL = """
WITH m AS (SELECT * FROM stock_movements WHERE status = 'active'),
t AS (SELECT item_id, warehouse_id, SUM(quantity) AS on_hand,
        COALESCE(SUM(quantity) FILTER (quantity > 0), 0) AS received,
        COALESCE(-SUM(quantity) FILTER (quantity < 0), 0) AS issued FROM m GROUP BY ALL),
r AS (SELECT m.item_id, m.warehouse_id, m.created_at, m.quantity, CAST(m.unit_cost AS DOUBLE) AS unit, t.issued,
        SUM(m.quantity) OVER (PARTITION BY m.item_id, m.warehouse_id ORDER BY m.created_at, m.id
                              ROWS UNBOUNDED PRECEDING) AS until
      FROM m JOIN t USING (item_id, warehouse_id) WHERE m.quantity > 0),
s AS (SELECT *, LEAST(quantity, GREATEST(until - issued, 0)) AS remaining FROM r),
v AS (SELECT item_id, warehouse_id, SUM(CAST(remaining AS DOUBLE) * unit) AS stock_value,
        SUM(CAST(quantity - remaining AS DOUBLE) * unit) AS issued_cost,
        MIN(created_at) FILTER (remaining > 0) AS oldest_receipt FROM s GROUP BY ALL)
SELECT t.item_id, t.warehouse_id, CAST(t.on_hand AS DECIMAL(28,6)) AS on_hand, COALESCE(v.stock_value, 0) AS stock_value,
       COALESCE(v.issued_cost, 0) AS issued_cost, CAST(GREATEST(t.issued - t.received, 0) AS DECIMAL(28,6)) AS uncovered,
       v.oldest_receipt
FROM t LEFT JOIN v USING (item_id, warehouse_id)
"""
