"""Stock and receivables over time, against plain loops and SQL.  All ledger rows are made up for the tests."""

from datetime import date, datetime, timedelta

import pytest

from shelfbook.operators import receivables, stock_history
from shelfbook.plans import ledger_reports, stock_reports
from tests.helpers import D, T0, frame
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("job, sql", [
    (stock_reports.monthly_stock, stock_history.MONTHLY_STOCK_SQL), (stock_reports.stock_valuation, stock_history.STOCK_VALUATION_SQL),
    (ledger_reports.receivable_aging, receivables.RECEIVABLE_AGING_SQL)])
def test_reports_match_sql(spark, mid_dir, odd_dir, job, sql):
    for folder in (mid_dir, odd_dir):
        assert_same(job(spark, folder), duck(folder), sql, tolerance=1e-3)


def ledger(spark, rows):
    common = dict(status="active", row_version=0, movement_type="adjust_in", updated_at=T0, warehouse_id=1)
    return frame(spark, "stock_movements", [dict(common, id=i, movement_no=f"M{i}", item_id=item, created_at=at, quantity=quantity, unit_cost=cost)
                                            for i, (item, at, quantity, cost) in enumerate(rows, 1)])


def test_months_without_movements_carry_the_stock(spark):
    moves = ledger(spark, [(1, datetime(2024, 11, 3), 5, 1), (1, datetime(2025, 2, 28, 23), -2, 1), (1, datetime(2025, 5, 1), 4, 1),
                           (2, datetime(2025, 3, 9), -1, 1), (3, datetime(2025, 5, 9), 1, 1)])
    found = stock_history.monthly_stock(moves, date(2025, 1, 1), date(2025, 4, 1)).orderBy("item_id", "month").collect()
    assert [(r.item_id, r.month.month, r.opening, r.inflow, r.outflow, r.closing) for r in found] == [
        (1, 1, 5, 0, 0, 5), (1, 2, 5, 0, 2, 3), (1, 3, 3, 0, 0, 3), (1, 4, 3, 0, 0, 3), (2, 3, 0, 0, 1, -1), (2, 4, -1, 0, 0, -1)]


def test_oldest_receipts_leave_first(spark):
    day = datetime(2025, 4, 2, 8)
    moves = ledger(spark, [(1, day + timedelta(hours=2), 3, 7), (1, day, 4, 5), (1, day + timedelta(hours=2), 2, 9), (1, T0, -5, 99),
                           (1, day + timedelta(days=3), 1, 0), (2, day, 2, 3), (2, day, -6, 1), (3, day, 2, 3), (3, day, -2, 1), (3, T0, 1, 8)])
    found = {r.item_id: tuple(r)[2:] for r in stock_history.stock_valuation(moves).collect()}
    # Of item 1, 4 units at 5 and one at 7 left.
    assert found[1] == (5, 2 * 7 + 2 * 9 + 0, 4 * 5 + 7, 0, day + timedelta(hours=2))
    assert found[2] == (-4, 0, 6, 4, None) and found[3] == (1, 8, 6, 0, T0)


def test_money_pays_the_oldest_debts(spark):
    now = datetime(2026, 7, 1)
    rows = [(1, 95, "increase", 10), (1, 90, "increase", 20), (1, 61, "increase", 5), (1, 30, "increase", 8), (1, 1, "decrease", 17),
            (2, 10, "increase", 4), (2, 50, "decrease", 9), (3, -1, "increase", 4), (4, 2, "decrease", 3), (4, 2, "increase", 3)]
    common = dict(status="active", row_version=0, account_type="receivable")
    entries = frame(spark, "account_entries", [dict(common, id=i, entry_no=f"E{i}", partner_id=p, created_at=now - timedelta(days=age), direction=way,
                                                    amount=amount) for i, (p, age, way, amount) in enumerate(rows, 1)])
    found = {r.partner_id: tuple(r)[1:] for r in receivables.receivable_aging(entries, now).collect()}
    assert found == {1: (26, 8, 0, 18, 0, 0), 2: (-5, 0, 0, 0, 0, 5), 4: (0, 0, 0, 0, 0, 0)}


def test_payouts_by_month_and_marketplace(spark):
    texts = {"2025-02-03": date(2025, 2, 3), "　 2025/2/3\t": date(2025, 2, 3), "2025-2/3": None, "2025-02-30": None, "25-02-03": None,
             "soon": None, "": None, None: None, "2025-02-03 10:00": None, "2024/2/29": date(2024, 2, 29)}
    dates = spark.createDataFrame([(x,) for x in texts], "x string").select("x", receivables.written_date("x").alias("on"))
    assert {r.x: r.on for r in dates.collect()} == texts
    order = dict(source_channel="manual", row_version=0, created_at=datetime(2025, 1, 5), updated_at=T0)
    orders = frame(spark, "sales_orders", [
        dict(order, id=1, order_no="a", platform=" Shop\t", status="shipped", total_amount=50, shipped_at=datetime(2025, 2, 1)),
        dict(order, id=2, order_no="b", platform="Shop", status="shipped", total_amount=20), dict(order, id=3, order_no="c", platform=None, status="shipped", total_amount=1),
        dict(order, id=4, order_no="d", platform="Shop", status="cancelled", total_amount=7)])
    paid = dict(platform="Shop", row_version=0, commission=D("1.5"), freight=2, refund_amount=3, created_at=datetime(2025, 4, 1), updated_at=T0)
    settlements = frame(spark, "platform_settlements", [
        dict(paid, id=1, settlement_no="x", status="active", amount=30, net_amount=23, settled_at="2025/2/9"),
        dict(paid, id=2, settlement_no="y", status="active", amount=60, net_amount=53, settled_at="april"),
        dict(paid, id=3, settlement_no="z", status="voided", amount=9, net_amount=9, settled_at="2025-02-09")])
    found = receivables.reconcile_payouts(orders, settlements).orderBy("platform", "month").collect()
    assert [(r.platform, r.month.month, *map(float, r[2:])) for r in found] == [
        ("", 1, 1, 0, 0, 0, 0, 1), ("Shop", 1, 20, 0, 0, 0, 0, 20), ("Shop", 2, 50, 30, 3.5, 3, 23, 40), ("Shop", 4, 0, 60, 3.5, 3, 53, -20)]
