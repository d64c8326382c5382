import pytest

from shelfbook.operators import dashboards, finance, reconcile
from shelfbook.plans import dashboard_reports as dash
from shelfbook.plans import ledger_reports as led
from tests.oracle import assert_same, duck

CASES = [
    (led.partner_balances, finance.PARTNER_BALANCES_SQL),
    (led.balance_totals, finance.BALANCE_TOTALS_SQL),
    (led.ledger_snapshots, finance.LEDGER_SNAPSHOTS_SQL),
    (led.shipped_unpaid, reconcile.SHIPPED_UNPAID_SQL),
    (led.unresolved_returns, reconcile.UNRESOLVED_RETURNS_SQL),
    (led.document_mismatch, reconcile.DOCUMENT_MISMATCH_SQL),
    (led.exception_board, reconcile.EXCEPTION_BOARD_SQL),
    (dash.dashboard_stats, dashboards.DASHBOARD_STATS_SQL),
    (dash.quarter_performance, dashboards.QUARTER_PERFORMANCE_SQL),
    (dash.top_sellers, dashboards.TOP_SELLERS_SQL),
    (dash.return_stats, dashboards.RETURN_STATS_SQL),
    (dash.top_returns, dashboards.TOP_RETURNS_SQL),
    (dash.recent_returns, dashboards.RECENT_RETURNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql, tolerance=1e-6)
