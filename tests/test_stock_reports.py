import pytest

from shelfbook.operators import stock as ops
from shelfbook.plans import stock_reports as jobs
from tests.oracle import assert_same, duck

CASES = [
    (jobs.warehouse_stock, ops.WAREHOUSE_STOCK_SQL),
    (jobs.stock_summary, ops.STOCK_SUMMARY_SQL),
    (jobs.item_catalog, ops.ITEM_CATALOG_SQL),
    (jobs.low_stock, ops.LOW_STOCK_SQL),
    (jobs.negative_stock, ops.NEGATIVE_STOCK_SQL),
    (jobs.purchase_suggestions, ops.PURCHASE_SUGGESTIONS_SQL),
    (jobs.warehouse_low_stock, ops.WAREHOUSE_LOW_STOCK_SQL),
    (jobs.stock_alerts, ops.STOCK_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql, tolerance=0.011)
