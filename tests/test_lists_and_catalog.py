import pytest

from shelfbook.operators import catalog, matching, returns, search
from shelfbook.plans import catalog_reports as cat
from shelfbook.plans import list_reports as lists
from tests.oracle import assert_same, duck

CASES = [
    (lists.search_movements, search.SEARCH_MOVEMENTS_SQL),
    (lists.search_documents, search.SEARCH_DOCUMENTS_SQL),
    (lists.search_orders, search.SEARCH_ORDERS_SQL),
    (lists.search_account_entries, search.SEARCH_ACCOUNT_ENTRIES_SQL),
    (lists.search_returns, search.SEARCH_RETURNS_SQL),
    (lists.search_partners, search.SEARCH_PARTNERS_SQL),
    (lists.list_sites, search.LIST_SITES_SQL),
    (lists.list_settlements, search.LIST_SETTLEMENTS_SQL),
    (lists.order_details, search.ORDER_DETAILS_SQL),
    (lists.document_details, search.DOCUMENT_DETAILS_SQL),
    (lists.ledger_lineage, search.LEDGER_LINEAGE_SQL),
    (cat.decode_labels, catalog.DECODE_LABELS_SQL),
    (cat.bom_catalog, catalog.BOM_CATALOG_SQL),
    (cat.material_requirements, catalog.MATERIAL_REQUIREMENTS_SQL),
    (cat.resolve_import_items, matching.RESOLVE_IMPORT_ITEMS_SQL),
    (cat.resolve_finished_items, matching.RESOLVE_FINISHED_ITEMS_SQL),
    (cat.explode_return_payloads, returns.EXPLODE_RETURN_PAYLOADS_SQL),
    (cat.derive_after_sales, returns.DERIVE_AFTER_SALES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql, tolerance=1e-6)
