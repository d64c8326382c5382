"""Priority matching of free-text product references to product ids.

A reference (a code, sku, barcode or name typed on a sheet or pushed by a
feed) is tried against product columns in a fixed order; the first step with
a hit wins and, within a step, the lowest product id.  Instead of probing
the product table once per reference and step, both sides are unpivoted to
``(step, value)`` and joined once: the product side is first reduced to the
lowest id per ``(step, value)``, so a value shared by many products cannot
fan out the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfbook.functions.text import clean_text

# Import sheets: a code-or-sku cell and a name cell, matched on active products.
IMPORT_STEPS = [("item_code", "code_or_sku"), ("sku", "code_or_sku"),
                ("platform_sku", "code_or_sku"), ("barcode", "code_or_sku"),
                ("item_name", "item_name")]

# Return feeds: sku, barcode and name, each against its own column, on
# active finished products.
RETURN_STEPS = [("sku", "sku"), ("barcode", "barcode"), ("item_name", "product_name")]


def product_index(products: DataFrame, steps: list[tuple[str, str]]) -> DataFrame:
    """``(step_no, value) -> lowest product id`` over the given product columns."""
    pairs = F.array(*[F.struct(F.lit(i).alias("step_no"), F.col(col).alias("value"))
                      for i, (col, _) in enumerate(steps)])
    return (products.select("id", F.explode(pairs).alias("p"))
            .select("p.step_no", "p.value", "id")
            .filter(F.col("value").isNotNull())
            .groupBy("step_no", "value").agg(F.min("id").alias("item_id")))


def priority_match(refs: DataFrame, key_cols: list[str], products: DataFrame,
                   steps: list[tuple[str, str]]) -> DataFrame:
    """Add ``item_id`` and ``matched_on`` to each distinct reference row.

    ``refs`` holds the reference columns named in ``steps``; a blank value
    skips its step.  Equality is exact against the stored product value.
    """
    names = F.array(*[F.lit(col) for col, _ in steps])
    index = product_index(products, steps)
    asked = F.array(*[F.struct(F.lit(i).alias("step_no"), F.col(ref).alias("value"))
                      for i, (_, ref) in enumerate(steps)])
    probes = (refs.select(*key_cols, F.explode(asked).alias("q"))
              .select(*key_cols, "q.step_no", "q.value")
              .filter(F.col("value").isNotNull() & (F.col("value") != "")))
    hits = (probes.join(index, ["step_no", "value"])
            .groupBy(*key_cols)
            .agg(F.min(F.struct("step_no", "item_id")).alias("best")))
    return (refs.join(hits, key_cols, "left")
            .select(*refs.columns, F.col("best.item_id").alias("item_id"),
                    F.when(F.col("best").isNotNull(),
                           F.element_at(names, F.col("best.step_no") + 1)).alias("matched_on")))


def import_references(import_rows: DataFrame) -> DataFrame:
    """Code-or-sku and name cells of order, purchase and stock sheet rows, trimmed."""
    pos = (F.when(F.col("kind") == "orders", F.array(F.lit(4), F.lit(5)))
           .when(F.col("kind") == "purchase", F.array(F.lit(3), F.lit(4)))
           .when(F.col("kind") == "stock", F.array(F.lit(2), F.lit(3))))
    rows = import_rows.filter(F.col("kind").isin("orders", "purchase", "stock"))
    return rows.select(
        "file_name", "kind", "row_no",
        clean_text(F.try_element_at("cells", pos[0])).alias("code_or_sku"),
        clean_text(F.try_element_at("cells", pos[1])).alias("item_name"))


def resolve_import_items(import_rows: DataFrame, products: DataFrame) -> DataFrame:
    refs = import_references(import_rows).select("code_or_sku", "item_name").distinct()
    active = products.filter(F.col("is_active"))
    return priority_match(refs, ["code_or_sku", "item_name"], active, IMPORT_STEPS)


def finished_products(products: DataFrame) -> DataFrame:
    return products.filter(F.col("is_active") & (F.col("item_type") == "finished"))


def resolve_finished_items(refs: DataFrame, products: DataFrame) -> DataFrame:
    """Match distinct ``(sku, barcode, product_name)`` to one active finished product."""
    keys = ["sku", "barcode", "product_name"]
    distinct = refs.select(*keys).distinct()
    return priority_match(distinct, keys, finished_products(products), RETURN_STEPS).drop(
        "matched_on")


_ACTIVE = "(SELECT * FROM products WHERE is_active)"

RESOLVE_IMPORT_ITEMS_SQL = r"""
WITH rows AS (
  SELECT kind, cells,
         CASE kind WHEN 'orders' THEN 4 WHEN 'purchase' THEN 3 ELSE 2 END AS p1
  FROM import_rows WHERE kind IN ('orders', 'purchase', 'stock')),
refs AS (
  SELECT DISTINCT
    COALESCE(regexp_replace(cells[p1], '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS code_or_sku,
    COALESCE(regexp_replace(cells[p1 + 1], '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS item_name
  FROM rows),
hits AS (
  SELECT r.code_or_sku, r.item_name, s.step, s.id FROM refs r
  JOIN (SELECT 0 AS step, item_code AS v, id FROM products WHERE is_active
        UNION ALL SELECT 1, sku, id FROM products WHERE is_active
        UNION ALL SELECT 2, platform_sku, id FROM products WHERE is_active
        UNION ALL SELECT 3, barcode, id FROM products WHERE is_active) s
    ON r.code_or_sku <> '' AND s.v = r.code_or_sku
  UNION ALL
  SELECT r.code_or_sku, r.item_name, 4, p.id FROM refs r
  JOIN products p ON p.is_active AND r.item_name <> '' AND p.item_name = r.item_name),
best AS (SELECT code_or_sku, item_name, arg_min(id, step * 1e12 + id) AS item_id,
                MIN(step) AS step FROM hits GROUP BY 1, 2)
SELECT r.code_or_sku, r.item_name, b.item_id,
       CASE b.step WHEN 0 THEN 'item_code' WHEN 1 THEN 'sku' WHEN 2 THEN 'platform_sku'
                   WHEN 3 THEN 'barcode' WHEN 4 THEN 'item_name' END AS matched_on
FROM refs r LEFT JOIN best b ON b.code_or_sku = r.code_or_sku AND b.item_name = r.item_name
"""


_TRIM = (r"'^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}"
         r"\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}"
         r"\x{2029}\x{202f}\x{205f}\x{3000}]+$'")


def _sql_text(key: str) -> str:
    return (f"COALESCE(regexp_replace(json_extract_string(body, '$.{key}'), {_TRIM}, '', 'g'), '')")


RESOLVE_FINISHED_ITEMS_SQL = f"""
WITH ev AS (
  SELECT {_sql_text('tracking_no')} AS tracking_no, {_sql_text('sku')} AS sku,
         {_sql_text('barcode')} AS raw_barcode, {_sql_text('product_name')} AS product_name
  FROM (SELECT body FROM return_events WHERE try(json_valid(body)) AND json_type(CAST(body AS JSON)) = 'OBJECT')),
refs AS (
  SELECT DISTINCT sku, CASE WHEN raw_barcode <> '' THEN raw_barcode ELSE tracking_no END AS barcode,
         product_name
  FROM ev WHERE tracking_no <> ''),
fin AS (SELECT * FROM products WHERE is_active AND item_type = 'finished'),
hits AS (
  SELECT r.sku, r.barcode, r.product_name, 0 AS step, f.id FROM refs r JOIN fin f
    ON r.sku <> '' AND f.sku = r.sku
  UNION ALL
  SELECT r.sku, r.barcode, r.product_name, 1, f.id FROM refs r JOIN fin f
    ON r.barcode <> '' AND f.barcode = r.barcode
  UNION ALL
  SELECT r.sku, r.barcode, r.product_name, 2, f.id FROM refs r JOIN fin f
    ON r.product_name <> '' AND f.item_name = r.product_name),
best AS (SELECT sku, barcode, product_name, arg_min(id, step * 1e12 + id) AS item_id
         FROM hits GROUP BY 1, 2, 3)
SELECT r.sku, r.barcode, r.product_name, b.item_id
FROM refs r LEFT JOIN best b ON b.sku = r.sku AND b.barcode = r.barcode
  AND b.product_name = r.product_name
"""
