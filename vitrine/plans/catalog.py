"""Catalog and registry jobs: prices, pick lists, stock reports and id bookkeeping.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import catalog as cat
from vitrine.plans import inputs
from vitrine.plans.report import _brl_sql
from vitrine.plans.sales import LINES_CTE
from vitrine.sources.raw import PRODUCT_CATALOG, SALE_LEDGER

# The catalog as the import types it.
TYPED_CATALOG_CTE = r"""
typed_catalog AS (
  SELECT product_id, row_pos, name,
         CASE WHEN regexp_matches(list_price, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
              THEN TRY_CAST(trim(list_price) AS DECIMAL(18,2)) END AS list_price,
         CASE WHEN regexp_matches(stock, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
              THEN TRY_CAST(regexp_extract(stock, '([+-]?[0-9]+)', 1) AS BIGINT) END AS stock,
         TRY_CAST(promo_price AS DECIMAL(18,2)) AS promo_price,
         coalesce(lower(status) <> 'false', true) AS active,
         category, min_stock
  FROM product_catalog
),
first_typed AS (
  SELECT * FROM typed_catalog QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_pos) = 1
)"""

SALE_PRICE_SQL = "CAST(CASE WHEN promo_price > 0 THEN promo_price ELSE list_price END AS DECIMAL(18,2))"


def effective_prices(spark: SparkSession, root: str) -> DataFrame:
    """Each catalog row's selling price."""
    return cat.effective_prices(inputs.catalog(spark, root))


EFFECTIVE_PRICES_SQL = f"""WITH {TYPED_CATALOG_CTE}
SELECT row_pos, product_id, list_price, promo_price, {SALE_PRICE_SQL} AS sale_price FROM typed_catalog"""


def format_brl_markdown(spark: SparkSession, root: str) -> DataFrame:
    """Each catalog row's selling price as Markdown-escaped currency text."""
    return cat.price_labels(inputs.catalog(spark, root))


FORMAT_BRL_MARKDOWN_SQL = f"""WITH {TYPED_CATALOG_CTE}
SELECT row_pos, product_id, {SALE_PRICE_SQL} AS sale_price,
       {_brl_sql(SALE_PRICE_SQL, 'R\\$ ')} AS price_text
FROM typed_catalog"""


def price_list(spark: SparkSession, root: str) -> DataFrame:
    """The price list by category, with prices as currency text."""
    return cat.price_list(inputs.raw(spark, root, PRODUCT_CATALOG))


PRICE_LIST_SQL = f"""
WITH {TYPED_CATALOG_CTE.strip()},
listed AS (
  SELECT row_pos, category, name, as_typed, {SALE_PRICE_SQL} AS price
  FROM typed_catalog JOIN (SELECT row_pos, list_price AS as_typed FROM product_catalog) USING (row_pos)
  WHERE active
)
SELECT row_pos, row_number() OVER (ORDER BY category NULLS LAST, name, row_pos) AS position, category, name,
       coalesce({_brl_sql("price")}, as_typed) AS price_text,
       coalesce({_brl_sql("price", "R\\$ ")}, as_typed) AS price_markdown
FROM listed"""


def active_product_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct names of active products in code-point order."""
    return cat.active_product_names(inputs.catalog(spark, root))


ACTIVE_PRODUCT_NAMES_SQL = f"""WITH {TYPED_CATALOG_CTE}
SELECT name, row_number() OVER (ORDER BY encode(name)) AS position
FROM (SELECT DISTINCT name FROM typed_catalog WHERE active)"""


def customer_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customer names in code-point order."""
    return cat.customer_names(inputs.registry(spark, root))


CUSTOMER_NAMES_SQL = """SELECT name, row_number() OVER (ORDER BY encode(name)) AS position
FROM (SELECT DISTINCT name FROM customer_registry WHERE name IS NOT NULL)"""


def inventory_value_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Stock on hand per category, valued at list price."""
    return cat.inventory_value_by_category(inputs.catalog(spark, root))


INVENTORY_VALUE_BY_CATEGORY_SQL = f"""WITH {TYPED_CATALOG_CTE}
SELECT category, count(*) AS n_products,
       CAST(coalesce(sum(stock) FILTER (WHERE stock > 0), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(stock * list_price) FILTER (WHERE stock > 0 AND list_price IS NOT NULL), 0)
            AS DECIMAL(38,2)) AS value
FROM first_typed GROUP BY 1"""


def low_stock_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Active products at or below their minimum stock, with recent units sold."""
    return cat.low_stock_alerts(inputs.catalog(spark, root), inputs.lines(spark, root))


LOW_STOCK_ALERTS_SQL = f"""WITH {LINES_CTE}, {TYPED_CATALOG_CTE},
latest AS (SELECT max(sold_at) AS m FROM lines),
recent AS (SELECT product_id, sum(qty) AS u FROM lines, latest
           WHERE sold_at > m - INTERVAL 90 DAY AND sold_at <= m GROUP BY 1),
a AS (SELECT product_id, name, coalesce(stock, 0) AS stock,
             coalesce(CASE WHEN regexp_matches(min_stock, '^\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*$')
                           THEN TRY_CAST(regexp_extract(min_stock, '([+-]?[0-9]+)', 1) AS BIGINT) END, 0) AS min_stock
      FROM first_typed WHERE active)
SELECT a.product_id, a.name, a.stock, a.min_stock, CAST(coalesce(r.u, 0) AS BIGINT) AS units_90d
FROM a LEFT JOIN recent r USING (product_id) WHERE a.stock <= a.min_stock"""


def dormant_products(spark: SparkSession, root: str) -> DataFrame:
    """Active products with no sale in the last 180 days, or never sold."""
    return cat.dormant_products(inputs.catalog(spark, root), inputs.lines(spark, root))


DORMANT_PRODUCTS_SQL = f"""WITH {LINES_CTE}, {TYPED_CATALOG_CTE},
latest AS (SELECT max(sold_at) AS m FROM lines),
s AS (SELECT product_id, max(sold_at) AS last_sold, coalesce(sum(qty), 0) AS units_total,
             bool_or(sold_at > m - INTERVAL 180 DAY AND sold_at <= m) AS recent
      FROM lines, latest GROUP BY 1)
SELECT f.product_id, f.name, f.stock, s.last_sold, CAST(coalesce(s.units_total, 0) AS BIGINT) AS units_total
FROM first_typed f LEFT JOIN s USING (product_id)
WHERE f.active AND coalesce(s.recent, false) = false"""


def price_drift(spark: SparkSession, root: str) -> DataFrame:
    """Prices charged per product against its current selling price."""
    return cat.price_drift(inputs.lines(spark, root), inputs.catalog(spark, root))


PRICE_DRIFT_SQL = f"""WITH {LINES_CTE}, {TYPED_CATALOG_CTE}
SELECT l.product_id, count(*) AS n_lines,
       count(*) FILTER (WHERE f.cur IS NULL OR l.unit_price <> f.cur) AS n_off_price,
       min(l.unit_price) AS min_price, max(l.unit_price) AS max_price, any_value(f.cur) AS current_price
FROM lines l JOIN (SELECT product_id, {SALE_PRICE_SQL} AS cur FROM first_typed) f USING (product_id)
GROUP BY 1"""


def next_ids(spark: SparkSession, root: str) -> DataFrame:
    """The next free id of the catalog, the registry and the ledger."""
    return cat.next_ids(inputs.raw(spark, root, "product_catalog"),
                        inputs.raw(spark, root, "customer_registry"),
                        inputs.raw(spark, root, SALE_LEDGER))


NEXT_IDS_SQL = """SELECT 'product_catalog' AS table_name, CAST(coalesce(max(product_id), 0) + 1 AS BIGINT) AS next_id
FROM product_catalog
UNION ALL SELECT 'customer_registry', CAST(coalesce(max(customer_id), 0) + 1 AS BIGINT) FROM customer_registry
UNION ALL SELECT 'sale_ledger', CAST(coalesce(max(sale_id), 0) + 1 AS BIGINT) FROM sale_ledger"""


def duplicate_registry_names(spark: SparkSession, root: str) -> DataFrame:
    """Exact names held by several registry rows, with the row a lookup picks."""
    return cat.duplicate_registry_names(inputs.registry(spark, root))


DUPLICATE_REGISTRY_NAMES_SQL = """SELECT name, count(*) AS n_rows, count(DISTINCT customer_id) AS n_ids,
       arg_min(customer_id, row_pos) AS winner_id
FROM customer_registry WHERE name IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""


def promotion_results(spark: SparkSession, root: str) -> DataFrame:
    """What each promotion sold, and what charging its price outside its dates lost."""
    return cat.promotion_results(inputs.catalog(spark, root), inputs.lines(spark, root))


PROMOTION_RESULTS_SQL = f"""WITH {LINES_CTE}, {TYPED_CATALOG_CTE},
dated AS (
  SELECT product_id, name, promo_price, list_price,
         CAST(try_strptime(split_part(promo_start, ' ', 1), '%d/%m/%Y') AS DATE) AS starts,
         CAST(try_strptime(split_part(promo_end, ' ', 1), '%d/%m/%Y') AS DATE) AS ends,
         (SELECT CAST(max(sold_at) AS DATE) FROM lines) AS last
  FROM first_typed JOIN (SELECT row_pos, promo_start, promo_end FROM product_catalog) USING (row_pos) WHERE product_id IS NOT NULL
),
promotions AS (
  SELECT *, CAST(least(ends, last) - starts + 1 AS INT) AS days FROM dated WHERE promo_price > 0 AND starts <= ends AND starts <= last
),
sold AS (SELECT product_id, CAST(sold_at AS DATE) AS day, unit_price, qty FROM lines),
counted AS (
  SELECT p.*, CAST(coalesce(sum(qty) FILTER (day >= starts - days AND day < starts), 0) AS BIGINT) AS units_before,
         CAST(coalesce(sum(qty) FILTER (day BETWEEN starts AND ends), 0) AS BIGINT) AS units_during,
         CAST(coalesce(sum(qty) FILTER (day NOT BETWEEN starts AND ends AND unit_price = promo_price), 0) AS BIGINT) AS units_outside
  FROM promotions p LEFT JOIN sold USING (product_id) GROUP BY ALL
)
SELECT product_id, name, starts, ends, days, units_before, units_during, units_outside, units_outside * (list_price - promo_price) AS lost
FROM counted"""
