"""Basket mining, sketches, identity resolution and price history jobs.

``*_SQL`` constants state exact results in DuckDB SQL where one exists; the approximate
jobs are checked against exact answers within their error bounds instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import baskets, history, identity, sketches
from vitrine.plans import inputs
from vitrine.plans.sales import LINES_CTE


def product_pair_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Products bought together: pair support, confidence and lift."""
    return baskets.product_pair_affinity(inputs.lines(spark, root))


PRODUCT_PAIR_AFFINITY_SQL = f"""WITH {LINES_CTE},
b AS (SELECT DISTINCT sale_id, product_id FROM lines WHERE product_id IS NOT NULL),
n AS (SELECT count(DISTINCT sale_id) AS n FROM lines),
s AS (SELECT product_id, count(*) AS c FROM b GROUP BY 1),
p AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS support
      FROM b x JOIN b y ON x.sale_id = y.sale_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT p.a AS product_a, p.b AS product_b, p.support, sa.c AS sales_a, sb.c AS sales_b,
       p.support / sa.c AS confidence, p.support * n.n / (sa.c * sb.c) AS lift
FROM p, n, s sa, s sb
WHERE sa.product_id = p.a AND sb.product_id = p.b AND p.support >= greatest(2, 0.001 * n.n)"""


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """All sets of up to three products bought together in enough sales."""
    return baskets.frequent_itemsets(inputs.lines(spark, root))


FREQUENT_ITEMSETS_SQL = f"""WITH {LINES_CTE},
b AS (SELECT DISTINCT sale_id, product_id FROM lines WHERE product_id IS NOT NULL),
m AS (SELECT greatest(2, 0.002 * count(DISTINCT sale_id)) AS m FROM lines),
one AS (SELECT [product_id] AS items, 1 AS size, count(*) AS support FROM b GROUP BY product_id),
two AS (SELECT [x.product_id, y.product_id] AS items, 2 AS size, count(*) AS support
        FROM b x JOIN b y ON x.sale_id = y.sale_id AND x.product_id < y.product_id GROUP BY 1),
three AS (SELECT [x.product_id, y.product_id, z.product_id] AS items, 3 AS size, count(*) AS support
          FROM b x JOIN b y ON x.sale_id = y.sale_id AND x.product_id < y.product_id
          JOIN b z ON z.sale_id = x.sale_id AND y.product_id < z.product_id GROUP BY 1)
SELECT CAST(items AS BIGINT[]) AS items, CAST(size AS INT) AS size, support
FROM (SELECT * FROM one UNION ALL SELECT * FROM two UNION ALL SELECT * FROM three), m
WHERE support >= m.m"""


def approx_monthly_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per month, within 2%."""
    return sketches.approx_monthly_distinct_customers(inputs.lines(spark, root))


def approx_line_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of line totals per month."""
    return sketches.approx_line_total_quantiles(inputs.lines(spark, root))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Estimated heavy-hitter products, each above 1% of units sold."""
    return sketches.approx_top_products(inputs.lines(spark, root))


def customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Registry rows grouped into probable same-customer clusters."""
    return identity.customer_identity_clusters(inputs.registry(spark, root))


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Each product's list-price validity intervals from the catalog and its edit feed."""
    return history.product_price_history(inputs.catalog(spark, root), inputs.product_edits(spark, root))


PRODUCT_PRICE_HISTORY_SQL = r"""WITH cat AS (
  SELECT product_id,
         CASE WHEN regexp_matches(list_price, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
              THEN TRY_CAST(trim(list_price) AS DECIMAL(18,2)) END AS price
  FROM product_catalog QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_pos) = 1
),
f AS (
  SELECT product_id, lower(trim(op)) AS op, edited_at, change_seq,
         CASE WHEN regexp_matches(list_price, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
              THEN TRY_CAST(trim(list_price) AS DECIMAL(18,2)) END AS price
  FROM product_edit WHERE product_id IN (SELECT product_id FROM cat)
),
d AS (SELECT product_id, min((edited_at, change_seq)) AS del, arg_min(edited_at, (edited_at, change_seq)) AS del_at
      FROM f WHERE op = 'delete' GROUP BY 1),
ev AS (
  SELECT product_id, price, CAST(NULL AS TIMESTAMP) AS edited_at, CAST(NULL AS BIGINT) AS change_seq FROM cat
  UNION ALL
  SELECT f.product_id, f.price, f.edited_at, f.change_seq FROM f LEFT JOIN d USING (product_id)
  WHERE f.op = 'update' AND f.price IS NOT NULL AND (d.del IS NULL OR (f.edited_at, f.change_seq) <= d.del)
),
seq AS (
  SELECT *, lag(price) OVER w AS prev, row_number() OVER w AS k
  FROM ev WINDOW w AS (PARTITION BY product_id ORDER BY edited_at NULLS FIRST, change_seq NULLS FIRST)
),
starts AS (SELECT * FROM seq WHERE k = 1 OR price IS DISTINCT FROM prev)
SELECT s.product_id, s.price AS list_price, s.edited_at AS valid_from,
       coalesce(lead(s.edited_at) OVER (PARTITION BY s.product_id ORDER BY s.edited_at NULLS FIRST,
                                        s.change_seq NULLS FIRST), d.del_at) AS valid_to,
       coalesce(lead(s.edited_at) OVER (PARTITION BY s.product_id ORDER BY s.edited_at NULLS FIRST,
                                        s.change_seq NULLS FIRST), d.del_at) IS NULL AS is_current
FROM starts s LEFT JOIN d USING (product_id)"""


def customer_merge_preview(spark: SparkSession, root: str) -> DataFrame:
    """Per probable duplicate customer cluster: the rows, ids and sales a merge would combine."""
    clusters = identity.customer_identity_clusters(inputs.registry(spark, root))
    return identity.customer_merge_preview(clusters, inputs.lines(spark, root))
