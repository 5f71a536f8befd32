"""Ledger audit jobs and the entry-rule check.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import audit
from vitrine.plans import inputs
from vitrine.plans.sales import LINES_CTE
from vitrine.sources.raw import SALE_LEDGER


def replayed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Ledger lines written more than once by replayed checkout batches."""
    return audit.replayed_lines(inputs.raw(spark, root, SALE_LEDGER))


REPLAYED_LINES_SQL = """SELECT sale_id, line_no, count(*) AS copies, min(batch_id) AS batch_id
FROM sale_ledger GROUP BY 1, 2 HAVING count(*) > 1"""


def orphan_lines(spark: SparkSession, root: str) -> DataFrame:
    """Ledger lines pointing to customers or products missing from the registry or catalog."""
    return audit.orphan_lines(inputs.lines(spark, root), inputs.registry(spark, root),
                              inputs.catalog(spark, root))


ORPHAN_LINES_SQL = f"""WITH {LINES_CTE}
SELECT sale_id, line_no, customer_id, product_id,
       customer_id NOT IN (SELECT customer_id FROM customer_registry WHERE customer_id IS NOT NULL) AS missing_customer,
       product_id NOT IN (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL) AS missing_product
FROM lines
WHERE customer_id NOT IN (SELECT customer_id FROM customer_registry WHERE customer_id IS NOT NULL)
   OR product_id NOT IN (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL)"""


def late_lines(spark: SparkSession, root: str) -> DataFrame:
    """Ledger lines written more than a day after their sale."""
    return audit.late_lines(inputs.lines(spark, root))


LATE_LINES_SQL = f"""WITH {LINES_CTE}
SELECT sale_id, line_no, sold_at, written_at, epoch(written_at - sold_at) / 3600.0 AS delay_hours
FROM lines WHERE written_at > sold_at + INTERVAL 24 HOUR"""


def total_mismatch_lines(spark: SparkSession, root: str) -> DataFrame:
    """Ledger lines whose stored total disagrees with its factors by more than a cent."""
    return audit.total_mismatch_lines(inputs.lines(spark, root))


TOTAL_MISMATCH_LINES_SQL = f"""WITH {LINES_CTE},
e AS (SELECT sale_id, line_no, total,
             CAST(qty * unit_price * (100 - discount_pct) / 100 AS DECIMAL(28,6)) AS expected
      FROM lines WHERE qty IS NOT NULL AND unit_price IS NOT NULL AND discount_pct IS NOT NULL
                   AND total IS NOT NULL)
SELECT sale_id, line_no, total, expected, CAST(total - expected AS DECIMAL(28,6)) AS diff
FROM e WHERE abs(total - expected) > 0.01"""


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    """Every stored value outside the shop's entry rules, one row per violation."""
    return audit.check_domains(inputs.raw(spark, root, "product_catalog"),
                               inputs.raw(spark, root, "customer_registry"),
                               inputs.raw_lines(spark, root))


CHECK_DOMAINS_SQL = r"""WITH l AS (SELECT DISTINCT ON (sale_id, line_no) * FROM sale_ledger),
p AS (SELECT row_pos, list_price,
             CASE WHEN regexp_matches(list_price, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
                  THEN TRY_CAST(trim(list_price) AS DECIMAL(18,2)) END AS price
      FROM product_catalog)
SELECT 'product_catalog' AS table_name, row_pos AS row_ref, CAST(NULL AS INT) AS line_no, 'price' AS rule,
       list_price AS value
FROM p WHERE price IS NULL OR price < 0.01
UNION ALL
SELECT 'customer_registry', row_pos, NULL, 'person_type', person_type FROM customer_registry
WHERE person_type IS NULL OR person_type NOT IN ('PF', 'PJ')
UNION ALL
SELECT 'customer_registry', row_pos, NULL, 'sex', sex FROM customer_registry
WHERE sex IS NOT NULL AND sex NOT IN ('M', 'F', 'O', 'NA', '')
UNION ALL
SELECT 'sale_ledger', sale_id, line_no, 'discount', CAST(discount_pct AS VARCHAR) FROM l
WHERE discount_pct < 0 OR discount_pct > 100
UNION ALL
SELECT 'sale_ledger', sale_id, line_no, 'qty', CAST(qty AS VARCHAR) FROM l WHERE qty < 1"""
