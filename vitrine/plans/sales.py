"""Sales analytics jobs: each reads the raw tables under ``root`` and returns a DataFrame.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the raw tables
(registered as views under their names); the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import sales_analytics as sa
from vitrine.plans import inputs

# The deduplicated typed ledger, as a DuckDB common table expression.
LINES_CTE = """
lines AS (
  SELECT sale_id, line_no, strptime(sold_at, '%d/%m/%Y %H:%M:%S') AS sold_at, customer_id, theme,
         product_id, qty, CAST(unit_price AS DECIMAL(18,2)) AS unit_price,
         CAST(discount_pct AS DECIMAL(5,2)) AS discount_pct, CAST(total AS DECIMAL(28,6)) AS total,
         note, batch_id, written_at
  FROM (SELECT DISTINCT ON (sale_id, line_no) * FROM sale_ledger)
)"""

# The first registry row (lowest row_pos) of each customer id.
FIRST_CUSTOMER_CTE = """
first_customer AS (
  SELECT * FROM customer_registry QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_pos) = 1
)"""

# The first catalog row (lowest row_pos) of each product id.
FIRST_PRODUCT_CTE = """
first_product AS (
  SELECT * FROM product_catalog QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_pos) = 1
)"""


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, sales, lines and units per calendar day, with the average ticket."""
    return sa.daily_revenue(inputs.lines(spark, root))


DAILY_REVENUE_SQL = f"""WITH {LINES_CTE}
SELECT CAST(sold_at AS DATE) AS day, count(DISTINCT sale_id) AS n_sales, count(*) AS n_lines,
       CAST(coalesce(sum(qty), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(total), 0) AS DECIMAL(38,6)) AS revenue,
       CAST(coalesce(sum(total), 0) AS DOUBLE) / count(DISTINCT sale_id) AS avg_ticket
FROM lines GROUP BY 1"""


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Sales and revenue by weekday and hour of day."""
    return sa.hourly_profile(inputs.lines(spark, root))


HOURLY_PROFILE_SQL = f"""WITH {LINES_CTE}
SELECT CAST(isodow(sold_at) AS INT) AS weekday, CAST(hour(sold_at) AS INT) AS hour,
       count(DISTINCT sale_id) AS n_sales, CAST(coalesce(sum(total), 0) AS DECIMAL(38,6)) AS revenue
FROM lines GROUP BY 1, 2"""


def basket_stats(spark: SparkSession, root: str) -> DataFrame:
    """Basket size and value per month, with the median sale amount."""
    return sa.basket_stats(inputs.lines(spark, root))


BASKET_STATS_SQL = f"""WITH {LINES_CTE},
sales AS (
  SELECT sale_id, min(sold_at) AS sold_at, count(*) AS n_lines, coalesce(sum(qty), 0) AS units,
         coalesce(sum(total), 0) AS amount
  FROM lines GROUP BY sale_id
)
SELECT CAST(date_trunc('month', sold_at) AS DATE) AS month, count(*) AS n_sales,
       avg(n_lines)::DOUBLE AS avg_lines, avg(units)::DOUBLE AS avg_units,
       sum(amount)::DOUBLE / count(*) AS avg_amount,
       quantile_cont(amount::DOUBLE, 0.5) AS median_amount
FROM sales GROUP BY 1"""


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and units per product category."""
    return sa.category_revenue(inputs.lines(spark, root), inputs.catalog(spark, root))


CATEGORY_REVENUE_SQL = f"""WITH {LINES_CTE}, {FIRST_PRODUCT_CTE}
SELECT p.category, count(DISTINCT l.product_id) AS n_products,
       CAST(coalesce(sum(qty), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(total), 0) AS DECIMAL(38,6)) AS revenue
FROM lines l LEFT JOIN first_product p USING (product_id)
GROUP BY 1"""


def walkin_share(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of sales and revenue made by the walk-in customer."""
    return sa.walkin_share(inputs.lines(spark, root))


WALKIN_SHARE_SQL = f"""WITH {LINES_CTE}
SELECT CAST(date_trunc('month', sold_at) AS DATE) AS month, count(DISTINCT sale_id) AS n_sales,
       count(DISTINCT sale_id) FILTER (WHERE customer_id = 1) AS walkin_sales,
       CAST(coalesce(sum(total), 0) AS DECIMAL(38,6)) AS revenue,
       CAST(coalesce(sum(total) FILTER (WHERE customer_id = 1), 0) AS DECIMAL(38,6)) AS walkin_revenue,
       CASE WHEN coalesce(sum(total), 0) <> 0
            THEN coalesce(sum(total) FILTER (WHERE customer_id = 1), 0)::DOUBLE / sum(total)::DOUBLE END
         AS walkin_share
FROM lines GROUP BY 1"""


def monthly_theme_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and sales per month and folded sale occasion."""
    return sa.monthly_theme_revenue(inputs.lines(spark, root))


MONTHLY_THEME_REVENUE_SQL = f"""WITH {LINES_CTE},
keyed AS (
  SELECT *, nullif(strip_accents(lower(trim(regexp_replace(theme, '\\s+', ' ', 'g')))), '') AS theme_key
  FROM lines
)
SELECT CAST(date_trunc('month', sold_at) AS DATE) AS month, theme_key,
       count(DISTINCT sale_id) AS n_sales, CAST(coalesce(sum(total), 0) AS DECIMAL(38,6)) AS revenue
FROM keyed GROUP BY 1, 2"""


def customer_value(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime value per customer."""
    return sa.customer_value(inputs.lines(spark, root))


CUSTOMER_VALUE_SQL = f"""WITH {LINES_CTE}
SELECT customer_id, count(DISTINCT sale_id) AS n_sales, count(*) AS n_lines,
       CAST(coalesce(sum(total), 0) AS DECIMAL(38,6)) AS revenue,
       min(sold_at) AS first_sale, max(sold_at) AS last_sale,
       coalesce(sum(total), 0)::DOUBLE / count(DISTINCT sale_id) AS avg_ticket
FROM lines GROUP BY 1"""


def discount_mix(spark: SparkSession, root: str) -> DataFrame:
    """Lines, units, gross and net revenue per discount level."""
    return sa.discount_mix(inputs.lines(spark, root))


DISCOUNT_MIX_SQL = f"""WITH {LINES_CTE}
SELECT discount_pct, count(*) AS n_lines, CAST(coalesce(sum(qty), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(qty * unit_price), 0) AS DECIMAL(38,2)) AS gross,
       CAST(coalesce(sum(total), 0) AS DECIMAL(38,6)) AS revenue
FROM lines GROUP BY 1"""


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary scores per registered customer."""
    return sa.rfm_scores(inputs.lines(spark, root))


RFM_SCORES_SQL = f"""WITH {LINES_CTE},
c AS (
  SELECT customer_id,
         CAST(date_diff('day', CAST(max(sold_at) AS DATE), (SELECT CAST(max(sold_at) AS DATE) FROM lines)) AS INT)
           AS recency_days,
         count(DISTINCT sale_id) AS frequency, CAST(coalesce(sum(total), 0) AS DECIMAL(38,6)) AS monetary
  FROM lines WHERE customer_id <> 1 GROUP BY 1
),
r AS (
  SELECT *, rank() OVER (ORDER BY recency_days) AS rr, rank() OVER (ORDER BY frequency) AS fr,
         rank() OVER (ORDER BY monetary) AS mr, count(*) OVER () AS n
  FROM c
)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(6 - (1 + floor(5 * (rr - 1) / n)) AS INT) AS r_score,
       CAST(1 + floor(5 * (fr - 1) / n) AS INT) AS f_score,
       CAST(1 + floor(5 * (mr - 1) / n) AS INT) AS m_score
FROM r"""


def monthly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's new customers who buy again in each later month."""
    return sa.monthly_cohort_retention(inputs.lines(spark, root))


MONTHLY_COHORT_RETENTION_SQL = f"""WITH {LINES_CTE},
active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', sold_at) AS DATE) AS month
           FROM lines WHERE customer_id <> 1),
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY 1),
cohorts AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1),
last_month AS (SELECT CAST(date_trunc('month', max(sold_at)) AS DATE) AS m FROM lines),
grid AS (
  SELECT cohort_month, cohort_size, o AS month_offset
  FROM cohorts, last_month,
       range(0, CAST(date_diff('month', cohort_month, m) AS BIGINT) + 1) t(o)
),
counts AS (
  SELECT f.cohort_month, date_diff('month', f.cohort_month, a.month) AS month_offset, count(*) AS active
  FROM active a JOIN firsts f USING (customer_id) GROUP BY 1, 2
)
SELECT g.cohort_month, CAST(g.month_offset AS INT) AS month_offset, g.cohort_size,
       CAST(coalesce(c.active, 0) AS BIGINT) AS active,
       coalesce(c.active, 0)::DOUBLE / g.cohort_size AS retention
FROM grid g LEFT JOIN counts c ON c.cohort_month = g.cohort_month AND c.month_offset = g.month_offset"""


def purchase_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Days between each registered customer's consecutive sales."""
    return sa.purchase_intervals(inputs.lines(spark, root))


PURCHASE_INTERVALS_SQL = f"""WITH {LINES_CTE},
sales AS (SELECT customer_id, sale_id, min(sold_at) AS sold_at FROM lines WHERE customer_id <> 1 GROUP BY 1, 2),
seq AS (
  SELECT customer_id, sale_id, sold_at,
         lag(sale_id) OVER (PARTITION BY customer_id ORDER BY sold_at, sale_id) AS prev_sale_id,
         lag(sold_at) OVER (PARTITION BY customer_id ORDER BY sold_at, sale_id) AS prev_at
  FROM sales
)
SELECT customer_id, sale_id, prev_sale_id, epoch(sold_at - prev_at) / 86400.0 AS gap_days
FROM seq WHERE prev_sale_id IS NOT NULL"""


def cumulative_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue with month-to-date and the previous month's to the same day."""
    return sa.cumulative_monthly_revenue(inputs.lines(spark, root))


CUMULATIVE_MONTHLY_REVENUE_SQL = f"""WITH {LINES_CTE},
daily AS (SELECT CAST(sold_at AS DATE) AS day, CAST(coalesce(sum(total), 0) AS DECIMAL(38,6)) AS revenue
          FROM lines GROUP BY 1),
mtd AS (SELECT day, revenue, date_trunc('month', day) AS month, day(day) AS dom,
               CAST(sum(revenue) OVER (PARTITION BY date_trunc('month', day) ORDER BY day) AS DECIMAL(38,6))
                 AS month_to_date
        FROM daily),
first_month AS (SELECT min(month) AS fm FROM mtd)
SELECT c.day, c.revenue, c.month_to_date,
       CAST(CASE WHEN c.month = (SELECT fm FROM first_month) THEN NULL
            ELSE coalesce((SELECT arg_max(p.month_to_date, p.dom) FROM mtd p
                           WHERE p.month = c.month - INTERVAL 1 MONTH
                             AND p.dom <= least(c.dom, day(last_day(c.month - INTERVAL 1 MONTH)))), 0)
            END AS DECIMAL(38,6)) AS prev_month_to_date
FROM mtd c"""


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The twenty products with the most revenue."""
    return sa.top_products_by_revenue(inputs.lines(spark, root), inputs.catalog(spark, root))


TOP_PRODUCTS_BY_REVENUE_SQL = f"""WITH {LINES_CTE}, {FIRST_PRODUCT_CTE},
p AS (SELECT product_id, CAST(coalesce(sum(qty), 0) AS BIGINT) AS units,
             CAST(coalesce(sum(total), 0) AS DECIMAL(38,6)) AS revenue FROM lines GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INT) AS rank FROM p)
SELECT r.rank, r.product_id, f.name, r.units, r.revenue
FROM r LEFT JOIN first_product f USING (product_id) WHERE r.rank <= 20"""


def revenue_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, customers and sales by the customer's state."""
    return sa.revenue_by_state(inputs.lines(spark, root), inputs.registry(spark, root))


REVENUE_BY_STATE_SQL = f"""WITH {LINES_CTE}, {FIRST_CUSTOMER_CTE}
SELECT c.state, count(DISTINCT l.customer_id) AS n_customers, count(DISTINCT l.sale_id) AS n_sales,
       CAST(coalesce(sum(l.total), 0) AS DECIMAL(38,6)) AS revenue
FROM lines l LEFT JOIN first_customer c USING (customer_id) GROUP BY 1"""


def person_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Revenue split between private persons and companies."""
    return sa.person_type_mix(inputs.lines(spark, root), inputs.registry(spark, root))


PERSON_TYPE_MIX_SQL = f"""WITH {LINES_CTE}, {FIRST_CUSTOMER_CTE},
typed AS (
  SELECT l.*, CASE WHEN t IN ('PF', 'PJ') THEN t WHEN t IS NOT NULL THEN 'OTHER' END AS person_type
  FROM lines l LEFT JOIN (SELECT customer_id, upper(regexp_replace(person_type, '^[\\s\\pZ\\x{85}]+|[\\s\\pZ\\x{85}]+$', '', 'g')) AS t
                          FROM first_customer) c USING (customer_id)
)
SELECT person_type, count(DISTINCT customer_id) AS n_customers, count(DISTINCT sale_id) AS n_sales,
       CAST(coalesce(sum(total), 0) AS DECIMAL(38,6)) AS revenue,
       CASE WHEN (SELECT sum(total) FROM lines) <> 0
            THEN coalesce(sum(total), 0)::DOUBLE / (SELECT sum(total) FROM lines)::DOUBLE END AS share
FROM typed GROUP BY 1"""


def occasion_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and sales per folded sale occasion and product category."""
    return sa.occasion_category_revenue(inputs.lines(spark, root), inputs.catalog(spark, root))


OCCASION_CATEGORY_REVENUE_SQL = f"""WITH {LINES_CTE}, {FIRST_PRODUCT_CTE},
keyed AS (
  SELECT *, nullif(strip_accents(lower(trim(regexp_replace(theme, '\\s+', ' ', 'g')))), '') AS theme_key
  FROM lines
)
SELECT k.theme_key, p.category, count(DISTINCT k.sale_id) AS n_sales,
       CAST(coalesce(sum(k.qty), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(k.total), 0) AS DECIMAL(38,6)) AS revenue
FROM keyed k LEFT JOIN first_product p USING (product_id) GROUP BY 1, 2"""


def reconcile_payments(spark: SparkSession, root: str) -> DataFrame:
    """Each day's revenue by payment method against the money taken, to reconcile the drawer."""
    return sa.reconcile_payments(inputs.lines(spark, root), inputs.payments(spark, root))


RECONCILE_PAYMENTS_SQL = f"""WITH {LINES_CTE},
due AS (
  SELECT sale_id, CAST(coalesce(sum(total), 0) AS DECIMAL(38,6)) AS due, CAST(min(sold_at) AS DATE) AS day
  FROM lines GROUP BY 1
),
paid AS (
  SELECT sale_id, nullif(lower(regexp_replace(method, '^[\\s\\pZ\\x{{85}}]+|[\\s\\pZ\\x{{85}}]+$', '', 'g')), '') AS method,
         CAST(received AS DECIMAL(38,2)) AS received
  FROM sale_payment
)
SELECT day, method, count(*) AS n_sales, CAST(coalesce(sum(due), 0) AS DECIMAL(38,6)) AS due,
       CAST(coalesce(sum(received), 0) AS DECIMAL(38,2)) AS received,
       CAST(coalesce(sum(received), 0) - coalesce(sum(due), 0) AS DECIMAL(38,6)) AS difference
FROM due FULL JOIN paid USING (sale_id) GROUP BY 1, 2"""
