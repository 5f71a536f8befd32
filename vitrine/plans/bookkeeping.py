"""Bookkeeping jobs: customer accounts and the monthly closing.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import bookkeeping
from vitrine.plans import inputs
from vitrine.plans.sales import FIRST_CUSTOMER_CTE, LINES_CTE
from vitrine.session import work_dir
from vitrine.sources.store import TableStore

CLOSED_MONTHS = "closed_months"


def settle_customer_accounts(spark: SparkSession, root: str) -> DataFrame:
    """What each customer still owes and since when, with overpayments set against the oldest debts."""
    return bookkeeping.settle_accounts(inputs.lines(spark, root), inputs.payments(spark, root), inputs.registry(spark, root))


SETTLE_CUSTOMER_ACCOUNTS_SQL = f"""WITH {LINES_CTE}, {FIRST_CUSTOMER_CTE},
due AS (
  SELECT sale_id, coalesce(sum(total), 0) AS due, arg_min(customer_id, line_no) AS customer_id, arg_min(sold_at, line_no) AS sold_at
  FROM lines GROUP BY 1
),
beyond AS (
  SELECT d.*, coalesce(CAST(p.received AS DECIMAL(18,2)), 0) - due AS diff FROM due d LEFT JOIN sale_payment p USING (sale_id)
),
entries AS (
  SELECT customer_id, sold_at, sale_id, CASE WHEN abs(diff) < 0.01 THEN 0 ELSE CAST(diff AS DECIMAL(28,2)) END AS balance FROM beyond
  UNION ALL
  SELECT customer_id, NULL, NULL, CAST(replace(trim(balance), ',', '.') AS DECIMAL(28,2))
  FROM first_customer WHERE regexp_full_match(trim(balance), '-?[0-9]+(,[0-9]+)?')
),
running AS (
  SELECT *, sum(greatest(-balance, 0)) OVER (PARTITION BY customer_id ORDER BY sold_at NULLS FIRST, sale_id NULLS FIRST) AS upto,
         sum(greatest(balance, 0)) OVER (PARTITION BY customer_id) AS paid
  FROM entries WHERE customer_id <> 1
),
accounts AS (
  SELECT customer_id, -sum(balance) AS due,
         count(*) FILTER (balance < 0 AND upto > paid AND sale_id IS NOT NULL) AS open_sales,
         CAST(min(sold_at) FILTER (balance < 0 AND upto > paid AND sale_id IS NOT NULL) AS DATE) AS open_since
  FROM running GROUP BY 1
)
SELECT a.customer_id, c.name, greatest(due, 0) AS owed, greatest(-due, 0) AS credit, open_sales, open_since
FROM accounts a LEFT JOIN first_customer c USING (customer_id) WHERE due <> 0"""


def read_closed_months(store: TableStore) -> DataFrame | None:
    """The rows of all closed months; every closing is one version of the table."""
    closings = [store.read(CLOSED_MONTHS, version) for version in store.versions(CLOSED_MONTHS)]
    return reduce(DataFrame.unionByName, closings) if closings else None


def close_books(lines: DataFrame, store: TableStore, upto: dt.date | None = None) -> DataFrame:
    """Close the months up to ``upto`` (all when null) that are still open, and return all closed ones.

    ``lines`` must hold every line written before the end of the last month that is closed.
    Closed months are only read: a later closing adds a version and never touches earlier ones.
    """
    store.write(bookkeeping.booked_months(lines, read_closed_months(store), upto).coalesce(1), CLOSED_MONTHS)
    return read_closed_months(store)


def close_months(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Close the books of every month in the ledger; late lines become corrections in a later month."""
    return close_books(inputs.lines(spark, root), TableStore(spark, store_root or work_dir(spark, "books")))


CLOSE_MONTHS_SQL = f"""WITH {LINES_CTE},
booked AS (
  SELECT CAST(greatest(date_trunc('month', written_at), date_trunc('month', sold_at)) AS DATE) AS book_month,
         CAST(date_trunc('month', sold_at) AS DATE) AS sale_month, count(*) AS n_lines,
         CAST(coalesce(sum(total), 0) AS DECIMAL(38,6)) AS revenue
  FROM lines GROUP BY 1, 2
)
SELECT *, sum(revenue) OVER (PARTITION BY sale_month ORDER BY book_month) AS revenue_to_date FROM booked"""
