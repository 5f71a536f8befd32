"""Cart jobs: name resolution, admission, stock still open, pricing, edits and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import carts as ops
from vitrine.operators import checkout
from vitrine.plans import inputs


def resolve_cart_customer(spark: SparkSession, root: str) -> DataFrame:
    """Each cart's customer id from its customer name, first registry row in file order."""
    return ops.resolve_cart_customer(inputs.carts(spark, root), inputs.registry(spark, root))


RESOLVE_CART_CUSTOMER_SQL = """SELECT h.cart_id, h.customer_name, r.customer_id
FROM cart_header h LEFT JOIN (SELECT name, arg_min(customer_id, row_pos) AS customer_id
                              FROM customer_registry GROUP BY name) r ON r.name = h.customer_name"""


def suggest_cart_customers(spark: SparkSession, root: str) -> DataFrame:
    """The nearest registered name for every cart whose customer name matches nobody."""
    return ops.suggest_cart_customers(inputs.carts(spark, root), inputs.registry(spark, root))


def _folded_sql(name: str) -> str:
    return f"nullif(strip_accents(lower(trim(regexp_replace({name}, '\\s+', ' ', 'g')))), '')"


SUGGEST_CART_CUSTOMERS_SQL = f"""WITH unknown AS (
  SELECT cart_id, customer_name, {_folded_sql('customer_name')} AS given FROM ({RESOLVE_CART_CUSTOMER_SQL})
  WHERE customer_name IS NOT NULL AND customer_id IS NULL
),
near AS (
  SELECT u.given, arg_min({{'id': r.customer_id, 'name': r.name, 'distance': levenshtein(u.given, r.folded)}},
                          (levenshtein(u.given, r.folded), r.row_pos)) AS best
  FROM (SELECT DISTINCT given FROM unknown) u
  JOIN (SELECT *, {_folded_sql('name')} AS folded FROM customer_registry) r ON levenshtein(u.given, r.folded) <= 2
  GROUP BY 1
)
SELECT cart_id, customer_name, best.id AS customer_id, best.name AS suggested_name, CAST(best.distance AS INTEGER) AS distance
FROM unknown LEFT JOIN near USING (given)"""


def resolve_product_name(spark: SparkSession, root: str) -> DataFrame:
    """Requests made by product name, resolved to the first active catalog row's id."""
    return ops.resolve_product_name(inputs.cart_requests(spark, root), inputs.catalog(spark, root))


RESOLVE_PRODUCT_NAME_SQL = """WITH r AS (SELECT DISTINCT ON (cart_id, seq) * FROM cart_request),
a AS (SELECT name, arg_min(product_id, row_pos) AS resolved_id FROM product_catalog
      WHERE coalesce(lower(status) <> 'false', true) GROUP BY name)
SELECT r.cart_id, r.seq, r.product_name, a.resolved_id
FROM r LEFT JOIN a ON a.name = r.product_name WHERE r.product_id IS NULL"""


def _admissions(spark: SparkSession, root: str) -> DataFrame:
    return ops.admit_cart_requests(inputs.cart_requests(spark, root), inputs.catalog(spark, root))


def admit_cart_requests(spark: SparkSession, root: str) -> DataFrame:
    """Which add-to-cart requests each cart admits, request by request in order."""
    return _admissions(spark, root).drop("note")


# A recursive fold over each (cart, product) group, request by request.
ADMISSION_CTE = r"""
r AS (SELECT DISTINCT ON (cart_id, seq) * FROM cart_request),
typed AS (
  SELECT product_id, row_pos, name, coalesce(lower(status) <> 'false', true) AS active,
         CASE WHEN regexp_matches(list_price, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
              THEN TRY_CAST(trim(list_price) AS DECIMAL(18,2)) END AS list_price,
         TRY_CAST(promo_price AS DECIMAL(18,2)) AS promo_price,
         CASE WHEN regexp_matches(stock, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
              THEN TRY_CAST(regexp_extract(stock, '([+-]?[0-9]+)', 1) AS BIGINT) END AS stock
  FROM product_catalog
),
cat AS (
  SELECT product_id, name, active, coalesce(stock, 0) AS opening, stock,
         CAST(CASE WHEN promo_price > 0 THEN promo_price ELSE list_price END AS DECIMAL(18,2)) AS sale_price
  FROM typed QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_pos) = 1
),
names AS (SELECT name, arg_min(product_id, row_pos) AS pid FROM typed WHERE active GROUP BY name),
req AS (
  SELECT r.cart_id, r.seq, coalesce(r.product_id, n.pid) AS product_id, r.qty, r.note, c.active, c.opening
  FROM r LEFT JOIN names n ON r.product_id IS NULL AND n.name = r.product_name
  LEFT JOIN cat c ON c.product_id = coalesce(r.product_id, n.pid)
),
cand AS (
  SELECT *, row_number() OVER (PARTITION BY cart_id, product_id ORDER BY seq) AS k FROM req
  WHERE product_id IS NOT NULL AND active AND qty IS NOT NULL AND qty >= 1
),
fold(cart_id, product_id, k, seq, admitted, claimed) AS (
  SELECT cart_id, product_id, k, seq, qty <= opening, CASE WHEN qty <= opening THEN qty ELSE 0 END
  FROM cand WHERE k = 1
  UNION ALL
  SELECT c.cart_id, c.product_id, c.k, c.seq, c.qty <= c.opening - f.claimed,
         f.claimed + CASE WHEN c.qty <= c.opening - f.claimed THEN c.qty ELSE 0 END
  FROM fold f JOIN cand c ON c.cart_id = f.cart_id AND c.product_id = f.product_id AND c.k = f.k + 1
),
adm AS (
  SELECT q.cart_id, q.seq, q.product_id, q.qty, q.note, coalesce(f.admitted, false) AS admitted
  FROM req q LEFT JOIN fold f ON f.cart_id = q.cart_id AND f.seq = q.seq
),
priced AS (
  SELECT a.cart_id, a.seq, a.product_id, c.name AS product_name, CAST(a.qty AS INT) AS qty,
         c.sale_price AS unit_price, CAST(0 AS DECIMAL(5,2)) AS discount_pct,
         CAST(a.qty * c.sale_price AS DECIMAL(28,6)) AS total, a.note
  FROM adm a LEFT JOIN cat c USING (product_id) WHERE a.admitted
),
last_edit AS (
  SELECT * FROM cart_edit QUALIFY row_number() OVER (
    PARTITION BY cart_id, seq
    ORDER BY edited_at DESC, qty DESC NULLS LAST, discount_pct DESC NULLS LAST, note DESC NULLS LAST) = 1
),
edited AS (
  SELECT p.cart_id, p.seq, p.product_id, p.product_name,
         CASE WHEN e.cart_id IS NULL THEN p.qty ELSE e.qty END AS qty, p.unit_price,
         CASE WHEN e.cart_id IS NULL THEN p.discount_pct ELSE CAST(e.discount_pct AS DECIMAL(5,2)) END
           AS discount_pct,
         CASE WHEN e.cart_id IS NULL THEN p.note ELSE e.note END AS note
  FROM priced p LEFT JOIN last_edit e USING (cart_id, seq)
),
lines AS (
  SELECT cart_id, seq, product_id, product_name, qty, unit_price, discount_pct,
         CAST(qty * unit_price * (100 - discount_pct) / 100 AS DECIMAL(28,6)) AS total, note
  FROM edited
),
resolved AS (
  SELECT h.*, c.customer_id FROM cart_header h
  LEFT JOIN (SELECT name, arg_min(customer_id, row_pos) AS customer_id FROM customer_registry GROUP BY name) c
    ON c.name = h.customer_name
),
checking AS (
  SELECT cart_id, customer_id, theme, batch_id, date_trunc('second', checkout_at) AS sold_at,
         (SELECT coalesce(max(sale_id), 0) FROM sale_ledger)
           + row_number() OVER (ORDER BY date_trunc('second', checkout_at), cart_id) AS sale_id
  FROM resolved
  WHERE checkout_at IS NOT NULL AND customer_id IS NOT NULL AND cart_id IN (SELECT cart_id FROM lines)
),
new_lines AS (
  SELECT k.sale_id, CAST(row_number() OVER (PARTITION BY l.cart_id ORDER BY l.seq) AS INT) AS line_no,
         k.sold_at, k.customer_id, nullif(k.theme, '') AS theme, l.product_id, l.qty, l.unit_price,
         l.discount_pct, l.total, l.note, k.batch_id
  FROM lines l JOIN checking k USING (cart_id)
)"""

ADMIT_CART_REQUESTS_SQL = f"""WITH RECURSIVE {ADMISSION_CTE}
SELECT cart_id, seq, product_id, qty, admitted FROM adm"""


def available_stock(spark: SparkSession, root: str) -> DataFrame:
    """Stock still open to each cart for each product it requested."""
    return ops.available_stock(_admissions(spark, root), inputs.catalog(spark, root))


AVAILABLE_STOCK_SQL = f"""WITH RECURSIVE {ADMISSION_CTE}
SELECT a.cart_id, a.product_id, coalesce(any_value(c.opening), 0) AS opening,
       CAST(coalesce(sum(a.qty) FILTER (WHERE a.admitted), 0) AS BIGINT) AS reserved,
       coalesce(any_value(c.opening), 0) - CAST(coalesce(sum(a.qty) FILTER (WHERE a.admitted), 0) AS BIGINT)
         AS available
FROM adm a LEFT JOIN cat c USING (product_id) WHERE a.product_id IS NOT NULL GROUP BY 1, 2"""


def quantity_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Orderable quantity range per cart and requested product."""
    return ops.quantity_bounds(available_stock(spark, root))


QUANTITY_BOUNDS_SQL = f"""WITH s AS ({AVAILABLE_STOCK_SQL})
SELECT cart_id, product_id, CAST(1 AS BIGINT) AS min_qty,
       CAST(CASE WHEN available > 0 THEN available ELSE 1 END AS BIGINT) AS max_qty FROM s"""


def price_cart_lines(spark: SparkSession, root: str) -> DataFrame:
    """Admitted requests as priced cart lines."""
    return ops.price_cart_lines(_admissions(spark, root), inputs.catalog(spark, root))


PRICE_CART_LINES_SQL = f"""WITH RECURSIVE {ADMISSION_CTE}
SELECT * FROM priced"""


def apply_cart_edits(spark: SparkSession, root: str) -> DataFrame:
    """Priced cart lines after the grid edits."""
    return ops.cart_lines(inputs.cart_requests(spark, root), inputs.cart_edits(spark, root),
                          inputs.catalog(spark, root))


APPLY_CART_EDITS_SQL = f"""WITH RECURSIVE {ADMISSION_CTE}
SELECT * FROM lines"""


def cart_totals(spark: SparkSession, root: str) -> DataFrame:
    """Net amount due per cart."""
    return ops.cart_totals(apply_cart_edits(spark, root))


CART_TOTALS_SQL = f"""WITH RECURSIVE {ADMISSION_CTE}
SELECT cart_id, count(*) AS n_lines, CAST(coalesce(sum(total), 0) AS DECIMAL(38,6)) AS net_total
FROM lines GROUP BY 1"""


def _checkout_lines(spark: SparkSession, root: str) -> DataFrame:
    return checkout.checkout_lines(inputs.carts(spark, root), apply_cart_edits(spark, root),
                                   inputs.registry(spark, root), inputs.raw(spark, root, "sale_ledger"))


def assign_sale_ids(spark: SparkSession, root: str) -> DataFrame:
    """The sale id each checking-out cart gets."""
    lines = apply_cart_edits(spark, root)
    carts = checkout.checking_out(inputs.carts(spark, root), lines, inputs.registry(spark, root))
    return checkout.assign_sale_ids(carts, inputs.raw(spark, root, "sale_ledger")).select("cart_id", "sale_id")


ASSIGN_SALE_IDS_SQL = f"""WITH RECURSIVE {ADMISSION_CTE}
SELECT cart_id, sale_id FROM checking"""


def decrement_stock(spark: SparkSession, root: str) -> DataFrame:
    """Catalog stock before and after the quantities the checkout sells."""
    return checkout.decrement_stock(inputs.catalog(spark, root), _checkout_lines(spark, root))


DECREMENT_STOCK_SQL = f"""WITH RECURSIVE {ADMISSION_CTE},
firsts AS (SELECT product_id, min(row_pos) AS row_pos FROM typed GROUP BY 1),
sold AS (SELECT f.row_pos, sum(n.qty) AS sold FROM new_lines n JOIN firsts f USING (product_id)
         WHERE n.qty IS NOT NULL GROUP BY 1)
SELECT t.row_pos, t.product_id, t.stock AS stock_before, CAST(coalesce(s.sold, 0) AS BIGINT) AS sold,
       CAST(t.stock - coalesce(s.sold, 0) AS BIGINT) AS stock_after
FROM typed t LEFT JOIN sold s USING (row_pos)"""

CHECKOUT_LINES_SQL = f"""WITH RECURSIVE {ADMISSION_CTE}
SELECT * FROM new_lines"""
