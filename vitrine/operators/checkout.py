"""Checkout: numbering sales, building ledger lines and lowering stock.

Pure DataFrame operators; :mod:`vitrine.plans.checkout` stores their results atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.carts import line_numbers, resolve_cart_customer
from vitrine.operators.numbering import consecutive_ids

LEDGER_LINE_COLUMNS = ("sale_id", "line_no", "sold_at", "customer_id", "theme", "product_id", "qty",
                       "unit_price", "discount_pct", "total", "note", "batch_id")


def ready_carts(carts: DataFrame, registry: DataFrame) -> DataFrame:
    """Carts with a checkout time and a resolved customer."""
    customers = resolve_cart_customer(carts, registry).where(F.col("customer_id").isNotNull())
    return (carts.where(F.col("checkout_at").isNotNull())
            .join(customers.select("cart_id", "customer_id"), "cart_id")
            .select("cart_id", "customer_id", "theme", "batch_id",
                    F.date_trunc("second", F.col("checkout_at")).cast("timestamp_ntz").alias("sold_at")))


def checking_out(carts: DataFrame, lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Carts that check out: a checkout time, a resolved customer and at least one line."""
    return ready_carts(carts, registry).join(lines.select("cart_id").distinct(), "cart_id", "left_semi")


def assign_sale_ids(checkouts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Next consecutive sale ids after the highest ``sale_id`` of ``ledger`` (any table of
    ledger rows, copies included), in (sold_at, cart_id) order.

    Numbering is range-partitioned (:func:`numbering.consecutive_ids`), so it neither uses a
    single partition nor depends on how the carts were partitioned.
    """
    start = ledger.select(F.coalesce(F.max("sale_id"), F.lit(0)).cast("bigint")).scalar()
    return consecutive_ids(checkouts, [F.col("sold_at").asc(), F.col("cart_id").asc()], start, "sale_id")


def checkout_lines(carts: DataFrame, lines: DataFrame, registry: DataFrame, ledger: DataFrame,
                   keep_cart: bool = False) -> DataFrame:
    """One new ledger line per cart line of each checking-out cart (with ``cart_id`` when
    ``keep_cart``, so a store can record which carts were consumed)."""
    numbered = assign_sale_ids(checking_out(carts, lines, registry), ledger)
    columns = LEDGER_LINE_COLUMNS + (("cart_id",) if keep_cart else ())
    return (line_numbers(lines.join(numbered, "cart_id"))
            .withColumn("theme", F.when(F.col("theme") != "", F.col("theme")))
            .select(*columns))


def renumbered_sales(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """``lines`` of several tills with new sale ids after the highest one of ``ledger``, by time of
    sale, then ``till``, then the till's own sale id: different sales may have shared an id."""
    sales = lines.groupBy("till", "sale_id").agg(F.min("sold_at").alias("_at")).withColumnRenamed("sale_id", "_own")
    start = ledger.select(F.coalesce(F.max("sale_id"), F.lit(0)).cast("bigint")).scalar()
    numbered = consecutive_ids(sales, [F.col("_at").asc(), F.col("till").asc(), F.col("_own").asc()], start, "sale_id").drop("_at")
    return lines.withColumnRenamed("sale_id", "_own").join(numbered, ["till", "_own"]).select(*lines.columns)


def append_sales(sales: DataFrame, new_lines: DataFrame) -> DataFrame:
    """The ledger with new lines after it: a union by column name that keeps duplicates and
    accepts an empty ledger. Stores write only ``new_lines``; this is the reader's view."""
    return sales.unionByName(new_lines, allowMissingColumns=True)


def sold_quantities(new_lines: DataFrame) -> DataFrame:
    """Quantity sold per product id, null quantities ignored (a partial aggregate)."""
    return (new_lines.where(F.col("qty").isNotNull())
            .groupBy("product_id").agg(F.sum("qty").cast("bigint").alias("sold")))


def decrement_stock(catalog: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Per catalog row: stock before, quantity sold and stock after. Only the lowest-row_pos
    row of each product id is lowered; there is no floor at zero and null stock stays null."""
    firsts = (catalog.where(F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.min("row_pos").alias("row_pos")))
    sold = sold_quantities(new_lines).join(firsts, "product_id").select("row_pos", "sold")
    return (catalog.select("row_pos", "product_id", F.col("stock").alias("stock_before"))
            .join(sold, "row_pos", "left")
            .select("row_pos", "product_id", "stock_before",
                    F.coalesce("sold", F.lit(0)).cast("bigint").alias("sold"),
                    (F.col("stock_before") - F.coalesce("sold", F.lit(0))).cast("bigint").alias("stock_after")))


def lowered_catalog(catalog: DataFrame, new_lines: DataFrame) -> DataFrame:
    """The catalog with stock lowered as :func:`decrement_stock` computes it."""
    change = decrement_stock(catalog, new_lines).select("row_pos", "stock_after")
    return (catalog.join(change, "row_pos", "left")
            .withColumn("stock", F.col("stock_after"))
            .select(*catalog.columns))
