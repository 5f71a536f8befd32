"""Catalog and registry operators: prices, pick lists, stock reports and id bookkeeping.

``catalog`` arguments are typed catalogs (:func:`typed.typed_catalog`); ``registry``
arguments are typed registries; ``lines`` is the deduplicated typed ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.formatting import brl, brl_markdown
from vitrine.functions.parsing import active_flag, money2, read_price, read_whole
from vitrine.operators.numbering import global_positions
from vitrine.operators.sales_analytics import units
from vitrine.operators.typed import first_rows


def sale_price(list_price: Column | str = "list_price", promo_price: Column | str = "promo_price") -> Column:
    """The promotional price when above 0, otherwise the list price. The promotion flag and
    dates are not consulted, and a promotional price above list still wins."""
    promo = F.col(promo_price) if isinstance(promo_price, str) else promo_price
    listed = F.col(list_price) if isinstance(list_price, str) else list_price
    return F.when(promo > 0, promo).otherwise(listed).cast("decimal(18,2)")


def effective_prices(catalog: DataFrame) -> DataFrame:
    """Each catalog row's selling price."""
    return catalog.select("row_pos", "product_id", "list_price", "promo_price",
                          sale_price().alias("sale_price"))


def price_labels(catalog: DataFrame) -> DataFrame:
    """Each catalog row's selling price as Markdown-escaped currency text."""
    return (effective_prices(catalog)
            .select("row_pos", "product_id", "sale_price", brl_markdown("sale_price").alias("price_text")))


def price_list(raw: DataFrame) -> DataFrame:
    """The printed price list of the raw catalog: its active rows by category (none last), then
    name, with the selling price as currency text. A list price that is no number is shown as
    it was typed."""
    typed = raw.where(active_flag("status")).select(
        "row_pos", "category", "name", "list_price", sale_price(read_price("list_price"), money2("promo_price")).alias("price"))
    text = lambda write: F.coalesce(write("price"), F.col("list_price"))
    order = [F.col("category").asc_nulls_last(), F.col("name").asc(), F.col("row_pos").asc()]
    return (global_positions(typed, order, "_pos")
            .select("row_pos", (F.col("_pos") + 1).cast("bigint").alias("position"), "category", "name",
                    text(brl).alias("price_text"), text(brl_markdown).alias("price_markdown")))


def ordered_names(names: DataFrame) -> DataFrame:
    """Distinct names with their 1-based position in code-point order.

    Spark compares strings by UTF-8 bytes, which is code-point order: upper case, then
    lower case, then accented letters.
    """
    distinct = names.select("name").where(F.col("name").isNotNull()).distinct()
    return (global_positions(distinct, [F.col("name").asc()], "_pos")
            .select("name", (F.col("_pos") + 1).cast("bigint").alias("position")))


def active_product_names(catalog: DataFrame) -> DataFrame:
    """Names offered at the counter: distinct names of active products, in code-point order."""
    return ordered_names(catalog.where(F.col("active")))


def customer_names(registry: DataFrame) -> DataFrame:
    """Names offered when starting a sale: every distinct registry name, in code-point order."""
    return ordered_names(registry)


def first_products(catalog: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each product id's first catalog row (lowest row_pos), the one that lookups
    by id use. Other columns, such as long notes, are not read."""
    return first_rows(catalog.select("product_id", "row_pos", *columns), "product_id")


def inventory_value_by_category(catalog: DataFrame) -> DataFrame:
    """Stock on hand per category, valued at list price, exact."""
    on_hand = F.col("stock") > 0
    value = F.when(on_hand & F.col("list_price").isNotNull(),
                   F.col("stock").cast("decimal(20,0)") * F.col("list_price"))
    return (first_products(catalog, "category", "stock", "list_price")
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_products"),
                 F.coalesce(F.sum(F.when(on_hand, F.col("stock"))), F.lit(0)).cast("bigint").alias("units"),
                 F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,2)").alias("value")))


def _latest(lines: DataFrame) -> Column:
    return lines.select(F.max("sold_at")).scalar()


def low_stock_alerts(catalog: DataFrame, lines: DataFrame, days: int = 90) -> DataFrame:
    """Active products with stock at or below their minimum, with units sold in the last
    ``days`` days up to the ledger's latest sale."""
    latest = _latest(lines)
    window_start = latest - F.expr(f"INTERVAL {int(days)} DAYS")
    recent = (lines.where((F.col("sold_at") > window_start) & (F.col("sold_at") <= latest))
              .groupBy("product_id").agg(units().alias("units_90d")))
    alerted = (first_products(catalog, "name", "stock", "min_stock", "active").where(F.col("active"))
               .select("product_id", "name",
                       F.coalesce("stock", F.lit(0)).cast("bigint").alias("stock"),
                       F.coalesce(read_whole("min_stock"), F.lit(0)).cast("bigint").alias("min_stock"))
               .where(F.col("stock") <= F.col("min_stock")))
    return (alerted.join(recent, "product_id", "left")
            .select("product_id", "name", "stock", "min_stock",
                    F.coalesce("units_90d", F.lit(0)).cast("bigint").alias("units_90d")))


def dormant_products(catalog: DataFrame, lines: DataFrame, days: int = 180) -> DataFrame:
    """Active products with no sale in the last ``days`` days, or never sold."""
    latest = _latest(lines)
    window_start = latest - F.expr(f"INTERVAL {int(days)} DAYS")
    sold = (lines.groupBy("product_id")
            .agg(F.max("sold_at").alias("last_sold"), units().alias("units_total"),
                 F.max(F.when((F.col("sold_at") > window_start) & (F.col("sold_at") <= latest), True))
                 .alias("_recent")))
    return (first_products(catalog, "name", "stock", "active").where(F.col("active"))
            .join(sold, "product_id", "left")
            .where(F.col("_recent").isNull())
            .select("product_id", "name", "stock", "last_sold",
                    F.coalesce("units_total", F.lit(0)).cast("bigint").alias("units_total")))


def price_drift(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Prices charged per product against its current selling price."""
    current = first_products(catalog, "list_price", "promo_price").select("product_id", sale_price().alias("current_price"))
    per_price = (lines.groupBy("product_id", "unit_price").agg(F.count(F.lit(1)).alias("_n")))
    joined = per_price.join(current, "product_id")
    off = F.col("current_price").isNull() | (F.col("unit_price") != F.col("current_price")) | \
        F.col("unit_price").isNull()
    return (joined.groupBy("product_id")
            .agg(F.sum("_n").cast("bigint").alias("n_lines"),
                 F.coalesce(F.sum(F.when(off, F.col("_n"))), F.lit(0)).cast("bigint").alias("n_off_price"),
                 F.min("unit_price").alias("min_price"),
                 F.max("unit_price").alias("max_price"),
                 F.first("current_price").alias("current_price")))


def next_ids(catalog: DataFrame, registry: DataFrame, ledger: DataFrame) -> DataFrame:
    """The next free id of each table: its highest id plus 1, or 1 when it has none."""
    def one(df: DataFrame, table: str, key: str) -> DataFrame:
        return df.agg((F.coalesce(F.max(key), F.lit(0)) + 1).cast("bigint").alias("next_id")) \
            .select(F.lit(table).alias("table_name"), "next_id")
    return (one(catalog, "product_catalog", "product_id")
            .unionByName(one(registry, "customer_registry", "customer_id"))
            .unionByName(one(ledger, "sale_ledger", "sale_id")))


def duplicate_registry_names(registry: DataFrame) -> DataFrame:
    """Exact names held by two or more registry rows, with the row a lookup picks."""
    return (registry.where(F.col("name").isNotNull())
            .groupBy("name")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("customer_id").alias("n_ids"),
                 F.min_by("customer_id", "row_pos").alias("winner_id"))
            .where(F.col("n_rows") >= 2))


def promotion_results(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """Per promotion with readable dates that has begun by the last sale: units sold during it and on
    as many days before it, units sold at its price outside its dates, and what these lost.

    A product counts once, through its first catalog row. Lines are reduced to one row per product,
    day and price before they meet the promotions.
    """
    day = lambda c: F.try_to_timestamp(F.regexp_extract(c, r"^\s*([0-9]{2}/[0-9]{2}/[0-9]{4})(\s.*)?$", 1), F.lit("dd/MM/yyyy")).cast("date")
    last = lines.agg(F.to_date(F.max("sold_at")).alias("_last"))
    promotions = (first_rows(catalog.select("product_id", "row_pos", "name", "list_price", "promo_price", "promo_start", "promo_end"), "product_id")
                  .withColumns({"starts": day("promo_start"), "ends": day("promo_end")})
                  .join(F.broadcast(last)).where("promo_price > 0 AND starts <= ends AND starts <= _last")
                  .withColumn("days", F.date_diff(F.least("ends", "_last"), "starts") + 1))
    sold = (lines.groupBy("product_id", F.to_date("sold_at").alias("_day"), "unit_price").agg(F.sum("qty").alias("_qty")))
    units = lambda when: F.coalesce(F.sum(F.when(F.expr(when), F.col("_qty"))), F.lit(0)).cast("bigint")
    keys = ["product_id", "name", "starts", "ends", "days"]
    return (promotions.join(sold, "product_id", "left").groupBy(*keys, "list_price", "promo_price")
            .agg(units("_day >= date_sub(starts, days) AND _day < starts").alias("units_before"),
                 units("_day BETWEEN starts AND ends").alias("units_during"),
                 units("_day NOT BETWEEN starts AND ends AND unit_price = promo_price").alias("units_outside"))
            .select(*keys, "units_before", "units_during", "units_outside",
                    (F.col("units_outside") * (F.col("list_price") - F.col("promo_price"))).cast("decimal(38,2)").alias("lost")))
