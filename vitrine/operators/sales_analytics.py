"""Sales analytics over the deduplicated typed ledger (see :func:`typed.ledger_lines`).

Every function takes ``lines`` -- one row per (sale_id, line_no) with typed columns -- and
aggregates with built-in expressions. Sums of money are exact decimals, so results do not
depend on partitioning. Aggregations are partial (map-side) first, so hot keys such as the
walk-in customer or the best-selling products shrink to one row per task before a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.parsing import strip_space
from vitrine.functions.text import theme_key
from vitrine.operators.numbering import shifted, value_ranks
from vitrine.operators.typed import first_rows
from vitrine.session import checkpointed

# The anonymous walk-in counter customer.
WALK_IN_CUSTOMER = 1


def revenue(col: str = "total") -> F.Column:
    """Sum of stored totals, nulls skipped, 0 when there is none, as ``decimal(38,6)``."""
    return F.coalesce(F.sum(col), F.lit(0).cast("decimal(38,6)")).cast("decimal(38,6)")


def units(col: str = "qty") -> F.Column:
    """Sum of quantities, nulls skipped, 0 when there is none."""
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def _ticket(rev: str, n: str) -> F.Column:
    return (F.col(rev).cast("double") / F.col(n)).alias("avg_ticket")


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Revenue, sales, lines and units per calendar day, with the average ticket."""
    return (lines.groupBy(F.to_date("sold_at").alias("day"))
            .agg(F.countDistinct("sale_id").alias("n_sales"),
                 F.count(F.lit(1)).alias("n_lines"),
                 units().alias("units"),
                 revenue().alias("revenue"))
            .select("day", "n_sales", "n_lines", "units", "revenue", _ticket("revenue", "n_sales")))


def hourly_profile(lines: DataFrame) -> DataFrame:
    """Sales and revenue by weekday (1 Monday .. 7 Sunday) and hour of day."""
    return (lines.groupBy((F.weekday("sold_at") + 1).cast("int").alias("weekday"),
                          F.hour("sold_at").cast("int").alias("hour"))
            .agg(F.countDistinct("sale_id").alias("n_sales"), revenue().alias("revenue")))


def per_sale(lines: DataFrame) -> DataFrame:
    """One row per sale: its time, customer, line count, units and amount."""
    return (lines.groupBy("sale_id")
            .agg(F.min("sold_at").alias("sold_at"),
                 F.min("customer_id").alias("customer_id"),
                 F.count(F.lit(1)).alias("n_lines"),
                 units().alias("units"),
                 revenue().alias("amount")))


def exact_median(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """The median of ``value`` per ``group``, interpolating between the two middle values.

    Values are counted per (group, value) with a partial aggregate and ranked within their
    group over sampled ranges (:func:`numbering.value_ranks`), so a large group is spread
    over many tasks and no group's values are held in one place.
    """
    ranked = value_ranks(df, value, "_rank", group=group)
    sizes = ranked.groupBy(group).agg(F.sum("_w").alias("_n"))
    # 0-based ranks of the two middle values: floor and ceil of (n - 1) / 2.
    lo_rank = F.floor((F.col("_n") - 1) / 2)
    hi_rank = F.ceil((F.col("_n") - 1) / 2)
    first, last = F.col("_rank") - 1, F.col("_rank") - 1 + F.col("_w")
    marked = ranked.join(sizes, group).select(
        group,
        F.when((first <= lo_rank) & (lo_rank < last), F.col(value).cast("double")).alias("_a"),
        F.when((first <= hi_rank) & (hi_rank < last), F.col(value).cast("double")).alias("_b"))
    return marked.groupBy(group).agg(((F.max("_a") + F.max("_b")) / 2).alias(name))


def basket_stats(lines: DataFrame) -> DataFrame:
    """Basket size and value per month: average lines, units and amount, and the median amount."""
    sales = per_sale(lines).withColumn("month", F.trunc("sold_at", "month"))
    means = (sales.groupBy("month")
             .agg(F.count(F.lit(1)).alias("n_sales"),
                  F.avg("n_lines").cast("double").alias("avg_lines"),
                  F.avg("units").cast("double").alias("avg_units"),
                  F.sum("amount").alias("_sum")))
    medians = exact_median(sales, "month", "amount", "median_amount")
    return (means.join(medians, "month")
            .select("month", "n_sales", "avg_lines", "avg_units",
                    (F.col("_sum").cast("double") / F.col("n_sales")).alias("avg_amount"),
                    "median_amount"))


def category_revenue(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue and units per product category (the first catalog row's category)."""
    by_product = (lines.groupBy("product_id")
                  .agg(units().alias("units"), revenue().alias("revenue")))
    categories = first_rows(catalog.select("product_id", "row_pos", "category"), "product_id")
    return (by_product.join(categories.select("product_id", "category"), "product_id", "left")
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_products"),
                 units("units").alias("units"),
                 revenue("revenue").alias("revenue")))


def walkin_share(lines: DataFrame) -> DataFrame:
    """Monthly share of sales and revenue made by the walk-in counter customer."""
    walk_in = F.col("customer_id") == WALK_IN_CUSTOMER
    monthly = (lines.withColumn("month", F.trunc("sold_at", "month"))
               .groupBy("month")
               .agg(F.countDistinct("sale_id").alias("n_sales"),
                    F.countDistinct(F.when(walk_in, F.col("sale_id"))).alias("walkin_sales"),
                    revenue().alias("revenue"),
                    revenue(F.when(walk_in, F.col("total"))).alias("walkin_revenue")))
    share = F.when(F.col("revenue") != 0,
                   F.col("walkin_revenue").cast("double") / F.col("revenue").cast("double"))
    return monthly.select("month", "n_sales", "walkin_sales", "revenue", "walkin_revenue",
                          share.alias("walkin_share"))


def monthly_theme_revenue(lines: DataFrame) -> DataFrame:
    """Revenue and sales per month and folded sale occasion."""
    return (lines.groupBy(F.trunc("sold_at", "month").alias("month"), theme_key("theme").alias("theme_key"))
            .agg(F.countDistinct("sale_id").alias("n_sales"), revenue().alias("revenue")))


def customer_value(lines: DataFrame) -> DataFrame:
    """Lifetime value per customer id, walk-in and unknown ids included."""
    return (lines.groupBy("customer_id")
            .agg(F.countDistinct("sale_id").alias("n_sales"),
                 F.count(F.lit(1)).alias("n_lines"),
                 revenue().alias("revenue"),
                 F.min("sold_at").alias("first_sale"),
                 F.max("sold_at").alias("last_sale"))
            .withColumn("avg_ticket", F.col("revenue").cast("double") / F.col("n_sales")))


def discount_mix(lines: DataFrame) -> DataFrame:
    """Lines, units, gross and net revenue per discount level (null is its own level)."""
    gross_line = F.when(F.col("qty").isNotNull(), F.col("qty").cast("decimal(20,0)") * F.col("unit_price"))
    return (lines.groupBy("discount_pct")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 units().alias("units"),
                 F.coalesce(F.sum(gross_line), F.lit(0)).cast("decimal(38,2)").alias("gross"),
                 revenue().alias("revenue")))


def registered_customers(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("customer_id") != WALK_IN_CUSTOMER)


def rfm_scores(lines: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 per customer (walk-in excluded).

    Ranks are global, computed by range partitioning (see :mod:`numbering`), never with an
    unpartitioned window over the customers.
    """
    ref_day = lines.select(F.to_date(F.max("sold_at"))).scalar()
    per_customer = (registered_customers(lines).groupBy("customer_id")
                    .agg(F.max("sold_at").alias("_last"),
                         F.countDistinct("sale_id").alias("frequency"),
                         revenue().alias("monetary"))
                    .withColumn("recency_days", F.datediff(ref_day, F.to_date("_last")).cast("int"))
                    .drop("_last"))
    # Three global rankings read this table: checkpoint it once to the shared folder.
    per_customer = checkpointed(per_customer)
    n = per_customer.select(F.count(F.lit(1))).scalar()
    scored = per_customer
    for measure, rank_col in (("recency_days", "_rr"), ("frequency", "_fr"), ("monetary", "_mr")):
        scored = scored.join(value_ranks(per_customer, measure, rank_col).drop("_w"), measure)

    def score(rank_col: str) -> F.Column:
        return (F.lit(1) + F.floor(F.lit(5) * (F.col(rank_col) - 1) / n)).cast("int")

    return scored.select("customer_id", "recency_days", "frequency", "monetary",
                         (F.lit(6) - score("_rr")).cast("int").alias("r_score"),
                         score("_fr").alias("f_score"),
                         score("_mr").alias("m_score"))


def monthly_cohort_retention(lines: DataFrame) -> DataFrame:
    """Share of each month's new customers who buy again in each later month."""
    active = (registered_customers(lines)
              .select("customer_id", F.trunc("sold_at", "month").alias("month"))
              .distinct())
    firsts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    cohorts = firsts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    last_month = lines.select(F.trunc(F.max("sold_at"), "month")).scalar()
    # One row per cohort and month offset: cohorts are months, so this grid is small.
    grid = cohorts.select(
        "cohort_month", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between(last_month, F.col("cohort_month")).cast("int")))
        .alias("month_offset"))
    counts = (active.join(firsts, "customer_id")
              .select("cohort_month",
                      F.months_between("month", "cohort_month").cast("int").alias("month_offset"))
              .groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active")))
    return (grid.join(counts, ["cohort_month", "month_offset"], "left")
            .select("cohort_month", F.col("month_offset").cast("int").alias("month_offset"),
                    "cohort_size",
                    F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
                    (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).cast("double").alias("retention")))


def purchase_intervals(lines: DataFrame) -> DataFrame:
    """Days between each registered customer's consecutive sales, ordered by (sold_at, sale_id).

    The previous sale comes from global positions (:func:`numbering.shifted`), so even a
    customer with a large share of all sales is spread over many tasks.
    """
    sales = (registered_customers(lines)
             .groupBy("customer_id", "sale_id").agg(F.min("sold_at").alias("sold_at")))
    paired = shifted(sales, "customer_id", [F.col("sold_at").asc(), F.col("sale_id").asc()],
                     ["sale_id", "sold_at"], -1, "_prev_")
    # Differences of wall-clock times, free of any session time zone and its clock changes.
    gap_seconds = F.timestamp_diff("SECOND", F.col("_prev_sold_at"), F.col("sold_at"))
    return (paired.where(F.col("_prev_sale_id").isNotNull())
            .select("customer_id", "sale_id", F.col("_prev_sale_id").alias("prev_sale_id"),
                    (gap_seconds / F.lit(86400.0)).alias("gap_days")))


def cumulative_monthly_revenue(lines: DataFrame) -> DataFrame:
    """Daily revenue with month-to-date totals and the previous month's to the same day."""
    daily = (lines.groupBy(F.to_date("sold_at").alias("day")).agg(revenue().alias("revenue"))
             .withColumn("month", F.trunc("day", "month"))
             .withColumn("dom", F.dayofmonth("day")))
    # Month-to-date per month: a window per month over at most 31 daily rows.
    w = Window.partitionBy("month").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    mtd = daily.withColumn("month_to_date", F.sum("revenue").over(w).cast("decimal(38,6)"))
    first_month = lines.select(F.trunc(F.min("sold_at"), "month")).scalar()
    prev = mtd.select(F.col("month").alias("p_month"), F.col("dom").alias("p_dom"),
                      F.col("month_to_date").alias("p_mtd"))
    cur = mtd.withColumn("_pm", F.add_months("month", -1)).withColumn(
        "_cap", F.least(F.col("dom"), F.dayofmonth(F.last_day("_pm"))))
    # Previous month-to-date: the latest day of the previous month at or before the cap.
    joined = cur.join(prev, (prev.p_month == cur._pm) & (prev.p_dom <= cur._cap), "left")
    best = (joined.groupBy("day", "revenue", "month_to_date", "month")
            .agg(F.max_by("p_mtd", "p_dom").alias("_p")))
    return best.select(
        "day", "revenue", "month_to_date",
        F.when(F.col("month") == first_month, F.lit(None).cast("decimal(38,6)"))
        .otherwise(F.coalesce("_p", F.lit(0).cast("decimal(38,6)")))
        .cast("decimal(38,6)").alias("prev_month_to_date"))


def top_products_by_revenue(lines: DataFrame, catalog: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the most revenue (ties by lower id), with units and name.

    Per-product totals are one row per product; the top ``k`` is taken with a
    ``takeOrdered``-style limit, which keeps ``k`` rows per task and merges them.
    """
    by_product = (lines.groupBy("product_id")
                  .agg(units().alias("units"), revenue().alias("revenue")))
    top = by_product.orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(k)
    names = first_rows(catalog.select("product_id", "row_pos", "name"), "product_id")
    w = Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    return (top.join(names.select("product_id", "name"), "product_id", "left")
            .select(F.row_number().over(w).cast("int").alias("rank"),
                    "product_id", "name", "units", "revenue"))


def _first_customers(registry: DataFrame, *cols: str) -> DataFrame:
    return first_rows(registry.select("customer_id", "row_pos", *cols), "customer_id").drop("row_pos")


def revenue_by_state(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Revenue, customers and sales by the state of the customer's first registry row.

    Lines are reduced to one row per (customer, sale) before the join, so the join input
    is sale-sized and the walk-in customer's many lines never meet the registry one by one.
    """
    per_sale_customer = (lines.groupBy("customer_id", "sale_id").agg(revenue().alias("_rev")))
    states = _first_customers(registry, "state")
    return (per_sale_customer.join(states, "customer_id", "left")
            .groupBy("state")
            .agg(F.countDistinct("customer_id").alias("n_customers"),
                 F.countDistinct("sale_id").alias("n_sales"),
                 revenue("_rev").alias("revenue")))


def person_type_mix(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Revenue split between private persons (PF), companies (PJ) and other or unknown types."""
    from vitrine.functions.parsing import clean_person_type

    per_sale_customer = (lines.groupBy("customer_id", "sale_id").agg(revenue().alias("_rev")))
    cleaned = clean_person_type("person_type")
    types = (_first_customers(registry, "person_type")
             .select("customer_id",
                     F.when(cleaned.isin("PF", "PJ"), cleaned)
                     .when(cleaned.isNotNull(), F.lit("OTHER")).alias("person_type")))
    mix = (per_sale_customer.join(types, "customer_id", "left")
           .groupBy("person_type")
           .agg(F.countDistinct("customer_id").alias("n_customers"),
                F.countDistinct("sale_id").alias("n_sales"),
                revenue("_rev").alias("revenue")))
    total = lines.select(revenue().alias("all")).scalar()
    return mix.withColumn("share", F.when(total != 0, F.col("revenue").cast("double") / total.cast("double")))


def occasion_category_revenue(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue, units and sales per folded sale occasion and product category, to plan
    seasonal displays per party theme. Lines are first reduced per (occasion, sale,
    product), so the category join sees at most one row per product of each sale."""
    per_product = (lines.groupBy(theme_key("theme").alias("theme_key"), "sale_id", "product_id")
                   .agg(units().alias("units"), revenue().alias("revenue")))
    categories = first_rows(catalog.select("product_id", "row_pos", "category"), "product_id") \
        .select("product_id", "category")
    return (per_product.join(categories, "product_id", "left")
            .groupBy("theme_key", "category")
            .agg(F.countDistinct("sale_id").alias("n_sales"),
                 units("units").alias("units"),
                 revenue("revenue").alias("revenue")))


def reconcile_payments(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """What each day's sales came to and what was taken for them, per payment method.

    Methods are trimmed and lower-cased, an empty one counting as none. Sales without a payment
    and payments without a sale stay in, with a null method or day. Lines are reduced to one row
    per sale before they meet the payments.
    """
    due = lines.groupBy("sale_id").agg(revenue().alias("due"), F.to_date(F.min("sold_at")).alias("day"))
    method = F.lower(strip_space("method"))
    paid = payments.select("sale_id", F.when(method != "", method).alias("method"), F.col("received").cast("decimal(38,2)").alias("received"))
    return (due.join(paid, "sale_id", "full").groupBy("day", "method")
            .agg(F.count(F.lit(1)).alias("n_sales"), revenue("due").alias("due"),
                 F.coalesce(F.sum("received"), F.lit(0)).cast("decimal(38,2)").alias("received"))
            .withColumn("difference", (F.col("received") - F.col("due")).cast("decimal(38,6)")))
