"""Expected demand per product, and what to order for it.

Demand of a party shop has no steady trend per product: on held-out weeks, smoothing with trends
did worse than each product's plain mean. What disturbs the mean are rare bulk orders, which
can hit any product. So each product's weeks count up to a limit that fits its usual spread,
and what lies above the limits is shared by all products in proportion to their demand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.catalog import first_products
from vitrine.operators.sales_analytics import units
from vitrine.session import checkpointed

#: A week's units count in full up to the mean plus this many usual deviations.
USUAL_DEVIATIONS = 3


def daily_demand(lines: DataFrame) -> DataFrame:
    """Expected units a day of every product in the ledger (product_id, daily_units)."""
    sold = lines.select(F.to_date(F.max("sold_at")).alias("last"), (F.datediff(F.max("sold_at"), F.min("sold_at")) + 1).alias("days"))
    last, days = sold.select("last").scalar(), sold.select("days").scalar()
    weeks = (lines.where("product_id IS NOT NULL")
             .groupBy("product_id", F.floor(F.datediff(last, "sold_at") / 7).alias("_week")).agg(units().cast("double").alias("units")))
    # A product's list of weeks is bounded by the time span of the ledger.
    products = checkpointed(weeks.groupBy("product_id").agg(F.sum("units").alias("total"), F.sum(F.col("units") ** 2).alias("squares"),
                                                            F.collect_list("units").alias("weeks"))
                            .withColumn("n", F.ceil(days / 7)).withColumn("mean", F.col("total") / F.col("n")))
    variance = F.col("squares") / F.col("n") - F.col("mean") ** 2
    spread = products.where("mean > 0").select(F.percentile_approx(variance / F.col("mean"), 0.5)).scalar()
    capped = (products.withColumn("limit", F.col("mean") + USUAL_DEVIATIONS * F.sqrt(spread * F.col("mean")))
              .withColumn("usual", F.expr("aggregate(weeks, 0D, (sum, week) -> sum + least(week, limit))")))
    shared = capped.select(F.sum("total") / F.sum("usual")).scalar()
    return capped.select("product_id", (F.coalesce(F.col("usual") * shared, F.lit(0.0)) / days).alias("daily_units"))


def demand_forecast(lines: DataFrame, horizon: int = 4) -> DataFrame:
    """Units per product for each of the ``horizon`` weeks after the ledger's last week."""
    last_week = lines.select(F.to_date(F.date_trunc("week", F.max("sold_at")))).scalar()
    return (daily_demand(lines).withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
            .select("product_id", F.date_add(last_week, F.col("horizon") * 7).alias("week_start"), "horizon",
                    (7 * F.col("daily_units")).alias("forecast_units")))


def reorder_plan(lines: DataFrame, catalog: DataFrame, supply: DataFrame) -> DataFrame:
    """What to order of each product on sale, so that stock lasts through the supplier's lead time.

    ``order_qty`` is the least number of whole packs that covers ``forecast_units`` together with
    the stock; a pack without a usable size holds one unit. Without a usable lead time there is
    neither a forecast nor an order. ``supply`` has product_id, lead_time_days and pack_size.
    """
    products = first_products(catalog, "name", "stock", "active").where("active")
    pack = F.when(F.col("pack_size") >= 1, F.col("pack_size")).otherwise(1)
    expected = F.when(F.col("lead_time_days") >= 0, F.coalesce("daily_units", F.lit(0.0)) * F.col("lead_time_days"))
    packs = F.greatest(F.ceil((F.col("forecast_units") - F.col("stock")) / pack), F.lit(0))
    return (products.join(supply.select("product_id", "lead_time_days", "pack_size"), "product_id", "left")
            .join(daily_demand(lines), "product_id", "left")
            .select("product_id", "name", F.coalesce("stock", F.lit(0)).cast("bigint").alias("stock"),
                    F.col("lead_time_days").cast("int").alias("lead_time_days"), F.col("pack_size").cast("int").alias("pack_size"),
                    expected.alias("forecast_units"))
            .withColumn("order_qty", F.when(F.col("forecast_units").isNotNull(), packs * pack).cast("bigint")))
