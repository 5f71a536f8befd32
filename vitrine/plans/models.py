"""Model jobs over the sales history: recommendations, demand forecasts, segments.

Their outputs are estimates, so they have no reference SQL; the test suite checks them on
held-out history instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import demand, modeling
from vitrine.operators.catalog import first_products
from vitrine.plans import inputs


def _on_sale(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the products that can be sold: those whose first catalog row is active."""
    return first_products(inputs.catalog(spark, root), "active").where("active").select("product_id")


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Top ten products on sale per registered customer, learned from purchases of such products."""
    lines = inputs.lines(spark, root).join(_on_sale(spark, root), "product_id", "left_semi")
    return modeling.product_recommendations(lines, inputs.catalog(spark, root))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Units per product on sale for each of the four weeks after the ledger's last week."""
    return demand.demand_forecast(inputs.lines(spark, root)).join(_on_sale(spark, root), "product_id", "left_semi")


def reorder_plan(spark: SparkSession, root: str) -> DataFrame:
    """What to order of each product on sale to cover demand over the supplier's lead time."""
    return demand.reorder_plan(inputs.lines(spark, root), inputs.catalog(spark, root), inputs.supply(spark, root))


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Behaviour segments of registered customers."""
    return modeling.customer_segments(inputs.lines(spark, root), inputs.registry(spark, root))
