"""A day in the shop on one store: save edits, sell carts from what was saved, report all sales.

Saves and sales are committed one after another to the same store, and each step reads what
the ones before it left. A day that is run again takes in no edit and sells no cart twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import master_data as md
from vitrine.plans import inputs
from vitrine.plans.checkout import CheckoutStore, open_store
from vitrine.plans.report import store_report
from vitrine.session import checkpointed, work_dir
from vitrine.sources.raw import CATALOG_COLUMNS, PRODUCT_CATALOG
from vitrine.sources.store import TableStore


def catalog_as_text(typed: DataFrame) -> DataFrame:
    """A typed catalog in the columns of the raw one, which edits are made to."""
    return typed.select(
        "*", F.when(F.col("active"), "True").otherwise("False").alias("status")).withColumns({
            "list_price": F.col("list_price").cast("string"), "stock": F.col("stock").cast("string"),
            "promo_price": F.col("promo_price").cast("double")}).select(*CATALOG_COLUMNS)


def save_edits(store: CheckoutStore, part: str, current: DataFrame, changes: DataFrame,
               apply: Callable[[DataFrame, DataFrame], DataFrame], validate: Callable[[DataFrame], DataFrame],
               prepare: Callable[[DataFrame], DataFrame]) -> bool:
    """Save the edits of ``part`` that are not saved yet, unless a row blocks: the table then stays
    as it was. The rows that block are stored as the next version of ``blocked_<part>``."""
    changes = store.unsaved(part, changes)
    if store.written(f"{part}_changes") and changes.isEmpty():
        return False
    edited = checkpointed(apply(current, changes))
    blocked = TableStore(store.spark, store.root)
    if not blocked.read(f"blocked_{part}", blocked.write(validate(edited), f"blocked_{part}")).isEmpty():
        return False
    store.save(part, prepare(edited), changes)
    return True


def run_shop_day(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Save catalog and registry edits, sell the carts and store the sales report; returns its
    labelled history, old sales included."""
    store_root = store_root or work_dir(spark, "shop-day")
    store = open_store(spark, root, store_root)
    catalog = catalog_as_text(store.catalog()) if store.written("catalog") else inputs.raw(spark, root, PRODUCT_CATALOG)
    save_edits(store, "catalog", catalog, inputs.product_edits(spark, root),
               md.apply_product_edits, md.validate_products, md.prepare_product_save)
    save_edits(store, "registry", store.registry(), inputs.customer_edits(spark, root),
               md.apply_customer_edits, md.validate_customers, md.prepare_customer_save)
    store.run(inputs.carts(spark, root), inputs.cart_requests(spark, root), inputs.cart_edits(spark, root), store.registry())
    return store_report(spark, f"{store_root}/report", store.ledger(), store.registry(), store.catalog()).read("history")
