"""Load the shop's own product, customer and sales files into typed working tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.parsing import read_whole
from vitrine.operators.carts import line_numbers
from vitrine.operators.typed import type_ledger, typed_catalog, typed_registry
from vitrine.session import work_dir
from vitrine.sources.csv_dialect import scan_customers, scan_products, scan_sales
from vitrine.sources.raw import CUSTOMER_REGISTRY, PRODUCT_CATALOG, SALE_LEDGER
from vitrine.sources.store import TableStore


def _empty_as_null(df: DataFrame) -> DataFrame:
    """Empty text as null; blank text stays."""
    return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if kind == "string" else F.col(c) for c, kind in df.dtypes])


def sale_lines(raw: DataFrame) -> DataFrame:
    """Typed sale lines of a scanned sales file. ``line_no`` is a line's place among those of its
    sale, in file order; the file knows no batches or writing times."""
    numbered = line_numbers(raw.withColumn("qty", read_whole("qty")).withColumn("sale_id", F.col("sale_id").cast("decimal(38,10)")),
                            "sale_id", "row_pos")
    return type_ledger(numbered.withColumns({"batch_id": F.lit(None), "written_at": F.lit(None)})).drop("batch_id", "written_at")


def load_shop_files(spark: SparkSession, products: str, customers: str, sales: str,
                    store_root: str | None = None) -> TableStore:
    """Type the three files (each a file or a folder of parts) and store them as new versions of
    the working tables. Products and customers keep their file order in ``row_pos``. A product
    file without stock and status gives products that are active and have no stock."""
    store = TableStore(spark, store_root or work_dir(spark, "shop-files"))
    store.write(typed_catalog(_empty_as_null(scan_products(spark, products))), PRODUCT_CATALOG)
    store.write(typed_registry(_empty_as_null(scan_customers(spark, customers))), CUSTOMER_REGISTRY)
    store.write(sale_lines(_empty_as_null(scan_sales(spark, sales))), SALE_LEDGER)
    return store
