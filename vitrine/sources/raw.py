"""The shop's raw tables as they arrive, one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PRODUCT_CATALOG = "product_catalog"
CUSTOMER_REGISTRY = "customer_registry"
SALE_LEDGER = "sale_ledger"
CART_HEADER = "cart_header"
CART_REQUEST = "cart_request"
CART_EDIT = "cart_edit"
PRODUCT_EDIT = "product_edit"
CUSTOMER_EDIT = "customer_edit"
SALE_PAYMENT = "sale_payment"
PRODUCT_SUPPLY = "product_supply"

RAW_TABLES = (PRODUCT_CATALOG, CUSTOMER_REGISTRY, SALE_LEDGER, CART_HEADER, CART_REQUEST,
              CART_EDIT, PRODUCT_EDIT, CUSTOMER_EDIT, SALE_PAYMENT, PRODUCT_SUPPLY)

# Raw product catalog columns in file order.
CATALOG_COLUMNS = ("product_id", "row_pos", "image", "name", "notes", "list_price", "stock",
                   "extra_code", "category", "subcategory", "unit", "main_supplier", "ref_code",
                   "brand", "min_stock", "max_stock", "promo_flag", "promo_start", "promo_end",
                   "promo_price", "status", "bundle_flag")

# Customer registry columns in file order.
REGISTRY_COLUMNS = ("customer_id", "row_pos", "name", "balance", "notes", "birth_date",
                    "state_id", "person_type", "tax_id", "street", "street_number",
                    "address_extra", "district", "city", "state", "postcode", "sex", "phone",
                    "email", "extra_info", "father_name", "mother_name")

# Raw sales ledger columns in file order.
LEDGER_COLUMNS = ("sale_id", "line_no", "sold_at", "customer_id", "theme", "product_id", "qty",
                  "unit_price", "discount_pct", "total", "note", "batch_id", "written_at")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))

