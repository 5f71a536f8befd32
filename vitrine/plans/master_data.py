"""Catalog and registry maintenance jobs: edit feeds, validation, save preparation, saves.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import master_data as md
from vitrine.plans import inputs
from vitrine.session import checkpointed, work_dir
from vitrine.sources.raw import CATALOG_COLUMNS, CUSTOMER_REGISTRY, PRODUCT_CATALOG, REGISTRY_COLUMNS
from vitrine.sources.store import TableStore


def _raw_catalog(spark: SparkSession, root: str) -> DataFrame:
    return inputs.raw(spark, root, PRODUCT_CATALOG)


def _raw_registry(spark: SparkSession, root: str) -> DataFrame:
    return inputs.raw(spark, root, CUSTOMER_REGISTRY)


def _edited_catalog(spark: SparkSession, root: str) -> DataFrame:
    return md.apply_product_edits(_raw_catalog(spark, root), inputs.product_edits(spark, root))


def _edited_registry(spark: SparkSession, root: str) -> DataFrame:
    return md.apply_customer_edits(_raw_registry(spark, root), inputs.customer_edits(spark, root))


def _apply_sql(dim: str, feed: str, key: str, values: tuple[str, ...], columns: tuple[str, ...]) -> str:
    kept = ", ".join(f"CASE WHEN l.o = 'update' THEN l.{c} ELSE d.{c} END AS {c}" if c in values else f"d.{c}"
                     for c in columns)
    new = ", ".join(
        f"CAST(NULL AS BIGINT) AS {c}" if c == key
        else f"(SELECT coalesce(max(row_pos), 0) FROM {dim}) + row_number() OVER (ORDER BY change_seq) AS row_pos"
        if c == "row_pos" else c if c in values else f"NULL AS {c}"
        for c in columns)
    return f"""WITH f AS (SELECT *, lower(trim(op)) AS o FROM {feed}
           WHERE lower(trim(op)) IN ('insert', 'update', 'delete')),
l AS (SELECT * FROM f WHERE {key} IS NOT NULL AND o IN ('update', 'delete')
      QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY change_seq DESC) = 1),
edited AS (
  SELECT {kept} FROM {dim} d LEFT JOIN l USING ({key}) WHERE l.o IS DISTINCT FROM 'delete'
  UNION ALL
  SELECT {new} FROM f WHERE o = 'insert'
)"""


EDITED_CATALOG_CTE = _apply_sql("product_catalog", "product_edit", "product_id", md.PRODUCT_EDIT_VALUES,
                                CATALOG_COLUMNS)
EDITED_REGISTRY_CTE = _apply_sql("customer_registry", "customer_edit", "customer_id", md.CUSTOMER_EDIT_VALUES,
                                 REGISTRY_COLUMNS)

# A price that blocks a save: missing, unreadable or not positive.
_PRICE_BLOCKS_SQL = r"""coalesce(CASE WHEN regexp_matches(list_price, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
                    THEN TRY_CAST(trim(list_price) AS DECIMAL(18,2)) END, 0) <= 0"""
_NAMED_SQL = r"regexp_matches(coalesce(name, ''), '[^\s\pZ\x{85}]')"
_PERSON_TYPE_SQL = r"upper(regexp_replace(person_type, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'))"


def apply_product_edits(spark: SparkSession, root: str) -> DataFrame:
    """The catalog after its edit feed."""
    return _edited_catalog(spark, root)


APPLY_PRODUCT_EDITS_SQL = f"{EDITED_CATALOG_CTE}\nSELECT * FROM edited"


def apply_customer_edits(spark: SparkSession, root: str) -> DataFrame:
    """The registry after its edit feed."""
    return _edited_registry(spark, root)


APPLY_CUSTOMER_EDITS_SQL = f"{EDITED_REGISTRY_CTE}\nSELECT * FROM edited"


def validate_products(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows that would block a product save."""
    return md.validate_products(_raw_catalog(spark, root))


VALIDATE_PRODUCTS_SQL = f"""SELECT product_id, row_pos, name, list_price FROM product_catalog
WHERE {_NAMED_SQL} AND {_PRICE_BLOCKS_SQL}"""


def validate_customers(spark: SparkSession, root: str) -> DataFrame:
    """Registry rows that would block a customer save."""
    return md.validate_customers(_raw_registry(spark, root))


VALIDATE_CUSTOMERS_SQL = f"""SELECT customer_id, row_pos, name, person_type FROM customer_registry
WHERE {_NAMED_SQL} AND coalesce({_PERSON_TYPE_SQL} NOT IN ('PF', 'PJ'), true)"""


def prepare_product_save(spark: SparkSession, root: str) -> DataFrame:
    """The edited catalog cleaned and numbered as a product save stores it."""
    return md.prepare_product_save(_edited_catalog(spark, root))


PREPARE_PRODUCT_SAVE_SQL = rf"""{EDITED_CATALOG_CTE},
kept AS (SELECT * FROM edited WHERE {_NAMED_SQL})
SELECT coalesce(product_id, (SELECT coalesce(max(product_id), 0) FROM kept)
                + row_number() OVER (PARTITION BY product_id IS NULL ORDER BY row_pos)) AS product_id,
       row_pos, name,
       CASE WHEN regexp_matches(list_price, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
            THEN TRY_CAST(trim(list_price) AS DECIMAL(18,2)) END AS list_price,
       coalesce(CASE WHEN regexp_matches(stock, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
                     THEN TRY_CAST(regexp_extract(stock, '([+-]?[0-9]+)', 1) AS BIGINT) END, 0) AS stock,
       TRY_CAST(promo_price AS DECIMAL(18,2)) AS promo_price,
       coalesce(lower(status) <> 'false', true) AS active,
       image, notes, extra_code, category, subcategory, unit, main_supplier, ref_code, brand, min_stock,
       max_stock, promo_flag, promo_start, promo_end, bundle_flag
FROM kept"""


def prepare_customer_save(spark: SparkSession, root: str) -> DataFrame:
    """The edited registry cleaned and numbered as a customer save stores it."""
    return md.prepare_customer_save(_edited_registry(spark, root))


PREPARE_CUSTOMER_SAVE_SQL = f"""{EDITED_REGISTRY_CTE},
kept AS (SELECT * FROM edited WHERE {_NAMED_SQL})
SELECT coalesce(customer_id, (SELECT coalesce(max(customer_id), 0) FROM kept)
                + row_number() OVER (PARTITION BY customer_id IS NULL ORDER BY row_pos)) AS customer_id,
       row_pos, name, balance, notes, birth_date, state_id, {_PERSON_TYPE_SQL} AS person_type, tax_id,
       street, street_number, address_extra, district, city, state, postcode, sex, phone, email,
       extra_info, father_name, mother_name
FROM kept"""


def save_table(store: TableStore, table: str, blocking: DataFrame, prepared: DataFrame) -> int | None:
    """Store ``prepared`` as the next version of ``table`` only when nothing blocks.

    Returns the new version number, or None when the save was rejected and nothing was
    written, so the previous version stays current.
    """
    if not blocking.isEmpty():
        return None
    return store.write(prepared, table)


def save_products(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Apply catalog edits and store the cleaned catalog, or store nothing when any kept
    row has an invalid list price. Returns the blocking rows (empty when saved)."""
    store = TableStore(spark, store_root or work_dir(spark, "catalog-store"))
    edited = checkpointed(_edited_catalog(spark, root))
    blocking = md.validate_products(edited)
    save_table(store, "product_catalog", blocking, md.prepare_product_save(edited))
    return blocking


SAVE_PRODUCTS_SQL = f"""{EDITED_CATALOG_CTE}
SELECT product_id, row_pos, name, list_price FROM edited WHERE {_NAMED_SQL} AND {_PRICE_BLOCKS_SQL}"""


def save_customers(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Apply registry edits and store the cleaned registry, or store nothing when any kept
    row has an invalid person type. Returns the blocking rows (empty when saved)."""
    store = TableStore(spark, store_root or work_dir(spark, "registry-store"))
    edited = checkpointed(_edited_registry(spark, root))
    blocking = md.validate_customers(edited)
    save_table(store, "customer_registry", blocking, md.prepare_customer_save(edited))
    return blocking


SAVE_CUSTOMERS_SQL = f"""{EDITED_REGISTRY_CTE}
SELECT customer_id, row_pos, name, person_type FROM edited
WHERE {_NAMED_SQL} AND coalesce({_PERSON_TYPE_SQL} NOT IN ('PF', 'PJ'), true)"""
