"""Maintenance of the catalog and registry: edit feeds, validation and save preparation.

Edits arrive as a feed of changes (insert, update, delete). For each id only the last
update or delete counts; inserts become new rows at the end of the file. A save drops
unnamed rows, cleans the values, numbers new rows and is rejected as a whole when any
kept row breaks the save rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.parsing import clean_person_type, is_named, read_price, strip_space
from vitrine.operators.numbering import consecutive_ids
from vitrine.operators.typed import TYPED_CATALOG_COLUMNS, typed_catalog
from vitrine.sources.raw import CATALOG_COLUMNS, REGISTRY_COLUMNS

# Columns an edit of each dimension carries.
PRODUCT_EDIT_VALUES = ("name", "list_price", "stock", "category", "unit", "promo_price", "status")
CUSTOMER_EDIT_VALUES = ("name", "person_type", "sex", "tax_id", "phone", "city", "state")

_OPS = ("insert", "update", "delete")


def normalized_changes(changes: DataFrame) -> DataFrame:
    """Changes with ``op`` trimmed and lower-cased; unknown operations are dropped."""
    return (changes.withColumn("op", F.lower(strip_space("op")))
            .where(F.col("op").isin(*_OPS)))


def apply_changes(dim: DataFrame, changes: DataFrame, key: str, values: tuple[str, ...],
                  columns: tuple[str, ...]) -> DataFrame:
    """Merge an edit feed into a dimension.

    * update: every row with the id takes the change's values, nulls included, and keeps
      ``row_pos`` and its other columns; ids without rows are ignored.
    * delete: every row with the id is removed.
    * insert: a new row with a null id, the change's values, other columns null and
      ``row_pos`` after the dimension's highest, in ``change_seq`` order.

    The last change per id is a partial ``max_by`` aggregate; new row positions are
    numbered with range partitioning, not a single-partition window.
    """
    feed = normalized_changes(changes)
    last = (feed.where(F.col(key).isNotNull() & F.col("op").isin("update", "delete"))
            .groupBy(key)
            .agg(F.max_by(F.struct("op", *values), "change_seq").alias("_c")))
    merged = (dim.join(last, key, "left")
              .where(F.coalesce(F.col("_c.op"), F.lit("")) != "delete"))
    updated = F.coalesce(F.col("_c.op"), F.lit("")) == "update"
    kept = merged.select(*[
        (F.when(updated, F.col(f"_c.{c}").cast(dim.schema[c].dataType)).otherwise(F.col(c)).alias(c)
         if c in values else F.col(c))
        for c in columns])
    last_pos = dim.select(F.coalesce(F.max("row_pos"), F.lit(0)).cast("bigint")).scalar()
    inserts = consecutive_ids(feed.where(F.col("op") == "insert"), [F.col("change_seq").asc()], last_pos,
                              "row_pos")
    new_rows = inserts.select(*[
        F.col("row_pos") if c == "row_pos"
        else F.col(c).cast(dim.schema[c].dataType).alias(c) if c in values
        else F.lit(None).cast(dim.schema[c].dataType).alias(c)
        for c in columns])
    return kept.unionByName(new_rows)


def apply_product_edits(catalog: DataFrame, edits: DataFrame) -> DataFrame:
    """The raw catalog after its edit feed, in the raw catalog's columns and types."""
    return apply_changes(catalog.select(*CATALOG_COLUMNS), edits, "product_id", PRODUCT_EDIT_VALUES,
                         CATALOG_COLUMNS)


def apply_customer_edits(registry: DataFrame, edits: DataFrame) -> DataFrame:
    """The registry after its edit feed, in the registry's columns."""
    return apply_changes(registry.select(*REGISTRY_COLUMNS), edits, "customer_id", CUSTOMER_EDIT_VALUES,
                         REGISTRY_COLUMNS)


def _price_blocks(list_price: Column) -> Column:
    price = read_price(list_price)
    return price.isNull() | (price <= 0)


def _type_blocks(person_type: Column) -> Column:
    return ~F.coalesce(clean_person_type(person_type).isin("PF", "PJ"), F.lit(False))


def validate_products(catalog: DataFrame) -> DataFrame:
    """Named catalog rows, active or not, whose list price is missing, unreadable or not
    positive. A product save is allowed exactly when this is empty."""
    return (catalog.where(is_named("name") & _price_blocks(F.col("list_price")))
            .select("product_id", "row_pos", "name", "list_price"))


def validate_customers(registry: DataFrame) -> DataFrame:
    """Named registry rows whose cleaned person type is not PF or PJ (null included)."""
    return (registry.where(is_named("name") & _type_blocks(F.col("person_type")))
            .select("customer_id", "row_pos", "name", "person_type"))


def save_check(blocking: DataFrame) -> DataFrame:
    """One row (ok, n_invalid): whether a save with these blocking rows may go ahead."""
    return blocking.agg(F.count(F.lit(1)).alias("n_invalid")).select(
        (F.col("n_invalid") == 0).alias("ok"), "n_invalid")


def _number_new_rows(kept: DataFrame, key: str, floor: int = 0) -> DataFrame:
    """Give rows without an id the next ids after the highest kept id (or after ``floor``
    when that is higher, so ids of deleted rows are not handed out again), by ``row_pos``."""
    start = kept.select(F.greatest(F.coalesce(F.max(key), F.lit(0)), F.lit(floor)).cast("bigint")).scalar()
    fresh = consecutive_ids(kept.where(F.col(key).isNull()).drop(key), [F.col("row_pos").asc()], start, key)
    return kept.where(F.col(key).isNotNull()).unionByName(fresh.select(*kept.columns))


def prepare_product_save(edited: DataFrame, floor: int = 0) -> DataFrame:
    """The catalog as a product save stores it: named rows, typed, null stock as 0, new ids."""
    typed = typed_catalog(edited.where(is_named("name")))
    typed = typed.withColumn("stock", F.coalesce("stock", F.lit(0)).cast("bigint"))
    return _number_new_rows(typed, "product_id", floor).select(*TYPED_CATALOG_COLUMNS)


def prepare_customer_save(edited: DataFrame, floor: int = 0) -> DataFrame:
    """The registry as a customer save stores it: named rows, clean person types, new ids."""
    kept = (edited.where(is_named("name"))
            .withColumn("person_type", clean_person_type("person_type")))
    return _number_new_rows(kept, "customer_id", floor).select(*REGISTRY_COLUMNS)
