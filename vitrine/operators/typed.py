"""Typing of the raw tables: the working catalog, registry and deduplicated ledger.

These are the shared first steps of nearly every job. They are pure projections, except
:func:`ledger_lines`, which drops replayed copies with one shuffle on the line key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.parsing import (active_flag, money2, money6, percent2, read_price,
                                       read_whole, sale_time, whole_id)
from vitrine.sources.raw import REGISTRY_COLUMNS

# Pass-through text columns of the catalog, kept unchanged by typing.
CATALOG_PASS_THROUGH = ("image", "notes", "extra_code", "category", "subcategory", "unit",
                        "main_supplier", "ref_code", "brand", "min_stock", "max_stock",
                        "promo_flag", "promo_start", "promo_end", "bundle_flag")

TYPED_CATALOG_COLUMNS = ("product_id", "row_pos", "name", "list_price", "stock", "promo_price",
                         "active") + CATALOG_PASS_THROUGH


def _id(raw: DataFrame, c: str):
    """Identifier columns as bigint; text ids (from CSV files) such as '7.0' read as 7."""
    if raw.schema[c].dataType.simpleString() == "string":
        return whole_id(c).alias(c)
    return F.col(c).cast("bigint").alias(c)


def typed_catalog(raw: DataFrame) -> DataFrame:
    """Type the raw catalog: prices to ``decimal(18,2)``, stock to a whole number, status to
    ``active``. One row per input row; identifiers, names and pass-through text unchanged.
    """
    return raw.select(
        _id(raw, "product_id"),
        _id(raw, "row_pos"),
        F.col("name"),
        read_price("list_price").alias("list_price"),
        read_whole("stock").alias("stock"),
        money2("promo_price").alias("promo_price"),
        active_flag("status").alias("active"),
        *[F.col(c).cast("string").alias(c) for c in CATALOG_PASS_THROUGH],
    )


def typed_registry(raw: DataFrame) -> DataFrame:
    """The registry with explicit types: ids as bigint, every other column as text, unchanged."""
    return raw.select(
        _id(raw, "customer_id"),
        _id(raw, "row_pos"),
        *[F.col(c).cast("string").alias(c) for c in REGISTRY_COLUMNS[2:]],
    )


def type_ledger(raw: DataFrame) -> DataFrame:
    """Type ledger rows: sale time parsed, money rounded to exact decimals, text unchanged."""
    return raw.select(
        _id(raw, "sale_id"),
        F.col("line_no").cast("int").alias("line_no"),
        sale_time("sold_at").alias("sold_at"),
        _id(raw, "customer_id"),
        F.col("theme"),
        _id(raw, "product_id"),
        F.col("qty").cast("int").alias("qty"),
        money2("unit_price").alias("unit_price"),
        percent2("discount_pct").alias("discount_pct"),
        money6("total").alias("total"),
        F.col("note"),
        F.col("batch_id").cast("bigint").alias("batch_id"),
        F.col("written_at").cast("timestamp_ntz").alias("written_at"),
    )


#: So many line numbers of one sale stay together.
STRETCH = 1 << 10


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One raw row per (sale_id, line_no). Replayed copies are identical rows, so any
    copy stands.

    Rows are hash-partitioned on the sale and a stretch of its line numbers, so one large sale
    cannot pile up in a single task, while the lines of any other sale stay together: sums per
    sale then shuffle one row per sale, and like rows next to each other take less space. Copies
    are dropped after the shuffle. They are rare, so a map-side aggregate would cost more than it
    saves; without it the per-row typing that follows also runs after the shuffle, spread over
    all partitions.

    The number of partitions is given, so adaptive execution does not merge them into a few
    large ones: a task holds the keys of its whole partition in memory.
    """
    n = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    placed = raw.withColumn("_stretch", F.floor(F.col("line_no") / STRETCH))
    return placed.repartition(n, "sale_id", "_stretch").dropDuplicates(["sale_id", "_stretch", "line_no"]).drop("_stretch")


def ledger_lines(raw: DataFrame) -> DataFrame:
    """The typed ledger with replayed copies dropped: one row per (sale_id, line_no)."""
    return type_ledger(distinct_lines(raw))


def first_rows(df: DataFrame, key: str, order: str = "row_pos") -> DataFrame:
    """The row with the lowest ``order`` value for each non-null ``key`` ("first in file").

    ``min_by`` is a partial aggregate: each map task keeps one candidate per key before the
    shuffle, so even a key held by a large share of the rows costs one row per task.
    """
    others = [c for c in df.columns if c != key]
    picked = (df.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.min_by(F.struct(*others), F.col(order)).alias("_first")))
    return picked.select(key, *[F.col("_first")[c].alias(c) for c in others]).select(*df.columns)
