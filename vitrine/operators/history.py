"""Price history: one validity interval per list-price change of each product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.parsing import read_price
from vitrine.operators.master_data import normalized_changes
from vitrine.operators.numbering import shifted
from vitrine.operators.typed import first_rows


def product_price_history(catalog: DataFrame, edits: DataFrame) -> DataFrame:
    """Intervals of each catalog product's list price.

    The first interval holds the first catalog row's price, open since forever. Changes are
    taken in (edited_at, change_seq) order: an update whose price reads as a number different
    from the price before it starts a new interval; a delete ends the last interval and
    every later change of the product is ignored. Since the current price is always that of
    the latest readable update, "different from the current price" is a comparison with the
    previous event's price. Previous and next events come from global positions
    (:func:`numbering.shifted`), so a product with a large share of all edits is spread
    over many tasks.
    """
    first = first_rows(catalog.select("product_id", "row_pos", "list_price"), "product_id") \
        .select("product_id", "list_price")
    feed = (normalized_changes(edits).join(first.select("product_id"), "product_id", "left_semi")
            .select("product_id", "op", "edited_at", "change_seq", read_price("list_price").alias("price")))
    first_delete = (feed.where(F.col("op") == "delete").groupBy("product_id")
                    .agg(F.min(F.struct("edited_at", "change_seq")).alias("_del")))
    live = (feed.join(first_delete, "product_id", "left")
            .where(F.col("_del").isNull() | (F.struct("edited_at", "change_seq") <= F.col("_del"))))
    updates = live.where((F.col("op") == "update") & F.col("price").isNotNull())
    events = (first.select("product_id", F.col("list_price").alias("price"),
                           F.lit(None).cast("timestamp_ntz").alias("edited_at"),
                           F.lit(None).cast("bigint").alias("change_seq"))
              .unionByName(updates.select("product_id", "price", F.col("edited_at").cast("timestamp_ntz"),
                                          "change_seq")))
    # The opening price sorts first: its null edited_at comes before every change.
    order = [F.col("edited_at").asc_nulls_first(), F.col("change_seq").asc_nulls_first()]
    marked = events.withColumn("present", F.lit(True))
    with_prev = shifted(marked, "product_id", order, ["price", "present"], -1, "_prev_")
    starts = (with_prev.where(F.col("_prev_present").isNull() | ~F.col("price").eqNullSafe(F.col("_prev_price")))
              .select("product_id", "price", "edited_at", "change_seq"))
    with_next = shifted(starts, "product_id", order, ["edited_at"], 1, "_next_")
    ends = first_delete.select("product_id", F.col("_del.edited_at").cast("timestamp_ntz").alias("_deleted"))
    return (with_next.join(ends, "product_id", "left")
            .withColumn("valid_to", F.coalesce(F.col("_next_edited_at"), F.col("_deleted")))
            .select("product_id", F.col("price").cast("decimal(18,2)").alias("list_price"),
                    F.col("edited_at").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))
