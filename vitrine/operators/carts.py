"""Carts: resolving names, admitting add-to-cart requests, pricing and editing cart lines.

A cart's requests are taken in ``seq`` order. A request is admitted when its product is
an active catalog product and its quantity fits the stock the cart has not yet claimed;
admitted requests claim stock, refused ones claim nothing. Other carts never matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.parsing import net_total, percent2
from vitrine.functions.text import theme_key
from vitrine.operators.catalog import first_products, sale_price
from vitrine.session import written_once
from vitrine.operators.typed import first_rows


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Requests with exact repeats dropped: rows equal in (cart_id, seq) are copies."""
    return requests.dropDuplicates(["cart_id", "seq"])


def resolve_cart_customer(carts: DataFrame, registry: DataFrame) -> DataFrame:
    """Each cart's customer id: the first registry row (lowest row_pos) with exactly its name.

    The registry is reduced to one row per name with a partial ``min_by`` before the join.
    """
    by_name = (registry.where(F.col("name").isNotNull())
               .groupBy(F.col("name").alias("customer_name"))
               .agg(F.min_by("customer_id", "row_pos").alias("customer_id")))
    return (carts.select("cart_id", "customer_name")
            .join(by_name, "customer_name", "left")
            .select("cart_id", "customer_name", "customer_id"))


#: A suggested name differs from the given one by at most this many single-character edits.
NEAR_EDITS = 2


def _piece_keys(shifts: range, lengths: range) -> Column:
    """Keys (length, piece number, text) that two names share if they are near each other.

    A name is cut into one piece more than there may be edits, so one piece stays whole and
    moves by no more places than there are edits. Registered names give their own pieces; given
    names give what they hold wherever a piece of a near name could stand.
    """
    n = NEAR_EDITS + 1
    keys = []
    for longer in lengths:
        length = F.length("_key") + longer
        for i in range(n):
            start = F.floor(length * i / n)
            size = F.floor(length * (i + 1) / n) - start
            for shift in shifts:
                at = (start + shift).cast("int")
                keys.append(F.when((length > 0) & (at >= 0), F.concat_ws(
                    ":", length, F.lit(i), F.substring("_key", at + 1, size.cast("int")))))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def suggest_cart_customers(carts: DataFrame, registry: DataFrame) -> DataFrame:
    """For each cart whose customer name matches nobody: the registered customer with the nearest
    name, and its distance in single-character edits.

    Names are compared without regard to case, accents and extra white space. Ties go to the
    first row of the registry; the suggestion is null where no name is within ``NEAR_EDITS``.
    Only names that share a piece are compared, so names are never paired all with all.
    """
    near = range(-NEAR_EDITS, NEAR_EDITS + 1)
    unknown = (resolve_cart_customer(carts, registry).where("customer_name IS NOT NULL AND customer_id IS NULL")
               .select("cart_id", "customer_name", theme_key("customer_name").alias("_key")))
    given = unknown.where("_key IS NOT NULL").select("_key").distinct()
    known = first_rows(registry.select(theme_key("name").alias("_key"), "row_pos", "customer_id", "name"), "_key")
    pairs = (given.select(F.col("_key").alias("_given"), F.explode(_piece_keys(near, near)).alias("_piece"))
             .join(known.select("_key", "row_pos", "customer_id", "name", F.explode(_piece_keys(range(1), range(1))).alias("_piece")),
                   "_piece")
             .withColumn("distance", F.levenshtein("_given", "_key", NEAR_EDITS)).where("distance >= 0"))
    best = pairs.groupBy("_given").agg(F.min_by(F.struct("customer_id", "name", "distance"), F.struct("distance", "row_pos")).alias("_b"))
    return (unknown.join(best, F.col("_key") == F.col("_given"), "left")
            .select("cart_id", "customer_name", "_b.customer_id", F.col("_b.name").alias("suggested_name"), "_b.distance"))


def resolve_product_name(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Requests made by name: the product id of the first active catalog row with that name."""
    by_name = (catalog.where(F.col("active") & F.col("name").isNotNull())
               .groupBy(F.col("name").alias("product_name"))
               .agg(F.min_by("product_id", "row_pos").alias("resolved_id")))
    return (distinct_requests(requests).where(F.col("product_id").isNull())
            .select("cart_id", "seq", "product_name")
            .join(by_name, "product_name", "left")
            .select("cart_id", "seq", "product_name", "resolved_id"))


def product_facts(catalog: DataFrame) -> DataFrame:
    """Per product id, from its first catalog row: whether it is active and its opening stock."""
    return (first_products(catalog, "active", "stock")
            .select("product_id", F.col("active").alias("_active"),
                    F.coalesce("stock", F.lit(0)).cast("bigint").alias("_opening")))


def resolved_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct requests with the product resolved: its id, or the id its name resolves to."""
    by_name = (catalog.where(F.col("active") & F.col("name").isNotNull())
               .groupBy(F.col("name").alias("_rname"))
               .agg(F.min_by("product_id", "row_pos").alias("_resolved")))
    reqs = distinct_requests(requests)
    # Most requests carry an id; only the others are joined on names.
    named = reqs.where("product_id IS NULL")
    found = (named.join(by_name, named.product_name == by_name._rname, "left")
             .withColumn("product_id", F.col("_resolved")).select(*reqs.columns))
    return reqs.where("product_id IS NOT NULL").union(found)


_FOLD_SCHEMA = T.StructType([
    T.StructField("cart_id", T.LongType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("admitted", T.BooleanType()),
])


def _fold_batch(carts: np.ndarray, products: np.ndarray, qty: np.ndarray, opening: np.ndarray,
                carry: tuple | None) -> tuple[np.ndarray, tuple | None]:
    """Admissions of one sorted batch, and the claim carried into the next batch.

    Until a group's first refusal, every request is admitted exactly when the group's running
    total (plus what was claimed before the batch) fits the opening stock: that part is
    vectorised. Only the rows from a group's first refusal on are folded one by one.
    """
    n = len(qty)
    admitted = np.zeros(n, dtype=bool)
    if n == 0:
        return admitted, carry
    starts = np.ones(n, dtype=bool)
    starts[1:] = (carts[1:] != carts[:-1]) | (products[1:] != products[:-1])
    continues = carry is not None and carts[0] == carry[0] and products[0] == carry[1]
    starts[0] = not continues
    # Group number of each row; a group carried over from the last batch is group 0 too.
    group = np.cumsum(starts) - (1 if starts[0] else 0)
    first_row = np.flatnonzero(starts) if starts[0] else np.concatenate(([0], np.flatnonzero(starts)))
    base = np.zeros(len(first_row), dtype=np.int64)
    if continues:
        base[0] = carry[2]
    totals = np.cumsum(qty)
    before_group = np.where(first_row > 0, totals[first_row - 1], 0)
    running = totals - before_group[group] + base[group]
    fits = running <= opening
    # The first refusal of each group; rows after it depend on what was refused.
    first_bad = np.full(len(first_row), n, dtype=np.int64)
    bad_rows = np.flatnonzero(~fits)
    if len(bad_rows):
        np.minimum.at(first_bad, group[bad_rows], bad_rows)
    clean = np.arange(n) < first_bad[group]
    admitted[clean] = True
    claimed_clean = running  # claim after each clean row
    tail = np.flatnonzero(~clean)
    claim = {}
    for i in tail:
        g = group[i]
        if g not in claim:
            start = first_bad[g]
            claim[g] = claimed_clean[start - 1] if start > first_row[g] else base[g]
        if qty[i] <= opening[i] - claim[g]:
            admitted[i] = True
            claim[g] += qty[i]
    last = group[-1]
    if last in claim:
        end_claim = claim[last]
    else:
        end_claim = running[-1]
    return admitted, (carts[-1], products[-1], int(end_claim))


def _fold_admissions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold sorted requests of each (cart_id, product_id) group; the claim spans batches."""
    carry = None
    for batch in batches:
        carts = batch["cart_id"].to_numpy()
        admitted, carry = _fold_batch(carts, batch["product_id"].to_numpy(),
                                      batch["qty"].to_numpy(dtype=np.int64),
                                      batch["_opening"].to_numpy(dtype=np.int64), carry)
        yield pd.DataFrame({"cart_id": carts, "seq": batch["seq"].to_numpy(), "admitted": admitted})


def admit_cart_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Decide request by request, in ``seq`` order within each cart, which are admitted. Returns
    cart_id, seq, product_id (resolved), qty, admitted and the request's note.

    Requests that cannot be admitted on their own (unknown or inactive product, null or
    non-positive quantity) are settled with plain expressions. The rest are hash-partitioned
    on (cart_id, product_id), sorted, and folded in one streaming pass over Arrow batches
    (:func:`_fold_batch`): each task carries one running claim across batches, so memory
    does not grow with the size of a cart, and only the rows after a group's first refusal
    are decided one at a time.
    """
    # Read twice below, so stored once; the notes come along for the cart lines.
    reqs = written_once(resolved_requests(requests, catalog).join(product_facts(catalog), "product_id", "left"))
    eligible = (F.col("product_id").isNotNull() & F.coalesce(F.col("_active"), F.lit(False))
                & F.col("qty").isNotNull() & (F.col("qty") >= 1))
    candidates = (reqs.where(eligible)
                  .select("cart_id", "product_id", "seq", F.col("qty").cast("bigint").alias("qty"), "_opening")
                  .repartition("cart_id", "product_id")
                  .sortWithinPartitions("cart_id", "product_id", "seq"))
    decided = candidates.mapInPandas(_fold_admissions, _FOLD_SCHEMA)
    return (reqs.join(decided, ["cart_id", "seq"], "left")
            .select("cart_id", "seq", "product_id", F.col("qty").cast("bigint").alias("qty"),
                    F.coalesce("admitted", F.lit(False)).alias("admitted"), "note"))


def reserved_quantity(admissions: DataFrame) -> DataFrame:
    """Quantity of each requested product that each cart's admitted requests hold (0 if none)."""
    return (admissions.where(F.col("product_id").isNotNull())
            .groupBy("cart_id", "product_id")
            .agg(F.coalesce(F.sum(F.when(F.col("admitted"), F.col("qty"))), F.lit(0)).cast("bigint")
                 .alias("reserved")))


def available_stock(admissions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per (cart, requested product): opening stock minus what the cart's admitted requests hold."""
    facts = product_facts(catalog)
    pairs = reserved_quantity(admissions)
    return (pairs.join(facts, "product_id", "left")
            .select("cart_id", "product_id",
                    F.coalesce("_opening", F.lit(0)).cast("bigint").alias("opening"), "reserved")
            .withColumn("available", (F.col("opening") - F.col("reserved")).cast("bigint")))


def quantity_bounds(available: DataFrame) -> DataFrame:
    """Orderable range per (cart, product): 1 to the available stock, or 1 to 1 when none."""
    return available.select("cart_id", "product_id", F.lit(1).cast("bigint").alias("min_qty"),
                            F.when(F.col("available") > 0, F.col("available")).otherwise(1)
                            .cast("bigint").alias("max_qty"))


LINE_COLUMNS = ("cart_id", "seq", "product_id", "product_name", "qty", "unit_price",
                "discount_pct", "total", "note")


def price_cart_lines(admissions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Admitted requests as priced cart lines: price frozen from the product's first catalog
    row, no discount, total = qty x price."""
    admitted = admissions.where(F.col("admitted")).select("cart_id", "seq", "product_id", "qty", "note")
    products = (first_products(catalog, "name", "list_price", "promo_price")
                .select("product_id", F.col("name").alias("product_name"), sale_price().alias("unit_price")))
    return (admitted.join(products, "product_id", "left")
            .select("cart_id", "seq", "product_id", "product_name",
                    F.col("qty").cast("int").alias("qty"), "unit_price",
                    F.lit(0).cast("decimal(5,2)").alias("discount_pct"),
                    net_total("qty", "unit_price", F.lit(0).cast("decimal(5,2)")).alias("total"),
                    "note"))


def latest_edits(edits: DataFrame) -> DataFrame:
    """The edit that counts for each line: latest edited_at, then the highest
    (qty, discount_pct, note) with nulls first."""
    ranked = F.struct(F.col("edited_at"), F.col("qty"), F.col("discount_pct"), F.col("note"))
    return (edits.groupBy("cart_id", "seq")
            .agg(F.max(ranked).alias("_e"))
            .select("cart_id", "seq", F.col("_e.qty").alias("_qty"),
                    F.col("_e.discount_pct").alias("_discount"), F.col("_e.note").alias("_note"),
                    F.lit(True).alias("_edited")))


def apply_cart_edits(lines: DataFrame, edits: DataFrame) -> DataFrame:
    """Overwrite quantity, discount and note of edited lines; price, product and name stay.
    Edits of no line are ignored and never add lines."""
    edited = lines.join(latest_edits(edits), ["cart_id", "seq"], "left")
    matched = F.coalesce(F.col("_edited"), F.lit(False))
    qty = F.when(matched, F.col("_qty").cast("int")).otherwise(F.col("qty"))
    discount = F.when(matched, percent2(F.col("_discount"))).otherwise(F.col("discount_pct"))
    note = F.when(matched, F.col("_note")).otherwise(F.col("note"))
    return (edited.select("cart_id", "seq", "product_id", "product_name", qty.alias("qty"),
                          "unit_price", discount.cast("decimal(5,2)").alias("discount_pct"), note.alias("note"))
            .withColumn("total", net_total("qty", "unit_price", "discount_pct"))
            .select(*LINE_COLUMNS))


def cart_totals(lines: DataFrame) -> DataFrame:
    """Net amount due per cart, null line totals skipped, exact."""
    return (lines.groupBy("cart_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(38,6)").alias("net_total")))


def cart_lines(requests: DataFrame, edits: DataFrame, catalog: DataFrame) -> DataFrame:
    """The cart lines after admission, pricing and edits."""
    return apply_cart_edits(price_cart_lines(admit_cart_requests(requests, catalog), catalog), edits)


#: Lines of one cart are numbered in stretches of so many values of their order.
STRETCH = 1 << 16


def line_numbers(lines: DataFrame, key: str = "cart_id", order: str = "seq") -> DataFrame:
    """``line_no``: the rank of ``order``, a whole number, within each cart (or other ``key``, null
    being one too).

    Lines are numbered within stretches of their cart, after one shuffle, and raised by the number
    of lines in the cart's earlier stretches. So even a cart with a large share of all lines is
    spread over many tasks. Few carts have more than one stretch. ``lines`` is read twice.
    """
    place = ["_key", "_none", "_stretch"]
    blank = F.lit(0).cast(lines.schema[key].dataType)
    placed = lines.withColumns({"_key": F.coalesce(F.col(key), blank), "_none": F.col(key).isNull(),
                                "_stretch": F.coalesce(F.floor(F.col(order) / STRETCH), F.lit(-1 << 62))})
    earlier = Window.partitionBy("_key", "_none").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    raised = (placed.groupBy(*place).agg(F.count(F.lit(1)).alias("_n"))
              .select(*place, F.sum("_n").over(earlier).alias("_before")).where(F.col("_before").isNotNull()))
    return (placed.withColumn("_rank", F.row_number().over(Window.partitionBy(*place).orderBy(order)))
            .join(raised, place, "left")
            .withColumn("line_no", (F.col("_rank") + F.coalesce("_before", F.lit(0))).cast("int"))
            .drop(*place, "_rank", "_before"))
