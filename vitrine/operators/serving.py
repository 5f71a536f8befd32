"""Serving carts one after another, each from the stock that earlier carts left.

Any cart that gets a line is sold, so what one product's stock does to a cart never depends on
another product. Each product's requests are therefore served on their own: hash-partitioned by
product, sorted in the order of service, and folded in one streaming pass. Memory does not grow
with a product's requests; a best seller's are still served by one task, as each answer depends
on the one before.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.carts import latest_edits, product_facts, resolved_requests
from vitrine.session import checkpointed


def _serve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Admissions of requests sorted by product, order of service and ``seq``. A cart's requests
    share what was left when its turn came; only its final quantities lower that."""
    product, cart, left, claimed, taken = None, None, 0, 0, 0
    for batch in batches:
        admitted = []
        for row in batch.itertuples(index=False):
            if row.product_id != product:
                product, cart, left, taken = row.product_id, None, row.opening, 0
            if row.cart_id != cart:
                cart, left, claimed, taken = row.cart_id, left - taken, 0, 0
            fits = row.qty <= left - claimed
            if fits:
                claimed += row.qty
                taken += row.final_qty
            admitted.append(fits)
        yield batch[["cart_id", "seq"]].assign(admitted=admitted)


def admit_in_turn(ready: DataFrame, requests: DataFrame, edits: DataFrame, catalog: DataFrame) -> DataFrame:
    """The admitted requests (cart_id, seq, product_id, qty, note, admitted) of ``ready`` carts (cart_id,
    sold_at), served in the order of ``sold_at`` and ``cart_id``.

    A request is admitted when its product is active and its quantity, at least 1, fits what
    earlier carts and the cart's own admitted requests leave of the catalog stock (null is 0).
    Edits come after admission: a cart takes the edited quantities, a cleared one being none.
    """
    eligible = (resolved_requests(requests, catalog).where("qty >= 1").join(ready.select("cart_id", "sold_at"), "cart_id")
                .join(product_facts(catalog).where("_active"), "product_id")
                .join(latest_edits(edits), ["cart_id", "seq"], "left"))
    final = F.when(F.col("_edited"), F.coalesce("_qty", F.lit(0))).otherwise(F.col("qty"))
    rows = checkpointed(eligible.select("product_id", "sold_at", "cart_id", "seq", F.col("qty").cast("bigint").alias("qty"),
                                        final.cast("bigint").alias("final_qty"), F.col("_opening").alias("opening"), "note"))
    decided = (rows.drop("note").repartition("product_id").sortWithinPartitions("product_id", "sold_at", "cart_id", "seq")
               .mapInPandas(_serve, "cart_id bigint, seq int, admitted boolean"))
    return decided.where("admitted").join(rows.select("cart_id", "seq", "product_id", "qty", "note"), ["cart_id", "seq"])
