"""Merging tills that sold from copies of one store."""

from __future__ import annotations

from pyspark.sql import functions as F

from vitrine.plans import inputs
from vitrine.plans.checkout import merge_tills, open_store


def test_merged_tills_sell_what_one_checkout_sells(spark, small_root):
    rest = inputs.cart_requests(spark, small_root), inputs.cart_edits(spark, small_root), inputs.registry(spark, small_root)
    carts = inputs.carts(spark, small_root)
    whole = open_store(spark, small_root)
    whole.run(carts, *rest)
    tills = {k: open_store(spark, small_root) for k in (0, 1)}
    for k, till in tills.items():
        till.run(carts.where(F.pmod("cart_id", F.lit(2)) == k), *rest)
    store = open_store(spark, small_root)
    merged = merge_tills(store, {1: tills[1], 0: tills[0]})
    key = ["cart_id", "line_no"]
    sold = lambda s: sorted(map(str, s.new_lines().select(*key, "sold_at", "customer_id", "product_id", "qty", "total", "note").collect()))
    stock = lambda s: sorted(s.catalog().select("row_pos", "stock").collect())
    assert sold(store) == sold(whole) and stock(store) == stock(whole)
    # Sale ids go on from the ledger's highest, by time, till and the till's own id.
    sales = merged.select("sale_id", "sold_at", "till").distinct().orderBy("sale_id").collect()
    start = store.base_ledger.agg(F.max("sale_id")).first()[0]
    assert [r.sale_id for r in sales] == list(range(start + 1, start + 1 + len(sales))) and {r.till for r in sales} == {0, 1}
    assert [(r.sold_at, r.till) for r in sales] == sorted((r.sold_at, r.till) for r in sales)
    # A till that is merged again changes nothing.
    assert merge_tills(store, {0: tills[0]}) is None
    assert sold(store) == sold(whole) and stock(store) == stock(whole)
