"""Carts served one after another, against a plain loop over made-up carts."""

from __future__ import annotations

import datetime as dt
import random

import rows
from vitrine.operators.typed import typed_catalog, typed_registry
from vitrine.plans.checkout import CheckoutStore

COLUMNS = ["sale_id", "line_no", "sold_at", "product_id", "qty", "batch_id"]


def _shop(rng):
    """Made-up carts over few products with little stock, so that most compete for it."""
    stock = {p: rng.choice([None, -2, 0, 3, 8, 20]) for p in range(1, 9)}
    carts, requests, edits = [], [], []
    for c in range(1, 60):
        minute = rng.randrange(40)
        carts.append({"cart_id": c, "customer_name": rng.choice(["Ana", "Ana", "Ana", "nobody"]), "batch_id": c % 3,
                      "checkout_at": rng.choice([dt.datetime(2026, 12, 1, 12, minute, 1, rng.randrange(10 ** 6))] * 6 + [None])})
        for seq in range(1, rng.randrange(2, 7)):
            requests.append({"cart_id": c, "seq": seq, "product_id": rng.randrange(1, 11), "qty": rng.choice([1, 1, 2, 3, 5, 0, None])})
            if rng.random() < 0.25:
                edits.append({"cart_id": c, "seq": seq, "qty": rng.choice([None, 0, 1, 4]), "discount_pct": 0.0})
    return stock, carts, requests, edits


def _expected(stock, carts, requests, edits):
    left, final, sales = {p: s or 0 for p, s in stock.items()}, {(e["cart_id"], e["seq"]): e["qty"] for e in edits}, []
    ready = [c for c in carts if c["checkout_at"] and c["customer_name"] == "Ana"]
    for cart in sorted(ready, key=lambda c: (c["checkout_at"].replace(microsecond=0), c["cart_id"])):
        claimed, lines = {}, []
        for r in (r for r in requests if r["cart_id"] == cart["cart_id"]):
            p, qty = r["product_id"], r["qty"]
            if p in left and p != 8 and qty and qty <= left[p] - claimed.get(p, 0):
                claimed[p] = claimed.get(p, 0) + qty
                lines.append((p, final.get((cart["cart_id"], r["seq"]), qty)))
        for p, qty in lines:
            left[p] -= qty or 0
        if lines:
            sales.append([(cart["checkout_at"].replace(microsecond=0), p, qty, cart["batch_id"]) for p, qty in lines])
    return [(100 + i, n, at, p, qty, batch) for i, lines in enumerate(sales, 1) for n, (at, p, qty, batch) in enumerate(lines, 1)], left


def test_several_runs_equal_one_run_and_a_plain_loop(spark, tmp_path):
    stock, carts, requests, edits = _shop(random.Random(6))
    catalog = typed_catalog(rows.catalog(spark, [
        {"product_id": p, "name": f"p{p}", "list_price": "2.00", "stock": None if s is None else str(s), "status": "False" if p == 8 else "True"}
        for p, s in stock.items()]))
    registry = typed_registry(rows.registry(spark, [{"customer_id": 1, "name": "Ana"}]))
    sold = spark.createDataFrame([(100,)], "sale_id bigint")
    expected, left = _expected(stock, carts, requests, edits)
    for name, cuts in (("once", [60]), ("often", [10, 10, 25, 60])):
        store = CheckoutStore(spark, f"{tmp_path}/{name}", catalog, sold, base_registry=registry)
        for minute in cuts:
            seen = [c if c["checkout_at"] and c["checkout_at"].minute < minute else {**c, "checkout_at": None} for c in carts]
            store.run(rows.carts(spark, seen), rows.requests(spark, requests), rows.edits(spark, edits), registry, in_turn=True)
        assert sorted(tuple(r) for r in store.new_lines().select(COLUMNS).collect()) == expected
        assert {r.product_id: r.stock for r in store.catalog().collect()} == {p: None if stock[p] is None else s for p, s in left.items()}
