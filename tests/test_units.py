"""Unit tests on small made-up tables: the shop's rules, one case at a time."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

import rows
from vitrine.operators import carts as cart_ops
from vitrine.operators import catalog as cat_ops
from vitrine.operators import checkout as co
from vitrine.operators import master_data as md
from vitrine.operators.typed import ledger_lines, typed_catalog, typed_registry

T0 = dt.datetime(2026, 12, 1, 10, 0, 0)


def _golden(spark):
    customers = typed_registry(rows.registry(spark, [{"customer_id": 1, "name": "Alpha"},
                                                     {"customer_id": 2, "name": "Beta"}]))
    products = typed_catalog(rows.catalog(spark, [{"product_id": 10, "name": "Mug", "list_price": "45"},
                                                  {"product_id": 11, "name": "Card", "list_price": "7.5"}]))
    lines = ledger_lines(rows.ledger(spark, [
        {"sale_id": 1, "line_no": 1, "customer_id": 1, "theme": "party", "product_id": 10, "qty": 30,
         "unit_price": 45.0, "discount_pct": 10.0},
        {"sale_id": 1, "line_no": 2, "customer_id": 1, "theme": "party", "product_id": 10, "qty": 1,
         "unit_price": 45.0},
        {"sale_id": 2, "line_no": 1, "customer_id": 99, "theme": "gift", "product_id": 11, "qty": 2,
         "unit_price": 7.5},
        {"sale_id": 3, "line_no": 1, "customer_id": 2, "theme": None, "product_id": 11, "qty": 4,
         "unit_price": 7.5, "discount_pct": 12.5},
        {"sale_id": 4, "line_no": 1, "customer_id": 2, "theme": "school", "product_id": 77, "qty": 1,
         "unit_price": 20.0, "discount_pct": 100.0},
    ]))
    return lines, customers, products


def test_status_reading(spark):
    df = typed_catalog(rows.catalog(spark, [{"product_id": i, "name": "x", "status": s}
                                            for i, s in enumerate(["True", "False", None, "no", "FALSE", "True "])]))
    assert [r.active for r in df.orderBy("product_id").collect()] == [True, False, True, True, False, True]


def test_price_and_stock_reading(spark):
    texts = ["12.5", "abc", "1,5", "0", "-3", " 12.0 ", "R$ 10", "5.800000000000001", "0.005", "", None, "1e3"]
    df = typed_catalog(rows.catalog(spark, [{"product_id": i, "name": "x", "list_price": t, "stock": t}
                                            for i, t in enumerate(texts)]))
    got = [(r.list_price, r.stock) for r in df.orderBy("product_id").collect()]
    d = Decimal
    assert got == [(d("12.50"), 12), (None, None), (None, None), (d("0.00"), 0), (d("-3.00"), -3),
                   (d("12.00"), 12), (None, None), (d("5.80"), 5), (d("0.01"), 0), (None, None),
                   (None, None), (None, None)]


def test_validate_products_counts_bad_prices_and_ignores_blank_names(spark):
    raw = rows.catalog(spark, [{"product_id": i, "name": "x", "list_price": p}
                               for i, p in enumerate(["12.5", "abc", "1,5", "0", "-3"])]
                       + [{"product_id": 9, "name": "\t", "list_price": "abc"}])
    assert md.validate_products(raw).count() == 4


def test_inactive_rows_still_block_a_save(spark):
    raw = rows.catalog(spark, [{"product_id": 1, "name": "x", "list_price": "0", "status": "False"}])
    assert md.validate_products(raw).count() == 1


def test_blank_names_are_dropped_on_save_and_kept_names_stay_padded(spark):
    raw = rows.catalog(spark, [{"product_id": None, "name": n, "list_price": "1"}
                               for n in [None, "", "\t", " Mug "]])
    saved = md.prepare_product_save(raw).collect()
    assert [r.name for r in saved] == [" Mug "]


def test_stock_defaults_to_zero_on_save(spark):
    raw = rows.catalog(spark, [{"product_id": i + 1, "name": "x", "list_price": "1", "stock": s}
                               for i, s in enumerate([None, "-1.0", "4.0"])])
    assert [r.stock for r in md.prepare_product_save(raw).orderBy("product_id").collect()] == [0, -1, 4]


def test_person_types_are_cleaned_and_judged(spark):
    raw = rows.registry(spark, [{"customer_id": i + 1, "name": "x", "person_type": t}
                                for i, t in enumerate([" pf ", "Pj", "XX", None, "PF\t", "PJ "])])
    assert md.validate_customers(raw).count() == 2
    saved = md.prepare_customer_save(raw).orderBy("customer_id").collect()
    assert [r.person_type for r in saved] == ["PF", "PJ", "XX", None, "PF", "PJ"]


def test_new_rows_get_consecutive_ids_after_the_highest(spark):
    raw = rows.catalog(spark, [{"product_id": p, "name": "x", "list_price": "1"} for p in [7, None, 3, None]])
    got = [r.product_id for r in md.prepare_product_save(raw).orderBy("row_pos").collect()]
    assert got == [7, 8, 3, 9]
    raw = rows.catalog(spark, [{"product_id": None, "name": "x", "list_price": "1"} for _ in range(2)])
    assert [r.product_id for r in md.prepare_product_save(raw).orderBy("row_pos").collect()] == [1, 2]


def test_new_ids_do_not_depend_on_partitioning(spark):
    raw = rows.catalog(spark, [{"product_id": None if i % 3 else i, "name": "x", "list_price": "1",
                                "row_pos": 1000 - i} for i in range(200)])
    one = {r.row_pos: r.product_id for r in md.prepare_product_save(raw.coalesce(1)).collect()}
    many = {r.row_pos: r.product_id for r in md.prepare_product_save(raw.repartition(7)).collect()}
    assert one == many
    new = sorted(v for k, v in one.items() if (1000 - k) % 3)
    assert new == list(range(198 + 1, 198 + 1 + len(new)))


def test_sale_price_prefers_positive_promotion(spark):
    raw = rows.catalog(spark, [{"product_id": i, "name": "x", "list_price": "25", "promo_price": p}
                               for i, p in enumerate([0.0, None, 20.0, 40.0])])
    got = [r.sale_price for r in cat_ops.effective_prices(typed_catalog(raw)).orderBy("product_id").collect()]
    assert got == [Decimal("25.00"), Decimal("25.00"), Decimal("20.00"), Decimal("40.00")]


def test_customer_name_resolves_to_first_row_in_file_order(spark):
    reg = typed_registry(rows.registry(spark, [{"customer_id": 9, "name": "Ana", "row_pos": 1},
                                               {"customer_id": 2, "name": "Ana", "row_pos": 2}]))
    carts = rows.carts(spark, [{"cart_id": 1, "customer_name": "Ana"}, {"cart_id": 2, "customer_name": "ana"},
                               {"cart_id": 3, "customer_name": None}])
    got = {r.cart_id: r.customer_id for r in cart_ops.resolve_cart_customer(carts, reg).collect()}
    assert got == {1: 9, 2: None, 3: None}


def test_names_are_listed_in_code_point_order(spark):
    raw = rows.catalog(spark, [{"product_id": i, "name": n} for i, n in enumerate(["Água", "bolo", "Vela", "Vela"])])
    got = [(r.name, r.position) for r in cat_ops.active_product_names(typed_catalog(raw)).collect()]
    assert sorted(got, key=lambda x: x[1]) == [("Vela", 1), ("bolo", 2), ("Água", 3)]


def test_quantity_bounds(spark):
    available = spark.createDataFrame([(1, 1, 6), (1, 2, 0), (1, 3, -1)], "cart_id bigint, product_id bigint, "
                                                                          "available bigint")
    got = [r.max_qty for r in cart_ops.quantity_bounds(available).orderBy("product_id").collect()]
    assert got == [6, 1, 1]


def _stock5(spark):
    return typed_catalog(rows.catalog(spark, [{"product_id": 1, "name": "Vela", "list_price": "2", "stock": "5.0"}]))


def test_admission_is_a_fold_not_a_running_sum(spark):
    reqs = rows.requests(spark, [{"cart_id": 1, "seq": s, "product_id": 1, "qty": q}
                                 for s, q in [(1, 3), (2, 4), (3, 2)]])
    got = [r.admitted for r in cart_ops.admit_cart_requests(reqs, _stock5(spark)).orderBy("seq").collect()]
    assert got == [True, False, True]


def test_admission_refuses_unusable_requests(spark):
    catalog = typed_catalog(rows.catalog(spark, [
        {"product_id": 1, "name": "Vela", "list_price": "2", "stock": None},
        {"product_id": 2, "name": "Bolo", "list_price": "2", "stock": "9.0", "status": "False"},
        {"product_id": 3, "name": "Copo", "list_price": "2", "stock": "9.0"}]))
    reqs = rows.requests(spark, [{"cart_id": 1, "seq": 1, "product_id": 1, "qty": 1},
                                 {"cart_id": 1, "seq": 2, "product_id": 2, "qty": 1},
                                 {"cart_id": 1, "seq": 3, "product_name": "Copo", "qty": 0},
                                 {"cart_id": 1, "seq": 4, "product_name": "Copo", "qty": 2},
                                 {"cart_id": 1, "seq": 5, "product_name": "Nada", "qty": 1},
                                 {"cart_id": 1, "seq": 6, "product_id": 3, "qty": None}])
    got = [(r.product_id, r.admitted) for r in cart_ops.admit_cart_requests(reqs, catalog).orderBy("seq").collect()]
    assert got == [(1, False), (2, False), (3, False), (3, True), (None, False), (3, False)]


def test_two_carts_each_see_the_opening_stock_and_stock_goes_negative(spark):
    catalog = _stock5(spark)
    reqs = rows.requests(spark, [{"cart_id": c, "seq": 1, "product_id": 1, "qty": 4} for c in (1, 2)])
    admissions = cart_ops.admit_cart_requests(reqs, catalog)
    assert [r.admitted for r in admissions.collect()] == [True, True]
    lines = cart_ops.price_cart_lines(admissions, catalog)
    reg = typed_registry(rows.registry(spark, [{"customer_id": 1, "name": "Ana"}]))
    carts = rows.carts(spark, [{"cart_id": c, "customer_name": "Ana", "checkout_at": T0} for c in (1, 2)])
    empty = ledger_lines(rows.ledger(spark, []))
    sold = co.checkout_lines(carts, lines, reg, empty)
    assert sorted(r.sale_id for r in sold.collect()) == [1, 2]
    after = co.decrement_stock(catalog, sold).collect()[0]
    assert (after.stock_before, after.sold, after.stock_after) == (5, 8, -3)


def test_cart_edits_take_the_latest_edit_and_keep_the_price(spark):
    catalog = _stock5(spark)
    reqs = rows.requests(spark, [{"cart_id": 1, "seq": 1, "product_id": 1, "qty": 2}])
    lines = cart_ops.price_cart_lines(cart_ops.admit_cart_requests(reqs, catalog), catalog)
    edits = rows.edits(spark, [{"cart_id": 1, "seq": 1, "qty": 3, "discount_pct": 10.0,
                                "edited_at": dt.datetime(2026, 12, 1, 11)},
                               {"cart_id": 1, "seq": 1, "qty": 4, "discount_pct": 50.0,
                                "edited_at": dt.datetime(2026, 12, 1, 12)},
                               {"cart_id": 9, "seq": 1, "qty": 1}])
    got = cart_ops.apply_cart_edits(lines, edits).collect()
    assert len(got) == 1
    assert (got[0].qty, got[0].unit_price, got[0].discount_pct, got[0].total) == \
        (4, Decimal("2.00"), Decimal("50.00"), Decimal("4.000000"))
    cleared = cart_ops.apply_cart_edits(lines, rows.edits(spark, [{"cart_id": 1, "seq": 1, "qty": None}]))
    assert cart_ops.cart_totals(cleared).collect()[0].net_total == Decimal("0")


def test_sale_ids_follow_the_ledger(spark):
    catalog = _stock5(spark)
    reqs = rows.requests(spark, [{"cart_id": c, "seq": 1, "product_id": 1, "qty": 1} for c in (5, 6)])
    lines = cart_ops.price_cart_lines(cart_ops.admit_cart_requests(reqs, catalog), catalog)
    reg = typed_registry(rows.registry(spark, [{"customer_id": 1, "name": "Ana"}]))
    carts = rows.carts(spark, [{"cart_id": 5, "customer_name": "Ana", "checkout_at": T0 + dt.timedelta(seconds=1)},
                               {"cart_id": 6, "customer_name": "Ana", "checkout_at": T0}])
    ledger = ledger_lines(rows.ledger(spark, [{"sale_id": 41, "customer_id": 1, "product_id": 1, "qty": 1,
                                               "unit_price": 1.0}]))
    numbered = co.assign_sale_ids(co.checking_out(carts, lines, reg), ledger)
    assert {r.cart_id: r.sale_id for r in numbered.collect()} == {6: 42, 5: 43}


def test_product_edits_update_delete_and_insert(spark):
    raw = rows.catalog(spark, [{"product_id": 1, "name": "A", "list_price": "1", "notes": "keep"},
                               {"product_id": 2, "name": "B", "list_price": "2"},
                               {"product_id": 1, "name": "A2", "list_price": "1"}])
    feed = spark.createDataFrame([
        (1, " UPDATE ", 1, T0, "A+", "3", None, None, None, None, None),
        (2, "delete", 2, T0, None, None, None, None, None, None, None),
        (3, "insert", None, T0, "C", "4", "1.0", None, None, None, None),
        (4, "remove", 1, T0, None, None, None, None, None, None, None),
    ], "change_seq bigint, op string, product_id bigint, edited_at timestamp_ntz, name string, "
       "list_price string, stock string, category string, unit string, promo_price double, status string")
    got = {r.row_pos: (r.product_id, r.name, r.list_price, r.notes)
           for r in md.apply_product_edits(raw, feed).collect()}
    assert got == {1: (1, "A+", "3", "keep"), 3: (1, "A+", "3", None), 4: (None, "C", "4", None)}


def test_text_ids_read_as_whole_numbers(spark):
    from vitrine.sources.csv_dialect import PRODUCT_HEADERS
    raw = spark.createDataFrame([("7.0", "1", "x")], "product_id string, row_pos string, name string")
    df = raw.select(*raw.columns, *[F.lit(None).cast("string").alias(c) for c in PRODUCT_HEADERS.values()
                                    if c not in raw.columns])
    assert typed_catalog(df).collect()[0].product_id == 7


def test_new_ids_can_start_above_a_floor(spark):
    raw = rows.catalog(spark, [{"product_id": p, "name": "x", "list_price": "1"} for p in [7, None]])
    got = [r.product_id for r in md.prepare_product_save(raw, floor=200).orderBy("row_pos").collect()]
    assert got == [7, 201]
    assert md.save_check(md.validate_products(raw)).collect()[0].ok


def test_appended_sales_keep_duplicates_and_accept_an_empty_ledger(spark):
    line = {"sale_id": 1, "customer_id": 2, "product_id": 3, "qty": 2, "unit_price": 5.0}
    empty = ledger_lines(rows.ledger(spark, []))
    new = ledger_lines(rows.ledger(spark, [line]))
    assert co.append_sales(co.append_sales(empty, new), new).count() == 2


def _fold_by_hand(requests):
    """Admissions decided one request at a time, the way a clerk at the counter would."""
    claimed, out = {}, []
    for cart, product, qty, opening in requests:
        have = claimed.get((cart, product), 0)
        out.append(qty <= opening - have)
        if out[-1]:
            claimed[(cart, product)] = have + qty
    return out


def test_vectorised_fold_equals_the_fold_by_hand_across_batch_edges():
    import random

    import numpy as np

    from vitrine.operators.carts import _fold_batch

    rng = random.Random(7)
    for _ in range(2000):
        requests = [(c, p, rng.randint(1, 6), opening)
                    for c in range(rng.randint(1, 4)) for p in range(rng.randint(1, 3))
                    for opening in [rng.randint(0, 10)] for _ in range(rng.randint(1, 6))]
        cuts = sorted(rng.sample(range(1, len(requests)), min(len(requests) - 1, rng.randint(0, 3))))
        got, carry, prev = [], None, 0
        for cut in cuts + [len(requests)]:
            part = np.array(requests[prev:cut], dtype=np.int64)
            prev = cut
            admitted, carry = _fold_batch(part[:, 0], part[:, 1], part[:, 2], part[:, 3], carry)
            got += [bool(a) for a in admitted]
        assert got == _fold_by_hand(requests)


def test_admission_in_spark_with_tiny_batches(spark):
    import random

    rng = random.Random(11)
    stock = {p: rng.randint(0, 12) for p in range(1, 6)}
    catalog = typed_catalog(rows.catalog(spark, [{"product_id": p, "name": f"p{p}", "list_price": "1",
                                                  "stock": f"{s}.0"} for p, s in stock.items()]))
    reqs = [{"cart_id": c, "seq": s, "product_id": rng.randint(1, 5), "qty": rng.randint(1, 5)}
            for c in range(1, 9) for s in range(1, rng.randint(2, 12))]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = {(r.cart_id, r.seq): r.admitted
               for r in cart_ops.admit_cart_requests(rows.requests(spark, reqs), catalog).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    ordered = sorted(reqs, key=lambda r: (r["cart_id"], r["seq"]))
    expected = _fold_by_hand([(r["cart_id"], r["product_id"], r["qty"], stock[r["product_id"]]) for r in ordered])
    assert [got[(r["cart_id"], r["seq"])] for r in ordered] == expected


def test_time_differences_ignore_the_session_clock_change(spark):
    from vitrine.operators.audit import late_lines
    # Made-up sale across the night the clocks moved forward in Sao Paulo (2018-11-04).
    line = {"sale_id": 1, "customer_id": 2, "product_id": 3, "qty": 1, "unit_price": 1.0,
            "sold_at": "03/11/2018 23:30:00", "written_at": dt.datetime(2018, 11, 5, 1, 30)}
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        late = late_lines(ledger_lines(rows.ledger(spark, [line]))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.delay_hours for r in late] == [26.0]
