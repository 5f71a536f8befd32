"""The shop's own files, and a day of saves, sales and reports on one store."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

import rows
from compare import assert_same
from vitrine.operators.carts import suggest_cart_customers
from vitrine.plans import carts, shop_day, shop_files
from vitrine.plans.checkout import open_store
from vitrine.sources.raw import RAW_TABLES

SALES_HEADER = "Cod.Venda;Data;Cod_Cliente;Tema;Cod_Produto;Qtd;Vlr_Unitario_Produto;Desconto_Item;Total;Observacoes\n"


def test_files_in_parts_keep_their_order_and_may_lack_columns(spark, tmp_path):
    # All rows are made up. The second part is the larger one, which Spark reads first.
    for name, header, parts in (
            ("products", "Cod_Produto;Nome;Preço\n", ["7;vela;2.5\n3;balão;1\n", "5;" + "fita " * 50 + ";3\n1;NA;4\n"]),
            ("customers", "Cod_Cliente;Nome\n", ["9;Ana\n", "2;" + "Bia " * 50 + "\n"]),
            ("sales", SALES_HEADER, ["1;01/02/2026 09:30:00;9;;7;1;2.5;0.0;2.5;\" \"\n2;01/02/2026 09:31:00;9;festa;3;2;1;0;2;NA\n",
                                     "1;01/02/2026 09:30:00;9;\"\";3;3.0;1;0;3;\"a;\n\"\"b\"\"" + "x" * 300 + "\"\n"])):
        (tmp_path / name).mkdir()
        for i, part in enumerate(parts):
            (tmp_path / name / f"{i}.csv").write_text(header + part, encoding="utf-8")
    store = shop_files.load_shop_files(spark, *(str(tmp_path / n) for n in ("products", "customers", "sales")), str(tmp_path / "store"))
    products = store.read("product_catalog").orderBy("row_pos").collect()
    assert [(p.row_pos, p.product_id, p.stock, p.active) for p in products] == [
        (1, 7, None, True), (2, 3, None, True), (3, 5, None, True), (4, 1, None, True)]
    assert products[3].name == "NA"
    assert [c.customer_id for c in store.read("customer_registry").orderBy("row_pos").collect()] == [9, 2]
    lines = store.read("sale_ledger").orderBy("sale_id", "line_no").collect()
    assert [(x.sale_id, x.line_no, x.product_id, x.qty, x.theme) for x in lines] == [
        (1, 1, 7, 1, None), (1, 2, 3, 3, None), (2, 1, 3, 2, "festa")]
    assert lines[0].note == " " and lines[1].note.startswith('a;\n"b"x') and lines[2].note == "NA"


@pytest.fixture
def shop(spark, small_root, tmp_path):
    """A made-up shop with one product, one edit of its price and one new customer."""
    tables = {name: spark.read.parquet(f"{small_root}/{name}.parquet").limit(0) for name in RAW_TABLES}
    feed = lambda name, rows_: spark.createDataFrame(
        [tuple(r.get(c) for c in tables[name].columns) for r in rows_], tables[name].schema)
    tables |= {
        "product_catalog": rows.catalog(spark, [{"product_id": 1, "name": "vela", "list_price": "2.00", "stock": "5"}]),
        "customer_registry": rows.registry(spark, [{"customer_id": 1, "name": "Ana"}]),
        "sale_ledger": rows.ledger(spark, [{"sale_id": 4, "customer_id": 1, "product_id": 1, "qty": 1, "unit_price": 2.0, "theme": "festa"}]),
        "product_edit": feed("product_edit", [{"change_seq": 1, "op": "update", "product_id": 1, "name": "vela", "list_price": "3.50",
                                               "stock": "5", "promo_price": 0.0, "status": "True"}]),
        "customer_edit": feed("customer_edit", [{"change_seq": 1, "op": "insert", "name": "Bia", "person_type": "PF"}]),
        "cart_header": rows.carts(spark, [{"cart_id": 1, "customer_name": "Bia", "theme": "natal", "checkout_at": dt.datetime(2026, 12, 1, 12)}]),
        "cart_request": rows.requests(spark, [{"cart_id": 1, "seq": 1, "product_id": 1, "qty": 2}]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/raw/{name}.parquet")
    return f"{tmp_path}/raw"


def test_a_saved_price_is_sold_and_reported_once(spark, shop, tmp_path):
    for _ in range(2):
        history = shop_day.run_shop_day(spark, shop, f"{tmp_path}/store").orderBy("position").collect()
        assert [(r.sale_id, r.customer_name, r.amount) for r in history] == [(5, "Bia", Decimal(7)), (4, "Ana", Decimal(2))]
        assert [r.stock for r in open_store(spark, shop, f"{tmp_path}/store").catalog().collect()] == [3]


def test_suggested_names(spark, small_root, duck_small):
    registry = rows.registry(spark, [{"customer_id": 5, "name": "Cliente  Balcão"}, {"customer_id": 6, "name": "Jo"}, {"customer_id": 7, "name": "  "},
                                     {"customer_id": 8, "name": "cliente balcao"}])
    # Made-up names: same but for accents, two edits away at the start, short, too far, blank.
    given = ["cliente balcao ", "lente balcão", "J", "cliente", " ", None]
    found = suggest_cart_customers(rows.carts(spark, [{"cart_id": i, "customer_name": n} for i, n in enumerate(given)]), registry)
    assert [(r.cart_id, r.customer_id, r.distance) for r in found.orderBy("cart_id").collect()] == [
        (0, 5, 0), (1, 5, 2), (2, 6, 1), (3, None, None), (4, None, None)]
    assert_same(carts.suggest_cart_customers(spark, small_root), duck_small, carts.SUGGEST_CART_CUSTOMERS_SQL)
