"""Customer accounts and monthly closings on small tables. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from rows import ledger, registry
from vitrine.operators import bookkeeping
from vitrine.operators.typed import ledger_lines, typed_registry
from vitrine.plans.bookkeeping import CLOSED_MONTHS, close_books
from vitrine.sources.store import TableStore


def _sale(sale_id, customer_id, day, total, **more):
    return {"sale_id": sale_id, "customer_id": customer_id, "sold_at": f"{day:02d}/02/2026 10:00:00", "qty": 1, "unit_price": total,
            "total": total, "product_id": 1, **more}


def test_credit_pays_the_oldest_debts_first(spark):
    lines = ledger_lines(ledger(spark, [
        _sale(1, 7, 3, 10.0), _sale(2, 7, 1, 10.0), _sale(3, 7, 2, 5.0), _sale(3, 7, 2, 5.0), _sale(4, 7, 3, 1.0),
        _sale(5, 8, 1, 10.004), _sale(6, 9, 1, 10.0), _sale(7, 1, 1, 10.0), _sale(8, 10, 1, 4.0), _sale(9, 99, 4, 2.5), _sale(10, 11, 5, 3.0)]))
    payments = spark.createDataFrame([(3, 20.0), (5, 10.0), (6, 12.0), (8, None), (10, 3.0), (500, 9.0)], "sale_id bigint, received double")
    customers = typed_registry(registry(spark, [
        {"customer_id": 7, "name": "Ana", "balance": " -3,50 "}, {"customer_id": 7, "name": "Other", "balance": "900"},
        {"customer_id": 9, "name": "Bia", "balance": "1.000,00"}, {"customer_id": 10, "name": "Caio", "balance": "4"},
        {"customer_id": 11, "name": "Davi", "balance": "-2"}, {"customer_id": 12, "name": "Eva", "balance": "1,5"},
        {"customer_id": 1, "name": "Counter", "balance": "-7"}]))
    found = {r[0]: tuple(r)[1:] for r in bookkeeping.settle_accounts(lines, payments, customers).collect()}
    # Ana has 15 too much on sale 3: it pays the opening 3.50, sale 2 (10), and 1.50 of sale 1.
    assert found == {7: ("Ana", Decimal("9.50"), Decimal("0.00"), 2, dt.date(2026, 2, 3)),
                     9: ("Bia", Decimal("0.00"), Decimal("2.00"), 0, None),
                     11: ("Davi", Decimal("2.00"), Decimal("0.00"), 0, None),
                     12: ("Eva", Decimal("0.00"), Decimal("1.50"), 0, None),
                     99: (None, Decimal("2.50"), Decimal("0.00"), 1, dt.date(2026, 2, 4))}


def test_closing_month_after_month_equals_one_closing(spark, tmp_path):
    written = [(1, "10/01/2026", (2026, 1, 10)), (2, "31/01/2026", (2026, 2, 1)), (3, "05/02/2026", (2026, 2, 5)),
               (4, "02/03/2026", (2026, 2, 28)), (5, "20/01/2026", (2026, 3, 9)), (6, "06/02/2026", (2026, 3, 9))]
    rows = [_sale(k, 2, 1, float(k), sold_at=f"{day} 10:00:00", written_at=dt.datetime(*at)) for k, day, at in written]
    whole = close_books(ledger_lines(ledger(spark, rows)), TableStore(spark, f"{tmp_path}/whole"))
    store = TableStore(spark, f"{tmp_path}/monthly")
    seen = []
    for month in (1, 2, 3):
        arrived = [r for r in rows if r["written_at"] < dt.datetime(2026, month + 1, 1)]
        closed = close_books(ledger_lines(ledger(spark, arrived)), store, dt.date(2026, month, 1))
        assert set(seen) <= set(closed.collect())
        seen = closed.collect()
    assert sorted(seen) == sorted(whole.collect()) and len(seen) == 6
    assert sum(r.revenue for r in seen) == 21
    # A closing without an open month adds no row.
    assert close_books(ledger_lines(ledger(spark, rows)), store).count() == 6 and len(store.versions(CLOSED_MONTHS)) == 4
