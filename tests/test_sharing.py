"""Sales prepared for use outside the shop. All rows here are made up for the tests."""

from __future__ import annotations

from collections import Counter

from rows import ledger, registry
from vitrine.operators.sharing import shareable_sales
from vitrine.operators.typed import ledger_lines, typed_registry


def _customers():
    """(id, person type, state, city): groups that can show three details, two, one, or none."""
    groups = [(10, "PF", "SP", "Santos"), (9, "PF", "SP", "Campinas"), (1, "PF", "SP", None), (4, "PF", "RJ", "Niterói"), (6, "PF", None, None),
              (3, "PJ", "SP", "Santos"), (7, None, None, None)]
    return [(k, *details) for k, details in enumerate(d for n, *d in groups for _ in range(n))]


def _shared(spark, people):
    lines = [{"sale_id": 1000 + k, "line_no": n, "customer_id": k, "product_id": k, "qty": 1, "unit_price": 2.0} for k, *_ in people for n in (1, 2)]
    known = [{"customer_id": k, "person_type": p and f" {p.lower()} ", "state": s, "city": c} for k, p, s, c in people]
    lines.append(lines[0])
    return shareable_sales(ledger_lines(ledger(spark, lines)), typed_registry(registry(spark, known))).collect()


def test_details_are_shown_only_where_ten_customers_share_them(spark):
    rows = _shared(spark, _customers())
    shown = Counter((r.person_type, r.state, r.city) for r in rows)
    assert shown == {("PF", "SP", "Santos"): 20, ("PF", "SP", None): 20, ("PF", None, None): 20, (None, None, None): 20}
    # The made-up product ids tell which customer a line comes from.
    for number in ("buyer_no", "basket_no"):
        assert len({(r.product_id, r[number]) for r in rows}) == len({r[number] for r in rows}) == 40
        assert {r[number] for r in rows} == set(range(1, 41))


def test_numbers_differ_between_runs_and_few_customers_are_left_out(spark):
    people = _customers()[:10] + _customers()[-7:]
    first, second = _shared(spark, people), _shared(spark, people)
    assert len(first) == 20 and {r.city for r in first} == {"Santos"}
    assert {(r.product_id, r.buyer_no) for r in first} != {(r.product_id, r.buyer_no) for r in second}
