"""Stream jobs over made-up ledger rows arriving as files: restarts, late lines, copies and
compaction of the update log."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import rows
from vitrine.streaming import ledger_stream as ls

T0 = dt.datetime(2026, 3, 2, 10, 15, 0)


def _line(sale_id, line_no, sold_at, written_at, total, customer_id=5, product_id=9):
    return {"sale_id": sale_id, "line_no": line_no, "customer_id": customer_id, "product_id": product_id,
            "qty": 1, "unit_price": total, "total": total,
            "sold_at": sold_at.strftime("%d/%m/%Y %H:%M:%S"), "written_at": written_at}


def _arrive(spark, folder, lines):
    rows.ledger(spark, lines).coalesce(1).write.mode("errorifexists").parquet(folder)


def test_hourly_revenue_survives_a_restart_and_drops_late_lines(spark):
    base = tempfile.mkdtemp(prefix="vitrine-stream-")
    first = [_line(1, 1, T0, T0 + dt.timedelta(seconds=5), 10.0),
             _line(1, 2, T0, T0 + dt.timedelta(seconds=5), 2.5),
             _line(2, 1, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=1, seconds=3), 7.0)]
    # The replayed copy of sale 1 line 1 arrives in the second batch; sale 3 belongs to the
    # 10:00 hour but is written more than 24 hours after that hour ends, so it is too late.
    second = [_line(1, 1, T0, T0 + dt.timedelta(seconds=5), 10.0),
              _line(3, 1, T0, T0 + dt.timedelta(hours=26), 100.0),
              _line(4, 1, T0 + dt.timedelta(hours=26), T0 + dt.timedelta(hours=26, seconds=1), 1.0)]
    out, ckpt = f"{base}/out", f"{base}/ckpt"
    _arrive(spark, f"{base}/in/a1", first)
    ls.hourly_revenue(ls.ledger_stream(spark, f"{base}/in/a*", 1), out, ckpt).awaitTermination()
    assert ls.compact_update_log(spark, out, ["window_start"], ls.HOURLY_SCHEMA) is not None
    _arrive(spark, f"{base}/in/a2", second)
    ls.hourly_revenue(ls.ledger_stream(spark, f"{base}/in/a*", 1), out, ckpt).awaitTermination()
    got = {r.window_start: (r.n_lines, r.revenue)
           for r in ls.read_update_log(spark, out, ["window_start"], ls.HOURLY_SCHEMA).collect()}
    hour = T0.replace(minute=0)
    assert got == {hour: (2, Decimal("12.500000")),
                   hour + dt.timedelta(hours=1): (1, Decimal("7.000000")),
                   hour + dt.timedelta(hours=26): (1, Decimal("1.000000"))}


def test_first_purchase_is_replaced_by_a_late_earlier_sale(spark):
    base = tempfile.mkdtemp(prefix="vitrine-stream-")
    later_sale = [_line(20, 1, T0 + dt.timedelta(days=3), T0 + dt.timedelta(days=3), 4.0),
                  _line(20, 2, T0 + dt.timedelta(days=3), T0 + dt.timedelta(days=3), 1.0)]
    earlier_sale_arriving_late = [_line(11, 1, T0, T0 + dt.timedelta(days=4), 9.0),
                                  _line(11, 1, T0, T0 + dt.timedelta(days=4), 9.0),
                                  _line(30, 1, T0, T0 + dt.timedelta(days=4), 3.0, customer_id=1)]
    out, ckpt = f"{base}/out", f"{base}/ckpt"
    _arrive(spark, f"{base}/in/a1", later_sale)
    ls.first_purchases(ls.ledger_stream(spark, f"{base}/in/a*", 1), out, ckpt).awaitTermination()
    _arrive(spark, f"{base}/in/a2", earlier_sale_arriving_late)
    ls.first_purchases(ls.ledger_stream(spark, f"{base}/in/a*", 1), out, ckpt).awaitTermination()
    got = [(r.customer_id, r.first_sale_id, r.first_amount)
           for r in ls.read_update_log(spark, out, ["customer_id"], ls.FIRST_PURCHASE_SCHEMA).collect()]
    assert got == [(5, 11, Decimal("9.000000"))]


def test_first_purchases_of_many_customers_share_state(spark):
    base = tempfile.mkdtemp(prefix="vitrine-stream-")
    n = 2 * ls.CUSTOMER_GROUPS
    sales = [_line(c, 1, T0 + dt.timedelta(days=1), T0, c / 4, customer_id=c) for c in range(2, n)]
    earlier = [_line(n + c, 1, T0, T0, 1.0, customer_id=c) for c in range(2, 5)]
    more = [_line(9, line_no, T0 + dt.timedelta(days=1), T0, 3.0, customer_id=9) for line_no in (1, 2, 2)]
    later = [_line(n + 10, 1, T0 + dt.timedelta(days=2), T0, 1.0, customer_id=10)]
    for name, lines in (("a1", sales), ("a2", earlier + more + later)):
        _arrive(spark, f"{base}/in/{name}", lines)
        query = ls.first_purchases(ls.ledger_stream(spark, f"{base}/in/a*", 1), f"{base}/out", f"{base}/ckpt")
        query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= ls.CUSTOMER_GROUPS
    got = {r.customer_id: (r.first_sale_id, r.first_amount)
           for r in ls.read_update_log(spark, f"{base}/out", ["customer_id"], ls.FIRST_PURCHASE_SCHEMA).collect()}
    expected = {c: (c, Decimal(c) / 4) for c in range(2, n)}
    assert got == expected | {c: (n + c, Decimal(1)) for c in range(2, 5)} | {9: (9, Decimal("5.25"))}


def test_ingested_ledger_keeps_one_row_per_line(spark):
    base = tempfile.mkdtemp(prefix="vitrine-stream-")
    line = _line(7, 1, T0, T0 + dt.timedelta(seconds=2), 5.0)
    _arrive(spark, f"{base}/in/a1", [line, _line(7, 2, T0, T0 + dt.timedelta(seconds=2), 1.0)])
    ls.ingest_ledger(ls.ledger_stream(spark, f"{base}/in/a*", 1), f"{base}/out", f"{base}/ckpt").awaitTermination()
    _arrive(spark, f"{base}/in/a2", [line])
    ls.ingest_ledger(ls.ledger_stream(spark, f"{base}/in/a*", 1), f"{base}/out", f"{base}/ckpt").awaitTermination()
    got = sorted((r.sale_id, r.line_no) for r in ls.read_ingested(spark, f"{base}/out").collect())
    assert got == [(7, 1), (7, 2)]


def test_files_out_of_order_are_kept_and_copies_dropped(spark):
    base = tempfile.mkdtemp(prefix="vitrine-stream-")
    late_file = [_line(5, 1, T0, T0, 1.0), _line(6, 1, T0, T0, 2.0)]
    early_file = [_line(9, 1, T0 + dt.timedelta(hours=9), T0 + dt.timedelta(hours=9), 3.0)]
    for n, lines in enumerate((early_file, late_file, early_file + late_file)):
        _arrive(spark, f"{base}/in/a{n}", lines)
        ls.ingest_ledger(ls.ledger_stream(spark, f"{base}/in/a*", 1), f"{base}/out", f"{base}/ckpt").awaitTermination()
    assert sorted(r.sale_id for r in ls.read_ingested(spark, f"{base}/out").collect()) == [5, 6, 9]


def test_a_sale_dated_in_the_future_makes_no_other_line_late(spark):
    base = tempfile.mkdtemp(prefix="vitrine-stream-")
    mistyped = _line(1, 1, T0 + dt.timedelta(days=400), T0, 50.0)
    normal = [_line(2, 1, T0, T0 + dt.timedelta(minutes=1), 5.0), _line(2, 2, T0, T0 + dt.timedelta(minutes=1), 6.0)]
    for n, lines in enumerate(([mistyped], normal, [*normal, _line(3, 1, T0, T0 + dt.timedelta(minutes=2), 7.0),
                                                    _line(4, 1, T0, T0 + dt.timedelta(days=3), 100.0)])):
        _arrive(spark, f"{base}/in/a{n}", lines)
        stream = lambda: ls.ledger_stream(spark, f"{base}/in/a*", 1)
        ls.hourly_revenue(stream(), f"{base}/hours", f"{base}/ckpt-hours").awaitTermination()
        ls.daily_product_units(stream(), f"{base}/days", f"{base}/ckpt-days").awaitTermination()
    hours = {r.window_start: (r.n_lines, r.revenue)
             for r in ls.read_update_log(spark, f"{base}/hours", ["window_start"], ls.HOURLY_SCHEMA).collect()}
    days = {(r.day, r.product_id): (r.n_lines, r.units)
            for r in ls.read_update_log(spark, f"{base}/days", ["day", "product_id"], ls.DAILY_UNITS_SCHEMA).collect()}
    hour, later = T0.replace(minute=0), dt.timedelta(days=400)
    assert hours == {hour: (3, Decimal("18.000000")), hour + later: (1, Decimal("50.000000"))}
    assert days == {(T0.date(), 9): (3, 3), ((T0 + later).date(), 9): (1, 1)}


def test_update_log_compaction_keeps_the_result(spark):
    base = tempfile.mkdtemp(prefix="vitrine-stream-")
    out, ckpt = f"{base}/out", f"{base}/ckpt"
    assert ls.read_update_log(spark, out, ["window_start"], ls.HOURLY_SCHEMA).count() == 0
    _arrive(spark, f"{base}/in/a1", [_line(1, 1, T0, T0 + dt.timedelta(seconds=5), 10.0)])
    ls.hourly_revenue(ls.ledger_stream(spark, f"{base}/in/a*", 1), out, ckpt).awaitTermination()
    before = sorted(tuple(r) for r in ls.read_update_log(spark, out, ["window_start"], ls.HOURLY_SCHEMA).collect())
    assert ls.compact_update_log(spark, out, ["window_start"], ls.HOURLY_SCHEMA) is not None
    assert ls.compact_update_log(spark, out, ["window_start"], ls.HOURLY_SCHEMA) is None
    after = sorted(tuple(r) for r in ls.read_update_log(spark, out, ["window_start"], ls.HOURLY_SCHEMA).collect())
    assert before == after and len(after) == 1
