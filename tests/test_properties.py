"""Properties of the jobs: round trips, conservation, idempotent reruns, error bounds, and
models checked on held-out history. Tables are the small test scale or made-up rows."""

from __future__ import annotations

import datetime as dt
import re
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import rows
from vitrine.operators import demand, sketches
from vitrine.operators import master_data as md
from vitrine.operators.typed import ledger_lines
from vitrine.plans import checkout, inputs, master_data
from vitrine.plans.sales import LINES_CTE
from vitrine.sources import csv_dialect
from vitrine.sources.store import TableStore


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="vitrine-test-")


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up notes with the characters the dialect must survive.
    notes = ["line one\nline two", "semi;colon", 'say "hi"', "  padded  ", "acentuação ç", "lost � byte",
             None, "", "\ttab"]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(notes)], "id bigint, note string")
    dest = f"{_scratch()}/notes"
    csv_dialect.write_csv(df, dest, compression="gzip")
    back = {int(r.id): r.note for r in csv_dialect.read_csv(spark, dest).collect()}
    for i, note in enumerate(notes):
        assert back[i] == note or (note == "" and back[i] is None)


def test_sales_file_missing_gives_an_empty_ledger(spark):
    df = csv_dialect.scan_sales(spark, f"{_scratch()}/absent.csv")
    assert df.count() == 0 and "sale_id" in df.columns


def test_shop_headers_are_renamed(spark):
    path = f"{_scratch()}/sales.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("Cod.Venda;Data;Cod_Cliente;Tema;Cod_Produto;Qtd;Vlr_Unitario_Produto;Desconto_Item;Total;"
                "Observacoes\r\n1;01/02/2026 09:30:00;2;festa;3;1;95.0;5.0;90.25;\"duas\nlinhas\"\r\n")
    got = csv_dialect.scan_sales(spark, path).collect()
    assert len(got) == 1 and got[0].sale_id == "1" and got[0].note == "duas\nlinhas"


def _half_cent_tie(value: float) -> bool:
    return abs(abs(Decimal(value) * 100) % 1 - Decimal("0.5")) < Decimal("1e-6")


def test_checkout_conserves_stock_and_a_rerun_changes_nothing(spark, small_root):
    store = checkout.open_store(spark, small_root, f"{_scratch()}/store")
    cart_inputs = (inputs.carts(spark, small_root), inputs.cart_requests(spark, small_root),
                   inputs.cart_edits(spark, small_root), inputs.registry(spark, small_root))
    store.stage(*cart_inputs)            # a run stopped before its commit
    assert store.new_lines() is None
    store.run(*cart_inputs)
    lines = store.new_lines()
    n_lines = lines.count()
    assert n_lines > 0
    assert lines.select("sale_id", "line_no").distinct().count() == n_lines
    before = store.base_catalog.select("row_pos", F.col("stock").alias("before"))
    after = store.catalog().select("row_pos", F.col("stock").alias("after"))
    removed = (before.join(after, "row_pos").select(F.sum(F.col("before") - F.col("after"))).collect()[0][0])
    known = store.base_catalog.select("product_id", "stock").where(F.col("stock").isNotNull()) \
        .dropDuplicates(["product_id"])
    sold_known = lines.join(known, "product_id", "left_semi").select(F.sum("qty")).collect()[0][0]
    assert removed == sold_known
    assert store.run(*cart_inputs) is None
    assert store.new_lines().count() == n_lines


def test_a_cart_that_checks_out_after_its_batch_was_sold_is_sold_once(spark, small_root):
    store = checkout.open_store(spark, small_root, f"{_scratch()}/store")
    carts, *others = (inputs.carts(spark, small_root), inputs.cart_requests(spark, small_root),
                      inputs.cart_edits(spark, small_root), inputs.registry(spark, small_root))
    waiting = F.col("cart_id") % 3 == 0
    still_open = carts.withColumn("checkout_at", F.when(~waiting, F.col("checkout_at")))
    store.run(still_open, *others)
    assert store.new_lines().where(waiting).isEmpty()
    store.run(carts, *others)
    sold = store.new_lines()
    assert not sold.where(waiting).isEmpty()
    assert sold.groupBy("cart_id").agg(F.countDistinct("sale_id").alias("n")).where("n > 1").isEmpty()
    assert store.ledger().count() == store.base_ledger.count() + sold.count()
    assert store.run(carts, *others) is None


def test_rejected_save_writes_nothing(spark):
    raw = rows.catalog(spark, [{"product_id": 1, "name": "x", "list_price": "abc"}])
    store = TableStore(spark, f"{_scratch()}/store")
    assert master_data.save_table(store, "product_catalog", md.validate_products(raw),
                                  md.prepare_product_save(raw)) is None
    assert store.versions("product_catalog") == []
    ok = rows.catalog(spark, [{"product_id": 1, "name": "x", "list_price": "2"}])
    assert master_data.save_table(store, "product_catalog", md.validate_products(ok),
                                  md.prepare_product_save(ok)) == 1
    assert store.read("product_catalog").count() == 1


def test_sketches_stay_within_their_bounds(spark, mid_root, duck_mid):
    lines = inputs.lines(spark, mid_root)
    exact = dict(duck_mid.execute(
        f"WITH {LINES_CTE} SELECT CAST(date_trunc('month', sold_at) AS DATE), count(DISTINCT customer_id) "
        f"FROM lines GROUP BY 1").fetchall())
    for r in sketches.approx_monthly_distinct_customers(lines).collect():
        assert abs(r.customers - exact[r.month]) <= 0.02 * exact[r.month]
    units = dict(duck_mid.execute(f"WITH {LINES_CTE} SELECT product_id, sum(qty) FROM lines "
                                  f"WHERE qty IS NOT NULL GROUP BY 1").fetchall())
    total = sum(units.values())
    top = {r.product_id: r.units_est for r in sketches.approx_top_products(lines).collect()}
    assert {p for p, u in units.items() if u > 0.011 * total} <= set(top)
    assert not {p for p, u in units.items() if u < 0.009 * total} & set(top)
    assert all(abs(top[p] - units[p]) <= 0.001 * total for p in top)
    for r in sketches.approx_line_total_quantiles(lines).collect():
        values = sorted(v for (v,) in duck_mid.execute(
            f"WITH {LINES_CTE} SELECT CAST(total AS DOUBLE) FROM lines WHERE total IS NOT NULL "
            f"AND CAST(date_trunc('month', sold_at) AS DATE) = ?", [r.month]).fetchall())
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in values if x < v)
            upto = sum(1 for x in values if x <= v)
            assert below - 0.01 * n <= q * n <= upto + 0.01 * n


def _clusters_by_hand(duck) -> dict:
    """row_pos -> (cluster_id, cluster_size) by union-find over the linking keys."""
    reg = duck.execute("SELECT row_pos, customer_id, tax_id, phone, name FROM customer_registry").fetchall()
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for row_pos, cid, tax, phone, name in reg:
        keys = [f"id:{cid}"]
        digits = re.sub(r"[^0-9]", "", tax or "")
        keys += [f"tax:{digits}"] if len(digits) >= 11 else []
        digits = re.sub(r"[^0-9]", "", phone or "")
        keys += [f"phone:{digits}"] if len(digits) >= 10 else []
        folded = " ".join(name.split()).lower() if name is not None else None
        keys += [f"name:{folded}"] if folded is not None and folded != "cliente balcão" else []
        for key in keys:
            parent[find(("row", row_pos))] = find(("key", key))
    members: dict = {}
    for row_pos, cid, *_ in reg:
        members.setdefault(find(("row", row_pos)), []).append(cid)
    return {row_pos: (min(members[find(("row", row_pos))]), len(members[find(("row", row_pos))]), cid)
            for row_pos, cid, *_ in reg}


def test_merge_preview_totals_each_cluster(spark, small_root, duck_small):
    from vitrine.plans import mining
    clusters = _clusters_by_hand(duck_small)
    revenue = dict(duck_small.execute(f"WITH {LINES_CTE} SELECT customer_id, coalesce(sum(total), 0) "
                                      f"FROM lines GROUP BY 1").fetchall())
    expected: dict = {}
    for cluster_id, size, cid in clusters.values():
        if size > 1:
            rows, ids = expected.get(cluster_id, (0, set()))
            expected[cluster_id] = (rows + 1, ids | {cid})
    got = {r.cluster_id: r for r in mining.customer_merge_preview(spark, small_root).collect()}
    assert set(got) == set(expected)
    for cluster_id, (rows, ids) in expected.items():
        assert (got[cluster_id].n_rows, got[cluster_id].n_ids) == (rows, len(ids))
        assert got[cluster_id].revenue == sum((revenue.get(i, Decimal(0)) for i in ids), Decimal(0))


def _split(spark, root, cutoff):
    lines = inputs.lines(spark, root)
    return lines.where(F.col("sold_at") < cutoff), lines.where(F.col("sold_at") >= cutoff)


def test_forecasts_are_no_worse_than_the_mean_on_held_out_weeks(spark, mid_root):
    squares = {"forecast": 0.0, "mean": 0.0}
    volume = {"forecast": 0.0, "sold": 0}
    for cutoff in (dt.datetime(2025, 12, 29), dt.datetime(2026, 5, 4), dt.datetime(2026, 8, 3), dt.datetime(2026, 11, 2)):
        train, test = _split(spark, mid_root, cutoff)
        sold = {r.product_id: r.units for r in test.where(F.col("sold_at") < cutoff + dt.timedelta(days=28))
                .groupBy("product_id").agg(F.sum("qty").alias("units")).collect()}
        days = (cutoff - train.agg(F.min("sold_at")).first()[0]).days + 1
        means = {r.product_id: 28 * r.units / days for r in train.groupBy("product_id").agg(F.sum("qty").alias("units")).collect()}
        forecast = {r.product_id: r.units for r in demand.demand_forecast(train).groupBy("product_id").agg(
            F.sum("forecast_units").alias("units")).collect()}
        assert forecast.keys() == means.keys() and min(forecast.values()) >= 0
        for name, found in (("forecast", forecast), ("mean", means)):
            squares[name] += sum((found[p] - (sold.get(p) or 0)) ** 2 for p in found)
        volume["forecast"] += sum(forecast.values())
        volume["sold"] += sum(sold.get(p) or 0 for p in forecast)
    assert squares["forecast"] <= squares["mean"]
    assert 0.8 < volume["forecast"] / volume["sold"] < 1.25


def test_orders_cover_the_forecast_with_the_fewest_packs(spark, mid_root):
    plan = demand.reorder_plan(inputs.lines(spark, mid_root), inputs.catalog(spark, mid_root), inputs.supply(spark, mid_root)).collect()
    assert len(plan) == len({r.product_id for r in plan}) > 100
    for r in plan:
        if r.lead_time_days is None:
            assert r.forecast_units is None and r.order_qty is None
            continue
        pack = max(r.pack_size or 1, 1)
        assert r.order_qty % pack == 0 and r.stock + r.order_qty >= r.forecast_units >= 0
        assert r.order_qty == 0 or r.stock + r.order_qty - pack < r.forecast_units


def test_replayed_copies_count_once(spark):
    line = {"sale_id": 1, "customer_id": 2, "product_id": 3, "qty": 2, "unit_price": 5.0}
    lines = ledger_lines(rows.ledger(spark, [line, line, {**line, "line_no": 2}]))
    assert lines.count() == 2


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_shop_files_restore_every_row(spark, scale):
    import os
    from vitrine.plans import storage
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if not os.path.exists(os.path.join(root, "sale_ledger.parquet")):
        pytest.skip(f"no tables at {root}")
    report = {r.table_name: r for r in storage.backup_restore_check(spark, root, f"{_scratch()}/backup").collect()}
    assert set(report) == {"product_catalog", "customer_registry", "sale_ledger"}
    for row in report.values():
        assert row.rows_written == row.rows_read and row.mismatched_rows == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_snapshot_reads_back_every_value(spark, scale):
    import os
    from vitrine.plans import storage
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if not os.path.exists(os.path.join(root, "sale_ledger.parquet")):
        pytest.skip(f"no tables at {root}")
    dest = f"{_scratch()}/snapshot"
    manifest = {r.table_name: r.row_count for r in storage.export_snapshot(spark, root, dest).collect()}
    for name in storage.SNAPSHOT_TABLES:
        original = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
        back = csv_dialect.read_csv(spark, f"{dest}/{name}")
        assert manifest[name] == original.count()
        # Read-back text is cast to the original types; text columns treat null and empty alike.
        def typed(df):
            return df.select(*[F.coalesce(F.col(f.name), F.lit("")).alias(f.name)
                               if f.dataType.simpleString() == "string"
                               else F.col(f.name).cast(f.dataType).alias(f.name)
                               for f in original.schema.fields])
        before, after = typed(original), typed(back)
        assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_table_versions_never_overwrite_and_readers_see_the_latest(spark):
    store = TableStore(spark, f"{_scratch()}/store")
    assert store.read("t") is None
    first = spark.createDataFrame([(1,)], "x int")
    second = spark.createDataFrame([(2,), (3,)], "x int")
    assert store.write(first, "t") == 1
    assert store.write(second, "t") == 2
    assert store.versions("t") == [1, 2]
    assert sorted(r.x for r in store.read("t").collect()) == [2, 3]
    assert [r.x for r in store.read("t", 1).collect()] == [1]
