"""Ledger audits and entry-rule checks. They report; they never block or change data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.parsing import net_total, read_price


def replayed_lines(raw_ledger: DataFrame) -> DataFrame:
    """(sale_id, line_no) pairs written more than once, with the number of copies."""
    return (raw_ledger.groupBy("sale_id", "line_no")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("batch_id").alias("batch_id"))
            .where(F.col("copies") > 1))


def orphan_lines(lines: DataFrame, registry: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines whose customer or product is missing from the registry or catalog.

    The dimension sides are reduced to distinct ids before the joins, so a repeated id
    never multiplies lines.
    """
    customers = registry.select("customer_id").where(F.col("customer_id").isNotNull()).distinct() \
        .withColumn("_c", F.lit(True))
    products = catalog.select("product_id").where(F.col("product_id").isNotNull()).distinct() \
        .withColumn("_p", F.lit(True))
    return (lines.select("sale_id", "line_no", "customer_id", "product_id")
            .join(customers, "customer_id", "left")
            .join(products, "product_id", "left")
            .select("sale_id", "line_no", "customer_id", "product_id",
                    F.col("_c").isNull().alias("missing_customer"),
                    F.col("_p").isNull().alias("missing_product"))
            .where(F.col("missing_customer") | F.col("missing_product")))


def late_lines(lines: DataFrame, hours: int = 24) -> DataFrame:
    """Lines written to the ledger more than ``hours`` hours after their sale."""
    # Differences of wall-clock times, free of any session time zone and its clock changes.
    delay_seconds = F.timestamp_diff("MICROSECOND", F.col("sold_at"), F.col("written_at")) / F.lit(1e6)
    return (lines.select("sale_id", "line_no", "sold_at", "written_at",
                         (delay_seconds / F.lit(3600.0)).alias("delay_hours"))
            .where(F.col("written_at") > F.col("sold_at") + F.expr(f"INTERVAL {int(hours)} HOURS")))


def total_mismatch_lines(lines: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Lines whose stored total differs from qty x price x (100 - discount) / 100 by more
    than ``tolerance``; lines with a null factor are left out."""
    complete = lines.dropna(subset=["qty", "unit_price", "discount_pct", "total"])
    expected = net_total("qty", "unit_price", "discount_pct")
    return (complete.select("sale_id", "line_no", "total", expected.alias("expected"))
            .withColumn("diff", (F.col("total") - F.col("expected")).cast("decimal(28,6)"))
            .where(F.abs(F.col("diff")) > F.lit(tolerance).cast("decimal(10,6)")))


def _violations(df: DataFrame, table: str, row_ref: str, line_no, checks) -> DataFrame:
    """One row per row and broken rule. ``checks`` are (rule, broken predicate, value)."""
    broken = F.array_compact(F.array(*[
        F.when(pred, F.struct(F.lit(rule).alias("rule"), value.cast("string").alias("value")))
        for rule, pred, value in checks]))
    return (df.select(F.lit(table).alias("table_name"), F.col(row_ref).cast("bigint").alias("row_ref"),
                      line_no.cast("int").alias("line_no"), F.inline(broken)))


def check_domains(raw_catalog: DataFrame, raw_registry: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Every stored value outside the shop's entry rules, one row per violation.

    Rules: list price, read as the catalog import reads it, at least 0.01; person type PF
    or PJ; sex M, F, O, NA, empty or null; discount null or 0 to 100; quantity null or at
    least 1. Values are judged and reported as stored, without trimming or re-casing.
    ``raw_lines`` is the ledger with replayed copies already dropped.
    """
    price = read_price("list_price")
    person = F.col("person_type")
    sex = F.col("sex")
    products = _violations(raw_catalog, "product_catalog", "row_pos", F.lit(None), [
        ("price", price.isNull() | (price < F.lit("0.01").cast("decimal(18,2)")), F.col("list_price")),
    ])
    customers = _violations(raw_registry, "customer_registry", "row_pos", F.lit(None), [
        ("person_type", ~F.coalesce(person.isin("PF", "PJ"), F.lit(False)), person),
        ("sex", ~F.coalesce(sex.isin("M", "F", "O", "NA", ""), F.lit(True)), sex),
    ])
    discount = F.col("discount_pct")
    qty = F.col("qty")
    ledger = _violations(raw_lines, "sale_ledger", "sale_id", F.col("line_no"), [
        ("discount", discount.isNotNull() & ((discount < 0) | (discount > 100)), discount),
        ("qty", qty.isNotNull() & (qty < 1), qty),
    ])
    return products.unionByName(customers).unionByName(ledger)
