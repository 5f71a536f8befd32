"""The shop's books: what customers owe, and months that stay as they were closed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.parsing import strip_space
from vitrine.operators.numbering import running_total
from vitrine.operators.sales_analytics import WALK_IN_CUSTOMER, revenue
from vitrine.operators.typed import first_rows
from vitrine.session import checkpointed

# A balance as the registry writes it: digits, with '-' before and a decimal comma inside if need be.
_BALANCE = r"^-?[0-9]+(,[0-9]+)?$"


def _cents(c: F.Column) -> F.Column:
    return c.cast("decimal(38,2)")


def sale_balances(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Per sale (sale_id, customer_id, sold_at), what was received for it beyond what was due;
    negative when money is missing. Less than a cent either way counts as settled."""
    sales = (lines.groupBy("sale_id").agg(revenue().alias("due"), F.min_by(F.struct("customer_id", "sold_at"), "line_no").alias("first"))
             .select("sale_id", "first.*", "due"))
    received = payments.select("sale_id", _cents(F.col("received")).alias("received"))
    beyond = F.coalesce("received", _cents(F.lit(0))) - F.col("due")
    return (sales.join(received, "sale_id", "left")
            .select("sale_id", "customer_id", "sold_at", _cents(F.when(F.abs(beyond) >= F.lit("0.01").cast("decimal(3,2)"), beyond).otherwise(0)).alias("balance")))


def settle_accounts(lines: DataFrame, payments: DataFrame, registry: DataFrame) -> DataFrame:
    """What each customer owes or has to their credit once overpayments have paid the oldest debts.

    The registry's opening balance comes before all sales. Customers who end at zero are left
    out, and so is the walk-in customer. ``open_since`` is the day of the oldest sale that is not
    fully paid, null when only the opening balance is open.
    """
    customers = first_rows(registry.select("customer_id", "row_pos", "name", "balance"), "customer_id")
    text = strip_space("balance")
    opening = F.when(text.rlike(_BALANCE), F.translate(text, ",", ".").try_cast("decimal(38,2)"))
    entries = (sale_balances(lines, payments)
               .unionByName(customers.select("customer_id", opening.alias("balance")), allowMissingColumns=True)
               .where((F.col("balance") != 0) & (F.col("customer_id") != WALK_IN_CUSTOMER)))
    entries = checkpointed(entries)
    total = lambda amount: _cents(F.coalesce(F.sum(F.greatest(amount, F.lit(0))), F.lit(0)))
    accounts = entries.groupBy("customer_id").agg(total(F.col("balance")).alias("_paid"), total(-F.col("balance")).alias("_debt"))
    # The opening balance has no sale, and nulls come first.
    debts = running_total(entries.where("balance < 0").withColumn("_owed", -F.col("balance")), "customer_id",
                          [F.col("sold_at").asc(), F.col("sale_id").asc()], "_owed", "_upto")
    unpaid = (debts.join(accounts, "customer_id").where("_upto > _paid AND sale_id IS NOT NULL")
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("open_sales"), F.to_date(F.min("sold_at")).alias("open_since")))
    left = lambda a, b: _cents(F.greatest(F.col(a) - F.col(b), F.lit(0)))
    return (accounts.where("_debt != _paid").join(unpaid, "customer_id", "left").join(customers.select("customer_id", "name"), "customer_id", "left")
            .select("customer_id", "name", left("_debt", "_paid").alias("owed"), left("_paid", "_debt").alias("credit"),
                    F.coalesce("open_sales", F.lit(0)).cast("bigint").alias("open_sales"), "open_since"))


def booked_months(lines: DataFrame, closed: DataFrame | None = None, upto: dt.date | None = None) -> DataFrame:
    """Lines and revenue per month of booking and month of sale, for the months that are not in
    ``closed`` yet, up to ``upto`` (all when null).

    A line is booked in the month it was written, or in its sale's month if that is later, so what
    arrives after a month has ended corrects it in a later one. ``revenue_to_date`` is the sale
    month's revenue over all bookings so far, those in ``closed`` included.
    """
    month = lambda c: F.trunc(c, "month")
    booked = (lines.groupBy(F.greatest(month("written_at"), month("sold_at")).alias("book_month"), month("sold_at").alias("sale_month"))
              .agg(F.count(F.lit(1)).alias("n_lines"), revenue().alias("revenue")))
    if upto is not None:
        booked = booked.where(F.col("book_month") <= F.lit(upto))
    known = booked.withColumn("_new", F.lit(True))
    if closed is not None:
        last = closed.agg(F.max("book_month").alias("_last"))
        known = (known.join(F.broadcast(last)).where("_last IS NULL OR book_month > _last").drop("_last")
                 .unionByName(closed.select(*booked.columns, F.lit(False).alias("_new"))))
    # One row per pair of months, so a window over a sale month stays short.
    so_far = Window.partitionBy("sale_month").orderBy("book_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (known.withColumn("revenue_to_date", F.sum("revenue").over(so_far).cast("decimal(38,6)")).where("_new").drop("_new"))
