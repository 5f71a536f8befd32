"""Sales without anything that points to a person, for use outside the shop."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from vitrine.functions.parsing import clean_person_type
from vitrine.operators.numbering import global_positions
from vitrine.operators.typed import first_rows
from vitrine.session import checkpointed

#: Details of a customer are shown only where at least this many customers share them.
MIN_SHARED = 10
DETAILS = ("person_type", "state", "city")


@F.pandas_udf(BinaryType())
def _drawn(ids: pd.Series) -> pd.Series:
    """Random bytes from the operating system: no seed in a plan or a log leads back to the ids."""
    return pd.Series([os.urandom(16) for _ in ids])


def _renumbered(df: DataFrame, key: str, name: str) -> DataFrame:
    """(``key``, ``name``): every distinct id with a new number, 1, 2, ..., in an order drawn at random."""
    # Stored before it is sorted, so a task that runs again can't draw anew for some of the ids.
    drawn = checkpointed(df.select(key).distinct().withColumn("_drawn", _drawn.asNondeterministic()(key)))
    return global_positions(drawn, [F.col("_drawn")]).select(key, (F.col("_pos") + 1).alias(name))


def shared_details(customers: DataFrame) -> DataFrame:
    """``customers`` (customer_id and ``DETAILS``) with only those details that at least
    ``MIN_SHARED`` of them share; the others are null.

    Customers are grouped by all details first, those left over by one detail less, and so on.
    When fewer than ``MIN_SHARED`` are left at the end, they are left out.
    """
    rest, shown = customers, []
    for k in range(len(DETAILS), -1, -1):
        keys = DETAILS[:k]
        sizes = rest.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).select("_n", *(F.col(c).alias(f"_{c}") for c in keys))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]
        counted = checkpointed((rest.join(sizes, same) if same else rest.crossJoin(F.broadcast(sizes))).select(*customers.columns, "_n"))
        shown.append(counted.where(F.col("_n") >= MIN_SHARED)
                     .select("customer_id", *((F.col(c) if c in keys else F.lit(None).cast("string")).alias(c) for c in DETAILS)))
        rest = counted.where(F.col("_n") < MIN_SHARED).drop("_n")
    found = shown[0]
    for part in shown[1:]:
        found = found.unionByName(part)
    return found


def shareable_sales(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Ledger lines by month with new customer and sale numbers, drawn afresh in every run, and
    with customer details only where enough customers share them. Names, ids, themes, notes and
    exact times are left out."""
    known = first_rows(registry.select("customer_id", "row_pos", "person_type", "state", "city"), "customer_id").drop("row_pos")
    buyers = lines.where("customer_id IS NOT NULL").select("customer_id").distinct()
    details = shared_details(buyers.join(known, "customer_id", "left").withColumn("person_type", clean_person_type("person_type")))
    people = _renumbered(buyers, "customer_id", "buyer_no").join(details, "customer_id")
    return (lines.join(people, "customer_id").join(_renumbered(lines, "sale_id", "basket_no"), "sale_id")
            .select(F.trunc("sold_at", "month").alias("month"), "basket_no", "buyer_no", *DETAILS,
                    "product_id", "qty", "unit_price", "discount_pct", "total"))
