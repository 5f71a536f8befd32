"""Approximate aggregates with stated error bounds, computed in one pass over the lines.

* distinct customers per month: a HyperLogLog sketch (``hll_sketch_agg``);
* quantiles of line totals per month: Greenwald-Khanna summaries (``percentile_approx``);
* heavy-hitter products: mergeable Misra-Gries summaries of units sold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Log2 of the distinct-count sketch's register count: 2^16 registers give a relative
# standard error near 0.4%, so 2% is five errors; small counts are kept exactly.
DISTINCT_LG_K = 16
# Rank accuracy of the quantile sketch: 1 / 10000 of the count, well inside 1%.
QUANTILE_ACCURACY = 10000
# Misra-Gries counters kept per partition: undercount at most units / (k + 1).
HEAVY_HITTER_COUNTERS = 2000


def approx_monthly_distinct_customers(lines: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct customers buying each month (walk-in and unknown ids included).

    The sketch is one binary value per month that partial aggregates merge, so the state
    per group is fixed (about 2^lg_k bytes) whatever the number of customers.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k))
    return (lines.groupBy(F.trunc("sold_at", "month").alias("month"))
            .agg(sketch.cast("double").alias("customers")))


def approx_line_total_quantiles(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per month: exact line count and approximate 50th, 90th and 99th percentiles of totals."""
    q = F.percentile_approx(F.col("total").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (lines.where(F.col("total").isNotNull())
            .groupBy(F.trunc("sold_at", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_lines"), q.alias("_q"))
            .select("month", "n_lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


_SUMMARY_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("units", T.LongType()),
    T.StructField("weight", T.LongType()),
])


def _misra_gries(k: int):
    """A per-partition weighted Misra-Gries summary: at most ``k`` counters, each an
    undercount by at most (partition units) / (k + 1), plus the partition's total units
    on a row with a null product."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict[int, int] = {}
        total = 0
        for batch in batches:
            sums = batch.groupby("product_id", sort=False)["qty"].sum()
            total += int(sums.sum())
            for product, units in sums.items():
                counters[product] = counters.get(product, 0) + int(units)
            if len(counters) > 4 * k:
                counters = _reduce(counters, k)
        counters = _reduce(counters, k)
        yield pd.DataFrame({"product_id": pd.array(list(counters.keys()) + [None], dtype="Int64"),
                            "units": pd.array(list(counters.values()) + [0], dtype="Int64"),
                            "weight": pd.array([0] * len(counters) + [total], dtype="Int64")})

    return summarize


def _reduce(counters: dict[int, int], k: int) -> dict[int, int]:
    """Keep the ``k`` largest counters, each lowered by the (k+1)-th largest value."""
    if len(counters) <= k:
        return counters
    values = np.fromiter(counters.values(), dtype=np.int64, count=len(counters))
    cut = int(np.partition(values, len(values) - k - 1)[len(values) - k - 1])
    return {p: c - cut for p, c in counters.items() if c - cut > 0}


def approx_top_products(lines: DataFrame, share: float = 0.01, k: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Products whose estimated units exceed ``share`` of all units sold.

    Each partition keeps a Misra-Gries summary of at most ``k`` counters; summaries are
    merged by summing counters per product (a shuffle of at most ``k`` rows per partition).
    Merged counts undercount by at most U / (k + 1), so with k = 2000 every product above
    1.1% of units U is reported, none below 0.9% is, and each estimate is within 0.1% of U.
    """
    summaries = (lines.where(F.col("qty").isNotNull())
                 .select("product_id", F.col("qty").cast("bigint").alias("qty"))
                 .mapInPandas(_misra_gries(k), _SUMMARY_SCHEMA))
    merged = summaries.groupBy("product_id").agg(F.sum("units").alias("units"), F.sum("weight").alias("weight"))
    total = merged.where(F.col("product_id").isNull()).select(F.sum("weight")).scalar()
    # Counters undercount by at most U/(k+1); report the midpoint of the possible range.
    slack = total / F.lit(2 * (k + 1))
    return (merged.where(F.col("product_id").isNotNull())
            .select("product_id", (F.col("units") + slack).cast("double").alias("units_est"))
            .where(F.col("units_est") >= total * F.lit(share)))
