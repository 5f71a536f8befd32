"""Market-basket analysis: products bought together, level by level (Apriori).

A basket is the set of distinct products of one sale. Support counts baskets. Every level
only looks at items that are frequent at the level below (a set cannot be more frequent
than any of its subsets), so pairs and triples are generated only from frequent items
within each basket, then counted with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def baskets(lines: DataFrame) -> DataFrame:
    """Distinct (sale_id, product_id) pairs: one row per product in each basket."""
    return lines.select("sale_id", "product_id").where(F.col("product_id").isNotNull()).distinct()


def min_support(lines: DataFrame, fraction: float) -> Column:
    """max(2, fraction x number of baskets), a lazily evaluated scalar."""
    n_sales = lines.select(F.countDistinct("sale_id")).scalar()
    return F.greatest(F.lit(2.0), F.lit(fraction) * n_sales)


def frequent_items(items: DataFrame, minimum: Column) -> DataFrame:
    return (items.groupBy("product_id").agg(F.count(F.lit(1)).alias("support"))
            .where(F.col("support") >= minimum))


def _pairs(items: DataFrame) -> DataFrame:
    """(sale_id, a, b) for every two products a < b of the same basket."""
    left = items.select("sale_id", F.col("product_id").alias("a"))
    right = items.select("sale_id", F.col("product_id").alias("b"))
    return left.join(right, "sale_id").where(F.col("a") < F.col("b"))


def product_pair_affinity(lines: DataFrame, fraction: float = 0.001) -> DataFrame:
    """Pairs bought together in at least max(2, fraction x sales) baskets, with confidence
    support / sales_a and lift support x n_sales / (sales_a x sales_b)."""
    items = baskets(lines)
    n_sales = lines.select(F.countDistinct("sale_id")).scalar()
    minimum = F.greatest(F.lit(2.0), F.lit(fraction) * n_sales)
    frequent = frequent_items(items, minimum)
    kept = items.join(frequent.select("product_id"), "product_id", "left_semi")
    pairs = (_pairs(kept).groupBy("a", "b").agg(F.count(F.lit(1)).alias("support"))
             .where(F.col("support") >= minimum))
    sales_a = frequent.select(F.col("product_id").alias("a"), F.col("support").alias("sales_a"))
    sales_b = frequent.select(F.col("product_id").alias("b"), F.col("support").alias("sales_b"))
    return (pairs.join(sales_a, "a").join(sales_b, "b")
            .select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), "support", "sales_a", "sales_b",
                    (F.col("support") / F.col("sales_a")).cast("double").alias("confidence"),
                    (F.col("support") * n_sales / (F.col("sales_a") * F.col("sales_b"))).cast("double")
                    .alias("lift")))


def frequent_itemsets(lines: DataFrame, fraction: float = 0.002) -> DataFrame:
    """All sets of 1, 2 or 3 products contained in at least max(2, fraction x sales) baskets."""
    items = baskets(lines)
    minimum = min_support(lines, fraction)
    ones = frequent_items(items, minimum)
    kept = items.join(ones.select("product_id"), "product_id", "left_semi")
    basket_pairs = _pairs(kept)
    twos = (basket_pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("support"))
            .where(F.col("support") >= minimum))
    # Triples extend a frequent pair (a, b) of a basket by an item c > b of the same basket
    # whose pairs (a, c) and (b, c) are frequent too.
    frequent_pairs = twos.select("a", "b")
    pair_rows = basket_pairs.join(frequent_pairs, ["a", "b"], "left_semi")
    extended = (pair_rows.join(kept.select("sale_id", F.col("product_id").alias("c")), "sale_id")
                .where(F.col("c") > F.col("b")))
    ac = frequent_pairs.select(F.col("a"), F.col("b").alias("c"))
    bc = frequent_pairs.select(F.col("a").alias("b"), F.col("b").alias("c"))
    threes = (extended.join(ac, ["a", "c"], "left_semi").join(bc, ["b", "c"], "left_semi")
              .groupBy("a", "b", "c").agg(F.count(F.lit(1)).alias("support"))
              .where(F.col("support") >= minimum))
    return (ones.select(F.array("product_id").alias("items"), F.lit(1).alias("size"), "support")
            .unionByName(twos.select(F.array("a", "b").alias("items"), F.lit(2).alias("size"), "support"))
            .unionByName(threes.select(F.array("a", "b", "c").alias("items"), F.lit(3).alias("size"), "support"))
            .select(F.col("items").cast("array<bigint>").alias("items"), F.col("size").cast("int").alias("size"),
                    F.col("support").cast("bigint").alias("support")))
