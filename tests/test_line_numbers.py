"""Numbering the lines of a cart or sale."""

from __future__ import annotations

from pyspark.sql import functions as F

from vitrine.operators.carts import STRETCH, line_numbers


def test_a_cart_of_several_stretches_is_numbered_throughout(spark):
    places = [None, -3, 0, STRETCH - 1, STRETCH, 5 * STRETCH, 5 * STRETCH + 1]
    rows = [(cart, place) for cart in (None, 0, 7) for place in places] + [(8, 9 * STRETCH)]
    numbered = line_numbers(spark.createDataFrame(rows, "cart_id long, seq long")).collect()
    expected = {(cart, place): n for cart in (None, 0, 7) for n, place in enumerate(places, 1)} | {(8, 9 * STRETCH): 1}
    assert {(r.cart_id, r.seq): r.line_no for r in numbered} == expected and len(numbered) == len(rows)


def test_lines_are_not_stored_to_be_numbered(spark):
    lines = spark.range(20).select((F.col("id") % 3).alias("cart_id"), F.col("id").alias("seq"))
    assert "ExistingRDD" not in line_numbers(lines)._jdf.queryExecution().toString()
