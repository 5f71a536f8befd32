"""Comparing a backup that was read back with its original."""

from __future__ import annotations

from vitrine.plans.storage import compare_rows


def _counts(spark, written, read):
    tables = [spark.createDataFrame(rows, "a string, b string") for rows in (written, read)]
    return tuple(compare_rows(*tables).first())


def test_lost_added_and_altered_rows_count_with_their_copies(spark):
    assert _counts(spark, [("x", "y")] * 3 + [("p", "q")], [("x", "y"), ("p", "Q")]) == (4, 2, 4)
    assert _counts(spark, [], []) == (0, 0, 0)


def test_text_that_moved_to_the_next_column_is_a_difference(spark):
    assert _counts(spark, [("ab", "c"), ("1|a", "")], [("a", "bc"), ("", "1|a")]) == (2, 2, 4)


def test_rows_are_compared_in_one_shuffle_by_key(spark):
    rows = spark.createDataFrame([("a", "b")], "a string, b string")
    plan = compare_rows(rows, rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
