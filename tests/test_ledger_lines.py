"""Dropping replayed copies of ledger lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from vitrine.operators.typed import distinct_lines


def test_copies_are_dropped_in_as_many_tasks_as_the_session_asks_for(spark):
    lines = spark.createDataFrame([(1, 1, "a"), (1, 1, "a"), (1, 2, "b"), (None, 1, "c"), (None, 1, "c")],
                                  "sale_id long, line_no int, note string")
    kept = distinct_lines(lines)
    assert sorted(r.note for r in kept.collect()) == ["a", "b", "c"]
    # Adaptive execution would merge partitions this small into one.
    assert kept.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_lines_of_a_sale_stay_together_unless_they_are_very_many(spark):
    lines = spark.sql("SELECT id DIV 5 AS sale_id, CAST(id % 5 AS INT) AS line_no FROM range(500) "
                      "UNION ALL SELECT 1000, CAST(id AS INT) FROM range(20000)")
    places = (distinct_lines(lines).withColumn("_part", F.spark_partition_id())
              .groupBy("sale_id").agg(F.countDistinct("_part").alias("n"), F.count("*").alias("lines")))
    found = {r.sale_id: (r.n, r.lines) for r in places.collect()}
    parts, n_lines = found.pop(1000)
    assert parts > 1 and n_lines == 20000
    assert len(found) == 100 and set(found.values()) == {(1, 5)}
