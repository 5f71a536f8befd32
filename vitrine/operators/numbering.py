"""Positions in a total order over a whole table, without moving it to one partition.

A global ``row_number()`` needs an unpartitioned window, which pulls every row into a
single task. Here the ranged rows are checkpointed to the shared checkpoint folder, which
also cuts the lineage that later stages would otherwise recompute. Instead the rows are range-partitioned on the ordering key and sorted within
each partition; a row's position is its index inside its partition plus the number of
rows in all earlier partitions. The per-partition counts form a table with one row per
partition, the only data that is ordered in one place and broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import checkpointed, written_once

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _parts(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def global_positions(df: DataFrame, order: list[Column], name: str = "_pos",
                     partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order``.

    Positions are consecutive and, when ``order`` is unique, do not depend on the input
    partitioning. The range shuffle uses an explicit partition count so that adaptive
    execution keeps the partition boundaries that the offsets were computed for.
    """
    n = partitions or _parts(df)
    # Range bounds come from sampling, so two evaluations could cut the ranges differently.
    # Checkpointing fixes each row's partition and index before counts and offsets are read.
    ranged = checkpointed(df.repartitionByRange(n, *order)
                          .sortWithinPartitions(*order)
                          .withColumn("_mid", F.monotonically_increasing_id())
                          .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
                          .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, so an ordered window and a broadcast are safe.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_mid", "_part", "_local", "_offset"))


def consecutive_ids(df: DataFrame, order: list[Column], start: Column, name: str) -> DataFrame:
    """Add ``name`` = ``start`` + 1-based position in ``order``: ids 1, 2, ... after start."""
    return (global_positions(df, order, "_pos")
            .withColumn(name, (start + F.col("_pos") + F.lit(1)).cast("bigint"))
            .drop("_pos"))


def value_ranks(df: DataFrame, value: str, name: str, descending: bool = False,
                group: str | None = None) -> DataFrame:
    """One row per distinct ``value`` (per ``group`` when given) with ``name`` = 1 + the
    number of rows of ``df`` in the same group whose value is ordered strictly before it
    (SQL ``rank()``, ties sharing the lowest rank), and ``_w``, the rows holding the value.
    Null values get no rank.

    Rows are first counted per value with a partial aggregate, so a value shared by many
    rows costs one row per task. The distinct values are range-partitioned on (group,
    value) -- ranges come from a sample, so they hold similar numbers of values even when a
    group or the values are heavily skewed -- and stored, so the per-range sums and
    the range totals see the same ranges. Each range is summed in its own task and offset
    by the totals of the same group in earlier ranges.
    """
    keys = [group] if group else []
    order = F.col(value).desc() if descending else F.col(value).asc()
    hist = (df.where(F.col(value).isNotNull()).groupBy(*keys, value)
            .agg(F.count(F.lit(1)).alias("_w")))
    ranged = written_once(hist.repartitionByRange(_parts(df), *[F.col(k) for k in keys], order)
                          .withColumn("_part", F.spark_partition_id()))
    before = Window.partitionBy("_part", *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.coalesce(F.sum("_w").over(before), F.lit(0)))
    totals = ranged.groupBy("_part", *keys).agg(F.sum("_w").alias("_t"))
    # One row per range and group in it: a group spans few ranges, so each group's window is
    # short; without groups the table has one row per range, bounded, and is broadcast.
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *keys, F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_off"))
    joined = local.join(offsets if group else F.broadcast(offsets), ["_part", *keys])
    return joined.select(*keys, value, "_w", (F.col("_off") + F.col("_before") + 1).cast("bigint").alias(name))


def rank_min(df: DataFrame, value: str, name: str, descending: bool = False) -> DataFrame:
    """Add ``name``, the SQL ``rank()`` of each row's numeric ``value`` over the whole table.

    ``df`` is read twice (for the ranks and for the join back), so it is stored once.
    """
    df = written_once(df)
    ranks = value_ranks(df.select(value), value, name, descending).drop("_w")
    return df.join(ranks.withColumnRenamed(value, "_v"), F.col(value) == F.col("_v"), "left").drop("_v")


def shifted(df: DataFrame, key: str, order: list[Column], cols: list[str], offset: int,
            prefix: str) -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: its value on the row ``offset`` places later
    (1) or earlier (-1) within the same ``key``, in ``order``; null when there is none.

    SQL's ``lead``/``lag`` over ``PARTITION BY key``, computed on global positions and an
    equi-join on position, so a key holding a large share of the rows is spread over many
    tasks instead of one window partition.
    """
    placed = global_positions(df, [F.col(key).asc(), *order], "_pos")
    other = placed.select(F.col(key).alias("_key2"), (F.col("_pos") - offset).alias("_pos2"),
                          *[F.col(c).alias(prefix + c) for c in cols])
    return (placed.join(other, (F.col(key) == F.col("_key2")) & (F.col("_pos") == F.col("_pos2")), "left")
            .drop("_key2", "_pos2", "_pos"))


def running_total(df: DataFrame, group: str, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``group`` up to and with each
    row. ``order`` must tell a group's rows apart.

    A group with a large share of the rows spans several ranges; each range is summed in its
    own task and offset by the group's totals in earlier ranges.
    """
    ranged = checkpointed(df.repartitionByRange(_parts(df), F.col(group), *order).withColumn("_part", F.spark_partition_id()))
    upto = Window.partitionBy("_part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_part", group).agg(F.sum(value).alias("_t"))
               .select("_part", group, F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_off")))
    return (ranged.withColumn("_local", F.sum(value).over(upto)).join(offsets, ["_part", group])
            .withColumn(name, F.col("_local") + F.col("_off")).drop("_part", "_local", "_off"))
