"""Structured Streaming over the sales ledger as an append stream of raw rows.

Rows arrive as Parquet files. Every job keeps its progress and
state in a checkpoint folder, so it can be stopped and restarted at any point without
losing or double-counting a line:

* :func:`ingest_ledger` keeps a deduplicated typed ledger table (each line stored exactly once).
* :func:`hourly_revenue` and :func:`daily_product_units` keep running sums per hour or day of
  ``sold_at``, accepting lines up to a fixed delay after it ends.
* :func:`first_purchases` keeps each customer's earliest sale with ``applyInPandasWithState``.

Aggregates are emitted in update mode to an *update log*: each micro-batch writes its
changed rows under its own epoch folder, and the current result is the latest row per
key. A rerun of an epoch writes a new attempt folder instead of replacing files, and
readers use one complete attempt per epoch.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vitrine.operators.typed import type_ledger
from vitrine.sources.store import FileSystem

# The raw ledger's schema, which a streaming file source needs up front.
RAW_LEDGER_SCHEMA = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("sold_at", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("theme", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("qty", T.IntegerType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("discount_pct", T.DoubleType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("note", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("written_at", T.TimestampNTZType()),
])

LINE_KEY = ["sale_id", "line_no"]


def ledger_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw ledger rows arriving as Parquet files under ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(RAW_LEDGER_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def distinct_lines(stream: DataFrame) -> DataFrame:
    """Typed lines of the stream, each once, whenever its copies arrive. Spark's state keeps the
    keys seen so far. There is no watermark: neither the order of arrival nor a wrong date can
    make a line late."""
    return type_ledger(stream).dropDuplicates(LINE_KEY)


def ingest_ledger(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Keep a typed ledger table with one row per (sale_id, line_no). A micro-batch that is run
    again after a stop writes a new attempt, of which readers use one."""
    return _start_logged(distinct_lines(stream), table_dir, checkpoint_dir)


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested ledger: one complete attempt of every micro-batch."""
    folders = [folder for _, folder in _complete(FileSystem(spark), table_dir, "epoch")]
    if not folders:
        return type_ledger(spark.createDataFrame([], RAW_LEDGER_SCHEMA))
    return spark.read.parquet(*folders)


def _update_log(path: str):
    """A foreachBatch writer appending each micro-batch's changed rows under its epoch."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        attempt = f"{path}/epoch={epoch_id:012d}/attempt={uuid.uuid4().hex[:12]}"
        batch.write.mode("errorifexists").parquet(attempt)

    return write


def _complete(fs: FileSystem, path: str, prefix: str) -> list[tuple[int, str]]:
    """(number, folder) of every ``prefix=N`` folder under ``path`` with a complete attempt."""
    found = []
    for name in sorted(fs.list_dirs(path)):
        if not name.startswith(f"{prefix}="):
            continue
        attempts = sorted(a for a in fs.list_dirs(f"{path}/{name}")
                          if fs.exists(f"{path}/{name}/{a}/_SUCCESS"))
        if attempts:
            found.append((int(name.split("=", 1)[1]), f"{path}/{name}/{attempts[0]}"))
    return found


def read_update_log(spark: SparkSession, path: str, key: list[str], schema: T.StructType) -> DataFrame:
    """The current rows of an update log: for each key, its row from the latest epoch.

    Reading starts from the newest complete compaction (see :func:`compact_update_log`) and
    adds the epochs after it. Only attempts with a ``_SUCCESS`` marker count, one per epoch;
    all of them are read in one scan.
    """
    fs = FileSystem(spark)
    compactions = _complete(fs, path, "compacted")
    since = compactions[-1][0] if compactions else -1
    epochs = [folder for number, folder in _complete(fs, path, "epoch") if number > since]
    fields = schema.fieldNames()
    frames = []
    if compactions:
        frames.append(spark.read.schema(schema).parquet(compactions[-1][1])
                      .select(*fields, F.lit(since).cast("bigint").alias("_epoch")))
    if epochs:
        frames.append(spark.read.option("basePath", path).parquet(*epochs)
                      .select(*fields, F.col("epoch").cast("bigint").alias("_epoch")))
    if not frames:
        return spark.createDataFrame([], schema)
    rows = frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*fields), "_epoch").alias("_row"))
    return latest.select(*[F.col(f"_row.{c}").alias(c) for c in fields])


def compact_update_log(spark: SparkSession, path: str, key: list[str], schema: T.StructType) -> int | None:
    """Write the current rows of an update log as one compacted folder covering every
    complete epoch so far, so readers no longer scan the older epochs. Returns the last
    epoch covered, or None when there is nothing new to compact. Older folders are left in
    place; they are no longer read.
    """
    fs = FileSystem(spark)
    epochs = _complete(fs, path, "epoch")
    compactions = _complete(fs, path, "compacted")
    if not epochs or (compactions and compactions[-1][0] >= epochs[-1][0]):
        return None
    upto = epochs[-1][0]
    current = read_update_log(spark, path, key, schema)
    current.write.mode("errorifexists").parquet(f"{path}/compacted={upto:012d}/attempt={uuid.uuid4().hex[:12]}")
    return upto


def _start_logged(updates: DataFrame, log_dir: str, checkpoint_dir: str) -> StreamingQuery:
    return (updates.writeStream.outputMode("update")
            .foreachBatch(_update_log(log_dir))
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("n_lines", T.LongType()),
    T.StructField("revenue", T.DecimalType(38, 6)),
])


def hourly_revenue(stream: DataFrame, log_dir: str, checkpoint_dir: str,
                   allowed_lateness_hours: int = 24) -> StreamingQuery:
    """Running revenue per clock hour of ``sold_at``.

    A line counts when written before its hour's end plus ``allowed_lateness_hours``; later
    lines are dropped whatever arrived before, so the result does not depend on batch
    boundaries.
    """
    start = F.date_trunc("hour", F.col("sold_at")).cast("timestamp_ntz")
    end = start + F.expr("INTERVAL 1 HOUR")

    in_time = F.col("written_at") < end + F.expr(f"INTERVAL {int(allowed_lateness_hours)} HOURS")
    hours = (distinct_lines(stream).where(in_time).groupBy(start.alias("window_start"), end.alias("window_end"))
             .agg(F.count(F.lit(1)).alias("n_lines"), F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(38,6)").alias("revenue")))
    return _start_logged(hours, log_dir, checkpoint_dir)


DAILY_UNITS_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("n_lines", T.LongType()),
    T.StructField("units", T.LongType()),
])


def daily_product_units(stream: DataFrame, log_dir: str, checkpoint_dir: str,
                        allowed_lateness_hours: int = 48) -> StreamingQuery:
    """Units per product and sale day; a line counts when written before the end of its
    sale day plus ``allowed_lateness_hours``."""
    day_end = F.date_trunc("day", F.col("sold_at")).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")
    in_time = F.col("written_at") < day_end + F.expr(f"INTERVAL {int(allowed_lateness_hours)} HOURS")
    days = (distinct_lines(stream).where(in_time).groupBy(F.to_date("sold_at").alias("day"), "product_id")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("units")))
    return _start_logged(days, log_dir, checkpoint_dir)


FIRST_PURCHASE_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_sale_id", T.LongType()),
    T.StructField("first_sold_at", T.TimestampNTZType()),
    T.StructField("first_amount", T.DecimalType(38, 6)),
])

#: Customers share this many records of state. Calling Python once per customer would cost far
#: more than the work done there.
CUSTOMER_GROUPS = 512

# The lines of every first sale in a group of customers, one array per column. Times are
# microseconds since 1970; a sale without a time comes last.
_FIRST_LINES = ["customer_id", "at", "sale_id", "line_no", "micros"]
_FIRST_STATE = T.StructType([T.StructField(c, T.ArrayType(T.LongType())) for c in _FIRST_LINES])
_NO_TIME = 2**63 - 1

_MICRO = Decimal("0.000001")


def _first_lines(lines: np.ndarray) -> np.ndarray:
    """The lines (one per column) of each customer's earliest sale, each line number once."""
    customer, at, sale, line_no, _ = lines = lines[:, np.lexsort(lines[[3, 2, 1, 0]])]
    first = np.searchsorted(customer, customer)
    lines = lines[:, (at == at[first]) & (sale == sale[first])]
    fresh = np.ones(lines.shape[1], dtype=bool)
    fresh[1:] = (lines[[0, 3], 1:] != lines[[0, 3], :-1]).any(axis=0)
    return lines[:, fresh]


def _first_sales(lines: np.ndarray) -> list[tuple[int, ...]]:
    """(customer_id, sale_id, time, number of lines, their sum) of each first sale."""
    _, starts, sizes = np.unique(lines[0], return_index=True, return_counts=True)
    sums = np.add.reduceat(lines[4], starts) if len(starts) else starts
    return list(zip(*(a.tolist() for a in (lines[0, starts], lines[2, starts], lines[1, starts], sizes, sums))))


def _first_purchase(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the lines of each customer's earliest (sold_at, sale_id) sale; an earlier sale replaces
    them. Returns the customers whose first sale changed. A group's rows are handled one chunk
    at a time."""
    kept = np.array(state.get if state.exists else [[]] * len(_FIRST_LINES), dtype="int64")
    before = set(_first_sales(kept))
    for batch in batches:
        kept = _first_lines(np.hstack([kept, [batch[c].to_numpy("int64") for c in _FIRST_LINES]]))
    changed = [sale for sale in _first_sales(kept) if sale not in before]
    if changed:
        state.update(tuple(kept.tolist()))
        customers, sales, times, _, sums = zip(*changed)
        yield pd.DataFrame({"customer_id": customers, "first_sale_id": sales,
                            "first_sold_at": np.array([None if t == _NO_TIME else t for t in times], dtype="datetime64[us]"),
                            "first_amount": [Decimal(n) * _MICRO for n in sums]})


def first_purchases(stream: DataFrame, log_dir: str, checkpoint_dir: str, walk_in_customer: int = 1) -> StreamingQuery:
    """Each registered customer's first purchase, updated when an earlier sale arrives late.

    State holds the lines of each customer's current first sale, so replayed copies count once
    whenever they arrive.
    """
    typed = type_ledger(stream).where(F.col("customer_id") != walk_in_customer)
    at = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("sold_at"))
    rows = typed.select("customer_id", "sale_id", "line_no", F.coalesce(at, F.lit(_NO_TIME)).alias("at"),
                        F.coalesce((F.col("total") * F.lit(1_000_000)).cast("bigint"), F.lit(0)).alias("micros"),
                        F.pmod(F.xxhash64("customer_id"), F.lit(CUSTOMER_GROUPS)).alias("customer_group"))
    updates = rows.groupBy("customer_group").applyInPandasWithState(
        _first_purchase, FIRST_PURCHASE_SCHEMA, _FIRST_STATE, "update", GroupStateTimeout.NoTimeout)
    return _start_logged(updates, log_dir, checkpoint_dir)
