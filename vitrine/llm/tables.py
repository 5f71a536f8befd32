"""Reading the corpus tables and keeping working tables in the shared folder."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.session import work_dir


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the corpus, a Parquet dataset under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    What several later steps read is then computed once, survives a lost executor, and is
    read by column.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bits of the bitmap that ``maybe_among`` sends to every task: 8 MB, whatever the size of the data.
BITMAP_BITS, BITMAP_PART = 1 << 26, 1 << 15


def maybe_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``maybe``: false only where ``key`` is surely not in ``wanted``.

    Used before a join that needs few of the rows, so that the texts of the others are not
    shuffled. The keys become bits of a bitmap with a fixed size; with very many keys it holds
    back fewer rows, and the join after it stays right. A null key is not among any.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(BITMAP_BITS))
    part, at = (bit / BITMAP_PART).cast("int"), bit % BITMAP_PART
    bits = (wanted.where(F.col(key).isNotNull()).select(part.alias("_part"), at.alias("_at"))
            .groupBy("_part").agg(F.bitmap_construct_agg("_at").alias("_bits")))
    byte = F.conv(F.hex(F.expr("substring(_bits, int(_at div 8) + 1, 1)")), 16, 10).cast("int")
    is_set = byte.bitwiseAND(F.expr("shiftleft(1, int(_at % 8))")) != 0
    return (rows.withColumns({"_part": part, "_at": at}).join(F.broadcast(bits), "_part", "left")
            .withColumn("maybe", F.col(key).isNotNull() & F.coalesce(is_set, F.lit(False))).drop("_part", "_at", "_bits"))


def labelled_sample(docs: DataFrame, ids: DataFrame, label: str, count: int, usable: Column | None = None) -> list[Row]:
    """(doc_id, text, ``label``, n_labelled) of up to ``count`` documents of each label among
    ``ids`` (doc_id, ``label``): those whose ids hash lowest, so that every run takes the same.
    ``n_labelled`` is the number of all documents with that label among ``ids``, also of those
    that are not ``usable`` and so never chosen.

    Only ids are joined and ranked. The chosen ones are at most ``count`` per label, so they can
    be sent to the documents, whose texts stay where they are.
    """
    usable = F.lit(True) if usable is None else usable
    ids = ids.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    sizes = ids.groupBy(label).agg(F.count_if(usable).alias("_n"), F.count(F.lit(1)).alias("_all"))
    # Hashes are spread evenly, so about 2 * count ids of a label lie below this place and are
    # ranked, however many there are.
    order = F.xxhash64("doc_id")
    place = (order / F.lit(2.0 ** 64) + 0.5) * F.col("_n")
    rank = F.row_number().over(Window.partitionBy(label).orderBy(order, "doc_id"))
    chosen = (ids.where(usable).join(F.broadcast(sizes), label).where(place <= 2 * count)
              .withColumn("_rank", rank).where(F.col("_rank") <= count).select("doc_id", F.col(label).alias("_label"), "_all").distinct())
    rows = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    return (rows.select("doc_id", "text", F.col("_label").alias(label), F.col("_all").alias("n_labelled"))
            .orderBy(order, "doc_id", "text").collect())


def sample_weights(labels: np.ndarray, n_labelled: np.ndarray) -> np.ndarray:
    """How many documents each one of a sample stands for, scaled to a mean of one: with these
    weights every label has the share in the sample that it has among all labelled documents."""
    _, at, sampled = np.unique(labels, return_inverse=True, return_counts=True)
    weights = n_labelled / sampled[at]
    return weights / weights.mean() if len(weights) else weights
