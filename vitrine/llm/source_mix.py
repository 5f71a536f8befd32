"""Mixing sources to target weights by fitting each source's word budget exactly.

Every source gets a share of the words by weight, at most twice what it has. Whole passes over
the source come first. What is left is a subset-sum problem, solved on the number of documents
of each length instead of on the documents: an even share of every length is taken, long
documents bring the rest down, and a bounded-knapsack table finds documents that fill what
remains. Which documents of a length are taken is decided by a seeded hash of their ids, so
runs agree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.tables import corpus_table, stored
from vitrine.operators.numbering import global_positions

WEIGHTS = (5, 2, 1)
#: Words in the mix, as a share of all words.
MIX_SHARE = 1.5
MAX_PASSES = 2
SEED = 17
#: The knapsack table covers budgets up to so many words.
TABLE_WORDS = 1 << 16
#: Documents of one length are ranked in so many separate groups.
SPREAD = 1024


def fill_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their words come as near to ``budget``
    as they can without exceeding it. ``sizes`` are distinct and positive."""
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = np.array([int(c) * budget // total for c in counts.tolist()], np.int64)
    rest = budget - int((sizes * taken).sum())
    for k in np.argsort(-sizes):
        if rest <= TABLE_WORDS:
            break
        more = min(int(counts[k] - taken[k]), -(-(rest - TABLE_WORDS) // int(sizes[k])), rest // int(sizes[k]))
        taken[k] += more
        rest -= more * int(sizes[k])
    # Bit b of `reached` says whether some of the items so far have b words together.
    items, reached, before, within = [], 1, [], (1 << (rest + 1)) - 1
    for k in np.argsort(sizes):
        left, lot = int(counts[k] - taken[k]), 1
        while left and sizes[k] <= rest and not reached >> rest & 1:
            lot = min(lot, left)
            before.append(reached)
            items.append((k, lot))
            reached |= reached << lot * int(sizes[k]) & within
            left, lot = left - lot, lot * 2
    at = (reached & within).bit_length() - 1
    for (k, lot), earlier in zip(reversed(items), reversed(before)):
        if not earlier >> at & 1:
            taken[k] += lot
            at -= lot * int(sizes[k])
    return taken


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = MIX_SHARE) -> DataFrame:
    """Add ``target`` to ``sizes`` (source, source_size; one row per source).

    Sources in order of code points, null last, get the weights in turn. A target stops at
    ``MAX_PASSES`` times its source, and what it leaves is shared again by weight. Only a few
    sums reach the driver, whatever the number of sources.
    """
    ordered = global_positions(sizes, [F.col("source").asc_nulls_last()], "_place")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("_place") % len(weights) + 1).cast("int"))
    ordered = stored(ordered.select("source", "source_size", weight.alias("_weight")), "source-mix")
    limit, level = F.col("source_size") * MAX_PASSES, 0.0
    budget = share * (ordered.agg(F.sum("source_size")).first()[0] or 0)
    while True:
        full = limit <= F.col("_weight") * level
        used, open_ = ordered.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("_weight")))).first()
        if not open_ or (budget - (used or 0)) / open_ <= level:
            break
        level = (budget - (used or 0)) / open_
    return ordered.select("source", "source_size", F.least(limit.cast("double"), F.col("_weight") * level).alias("target"))


def _fit_source(lengths: pd.DataFrame) -> pd.DataFrame:
    """Passes over a source and extra documents per length. One row per length that occurs, so
    a source of n words has at most sqrt(2 n) rows."""
    size, target = int(lengths["source_size"].iloc[0]), float(lengths["target"].iloc[0])
    passes = min(int(target // size), MAX_PASSES)
    extra = fill_budget(lengths["size"].to_numpy(np.int64), lengths["n"].to_numpy(np.int64), round(target - passes * size))
    return lengths[["_key", "size"]].assign(passes=passes, extra=extra)


def _key(source: str = "source"):
    """The source as a text that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("_key")


def word_count(text: str = "text"):
    """Words of the whole text; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def mix_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = MIX_SHARE) -> tuple[DataFrame, DataFrame]:
    """How to mix ``docs`` (doc_id, source, size): the targets per source, and per source and
    size the ``passes`` and the largest ``order`` of the documents taken once more."""
    order = F.xxhash64(F.lit(SEED), F.col("doc_id"))
    docs = docs.select(_key(), "source", "size", order.alias("order"), F.shiftrightunsigned(order, 54).alias("_group"))
    totals = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(totals, weights, share).withColumn("_key", _key()), "source-mix")
    groups = stored(docs.where("size > 0").groupBy("_key", "size", "_group").agg(F.count(F.lit(1)).alias("n")), "source-mix")
    lengths = groups.groupBy("_key", "size").agg(F.sum("n").alias("n")).join(targets, "_key")
    fitted = stored(lengths.groupBy("_key").applyInPandas(_fit_source, "_key string, size bigint, passes int, extra bigint"), "source-mix")

    # The last document taken lies in one group of its length; only that group is ranked.
    running = Window.partitionBy("_key", "size").orderBy("_group").rowsBetween(Window.unboundedPreceding, 0)
    ends = (groups.withColumn("_upto", F.sum("n").over(running)).join(fitted.where("extra > 0"), ["_key", "size"])
            .where("extra <= _upto AND extra > _upto - n")
            .select("_key", "size", "_group", (F.col("extra") - F.col("_upto") + F.col("n")).alias("_rank")))
    ranked = docs.join(ends, ["_key", "size", "_group"]).withColumn(
        "_at", F.row_number().over(Window.partitionBy("_key", "size", "_group").orderBy(F.col("order"))))
    last = ranked.where("_at = _rank").select("_key", "size", "_group", F.col("order").alias("_last"))
    return targets, fitted.join(last, ["_key", "size"], "left").select("_key", "size", "passes", "_group", "_last")


def copies_taken(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``copies``, how often the mix takes each row of ``docs`` (doc_id, source, size, ...)."""
    order = F.xxhash64(F.lit(SEED), F.col("doc_id"))
    group = F.shiftrightunsigned(order, 54)
    again = (group < F.col("_group")) | ((group == F.col("_group")) & (order <= F.col("_last")))
    return (docs.withColumn("_key", _key()).join(plan, ["_key", "size"], "left")
            .withColumn("copies", F.coalesce(F.col("passes") + F.coalesce(again.cast("int"), F.lit(0)), F.lit(0)))
            .drop("_key", "passes", "_group", "_last"))


def mixed_words(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, source): its size in words, its source's size and
    target, and the words that the mix takes from it, repeats counted.

    Texts without words take nothing. Rows without a source form a source of their own. Rows
    that repeat an id within a source and size are taken together.
    """
    sized = stored(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "source", word_count().alias("size")), "source-mix")
    targets, plan = mix_plan(sized)
    return (copies_taken(sized, plan).withColumn("_key", _key()).join(targets.drop("source"), "_key")
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix of the whole corpus."""
    return mixed_words(corpus_table(spark, root, "documents"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with all their columns, each as often as the mix takes it."""
    def sized(rows: DataFrame) -> DataFrame:
        return rows.select(F.struct(*rows.columns).alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), "source", word_count().alias("size"))

    plan = mix_plan(stored(sized(docs).drop("row"), "source-mix"))[1]
    taken = copies_taken(sized(docs), plan).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
