"""What each filter of a corpus removes, in every order in which the filters can run.

A filter that runs late looks harmless when earlier ones already took what it would take. So
all orders are compared at once. Which documents are left depends only on the set of filters
that have run, not on their order, so the states between filters form a lattice: one state per
subset, one edge per filter added to a subset. A document counts in every state whose filters it
passes, and what an edge removes is the difference between its two states. The number of orders
that run over an edge is the number of paths that reach it times the number that leave it; the
removals weighted by it give the filter's Shapley total, and the steps of each single order are
read from the same edges.

Documents are only grouped by the set of filters that they fail. What follows works on at most
``2 ** n`` rows per part of the corpus.
"""

from __future__ import annotations

import json
from functools import reduce
from itertools import permutations
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.tables import corpus_table

#: Characters between words.
SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
SYMBOLS = "[#$%&*|]"


def paths_over_edges(n_filters: int) -> dict[tuple[int, int], int]:
    """How many orders of all filters add filter ``k`` when exactly those in ``state`` have run,
    by (state, k). Bit ``k`` of a state stands for filter ``k``."""
    full = 2 ** n_filters - 1
    reach, leave = [0] * (full + 1), [0] * (full + 1)
    reach[0] = leave[full] = 1
    edges = [(state, k) for state in range(full + 1) for k in range(n_filters) if not state >> k & 1]
    for state, k in edges:
        reach[state | 1 << k] += reach[state]
    for state, k in reversed(edges):
        leave[state] += leave[state | 1 << k]
    return {(state, k): reach[state] * leave[state | 1 << k] for state, k in edges}


def _steps(names: str) -> str:
    """Every step of every order as JSON: which filter runs, and after which others."""
    steps = []
    for order in permutations(range(len(names))):
        state = 0
        for step, k in enumerate(order, 1):
            steps.append({"filter_order": "".join(names[i] for i in order), "step": step, "state": state, "k": k})
            state |= 1 << k
    return json.dumps(steps)


def audit_filters(docs: DataFrame, part: Column, failures: dict[str, Column], lost: dict[str, Column]) -> DataFrame:
    """One row per part of the corpus, order of the filters and step.

    ``failures`` gives each filter, named by one letter, the condition that fails a document;
    ``lost`` names conditions of documents whose loss is counted. Null conditions are false, and
    a null part is the empty string. An empty table has no parts and gives no rows.

    Counts within the part: ``kept`` after the step, ``removed`` by it, ``redundant`` (fail the
    step's filter but were gone before), ``unique_fails`` (fail this filter only), one count of
    removed documents per entry of ``lost``, and ``shapley``, the removals of the filter summed
    over all orders.
    """
    names, n, full = "".join(failures), len(failures), 2 ** len(failures) - 1
    failed = reduce(add, (F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(failures.values())))
    sets = (docs.select(F.coalesce(part, F.lit("")).alias("part"), failed.alias("failed"),
                        *(F.when(is_lost, 1).otherwise(0).alias(name) for name, is_lost in lost.items()))
            .groupBy("part", "failed").agg(F.count(F.lit(1)).alias("kept"), *(F.sum(name).alias(name) for name in lost)))
    passes = F.col("failed").bitwiseAND(F.col("state")) == 0
    counts = ["kept", *lost]
    states = (sets.withColumn("state", F.explode(F.sequence(F.lit(0), F.lit(full))))
              .groupBy("part", "state").agg(*(F.sum(F.when(passes, F.col(c)).otherwise(0)).alias(c) for c in counts))
              .groupBy("part").agg(F.array_sort(F.collect_list(F.struct("state", *counts))).alias("at")))
    kept_in = lambda state, count="kept": F.col("at")[state][count]
    paths = paths_over_edges(n)
    totals = [reduce(add, ((kept_in(state) - kept_in(state | 1 << k)) * w for (state, j), w in paths.items() if j == k))
              for k in range(n)]
    step = F.explode(F.from_json(F.lit(_steps(names)), "array<struct<filter_order string, step int, state int, k int>>"))
    rows = (states.select("part", "at", F.array(*totals).alias("totals"), step.alias("s"))
            .select("part", "at", "totals", "s.*").withColumn("bit", F.expr("shiftleft(1, k)")))
    after = F.col("state") + F.col("bit")
    removed = lambda count="kept": kept_in(F.col("state"), count) - kept_in(after, count)
    return rows.select(
        "part", "filter_order", "step", kept_in(after).alias("kept"), removed().alias("removed"),
        (kept_in(0) - kept_in(F.col("bit")) - removed()).alias("redundant"),
        (kept_in(full - F.col("bit")) - kept_in(full)).alias("unique_fails"),
        *(removed(name).alias(name) for name in lost), F.col("totals")[F.col("k")].alias("shapley"))


def repeats_earlier_text(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, digest, ...) with ``repeats``: whether a smaller doc_id has the same digest.

    Only digests found on several documents are joined back, and a very common one costs one
    row per task before that."""
    shared = (docs.groupBy("digest").agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last"))
              .where("_first < _last").select("digest", "_first"))
    return (docs.join(shared, "digest", "left")
            .withColumn("repeats", F.coalesce(F.col("_first") < F.col("doc_id"), F.lit(False))).drop("_first"))


def audit_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of five text filters over ``docs`` (doc_id, text, source), in all their orders.

    A document fails A with fewer than 50 words, B with fewer than 65 % distinct words, C with
    more than 5 % capitals A-Z, D with a symbol such as ``#``, and E when a document with a
    smaller id has the same text, removed or not. A null text is empty. ``labels`` (doc_id,
    quality, toxic) tell which removed documents were good and which toxic; of several labels of
    a document, one that says so is enough. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    facts = (docs.select("doc_id", "source", text.alias("text"), words.alias("words"))
             .select("doc_id", "source", F.size("words").alias("n"), F.size(F.array_distinct("words")).alias("n_distinct"),
                     (100 * F.regexp_count("text", F.lit("[A-Z]")) > MAX_CAPITAL_PERCENT * F.length("text")).alias("capitals"),
                     F.col("text").rlike(SYMBOLS).alias("symbols"), F.unhex(F.sha2("text", 256)).alias("digest")))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit_filters(repeats_earlier_text(facts).join(known, "doc_id", "left"), F.col("source"), {
        "A": F.col("n") < MIN_WORDS,
        "B": 100 * F.col("n_distinct") < MIN_DISTINCT_PERCENT * F.col("n"),
        "C": F.col("capitals"),
        "D": F.col("symbols"),
        "E": F.col("repeats"),
    }, {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit over the whole corpus."""
    return audit_text_filters(corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels"))
