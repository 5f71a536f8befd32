"""Preference pairs for training: one prompt, a chosen and a rejected completion.

Two conversations of a pair agree up to some turn. That common prefix is rendered once, as the
prompt; what follows is rendered for either side, with a mask that is set only on the
assistant's turns. The first turn where the sides differ is found by one grouped hash per turn:
the hashes of equal turns cancel out. Turns stay rows of their own, so a conversation of any
length is never gathered in one place; written in the order of (pair_id, part, turn), they are
the examples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROMPT, CHOSEN, REJECTED = "prompt", "chosen", "rejected"
TURN_FORMAT = "<|%s|>\n%s<|end|>\n"
LEARNED_ROLE = "assistant"
_LAST = (1 << 63) - 1


def _turns(side: DataFrame, part: str) -> DataFrame:
    """Distinct turns of one side, each with the hash of what it says."""
    place = F.coalesce(F.col("turn").cast("bigint"), F.lit(_LAST)).alias("turn")
    return (side.select("pair_id", place, "role", "text").distinct()
            .withColumns({"part": F.lit(part), "_hash": F.xxhash64(F.col("role").isNull(), "role", F.col("text").isNull(), "text")}))


def rendered(role: str = "role", text: str = "text") -> Column:
    """A turn as the model reads it; a null role is written as unknown, a null text as empty."""
    return F.format_string(TURN_FORMAT, F.coalesce(role, F.lit("unknown")), F.coalesce(text, F.lit("")))


def preference_examples(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per turn of the pairs in ``chosen`` and ``rejected`` (pair_id, turn, role, text): the
    ``part`` it belongs to (prompt, chosen or rejected), its rendered ``text``, and whether it is
    ``learned``.

    Turns count in the order of their numbers, those without a number last; repeated rows count
    once, other columns are ignored. A pair that has only one side has no prompt. A pair of equal
    conversations is all prompt. Turns without a pair_id belong to no pair and are left out.
    """
    turns = _turns(chosen, CHOSEN).union(_turns(rejected, REJECTED)).where("pair_id IS NOT NULL")
    parting = (turns.groupBy("pair_id", "turn").agg(F.bit_xor("_hash").alias("_left")).where("_left <> 0")
               .groupBy("pair_id").agg(F.min("turn").alias("_parts_at")))
    placed = turns.join(parting, "pair_id", "left").withColumn("_common", F.coalesce(F.col("turn") < F.col("_parts_at"), F.lit(True)))
    return (placed.where(~F.col("_common") | (F.col("part") == CHOSEN))
            .select("pair_id", F.when(F.col("_common"), F.lit(PROMPT)).otherwise(F.col("part")).alias("part"),
                    F.when(F.col("turn") != _LAST, F.col("turn")).alias("turn"), rendered().alias("text"),
                    (~F.col("_common") & F.coalesce(F.col("role") == LEARNED_ROLE, F.lit(False))).alias("learned")))
