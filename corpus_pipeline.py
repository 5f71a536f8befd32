"""From raw documents to training tokens, one stage after the other.

Every stage works on all rows that the one before kept. All but the last return the columns of
``documents``; each result is written as Parquet and read again as the input of the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import near_duplicates, quality_rules, sentence_pieces, source_mix, toxicity
from vitrine.llm.tables import corpus_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not like known toxic ones."""
    index = toxicity.labelled_index(docs, corpus_table(spark, sf_dir, "labels"), F.lit(True))
    return toxicity.drop_toxic_documents(docs, index)


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    model = quality_rules.trained_labeller(docs, corpus_table(spark, sf_dir, "labels"))
    return quality_rules.keep_good_documents(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id. Of rows that
    repeat an id, one stays; rows without an id all stay."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mix.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in the mix."""
    return sentence_pieces.encode_documents(docs, sentence_pieces.model_bytes()).select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_quality),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("SentencePiece ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline/" + name.replace(" ", "-"))
    return docs
