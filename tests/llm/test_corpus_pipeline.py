"""The corpus pipeline over the small tables: every stage keeps the columns it should."""

from __future__ import annotations

import corpus_pipeline


def test_stages_follow_each_other(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_root)
        assert docs.columns == columns, name
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left and left <= ids
        ids = left
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, small_root)
    assert {r.doc_id for r in encoded.select("doc_id").collect()} == ids and encoded.where("n_tokens < 2").isEmpty()
