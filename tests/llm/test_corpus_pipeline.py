"""The corpus pipeline over the small tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_pass_documents_on(spark, medium_dir):
    documents = spark.read.parquet(f"{medium_dir}/documents.parquet")
    kept = corpus_pipeline.run(spark, medium_dir)
    assert kept.columns[: len(documents.columns)] == documents.columns
    ids = [row.doc_id for row in kept.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and 0 < len(ids) < documents.count()


def test_stages_take_empty_documents(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.where("false"), small_dir).count() == 0
