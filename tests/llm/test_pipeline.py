"""The corpus pipeline on a small table."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept.count(), stage(spark, kept, small_dir)
        assert kept.columns == docs.columns and 0 < kept.count() <= before
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.select("doc_id").distinct().count() == kept.count()
