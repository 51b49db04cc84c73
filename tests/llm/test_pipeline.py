"""The pipeline end to end on stored tables."""

from __future__ import annotations

import corpus_pipeline
from clickflow.llm.tables import store
from tests.conftest import data_dir


def test_stages_keep_clean_documents(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = spark.read.parquet(f"{folder}/labels.parquet").filter("quality = 1")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:4]:
        before, kept = kept, store(stage(spark, kept, folder), "stage")
        assert kept.columns == docs.columns, name
        if name in ("quality classifier", "language identification"):
            assert kept.join(good, "doc_id").count() >= 0.97 * before.join(good, "doc_id").count()
    assert corpus_pipeline.run(spark, folder).select("sequence_id").distinct().count() > 100
