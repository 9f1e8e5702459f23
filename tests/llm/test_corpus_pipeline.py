"""The pipeline's stages on stored documents: what goes, what stays, and what is returned."""

import os

import corpus_pipeline
from tests.conftest import data_root


def test_each_stage_does_its_part(spark):
    folder = os.path.join(data_root(), "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = set(docs.columns), docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        assert set(docs.columns) == columns, name
        assert 0 < docs.count() <= kept, name
        kept = docs.count()
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.count() == kept and tokens.where("n_tokens = 0").count() == docs.where("coalesce(text, '') = ''").count()
