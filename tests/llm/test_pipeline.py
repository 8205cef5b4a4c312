"""The corpus pipeline on small and odd rows."""

from __future__ import annotations

import pytest

import corpus_pipeline
from embudo.llm.jobs import read


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_and_empty_tables(spark, odd, name):
    docs, stage = read(spark, odd, "documents"), dict(corpus_pipeline.STAGES)[name]
    kept = stage(spark, docs, odd)
    assert kept.columns[: len(docs.columns)] == docs.columns and 0 < kept.count() <= docs.count()
    assert stage(spark, docs.limit(0), odd).count() == 0


def test_pipeline_shards_what_it_keeps(spark, sf0001):
    found = corpus_pipeline.run(spark, sf0001)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
    assert found.count() == found.select("doc_id").distinct().count() > 0
