"""The corpus pipeline on a small data set."""

from __future__ import annotations

import corpus_pipeline
from tracksmith.llm.tables import read_table


def test_stages_pass_documents_on(spark, tiny):
    docs = read_table(spark, tiny, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tiny)
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= docs.count(), name
        docs = kept
    pieces = corpus_pipeline.run(spark, tiny)
    assert pieces.count() == docs.count()
    assert pieces.where("not restored").isEmpty()


def test_rows_are_told_apart_whatever_their_ids(documents, spark, tiny):
    text = " ".join(f"word{i}" for i in range(40))
    item = read_table(spark, tiny, "benchmark").where("length(text) > 60").first().text
    rows = [(7, text), (7, text), (None, text.upper()), (7, "another text of more than five words"), (None, None), (None, f"so {item} it is")]
    docs = documents(rows)
    kept = [r.text for r in corpus_pipeline.drop_near_duplicates(spark, docs, tiny).collect()]
    assert sum((t or "").lower() == text for t in kept) == 1 and len(kept) == 4
    clean = corpus_pipeline.drop_benchmark_documents(spark, docs, tiny)
    assert clean.columns == docs.columns and clean.count() == 5
