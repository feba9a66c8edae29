"""Samples to fit models on stay small if many rows share one text or have none."""

from __future__ import annotations

from ordo.llm import quality_model


def test_null_texts_are_thinned_like_other_rows(spark, monkeypatch):
    rows = [(i, None if i % 3 else f"river stone {i}", i % 2) for i in range(3000)]
    sizes = []
    monkeypatch.setattr(quality_model, "fit_additive", lambda x, y: sizes.append(len(x)))
    quality_model.fit_quality(spark.createDataFrame(rows, "doc_id bigint, text string, quality int"), max_documents=300)
    assert 200 < sizes[0] < 400
