"""Mixes in which a domain holds less than its share."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordo.llm import mixing


def test_scarce_domains_do_not_shrink_the_mix(spark):
    rows = [(i, f"river stone {i % 7} under light {i % 11} garden" + (" blorp blorp" if i % 40 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labelled = docs.select("doc_id", "text", F.when(F.col("doc_id") % 40 == 0, "rude").otherwise("plain").alias("domain"))
    weights = {"plain": 0.8, "rude": 0.2}
    assert mixing.draw_mix(docs, labelled, weights).count() > 390
    got = mixing.mix_documents(docs, labelled, weights, repeat=True).collect()
    total = sum(r.tokens * r.rate for r in got)
    assert sum(r.tokens * r.rate * r.posteriors["rude"] for r in got) / total == pytest.approx(0.2, abs=0.01)
    assert total > sum(r.tokens for r in got) and all(r.rate > 1 for r in got if r.doc_id % 40 == 0)
