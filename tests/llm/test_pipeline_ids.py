"""Documents that share an id; all texts are made up for the test."""

from __future__ import annotations

import corpus_pipeline


def test_different_texts_under_one_id_stay(spark):
    first, second = (" ".join(f"{c}{k}" for k in range(40)) for c in "ab")
    docs = spark.createDataFrame([(1, first), (1, second), (1, second), (2, first)], "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == [(1, first), (1, second)]
