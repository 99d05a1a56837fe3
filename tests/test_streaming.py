"""Streams: the incremental evaluation equals the batch result, and restarts add nothing."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from boxwise import jobs
from boxwise.streaming.evaluation import IncrementalEvaluation, start_incremental_evaluation
from boxwise.streaming.uploads import intake_result, start_upload_intake


def test_incremental_evaluation_equals_batch(spark, tiny):
    root = tempfile.mkdtemp(prefix="stream-eval-")
    preds = spark.read.parquet(f"{tiny}/predictions.parquet")
    # Two delivery files: rows scored before and after the median time, copies included.
    cut = preds.select(F.percentile_approx("scored_at", 0.5)).first()[0]
    preds.filter(F.col("scored_at") <= cut).write.parquet(f"{root}/src/part=1")
    preds.filter(F.col("scored_at") > cut).write.parquet(f"{root}/src/part=2")
    m, i, lab = (spark.read.parquet(f"{tiny}/{n}.parquet") for n in ("manifests", "image_files", "label_files"))
    state = IncrementalEvaluation(spark, f"{root}/state", m, i, lab)
    start_incremental_evaluation(state, f"{root}/src/*", f"{root}/ckpt", max_files_per_trigger=1).awaitTermination()
    start_incremental_evaluation(state, f"{root}/src/*", f"{root}/ckpt", max_files_per_trigger=1).awaitTermination()
    got = state.result()
    expected = jobs.evaluate_checkpoints(spark, tiny).select(*got.columns)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


@pytest.mark.parametrize("parts", [0, 3])
def test_upload_intake_restart(spark, tiny, parts):
    """The table is one file, or a folder of part files."""
    root, source = tempfile.mkdtemp(prefix="stream-intake-"), tiny
    if parts:
        source = f"{root}/tables"
        spark.read.parquet(f"{tiny}/image_files.parquet").repartition(parts).write.parquet(f"{source}/image_files.parquet")
    for _ in range(2):
        start_upload_intake(spark, f"{source}/image_files.parque[t]", f"{root}/out", f"{root}/ckpt").awaitTermination()
    out = intake_result(spark, f"{root}/out")
    files = spark.read.parquet(f"{tiny}/image_files.parquet").filter(F.col("path").startswith("inbox/uploads/"))
    assert out.count() == files.count()
    assert out.select("path").distinct().count() == out.count()
