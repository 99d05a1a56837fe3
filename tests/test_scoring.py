"""Scoring with supplied models, pictures and the upload stream, on small images made for the tests."""

from __future__ import annotations

import tempfile
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest

from boxwise.functions.png import decode_bgr, encode_png_rgb
from boxwise.plans import scoring
from boxwise.sources.images import PIECE_BYTES, in_pieces
from boxwise.streaming.scoring import scored_uploads, start_upload_scoring

RED, BLUE = (10, 20, 230), (230, 90, 50)  # blue, green, red
MODEL = "results/run_a/weights/best.pt"
MODELS = "model_path string, dataset string, task string, prototypes array<struct<class_id:bigint,blue:int,green:int,red:int,reach:int>>"


def _png(shapes, height=40, width=60):
    image = np.full((height, width, 3), 128, np.uint8)
    for (x1, y1, x2, y2), color in shapes:
        image[y1:y2, x1:x2] = color
    return encode_png_rgb(height, width, np.ascontiguousarray(image[:, :, ::-1]).tobytes())


def _array(content):
    height, width, data = decode_bgr(bytes(content))
    return np.frombuffer(data, np.uint8).reshape(height, width, 3)


@pytest.fixture(scope="module")
def models(spark):
    return spark.createDataFrame([(MODEL, "d", "detect", [(0, *RED, 10), (0, 12, 20, 230, 5), (3, *BLUE, 10)])], MODELS)


@pytest.fixture(scope="module")
def images(spark):
    two = [((5, 5, 25, 15), RED), ((30, 10, 50, 30), BLUE)]
    rows = [("d/val/images/a.png", "d", _png(two)), ("d/val/images/b.png", "d", _png([])), ("d/val/images/c.png", "d", b"no image")]
    return spark.createDataFrame(rows, "image_path string, dataset string, content binary")


def test_detections(images, models):
    scored = scoring.score_images(images, models)
    boxes = [tuple(r)[2:] for r in scoring.detection_rows(scored).collect()]
    a = "d/val/images/a.png"
    sure = [round(n / (n + 16), 6) for n in (400, 200)]
    assert sorted(boxes) == [(a, 0, 3, sure[0], 30.0, 10.0, 50.0, 30.0), (a, 1, 0, sure[1], 5.0, 5.0, 25.0, 15.0)]
    polygons = {r.class_id: r.polygon for r in scoring.segment_rows(scored).collect()}
    assert sorted(zip(polygons[0][::2], polygons[0][1::2], strict=True)) == [(5, 5), (5, 15), (25, 5), (25, 15)]
    times = scoring.stage_timings(scored).collect()
    assert sorted((r.image_path[-5], r.stage) for r in times) == sorted((i, s) for i in "ab" for s in scoring.STAGES)
    assert all(r.seconds >= 0 and r.shown == f"{r.seconds:.4f}" for r in times)


def test_validation_of_models(spark, models):
    """One of two red objects and the blue one are found; a red one has another colour in the image."""
    shapes = [((6, 4, 24, 16), RED), ((30, 8, 48, 28), BLUE), ((6, 24, 24, 36), (0, 0, 0))]
    line = "{} " + " ".join(["{}"] * 8)
    labels = []
    for class_id, (x1, y1, x2, y2) in zip((0, 3, 0), (box for box, _ in shapes), strict=True):
        corners = [(x1, y1), (x2, y1), (x2, y2), (x1, y2)]
        labels.append(line.format(class_id, *(v for x, y in corners for v in ((x + 0.001) / 60, (y + 0.001) / 40))))
    now = datetime(2026, 5, 1)
    manifest = "train: train/images\nval: val/images\nnames: {0: ball, 3: goal-keeper, 4: flag}\n"
    manifests = spark.createDataFrame([("d/data.yaml", now, manifest)], "manifest_path string, modified_at timestamp, yaml_text string")
    files = [("d/val/images/a.png", now, 1, _png(shapes)), ("d/val/images/b.png", now, 1, _png([])), ("d/train/images/a.png", now, 1, _png(shapes))]
    image_files = spark.createDataFrame(files, "path string, modified_at timestamp, length bigint, content binary")
    texts = [("d/val/labels/a.txt", "\n".join(labels)), ("d/val/labels/b.txt", ""), ("d/train/labels/a.txt", labels[0])]
    label_files = spark.createDataFrame(texts, "path string, content string")
    rows = scoring.validate_models(models, manifests, image_files, label_files).orderBy("class_id").collect()
    found = [(r.run_id, r.checkpoint, r.class_id, r.class_name, r.support, r.predictions, r.tp, r.precision, r.recall) for r in rows]
    assert found == [("run_a", "best.pt", 0, "ball", 2, 1, 1, 1.0, 0.5), ("run_a", "best.pt", 3, "goal-keeper", 1, 1, 1, 1.0, 1.0)]
    assert [round(r.map50_95, 6) for r in rows] == [round(51 / 101, 6), 1.0]


def test_pixels_are_held_in_pieces():
    pieces = [*in_pieces(((PIECE_BYTES // 2, k) for k in range(5)), pa.int32())]
    assert [p.to_pylist() for p in pieces] == [[0, 1], [2, 3], [4]]


def test_uploads_are_scored_once(spark, models):
    """Uploads are delivered twice in a file, again in a later file, and after a restart."""
    root = tempfile.mkdtemp(prefix="stream-score-")
    png, now = _png([((5, 5, 25, 15), RED)]), datetime(2026, 5, 1)

    def deliver(part, names):
        rows = [(f"inbox/uploads/{n}.png", now, len(png), png) for n in names] + [("d/val/images/a.png", now, 1, png)]
        spark.createDataFrame(rows, "path string, modified_at timestamp, length bigint, content binary").coalesce(1).write.parquet(f"{root}/in/part={part}")

    for part, names in enumerate(["aab", "bc", "a"]):
        deliver(part, names)
        start_upload_scoring(spark, f"{root}/in/*", models, f"{root}/out", f"{root}/checkpoint", files_per_batch=1).awaitTermination()
    rows = scored_uploads(spark, f"{root}/out").orderBy("path").collect()
    assert [r.path[-5] for r in rows] == ["a", "b", "c"]
    assert rows[0].label_text == "0 0.25 0.25 0.3333333333333333 0.25\n" and len(rows[0].detections) == 1
    assert min(rows[0].seconds) >= 0 and _array(rows[0].annotated).shape == (40, 60, 3)


def test_few_uploads_take_few_tasks(spark, models):
    """Only the memory of seen uploads has a task for every partition, not each step of the scoring."""
    root, png = tempfile.mkdtemp(prefix="stream-tasks-"), _png([((5, 5, 25, 15), RED)])
    rows = [("inbox/uploads/a.png", datetime(2026, 5, 1), len(png), png)]
    spark.createDataFrame(rows, "path string, modified_at timestamp, length bigint, content binary").coalesce(1).write.parquet(f"{root}/in")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 30)
    try:
        query = start_upload_scoring(spark, f"{root}/in", models, f"{root}/out", f"{root}/checkpoint")
        query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds}
    wide = [s for s in stages if (info := tracker.getStageInfo(s)) and info.numCompletedTasks >= 30]
    assert scored_uploads(spark, f"{root}/out").count() == 1
    assert 1 <= len(wide) <= 4
