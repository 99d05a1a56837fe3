"""Dataset preparation and finished detections on small hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest

from boxwise.functions.png import encode_png_rgb
from boxwise.plans import datasets, detections

MANIFEST = "train: train/images\nval: valid/images\nnames: {0: ball, 3: \"7\", 4: corner-flag}\n"
PNG = encode_png_rgb(20, 40, bytes(20 * 40 * 3))  # 40 wide, 20 high
T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)

# Made-up label text with the faults real files carry: CRLF, blank and
# repeated lines, an unknown class, a bad number, an odd count, exponents.
LABELS = "0 0.1 0.1 0.5 0.1 0.5 0.5\r\n\r\n3 1e-1 0.2 0.3 0.4\r\n9 0.1 0.1 0.2 0.2\nx 0.1 0.1\n0 0.1 abc\n0 0.1 0.2 0.3\n0 0.1 0.1 0.5 0.1 0.5 0.5"


@pytest.fixture(scope="module")
def tables(spark):
    manifests = spark.createDataFrame([("pitch/data.yaml", T0, MANIFEST)], "manifest_path string, modified_at timestamp, yaml_text string")
    images = spark.createDataFrame(
        [
            ("pitch/train/images/a.jpg", T0, len(PNG), PNG),
            ("pitch/train/images/a.png", T0, len(PNG), PNG),  # shares a.txt
            ("pitch/train/images/b.jpg", T0, 10, PNG[:10]),  # truncated
            ("pitch/train/images/c.PNG", T0, len(PNG), PNG),  # not scanned
            ("pitch/valid/images/d.jpg", T0, len(PNG), PNG),  # empty label file
            ("pitch/valid/images/e.jpg", T0, len(PNG), PNG),  # no label file
        ],
        "path string, modified_at timestamp, length bigint, content binary",
    )
    labels = spark.createDataFrame(
        [
            ("pitch/train/labels/a.txt", T0, len(LABELS), LABELS),
            ("pitch/train/labels/b.txt", T0, 20, "0 0.1 0.1 0.2 0.2\n"),
            ("pitch/valid/labels/d.txt", T0, 0, ""),
            ("pitch/valid/labels/zz.txt", T0, 0, ""),
        ],
        "path string, modified_at timestamp, length bigint, content string",
    )
    return manifests, images, labels


def test_prepare_annotations(tables):
    rows = datasets.prepare_annotations(*tables).collect()
    a = sorted((r.image_path, r.ann_idx, r.class_id, r.x1, r.y1, r.x2, r.y2) for r in rows if r.image_path.endswith("a.jpg"))
    assert a == [
        ("pitch/train/images/a.jpg", 0, 0, 4, 2, 20, 10),
        ("pitch/train/images/a.jpg", 1, 3, 4, 4, 12, 8),
        ("pitch/train/images/a.jpg", 2, 0, 4, 2, 20, 10),
    ]
    assert {r.image_path for r in rows} == {"pitch/train/images/a.jpg", "pitch/train/images/a.png"}
    assert [r.class_name for r in rows if r.ann_idx == 1][0] == "7"


def test_quarantine_and_objects(tables):
    q = {(r.label_path, r.line_no): r.reason for r in datasets.quarantine_label_lines(*tables).collect()}
    assert q == {
        ("pitch/train/labels/a.txt", 4): "unknown_class",
        ("pitch/train/labels/a.txt", 5): "bad_class",
        ("pitch/train/labels/a.txt", 6): "bad_number",
        ("pitch/train/labels/a.txt", 7): "odd_count",
        ("pitch/train/labels/b.txt", 1): "undecodable_image",
    }
    per = {r.image_path: r for r in datasets.objects_per_image(*tables).collect()}
    assert per["pitch/valid/images/d.jpg"].objects == [] and per["pitch/valid/images/d.jpg"].n_objects == 0
    assert "pitch/valid/images/e.jpg" not in per
    assert [o.ann_idx for o in per["pitch/train/images/a.png"].objects] == [0, 1, 2]


def test_duplicates_and_health(tables):
    dups = [(r.ann_a, r.ann_b, r.iou) for r in datasets.duplicate_label_objects(*tables).collect() if r.image_path.endswith("a.jpg")]
    assert dups == [(0, 2, 1.0)]
    health = {r.split: r for r in datasets.dataset_health(*tables).collect()}
    assert health["train"].undecodable == 1 and health["train"].unscanned == 1
    assert health["val"].missing_labels == 1 and health["val"].empty_labels == 1 and health["val"].orphan_labels == 1


PRED = (
    "pred_id bigint, run_id string, checkpoint string, image_path string, det_idx int, class_id int, confidence double,"
    " x1 double, y1 double, x2 double, y2 double, polygon array<double>, scored_at timestamp"
)


def test_finalize_and_captions(spark, tables):
    manifests, images, _ = tables
    preds = spark.createDataFrame(
        [
            (1, "r", "last.pt", "pitch/train/images/a.jpg", 0, 0, 0.876, 1.9, 2.5, 21.7, 10.2, None, T0),
            (2, "r", "last.pt", "pitch/train/images/a.jpg", 1, 0, 0.05, 1.0, 1.0, 5.0, 5.0, None, T0),  # under the cut
            (3, "r", "last.pt", "pitch/train/images/a.jpg", 2, 9, 0.125, 0.0, 0.0, 4.0, 4.0, None, T0),
            (4, "r", "last.pt", "pitch/train/images/b.jpg", 0, 3, 0.5, 0.0, 0.0, 4.0, 4.0, None, T0),
        ],
        PRED,
    )
    fin = {r.det_idx: r for r in detections.finalize_detections(preds, images, manifests, conf=0.1).collect() if r.image_path.endswith("a.jpg")}
    assert set(fin) == {0, 2}
    assert (fin[0].x1, fin[0].y1, fin[0].x2, fin[0].y2) == (1, 2, 21, 10)
    assert fin[0].xc == pytest.approx(11 / 40) and fin[0].h == pytest.approx(8 / 20)
    caps = {r.det_idx: r for r in detections.detection_captions(detections.finalize_detections(preds, images, manifests, conf=0.1)).collect() if r.image_path.endswith("a.jpg")}
    assert caps[0].caption == "ball 0.88" and caps[2].caption == "9 0.13"
    assert caps[0].detail == "Box: [1, 2, 21, 10, 0], Confidence: 0.876"
    labels = {r.image_path: r for r in detections.box_label_files(preds, detections.finalize_detections(preds, images, manifests)).collect()}
    assert labels["pitch/train/images/a.jpg"].file_name == "predict_a.txt"
    assert len(labels["pitch/train/images/a.jpg"].lines) == 1 and labels["pitch/train/images/a.jpg"].lines[0].startswith("0 0.275 0.3 ")


def test_segment_outlines(spark):
    rows = [
        (1, "r", "c", "i", 0, 0, 0.9, 0.0, 0.0, 1.0, 1.0, [0.0, 0.0, 10.9, 0.0, 10.0, 10.0, 0.0, 10.0, 5.5], T0),
        (1, "r", "c", "i", 0, 0, 0.9, 0.0, 0.0, 1.0, 1.0, [0.0, 0.0, 10.9, 0.0, 10.0, 10.0, 0.0, 10.0, 5.5], T0),
        (2, "r", "c", "i", 1, 0, 0.9, 0.0, 0.0, 1.0, 1.0, [3.0], T0),
        (3, "r", "c", "i", 2, 0, 0.9, 0.0, 0.0, 1.0, 1.0, None, T0),
    ]
    out = {r.pred_id: r for r in detections.segment_outlines(spark.createDataFrame(rows, PRED)).collect()}
    assert set(out) == {1, 2}
    assert out[1].n_points == 4 and out[1].area == 100.0 and (out[1].bx2, out[1].by2) == (10, 10)
    assert out[2].n_points == 0 and out[2].area == 0.0 and out[2].bx1 is None
