"""Values of reports, lists and samples worked out by hand for one small project made for the tests."""

from __future__ import annotations

import hashlib

import pytest

from boxwise.functions.png import encode_png_rgb
from boxwise.plans import datasets, detections, reports, runlogs, runs
from boxwise.plans.evaluation import Evaluation
from boxwise.sources.images import filter_image_paths, image_catalog

PREDICTION = (
    "run_id string, checkpoint string, image_path string, det_idx int, class_id int, confidence double, "
    "x1 double, y1 double, x2 double, y2 double, polygon array<double>, pred_id bigint"
)
BALLS, FLAG = [(10, 10, 30, 30), (50, 50, 70, 70)], (10, 60, 30, 80)


def _line(class_id, box):
    x1, y1, x2, y2 = (v / 100 + 0.0001 for v in box)
    return " ".join(map(str, [class_id, x1, y1, x2, y1, x2, y2, x1, y2]))


@pytest.fixture(scope="module")
def project(spark):
    """Images of 100 x 100 pixels: two balls and a flag, nothing, a ball, nothing, a flag."""
    manifest = "train: train/images\nval: val/images\ntest: test/images\nnames: {0: ball, 3: corner-flag}\n"
    texts = {
        "val/images/a.png": "\n".join([*(_line(0, b) for b in BALLS), _line(3, FLAG)]),
        "val/images/b.png": "",
        "train/images/t1.png": _line(0, BALLS[0]),
        "train/images/t2.png": "",
        "test/images/x.png": _line(3, FLAG),
    }
    png = encode_png_rgb(100, 100, bytes(30000))
    manifests = spark.createDataFrame([("d/data.yaml", manifest)], "manifest_path string, yaml_text string")
    images = [(f"d/{name}", png) for name in texts] + [("d/test/images/no_label.png", b"no image")]
    labels = [(f"d/{name}".replace("images", "labels").replace("png", "txt"), text) for name, text in texts.items()]
    return manifests, spark.createDataFrame(images, "path string, content binary"), spark.createDataFrame(labels, "path string, content string")


def _predictions(spark, checkpoint):
    """One ball is found, one only below the cut of 0.25, the flag is found; a ball and a flag are seen where none is."""
    boxes = [
        ("val/images/a.png", 0, 0.9, BALLS[0]),
        ("val/images/a.png", 0, 0.8, (80, 80, 90, 90)),
        ("val/images/a.png", 0, 0.2, BALLS[1]),
        ("val/images/a.png", 3, 0.7, FLAG),
        ("val/images/b.png", 3, 0.6, FLAG),
    ]
    rows = [("r", checkpoint, f"d/{name}", i, c, p, *map(float, box), None, i) for i, (name, c, p, box) in enumerate(boxes)]
    return spark.createDataFrame(rows, PREDICTION)


def test_class_report(spark, project):
    rows = Evaluation(_predictions(spark, "last.pt"), *project).class_report("last.pt").orderBy("row_idx").collect()
    # Of 101 recall points, 51 lie in reach of the first ball, at precision 1; the others get 2 of 3.
    ball = (51 + 50 * 2 / 3) / 101
    expected = [
        ("ball", 0.5, 0.5, ball, ball, 2),
        ("corner_flag", 0.5, 1.0, 1.0, 1.0, 1),
        ("macro avg", 0.5, 0.75, (ball + 1) / 2, (ball + 1) / 2, 3),
        ("weighted avg", 0.5, 2 / 3, (2 * ball + 1) / 3, (2 * ball + 1) / 3, 3),
    ]
    assert [r.row_idx for r in rows] == [0, 1, 2, 3]
    for row, (label, *values) in zip(rows, expected, strict=True):
        assert row.label == label
        assert [row.precision, row.recall, row.map50, row.map50_95, row.support] == pytest.approx(values)


def test_errors_per_image_and_missed_objects(spark, project):
    evaluation = Evaluation(_predictions(spark, "last.pt"), *project)
    rows = {r.image_path: (r.objects, r.tp, r.fp, r.fn) for r in evaluation.per_image_errors().collect()}
    assert rows == {"d/val/images/a.png": (3, 2, 1, 1), "d/val/images/b.png": (0, 0, 1, 0)}
    assert [(r.image_path, r.ann_idx) for r in evaluation.missed_objects().collect()] == [("d/val/images/a.png", 1)]


def test_confusion_shares_and_labels(spark, project):
    rows = Evaluation(_predictions(spark, "best.pt"), *project).confusion_normalized("best.pt").collect()
    half, none = (1, 0.5, "1 (50.00%)"), (0, 0.0, "0 (0.00%)")
    assert {(r.true_class, r.pred_class): (r.n, r.ratio, r.label) for r in rows} == {
        ("ball", "ball"): half,
        ("ball", "corner-flag"): none,
        ("ball", "background"): half,
        ("corner-flag", "ball"): none,
        ("corner-flag", "corner-flag"): (1, 1.0, "1 (100.00%)"),
        ("corner-flag", "background"): none,
        ("background", "ball"): half,
        ("background", "corner-flag"): half,
        ("background", "background"): none,
    }


def test_class_support(project):
    rows = datasets.class_support(*project).collect()
    assert {(r.split, r.class_id, r.class_name): (r.objects, r.images) for r in rows} == {
        ("val", 0, "ball"): (2, 1),
        ("val", 3, "corner-flag"): (1, 1),
        ("val", None, "all"): (3, 2),
        ("train", 0, "ball"): (1, 1),
        ("train", None, "all"): (1, 2),
        ("test", 3, "corner-flag"): (1, 1),
        ("test", None, "all"): (1, 1),
    }


def test_review_sample_with_its_boxes(spark, project):
    sample = datasets.sample_review_images(*project, train_limit=1, seed=7)
    first = min((f"d/train/images/t{k}.png" for k in (1, 2)), key=lambda p: hashlib.md5(f"7:{p}".encode()).hexdigest())
    assert {(r.split, r.image_path, r["rank"]) for r in sample.collect()} == {("train", first, 1), ("test", "d/test/images/x.png", 1)}

    seen = [("r", "best.pt", "d/test/images/x.png", i, 3, p, 10.0, 60.0, 30.0, 79.5, None, i) for i, p in enumerate((0.9, 0.1))]
    finished = detections.finalize_detections(spark.createDataFrame(seen, PREDICTION), project[1], project[0])
    pairs = detections.pair_actual_predicted(sample, datasets.objects_per_image(*project), finished)
    pairs = {r.split: r for r in pairs.collect()}
    assert [(o.class_id, o.x1, o.y1, o.x2, o.y2) for o in pairs["test"].actual] == [(3, *FLAG)]
    assert [(b.det_idx, b.class_id, b.confidence, b.x1, b.y1, b.x2, b.y2) for b in pairs["test"].predicted] == [(0, 3, 0.9, 10, 60, 30, 79)]
    assert pairs["train"].predicted == []


def test_image_catalog_and_filter(spark, project):
    rows = {r.path: (r.dataset, r.split, r.scanned, r.decodable, r.width, r.height, r.label_state) for r in image_catalog(*project).collect()}
    assert len(rows) == 6
    assert rows["d/val/images/b.png"] == ("d", "val", True, True, 100, 100, "empty")
    assert rows["d/test/images/no_label.png"] == ("d", "test", True, False, None, None, "missing")
    names = ["x/a.jpg", "x/b.JPG", "x/my_Result.jpg", "results/c.jpg", "x/d.png"]
    files = spark.createDataFrame([(n,) for n in names], "path string")
    assert {(r.path, r.base_name) for r in filter_image_paths(files).collect()} == {("x/a.jpg", "a.jpg"), ("results/c.jpg", "c.jpg")}
    assert [r.path for r in filter_image_paths(files, prefix="x").collect()] == ["x/a.jpg"]


def test_report_cells(spark):
    schema = "run_id string, row_idx int, label string, precision double, recall double, map50 double, map50_95 double, support bigint"
    report = spark.createDataFrame([("r", 0, "ball", 0.126, 1.0, None, 0.0, 5)], schema)
    rows = {r.metric: (r.row_label, r.value, r.label) for r in reports.report_cells(report).collect()}
    assert rows.pop("map50")[1] is None
    assert rows == {"precision": ("ball", 0.126, "0.13"), "recall": ("ball", 1.0, "1.00"), "map50_95": ("ball", 0.0, "0.00")}


def test_work_list_of_a_sweep(spark, project):
    configs = [(f"configs/{r}.json", f'{{"num_epochs": 5, "data_path": "../{d}/data.yaml"}}') for r, d in [("r1", "d"), ("r2", "other")]]
    files = [(f"results/{r}/weights/{f}", 1) for r in ("r1", "r2") for f in ("best.pt", "last.pt", "notes.txt")]
    work = runs.evaluation_sweep(
        spark.createDataFrame(configs, "config_path string, config_text string"),
        spark.createDataFrame(files, "path string, length bigint"),
        datasets.paired_images(*project),
    )
    images = ("d/val/images/a.png", "d/val/images/b.png")
    assert sorted(map(tuple, work.collect())) == sorted(("r1", c, "d", i) for c in ("best.pt", "last.pt") for i in images)


def test_history_has_the_epochs_of_both_sources(spark):
    blocks = [f"Model summary (fused): 1 layers, 5 parameters, 0 gradients, 1.0 GFLOPs\n all 4 9 {p} 0.5 0.5 0.5\n a-b 4 9 {p} 0.5 0.5 0.5\nSpeed: x" for p in (0.25, 0.75)]
    logs = spark.createDataFrame([("results/r/output.txt", "\n".join(["Ultralytics", *blocks]))], "path string, content string")
    files = spark.createDataFrame([(f"results/r/weights/{f}", 1) for f in ("epoch1.pt", "last.pt")], "path string, length bigint")
    losses = spark.createDataFrame([("results/r/results.csv", "epoch, train/box_loss\n1, 3.0\n2, 2.0\n3, 1.0\n")], "path string, content string")
    history = runlogs.training_history(losses, logs, files)
    values = {(r.epoch, r.metric): r.value for r in history.collect()}
    assert {e for e, _ in values} == {1, 2}
    wide = runlogs.epoch_metrics_wide(history)
    assert wide.columns[:2] == ["run_id", "epoch"] and wide.columns[-4:] == [f"{m} a_b" for m in ("map50", "map50_95", "precision", "recall")]
    rows = [r.asDict() for r in wide.collect()]
    assert [r["precision a_b"] for r in rows] == [r["precision macro"] for r in rows] == [0.25, 0.75]
    assert [r[wide.columns[2]] for r in rows] == [3.0, 2.0]
    assert all(row[metric] == values[row["epoch"], metric] for row in rows for metric in wide.columns[2:])
