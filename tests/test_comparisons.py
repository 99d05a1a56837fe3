"""Evaluation by size, by masks and of two runs, on small tables made for the tests."""

from __future__ import annotations

from itertools import combinations

import pytest

from boxwise import jobs
from boxwise.functions.png import encode_png_rgb
from boxwise.plans.datasets import image_objects
from boxwise.plans.evaluation import Evaluation

PREDICTION = (
    "run_id string, checkpoint string, image_path string, det_idx int, class_id int, confidence double, "
    "x1 double, y1 double, x2 double, y2 double, polygon array<double>, pred_id bigint"
)
SIDE = 64  # a pixel counts as 10 at the input size of 640


def _rectangle(x1, y1, x2, y2):
    return [x1, y1, x2, y1, x2, y2, x1, y2]


@pytest.fixture(scope="module")
def project(spark):
    """One image with a small (2 x 2), a medium (5 x 5) and a large (20 x 20) ball."""
    boxes = [(1, 1, 3, 3), (10, 10, 15, 15), (30, 30, 50, 50)]
    lines = [" ".join(map(str, [0, *((v + 0.001) / SIDE for v in _rectangle(*b))])) for b in boxes]
    manifests = spark.createDataFrame([("d/data.yaml", "val: val/images\nnames: {0: ball}\n")], "manifest_path string, yaml_text string")
    png = encode_png_rgb(SIDE, SIDE, bytes(3 * SIDE * SIDE))
    images = spark.createDataFrame([("d/val/images/a.png", png)], "path string, content binary")
    labels = spark.createDataFrame([("d/val/labels/a.txt", "\n".join(lines))], "path string, content string")
    return manifests, images, labels


def _predictions(spark, boxes):
    rows = [("r", "last.pt", "d/val/images/a.png", i, 0, c, *map(float, b), p and [float(v) for v in p], i) for i, (c, b, p) in enumerate(boxes)]
    return spark.createDataFrame(rows, PREDICTION)


def test_pairs_of_runs_agree_with_missed_objects(spark, tiny):
    missed, objects = {}, {}
    for r in jobs.missed_objects(spark, tiny).where("checkpoint = 'last.pt'").collect():
        missed.setdefault(r.run_id, set()).add((r.image_path, r.ann_idx))
    for r in jobs.per_image_errors(spark, tiny).where("checkpoint = 'last.pt'").collect():
        objects.setdefault(r.run_id, set()).update((r.image_path, k) for k in range(r.objects))
    expected = {}
    for a, b in combinations(sorted(objects), 2):
        if shared := objects[a] & objects[b]:
            found_a, found_b = shared - missed.get(a, set()), shared - missed.get(b, set())
            expected[a, b] = (len(shared), len(found_a & found_b), len(found_a - found_b), len(found_b - found_a))
    rows = jobs.paired_run_test(spark, tiny).collect()
    assert {(r.run_a, r.run_b): (r.objects, r.both, r.only_a, r.only_b) for r in rows} == expected
    for r in rows:
        alone = r.only_a + r.only_b
        assert r.neither == r.objects - r.both - alone
        assert r.statistic == ((r.only_a - r.only_b) ** 2 / alone if alone else None) and r.differs == bool(alone and r.statistic > 3.841)
