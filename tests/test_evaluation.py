"""Evaluation jobs against the brute-force rules in brute.py."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

import brute
from boxwise import jobs
from boxwise.operators import matching
from boxwise.operators.curves import _bucketed, _in_buckets, ranked_curve
from boxwise.plans.detections import suppress_overlaps
from boxwise.sources.manifests import dataset_classes

PRED_SCHEMA = (
    "pred_id bigint, run_id string, checkpoint string, image_path string, det_idx int, class_id int,"
    " confidence double, x1 double, y1 double, x2 double, y2 double"
)


def _brute_inputs(ev):
    truth = {
        r["image_path"]: (
            r["dataset"],
            r["split"],
            [dict(ann_idx=o["ann_idx"], class_id=o["class_id"], box=(o["x1"], o["y1"], o["x2"], o["y2"])) for o in r["objects"]],
        )
        for r in ev.truth.collect()
    }
    classes = {}
    for r in dataset_classes(ev.manifests).collect():
        classes.setdefault(r["dataset"], {})[r["class_id"]] = r["class_name"]
    cols = ["run_id", "checkpoint", "image_path", "det_idx", "class_id", "confidence", "x1", "y1", "x2", "y2"]
    preds = [r.asDict() for r in ev.predictions.select(*cols).collect()]
    return preds, truth, classes


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_evaluate_checkpoints_matches_brute_force(spark, data_dir, folder):
    ev = jobs._evaluation(spark, f"{data_dir}/{folder}")
    expected = brute.evaluate(*_brute_inputs(ev))
    got = {(r["run_id"], r["checkpoint"], r["class_id"]): r.asDict() for r in ev.evaluate().collect()}
    assert set(got) == set(expected)
    for key, row in expected.items():
        for field, value in row.items():
            if isinstance(value, float):
                assert got[key][field] == pytest.approx(value, abs=1e-12), (key, field)
            else:
                assert got[key][field] == value, (key, field)


def test_suppression_chain_keeps_both_ends(spark):
    # A overlaps B, B overlaps C, A and C are apart: B goes, C stays.
    rows = [
        (1, "r", "ep.pt", "d/valid/images/a.jpg", 0, 0, 0.9, 0.0, 0.0, 10.0, 10.0),
        (2, "r", "ep.pt", "d/valid/images/a.jpg", 1, 0, 0.8, 1.0, 0.0, 11.0, 10.0),
        (3, "r", "ep.pt", "d/valid/images/a.jpg", 2, 0, 0.7, 2.5, 0.0, 12.5, 10.0),
        (3, "r", "ep.pt", "d/valid/images/a.jpg", 2, 0, 0.7, 2.5, 0.0, 12.5, 10.0),  # a repeated delivery
        (4, "r", "ep.pt", "d/valid/images/a.jpg", 3, 1, 0.6, 1.0, 0.0, 11.0, 10.0),  # other class, never suppressed
    ]
    preds = spark.createDataFrame(rows, PRED_SCHEMA)
    out = {r["det_idx"]: (r["kept"], r["kept_by"]) for r in suppress_overlaps(preds, iou=0.7).collect()}
    assert out == {0: (True, None), 1: (False, 0), 2: (True, None), 3: (True, None)}


def test_suppression_matches_brute_force(spark, tiny):
    preds = spark.read.parquet(f"{tiny}/predictions.parquet")
    got = {(r["run_id"], r["checkpoint"], r["image_path"], r["det_idx"]): r["kept_by"] for r in suppress_overlaps(preds).collect()}
    groups = {}
    for r in preds.collect():
        groups.setdefault((r["run_id"], r["checkpoint"], r["image_path"]), {})[r["det_idx"]] = dict(
            det_idx=r["det_idx"], class_id=r["class_id"], confidence=r["confidence"], box=(r["x1"], r["y1"], r["x2"], r["y2"])
        )
    expected = {}
    for key, dets in groups.items():
        for det_idx, by in brute.nms(list(dets.values()), 0.7).items():
            expected[(*key, det_idx)] = by
    assert got == expected


def test_ranked_curve_buckets_agree_with_one_sort(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        conf = round(rng.choice([rng.random(), 0.5, 0.25]), 4)  # many ties on purpose
        rows.append(Row(g="a", confidence=conf, image_path=f"img{rng.randrange(50):03d}", det_idx=i, tp=rng.random() < 0.3))
    df = spark.createDataFrame(rows).withColumn("tp", F.array("tp"))
    got = {r["det_idx"]: r for r in ranked_curve(df, ["g"], rows_per_bucket=200).collect()}
    order = sorted(rows, key=lambda r: (-r.confidence, r.image_path, r.det_idx))
    cum, prec = 0, []
    for rank, r in enumerate(order, start=1):
        cum += r.tp
        prec.append(cum / rank)
        assert got[r.det_idx]["rank"] == rank
        assert got[r.det_idx]["cum_tp"] == [cum]
    env = prec[:]
    for i in range(len(env) - 2, -1, -1):
        env[i] = max(env[i], env[i + 1])
    for rank, r in enumerate(order, start=1):
        assert got[r.det_idx]["envelope"][0] == pytest.approx(env[rank - 1])


def test_curves_of_many_groups_in_one_task(spark):
    """Short groups, split ones and those with a null key are ranked on their own; detections carry nothing of other buckets."""
    rng = random.Random(5)
    sizes = {"a": 900, "b": 3, "c": 150, None: 20}
    rows = [(g, i % 2, rng.choice([rng.random(), 0.5]), f"img{i % 7}", i, [rng.random() < 0.4, rng.random() < 0.1]) for g, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "g string, class_id int, confidence double, image_path string, det_idx int, tp array<boolean>")
    names = lambda curve: pa.table({"names": [curve.table.column_names]})
    seen = _in_buckets(df, ["g", "class_id"], 100, names, "names array<string>").collect()
    assert len(seen) > 8 and all(not {"before", "later"} & {*r["names"]} for r in seen)
    for rows_per_bucket in (100, 10_000):
        got = ranked_curve(df, ["g", "class_id"], flags=2, rows_per_bucket=rows_per_bucket).collect()
        found = {(r["g"], r["det_idx"]): (r["rank"], r["cum_tp"], r["precision"], r["envelope"]) for r in got}
        assert len(found) == len(rows)
        for group in {(r[0], r[1]) for r in rows}:
            own = sorted((r for r in rows if r[:2] == group), key=lambda r: (-r[2], r[3], r[4]))
            hits = [[sum(r[5][k] for r in own[: i + 1]) for k in (0, 1)] for i in range(len(own))]
            precision = [[n / (i + 1) for n in line] for i, line in enumerate(hits)]
            for i, r in enumerate(own):
                envelope = [max(line[k] for line in precision[i:]) for k in (0, 1)]
                assert found[r[0], r[4]] == (i + 1, hits[i], precision[i], envelope)


def test_buckets_are_balanced_where_confidences_are_low(spark):
    rng = random.Random(3)
    values = [rng.random() ** 8 if i % 10 else rng.random() for i in range(20_000)]  # most are below 0.05
    rows = spark.createDataFrame([("a", v) for v in values] + [("b", 0.5), ("b", 0.0)], "g string, confidence double")
    found = _bucketed(rows, ["g"], 1000).groupBy("g", "bucket").agg(F.count("*").alias("n"), F.min("confidence"), F.max("confidence"))
    found = sorted(map(tuple, found.collect()))
    long = [row for row in found if row[0] == "a"]
    assert 18 <= len(long) <= 20 and max(n for _, _, n, _, _ in long) <= 1300
    assert all(low > high for (_, _, _, low, _), (_, _, _, _, high) in zip(long, long[1:], strict=False))
    assert [row[:3] for row in found if row[0] == "b"] == [("b", 0, 2)]


def test_confusion_rows_sum_to_support(spark, tiny):
    ev = jobs._evaluation(spark, tiny)
    cm = ev.confusion_matrix("best.pt")
    names = ev.classes.select("run_id", F.col("class_name").alias("true_class"), "class_id")
    totals = cm.filter(F.col("true_class") != "background").groupBy("run_id", "true_class").agg(F.sum("n").alias("n"))
    support = names.join(ev.support, ["run_id", "class_id"], "left").select(
        "run_id", "true_class", F.coalesce("support", F.lit(0)).alias("support")
    )
    bad = totals.join(support, ["run_id", "true_class"]).filter(F.col("n") != F.col("support"))
    assert bad.count() == 0
    # every cell of the grid is present: (classes + 1) squared per run
    per_run = cm.groupBy("run_id").count().join(names.groupBy("run_id").count().withColumnRenamed("count", "c"), "run_id")
    assert per_run.filter(F.col("count") != (F.col("c") + 1) * (F.col("c") + 1)).count() == 0


def test_matching_is_dealt_out_in_parts_of_bounded_size(spark, tiny, monkeypatch):
    """Small parts give the rows of one large part; copies and images without truth change nothing."""
    ev = jobs._evaluation(spark, tiny)
    truth = ev.truth.select("image_path", "objects")
    whole = sorted(map(str, matching.matched_detections(ev.predictions, truth).collect()))
    copies = ev.predictions.union(ev.predictions.limit(50)).union(ev.predictions.limit(1).withColumn("image_path", F.lit("unknown")))
    monkeypatch.setattr(matching, "DETECTIONS_AT_ONCE", 100)
    parts = matching.matched_detections(copies, truth)
    assert sorted(map(str, parts.collect())) == whole and whole
    assert ev.predictions.count() > 200
