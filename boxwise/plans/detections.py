"""Finished detections and other views of raw model output.

Raw output holds every box a model emitted per image and checkpoint, before
any confidence cut or suppression, and some rows are delivered twice. The
finishing step drops copies, cuts at ``conf``, suppresses overlaps per class
and adds pixel-truncated corners, normalised label values and class names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxwise.functions.expressions import base_name, fixed2, stem
from boxwise.operators.matching import detection_groups, suppressed
from boxwise.sources.images import image_size
from boxwise.sources.manifests import dataset_classes

_PRED_COLUMNS = ["image_path", "run_id", "checkpoint", "det_idx", "class_id", "confidence", "x1", "y1", "x2", "y2"]
BOX_KEYS = ["run_id", "checkpoint", "image_path", "det_idx"]


def suppress_overlaps(predictions: DataFrame, iou: float = 0.7, conf: float | None = None) -> DataFrame:
    """Every distinct input box with whether it survives suppression and which kept box dropped it."""
    preds = predictions.select(*_PRED_COLUMNS)
    if conf is not None:
        preds = preds.filter(F.col("confidence") > F.lit(conf))
    groups = detection_groups(preds.repartition("image_path"))
    boxes = groups.select("image_path", "run_id", "checkpoint", F.explode(suppressed("dets", iou)).alias("b"))
    return boxes.select(
        "run_id",
        "checkpoint",
        "image_path",
        F.col("b.det_idx").alias("det_idx"),
        F.col("b.class_id").alias("class_id"),
        F.col("b.confidence").alias("confidence"),
        F.col("b.x1").alias("x1"),
        F.col("b.y1").alias("y1"),
        F.col("b.x2").alias("x2"),
        F.col("b.y2").alias("y2"),
        F.col("b.kept_by").isNull().alias("kept"),
        F.col("b.kept_by").alias("kept_by"),
    )


def image_sizes(image_files: DataFrame, paths: DataFrame) -> DataFrame:
    """Decoded width and height of the image files named in ``paths`` (column image_path)."""
    # The size is read where the content is scanned, so that no image travels to the join.
    sized = image_files.select(F.col("path").alias("image_path"), image_size(F.col("content")).alias("s"))
    sized = sized.select("image_path", F.col("s.width").alias("W"), F.col("s.height").alias("H"))
    return sized.join(paths, "image_path", "left_semi")


def finalize_detections(
    predictions: DataFrame, image_files: DataFrame, manifests: DataFrame, conf: float = 0.25, iou: float = 0.7
) -> DataFrame:
    """Finished boxes per image: truncated corners, normalised centre and size, class name."""
    boxes = suppress_overlaps(predictions, iou=iou, conf=conf).filter("kept")
    sizes = image_sizes(image_files, predictions.select("image_path").distinct())
    names = dataset_classes(manifests).select("dataset", "class_id", "class_name")
    out = (
        boxes.withColumn("dataset", F.regexp_extract("image_path", r"^([^/]+)/", 1))
        .join(sizes, "image_path", "left")
        .join(names, ["dataset", "class_id"], "left")
    )
    x1, y1, x2, y2 = (F.col(c).try_cast("int") for c in ("x1", "y1", "x2", "y2"))
    w, h = F.col("W"), F.col("H")
    return out.select(
        "run_id",
        "checkpoint",
        "image_path",
        "det_idx",
        "class_id",
        "class_name",
        "confidence",
        x1.alias("x1"),
        y1.alias("y1"),
        x2.alias("x2"),
        y2.alias("y2"),
        (((x1 + x2) / 2) / w).alias("xc"),
        (((y1 + y2) / 2) / h).alias("yc"),
        ((x2 - x1) / w).alias("w"),
        ((y2 - y1) / h).alias("h"),
    )


def box_label_files(predictions: DataFrame, finished: DataFrame) -> DataFrame:
    """Label text of every scored image: 'class xc yc w h' per finished box, empty when none."""
    scored = predictions.select("run_id", "checkpoint", "image_path").distinct()
    line = F.concat_ws(
        " ", *[F.coalesce(F.col(c).cast("string"), F.lit("nan")) for c in ("class_id", "xc", "yc", "w", "h")]
    )
    lines = finished.groupBy("run_id", "checkpoint", "image_path").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("det_idx", line.alias("line")))), lambda s: s["line"]).alias(
            "lines"
        )
    )
    out = scored.join(lines, ["run_id", "checkpoint", "image_path"], "left")
    return out.select(
        "run_id",
        "checkpoint",
        "image_path",
        F.concat(F.lit("predict_"), stem(base_name(F.col("image_path"))), F.lit(".txt")).alias("file_name"),
        F.coalesce(F.col("lines"), F.array().cast("array<string>")).alias("lines"),
    )


def pair_actual_predicted(images: DataFrame, objects: DataFrame, finished: DataFrame) -> DataFrame:
    """For each of ``images``, its true objects and the finished boxes of one run and checkpoint, as two arrays."""
    box = F.struct("det_idx", "class_id", "confidence", "x1", "y1", "x2", "y2")
    boxes = finished.groupBy("image_path").agg(F.array_sort(F.collect_list(box)).alias("predicted"))
    actual = objects.select("image_path", F.col("objects").alias("actual"))
    none = F.array().cast("array<struct<det_idx:int,class_id:int,confidence:double,x1:int,y1:int,x2:int,y2:int>>")
    paired = images.select("image_path", "split").join(actual, "image_path").join(boxes, "image_path", "left")
    return paired.select("image_path", "split", "actual", F.coalesce("predicted", none).alias("predicted"))


def detection_captions(finished: DataFrame) -> DataFrame:
    """Drawing caption and log line per finished box."""
    name = F.coalesce(F.col("class_name"), F.col("class_id").cast("string"))
    corners = F.concat_ws(", ", *[F.col(c).cast("string") for c in ("x1", "y1", "x2", "y2", "class_id")])
    return finished.select(
        *BOX_KEYS,
        F.concat(name, F.lit(" "), fixed2(F.col("confidence"))).alias("caption"),
        F.concat(F.lit("Box: ["), corners, F.lit("], Confidence: "), F.col("confidence").cast("string")).alias("detail"),
    )


def segment_outlines(predictions: DataFrame) -> DataFrame:
    """Predicted polygons as integer vertices with count, bounding box and shoelace area."""
    polys = predictions.filter(F.col("polygon").isNotNull()).select(
        "pred_id", "run_id", "checkpoint", "image_path", "det_idx", "class_id", "polygon"
    )
    polys = polys.groupBy("pred_id").agg(
        *[F.first(c).alias(c) for c in ("run_id", "checkpoint", "image_path", "det_idx", "class_id", "polygon")]
    )
    pts = F.expr(
        "transform(sequence(0, size(polygon) div 2 - 1), k -> named_struct("
        "'x', try_cast(polygon[2 * k] AS INT), 'y', try_cast(polygon[2 * k + 1] AS INT)))"
    )
    with_pts = polys.withColumn("points", F.when(F.size("polygon") >= 2, pts).otherwise(F.array().cast("array<struct<x:int,y:int>>")))
    xs = F.transform("points", lambda p: p["x"])
    ys = F.transform("points", lambda p: p["y"])
    twice_area = F.expr(
        "aggregate(sequence(0, size(points) - 1), 0L, (acc, i) -> acc"
        " + cast(points[i].x AS BIGINT) * points[(i + 1) % size(points)].y"
        " - cast(points[(i + 1) % size(points)].x AS BIGINT) * points[i].y)"
    )
    n = F.size("points")
    return with_pts.select(
        "pred_id",
        "run_id",
        "checkpoint",
        "image_path",
        "det_idx",
        "class_id",
        n.cast("int").alias("n_points"),
        "points",
        F.array_min(xs).alias("bx1"),
        F.array_min(ys).alias("by1"),
        F.array_max(xs).alias("bx2"),
        F.array_max(ys).alias("by2"),
        F.when(n >= 3, F.abs(twice_area) / 2.0).otherwise(F.lit(0.0)).alias("area"),
    )


def late_predictions(predictions: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Rows per run and checkpoint arriving more than ``late_after_hours`` after the job started.

    Copies are dropped by pred_id first. The start of each job is a small
    per-(run, checkpoint) aggregate joined back, so a large job never becomes
    one window partition.
    """
    rows = predictions.groupBy("run_id", "checkpoint", "pred_id").agg(F.min("scored_at").alias("scored_at"))
    starts = rows.groupBy("run_id", "checkpoint").agg(F.min("scored_at").alias("started"))
    delay = (F.col("scored_at").cast("double") - F.col("started").cast("double")) / 3600.0
    return (
        rows.join(starts, ["run_id", "checkpoint"])
        .withColumn("delay", delay)
        .groupBy("run_id", "checkpoint")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.first("started").alias("started"),
            F.sum((F.col("delay") > late_after_hours).cast("long")).alias("late"),
            F.max("delay").alias("max_delay_hours"),
        )
    )


def approx_confidence_quantiles(predictions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of confidence per run, checkpoint and class.

    ``percentile_approx`` keeps a bounded sketch per group with partial
    aggregation, so its rank error is at most n / ``accuracy``.
    """
    rows = predictions.groupBy("run_id", "checkpoint", "class_id", "pred_id").agg(F.first("confidence").alias("confidence"))
    q = F.percentile_approx("confidence", [0.5, 0.9], accuracy)
    return rows.groupBy("run_id", "checkpoint", "class_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "run_id", "checkpoint", "class_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def top_by(df: DataFrame, partition: list[str], order: list, k: int) -> DataFrame:
    """Ranks 1..k per partition. A literal rank limit plans as a per-partition
    top-k before the shuffle, so a large partition never moves whole."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


# Late rows per run and checkpoint stated in SQL over the raw predictions table.
LATE_PREDICTIONS_SQL = """
WITH rows AS (
  SELECT run_id, checkpoint, pred_id, min(scored_at) AS scored_at FROM predictions GROUP BY ALL
), starts AS (
  SELECT run_id, checkpoint, min(scored_at) AS started FROM rows GROUP BY ALL
)
SELECT r.run_id, r.checkpoint, count(*) AS rows, s.started,
       count(*) FILTER (WHERE epoch(r.scored_at) - epoch(s.started) > 24 * 3600) AS late,
       max(epoch(r.scored_at) - epoch(s.started)) / 3600.0 AS max_delay_hours
FROM rows r JOIN starts s USING (run_id, checkpoint)
GROUP BY r.run_id, r.checkpoint, s.started
"""
