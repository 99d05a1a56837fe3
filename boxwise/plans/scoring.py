"""Scoring of images with supplied models, and validation of the models from image files.

A supplied model is a set of prototypes: colours, each with a class and a reach
per channel. Pixels within reach of a class's colours are marked, and every
connected region of them is an object. Images are decoded once, meet the models
of their dataset in a join, and are scored and timed in the same tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from time import perf_counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxwise.functions.expressions import run_id_of
from boxwise.functions.png import NotDecodable, decode_bgr
from boxwise.functions.regions import joined_spans, nearness, outline, row_spans
from boxwise.plans.datasets import objects_per_image
from boxwise.plans.evaluation import Evaluation
from boxwise.sources.images import in_pieces

#: A region of so many pixels gets half the confidence that its colour alone would give.
HALF_SURE_PIXELS = 16
STAGES = ("preprocess", "inference", "postprocess")

_REGION = "class_id:int,x1:int,y1:int,x2:int,y2:int,pixels:int,nearness:double,spans:array<int>"
_FOUND = f"model_path:string,height:int,width:int,regions:array<struct<{_REGION}>>,preprocess:double,inference:double,postprocess:double"


def class_nearness(image: np.ndarray, prototypes: list[dict]) -> dict[int, np.ndarray]:
    """For each class of a model, how near every pixel is to the nearest of its colours; 0 is out of reach."""
    out = {}
    for class_id in sorted({p["class_id"] for p in prototypes}):
        own = [p for p in prototypes if p["class_id"] == class_id]
        colours = np.array([[p["blue"], p["green"], p["red"]] for p in own])
        out[class_id] = nearness(image, colours, np.array([p["reach"] for p in own]))
    return out


def _boxed(class_id: int, near: np.ndarray, spans: np.ndarray) -> list[dict]:
    """The regions of one class with their boxes, sizes and mean nearness."""
    sums = np.concatenate([[0.0], near.ravel().cumsum()])
    rows, starts, ends = spans.T
    sizes, total = ends - starts, sums[rows * near.shape[1] + ends] - sums[rows * near.shape[1] + starts]
    region = joined_spans(spans)
    found = []
    for name in np.unique(region):
        own = region == name
        corners = (starts[own].min(), rows[own].min(), ends[own].max(), rows[own].max() + 1)
        box = dict(zip(("x1", "y1", "x2", "y2"), map(int, corners), strict=True))
        pixels = int(sizes[own].sum())
        found.append({"class_id": class_id, **box, "pixels": pixels, "nearness": float(total[own].sum() / pixels), "spans": spans[own].ravel()})
    return found


def _scored(content: Column | str, models: Column | str) -> Column:
    """What each model finds in an encoded image, with the seconds of every stage; nothing if the image does not decode.

    The image is decoded once for all models, and its pixels never leave the task.
    """
    whole = [(k, pa.int32()) for k in ("class_id", "x1", "y1", "x2", "y2", "pixels")]
    region = pa.struct([*whole, ("nearness", pa.float64()), ("spans", pa.list_(pa.int32()))])
    seconds = [(stage, pa.float64()) for stage in STAGES]
    kind = pa.list_(pa.struct([("model_path", pa.string()), ("height", pa.int32()), ("width", pa.int32()), ("regions", pa.list_(region)), *seconds]))

    def found(blob: bytes | None, used: list[dict]) -> tuple[int, list[dict]]:
        began = perf_counter()
        try:
            height, width, data = decode_bgr(blob or b"")
        except NotDecodable:
            return 0, []
        image, decoding, rows = np.frombuffer(data, np.uint8).reshape(height, width, 3), perf_counter() - began, []
        for model in used:
            began = perf_counter()
            marked = {c: (near, row_spans(near > 0)) for c, near in class_nearness(image, model["prototypes"] or []).items()}
            scored = perf_counter()
            regions = [r for c, (near, spans) in marked.items() if len(spans) for r in _boxed(c, near, spans)]
            times = dict(zip(STAGES, (decoding, scored - began, perf_counter() - scored), strict=True))
            rows.append({"model_path": model["model_path"], "height": height, "width": width, "regions": regions, **times})
        return len(data) * len(rows), rows

    @F.arrow_udf(f"array<struct<{_FOUND}>>")
    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for contents, used in batches:
            yield from in_pieces((found(c.as_py(), m.as_py()) for c, m in zip(contents, used, strict=True)), kind)

    return score(content, models)


def score_images(images: DataFrame, models: DataFrame, conf: float = 0.25) -> DataFrame:
    """One row for each decodable image and model of its dataset, with detections by falling confidence and timings.

    ``images`` has ``image_path``, ``dataset`` and ``content``; ``models`` has
    ``model_path``, ``dataset`` and ``prototypes``. A region's confidence is its
    mean nearness to the prototypes, less for small ones. Only detections above
    ``conf`` are kept. ``seconds`` has the time of each stage.
    """
    # A project has a few models of a few colours each.
    used = models.groupBy("dataset").agg(F.collect_list(F.struct("model_path", "prototypes")).alias("models"))
    found = images.select("image_path", "dataset", "content").join(F.broadcast(used), "dataset")
    scored = found.select("image_path", "dataset", _scored("content", "models").alias("found")).select("image_path", "dataset", F.inline("found"))
    sure = f"r.nearness * r.pixels / (r.pixels + {HALF_SURE_PIXELS})"
    ranked = F.expr(
        f"""array_sort(filter(transform(regions, r -> named_struct('less', -round({sure}, 6), 'region', r)), s -> -s.less > {float(conf)!r}D))"""
    )
    rows = scored.select(
        run_id_of(F.col("model_path")).alias("run_id"),
        F.regexp_extract("model_path", r"([^/]*)$", 1).alias("checkpoint"),
        "image_path",
        "dataset",
        "height",
        "width",
        ranked.alias("ranked"),
        F.struct(*STAGES).alias("seconds"),
    )
    fields = ", ".join(f"'{c}', double(s.region.{c})" for c in ("x1", "y1", "x2", "y2"))
    detections = F.expr(
        f"""transform(ranked, (s, i) -> named_struct('det_idx', i, 'class_id', s.region.class_id, 'confidence', -s.less,
                                                    {fields}, 'spans', s.region.spans))"""
    )
    return rows.withColumn("detections", detections).drop("ranked")


def detection_rows(scored: DataFrame) -> DataFrame:
    """Scored images as one row per box."""
    boxes = scored.select("run_id", "checkpoint", "image_path", F.inline("detections"))
    return boxes.drop("spans")


def segment_rows(scored: DataFrame) -> DataFrame:
    """Scored images as one row per object with its outline, a flat list x0, y0, x1, y1, ... of corners."""

    def trace(spans: pa.Array) -> pa.Array:
        found = [outline(s.values.to_numpy().reshape(-1, 3)).ravel().astype(float) for s in spans]
        return pa.array(found, pa.list_(pa.float64()))

    objects = scored.select("run_id", "checkpoint", "image_path", F.inline("detections"))
    return objects.withColumn("polygon", F.arrow_udf(trace, "array<double>")("spans")).drop("spans")


def stage_timings(scored: DataFrame) -> DataFrame:
    """Seconds of each stage for every scored image, also as text with four decimals."""
    stages = F.array(*(F.struct(F.lit(s).alias("stage"), F.col(f"seconds.{s}").alias("seconds")) for s in STAGES))
    rows = scored.select("run_id", "checkpoint", "image_path", F.inline(stages))
    return rows.withColumn("shown", F.format_string("%.4f", "seconds"))


def timing_measures() -> list[Column]:
    """Images, and mean and greatest seconds of each stage, to observe while images are scored."""
    out = [F.count(F.lit(1)).alias("images")]
    for stage in STAGES:
        out += [F.avg(f"seconds.{stage}").alias(f"mean_{stage}"), F.max(f"seconds.{stage}").alias(f"max_{stage}")]
    return out


def validate_models(models: DataFrame, manifests: DataFrame, image_files: DataFrame, label_files: DataFrame, split: str = "val") -> DataFrame:
    """Precision, recall and average precision of every supplied model on its dataset's validation images.

    Images are scored here, and the detections are judged as stored predictions
    are. All labelled images of the split count, also where a model finds nothing.
    """
    truth = objects_per_image(manifests, image_files, label_files).where(F.col("split") == split).persist()
    content = image_files.select(F.col("path").alias("image_path"), "content")
    images = truth.select("image_path", "dataset").join(content, "image_path")
    detections = detection_rows(score_images(images, models, conf=0.0)).persist()
    sets = models.select(
        run_id_of(F.col("model_path")).alias("run_id"), F.regexp_extract("model_path", r"([^/]*)$", 1).alias("checkpoint"), "dataset"
    )
    evaluation = Evaluation(detections, manifests, image_files, label_files, truth=truth)
    evaluation.scored = sets.select("run_id", "checkpoint").distinct()
    evaluation.run_sets = sets.select("run_id", "dataset", F.lit(split).alias("split")).distinct()
    return evaluation.evaluate().withColumn("class_id", F.col("class_id").cast("bigint"))
