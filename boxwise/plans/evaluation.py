"""Evaluation of stored model output against prepared ground truth.

Pipeline: raw predictions and true objects are dealt out by image into parts of
bounded size. Inside each part copies are dropped, boxes are suppressed per
image, run, checkpoint and class, and the rest is matched; everything after
works on small per-class tables or on one row per detection.

Definitions (PASCAL VOC / COCO style):

* a detection picks the same-class true object of highest IoU, ties to the
  lowest ann_idx; at threshold t (integer percent) it passes when
  100 * intersection >= t * union, and per object the most confident passer
  (ties lowest det_idx) is the true positive;
* precision and recall use threshold 50 and confidence > ``conf``;
* AP uses all suppressed detections, ordered by confidence descending,
  image_path, det_idx, and interpolates the precision envelope at 101 recall
  points.

A run's images are all label-paired images of every (dataset, split) that
holds one of its predictions; support counts their true objects.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxwise.functions.expressions import fixed2, report_name
from boxwise.operators.curves import average_precisions, ranked_curve
from boxwise.operators.matching import (
    THRESHOLDS,
    detection_groups,
    kept,
    matched_detections,
    picks,
    suppressed,
    true_positives,
)
from boxwise.plans.datasets import objects_per_image
from boxwise.sources.manifests import dataset_classes

METRICS = ["precision", "recall", "map50", "map50_95"]
RUN_KEYS = ["run_id", "checkpoint"]
CLASS_KEYS = ["run_id", "checkpoint", "class_id"]

_PRED_COLUMNS = ["image_path", "run_id", "checkpoint", "det_idx", "class_id", "confidence", "x1", "y1", "x2", "y2"]


def checkpoint_epoch(checkpoints: DataFrame) -> DataFrame:
    """Epoch of checkpoint names per run: N for 'epochN.pt', one more than the
    highest N for 'last.pt', null otherwise (best.pt)."""
    n = F.regexp_extract("checkpoint", r"^epoch([0-9]+)\.pt$", 1)
    named = checkpoints.select("run_id", "checkpoint").distinct().withColumn(
        "n", F.when(n != "", n.try_cast("int"))
    )
    top = named.groupBy("run_id").agg(F.max("n").alias("top"))
    return named.join(top, "run_id").select(
        "run_id",
        "checkpoint",
        F.when(F.col("n").isNotNull(), F.col("n"))
        .when(F.col("checkpoint") == "last.pt", F.coalesce(F.col("top"), F.lit(0)) + 1)
        .alias("epoch"),
    )


class Evaluation:
    """Shared building blocks of every evaluation query over one set of inputs."""

    def __init__(
        self,
        predictions: DataFrame,
        manifests: DataFrame,
        image_files: DataFrame,
        label_files: DataFrame,
        conf: float = 0.25,
        iou: float = 0.7,
        truth: DataFrame | None = None,
        checkpoint: str | None = None,
    ):
        self.predictions = predictions
        # Detections of one checkpoint only (image sets still come from every checkpoint);
        # the filter reaches the Parquet scan.
        self.scored_predictions = (
            predictions if checkpoint is None else predictions.filter(F.col("checkpoint") == F.lit(checkpoint))
        )
        if truth is not None:
            self.__dict__["truth"] = truth
        self.manifests = manifests
        self.image_files = image_files
        self.label_files = label_files
        self.conf = conf
        self.iou = iou

    # ---- ground truth and image sets -------------------------------------------------

    @cached_property
    def truth(self) -> DataFrame:
        """Label-paired images with their objects (empty for background images).

        Persisted: it is read by the image sets, the support counts and the
        per-image join, and building it decodes every image header.
        """
        truth = objects_per_image(self.manifests, self.image_files, self.label_files).select(
            "image_path", "dataset", "split", "n_objects", "objects"
        )
        return truth.persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def scored(self) -> DataFrame:
        """(run_id, checkpoint) pairs present in the predictions."""
        return self.scored_predictions.select(*RUN_KEYS).distinct()

    @cached_property
    def run_sets(self) -> DataFrame:
        """(run_id, dataset, split) whose images form each run's evaluation set."""
        touched = self.predictions.select("run_id", "image_path").distinct()
        return (
            touched.join(self.truth.select("image_path", "dataset", "split"), "image_path")
            .select("run_id", "dataset", "split")
            .distinct()
        )

    @cached_property
    def run_images(self) -> DataFrame:
        """Every image of each run's set with its object count."""
        sets = F.broadcast(self.run_sets)  # a few splits a run
        return self.truth.select("image_path", "dataset", "split", "n_objects").join(sets, ["dataset", "split"]).select(
            "run_id", "image_path", "n_objects"
        )

    @cached_property
    def classes(self) -> DataFrame:
        """Manifest classes of each run's dataset: run_id, class_id, class_name."""
        runs = self.run_sets.select("run_id", "dataset").distinct()
        names = dataset_classes(self.manifests).select("dataset", "class_id", "class_name")
        return runs.join(names, "dataset").select("run_id", "class_id", "class_name")

    @cached_property
    def support(self) -> DataFrame:
        """True objects per run and class over the run's image set."""
        per_split = (
            self.truth.select("dataset", "split", F.explode("objects").alias("o"))
            .groupBy("dataset", "split", F.col("o.class_id").alias("class_id"))
            .agg(F.count(F.lit(1)).alias("objects"))
        )
        return (
            self.run_sets.join(per_split, ["dataset", "split"])
            .groupBy("run_id", "class_id")
            .agg(F.sum("objects").cast("long").alias("support"))
        )

    # ---- per-image groups ----------------------------------------------------------------

    @cached_property
    def grouped(self) -> DataFrame:
        """Distinct detections per (image, run, checkpoint) next to the image's objects.

        The predictions are hash partitioned by image_path once; the grouping
        and the join to the truth both reuse that partitioning.
        """
        preds = self.scored_predictions.select(*_PRED_COLUMNS).repartition("image_path")
        return detection_groups(preds).join(self.truth.select("image_path", "objects"), "image_path")

    @cached_property
    def groups(self) -> DataFrame:
        """The same with ``boxes``: all detections, and which kept one dropped them."""
        return self.grouped.select("image_path", *RUN_KEYS, "objects", suppressed("dets", self.iou).alias("boxes"))

    @cached_property
    def matches(self) -> DataFrame:
        """One row per kept detection: picked object, IoU and a flag per threshold.

        Persisted because every evaluation output reads it more than once.
        """
        return matched_detections(self.scored_predictions, self.truth, self.iou).persist(StorageLevel.MEMORY_AND_DISK)

    def match_rows(self) -> DataFrame:
        """One row per kept detection and threshold."""
        return self.matches.select(
            *RUN_KEYS, "image_path", "det_idx", F.posexplode("tp").alias("pos", "tp_t"), "class_id", "confidence", "ann_idx", "iou"
        ).select(
            *RUN_KEYS,
            "image_path",
            "det_idx",
            (F.lit(THRESHOLDS[0]) + F.col("pos") * 5).cast("int").alias("threshold"),
            "class_id",
            "confidence",
            "ann_idx",
            "iou",
            F.col("tp_t").alias("tp"),
        )

    def cut_matches(self) -> DataFrame:
        """Kept detections above the confidence cut with their threshold-50 flag."""
        return self.matches.filter(F.col("confidence") > F.lit(self.conf)).withColumn("tp50", F.col("tp")[0])

    # ---- curves and metrics ------------------------------------------------------------------

    @cached_property
    def curve(self) -> DataFrame:
        """Ranked detections per (run, checkpoint, class), one curve per threshold side by side."""
        rows = self.matches.select(*CLASS_KEYS, "confidence", "image_path", "det_idx", "tp")
        return ranked_curve(rows, CLASS_KEYS, flags=len(THRESHOLDS))

    def curve_rows(self) -> DataFrame:
        """The curves as one row per detection and threshold."""
        cells = F.arrays_zip(
            F.col("tp").alias("tp"), F.col("cum_tp").alias("cum_tp"), F.col("precision").alias("precision"),
            F.col("envelope").alias("envelope"),
        )
        return self.curve.select(
            *CLASS_KEYS, "rank", "confidence", "last_of_confidence", F.posexplode(cells).alias("pos", "c")
        ).select(
            *CLASS_KEYS,
            (F.lit(THRESHOLDS[0]) + F.col("pos") * 5).cast("int").alias("threshold"),
            "rank",
            "confidence",
            "last_of_confidence",
            F.col("c.tp").alias("tp"),
            F.col("c.cum_tp").alias("cum_tp"),
            F.col("c.precision").alias("precision"),
            F.col("c.envelope").alias("envelope"),
        )

    def pr_curve(self) -> DataFrame:
        support = self.support
        return self.curve_rows().join(support, ["run_id", "class_id"], "left").select(
            *CLASS_KEYS,
            "threshold",
            "rank",
            "confidence",
            "cum_tp",
            "precision",
            F.when(F.col("support") > 0, F.col("cum_tp") / F.col("support")).alias("recall"),
            "envelope",
        )

    def average_precision(self) -> DataFrame:
        """map50 and map50_95 per (run, checkpoint, class) that has a true positive."""
        rows = self.matches.join(F.broadcast(self.support), ["run_id", "class_id"])  # a few classes a run
        ap = average_precisions(rows, CLASS_KEYS)
        mean = F.aggregate("ap", F.lit(0.0), lambda total, x: total + x) / F.lit(float(len(THRESHOLDS)))
        return ap.select(*CLASS_KEYS, F.col("ap")[0].alias("map50"), mean.alias("map50_95"))

    def counts(self) -> DataFrame:
        """Predictions and true positives at threshold 50 above the confidence cut."""
        return self.cut_matches().groupBy(*CLASS_KEYS).agg(
            F.count(F.lit(1)).alias("predictions"), F.sum(F.col("tp50").cast("long")).alias("tp")
        )

    @cached_property
    def keyed_counts(self) -> DataFrame:
        """Rows to report: manifest classes with support or predictions, with both counts."""
        counts = self.counts()
        with_support = self.scored.join(self.support.filter("support > 0"), "run_id").select(*CLASS_KEYS)
        keys = with_support.unionByName(counts.filter("predictions > 0").select(*CLASS_KEYS)).distinct()
        out = (
            keys.join(self.classes, ["run_id", "class_id"])
            .join(self.support, ["run_id", "class_id"], "left")
            .join(counts, CLASS_KEYS, "left")
        )
        return out.select(
            *CLASS_KEYS,
            "class_name",
            F.coalesce(F.col("support"), F.lit(0)).cast("long").alias("support"),
            F.coalesce(F.col("predictions"), F.lit(0)).cast("long").alias("predictions"),
            F.coalesce(F.col("tp"), F.lit(0)).cast("long").alias("tp"),
        )

    def evaluate(self) -> DataFrame:
        """Support, predictions, tp, precision, recall, map50, map50_95 per run, checkpoint, class."""
        out = self.keyed_counts.join(self.average_precision(), CLASS_KEYS, "left")
        support, preds, tp = F.col("support"), F.col("predictions"), F.col("tp")
        return out.select(
            "run_id",
            "checkpoint",
            F.col("class_id").cast("int").alias("class_id"),
            "class_name",
            "support",
            "predictions",
            "tp",
            F.when(preds > 0, tp / preds).otherwise(F.lit(0.0)).alias("precision"),
            F.when(support > 0, tp / support).otherwise(F.lit(0.0)).alias("recall"),
            F.coalesce(F.col("map50"), F.lit(0.0)).alias("map50"),
            F.coalesce(F.col("map50_95"), F.lit(0.0)).alias("map50_95"),
        )

    def class_report(self, checkpoint: str = "last.pt") -> DataFrame:
        """Class rows of one checkpoint, then 'macro avg' and 'weighted avg'."""
        rows = self.evaluate().filter((F.col("checkpoint") == checkpoint) & (F.col("support") > 0))
        order = Window.partitionBy("run_id").orderBy("class_id")
        classes = rows.select(
            "run_id",
            (F.row_number().over(order) - 1).cast("int").alias("row_idx"),
            report_name(F.col("class_name")).alias("label"),
            *METRICS,
            "support",
        )
        totals = rows.groupBy("run_id").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("support").alias("total"),
            *[F.avg(m).alias(f"macro_{m}") for m in METRICS],
            *[(F.sum(F.col(m) * F.col("support")) / F.sum("support")).alias(f"weighted_{m}") for m in METRICS],
        )
        avgs = []
        for offset, kind in ((0, "macro"), (1, "weighted")):
            avgs.append(
                totals.select(
                    "run_id",
                    (F.col("n") + offset).cast("int").alias("row_idx"),
                    F.lit(f"{kind} avg").alias("label"),
                    *[F.col(f"{kind}_{m}").alias(m) for m in METRICS],
                    F.col("total").cast("long").alias("support"),
                )
            )
        return classes.unionByName(avgs[0]).unionByName(avgs[1])

    def best_checkpoint(self) -> DataFrame:
        """Checkpoint with the highest mean map50_95 over classes with support."""
        scores = (
            self.evaluate()
            .filter("support > 0")
            .groupBy(*RUN_KEYS)
            .agg(F.avg("map50").alias("map50"), F.avg("map50_95").alias("map50_95"))
        )
        epochs = checkpoint_epoch(self.scored)
        ranked = scores.join(epochs, RUN_KEYS, "left").withColumn(
            "r",
            F.row_number().over(
                Window.partitionBy("run_id").orderBy(
                    F.col("map50_95").desc(), F.col("epoch").desc_nulls_last(), F.col("checkpoint")
                )
            ),
        )
        return ranked.filter("r = 1").select("run_id", "checkpoint", "map50", "map50_95")

    # ---- per image and per object -----------------------------------------------------------

    def per_image_errors(self) -> DataFrame:
        per_image = self.cut_matches().groupBy(*RUN_KEYS, "image_path").agg(
            F.sum(F.col("tp50").cast("long")).alias("tp"), F.sum((~F.col("tp50")).cast("long")).alias("fp")
        )
        images = self.run_images.join(F.broadcast(self.scored), "run_id")  # one row a checkpoint
        out = images.join(per_image, [*RUN_KEYS, "image_path"], "left")
        objects = F.col("n_objects").cast("long")
        tp = F.coalesce(F.col("tp"), F.lit(0)).cast("long")
        return out.select(
            *RUN_KEYS,
            "image_path",
            objects.alias("objects"),
            tp.alias("tp"),
            F.coalesce(F.col("fp"), F.lit(0)).cast("long").alias("fp"),
            (objects - tp).alias("fn"),
        )

    def missed_objects(self) -> DataFrame:
        hits = self.cut_matches().filter("tp50").select(*RUN_KEYS, "image_path", "ann_idx")
        objects = self.truth.select("image_path", F.explode("objects").alias("o"))
        per_run = self.run_images.select("run_id", "image_path").join(F.broadcast(self.scored), "run_id")
        return (
            per_run.join(objects, "image_path")
            .select(*RUN_KEYS, "image_path", "o.ann_idx", "o.class_id", "o.x1", "o.y1", "o.x2", "o.y2")
            .join(hits, [*RUN_KEYS, "image_path", "ann_idx"], "left_anti")
        )

    def confidence_calibration(self) -> DataFrame:
        b = F.least(F.floor(F.col("confidence") * 10), F.lit(9)).cast("int")
        return (
            self.matches.withColumn("bin", b)
            .groupBy(*CLASS_KEYS, "bin")
            .agg(
                F.count(F.lit(1)).alias("n"),
                F.avg("confidence").alias("mean_confidence"),
                F.avg(F.col("tp")[0].cast("double")).alias("tp_rate"),
            )
        )

    def f1_optimal_threshold(self) -> DataFrame:
        """Confidence cut with the best F1 at IoU 50, ties to the higher cut."""
        at50 = ranked_curve(self.matches.withColumn("tp", F.slice("tp", 1, 1)), CLASS_KEYS).filter("last_of_confidence")
        ends = at50.join(F.broadcast(self.support.filter("support > 0")), ["run_id", "class_id"]).select(
            *CLASS_KEYS, "confidence", F.col("precision")[0].alias("precision"), (F.col("cum_tp")[0] / F.col("support")).alias("recall")
        )
        p, r = F.col("precision"), F.col("recall")
        f1 = F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
        best = ends.withColumn("f1", f1).groupBy(*CLASS_KEYS).agg(
            F.max(F.struct("f1", F.col("confidence").alias("threshold"), "precision", "recall")).alias("b")
        )
        return best.select(*CLASS_KEYS, "b.threshold", "b.precision", "b.recall", "b.f1")

    # ---- confusion --------------------------------------------------------------------------

    def confusion_matrix(self, checkpoint: str = "best.pt") -> DataFrame:
        """Counts of true against predicted class names, background included, every cell present."""
        groups = self.groups.filter(F.col("checkpoint") == checkpoint)
        picked = groups.select(
            "run_id", picks(kept("boxes", self.conf), "objects", same_class=False).alias("picked")
        )
        dets = picked.select("run_id", F.explode(true_positives("picked", [THRESHOLDS[0]])).alias("m"))
        cells = dets.select(
            "run_id",
            F.when(F.col("m.tp")[0], F.col("m.true_class")).alias("true_id"),
            F.col("m.class_id").alias("pred_id"),
        )
        counted = cells.groupBy("run_id", "true_id", "pred_id").agg(F.count(F.lit(1)).alias("n"))
        matched = counted.filter(F.col("true_id").isNotNull()).groupBy("run_id", "true_id").agg(F.sum("n").alias("hit"))
        runs = self.scored.filter(F.col("checkpoint") == checkpoint).select("run_id")
        missed = (
            self.support.join(runs, "run_id", "left_semi")
            .join(matched.withColumnRenamed("true_id", "class_id"), ["run_id", "class_id"], "left")
            .select(
                "run_id",
                F.col("class_id").alias("true_id"),
                F.lit(None).cast("int").alias("pred_id"),
                (F.col("support") - F.coalesce(F.col("hit"), F.lit(0))).alias("n"),
            )
        )
        counts = counted.unionByName(missed)
        names = self.classes.join(runs, "run_id", "left_semi")
        axis = names.select("run_id", F.col("class_id").cast("int").alias("id"), "class_name").unionByName(
            runs.select("run_id", F.lit(None).cast("int").alias("id"), F.lit("background").alias("class_name"))
        )
        t = axis.select("run_id", F.col("id").alias("true_id"), F.col("class_name").alias("true_class"))
        p = axis.select("run_id", F.col("id").alias("pred_id"), F.col("class_name").alias("pred_class"))
        grid = t.join(p, "run_id")
        keys = ["run_id", "true_id", "pred_id"]
        joined = grid.join(
            counts, [grid[k].eqNullSafe(counts[k]) for k in keys], "left"
        ).select(grid["run_id"], "true_class", "pred_class", grid["true_id"], grid["pred_id"], counts["n"])
        return joined.select(
            "run_id", "true_class", "pred_class", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
        )

    def confusion_normalized(self, checkpoint: str = "best.pt") -> DataFrame:
        cm = self.confusion_matrix(checkpoint)
        row_total = F.sum("n").over(Window.partitionBy("run_id", "true_class"))
        ratio = F.when(row_total > 0, F.col("n") / row_total)
        out = cm.withColumn("ratio", ratio)
        label = F.when(
            F.col("ratio").isNull(), F.concat(F.col("n").cast("string"), F.lit(" (n/a)"))
        ).otherwise(F.concat(F.col("n").cast("string"), F.lit(" ("), fixed2(F.col("ratio") * 100), F.lit("%)")))
        return out.withColumn("label", label)
