"""Ready-to-run jobs: each reads the raw tables under one folder and returns its result.

Every function takes ``(spark, tables)``, where ``tables`` is a folder holding
one Parquet table per input (``predictions.parquet``, ``label_files.parquet``
and so on), and returns a DataFrame. Results that others read as files, and
tables and streams that go on from run to run, are kept in folders under the
checkpoint root, one for each job and input folder, or in ``out`` if it is given.
The functions only wire inputs to the plans in :mod:`boxwise.plans`; call those
directly to run on other sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxwise.plans import datasets as ds
from boxwise.plans import detections as det
from boxwise.plans import reports as rep
from boxwise.plans import runlogs as logs
from boxwise.plans import comparisons, merge, runs
from boxwise.plans.evaluation import Evaluation
from boxwise.sources import images as img
from boxwise.sources import manifests as man
from boxwise.session import output_path, scratch_path
from boxwise.sinks.files import label_file_rows, write_named_files
from boxwise.sources.tables import read_table
from boxwise.streaming import evaluation as stream_eval
from boxwise.streaming import uploads

#: Predictions whose outlines one task traces, at most about.
OUTLINES_PER_TASK = 200_000


def _t(spark: SparkSession, tables: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables, n) for n in names]


def _stream_path(tables: str, name: str) -> str:
    """A pattern that names only this table; as a pattern, a single file can be streamed like a folder."""
    return f"{tables.rstrip('/')}/{name}.parque[t]"


def _table(df: DataFrame, name: str) -> DataFrame:
    """Write a result as a table in a new folder under the checkpoint root, and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _evaluation(spark: SparkSession, tables: str, checkpoint: str | None = None) -> Evaluation:
    p, m, i, lab = _t(spark, tables, "predictions", "manifests", "image_files", "label_files")
    return Evaluation(p, m, i, lab, checkpoint=checkpoint)


# ---- dataset preparation -------------------------------------------------------------------


def dataset_splits(spark: SparkSession, tables: str) -> DataFrame:
    """Split folders of every dataset manifest."""
    return man.dataset_splits(*_t(spark, tables, "manifests"))


def dataset_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Class dimension of every dataset."""
    return man.dataset_classes(*_t(spark, tables, "manifests"))


def image_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Every image file in the dataset folders with split, size and label state."""
    return img.image_catalog(*_t(spark, tables, "manifests", "image_files", "label_files")).drop("label_path")


def decode_pixels(spark: SparkSession, tables: str) -> DataFrame:
    """Every scanned image decoded to blue-green-red bytes."""
    return img.decode_pixels(*_t(spark, tables, "manifests", "image_files"))


def prepare_annotations(spark: SparkSession, tables: str) -> DataFrame:
    """One validated true object per label line, in pixels.

    Writes the annotations, the rejected label lines and the images with an
    empty label file as tables under the checkpoint root, and returns the first.
    """
    inputs = _t(spark, tables, "manifests", "image_files", "label_files")
    _table(ds.quarantine_label_lines(*inputs), "quarantined-label-lines")
    _table(ds.background_images(*inputs), "background-images")
    return _table(ds.prepare_annotations(*inputs), "annotations")


def quarantine_label_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Label lines that preparation rejects, with the reason."""
    return ds.quarantine_label_lines(*_t(spark, tables, "manifests", "image_files", "label_files"))


def objects_per_image(spark: SparkSession, tables: str) -> DataFrame:
    """Each kept image with its ordered objects."""
    return ds.objects_per_image(*_t(spark, tables, "manifests", "image_files", "label_files"))


def class_support(spark: SparkSession, tables: str) -> DataFrame:
    """True objects and images per dataset, split and class."""
    return ds.class_support(*_t(spark, tables, "manifests", "image_files", "label_files"))


def dataset_health(spark: SparkSession, tables: str) -> DataFrame:
    """Data-quality counts per dataset split."""
    return ds.dataset_health(*_t(spark, tables, "manifests", "image_files", "label_files"))


def crowded_images(spark: SparkSession, tables: str) -> DataFrame:
    """The ten most crowded kept images of each dataset."""
    return ds.crowded_images(*_t(spark, tables, "manifests", "image_files", "label_files"))


def duplicate_label_objects(spark: SparkSession, tables: str) -> DataFrame:
    """Same-class true objects of one image that overlap almost fully."""
    return ds.duplicate_label_objects(*_t(spark, tables, "manifests", "image_files", "label_files"))


def sample_review_images(spark: SparkSession, tables: str) -> DataFrame:
    """Reproducible review sample of train and test images."""
    return ds.sample_review_images(*_t(spark, tables, "manifests", "image_files", "label_files"))


def channel_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Per-channel mean and standard deviation of training pixels."""
    return ds.channel_statistics(*_t(spark, tables, "manifests", "image_files", "label_files"))


def filter_saliency_inputs(spark: SparkSession, tables: str) -> DataFrame:
    """Images to explain: '.jpg' files whose name does not contain 'result'."""
    return img.filter_image_paths(*_t(spark, tables, "image_files"))


# ---- finished detections ------------------------------------------------------------------------


def suppress_overlaps(spark: SparkSession, tables: str) -> DataFrame:
    """Non-maximum suppression of raw model output."""
    out = det.suppress_overlaps(*_t(spark, tables, "predictions"))
    return out.select("run_id", "checkpoint", "image_path", "det_idx", "class_id", "confidence", "kept", "kept_by")


def finalize_detections(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Finished boxes per image with class names and normalised label values.

    Writes them as a table, and one label text for each scored image.
    """
    p, i, m = _t(spark, tables, "predictions", "image_files", "manifests")
    finished = _table(det.finalize_detections(p, i, m), "finished-detections")
    write_named_files(label_file_rows(det.box_label_files(p, finished)), out or output_path(spark, tables, "labels"))
    return finished


def box_label_files(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Label text of every scored image, also written as one named file each."""
    p, i, m = _t(spark, tables, "predictions", "image_files", "manifests")
    labels = _table(det.box_label_files(p, det.finalize_detections(p, i, m)), "label-texts")
    write_named_files(label_file_rows(labels), out or output_path(spark, tables, "labels"))
    return labels


def pair_actual_predicted(spark: SparkSession, tables: str, run_id: str | None = None, checkpoint: str = "best.pt") -> DataFrame:
    """True and predicted objects of each review image side by side.

    Without ``run_id`` it is the run with the most predictions on the
    checkpoint, the first by name on a tie.
    """
    m, i, lab, p = _t(spark, tables, "manifests", "image_files", "label_files", "predictions")
    p = p.filter(F.col("checkpoint") == checkpoint)
    if run_id is None:
        largest = p.groupBy("run_id").count().orderBy(F.desc("count"), "run_id").first()
        run_id = largest["run_id"] if largest else ""
    finished = det.finalize_detections(p.filter(F.col("run_id") == run_id), i, m)
    return det.pair_actual_predicted(ds.sample_review_images(m, i, lab), ds.objects_per_image(m, i, lab), finished)


def detection_captions(spark: SparkSession, tables: str) -> DataFrame:
    """Caption and log line per finished box."""
    return det.detection_captions(det.finalize_detections(*_t(spark, tables, "predictions", "image_files", "manifests")))


def segment_outlines(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted polygons of segmentation runs with vertex count, box and area."""
    predictions = _t(spark, tables, "predictions")[0]
    # Rows are grouped by pred_id; with more of them there are more tasks, not larger ones.
    tasks = 1 + predictions.count() // OUTLINES_PER_TASK
    return det.segment_outlines(predictions.where("polygon IS NOT NULL").repartition(tasks, "pred_id"))


def late_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per run and checkpoint that arrived more than a day after the job started."""
    return det.late_predictions(*_t(spark, tables, "predictions"))


def merge_predictions_table(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The clean predictions table after upserting every delivery by pred_id.

    The whole prediction table is merged as one batch into what earlier runs have left.
    """
    table = merge.predictions_table(spark, out or output_path(spark, tables, "predictions-table"))
    merge.merge_deliveries(table, *_t(spark, tables, "predictions"))
    return table.read()


def ingest_upload_stream(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Uploads taken in by the intake stream: one row per inbox file."""
    root = out or output_path(spark, tables, "upload-intake")
    query = uploads.start_upload_intake(spark, _stream_path(tables, "image_files"), f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return uploads.intake_result(spark, f"{root}/out")


def incremental_evaluation_stream(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Counts kept current by the streaming evaluation over the prediction table."""
    m, i, lab = _t(spark, tables, "manifests", "image_files", "label_files")
    root = out or output_path(spark, tables, "incremental-evaluation")
    state = stream_eval.IncrementalEvaluation(spark, f"{root}/state", m, i, lab)
    query = stream_eval.start_incremental_evaluation(state, _stream_path(tables, "predictions"), f"{root}/checkpoint")
    query.awaitTermination()
    return state.result()


def approx_confidence_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 90th percentile of confidence."""
    return det.approx_confidence_quantiles(*_t(spark, tables, "predictions"))


# ---- evaluation ------------------------------------------------------------------------------------


def match_detections(spark: SparkSession, tables: str) -> DataFrame:
    """True or false positive per detection and IoU threshold."""
    return _evaluation(spark, tables).match_rows()


def evaluate_checkpoints(spark: SparkSession, tables: str) -> DataFrame:
    """Support, predictions, tp, precision, recall, map50 and map50_95 per run, checkpoint, class."""
    return _evaluation(spark, tables).evaluate()


def approx_average_precision(spark: SparkSession, tables: str) -> DataFrame:
    """map50 and map50_95 per run, checkpoint and class, without the other measures."""
    measures = _evaluation(spark, tables).evaluate()
    return measures.select("run_id", "checkpoint", "class_id", "support", "map50", "map50_95")


def pr_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Running precision, recall and envelope per detection."""
    return _evaluation(spark, tables).pr_curve()


def per_image_errors(spark: SparkSession, tables: str) -> DataFrame:
    """True positives, false positives and misses per run, checkpoint and image."""
    return _evaluation(spark, tables).per_image_errors()


def missed_objects(spark: SparkSession, tables: str) -> DataFrame:
    """True objects no confident detection matched."""
    return _evaluation(spark, tables).missed_objects()


def hard_negative_images(spark: SparkSession, tables: str, k: int = 20, checkpoint: str = "last.pt") -> DataFrame:
    """Per run, the images with the most false positives on one checkpoint."""
    errs = _evaluation(spark, tables, checkpoint).per_image_errors().filter((F.col("checkpoint") == checkpoint) & (F.col("fp") > 0))
    top = det.top_by(errs, ["run_id"], [F.col("fp").desc(), F.col("fn").desc(), F.col("image_path")], k)
    return top.select("run_id", "rank", "image_path", "fp", "fn")


def confidence_calibration(spark: SparkSession, tables: str) -> DataFrame:
    """Reliability table in ten confidence bins."""
    return _evaluation(spark, tables).confidence_calibration()


def f1_optimal_threshold(spark: SparkSession, tables: str) -> DataFrame:
    """Confidence cut with the best F1 at IoU 50."""
    return _evaluation(spark, tables).f1_optimal_threshold()


def best_checkpoint(spark: SparkSession, tables: str) -> DataFrame:
    """Checkpoint with the highest mean map50_95 per run."""
    return _evaluation(spark, tables).best_checkpoint()


def prediction_class_report(spark: SparkSession, tables: str) -> DataFrame:
    """Class report of each run's last checkpoint computed from predictions."""
    return _evaluation(spark, tables, "last.pt").class_report("last.pt")


def confusion_matrix(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """True against predicted class counts on best.pt, also written as one matrix file for each run."""
    ev = _evaluation(spark, tables, "best.pt")
    cells = _table(ev.confusion_matrix("best.pt"), "confusion-cells")
    write_named_files(rep.confusion_files(cells, ev.classes), out or output_path(spark, tables, "confusion-matrices"))
    return cells


def confusion_normalized(spark: SparkSession, tables: str) -> DataFrame:
    """Confusion cells divided by their true-class totals, with plot labels."""
    return _evaluation(spark, tables, "best.pt").confusion_normalized("best.pt")


def confused_class_pairs(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """Most frequent off-diagonal confusions per run."""
    cells = _evaluation(spark, tables, "best.pt").confusion_normalized("best.pt")
    off = cells.filter(
        (F.col("true_class") != F.col("pred_class"))
        & (F.col("true_class") != "background")
        & (F.col("pred_class") != "background")
        & (F.col("n") > 0)
    )
    top = det.top_by(off, ["run_id"], [F.col("n").desc(), F.col("true_class"), F.col("pred_class")], k)
    return top.select("run_id", "rank", "true_class", "pred_class", "n", "ratio")


def ap_by_object_size(spark: SparkSession, tables: str) -> DataFrame:
    """Average precision per run, checkpoint and object size."""
    inputs = _t(spark, tables, "manifests", "image_files", "label_files")
    images = ds.image_objects(*inputs).persist()
    return comparisons.ap_by_object_size(Evaluation(*_t(spark, tables, "predictions"), *inputs, truth=images), images)


def paired_run_test(spark: SparkSession, tables: str, checkpoint: str = "last.pt") -> DataFrame:
    """Which true objects only one of two runs finds, and whether the difference is more than chance."""
    return comparisons.paired_run_test(_evaluation(spark, tables, checkpoint))


def evaluate_masks(spark: SparkSession, tables: str) -> DataFrame:
    """The measures of evaluate_checkpoints for segmentation runs, judged by masks."""
    return comparisons.MaskEvaluation(*_t(spark, tables, "predictions", "manifests", "image_files", "label_files")).evaluate()


# ---- run reporting ------------------------------------------------------------------------------------


def _logged_report(spark: SparkSession, tables: str) -> DataFrame:
    return logs.log_class_report(*_t(spark, tables, "log_files", "checkpoint_files"))


def log_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Validation logs as ordered, tagged lines."""
    return logs.log_lines(*_t(spark, tables, "log_files"))


def log_blocks(spark: SparkSession, tables: str) -> DataFrame:
    """Validation blocks with span, closed flag, rows and checkpoint."""
    return logs.log_blocks(*_t(spark, tables, "log_files", "checkpoint_files")).drop("epoch")


def parse_validation_logs(spark: SparkSession, tables: str) -> DataFrame:
    """One metric row per closed block and row, written as the class metrics table."""
    return _table(logs.parse_validation_logs(*_t(spark, tables, "log_files", "checkpoint_files")), "class-metrics")


def model_cost(spark: SparkSession, tables: str) -> DataFrame:
    """Layers, parameters and GFLOPs of each run's model."""
    return logs.model_cost(*_t(spark, tables, "log_files"))


def loss_history(spark: SparkSession, tables: str) -> DataFrame:
    """Loss CSVs of all runs as one long table."""
    return logs.loss_history(*_t(spark, tables, "loss_files"))


def training_history(spark: SparkSession, tables: str) -> DataFrame:
    """Losses joined with logged validation metrics on recovered epoch, written as a table."""
    return _table(logs.training_history(*_t(spark, tables, "loss_files", "log_files", "checkpoint_files")), "training-metrics")


def epoch_metrics_wide(spark: SparkSession, tables: str) -> DataFrame:
    """Wide training-metrics export: one row per run and epoch."""
    return logs.epoch_metrics_wide(training_history(spark, tables))


def log_class_report(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Class report of each run's final logged epoch, also written as one CSV for each run."""
    report = _table(_logged_report(spark, tables), "class-report")
    write_named_files(rep.class_report_files(report), out or output_path(spark, tables, "class-reports"))
    return report


def run_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Eight ordered summary rows per run."""
    return logs.run_summary(*_t(spark, tables, "log_files", "loss_files"))


def epoch_of_convergence(spark: SparkSession, tables: str) -> DataFrame:
    """First epoch reaching 95% of the run's best logged map50_95."""
    return logs.epoch_of_convergence(*_t(spark, tables, "log_files", "checkpoint_files"))


def best_epoch_by_val_loss(spark: SparkSession, tables: str) -> DataFrame:
    """Epoch of lowest total validation loss and the gap to the final epoch."""
    return logs.best_epoch_by_val_loss(*_t(spark, tables, "loss_files"))


def report_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Heat-map cells of every logged class report."""
    return rep.report_cells(_logged_report(spark, tables))


def read_run_configs(spark: SparkSession, tables: str) -> DataFrame:
    """All valid run configs as one typed dimension; the others are written to a quarantine table."""
    configs = _t(spark, tables, "run_configs")[0]
    _table(runs.quarantined_configs(configs), "quarantined-configs")
    return runs.read_run_configs(configs)


def checkpoint_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Checkpoints of every run with epoch, best flag and orders."""
    return runs.checkpoint_catalog(*_t(spark, tables, "checkpoint_files"))


def run_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """One row per run with config, progress and existing outputs."""
    return runs.run_catalog(*_t(spark, tables, "run_configs", "checkpoint_files", "log_files", "loss_files", "predictions"))


def sweep_progress(spark: SparkSession, tables: str) -> DataFrame:
    """Finished, crashed and unreported runs per model and dataset."""
    return runs.sweep_progress(run_catalog(spark, tables), _logged_report(spark, tables))


def evaluation_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Every checkpoint of every run paired with its dataset's validation images."""
    cfg, ck, m, i, lab = _t(spark, tables, "run_configs", "checkpoint_files", "manifests", "image_files", "label_files")
    kept = ds.paired_images(m, i, lab).select("image_path", "dataset", "split")
    return runs.evaluation_sweep(cfg, ck, kept)


def log_versus_prediction_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Logged against recomputed per-class metrics of each run's last checkpoint."""
    logged = _logged_report(spark, tables).filter(~F.col("label").isin("macro avg", "weighted avg"))
    predicted = prediction_class_report(spark, tables).filter(~F.col("label").isin("macro avg", "weighted avg"))
    joined = logged.alias("l").join(predicted.alias("p"), ["run_id", "label"])
    cols = []
    for m in ("precision", "recall", "map50", "map50_95"):
        cols += [
            F.col(f"l.{m}").alias(f"log_{m}"),
            F.col(f"p.{m}").alias(f"pred_{m}"),
            (F.col(f"p.{m}") - F.col(f"l.{m}")).alias(f"diff_{m}"),
        ]
    return joined.select("run_id", "label", *cols)


def model_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """Runs ranked within each dataset by macro map50_95 of their last checkpoint."""
    ev = _evaluation(spark, tables, "last.pt")
    macro = ev.class_report("last.pt").filter(F.col("label") == "macro avg")
    datasets = ev.run_sets.groupBy("run_id").agg(F.min("dataset").alias("dataset"))
    models = runs.read_run_configs(*_t(spark, tables, "run_configs")).select("run_id", "model_name")
    cost = model_cost(spark, tables).select("run_id", "parameters", "gflops")
    out = macro.join(datasets, "run_id").join(models, "run_id", "left").join(cost, "run_id", "left")
    rank = F.dense_rank().over(Window.partitionBy("dataset").orderBy(F.col("map50_95").desc())).cast("int")
    return out.select(
        "dataset", "run_id", "model_name", "precision", "recall", "map50", "map50_95", "parameters", "gflops", rank.alias("rank")
    )


# ---- stored reports --------------------------------------------------------------------------------------


def stored_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Stored report files of all networks as long cells."""
    return rep.stored_reports(*_t(spark, tables, "report_files"))


def compare_runs(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Union of every complete stored report with network cost, also written as comparison_report.csv."""
    compared = rep.compare_runs(*_t(spark, tables, "report_files"))
    write_named_files(rep.comparison_file(compared), out or output_path(spark, tables, "comparison"))
    return compared


def export_run_reports(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Each run's report files in the stored layouts, written under their names and returned as text."""
    ev = _evaluation(spark, tables, "best.pt")
    files = rep.export_run_reports(
        _table(_logged_report(spark, tables), "class-report"),
        run_summary(spark, tables),
        _table(ev.confusion_matrix("best.pt"), "confusion-cells"),
        ev.classes,
    )
    files = _table(files, "report-texts")
    write_named_files(files, out or output_path(spark, tables, "reports"))
    return files
