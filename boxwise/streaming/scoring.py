"""Streaming scoring of uploaded images with a supplied detector.

Uploads can be delivered more than once, within a batch and across batches and
restarts. The stream remembers the path of every upload, so each is scored once. What a batch gives is written under the stream's and the batch's
name, and a batch that is replayed after a failure replaces its own output.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boxwise.plans.pictures import annotate_boxes
from boxwise.plans.scoring import detection_rows, score_images
from boxwise.streaming.uploads import INBOX_PREFIX, stream_id

SCORED = (
    "path string, arrived_at timestamp, run_id string, checkpoint string, width int, height int, "
    "detections array<struct<det_idx:int,class_id:int,confidence:double,x1:double,y1:double,x2:double,y2:double>>, "
    "label_text string, annotated binary, seconds struct<preprocess:double,inference:double,postprocess:double>"
)

#: Uploads that one task scores, about.
UPLOADS_PER_TASK = 256


def _images(uploads: DataFrame) -> DataFrame:
    return uploads.select(F.col("path").alias("image_path"), F.lit("inbox").alias("dataset"), "content")


def score_uploads(uploads: DataFrame, scored: DataFrame) -> DataFrame:
    """Detections, label text, annotated image and timings of every upload that decodes.

    ``scored`` is what one of the supplied models finds in them. Label lines are
    'class xc yc w h' in shares of the image.
    """
    images = _images(uploads)
    boxes = detection_rows(scored).selectExpr("*", "CAST(NULL AS STRING) AS class_name")
    for corner in ("x1", "y1", "x2", "y2"):
        boxes = boxes.withColumn(corner, F.col(corner).cast("int"))
    nothing = uploads.sparkSession.createDataFrame([], "dataset string, class_id int, color array<int>")
    drawn = annotate_boxes(images.select("image_path", "content"), scored, boxes, nothing)
    shares = "(d.x1 + d.x2) / 2 / width, (d.y1 + d.y2) / 2 / height, (d.x2 - d.x1) / width, (d.y2 - d.y1) / height"
    lines = F.expr(f"array_join(transform(detections, d -> concat(concat_ws(' ', d.class_id, {shares}), '\\n')), '')")
    plain = F.transform("detections", lambda d: d.dropFields("spans"))
    rows = scored.join(drawn.select("image_path", F.col("content").alias("annotated")), "image_path")
    rows = rows.join(uploads.select(F.col("path").alias("image_path"), F.col("modified_at").alias("arrived_at")), "image_path")
    return rows.select(
        F.col("image_path").alias("path"), "arrived_at", "run_id", "checkpoint", "width", "height",
        plain.alias("detections"), lines.alias("label_text"), "annotated", "seconds",
    )


def start_upload_scoring(
    spark: SparkSession, source: str, model: DataFrame, out: str, checkpoint: str, files_per_batch: int = 1000
) -> StreamingQuery:
    """Start scoring the uploads among the image files that the path pattern ``source`` names, up to the newest file."""
    reader = spark.readStream.schema(spark.read.parquet(source).schema).option("maxFilesPerTrigger", files_per_batch)
    inbox = reader.parquet(source).where(F.col("path").startswith(INBOX_PREFIX)).select("path", "modified_at", "content")
    unseen = inbox.dropDuplicates(["path"])  # also of earlier batches

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Streams run without adaptive execution, so each step would start a task for every partition, however few uploads there are.
        conf = batch.sparkSession.conf
        conf.set("spark.sql.adaptive.enabled", True)
        fresh = batch.persist()
        uploads = fresh.repartition(1 + fresh.count() // UPLOADS_PER_TASK).persist()
        scored = score_images(_images(uploads), model.withColumn("dataset", F.lit("inbox"))).persist()
        try:
            score_uploads(uploads, scored).write.mode("overwrite").parquet(f"{out}/stream={stream_id(spark, checkpoint)}/batch={batch_id}")
        finally:
            for held in (scored, uploads, fresh):
                held.unpersist()
            conf.set("spark.sql.adaptive.enabled", False)

    return unseen.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def scored_uploads(spark: SparkSession, out: str) -> DataFrame:
    """Every upload that was scored so far."""
    try:
        return spark.read.schema(SCORED).parquet(f"{out}/stream=*/batch=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # else nothing is written yet
            raise
        return spark.createDataFrame([], SCORED)
