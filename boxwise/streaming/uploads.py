"""Streaming intake of uploaded images.

Files under 'inbox/uploads/' arrive as rows of the image-file table. Each
micro-batch decodes the new files, routes decodable '.jpg'/'.png' files to the
accepted table and everything else to the quarantine table. The stream's
checkpoint records which input files were consumed, and each batch writes to
folders named by its stream and batch in overwrite mode, so a batch that is
replayed after a failure replaces its own output instead of adding to it, and
several streams can share one output folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwise.sources.images import image_size

INBOX_PREFIX = "inbox/uploads/"


def upload_rows(files: DataFrame) -> DataFrame:
    """Intake fields of every upload: extension, decoded size, validity and arrival time."""
    inbox = files.filter(F.col("path").startswith(INBOX_PREFIX))
    ext = F.lower(F.regexp_extract("path", r"\.([^./]*)$", 1))
    sized = inbox.select("path", "length", "modified_at", ext.alias("ext"), image_size(F.col("content")).alias("s"))
    accepted = F.col("ext").isin("jpg", "png") & F.coalesce(F.col("s.decodable"), F.lit(False))
    return sized.select(
        "path",
        "ext",
        accepted.alias("accepted"),
        F.col("s.width").alias("width"),
        F.col("s.height").alias("height"),
        "length",
        F.col("modified_at").alias("arrived_at"),
    )


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave to the stream with this checkpoint folder; it stays the same over restarts."""
    return spark.read.schema("id string").json(f"{checkpoint}/metadata").first()["id"]


def start_upload_intake(
    spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True
):
    """Start the intake stream over the Parquet files that the path pattern ``source`` names.

    Accepted uploads go to ``out/accepted``, rejected ones to
    ``out/quarantine``; both are Parquet folders with one sub-folder per stream
    and micro-batch. Returns the StreamingQuery.
    """
    stream = spark.readStream.schema(spark.read.parquet(source).schema).parquet(source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows, own = upload_rows(batch).persist(), f"stream={stream_id(spark, checkpoint)}/batch={batch_id}"
        rows.filter("accepted").write.mode("overwrite").parquet(f"{out}/accepted/{own}")
        rows.filter("NOT accepted").write.mode("overwrite").parquet(f"{out}/quarantine/{own}")
        rows.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def intake_result(spark: SparkSession, out: str) -> DataFrame:
    """Every upload taken in so far, one row per path."""
    parts = []
    for kind in ("accepted", "quarantine"):
        try:
            parts.append(spark.read.parquet(f"{out}/{kind}").drop("stream", "batch"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # else nothing is written under this kind yet
                raise
    if not parts:
        return spark.createDataFrame([], "path string, ext string, accepted boolean, width int, height int, length bigint, arrived_at timestamp")
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return rows.groupBy("path").agg(*[F.first(c).alias(c) for c in ("ext", "accepted", "width", "height", "length", "arrived_at")])
