"""Streaming evaluation: per run, checkpoint and class counts kept current as predictions arrive.

Matching depends on every box of an image (suppression and the most
confident passer per object), so a late or repeated row can change the counts
of the image it belongs to, and only that image. Each micro-batch therefore

1. upserts its deliveries into the clean predictions table (by pred_id, so a
   repeated row counts once),
2. re-matches just the (image, run, checkpoint) groups the batch touched,
   reading their rows back from the clean table, and
3. replaces those groups' per-class counts in the group-count table.

Both tables number their versions themselves, so a replayed batch, or one of a
stream that starts over, is merged again and gives the same rows. The current result sums the group counts per run,
checkpoint and class and adds the support of each run's image set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxwise.plans.evaluation import CLASS_KEYS, Evaluation
from boxwise.plans.merge import merge_deliveries, predictions_table
from boxwise.sinks.tables import VersionedTable

GROUP_KEYS = ["image_path", "run_id", "checkpoint", "class_id"]

_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("image_path", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("checkpoint", T.StringType()),
        T.StructField("class_id", T.IntegerType()),
        T.StructField("predictions", T.LongType()),
        T.StructField("tp", T.LongType()),
        T.StructField("version", T.LongType()),
    ]
)


def _latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per group and class, the counts of the newest version."""
    newest = F.max_by(F.struct("predictions", "tp", "version"), "version")
    return rows.groupBy(*keys).agg(newest.alias("n")).select(*keys, "n.predictions", "n.tp", "n.version")


class IncrementalEvaluation:
    """State of one incremental evaluation: the clean predictions and the group counts."""

    def __init__(self, spark: SparkSession, root: str, manifests: DataFrame, image_files: DataFrame, label_files: DataFrame):
        self.spark = spark
        self.manifests = manifests
        self.image_files = image_files
        self.label_files = label_files
        self.clean = predictions_table(spark, f"{root}/predictions")
        self.counts = VersionedTable(spark, f"{root}/group_counts", GROUP_KEYS, _COUNTS_SCHEMA, _latest)

        self._truth = None

    def _evaluation(self, predictions: DataFrame) -> Evaluation:
        ev = Evaluation(predictions, self.manifests, self.image_files, self.label_files, truth=self._truth)
        self._truth = ev.truth  # labels do not change while the stream runs; decode them once
        return ev

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch of raw predictions into the state."""
        merge_deliveries(self.clean, batch)
        touched = batch.select("image_path", "run_id", "checkpoint").distinct()
        rows = self.clean.read().join(touched, ["image_path", "run_id", "checkpoint"], "left_semi")
        rows = rows.withColumnRenamed("first_seen", "scored_at")
        ev = self._evaluation(rows)
        cut = ev.cut_matches()
        per_group = cut.groupBy(*GROUP_KEYS).agg(
            F.count(F.lit(1)).alias("predictions"), F.sum(F.col("tp50").cast("long")).alias("tp")
        )
        # Classes of a touched group that no longer have a kept box above the cut drop to zero.
        previous = self.counts.read().join(touched, ["image_path", "run_id", "checkpoint"], "left_semi").select(*GROUP_KEYS)
        zeros = previous.join(per_group, GROUP_KEYS, "left_anti").select(
            *GROUP_KEYS, F.lit(0).cast("long").alias("predictions"), F.lit(0).cast("long").alias("tp")
        )
        version = F.lit(self.counts.next_version()).cast("long")
        self.counts.upsert(per_group.unionByName(zeros).withColumn("version", version))

    def result(self) -> DataFrame:
        """Support, predictions and tp per run, checkpoint and class over every row seen so far."""
        ev = self._evaluation(self.clean.read().withColumnRenamed("first_seen", "scored_at"))
        counts = self.counts.read().groupBy(*CLASS_KEYS).agg(
            F.sum("predictions").alias("predictions"), F.sum("tp").alias("tp")
        )
        keys = (
            ev.scored.join(ev.support.filter("support > 0"), "run_id")
            .select(*CLASS_KEYS)
            .unionByName(counts.filter("predictions > 0").select(*CLASS_KEYS))
            .distinct()
        )
        out = (
            keys.join(ev.classes, ["run_id", "class_id"])
            .join(ev.support, ["run_id", "class_id"], "left")
            .join(counts, CLASS_KEYS, "left")
        )
        return out.select(
            *CLASS_KEYS,
            F.coalesce("support", F.lit(0)).cast("long").alias("support"),
            F.coalesce("predictions", F.lit(0)).cast("long").alias("predictions"),
            F.coalesce("tp", F.lit(0)).cast("long").alias("tp"),
        )


def start_incremental_evaluation(
    state: IncrementalEvaluation, source: str, checkpoint: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Stream the prediction files that the path pattern ``source`` names into ``state``; returns the StreamingQuery."""
    spark = state.spark
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source).writeStream.foreachBatch(state.apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
