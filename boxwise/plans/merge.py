"""The clean predictions table: one row per pred_id, merged from any number of deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxwise.sinks.tables import VersionedTable

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("pred_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("checkpoint", T.StringType()),
        T.StructField("image_path", T.StringType()),
        T.StructField("det_idx", T.IntegerType()),
        T.StructField("class_id", T.IntegerType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("x1", T.DoubleType()),
        T.StructField("y1", T.DoubleType()),
        T.StructField("x2", T.DoubleType()),
        T.StructField("y2", T.DoubleType()),
        T.StructField("polygon", T.ArrayType(T.DoubleType())),
        T.StructField("first_seen", T.TimestampType()),
    ]
)


def reduce_deliveries(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per pred_id: repeated deliveries are identical, first_seen is the earliest."""
    cols = [f.name for f in CLEAN_SCHEMA.fields if f.name not in ("pred_id", "first_seen")]
    return rows.groupBy(*keys).agg(*[F.first(c).alias(c) for c in cols], F.min("first_seen").alias("first_seen"))


def as_deliveries(predictions: DataFrame) -> DataFrame:
    return predictions.withColumnRenamed("scored_at", "first_seen").select(*[f.name for f in CLEAN_SCHEMA.fields])


def predictions_table(spark: SparkSession, root: str, buckets: int = 64) -> VersionedTable:
    """The clean predictions table stored under ``root``."""
    return VersionedTable(spark, root, ["pred_id"], CLEAN_SCHEMA, reduce_deliveries, buckets=buckets)


def merge_deliveries(table: VersionedTable, predictions: DataFrame) -> None:
    """Upsert one delivery batch; repeating it changes nothing."""
    table.upsert(as_deliveries(predictions))


# The merged table stated in SQL: one row per pred_id, earliest delivery time.
MERGED_PREDICTIONS_SQL = """
SELECT pred_id, any_value(run_id) AS run_id, any_value(checkpoint) AS checkpoint, any_value(image_path) AS image_path,
       any_value(det_idx) AS det_idx, any_value(class_id) AS class_id, any_value(confidence) AS confidence,
       any_value(x1) AS x1, any_value(y1) AS y1, any_value(x2) AS x2, any_value(y2) AS y2,
       any_value(polygon) AS polygon, min(scored_at) AS first_seen
FROM predictions GROUP BY pred_id
"""
