"""Training runs: configs, checkpoint catalogue and per-run progress."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxwise.functions.expressions import run_id_of

# Config fields read as raw JSON text, then typed; nested and array values are
# re-parsed from their text so one bad field never nulls the whole record.
_RAW_CONFIG = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in [
            "device",
            "batch_size",
            "num_epochs",
            "learning_rate",
            "data_path",
            "image_size",
            "root_output_path",
            "model_config",
            "mean",
            "std",
            "train_limit",
            "test_limit",
        ]
    ]
)


def _stem(path: Column) -> Column:
    """File name without folder and extension."""
    return F.regexp_extract(path, r"([^/]+?)(\.[^./]*)?$", 1)


def _is_object(text: Column) -> Column:
    """The text parses as a JSON object (json_object_keys is null otherwise)."""
    return F.json_object_keys(text).isNotNull()


def dataset_of(data_path: Column) -> Column:
    """Folder name just before '/data.yaml' in a manifest path."""
    return F.when(data_path.rlike(r"[^/]+/data\.yaml$"), F.regexp_extract(data_path, r"([^/]+)/data\.yaml$", 1))


def _int(text: Column) -> Column:
    """An integer field given as a JSON number or a digit string."""
    return F.when(text.rlike(r"^\s*-?[0-9]+(\.0*)?\s*$"), F.regexp_extract(text, r"-?[0-9]+", 0).try_cast("int"))


def _bool(text: Column) -> Column:
    low = F.lower(F.trim(text))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def read_run_configs(run_configs: DataFrame) -> DataFrame:
    """All valid run configs as one typed dimension keyed by run_id."""
    valid = run_configs.filter(_is_object(F.col("config_text")))
    raw = valid.select(_stem(F.col("config_path")).alias("run_id"), F.from_json("config_text", _RAW_CONFIG).alias("c"))
    model = F.from_json(F.col("c.model_config"), "model_name STRING, pretrained STRING")
    return raw.select(
        "run_id",
        F.col("c.device").alias("device"),
        _int(F.col("c.batch_size")).alias("batch_size"),
        _int(F.col("c.num_epochs")).alias("num_epochs"),
        F.expr("try_cast(c.learning_rate AS DOUBLE)").alias("learning_rate"),
        F.col("c.data_path").alias("data_path"),
        dataset_of(F.col("c.data_path")).alias("dataset"),
        F.from_json(F.col("c.image_size"), "array<int>").alias("image_size"),
        F.col("c.root_output_path").alias("root_output_path"),
        model.getField("model_name").alias("model_name"),
        _bool(model.getField("pretrained")).alias("pretrained"),
        F.from_json(F.col("c.mean"), "array<double>").alias("mean"),
        F.from_json(F.col("c.std"), "array<double>").alias("std"),
        _int(F.col("c.train_limit")).alias("train_limit"),
        _int(F.col("c.test_limit")).alias("test_limit"),
    )


def quarantined_configs(run_configs: DataFrame) -> DataFrame:
    """Configs that do not parse as a JSON object, with the reason."""
    bad = run_configs.filter(~_is_object(F.col("config_text")))
    reason = F.when(F.trim(F.col("config_text")) == "", "empty").otherwise("not a JSON object")
    return bad.select("config_path", reason.alias("reason"))


def checkpoint_catalog(checkpoint_files: DataFrame) -> DataFrame:
    """'.pt' files of every run's weights folder with epoch, best flag and both orders."""
    parts = F.regexp_extract("path", r"^results/([^/]+)/weights/([^/]+\.pt)$", 0)
    files = checkpoint_files.filter(parts != "").select(
        F.regexp_extract("path", r"^results/([^/]+)/weights/", 1).alias("run_id"),
        F.regexp_extract("path", r"/weights/([^/]+)$", 1).alias("file"),
        F.col("length").alias("size_bytes"),
    )
    n = F.regexp_extract("file", r"^epoch([0-9]+)\.pt$", 1)
    files = files.withColumn("n", F.when(n != "", n.try_cast("int")))
    top = files.groupBy("run_id").agg(F.max("n").alias("top"))
    epoch = (
        F.when(F.col("n").isNotNull(), F.col("n"))
        .when(F.col("file") == "last.pt", F.coalesce(F.col("top"), F.lit(0)) + 1)
        .cast("int")
    )
    with_epoch = files.join(top, "run_id").withColumn("epoch", epoch).withColumn("is_best", F.col("file") == "best.pt")
    by_name = Window.partitionBy("run_id").orderBy("file")
    by_epoch = Window.partitionBy("run_id").orderBy(F.col("is_best").asc(), F.col("epoch").asc_nulls_last(), "file")
    return with_epoch.select(
        "run_id",
        "file",
        "epoch",
        "is_best",
        F.row_number().over(by_name).cast("int").alias("name_rank"),
        F.row_number().over(by_epoch).cast("int").alias("epoch_rank"),
        F.col("size_bytes").cast("long").alias("size_bytes"),
    )


def run_catalog(
    run_configs: DataFrame,
    checkpoint_files: DataFrame,
    log_files: DataFrame,
    loss_files: DataFrame,
    predictions: DataFrame,
) -> DataFrame:
    """One row per run with config fields, saved epochs and which outputs exist."""
    from boxwise.plans.runlogs import loss_history, parse_validation_logs

    ids = (
        run_configs.select(_stem(F.col("config_path")).alias("run_id"))
        .unionByName(checkpoint_files.select(run_id_of(F.col("path")).alias("run_id")))
        .unionByName(log_files.select(run_id_of(F.col("path")).alias("run_id")))
        .unionByName(loss_files.select(run_id_of(F.col("path")).alias("run_id")))
        .unionByName(predictions.select("run_id").distinct())
        .filter(F.col("run_id").isNotNull() & (F.col("run_id") != ""))
        .distinct()
    )
    configs = run_configs.select(
        _stem(F.col("config_path")).alias("run_id"), _is_object(F.col("config_text")).alias("config_valid")
    ).join(read_run_configs(run_configs).select("run_id", "model_name", "dataset", "num_epochs"), "run_id", "left")
    ckpts = checkpoint_catalog(checkpoint_files).groupBy("run_id").agg(
        (
            F.countDistinct(F.when(F.col("file").rlike(r"^epoch[0-9]+\.pt$"), F.col("epoch")))
            + F.max((F.col("file") == "last.pt").cast("int"))
        )
        .cast("int")
        .alias("epochs_saved"),
        F.max(F.col("is_best")).alias("has_best"),
    )
    blocks = (
        parse_validation_logs(log_files, checkpoint_files)
        .groupBy("run_id")
        .agg(F.countDistinct("block").cast("int").alias("log_blocks"))
    )
    losses = loss_history(loss_files).groupBy("run_id").agg(F.countDistinct("epoch").cast("int").alias("loss_epochs"))
    scored = predictions.groupBy("run_id").agg(F.countDistinct("checkpoint").cast("int").alias("scored_checkpoints"))
    out = (
        ids.join(configs, "run_id", "left")
        .join(ckpts, "run_id", "left")
        .join(blocks, "run_id", "left")
        .join(losses, "run_id", "left")
        .join(scored, "run_id", "left")
    )
    return out.select(
        "run_id",
        F.coalesce(F.col("config_valid"), F.lit(False)).alias("config_valid"),
        "model_name",
        "dataset",
        F.col("num_epochs").cast("int").alias("num_epochs"),
        F.coalesce(F.col("epochs_saved"), F.lit(0)).cast("int").alias("epochs_saved"),
        F.coalesce(F.col("has_best"), F.lit(False)).alias("has_best"),
        F.coalesce(F.col("log_blocks"), F.lit(0)).cast("int").alias("log_blocks"),
        F.col("loss_epochs").cast("int").alias("loss_epochs"),
        F.coalesce(F.col("scored_checkpoints"), F.lit(0)).cast("int").alias("scored_checkpoints"),
    )


def sweep_progress(catalog: DataFrame, log_report: DataFrame) -> DataFrame:
    """Runs, finished, crashed and unreported per model and dataset, with mean final logged map50_95."""
    macro = log_report.filter(F.col("label") == "macro avg").select("run_id", F.col("map50_95").alias("final_map"))
    runs = catalog.filter(F.col("model_name").isNotNull() & F.col("dataset").isNotNull()).join(macro, "run_id", "left")
    return runs.groupBy("model_name", "dataset").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum(F.col("has_best").cast("long")).alias("finished"),
        F.sum((~F.col("has_best")).cast("long")).alias("crashed"),
        F.sum((F.col("log_blocks") == 0).cast("long")).alias("unreported"),
        F.avg("final_map").alias("mean_map50_95"),
    )


def evaluation_sweep(run_configs: DataFrame, checkpoint_files: DataFrame, kept_images: DataFrame) -> DataFrame:
    """Every (run, checkpoint, validation image) to score: the work list of a full sweep.

    ``kept_images`` are label-paired images with dataset and split. The run
    list joined with its checkpoints has one row a checkpoint, so every task
    gets it whole and a dataset with most of the images needs no shuffle.
    """
    runs = read_run_configs(run_configs).select("run_id", "dataset").filter(F.col("dataset").isNotNull())
    ckpts = checkpoint_catalog(checkpoint_files).select("run_id", F.col("file").alias("checkpoint"))
    work = runs.join(ckpts, "run_id")
    val = kept_images.filter(F.col("split") == "val").select("dataset", "image_path")
    return val.join(F.broadcast(work), "dataset").select("run_id", "checkpoint", "dataset", "image_path")


# Checkpoint catalogue stated in SQL over the raw checkpoint_files table.
CHECKPOINT_CATALOG_SQL = r"""
WITH files AS (
  SELECT regexp_extract(path, '^results/([^/]+)/weights/', 1) AS run_id,
         regexp_extract(path, '/weights/([^/]+)$', 1) AS file,
         length AS size_bytes
  FROM checkpoint_files
  WHERE regexp_matches(path, '^results/[^/]+/weights/[^/]+\.pt$')
), numbered AS (
  SELECT *, CASE WHEN regexp_matches(file, '^epoch[0-9]+\.pt$')
                 THEN CAST(regexp_extract(file, '^epoch([0-9]+)\.pt$', 1) AS INTEGER) END AS n
  FROM files
), epochs AS (
  SELECT *, CASE WHEN n IS NOT NULL THEN n
                 WHEN file = 'last.pt' THEN coalesce(max(n) OVER (PARTITION BY run_id), 0) + 1 END AS epoch
  FROM numbered
)
SELECT run_id, file, CAST(epoch AS INTEGER) AS epoch, file = 'best.pt' AS is_best,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY file) AS INTEGER) AS name_rank,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY file = 'best.pt', epoch NULLS LAST, file) AS INTEGER) AS epoch_rank,
       CAST(size_bytes AS BIGINT) AS size_bytes
FROM epochs
"""

# Valid run configs stated in SQL with DuckDB's JSON functions.
READ_RUN_CONFIGS_SQL = r"""
WITH valid AS (
  SELECT regexp_extract(config_path, '([^/]+?)(\.[^./]*)?$', 1) AS run_id, CAST(config_text AS JSON) AS j
  FROM run_configs
  WHERE json_valid(config_text) AND json_type(CAST(config_text AS JSON)) = 'OBJECT'
), fields AS (
  SELECT run_id, j,
         json_extract_string(j, '$.num_epochs') AS ne, json_extract_string(j, '$.batch_size') AS bs,
         json_extract_string(j, '$.train_limit') AS tl, json_extract_string(j, '$.test_limit') AS sl,
         json_extract_string(j, '$.data_path') AS dp
  FROM valid
)
SELECT run_id,
       json_extract_string(j, '$.device') AS device,
       CASE WHEN regexp_matches(bs, '^\s*-?[0-9]+(\.0*)?\s*$') THEN CAST(regexp_extract(bs, '-?[0-9]+', 0) AS INTEGER) END AS batch_size,
       CASE WHEN regexp_matches(ne, '^\s*-?[0-9]+(\.0*)?\s*$') THEN CAST(regexp_extract(ne, '-?[0-9]+', 0) AS INTEGER) END AS num_epochs,
       TRY_CAST(json_extract_string(j, '$.learning_rate') AS DOUBLE) AS learning_rate,
       dp AS data_path,
       CASE WHEN regexp_matches(dp, '[^/]+/data\.yaml$') THEN regexp_extract(dp, '([^/]+)/data\.yaml$', 1) END AS dataset,
       CAST(json_extract(j, '$.image_size') AS INTEGER[]) AS image_size,
       json_extract_string(j, '$.root_output_path') AS root_output_path,
       json_extract_string(j, '$.model_config.model_name') AS model_name,
       CASE lower(json_extract_string(j, '$.model_config.pretrained')) WHEN 'true' THEN true WHEN 'false' THEN false END AS pretrained,
       CAST(json_extract(j, '$.mean') AS DOUBLE[]) AS mean,
       CAST(json_extract(j, '$.std') AS DOUBLE[]) AS std,
       CASE WHEN regexp_matches(tl, '^\s*-?[0-9]+(\.0*)?\s*$') THEN CAST(regexp_extract(tl, '-?[0-9]+', 0) AS INTEGER) END AS train_limit,
       CASE WHEN regexp_matches(sl, '^\s*-?[0-9]+(\.0*)?\s*$') THEN CAST(regexp_extract(sl, '-?[0-9]+', 0) AS INTEGER) END AS test_limit
FROM fields
"""
