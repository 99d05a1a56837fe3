"""A project's folders as the tables that all jobs start from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwise.sources.named_files import read_named_files

# Which table a file belongs to, by its path in the project; the first pattern that fits counts.
KINDS = {
    "run_configs": r"^configs/[^/]+\.json$",
    "log_files": r"^results/[^/]+/output\.txt$",
    "loss_files": r"^results/[^/]+/results\.csv$",
    "checkpoint_files": r"^results/[^/]+/",
    "report_files": r"^reports/[^/]+/logss?/",
    "manifests": r"^[^/]+/data\.ya?ml$",
    "image_files": r"^inbox/uploads/|/images/[^/]+$",
    "label_files": r"/labels/[^/]+\.txt$",
}
#: Weights are large, and no job reads them.
WEIGHTS = r"\.pt$"

_TABLES = {
    "manifests": ["path AS manifest_path", "modified_at", "CAST(content AS STRING) AS yaml_text"],
    "run_configs": ["path AS config_path", "modified_at", "CAST(content AS STRING) AS config_text"],
    "checkpoint_files": ["path", "modified_at", "length"],
    "image_files": ["path", "modified_at", "length", "content"],
    "label_files": ["path", "modified_at", "length", "CAST(content AS STRING) AS content"],
    "log_files": ["path", "modified_at", "CAST(content AS STRING) AS content"],
    "loss_files": ["path", "modified_at", "CAST(content AS STRING) AS content"],
    "report_files": ["path", "modified_at", "CAST(content AS STRING) AS content"],
}


def file_kind(path: Column) -> Column:
    """The table that a file belongs to, 'other' if none."""
    return F.coalesce(*(F.when(path.rlike(pattern), kind) for kind, pattern in KINDS.items()), F.lit("other"))


def read_project_folders(spark: SparkSession, project: str) -> DataFrame:
    """Every file of a project folder: ``path``, ``kind``, ``modified_at``, ``length`` and ``content``.

    Empty files, hidden ones and names that start with '_' count. The content
    of model weights is null.
    """
    files = read_named_files(spark, project, names_only=WEIGHTS)
    return files.select("path", file_kind(F.col("path")).alias("kind"), "modified_at", "length", "content")


def store_project_tables(spark: SparkSession, project: str, tables: str) -> None:
    """Write a project's files as one Parquet table for each kind to a new folder ``tables``, from which all jobs can start."""
    for kind, columns in _TABLES.items():
        rows = read_project_folders(spark, project).where(F.col("kind") == kind)
        rows.selectExpr(*columns).write.parquet(f"{tables.rstrip('/')}/{kind}.parquet")
