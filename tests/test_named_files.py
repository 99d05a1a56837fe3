"""Files under their own names: read from real folders, and written all or none."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from boxwise import jobs
from boxwise.sources.projects import read_project_folders, store_project_tables
from boxwise.streaming.uploads import intake_result, start_upload_intake

FILES = {
    "pitch/data.yaml": b"train: train/images\nval: valid/images\nnames: {0: ball}\n",
    "pitch/train/images/_first image.png": b"not an image",
    "pitch/train/images/empty.jpg": b"",
    "pitch/train/labels/_first image.txt": b"",
    "configs/run 1.json": b"{}\r\n",
    "results/run 1/output.txt": "Größe\r\n".encode(),
    "results/run 1/results.csv": b"epoch\n1\n",
    "results/run 1/weights/best.pt": b"\x00\x01",
    "reports/old/logss/id_confusion_matrix.csv": b",a\n",
    ".hidden/notes": b"\xff\xfe",
}


def _folder():
    root = tempfile.mkdtemp(prefix="project-")
    for path, content in FILES.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "wb") as file:
            file.write(content)
    return root


def _all_files(root):
    return {os.path.relpath(os.path.join(d, f), root) for d, _, names in os.walk(root) for f in names}


def test_every_file_of_a_project_is_read(spark):
    rows = {r.path: r for r in read_project_folders(spark, _folder()).collect()}
    assert set(rows) == set(FILES)
    assert all(r.length == len(FILES[p]) and r.modified_at is not None for p, r in rows.items())
    assert all(r.content == FILES[p] for p, r in rows.items() if not p.endswith(".pt")) and rows["results/run 1/weights/best.pt"].content is None
    kinds = ["manifests", "image_files", "image_files", "label_files", "run_configs", "log_files", "loss_files", "checkpoint_files", "report_files", "other"]
    assert [rows[p].kind for p in FILES] == kinds


def test_jobs_start_from_a_project(spark):
    tables = tempfile.mkdtemp(prefix="tables-")
    store_project_tables(spark, _folder(), tables)
    assert {(r.split, r.images_dir) for r in jobs.dataset_splits(spark, tables).collect()} == {("train", "pitch/train/images"), ("val", "pitch/valid/images")}
    assert {r.path: r.label_state for r in jobs.image_catalog(spark, tables).collect()} == {
        "pitch/train/images/_first image.png": "empty", "pitch/train/images/empty.jpg": "missing"
    }


def test_two_streams_share_an_output_folder(spark, tiny):
    root = tempfile.mkdtemp(prefix="intake-")
    files = spark.read.parquet(f"{tiny}/image_files.parquet").limit(1)
    for name in "ab":
        files.withColumn("path", F.lit(f"inbox/uploads/{name}.png")).write.parquet(f"{root}/in_{name}")
        start_upload_intake(spark, f"{root}/in_{name}", f"{root}/out", f"{root}/checkpoint_{name}").awaitTermination()
    assert {r.path for r in intake_result(spark, f"{root}/out").collect()} == {"inbox/uploads/a.png", "inbox/uploads/b.png"}


def test_tables_are_kept_from_run_to_run(spark, tiny):
    first = jobs.merge_predictions_table(spark, tiny)
    n = first.count()
    assert jobs.merge_predictions_table(spark, tiny).count() == n == spark.read.parquet(f"{tiny}/predictions.parquet").select("pred_id").distinct().count()
