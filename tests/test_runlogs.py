"""Validation-log grammar, loss CSVs and run summaries on small hand-built files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from boxwise.plans import runlogs, runs

# Made-up validation output: noise, an aborted first attempt whose last block
# never closes, then a full second attempt.
LOG = "\r\n".join(
    [
        "loading data...",
        "Model summary (fused): 1 layers, 5 parameters, 0 gradients, 1.0 GFLOPs",
        "Ultralytics 8.2.31 Python-3.11",
        "Model summary (fused): 100 layers, 3,006,038 parameters, 0 gradients, 8.1 GFLOPs",
        "                 all   5   9   0.5   0.4   0.3   0.2",
        "Ultralytics 8.2.31 Python-3.11",
        "Model summary (fused): 100 layers, 3,006,038 parameters, 0 gradients, 8.1 GFLOPs",
        "WARNING  NMS time limit exceeded",
        "                 all   5   10   0.6   0.5   0.4   0.3",
        "          cargo-bike   2    4   0.7   0.6   0.5   0.4",
        "",
        "           tram stop   3    6   1e-05   0.4   0.3   0.2",
        "Speed: 0.1ms preprocess",
        "Model summary (fused): 101 layers, 3006038 parameters, 0 gradients, 8.2 GFLOPs",
        "                 all   5   10   0.8   0.7   0.6   0.5",
        "                   7   5   10   0.8   0.7   0.6   0.5",
        "Speed: 0.1ms preprocess",
    ]
) + "\r\n"

CHECKPOINTS = ["best.pt", "epoch1.pt", "last.pt", "epoch1.pt.partial", "results.png"]


@pytest.fixture(scope="module")
def tables(spark):
    logs = spark.createDataFrame(
        [("results/r1/output.txt", LOG), ("results/r2/output.txt", "")], "path string, content string"
    )
    ckpts = spark.createDataFrame(
        [(f"results/r1/weights/{f}", 10) for f in CHECKPOINTS], "path string, length bigint"
    )
    return logs, ckpts


def test_log_lines_kinds(tables):
    logs, _ = tables
    rows = runlogs.log_lines(logs).orderBy("line_idx").collect()
    assert len(rows) == 17  # the empty log has no lines, the final newline adds none
    assert [r.kind for r in rows[:5]] == ["other", "summary", "banner", "summary", "row"]
    assert rows[7].kind == "warning" and rows[10].kind == "blank" and rows[12].kind == "speed"
    assert not rows[0].line.endswith("\r")


def test_blocks_and_checkpoints(tables):
    logs, ckpts = tables
    blocks = {r.block: r for r in runlogs.log_blocks(logs, ckpts).collect()}
    assert sorted(blocks) == [1, 2, 3]
    assert not blocks[1].closed and blocks[1].checkpoint is None and blocks[1].last_line == 4
    assert blocks[2].closed and blocks[2].first_line == 6 and blocks[2].last_line == 12 and blocks[2].rows == 3
    assert blocks[2].checkpoint == "best.pt" and blocks[3].checkpoint == "epoch1.pt"


def test_parse_rows(tables):
    logs, ckpts = tables
    rows = runlogs.parse_validation_logs(logs, ckpts).orderBy("block", "row_idx").collect()
    assert [(r.block, r.row_idx, r.class_name) for r in rows] == [
        (2, 0, "all"),
        (2, 1, "cargo-bike"),
        (2, 2, "tram stop"),
        (3, 0, "all"),
        (3, 1, "7"),
    ]
    assert rows[2].precision == pytest.approx(1e-05) and rows[1].support == 4 and rows[1].images == 2
    assert rows[0].epoch is None and rows[3].epoch == 1


def test_model_cost_strips_commas(tables):
    logs, _ = tables
    (row,) = runlogs.model_cost(logs).collect()
    assert (row.layers, row.parameters, row.gflops) == (101, 3006038, 8.2)


def test_checkpoint_catalog(spark, tables):
    _, ckpts = tables
    cat = {r.file: r for r in runs.checkpoint_catalog(ckpts).collect()}
    assert set(cat) == {"best.pt", "epoch1.pt", "last.pt"}
    assert cat["last.pt"].epoch == 2 and cat["best.pt"].epoch is None and cat["best.pt"].is_best
    assert [cat[f].name_rank for f in ("best.pt", "epoch1.pt", "last.pt")] == [1, 2, 3]
    assert [cat[f].epoch_rank for f in ("epoch1.pt", "last.pt", "best.pt")] == [1, 2, 3]


LOSSES = (
    "   epoch,  train/box_loss,  val/box_loss,  val/cls_loss, lr/pg0\n"
    "       1,   1.5,   2.0,   1.0, 0.01\n"
    "       2,   1.4,   1.9,   0.9, 0.01\n"
    "       2,   1.3,   1.8,    , 0.01\n"
)
LOSSES_REORDERED = "val/box_loss,epoch,val/cls_loss\n3.0,1,1.0\n1.0,2,1.0\n"


def test_loss_history_last_repeat_wins(spark):
    files = spark.createDataFrame(
        [("results/a/results.csv", LOSSES), ("results/b/results.csv", LOSSES_REORDERED)], "path string, content string"
    )
    hist = {(r.run_id, r.epoch, r.metric): r.value for r in runlogs.loss_history(files).collect()}
    assert hist[("a", 2, "train/box_loss")] == 1.3
    assert hist[("a", 2, "val/cls_loss")] is None
    assert hist[("b", 1, "val/box_loss")] == 3.0
    only = runlogs.loss_history(files, columns=["train/box_loss"]).select("run_id").distinct().collect()
    assert [r.run_id for r in only] == ["a"]
    best = {r.run_id: r for r in runlogs.best_epoch_by_val_loss(files).collect()}
    assert best["a"].best_epoch == 1 and best["a"].final_epoch == 1  # epoch 2 has a null loss
    assert best["b"].best_epoch == 2 and best["b"].gap == 0.0


def test_log_class_report_and_summary(spark):
    log = "\n".join(
        [
            "Ultralytics",
            "Model summary (fused): 10 layers, 1,000 parameters, 0 gradients, 2.5 GFLOPs",
            "  all 4 10 0.5 0.5 0.5 0.5",
            "  a-b 2 4 1.0 0.5 0.25 0.125",
            "  c 2 6 0.0 0.5 0.75 0.375",
            "Speed: x",
        ]
    )
    logs = spark.createDataFrame([("results/r/output.txt", log)], "path string, content string")
    ckpts = spark.createDataFrame([("results/r/weights/last.pt", 1)], "path string, length bigint")
    rep = runlogs.log_class_report(logs, ckpts).orderBy("row_idx").collect()
    assert [r.label for r in rep] == ["a_b", "c", "macro avg", "weighted avg"]
    assert rep[2].precision == 0.5 and rep[2].support == 10
    assert rep[3].precision == pytest.approx((4 * 1.0 + 6 * 0.0) / 10)
    assert rep[3].map50 == pytest.approx((4 * 0.25 + 6 * 0.75) / 10)
    losses = spark.createDataFrame(
        [("results/r/results.csv", "epoch,train/box_loss,val/dfl_loss\n1,0.5,0.7\n")], "path string, content string"
    )
    summary = runlogs.run_summary(logs, losses).orderBy("row_idx").collect()
    assert [r.metric for r in summary][:3] == ["FLOPs", "parameters", "train/box_loss"]
    assert [r.value for r in summary] == [2.5, 1000.0, 0.5, None, None, None, None, 0.7]


def test_read_run_configs(spark):
    # Made-up configs: one clean, one with a digit-string epoch count, one truncated.
    good = '{"device": "1", "num_epochs": 20, "batch_size": 64, "data_path": "../../data/pitch/data.yaml", "image_size": [640, 480], "model_config": {"model_name": "det-m.pt", "pretrained": true}, "mean": [0.1, 0.2, 0.3], "extra": 1}'
    text_epochs = '{"num_epochs": "5", "data_path": "../../data/harbor/data.yaml"}'
    broken = '{"num_epochs": 5, "data_path": '
    cfgs = spark.createDataFrame(
        [("configs/a.json", good), ("configs/b.json", text_epochs), ("configs/c.json", broken)],
        "config_path string, config_text string",
    )
    out = {r.run_id: r for r in runs.read_run_configs(cfgs).collect()}
    assert set(out) == {"a", "b"}
    assert out["a"].num_epochs == 20 and out["a"].image_size == [640, 480] and out["a"].pretrained is True
    assert out["a"].dataset == "pitch" and out["a"].model_name == "det-m.pt" and out["a"].test_limit is None
    assert out["b"].num_epochs == 5 and out["b"].dataset == "harbor"
    bad = runs.quarantined_configs(cfgs).collect()
    assert [r.config_path for r in bad] == ["configs/c.json"]
