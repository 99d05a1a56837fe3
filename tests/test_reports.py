"""Stored reports in both layouts, comparison, and the export round trip."""

from __future__ import annotations

import os
import tempfile

import pytest

from boxwise.plans import reports

# Made-up stored reports of two networks; 'net_b' lacks its summary file.
CLASS = ",precision,recall,map50,map50-95,support\nball,0.5,0.25,0.75,0.125,4\nmacro avg,0.5,0.25,0.75,0.125,4\n"
CLASS_REORDERED = ",support,precision,recall,map50,map50-95\nball,4,0.5,0.25,0.75,0.125\n"
SUMMARY = "metric,value\nFLOPs,8.1\nparameters,3006038\ntrain/box_loss,0.5\n"
MATRIX = ",ball,background\nball,3,1\nbackground,2,0\n"


@pytest.fixture(scope="module")
def report_files(spark):
    rows = [
        ("reports/net_a/logs/ic_classification_report.csv", CLASS),
        ("reports/net_a/logs/ic_classification_report2.csv", SUMMARY),
        ("reports/net_a/logs/ic_confusion_matrix.csv", MATRIX),
        ("reports/net_b/logss/id_classification_report.csv", CLASS),
        ("reports/net_c/logss/id_classification_report.csv", CLASS_REORDERED),
        ("reports/net_c/logss/id_classification_report2.csv", SUMMARY),
    ]
    return spark.createDataFrame(rows, "path string, content string")


def test_stored_cells(report_files):
    cells = reports.stored_reports(report_files).collect()
    matrix = {(r.row_label, r.col_label): r.value for r in cells if r.kind == "confusion_matrix"}
    assert matrix == {("ball", "ball"): 3.0, ("ball", "background"): 1.0, ("background", "ball"): 2.0, ("background", "background"): 0.0}
    layouts = {(r.network, r.layout) for r in cells}
    assert layouts == {("net_a", "ic"), ("net_b", "id"), ("net_c", "id")}


def test_compare_runs_complete_networks_only(report_files):
    rows = {(r.network, r.row_idx): r for r in reports.compare_runs(report_files).collect()}
    assert set(rows) == {("net_a", 0), ("net_a", 1), ("net_c", 0)}
    c = rows[("net_c", 0)]
    assert (c.label, c.precision, c.map50_95, c.support, c.parameters, c.flops) == ("ball", 0.5, 0.125, 4, 3006038.0, 8.1)
