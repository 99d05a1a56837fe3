"""Queries with a SQL statement of their result, compared with DuckDB over the same tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from boxwise import jobs
from boxwise.plans.detections import LATE_PREDICTIONS_SQL
from boxwise.plans.merge import MERGED_PREDICTIONS_SQL
from boxwise.plans.runlogs import LOG_LINES_SQL
from boxwise.plans.runs import CHECKPOINT_CATALOG_SQL, READ_RUN_CONFIGS_SQL

CASES = {
    "checkpoint_catalog": (CHECKPOINT_CATALOG_SQL, ["checkpoint_files"]),
    "read_run_configs": (READ_RUN_CONFIGS_SQL, ["run_configs"]),
    "late_predictions": (LATE_PREDICTIONS_SQL, ["predictions"]),
    "merge_predictions_table": (MERGED_PREDICTIONS_SQL, ["predictions"]),
    "log_lines": (LOG_LINES_SQL, ["log_files"]),
}


def _norm(value):
    if isinstance(value, float):
        return value if not math.isnan(value) else "nan"
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "timestamp"):
        return round(value.timestamp(), 6)
    return value


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_equals_sql(spark, data_dir, name, folder):
    sql, tables = CASES[name]
    base = f"{data_dir}/{folder}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    expected = sorted((tuple(_norm(v) for v in row) for row in cur.fetchall()), key=_key)
    got_df = getattr(jobs, name)(spark, base).select(*cols)
    got = sorted((tuple(_norm(v) for v in row) for row in got_df.collect()), key=_key)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            if isinstance(b, float) and isinstance(a, float):
                assert a == pytest.approx(b, rel=1e-9, abs=1e-9), (g, e)
            else:
                assert a == b, (g, e)


def _key(row):
    return repr(tuple(v for v in row if not isinstance(v, float)))
