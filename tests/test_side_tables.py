"""Tables the jobs write besides their result: rejections and quarantines."""

from __future__ import annotations

import tempfile

import duckdb

from conftest import data_dir
from runledger.plans import counting, logs, runs


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="runledger-side-") + "/out"


def test_rejected_requests_are_written(spark):
    folder = data_dir("odd")
    path = _fresh()
    report = counting.count_request_validation(spark, folder, path)
    rejected = {r.request_id for r in report.collect() if not r.accepted}
    assert {r.request_id for r in spark.read.parquet(path).collect()} == rejected
    empty = duckdb.sql(f"SELECT request_id FROM read_parquet('{folder}/count_requests.parquet') WHERE len(table_names) = 0").fetchall()
    assert rejected == {r[0] for r in empty}


def test_quarantined_reports_are_unchanged_rows(spark):
    folder = data_dir("odd")
    path = _fresh()
    flagged = runs.run_report_validation(spark, folder, path).collect()
    stored = spark.read.parquet(path)
    original = spark.read.parquet(f"{folder}/task_runs.parquet")
    assert flagged and stored.count() == len(flagged)
    assert stored.drop("problem").exceptAll(original).count() == 0


def test_conflicting_line_copies_are_quarantined_whole(spark):
    folder = data_dir("odd")
    path = _fresh()
    dedup = logs.log_line_dedup(spark, folder, path)
    conflicting = {(r.run_id, r.line_no) for r in dedup.where("conflicting").collect()}
    quarantine = spark.read.parquet(f"{path}/quarantine")
    lines = spark.read.parquet(f"{folder}/log_lines.parquet")
    keys = spark.createDataFrame(sorted(conflicting), "run_id bigint, line_no bigint")
    want = lines.join(keys, ["run_id", "line_no"], "left_semi").count()
    assert conflicting
    assert quarantine.count() == want
    assert {(r.run_id, r.line_no) for r in quarantine.select("run_id", "line_no").collect()} == conflicting
    assert quarantine.exceptAll(lines).count() == 0
