"""Counts after other writers' changes, unreadable tables, shared control tables, batch order."""

import datetime as dt
import itertools
import os

from runledger.operators import audit, counts, readiness, templates


def test_counts_follow_files_changed_outside_the_session(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(3).coalesce(1).write.parquet(path)
    spark.sql(f"CREATE TABLE grows USING parquet LOCATION '{path}'")
    assert counts.count_or_reason(spark, "grows") == (3, None)
    spark.range(2).coalesce(1).write.parquet(str(tmp_path / "more"))
    part = next(f for f in os.listdir(tmp_path / "more") if f.endswith(".parquet"))
    os.rename(tmp_path / "more" / part, tmp_path / "t" / part)
    assert counts.count_or_reason(spark, "grows") == (5, None)
    os.rename(tmp_path / "t" / part, tmp_path / "t" / f"renamed-{part}")
    assert counts.count_or_reason(spark, "grows") == (5, None)
    assert counts.count_table(spark, "grows").first()["count"] == 5


def test_unreadable_table_is_missing_also_without_a_minimum(spark, tmp_path):
    path = tmp_path / "broken"
    spark.range(3).coalesce(1).write.parquet(str(path))
    spark.sql(f"CREATE TABLE broken USING parquet LOCATION '{path}'")
    for name in os.listdir(path):
        if name.endswith(".parquet"):
            (path / name).write_bytes(b"made up for the test: not a Parquet file")
            (path / f".{name}.crc").unlink(missing_ok=True)
    for least in (0, 1):
        assert readiness.evaluate(spark, "broken", None, least) == (False, "missing_table")


def test_requests_sharing_a_control_table(spark):
    spark.sql("CREATE TABLE by_time (table_name STRING, count BIGINT, insert_ts TIMESTAMP) USING parquet PARTITIONED BY (insert_ts)")
    spark.sql("CREATE TABLE whole (table_name STRING, count BIGINT, insert_ts TIMESTAMP) USING parquet")
    at = dt.datetime(2026, 12, 1)
    rows = [(1, at, "by_time", ["a"]), (2, at, "by_time", ["b", "c"]), (3, at, "whole", ["a"]), (4, at, "whole", ["b"]), (5, at, "none", ["a"]), (6, at, "whole", [])]
    requests = spark.createDataFrame(rows, "request_id long, requested_at timestamp, target_table string, table_names array<string>")
    _, report = audit.run_requests(spark, requests)
    assert sorted(r.table_name for r in spark.table("by_time").collect()) == ["a", "b", "c"]
    assert [r.table_name for r in spark.table("whole").collect()] == ["b"]
    status = {r.request_id: r.status for r in report.collect()}
    assert status == {1: "written", 2: "written", 3: "replaced", 4: "written", 5: "missing_target", 6: "rejected_empty"}


def test_templates_settle_with_many_variable_words(spark):
    choices = itertools.product(("left", "right"), repeat=11)
    lines = [(i, "move " + " then ".join(words)) for i, words in enumerate(choices)]
    found = templates.mine(spark.createDataFrame(lines, "run_id long, line string"), min_variants=2)
    assert [(r.lines, r.runs) for r in found.collect()] == [(2048, 2048)]
