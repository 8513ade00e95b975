"""Counting and control-table writes on small tables built by the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest

from runledger.operators import audit, counts, sinks

AS_OF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


@pytest.fixture()
def tables(spark):
    """Three small catalog tables: dup rows + an all-null row, an empty one, a corrupt one."""
    base = tempfile.mkdtemp(prefix="runledger-counts-")
    dup, empty, corrupt = _name("dup"), _name("empty"), _name("corrupt")
    spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "k int, v string").write.parquet(f"{base}/{dup}")
    spark.sql(f"CREATE TABLE {dup} USING parquet LOCATION '{base}/{dup}'")
    spark.createDataFrame([], "k int").write.parquet(f"{base}/{empty}")
    spark.sql(f"CREATE TABLE {empty} USING parquet LOCATION '{base}/{empty}'")
    os.makedirs(f"{base}/{corrupt}")
    spark.createDataFrame([(1,)], "k int").write.parquet(f"{base}/{corrupt}", mode="overwrite")
    spark.sql(f"CREATE TABLE {corrupt} (k INT) USING parquet LOCATION '{base}/{corrupt}'")
    # made up for the test: a data file whose bytes are not Parquet
    with open(f"{base}/{corrupt}/part-99999.parquet", "wb") as fh:
        fh.write(b"this is not a parquet file")
    spark.catalog.refreshTable(corrupt)
    return dup, empty, corrupt


def test_duplicates_and_null_rows_count(spark, tables):
    dup, _, _ = tables
    assert counts.count_table(spark, dup).collect()[0]["count"] == 3


def test_empty_table_gives_one_zero_row(spark, tables):
    _, empty, _ = tables
    assert [tuple(r) for r in counts.count_table(spark, empty).collect()] == [(empty, 0)]


def test_failures_give_zero_and_never_affect_others(spark, tables):
    dup, empty, corrupt = tables
    names = [dup, "no_such_table", corrupt, empty, "", None, f" {dup}", dup.upper(), f"default.{dup}"]
    got = counts.count_tables(spark, names, with_error=True).collect()
    assert [(r.table_name, r["count"], r.error) for r in got] == [
        (dup, 3, None),
        ("no_such_table", 0, "not_found"),
        (corrupt, 0, "unreadable"),
        (empty, 0, None),
        ("", 0, "not_found"),
        (None, 0, "not_found"),
        (f" {dup}", 0, "not_found"),
        (dup.upper(), 3, None),
        (f"default.{dup}", 3, None),
    ]


def test_repeats_keep_their_positions(spark, tables):
    dup, empty, _ = tables
    got = counts.count_tables(spark, [dup, empty, dup], ordered=True).collect()
    assert [tuple(r) for r in got] == [(0, dup, 3), (1, empty, 0), (2, dup, 3)]


def test_lazy_union_matches(spark, tables):
    dup, empty, _ = tables
    got = counts.count_tables_lazy(spark, [dup, empty]).orderBy("position").collect()
    assert [tuple(r) for r in got] == [(0, dup, 3), (1, empty, 0)]


def _control(spark, partition: str | None) -> str:
    name = _name("ctl")
    loc = tempfile.mkdtemp(prefix="runledger-ctl-")
    if partition == "table_name":
        spark.sql(f"CREATE TABLE {name} (count BIGINT, insert_ts TIMESTAMP, table_name STRING) USING parquet PARTITIONED BY (table_name) LOCATION '{loc}'")
    elif partition == "insert_ts":
        spark.sql(f"CREATE TABLE {name} (table_name STRING, count BIGINT, insert_ts TIMESTAMP) USING parquet PARTITIONED BY (insert_ts) LOCATION '{loc}'")
    else:
        spark.sql(f"CREATE TABLE {name} (insert_ts TIMESTAMP, count BIGINT, table_name STRING) USING parquet LOCATION '{loc}'")
    return name


def _seed(spark, target, rows):
    df = spark.createDataFrame(rows, "table_name string, count bigint, insert_ts timestamp")
    sinks.overwrite_table(sinks.align_to(df, spark, target), spark, target)


def _contents(spark, target):
    return sorted((r.table_name, r["count"]) for r in spark.read.table(target).collect())


def test_unpartitioned_target_is_replaced(spark, tables):
    dup, _, _ = tables
    target = _control(spark, None)
    _seed(spark, target, [("a", 1, AS_OF), ("b", 2, AS_OF)])
    written = audit.count_audit(spark, [dup], target, as_of=AS_OF)
    assert _contents(spark, target) == [(dup, 3)]
    assert written.select("insert_ts").distinct().count() == 1


def test_table_partitioned_target_keeps_other_tables(spark, tables):
    dup, _, _ = tables
    target = _control(spark, "table_name")
    _seed(spark, target, [(dup, 1, AS_OF), ("b", 2, AS_OF)])
    audit.count_audit(spark, [dup, dup], target, as_of=AS_OF)
    assert _contents(spark, target) == sorted([(dup, 3), (dup, 3), ("b", 2)])


def test_time_partitioned_target_keeps_history(spark, tables):
    dup, empty, _ = tables
    target = _control(spark, "insert_ts")
    audit.count_audit(spark, [dup], target, as_of=AS_OF)
    audit.count_audit(spark, [dup, empty], target, as_of=AS_OF + dt.timedelta(days=1))
    assert spark.read.table(target).select("insert_ts").distinct().count() == 2
    assert _contents(spark, target) == [(dup, 3), (dup, 3), (empty, 0)]


def test_bad_targets_and_empty_lists_write_nothing(spark, tables):
    dup, _, _ = tables
    with pytest.raises(ValueError):
        audit.count_audit(spark, [dup], "no_such_control_table", as_of=AS_OF)
    odd = _name("ctl")
    spark.sql(f"CREATE TABLE {odd} (table_name STRING, count BIGINT, insert_ts TIMESTAMP, extra STRING) USING parquet LOCATION '{tempfile.mkdtemp()}'")
    with pytest.raises(ValueError):
        audit.count_audit(spark, [dup], odd, as_of=AS_OF)
    assert spark.read.table(odd).count() == 0
    target = _control(spark, None)
    _seed(spark, target, [("a", 1, AS_OF)])
    with pytest.raises(ValueError):
        audit.count_audit(spark, [], target, as_of=AS_OF)
    assert _contents(spark, target) == [("a", 1)]


def test_insert_ts_is_taken_once(spark, tables):
    dup, empty, _ = tables
    target = _control(spark, None)
    audit.count_audit(spark, [dup, empty, "missing"], target)
    assert spark.read.table(target).select("insert_ts").distinct().count() == 1


def test_command_line_audit(spark, tables, capsys):
    dup, empty, _ = tables
    target = _control(spark, None)
    audit.main(["-t", dup, empty, "missing_table", "--target", target, "--workers", "2"])
    assert _contents(spark, target) == sorted([(dup, 3), (empty, 0), ("missing_table", 0)])
    printed = capsys.readouterr().out.strip().splitlines()
    assert [line.split("\t")[:2] for line in printed] == [[dup, "3"], [empty, "0"], ["missing_table", "0"]]


def test_partitions_cannot_hold_empty_names(spark, tables):
    target = _control(spark, "table_name")
    _seed(spark, target, [("b", 2, AS_OF)])
    for name in ("", None):
        with pytest.raises(ValueError, match="empty names"):
            audit.count_audit(spark, [tables[0], name], target, as_of=AS_OF)
    assert _contents(spark, target) == [("b", 2)]


@pytest.mark.parametrize("single", [True, False])
def test_each_partition_gets_one_file(spark, single):
    target = _control(spark, "table_name")
    rows = spark.range(400).selectExpr("id AS count", "timestamp'2026-10-01' AS insert_ts", "concat('t', id % 4) AS table_name")
    sinks.overwrite_table(sinks.align_to(rows.repartition(5), spark, target), spark, target, single_file=single)
    files = [path.rsplit("/", 2)[1] for path in spark.read.table(target).inputFiles()]
    assert len(set(files)) == 4 and (len(files) == 4) == single


@pytest.mark.parametrize("before", [None, "static"])
@pytest.mark.parametrize("fails", [False, True])
def test_partition_settings_hold_during_the_write_alone(spark, monkeypatch, before, fails):
    from pyspark.sql.readwriter import DataFrameWriter

    mode, hive = "spark.sql.sources.partitionOverwriteMode", "hive.exec.dynamic.partition.mode"
    target = _control(spark, "table_name")
    seen = []
    write = DataFrameWriter.insertInto

    def watched(self, *args, **options):
        seen.append((spark.conf.get(mode), spark.conf.get(hive)))
        if fails:
            raise RuntimeError("disk full")
        write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "insertInto", watched)
    if before:
        spark.conf.set(mode, before)
        spark.conf.set(hive, "strict")
    try:
        _seed(spark, target, [("a", 1, AS_OF)])
        assert not fails
    except RuntimeError:
        assert fails
    assert seen == [("dynamic", "nonstrict")]
    assert (spark.conf.get(mode).lower(), spark.conf.get(hive, None)) == ("static", "strict" if before else None)
    spark.conf.unset(mode)
    spark.conf.unset(hive)
