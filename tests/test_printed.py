"""Write reports, printed results and column profiles against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import defaultdict

import bruteforce
import pyarrow.parquet as pq
import pytest
from conftest import data_dir

from runledger.operators import printed, profiles
from runledger.plans import counting, runs

REPORT = re.compile(r"\[(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3})\] INFO - rows_written=([0-9]+) table=(.*)", re.S)


def reports(lines):
    for own in lines.values():
        for line in own.values():
            if found := REPORT.fullmatch(line):
                yield found[3], dt.datetime.strptime(found[1], "%Y-%m-%d %H:%M:%S,%f"), int(found[2])


def reconciled(audits, written):
    """(rows, reports in none of them) for {table: {time: count}} and (table, time, rows)."""
    rows, used = [], 0
    for table, counts in audits.items():
        times = sorted(counts)
        for before, now in zip(times, times[1:]):
            own = [n for name, at, n in written if name == table and before < at <= now]
            delta = counts[now] - counts[before]
            rows.append((table, before, now, delta, len(own), sum(own), delta - sum(own)))
            used += len(own)
    return sorted(rows), len(written) - used


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_written_rows(spark, scale, tmp_path):
    folder = data_dir(scale)
    audits = defaultdict(dict)
    for r in bruteforce.load(folder, "count_snapshots").itertuples():
        at = r.insert_ts.to_pydatetime().replace(tzinfo=None)
        audits[r.table_name][at] = max(r.count, audits[r.table_name].get(at, 0))
    want, unplaced = reconciled(audits, list(reports(bruteforce.all_lines(folder))))
    got = runs.written_rows_reconcile(spark, folder, str(tmp_path / "unplaced"))
    assert sorted(tuple(r) for r in got.collect()) == want
    assert spark.read.parquet(str(tmp_path / "unplaced")).count() == unplaced


def test_reports_at_the_edges_of_audits(spark):
    """Times equal to an audit, days without one, a busy table, and lines that are no reports."""
    at = lambda day, hour=0, ms=0: dt.datetime(2026, 10, day, hour, microsecond=1000 * ms)
    audits = {"t": {at(2): 5, at(2, 9): 7, at(9): 0}, "once": {at(3): 1}}
    written = [("t", at(2, h, ms), h + ms) for h in range(12) for ms in (0, 1)]
    written += [("t", at(1), 1), ("t", at(5), 10), ("t", at(9), 100), ("t", at(9, 0, 1), 1000), ("once", at(3), 7), ("T", at(5), 8), ("none", at(5), 9)]
    stamp = lambda t: f"{t:%Y-%m-%d %H:%M:%S},{t.microsecond // 1000:03}"
    lines = [(i, 0, f"[{stamp(t)}] INFO - rows_written={n} table={name}") for i, (name, t, n) in enumerate(written)]
    good = lines[0][2]
    bad = [good.replace("-10-", "-13-"), good.replace("2026-10-02", "2026-02-30"), " " + good, good.replace("=0", "=-1"), good.replace("=0", "=" + "9" * 30), good.replace("=0", "=٣")]
    found = printed.write_reports(spark.createDataFrame(lines + [(99, i, b) for i, b in enumerate(bad)], "run_id long, line_no long, line string"))
    assert found.count() == len(written)
    rows = [(name, t, dict(zip(sorted(counts)[1:], sorted(counts))).get(t), n) for name, counts in audits.items() for t, n in counts.items()]
    changes = spark.createDataFrame([(n, t, p, c, c - audits[n][p] if p else None) for n, t, p, c in rows], "table_name string, insert_ts timestamp, prev_insert_ts timestamp, count long, delta long")
    result, unplaced = printed.reconcile_written(found, changes)
    want, missing = reconciled(audits, written)
    assert sorted(tuple(r) for r in result.collect()) == want and unplaced.count() == missing


# made up for the test: payloads that lenient parsers accept or misread
PAYLOADS = {
    '{"status": "ok", "rows": 12, "batch": null}': ("ok", 12, None),
    '{}': (None, None, None),
    ' {"rows": 1}': None,  # the line doesn't start with the brace
    '{"Status": 1, "rows": -0, "x": [1e5, {"rows": "a"}]} \t': (None, 0, None),
    '{"rows": 9223372036854775807, "batch": -9223372036854775808}': (None, 2**63 - 1, -(2**63)),
    '{"status": "\\ud800 \\u00e9"}': ("\ufffd é", None, None),
    '{"status": "é", "y": ' + "9" * 5000 + "}": ("é", None, None),
    **dict.fromkeys(
        ['{"rows": 1.0}', '{"rows": 1e2}', '{"rows": 9223372036854775808}', '{"rows": true}', '{"rows": "1"}', '{"status": 5}', '{"rows": 01}',
         "{'rows': 1}", '{"rows": 1,}', '{"rows": 1} x', '{"rows": 1}{}', '{"x": NaN}', '{"x": Infinity}', '{"x": "\t"}', '{"x": "\\x41"}', '{"rows": +1}',
         '{rows: 1}', '{"x": 1 /* no */}', '{"x": [1', '{"x": .5}', '{"batch": [1]}', '{"batch": ["1"]}', '{"status": false}', "{" * 50_000],
        "unsound",
    ),
}


def test_results_by_strict_json(spark):
    lines = [(i, 0, f"task_result={p}") for i, p in enumerate(PAYLOADS)] + [(-1, 0, 'a task_result={"rows": 1}'), (-2, 0, "task_result=5")]
    got = {r.run_id: (r.status, r.rows, r.batch) if r.sound else "unsound" for r in printed.task_results(spark.createDataFrame(lines, "run_id long, line_no long, line string")).collect()}
    assert got == {i: want for i, want in enumerate(PAYLOADS.values()) if want}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_result_tables(spark, scale, tmp_path):
    folder = data_dir(scale)
    found = [(run, no, line) for run, own in bruteforce.all_lines(folder).items() for no, line in own.items() if line.startswith("task_result={")]
    got = runs.task_result_records(spark, folder, str(tmp_path / "out"))
    broken = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    want = {(run, no): printed._parsed(line[12:]) for run, no, line in found}
    assert sorted(tuple(r) for r in got.collect()) == sorted((*k, *v[1:]) for k, v in want.items() if v[0])
    assert sorted((r.run_id, r.line_no) for r in broken) == sorted(k for k, v in want.items() if not v[0])


def profiled(path, name):
    table = pq.read_table(path)
    for i, column in enumerate(table.column_names):
        values = [v for v in table[column].to_pylist() if v is not None]
        numbers = [v for v in values if type(v) in (int, float) or type(v).__name__ == "Decimal"]
        numbers = [float(v) for v in numbers if v == v]
        yield name, i, column, table.num_rows, table.num_rows - len(values), len({repr(v) for v in values}), min(numbers, default=None), max(numbers, default=None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profiles(spark, scale):
    names = ["task_defs", "task_runs", "log_files", "count_requests", "customer", "embeddings", "labels", "lineitem", "missing", "region"]
    got = {(r.table_name, r.position): tuple(r) for r in counting.table_profile(spark, data_dir(scale), names).collect()}
    assert got.pop(("missing", None)) == ("missing", None, None, 0, None, None, None, None)
    want = {row[:2]: row for name in names if name != "missing" for row in profiled(f"{data_dir(scale)}/{name}.parquet", name)}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert abs(got[key][5] - row[5]) <= math.ceil(0.05 * row[5]), row
        assert got[key][:5] == row[:5] and got[key][6:] == pytest.approx(row[6:]), row


def test_profile_of_nested_and_empty_columns(spark):
    table = spark.sql("""SELECT * FROM VALUES
        (array(1, null), map('a', 1), struct(1, null), 0.0D, float('nan'), null), (array(1), map('b', 1), struct(null, 1), -0.0D, float(2), null),
        (array(1), null, struct(1, null), double('nan'), null, null) AS t(`a.b`, m, s, d, f, n)""")
    table.createOrReplaceTempView("nested")
    got = {r.column_name: tuple(r)[4:] for r in profiles.profile_tables(spark, ["nested"]).collect()}
    spark.catalog.dropTempView("nested")
    assert got == {"a.b": (0, 2, None, None), "m": (1, 2, None, None), "s": (0, 2, None, None), "d": (0, 2, 0, 0), "f": (1, 2, 2, 2), "n": (3, 0, None, None)}
