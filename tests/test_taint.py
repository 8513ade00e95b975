"""Runs on bad data, against a plain search through each run's reads."""

import datetime as dt

import pytest

from runledger.operators import runs, taint
from runledger.plans import runs as run_jobs
from runledger.sources.tables import read_table
from tests.conftest import data_dir

REPORTS = (
    "run_id long, task_key long, logical_date timestamp, try_number int, hostname string, "
    "started_at timestamp, ended_at timestamp, exit_code int, reported_at timestamp"
)
DEFS = "task_key long, input_tables array<string>, output_table string, skip_exit_codes array<int>"


def plain_search(states, defs) -> set[tuple]:
    defs = {d.task_key: d for d in defs}
    states = {s.run_id: s for s in states}
    writes = {}
    for s in states.values():
        if s.task_key in defs and s.status in ("success", "failed") and s.ended_at:
            writes.setdefault(defs[s.task_key].output_table, []).append((s.ended_at, s.run_id))

    def read_from(s) -> set[int]:
        tables = set(defs[s.task_key].input_tables or []) if s.task_key in defs else set()
        latest = [max((w for w in writes.get(t, []) if w[0] <= s.started_at and w[1] != s.run_id), default=None) for t in tables]
        return {w[1] for w in latest if w}

    reads = {s.run_id: read_from(s) for s in states.values() if s.status == "success"}
    found = set()
    for run_id in reads:
        level, seen, steps = {run_id}, set(), 0
        while level:
            failed = [x for x in level if states[x].status == "failed"]
            if failed:
                found.add((run_id, states[run_id].task_key, steps, min(failed)))
                break
            seen |= level
            level, steps = {w for x in level for w in reads.get(x, ())} - seen, steps + 1
    return found


def at(minute: int) -> dt.datetime:
    return dt.datetime(2026, 5, 1) + dt.timedelta(minutes=minute)


def report(run_id, task, start, end, code):
    ended = None if end is None else at(end)
    return (run_id, task, at(0), 1, "h", at(start), ended, code, at(9999))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_equals_plain_search(spark, scale):
    folder = data_dir(scale)
    reports, defs = (read_table(spark, folder, name) for name in ("task_runs", "task_defs"))
    states = runs.with_status(runs.run_state(reports), defs).collect()
    got = run_jobs.tainted_runs(spark, folder).collect()
    assert len(got) == len({r.run_id for r in got})
    assert {tuple(r) for r in got} == plain_search(states, defs.collect())


def test_repairs_ties_and_own_writes(spark):
    """Made-up runs: 'a' feeds 'b', and task 3 reads 'b' and its own table 'c'."""
    defs = spark.createDataFrame(
        [(1, [], "a", None), (2, ["a", "a", None], "b", None), (3, ["b", "c"], "c", None), (4, None, "d", None)], DEFS
    )
    reports = spark.createDataFrame(
        [
            report(1, 1, 0, 10, 1),
            report(2, 2, 10, 20, 0),  # reads what run 1 left
            report(3, 3, 200, 210, 0),  # hours later, through run 2
            report(4, 1, 20, 30, 0),
            report(5, 2, 211, 212, 0),  # run 4 repaired the table
            report(6, 3, 220, 230, 0),  # its own table is still bad
            report(7, 1, 300, 310, 1),
            report(8, 1, 300, 310, 0),  # same moment, greater run_id
            report(9, 2, 320, 321, 0),
            report(10, 3, 400, 390, 0),  # ends before it starts: its own write doesn't count
            report(11, 4, 400, None, None),
            report(12, 99, 400, 410, 1),
        ],
        REPORTS,
    )
    got = {tuple(r) for r in taint.tainted_runs(reports, defs).collect()}
    assert got == {(2, 2, 1, 1), (3, 3, 2, 1), (6, 3, 3, 1), (10, 3, 4, 1)}


def test_no_runs(spark):
    assert taint.tainted_runs(spark.createDataFrame([], REPORTS), spark.createDataFrame([], DEFS)).collect() == []
