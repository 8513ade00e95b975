"""Outcome classification and run-state merging on small report sets built by the tests."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from runledger.operators import runs, upserts

T0 = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
RUN_SCHEMA = (
    "run_id bigint, task_key bigint, logical_date timestamp, try_number int, hostname string, "
    "started_at timestamp, ended_at timestamp, exit_code int, reported_at timestamp"
)
DEFS_SCHEMA = "task_key bigint, skip_exit_codes array<int>"


def _finished(run_id, task_key, code, minutes=5):
    end = T0 + dt.timedelta(minutes=minutes)
    return (run_id, task_key, T0, 1, "h1", T0, end, code, end + dt.timedelta(seconds=1))


def test_status_rules(spark):
    reports = spark.createDataFrame(
        [
            _finished(1, 10, 0),
            _finished(2, 10, 99),
            _finished(3, 20, 0),
            _finished(4, 10, 1),
            _finished(5, 10, -15),
            _finished(6, 30, 99),
            _finished(7, 40, 99),
            (8, 10, T0, 1, "h1", T0, None, None, T0),
        ],
        RUN_SCHEMA,
    )
    defs = spark.createDataFrame([(10, [99]), (20, [0]), (30, None), (40, [])], DEFS_SCHEMA)
    got = {r.run_id: r.status for r in runs.with_status(runs.run_state(reports), defs).collect()}
    assert got == {1: "success", 2: "skipped", 3: "skipped", 4: "failed", 5: "failed", 6: "skipped", 7: "failed", 8: None}


def test_finish_report_wins_and_never_reverts(spark):
    start = (1, 10, T0, 1, "h1", T0, None, None, T0)
    finish = _finished(1, 10, 0)
    corrected = finish[:7] + (2,) + finish[8:]
    late_start = (1, 10, T0, 1, "h1", T0, None, None, T0 + dt.timedelta(days=3))
    reports = spark.createDataFrame([start, finish, corrected, late_start], RUN_SCHEMA)
    (state,) = runs.run_state(reports).collect()
    assert state.exit_code == 2 and state.ended_at is not None


def test_merging_batches_in_any_order_is_idempotent(spark):
    rng = random.Random(7)
    rows = []
    for run in range(40):
        rows.append((run, run % 3, T0, 1, f"h{run % 4}", T0, None, None, T0))
        if run % 5:
            rows.append(_finished(run, run % 3, run % 4, minutes=run))
        if run % 7 == 0:
            rows.append(_finished(run, run % 3, 9, minutes=run + 100))
    whole = sorted(tuple(r) for r in runs.run_state(spark.createDataFrame(rows, RUN_SCHEMA)).collect())
    rng.shuffle(rows)
    path = tempfile.mkdtemp(prefix="runledger-state-") + "/table"
    batches = [rows[i::3] for i in range(3)]
    for batch in batches + [batches[1]]:
        upserts.merge_reports(spark.createDataFrame(batch, RUN_SCHEMA), path, buckets=4)
    assert sorted(tuple(r) for r in upserts.read_state(spark, path).collect()) == whole
