"""The outcome report against the last lines of each failed run, taken one run at a time."""

from collections import defaultdict

from runledger.plans import logs, runs


def test_report_has_every_run_and_the_last_lines_of_failed_ones(spark, sf001):
    tails = defaultdict(list)
    for r in logs.log_tail(spark, sf001, 3).collect():
        tails[r.run_id].append((r.line_no, r.line))
    report = runs.run_outcomes_report(spark, sf001, 3).collect()
    outcomes = {r.run_id: r for r in runs.run_outcomes(spark, sf001).collect()}
    names = {r.task_key: (r.dag_id, r.task_id) for r in spark.read.parquet(f"{sf001}/task_defs.parquet").collect()}
    assert sorted(r.run_id for r in report) == sorted(outcomes)
    for r in report:
        assert (r.status, r.exit_code, r.output) == tuple(outcomes[r.run_id][c] for c in ("status", "exit_code", "output"))
        assert (r.dag_id, r.task_id) == names.get(r.task_key, (None, None))
        assert r.last_lines == ([line for _, line in sorted(tails[r.run_id])] if r.status == "failed" else None)
    assert any(r.last_lines for r in report)
