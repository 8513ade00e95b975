"""Approximate and learned jobs against exact brute-force answers on the given tables."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from conftest import data_dir
from runledger.plans import history, logs, runs
from runledger.sources.tables import read_table


def test_duration_quantiles_are_real_durations_within_rank_bound(spark):
    folder = data_dir("sf0.01")
    exact = {}
    for r in runs.run_state_upsert(spark, folder).collect():
        if r.ended_at is not None:
            exact.setdefault(r.task_key, []).append((r.ended_at - r.started_at).total_seconds())
    for r in runs.run_duration_quantiles_approx(spark, folder).collect():
        d = sorted(exact[r.task_key])
        assert r.runs == len(d)
        for p, v in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            target = math.ceil(p * len(d))
            ranks = [i + 1 for i, x in enumerate(d) if math.isclose(x, v, abs_tol=1e-6)]
            assert ranks, (r.task_key, v)
            bound = max(1, 0.01 * len(d))
            assert min(abs(k - target) for k in ranks) <= bound


def test_distinct_runs_within_bounds(spark):
    folder = data_dir("sf0.01")
    lines = pd.read_parquet(f"{folder}/log_lines.parquet")
    task_of = {r.run_id: r.task_key for r in runs.run_state_upsert(spark, folder).collect()}
    lines["task_key"] = lines["run_id"].map(task_of)
    lines["day"] = lines["emitted_at"].dt.tz_convert("UTC").dt.date
    exact = lines.groupby(["task_key", "day"], dropna=False).agg(n=("run_id", "size"), runs=("run_id", "nunique"))
    want = {(None if pd.isna(k[0]) else int(k[0]), k[1]): (int(v.n), int(v.runs)) for k, v in exact.iterrows()}
    got = {(r.task_key, r.day): (r.lines, r.runs_approx) for r in logs.log_distinct_runs_approx(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (n, est) in got.items():
        assert n == want[k][0]
        true = want[k][1]
        if true < 100:
            assert est == true
        else:
            assert abs(est - true) <= 0.10 * true


@pytest.mark.parametrize("k", [5, 20])
def test_heavy_hitters_within_error_bound(spark, k):
    folder = data_dir("sf0.01")
    decoded = logs.log_rstrip(spark, folder).collect()
    sigs = [
        __import__("re").sub(r"[0-9]+", "#", r.line)[:200]
        for r in decoded
        if "error" in r.line.translate(str.maketrans("ERO", "ero"))
    ]
    exact = Counter(sigs)
    n = len(sigs)
    got = {r.signature: r.lines_approx for r in logs.log_error_signatures_approx(spark, folder, k).collect()}
    assert len(got) <= k
    for sig, est in got.items():
        assert abs(exact[sig] - est) <= 0.001 * n
    kth = sorted(exact.values(), reverse=True)[k - 1] if len(exact) >= k else 0
    for sig, c in exact.items():
        if c > kth + 0.002 * n:
            assert sig in got


def test_forecast_line_is_least_squares(spark):
    folder = data_dir("sf0.01")
    snaps = pd.read_parquet(f"{folder}/count_snapshots.parquet")
    got = {(r.table_name, r.horizon_days): r for r in history.count_forecast(spark, folder).collect()}
    for name, g in snaps.groupby("table_name"):
        c = g.groupby("insert_ts")["count"].max().sort_index()
        if len(c) < 2:
            continue
        x = (c.index - c.index[0]).total_seconds().to_numpy() / 86400.0
        slope, intercept = np.polyfit(x, c.to_numpy(dtype=float), 1)
        r = got[(name, 7)]
        assert math.isclose(r.slope_per_day, slope, rel_tol=1e-6, abs_tol=1e-6)
        want = max(0.0, intercept + slope * (x[-1] + 7))
        assert abs(r.predicted_count - want) <= 0.5 + 1e-6 * abs(want)


def test_failure_prediction_ranks_held_out_runs(spark):
    from pyspark.sql import functions as F

    from runledger.operators import prediction

    folder = data_dir("sf0.1")
    r, d, lines = (read_table(spark, folder, n) for n in ("task_runs", "task_defs", "log_lines"))
    f = prediction.features(r, d, lines).where(F.col("label").isNotNull()).cache()
    train, test = f.randomSplit([0.8, 0.2], seed=11)
    model = prediction.fit(train)
    scored = prediction.failure_probability(model, test).select("label", "failure_probability").toPandas()
    ranks = scored.failure_probability.rank()  # ties count half, so that a constant gives 0.5
    failed = scored.label == 1.0
    n, others = int(failed.sum()), int((~failed).sum())
    area = (ranks[failed].sum() - n * (n + 1) / 2) / (n * others)
    chance = math.sqrt((n + others + 1) / (12 * n * others))  # standard error of a ranking at random
    assert area > 0.5 + 3 * chance, (area, chance)


def test_templates_cover_every_line_once(spark):
    import re

    folder = data_dir("sf0.001")
    out = logs.log_template_mining(spark, folder).collect()
    lines = [r.line for r in logs.log_keyword_filter(spark, folder, "").collect()]
    assert sum(r.lines for r in out) == len(lines)
    for r in out:
        pattern = "^" + r"\s+".join(
            "\\S+" if t == "<*>" else re.escape(t) for t in r.template.split(" ") if t != ""
        ) + "$"
        assert re.match(pattern, r.example.strip()) or r.template == "", (r.template, r.example)
