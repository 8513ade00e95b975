"""Rerun plans and groups of failures against plain Python."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import bruteforce
import pytest
from conftest import data_dir

from runledger.operators import graphs, similar_failures
from runledger.plans import logs, runs


def components(nodes, linked):
    """Smallest node of each node's group, by a plain search."""
    group = {}
    for start in sorted(nodes):
        todo = [start] if start not in group else []
        while todo:
            node = todo.pop()
            if node not in group:
                group[node] = start
                todo.extend(linked[node])
    return group


def reachable(edges):
    after = {}
    for start in edges:
        seen, todo = set(), list(edges[start])
        while todo:
            node = todo.pop()
            if node not in seen:
                seen.add(node)
                todo.extend(edges.get(node, ()))
        after[start] = seen
    return after


@pytest.mark.parametrize("seed", range(3))
def test_graph_groups(spark, seed):
    rng = random.Random(seed)
    size = 60
    pairs = [(rng.randrange(size), rng.randrange(size)) for _ in range(size)] + [(i, i + 1) for i in range(100, 130)]
    table = spark.createDataFrame(pairs, "a long, b long")
    linked = defaultdict(set)
    for a, b in pairs:
        linked[a].add(b), linked[b].add(a)
    want = {n: g for n, g in components(list(linked), linked).items() if linked[n] - {n}}
    assert {r.node: r.group for r in graphs.connected_groups(table).collect()} == want
    edges = defaultdict(set)
    for a, b in pairs:
        edges[a].add(b), edges[b]
    after = reachable(edges)
    circles = {n: min(m for m in after[n] | {n} if n in after[m] | {m}) for n in edges if n in after[n]}
    assert {r.node: r.circle for r in graphs.circles(table).collect()} == circles


def plan(folder):
    states = bruteforce.run_states(folder)
    slots = defaultdict(list)
    for run_id, (r, status) in states.items():
        slots[r.task_key, r.logical_date].append((r.try_number, run_id, status))
    failed = defaultdict(set)
    for (task, date), tries in slots.items():
        if max(tries, key=lambda t: t[:2])[2] == "failed":
            failed[date].add(task)
    defs = {r.task_key: (set(r.input_tables), r.output_table) for r in bruteforce.load(folder, "task_defs").itertuples()}
    followers = {t: {b for b, (reads, _) in defs.items() if out in reads} for t, (_, out) in defs.items()}
    after = reachable(followers)
    out = set()
    for date, tasks in failed.items():
        planned = tasks.union(*(after.get(t, set()) for t in tasks))
        group = {t: frozenset({t} | {u for u in after.get(t, ()) if t in after[u]}) for t in planned}
        needs = {g: {group[a] for a in planned for t in g if t in followers.get(a, ())} - {g} for g in group.values()}
        waves = {}

        def wave(g):
            if g not in waves:
                waves[g] = max((wave(n) + 1 for n in needs[g]), default=0)
            return waves[g]

        out |= {(date.to_pydatetime().replace(tzinfo=None), t, t in tasks, wave(group[t])) for t in planned}
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rerun_plan(spark, scale):
    rows = runs.rerun_plan(spark, data_dir(scale)).collect()
    assert {tuple(r) for r in rows} == plan(data_dir(scale)) and len(rows) == len(set(rows)) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_failure_groups(spark, scale):
    folder = data_dir(scale)
    lines = bruteforce.all_lines(folder)
    failed = [run for run, (_, status) in bruteforce.run_states(folder).items() if status == "failed"]
    shapes = {run: {re.sub("[0-9]+", "#", line)[:200] for line in lines.get(run, {}).values() if line} for run in failed}
    assert_grouped(shapes, [tuple(r) for r in runs.failure_groups(spark, folder).collect()])


def assert_grouped(shapes, got):
    linked = {a: {b for b in shapes if shapes[a] and 2 * len(shapes[a] & shapes[b]) >= len(shapes[a] | shapes[b])} for a in shapes}
    group = components(list(shapes), linked)
    sizes = defaultdict(int)
    for g in group.values():
        sizes[g] += 1
    assert sorted(got) == sorted((run, g, sizes[g]) for run, g in group.items())


def test_failures_with_common_and_own_lines(spark):
    """Short outputs that are alike at exactly one half, chains, and runs without output."""
    rng = random.Random(2)
    shapes = {i: {"a", "b", f"own {'x' * i}"} for i in range(40)}
    shapes |= {i: {rng.choice("cdefghijklmnopq") for _ in range(rng.randrange(9))} for i in range(40, 140)}
    lines = [(run, no, line) for run, own in shapes.items() for no, line in enumerate([*own, ""])]
    table = spark.createDataFrame(lines, "run_id long, line_no long, line string")
    got = similar_failures.failure_groups(table.select("run_id"), table)
    assert_grouped(shapes, [tuple(r) for r in got.collect()])


def test_unlike_failures_with_common_lines_are_not_stored_as_pairs(spark, monkeypatch):
    """Runs that print some of the same lines are told apart before pairs of them are written."""
    rng, stored, compared = random.Random(5), [], similar_failures._compared
    monkeypatch.setattr(similar_failures, "_compared", lambda pairs, sets: stored.append(pairs.count()) or compared(pairs, sets))
    words = [a + b for a in "abcdefgh" for b in "abcdefgh"]
    shapes = {run: set(rng.sample(words, 12)) for run in range(150)}
    shapes |= {run + 150: shapes[run] ^ set(rng.sample(words, 3)) for run in range(20)}
    table = spark.createDataFrame([(run, line) for run, own in shapes.items() for line in own], "run_id long, line string")
    got = similar_failures.failure_groups(table.select("run_id"), table)
    assert_grouped(shapes, [tuple(r) for r in got.collect()])
    assert sum(stored) < 2 * len(shapes)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_outcomes_and_last_lines(spark, scale):
    """Status and keyword line of every run, and the last lines of failed ones."""
    folder = data_dir(scale)
    lines, keywords, states = bruteforce.all_lines(folder), bruteforce.run_keywords(folder), bruteforce.run_states(folder)
    want, tails = set(), set()
    for run, (r, status) in states.items():
        own, keyword = lines.get(run, {}), keywords[run][1]
        output = bruteforce.last_match(own, keyword) if status == "success" and keyword is not None else None
        want.add((run, r.task_key, r.exit_code, status, output))
        if status == "failed":
            tails |= {(run, no, i, own[no]) for i, no in enumerate(sorted(own, reverse=True)[:20])}
    assert {tuple(r) for r in runs.run_outcomes(spark, folder).collect()} == want
    assert {tuple(r) for r in logs.log_tail(spark, folder).collect()} == tails
