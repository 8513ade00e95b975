"""Log jobs against plain-Python versions of the same rules, on real and odd data."""

from __future__ import annotations

import pytest

import bruteforce as bf
from conftest import data_dir
from runledger.plans import logs

SCALES = ["sf0.001", "odd"]
KEYWORDS = ["task_result", "", "ok ", "ERROR"]


@pytest.mark.parametrize("scale", SCALES)
def test_decode_and_rstrip_every_row(spark, scale):
    folder = data_dir(scale)
    enc = bf.run_encodings(folder)
    raw = bf.load(folder, "log_lines")
    want = sorted(
        (int(r.run_id), int(r.line_no), bf.decode(r.raw, enc.get(int(r.run_id), "utf-8"))) for r in raw.itertuples()
    )
    got = sorted((r.run_id, r.line_no, r.text) for r in logs.log_decode(spark, folder).collect())
    assert got == want
    got_strip = sorted((r.run_id, r.line_no, r.line) for r in logs.log_rstrip(spark, folder).collect())
    assert got_strip == sorted((a, b, t.rstrip()) for a, b, t in want)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("keyword", KEYWORDS)
def test_keyword_filter_and_last_match_lines(spark, scale, keyword):
    folder = data_dir(scale)
    runs = bf.stream_lines(folder)
    want_filter = sorted((r, n, t) for r, ls in runs.items() for n, t in ls.items() if keyword in t)
    got = sorted(tuple(x) for x in logs.log_keyword_filter(spark, folder, keyword).collect())
    assert got == want_filter
    want_last = {r: bf.last_match(ls, keyword) for r, ls in runs.items()}
    got_last = {r.run_id: r.output for r in logs.log_last_match_lines(spark, folder, keyword).collect()}
    assert got_last == want_last


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("keyword", ["task_result", ""])
def test_files_to_lines_and_last_match(spark, scale, keyword):
    folder = data_dir(scale)
    files = bf.file_lines(folder)
    want = sorted((r, n, t) for r, ls in files.items() for n, t in ls.items())
    got = sorted(tuple(x) for x in logs.log_files_to_lines(spark, folder).collect())
    assert got == want
    got_last = {r.run_id: r.output for r in logs.log_last_match(spark, folder, keyword).collect()}
    assert got_last == {r: bf.last_match(ls, keyword) for r, ls in files.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_last_match_by_task(spark, scale):
    folder = data_dir(scale)
    files, streams, kws = bf.file_lines(folder), bf.stream_lines(folder), bf.run_keywords(folder)
    want = {}
    for run, (tk, kw) in kws.items():
        lines = files.get(run, streams.get(run, {}))
        want[run] = (tk, kw, None if kw is None else bf.last_match(lines, kw))
    got = {r.run_id: (r.task_key, r.keyword, r.output) for r in logs.log_last_match_by_task(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_match_counts(spark, scale):
    folder = data_dir(scale)
    want = {}
    for run, ls in bf.stream_lines(folder).items():
        hits = [n for n, t in ls.items() if "task_result" in t]
        want[run] = (len(ls), len(hits), min(hits) if hits else None, max(hits) if hits else None)
    got = {r.run_id: (r.lines, r.matches, r.first_match, r.last_match) for r in logs.log_match_counts(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_invalid_bytes(spark, scale):
    folder = data_dir(scale)
    enc = bf.run_encodings(folder)
    want = {}
    for (run, _no), raw in bf.first_copies(folder).items():
        e = enc.get(run, "utf-8")
        text = bytes(raw).decode(e, errors="surrogateescape")
        bad = sum(1 for ch in text if "\udc80" <= ch <= "\udcff")
        if bad:
            lines, total = want.get(run, (e, 0, 0))[1:]
            want[run] = (e, lines + 1, total + bad)
    got = {r.run_id: (r.encoding, r.bad_lines, r.bad_bytes) for r in logs.log_invalid_bytes(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_tail_of_failed_runs(spark, scale):
    from runledger.operators import runs as ops
    from runledger.sources.tables import read_table

    folder = data_dir(scale)
    r, d = read_table(spark, folder, "task_runs"), read_table(spark, folder, "task_defs")
    failed = {x.run_id for x in ops.with_status(ops.run_state(r), d).collect() if x.status == "failed"}
    files, streams = bf.file_lines(folder), bf.stream_lines(folder)
    want = set()
    for run in failed:
        lines = files.get(run, streams.get(run, {}))
        for i, no in enumerate(sorted(lines, reverse=True)[:5]):
            want.add((run, no, i, lines[no]))
    got = {tuple(x) for x in logs.log_tail(spark, folder, 5).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_split_lines_keep_whitespace(spark, scale):
    folder = data_dir(scale)
    enc = bf.run_encodings(folder)
    files = bf.load(folder, "log_files")
    chosen: dict = {}
    for r in files.itertuples(index=False):
        c = bytes(r.content)
        cand = (r.collected_at, len(c), c)
        if r.run_id not in chosen or cand > chosen[r.run_id]:
            chosen[int(r.run_id)] = cand
    want = set()
    for run, (_, _, content) in chosen.items():
        parts = content.split(b"\n")
        if content.endswith(b"\n"):
            parts = parts[:-1]
        for i, b in enumerate(parts if content else []):
            want.add((run, i, bf.decode(b, enc.get(run, "utf-8"))))
    got = {tuple(x) for x in logs.log_lines(spark, folder).collect()}
    assert got == want
