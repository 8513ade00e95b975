"""Plain-Python versions of the log rules, for checking the Spark jobs row by row.

They read whole tables with pandas and use Python's own bytes.decode(errors=
"backslashreplace"), str.rstrip() and the ``in`` operator, exactly as a task runner reading
one process's output does.
"""

from __future__ import annotations

import os

import pandas as pd


def load(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def decode(raw: bytes, encoding: str | None) -> str:
    try:
        return bytes(raw).decode(encoding or "utf-8", errors="backslashreplace")
    except LookupError:
        return bytes(raw).decode("utf-8", errors="backslashreplace")


def _pref(r):
    def k(v):
        return (0,) if v is None or v is pd.NaT or (isinstance(v, float) and v != v) else (1, v)

    return (r.ended_at is not pd.NaT and r.ended_at is not None, k(r.reported_at), k(r.exit_code), k(r.ended_at),
            k(r.started_at), k(r.try_number), k(r.logical_date), k(r.task_key), k(r.hostname))


def run_task(folder: str) -> dict[int, int]:
    """The task of each run: that of its preferred report (finished, latest, larger exit code)."""
    runs = load(folder, "task_runs").astype(object).where(lambda d: d.notna(), None)
    best: dict = {}
    for r in runs.itertuples(index=False):
        p = _pref(r)
        if r.run_id not in best or p > best[r.run_id][0]:
            best[r.run_id] = (p, r.task_key)
    return {int(k): int(v[1]) for k, v in best.items()}


def run_encodings(folder: str) -> dict[int, str]:
    defs = load(folder, "task_defs").set_index("task_key")
    out = {}
    for run_id, tk in run_task(folder).items():
        enc = defs["output_encoding"].get(tk) if tk in defs.index else None
        out[int(run_id)] = enc if isinstance(enc, str) else "utf-8"
    return out


def run_keywords(folder: str) -> dict[int, tuple[int, str | None]]:
    defs = load(folder, "task_defs").set_index("task_key")
    out = {}
    for run_id, tk in run_task(folder).items():
        kw = defs["log_keyword"].get(tk) if tk in defs.index else None
        out[int(run_id)] = (tk, kw if isinstance(kw, str) else None)
    return out


def first_copies(folder: str) -> dict[tuple[int, int], bytes]:
    lines = load(folder, "log_lines")
    best: dict = {}
    for r in lines.itertuples(index=False):
        key = (int(r.run_id), int(r.line_no))
        cand = (r.received_at, bytes(r.raw))
        if key not in best or cand < best[key]:
            best[key] = cand
    return {k: v[1] for k, v in best.items()}


def stream_lines(folder: str) -> dict[int, dict[int, str]]:
    enc = run_encodings(folder)
    out: dict = {}
    for (run, no), raw in first_copies(folder).items():
        out.setdefault(run, {})[no] = decode(raw, enc.get(run, "utf-8")).rstrip()
    return out


def file_lines(folder: str) -> dict[int, dict[int, str]]:
    files = load(folder, "log_files")
    enc = run_encodings(folder)
    chosen: dict = {}
    for r in files.itertuples(index=False):
        c = bytes(r.content)
        cand = (r.collected_at, len(c), c)
        if r.run_id not in chosen or cand > chosen[r.run_id]:
            chosen[int(r.run_id)] = cand
    out = {}
    for run, (_, _, content) in chosen.items():
        lines = content.split(b"\n")
        if content.endswith(b"\n"):
            lines = lines[:-1]
        if not content:
            lines = []
        out[run] = {i: decode(b, enc.get(run, "utf-8")).rstrip() for i, b in enumerate(lines)}
    return out


def last_match(lines: dict[int, str], keyword: str) -> str:
    found = ""
    for no in sorted(lines):
        if keyword in lines[no]:
            found = lines[no]
    return found


def run_states(folder: str) -> dict:
    """Each run's preferred report, with its status as one more value."""
    runs = load(folder, "task_runs").astype(object).where(lambda d: d.notna(), None)
    skips = load(folder, "task_defs").set_index("task_key")["skip_exit_codes"].to_dict()
    best: dict = {}
    for r in runs.itertuples(index=False):
        if r.run_id not in best or _pref(r) > _pref(best[r.run_id]):
            best[r.run_id] = r
    out = {}
    for run_id, r in best.items():
        skip = skips.get(r.task_key)
        skip = [99] if skip is None else list(skip)
        status = None if r.exit_code is None else "skipped" if r.exit_code in skip else "failed" if r.exit_code else "success"
        out[int(run_id)] = (r, status)
    return out


def all_lines(folder: str) -> dict[int, dict[int, str]]:
    """Every run's lines: those of its collected file, else its streamed ones."""
    return stream_lines(folder) | {run: {} for run in load(folder, "log_files")["run_id"]} | file_lines(folder)
