"""Expected-result SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each ``<job>.sql`` file beside the job modules computes that job's result over the input
tables registered as views under their own names; tests compare the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def load(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
