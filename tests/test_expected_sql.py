"""Every job that has expected-result SQL equals it on the sf0.01 and odd data sets."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_over, rows_of_duckdb, rows_of_spark
from conftest import data_dir
from runledger.plans import counting, history, logs, expected_sql, runs

MODULES = (counting, history, logs, runs)


def job(name: str):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


NAMES = sorted(expected_sql.load_all())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, name, scale):
    folder = data_dir(scale)
    con = duckdb_over(folder)
    cols, want = rows_of_duckdb(con, expected_sql.load(name))
    df = job(name)(spark, folder)
    assert df.columns == cols, (df.columns, cols)
    assert_same_rows(rows_of_spark(df), want)
