"""Readiness checks on small tables built by the tests."""

from __future__ import annotations

import uuid

from runledger.operators import readiness


def test_ready_not_ready_and_errors(spark):
    name = f"ready_{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([(1, "x"), (2, None), (3, "x"), (3, "x")], "n int, s string").createOrReplaceTempView(name)
    checks = spark.createDataFrame(
        [
            ("met", name, "s = 'x'", 3),
            ("null_rows_do_not_count", name, "s = 'x' OR s = 'y'", 4),
            ("blank_condition", name, "  ", 4),
            ("no_condition", name, None, 5),
            ("zero_min", name, "n > 100", 0),
            ("missing", "no_such_table_here", None, 1),
            ("padded", f" {name}", None, 1),
            ("case", name.upper(), "N = 3", 2),
            ("malformed", name, "n = = 1", 1),
            ("unknown_column", name, "nope > 1", 1),
        ],
        "check_name string, table_name string, condition string, min_rows bigint",
    )
    got = {r.check_name: (r.ready, r.reason) for r in readiness.check_all(spark, checks).collect()}
    assert got == {
        "met": (True, None),
        "null_rows_do_not_count": (False, "too_few_rows"),
        "blank_condition": (True, None),
        "no_condition": (False, "too_few_rows"),
        "zero_min": (True, None),
        "missing": (False, "missing_table"),
        "padded": (False, "missing_table"),
        "case": (True, None),
        "malformed": (None, "error"),
        "unknown_column": (None, "error"),
    }
