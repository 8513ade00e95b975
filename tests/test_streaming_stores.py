"""Stores that streams append to, and readiness checks that fail on their own."""

import datetime as dt

import pytest

from runledger.operators import logs
from runledger.session import fresh_path

LINES = "run_id long, line_no long, raw binary, emitted_at timestamp, received_at timestamp"


def lines(spark, rows):
    return spark.createDataFrame([(r, n, raw, None, None) for r, n, raw in rows], LINES)


def test_lines_without_the_word_count_only_as_copies(spark):
    at = lambda minute: dt.datetime(2026, 10, 5, 1, minute)
    rows = [(1, 0, b"key", 2), (1, 0, b"earlier", 1), (1, 1, b"key", 1), (1, 1, b"later", 2), (1, 2, b"none", 1), (2, 0, b"a key", 1)]
    table = spark.createDataFrame([(r, n, raw, None, at(minute)) for r, n, raw, minute in rows], LINES)
    got = logs.first_copies_with(table, lambda line: line.contains("key"), fresh_path(spark, "keys"))
    assert {(r.run_id, r.line_no, bytes(r.raw)) for r in got.collect()} == {(1, 0, b"earlier"), (1, 1, b"key"), (2, 0, b"a key")}
