"""Copies of tables, and changes that an audit would make, against small tables."""

from __future__ import annotations

from collections import Counter

import bruteforce
import pytest
from conftest import data_dir

from runledger.operators import audit, copies
from runledger.plans import counting
from runledger.session import fresh_path

ROWS = """(1, 'a', array(1, null), double('nan'), map('x', 1)), (1, 'a', array(1, null), double('nan'), map('x', 1)), (null, 'b', null, -0.0D, null),
    (2, null, array(null, 1), 1.5D, map('x', null)), (2, null, array(1, null), 1.5D, map('x', null)), (null, null, array(), null, map())"""


def test_copies(spark):
    table = spark.sql(f"SELECT * FROM VALUES {ROWS} AS t(`a.b`, b, c, missing_, m)")
    extra = spark.sql("SELECT 3, 'new', array(2), 0.0D, map('y', 2)").toDF(*table.columns)
    views = {
        "original": table,
        "same": table.orderBy("b"),
        "more": table.unionByName(extra).unionByName(extra),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    out = fresh_path(spark, "differences")
    pairs = [("original", "same"), ("more", "original"), ("nowhere", "more"), ("same", "nowhere"), ("none", "nowhere")]
    got = {tuple(r) for r in copies.compare_copies(spark, pairs, out).collect()}
    assert got == {("original", 6, 6, 0, 0), ("more", 8, 6, 2, 0), ("nowhere", 0, 8, 0, 8), ("same", 6, 0, 6, 0), ("none", 0, 0, 0, 0)}
    assert [(r.b, r.missing, r.extra) for r in spark.read.parquet(f"{out}/more").collect()] == [("new", 2, 0)]
    assert sorted(r.missing for r in spark.read.parquet(f"{out}/same").collect()) == [1, 1, 1, 1, 2]
    assert [spark.read.parquet(f"{out}/{name}-keys").count() for name in ("original", "more")] == [0, 1]  # not those of equal rows
    for name in views:
        spark.catalog.dropTempView(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_changes(spark, scale):
    folder = data_dir(scale)
    history = bruteforce.load(folder, "count_snapshots").sort_values(["insert_ts", "count"])
    old = dict(zip(history["table_name"], history["count"]))
    names = {n for own in bruteforce.load(folder, "count_requests")["table_names"] for n in own if n is not None}
    counts = Counter({r.table_name: r["count"] for r in counting.multi_table_counts(spark, folder, sorted(names)).collect()})
    want = {(n, "added" if n not in old else "removed" if n not in names else "changed", old.get(n), counts[n] if n in names else None) for n in names | set(old)}
    assert {tuple(r) for r in counting.count_audit_diff(spark, folder).collect()} == {w for w in want if w[2] != w[3]}


def test_an_empty_audit_is_rejected(spark):
    with pytest.raises(ValueError, match="at least one"):
        audit.audit_changes(spark, [], spark.createDataFrame([], "table_name string, count long"))
