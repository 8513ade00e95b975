"""Count audits: count tables, stamp one audit time and write the snapshot to a control table.

Also runs whole queues of submitted count requests, each with its own list of names and its
own control table, and validates such requests before any counting.
"""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.operators import counts, sinks

SNAPSHOT_COLUMNS = ("table_name", "count", "insert_ts")


def check_control_table(spark: SparkSession, target: str) -> list[str]:
    """Columns of an existing control table; raise when it is missing or has other columns."""
    if not spark.catalog.tableExists(target):
        raise ValueError(f"control table {target} does not exist")
    cols = sinks.target_columns(spark, target)
    unknown = [c for c in cols if c not in SNAPSHOT_COLUMNS]
    if unknown:
        raise ValueError(f"control table {target} has unknown columns: {unknown}")
    return cols


def count_audit(
    spark: SparkSession,
    names: Sequence[object],
    target: str,
    as_of: dt.datetime | None = None,
    max_workers: int = 6,
) -> DataFrame:
    """Count every name, stamp ``as_of`` (default: now, after counting) and write ``target``.

    Returns the snapshot written: one row per element of ``names``, repeats included, with
    count 0 for names that cannot be read. An empty list, a missing target or a target with
    an unknown column raise before anything is written. So do null and empty names for a target
    partitioned by table_name, as partitions can't tell them apart.
    """
    if not names:
        raise ValueError("an audit needs at least one table name")
    check_control_table(spark, target)
    if "table_name" in sinks.partition_columns(spark, target) and not all(names):
        raise ValueError(f"{target} is partitioned by table_name, which can't hold null and empty names")
    snapshot = counts.count_tables(spark, names, max_workers=max_workers)
    # counts are already local values, so writing cannot re-count the table being replaced
    snapshot = sinks.stamp(snapshot, sinks.utc_instant(as_of))
    sinks.overwrite_table(sinks.align_to(snapshot, spark, target), spark, target)
    return snapshot.select(*SNAPSHOT_COLUMNS)


def audit_changes(spark: SparkSession, names: Sequence[object], control: DataFrame, max_workers: int = 6) -> DataFrame:
    """What a new audit of ``names`` would alter in the rows of ``control``, before anything is written.

    One row per name with another count than before: ``added``, ``removed`` or ``changed``. A repeated name
    counts once; an empty list is rejected, as an audit would.
    """
    if not names:
        raise ValueError("an audit needs at least one table name")
    new = counts.count_tables(spark, list(dict.fromkeys(names)), max_workers=max_workers).select("table_name", F.col("count").alias("new_count"))
    old = control.select("table_name", F.col("count").alias("old_count"))
    change = F.when(F.col("old_count").isNull(), "added").when(F.col("new_count").isNull(), "removed").otherwise("changed")
    return old.join(new, "table_name", "full").where("NOT old_count <=> new_count").select("table_name", change.alias("change"), "old_count", "new_count")


def request_validation(requests: DataFrame) -> DataFrame:
    """Per request: list length, blank elements, repeated non-blank elements, accepted flag."""
    names = F.col("table_names")

    def blank(x):
        return x.isNull() | (F.trim(x) == "")

    non_blank = F.filter(names, lambda x: ~blank(x))
    return requests.select(
        "request_id",
        F.size(names).cast("int").alias("n_names"),
        F.size(F.filter(names, blank)).cast("int").alias("n_blank"),
        (F.size(non_blank) - F.size(F.array_distinct(non_blank))).cast("int").alias("n_repeated"),
        (F.size(names) > 0).alias("accepted"),
    )


def run_requests(
    spark: SparkSession,
    requests: DataFrame,
    as_of: dt.datetime | None = None,
    max_workers: int = 6,
) -> tuple[DataFrame, DataFrame]:
    """Run every count request; return (rows, report).

    ``rows`` has one row per element of every non-empty request. Each distinct name across
    all requests is counted once. ``report`` gives each request's status: 'written',
    'replaced', 'rejected_empty' or 'missing_target'. Requests that share a control table are written
    with one insert per table. A table partitioned by insert_ts gets the rows of all its
    requests; otherwise each partition (the whole table when unpartitioned) holds the rows of
    the latest request that wrote it, and requests of which no row remains are 'replaced'.
    """
    instant = sinks.utc_instant(as_of)
    exploded = requests.where(F.size("table_names") > 0).select(
        "request_id",
        "requested_at",
        "target_table",
        F.posexplode("table_names").alias("position", "table_name"),
    )
    # The set of distinct names is bounded by the catalog's namespace, not by the requests.
    names = [r.table_name for r in exploded.select("table_name").distinct().collect()]
    found = counts.count_records(spark, names, max_workers)
    by_name = spark.createDataFrame(
        [(n, c) for _, n, c, _ in found if n is not None], "name string, n bigint"
    )
    rows = (
        exploded.join(by_name, exploded.table_name.eqNullSafe(by_name.name), "left")
        .select(
            "request_id",
            F.col("position").cast("int"),
            "table_name",
            F.coalesce("n", F.lit(0)).cast("long").alias("count"),
            F.lit(instant).cast("timestamp").alias("insert_ts"),
            "requested_at",
            "target_table",
        )
        .cache()
    )
    targets = [r.target_table for r in rows.select("target_table").distinct().collect()]
    missing, written = [], []
    for target in targets:
        if target is None or not spark.catalog.tableExists(target):
            missing.append(target)
            continue
        try:
            check_control_table(spark, target)
        except ValueError:
            missing.append(target)
            continue
        mine = rows.where(F.col("target_table") == target)
        parts = sinks.partition_columns(spark, target)
        order = F.struct("requested_at", "request_id")
        if "insert_ts" in parts:
            keep = mine  # all requests of a run share its partition, which holds every request's rows
        elif parts:
            latest = mine.groupBy(*parts).agg(F.max(order).alias("_latest"))
            latest = latest.select("_latest", *[F.col(p).alias(f"_p_{p}") for p in parts])
            cond = [mine[p].eqNullSafe(latest[f"_p_{p}"]) for p in parts]
            keep = mine.join(latest, cond, "inner").where(order == F.col("_latest")).select(*mine.columns)
        else:
            top = mine.agg(F.max(order).alias("m")).collect()[0].m
            keep = mine.where(
                (F.col("requested_at") == F.lit(top.requested_at)) & (F.col("request_id") == F.lit(top.request_id))
            )
        sinks.overwrite_table(sinks.align_to(keep, spark, target), spark, target)
        written.append(keep.select("request_id").distinct())
    known_missing = [m for m in missing if m is not None]
    target_missing = F.col("target_table").isNull()
    if known_missing:
        target_missing = target_missing | F.col("target_table").isin(*known_missing)
    status = (
        F.when(F.size("table_names") == 0, "rejected_empty")
        .when(target_missing, "missing_target")
        .when(F.col("remains"), "written")
        .otherwise("replaced")
    )
    remaining = reduce(DataFrame.unionByName, written, rows.select("request_id").limit(0)).withColumn("remains", F.lit(True))
    report = requests.join(remaining, "request_id", "left").select("request_id", "target_table", status.alias("status"))
    return rows.select("request_id", "position", "table_name", "count", "insert_ts"), report


def main(argv: Sequence[str] | None = None) -> None:
    """Command line: ``python -m runledger.operators.audit -t NAME ... --target TABLE``."""
    from pyspark.sql import SparkSession

    parser = argparse.ArgumentParser(description="Count tables and record a snapshot in a control table.")
    parser.add_argument("-t", "--tables", nargs="+", required=True, help="tables to count")
    parser.add_argument("--target", required=True, help="existing control table")
    parser.add_argument("--workers", type=int, default=6, help="concurrent count jobs")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.enableHiveSupport().getOrCreate()  # control tables outlive sessions
    written = count_audit(spark, args.tables, args.target, max_workers=args.workers)
    for row in written.collect():
        print(f"{row.table_name}\t{row['count']}\t{row.insert_ts.isoformat()}")


if __name__ == "__main__":
    main()
