"""Analysis of the control-table history written by count audits.

Names are compared exactly as stored: ``ORDERS``, `` orders`` and ``default.orders`` are
different series. When one audit recorded a name twice with different counts, the largest
count stands for that name and instant. Every result is an aggregate or a window
partitioned by table name, so the work spreads over names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.operators import counts
from runledger.operators.logs import utc_day


HISTORY_SCHEMA = "table_name string, count bigint, insert_ts timestamp"


def collapsed(snapshots: DataFrame) -> DataFrame:
    """One value per (table_name, insert_ts): the largest count recorded."""
    return snapshots.groupBy("table_name", "insert_ts").agg(F.max("count").alias("count"))


def latest(snapshots: DataFrame) -> DataFrame:
    """Per name: greatest insert_ts and the (largest) count recorded then."""
    best = F.max(F.struct("insert_ts", "count")).alias("_l")
    return snapshots.groupBy("table_name").agg(best).select("table_name", "_l.count", "_l.insert_ts")


def changes(snapshots: DataFrame) -> DataFrame:
    """Each snapshot with the previous one of the same name and the change in count."""
    w = Window.partitionBy("table_name").orderBy("insert_ts")
    return collapsed(snapshots).select(
        "table_name",
        "insert_ts",
        "count",
        F.lag("insert_ts").over(w).alias("prev_insert_ts"),
        F.lag("count").over(w).alias("prev_count"),
    ).withColumn("delta", F.col("count") - F.col("prev_count"))


def anomalies(snapshots: DataFrame, factor: float = 3) -> DataFrame:
    """Snapshots whose count fell to zero, dropped or spiked by more than ``factor``."""
    c, p = F.col("count"), F.col("prev_count")
    kind = (
        F.when((c == 0) & (p > 0), "to_zero")
        .when((c > 0) & (c * F.lit(factor) < p), "drop")
        .when((p > 0) & (c > p * F.lit(factor)), "spike")
    )
    return (
        changes(snapshots)
        .where(p.isNotNull())
        .select("table_name", "insert_ts", "count", "prev_count", kind.alias("kind"))
        .where(F.col("kind").isNotNull())
    )


def zero_tables(snapshots: DataFrame) -> DataFrame:
    """Names whose latest count is 0, with the start of the trailing zeros and the last non-zero."""
    c = collapsed(snapshots)
    per_name = c.groupBy("table_name").agg(
        F.max(F.struct("insert_ts", "count")).alias("_l"),
        F.max(F.when(F.col("count") > 0, F.col("insert_ts"))).alias("last_nonzero_ts"),
    ).where(F.col("_l.count") == 0)
    since = (
        c.join(per_name.select("table_name", "last_nonzero_ts"), "table_name")
        .where(F.col("last_nonzero_ts").isNull() | (F.col("insert_ts") > F.col("last_nonzero_ts")))
        .groupBy("table_name")
        .agg(F.min("insert_ts").alias("zero_since"))
    )
    return per_name.join(since, "table_name").select(
        "table_name", F.col("_l.insert_ts").alias("latest_insert_ts"), "zero_since", "last_nonzero_ts"
    )


def stale(snapshots: DataFrame, as_of: dt.datetime, max_age_days: float = 7) -> DataFrame:
    """Names whose most recent audit is older than ``max_age_days`` before ``as_of``."""
    now = F.lit(as_of).cast("timestamp")
    age_us = F.unix_micros(now) - F.unix_micros(F.col("last_insert_ts"))
    return (
        snapshots.groupBy("table_name")
        .agg(F.max("insert_ts").alias("last_insert_ts"))
        .where(age_us > F.lit(int(max_age_days * 86_400_000_000)))
        .select("table_name", "last_insert_ts", F.floor(age_us / F.lit(86_400_000_000)).cast("int").alias("age_days"))
    )


def history_daily(snapshots: DataFrame) -> DataFrame:
    """Per name and UTC day: the count at the day's last audit and the number of audits."""
    return snapshots.groupBy("table_name", utc_day(F.col("insert_ts")).alias("day")).agg(
        F.max(F.struct("insert_ts", "count")).alias("_l"),
        F.count_distinct("insert_ts").alias("audits"),
    ).select("table_name", "day", F.col("_l.count").alias("count"), "audits")


def distinct_history(snapshots: DataFrame) -> DataFrame:
    """The history without rows that an audit wrote twice."""
    return snapshots.select("table_name", "count", "insert_ts").distinct()


def write_history(history: DataFrame, path: str) -> None:
    """Write the history as Parquet partitioned by insert_ts, one file per partition."""
    history.repartition("insert_ts").write.mode("overwrite").partitionBy("insert_ts").parquet(path)


def reconcile(spark: SparkSession, snapshots: DataFrame, max_workers: int = 6) -> DataFrame:
    """Latest recorded count of every name against a fresh exact count of what it reads as now.

    Distinct names (bounded by the catalog namespace) are counted concurrently, once each.
    """
    last = latest(snapshots)
    names = [r.table_name for r in last.select("table_name").collect()]
    fresh = spark.createDataFrame(
        [(n, c) for _, n, c, _ in counts.count_records(spark, names, max_workers)],
        "table_name string, current_count bigint",
    )
    return last.join(fresh, "table_name", "left").select(
        "table_name",
        F.col("count").alias("recorded_count"),
        F.col("insert_ts").alias("recorded_at"),
        F.coalesce("current_count", F.lit(0)).cast("long").alias("current_count"),
        (F.coalesce("current_count", F.lit(0)) - F.col("count")).alias("difference"),
        (F.coalesce("current_count", F.lit(0)) == F.col("count")).alias("matches"),
    )


def forecast(snapshots: DataFrame, horizons_days=(1, 7, 30), capacity: int = 2**31 - 1) -> DataFrame:
    """Forecast each name's count ``horizons_days`` after its last audit with a least-squares line.

    The fit is closed-form from five sums per name (count, x, y, xy, xx, with x in days since
    the name's first audit), so it is one aggregate with partial aggregation. ``warning`` is
    'stalled' when at least three audits show no growth (slope <= 0), 'overflow' when the
    forecast exceeds ``capacity``, else null.
    """
    c = collapsed(snapshots)
    first = c.groupBy("table_name").agg(F.min("insert_ts").alias("_t0"))
    pts = c.join(first, "table_name").select(
        "table_name",
        "insert_ts",
        ((F.unix_micros("insert_ts") - F.unix_micros("_t0")) / F.lit(86_400_000_000.0)).alias("x"),
        F.col("count").cast("double").alias("y"),
    )
    s = pts.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.max(F.struct("insert_ts", "x", "y")).alias("_last"),
        F.min("insert_ts").alias("_t0"),
    )
    n, sx, sy, sxy, sxx = (F.col(k) for k in ("n", "sx", "sy", "sxy", "sxx"))
    denom = n * sxx - sx * sx
    slope = F.when(denom > 0, (n * sxy - sx * sy) / denom).otherwise(F.lit(0.0))
    fitted = s.withColumn("slope_per_day", slope).withColumn(
        "intercept", (sy - F.col("slope_per_day") * sx) / n
    )
    h = F.explode(F.array(*[F.lit(float(d)) for d in horizons_days])).alias("horizon_days")
    out = fitted.select("*", h)
    x_at = F.col("_last.x") + F.col("horizon_days")
    predicted = F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope_per_day") * x_at)
    at = F.timestamp_micros(
        F.unix_micros("_last.insert_ts") + (F.col("horizon_days") * F.lit(86_400_000_000)).cast("long")
    )
    warning = (
        F.when(predicted > F.lit(float(capacity)), "overflow")
        .when((n >= 3) & (F.col("slope_per_day") <= 0), "stalled")
    )
    return out.select(
        "table_name",
        F.col("horizon_days").cast("int").alias("horizon_days"),
        at.alias("forecast_at"),
        F.round(predicted).cast("long").alias("predicted_count"),
        F.col("_last.y").cast("long").alias("last_count"),
        F.col("_last.insert_ts").alias("last_insert_ts"),
        F.col("n").alias("audits"),
        "slope_per_day",
        warning.alias("warning"),
    )
