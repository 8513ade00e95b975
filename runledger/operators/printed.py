"""What runs report in their output: rows written to tables, and results as JSON."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runledger.operators import logs

WRITE_REPORT = r"(?s)\A\[(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3})\] INFO - rows_written=([0-9]+) table=(.*)\z"
RESULT = "task_result="
_RESULT_TYPE = T.StructType().add("sound", "boolean").add("status", "string").add("rows", "long").add("batch", "long")
_WHOLE = re.compile(r"-?[0-9]+")


def lines_with(log_lines: DataFrame, log_files: DataFrame, info: DataFrame, part: str) -> DataFrame:
    """(run_id, line_no, line) of all runs' lines that hold ``part``, which is plain ASCII.

    A run's collected file counts before its streamed lines. ASCII text has the same bytes in every output
    encoding, so lines without it are dropped before they are decoded.
    """
    holds = F.lit(part).cast("binary")
    from_files = logs.chosen_files(log_files).where(F.contains("content", holds))
    streamed = logs.first_copies(log_lines).where(F.contains("raw", holds)).join(log_files.select("run_id"), "run_id", "left_anti")
    found = logs.split_lines(from_files, info).select("run_id", "line_no", "line").unionByName(logs.decoded(streamed, info).select("run_id", "line_no", "line"))
    return found.where(F.contains("line", F.lit(part)))


def write_reports(lines: DataFrame) -> DataFrame:
    """(run_id, line_no, table_name, reported_at, rows) of lines that say how many rows were written.

    Lines whose time doesn't exist or whose number is beyond 64 bits are no reports.
    """
    group = [F.regexp_extract("line", WRITE_REPORT, i) for i in (1, 2, 3)]
    utc = F.concat(F.replace(group[0], F.lit(","), F.lit(".")), F.lit("Z"))
    return (
        lines.where(F.col("line").rlike(WRITE_REPORT))
        .select("run_id", "line_no", group[2].alias("table_name"), utc.try_cast("timestamp").alias("reported_at"), group[1].try_cast("bigint").alias("rows"))
        .where("reported_at IS NOT NULL AND rows IS NOT NULL")
    )


def with_next_audit(reports: DataFrame, changes: DataFrame, salts: int = 16) -> DataFrame:
    """Reports with ``insert_ts``, the first audit of their table that isn't earlier; null after the last one.

    Audits and reports are put in order by table and day. Only where no audit follows on that day, the
    day's first later one is looked up. Reports of one table and day are spread over ``salts`` tasks, which
    all get that day's audits, so that a busy table isn't gathered in one.
    """
    day = logs.utc_day(F.col("at"))
    asked = reports.withColumns({"at": F.col("reported_at"), "salt": F.pmod(F.xxhash64("run_id", "line_no"), F.lit(salts)).cast("int"), "audit": F.lit(None).cast("timestamp")})
    audits = changes.select("table_name", F.col("insert_ts").alias("at"), F.col("insert_ts").alias("audit")).withColumn("day", day)
    spread = audits.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    # from the latest to the earliest, audits before reports of the same instant
    back = Window.partitionBy("table_name", "day", "salt").orderBy(F.desc("at"), F.col("audit").isNull())
    found = asked.withColumn("day", day).unionByName(spread, allowMissingColumns=True)
    found = found.withColumn("same_day", F.last("audit", ignorenulls=True).over(back)).where("reported_at IS NOT NULL")
    # for days with reports, the first audit of a later day
    days = found.select("table_name", "day", F.lit(None).cast("timestamp").alias("first")).distinct().unionByName(
        audits.groupBy("table_name", "day").agg(F.min("at").alias("first"))
    ).groupBy("table_name", "day").agg(F.min("first").alias("first"))
    later = Window.partitionBy("table_name").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("table_name", "day", F.last("first", ignorenulls=True).over(later).alias("later_day"))
    return found.join(days, ["table_name", "day"], "left").select(*reports.columns, F.coalesce("same_day", "later_day").alias("insert_ts"))


def reconcile_written(reports: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Growth of each table between two audits against the rows that runs say they wrote in that time.

    The first result has a row for each change in ``changes`` (see :func:`snapshots.changes`) that follows
    another audit; the second has the reports that fall into none, as their table wasn't audited before
    or after. Table names are compared as they are.
    """
    pairs = changes.where("prev_insert_ts IS NOT NULL")
    placed = with_next_audit(reports, changes)
    sums = placed.groupBy("table_name", "insert_ts").agg(F.count("*").alias("reports"), F.sum("rows").alias("reported_rows"))
    result = pairs.join(sums, ["table_name", "insert_ts"], "left").select(
        "table_name", "prev_insert_ts", "insert_ts", "delta",
        F.coalesce("reports", F.lit(0)).alias("reports"), F.coalesce("reported_rows", F.lit(0)).alias("reported_rows"),
    ).withColumn("unexplained", F.col("delta") - F.col("reported_rows"))
    return result, placed.join(pairs.select("table_name", "insert_ts"), ["table_name", "insert_ts"], "left_anti").select(*reports.columns)


class _Fraction(float):
    """A number written with a fraction or an exponent."""


def _no_constant(name: str) -> None:
    raise ValueError(name)


def _parsed(payload: str) -> tuple[bool, str | None, int | None, int | None]:
    try:
        # integers stay text, as they may have more digits than Python converts
        found = json.loads(payload, parse_constant=_no_constant, parse_float=_Fraction, parse_int=lambda digits: (digits,))
    except (ValueError, RecursionError):
        return False, None, None, None
    status, numbers = found.get("status"), [found.get("rows"), found.get("batch")]
    for i, number in enumerate(numbers):
        if isinstance(number, tuple) and len(number[0]) <= 20 and -(2**63) <= int(number[0]) < 2**63:
            numbers[i] = int(number[0])
        elif number is not None:
            return False, None, None, None
    if status is not None and not isinstance(status, str):
        return False, None, None, None
    # half of a surrogate pair is allowed in JSON, but not in UTF-8
    return True, status and status.encode("utf-16", "surrogatepass").decode("utf-16", "replace"), *numbers


@F.pandas_udf(_RESULT_TYPE)
def _result(payload: pd.Series) -> pd.DataFrame:
    rows = pd.DataFrame([_parsed(p) for p in payload], columns=["sound", "status", "rows", "batch"], dtype=object)
    return rows.astype({"rows": "Int64", "batch": "Int64"})


def task_results(lines: DataFrame) -> DataFrame:
    """(run_id, line_no, line, sound, status, rows, batch) of every line that starts with ``task_result={``.

    The rest of the line is sound if it is one JSON object by RFC 8259 and nothing else, in which status is
    text and rows and batch are integers of 64 bits without fraction or exponent, as far as they are there.
    Spark's own JSON functions also accept single quotes, leading zeros and text after the object, so
    Python's parser decides. Objects nested too deeply for it (some thousand levels) count as unsound.
    """
    found = lines.where(F.startswith("line", F.lit(RESULT + "{")))
    parsed = found.withColumn("result", _result(F.substr("line", F.lit(len(RESULT) + 1))))
    return parsed.select("run_id", "line_no", "line", "result.*")
