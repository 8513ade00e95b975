"""Run-log analysis over stored output: line tables, whole collected files, or both.

The rules follow how a task runner reads a process's output: lines end at LF only (a final
LF starts no further line, CR stays inside a line), bytes are decoded with the task's output
encoding with bad bytes escaped as ``\\xNN``, trailing whitespace is stripped, and a keyword is
a literal, case-sensitive substring. The last matching line of a run is the one with the
greatest ``line_no``; arrival order never matters.

Shuffle plan: de-duplication groups by (run_id, line_no), which spreads even a run holding a
large share of all lines evenly over tasks. Per-run results are aggregates with partial
aggregation, so each task sends at most one row per run. Joins of lines to per-run metadata
are on run_id and a salt, so that a very large run is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions import text
from runledger.operators.joins import salted_join

LINE_KEY = ("run_id", "line_no")


# ---------------------------------------------------------------- run metadata


def report_preference() -> Column:
    """Preference among a run's reports: finished first, then latest, then larger exit code.

    The remaining columns only make the choice deterministic among equal reports.
    """
    return F.struct(
        F.col("ended_at").isNotNull().alias("_finished"),
        "reported_at",
        "exit_code",
        "ended_at",
        "started_at",
        "try_number",
        "logical_date",
        "task_key",
        "hostname",
    )


def run_tasks(task_runs: DataFrame) -> DataFrame:
    """One row per reported run: (run_id, task_key) of its preferred report (see run state)."""
    return task_runs.groupBy("run_id").agg(F.max_by("task_key", report_preference()).alias("task_key"))


def run_info(task_runs: DataFrame, task_defs: DataFrame) -> DataFrame:
    """Per reported run: task_key, output encoding (utf-8 when unknown) and log keyword.

    ``task_defs`` is configuration (one row per task), so adaptive execution broadcasts it.
    """
    defs = task_defs.select(
        "task_key",
        F.col("output_encoding").alias("encoding"),
        F.col("log_keyword").alias("keyword"),
        "skip_exit_codes",
    )
    return run_tasks(task_runs).join(defs, "task_key", "left").select(
        "run_id",
        "task_key",
        F.coalesce("encoding", F.lit("utf-8")).alias("encoding"),
        "keyword",
        "skip_exit_codes",
    )


# ---------------------------------------------------------------- streamed lines


def _first_copy() -> Column:
    # struct order: earliest received_at, then bytewise smallest raw (binary compares unsigned)
    return F.min(F.struct("received_at", "raw", "emitted_at")).alias("_first")


def by_line_key(log_lines: DataFrame) -> DataFrame:
    """Lines hash-partitioned by (run_id, line_no).

    The minimum over a struct holding bytes is a sort-based aggregate; repeats are rare, so
    a map-side partial aggregate would sort every row only to drop a few. Shuffling on the
    key first leaves one sort after the shuffle, and the key spreads a run with very many
    lines over all tasks.
    """
    return log_lines.repartition(*LINE_KEY)


def first_copies(log_lines: DataFrame) -> DataFrame:
    """One row per (run_id, line_no): the copy with the earliest received_at, then smallest raw."""
    return by_line_key(log_lines).groupBy(*LINE_KEY).agg(_first_copy()).select(
        *LINE_KEY, "_first.raw", "_first.emitted_at", "_first.received_at"
    )


def first_copies_with(log_lines: DataFrame, test, keys_path: str) -> DataFrame:
    """:func:`first_copies` of all lines for which ``test(line)`` may hold in any copy; most others are left out.

    Of the other lines only keys are shuffled, to find those that are copies of such a line. These few keys
    are written to the new folder ``keys_path``, so that their size is known before the lines are read again.
    """
    hit = F.coalesce(may_match(F.col("raw"), test), F.lit(False))
    found, others = log_lines.where(hit), log_lines.where(~hit)
    copies = others.select(*LINE_KEY).join(found.select(*LINE_KEY), list(LINE_KEY), "left_semi").distinct()
    copies.write.parquet(keys_path)
    copies = log_lines.sparkSession.read.parquet(keys_path)
    return first_copies(found.unionByName(others.join(copies, list(LINE_KEY), "left_semi")))


def dedup_with_conflicts(log_lines: DataFrame) -> DataFrame:
    """:func:`first_copies` plus ``copies`` (rows with the key) and ``conflicting`` (raw differs)."""
    return by_line_key(log_lines).groupBy(*LINE_KEY).agg(
        _first_copy(),
        F.count(F.lit(1)).alias("copies"),
        (F.min("raw") != F.max("raw")).alias("conflicting"),
    ).select(*LINE_KEY, "_first.raw", "_first.emitted_at", "_first.received_at", "copies", "conflicting")


def conflicting_rows(log_lines: DataFrame, dedup: DataFrame) -> DataFrame:
    """Every row of ``log_lines`` whose key has copies with different bytes, unchanged."""
    keys = dedup.where("conflicting").select(*LINE_KEY)
    return log_lines.join(keys, list(LINE_KEY), "left_semi")


def with_run_info(lines: DataFrame, info: DataFrame) -> DataFrame:
    """Attach encoding (utf-8 for runs without a report), task_key and keyword to each line.

    Lines of one run are spread over several tasks, as a single run may hold a large share of them.
    """
    if "line_no" in lines.columns:
        out = salted_join(lines, info, ["run_id"], "line_no", "left")
    else:
        out = lines.join(info, "run_id", "left")
    return out.withColumn("encoding", F.coalesce("encoding", F.lit("utf-8")))


def decoded(lines: DataFrame, info: DataFrame, strip: bool = True, column: str = "line") -> DataFrame:
    """Decode ``raw`` with the run's encoding into ``column``, right-stripped unless ``strip`` is off."""
    out = with_run_info(lines, info)
    value = text.decode(F.col("raw"), F.col("encoding"))
    return out.withColumn(column, text.rstrip(value) if strip else value)


def stream_lines(log_lines: DataFrame, info: DataFrame) -> DataFrame:
    """De-duplicated, decoded, right-stripped streamed lines with run metadata."""
    return decoded(first_copies(log_lines), info)


# ---------------------------------------------------------------- whole files


def chosen_files(log_files: DataFrame) -> DataFrame:
    """One file per run: latest collected_at, then longest content, then bytewise greatest."""
    pick = F.max(F.struct("collected_at", F.length("content").alias("n"), "content", "file_path"))
    return log_files.groupBy("run_id").agg(pick.alias("_f")).select(
        "run_id", "_f.file_path", "_f.content", "_f.collected_at"
    )


def split_lines(files: DataFrame, info: DataFrame, strip: bool = True) -> DataFrame:
    """Split each file's content into decoded, right-stripped lines numbered from 0.

    LF only separates lines; a final LF starts no further line; empty content has no lines.
    Decoding the whole content first is equivalent to decoding line by line, because LF is a
    single valid byte in every supported encoding and never joins an invalid sequence.
    """
    out = with_run_info(files.where(F.length("content") > 0), info)
    body = F.regexp_replace(text.decode(F.col("content"), F.col("encoding")), "\\n\\z", "")
    return out.select(
        "run_id",
        "task_key",
        "keyword",
        F.posexplode(F.split(body, "\n", -1)).alias("line_no", "raw_line"),
    ).select(
        "run_id",
        "task_key",
        "keyword",
        F.col("line_no").cast("long"),
        (text.rstrip(F.col("raw_line")) if strip else F.col("raw_line")).alias("line"),
    )


def file_lines(log_files: DataFrame, info: DataFrame) -> DataFrame:
    """Lines of the chosen file of every run in ``log_files``."""
    return split_lines(chosen_files(log_files), info)


def run_lines(log_lines: DataFrame, log_files: DataFrame, info: DataFrame) -> DataFrame:
    """A run's lines: its chosen collected file when it has one, else its streamed lines."""
    from_files = file_lines(log_files, info)
    has_file = log_files.select("run_id").distinct()
    # de-duplicate first (shuffle on the line key), then the anti-join and the metadata join
    # share one shuffle on run_id and salt
    own = salted_join(first_copies(log_lines), has_file, ["run_id"], "line_no", "left_anti")
    streamed = decoded(own, info).select(
        "run_id", "task_key", "keyword", "line_no", "line"
    )
    return from_files.unionByName(streamed)


def lines_of(log_lines: DataFrame, log_files: DataFrame, info: DataFrame) -> DataFrame:
    """:func:`run_lines` of the runs in ``info`` alone; lines of other runs are dropped before anything else."""
    from_files = split_lines(chosen_files(log_files.join(info.select("run_id"), "run_id", "left_semi")), info)
    without_file = info.join(log_files.select("run_id"), "run_id", "left_anti")
    own = salted_join(log_lines, without_file.select("run_id"), ["run_id"], "line_no", "left_semi")
    streamed = stream_lines(own, without_file).select("run_id", "task_key", "keyword", "line_no", "line")
    return from_files.unionByName(streamed)


# ---------------------------------------------------------------- searches


def last_match(lines: DataFrame, keyword: str | Column) -> DataFrame:
    """Per run: the matching line with the greatest line_no, '' when none matches.

    ``max_by`` ignores rows whose ordering is null, so non-matching lines drop out inside
    the aggregate and runs without a match still get a row.
    """
    hit = text.contains_literal(F.col("line"), keyword)
    return lines.groupBy("run_id").agg(
        F.coalesce(F.max_by("line", F.when(hit, F.col("line_no"))), F.lit("")).alias("output")
    )


def last_match_per_task_keyword(lines: DataFrame) -> DataFrame:
    """Per run: last line containing the run's own ``keyword`` column; null when it is null."""
    hit = F.col("line").contains(F.col("keyword"))
    return lines.groupBy("run_id").agg(F.max_by("line", F.when(hit, F.col("line_no"))).alias("output"))


def last_match_by_task(
    task_runs: DataFrame, task_defs: DataFrame, log_lines: DataFrame, log_files: DataFrame
) -> DataFrame:
    """Every reported run with its task's keyword and its last line containing it."""
    info = run_info(task_runs, task_defs)
    found = last_match_per_task_keyword(run_lines(log_lines, log_files, info))
    return info.join(found, "run_id", "left").select(
        "run_id",
        "task_key",
        "keyword",
        F.when(F.col("keyword").isNotNull(), F.coalesce("output", F.lit(""))).alias("output"),
    )


def known_families(task_defs: DataFrame) -> bool:
    """True when every configured encoding is one of the JVM-decoded families.

    Reads the distinct encodings of the task configuration (a handful of values).
    """
    rows = task_defs.select(text.family(F.col("output_encoding")).alias("f")).distinct().collect()
    return all(r.f is not None for r in rows)


def _per_family(lines: DataFrame, keyword: str, aggs, *shared: Column) -> DataFrame:
    """Per run, ``aggs(line, hit, family)`` evaluated for each encoding family, and ``shared`` ones.

    Every line is decoded under each family JVM-side, so no line needs its run's encoding:
    the per-run aggregates (partial aggregation, one row per run per task) are computed
    before any join, and only they meet the run metadata.
    """
    cols = [*shared]
    for fam in text.FAMILIES:
        line = text.rstrip(text.decode_as(F.col("raw"), fam))
        cols.extend(aggs(line, text.contains_literal(line, keyword), fam))
    return lines.groupBy("run_id").agg(*cols)


def _pick(
    per_run: DataFrame, task_runs: DataFrame, task_defs: DataFrame, names: list[str], shared: tuple[str, ...] = ()
) -> DataFrame:
    """Choose each run's family columns by its task's encoding (utf-8 for unreported runs)."""
    defs = task_defs.select("task_key", text.family(F.col("output_encoding")).alias("_fam"))
    fams = run_tasks(task_runs).join(defs, "task_key", "left").select("run_id", "_fam")
    out = per_run.join(fams, "run_id", "left").withColumn("_fam", F.coalesce("_fam", F.lit("utf8")))

    def chosen(name):
        expr = F.col(f"{name}_utf8")
        for fam in ("latin1", "ascii"):
            expr = F.when(F.col("_fam") == fam, F.col(f"{name}_{fam}")).otherwise(expr)
        return expr.alias(name)

    return out.select("run_id", *shared, *[chosen(n) for n in names])


def may_match(raw: Column, test) -> Column:
    """A JVM-only superset of "``test(line)`` holds for the line under its run's encoding".

    Pure-ASCII bytes decode to the same text in every supported encoding, so they are
    tested directly; Latin-1 is decoded JVM-side; any other line (non-ASCII in UTF-8 or
    ASCII runs) is kept as a candidate for the exact test after the join.
    """
    as_text = raw.cast("string")
    ascii_only = F.is_valid_utf8(as_text) & (F.length(as_text) == F.octet_length(raw))
    latin1 = text.rstrip(F.decode(raw, "ISO-8859-1"))
    return ~ascii_only | test(text.rstrip(as_text)) | test(latin1)


def matching_lines(lines: DataFrame, info: DataFrame, test, known: bool = True) -> DataFrame:
    """Decoded, stripped lines for which ``test(line)`` holds.

    When every encoding is a known family, lines that fail the test under all families are
    dropped before the join with the run metadata, so only candidate lines take part in it.
    """
    if known:
        lines = lines.where(may_match(F.col("raw"), test))
    return decoded(lines, info).where(test(F.col("line")))


def last_match_lines(log_lines: DataFrame, task_runs: DataFrame, task_defs: DataFrame, keyword: str) -> DataFrame:
    """Per streamed run: last de-duplicated line containing ``keyword`` ('' when none)."""
    if not known_families(task_defs):
        return last_match(stream_lines(log_lines, run_info(task_runs, task_defs)), keyword)

    return with_chosen_encoding(last_match_candidates(first_copies(log_lines), keyword), task_runs, task_defs)


def last_match_candidates(lines: DataFrame, keyword: str) -> DataFrame:
    """Per run: its last line containing ``keyword`` under each encoding, before its own encoding is known."""

    def aggs(line, hit, fam):
        return [F.max_by(line, F.when(hit, F.col("line_no"))).alias(f"output_{fam}")]

    return _per_family(lines, keyword, aggs)


def with_chosen_encoding(candidates: DataFrame, task_runs: DataFrame, task_defs: DataFrame) -> DataFrame:
    """(run_id, output): of :func:`last_match_candidates`, the one by each run's encoding, '' when there is none."""
    return _pick(candidates, task_runs, task_defs, ["output"]).select("run_id", F.coalesce("output", F.lit("")).alias("output"))


def match_counts_lines(log_lines: DataFrame, task_runs: DataFrame, task_defs: DataFrame, keyword: str) -> DataFrame:
    """Per streamed run: lines, matching lines, first and last matching line_no."""
    if not known_families(task_defs):
        return match_counts(stream_lines(log_lines, run_info(task_runs, task_defs)), keyword)

    def aggs(line, hit, fam):
        no = F.when(hit, F.col("line_no"))
        return [
            F.count(no).alias(f"matches_{fam}"),
            F.min(no).alias(f"first_match_{fam}"),
            F.max(no).alias(f"last_match_{fam}"),
        ]

    per_run = _per_family(first_copies(log_lines), keyword, aggs, F.count(F.lit(1)).alias("lines"))
    return _pick(per_run, task_runs, task_defs, ["matches", "first_match", "last_match"], ("lines",))


def match_counts(lines: DataFrame, keyword: str) -> DataFrame:
    """Per run: lines, matching lines, first and last matching line_no."""
    hit = text.contains_literal(F.col("line"), keyword)
    match_no = F.when(hit, F.col("line_no"))
    return lines.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(match_no).alias("matches"),
        F.min(match_no).alias("first_match"),
        F.max(match_no).alias("last_match"),
    )


def tail(lines: DataFrame, n: int = 20, spread: int = 16) -> DataFrame:
    """The ``n`` lines with the greatest line_no of every run, numbered from the end.

    Two ranking passes keep a very large run from landing in one task: first the top ``n``
    per (run, hash bucket of line_no) over ``spread`` buckets, then the top ``n`` per run
    among at most ``n * spread`` survivors. The run's true top ``n`` survive the first pass
    because each of them is among the top ``n`` of its own bucket.
    """
    from pyspark.sql import Window

    # the explicit shuffle on (run, bucket) is what spreads a large run; input that arrives
    # partitioned by run alone would otherwise already satisfy the first window
    salted = lines.withColumn("_b", F.pmod(F.xxhash64("line_no"), F.lit(spread))).repartition("run_id", "_b")
    local = Window.partitionBy("run_id", "_b").orderBy(F.col("line_no").desc())
    survivors = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= n)
    final = Window.partitionBy("run_id").orderBy(F.col("line_no").desc())
    return (
        survivors.withColumn("_r", F.row_number().over(final))
        .where(F.col("_r") <= n)
        .select("run_id", "line_no", (F.col("_r") - 1).cast("int").alias("from_end"), "line")
    )


# ---------------------------------------------------------------- volumes and integrity


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, microseconds as fractions."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def invalid_bytes(log_lines: DataFrame, info: DataFrame) -> DataFrame:
    """Runs whose de-duplicated lines hold bytes invalid in their encoding."""
    lines = with_run_info(first_copies(log_lines), info)
    bad = text.bad_byte_count(F.col("raw"), F.col("encoding"))
    return (
        lines.withColumn("_bad", bad)
        .where(F.col("_bad") > 0)
        .groupBy("run_id")
        .agg(
            F.first("encoding").alias("encoding"),
            F.count(F.lit(1)).alias("bad_lines"),
            F.sum("_bad").alias("bad_bytes"),
        )
    )


def per_run_day(lines: DataFrame) -> DataFrame:
    """(run_id, day, lines, bytes): lines and bytes per run and UTC day of emission.

    Aggregating before any join keeps the large line table out of joins: partial
    aggregation reduces every run, however large, to one row per day in each task.
    """
    return lines.groupBy("run_id", utc_day(F.col("emitted_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.length("raw")).cast("long").alias("bytes")
    )


def by_task_day(run_days: DataFrame, task_runs: DataFrame) -> DataFrame:
    """Roll (run_id, day) rows up to (task_key, day); task_key is null for unreported runs."""
    return (
        run_days.join(run_tasks(task_runs), "run_id", "left")
        .groupBy("task_key", "day")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("bytes").alias("bytes"),
            F.count(F.lit(1)).alias("runs"),
        )
    )


def volume_daily(log_lines: DataFrame, task_runs: DataFrame) -> DataFrame:
    """Per task and UTC day of emission: lines, bytes and distinct runs (de-duplicated lines).

    (run_id, day) rows are distinct after the first aggregate, so counting them per
    (task_key, day) counts distinct runs exactly.
    """
    return by_task_day(per_run_day(first_copies(log_lines)), task_runs).select(
        "task_key", "day", "lines", "bytes", "runs"
    )


def late_lines(log_lines: DataFrame, max_delay_s: float = 3600) -> DataFrame:
    """De-duplicated lines stored more than ``max_delay_s`` seconds after they were written."""
    delay = seconds_between(F.col("emitted_at"), F.col("received_at"))
    return (
        first_copies(log_lines)
        .select(*LINE_KEY, "emitted_at", "received_at", delay.alias("delay_s"))
        .where(F.col("delay_s") > max_delay_s)
    )


def line_gaps(log_lines: DataFrame, span: int = 4096) -> DataFrame:
    """Runs with missing line numbers: count missing and the first gap.

    Lines are read once and grouped by run and range of ``span`` line numbers, so that a run
    holding a large share of all lines is spread over many tasks. Each range gives one row with
    the first gap inside it; gaps between ranges show in the number that the next range starts with.
    """
    from pyspark.sql import Window

    numbers = log_lines.groupBy("run_id", F.floor(F.col("line_no") / span).alias("range")).agg(
        F.sort_array(F.collect_set("line_no")).alias("numbers")
    )

    def expected(i: Column) -> Column:
        return F.col("numbers")[0] + i

    ranges = numbers.select(
        "run_id",
        "range",
        F.size("numbers").alias("size"),
        F.array_min("numbers").alias("low"),
        F.array_max("numbers").alias("high"),
        F.array_min(F.transform("numbers", lambda no, i: F.when(no != expected(i), expected(i)))).alias("inside"),
    )
    after = F.col("high") + 1
    following = F.lead("low").over(Window.partitionBy("run_id").orderBy("range"))
    gap = F.coalesce("inside", F.when(following.isNull() | (following != after), after))
    per_run = ranges.withColumn("gap", gap).groupBy("run_id").agg(
        F.sum("size").alias("present"),
        F.max("high").alias("max_line_no"),
        F.when(F.min("low") > 0, F.lit(0).cast("long")).otherwise(F.min("gap")).alias("first_missing"),
    )
    missing = F.col("max_line_no") + 1 - F.col("present")
    return per_run.where(missing > 0).select(
        "run_id", "present", "max_line_no", missing.alias("missing"), "first_missing"
    )


def orphans(task_runs: DataFrame, log_lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """Runs that appear in the logs but in no run report, with their row counts."""
    line_rows = log_lines.groupBy("run_id").agg(F.count(F.lit(1)).alias("line_rows"))
    file_rows = log_files.groupBy("run_id").agg(F.count(F.lit(1)).alias("file_rows"))
    reported = task_runs.select("run_id")
    return (
        line_rows.join(file_rows, "run_id", "full")
        .join(reported, "run_id", "left_anti")
        .select(
            "run_id",
            F.coalesce("line_rows", F.lit(0)).alias("line_rows"),
            F.coalesce("file_rows", F.lit(0)).alias("file_rows"),
        )
    )
