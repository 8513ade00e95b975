"""Cleaning by rules: judge each line, drop failing ones, reject documents that lose too much."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACES = " \t\n\v\f\r"
_SYMBOLS = "[#*$%&|<>]"

# Phrases of page furniture, as found in lines of menus, notices and consent banners.
BOILERPLATE = (
    "all rights reserved",
    "accept cookies",
    "cookie policy",
    "enable javascript",
    "log in",
    "lorem ipsum",
    "privacy policy",
    "sign up",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
)
_ANY_PHRASE = "|".join(BOILERPLATE)
_WHOLE_PHRASES = rf"(?<![\p{{L}}\p{{M}}\p{{N}}])(?:{_ANY_PHRASE})(?![\p{{L}}\p{{M}}\p{{N}}])"


def line_passes(line: Column) -> Column:
    """Whether a line reads like prose.

    Punctuation: a symbol for every tenth character at most, and no more than one word in four
    that shouts (ends in two or more exclamation or question marks). Navigation: fewer than
    three separators between short items. Boilerplate: fewer than one word in four belongs to
    phrases of :data:`BOILERPLATE`, so that prose may mention them.
    """
    words = F.regexp_count(line, F.lit(r"\S+"))
    phrases = F.array_join(F.regexp_extract_all(F.lower(line), F.lit(_WHOLE_PHRASES), F.lit(0)), " ")
    shouts = F.regexp_count(line, F.lit(r"[!?]{2,}"))
    separators = F.regexp_count(line, F.lit(r"\s[|>»·]\s"))
    return (
        (F.regexp_count(line, F.lit(_SYMBOLS)) * 10 <= F.length(line))
        & (shouts * 4 <= words)
        & (separators < 3)
        & ~(F.lower(line).rlike(_ANY_PHRASE) & (F.regexp_count(phrases, F.lit(r"\S+")) * 4 >= words))
    )


def _solid_chars(text: Column) -> Column:
    return F.length(F.translate(text, _SPACES, ""))


def _same_window(window: Column, at: Column) -> Column:
    return F.coalesce(F.get("windows", at)["window"] == window["window"], F.lit(False))


def apply_quality_rules(
    docs: DataFrame, text_col: str = "text", min_words: int = 50, max_repeated: float = 0.5, min_kept: float = 0.7
) -> DataFrame:
    """Measure each text, clean it line by line and decide whether to keep the document.

    Returns doc_id; n_words; word_chars (characters in words); n_symbols; n_dup_lines (lines with
    a word that equal an earlier line); n_repeat_words (words inside three-word windows found
    twice or more in the text); base_failed (fewer than ``min_words`` words, or more than
    ``max_repeated`` of them repeat); clean_text (lines that pass :func:`line_passes`, blank
    lines included); kept (not base_failed, and the clean text has at least ``min_kept`` of the
    characters that aren't white space).

    Everything is computed within a row by built-in functions, without a shuffle. Null and empty
    texts have no words and fail. Repeated rows are judged alike; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.split(F.btrim(text, F.lit(_SPACES)), r"[ \t-\r]+")
    measured = docs.select(
        "doc_id",
        text.alias("text"),
        F.when(F.length(F.btrim(text, F.lit(_SPACES))) > 0, words).otherwise(F.array().cast("array<string>")).alias("words"),
        F.split(text, "\n", -1).alias("lines"),
    )
    windows = F.when(
        F.size("words") >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size("words") - 3),
            lambda i: F.struct(
                F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("window"), i.alias("at")
            ),
        ),
    )
    filled = F.filter("lines", lambda line: line.rlike(r"[^ \t-\r]"))
    measured = measured.select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.sort_array(windows).alias("windows"),
        filled.alias("filled"),
        F.array_join(F.filter("lines", lambda line: ~line.rlike(r"[^ \t-\r]") | line_passes(line)), "\n").alias("clean_text"),
    )
    repeats = F.filter("windows", lambda x, i: _same_window(x, i - 1) | _same_window(x, i + 1))
    starts = F.sort_array(F.transform(repeats, lambda x: x["at"]))
    in_windows = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("total"), F.lit(-3).alias("last")),
        lambda seen, at: F.struct((seen["total"] + F.least(F.lit(3), at - seen["last"])).alias("total"), at.alias("last")),
        lambda seen: seen["total"],
    )
    return (
        measured.select(
            "doc_id",
            "n_words",
            _solid_chars(F.col("text")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit(_SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size("filled") - F.size(F.array_distinct("filled"))).cast("long").alias("n_dup_lines"),
            F.coalesce(in_windows, F.lit(0)).cast("long").alias("n_repeat_words"),
            "clean_text",
        )
        .withColumn("base_failed", (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (_solid_chars(F.col("clean_text")) >= min_kept * F.col("word_chars")))
    )
