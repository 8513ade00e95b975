"""Column functions for log text: decoding, right-stripping, literal matching, signatures.

Everything here stays JVM-side except the decoding of the rare lines that are not valid in
their encoding: those go, in Arrow batches, through Python's own codecs so that every bad
byte becomes the four characters ``\\xNN`` exactly as ``bytes.decode(errors="backslashreplace")``
writes it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters removed from the end of a line: those with the Unicode White_Space property
# (tab to CR, space, NEL, no-break space, ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space, ideographic space)
# and the information separators U+001C to U+001F. This is the set Python's str.isspace()
# accepts, so stripping equals str.rstrip().
TRAILING_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Spellings of the encodings that are decoded JVM-side.
UTF8_NAMES = ("utf-8", "utf8", "utf_8")
LATIN1_NAMES = ("latin-1", "latin1", "latin_1", "iso-8859-1", "iso8859-1", "iso_8859_1")
ASCII_NAMES = ("ascii", "us-ascii")


def rstrip(line: Column) -> Column:
    """Remove trailing whitespace (see TRAILING_WHITESPACE); keep leading and inner whitespace."""
    return F.rtrim(line, F.lit(TRAILING_WHITESPACE))


def contains_literal(line: Column, keyword: Column | str) -> Column:
    """Literal, case-sensitive substring test; an empty keyword matches every line."""
    kw = F.lit(keyword) if isinstance(keyword, str) else keyword
    return line.contains(kw)


def _python_decode(raw: pd.Series, encoding: pd.Series) -> pd.Series:
    out = []
    for b, enc in zip(raw, encoding):
        if b is None:
            out.append(None)
            continue
        try:
            out.append(bytes(b).decode(enc or "utf-8", errors="backslashreplace"))
        except LookupError:
            out.append(bytes(b).decode("utf-8", errors="backslashreplace"))
    return pd.Series(out, dtype=object)


_decode_udf = F.pandas_udf(_python_decode, T.StringType())


def _python_bad_bytes(raw: pd.Series, encoding: pd.Series) -> pd.Series:
    out = []
    for b, enc in zip(raw, encoding):
        if b is None:
            out.append(None)
            continue
        try:
            text = bytes(b).decode(enc or "utf-8", errors="surrogateescape")
        except LookupError:
            text = bytes(b).decode("utf-8", errors="surrogateescape")
        # surrogateescape maps each undecodable byte to one lone surrogate U+DC80..U+DCFF
        out.append(sum(1 for ch in text if "\udc80" <= ch <= "\udcff"))
    return pd.Series(out, dtype="Int64")


_bad_bytes_udf = F.pandas_udf(_python_bad_bytes, T.LongType())


def _normalised(encoding: Column) -> Column:
    return F.lower(F.trim(F.coalesce(encoding, F.lit("utf-8"))))


def _fast_decode(raw: Column, encoding: Column) -> Column:
    """Decoded text for the rows that need no byte escapes, else null."""
    enc = _normalised(encoding)
    as_text = raw.cast("string")
    valid = F.is_valid_utf8(as_text)
    return (
        F.when(enc.isin(*UTF8_NAMES) & valid, as_text)
        .when(enc.isin(*LATIN1_NAMES), F.decode(raw, "ISO-8859-1"))
        .when(enc.isin(*ASCII_NAMES) & valid & (F.length(as_text) == F.octet_length(raw)), as_text)
    )


def decode(raw: Column, encoding: Column) -> Column:
    """Decode bytes with a per-row encoding name; undecodable bytes become ``\\xNN``.

    Valid UTF-8, Latin-1 and pure-ASCII rows are decoded by Spark. Only the remaining rows
    reach the Arrow-batched Python decoder; the others pass it a null.
    """
    fast = _fast_decode(raw, encoding)
    slow = raw.isNotNull() & fast.isNull()
    return F.coalesce(fast, _decode_udf(F.when(slow, raw), F.when(slow, _normalised(encoding))))


def bad_byte_count(raw: Column, encoding: Column) -> Column:
    """Number of bytes that are not part of a validly encoded character (0 for clean rows)."""
    fast = _fast_decode(raw, encoding)
    slow = raw.isNotNull() & fast.isNull()
    return F.when(raw.isNull(), None).when(fast.isNotNull(), F.lit(0).cast("long")).otherwise(
        _bad_bytes_udf(F.when(slow, raw), F.when(slow, _normalised(encoding)))
    )


FAMILIES = ("utf8", "latin1", "ascii")


def family(encoding: Column) -> Column:
    """'utf8', 'latin1' or 'ascii' for the encodings decoded JVM-side, else null."""
    enc = _normalised(encoding)
    return (
        F.when(enc.isin(*UTF8_NAMES), "utf8")
        .when(enc.isin(*LATIN1_NAMES), "latin1")
        .when(enc.isin(*ASCII_NAMES), "ascii")
    )


def decode_as(raw: Column, fam: str) -> Column:
    """``raw`` decoded as if its encoding were the given family (see :func:`decode`)."""
    name = {"utf8": "utf-8", "latin1": "latin-1", "ascii": "ascii"}[fam]
    return decode(raw, F.lit(name))


def error_signature(line: Column, width: int = 200) -> Column:
    """Line shape: every maximal run of ASCII digits becomes '#', then the first ``width`` chars."""
    return F.substring(F.regexp_replace(line, "[0-9]+", "#"), 1, width)


def mentions_error(line: Column) -> Column:
    """True when the line contains 'error' with ASCII letters compared case-insensitively."""
    return F.translate(line, "ERO", "ero").contains("error")
