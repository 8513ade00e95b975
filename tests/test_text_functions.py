"""Text column functions against Python's own codecs, str.rstrip and ``in``."""

from __future__ import annotations

import sys

from hypothesis import given, settings
from hypothesis import strategies as st

from runledger.functions import text

ENCODINGS = ["utf-8", "latin-1", "ascii", "UTF-8", "no-such-codec"]
WHITESPACE = [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace()]


def _decode_ref(b: bytes, enc: str) -> str:
    try:
        return b.decode(enc, errors="backslashreplace")
    except LookupError:
        return b.decode("utf-8", errors="backslashreplace")


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.binary(max_size=40), st.sampled_from(ENCODINGS)), min_size=1, max_size=200))
def test_decode_equals_python(spark, rows):
    # made up for the test: random bytes, many of them invalid in their encoding
    extra = [(b"id=\xff", "utf-8"), (b"\xe2\x82", "utf-8"), (b"caf\xc3\xa9", "ascii"), (b"\xed\xa0\x80", "utf-8")]
    rows = rows + extra
    df = spark.createDataFrame([(bytearray(b), e) for b, e in rows], "raw binary, enc string")
    got = [r.t for r in df.select(text.decode(df.raw, df.enc).alias("t")).collect()]
    assert got == [_decode_ref(b, e) for b, e in rows]


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.text(alphabet=st.sampled_from(WHITESPACE + list("ab\r.*")), max_size=8),
            st.text(max_size=10),
            st.text(alphabet=st.sampled_from(WHITESPACE), max_size=6),
        ),
        min_size=1,
        max_size=200,
    )
)
def test_rstrip_equals_python(spark, parts):
    lines = [a + b + c for a, b, c in parts]
    df = spark.createDataFrame([(s,) for s in lines], "s string")
    got = [r.t for r in df.select(text.rstrip(df.s).alias("t")).collect()]
    assert got == [s.rstrip() for s in lines]


def test_literal_contains_has_no_pattern_or_case_semantics(spark):
    cases = [("abc", "a.c"), ("a.c", "a.c"), ("ID=1", "id="), ("ok", "ok "), ("x", ""), ("", ""), ("[x]", "[x]")]
    df = spark.createDataFrame(cases, "line string, kw string")
    got = [r.m for r in df.select(text.contains_literal(df.line, df.kw).alias("m")).collect()]
    assert got == [kw in line for line, kw in cases]


def test_error_signature_masks_ascii_digits_only(spark):
    lines = ["Error 42 at 3:14", "ERROR ٣ code", "no problem", "x" * 300 + " error"]
    df = spark.createDataFrame([(s,) for s in lines], "s string")
    rows = df.select(text.mentions_error(df.s).alias("m"), text.error_signature(df.s).alias("g")).collect()
    assert [r.m for r in rows] == [True, True, False, True]
    assert rows[0].g == "Error # at #:#" and rows[1].g == "ERROR ٣ code"
    assert len(rows[3].g) == 200
