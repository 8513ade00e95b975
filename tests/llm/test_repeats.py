"""Repeated passages and substrings against a plain search over all windows."""

import hashlib
import random
import re

import pytest
from tests.llm.samples import SCHEMA, documents

from runledger.llm import substrings
from runledger.llm.passages import remove_repeated_passages
from runledger.llm.substrings import remove_repeated_substrings


def plain_removal(texts: dict[int, list], window: int) -> dict[int, list[bool]]:
    seen, gone = set(), {}
    for doc_id in sorted(texts):
        units = texts[doc_id]
        gone[doc_id] = [False] * len(units)
        for i in range(len(units) - window + 1):
            key = tuple(units[i : i + window])
            if key in seen:
                gone[doc_id][i : i + window] = [True] * window
            seen.add(key)
    return gone


@pytest.mark.parametrize("cells", [1 << 10, 1 << 20])
def test_passages(spark, cells):
    rows = documents()
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t, _ in rows}
    gone = plain_removal(words, 20)
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), cells=cells).collect()
    assert len(got) == len(rows)
    for r in got:
        kept = " ".join(w for w, g in zip(words[r.doc_id], gone[r.doc_id]) if not g)
        assert (r.n_words, r.n_removed, r.kept_text) == (len(words[r.doc_id]), sum(gone[r.doc_id]), kept)
        assert r.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


@pytest.mark.parametrize("hot", [2, 50_000])
def test_substrings(spark, hot):
    rows = documents()
    data = {i: list((t or "").encode()) for i, t, _ in rows}
    gone = plain_removal(data, 100)
    got = remove_repeated_substrings(spark.createDataFrame(rows, SCHEMA), hot=hot).collect()
    assert len(got) == len(rows)
    for r in got:
        kept = bytes(b for b, g in zip(data[r.doc_id], gone[r.doc_id]) if not g)
        runs = len(re.findall("1+", "".join("01"[g] for g in gone[r.doc_id])))
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(data[r.doc_id]), sum(gone[r.doc_id]), runs)
        assert r.kept == kept and r.kept_sha256 == hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("hot", [2, 50_000])
def test_text_of_copies_is_not_sent(spark, monkeypatch, hot):
    """One fingerprint tells a copy, so its text takes no room in shuffles."""
    sent, later_windows = [], substrings.later_windows

    def counted(candidates, *rest):
        sent.append(candidates.count())
        return later_windows(candidates, *rest)

    monkeypatch.setattr(substrings, "later_windows", counted)
    text = "".join(random.Random(5).choices("abcdefghij ", k=600))  # made up for the test
    rows = [(i, text, "s") for i in range(12)]
    got = remove_repeated_substrings(spark.createDataFrame(rows, SCHEMA), hot=hot).collect()
    assert {r.doc_id: r.n_removed for r in got} == {i: 600 if i else 0 for i in range(12)}
    assert sent == [0]


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_substrings])
def test_no_rows_and_no_id(spark, remove):
    assert remove(spark.createDataFrame([], SCHEMA)).collect() == []
    text = "same words " * 60
    got = remove(spark.createDataFrame([(None, text, "s"), (5, text[:90], "s"), (None, None, None)], SCHEMA)).collect()
    assert sorted(r.n_removed for r in got) == [0, 0, 0]
