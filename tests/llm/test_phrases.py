"""Phrases against a plain count of everything."""

import random
import re
from collections import Counter

import pytest

from runledger.llm import phrases, tallies

SCHEMA = "text string, lang string, id long"


def plain(rows, least, covered, top):
    f, n = Counter(), Counter()
    for text, lang, _ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, 5):
                for i in range(len(words) - k + 1):
                    f[lang, *words[i : i + k]] += 1
    often = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    held = Counter()
    for p, a in often.items():
        for i in range(1, len(p)):
            for j in range(i + 2, len(p) + 1):
                if j - i < len(p) - 1:
                    held[p[0], *p[i:j]] = max(held[p[0], *p[i:j]], a)
    out = []
    for p, a in often.items():
        if 100 * held[p] < covered * a:
            cuts = []
            for k in range(2, len(p)):
                l, r = f[p[:k]], f[p[0], *p[k:]]
                cuts.append((2_000_000 * a // (l + r), k, l, r))
            score, _, l, r = min(cuts)
            out.append((p[0], -score, -a, " ".join(p[1:]).encode(), l, r))
    result, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(out):
        rank[lang] += 1
        if rank[lang] <= top:
            result.append((lang, rank[lang], phrase.decode(), -a, l, r, n[lang], -score))
    return result


def texts(seed):
    rng = random.Random(seed)
    words = ["New", "york", "é", "日本", "the", "of", "x y", "a", "b", "City", "-"]
    rows = [(None, "en", 1), ("", None, 2), (" \t,\n", "en", 3), ("New york City. " * 200, None, 4)]
    for i in range(300):
        body = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", "\r\n", "."]) for _ in range(rng.randrange(60)))
        rows.append((body + rng.choice(["", "Once upon a time", "once upon a TIME there"]), rng.choice(["en", "en", "fr", None, "und"]), i))
    return rows + rows[-3:]


@pytest.mark.parametrize(("top", "share"), [(2000, 8), (7, 8), (2000, 10**9)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, top, share):
    """Also when the sample is empty, so that every longer phrase is found by further passes."""
    monkeypatch.setattr(tallies, "PART_BYTES", 3000)
    monkeypatch.setattr(phrases.count_phrases, "__defaults__", (share,))
    rows = texts(top)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = [tuple(r) for r in phrases.mine_phrases(docs, least=12, top=top).collect()]
    assert sorted(got) == sorted(plain(rows, 12, 80, top)) and len(got) > 10


def test_no_rows_and_long_texts(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [("one two, " * 200_000 + "w" * 1_500_000, "en", 1)]
    got = phrases.mine_phrases(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in got] == [("en", 1, "one two", 200_000, 200_000, 200_000, 400_001, 1_000_000)]
