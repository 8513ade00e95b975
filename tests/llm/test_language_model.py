"""The language model against plain counts, against single-word probabilities, and as a distribution."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tests.llm.samples import SCHEMA, documents

from runledger.llm import language_model, tallies
from runledger.llm.queries import text_probabilities

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text: str | None) -> list[str | None]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")] + [None]


@pytest.mark.parametrize("small", [False, True])
def test_scores_of_single_words_equal_plain_counts(spark, monkeypatch, small):
    if small:  # so that texts are cut into blocks and words are looked up in several parts
        monkeypatch.setattr(language_model, "_COMMON", 20)
        monkeypatch.setattr(tallies, "PART_BYTES", 2000)
    rows = documents() + [(None, "null ID", None), (70, "long " * 300_000 + "x" * 3_000_000 + " end", "s")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("source", "score")
    model = language_model.fit_language_model(docs.where("doc_id % 7 != 2"), classes=5)
    counts = Counter(t for i, text, _ in rows if i is not None and i % 7 != 2 for t in tokens(text))
    total, different = sum(counts.values()), len(counts)
    assert (model.tokens, model.words) == (total, different)
    got = sorted(language_model.score_texts(docs, model).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    assert len(got) == len(rows)
    for row, (i, text, _) in zip(got, sorted(rows, key=lambda r: (r[0] is None, r[0])), strict=True):
        own = tokens(text)
        base = sum(math.log10((counts[t] + 1) / (total + different + 1)) for t in own)
        assert (row.doc_id, row.n_tokens, row.n_known) == (i, len(own), sum(t in counts for t in own))
        assert row.base_score == pytest.approx(base) and row.train_tokens == total


def test_probabilities_after_a_class_sum_to_one(spark):
    rows = documents(count=90)
    model = language_model.fit_language_model(spark.createDataFrame(rows, SCHEMA), classes=6, clustered=5)
    counts = Counter(t for _, text, _ in rows for t in tokens(text))
    words = [t or "" for t in counts]
    weight = np.ones(6)  # one unseen word in each class
    for _, symbols, _, first, text, _ in language_model._symbol_runs(model.clustered, pa.array(words)):
        for i, begin in enumerate(first[:-1]):
            weight[model.classes[symbols[begin]]] += counts[words[text + i] or None] + 1
    assert 10**model.steps @ weight == pytest.approx(np.ones(6))


def test_exchange_separates_what_follows_what():
    rng = np.random.default_rng(1)
    pairs = np.zeros((40, 40))
    for _ in range(4000):  # even words follow odd ones
        a, b = rng.integers(0, 20, 2) * 2
        pairs[a, b + 1] += 1
        pairs[b + 1, a] += 1
    chosen = language_model.exchange(pairs, 2, 10)
    assert len(set(chosen[::2])) == 1 and set(chosen[1::2]) == {1 - chosen[0]}


def test_blocks_hold_all_bytes_once():
    texts = ["ab " * 700_000, None, "", "x" * 2_500_000, "a b", "c" * 1_100_000 + " d"]
    stops = language_model._SPACES
    whole = ["" for _ in texts]
    for data, offsets, first, ends in tallies.blocks(pa.array(texts), stops):
        for i in range(len(offsets) - 1):
            whole[first + i] += bytes(data[offsets[i] : offsets[i + 1]]).decode()
        assert ends or stops[data[-1]]
    assert whole == [t or "" for t in texts]


def test_model_beats_single_words_on_unseen_documents(spark, sf01):
    rows = text_probabilities(spark, sf01).where("held_out").selectExpr("sum(score - base_score) / sum(n_tokens) AS gain").first()
    assert rows.gain > 0.2


def test_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    model = language_model.fit_language_model(docs)
    assert language_model.score_texts(docs, model).count() == 0
    assert language_model.score_texts(spark.createDataFrame([(1, "a", "")], SCHEMA), model).first().n_known == 0
