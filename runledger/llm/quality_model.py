"""A text quality classifier learnt from trusted good texts and unlabelled text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm import fingerprints as fp

SAMPLE = 20_000  # trusted texts, and as many unlabelled ones, that a model is fitted on
_BINS = 16

# Kinds of bytes whose shares are measured; all others (mostly lower-case letters) are kind 0.
_KINDS = (range(65, 91), range(48, 58), b" \t\n\v\f\r", b"!?", b"|<>", b"#*$%&@^~=+_\\", b".,;:'\"()-")
_KIND_OF = np.zeros(256, np.int64)
for _kind, _bytes in enumerate(_KINDS, 1):
    _KIND_OF[list(_bytes)] = _kind


def _distinct(owner: np.ndarray, ids: np.ndarray, texts: int) -> np.ndarray:
    """How many different ids each text has."""
    _, first = np.unique(fp.joined(owner.astype(np.uint64), ids), return_index=True)
    return np.bincount(owner[first], minlength=texts)


def text_features(texts: pa.Array) -> np.ndarray:
    """Measures of each text: kinds of characters, length, word length, repeated words and phrases."""
    data, offsets = fp.text_bytes(texts)
    n = len(offsets) - 1
    sizes = np.diff(offsets)
    kinds = np.bincount(np.repeat(np.arange(n) * 8, sizes) + _KIND_OF[data], minlength=8 * n).reshape(n, 8)
    starts, ends, first_words = fp.word_bounds(data, offsets)
    words = np.diff(first_words)
    owner = np.repeat(np.arange(n), words)
    ids = fp.word_ids(fp.lower_ascii(data), starts, ends)
    phrases = fp.runs(ids, 3)
    whole = owner[: len(phrases)] == owner[len(owner) - len(phrases) :]
    phrase_owner = owner[: len(phrases)][whole]
    counts = np.bincount(phrase_owner, minlength=n)
    return np.column_stack(
        [
            kinds / np.maximum(sizes, 1)[:, None],
            np.log1p(words),
            (sizes - kinds[:, 3]) / np.maximum(words, 1),
            _distinct(owner, ids, n) / np.maximum(words, 1),
            _distinct(phrase_owner, phrases[whole], n) / np.maximum(counts, 1),
        ]
    )


@dataclass
class QualityModel:
    """An additive model: each feature's value falls into a bin, and the bins' weights add up."""

    edges: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def bins(self, features: np.ndarray) -> np.ndarray:
        own = [np.searchsorted(edges, column) for edges, column in zip(self.edges, features.T, strict=True)]
        return np.column_stack(own) + np.arange(len(self.edges)) * _BINS

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability that each text is good."""
        return 1 / (1 + np.exp(-np.clip(self.bias + self.weights[self.bins(features)].sum(axis=1), -30, 30)))


def fit_on_sample(trusted: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05) -> QualityModel:
    """Minimise the non-negative unbiased risk of positive-unlabelled learning with logistic loss.

    The risk is ``prior`` times the loss of calling trusted texts bad, plus the loss of calling
    unlabelled texts good, less the share of it that good texts among them must cause. That
    difference can't be negative for a true model; where it turns negative by overfitting, the
    step goes the other way.
    """
    every = np.concatenate([trusted, unlabelled])
    edges = np.quantile(every, np.arange(1, _BINS) / _BINS, axis=0).T
    model = QualityModel(edges, np.zeros(edges.shape[0] * _BINS), float(np.log(prior / (1 - prior))), prior)
    good, rest = model.bins(trusted), model.bins(unlabelled)
    size = len(model.weights)
    moment, scale = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-(model.bias + model.weights[good].sum(axis=1))))
        q = 1 / (1 + np.exp(-(model.bias + model.weights[rest].sum(axis=1))))
        as_bad = -np.log1p(-np.minimum(q, 1 - 1e-9)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-9)).mean()
        on_good, on_rest = -prior * p / len(p), q / len(q)
        if as_bad < 0:
            on_good, on_rest = -on_good, -on_rest
        else:
            on_good = on_good - prior * (1 - p) / len(p)
        slope = np.bincount(good.ravel(), np.repeat(on_good, good.shape[1]), size)
        slope += np.bincount(rest.ravel(), np.repeat(on_rest, rest.shape[1]), size) + 1e-4 * model.weights
        slope = np.append(slope, on_good.sum() + on_rest.sum())
        moment, scale = 0.9 * moment + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        move = rate * (moment / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
        model.weights -= move[:-1]
        model.bias -= float(move[-1])
    return model


def _sampled_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in fp.sliced(batches):
        features = text_features(batch.column("text")).tolist()
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("trusted"), pa.array(features, pa.list_(pa.float64()))],
            names=["doc_id", "trusted", "features"],
        )


def fit_quality_model(docs: DataFrame, labels: DataFrame, text_col: str = "text", sample: int = SAMPLE) -> QualityModel:
    """Fit a model on at most ``sample`` texts labelled good and ``sample`` texts taken as unlabelled.

    ``labels`` has doc_id and quality (1: good, 0: bad). Only the good ones serve as examples; the
    class prior is the share of good ones among all labels. Both samples are the documents with
    the smallest hashed ids, so a fit can be repeated. Without any good text to learn from, the
    model gives every text the prior (0.5 without labels).
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
    prior = known.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    prior = min(max(0.5 if prior is None else prior, 0.01), 0.99)
    ids = docs.select("doc_id").where("doc_id IS NOT NULL").distinct()
    good = known.where("quality = 1").select("doc_id").distinct().join(ids, "doc_id", "semi")
    chosen = [
        rows.orderBy(F.xxhash64("doc_id", F.lit(i))).limit(sample).withColumn("trusted", F.lit(i == 0))
        for i, rows in enumerate((good, ids))
    ]
    rows = (
        docs.select("doc_id", F.col(text_col).alias("text"))
        .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")  # at most twice ``sample`` ids
        .mapInArrow(_sampled_features, "doc_id long, trusted boolean, features array<double>")
        .collect()
    )
    rows.sort(key=lambda r: (r.trusted, r.doc_id))
    trusted, unlabelled = (np.array([r.features for r in rows if r.trusted == t]) for t in (True, False))
    if not len(trusted):
        columns = text_features(pa.array([""])).shape[1]
        return QualityModel(np.zeros((columns, _BINS - 1)), np.zeros(columns * _BINS), float(np.log(prior / (1 - prior))), prior)
    return fit_on_sample(trusted, unlabelled, prior)


def _scored(batches: Iterable[pa.RecordBatch], model: QualityModel, text_col: str | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        document = batch.column("document")
        texts = pa.RecordBatch.from_arrays([batch.column("text") if text_col is None else document.field(text_col)], ["text"])
        scores = [model.score(text_features(part.column("text"))) for part in fp.sliced([texts])]
        yield pa.RecordBatch.from_arrays([document, pa.array(np.concatenate([*scores, np.zeros(0)]))], names=["document", "score"])


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Each document's columns named in ``keep`` (doc_id), as the struct ``document``, and its score.

    Scores go from 0 (bad) to 1 (good text). Only the text decides; null texts score as empty ones.
    """
    keep = keep or ["doc_id"]
    inside = text_col if keep.count(text_col) == 1 else None  # a text that is kept is sent once
    rows = docs.select(F.struct(*keep).alias("document"), *([] if inside else [F.col(text_col).alias("text")]))
    return rows.mapInArrow(partial(_scored, model=model, text_col=inside), rows.select("document").schema.add("score", "double"))
