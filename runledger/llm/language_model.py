"""A class-based bigram language model: words share the word classes that an exchange clustering finds.

The probability of a word is that of its class after the class before it, times that of the word within
its class. Both are smoothed so that a class never seen after another falls back to the share of its
words, and words never seen count as one more word of their class.

Every word occurrence of the training texts counts. The most frequent words are clustered one by one, all
others by how they end, so that unseen words have a class too. The vocabulary grows with the corpus and
stays in parts; tasks hold only words that make up a fixed share of all tokens, of which there can't be
more than a fixed number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm.fingerprints import lower_ascii, mixed, word_bounds, word_ids
from runledger.llm.stored import stored
from runledger.llm.tallies import blocks, dealt, flat, gathered, parts_for, summed

ENDINGS = 1000  # groups of words with the same last bytes
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_END = np.int64(-1)  # the token that ends every text
_COMMON = 500_000  # words with a greater share of all tokens than one in so many are known to every task
_WORDS = "part int, ids array<long>, counts array<long>, endings array<int>"
_PAIRS = "part int, pairs array<long>, counts array<long>"
_ASKED = "part int, block long, doc_ids array<long>, text_keys array<long>, sizes array<int>, ids array<long>"
_ANSWERED = "block long, doc_ids array<long>, text_keys array<long>, n_known array<long>, log_counts array<double>"
_SUMS = "doc_id long, text_key long, copies long, n_tokens long, n_known long, log_counts double, log_classes double"


@dataclass
class LanguageModel:
    """What scoring needs. ``vocabulary`` is a stored table; all else has a bounded size."""

    vocabulary: DataFrame
    parts: int
    tokens: int  # in training texts
    words: int  # different ones among them
    common: tuple[np.ndarray, np.ndarray]  # ids and counts of the words that every task knows
    clustered: np.ndarray  # ids of the words with a class of their own choice
    classes: np.ndarray  # of these words, then of the endings
    steps: np.ndarray  # log10 of a class after another and of a word with no count in it


def _tokens(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int, bool]]:
    """Per block: ids and endings of all tokens, each text's first token, the first text, and whether the last one ends."""
    for data, offsets, text, ends in blocks(column, _SPACES):
        data = lower_ascii(data)
        begins, stops, first = word_bounds(data, offsets)
        ids = word_ids(data, begins, stops).view(np.int64)
        last = np.zeros(len(ids), dtype=np.uint64)
        for back in (1, 2, 3):
            there = stops - back >= begins
            last += np.where(there, data[np.maximum(stops - back, 0)], 0).astype(np.uint64) << np.uint64(8 * back)
        endings = (mixed(last) % np.uint64(ENDINGS)).astype(np.int32)
        closed = first[1:] if ends else first[1:-1]
        first = first + np.minimum(np.arange(len(first)), len(closed))
        yield np.insert(ids, closed, _END), np.insert(endings, closed, 0), first, text, ends


def _word_counts(parts: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = (summed(ids, np.ones(len(ids), np.int64), endings) for batch in batches for ids, endings, *_ in _tokens(batch["text"]))
    for ids, counts, endings in gathered(found):
        for part, columns in dealt(parts, ids, ids, counts, endings):
            yield pa.RecordBatch.from_arrays([pa.array(part), *columns], ["part", "ids", "counts", "endings"])


def _added_words(table: pa.Table) -> pa.Table:
    ids, counts, endings = summed(*(flat(table[name]) for name in ("ids", "counts", "endings")))
    return pa.table({"part": table["part"][:1], "ids": [ids], "counts": [counts], "endings": [endings]})


def _symbols(clustered: np.ndarray, ids: np.ndarray, endings: np.ndarray) -> np.ndarray:
    """The index of each token's word if it is clustered, else that of its ending."""
    at = np.minimum(np.searchsorted(clustered, ids), len(clustered) - 1)
    return np.where(clustered[at] == ids, at, len(clustered) + endings)


def _symbol_runs(clustered: np.ndarray, column: pa.Array) -> Iterator[tuple]:
    """:func:`_tokens` with each token's symbol and the one before it; texts follow on an end."""
    before = _symbols(clustered, np.array([_END]), np.zeros(1, np.int32))
    for ids, endings, first, text, ends in _tokens(column):
        symbols = _symbols(clustered, ids, endings)
        earlier = np.concatenate([before, symbols])
        before = earlier[-1:]
        yield ids, symbols, earlier[:-1], first, text, ends


def _pair_counts(clustered: np.ndarray, parts: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size = len(clustered) + ENDINGS
    found = (
        summed(earlier * size + symbols, np.ones(len(symbols), np.int64))
        for batch in batches
        for _, symbols, earlier, *_ in _symbol_runs(clustered, batch["text"])
    )
    for pairs, counts in gathered(found):
        for part, columns in dealt(parts, pairs, pairs, counts):
            yield pa.RecordBatch.from_arrays([pa.array(part), *columns], ["part", "pairs", "counts"])


def _added_pairs(table: pa.Table) -> pa.Table:
    pairs, counts = summed(flat(table["pairs"]), flat(table["counts"]))
    return pa.table({"part": table["part"][:1], "pairs": [pairs], "counts": [counts]})


def _entropy(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(pairs: np.ndarray, classes: int, rounds: int) -> np.ndarray:
    """Assign words to classes so that the classes of neighbours tell most about each other.

    ``pairs`` counts how often each word follows each other one. Words start in turn by frequency; then
    each moves to the class that raises the likelihood of all pairs most, until few still move.
    """
    order = np.argsort(-pairs.sum(1), kind="stable")
    chosen = np.empty(len(pairs), dtype=np.int64)
    chosen[order] = np.arange(len(pairs)) % classes
    grouped = np.zeros((classes, len(pairs)))
    np.add.at(grouped, chosen, pairs)
    table = np.zeros((classes, classes))
    np.add.at(table.T, chosen, grouped.T)
    lefts, rights = table.sum(1), table.sum(0)
    inside = np.arange(classes)
    followers = np.ascontiguousarray(pairs.T)
    for _ in range(rounds):
        moved = 0
        for word in order:
            old, itself = chosen[word], pairs[word, word]
            after = np.bincount(chosen, pairs[word], classes)
            before = np.bincount(chosen, followers[word], classes)
            left, right = after.sum(), before.sum()
            after[old] -= itself
            before[old] -= itself
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= itself
            lefts[old] -= left
            rights[old] -= right
            now = _entropy(table)
            own = table[inside, inside]
            gain = (_entropy(table + after) - now).sum(1) + (_entropy(table + before[:, None]) - now).sum(0)
            gain += _entropy(own + after + before + itself) - _entropy(own + after) - _entropy(own + before) + _entropy(own)
            gain -= _entropy(lefts + left) - _entropy(lefts) + _entropy(rights + right) - _entropy(rights)
            new = int(np.argmax(gain))
            table[new] += after
            table[:, new] += before
            table[new, new] += itself
            lefts[new] += left
            rights[new] += right
            chosen[word] = new
            moved += new != old
        if moved * 200 < len(pairs):
            break
    return chosen


def fit_language_model(docs: DataFrame, classes: int = 50, clustered: int = 2000, rounds: int = 10, pull: float = 20.0) -> LanguageModel:
    """Learn from every token of the column ``text`` (null: no word, only the end of a text).

    The ``clustered`` most frequent words choose among ``classes`` classes in up to ``rounds`` rounds. After
    each class, the overall shares of classes weigh as much as ``pull`` tokens. Repeated rows count each time.
    """
    texts = docs.select("text")
    parts = parts_for(texts)
    counted = texts.mapInArrow(partial(_word_counts, parts), _WORDS)
    vocabulary = stored(counted.groupBy("part").applyInArrow(_added_words, _WORDS), "vocabulary")
    words = vocabulary.select(F.explode(F.arrays_zip("ids", "counts", "endings")).alias("w")).select("w.ids", "w.counts", "w.endings")
    shares = np.zeros((ENDINGS, 3), dtype=np.int64)  # tokens and words with each ending
    for row in words.groupBy("endings").agg(F.sum("counts"), F.count("*")).collect():
        shares[row[0]] = [*row[1:], 0]
    tokens, different = int(shares[:, 0].sum()), int(shares[:, 1].sum())
    common = words.where(F.col("counts") * _COMMON >= tokens).toPandas().sort_values("ids")
    top = words.orderBy(F.desc("counts"), "ids").limit(clustered).toPandas()
    top = top[top.ids != _END].iloc[: clustered - 1]
    known = np.sort(np.append(top.ids.to_numpy(np.int64), _END))

    size = len(known) + ENDINGS
    pairs = np.zeros(size * size)
    found = texts.mapInArrow(partial(_pair_counts, known, parts), _PAIRS)
    added = found.groupBy("part").applyInArrow(_added_pairs, _PAIRS).toArrow()
    pairs[flat(added["pairs"])] = flat(added["counts"])
    pairs = pairs.reshape(size, size)
    chosen = exchange(pairs, classes, rounds)

    grouped = np.zeros((classes, size))
    np.add.at(grouped, chosen, pairs)
    table = np.zeros((classes, classes))
    np.add.at(table.T, chosen, grouped.T)
    # words in each class: the clustered ones, and the others by their ending
    np.subtract.at(shares[:, 1], top.endings.to_numpy(np.int64), 1)
    if tokens:
        shares[0, 1] -= 1  # the end of a text
    held = np.bincount(chosen, np.concatenate([np.full(len(known), int(tokens > 0)), shares[:, 1]]), classes)
    weight = table.sum(0) + held + 1
    after = (table + pull * weight / weight.sum()) / (table.sum(1, keepdims=True) + pull)
    return LanguageModel(
        vocabulary, parts, tokens, different, (common.ids.to_numpy(np.int64), common.counts.to_numpy(np.int64)), known, chosen, np.log10(after / weight)
    )


def _sums_known(model: dict, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: its tokens, their classes, and the counts of common words."""
    ids_known, counts_known = model["common"]
    logs = np.log10(counts_known + 1.0)
    classes, steps = model["classes"], model["steps"]
    for batch in batches:
        total = np.zeros((5, batch.num_rows))
        for ids, symbols, earlier, first, text, ends in _symbol_runs(model["clustered"], batch["text"]):
            rows = np.repeat(np.arange(text, text + len(first) - 1), np.diff(first))
            at, is_known = _found(ids_known, ids)
            values = (np.ones(len(ids)), is_known, np.where(is_known, logs[at], 0) if len(logs) else np.zeros(len(ids)), steps[classes[earlier], classes[symbols]])
            for line, value in enumerate(values):
                total[line, text : text + len(first) - 1] += np.bincount(rows - text, value, len(first) - 1)
        n_tokens, n_known = total[:2].astype(np.int64)
        columns = [batch["doc_id"], batch["text_key"], pa.array(np.ones(batch.num_rows, np.int64)), *map(pa.array, (n_tokens, n_known, total[2], total[3]))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "copies", "n_tokens", "n_known", "log_counts", "log_classes"])


def _found(sorted_ids: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(sorted_ids):
        return np.zeros(len(ids), np.int64), np.zeros(len(ids), bool)
    at = np.minimum(np.searchsorted(sorted_ids, ids), len(sorted_ids) - 1)
    return at, sorted_ids[at] == ids


def _asked_words(common: np.ndarray, parts: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All other words, to be looked up in the part of the vocabulary that has them."""
    block = TaskContext.get().partitionId() << 40
    for batch in batches:
        doc_ids, text_keys = pc.fill_null(batch["doc_id"], 0).to_numpy(), batch["text_key"].to_numpy()
        missing = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
        for ids, _, first, text, _ in _tokens(batch["text"]):
            rows = np.repeat(np.arange(text, text + len(first) - 1), np.diff(first))
            rare = ~_found(common, ids)[1]
            ids, rows = ids[rare], rows[rare]
            part = (ids.view(np.uint64) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            ids, rows, part = ids[order], rows[order], part[order]
            new = np.flatnonzero((np.diff(part, prepend=-1) != 0) | (np.diff(rows, prepend=-1) != 0))
            sizes = np.diff(np.append(new, len(ids))).astype(np.int32)
            per_part = np.flatnonzero(np.diff(part[new], prepend=-1))
            outer = pa.array(np.append(per_part, len(new)).astype(np.int32))
            inner = pa.array(np.append(new[per_part], len(ids)).astype(np.int32))
            names = pa.array(doc_ids[rows[new]], mask=missing[rows[new]])
            lists = [(outer, names), (outer, pa.array(text_keys[rows[new]])), (outer, pa.array(sizes)), (inner, pa.array(ids))]
            block += 1
            columns = [pa.array(part[new[per_part]].astype(np.int32)), pa.array(np.full(len(per_part), block)), *(pa.ListArray.from_arrays(*x) for x in lists)]
            yield pa.RecordBatch.from_arrays(columns, ["part", "block", "doc_ids", "text_keys", "sizes", "ids"])


def _looked_up(asked: pa.Table, words: pa.Table) -> pa.Table:
    """The counts of the words asked for, added up for each text; one row for each row of ``asked``."""
    if not asked.num_rows or not words.num_rows:
        asked = asked[:0]
    ids, sizes = flat(asked["ids"]), flat(asked["sizes"])
    texts = np.repeat(np.arange(len(sizes)), sizes)
    at, known = _found(flat(words["ids"]), ids)
    n_known = np.bincount(texts, known, len(sizes)).astype(np.int64)
    logs = np.bincount(texts[known], np.log10(flat(words["counts"])[at[known]] + 1.0), len(sizes)).astype(float)
    doc_ids = asked["doc_ids"].combine_chunks()
    lists = [pa.ListArray.from_arrays(_edges(doc_ids), pa.array(values)) for values in (n_known, logs)]
    return pa.table([asked["block"], doc_ids, asked["text_keys"], *lists], ["block", "doc_ids", "text_keys", "n_known", "log_counts"])


def _edges(lists: pa.ListArray) -> pa.Array:
    return pa.array(np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))).astype(np.int32))


def _of_block(answers: pa.Table) -> pa.Table:
    """One row for each text of a block, from the answers of all parts."""
    names = ["doc_ids", "text_keys", "n_known", "log_counts"]
    rows = pa.table([answers[name].combine_chunks().flatten() for name in names], ["doc_id", "text_key", "n_known", "log_counts"])
    sums = rows.group_by(["doc_id", "text_key"]).aggregate([("n_known", "sum"), ("log_counts", "sum")])
    none = np.zeros(sums.num_rows, np.int64)
    columns = [sums["doc_id"], sums["text_key"], none, none, sums["n_known_sum"], sums["log_counts_sum"], none.astype(float)]
    return pa.table(columns, ["doc_id", "text_key", "copies", "n_tokens", "n_known", "log_counts", "log_classes"])


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text): one row for each row, repeated rows included.

    n_tokens counts the words and the end of the text, n_known those seen in training. ``base_score`` is the
    log10 probability by single words with one added to each count, ``score`` the model's. A null or empty
    text is only an end. Other columns are not looked at.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("text_key"))
    small = {"common": model.common, "clustered": model.clustered, "classes": model.classes, "steps": model.steps}
    known = texts.mapInArrow(partial(_sums_known, small), _SUMS)
    asked = texts.mapInArrow(partial(_asked_words, model.common[0], model.parts), _ASKED)
    others = asked.groupBy("part").cogroup(model.vocabulary.groupBy("part")).applyInArrow(_looked_up, _ANSWERED)
    others = others.groupBy("block").applyInArrow(_of_block, _SUMS)
    sums = known.unionByName(others).groupBy("doc_id", "text_key").agg(
        *(F.sum(name).alias(name) for name in ("copies", "n_tokens", "n_known", "log_counts", "log_classes"))
    )
    one = sums.select("doc_id", "copies", *((F.col(name) / F.col("copies")).alias(name) for name in ("n_tokens", "n_known", "log_counts", "log_classes")))
    return one.select(
        "doc_id",
        F.col("n_tokens").cast("long"),
        F.col("n_known").cast("long"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * F.log10(F.lit(float(model.tokens + model.words + 1)))).alias("base_score"),
        (F.col("log_counts") + F.col("log_classes")).alias("score"),
        F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("_copy"),
    ).drop("_copy")
