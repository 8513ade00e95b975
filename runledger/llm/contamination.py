"""Benchmark items that leaked into training documents, verbatim or edited."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm import fingerprints as fp

LIKE = 0.75
ITEMS_AT_ONCE = 20_000
_LOOK = 1000  # times the work of a single word, to look at a passage that may hold an item
_HITS = 1 << 22  # looked at together, so that temporary arrays stay small

_SCHEMA = "doc_id long, item_id long, similarity double, first_word long, last_word long"

# ASCII punctuation separates words here, so that copies with other punctuation still match.
_PLAIN = fp.lower_ascii(np.arange(256, dtype=np.uint8))
_PLAIN[[b for b in range(33, 127) if not chr(b).isalnum()]] = 32

# Scripts without spaces between words: each character counts as one, and their punctuation as a space.
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}])"
_WIDE_MARKS = (
    r"[\x{3000}-\x{3004}\x{3008}-\x{3020}\x{3030}\x{303D}\x{30FB}"
    r"\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"
)
_FIRST_UNSPACED = 0xE0  # the first byte of all these characters is this or higher

_UNIT = 1 << 20  # alignments count score * _UNIT + matches
_MATCH, _MISS, _GAP = 2 * _UNIT + 1, -_UNIT, _UNIT


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words without case and punctuation, and each text's first word."""
    data, offsets = fp.text_bytes(texts)
    if len(data) and data.max() >= _FIRST_UNSPACED:
        apart = pc.replace_substring_regex(texts.cast(pa.large_string()), _WIDE_MARKS, " ")
        data, offsets = fp.text_bytes(pc.replace_substring_regex(apart, _UNSPACED, r" \1 "))
    data = _PLAIN[data]
    starts, ends, first_words = fp.word_bounds(data, offsets)
    return fp.word_ids(data, starts, ends), first_words


def _least_matches(n_words: np.ndarray) -> np.ndarray:
    """How many words of an item any copy has."""
    return np.ceil(LIKE * n_words).astype(np.int64)


def _reach(n_words: np.ndarray) -> np.ndarray:
    """How many words the longest copy of an item has, with all that was put in between."""
    return np.floor(n_words / LIKE).astype(np.int64)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Smith-Waterman: the best local alignment of an item's words within a passage.

    Returns the share of the item's words that it matches (of the aligned stretch's words, if
    those are more), and the stretch's first and last word. Matches score 2, other words and
    gaps -1. A row of the table is computed at once: gaps along it are a running maximum.
    """
    slope = np.arange(len(item) + 1) * _GAP
    above = np.zeros(len(item) + 1, np.int64)
    best, at, rows = 0, (0, 0), [above]
    for i, word in enumerate(passage):
        row = np.maximum(above - _GAP, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(item == word, _MATCH, _MISS))
        above = np.maximum.accumulate(row + slope) - slope
        rows.append(above)
        if (top := int(above.argmax())) and above[top] > best:
            best, at = int(above[top]), (i + 1, top)
    i, j = at
    while i and j and rows[i][j] > 0:
        here = rows[i][j]
        if here == rows[i - 1][j - 1] + (_MATCH if item[j - 1] == passage[i - 1] else _MISS):
            i, j = i - 1, j - 1
        elif here == rows[i - 1][j] - _GAP:
            i -= 1
        else:
            j -= 1
    matches = best % _UNIT
    return matches / max(len(item), at[0] - i, 1), i, at[0] - 1


def closest(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """The stretch of a passage that shares most words with an item in order, as :func:`align` returns it.

    The alignment with the best score may run on to a chance match beside a copy, and so fall short
    where the copy alone doesn't. Here the stretches from all starts grow together by a word at a time.
    """
    best, common = (0.0, 0, 0), np.zeros((len(passage), len(item) + 1), np.int32)
    for size in range(1, min(len(passage), int(_reach(len(item)))) + 1):
        common = common[: len(passage) - size + 1]
        longer = common[:, :-1] + (passage[size - 1 :, None] == item)
        common = np.maximum.accumulate(np.maximum(common, np.pad(longer, ((0, 0), (1, 0)))), axis=1)
        start = int(common[:, -1].argmax())
        if (share := int(common[start, -1]) / max(len(item), size)) > best[0]:
            best = share, start, start + size - 1
    return best


class _Index(NamedTuple):
    """Items by their rare words: those of ``keys[i]`` are ``owners[bounds[i] : bounds[i + 1]]``."""

    keys: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray
    signs: np.ndarray  # how many of its rare words have to lie close together, for each item
    items: list[np.ndarray]
    item_ids: np.ndarray


def _signs(shares: np.ndarray) -> int:
    """How many rare words to ask for at least work, given each word's share of all text, rarest first.

    More of them seldom meet by chance, but then more frequent words have to be looked for.
    """
    least, reach = int(_least_matches(len(shares))), int(_reach(len(shares)))
    further = np.arange(least)
    rates = np.cumsum(shares)[len(shares) - least :]
    chances = np.minimum(1, np.e * reach * rates / np.maximum(further, 1)) ** further  # at most, if words fell at random
    return 1 + int(np.argmin(rates * (1 + _LOOK * chances)))


def _index_of(items: pa.Table, keys: np.ndarray, shares: np.ndarray) -> _Index:
    """Choose the words to look for each item by, given the share that each of ``keys`` has in all text.

    A copy lacks a quarter of the item's words at most. So of that many words and n more, it has
    n, whichever are chosen. The rarest start the fewest searches.
    """
    ids, first_words = plain_words(items["text"])
    n_words, at = np.diff(first_words), np.searchsorted(keys, ids)
    owners = np.repeat(np.arange(len(n_words)), n_words)
    order = np.lexsort((shares[at], owners))
    signs = np.array([_signs(own) if len(own) else 0 for own in np.split(shares[at[order]], first_words[1:-1])])
    chosen = n_words - _least_matches(n_words) + signs
    order = order[np.arange(len(order)) - first_words[owners] < chosen[owners]]
    uses = np.unique(at[order] * len(n_words) + owners[order])
    bounds = np.searchsorted(uses, np.arange(len(keys) + 1) * len(n_words))
    words = np.split(ids, first_words[1:-1])
    return _Index(keys, bounds, uses % len(n_words), signs, words, items["item_id"].to_numpy())


def _hits(ids: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of words that are among ``keys``, and which key each is."""
    at = np.minimum(np.searchsorted(keys, ids), len(keys) - 1)
    hits = np.flatnonzero(keys[at] == ids)
    return hits, at[hits]


def _counted(batches: Iterable[pa.RecordBatch], keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often each of ``keys`` occurs, and as one more number, how many words there are."""
    counts = np.zeros(len(keys) + 1, np.int64)
    for batch in batches:
        ids, _ = plain_words(batch.column("text"))
        counts += np.bincount(_hits(ids, keys)[1], minlength=len(counts))
        counts[-1] += len(ids)
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["word", "n"])


def _suspects(ids: np.ndarray, first_words: np.ndarray, index: _Index) -> Iterator[tuple[int, int, int]]:
    """Text, item and first word of every passage that has enough rare words of the item.

    Passages start at multiples of the longest copy's length and are twice as long, so that each
    copy lies within one.
    """
    n_words = np.array([len(item) for item in index.items])
    reach = _reach(n_words)
    hits, keys = _hits(ids, index.keys)
    texts = np.searchsorted(first_words, hits, side="right") - 1
    uses = np.diff(index.bounds)[keys]
    firsts = np.flatnonzero(np.diff(texts, prepend=-1))
    cuts = firsts[1:][np.diff(np.cumsum(uses)[firsts] // _HITS) > 0]
    for part in np.split(np.arange(len(hits)), cuts):
        ends = np.cumsum(uses[part])
        hit = np.repeat(part, uses[part])
        use = np.arange(len(hit)) + np.repeat(index.bounds[keys[part]] - ends + uses[part], uses[part])
        pair = texts[hit] * len(n_words) + index.owners[use]
        order = np.argsort(pair, kind="stable")
        pair, word = pair[order], hits[hit[order]]
        last = np.arange(len(pair)) + index.signs[pair % len(n_words)] - 1
        first = np.flatnonzero(last < len(pair))
        last = last[first]
        first = first[(pair[first] == pair[last]) & (word[last] - word[first] < reach[pair[first] % len(n_words)])]
        text, item = np.divmod(pair[first], len(n_words))
        block = (word[first] - first_words[text]) // reach[item]
        found = np.concatenate([np.stack([text, item, b]) for b in (block, np.maximum(block - 1, 0))], axis=1)
        for text, item, block in np.unique(found, axis=1).T.tolist():
            yield text, item, block * int(reach[item])


def _may_match(item: np.ndarray, passage: np.ndarray) -> bool:
    """Whether enough of the item's words, in any order, lie as close together as in a copy."""
    least, inside = int(_least_matches(len(item))), np.flatnonzero(np.isin(passage, item))
    return bool((inside[least - 1 :] - inside[: max(0, len(inside) - least + 1)] < _reach(len(item))).any())


def _aligned(batches: Iterable[pa.RecordBatch], index: Broadcast[_Index]) -> Iterator[pa.RecordBatch]:
    items, item_ids = index.value.items, index.value.item_ids
    for batch in batches:
        ids, first_words = plain_words(batch.column("text"))
        best = {}
        for text, item, begin in _suspects(ids, first_words, index.value):
            end = min(begin + 2 * int(_reach(len(items[item]))), first_words[text + 1] - first_words[text])
            passage = ids[first_words[text] + begin : first_words[text] + end]
            known = best.get((text, item), (0.0, 0, 0))
            if known[0] < 1 and _may_match(items[item], passage):
                share, first, last = align(items[item], passage)
                length, size = len(items[item]), last - first + 1
                # any copy scores at least the item's length, and this alignment 3 * matches - size at most
                if share < LIKE and round(3 * share * max(length, size)) - size >= length:
                    share, first, last = closest(items[item], passage)
                if share > known[0]:
                    best[text, item] = share, begin + first, begin + last
        found = [
            (batch.column("doc_id")[text].as_py(), int(item_ids[item]), *place)
            for (text, item), place in best.items()
            if place[0] >= LIKE
        ]
        columns = list(zip(*found, strict=True)) or [()] * 5
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
        arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "item_id", "similarity", "first_word", "last_word"])


def _leaks_of(texts: DataFrame, items: pa.Table) -> DataFrame:
    keys = np.unique(plain_words(items["text"])[0])
    n = np.zeros(len(keys) + 1, np.int64)
    counts = texts.mapInArrow(partial(_counted, keys=keys), "word long, n long").groupBy("word").agg(F.sum("n"))
    for word, count in counts.collect():  # one number per word of the items in hand
        n[word] = count
    shared = texts.sparkSession.sparkContext.broadcast(_index_of(items, keys, n[:-1] / max(n[-1], 1)))  # at most ITEMS_AT_ONCE items
    return texts.mapInArrow(partial(_aligned, index=shared), _SCHEMA)


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, similarity, first_word, last_word.

    An item is looked for by its rarest words: as many as a copy can lack, and a few more. Where
    those few lie close together, the item is aligned with the words around them, and is reported
    if the alignment matches at least 0.75 of its words. No such copy is without them, so how
    common an item or its words are changes the time taken, not the result. Positions count words
    of letters and digits from 0; in scripts without spaces, each character is a word.

    Documents are read in place and never shuffled. Items are held in memory by every task, up
    to ``items_at_once`` of them; larger benchmarks are searched for in several such blocks.

    Null and empty texts leak nothing. Items without an id or a word aren't looked for; those of a
    few words are found wherever these follow one another, also by chance. Repeated items and
    repeated rows are reported once each. Other columns are ignored.
    """
    texts = docs.select("doc_id", F.col(text_col).alias("text"))
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    blocks = max(1, -(-items.count() // items_at_once))
    found = None
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").toArrow()
        if len(plain_words(some["text"])[0]):
            leaks = _leaks_of(texts, some)
            found = leaks if found is None else found.unionByName(leaks)
    return docs.sparkSession.createDataFrame([], _SCHEMA) if found is None else found
