"""Removal of repeated word passages, with a count-min sketch to leave out what occurs once."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm import fingerprints as fp
from runledger.llm.repeats import CANDIDATES, candidate_batches, covered, later_windows, struct_lists, without_later
from runledger.llm.stored import stored

WINDOW = 20
CELLS = 1 << 26  # per row of the sketch
_ROWS = 2
_PART = 1 << 20  # cells merged at once
_MANY = 255  # counts stop here

SCHEMA = "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"


def _gram(window: int) -> int:
    return max(1, window // 2)


def _cells(grams: np.ndarray, cells: int) -> list[np.ndarray]:
    """Where each gram is counted, one array per row of the sketch."""
    return [(fp.mixed(grams + np.uint64(row)) % np.uint64(cells)).astype(np.int64) + row * cells for row in range(_ROWS)]


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = fp.text_bytes(batch.column("text"))
    starts, ends, first_words = fp.word_bounds(data, offsets)
    return fp.word_ids(data, starts, ends), first_words


def _partition_sketch(batches: Iterable[pa.RecordBatch], window: int, cells: int) -> Iterator[pa.RecordBatch]:
    """The cells that a partition counts in, by part; the rest of the sketch takes no memory."""
    pack = zstandard.ZstdCompressor(level=1).compress
    held: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        at, counts = np.unique(np.concatenate(held), return_counts=True)
        counts = np.minimum(counts, _MANY).astype(np.uint8)
        parts, first = np.unique(at // _PART, return_index=True)
        within, ends = (at % _PART).astype(np.uint32), np.append(first[1:], len(at))
        pieces = [(pack(within[a:b].tobytes()), pack(counts[a:b].tobytes())) for a, b in zip(first, ends, strict=True)]
        return pa.RecordBatch.from_pydict({"part": parts, "cells": [c for c, _ in pieces], "counts": [n for _, n in pieces]})

    for batch in fp.sliced(batches):
        ids, first_words = _words(batch)
        for _, _, _, grams in fp.anchors(ids, first_words, window, _gram(window)):
            held.extend(_cells(grams, cells))
        if sum(map(len, held)) > _PART:
            yield counted()
            held = []
    if held:
        yield counted()


def _merged_sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the pieces of each part (they arrive sorted by part) and keep two bits a cell."""
    unpack = zstandard.ZstdDecompressor().decompress
    current, total = None, None

    def bits() -> pa.RecordBatch:
        twice, many = (np.packbits(total >= least).tobytes() for least in (2, _MANY))
        return pa.RecordBatch.from_pydict({"part": [current], "twice": [twice], "many": [many]})

    for batch in batches:
        for part, at, counts in zip(*(batch.column(name).to_pylist() for name in ("part", "cells", "counts")), strict=True):
            if part != current:
                if current is not None:
                    yield bits()
                current, total = part, np.zeros(_PART, np.uint16)
            at = np.frombuffer(unpack(at), np.uint32)
            total[at] = np.minimum(total[at] + np.frombuffer(unpack(counts), np.uint8), _MANY)
    if current is not None:
        yield bits()


def repeated_cells(docs: DataFrame, window: int, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps over the sketch's cells: counted at least twice, and counted to the limit.

    Every partition fills a count-min sketch of the anchors of its windows; the sketches are
    added up part by part in Spark. A sketch never underestimates, so an anchor whose cells
    aren't all set occurs once. The bitmaps have a fixed size, half a byte per cell.
    """
    merged = (
        docs.mapInArrow(partial(_partition_sketch, window=window, cells=cells), "part long, cells binary, counts binary")
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(_merged_sketch, "part long, twice binary, many binary")
    )
    size = (_ROWS * cells + 7) // 8
    twice, many = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
    for row in merged.toLocalIterator():
        begin = row.part * _PART // 8
        for whole, piece in ((twice, row.twice), (many, row.many)):
            whole[begin : begin + len(piece)] = np.frombuffer(piece, np.uint8)[: size - begin]
    return twice, many


def _set(bitmap: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (bitmap[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1


def _repeated_windows(batches: Iterable[pa.RecordBatch], window: int, cells: int, sketch) -> Iterator[pa.RecordBatch]:
    twice, many = sketch.value
    for batch in fp.sliced(batches):
        doc_id = batch.column("doc_id").to_numpy(zero_copy_only=False)
        ids, first_words = _words(batch)
        whole = fp.runs(ids, window)
        for text, start, further, grams in fp.anchors(ids, first_words, window, _gram(window)):
            places = _cells(grams, cells)
            keep = np.logical_and.reduce([_set(twice, at) for at in places])
            hot = np.logical_and.reduce([_set(many, at) for at in places])[keep]
            text, start, further, grams = text[keep], start[keep], further[keep], grams[keep]
            at, n = start - first_words[text], further + 1
            yield from candidate_batches(grams, hot, doc_id[text], at, n, whole.view(np.uint8), start * 8, n * 8)


def _cut_words(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = {name: [] for name in ("n_words", "n_removed", "kept_text", "kept_sha256")}
        bounds, starts, lengths = struct_lists(batch.column("spans"), "start", "length")
        for text, a, b in zip(batch.column("text"), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            words = (text.as_py() or "").encode().split()
            gone = covered(starts[a:b], lengths[a:b], window, len(words))
            kept = b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g] if b > a else words)
            out["n_words"].append(len(words))
            out["n_removed"].append(int(gone.sum()))
            out["kept_text"].append(kept.decode())
            out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **out})


def remove_repeated_passages(docs: DataFrame, text_col: str = "text", window: int = WINDOW, cells: int = CELLS) -> DataFrame:
    """Remove each word covered by ``window`` consecutive words that also start earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the same document;
    windows are judged on the input, and overlapping ones count. Returns doc_id, n_words,
    n_removed, kept_text (the kept words joined by one space) and its SHA-256.

    The first pass over the documents counts anchors of windows in a count-min sketch with two
    rows of ``cells`` counters; the second sends on only windows whose anchor is estimated to
    repeat, and those are grouped exactly. Too few cells cost time, never results: more windows
    than necessary are then grouped.

    Null and empty texts have no words. A document without an id keeps all its words and causes
    no removal elsewhere. Repeated rows of a document count as one. Other columns are ignored.
    """
    texts = docs.select("doc_id", F.col(text_col).alias("text"))
    known = texts.where("doc_id IS NOT NULL")
    twice, many = repeated_cells(known, window, cells)
    sketch = docs.sparkSession.sparkContext.broadcast((twice, many))
    candidates = known.mapInArrow(partial(_repeated_windows, window=window, cells=cells, sketch=sketch), CANDIDATES)
    later = stored(later_windows(candidates, bool(many.any())), "repeated-passages")
    return without_later(docs, later, text_col, partial(_cut_words, window=window), SCHEMA)
