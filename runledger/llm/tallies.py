"""Counts of 64-bit ids over a corpus: gathered in tasks, passed on packed, added up in parts.

A row per counted id would cost more to shuffle than the text itself. Tasks therefore add up what they
find and send one row of lists for each part, a share of all ids by value. Every part then fits into a
task, as the number of parts follows the size of the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm.fingerprints import BLOCK, text_bytes

PART_BYTES = 32 << 20  # text whose ids make up one part
_GATHERED = 1 << 20  # ids that a task holds before it passes them on


def parts_for(docs: DataFrame, kinds: int = 1) -> int:
    """How many parts the ids of all texts need, with so many ids a word."""
    return 1 + kinds * (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES


def blocks(column: pa.Array, stops: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int, bool]]:
    """The texts' bytes in blocks of about a megabyte, so that arrays over them stay small.

    Yields the bytes, the texts' offsets in them, the first text's index, and whether the last text
    ends there. Longer texts are cut after a byte for which ``stops`` holds.
    """
    data, offsets = text_bytes(column)
    text, begin = 0, 0
    while text < len(offsets) - 1:
        last = int(np.searchsorted(offsets, begin + BLOCK, "right")) - 1
        if last > text:
            end, ends = int(offsets[last]), True
        else:
            last, limit = text + 1, int(offsets[text + 1])
            end = begin + BLOCK - int(np.argmax(stops[data[begin : begin + BLOCK][::-1]]))
            while end < limit and not stops[data[end - 1]]:
                found = np.flatnonzero(stops[data[end : min(end + BLOCK, limit)]])
                end = end + int(found[0]) + 1 if len(found) else min(end + BLOCK, limit)
            ends = end == limit
        yield data[begin:end], np.clip(offsets[text : last + 1], begin, end) - begin, text, ends
        text, begin = (last if ends else text), end


def summed(ids: np.ndarray, counts: np.ndarray, *others: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every id once, in order, with its counts added up and the other values of its first entry."""
    if not len(ids):
        return ids, counts, *others
    order = np.argsort(ids, kind="stable")
    ordered = ids[order]
    new = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    return ordered[new], np.add.reduceat(counts[order], new), *(other[order[new]] for other in others)


def dealt(parts: int, ids: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[np.ndarray, list[pa.Array]]]:
    """Columns packed into lists, one for each part that has ids; some parts at a time."""
    part = (ids.view(np.uint64) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    starts = np.flatnonzero(np.diff(part[order], prepend=-1)).astype(np.int32)
    ends = np.append(starts[1:], len(order)).astype(np.int32)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _GATHERED // 8, "right")))
        span = order[starts[first] : ends[last - 1]]
        edges = pa.array(np.append(starts[first:last], ends[last - 1]) - starts[first])
        yield part[order[starts[first:last]]], [pa.ListArray.from_arrays(edges, pa.array(c[span])) for c in columns]
        first = last


def gathered(found: Iterable[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """Add up (ids, counts, further values) over many blocks, and pass them on when many have gathered."""
    held: list[tuple[np.ndarray, ...]] = []
    size = 0
    for columns in found:
        held.append(columns)
        size += len(columns[0])
        if size >= _GATHERED:
            yield summed(*map(np.concatenate, zip(*held, strict=True)))
            held, size = [], 0
    if size:
        yield summed(*map(np.concatenate, zip(*held, strict=True)))


def flat(column: pa.ChunkedArray) -> np.ndarray:
    """All values of a column of lists."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
