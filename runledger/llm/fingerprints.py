"""Vectorised 64-bit fingerprints of bytes, words and runs of words in Arrow text columns.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. All functions work on flat arrays over a whole batch of texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK = 1 << 20  # bytes handled at once, so that temporary arrays stay small
_ANCHOR_BLOCK = 1 << 15
_BLOCKS_AT_ONCE = 32  # whose anchors are returned together, as small batches are slow to pass on
_LONG_WORD = 1024  # longer words are hashed one by one
_ODD = 0x9E3779B97F4A7C15

_BYTE_IDS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Fingerprint of the concatenation of two fingerprinted runs."""
    x = first * np.uint64(_ODD)
    x += second
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def runs(ids: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of every run of ``length`` consecutive ids, by doubling shorter runs."""
    count = len(ids) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    if length == 1:
        return ids
    half = length // 2
    halves = runs(ids, half)
    whole = joined(halves[: len(halves) - half], halves[half:])
    return joined(whole[:count], ids[length - 1 :]) if length % 2 else whole


def byte_runs(data: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of every run of ``length`` bytes.

    Eight bytes are their own identifier. Pairs of identifiers then stand for runs of up to twice
    the length; the last pair may overlap.
    """
    size = 8
    if length <= size or len(data) < length:
        return runs(byte_ids(data), length)
    ids = np.ndarray(len(data) - size + 1, "<u8", np.ascontiguousarray(data), strides=(1,))
    while size < length:
        step = min(size, length - size)
        ids = joined(ids[: len(ids) - step], ids[step:])
        size += step
    return ids


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (nulls are empty) and the offsets of each text in them."""
    column = pc.fill_null(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32) if offsets else np.zeros(1, np.int32)
    ends = ends[column.offset : column.offset + len(column) + 1].astype(np.int64)
    all_bytes = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return all_bytes[ends[0] : ends[-1]], ends - ends[0]


def sliced(batches: Iterable[pa.RecordBatch], text: str = "text", size: int = 2 * BLOCK) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, so that arrays over them stay small."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(first, last - first)
            first = last


def byte_ids(data: np.ndarray) -> np.ndarray:
    """A random 64-bit id for each byte."""
    return _BYTE_IDS[data]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    return _LOWER[data]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word (plus the total)."""
    inside = np.concatenate([[False], ~_SPACES[data], [False]])
    opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    across = edges[inside[edges] & inside[edges + 1]]  # texts that meet without a space
    opens[across] = closes[across] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    return starts, ends, np.searchsorted(starts, offsets)


def _powers() -> tuple[np.ndarray, np.ndarray]:
    base, inverse = _ODD, pow(_ODD, -1, 2**64)
    return tuple(np.cumprod(np.array([1] + [b] * (BLOCK + _LONG_WORD), dtype=np.uint64)) for b in (base, inverse))


_POWERS: list[np.ndarray] = []


def word_ids(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of every word."""
    if not _POWERS:
        _POWERS.extend(_powers())
    power, inverse = _POWERS
    ids = np.zeros(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + BLOCK)))
        begin = starts[first]
        s, e = starts[first:last] - begin, ends[first:last] - begin
        size = min(int(e[-1]), BLOCK + _LONG_WORD)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_IDS[data[begin : begin + size]] * power[:size])])
        ids[first:last] = mixed((sums[np.minimum(e, size)] - sums[s]) * inverse[s])
        first = last
    for i in np.flatnonzero(ends - starts > _LONG_WORD):
        ids[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]].tobytes())
    return ids


def anchors(
    ids: np.ndarray, offsets: np.ndarray, window: int, gram: int, runs: Callable = runs
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Group all windows of ``window`` consecutive ids by an anchor that their content picks.

    The anchor of a window is its ``gram``-long run with the smallest fingerprint, so equal
    windows have equal anchors at equal distances. Yields, some blocks at a time, for each anchor:
    the text's index, the first window's start (in ``ids``), how many further windows follow
    it, and the anchor's fingerprint. Windows never cross the end of a text. For bytes instead of
    ids, ``runs`` is :func:`byte_runs`.
    """
    reach = window - gram + 1
    text_of = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    found = []
    for begin in range(0, len(ids) - window + 1, _ANCHOR_BLOCK):
        grams = runs(ids[begin : begin + _ANCHOR_BLOCK + window - 1], gram)
        # the upper 40 bits decide, then the position, which the lower 24 bits hold
        least = (grams & np.uint64(0xFFFFFFFFFF000000)) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while width < reach:
            step = min(width, reach - width)
            least = np.minimum(least[: len(least) - step], least[step:])
            width += step
        at = (least & np.uint64(0xFFFFFF)).astype(np.int32)
        text = text_of[begin : begin + len(at)]
        inside = text == text_of[begin + window - 1 : begin + window - 1 + len(at)]
        changes = (at[1:] != at[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
        new = np.flatnonzero(np.concatenate([[True], changes]))
        further = np.diff(np.append(new, len(at))) - 1
        new, further = new[inside[new]], further[inside[new]]
        found.append((text[new], begin + new, further, grams[at[new]]))
        if len(found) == _BLOCKS_AT_ONCE:
            yield tuple(map(np.concatenate, zip(*found, strict=True)))
            found = []
    if found:
        yield tuple(map(np.concatenate, zip(*found, strict=True)))
