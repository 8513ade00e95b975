"""Which windows of a text also start earlier in the corpus, and the text without them.

Shared by byte-level and word-level removal of repeated passages. Both first find candidate
windows, grouped by an anchor that equal windows have in common (see
:func:`runledger.llm.fingerprints.anchors`); here the windows of each anchor are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm.fingerprints import joined
from runledger.llm.stored import stored
from runledger.operators.joins import salted_join

CANDIDATES = "gram long, hot boolean, doc_id long, at long, n int, windows binary"
_PIECE = 1 << 19
_SPANS = "doc_id long, start long, length long"


def candidate_batches(gram, hot, doc_id, at, n, data: np.ndarray, begins, sizes) -> Iterator[pa.RecordBatch]:
    """Rows of :data:`CANDIDATES`: ``n`` consecutive windows each, the first at ``at``.

    Their encoded windows are ``sizes`` bytes of ``data`` from ``begins`` on. They may overlap and so
    take many times the space of ``data``; each batch holds about half a megabyte of them.
    """
    ends = np.cumsum(sizes)
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + _PIECE, "right")))
        own = slice(first, last)
        offsets = np.concatenate([[0], ends[own] - before])
        places = np.arange(offsets[-1]) + np.repeat(begins[own] - offsets[:-1], sizes[own])
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[places])]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.asarray(gram[own]).view(np.int64)),
                pa.array(np.asarray(hot[own], bool)),
                pa.array(np.asarray(doc_id[own], np.int64)),
                pa.array(np.asarray(at[own], np.int64)),
                pa.array(np.asarray(n[own], np.int32)),
                pa.Array.from_buffers(pa.binary(), last - first, buffers),
            ],
            names=["gram", "hot", "doc_id", "at", "n", "windows"],
        )
        first = last


def fingerprint_arrays(windows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Windows that are given as their 64-bit fingerprints."""
    return np.frombuffer(b"".join(windows), np.uint64), np.fromiter(map(len, windows), np.int64, len(windows)) // 8


def _unfolded(table: pa.Table | pa.RecordBatch, decode: Callable) -> tuple[np.ndarray, ...]:
    """For every single window: its row, fingerprint within its anchor, document and start."""
    gram, doc, at = (table.column(c).to_numpy() for c in ("gram", "doc_id", "at"))
    ids, counts = decode(table.column("windows").to_pylist())
    row = np.repeat(np.arange(len(counts)), counts)
    start = at[row] + np.arange(len(ids)) - np.repeat(np.cumsum(counts) - counts, counts)
    return row, joined(gram.view(np.uint64)[row], ids), doc[row], start


def _later_in_groups(batches: Iterable[pa.RecordBatch], decode: Callable) -> Iterator[pa.RecordBatch]:
    """Runs of windows that are not the first of their kind; rows come sorted by anchor and position.

    An anchor's rows that end a batch are kept back until the next one shows its remaining rows.
    """
    held: list[pa.RecordBatch] = []

    def compared(table: pa.Table) -> pa.RecordBatch:
        # rows with equal windows are copies of the first one, so only that one is taken apart
        rows: dict[bytes, int] = {}
        windows = table.column("windows").to_pylist()
        original = np.fromiter((rows.setdefault(x, i) for i, x in enumerate(windows)), np.int64, len(windows))
        own = original == np.arange(len(windows))
        row, kind, doc, start = _unfolded(table.filter(pa.array(own)), decode)
        _, first, kind = np.unique(kind, return_index=True, return_inverse=True)
        first = first[kind]
        later = (doc != doc[first]) | (start != start[first])
        goes_on = later[1:] & later[:-1] & (row[1:] == row[:-1])
        begins = np.flatnonzero(later & ~np.concatenate([[False], goes_on]))
        ends = np.flatnonzero(later & ~np.concatenate([goes_on, [False]]))

        counts = np.zeros(len(windows), np.int64)
        counts[own] = np.bincount(row)
        row_doc, row_at = table.column("doc_id").to_numpy(), table.column("at").to_numpy()
        copies = np.flatnonzero((row_doc != row_doc[original]) | (row_at != row_at[original]))
        columns = (
            np.concatenate([doc[begins], row_doc[copies]]),
            np.concatenate([start[begins], row_at[copies]]),
            np.concatenate([ends - begins + 1, counts[original[copies]]]),
        )
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["doc_id", "start", "length"])

    for batch in batches:
        if not batch.num_rows:
            continue
        gram = batch.column("gram").to_numpy()
        cut = int(np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]]))[-1])
        if held and held[-1].column("gram")[0].as_py() != gram[0]:
            yield compared(pa.Table.from_batches(held))
            held = []
        if cut:
            yield compared(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield compared(pa.Table.from_batches(held))


def struct_lists(column: pa.ListArray, *fields: str) -> tuple[np.ndarray, ...]:
    """The bounds of each row's list of structs, and the named fields of all of them."""
    values = column.values
    return column.offsets.to_numpy(), *(values.field(name).to_numpy(zero_copy_only=False) for name in fields)


def later_windows(candidates: DataFrame, any_hot: bool, decode: Callable = fingerprint_arrays) -> DataFrame:
    """Of the candidate windows, runs of those that also start earlier: doc_id, start, length.

    "Earlier" is a smaller doc_id, or the same document and an earlier start. Anchors marked
    ``hot`` may have any number of rows, so no task compares all rows of one; ``any_hot`` says
    whether there may be such anchors. ``decode`` turns a list of encoded windows into
    fingerprints and the number of windows in each.
    """
    calm = (
        candidates.where(~F.col("hot"))
        .repartition("gram")
        .sortWithinPartitions("gram", "doc_id", "at")
        .mapInArrow(partial(_later_in_groups, decode=decode), _SPANS)
    )
    return calm.unionByName(_later_in_hot_groups(candidates.where("hot"), decode)) if any_hot else calm


def _later_in_hot_groups(candidates: DataFrame, decode: Callable) -> DataFrame:
    """The same for anchors with any number of rows, by partial aggregation and salted joins.

    Rows with equal windows are copies of the first one. Only that one is taken apart into single
    windows, which are then compared with those of other rows.
    """
    place = F.struct("doc_id", "at")
    rows = stored(candidates.withColumn("content", F.unhex(F.md5("windows"))), "hot-rows")
    kinds = rows.groupBy("gram", "content").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("members"))
    kinds = stored(kinds, "hot-kinds")
    shared = kinds.where("members > 1").drop("members")
    copies = stored(
        salted_join(rows.drop("windows"), shared, ["gram", "content"], "doc_id")
        .where(place != F.col("first"))
        .select("doc_id", F.col("at").alias("start"), F.col("n").cast("long").alias("length")),
        "hot-copies",
    )
    copied = copies.select("doc_id", F.col("start").alias("at"))
    originals = rows.join(copied, ["doc_id", "at"], "left_anti").select("gram", "doc_id", "at", "windows")
    single = stored(originals.mapInArrow(partial(_window_rows, decode=decode), "kind long, doc_id long, start long"), "hot-windows")
    firsts = (
        single.groupBy("kind")
        .agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("members"))
        .where("members > 1")
        .drop("members")
    )
    repeated = salted_join(single, firsts, ["kind"], "doc_id").where(F.struct("doc_id", "start") != F.col("first"))
    return copies.unionByName(repeated.select("doc_id", "start", F.lit(1).cast("long").alias("length")))


def _window_rows(batches: Iterable[pa.RecordBatch], decode: Callable) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            _, kind, doc, start = _unfolded(batch, decode)
            yield pa.RecordBatch.from_arrays(
                [pa.array(kind.view(np.int64)), pa.array(doc), pa.array(start)], names=["kind", "doc_id", "start"]
            )


def covered(starts: np.ndarray, lengths: np.ndarray, window: int, size: int) -> np.ndarray:
    """Which of ``size`` units lie in a window; ``lengths`` consecutive windows begin at each start."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, np.minimum(starts, size), 1)
    np.add.at(edges, np.minimum(starts + lengths + window - 1, size), -1)
    return np.cumsum(edges[:-1]) > 0


def without_later(
    docs: DataFrame, later: DataFrame, text_col: str, cut: Callable, schema: str
) -> DataFrame:
    """Give ``cut`` each text with the runs of windows to remove; ``schema`` is what it returns."""
    per_doc = later.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    texts = docs.select("doc_id", F.col(text_col).alias("text"))
    return texts.join(per_doc, "doc_id", "left").mapInArrow(cut, schema)
