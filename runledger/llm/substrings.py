"""Removal of repeated byte strings, found by fingerprints of windows that share an anchor."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.llm import fingerprints as fp
from runledger.llm.repeats import CANDIDATES, candidate_batches, covered, later_windows, struct_lists, without_later
from runledger.llm.stored import stored

LENGTH = 100
_BLOCK = 1 << 16
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
HOT = 50_000  # suffixes of one bucket that a task may compare by itself

SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"


def _stretch_ids(data: np.ndarray, start: np.ndarray, further: np.ndarray, length: int) -> np.ndarray:
    """A fingerprint of all the text that each anchor's windows cover; places are in ascending order.

    An anchor's first and last window overlap, so together they stand for the whole stretch.
    """
    if not len(start):
        return np.zeros(0, np.uint64)
    begin, end = int(start[0]), int(start[-1] + further[-1]) + 1
    blocks = [fp.byte_runs(data[at : min(at + _BLOCK, end) + length - 1], length) for at in range(begin, end, _BLOCK)]
    windows = np.concatenate(blocks)
    return fp.joined(fp.joined(windows[start - begin], windows[start - begin + further]), further.astype(np.uint64))


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    return fp.anchors(data, offsets, length, max(1, length // 3), fp.byte_runs)


def _bucket_names(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Only the bucket of each suffix, for counting."""
    for batch in fp.sliced(batches):
        for *_, grams in _anchors(*fp.text_bytes(batch.column("text")), length):
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64))], names=["gram"])


def _first_buckets(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in fp.sliced(batches):
        doc_id = batch.column("doc_id").to_numpy(zero_copy_only=False)
        data, offsets = fp.text_bytes(batch.column("text"))
        for text, start, further, grams in _anchors(data, offsets, length):
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(grams.view(np.int64)),
                    pa.array(_stretch_ids(data, start, further, length).view(np.int64)),
                    pa.array(doc_id[text].astype(np.int64)),
                    pa.array(start - offsets[text]),
                    pa.array(further.astype(np.int32)),
                ],
                names=["gram", "content", "doc_id", "at", "further"],
            )


def _suffix_prefixes(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The text that suffixes of unsettled buckets begin with."""
    for batch in fp.sliced(batches):
        data, offsets = fp.text_bytes(batch.column("text"))
        bounds, at, further, gram, hot = struct_lists(batch.column("places"), "at", "further", "gram", "hot")
        own = slice(bounds[0], bounds[-1])
        counts, at, further = np.diff(bounds), at[own], further[own]
        begins = np.repeat(offsets[:-1], counts) + at
        doc_id = np.repeat(batch.column("doc_id").to_numpy(), counts)
        yield from candidate_batches(gram[own], hot[own], doc_id, at, further + 1, data, begins, further + length)


def _refined(prefixes: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """A fingerprint of every ``length``-byte window, and how many windows each text holds.

    They derive from content alone, so that all tasks agree on them.
    """
    sizes = np.fromiter(map(len, prefixes), np.int64, len(prefixes))
    begins = np.cumsum(sizes) - sizes
    buckets, first = [], 0
    while first < len(prefixes):
        last = max(first + 1, int(np.searchsorted(begins, begins[first] + _BLOCK)))
        ids = fp.byte_runs(np.frombuffer(b"".join(prefixes[first:last]), np.uint8), length)
        whole = np.ones(len(ids), bool)  # not across two texts
        for begin in (begins[first + 1 : last] - begins[first]).tolist():
            whole[begin - length + 1 : begin] = False
        buckets.append(ids[whole])
        first = last
    return np.concatenate(buckets), sizes - length + 1


def _cut_bytes(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = {name: [] for name in ("n_bytes", "n_removed", "n_spans", "kept", "kept_sha256")}
        bounds, starts, lengths = struct_lists(batch.column("spans"), "start", "length")
        for text, a, b in zip(batch.column("text"), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            data = (text.as_py() or "").encode()
            gone = covered(starts[a:b], lengths[a:b], length, len(data)) if b > a else np.zeros(0, bool)
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if b > a else data
            out["n_bytes"].append(len(data))
            out["n_removed"].append(int(gone.sum()))
            out["n_spans"].append(int(gone[:1].sum() + np.count_nonzero(gone[1:] & ~gone[:-1])))
            out["kept"].append(kept)
            out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **out})


def remove_repeated_substrings(docs: DataFrame, text_col: str = "text", length: int = LENGTH, hot: int = HOT) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the same document.
    Strings are judged on the input, never cross documents, and may overlap. Returns doc_id,
    n_bytes, n_removed, n_spans (maximal removed runs), kept (the remaining bytes, which may cut
    a character) and its SHA-256.

    Windows of ``length`` bytes start in buckets by their anchor, a third of the window that its
    content picks. Members whose windows cover the same text are copies of the first of them, which
    one fingerprint each tells. Only where such firsts differ within a bucket is their text sent
    and compared window by window. Buckets with more than ``hot`` members are spread over many tasks.

    Null and empty texts have no bytes. A document without an id is kept whole and causes no
    removal elsewhere. Repeated rows of a document count as one. Other columns are ignored.
    """
    texts = docs.select("doc_id", F.col(text_col).alias("text"))
    conf = docs.sparkSession.conf
    before = conf.get(_BATCH_ROWS)
    conf.set(_BATCH_ROWS, min(int(before), 1000))  # texts travel with the places of their suffixes
    try:
        later = _later_suffixes(texts.where("doc_id IS NOT NULL"), length, hot)
    finally:
        conf.set(_BATCH_ROWS, before)
    return without_later(docs, later, text_col, partial(_cut_bytes, length=length), SCHEMA)


def _later_suffixes(known: DataFrame, length: int, hot: int) -> DataFrame:
    """Runs of windows that also start earlier, stored: doc_id, start, length."""
    members = _told_apart(known, length, hot)
    count = (F.col("further") + 1).cast("long")
    copies = members.where("gram IS NULL").select("doc_id", F.col("at").alias("start"), count.alias("length"))
    unsettled = members.where("gram IS NOT NULL")
    any_hot = not unsettled.where("hot").isEmpty()
    places = unsettled.groupBy("doc_id").agg(F.collect_set(F.struct("at", "further", "gram", "hot")).alias("places"))
    candidates = known.join(places, "doc_id").mapInArrow(partial(_suffix_prefixes, length=length), CANDIDATES)
    if any_hot:  # they are then read more than once
        candidates = stored(candidates, "unsettled-suffixes")
    return copies.unionByName(stored(later_windows(candidates, any_hot, partial(_refined, length=length)), "later-suffixes"))


def _told_apart(known: DataFrame, length: int, hot: int) -> DataFrame:
    """Copies of earlier members of their bucket, and members that differ from others in it.

    Stored: doc_id, at, further, gram (null for copies) and hot, which says whether more than
    ``hot`` different members share the bucket. Members that are alone in a bucket are left out.
    """
    sizes = known.mapInArrow(partial(_bucket_names, length=length), "gram long").groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    large = stored(sizes.where(F.col("n") > hot).select("gram"), "large-buckets")
    schema = "gram long, content long, doc_id long, at long, further int"
    suffixes = known.mapInArrow(partial(_first_buckets, length=length), schema)
    if large.isEmpty():
        return stored(_told_apart_by_bucket(suffixes), "bucket-members")
    small = stored(_told_apart_by_bucket(suffixes.join(large, "gram", "left_anti")), "bucket-members")
    return small.unionByName(_told_apart_in_large_buckets(suffixes.join(large, "gram"), hot))


def _told_apart_by_bucket(suffixes: DataFrame) -> DataFrame:
    ordered = Window.partitionBy("gram").orderBy("content", "doc_id", "at")
    bucket = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    alike = Window.partitionBy("gram", "content").orderBy("doc_id", "at").rowsBetween(Window.unboundedPreceding, 0)
    place = F.struct("doc_id", "at")
    return (
        suffixes.withColumn("mixed", F.first("content").over(bucket) != F.last("content").over(bucket))
        .withColumn("copy", F.first(place).over(alike) != place)
        .where("copy OR mixed")
        .select("doc_id", "at", "further", F.when(~F.col("copy"), F.col("gram")).alias("gram"), F.lit(False).alias("hot"))
    )


def _told_apart_in_large_buckets(suffixes: DataFrame, hot: int) -> DataFrame:
    """The same for buckets of any size, by partial aggregation and a join on places, which are unique."""
    members = stored(suffixes, "large-bucket-members")
    first = F.min(F.struct("doc_id", "at", "further")).alias("first")
    firsts = stored(members.groupBy("gram", "content").agg(first).select("gram", "first.*"), "large-bucket-firsts")
    copies = members.join(firsts, ["doc_id", "at"], "left_anti")
    copies = copies.withColumns({"gram": F.lit(None).cast("long"), "hot": F.lit(False)})
    kinds = firsts.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    mixed = firsts.join(kinds, "gram").withColumn("hot", F.col("kinds") > hot)
    columns = ["doc_id", "at", "further", "gram", "hot"]
    return stored(copies.select(columns).unionByName(mixed.select(columns)), "large-bucket-results")
