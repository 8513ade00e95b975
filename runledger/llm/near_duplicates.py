"""Groups of near-duplicate documents: one-permutation MinHash, banded buckets and star-shaped candidates."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from runledger.llm import fingerprints as fp
from runledger.llm.components import connected
from runledger.llm.stored import stored
from runledger.operators.joins import salted_join

SHINGLE = 5
LIKE = 0.75
_BINS, _ROWS = 128, 4  # 32 bands of 4: two sets of similarity 0.75 share none once in 200,000 pairs
_SALTS = 16
_SHIFT = np.uint64(64 - 7)
_PROBES = np.random.default_rng(11).integers(0, _BINS, (_BINS, 4096), dtype=np.int16)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, by fingerprint; a shorter text is one shingle."""
    data, offsets = fp.text_bytes(texts)
    data = fp.lower_ascii(data)
    starts, ends, first_words = fp.word_bounds(data, offsets)
    ids = fp.word_ids(data, starts, ends)
    shingles = fp.runs(ids, SHINGLE)
    for begin, end in zip(first_words[:-1].tolist(), first_words[1:].tolist(), strict=True):
        if end - begin >= SHINGLE:
            yield np.unique(shingles[begin : end - SHINGLE + 1])
        elif end > begin:
            yield fp.runs(ids[begin:end], end - begin) ^ np.uint64(end - begin)
        else:
            yield ids[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least shingle in each bin of the hash range; empty bins borrow from a filled one.

    Which bin an empty one borrows from follows a fixed random sequence, independent for each
    bin, so that two sets agree in a bin with the probability of their similarity.
    """
    bins = (shingles >> _SHIFT).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], bins[1:] != bins[:-1]]))
    least, filled = np.zeros(_BINS, np.uint64), np.zeros(_BINS, bool)
    least[bins[first]], filled[bins[first]] = shingles[first], True
    empty = np.flatnonzero(~filled)
    for begin, end in ((0, 16), (16, 256), (256, _PROBES.shape[1])):
        if not len(empty):
            return least
        hits = filled[_PROBES[empty, begin:end]]
        found = hits.any(axis=1)
        at = empty[found]
        least[at] = least[_PROBES[at, begin + hits[found].argmax(axis=1)]]
        empty = empty[~found]
    least[empty] = shingles[0]
    return least


def _signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    band = np.arange(_BINS // _ROWS, dtype=np.uint64)
    for batch in batches:
        sizes, sets, bands = [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            sets.append(xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63 if len(shingles) else None)
            if len(shingles):
                rows = signature(shingles).reshape(-1, _ROWS)
                keys = fp.joined(fp.joined(rows[:, 0], rows[:, 1]), fp.joined(rows[:, 2], rows[:, 3]))
                bands.append(fp.joined(keys, band).view(np.int64))
            else:
                bands.append(np.zeros(0, np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "set_id", "bands"],
        )


def _set_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles.tobytes() for shingles in shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.binary())], names=["node", "shingles"])


def _single_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.frombuffer(x, np.int64) for x in batch.column("shingles").to_pylist()]
        nodes = np.repeat(batch.column("node").to_numpy(), [len(x) for x in sets])
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(np.concatenate([*sets, nodes[:0]]))], names=["node", "shingle"])


def _confirmed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets are similar enough."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist(), strict=True):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            common = len(x) + len(y) - len(np.union1d(x, y))
            keep.append(100 * common >= round(100 * LIKE) * (len(x) + len(y) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _least_common(total: Column) -> Column:
    """What two similar sets of ``total`` shingles must have in common."""
    return LIKE / (1 + LIKE) * total - 1e-6


def _undecided(members: DataFrame) -> DataFrame:
    """Members of buckets that hold several components, if they can be similar to the smallest one."""
    buckets = members.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("root").alias("low"),
        F.max("root").alias("high"),
        F.min("node").alias("first"),
        F.min("size").alias("least_size"),
    )
    members = salted_join(members, buckets.where("low != high").drop("low", "high"), ["bucket"], "node")
    return members.where(F.col("left") >= _least_common(F.col("size") + F.col("least_size")))


def _by_rare_shingles(members: DataFrame, contents: DataFrame) -> DataFrame:
    """New buckets for the undecided sets: one for each rare shingle that several of them hold.

    Shingles are ordered by how many of these sets hold them. Two similar sets have 3/7 of their
    total size in common, so the first shingle they share, in that order, has as many behind it
    in both; ``left`` is that number. A set with many edits has its own rare shingles first, and
    meets only sets with the same edits instead of every copy of the text it was made from.
    """
    nodes = members.select("node", "size", "root").distinct()
    single = contents.join(nodes.select("node"), "node").mapInArrow(_single_shingles, "node long, bucket long")
    held = single.groupBy("bucket").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    rarest_first = W.partitionBy("node").orderBy(F.coalesce("held", F.lit(1)), "bucket")
    ranked = salted_join(single, held, ["bucket"], "node", "left").withColumn("rank", F.row_number().over(rarest_first))
    return (
        ranked.join(nodes, "node")
        .withColumn("left", F.col("size") - F.col("rank") + 1)
        .where((F.col("held") > 1) & (F.col("left") >= _least_common(F.col("size") * (1 + LIKE))))
        .select("bucket", "node", "size", "root", "left")
    )


def _pairs(members: DataFrame) -> DataFrame:
    """Star-shaped candidate pairs: each centre with its bucket's members from other components.

    Pairs are left out if their sizes, or what is left of them in the order of rare shingles, rule
    out the similarity.
    """
    centres = members.where("centre").select(
        "bucket", F.col("node").alias("a"), F.col("root").alias("root_a"), F.col("size").alias("size_a"), F.col("left").alias("left_a")
    )
    salts = F.sequence(F.lit(0), F.lit(_SALTS - 1))
    spread = members.withColumn("salt", F.pmod(F.xxhash64("node"), F.lit(_SALTS)).cast("int"))
    return (
        spread.join(centres.withColumn("salt", F.explode(salts)), ["bucket", "salt"])
        .where((F.col("root") != F.col("root_a")) & (F.least("left", "left_a") >= _least_common(F.col("size") + F.col("size_a"))))
        .select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b"))
        .distinct()
    )


def link_near_duplicates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Link documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links lead to) and kept
    (whether the document is that one). A-Z count as a-z; a text of one to four words is a
    single shingle; null and empty texts are linked with nothing. Documents without an id aren't
    linked; repeated rows of a document are treated alike. Other columns are ignored.

    Equal sets are one node. Nodes that share a band of their signatures meet in a bucket. In
    each round, every bucket that still holds several components pairs a few centres with its
    members from other components, and the full sets decide. After the first round, sets that are
    still undecided meet by their rare shingles instead, which loses none of their links and
    separates heavily edited copies. Each round takes 64 times as many centres, and none twice,
    until every bucket is one component or all its centres are spent: pairs are never capped, yet
    a bucket of copies costs one star instead of all pairs.
    """
    texts = docs.select("doc_id", F.col(text_col).alias("text"))
    signed = stored(texts.mapInArrow(_signed, "doc_id long, n_shingles long, set_id long, bands array<long>"), "signatures")
    sets = (
        signed.where("doc_id IS NOT NULL AND set_id IS NOT NULL")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"))
    )
    sets = stored(sets, "shingle-sets")
    single = sets.select("node", "size", F.explode("bands").alias("bucket"))
    shared = single.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    members = stored(salted_join(single, shared, ["bucket"], "node"), "bucket-members")
    members = members.withColumns({"root": F.col("node"), "left": F.col("size")})
    nodes = members.select("node").distinct()
    contents = texts.join(nodes, texts.doc_id == nodes.node).select("node", "text").mapInArrow(_set_rows, "node long, shingles binary")
    contents = stored(contents.dropDuplicates(["node"]), "shingles")

    roots, round_ = None, 0
    while True:
        members = _undecided(members)
        if round_ == 1:
            members = _undecided(stored(_by_rare_shingles(members, contents), "rare-shingle-members"))
        # a round's centres: the first member, later about 64, 4096 ... of them
        drawn = F.pmod(F.xxhash64("node", F.lit(round_)), F.col("n")) < 64**round_
        centre = (F.col("node") == F.col("first")) if round_ == 0 else drawn
        members = stored(members.withColumn("centre", centre).drop("n", "first", "least_size"), "undecided-members")
        if members.isEmpty():
            break
        pairs = stored(_pairs(members), "candidate-pairs")
        with_a = pairs.join(contents.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
        with_both = with_a.join(contents.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
        links = stored(with_both.select("a", "b", "set_a", "set_b").mapInArrow(_confirmed, "a long, b long"), "links")
        members = members.where("NOT centre").drop("centre")
        if not links.isEmpty():
            if roots is not None:
                links = links.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b")))
            roots = connected(links)
            members = members.drop("root").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        round_ += 1

    if roots is None:
        sets = sets.withColumn("root", F.col("node"))
    else:
        sets = sets.join(roots, "node", "left")
    found = sets.select("set_id", F.coalesce("root", "node").alias("root"))
    linked = salted_join(signed.drop("bands"), found, ["set_id"], "doc_id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return linked.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
