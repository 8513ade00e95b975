"""Phrases whose words occur together more often than apart, mined by Toivonen's method.

A sample of the documents proposes phrases. One pass over all documents then counts the proposed phrases
and their negative border: the phrases that weren't proposed although both their parts were (the phrase
without its last and without its first word). All words belong to one or the other. If a phrase of the
border turns out frequent, longer phrases with it may have been missed, so a further pass counts
those, until no such phrase is left. The counts are exact, whatever the sample proposes.

Phrases are never listed from pairs of words: a pass looks at those that occur. What is proposed reaches
the tasks as a bitmap of fixed size. Bits that coincide let a pass count more phrases, never fewer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.llm.fingerprints import joined, lower_ascii, word_bounds, word_ids
from runledger.llm.stored import stored
from runledger.llm.tallies import blocks, dealt, flat, gathered, parts_for, summed

LONGEST = 4
_BITS = 1 << 26  # of the bitmap: 8 MB
_BREAKS = np.isin(np.arange(256), [10, 11, 12, 13, *b".,;:!?"])
_PLAIN = np.where(_BREAKS, 32, np.arange(256)).astype(np.uint8)
_PACKED = "part int, words int, lefts array<long>, rights array<long>, counts array<long>"
_COUNTED = "words int, id long, left long, right long, f long, proposed boolean"


def _phrases(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Per block: its bytes, the bounds of its words, and for each length the ids of all phrases and which are real.

    Phrases are numbered by their first word. Those that would cross a piece of text aren't real.
    """
    langs = batch["lang_key"].to_numpy().view(np.uint64)
    for data, offsets, text, _ in blocks(batch["text"], _BREAKS):
        pieces = np.cumsum(_BREAKS[data], dtype=np.int32)
        data = _PLAIN[lower_ascii(data)]
        begins, ends, first = word_bounds(data, offsets)
        texts = np.repeat(np.arange(text, text + len(first) - 1), np.diff(first))
        ids = [joined(langs[texts], word_ids(data, begins, ends))]
        real = [np.ones(len(begins), bool)]
        piece = pieces[begins] if len(begins) else pieces[:0]
        together = (piece[1:] == piece[:-1]) & (texts[1:] == texts[:-1])
        for _ in range(LONGEST - 1):
            ids.append(joined(ids[-1][:-1], ids[-1][1:]))
            real.append(real[-1][:-1] & real[-1][1:] & together[: max(len(ids[-1]), 0)])
        yield data, begins, ends, ids, real, langs[texts]


def _has(bitmap: np.ndarray, ids: np.ndarray) -> np.ndarray:
    bit = ids & np.uint64(_BITS - 1)
    return (bitmap[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 != 0


def _packed(parts: int, words: int, found: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    for ids, counts, lefts, rights in gathered(found):
        for part, columns in dealt(parts, ids, lefts, rights, counts):
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(np.full(len(part), words, np.int32)), *columns], ["part", "words", "lefts", "rights", "counts"])


def _seen(parts: int, proposed: np.ndarray | None, before: np.ndarray | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count phrases: without ``proposed`` all but the longest, else those with both parts proposed.

    Those that a pass with the bitmap ``before`` has counted are left out. All words count in the first pass,
    and in place of a phrase without words, the words of each language.
    """
    held: list[list[tuple[np.ndarray, ...]]] = [[] for _ in range(LONGEST + 1)]
    sizes = [0] * (LONGEST + 1)

    def passed_on(words: int) -> Iterator[pa.RecordBatch]:
        found, held[words], sizes[words] = held[words], [], 0
        yield from _packed(parts, words, iter(found))

    for batch in batches:
        for _, _, _, ids, real, langs in _phrases(batch):
            is_known = [_has(proposed, level) for level in ids] if proposed is not None else None
            was_known = [_has(before, level) for level in ids] if before is not None else None
            for words in range(LONGEST + 1):
                if words < 2:
                    if before is not None:
                        continue
                    level = langs if words == 0 else ids[0]
                    lefts, rights = level, langs
                elif proposed is None and words == LONGEST:
                    continue
                else:
                    chosen = real[words - 1]
                    if is_known:
                        chosen = chosen & is_known[words - 2][:-1] & is_known[words - 2][1:]
                    if was_known:
                        chosen = chosen & ~(was_known[words - 2][:-1] & was_known[words - 2][1:])
                    at = np.flatnonzero(chosen)
                    level, lefts, rights = ids[words - 1][at], ids[words - 2][at], ids[words - 2][at + 1]
                found = summed(level.view(np.int64), np.ones(len(level), np.int64), lefts.view(np.int64), rights.view(np.int64))
                held[words].append(found)
                sizes[words] += len(found[0])
                if sizes[words] >= 1 << 20:
                    yield from passed_on(words)
    for words in range(LONGEST + 1):
        yield from passed_on(words)


def _frequent(least: int, proposed: np.ndarray | None, table: pa.Table) -> pa.Table:
    """Add up one part's counts and keep the phrases seen at least ``least`` times."""
    result = []
    for words in range(LONGEST + 1):
        some = table.filter(pc.equal(table["words"], words))
        if not some.num_rows:
            continue
        lefts, rights = flat(some["lefts"]), flat(some["rights"])
        ids = lefts if words < 2 else joined(lefts.view(np.uint64), rights.view(np.uint64)).view(np.int64)
        ids, counts, lefts, rights = summed(ids, flat(some["counts"]), lefts, rights)
        often = counts >= (least if words else 1)
        ids, counts, lefts, rights = (c[often] for c in (ids, counts, lefts, rights))
        known = _has(proposed, ids.view(np.uint64)) if proposed is not None else np.zeros(len(ids), bool)
        result.append(pa.table([np.full(len(ids), words, np.int32), ids, lefts, rights, counts, known], ["words", "id", "left", "right", "f", "proposed"]))
    return pa.concat_tables(result)


def _count(texts: DataFrame, parts: int, least: int, proposed: np.ndarray | None = None, before: np.ndarray | None = None) -> DataFrame:
    seen = texts.mapInArrow(partial(_seen, parts, proposed, before), _PACKED)
    return stored(seen.groupBy("part").applyInArrow(lambda table: _frequent(least, proposed, table), _COUNTED), "phrases")


def _bitmap(ids: DataFrame) -> np.ndarray:
    """The bits of all ids, put together by Spark; only the bitmap, whose size is fixed, comes to the driver."""
    bit = F.col("id").bitwiseAND(_BITS - 1)
    size = 1 << 15
    rows = ids.groupBy(F.floor(bit / size).alias("n")).agg(F.bitmap_construct_agg(bit % size).alias("bits")).collect()
    whole = np.zeros(_BITS // 8, np.uint8)
    for row in rows:
        whole[row.n * size // 8 : (row.n + 1) * size // 8] = np.frombuffer(row.bits, np.uint8)
    return whole


def count_phrases(texts: DataFrame, least: int, share: int = 8) -> DataFrame:
    """Exact counts of all phrases of up to four words that occur ``least`` times in a language.

    ``texts`` has text and lang_key. One document in ``share`` is in the sample.
    """
    parts = parts_for(texts, LONGEST)
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(share)) == 0)
    proposed = _bitmap(_count(sample, 1 + parts // share, max(2, least // share)).where("words > 0"))
    counted = _count(texts, parts, least, proposed)
    missed = counted.where(f"words BETWEEN 1 AND {LONGEST - 1} AND NOT proposed")
    while not missed.isEmpty():
        before, proposed = proposed, proposed | _bitmap(missed)
        further = _count(texts, parts, least, proposed, before)
        counted = counted.unionByName(further)
        missed = further.where(f"words < {LONGEST} AND NOT proposed")
    return counted.drop("proposed")


def _scored(counted: DataFrame) -> DataFrame:
    """Each phrase of two words and more with its lowest-scoring cut."""
    level = counted.where("words = 1").select("id", "f", F.col("right").alias("lang_key"), F.expr("array() :: array<long>").alias("heads"), F.expr("array() :: array<long>").alias("tails"))
    levels = []
    for words in range(2, LONGEST + 1):
        left = level.select(F.col("id").alias("left"), "lang_key", "heads", F.col("f").alias("left_f"))
        right = level.select(F.col("id").alias("right"), "tails", F.col("f").alias("right_f"))
        level = counted.where(F.col("words") == words).join(left, "left").join(right, "right").select(
            "id", "f", "lang_key",
            F.concat("heads", F.array("left_f")).alias("heads"), F.concat(F.array("right_f"), "tails").alias("tails"),
        )
        level = stored(level, "phrases")
        levels.append(level.withColumn("words", F.lit(words)))
    cuts = F.expr("""array_min(transform(heads, (l, i) -> struct(
        CAST(2000000 * CAST(f AS DECIMAL(20)) AS DECIMAL(38)) DIV (CAST(l AS DECIMAL(20)) + tails[i]) AS score, i AS k, l, tails[i] AS r)))""")
    every = levels[0].unionByName(levels[1]).unionByName(levels[2])
    return every.select("id", "words", "lang_key", F.col("f").alias("a"), cuts.alias("cut")).select("id", "words", "lang_key", "a", "cut.score", "cut.l", "cut.r")


def _best(rows: DataFrame, n: int, *order: Column) -> DataFrame:
    """The first ``n`` rows of each language with their ``rank``; first within 64 groups, so that no task gets all."""
    groups = rows.withColumn("_group", F.pmod("id", F.lit(64)))
    nearly = groups.withColumn("rank", F.row_number().over(Window.partitionBy("lang_key", "_group").orderBy(*order))).where(F.col("rank") <= n)
    return nearly.drop("_group").withColumn("rank", F.row_number().over(Window.partitionBy("lang_key").orderBy(*order))).where(F.col("rank") <= n)


def _spelled(wanted: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    told: dict[int, str] = {}
    for batch in batches:
        for data, begins, ends, ids, real, _ in _phrases(batch):
            for words in range(2, LONGEST + 1):
                at = np.flatnonzero(real[words - 1] & _has(wanted, ids[words - 1]))
                level, first = np.unique(ids[words - 1][at].view(np.int64), return_index=True)
                for phrase, i in zip(level.tolist(), at[first].tolist(), strict=True):
                    if phrase not in told:
                        told[phrase] = b" ".join(data[begins[j] : ends[j]].tobytes() for j in range(i, i + words)).decode()
            if len(told) > 100_000:
                yield pa.RecordBatch.from_arrays([pa.array(told.keys(), pa.int64()), pa.array(told.values(), pa.string())], ["id", "phrase"])
                told = {}
    yield pa.RecordBatch.from_arrays([pa.array(told.keys(), pa.int64()), pa.array(told.values(), pa.string())], ["id", "phrase"])


def mine_phrases(docs: DataFrame, least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of each language (columns text and lang; null: ``und``).

    Texts, with A-Z in lower case, fall into pieces at ``.,;:!?`` and line breaks, and pieces into words
    at spaces and tabs. A phrase occurs ``a`` times, at least ``least``, overlaps included. Cut in two where
    that scores least, its first part occurs ``l`` and the rest ``r`` times; the score is 2,000,000 a / (l + r),
    rounded down. Phrases are left out if a longer one covers ``covered`` per cent of their occurrences.
    ``n`` is the number of words in the language. Null and empty texts have no words; repeated rows count
    each time; other columns are not looked at. Equal scores are ordered by ``a``, then by the phrase's bytes.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select("text", F.xxhash64(lang).alias("lang_key"))
    names = docs.select(lang.alias("lang")).distinct().withColumn("lang_key", F.xxhash64("lang"))
    counted = count_phrases(texts, least)
    longer = counted.where("words > 2").select(F.explode(F.array("left", "right")).alias("id"), "f").groupBy("id").agg(F.max("f").alias("longer"))
    scored = _scored(counted).join(longer, "id", "left").where(f"longer IS NULL OR 100 * longer < {covered} * a").drop("longer")
    scored = stored(scored, "phrases")
    # ties at the last rank are settled by the phrase itself, so all that might still rank are spelled out
    order = (F.desc("score"), F.desc("a"))
    last = _best(scored, top, *order).groupBy("lang_key").agg(F.min(F.struct("score", "a")).alias("last"))
    wanted = stored(scored.join(last, "lang_key").where("struct(score, a) >= last").drop("last"), "phrases")
    spelled = texts.mapInArrow(partial(_spelled, _bitmap(wanted)), "id long, phrase string").groupBy("id").agg(F.min("phrase").alias("phrase"))
    total = counted.where("words = 0").select(F.col("id").alias("lang_key"), F.col("f").alias("n"))
    ranked = _best(wanted.join(spelled, "id"), top, *order, F.asc("phrase"))
    return ranked.join(total, "lang_key").join(names, "lang_key").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
