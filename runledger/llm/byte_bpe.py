"""Byte-level BPE by recursive SQL: each task merges its distinct words in DuckDB."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How the rank files' vocabularies split text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_WORDS_AT_ONCE = 10_000
_TEXT_AT_ONCE = 4_000_000  # bytes to encode; fewer would repeat more of the query's rounds
_TOKENS_AT_ONCE = 400_000  # to decode
_KNOWN_BYTES = 64 << 20  # of encoded words that a task remembers

# One row per unfinished word, with its tokens and, for each of them, the token that it makes with the
# one before. Each round contracts the word's leftmost pair of least rank and looks up the two pairs
# that this makes; a word without a pair is done.
_ENCODE = """
WITH RECURSIVE steps AS (
    SELECT word, ids, merges, list_min(merges) AS least FROM bytes_of_words
    UNION ALL
    SELECT word, ids, merges, list_min(merges)
    FROM (
        SELECT word,
               list_concat(ids[:i - 2], [least], ids[i + 1:]) AS ids,
               list_concat(merges[:i - 2], [before.id, after.id], merges[i + 2:]) AS merges
        FROM (SELECT *, list_position(merges, least) AS i FROM steps WHERE least IS NOT NULL)
        LEFT JOIN merges before ON before.pair = (ids[i - 2]::BIGINT << 32) | least
        LEFT JOIN merges after ON after.pair = (least::BIGINT << 32) | ids[i + 1])
)
SELECT word, ids FROM steps WHERE least IS NULL
"""

# Sorting all tokens at once costs a third of sorting within each text; the single thread then
# aggregates them in that order.
_DECODE = """
SELECT text, string_agg(token, '') AS letters
FROM (SELECT text, token FROM tokens JOIN vocabulary USING (id) ORDER BY position)
GROUP BY text
"""


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base64 token and its rank on each line."""
    lines = spark.read.text(path).where("value != ''").collect()  # a vocabulary has a fixed size
    return {base64.b64decode(token): int(rank) for token, rank in (line.value.split() for line in lines)}


class _Merger:
    """One task's DuckDB with the vocabulary and its merges, and the words encoded so far."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.known, self.known_bytes = ranks, {}, 0
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.byte_merges = np.array([ranks.get(bytes([a, b]), -1) for a in range(256) for b in range(256)], np.int32)
        splits = [
            (ranks[t[:i]] << 32 | ranks[t[i:]], rank)
            for t, rank in ranks.items()
            for i in range(1, len(t))
            if t[:i] in ranks and t[i:] in ranks
        ]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        pairs, ids = zip(*splits, strict=True) if splits else ((), ())
        self._table("merges", pa.table({"pair": pa.array(pairs, pa.int64()), "id": pa.array(ids, pa.int32())}))
        # one character for each byte, as DuckDB's text functions take valid text only
        letters = pa.table({"id": pa.array(ranks.values(), pa.int32()), "token": [t.decode("latin-1") for t in ranks]})
        self._table("vocabulary", letters)
        self.pattern = regex.compile(PATTERN)

    def _table(self, name: str, rows: pa.Table) -> None:
        self.db.register("given", rows)
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def merged(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of each word, as little-endian unsigned 32-bit integers."""
        found, rest = {}, []
        for word in words:
            rank = self.ranks.get(data := word.encode())
            if rank is None:
                rest.append((word, data))
            else:
                found[word] = rank.to_bytes(4, "little")
        for some in batched(rest, _WORDS_AT_ONCE):
            letters = np.frombuffer(b"".join(data for _, data in some), np.uint8)
            offsets = np.cumsum([0, *(len(data) for _, data in some)], dtype=np.int32)
            merges = np.full(len(letters), -1, np.int32)
            merges[1:] = self.byte_merges[letters[:-1].astype(np.int32) * 256 + letters[1:]]
            merges[offsets[:-1]] = -1  # nothing stands before a word's first byte
            rows = {
                "word": np.arange(len(some), dtype=np.int32),
                "ids": pa.ListArray.from_arrays(offsets, self.byte_ids[letters]),
                "merges": pa.ListArray.from_arrays(offsets, pa.array(merges, mask=merges < 0)),
            }
            self.db.register("bytes_of_words", pa.table(rows))
            result = self.db.sql(_ENCODE).to_arrow_table()
            self.db.unregister("bytes_of_words")
            ids = result["ids"].combine_chunks()
            flat, ends = ids.flatten().to_numpy().astype("<u4").tobytes(), np.cumsum(ids.value_lengths().to_numpy()) * 4
            for word, begin, end in zip(result["word"].to_pylist(), [0, *ends.tolist()], ends.tolist(), strict=False):
                found[some[word][0]] = flat[begin:end]
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        words = [self.pattern.findall(text) for text in texts]
        distinct = {word for own in words for word in own}
        new = self.merged(distinct - self.known.keys())
        self.known |= new
        self.known_bytes += sum(len(word) + len(ids) + 144 for word, ids in new.items())  # with the objects around them
        ids = [b"".join([self.known[word] for word in own]) for own in words]
        if self.known_bytes > _KNOWN_BYTES:
            self.known, self.known_bytes = {}, 0
        return ids

    def decode(self, texts: list[np.ndarray]) -> list[bytes]:
        sizes = np.array([len(ids) for ids in texts], np.int64)
        rows = {
            "text": np.repeat(np.arange(len(texts), dtype=np.int32), sizes),
            "position": np.arange(sizes.sum()),
            "id": np.concatenate([*texts, np.zeros(0, np.int32)]).astype(np.int32),
        }
        self.db.register("tokens", pa.table(rows))
        result = self.db.sql(_DECODE).to_arrow_table()
        self.db.unregister("tokens")
        decoded = [b""] * len(texts)
        for text, letters in zip(result["text"].to_pylist(), result["letters"], strict=True):
            decoded[text] = letters.as_py().encode("latin-1")
        return decoded


def _some_texts(column: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    """Begin and end of stretches of a column with about ``most`` bytes in each."""
    totals, begin = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)), 0
    while begin < len(column):
        before = totals[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(totals, before + most, side="right")))
        yield begin, end
        begin = end


def _encoded(batches: Iterable[pa.RecordBatch], ranks) -> Iterator[pa.RecordBatch]:
    merger = _Merger(ranks.value)
    for batch in batches:
        texts = [text or "" for text in batch.column("text").to_pylist()]
        ids = merger.encode(texts)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])


def _decoded(batches: Iterable[pa.RecordBatch], ranks) -> Iterator[pa.RecordBatch]:
    merger = _Merger(ranks.value)
    for batch in batches:
        ids = batch.column("ids")
        for begin, end in _some_texts(ids, 4 * _TOKENS_AT_ONCE):
            own = [np.frombuffer(x or b"", "<u4") for x in ids.slice(begin, end - begin).to_pylist()]
            doc_id, data = batch.column("doc_id").slice(begin, end - begin), pa.array(merger.decode(own), pa.binary())
            yield pa.RecordBatch.from_arrays([doc_id, data], names=["doc_id", "data"])


def _round_trip(batches: Iterable[pa.RecordBatch], ranks, with_ids: bool) -> Iterator[pa.RecordBatch]:
    merger = _Merger(ranks.value)
    for batch in batches:
        for begin, end in _some_texts(batch.column("text"), _TEXT_AT_ONCE):
            own = batch.slice(begin, end - begin)
            ids = merger.encode([text or "" for text in own.column("text").to_pylist()])
            for first, last in _some_texts(pa.array(ids, pa.binary()), 4 * _TOKENS_AT_ONCE):
                some = ids[first:last]
                data = merger.decode([np.frombuffer(x, "<u4") for x in some])
                columns = {
                    "doc_id": own.column("doc_id").slice(first, last - first),
                    "n_tokens": [len(x) // 4 for x in some],
                    "ids_sha256": [hashlib.sha256(x).hexdigest() for x in some],
                    "decoded_sha256": [hashlib.sha256(x).hexdigest() for x in data],
                }
                if with_ids:
                    columns["ids"] = pa.array(some, pa.binary())
                yield pa.RecordBatch.from_pydict(columns)


def encode(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text") -> DataFrame:
    """The token ids of every text: doc_id, ids (little-endian unsigned 32-bit integers).

    Texts are split by :data:`PATTERN`; each distinct word of a task is merged once, by a
    recursive query that contracts its leftmost pair of least rank until none is left. There are
    no special tokens. Null and empty texts have no ids; ids and other columns may be null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    return docs.select("doc_id", F.col(text_col).alias("text")).mapInArrow(
        partial(_encoded, ranks=shared), "doc_id long, ids binary"
    )


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The bytes that the ids of :func:`encode` stand for: doc_id, data. Null ids give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    return encoded.select("doc_id", "ids").mapInArrow(partial(_decoded, ranks=shared), "doc_id long, data binary")


def round_trip(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Encode every text and decode its ids again in one pass.

    Columns: doc_id, n_tokens, ids_sha256 (of the ids as :func:`encode` gives them) and
    decoded_sha256 (which equals the text's own if the round trip is exact), then, on request,
    the ids themselves. Nulls are treated as by :func:`encode`.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary" * with_ids
    return docs.select("doc_id", F.col(text_col).alias("text")).mapInArrow(
        partial(_round_trip, ranks=shared, with_ids=with_ids), schema
    )
