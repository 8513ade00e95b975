"""Web archives packaged in ZIP files: written by Spark tasks, and read in ranges without unpacking.

A package holds ``archive/pages.warc.gz``, in which every record is a gzip member of its own,
and ``indexes/index.cdxj``, which has the offset and length of each. Both are stored, not
compressed again, so that a record's place in the package is known from the directory and index.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import struct
import zipfile
from collections.abc import Iterable, Iterator
from functools import partial
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.llm.stored import stored
from runledger.operators.joins import salted_join
from runledger.session import fresh_path

LEAST_REVISITED = 100  # bytes; shorter payloads are stored each time
_SPLIT = 8 << 20  # bytes of an archive that a task reads at once

_RECORDS = (
    "record_id string, record_type string, refers_to string, target_uri string, "
    "payload_length long, payload_digest string, payload binary"
)
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Spark path and the path within it."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "file:///", uri)))


# ---- writing


def _record(row: dict, date: str) -> bytes:
    payload = row["payload"] or b""
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if row['refers_to'] is None else 'revisit'}",
        f"WARC-Record-ID: <{row['record_id']}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{row['payload_digest']}",
        "Content-Type: application/http; msgtype=response",
    ]
    if row["target_uri"] is not None:
        head.append(f"WARC-Target-URI: {quote(row['target_uri'], safe='!#$%&\'()*+,/:;=?@[]~')}")
    if row["refers_to"] is not None:
        head += [f"WARC-Refers-To: <{row['refers_to']}>", f"WARC-Profile: {_REVISIT}"]
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if row["refers_to"] is None:
        block += payload
    head.append(f"Content-Length: {len(block)}")
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _packaged(batches: Iterable[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    """Write one package for a partition; a repeated attempt replaces it as a whole."""
    context = TaskContext.get()
    system, base = open_file_system(folder)
    final, own = f"{base}/part-{context.partitionId():05d}.zip", f"{base}/_attempt-{context.taskAttemptId()}.zip"
    index, offset = [], 0
    with system.open_output_stream(own) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(zipfile.ZipInfo("archive/pages.warc.gz"), "w", force_zip64=True) as archive:
            for batch in batches:
                for row in batch.to_pylist():
                    archive.write(data := _record(row, date))
                    place = {"filename": "pages.warc.gz", "offset": str(offset), "length": str(len(data))}
                    index.append(f"{row['record_id']} {re.sub('[^0-9]', '', date)} {json.dumps(place)}\n")
                    offset += len(data)
        with package.open(zipfile.ZipInfo("indexes/index.cdxj"), "w", force_zip64=True) as member:
            member.writelines(line.encode() for line in index)
    system.move(own, final)
    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/part-{context.partitionId():05d}.zip"]})


def _urn(column: str) -> Column:
    return F.concat(F.lit("urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")))


def write_archives(pages: DataFrame, folder: str | None = None, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every page into packages in ``folder`` (a new shared one) and list their paths.

    ``pages`` has page_id, url and html. Of pages with equal html of at least 100 bytes, the one
    with the smallest page_id is stored as a response, and the others as revisits that refer to
    it. A null html is an empty payload. Pages without an id are stored in full, as are repeated
    rows of the first page. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", F.col("url").alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumn("payload_digest", F.sha2("payload", 256))
    firsts = (
        rows.where(F.octet_length("payload") >= LEAST_REVISITED)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    records = salted_join(rows, firsts, ["payload_digest"], "page_id", "left").select(
        _urn("page_id").alias("record_id"),
        F.when(F.col("page_id") != F.col("first"), _urn("first")).alias("refers_to"),
        "target_uri",
        "payload_digest",
        "payload",
    )
    folder = folder or fresh_path(pages.sparkSession, "web-archives")
    system, base = open_file_system(folder)
    system.create_dir(base, recursive=True)
    return stored(records.mapInArrow(partial(_packaged, folder=folder, date=date), "path string"), "archive-paths")


# ---- reading


class Member(NamedTuple):
    """An entry of a ZIP directory."""

    name: str
    stored: bool
    size: int
    header_at: int


def _wide(extra: bytes, size: int, packed: int, at: int) -> tuple[int, int]:
    """The size and offset of an entry, from its ZIP64 field where the short ones are full."""
    while len(extra) >= 4:
        kind, length = struct.unpack_from("<HH", extra)
        if kind == 1:
            numbers = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
            size = next(numbers) if size == 0xFFFFFFFF else size
            packed = next(numbers) if packed == 0xFFFFFFFF else packed
            at = next(numbers) if at == 0xFFFFFFFF else at
        extra = extra[4 + length :]
    return size, at


def zip_members(file: pa.NativeFile) -> list[Member]:
    """The members that a package's central directory lists; only the end of the file is read."""
    size = file.size()
    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    length, begin = struct.unpack_from("<II", tail, end + 12)
    if tail[max(0, end - 20) : end].startswith(b"PK\6\7"):
        (at,) = struct.unpack_from("<Q", tail, end - 12)
        length, begin = struct.unpack_from("<QQ", file.read_at(56, at), 40)
    directory, members, at = file.read_at(length, begin), [], 0
    while directory[at : at + 4] == b"PK\1\2":
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, whole, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        (header_at,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + n_name].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        members.append(Member(name, method == 0, *_wide(extra, whole, packed, header_at)))
        at += 46 + n_name + n_extra + n_comment
    return members


def _data_at(file: pa.NativeFile, member: Member) -> int:
    n_name, n_extra = struct.unpack_from("<HH", file.read_at(30, member.header_at), 26)
    return member.header_at + 30 + n_name + n_extra


def _splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of each package's archives, cut between records where an index tells their places."""
    for batch in batches:
        for path in batch.column("path").to_pylist():
            system, own = open_file_system(path)
            with system.open_input_file(own) as file:
                members = zip_members(file)
                cuts = {}
                for member in members:
                    if member.stored and re.search(r"\.cdxj?$", member.name):
                        for line in file.read_at(member.size, _data_at(file, member)).splitlines():
                            place = json.loads(line[line.index(b"{") :])
                            cuts.setdefault(place["filename"], []).append(int(place["offset"]))
                for member in members:
                    if not re.search(r"\.warc(\.gz)?$", member.name):
                        continue
                    base, begin = _data_at(file, member) if member.stored else member.header_at, 0
                    places = sorted(cuts.get(member.name.rpartition("/")[2], [])) if member.stored else []
                    ranges = []
                    for cut in [*places, member.size]:
                        if cut - begin >= _SPLIT or cut == member.size > begin:
                            ranges.append((begin, cut))
                            begin = cut
                    if ranges:
                        yield pa.RecordBatch.from_pydict(
                            {
                                "path": [path] * len(ranges),
                                "begin": [base + a for a, _ in ranges],
                                "length": [b - a for a, b in ranges],
                                "zipped": [member.name.endswith(".gz")] * len(ranges),
                                "stored": [member.stored] * len(ranges),
                            }
                        )


def _headers(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def parse_records(stream: BinaryIO) -> Iterator[tuple]:
    """The records of an uncompressed WARC stream, as rows of what :func:`read_archives` returns."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the blank lines between records
        fields = _headers(stream)
        block = io.BytesIO(stream.read(int(fields.get("content-length", 0))))
        length = None
        if fields.get("content-type", "").startswith("application/http"):
            block.readline()
            length = _headers(block).get("content-length")
        revisit = fields.get("warc-type") == "revisit"
        payload = None if revisit else block.read()
        digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
        yield (
            fields.get("warc-record-id", "").strip("<>") or None,
            fields.get("warc-type"),
            fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            fields.get("warc-target-uri"),
            (int(length) if length else None) if revisit else len(payload),
            digest if revisit else hashlib.sha256(payload).hexdigest(),
            payload,
        )


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in _RECORDS.split(", ")]
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
    for batch in batches:
        for split in batch.to_pylist():
            system, own = open_file_system(split["path"])
            with system.open_input_file(own) as file:
                if split["stored"]:
                    file.seek(split["begin"])
                    part: BinaryIO = io.BufferedReader(_Range(file, split["length"]), 1 << 20)
                else:
                    part = _unpacked(file, split["begin"])
                rows, held = [], 0
                for row in parse_records(gzip.GzipFile(fileobj=part) if split["zipped"] else part):
                    rows.append(row)
                    held += row[4] or 0
                    if held > _SPLIT:
                        yield _as_batch(rows, names, kinds)
                        rows, held = [], 0
                if rows:
                    yield _as_batch(rows, names, kinds)


def _unpacked(file: pa.NativeFile, header_at: int) -> BinaryIO:
    """The content of a compressed member; fails if it can't be unpacked."""
    package = zipfile.ZipFile(file)
    return package.open(next(info for info in package.infolist() if info.header_offset == header_at))


def _as_batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    arrays = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names=names)


class _Range(io.RawIOBase):
    """The next ``length`` bytes of an open file, as a file of its own."""

    def __init__(self, file: pa.NativeFile, length: int):
        self.file, self.left = file, length

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self.file.read(min(len(buffer), self.left))
        buffer[: len(data)] = data
        self.left -= len(data)
        return len(data)


def read_archives(paths: DataFrame) -> DataFrame:
    """All records of the ZIP packages in ``paths`` (path).

    Returns record_id, record_type, refers_to, target_uri, payload_length and payload_digest (lower-
    case hexadecimal SHA-256; both of the full payload, for revisits as their headers state
    them) and payload (null for revisits). Packages are never extracted: a first pass reads the
    ZIP and ZIP64 directories and the indexes, and ranges of stored archives are then read by as
    many tasks as there are ranges. An archive without an index is one range, as is one that the
    package holds compressed, which is unpacked while it is read. Null paths are left out.
    """
    splits = paths.where("path IS NOT NULL").mapInArrow(_splits, "path string, begin long, length long, zipped boolean, stored boolean")
    splits = stored(splits, "archive-ranges")
    return splits.repartition(max(1, splits.count())).mapInArrow(_read, _RECORDS)
