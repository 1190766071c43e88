"""Web pages in Zstandard-compressed WARC archives.

An archive starts with a skippable frame that holds a compression dictionary, trained
on its first records.  Then comes one frame for each record, so a record can be read
without those before it.  A page with the payload of an earlier one (the smallest page
id counts as the earliest) becomes a revisit record: HTTP headers and a reference, but
no payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast.io import new_run_dir
from revcast.llm import files

#: Magic number of the skippable frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64_000
#: The dictionary is trained on the first records of an archive, up to so many bytes.
SAMPLE_BYTES = 2_000_000
#: Uncompressed bytes after which a task starts another archive.
ARCHIVE_BYTES = 1_000_000_000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_READ_BYTES = 1 << 16
_END = b"\r\n\r\n"
_SCHEMA = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit when ``refers_to`` names another page."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda x: f"%{ord(x[0]):02X}", url)
    if refers_to is not None:
        headers |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + _END


def parse_record(record: bytes) -> dict:
    """Fields of one record and its payload (None for a revisit); an error if headers or lengths don't hold."""
    head, _, rest = record.partition(_END)
    version, *lines = head.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    block = rest[: int(headers["Content-Length"])]
    if version != "WARC/1.1" or rest != block + _END:
        raise ValueError(f"record {headers.get('WARC-Record-ID')} has another version or length than it states")
    http, _, payload = block.partition(_END)
    size = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = headers["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"the payload of record {headers['WARC-Record-ID']} isn't the one that its headers state")
    number = lambda name: int(found[1]) if (found := re.fullmatch(r"<urn:page:(-?\d+)>", headers.get(name, ""))) else None
    return {
        "page_id": number("WARC-Record-ID"),
        "url": headers.get("WARC-Target-URI"),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": headers["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload": None if revisit else payload,
    }


class ArchiveWriter:
    """Compresses records to an open file, each in a frame of its own."""

    def __init__(self, file):
        self._file = file
        self._compressor = None
        self._first: list[bytes] = []
        self.records = self.size = 0

    def add(self, record: bytes) -> None:
        self.records += 1
        self.size += len(record)
        if self._compressor:
            self._file.write(self._compressor.compress(record))
            return
        self._first.append(record)
        if self.size >= SAMPLE_BYTES:
            self._start()

    def _start(self) -> None:
        dictionary = None
        try:
            samples = [record[: 16 * 1024] for record in self._first]
            dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=1024, d=8)
        except zstandard.ZstdError:  # too few or too short records for one
            pass
        if dictionary:
            content = dictionary.as_bytes()
            self._file.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        self._compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
        for record in self._first:
            self._file.write(self._compressor.compress(record))
        self._first = []

    def close(self) -> int:
        if not self._compressor:
            self._start()
        self._file.close()
        return self.records


def read_archive(file) -> Iterator[bytes]:
    """Records of an open archive, one frame at a time."""
    rest = file.read(8)
    decompressor = zstandard.ZstdDecompressor()
    if len(rest) == 8 and (frame := struct.unpack("<II", rest))[0] == DICTIONARY_FRAME:
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(file.read(frame[1])))
        rest = b""
    while rest := rest or file.read(_READ_BYTES):
        record, parts = decompressor.decompressobj(), []
        while True:
            parts.append(record.decompress(rest))
            if record.eof:
                break
            if not (rest := file.read(_READ_BYTES)):
                raise ValueError("the last record of an archive is cut off")
        rest = record.unused_data
        yield b"".join(parts)


def refer_copies(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``pages`` with refers_to: the smallest page_id of the same payload, null for that page itself.

    Payloads under ``min_bytes`` refer to none.  A null page is an empty one.  What is
    grouped are digests, combined before the shuffle; the join can split a digest that
    very many pages share.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("bigint"), "url", "html", F.sha2(payload, 256).alias("digest"))
    large = pages.where(F.length(payload) >= min_bytes)
    shared = large.groupBy("digest").agg(F.min("page_id").alias("first_page"), F.count("*").alias("copies")).where("copies > 1")
    joined = pages.join(shared, "digest", "left")
    return joined.select("page_id", "url", "html", F.when(F.col("first_page") != F.col("page_id"), F.col("first_page")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: datetime | None = None) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html, refers_to); returns path and records of each archive."""
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = writer = None
        for batch in batches:
            for row in batch.to_pylist():
                if writer and writer.size >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_pylist([{"path": path, "records": writer.close()}])
                    writer = None
                if writer is None:
                    path, file = files.create(folder, ".warc.zst")
                    writer = ArchiveWriter(file)
                writer.add(build_record(row["page_id"], row["url"], (row["html"] or "").encode(), row["refers_to"], stamp))
        if writer:
            yield pa.RecordBatch.from_pylist([{"path": path, "records": writer.close()}])

    return files.write_manifest(pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "path string, records bigint"), folder)


def read_archives(manifest: DataFrame, with_payload: bool = False) -> DataFrame:
    """Records of the archives in ``manifest``, checked one by one; with the payload if asked."""
    names = [part.split()[0] for part in _SCHEMA.split(", ")] + ["payload"] * with_payload

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found, records = [], 0
                with files.open_file(row["path"]) as file:
                    for record in map(parse_record, read_archive(file)):
                        found.append({name: record[name] for name in names})
                        records += 1
                        if len(found) == 500:
                            yield _batch(found)
                            found = []
                if records != row["records"]:
                    raise ValueError(f"{row['path']} has {records} records where {row['records']} were written")
                if found:
                    yield _batch(found)

    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    arrow = pa.schema(list(zip(names, kinds, strict=False)))
    _batch = lambda rows: pa.RecordBatch.from_pylist(rows, schema=arrow)
    return manifest.repartition(max(1, manifest.count())).mapInArrow(read, _SCHEMA + ", payload binary" * with_payload)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive all ``pages`` (page_id, url, html) under the shared folder and return what the archives hold.

    One row per page: page_id, url, payload_bytes, payload_digest (bare base32 SHA-1),
    record_type and refers_to.  Null pages are empty payloads; rows that repeat a page id
    get a record each; an empty table gives no archive.
    """
    return read_archives(write_archives(refer_copies(pages), new_run_dir(pages.sparkSession, "archives")))
