"""Token ids of a corpus in compact binary files, in the order of document ids.

A file holds the ids of many documents in blocks of 1024.  A block stores its smallest
id, the differences from it packed at the bit width that nine tenths of them fit, and a
list of the others (patched frame of reference).  Behind the blocks come the offset of
each block, and the id and token count of each document, so that a reader can start at
any token:

    "PFOR" | blocks | block offsets u64 | doc ids i64 | token counts u64 | footer

    block   smallest id u32, width u8, exceptions u16, packed bits, positions u16, ids u32
    footer  blocks u64, documents u64, tokens u64, "PFOR"

All numbers are little-endian.  Packed bits start at each byte's lowest bit.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast.io import new_run_dir
from revcast.llm import files
from revcast.llm.tokens import encoder
from revcast.llm.words import text_chunks

MAGIC = b"PFOR"
BLOCK_IDS = 1024
#: Share of a block's ids, in percent, that its bit width is chosen for.
PACKED_PERCENT = 90
#: Stands for a null document id in a file.
NO_ID = -(1 << 63)
_HEADER, _FOOTER = struct.Struct("<IBH"), struct.Struct("<QQQ4s")


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Blocks of ``BLOCK_IDS`` ids each; the last one may hold fewer."""
    blocks = []
    for start in range(0, len(ids), BLOCK_IDS):
        block = ids[start : start + BLOCK_IDS]
        smallest = block.min()
        above = (block - smallest).astype("<u4")
        width = int(np.partition(above, kth := (len(above) - 1) * PACKED_PERCENT // 100)[kth]).bit_length()
        (outside,) = np.nonzero(above >> np.uint32(width)) if width < 32 else (np.empty(0, np.int64),)
        low = above.astype("<u2" if width <= 16 else "<u4")
        bits = np.unpackbits(low.view(np.uint8).reshape(len(low), -1), axis=1, bitorder="little")[:, :width]
        blocks.append(
            _HEADER.pack(smallest, width, len(outside))
            + np.packbits(bits, bitorder="little").tobytes()
            + outside.astype("<u2").tobytes()
            + block[outside].astype("<u4").tobytes()
        )
    return blocks


def decode_block(data: bytes, count: int) -> np.ndarray:
    """The ``count`` ids of one block."""
    smallest, width, exceptions = _HEADER.unpack_from(data)
    packed = -(-count * width // 8)
    expected = _HEADER.size + packed + 6 * exceptions
    if len(data) != expected:
        raise ValueError(f"a block of {len(data)} bytes where {expected} are due")
    bits = np.zeros((count, 32), np.uint8)
    found = np.unpackbits(np.frombuffer(data, np.uint8, packed, _HEADER.size), count=count * width, bitorder="little")
    bits[:, :width] = found.reshape(count, width)
    ids = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel() + np.uint32(smallest)
    at = _HEADER.size + packed
    ids[np.frombuffer(data, "<u2", exceptions, at)] = np.frombuffer(data, "<u4", exceptions, at + 2 * exceptions)
    return ids


class TokenFileWriter:
    """Writes documents' ids, one after the other, to an open file."""

    def __init__(self, file):
        self._file = file
        self._offsets, self._doc_ids, self._counts = [len(MAGIC)], [], []
        self._waiting: list[bytes] = []
        self._waiting_ids = 0
        file.write(MAGIC)

    def add(self, doc_id: int, ids: bytes) -> None:
        self._doc_ids.append(doc_id)
        self._counts.append(len(ids) // 4)
        self._waiting.append(ids)
        self._waiting_ids += len(ids) // 4
        if self._waiting_ids >= 256 * BLOCK_IDS:
            self._flush(self._waiting_ids // BLOCK_IDS * BLOCK_IDS)

    def _flush(self, count: int) -> None:
        ids = np.frombuffer(b"".join(self._waiting), "<u4")
        for block in encode_blocks(ids[:count]):
            self._file.write(block)
            self._offsets.append(self._offsets[-1] + len(block))
        self._waiting, self._waiting_ids = [ids[count:].tobytes()], len(ids) - count

    def close(self) -> tuple[int, int]:
        """Finish the file; returns its documents and tokens."""
        self._flush(self._waiting_ids)
        tokens = sum(self._counts)
        for values, kind in ((self._offsets[:-1], "<u8"), (self._doc_ids, "<i8"), (self._counts, "<u8")):
            self._file.write(np.array(values, kind).tobytes())
        self._file.write(_FOOTER.pack(len(self._offsets) - 1, len(self._doc_ids), tokens, MAGIC))
        self._file.close()
        return len(self._doc_ids), tokens


def read_documents(file) -> Iterator[tuple[int | None, np.ndarray]]:
    """Document ids and token ids of an open token file, in the file's order."""
    end = file.size() - _FOOTER.size
    blocks, documents, tokens, magic = _FOOTER.unpack(file.read_at(_FOOTER.size, end))
    index = end - 8 * blocks - 16 * documents
    if magic != MAGIC or index < len(MAGIC) or file.read_at(len(MAGIC), 0) != MAGIC:
        raise ValueError("not a complete token file")
    offsets = [*np.frombuffer(file.read_at(8 * blocks, index), "<u8").tolist(), index]
    doc_ids = np.frombuffer(file.read_at(8 * documents, index + 8 * blocks), "<i8").tolist()
    counts = np.frombuffer(file.read_at(8 * documents, end - 8 * documents), "<u8").tolist()
    if sum(counts) != tokens or blocks != -(-tokens // BLOCK_IDS):
        raise ValueError("the token counts of a token file disagree")
    parts, have, block = [], 0, 0
    for doc_id, count in zip(doc_ids, counts, strict=True):
        while have < count:
            held = min(BLOCK_IDS, tokens - block * BLOCK_IDS)
            parts.append(decode_block(file.read_at(offsets[block + 1] - offsets[block], offsets[block]), held))
            have, block = have + held, block + 1
        ids = parts[0] if len(parts) == 1 else np.concatenate(parts) if parts else np.empty(0, "<u4")
        yield None if doc_id == NO_ID else doc_id, ids[:count]
        parts, have = [ids[count:]], have - count


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2) -> DataFrame:
    """Encode ``docs`` (doc_id, text), add ``end_id`` to each and write all in ascending order of doc_id.

    Returns the manifest: path, first_token (tokens in all earlier files), documents and
    tokens of each file.  Null texts are empty, null ids come first, rows of one id stay
    next to each other.  An empty table gives no files.
    """
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = path = first = None
        for batch in batches:
            for part, texts in text_chunks(batch):
                ids = encoder(tokenizer).encode([text.decode() for text in texts])
                for doc_id, data in zip(part.column("doc_id").to_pylist(), ids, strict=True):
                    if writer is None:
                        first = NO_ID if doc_id is None else doc_id
                        path, file = files.create(folder, ".tokens")
                        writer = TokenFileWriter(file)
                    writer.add(NO_ID if doc_id is None else doc_id, data + end)
        if writer:
            documents, tokens = writer.close()
            row = {"path": path, "first_doc": first, "documents": documents, "tokens": tokens}
            yield pa.RecordBatch.from_pylist([row])

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = files.write_manifest(ordered.mapInArrow(write, "path string, first_doc bigint, documents bigint, tokens bigint"), folder)
    rows = sorted(written.collect(), key=lambda row: row["first_doc"])  # one row for each file
    firsts = accumulate((row["tokens"] for row in rows), initial=0)
    return docs.sparkSession.createDataFrame(
        [(row["path"], first, row["documents"], row["tokens"]) for row, first in zip(rows, firsts, strict=False)],
        "path string, first_token bigint, documents bigint, tokens bigint",
    )


def read_token_files(manifest: DataFrame, with_ids: bool = False) -> DataFrame:
    """Documents of the files in ``manifest``: doc_id, start, n_tokens, ids_crc32 and, if asked, ids."""
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start, rows = row["first_token"], []
                with files.open_file(row["path"]) as file:
                    for doc_id, ids in read_documents(file):
                        found = {"doc_id": doc_id, "start": start, "n_tokens": len(ids), "ids_crc32": zlib.crc32(ids.tobytes())}
                        rows.append(found | {"ids": ids.astype(np.int64)} if with_ids else found)
                        start += len(ids)
                        if len(rows) == 1000:
                            yield pa.RecordBatch.from_pylist(rows)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    spread = manifest.repartition(max(1, manifest.count()))
    return spread.mapInArrow(read, schema)


def token_file_index(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write token files of ``docs`` under the shared folder and return what they hold for each document."""
    return read_token_files(write_token_files(docs, tokenizer, new_run_dir(docs.sparkSession, "token-files")))
