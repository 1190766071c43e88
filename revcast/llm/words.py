"""Whole texts as flat arrays of word hashes, for operators that read every word of a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Text handled at once by one task, in bytes.  A longer single text is handled alone.
CHUNK_BYTES = 1_000_000
#: Words whose hash a Python process remembers, as long as it lives; further words are hashed each time.
REMEMBERED_WORDS = 50_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < REMEMBERED_WORDS:
            self[word] = value
        return value


_HASHES = _WordHashes()


def text_chunks(batch: pa.RecordBatch, column: str = "text", lower: bool = False) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of ``batch`` of about ``CHUNK_BYTES`` of text, with the texts as UTF-8 (null: empty).

    Arrow's pool keeps what earlier batches needed; it is given back before and after each
    batch, since Python processes live on between tasks.
    """
    pa.default_memory_pool().release_unused()
    texts = batch.column(column)
    if pa.types.is_null(texts.type):
        texts = texts.cast(pa.string())
    if lower:
        texts = pc.utf8_lower(texts)
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + CHUNK_BYTES, side="right")))
        part = texts.slice(start, stop - start).cast(pa.binary()).to_pylist()
        yield batch.slice(start, stop - start), [text or b"" for text in part]
        start = stop
    del texts
    pa.default_memory_pool().release_unused()


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words start.

    Words are separated by ASCII white space.  The second array has one entry more
    than there are texts: text i has the words ``starts[i]:starts[i + 1]``.
    """
    words: list[bytes] = []
    starts = np.zeros(len(texts) + 1, np.int64)
    for i, text in enumerate(texts):
        words += text.split()
        starts[i + 1] = len(words)
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words)), starts


def windows(hashes: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words that lies within one text, and where each text's runs start."""
    counts = np.maximum(np.diff(starts) - width + 1, 0)
    window_starts = np.concatenate(([0], np.cumsum(counts)))
    first = np.arange(window_starts[-1]) + np.repeat(starts[:-1] - window_starts[:-1], counts)
    joined = np.zeros(len(first), np.uint64)
    for k in range(width):
        joined = mix(joined + hashes[first + k])
    return joined, window_starts


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values: a bijection, so different values stay different."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each text's range."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)))
    return total[starts[1:]] - total[starts[:-1]]
