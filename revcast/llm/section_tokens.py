"""Token counts of the sections of a text, when the text is encoded as a whole.

Sections encoded on their own give other counts than the text that a model reads.  So
each text is encoded once, and the character span of each token is joined with the
spans of the sections.  A token that crosses a boundary belongs to the section with
most of its characters, the first of equals, so the counts of a text's sections add up
to its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast.llm.tokens import encoder
from revcast.llm.words import text_chunks

_COLUMNS = ["doc_id", "section", "char_start", "char_end", "n_tokens", "n_crossing"]


def line_bounds(text: str) -> np.ndarray:
    """Where each line of ``text`` starts, and the text's length; a line break belongs to the line it ends."""
    breaks = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), "<u4") == ord("\n")) + 1
    return np.unique(np.concatenate(([0], breaks, [len(text)]))) if text else np.array([0, 0])


def attribute_tokens(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section, and how many of them cross a boundary.

    Token i has the characters ``starts[i]:ends[i]``; section k has ``bounds[k]:bounds[k + 1]``.
    """
    last = len(bounds) - 2
    section = np.clip(np.searchsorted(bounds, starts, side="right") - 1, 0, last)
    until = np.clip(np.searchsorted(bounds, np.maximum(ends - 1, starts), side="right") - 1, 0, last)
    (crossing,) = np.nonzero(section != until)
    for i in crossing:
        shares = np.diff(np.clip(bounds[section[i] : until[i] + 2], starts[i], ends[i]))
        section[i] += np.argmax(shares)
    return np.bincount(section, minlength=last + 1), np.bincount(section[crossing], minlength=last + 1)


def count_section_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row for each line of each text of ``docs`` (doc_id, text).

    Columns: doc_id, section (from 0), char_start, char_end, n_tokens and n_crossing, the
    tokens among them that reach into another section.  A null or empty text is one empty
    section; repeated rows are counted one by one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data in text_chunks(batch):
                texts = [text.decode() for text in data]
                found = []
                for text, tokens in zip(texts, encoder(tokenizer, spans=True).encode_spans(texts), strict=True):
                    bounds = line_bounds(text)
                    found.append((np.arange(len(bounds) - 1), bounds[:-1], bounds[1:], *attribute_tokens(tokens[:, 1], tokens[:, 2], bounds)))
                owner = np.repeat(np.arange(len(texts)), [len(x[0]) for x in found])
                columns = [pa.array(np.concatenate(x)) for x in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(owner)), columns[0].cast(pa.int32()), *columns[1:]], _COLUMNS)

    schema = "doc_id bigint, section int, char_start bigint, char_end bigint, n_tokens bigint, n_crossing bigint"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(count, schema)
