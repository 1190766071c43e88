"""Packing token sequences: cut long documents and fill sequences of a fixed length.

Pieces are dealt to partitions at random and each partition is packed best-fit
decreasing.  Dual-feasible functions give a lower bound on the sequences that any
packing of the partition needs.  A partition that meets its bound is certified and
keeps its sequences, but for the emptiest one.  A partition with a gap keeps only its
full sequences.  What is left is exchanged between the partitions and packed again,
until it fits in one partition.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast.io import new_run_dir
from revcast.llm.tokens import encoder
from revcast.llm.words import text_chunks

SEQUENCE_TOKENS = 2048
#: Pieces that one task packs at once.
PARTITION_PIECES = 50_000
#: Rounds of exchange; after the last one every partition keeps what it has.
MAX_ROUNDS = 8

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def cut_documents(docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Pieces of each text's ids with ``end_id`` behind them (null text: that id alone).

    A document of more than ``sequence_tokens`` is cut so that all its pieces but the
    first have that length.  ``start`` counts its ids before the piece.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_chunks(batch):
                rows = []
                ids = encoder(tokenizer).encode([text.decode() for text in texts])
                for doc_id, data in zip(part.column("doc_id").to_pylist(), ids, strict=True):
                    data += end
                    total = len(data) // 4
                    start, stop = 0, (total - 1) % sequence_tokens + 1
                    for piece in range((total + sequence_tokens - 1) // sequence_tokens):
                        rows.append((doc_id, piece, start, stop - start, zlib.crc32(memoryview(data)[4 * start : 4 * stop])))
                        start, stop = stop, stop + sequence_tokens
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, _PIECES)


def best_fit(lengths: np.ndarray, order: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, placed in ``order``, each where the least room stays."""
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = opened = 0  # bit r of rooms: some sequence has room for r tokens
    for i in order.tolist():
        length = int(lengths[i])
        enough = rooms >> length
        if enough:
            room = length + (enough & -enough).bit_length() - 1
            sequence = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, sequence, opened = capacity, opened, opened + 1
        sequences[i], offsets[i] = sequence, capacity - room
        if room > length:
            with_room[room - length].append(sequence)
            rooms |= 1 << (room - length)
    return sequences, offsets


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    return best_fit(lengths, np.argsort(-lengths, kind="stable"), capacity)


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that any packing needs, from two families of dual-feasible functions.

    One counts lengths above ``capacity - t`` as whole and leaves out those below t,
    for every t up to half the capacity.  The other rounds multiples of 1 / (k + 1)
    down to multiples of 1 / k.
    """
    size = np.arange(capacity + 1)
    count = np.bincount(lengths, minlength=capacity + 1)
    filled, longer = np.cumsum(count * size), np.cumsum(count)
    t = np.arange(capacity // 2 + 1)
    below = np.where(t > 0, filled[np.maximum(t - 1, 0)], 0)
    best = int(np.max(-(-(filled[capacity - t] - below + capacity * (longer[-1] - longer[capacity - t])) // capacity)))
    for k in range(1, 21):
        exact = (k + 1) * size % capacity == 0
        scaled = int((count * np.where(exact, k * size, (k + 1) * size // capacity * capacity)).sum())
        best = max(best, -(-scaled // (k * capacity)))
    return best


def _pack_partition(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    pieces = pieces.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
    lengths = pieces["length"].to_numpy(np.int64)
    sequences, offsets = best_fit_decreasing(lengths, capacity)
    filled = np.bincount(sequences, weights=lengths)
    if len(filled) == least_sequences(lengths, capacity):
        keeps = np.arange(len(filled)) != np.argmin(filled)
    else:
        keeps = filled == capacity
    return pieces.assign(sequence_id=sequences, offset=offsets, settled=keeps[sequences])


def pack_pieces(
    pieces: DataFrame, run_dir: str, capacity: int = SEQUENCE_TOKENS, partition_pieces: int = PARTITION_PIECES, max_rounds: int = MAX_ROUNDS
) -> DataFrame:
    """Place every row of ``pieces`` (with doc_id, piece, length) in a sequence, gapless from offset 0.

    Each round is written under ``run_dir``, so a lost executor never repeats earlier ones.
    Lengths are 1 to ``capacity``.  Repeated rows are placed one by one.
    """
    spark = pieces.sparkSession
    schema = f"{', '.join(f'{c} {kind}' for c, kind in pieces.dtypes)}, part int, sequence_id bigint, offset bigint, settled boolean"
    waiting, placed = pieces, []
    for turn in range(max_rounds):
        parts = -(-waiting.count() // partition_pieces) or 1
        dealt = waiting.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(parts)).cast("int"))
        packed = dealt.groupBy("part").applyInPandas(lambda part: _pack_partition(part, capacity), schema)
        packed.write.mode("errorifexists").parquet(f"{run_dir}/round-{turn}")
        packed = spark.read.schema(schema).parquet(f"{run_dir}/round-{turn}")
        last = parts == 1 or turn == max_rounds - 1
        numbered = packed.withColumn("sequence_id", F.lit(turn << 52) + F.col("part").cast("bigint") * (1 << 28) + F.col("sequence_id"))
        placed.append((numbered if last else numbered.where("settled")).drop("part", "settled"))
        if last:
            break
        waiting = packed.where("not settled").select(pieces.columns)
    result = placed[0]
    for more in placed[1:]:
        result = result.unionByName(more)
    return result


def pack_documents(docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into as few sequences of ``sequence_tokens`` as can be found.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    An empty table gives no rows; null and empty texts are one end id each.
    """
    run_dir = new_run_dir(docs.sparkSession, "packing")
    cut_documents(docs, tokenizer, sequence_tokens).write.mode("errorifexists").parquet(f"{run_dir}/pieces")
    return pack_pieces(docs.sparkSession.read.schema(_PIECES).parquet(f"{run_dir}/pieces"), run_dir, sequence_tokens)
