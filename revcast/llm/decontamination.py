"""Finding benchmark items in a corpus, also where they were paraphrased.

1. Each text becomes a row of word codes; only words of the benchmark have one.
2. TF-IDF vectors of 64-word passages of the corpus span a latent space, found by a
   randomised singular value decomposition: each task multiplies its passages with a
   random matrix and back, and the sum of these products gives the space.  It has few
   directions, so words that occur together point the same way.
3. Windows of two passages are compared with the items.  Candidates are those whose
   cosine in the latent space is high, and those that have enough of an item's weight
   themselves; a word counts once a passage, however often it repeats.
4. A candidate is a leak if its longest common subsequence with the item holds nearly all
   of the item's words, or most of them and also those of its answer.  Of a long item, one
   passage is enough.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast.io import new_run_dir
from revcast.llm.words import text_chunks

#: Bytes of benchmark text that the tasks hold at once; a larger benchmark is searched in portions.
PORTION_BYTES = 16_000_000
PASSAGE_WORDS = 64
#: Directions of the latent space: far fewer than words, so that related ones merge.
LATENT_DIMS = 64
#: Item passages compared at once.
BLOCK_PASSAGES = 256
#: Word codes of texts that a task handles at once; each takes ``LATENT_DIMS`` numbers, several times over.
SLICE_WORDS = 100_000
#: Words in more than this share of the texts are left out of the vectors (not out of the later checks).
STOP_SHARE, STOP_TEXTS = 0.05, 20
#: Either makes a window a candidate: its cosine with an item, or its share of an item's weight.
MIN_COSINE, MIN_WEIGHT = 0.7, 0.4
#: Shares of an item's words that a leak keeps in order: without and with its answer; and of the answer.
VERBATIM, PARAPHRASED, ANSWERED = 0.85, 0.6, 0.8
#: Words at an item's end that count as its answer when it has none of its own.
ANSWER_WORDS = 6

_LEAKS = "doc_id bigint, item_id bigint, first_word bigint, overlap double"
_TO_SPACE = bytes(32 if chr(i) in "\t\n\v\f\r!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else i for i in range(256))


class _Codes(dict):
    def __missing__(self, word: bytes) -> int:
        return -1


def split_words(text: bytes) -> list[bytes]:
    """Words of a lower-case text without ASCII punctuation."""
    return text.translate(_TO_SPACE).split()


class Item:
    """A benchmark item: codes of its words and its answer, and the bits of each code's places in them."""

    def __init__(self, item_id: int, words: list[int], answer: list[int]):
        self.item_id, self.words = item_id, np.array(words, np.int64)
        self.answer = answer or words[-ANSWER_WORDS:]

    @functools.cached_property
    def places(self) -> dict[int, int]:
        return self._places(self.words.tolist())

    @functools.cached_property
    def answer_places(self) -> dict[int, int]:
        return self._places(self.answer)

    @staticmethod
    def _places(words: list[int]) -> dict[int, int]:
        places: dict[int, int] = {}
        for i, word in enumerate(words):
            places[word] = places.get(word, 0) | 1 << i
        return places


def common_subsequence(places: dict[int, int], length: int, words: list[int]) -> int:
    """Length of the longest common subsequence of ``words`` and a sequence given by its places; bits stand for cells."""
    full = (1 << length) - 1
    row = full
    for word in words:
        if at := places.get(word):
            both = row & at
            row = ((row + both) | (row - both)) & full
    return length - row.bit_count()


def benchmark_portions(benchmark: DataFrame) -> list[DataFrame]:
    """Items of ``benchmark`` that have a text (item_id, text, answer), in portions of about ``PORTION_BYTES``."""
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    rows = benchmark.where("text is not null").select(F.col("item_id").cast("bigint"), F.lower("text").alias("text"), F.lower(answer).alias("answer"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text") + F.coalesce(F.octet_length("answer"), F.lit(0))), F.lit(0))).first()[0]
    n = -(-size // PORTION_BYTES)
    return [rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i) for i in range(n)]


def load_items(portion: DataFrame) -> tuple[list[Item], dict[bytes, int]]:
    """Items of one portion of a benchmark and the codes of their words."""
    codes: dict[bytes, int] = {}
    coded = lambda text: [codes.setdefault(word, len(codes)) for word in split_words((text or "").encode())]
    items = [Item(row["item_id"], coded(row["text"]), coded(row["answer"])) for row in portion.orderBy("item_id", "text").collect() if split_words(row["text"].encode())]
    return items, codes


def encode_words(docs: DataFrame, codes: dict[bytes, int]) -> DataFrame:
    """doc_id and words of each text with one word of the benchmark or more: codes in order, -1 for other words."""
    table = docs.sparkSession.sparkContext.broadcast(codes)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code_of = _Codes(table.value).__getitem__
        for batch in batches:
            for part, texts in text_chunks(batch, lower=True):
                found = [list(map(code_of, split_words(text))) for text in texts]
                values = pa.array(np.concatenate([np.array(x, np.int32) for x in found]))
                ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(ends, values)], ["doc_id", "words"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").where("text is not null").mapInArrow(encode, "doc_id bigint, words array<int>")


def _passages(column: pa.ListArray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of a column of word codes: number of the first row, codes, starts of the rows, and each code's passage."""
    offsets, values = column.offsets.to_numpy().astype(np.int64), column.values.to_numpy(zero_copy_only=False)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_WORDS, side="right")) - 1)
        starts = offsets[row : stop + 1] - offsets[row]
        lengths = np.diff(starts)
        first = np.concatenate(([0], np.cumsum(-(-lengths // PASSAGE_WORDS))))
        place = np.arange(starts[-1]) - np.repeat(starts[:-1], lengths)
        yield row, values[offsets[row] : offsets[stop]], starts, np.repeat(first[:-1], lengths) + place // PASSAGE_WORDS
        row = stop


def word_weights(coded: DataFrame, items: list[Item], size: int) -> np.ndarray:
    """Inverse text frequency of each code over all texts; 0 for stop words and, at the end, for unknown ones.

    An item that would keep fewer than four words keeps all.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(size + 1, np.int64), 0
        for batch in batches:
            for _, codes, starts, _ in _passages(batch.column("words")):
                owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
                seen = np.unique(owner * (size + 1) + codes % (size + 1))
                total += np.bincount(seen % (size + 1), minlength=size + 1)
            texts += len(batch)
        total[size] = texts
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)), pa.array(total)], ["code", "texts"])

    rows = coded.mapInArrow(count, "code bigint, texts bigint").groupBy("code").agg(F.sum("texts").alias("texts")).toPandas()
    texts = np.zeros(size + 1)
    texts[rows["code"]] = rows["texts"]
    weights = np.log1p((texts[size] + 1) / (texts + 1))
    stop = texts > max(STOP_TEXTS, STOP_SHARE * texts[size])
    for item in items:
        if (~stop[np.unique(item.words)]).sum() < 4:
            stop[item.words] = False
    weights[stop] = weights[size] = 0
    return weights.astype(np.float32)


def latent_space(coded: DataFrame, weights: np.ndarray, dims: int = LATENT_DIMS) -> np.ndarray:
    """Main directions of the corpus passages, one column each.

    One pass: with C the passages' product sum and R random, C R is summed over the tasks
    and C's decomposition follows from it and R alone.  Each task returns a sum of the size
    of the result.
    """
    size = len(weights) - 1
    dims = min(dims, size)
    random = np.linalg.qr(np.random.default_rng(0).standard_normal((size, dims)))[0].astype(np.float32)
    rows_of_block = 256

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, dims), np.float32)
        for batch in batches:
            for _, codes, _, passage in _passages(batch.column("words")):
                (at,) = np.nonzero(weights[codes])
                if not len(at):
                    continue
                code, weight = codes[at], weights[codes[at], None]
                starts = np.flatnonzero(np.diff(passage[at], prepend=-1))
                projected = np.add.reduceat(weight * random[code], starts)
                back = weight * np.repeat(projected, np.diff(np.append(starts, len(at))), axis=0)
                order = np.argsort(code, kind="stable")
                firsts = np.flatnonzero(np.diff(code[order], prepend=-1))
                total[code[order][firsts]] += np.add.reduceat(back[order], firsts)
        for block in range(0, size, rows_of_block):
            yield pa.RecordBatch.from_pydict({"block": [block], "sums": [total[block : block + rows_of_block].tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                sums[row["block"]] = sums.get(row["block"], 0) + np.frombuffer(row["sums"], np.float32)
        for block, values in sums.items():
            yield pa.RecordBatch.from_pydict({"block": [block], "sums": [values.tobytes()]})

    schema = "block bigint, sums binary"
    rows = coded.mapInArrow(multiply, schema).repartition("block").mapInArrow(add, schema).collect()
    product = np.zeros((size, dims))
    for block, sums in rows:
        product[block : block + rows_of_block] = np.frombuffer(sums, np.float32).reshape(-1, dims)
    product += (shift := max(1e-6 * np.linalg.norm(product), 1e-6)) * random
    core = random.T.astype(float) @ product
    root = np.linalg.cholesky((core + core.T) / 2 + shift * np.eye(dims))
    return np.linalg.svd(np.linalg.solve(root, product.T).T, full_matrices=False)[0].astype(np.float32)


def check_candidate(item: Item, words: np.ndarray) -> tuple[float, int]:
    """Largest share of an item's words kept in order by a stretch of ``words`` a quarter longer than it, and where.

    The share is 0 if no stretch makes a leak.
    """
    length = len(item.words)
    step = max(1, length // 4)
    best = (0.0, 0)
    for start in range(0, max(1, len(words) - length), step):
        stretch = words[start : start + length + step].tolist()
        share = common_subsequence(item.places, length, stretch) / length
        if share > best[0] and (
            share >= VERBATIM
            or share >= PARAPHRASED
            and common_subsequence(item.answer_places, len(item.answer), stretch) >= ANSWERED * len(item.answer)
        ):
            best = share, start
    return best


def item_passages(words: np.ndarray) -> list[np.ndarray]:
    """An item's words, or of a long item passages that overlap by half or more, so that a copied part holds a whole one."""
    last = max(0, len(words) - PASSAGE_WORDS)
    starts = np.linspace(0, last, 1 - (-last // (PASSAGE_WORDS // 2))).astype(int)
    return [words[start : start + PASSAGE_WORDS] for start in starts]


class Block(NamedTuple):
    """Item passages that are compared at once: their words in the order of codes, and their vectors."""

    first: int
    codes: np.ndarray
    owners: np.ndarray
    norms: np.ndarray
    latent: np.ndarray


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def build_blocks(passages: list[np.ndarray], weights: np.ndarray, space: np.ndarray) -> list[Block]:
    """``passages`` (codes of words) in blocks; each needs a word with a weight."""
    blocks = []
    for first in range(0, len(passages), BLOCK_PASSAGES):
        sets = [words[weights[words] > 0] for words in map(np.unique, passages[first : first + BLOCK_PASSAGES])]
        starts, codes = np.cumsum([0, *map(len, sets)])[:-1], np.concatenate(sets)
        norms, latent = np.add.reduceat(weights[codes] ** 2, starts), np.add.reduceat(weights[codes, None] * space[codes], starts)
        order = np.argsort(codes, kind="stable")
        blocks.append(Block(first, codes[order], np.repeat(np.arange(len(sets)), list(map(len, sets)))[order], norms, _unit(latent)))
    return blocks


def shared_weight(block: Block, codes: np.ndarray, cells: np.ndarray, n_cells: int, weights: np.ndarray) -> np.ndarray:
    """Weight that each of ``n_cells`` passages, given by ``codes`` and their ``cells``, shares with each one of the block."""
    low, high = (np.searchsorted(block.codes, codes, side=side) for side in ("left", "right"))
    counts, width = high - low, len(block.norms)
    at = np.arange(counts.sum()) + np.repeat(high - np.cumsum(counts), counts)
    pairs = np.repeat(cells, counts) * width + block.owners[at]
    return np.bincount(pairs, np.repeat(weights[codes] ** 2, counts), minlength=n_cells * width).reshape(n_cells, width)


def _search(coded: DataFrame, items: list[Item], queries: list[tuple[int, np.ndarray]], weights: np.ndarray, min_cosine: float) -> DataFrame:
    """Leaks of the items that ``queries`` (item number, codes of a passage of it) stand for."""
    space = latent_space(coded, weights)
    blocks = build_blocks([words for _, words in queries], weights, space)
    parts = [Item(items[item].item_id, words.tolist(), []) if len(words) < len(items[item].words) else None for item, words in queries]
    shared = coded.sparkSession.sparkContext.broadcast((items, [item for item, _ in queries], parts, weights, space, blocks))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, of_query, parts, weights, space, blocks = shared.value
        for batch in batches:
            doc_ids, found = batch.column("doc_id"), []
            for first_row, codes, starts, passage in _passages(batch.column("words")):
                (at,) = np.nonzero(weights[codes])
                if not len(at):
                    continue
                at = at[np.sort(np.unique(passage[at] * len(weights) + codes[at], return_index=True)[1])]
                begins = np.flatnonzero(np.diff(passage[at], prepend=-1))
                cells = passage[at][begins]
                owner = np.searchsorted(starts, at[begins], side="right") - 1
                cell_of = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(at))))
                joined = np.flatnonzero((np.diff(cells) == 1) & (np.diff(owner) == 0))
                sums = np.add.reduceat(weights[codes[at], None] * space[codes[at]], begins)
                windows = sums.copy()
                windows[joined] += sums[joined + 1]
                windows = _unit(windows)
                best: dict[tuple[int, int], tuple[float, int]] = {}
                for block in blocks:
                    weight = shared_weight(block, codes[at], cell_of, len(begins), weights)
                    enough = weight.copy()
                    enough[joined] += weight[joined + 1]
                    candidates = (enough >= MIN_WEIGHT * block.norms) | (windows @ block.latent.T >= min_cosine)
                    for window, number in zip(*np.nonzero(candidates), strict=True):
                        query = block.first + int(number)
                        row, item = owner[window], items[of_query[query]]
                        place = (at[begins[window]] - starts[row]) // PASSAGE_WORDS * PASSAGE_WORDS
                        margin = len(item.words) if len(item.words) > PASSAGE_WORDS else 0
                        low = max(0, place - margin)
                        words = codes[starts[row] : starts[row + 1]][low : place + 2 * PASSAGE_WORDS + margin]
                        share, start = check_candidate(item, words)
                        if not share and (part := parts[query]):
                            share, start = check_candidate(part, words)
                            share *= len(part.words) / len(item.words)
                        key = first_row + int(row), of_query[query]
                        if share > best.get(key, (0.0, 0))[0]:
                            best[key] = share, int(low + start)
                found += [(doc_ids[row].as_py(), items[item].item_id, start, share) for (row, item), (share, start) in best.items()]
            if found:
                columns = [pa.array(x) for x in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "first_word", "overlap"])

    return coded.mapInArrow(search, _LEAKS)


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Documents of ``docs`` (doc_id, text) that hold an item of ``benchmark`` (item_id, text, maybe answer).

    One row per document and item: doc_id, item_id, first_word (about where it starts) and
    overlap, the share of the item's words found in order.  Null and empty texts have no
    leaks and null or empty items are found nowhere; without items the result is empty.
    Items of over 64 words are searched by passages; one passage found is a leak.
    """
    spark, leaks = docs.sparkSession, []
    for portion in benchmark_portions(benchmark):
        items, codes = load_items(portion)
        if not items:
            continue
        folder = f"{new_run_dir(spark, 'decontamination')}/words"
        encode_words(docs, codes).write.mode("errorifexists").parquet(folder)
        coded = spark.read.parquet(folder)
        weights = word_weights(coded, items, len(codes))
        queries = [(number, words) for number, item in enumerate(items) for words in item_passages(item.words) if weights[words].any()]
        if queries:
            leaks.append(_search(coded, items, queries, weights, min_cosine))
    return functools.reduce(DataFrame.unionByName, leaks) if leaks else spark.createDataFrame([], _LEAKS)
