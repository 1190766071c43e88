"""Quality rules: text statistics, and how much a text resembles trusted texts.

A text's words and pairs of neighbouring words are hashed into a fixed number of
buckets.  Two multinomials over the buckets are counted: one over the trusted texts,
one over the whole corpus, with each distinct text once.  A text's score is the mean over its grams of the log ratio
of the two, so it doesn't depend on length: text of another make-up than the trusted
texts scores well below them.

A few insults hardly move such a mean.  So words are also weighed by how much more often
texts labelled toxic have them than trusted texts do, and a text is as toxic as its three
worst words together.

Both thresholds come from the trusted texts, each scored as if it had no label itself: a
small share of them may fail.  Nothing is drawn at random.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast.io import cut_lineage
from revcast.llm import words as w

#: Buckets of the two multinomials; the table sent to the tasks has one number for each.
BUCKETS = 1 << 20
#: So many labelled texts of a kind are used at most (those whose id hashes lowest).
MAX_LABELLED = 50_000
#: Counts added to each bucket in proportion to the corpus, so a bucket that trusted texts lack isn't final.
SMOOTHING = 1.0
#: Texts added to those that have a word, in proportion to the labels, so a word met once or twice says little.
ADDED_TEXTS = 2.0
#: Different words of a text, the most toxic ones, that make up its toxicity.
WORST_WORDS = 3
#: Share of the trusted texts that each of the two thresholds may drop.
LOST_TRUSTED = 0.005
#: Most texts with copies whose digests are sent to all tasks (8 bytes each); more of them are joined by a shuffle.
BROADCAST_DIGESTS = 2_000_000
MIN_WORDS = 50
#: Largest share of words, in percent, in three-word runs that the text repeats.
MAX_REPEATED_PERCENT = 50

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_FIRST_BYTES = (np.arange(256) & 0xC0) != 0x80

_JUDGED = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, score double, toxicity double, base_failed boolean, kept boolean"
)


def labelled_ids(labels: DataFrame, toxic: bool, limit: int = MAX_LABELLED) -> np.ndarray:
    """Ids of texts labelled toxic, or else good and not toxic; ``limit`` at most: those whose id hashes lowest."""
    chosen = labels.where("toxic = 1" if toxic else "quality = 1 and coalesce(toxic, 0) = 0")
    ids = chosen.where("doc_id is not null").select(F.col("doc_id").cast("bigint")).distinct()
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).toArrow().column("doc_id").to_numpy()


def _gram_buckets(hashes: np.ndarray, starts: np.ndarray, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for width in (1, 2):
        grams, gram_starts = w.windows(hashes, starts, width)
        yield (grams % np.uint64(buckets)).astype(np.int64), gram_starts


def _is_in(part: pa.RecordBatch, ids: np.ndarray) -> np.ndarray:
    return pc.is_in(part.column("doc_id"), value_set=pa.array(ids, pa.int64())).to_numpy(zero_copy_only=False)


def _digests(texts: list[bytes]) -> list[int]:
    return [xxhash.xxh3_64_intdigest(text) - (1 << 63) for text in texts]


def _with_copies_together(docs: DataFrame, trusted: np.ndarray, toxic: np.ndarray) -> DataFrame:
    """Texts of ``docs`` with a digest; all rows of one text are in one partition.

    Only texts that have copies are moved.  Each task passes such a text on once for each
    label, so that even a large group of copies leaves few rows for the task that gets them all.
    """

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[tuple[int, bool, bool]] = set()
        for batch in batches:
            new = []
            for i, key in enumerate(zip(batch.column("digest").to_pylist(), _is_in(batch, trusted).tolist(), _is_in(batch, toxic).tolist(), strict=True)):
                if key not in met:
                    met.add(key)
                    new.append(i)
            yield batch.take(pa.array(new, pa.int64()))

    docs = docs.where("text is not null").withColumn("digest", F.xxhash64("text"))
    copied = cut_lineage(docs.groupBy("digest").count().where("count > 1").select("digest"))
    if copied.count() <= BROADCAST_DIGESTS:
        copied = F.broadcast(copied)
    alone, copies = (docs.join(copied, "digest", how).select(docs.columns) for how in ("left_anti", "left_semi"))
    return alone.unionByName(copies.mapInArrow(pick, copies.schema).repartition("digest"))


def _first(digests: np.ndarray, met: set[int]) -> np.ndarray:
    """Which of ``digests`` are not in ``met`` and come first; they are added to it."""
    first = np.zeros(len(digests), bool)
    for i, digest in enumerate(digests.tolist()):
        if digest not in met:
            met.add(digest)
            first[i] = True
    return first


class GramCounts:
    """Counts by bucket: grams of all texts and of trusted ones, and trusted and toxic texts that have a word."""

    def __init__(self, counts: np.ndarray, n_trusted: int, n_toxic: int):
        self.everywhere, self.in_trusted, self.trusted_texts, self.toxic_texts = counts
        self.n_trusted, self.n_toxic = n_trusted, n_toxic
        self.n_everywhere, self.n_in_trusted = int(counts[0].sum()), int(counts[1].sum())
        self.n_added = SMOOTHING * np.count_nonzero(self.everywhere)

    def log_ratios(self, grams: np.ndarray, own: np.ndarray | int = 0, n_own: int = 0) -> np.ndarray:
        """Log of the share of ``grams`` in trusted texts, less a text's ``own`` counts, over that in all texts."""
        if self.n_in_trusted <= n_own:
            return np.zeros(len(grams))
        share = np.maximum(self.everywhere[grams], 1) / self.n_everywhere
        in_trusted = (self.in_trusted[grams] - own + self.n_added * share) / (self.n_in_trusted - n_own + self.n_added)
        return np.log(in_trusted / share)

    def toxicity(self, words: np.ndarray, own: int = 0) -> np.ndarray:
        """Log of the share of toxic texts that have each word over that of trusted texts, less ``own`` of these."""
        n_trusted = self.n_trusted - own
        if not n_trusted or not self.n_toxic:
            return np.zeros(len(words))
        added = ADDED_TEXTS / (n_trusted + self.n_toxic)
        return np.log((self.toxic_texts[words] / self.n_toxic + added) / ((self.trusted_texts[words] - own) / n_trusted + added))


def count_grams(docs: DataFrame, trusted: np.ndarray, toxic: np.ndarray, buckets: int = BUCKETS) -> GramCounts:
    """Counts over ``docs``; each distinct text counts once, however many copies it has.

    Each task returns one row for each bucket that it met, so what is collected is
    bounded by ``buckets``.  The row behind the last bucket has the numbers of texts.
    """
    names = ["everywhere", "in_trusted", "trusted_texts", "toxic_texts"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((4, buckets + 1), np.int64)
        met: tuple[set[int], ...] = set(), set(), set()
        for batch in batches:
            for part, texts in w.text_chunks(batch):
                hashes, starts = w.word_hashes(texts)
                digests = part.column("digest").to_numpy()
                new = [_first(digests, met[0]), _is_in(part, trusted).copy(), _is_in(part, toxic).copy()]
                for kind in (1, 2):
                    new[kind][new[kind]] = _first(digests[new[kind]], met[kind])
                for width, (grams, gram_starts) in enumerate(_gram_buckets(hashes, starts, buckets), 1):
                    for total, which in zip(totals, new[:2]):
                        np.add.at(total, grams[np.repeat(which, np.diff(gram_starts))], 1)
                    if width == 1:
                        for total, which in zip(totals[2:], new[1:], strict=True):
                            total[buckets] += which.sum()
                            for i in np.flatnonzero(which):
                                total[np.unique(grams[gram_starts[i] : gram_starts[i + 1]])] += 1
        found = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found, *totals[:, found])], ["bucket", *names])

    schema = ", ".join(f"{name} bigint" for name in ["bucket", *names])
    rows = _with_copies_together(docs, trusted, toxic).mapInArrow(count, schema).groupBy("bucket").agg(*[F.sum(name).alias(name) for name in names]).toArrow()
    counts = np.zeros((4, buckets + 1), np.int64)
    counts[:, rows.column("bucket").to_numpy()] = [rows.column(name).to_numpy() for name in names]
    return GramCounts(counts[:, :buckets], *counts[2:, buckets].tolist())


def _worst_words(toxicity: np.ndarray, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per text, the summed ``toxicity`` (one value a word) of its ``WORST_WORDS`` most toxic different ``words``."""
    (at,) = np.nonzero(toxicity > 0)
    owner = np.searchsorted(starts, at, side="right") - 1
    order = np.lexsort((words[at], -toxicity[at], owner))
    at, owner = at[order], owner[order]
    new = (np.diff(owner, prepend=-1) != 0) | (np.diff(words[at], prepend=-1) != 0)
    at, owner = at[new], owner[new]
    rank = np.arange(len(at)) - np.searchsorted(owner, owner)
    worst = rank < WORST_WORDS
    return np.bincount(owner[worst], toxicity[at[worst]], minlength=len(starts) - 1).astype(float)


class Rules:
    """What texts are judged by: log ratio and toxicity of each bucket, least score and greatest toxicity."""

    def __init__(self, ratios: np.ndarray, toxicity: np.ndarray, min_score: float, max_toxicity: float):
        self.ratios, self.toxicity, self.min_score, self.max_toxicity = ratios, toxicity, min_score, max_toxicity


def _scores_without_label(text: bytes, counts: GramCounts) -> tuple[float, float]:
    """Score and toxicity of a trusted text as if it were not one."""
    hashes, starts = w.word_hashes([text])
    words, pairs = (grams for grams, _ in _gram_buckets(hashes, starts, len(counts.everywhere)))
    grams, own = np.unique(np.concatenate((words, pairs)), return_counts=True)
    score = counts.log_ratios(grams, own, int(own.sum())) @ own / own.sum()
    return float(score), float(_worst_words(counts.toxicity(words, 1), words, starts)[0])


def learn_rules(docs: DataFrame, labels: DataFrame, lost: float = LOST_TRUSTED) -> Rules:
    """Count the grams of ``docs`` and set thresholds that drop a share ``lost`` of the trusted texts each.

    Texts that fail by their statistics don't count for the thresholds.  Without
    trusted texts all texts score zero and none is dropped.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    trusted = labelled_ids(labels, toxic=False)
    counts = count_grams(docs, trusted, labelled_ids(labels, toxic=True))
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in w.text_chunks(batch.filter(pa.array(_is_in(batch, trusted)))):
                hashes, starts = w.word_hashes(texts)
                texts = [text for text, failed in zip(texts, _fails(np.diff(starts), _repeated_words(hashes, starts)), strict=True) if not failed]
                scores = np.array([_scores_without_label(text, shared.value) for text in texts]).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(_digests(texts), pa.int64()), *map(pa.array, scores.T)], ["digest", "score", "toxicity"])

    scores = docs.mapInArrow(score, "digest bigint, score double, toxicity double").dropDuplicates(["digest"]).toArrow()
    shared.destroy()
    every = np.arange(len(counts.everywhere))
    min_score, max_toxicity = -np.inf, np.inf
    if len(scores):
        min_score = float(np.quantile(scores.column("score").to_numpy(), lost, method="lower"))
        max_toxicity = float(np.quantile(scores.column("toxicity").to_numpy(), 1 - lost, method="higher"))
    return Rules(counts.log_ratios(every).astype(np.float32), counts.toxicity(every).astype(np.float32), min_score, max_toxicity)


def _repeated_words(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per text, the words in three-word runs that occur twice or more in it."""
    runs, run_starts = w.windows(hashes, starts, 3)
    of_text = np.repeat(np.arange(len(starts) - 1), np.diff(run_starts))
    keys = w.mix(runs + w.mix(of_text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    first = (np.arange(len(keys)) + np.repeat(starts[:-1] - run_starts[:-1], np.diff(run_starts)))[repeated]
    covered = np.zeros(len(hashes), bool)
    for k in range(3):
        covered[first + k] = True
    return w.sums(covered, starts)


def _fails(n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)


def _judge(texts: list[bytes], rules: Rules) -> dict[str, np.ndarray]:
    """Statistics, scores and verdict of each text."""
    hashes, starts = w.word_hashes(texts)
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = np.cumsum([0, *map(len, texts)])
    lines = [[line for line in text.split(b"\n") if line.strip()] for text in texts]
    total, grams = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
    for width, (found, gram_starts) in enumerate(_gram_buckets(hashes, starts, len(rules.ratios)), 1):
        total += w.sums(rules.ratios[found], gram_starts)
        grams += np.diff(gram_starts)
        if width == 1:
            toxicity = _worst_words(rules.toxicity[found], found, gram_starts)
    n_words, n_repeat_words, score = np.diff(starts), _repeated_words(hashes, starts), total / np.maximum(grams, 1)
    failed = _fails(n_words, n_repeat_words)
    return {
        "n_words": n_words,
        "word_chars": w.sums((_FIRST_BYTES & ~_SPACES)[data], bounds),
        "n_symbols": w.sums(_SYMBOLS[data], bounds),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": n_repeat_words,
        "score": score,
        "toxicity": toxicity,
        "base_failed": failed,
        "kept": ~failed & (score >= rules.min_score) & (toxicity <= rules.max_toxicity),
    }


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per text of ``docs`` (doc_id, text) with its statistics and whether it is kept.

    Words are runs of characters other than ASCII white space.  ``base_failed``: fewer
    than 50 words, or over half of them in three-word runs that the text repeats.
    ``kept``: not failed, and score and toxicity within what trusted texts have.  Null and empty texts have
    no words and fail.  Repeated rows are judged one by one and alike.  Labels that are
    null or name no text of ``docs`` don't count; without trusted texts all score zero.
    """
    rules = docs.sparkSession.sparkContext.broadcast(learn_rules(docs, labels))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in w.text_chunks(batch):
                found = _judge(texts, rules.value)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, found.values())], ["doc_id", *found])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(judge, _JUDGED)


def keep_good_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns; nothing is shuffled."""
    rules = docs.sparkSession.sparkContext.broadcast(learn_rules(docs, labels))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in w.text_chunks(batch):
                yield part.filter(pa.array(_judge(texts, rules.value)["kept"]))

    return docs.mapInArrow(keep, docs.schema)
