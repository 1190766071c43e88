"""Joining a corpus with itself on the Jaccard similarity of word n-grams.

A text is the set of its five-word shingles.  Texts that share most shingles are found
by chosen paths: in each run a text follows the shingles that a random order, drawn anew
at every step, puts first among its own.  Two texts of similarity s take a step together
with probability s, so similar texts tend to end in the same bucket and others part soon.
A bucket that has become small is compared text by text on the whole sets; a larger one
is split by one more shingle.  Runs are repeated until a pair at the threshold is found
with the wanted probability even at the full depth of paths.

Texts with the same set count once and are expanded at the end.  A bucket that stays
large at full depth holds near copies; it is cut into blocks, and every pair of blocks
is a task of its own.  Its result is a row for each text, never a row for each pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast.io import new_run_dir
from revcast.llm import words as w
from revcast.llm.components import connected_components

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Least probability to find a pair at the threshold whose path runs to full depth; other pairs are found more surely.
RECALL = 0.99
#: Shingles on the shortest and on the longest path.
DEPTHS = (2, 4)
#: Texts of a bucket that is compared rather than split.
SMALL_BUCKET = 128
#: Texts of a block of a bucket that can't be split further.
BLOCK_TEXTS = 256

_MULTIPLIERS = np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35)


def runs_for(recall: float, similarity: float, depth: int) -> int:
    """Runs until two texts of ``similarity`` have met with probability ``recall`` on paths of ``depth`` shingles."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**depth))


def shingle_sets(hashes: np.ndarray, starts: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text, 32 bits each; a shorter text with words is one shingle."""
    grams, gram_starts = w.windows(hashes, starts, width)
    sets = []
    for i in range(len(starts) - 1):
        found = grams[gram_starts[i] : gram_starts[i + 1]]
        if not len(found) and starts[i + 1] > starts[i]:
            found = np.array([xxhash.xxh3_64_intdigest(hashes[starts[i] : starts[i + 1]].tobytes())], np.uint64)
        sets.append(np.unique((found >> np.uint64(32)).astype(np.uint32)))
    return np.concatenate(sets) if sets else np.empty(0, np.uint32), np.cumsum([0, *map(len, sets)])


def chosen_paths(shingles: np.ndarray, starts: np.ndarray, runs: int, depths: tuple[int, int] = DEPTHS) -> np.ndarray:
    """Bucket of each non-empty set in each run, at each depth from the shortest to the longest path."""
    sizes = np.diff(starts)
    paths = np.empty((len(sizes), runs, depths[1] - depths[0] + 1), np.uint64)
    for run in range(runs):
        path = w.mix(np.full(len(sizes), run + 1, np.uint64))
        for depth in range(1, depths[1] + 1):
            order = shingles ^ np.repeat((path >> np.uint64(32)).astype(np.uint32), sizes)
            for multiplier in _MULTIPLIERS:
                order *= multiplier
                order ^= order >> np.uint32(15)
            path = w.mix(path + np.minimum.reduceat(order, starts[:-1]))
            if depth >= depths[0]:
                paths[:, run, depth - depths[0]] = path
    return paths


def read_sets(docs: DataFrame, runs: int) -> DataFrame:
    """For each text its set (doc_id, set_key, shingles) and the buckets on its paths; no set without words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in w.text_chunks(batch, lower=True):
                shingles, starts = shingle_sets(*w.word_hashes(texts))
                (full,) = np.nonzero(np.diff(starts))
                if not len(full):
                    continue
                ends = np.append(starts[full], starts[-1])
                paths = chosen_paths(shingles, ends, runs)
                keys = [xxhash.xxh3_128_digest(shingles[a:b].tobytes()) for a, b in zip(ends, ends[1:])]
                width = paths.shape[1] * paths.shape[2]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(full)),
                        pa.array(keys, pa.binary()),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(shingles.view(np.int32))),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1) * width, pa.int32()), pa.array(paths.ravel().view(np.int64))),
                    ],
                    ["doc_id", "set_key", "shingles", "paths"],
                )

    named = docs.select(F.col("doc_id").cast("bigint"), "text").where("text is not null")
    return named.mapInArrow(read, "doc_id bigint, set_key binary, shingles array<int>, paths array<bigint>")


def _buckets(texts: DataFrame, runs: int, run_dir: str) -> DataFrame:
    """Buckets of two texts or more: text_id, run, bucket, members and a fingerprint of the members."""
    spark, levels = texts.sparkSession, DEPTHS[1] - DEPTHS[0] + 1
    at = F.explode(F.sequence(F.lit(0), F.lit(runs - 1)))
    waiting = texts.select("text_id", "paths", at.alias("run"))
    waiting = waiting.select("text_id", "run", F.slice("paths", F.col("run") * levels + 1, levels).alias("path"))
    done = []
    for level in range(levels):
        placed = waiting.withColumn("bucket", F.col("path")[level])
        shared = placed.groupBy("bucket").agg(
            F.count("*").alias("members"),
            F.struct(F.bit_xor(F.xxhash64("text_id")), F.bit_xor(F.xxhash64("text_id", F.lit(1)))).alias("fingerprint"),
        )
        placed.join(shared.where("members > 1"), "bucket").write.mode("errorifexists").parquet(f"{run_dir}/level-{level}")
        found = spark.read.parquet(f"{run_dir}/level-{level}")
        ends = F.lit(True) if level == levels - 1 else F.col("members") <= SMALL_BUCKET
        done.append(found.where(ends).drop("path"))
        waiting = found.where(~ends).select("text_id", "run", "path")
    buckets = done[0]
    for more in done[1:]:
        buckets = buckets.unionByName(more)
    return buckets


def compare_block_pair(table: pa.Table, similarity: float) -> pa.Table:
    """Links of the texts of one bucket, or between two of its blocks.

    A pair counts only in the first run in which the two share a bucket.  Returns for each
    linked text the smallest text_id it is connected to here, and its number of linked documents.
    """
    run = table.column("run")[0].as_py()
    text_ids, copies, blocks = (table.column(name).to_numpy() for name in ("text_id", "copies", "block"))
    earlier = np.array(table.column("buckets").to_pylist(), np.int64)[:, :run]
    sets = [np.asarray(x.values) for x in table.column("shingles")]
    sizes = np.array([len(x) for x in sets])
    _, codes, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)[seen[codes] > 1]
    codes = (np.cumsum(seen > 1) - 1)[codes[seen[codes] > 1]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], owner[order]
    for first in range(0, codes[-1] + 1 if len(codes) else 0, 8192):
        here = slice(*np.searchsorted(codes, [first, first + 8192]))
        has = np.zeros((len(sets), min(8192, codes[-1] + 1 - first)), np.float32)
        has[owner[here], codes[here] - first] = 1
        common += has @ has.T
    linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-3
    np.fill_diagonal(linked, False)
    if blocks.min() != blocks.max():
        linked &= blocks[:, None] != blocks
    root = text_ids.copy()
    while True:
        least = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
        if (least == root).all():
            break
        root = least
    new = linked.copy()
    for buckets in earlier.T:
        new &= (buckets[:, None] != buckets) | (buckets == 0)
    found = linked.any(axis=1)
    return pa.table({"text_id": text_ids[found], "root": root[found], "n_links": (new @ copies)[found]})


def link_texts(docs: DataFrame, similarity: float = MIN_SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, class_id and n_links.

    ``n_links`` counts the other documents whose sets of lower-case five-word shingles have
    a Jaccard similarity of ``similarity`` or more.  ``class_id`` is the smallest doc_id that
    can be reached over links.  A text of one to four words is linked to equal ones only.
    Texts that are null or have no words link to none and are a class of their own.  Rows
    that share an id, or have none, count as documents of their own; a class without any id
    has a null ``class_id``.
    """
    spark, run_dir = docs.sparkSession, new_run_dir(docs.sparkSession, "similar-texts")
    runs = runs_for(recall, similarity, DEPTHS[1])
    read_sets(docs, runs).withColumn("row_id", F.monotonically_increasing_id()).write.mode("errorifexists").parquet(f"{run_dir}/sets")
    sets = spark.read.parquet(f"{run_dir}/sets")
    first = sets.groupBy("set_key").agg(F.min("row_id").alias("text_id"), F.min("doc_id").alias("least_id"), F.count("*").alias("copies"), F.first("paths").alias("paths"))
    first.write.mode("errorifexists").parquet(f"{run_dir}/texts")
    texts = spark.read.parquet(f"{run_dir}/texts")

    buckets = _buckets(texts, runs, run_dir)
    once = buckets.groupBy("fingerprint", "members").agg(F.min(F.struct("run", "bucket")).alias("kept")).select("kept.bucket", F.lit(True).alias("compared"))
    marked = buckets.join(once, "bucket", "left")
    by_run = F.map_from_entries(F.collect_list(F.struct("run", "bucket")))
    compared = F.collect_list(F.when(F.col("compared"), F.struct("run", "bucket", "members")))
    of_text = marked.groupBy("text_id").agg(by_run.alias("by_run"), compared.alias("compared")).where(F.size("compared") > 0)
    all_runs = F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda run: F.coalesce(F.try_element_at("by_run", run), F.lit(0)))
    members = of_text.join(texts.select("text_id", "copies"), "text_id").join(sets.select(F.col("row_id").alias("text_id"), "shingles"), "text_id")
    members = members.select("text_id", "copies", "shingles", all_runs.alias("buckets"), F.explode("compared").alias("in"))
    blocks = F.when(F.col("in.members") > 2 * SMALL_BUCKET, F.ceil(F.col("in.members") / BLOCK_TEXTS)).otherwise(1).cast("int")
    members = members.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("text_id"), "blocks").cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.select(
        "text_id", "copies", "shingles", "buckets", "block", "in.run", "in.bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    links = members.groupBy("bucket", "low", "high").applyInArrow(lambda table: compare_block_pair(table, similarity), "text_id bigint, root bigint, n_links bigint")
    links.write.mode("errorifexists").parquet(f"{run_dir}/links")
    links = spark.read.parquet(f"{run_dir}/links")

    counts = links.groupBy("text_id").agg(F.sum("n_links").alias("linked"))
    classes = connected_components(links.select(F.col("text_id").alias("a"), F.col("root").alias("b")), f"{run_dir}/classes")
    linked = texts.drop("paths").join(counts, "text_id", "left").join(classes.toDF("text_id", "root"), "text_id", "left")
    linked = linked.withColumn("root", F.coalesce("root", "text_id"))
    linked = linked.join(linked.groupBy("root").agg(F.min("least_id").alias("class_id")), "root")
    known = sets.select("doc_id", "set_key").join(linked, "set_key").select(
        "doc_id", "class_id", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links")
    )
    wordless = docs.select(F.col("doc_id").cast("bigint")).exceptAll(known.select("doc_id"))
    return known.unionByName(wordless.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("bigint").alias("n_links")))
