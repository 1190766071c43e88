"""How far the sources of a corpus diverge in their use of words, within each language.

Every source is a multinomial over the terms that its language uses in enough documents.
A term with probabilities p and q in two texts adds (p - q)^2 / (p + q) to their
divergence; all of it is computed in integers, so results don't depend on the order of work.

Each source keeps a sorted array of (term id, count).  Two sources are compared by
looking up the ids of the shorter array in the longer one: terms of both, of one only and
of neither are priced apart, so absent terms cost nothing.  The vocabulary is cut into
slices and the sources into blocks; a pair of blocks is co-grouped once for each slice.
That bounds what a task holds, and an array travels once for each block, not for each source.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcast.io import new_run_dir
from revcast.llm.words import text_chunks

#: Documents of a language that a term must be in.
MIN_DOCUMENTS = 10
#: Terms reported for each source: those that set it apart most from its language.
TOP_TERMS = 10
#: Parts of a whole that probabilities are counted in.
SCALE = 1_000_000_000
#: Terms of a vocabulary slice, on average.
SLICE_TERMS = 16_384
#: Sources of a block, on average.
BLOCK_SOURCES = 16
#: Different terms that a task counts before it passes them on.
HELD_TERMS = 500_000

#: Terms are runs of letters, A to Z in lower case, and of all characters beyond ASCII.
_TO_TERMS = bytes(c if c >= 0x80 or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))


def count_terms(docs: DataFrame) -> DataFrame:
    """Terms of ``docs`` (lang, source, text): lang, source, term, occurrences and documents; a term may have several rows."""

    def rows(counts: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in counts.items():
            n = len(occurrences)
            columns = [
                pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(list(occurrences), pa.binary()).cast(pa.string()),
                pa.array(list(occurrences.values()), pa.int64()), pa.array([documents[term] for term in occurrences], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "occurrences", "documents"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for batch in batches:
            for part, texts in text_chunks(batch):
                for lang, source, text in zip(part.column("lang").to_pylist(), part.column("source").to_pylist(), texts, strict=True):
                    terms = text.translate(_TO_TERMS).split()
                    occurrences, documents = counts.setdefault((lang, source), (Counter(), Counter()))
                    occurrences.update(terms)
                    documents.update(set(terms))
                if sum(len(occurrences) for occurrences, _ in counts.values()) > HELD_TERMS:
                    yield from rows(counts)
                    counts = {}
        yield from rows(counts)

    return docs.mapInArrow(count, "lang string, source string, term string, occurrences bigint, documents bigint")


def kept_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Counts of each source's terms that ``min_documents`` documents of its language have, with a number for each term."""
    of_term = Window.partitionBy("lang", "term")
    together = count_terms(docs).repartition("lang", "term")
    counted = together.groupBy("lang", "term", "source").agg(F.sum("occurrences").alias("n"), F.sum("documents").alias("documents"))
    in_language = counted.withColumn("row", F.monotonically_increasing_id()).select(
        "lang", "term", "source", "n", F.sum("n").over(of_term).alias("n_lang"),
        F.sum("documents").over(of_term).alias("documents"), F.min("row").over(of_term).alias("term_id"),
    )
    return in_language.where(F.col("documents") >= min_documents).drop("documents")


def share(count: np.ndarray | int, total: int, vocabulary: int) -> np.ndarray:
    """Smoothed probability of terms with ``count`` of ``total`` occurrences, in parts of ``SCALE``, plus one."""
    rest, whole, quotient = np.asarray(count, np.int64) + 2, max(total + 2 * vocabulary, 1), np.int64(0)
    for _ in range(3):  # long division, three digits at a time, as a billion times a count may not fit 64 bits
        rest = rest * 1000
        quotient, rest = quotient * 1000 + rest // whole, rest % whole
    return quotient + 1


def price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What terms of probability ``p`` and ``q`` add to a divergence."""
    return (p - q) ** 2 // (p + q)


class _Source:
    """One source's terms in a slice of the vocabulary."""

    def __init__(self, row: dict):
        self.name, self.block = row["source"], row["block"]
        self.ids, self.shares = np.array(row["ids"], np.int64), share(np.array(row["counts"], np.int64), row["total"], row["vocabulary"])
        self.absent = share(0, row["total"], row["vocabulary"])


def merge(one: _Source, other: _Source, slice_terms: int) -> int:
    """Divergence of two sources over all ``slice_terms`` terms of a slice."""
    short, long = sorted((one, other), key=lambda source: len(source.ids))
    at = np.searchsorted(long.ids, short.ids)
    shared = at < len(long.ids)
    shared[shared] = long.ids[at[shared]] == short.ids[shared]
    only_long = np.ones(len(long.ids), bool)
    only_long[at[shared]] = False
    neither = slice_terms - len(long.ids) - int((~shared).sum())
    return int(
        price(short.shares[shared], long.shares[at[shared]]).sum() + price(short.shares[~shared], long.absent).sum()
        + price(long.shares[only_long], short.absent).sum() + price(short.absent, long.absent) * neither
    )


def _merge_blocks(table: pa.Table) -> pa.Table:
    """Divergences over one slice between the sources of two blocks, or among those of one."""
    rows = sorted(table.to_pylist(), key=lambda row: row["source"])  # so that a pair has one order in all slices
    sources = [_Source(row) for row in rows]
    low, high = ([source for source in sources if source.block == rows[0][side]] for side in ("low", "high"))
    pairs = combinations(low, 2) if rows[0]["low"] == rows[0]["high"] else product(low, high)
    found = [(rows[0]["lang"], one.name, other.name, merge(one, other, rows[0]["slice_terms"])) for one, other in pairs]
    return pa.table([pa.array(list(column), kind) for column, kind in zip(
        zip(*found) if found else [[]] * 4, [pa.string(), pa.string(), pa.string(), pa.int64()], strict=True)], ["lang", "one", "other", "value"])


def _pair_divergences(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """Divergence of every two sources of a language: lang, one, other, value."""
    slices = F.greatest(F.ceil(F.col("vocabulary") / SLICE_TERMS), F.lit(1))
    blocks = F.ceil(F.count("*").over(Window.partitionBy("lang")) / BLOCK_SOURCES)
    cut = groups.withColumn("slices", slices).withColumn("blocks", blocks.cast("int")).withColumn("block", F.pmod(F.xxhash64("source"), "blocks").cast("int"))
    sliced = terms.join(cut.select("lang", "slices").distinct(), "lang").withColumn("slice", F.pmod(F.xxhash64("term_id"), "slices"))
    sizes = sliced.groupBy("lang", "slice").agg(F.count_distinct("term_id").alias("slice_terms"))
    found = sliced.groupBy("lang", "source", "slice").agg(F.array_sort(F.collect_list(F.struct("term_id", "n"))).alias("found"))
    grid = cut.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1)))
    arrays = grid.join(found, ["lang", "source", "slice"], "left").join(sizes, ["lang", "slice"], "left")
    of_blocks = arrays.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "lang", "slice", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "source", "block", "total", "vocabulary",
        F.coalesce("slice_terms", F.lit(0)).alias("slice_terms"),
        F.coalesce("found.term_id", F.array().cast("array<bigint>")).alias("ids"), F.coalesce("found.n", F.array().cast("array<bigint>")).alias("counts"),
    )
    merged = of_blocks.groupBy("lang", "slice", "low", "high").applyInArrow(_merge_blocks, "lang string, one string, other string, value bigint")
    return merged.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))


def _share(count: str, total: str) -> F.Column:
    return F.expr(f"1 + cast({SCALE} as decimal(10)) * ({count} + 2) div ({total} + 2 * vocabulary)")


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Divergence of sources within each language of ``docs`` (lang, source, text): lang, source, part, item, value, rank.

    Part ``pair`` has every other source of the language as item, the most different one first.
    Part ``term`` has the ``top_terms`` terms that set the source apart most from its whole language,
    out of those that it uses more.  Equal values are ranked by item.  Null text, lang and source are
    read as empty; repeated rows count each time.  A source without terms is compared as one that has
    none of them, and in a language without terms all sources are alike.  An empty table gives no rows.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "source-divergence")
    docs = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])
    kept_terms(docs, min_documents).write.mode("errorifexists").parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")
    languages = terms.groupBy("lang").agg(F.count_distinct("term_id").alias("vocabulary"), F.sum("n").alias("total_lang"))
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    groups.na.fill(0).write.mode("errorifexists").parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    divergences = _pair_divergences(terms, groups.drop("total_lang"))
    ways = F.explode(F.array(F.struct(F.col("one").alias("source"), F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("one").alias("item"))))
    pairs = divergences.select("lang", ways.alias("way"), "value").select("lang", "way.source", F.lit("pair").alias("part"), "way.item", "value")
    shares = terms.join(groups, ["lang", "source"]).select("lang", "source", "term", _share("n", "total").alias("p"), _share("n_lang", "total_lang").alias("q"))
    apart = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(apart.withColumn("rank", rank).where(F.col("rank") <= top_terms))
