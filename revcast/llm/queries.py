"""The corpus operators applied to a folder of tables.

Each function takes a Spark session and the folder and returns the result over the
whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revcast.io import new_run_dir, read_table
from revcast.llm import (
    centroids, decontamination, near_vectors, packing, personal_data, quality, section_tokens, sharding, similar_texts, source_divergence, token_files, warc,
)
from revcast.llm.tokens import default_tokenizer


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics, score and verdict of every document."""
    return quality.judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document, placed in sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), default_tokenizer())


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of the benchmark, verbatim or paraphrased."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document."""
    return section_tokens.count_section_tokens(read_table(spark, folder, "documents"), default_tokenizer())


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document, joined on the similarity of five-word shingles."""
    return similar_texts.link_texts(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its WARC archive holds it."""
    return warc.archive_pages(read_table(spark, folder, "pages"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to 64 shards and return the shard in which each is found."""
    docs = read_table(spark, folder, "documents")
    placed = sharding.place_on_shards(docs, [f"shard-{i:05d}" for i in range(sharding.SHARDS)])
    return sharding.write_shards(placed, new_run_dir(spark, "shards")).select("doc_id", "slot", "shard")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from token files."""
    return token_files.token_file_index(read_table(spark, folder, "documents"), default_tokenizer())


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.report_personal_data(read_table(spark, folder, "documents"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the sources of documents within each language, and the terms that set each apart."""
    return source_divergence.audit_sources(read_table(spark, folder, "documents"))


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every usable embedding."""
    return centroids.cluster_vectors(read_table(spark, folder, "embeddings"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.95 or more."""
    return near_vectors.link_vectors(read_table(spark, folder, "embeddings"))
