"""From raw documents to packed training sequences.

Each stage reads what the one before it wrote.  All but the last return documents with
the columns they had.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.io import new_run_dir, read_table
from revcast.llm import decontamination, packing, personal_data, quality, similar_texts
from revcast.llm.tokens import default_tokenizer


def _number() -> Column:
    """A row's id, or one beyond all usual ids, made from its text, where it has none."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(1 << 62) + F.pmod(F.xxhash64("text"), F.lit(1 << 62)))


def _without(docs: DataFrame, numbers: DataFrame) -> DataFrame:
    return docs.withColumn("_number", _number()).join(numbers.distinct().toDF("_number"), "_number", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good_texts(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of similar ones.

    Different texts of one id stay or go together.  Of rows equal in id and text one stays,
    also where they have no id.
    """
    links = similar_texts.link_texts(docs.withColumn("doc_id", _number()))
    kept = _without(docs, links.where("doc_id <> class_id").select("doc_id"))
    repeated = docs.groupBy(_number().alias("_number"), F.xxhash64("text")).count().where("count > 1").select("_number")
    if repeated.isEmpty():
        return kept
    once = kept.withColumn("_number", _number()).join(repeated.distinct(), "_number", "left_semi").dropDuplicates(["_number", "text"])
    return _without(kept, repeated).unionByName(once.select(docs.columns))


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    leaks = decontamination.find_leaks(docs.withColumn("doc_id", _number()), read_table(spark, sf_dir, "benchmark"))
    return _without(docs, leaks.select("doc_id"))


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind."""
    return personal_data.mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in sequences of 2048 tokens."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality_rules", keep_good),
    ("similar_texts", keep_one_of_similar),
    ("benchmark_leaks", drop_leaked),
    ("personal_data", mask_personal),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``; each result is kept under the shared folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.mode("errorifexists").parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
