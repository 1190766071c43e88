"""Incremental ingest of newly landed files into the canonical transaction table.

Layout under ``table_dir``:

* ``data/run=<id>/``      canonical lines written by one commit unit,
* ``quarantine/run=<id>/`` its impossible-date lines,
* ``commits/run=<id>/``    one row per file of that unit, written last as one file.

The table is the data of committed units only.  A load stopped after writing
data but before its commit record leaves invisible data, and its files stay
pending, so the next run loads them again under a new id: nothing is lost and
nothing repeats.  Files are taken in ``landed_at`` order, whatever their sale
dates, so a file landing late is still loaded.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.io import cut_lineage
from revcast.operators import canonical
from revcast.sources import landing

COMMIT_SCHEMA = "run string, source_path string, landed_at timestamp_ntz"


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def committed_files(spark: SparkSession, table_dir: str) -> DataFrame:
    return _read_or_empty(spark, f"{table_dir}/commits", COMMIT_SCHEMA)


def pending_files(spark: SparkSession, feed_files: DataFrame, table_dir: str) -> DataFrame:
    """Fetched data files not yet committed, in landing order."""
    done = committed_files(spark, table_dir).select(F.col("source_path").alias("path"))
    return (
        landing.fetched_files(feed_files)
        .join(done, "path", "left_anti")
        .select("path", "landed_at")
        .orderBy("landed_at", "path")
    )


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed canonical transactions."""
    runs = committed_files(spark, table_dir).select("run").distinct()
    schema = (
        "source_path string, row_in_file int, country string, customer_id bigint, invoice string, "
        "price double, stream_id string, times_viewed bigint, year int, month int, day int, date date, "
        "run string"
    )
    data = _read_or_empty(spark, f"{table_dir}/data", schema)
    return data.join(runs, "run", "left_semi").select(*canonical.CANONICAL_COLUMNS)


def load_unit(spark: SparkSession, feed_files: DataFrame, invoice_lines: DataFrame, files: DataFrame,
              table_dir: str, commit: bool = True) -> str:
    """Write the canonical lines of ``files`` (path, landed_at) in one pass, then commit them together.

    ``commit=False`` stops after the data is written, as a load interrupted
    before its commit record would.
    """
    run = uuid.uuid4().hex
    chosen = feed_files.join(files.select("path"), "path", "left_semi")
    lines = landing.consolidate_feed_files(chosen, invoice_lines)
    transactions, quarantine = canonical.ingest_transactions(lines)
    transactions.write.mode("errorifexists").parquet(f"{table_dir}/data/run={run}")
    quarantine.write.mode("errorifexists").parquet(f"{table_dir}/quarantine/run={run}")
    if commit:
        record = files.select(F.col("path").alias("source_path"), "landed_at")
        record.coalesce(1).write.mode("errorifexists").parquet(f"{table_dir}/commits/run={run}")
    return run


def ingest_new_files(spark: SparkSession, feed_files: DataFrame, invoice_lines: DataFrame,
                     table_dir: str, max_files: int | None = None) -> int:
    """One run: load all pending files in one pass over the lines; returns the number of files committed.

    All files of a run become visible together or not at all.  ``max_files``
    takes the earliest ones only; the next run resumes from the commit log.
    """
    pending = pending_files(spark, feed_files, table_dir)
    if max_files is not None:
        pending = pending.limit(max_files)
    pending = cut_lineage(pending)
    count = pending.count()
    if count:
        load_unit(spark, feed_files, invoice_lines, pending, table_dir)
    return count


def ingest_until_current(spark: SparkSession, feed_files: DataFrame, invoice_lines: DataFrame,
                         table_dir: str, files_per_run: int | None = None) -> DataFrame:
    """Run repeatedly, over ``files_per_run`` files or all pending ones, until no file is pending."""
    while ingest_new_files(spark, feed_files, invoice_lines, table_dir, max_files=files_per_run):
        pass
    return read_table(spark, table_dir)
