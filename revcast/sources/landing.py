"""The landing folder: which listed entries are data files, which fetches failed,
how the files group by field set, and the consolidated line table.

Field names drift between files (``price`` / ``total_price``, ``stream_id`` /
``StreamID``, ``times_viewed`` / ``TimesViewed``) and their order is shuffled, so
files are aligned by name, never by position.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcast.io import once

DATA_FILE_PATTERN = r"^incoming/[^/]+\.(json|csv)$"
"""Top-level entries of ``incoming/`` with an exact, lower-case ``.json`` or ``.csv`` suffix."""

ALIASES = {"price": "total_price", "stream_id": "StreamID", "times_viewed": "TimesViewed"}
"""Canonical field name -> the alias spelling some files use instead."""

LINE_COLUMNS = (
    "source_path", "row_in_file", "landed_at", "country", "customer_id", "invoice",
    "price", "total_price", "stream_id", "streamid", "times_viewed", "timesviewed",
    "year", "month", "day",
)
"""Columns of the raw line table, both spellings of the aliased fields included."""


def is_data_file(path: Column) -> Column:
    """True for a data file directly inside ``incoming/`` (case-sensitive suffix)."""
    return path.rlike(DATA_FILE_PATTERN)


def scan_file_set(feed_files: DataFrame) -> DataFrame:
    """List the landing folder's data files with their format; fetch status is not consulted."""
    path = F.col("path")
    return (
        feed_files.where(is_data_file(path))
        .select(
            "path",
            F.substring(path, len("incoming/") + 1, 1 << 20).alias("file_name"),
            F.regexp_extract(path, r"\.(json|csv)$", 1).alias("format"),
            "fetch_status",
            "landed_at",
        )
    )


def failed_fetch_report(feed_files: DataFrame) -> DataFrame:
    """Data files whose fetch did not return 200 (or has no status); they are skipped."""
    files = scan_file_set(feed_files)
    return files.where(~F.coalesce(F.col("fetch_status") == 200, F.lit(False))).select(
        "path", "fetch_status", "landed_at"
    )


def fetched_files(feed_files: DataFrame) -> DataFrame:
    """Data files that were fetched successfully: the files to read."""
    return scan_file_set(feed_files).where(F.col("fetch_status") == 200)


def header_groups(feed_files: DataFrame) -> DataFrame:
    """Group fetched data files by their set of field names.

    Each group can be read with one schema; the groups are then aligned by name.
    """
    listed = fetched_files(feed_files).select("path")
    fields = feed_files.where(F.col("fields").isNotNull()).select("path", "fields")
    files = listed.join(fields, "path").select(
        "path", F.array_sort(F.array_distinct("fields")).alias("field_set")
    )

    def has(name: str) -> Column:
        return F.array_contains("field_set", name)

    return (
        files.groupBy("field_set")
        .agg(F.count("*").alias("files"), F.array_sort(F.collect_list("path")).alias("paths"))
        .select(
            "field_set",
            "files",
            "paths",
            reduce(lambda a, b: a | b, [has(a) for a in ALIASES.values()]).alias("has_alias"),
            reduce(lambda a, b: a | b, [has(c) & has(a) for c, a in ALIASES.items()]).alias("has_both"),
        )
    )


def consolidate_feed_files(feed_files: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """One row per line of a fetched data file, each (source_path, row_in_file) once.

    Lines are taken as stored: both spellings of aliased fields, nothing cast or
    cleaned.  Copies left by a re-read after a stopped load are whole-row copies
    and are dropped; lines of
    files that are not selected (failed fetch, archive, tmp, other suffixes) are
    left out.  The selected-file list is joined on ``source_path``; it is one row
    per listed file, so the join is planned by size at run time.
    """
    selected = fetched_files(feed_files).select(F.col("path").alias("source_path"))
    lines = invoice_lines.where(is_data_file(F.col("source_path")))
    return once(lines.join(selected, "source_path", "left_semi").select(*LINE_COLUMNS), "source_path", "row_in_file", table=invoice_lines)


def write_consolidated(lines: DataFrame, path: str) -> None:
    """Write the consolidated line table as Parquet to a new ``path``."""
    lines.write.mode("errorifexists").parquet(path)


# -- reference SQL (DuckDB, tables registered as views under their names) --------------------

SCAN_FILE_SET_SQL = r"""
SELECT path, substr(path, 10) AS file_name, regexp_extract(path, '\.(json|csv)$', 1) AS format,
       fetch_status, landed_at
FROM feed_files
WHERE regexp_matches(path, '^incoming/[^/]+\.(json|csv)$')
"""

FAILED_FETCH_REPORT_SQL = r"""
SELECT path, fetch_status, landed_at
FROM feed_files
WHERE regexp_matches(path, '^incoming/[^/]+\.(json|csv)$') AND fetch_status IS DISTINCT FROM 200
"""

HEADER_GROUPS_SQL = r"""
WITH files AS (
  SELECT path, list_sort(list_distinct(fields)) AS field_set
  FROM feed_files
  WHERE regexp_matches(path, '^incoming/[^/]+\.(json|csv)$') AND fetch_status = 200 AND fields IS NOT NULL
)
SELECT field_set, count(*) AS files, list_sort(list(path)) AS paths,
       list_contains(field_set, 'total_price') OR list_contains(field_set, 'StreamID')
         OR list_contains(field_set, 'TimesViewed') AS has_alias,
       (list_contains(field_set, 'price') AND list_contains(field_set, 'total_price'))
         OR (list_contains(field_set, 'stream_id') AND list_contains(field_set, 'StreamID'))
         OR (list_contains(field_set, 'times_viewed') AND list_contains(field_set, 'TimesViewed')) AS has_both
FROM files
GROUP BY field_set
"""

CONSOLIDATED_LINES_SQL = r"""
SELECT l.*
FROM invoice_lines l
WHERE l.source_path IN (
    SELECT path FROM feed_files
    WHERE regexp_matches(path, '^incoming/[^/]+\.(json|csv)$') AND fetch_status = 200)
QUALIFY row_number() OVER (PARTITION BY l.source_path, l.row_in_file) = 1
"""
