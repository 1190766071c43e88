"""Canonical invoice lines: alias merging, sale dates, quarantine, shape and profile."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcast.io import once
from revcast.sources.landing import CONSOLIDATED_LINES_SQL, LINE_COLUMNS, is_data_file

CANONICAL_COLUMNS = (
    "source_path", "row_in_file", "country", "customer_id", "invoice", "price",
    "stream_id", "times_viewed", "year", "month", "day", "date",
)
"""Columns of the canonical transaction table, in order."""


def missing_nan(c: Column) -> Column:
    """A double column with NaN turned into null."""
    return F.when(~F.isnan(c), c)


def merged_price(price: Column, alias: Column) -> Column:
    """``price`` when it holds a number, else its alias; NaN counts as missing."""
    return F.coalesce(missing_nan(price), missing_nan(alias))


def sale_date(year: Column, month: Column, day: Column) -> Column:
    """Calendar date of the three parts; null when a part is null or they form no date."""
    ts = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return ts.cast("date")


def date_status(year: Column, month: Column, day: Column) -> Column:
    """'missing' when a part is null, 'impossible' when the parts form no date, else 'ok'."""
    return (
        F.when(year.isNull() | month.isNull() | day.isNull(), F.lit("missing"))
        .when(sale_date(year, month, day).isNull(), F.lit("impossible"))
        .otherwise(F.lit("ok"))
    )


def unify_aliases(lines: DataFrame) -> DataFrame:
    """Merge alias columns into canonical ones; the canonical value wins, the alias fills gaps.

    Works row by row (a narrow projection, no shuffle); repeated rows are kept.
    """
    return lines.select(
        "source_path", "row_in_file", "landed_at", "country", "customer_id", "invoice",
        merged_price(F.col("price"), F.col("total_price")).alias("price"),
        F.coalesce("stream_id", "streamid").alias("stream_id"),
        F.coalesce("times_viewed", "timesviewed").alias("times_viewed"),
        "year", "month", "day",
    )


def sale_date_validation(invoice_lines: DataFrame) -> DataFrame:
    """Classify each distinct line's sale date as ok, missing a part, or impossible."""
    y, m, d = F.col("year"), F.col("month"), F.col("day")
    status = date_status(y, m, d)
    return (
        once(invoice_lines.select("source_path", "row_in_file", "year", "month", "day"), "source_path", "row_in_file", table=invoice_lines)
        .select(
            "source_path", "row_in_file", "year", "month", "day",
            F.when(status == "ok", sale_date(y, m, d)).alias("date"),
            status.alias("status"),
        )
    )


def with_sale_date(lines: DataFrame) -> DataFrame:
    """Add ``date`` and a ``date_status`` column to canonical lines."""
    y, m, d = F.col("year"), F.col("month"), F.col("day")
    return lines.withColumn("date", sale_date(y, m, d)).withColumn("date_status", date_status(y, m, d))


def ingest_transactions(consolidated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Canonical transactions and the quarantine of impossible sale dates.

    Returns ``(transactions, quarantine)``.  Lines with a missing date part are
    kept with a null date; lines whose parts form no calendar date go to the
    quarantine with their ``source_path`` and ``row_in_file``.
    """
    dated = with_sale_date(unify_aliases(consolidated))
    transactions = dated.where(F.col("date_status") != "impossible").select(*CANONICAL_COLUMNS)
    quarantine = dated.where(F.col("date_status") == "impossible").select(
        "source_path", "row_in_file", "year", "month", "day"
    )
    return transactions, quarantine


def ingest_shape(transactions: DataFrame) -> DataFrame:
    """Row and column count of the canonical transaction table."""
    return transactions.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(transactions.columns)).cast("int").alias("column_count")
    )


def column_profile(lines: DataFrame) -> DataFrame:
    """Null and exact distinct counts of every column, one output row per column.

    One aggregation pass computes every count; NaN counts as null in double
    columns.  Distinct counts are exact (``count(DISTINCT)`` per column), so the
    plan expands rows once per column before the shuffle.
    """
    dtypes = dict(lines.dtypes)

    def value(name: str) -> Column:
        c = F.col(name)
        return missing_nan(c) if dtypes[name] in ("double", "float") else c

    aggs = []
    for name in lines.columns:
        aggs.append(F.count_if(value(name).isNull()).alias(f"n__{name}"))
        aggs.append(F.count_distinct(value(name)).alias(f"d__{name}"))
    wide = lines.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"n__{name}").alias("nulls"),
            F.col(f"d__{name}").alias("distinct_values"),
        )
        for name in lines.columns
    ]
    return wide.select(F.inline(F.array(*rows)))


def union_all_sources(transactions: DataFrame, parsed_records: DataFrame) -> DataFrame:
    """Canonical lines of consolidated files plus parsed landing records of data files.

    Aligned by column name; no further deduplication, so a sale present in two
    files stays twice.
    """
    records = parsed_records.where(is_data_file(F.col("source_path"))).withColumnRenamed(
        "record_no", "row_in_file"
    )
    return reduce(
        lambda a, b: a.unionByName(b),
        [transactions.select(*CANONICAL_COLUMNS), records.select(*CANONICAL_COLUMNS)],
    )


def report_lines(invoice_lines: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Lines the revenue reports count.

    Data-file lines (top-level ``.json`` / ``.csv`` in ``incoming/``), each
    (source_path, row_in_file) once, aliases merged, with their sale date; lines
    whose parts form no calendar date are left out, lines with a missing part
    keep a null date.  Fetch status is not consulted.  ``extra`` names further
    columns to pass on.

    Rows equal in (source_path, row_in_file) are whole-row copies, so the copies
    are removed over the columns the reports read, dealt out by the near-unique
    line identity, so no hot file or date lands in one task.  Aliases and dates are
    merged before, which leaves less to shuffle.
    """
    merged = invoice_lines.where(is_data_file(F.col("source_path"))).select(
        "source_path", "row_in_file", "country", "invoice", *extra,
        merged_price(F.col("price"), F.col("total_price")).alias("price"),
        F.coalesce("times_viewed", "timesviewed").alias("times_viewed"),
        "year", "month", "day",
    )
    dated = with_sale_date(merged)
    return once(dated.where(F.col("date_status") != "impossible").drop("date_status"), "source_path", "row_in_file", table=invoice_lines)


# -- reference SQL (DuckDB, tables registered as views under their names) --------------------

def _canonical_select(source: str) -> str:
    return f"""
  SELECT source_path, row_in_file, country, customer_id, invoice,
         coalesce(CASE WHEN NOT isnan(price) THEN price END,
                  CASE WHEN NOT isnan(total_price) THEN total_price END) AS price,
         coalesce(stream_id, streamid) AS stream_id,
         coalesce(times_viewed, timesviewed) AS times_viewed,
         year, month, day, try(make_date(year, month, day)) AS date,
         year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
           AND try(make_date(year, month, day)) IS NULL AS impossible
  FROM {source}"""


REPORT_LINES_CTE = r"""
WITH raw_lines AS (
  SELECT * FROM invoice_lines
  WHERE regexp_matches(source_path, '^incoming/[^/]+\.(json|csv)$')
  QUALIFY row_number() OVER (PARTITION BY source_path, row_in_file) = 1
), dated AS (""" + _canonical_select("raw_lines") + r"""
), lines AS (SELECT * FROM dated WHERE NOT impossible)
"""
"""The lines every revenue report counts, as a DuckDB CTE named ``lines``."""

UNIFY_ALIASES_SQL = r"""
SELECT source_path, row_in_file, landed_at, country, customer_id, invoice,
       coalesce(CASE WHEN NOT isnan(price) THEN price END,
                CASE WHEN NOT isnan(total_price) THEN total_price END) AS price,
       coalesce(stream_id, streamid) AS stream_id,
       coalesce(times_viewed, timesviewed) AS times_viewed, year, month, day
FROM invoice_lines
"""

SALE_DATE_VALIDATION_SQL = r"""
SELECT source_path, row_in_file, year, month, day, try(make_date(year, month, day)) AS date,
       CASE WHEN year IS NULL OR month IS NULL OR day IS NULL THEN 'missing'
            WHEN try(make_date(year, month, day)) IS NULL THEN 'impossible' ELSE 'ok' END AS status
FROM invoice_lines
QUALIFY row_number() OVER (PARTITION BY source_path, row_in_file) = 1
"""

INGEST_TRANSACTIONS_SQL = r"""
WITH consolidated AS (
  SELECT l.* FROM invoice_lines l
  WHERE l.source_path IN (
      SELECT path FROM feed_files
      WHERE regexp_matches(path, '^incoming/[^/]+\.(json|csv)$') AND fetch_status = 200)
  QUALIFY row_number() OVER (PARTITION BY l.source_path, l.row_in_file) = 1
), dated AS (""" + _canonical_select("consolidated") + r"""
)
SELECT source_path, row_in_file, country, customer_id, invoice, price, stream_id, times_viewed,
       year, month, day, date
FROM dated WHERE NOT impossible
"""

INGEST_SHAPE_SQL = (
    "SELECT count(*) AS row_count, 12 AS column_count FROM (" + INGEST_TRANSACTIONS_SQL + ")"
)


_DOUBLE_COLUMNS = ("price", "total_price")


def _profile_value(name: str) -> str:
    return f"CASE WHEN NOT isnan({name}) THEN {name} END" if name in _DOUBLE_COLUMNS else name


COLUMN_PROFILE_SQL = "WITH consolidated AS (" + CONSOLIDATED_LINES_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) - count({_profile_value(c)}) AS nulls, "
    f"count(DISTINCT {_profile_value(c)}) AS distinct_values FROM consolidated"
    for c in LINE_COLUMNS
)
