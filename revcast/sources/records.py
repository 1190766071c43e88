"""Raw JSON text lines of landed files, parsed into canonical typed lines.

Each payload is parsed once with ``json_tuple``.  A value is missing when its
key is absent or it is null, ``''``, ``'NA'`` or ``'NaN'``; numbers may be
quoted; integer fields accept integral values written as ``2.0`` or ``'07'``.
Lines that are not JSON objects, and lines whose date parts form no calendar
date, go to a rejects table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcast.io import once
from revcast.functions.json_text import json_object, number, whole_number
from revcast.operators.canonical import CANONICAL_COLUMNS, date_status, sale_date

PAYLOAD_KEYS = (
    "country", "customer_id", "invoice", "price", "total_price", "stream_id", "StreamID",
    "times_viewed", "TimesViewed", "year", "month", "day",
)
"""Keys read from a record (case-sensitive); other keys are ignored."""

LINE_COLUMNS = tuple("record_no" if c == "row_in_file" else c for c in CANONICAL_COLUMNS)

MISSING_TOKENS = ("", "NA", "NaN")
"""Text values that mean a missing value."""


def _present(c: Column) -> Column:
    return F.when(~c.isin(*MISSING_TOKENS), c)


def parse_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Canonical typed columns of each landing record, and why it is rejected (null: it is not).

    Each (source_path, record_no) is taken once; rows equal in those columns are
    whole-row copies and are removed.  ``reason`` is
    ``not_object`` or ``impossible_date``.  ``keep`` names further columns of the records to pass on.
    """
    single = once(records.select("source_path", "record_no", *keep, "payload"), "source_path", "record_no", table=records)
    text = F.trim(F.col("payload"))
    keys = [f"k{i}" for i in range(len(PAYLOAD_KEYS))]
    parsed = single.select(
        "source_path",
        "record_no",
        *keep,
        json_object(text).isNotNull().alias("_object"),
        F.json_tuple(text, *PAYLOAD_KEYS).alias(*keys),
    )
    v = {name: _present(F.col(k)) for name, k in zip(PAYLOAD_KEYS, keys)}
    y, m, d = whole_number(v["year"], "int"), whole_number(v["month"], "int"), whole_number(v["day"], "int")
    typed = parsed.select(
        "source_path",
        "record_no",
        *keep,
        "_object",
        v["country"].alias("country"),
        whole_number(v["customer_id"], "bigint").alias("customer_id"),
        v["invoice"].alias("invoice"),
        F.coalesce(number(v["price"]), number(v["total_price"])).alias("price"),
        F.coalesce(v["stream_id"], v["StreamID"]).alias("stream_id"),
        F.coalesce(whole_number(v["times_viewed"], "bigint"), whole_number(v["TimesViewed"], "bigint")).alias(
            "times_viewed"
        ),
        y.alias("year"),
        m.alias("month"),
        d.alias("day"),
    )
    dated = typed.withColumn(
        "date", sale_date(F.col("year"), F.col("month"), F.col("day"))
    ).withColumn("_status", date_status(F.col("year"), F.col("month"), F.col("day")))
    reason = F.when(~F.col("_object"), "not_object").when(F.col("_status") == "impossible", "impossible_date")
    return dated.select(*LINE_COLUMNS, *keep, reason.alias("reason"))


def split_records(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(lines, rejects)`` of parsed records; write ``parsed`` first, so that both read what is stored."""
    rejected = F.col("reason").isNotNull()
    return parsed.where(~rejected).select(*LINE_COLUMNS), parsed.where(rejected).select("source_path", "record_no", "reason")


def parse_landing_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(lines, rejects)`` of landing records."""
    return split_records(parse_records(records))
