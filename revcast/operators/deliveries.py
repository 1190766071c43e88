"""Files that were delivered twice, and revenue that was known late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcast.operators.canonical import CANONICAL_COLUMNS
from revcast.operators.outlook import LEAST_REVENUE

CONTENT_COLUMNS = tuple(c for c in CANONICAL_COLUMNS if c not in ("source_path", "row_in_file"))
"""What two lines must share to be equal, wherever they stand."""


def repeated_deliveries(lines: DataFrame) -> DataFrame:
    """Which files of ``lines`` (canonical columns and landed_at) hold the same lines as one that landed earlier.

    Returns source_path, line_count, total_value, first_path and repeated.  A file's fingerprint is its
    number of lines and two sums of line hashes, so it depends neither on the order of lines nor
    on the file's format, and equal lines count as often as they occur.  Hashes are added up in each
    task first; a hot file is a single row from there on.
    """
    present = [F.col(name).isNull() for name in CONTENT_COLUMNS]  # hashing skips nulls
    content = [F.col(name) + F.lit(0.0) if name == "price" else F.col(name) for name in CONTENT_COLUMNS]  # -0.0 is 0.0
    hashes = [F.sum(F.xxhash64(F.lit(seed), *content, *present).cast("decimal(38,0)")).alias(f"sum_{seed}") for seed in (1, 2)]
    files = lines.groupBy("source_path").agg(
        F.count("*").alias("line_count"), F.coalesce(F.sum("price"), F.lit(0.0)).alias("total_value"), F.min("landed_at").alias("landed_at"), *hashes
    )
    same = ["line_count", "sum_1", "sum_2"]
    first = files.groupBy(*same).agg(F.min(F.struct("landed_at", "source_path")).alias("first"))
    return files.join(first, same).select(
        "source_path", "line_count", "total_value", F.col("first.source_path").alias("first_path"), (F.col("first.source_path") != F.col("source_path")).alias("repeated")
    )


def late_revenue(lines: DataFrame) -> DataFrame:
    """Revenue of each sale month by the month in which its lines landed, and how much was known by then.

    ``lines`` has date, price and landed_at; lines without a date are left out.  The running sum
    works on the aggregated report: a row for each two months.
    """
    months = lines.where("date is not null").groupBy(F.trunc("date", "month").alias("month_year"), F.trunc("landed_at", "month").alias("landed_month"))
    added = months.agg(F.coalesce(F.sum("price"), F.lit(0.0)).alias("added_revenue"), F.count("*").alias("added_lines"))
    of_month = Window.partitionBy("month_year").orderBy("landed_month")
    known = F.sum("added_revenue").over(of_month.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole = F.sum("added_revenue").over(of_month.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    report = added.withColumn("known_revenue", known).withColumn("_whole", whole)
    return report.withColumn("known_pct", F.when(F.abs("_whole") > LEAST_REVENUE, F.col("known_revenue") / F.col("_whole") * 100)).drop("_whole")
