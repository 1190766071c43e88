"""Jobs that write their results: consolidation, ingest, parsing, reports and rejects.

Each job writes Parquet (or CSV for reports) under a run folder and returns the
written table read back, so later steps read materialised data instead of
recomputing lineage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.functions import scenarios as sc
from revcast.io import cut_lineage, new_run_dir, read_table
from revcast.operators import canonical, reports
from revcast.plans.training import _require_folder
from revcast.sources import landing, raw_files, records

log = logging.getLogger(__name__)


def consolidate(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """List the landing folder, report and skip failed fetches, write the consolidated lines.

    The field-set groups are written too: each group shares one schema, and
    groups are aligned by field name, both spellings of an aliased field kept
    in their own columns.
    """
    _require_folder(folder)
    feed = read_table(spark, folder, "feed_files")
    landing.scan_file_set(feed).write.mode("errorifexists").parquet(f"{out_dir}/listing")
    landing.failed_fetch_report(feed).write.mode("errorifexists").parquet(f"{out_dir}/skipped_files")
    landing.header_groups(feed).write.mode("errorifexists").parquet(f"{out_dir}/header_groups")
    lines = landing.consolidate_feed_files(feed, read_table(spark, folder, "invoice_lines"))
    landing.write_consolidated(lines, f"{out_dir}/consolidated")
    return spark.read.parquet(f"{out_dir}/consolidated")


def ingest(spark: SparkSession, consolidated: DataFrame, out_dir: str) -> DataFrame:
    """Canonical transactions from consolidated lines: write table, quarantine and shape."""
    transactions, quarantine = canonical.ingest_transactions(consolidated)
    transactions.write.mode("errorifexists").parquet(f"{out_dir}/transactions")
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    written = spark.read.parquet(f"{out_dir}/transactions")
    shape = canonical.ingest_shape(written)
    shape.coalesce(1).write.mode("errorifexists").json(f"{out_dir}/shape")
    row = spark.read.json(f"{out_dir}/shape").first()
    log.info("ingested %s rows x %s columns", row["row_count"], row["column_count"])
    return written


def consolidate_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    return consolidate(spark, folder, new_run_dir(spark, "consolidate"))


def ingest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    run_dir = new_run_dir(spark, "ingest")
    return ingest(spark, consolidate(spark, folder, run_dir), run_dir)


def parse_landing_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse landing records; write parsed lines and rejects; return the parsed lines."""
    run_dir = new_run_dir(spark, "landing-records")
    parsed = records.parse_records(read_table(spark, folder, "landing_records"))
    parsed.write.mode("errorifexists").parquet(f"{run_dir}/parsed")
    lines, rejects = records.split_records(spark.read.parquet(f"{run_dir}/parsed"))
    lines.write.mode("errorifexists").parquet(f"{run_dir}/lines")
    rejects.write.mode("errorifexists").parquet(f"{run_dir}/rejects")
    return spark.read.parquet(f"{run_dir}/lines")


def load_raw_files(files: DataFrame, out_dir: str) -> DataFrame:
    """Canonical transactions of whole delivered files (path, content).

    Writes the skipped files with their problem, the rejected records and the
    transaction table; returns the table.
    """
    spark = files.sparkSession
    raw_files.split_files(files).write.mode("errorifexists").parquet(f"{out_dir}/records")
    found = spark.read.parquet(f"{out_dir}/records")
    skipped = found.where("problem is not null").select("source_path", "problem")
    skipped.write.mode("errorifexists").parquet(f"{out_dir}/skipped_files")
    parsed = records.parse_records(found.where("problem is null"))
    parsed.write.mode("errorifexists").parquet(f"{out_dir}/parsed")
    lines, rejects = records.split_records(spark.read.parquet(f"{out_dir}/parsed"))
    rejects.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    lines.withColumnRenamed("record_no", "row_in_file").write.mode("errorifexists").parquet(f"{out_dir}/transactions")
    return spark.read.parquet(f"{out_dir}/transactions")


def ingest_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical transactions of all delivered CSV and JSON documents."""
    return load_raw_files(read_table(spark, folder, "raw_files"), new_run_dir(spark, "raw-files"))


def raw_files_to_reports(spark: SparkSession, folder: str) -> DataFrame:
    """From delivered documents to the daily and country reports; returns the daily one."""
    _require_folder(folder)
    run_dir = new_run_dir(spark, "raw-reports")
    lines = load_raw_files(read_table(spark, folder, "raw_files"), run_dir)
    daily = cut_lineage(reports.daily_revenue(lines))
    reports.write_report(daily, f"{run_dir}/daily_revenue", "date")
    reports.write_report(reports.country_revenue(lines), f"{run_dir}/country_revenue", "rank")
    return daily


def validate_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Validate requests and write the rejected ones to a rejects table."""
    run_dir = new_run_dir(spark, "validate")
    checked = sc.validate_scenarios(read_table(spark, folder, "scenarios"))
    checked.write.mode("errorifexists").parquet(f"{run_dir}/checked")
    out = spark.read.parquet(f"{run_dir}/checked")
    out.where(F.col("status") != "valid").write.mode("errorifexists").parquet(f"{run_dir}/rejects")
    return out


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return canonical.report_lines(read_table(spark, folder, "invoice_lines"))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily report sorted by date; return it."""
    run_dir = new_run_dir(spark, "reports")
    daily = cut_lineage(reports.daily_revenue(_lines(spark, folder)))
    reports.write_report(daily, f"{run_dir}/daily_revenue", "date")
    return daily


def country_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Write the country report sorted by revenue, descending; return it."""
    run_dir = new_run_dir(spark, "reports")
    report = cut_lineage(reports.country_revenue(_lines(spark, folder)))
    reports.write_report(report, f"{run_dir}/country_revenue", "rank")
    return report


def eda_reports(spark: SparkSession, folder: str, run_dir: str) -> DataFrame:
    """The exploration job's reports; returns the monthly report.

    Writes the daily (by date), country (by revenue) and seasonal (by month)
    reports, and the date span and naive monthly baseline MAE as JSON.  The lines
    are written once as Parquet, so each report reads only its own columns.
    """
    _require_folder(folder)
    lines = _lines(spark, folder).select("country", "invoice", "price", "times_viewed", "month", "date")
    lines.write.mode("errorifexists").parquet(f"{run_dir}/lines")
    lines = spark.read.parquet(f"{run_dir}/lines")
    reports.write_report(reports.daily_revenue(lines), f"{run_dir}/daily_revenue", "date")
    reports.write_report(reports.country_revenue(lines), f"{run_dir}/country_revenue", "rank")
    reports.write_report(reports.seasonal_revenue(lines), f"{run_dir}/seasonal_revenue", "month")
    monthly = reports.monthly_revenue(lines)
    monthly.write.mode("errorifexists").parquet(f"{run_dir}/monthly_revenue")
    monthly = spark.read.parquet(f"{run_dir}/monthly_revenue")
    reports.date_span(lines).coalesce(1).write.mode("errorifexists").json(f"{run_dir}/date_span")
    reports.naive_baseline_mae(monthly).coalesce(1).write.mode("errorifexists").json(f"{run_dir}/naive_baseline")
    span = spark.read.json(f"{run_dir}/date_span").first()
    log.info("earliest %s, latest %s, span %s days", span["first_date"], span["last_date"], span["span_days"])
    return monthly


def eda_revenue_reports(spark: SparkSession, folder: str) -> DataFrame:
    return eda_reports(spark, folder, new_run_dir(spark, "eda-reports"))


def incremental_ingest_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landing folder into a fresh incremental table: one run is stopped after ten files, later ones resume."""
    from revcast.plans import incremental

    table_dir = new_run_dir(spark, "incremental")
    feed, lines = read_table(spark, folder, "feed_files"), read_table(spark, folder, "invoice_lines")
    incremental.ingest_new_files(spark, feed, lines, table_dir, max_files=10)
    return incremental.ingest_until_current(spark, feed, lines, table_dir)
