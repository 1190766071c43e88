"""Batch queries over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the Parquet
tables (``feed_files``, ``invoice_lines``, ``landing_records``, ``scenarios``,
``completions``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.functions import forecast as fc
from revcast.functions import scenarios as sc
from revcast.io import cut_lineage, read_table
from revcast.operators import canonical, evaluation, features, folds, reports
from revcast.sources import landing, records


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return canonical.report_lines(read_table(spark, folder, "invoice_lines"))


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_revenue(_lines(spark, folder))


def _matrix(spark: SparkSession, folder: str, floor_targets: bool = True) -> DataFrame:
    return features.training_matrix(_daily(spark, folder), floor_targets=floor_targets)


# -- landing folder and ingest ---------------------------------------------------------------

def scan_file_set(spark: SparkSession, folder: str) -> DataFrame:
    return landing.scan_file_set(read_table(spark, folder, "feed_files"))


def failed_fetch_report(spark: SparkSession, folder: str) -> DataFrame:
    return landing.failed_fetch_report(read_table(spark, folder, "feed_files"))


def header_groups(spark: SparkSession, folder: str) -> DataFrame:
    return landing.header_groups(read_table(spark, folder, "feed_files"))


def consolidated_lines(spark: SparkSession, folder: str) -> DataFrame:
    return landing.consolidate_feed_files(
        read_table(spark, folder, "feed_files"), read_table(spark, folder, "invoice_lines")
    )


def unify_aliases(spark: SparkSession, folder: str) -> DataFrame:
    return canonical.unify_aliases(read_table(spark, folder, "invoice_lines"))


def sale_date_validation(spark: SparkSession, folder: str) -> DataFrame:
    return canonical.sale_date_validation(read_table(spark, folder, "invoice_lines"))


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    return canonical.ingest_transactions(consolidated_lines(spark, folder))[0]


def ingest_shape(spark: SparkSession, folder: str) -> DataFrame:
    return canonical.ingest_shape(transactions(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return canonical.column_profile(consolidated_lines(spark, folder))


def parsed_landing_records(spark: SparkSession, folder: str) -> DataFrame:
    return records.parse_landing_records(read_table(spark, folder, "landing_records"))[0]


def union_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    return canonical.union_all_sources(transactions(spark, folder), parsed_landing_records(spark, folder))


# -- revenue reports -------------------------------------------------------------------------

def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return _daily(spark, folder)


def country_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.country_revenue(_lines(spark, folder))


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_countries(country_revenue(spark, folder))


def seasonal_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.seasonal_revenue(_lines(spark, folder))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue(_lines(spark, folder))


def naive_baseline_mae(spark: SparkSession, folder: str) -> DataFrame:
    return reports.naive_baseline_mae(monthly_revenue(spark, folder))


def date_span(spark: SparkSession, folder: str) -> DataFrame:
    return reports.date_span(_lines(spark, folder))


def daily_views(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_views(_daily(spark, folder))


def first_days(spark: SparkSession, folder: str) -> DataFrame:
    return reports.first_days(_daily(spark, folder))


def country_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.country_daily_revenue(_lines(spark, folder))


# -- series features -------------------------------------------------------------------------

def daily_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.daily_features(_daily(spark, folder))


def country_daily_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.daily_features(country_daily_revenue(spark, folder), keys=["country"])


def lead_targets(spark: SparkSession, folder: str) -> DataFrame:
    return features.lead_targets(_daily(spark, folder))


def training_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return _matrix(spark, folder)


def country_training_matrix(spark: SparkSession, folder: str) -> DataFrame:
    daily = country_daily_revenue(spark, folder)
    return features.training_matrix(daily, keys=["country"])


def log_targets(spark: SparkSession, folder: str) -> DataFrame:
    return features.log_targets(_matrix(spark, folder))


# -- folds -----------------------------------------------------------------------------------

def time_series_folds(spark: SparkSession, folder: str) -> DataFrame:
    return folds.time_series_folds(_matrix(spark, folder), k=20)


def gapped_time_series_folds(spark: SparkSession, folder: str) -> DataFrame:
    return folds.gapped_time_series_folds(_matrix(spark, folder), k=20, gap=90)


def country_time_series_folds(spark: SparkSession, folder: str) -> DataFrame:
    return folds.shared_date_folds(country_training_matrix(spark, folder), ("country",), k=20)


# -- errors of the naive repeat forecast -----------------------------------------------------

def naive_forecasts(spark: SparkSession, folder: str, floor_targets: bool = True) -> DataFrame:
    """The repeat-the-last-90 baseline per training origin, with actuals and calendar context."""
    matrix = features.training_matrix(_daily(spark, folder), floor_targets=floor_targets, repeat_last=True)
    return matrix.select("date", "month", "quarter", F.col("targets").alias("actuals"), "predictions")


def multi_output_rmse(spark: SparkSession, folder: str) -> DataFrame:
    scored = cut_lineage(naive_forecasts(spark, folder))
    return evaluation.multi_output_rmse(scored, folds.time_series_folds(scored, k=20))


def multi_output_mae(spark: SparkSession, folder: str) -> DataFrame:
    scored = cut_lineage(naive_forecasts(spark, folder, floor_targets=False))
    return evaluation.multi_output_mae(scored, folds.time_series_folds(scored, k=10))


def fold_summary(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.fold_summary(multi_output_rmse(spark, folder))


def invert_predictions(spark: SparkSession, folder: str) -> DataFrame:
    base = naive_forecasts(spark, folder)
    logp = base.select("date", F.transform("predictions", lambda v: F.log1p(v)).alias("log_predictions"))
    return evaluation.invert_predictions(logp)


# -- forecast text ---------------------------------------------------------------------------

def forecast_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return fc.forecast_metrics(naive_forecasts(spark, folder))


def peak_day(spark: SparkSession, folder: str) -> DataFrame:
    return fc.peak(naive_forecasts(spark, folder))


def trend_classification(spark: SparkSession, folder: str) -> DataFrame:
    return fc.trend_classification(naive_forecasts(spark, folder))


def forecast_long(spark: SparkSession, folder: str) -> DataFrame:
    return fc.forecast_long(naive_forecasts(spark, folder))


def forecast_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The display table of each forecast: one column per step, ``Day 1`` first."""
    wide = fc.forecast_wide(fc.forecast_long(naive_forecasts(spark, folder)))
    return wide.select("date", *[F.col(str(h)).alias(f"Day {h}") for h in range(1, 91)])


def summary_fields(spark: SparkSession, folder: str) -> DataFrame:
    return fc.summary_fields(naive_forecasts(spark, folder))


def money_text(spark: SparkSession, folder: str) -> DataFrame:
    daily = _daily(spark, folder)
    x = F.col("total_value")
    return daily.select(
        "date", x.alias("amount"), fc.money_summary_text(x).alias("summary_text"),
        fc.money_headline_text(x).alias("headline_text"),
    )


def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    return fc.executive_summary(summary_fields(spark, folder))


def summary_prompt(spark: SparkSession, folder: str) -> DataFrame:
    return fc.summary_prompt(summary_fields(spark, folder))


def forecast_record(spark: SparkSession, folder: str) -> DataFrame:
    fields = fc.summary_fields(naive_forecasts(spark, folder), keep=("predictions",))
    rows = fields.select("date", "predictions", fc.executive_summary_text().alias("summary"))
    record = F.to_json(fc.forecast_record_struct(F.col("predictions"), F.col("summary")))
    return rows.select("date", record.alias("record")).select(
        "date", "record", *fc.read_record_fields(F.col("record"))
    )


def run_stamp(spark: SparkSession, folder: str) -> DataFrame:
    s = read_table(spark, folder, "scenarios")
    return s.select(
        "request_id",
        fc.run_stamp(F.col("submitted_at")).alias("stamp"),
        fc.forecast_audit_name(F.col("submitted_at")).alias("audit_name"),
    )


# -- what-if requests ------------------------------------------------------------------------

def validate_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    return sc.validate_scenarios(read_table(spark, folder, "scenarios"))


def build_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    return sc.build_scenarios(read_table(spark, folder, "scenarios"))


def month_sweep_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    return sc.month_sweep_scenarios(build_scenarios(spark, folder))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    return sc.assemble_features(read_table(spark, folder, "scenarios"))


def summary_with_completions(spark: SparkSession, folder: str) -> DataFrame:
    return sc.summary_with_completions(
        read_table(spark, folder, "scenarios"), read_table(spark, folder, "completions")
    )
