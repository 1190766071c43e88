"""Jobs over all sources of a folder: forecasts of the next selling days and reports on deliveries.

Each job writes its result under the shared folder and returns it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.functions import forecast as fc
from revcast.io import cut_lineage, new_run_dir, read_table
from revcast.operators import backtest as bt
from revcast.operators import canonical, customers, deliveries, folds, features, outlook, reports
from revcast.plans import jobs
from revcast.plans.batch import consolidated_lines
from revcast.sources import landing, records

RANGE_FOLDS = 20
"""Folds of the backtest that forecast ranges are drawn from."""


def _written(result: DataFrame, folder: str, *order: str) -> DataFrame:
    """``result`` written to ``folder``, sorted if ``order`` is given, and read back."""
    (result.orderBy(*order) if order else result).write.mode("errorifexists").parquet(folder)
    return result.sparkSession.read.parquet(folder)


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical lines of all consolidated files and landed records, with the time at which they landed."""
    dated = canonical.with_sale_date(canonical.unify_aliases(consolidated_lines(spark, folder)))
    columns = [*canonical.CANONICAL_COLUMNS, "landed_at"]
    parsed = records.parse_records(read_table(spark, folder, "landing_records"), keep=("landed_at",))
    parsed = parsed.where(F.col("reason").isNull() & landing.is_data_file(F.col("source_path"))).withColumnRenamed("record_no", "row_in_file")
    return dated.where("date_status <> 'impossible'").select(columns).unionByName(parsed.select(columns))


def _daily_series(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Daily revenue of all lines, and of each country, from one pass over the lines; a null country is one too."""
    lines = landed_lines(spark, folder).where("date is not null")
    by_country = cut_lineage(lines.groupBy("country", "date").agg(F.coalesce(F.sum("price"), F.lit(0.0)).alias("total_value")))
    return by_country.groupBy("date").agg(F.sum("total_value").alias("total_value")), by_country


def current_revenue_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts of the next selling days from the newest data, for all revenue and for each country."""
    everything, by_country = _daily_series(spark, folder)
    scopes = (("all", everything.withColumn("country", F.lit(None).cast("string")), ()), ("country", by_country.where("country is not null"), ("country",)))
    result = spark.createDataFrame([], "model_scope string, country string, origin_date date, predictions array<double>")
    for scope, daily, keys in scopes:
        found = outlook.forecast_series(daily, keys)
        if found is not None:
            country = F.col("country") if keys else F.lit(None).cast("string")
            result = result.unionByName(found.select(F.lit(scope).alias("model_scope"), country.alias("country"), "origin_date", "predictions"))
    result = cut_lineage(result).withColumns({"month": F.month("origin_date"), "quarter": F.quarter("origin_date")})
    keep = ("country", "origin_date", "predictions")
    texts = fc.summary_fields(result, key="model_scope", keep=keep).select(
        "model_scope", *keep, F.col("total_volume").alias("total_projected_demand"), "peak_day", fc.executive_summary_text().alias("executive_summary")
    )
    return _written(texts, f"{new_run_dir(spark, 'outlook')}/forecasts")


def reconciled_country_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts of all revenue, of each country and of lines without one, that add up in every step."""
    everything, by_country = _daily_series(spark, folder)
    named = by_country.withColumn("country", F.coalesce(F.concat(F.lit("="), "country"), F.lit("")))  # joins don't match nulls
    whole, parts = outlook.forecast_series(everything), outlook.forecast_series(outlook.with_every_date(named, "country"), ("country",))
    schema = "model_scope string, country string, origin_date date, base_predictions array<double>, predictions array<double>, total_projected_demand double"
    if whole is None:
        return spark.createDataFrame([], schema)
    total, rest = whole.first(), F.col("country") == ""
    scaled = outlook.reconcile(cut_lineage(parts), total["predictions"]).select(
        F.when(rest, F.lit("rest")).otherwise(F.lit("country")).alias("model_scope"),
        F.when(~rest, F.expr("substring(country, 2)")).alias("country"), "origin_date", "base_predictions", "predictions",
    )
    one = spark.createDataFrame([("all", None, total["origin_date"], total["predictions"], total["predictions"])], scaled.schema)
    result = one.unionByName(scaled).withColumn("total_projected_demand", F.round(fc.total(F.col("predictions")), 2))
    return _written(result, f"{new_run_dir(spark, 'outlook')}/reconciled")


def revenue_forecast_ranges(spark: SparkSession, folder: str, k: int = RANGE_FOLDS) -> DataFrame:
    """The current forecast of all revenue with ranges as wide as a leak-free backtest's errors."""
    everything = cut_lineage(_daily_series(spark, folder)[0])
    matrix = cut_lineage(features.training_matrix(everything))
    fold_table = cut_lineage(folds.gapped_time_series_folds(matrix, k))
    trained = [row["fold"] for row in fold_table.where("role = 'train'").select("fold").distinct().orderBy("fold").collect()]
    tested = spark.createDataFrame([], "predictions array<double>, actuals array<double>")
    if trained:
        tested = bt.backtest_predictions(matrix, fold_table, k, bt.log_scale, bt.invert_floored, only=trained)[0]
    current = outlook.forecast_series(everything).first()["predictions"]
    return _written(outlook.forecast_ranges(current, tested), f"{new_run_dir(spark, 'outlook')}/ranges")


def forecast_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts saved on earlier days against the revenue seen since."""
    everything, by_country = _daily_series(spark, folder)
    daily = everything.withColumn("country", F.lit(None).cast("string")).unionByName(by_country.where("country is not null"))
    return _written(outlook.forecast_drift(read_table(spark, folder, "past_forecasts"), daily), f"{new_run_dir(spark, 'outlook')}/drift")


def repeated_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Load all sources into one transaction table, each delivery once; returns the report on all files."""
    run_dir = new_run_dir(spark, "deliveries")
    raw = jobs.load_raw_files(read_table(spark, folder, "raw_files"), f"{run_dir}/raw")
    delivered = raw.join(read_table(spark, folder, "raw_files").select(F.col("path").alias("source_path"), "landed_at"), "source_path")
    lines = _written(landed_lines(spark, folder).unionByName(delivered), f"{run_dir}/lines")
    report = _written(deliveries.repeated_deliveries(lines), f"{run_dir}/report")
    kept = lines.join(report.where("repeated").select("source_path"), "source_path", "left_anti")
    kept.select(*canonical.CANONICAL_COLUMNS).write.mode("errorifexists").parquet(f"{run_dir}/transactions")
    return report


def late_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each month's revenue was known at each later month's end."""
    report = deliveries.late_revenue(landed_lines(spark, folder))
    return _written(report, f"{new_run_dir(spark, 'deliveries')}/late-revenue", "month_year", "landed_month")


def active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Keep a sketch of the customers of each date, and count those of each day, 30 days and all days so far."""
    lines = canonical.report_lines(read_table(spark, folder, "invoice_lines"), extra=("customer_id",))
    return customers.active_customers(_written(customers.customer_sketches(lines), f"{new_run_dir(spark, 'customers')}/sketches"))
