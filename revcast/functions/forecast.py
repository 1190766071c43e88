"""Forecast metrics, trend, money text, template summary, prompt and the forecast record.

All of these are array and string expressions evaluated inside whole-stage
codegen; they take any ``predictions`` column (array<double>, step 1 first).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcast import HORIZON
from revcast.operators.evaluation import STANDIN_CTE
from revcast.operators.reports import DAILY_REPORT_CTE

DEFAULT_DRIVER = "historical lags"
"""Driver named in summaries when no model is given."""

TREND_THRESHOLD_PCT = 5.0
"""Growth beyond +/- this percentage is a trend; at or inside it the forecast is flat."""

GROWTH_EPSILON = 1e-6
"""Added to the first-30 mean so an all-zero start does not divide by zero."""

RECORD_SCHEMA = (
    "status string, forecast_horizon_days int, predictions array<double>, "
    "executive_summary string, "
    "metrics struct<total_projected_demand:double,peak_day:int>"
)
"""Schema of the JSON forecast record."""


def _sum(p: Column) -> Column:
    return F.aggregate(p, F.lit(0.0), lambda acc, v: acc + v)


def _mean(p: Column) -> Column:
    return _sum(p) / F.size(p)


def total(p: Column) -> Column:
    return _sum(p)


def first30_mean(p: Column) -> Column:
    return _mean(F.slice(p, 1, 30))


def last30_mean(p: Column) -> Column:
    return _mean(F.slice(p, -30, 30))


def peak_day(p: Column) -> Column:
    """1-based step of the greatest value, the earliest on ties."""
    return F.array_position(p, F.array_max(p)).cast("int")


def peak_value(p: Column) -> Column:
    return F.array_max(p)


def forecast_metrics(forecasts: DataFrame, p: str = "predictions") -> DataFrame:
    """Total, daily mean, first-30 and last-30 means of each forecast."""
    c = F.col(p)
    return forecasts.select(
        "date",
        total(c).alias("total"),
        (total(c) / F.lit(float(HORIZON))).alias("daily_mean"),
        first30_mean(c).alias("first30_mean"),
        last30_mean(c).alias("last30_mean"),
    )


def peak(forecasts: DataFrame, p: str = "predictions") -> DataFrame:
    """Step and value of each forecast's maximum."""
    c = F.col(p)
    return forecasts.select("date", peak_day(c).alias("peak_day"), peak_value(c).alias("peak_value"))


def growth_pct(p: Column) -> Column:
    """Percentage growth from the first-30 mean to the last-30 mean."""
    first = first30_mean(p)
    return (last30_mean(p) - first) / (first + F.lit(GROWTH_EPSILON)) * F.lit(100.0)


def trend(g: Column) -> Column:
    return (
        F.when(g > TREND_THRESHOLD_PCT, F.lit("upward"))
        .when(g < -TREND_THRESHOLD_PCT, F.lit("downward"))
        .otherwise(F.lit("flat"))
    )


def trend_label(g: Column) -> Column:
    """Phrase for the summary, with the signed one-decimal growth on a trend."""
    return (
        F.when(g > TREND_THRESHOLD_PCT,
               F.concat(F.lit("an upward trajectory ("), F.format_string("%+.1f", g), F.lit("%)")))
        .when(g < -TREND_THRESHOLD_PCT,
              F.concat(F.lit("a downward trajectory ("), F.format_string("%.1f", g), F.lit("%)")))
        .otherwise(F.lit("a steady, flat trajectory"))
    )


def trend_classification(forecasts: DataFrame, p: str = "predictions") -> DataFrame:
    g = growth_pct(F.col(p))
    return forecasts.select("date", g.alias("growth_pct"), trend(g).alias("trend"),
                            trend_label(g).alias("trend_label"))


def money_summary_text(x: Column) -> Column:
    """Amount rounded to cents in its shortest form, at least one decimal: ``19,845.1``."""
    return F.call_function("format_number", F.round(x, 2), F.lit("#,##0.0#"))


def money_headline_text(x: Column) -> Column:
    """Amount with two decimals and thousands separators: ``19,845.10``."""
    return F.format_number(x, 2)


def plain_number_text(x: Column) -> Column:
    """A rounded amount in plain decimal form, without separators or exponent."""
    return F.call_function("format_number", x, F.lit("0.0#"))


def _context_text(c: Column) -> Column:
    whole = F.when(c == F.floor(c), c.cast("bigint").cast("string"))
    return F.coalesce(whole, c.cast("string"), F.lit("N/A"))


def summary_fields(forecasts: DataFrame, p: str = "predictions", month: str = "month",
                   quarter: str = "quarter", driver: Column | None = None,
                   key: str = "date", keep: tuple[str, ...] = ()) -> DataFrame:
    """Rounded total, daily average and peak, with trend, driver and calendar context.

    ``keep`` names further columns to pass on.
    """
    c = F.col(p)
    return forecasts.select(
        key,
        *keep,
        F.round(total(c), 2).alias("total_volume"),
        F.round(_mean(c), 2).alias("avg_daily"),
        peak_day(c).alias("peak_day"),
        F.round(peak_value(c), 2).alias("peak_val"),
        trend_label(growth_pct(c)).alias("trend_label"),
        (driver if driver is not None else F.lit(DEFAULT_DRIVER)).alias("top_driver"),
        _context_text(F.col(month)).alias("month"),
        _context_text(F.col(quarter)).alias("quarter"),
    )


def executive_summary_text(fields: DataFrame | None = None) -> Column:
    """Two-sentence template summary built from summary-field columns."""
    return F.concat(
        F.lit("Over the next 90 days, projected revenue total is $"),
        money_summary_text(F.col("total_volume")),
        F.lit(" with a daily average of $"),
        money_summary_text(F.col("avg_daily")),
        F.lit(" following "),
        F.col("trend_label"),
        F.lit(". Peak demand is expected on Day "),
        F.col("peak_day").cast("string"),
        F.lit(" at $"),
        money_summary_text(F.col("peak_val")),
        F.lit("."),
    )


def executive_summary(fields: DataFrame, key: str = "date") -> DataFrame:
    return fields.select(key, executive_summary_text().alias("executive_summary"))


def summary_prompt_text() -> Column:
    """Prompt asking a text model for a two-sentence summary with a recommendation."""
    return F.concat(
        F.lit("You write for revenue managers. In exactly two sentences, summarise the "
              "90-day revenue forecast below and end with one business recommendation.\n"),
        F.lit("Forecast total: "), plain_number_text(F.col("total_volume")), F.lit("\n"),
        F.lit("Average per day: "), plain_number_text(F.col("avg_daily")), F.lit("\n"),
        F.lit("Peak: day "), F.col("peak_day").cast("string"),
        F.lit(" with "), plain_number_text(F.col("peak_val")), F.lit("\n"),
        F.lit("Trend: "), F.col("trend_label"), F.lit("\n"),
        F.lit("Main driver: "), F.col("top_driver"), F.lit("\n"),
        F.lit("Month "), F.col("month"), F.lit(", quarter "), F.col("quarter"), F.lit("\n"),
    )


def summary_prompt(fields: DataFrame, key: str = "date") -> DataFrame:
    return fields.select(key, summary_prompt_text().alias("prompt"))


def forecast_record_struct(p: Column, summary: Column) -> Column:
    """The nested forecast record."""
    return F.struct(
        F.lit("success").alias("status"),
        F.lit(HORIZON).cast("int").alias("forecast_horizon_days"),
        p.alias("predictions"),
        summary.alias("executive_summary"),
        F.struct(
            F.round(total(p), 2).alias("total_projected_demand"),
            peak_day(p).alias("peak_day"),
        ).alias("metrics"),
    )


def read_record_fields(record: Column) -> list[Column]:
    """Status, horizon, total and peak day read back from JSON text, with defaults."""
    r = F.from_json(record, RECORD_SCHEMA)
    return [
        F.coalesce(r["status"], F.lit("unknown")).alias("status"),
        F.coalesce(r["forecast_horizon_days"], F.lit(0)).cast("int").alias("forecast_horizon_days"),
        r["metrics"]["total_projected_demand"].alias("total_projected_demand"),
        F.coalesce(r["metrics"]["peak_day"], F.lit(0)).cast("int").alias("peak_day"),
    ]


def forecast_long(forecasts: DataFrame, p: str = "predictions", key: str = "date") -> DataFrame:
    """One row per forecast step, labelled ``Day h``."""
    return forecasts.select(key, F.posexplode(p).alias("pos", "value")).select(
        key,
        (F.col("pos") + 1).cast("int").alias("step"),
        F.concat(F.lit("Day "), (F.col("pos") + 1).cast("string")).alias("label"),
        "value",
    )


def forecast_wide(long: DataFrame, key: str = "date", horizon: int = HORIZON) -> DataFrame:
    """One column per step (``Day 1`` .. ``Day h``), the transposed display table."""
    return long.groupBy(key).pivot("step", list(range(1, horizon + 1))).agg(F.first("value"))


def run_stamp(ts: Column) -> Column:
    """Audit stamp ``yyyyMMdd_HHmmss`` of a timestamp (fractions dropped)."""
    return F.date_format(ts, "yyyyMMdd_HHmmss")


def forecast_audit_name(ts: Column) -> Column:
    return F.concat(F.lit("forecast_output_"), run_stamp(ts), F.lit(".json"))


def backtest_audit_name(ts: Column) -> Column:
    return F.concat(F.lit("rmse used RFR after splits "), run_stamp(ts), F.lit(".json"))


# -- reference SQL (DuckDB, tables registered as views under their names) --------------------

FORECAST_METRICS_SQL = STANDIN_CTE + r"""
SELECT date, list_sum(predictions) AS total, list_sum(predictions) / 90.0 AS daily_mean,
       list_avg(predictions[1:30]) AS first30_mean, list_avg(predictions[61:90]) AS last30_mean
FROM standin
"""

PEAK_DAY_SQL = STANDIN_CTE + r"""
SELECT date, CAST(list_position(predictions, list_max(predictions)) AS INTEGER) AS peak_day,
       list_max(predictions) AS peak_value
FROM standin
"""

_GROWTH = ("((list_avg(predictions[61:90]) - list_avg(predictions[1:30])) "
           "/ (list_avg(predictions[1:30]) + 0.000001) * 100)")

TREND_CTE = STANDIN_CTE + f""", trended AS (
  SELECT *, {_GROWTH} AS growth_pct FROM standin), labelled AS (
  SELECT *, CASE WHEN growth_pct > 5 THEN 'upward' WHEN growth_pct < -5 THEN 'downward' ELSE 'flat' END AS trend,
         CASE WHEN growth_pct > 5 THEN 'an upward trajectory (' || printf('%+.1f', growth_pct) || '%)'
              WHEN growth_pct < -5 THEN 'a downward trajectory (' || printf('%.1f', growth_pct) || '%)'
              ELSE 'a steady, flat trajectory' END AS trend_label
  FROM trended)
"""

TREND_CLASSIFICATION_SQL = TREND_CTE + "SELECT date, growth_pct, trend, trend_label FROM labelled"

FORECAST_LONG_SQL = STANDIN_CTE + r"""
SELECT date, CAST(s AS INTEGER) AS step, 'Day ' || s AS label, predictions[s] AS value
FROM standin, range(1, 91) t(s)
"""

SUMMARY_FIELDS_CTE = TREND_CTE + r""", fields AS (
  SELECT date, round(list_sum(predictions), 2) AS total_volume,
         round(list_avg(predictions), 2) AS avg_daily,
         CAST(list_position(predictions, list_max(predictions)) AS INTEGER) AS peak_day,
         round(list_max(predictions), 2) AS peak_val, trend_label, 'historical lags' AS top_driver,
         coalesce(CAST(month AS VARCHAR), 'N/A') AS month, coalesce(CAST(quarter AS VARCHAR), 'N/A') AS quarter
  FROM labelled)
"""

SUMMARY_FIELDS_SQL = SUMMARY_FIELDS_CTE + "SELECT * FROM fields"


def _money_sql(x: str) -> str:
    text = f"format('{{:,}}', round({x}, 2))"
    return f"CASE WHEN contains({text}, '.') THEN {text} ELSE {text} || '.0' END"


MONEY_TEXT_SQL = DAILY_REPORT_CTE + r"""
SELECT date, total_value AS amount, """ + _money_sql("total_value") + r""" AS summary_text,
       format('{:,.2f}', total_value) AS headline_text
FROM daily
"""

EXECUTIVE_SUMMARY_SQL = SUMMARY_FIELDS_CTE + r"""
SELECT date, 'Over the next 90 days, projected revenue total is $' || """ + _money_sql("total_volume") + r"""
  || ' with a daily average of $' || """ + _money_sql("avg_daily") + r""" || ' following ' || trend_label
  || '. Peak demand is expected on Day ' || peak_day || ' at $' || """ + _money_sql("peak_val") + r""" || '.'
  AS executive_summary
FROM fields
"""

RUN_STAMP_SQL = r"""
SELECT request_id, strftime(submitted_at, '%Y%m%d_%H%M%S') AS stamp,
       'forecast_output_' || strftime(submitted_at, '%Y%m%d_%H%M%S') || '.json' AS audit_name
FROM scenarios
"""
