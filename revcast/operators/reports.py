"""Revenue reports over canonical lines: daily, country, seasonal and monthly rollups.

Every report is one ``groupBy`` with partial (map-side) aggregation, so a hot
date or country is combined inside each task before the shuffle.  Null group
keys are dropped; a group whose prices are all null sums to 0.  Country strings
are compared exactly: case, blanks and Unicode form all make distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcast.operators.canonical import REPORT_LINES_CTE, report_lines


def _revenue(col: str = "price"):
    return F.coalesce(F.sum(col), F.lit(0.0))


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Per observed sale date: revenue, priced lines, countries, invoice lines and views.

    ``invoices_count`` counts lines with an invoice number, not distinct invoices.
    Dates without lines have no row.
    """
    return (
        lines.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            _revenue().alias("total_value"),
            F.count("price").alias("transaction_count"),
            F.count_distinct("country").alias("country_count"),
            F.count("invoice").alias("invoices_count"),
            F.coalesce(F.sum("times_viewed"), F.lit(0)).cast("bigint").alias("times_viewed"),
        )
    )


def country_daily_revenue(lines: DataFrame) -> DataFrame:
    """Daily revenue per country: the keyed daily report, one series per country."""
    return (
        lines.where(F.col("date").isNotNull() & F.col("country").isNotNull())
        .groupBy("country", "date")
        .agg(
            _revenue().alias("total_value"),
            F.count("price").alias("transaction_count"),
            F.count("invoice").alias("invoices_count"),
            F.coalesce(F.sum("times_viewed"), F.lit(0)).cast("bigint").alias("times_viewed"),
        )
    )


def country_revenue(lines: DataFrame) -> DataFrame:
    """Per country: revenue, priced lines and invoice lines, ranked by revenue.

    Lines with a null date still count.  ``rank`` breaks revenue ties by country
    in binary string order.  The rank window runs over the aggregated report, one
    row per country.
    """
    report = (
        lines.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            _revenue().alias("total_value"),
            F.count("price").alias("transaction_count"),
            F.count("invoice").alias("invoices_count"),
        )
    )
    order = Window.orderBy(F.desc("total_value"), F.asc("country"))
    return report.withColumn("rank", F.row_number().over(order).cast("int"))


def top_countries(country_report: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries with the most revenue (ranks 1 to n)."""
    return country_report.where(F.col("rank") <= n)


def seasonal_revenue(lines: DataFrame) -> DataFrame:
    """Per month number 1-12, pooling all years: revenue, invoice lines and countries."""
    return (
        lines.where(F.col("month").between(1, 12))
        .groupBy("month")
        .agg(
            _revenue().alias("total_revenue"),
            F.count("invoice").alias("transaction_count"),
            F.count_distinct("country").alias("countries_count"),
        )
    )


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Monthly revenue with its 3-row moving average and the previous row as a naive prediction.

    Months without lines have no row and are skipped by the window, not counted
    as zero.  The window runs over the aggregated series (one row per month).
    """
    monthly = (
        lines.where(F.col("date").isNotNull())
        .groupBy(F.trunc("date", "month").alias("month_year"))
        .agg(
            _revenue().alias("total_revenue"),
            F.count("invoice").alias("transaction_count"),
        )
    )
    w = Window.orderBy("month_year")
    return monthly.select(
        "month_year",
        F.date_format("month_year", "yyyy-MM").alias("month_year_str"),
        "total_revenue",
        "transaction_count",
        F.avg("total_revenue").over(w.rowsBetween(-2, 0)).alias("revenue_by_3monthes"),
        F.lag("total_revenue", 1).over(w).alias("baseline_pred"),
    )


def naive_baseline_mae(monthly: DataFrame) -> DataFrame:
    """Mean absolute error of predicting each month by the previous one (monthly units)."""
    scored = monthly.where(F.col("baseline_pred").isNotNull())
    return scored.agg(
        F.count(F.lit(1)).alias("months"),
        F.avg(F.abs(F.col("total_revenue") - F.col("baseline_pred"))).alias("mae"),
    )


def date_span(lines: DataFrame) -> DataFrame:
    """Earliest and latest sale date and the inclusive span in calendar days."""
    return lines.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date")).select(
        "first_date",
        "last_date",
        (F.datediff("last_date", "first_date") + 1).cast("int").alias("span_days"),
    )


def daily_views(daily: DataFrame) -> DataFrame:
    """Views, revenue and priced lines per observed sale date."""
    return daily.select(
        "date",
        F.col("times_viewed").alias("total_views"),
        F.col("total_value").alias("total_revenue"),
        "transaction_count",
    )


def first_days(daily: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` earliest days of the daily report."""
    return daily.orderBy("date").limit(n)


def daily_revenue_from_lines(invoice_lines: DataFrame) -> DataFrame:
    """Daily report straight from raw invoice lines."""
    return daily_revenue(report_lines(invoice_lines))


def write_report(report: DataFrame, path: str, *order) -> None:
    """Write a report as one sorted CSV file with a header to a new ``path``.

    A report has one row per date, month or country, so a single output file is
    small; the sort keeps the file in report order.
    """
    report.repartition(1).sortWithinPartitions(*order).write.mode("errorifexists").option("header", True).csv(path)


# -- reference SQL (DuckDB, tables registered as views under their names) --------------------

DAILY_REPORT_CTE = REPORT_LINES_CTE + r""", daily AS (
  SELECT date, coalesce(sum(price), 0) AS total_value, count(price) AS transaction_count,
         count(DISTINCT country) AS country_count, count(invoice) AS invoices_count,
         coalesce(sum(times_viewed), 0) AS times_viewed
  FROM lines WHERE date IS NOT NULL GROUP BY date)
"""
"""Report lines plus the daily report as a CTE named ``daily``."""

DAILY_REVENUE_SQL = DAILY_REPORT_CTE + "SELECT * FROM daily"

COUNTRY_REVENUE_SQL = REPORT_LINES_CTE + r"""
SELECT country, coalesce(sum(price), 0) AS total_value, count(price) AS transaction_count,
       count(invoice) AS invoices_count,
       CAST(row_number() OVER (ORDER BY coalesce(sum(price), 0) DESC, country) AS INTEGER) AS rank
FROM lines WHERE country IS NOT NULL GROUP BY country
"""

TOP_COUNTRIES_SQL = "SELECT * FROM (" + COUNTRY_REVENUE_SQL + ") WHERE rank <= 10"

SEASONAL_REVENUE_SQL = REPORT_LINES_CTE + r"""
SELECT month, coalesce(sum(price), 0) AS total_revenue, count(invoice) AS transaction_count,
       count(DISTINCT country) AS countries_count
FROM lines WHERE month IS NOT NULL GROUP BY month
"""

MONTHLY_REPORT_CTE = REPORT_LINES_CTE + r""", monthly AS (
  SELECT date_trunc('month', date) AS month_year, coalesce(sum(price), 0) AS total_revenue,
         count(invoice) AS transaction_count
  FROM lines WHERE date IS NOT NULL GROUP BY 1), monthly_report AS (
  SELECT CAST(month_year AS DATE) AS month_year, strftime(month_year, '%Y-%m') AS month_year_str,
         total_revenue, transaction_count,
         avg(total_revenue) OVER (ORDER BY month_year ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
           AS revenue_by_3monthes,
         lag(total_revenue) OVER (ORDER BY month_year) AS baseline_pred
  FROM monthly)
"""

MONTHLY_REVENUE_SQL = MONTHLY_REPORT_CTE + "SELECT * FROM monthly_report"

NAIVE_BASELINE_MAE_SQL = MONTHLY_REPORT_CTE + r"""
SELECT count(*) AS months, avg(abs(total_revenue - baseline_pred)) AS mae
FROM monthly_report WHERE baseline_pred IS NOT NULL
"""

DATE_SPAN_SQL = REPORT_LINES_CTE + r"""
SELECT min(date) AS first_date, max(date) AS last_date,
       CAST(date_diff('day', min(date), max(date)) + 1 AS INTEGER) AS span_days
FROM lines
"""

DAILY_VIEWS_SQL = DAILY_REPORT_CTE + r"""
SELECT date, times_viewed AS total_views, total_value AS total_revenue, transaction_count FROM daily
"""

FIRST_DAYS_SQL = DAILY_REPORT_CTE + "SELECT * FROM daily ORDER BY date LIMIT 10"

COUNTRY_DAILY_REVENUE_SQL = REPORT_LINES_CTE + r"""
SELECT country, date, coalesce(sum(price), 0) AS total_value, count(price) AS transaction_count,
       count(invoice) AS invoices_count, coalesce(sum(times_viewed), 0) AS times_viewed
FROM lines WHERE country IS NOT NULL AND date IS NOT NULL GROUP BY country, date
"""
