"""The next selling days of every revenue series: forecasts from the newest data, their
reconciliation, the range around them, and how earlier forecasts have held up.

A series has one row per observed date, so everything here works on tables whose size
follows from the calendar and the number of countries, not from the lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcast import FEATURES, HORIZON
from revcast.io import cut_lineage
from revcast.operators import evaluation, features, forest
from revcast.operators.backtest import log_scale

POOLED_TREES, POOLED_DEPTH = 100, 8
"""Trees that many series share, and their depth: leaves pool like days of several series.

A fit gathers statistics of every node of every tree at once, so full trees over all
countries would not fit in memory.
"""

COVERED_PERCENT = 90
"""Share of the past errors, in percent, that a range must cover."""

LEAST_REVENUE = 0.005
"""Revenue that no percentage is taken of, since it rounds to nothing."""


def newest_features(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Features of the last date of each series; none for a series too short to have all lags."""
    latest = daily.select(*keys, "date", "total_value", F.max("date").over(Window.partitionBy(*keys)).alias("_last"))
    found = features.daily_features(latest, keys).join(latest.where("date = _last").select(*keys, "date"), [*keys, "date"], "left_semi")
    return found.where(F.col(f"lag_{max(features.LAGS)}").isNotNull()).select(*keys, F.col("date").alias("origin_date"), *FEATURES)


def forecast_series(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame | None:
    """The ``HORIZON`` values after the last date of each series: (*keys, origin_date, predictions).

    One forest is fit on the log targets of all training rows; the series that ``keys``
    tell apart share it.  Without training rows there is no forecast, and the result is None.
    """
    matrix = cut_lineage(features.training_matrix(daily, keys))
    if matrix.isEmpty():
        return None
    size = {"trees": POOLED_TREES, "max_depth": POOLED_DEPTH} if keys else {"trees": forest.TREES}
    model = forest.fit_forest(matrix.withColumn("targets", log_scale(F.col("targets"))), **size)
    found = forest.predict(model, newest_features(daily, keys), [*keys, "origin_date"])
    return found.withColumn("predictions", evaluation.invert_log(F.col("predictions"), floor=True))


def with_every_date(daily: DataFrame, key: str) -> DataFrame:
    """``daily`` with a row for each date of any series in each series, 0 where it had none.

    The dates are gathered in one row: one entry per calendar day at most.
    """
    dates = [row["date"] for row in daily.select("date").distinct().orderBy("date").collect()]
    if not dates:
        return daily.select(key, "date", "total_value")
    grid = daily.select(key).distinct().select(key, F.explode(F.lit(dates)).alias("date"))
    return grid.join(daily, [key, "date"], "left").select(key, "date", F.coalesce("total_value", F.lit(0.0)).alias("total_value"))


def reconcile(parts: DataFrame, whole: Sequence[float]) -> DataFrame:
    """``parts`` (predictions) with ``base_predictions`` as they were and ``predictions`` that add up to ``whole``.

    In each step all parts are scaled alike; they get equal shares where all of them are 0.
    """
    steps = parts.select(F.posexplode("predictions").alias("step", "value"))
    found = steps.groupBy("step").agg(F.sum("value").alias("total"), F.count("*").alias("parts")).orderBy("step").collect()
    factors = [total / row["total"] if row["total"] > 0 else 0.0 for row, total in zip(found, whole)]
    shares = [0.0 if row["total"] > 0 else total / row["parts"] for row, total in zip(found, whole)]
    scaled = F.zip_with(F.zip_with("base_predictions", F.lit(factors), lambda value, factor: value * factor), F.lit(shares), lambda value, share: value + share)
    return parts.withColumnRenamed("predictions", "base_predictions").withColumn("predictions", scaled)


def forecast_ranges(forecast: Sequence[float], tested: DataFrame) -> DataFrame:
    """A range around each step of ``forecast``, and around its total as step 0.

    ``tested`` holds ``predictions`` and ``actuals`` of past forecasts.  Errors are taken on the log
    scale, step by step, and a range reaches as far as ``COVERED_PERCENT`` of them.
    Without past forecasts there is no margin and no range.
    """
    spark = tested.sparkSession
    current = spark.createDataFrame(list(enumerate([float(sum(forecast)), *map(float, forecast)])), "step int, prediction double")

    def with_total(values: str) -> Column:
        return F.concat(F.array(F.aggregate(values, F.lit(0.0), lambda total, value: total + value)), F.col(values))

    pairs = tested.select(F.posexplode(F.arrays_zip(with_total("predictions").alias("p"), with_total("actuals").alias("a"))).alias("step", "pair"))
    errors = pairs.select("step", F.abs(F.log1p("pair.p") - F.log1p("pair.a")).alias("error"))
    ordered = errors.groupBy("step").agg(F.array_sort(F.collect_list("error")).alias("errors"))  # an entry per tested date
    covering = F.expr(f"(size(errors) * {COVERED_PERCENT} + 99) div 100").cast("int")
    margins = ordered.select("step", F.element_at("errors", covering).alias("margin"), F.size("errors").cast("bigint").alias("tested"))
    around = current.join(margins, "step", "left")
    low, high = ((1 + F.col("prediction")) * F.exp(sign * F.col("margin")) - 1 for sign in (F.lit(-1), F.lit(1)))
    low = F.when(F.col("margin").isNotNull(), F.greatest(low, F.lit(0.0)))
    return around.select("step", "prediction", "margin", low.alias("low"), high.alias("high"), F.coalesce("tested", F.lit(0)).alias("tested"))


def forecast_drift(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """How ``forecasts`` (forecast_id, country, origin_date, predictions) compare with what came after.

    ``daily`` has country (null: all revenue), date and total_value.  Step h of a forecast
    meets the h-th date behind its origin in its own series, whose values are floored at 0.
    Forecasts without an origin or predictions are left out; steps that have no such date yet,
    or no number, aren't compared.  Each series is one array with an entry per calendar day at most.
    """
    value = F.greatest("total_value", F.lit(0.0)).alias("value")
    series = daily.groupBy(F.col("country").alias("_of")).agg(F.array_sort(F.collect_list(F.struct("date", value))).alias("series"))
    made = forecasts.where("origin_date is not null and predictions is not null").select("forecast_id", "country", "origin_date", "predictions")
    met = made.join(series, F.col("country").eqNullSafe(F.col("_of")), "left")
    after = F.filter("series", lambda day: day["date"] > F.col("origin_date"))
    seen = F.least(F.size("predictions"), F.size("after"))
    pairs = F.arrays_zip(F.slice("predictions", F.lit(1), seen).alias("p"), F.slice(F.col("after.value"), F.lit(1), seen).alias("a"))
    compared = F.filter(pairs, lambda pair: pair["p"].isNotNull() & ~F.isnan(pair["p"]))
    rows = met.withColumn("after", F.coalesce(after, F.array().cast("array<struct<date:date,value:double>>"))).withColumn("pairs", compared)

    def total(of) -> Column:
        return F.when(F.size("pairs") > 0, F.aggregate("pairs", F.lit(0.0), lambda done, pair: done + of(pair)))

    sums = rows.select(
        "forecast_id", "country", "origin_date", F.size("pairs").alias("steps_seen"), total(lambda pair: pair["p"]).alias("projected"),
        total(lambda pair: pair["a"]).alias("actual"), total(lambda pair: (pair["p"] - pair["a"]) * (pair["p"] - pair["a"])).alias("squares"),
    )
    drift = F.when(F.col("actual") >= LEAST_REVENUE, (F.col("projected") - F.col("actual")) / F.col("actual") * 100)
    return sums.select("forecast_id", "country", "origin_date", "steps_seen", "projected", "actual", drift.alias("drift_pct"), F.sqrt(F.col("squares") / F.col("steps_seen")).alias("rmse"))
