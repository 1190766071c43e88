"""Series features: rolling, lag, calendar and lead columns over observed dates.

Positions count observed dates (rows), never calendar days, so dates without
sales are skipped.  Each function takes the daily series and optional ``keys``
(for instance ``["country"]``); with keys, every series is windowed in its own
partition, so the work spreads over the cluster.  The input is already one row
per (key, date), so a window partition holds at most one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcast import HORIZON
from revcast.operators.reports import DAILY_REPORT_CTE

WINDOW_ROWS = 30
"""Rows in the rolling mean and standard deviation."""

LAGS = (30, 60, 90)
"""Lag offsets in rows."""


def _series_window(keys: Sequence[str]):
    w = Window.partitionBy(*keys) if keys else Window
    return w.orderBy("date")


def feature_columns(value: str, keys: Sequence[str]) -> list[Column]:
    """Rolling mean and sample deviation over 30 rows, three lags, month and quarter."""
    w = _series_window(keys)
    frame = w.rowsBetween(-(WINDOW_ROWS - 1), 0)
    return [
        F.avg(value).over(frame).alias("rolling_mn_1Mon"),
        F.stddev_samp(value).over(frame).alias("rolling_std_1Mon"),
        *[F.lag(value, k).over(w).alias(f"lag_{k}") for k in LAGS],
        F.month("date").alias("month"),
        F.quarter("date").alias("quarter"),
    ]


def daily_features(daily: DataFrame, keys: Sequence[str] = (), value: str = "total_value") -> DataFrame:
    """Rolling, lag and calendar features for every row of the series."""
    return daily.select(*keys, "date", value, *feature_columns(value, keys))


def lead_targets(daily: DataFrame, keys: Sequence[str] = (), value: str = "total_value",
                 horizon: int = HORIZON) -> DataFrame:
    """The next ``horizon`` observed values after each date, step 1 first.

    Shorter near the end of the series, empty on its last row.  ``value`` must
    be non-null (report totals are 0, never null), because the frame collects
    values in order.
    """
    w = _series_window(keys).rowsBetween(1, horizon)
    return daily.select(*keys, "date", F.collect_list(value).over(w).alias("targets"))


def training_matrix(daily: DataFrame, keys: Sequence[str] = (), value: str = "total_value",
                    horizon: int = HORIZON, floor_targets: bool = True,
                    repeat_last: bool = False) -> DataFrame:
    """Supervised rows: seven features and ``horizon`` targets per origin date.

    Only origins with all three lags and ``horizon`` following rows are kept:
    with ``n`` observed dates, rows 91 to ``n - horizon`` in date order.  Targets
    are floored at 0 unless ``floor_targets`` is False; features never are.
    ``repeat_last`` adds the baseline forecast ``predictions``: the ``horizon``
    values before the origin, floored at 0, the latest one last.  All
    window expressions sit in one projection, so the plan has one sort per series.
    """
    w = _series_window(keys)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys) if keys else Window.partitionBy())
    targets = F.collect_list(value).over(w.rowsBetween(1, horizon))
    if floor_targets:
        targets = F.transform(targets, lambda y: F.greatest(y, F.lit(0.0)))
    before = F.transform(F.collect_list(value).over(w.rowsBetween(-horizon, -1)), lambda y: F.greatest(y, F.lit(0.0)))
    rows = daily.select(
        *keys,
        "date",
        *feature_columns(value, keys),
        targets.alias("targets"),
        *[before.alias("predictions")] * repeat_last,
        F.row_number().over(w).alias("_pos"),
        n.alias("_n"),
    )
    first = max(LAGS) + 1
    return rows.where((F.col("_pos") >= first) & (F.col("_pos") <= F.col("_n") - horizon)).drop(
        "_pos", "_n"
    )


def log_targets(matrix: DataFrame) -> DataFrame:
    """Targets on the log scale used for fitting: ``log(1 + max(0, y))`` per step."""
    return matrix.select(
        "date",
        F.transform("targets", lambda y: F.log1p(F.greatest(y, F.lit(0.0)))).alias("log_targets"),
    )


# -- reference SQL (DuckDB, tables registered as views under their names) --------------------


FEATURES_CTE = DAILY_REPORT_CTE + r""", featured AS (
  SELECT date, total_value,
         avg(total_value) OVER w30 AS rolling_mn_1Mon,
         stddev_samp(total_value) OVER w30 AS rolling_std_1Mon,
         lag(total_value, 30) OVER w AS lag_30, lag(total_value, 60) OVER w AS lag_60,
         lag(total_value, 90) OVER w AS lag_90,
         CAST(month(date) AS INTEGER) AS month, CAST(quarter(date) AS INTEGER) AS quarter,
         coalesce(list(total_value) OVER (ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 90 FOLLOWING),
                  []) AS targets,
         row_number() OVER w AS pos, count(*) OVER () AS n
  FROM daily
  WINDOW w AS (ORDER BY date), w30 AS (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
"""
"""Daily report with features, raw lead targets, position and length (CTE ``featured``)."""

DAILY_FEATURES_SQL = FEATURES_CTE + r"""
SELECT date, total_value, rolling_mn_1Mon, rolling_std_1Mon, lag_30, lag_60, lag_90, month, quarter
FROM featured
"""

LEAD_TARGETS_SQL = FEATURES_CTE + "SELECT date, targets FROM featured"

MATRIX_CTE = FEATURES_CTE + r""", matrix AS (
  SELECT date, rolling_mn_1Mon, rolling_std_1Mon, lag_30, lag_60, lag_90, month, quarter,
         list_transform(targets, lambda y: greatest(y, 0.0)) AS targets, targets AS raw_targets
  FROM featured WHERE pos >= 91 AND pos <= n - 90)
"""
"""Training matrix (floored ``targets`` and unfloored ``raw_targets``) as CTE ``matrix``."""

TRAINING_MATRIX_SQL = MATRIX_CTE + r"""
SELECT date, rolling_mn_1Mon, rolling_std_1Mon, lag_30, lag_60, lag_90, month, quarter, targets
FROM matrix
"""

LOG_TARGETS_SQL = MATRIX_CTE + r"""
SELECT date, list_transform(targets, lambda y: ln(1 + greatest(y, 0.0))) AS log_targets FROM matrix
"""
