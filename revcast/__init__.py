"""revcast: revenue reporting and 90-step revenue forecasting on Spark.

The package turns a landing folder of drifting invoice-line files into canonical
transactions, daily / country / seasonal / monthly revenue reports, rolling-lag-lead
feature matrices, random-forest backtests and batch or streaming scoring of
what-if forecast requests.  Every step is a DataFrame-to-DataFrame function.
"""

FEATURES = (
    "rolling_mn_1Mon",
    "rolling_std_1Mon",
    "lag_30",
    "lag_60",
    "lag_90",
    "month",
    "quarter",
)
"""Model inputs, in the order the forecaster expects them."""

HORIZON = 90
"""Forecast length in observed-date steps."""

__all__ = ["FEATURES", "HORIZON"]
