"""Forecast errors per fold, fold summaries and the mapping back from log scale.

Scored rows carry ``predictions`` and ``actuals`` arrays of equal length.  The
per-step work explodes each test row into its steps and aggregates per (fold,
step), so it is spread over the cluster and never collects a fold into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcast.operators.features import MATRIX_CTE


def invert_log(p: Column, floor: bool) -> Column:
    """Map log-scale predictions back by ``exp(p) - 1``, floored at 0 when ``floor``."""
    if floor:
        return F.transform(p, lambda v: F.greatest(F.expm1(v), F.lit(0.0)))
    return F.transform(p, lambda v: F.expm1(v))


def invert_predictions(log_predictions: DataFrame) -> DataFrame:
    """Serving (floored) and backtest (unfloored) revenue from log predictions."""
    p = F.col("log_predictions")
    return log_predictions.select(
        "date", invert_log(p, floor=True).alias("serving"), invert_log(p, floor=False).alias("backtest")
    )


def _test_steps(scored: DataFrame, folds: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    tests = folds.where(F.col("role") == "test").select("fold", *keys, "date")
    rows = tests.join(scored.select(*keys, "date", "predictions", "actuals"), [*keys, "date"])
    return rows.select(
        "fold", *keys, "date",
        F.posexplode(F.arrays_zip("predictions", "actuals")).alias("step", "pair"),
    ).select("fold", *keys, "date", "step",
             (F.col("pair.predictions") - F.col("pair.actuals")).alias("err"))


def multi_output_rmse(scored: DataFrame, folds: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per fold: the RMSE of each step over the test rows, then the mean over steps.

    This differs from one RMSE pooled over all (row, step) pairs.
    """
    steps = _test_steps(scored, folds, keys)
    per_step = steps.groupBy("fold", "step").agg(
        F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("step_rmse"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per_step.groupBy("fold").agg(
        F.max("rows").alias("test_rows"), F.avg("step_rmse").alias("rmse")
    ).select(F.col("fold").cast("int"), "test_rows", "rmse")


def multi_output_mae(scored: DataFrame, folds: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per fold: mean absolute error over all test rows and steps."""
    steps = _test_steps(scored, folds, keys)
    return steps.groupBy("fold").agg(
        F.count_distinct(*keys, "date").alias("test_rows"),
        F.avg(F.abs("err")).alias("mae"),
    ).select(F.col("fold").cast("int"), "test_rows", "mae")


def fold_summary(fold_scores: DataFrame, score: str = "rmse") -> DataFrame:
    """Fold count, plain mean score and the scores ordered by fold."""
    return fold_scores.agg(
        F.count(F.lit(1)).cast("int").alias("folds"),
        F.avg(score).alias(f"avg_{score}"),
        F.array_sort(
            F.collect_list(F.struct(F.col("fold").cast("int").alias("fold"),
                                    F.col(score).alias("score")))
        ).alias("scores"),
    )


# -- reference SQL (DuckDB, tables registered as views under their names) --------------------

STANDIN_CTE = MATRIX_CTE + r""", history AS (
  SELECT date, coalesce(list(greatest(total_value, 0.0)) OVER (ORDER BY date ROWS BETWEEN 90 PRECEDING
                                                               AND 1 PRECEDING), []) AS predictions
  FROM daily), standin AS (
  SELECT m.date, m.month, m.quarter, h.predictions, m.targets AS actuals, m.raw_targets
  FROM matrix m JOIN history h USING (date))
"""
"""Repeat-the-last-90 forecast per training origin (CTE ``standin``)."""


def _fold_rule(k: int) -> str:
    return f""", idx AS (
  SELECT *, row_number() OVER (ORDER BY date) - 1 AS i, count(*) OVER () AS n FROM standin
), tests AS (
  SELECT CAST(f.fold AS INTEGER) AS fold, idx.* FROM idx, (SELECT range AS fold FROM range(1, {k + 1})) f
  WHERE i >= n - ({k} - f.fold + 1) * (n // {k + 1}) AND i < n - ({k} - f.fold) * (n // {k + 1})
), steps AS (
  SELECT fold, date, s AS step, predictions[s] AS p, actuals[s] AS a, raw_targets[s] AS r
  FROM tests, range(1, 91) t(s))
"""


MULTI_OUTPUT_RMSE_SQL = STANDIN_CTE + _fold_rule(20) + r"""
SELECT fold, max(rows) AS test_rows, avg(step_rmse) AS rmse FROM (
  SELECT fold, step, count(*) AS rows, sqrt(avg((p - a) * (p - a))) AS step_rmse
  FROM steps GROUP BY fold, step) GROUP BY fold
"""

MULTI_OUTPUT_MAE_SQL = STANDIN_CTE + _fold_rule(10) + r"""
SELECT fold, count(DISTINCT date) AS test_rows, avg(abs(p - r)) AS mae FROM steps GROUP BY fold
"""

FOLD_SUMMARY_SQL = r"""
SELECT CAST(count(*) AS INTEGER) AS folds, avg(rmse) AS avg_rmse,
       list({'fold': fold, 'score': rmse} ORDER BY fold) AS scores
FROM (""" + MULTI_OUTPUT_RMSE_SQL + ")"

INVERT_PREDICTIONS_SQL = STANDIN_CTE + r"""
SELECT date, list_transform(predictions, lambda v: greatest(exp(ln(1 + v)) - 1, 0.0)) AS serving,
       list_transform(predictions, lambda v: exp(ln(1 + v)) - 1) AS backtest
FROM standin
"""
