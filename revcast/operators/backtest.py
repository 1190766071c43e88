"""Expanding-window backtests of the multi-output forest.

Each fold's forest is fit on that fold's training rows only.  Fits are
independent Spark jobs, so they are submitted concurrently from a thread pool
(as ``CrossValidator(parallelism=...)`` does); every fit reads the cached
matrix.  Test predictions of all folds are then scored in one job, grouped by
fold.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcast.operators import evaluation
from revcast.operators.forest import SEED, TREES, VectorForest, fit_forest, predict

PARALLEL_FITS = 8
"""Fold fits submitted at the same time."""


def log_scale(targets: Column) -> Column:
    """Fitting targets of the service forecaster: ``log(1 + max(0, y))`` per step."""
    return F.transform(targets, lambda y: F.log1p(F.greatest(y, F.lit(0.0))))


def raw_scale(targets: Column) -> Column:
    return targets


def fold_rows(matrix: DataFrame, folds: DataFrame, fold: int, role: str,
              keys: Sequence[str]) -> DataFrame:
    chosen = folds.where((F.col("fold") == fold) & (F.col("role") == role)).select(*keys, "date")
    return matrix.join(chosen, [*keys, "date"], "left_semi")


def fit_fold_forests(matrix: DataFrame, folds: DataFrame, k: int,
                     scale: Callable[[Column], Column] = log_scale, keys: Sequence[str] = (),
                     trees: int = TREES, seed: int = SEED, parallelism: int = PARALLEL_FITS,
                     only: Sequence[int] | None = None, **forest_args) -> dict[int, VectorForest]:
    """Fit one forest per fold on its training rows; returns {fold: forest}."""
    wanted = list(only) if only is not None else list(range(1, k + 1))

    def fit(f: int) -> tuple[int, VectorForest]:
        train = fold_rows(matrix, folds, f, "train", keys).withColumn("targets", scale(F.col("targets")))
        return f, fit_forest(train, trees=trees, seed=seed, **forest_args)

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(wanted)))) as pool:
        return dict(pool.map(fit, wanted))


def predict_fold(matrix: DataFrame, folds: DataFrame, f: int, forest: VectorForest,
                 invert: Callable[[Column], Column], keys: Sequence[str] = ()) -> DataFrame:
    """(fold, *keys, date, predictions, actuals) for one fold's test rows, checkpointed.

    A fold tests about n / (k + 1) matrix rows (the matrix is one row per
    series and date).
    """
    test = fold_rows(matrix, folds, f, "test", keys)
    pred = predict(forest, test, [*keys, "date"])
    scored = (
        test.select(*keys, "date", F.col("targets").alias("actuals"))
        .join(pred, [*keys, "date"])
        .select(F.lit(f).cast("int").alias("fold"), *keys, "date",
                invert(F.col("predictions")).alias("predictions"), "actuals")
    )
    return scored.checkpoint(eager=True)


def backtest_predictions(matrix: DataFrame, folds: DataFrame, k: int,
                         scale: Callable[[Column], Column], invert: Callable[[Column], Column],
                         keys: Sequence[str] = (), trees: int = TREES, seed: int = SEED,
                         parallelism: int = PARALLEL_FITS, only: Sequence[int] | None = None, **forest_args):
    """Fit every fold, or those of ``only``, and predict its test block in the same worker thread.

    Returns ``(predictions, forests)``: the union of the checkpointed per-fold
    predictions, and {fold: forest}.
    """

    def run(f: int):
        train = fold_rows(matrix, folds, f, "train", keys).withColumn("targets", scale(F.col("targets")))
        model = fit_forest(train, trees=trees, seed=seed, **forest_args)
        return f, model, predict_fold(matrix, folds, f, model, invert, keys)

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, k))) as pool:
        done = list(pool.map(run, only or range(1, k + 1)))
    preds = reduce(lambda a, b: a.unionByName(b), [p for _, _, p in done])
    return preds, {f: m for f, m, _ in done}


def fold_predictions(matrix: DataFrame, folds: DataFrame, forests: dict[int, VectorForest],
                     invert: Callable[[Column], Column], keys: Sequence[str] = ()) -> DataFrame:
    """(fold, *keys, date, predictions, actuals) for every fold's test rows."""
    parts = [predict_fold(matrix, folds, f, model, invert, keys) for f, model in sorted(forests.items())]
    return reduce(lambda a, b: a.unionByName(b), parts)


def fold_sizes(folds: DataFrame) -> DataFrame:
    """(fold, train_rows, test_rows, test_start, test_end) from fold membership."""
    return folds.groupBy("fold").agg(
        F.count_if(F.col("role") == "train").alias("train_rows"),
        F.count_if(F.col("role") == "test").alias("test_rows"),
        F.min(F.when(F.col("role") == "test", F.col("date"))).alias("test_start"),
        F.max(F.when(F.col("role") == "test", F.col("date"))).alias("test_end"),
    )


def score_folds(predictions: DataFrame, folds: DataFrame, metric: str,
                keys: Sequence[str] = ()) -> DataFrame:
    """Per fold: train_rows, test_rows, test_start, test_end and the ``metric`` (rmse or mae)."""
    if metric not in ("rmse", "mae"):
        raise ValueError(f"unknown metric {metric!r}")
    scores = _per_fold(predictions, keys, rmse=metric == "rmse")
    return fold_sizes(folds).join(scores, "fold").orderBy("fold")


def _per_fold(predictions: DataFrame, keys: Sequence[str], rmse: bool) -> DataFrame:
    steps = predictions.select(
        "fold", *keys, "date",
        F.posexplode(F.arrays_zip("predictions", "actuals")).alias("step", "pair"),
    ).select("fold", "step", (F.col("pair.predictions") - F.col("pair.actuals")).alias("err"))
    if rmse:
        per_step = steps.groupBy("fold", "step").agg(F.sqrt(F.avg(F.col("err") ** 2)).alias("s"))
        return per_step.groupBy("fold").agg(F.avg("s").alias("rmse"))
    return steps.groupBy("fold").agg(F.avg(F.abs("err")).alias("mae"))


def invert_unfloored(p: Column) -> Column:
    return evaluation.invert_log(p, floor=False)


def invert_floored(p: Column) -> Column:
    return evaluation.invert_log(p, floor=True)


def identity(p: Column) -> Column:
    return p
