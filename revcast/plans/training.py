"""Training jobs: the service start-up run, the exploration backtest, single fits
and the production model store.

The training matrix is one row per observed date (or per country and date), so
it is small next to the line table it summarises; it is cached once and every
fold's fit reads the cache.  Reports, audit records and models are written
under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import logging
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.functions import forecast as fc
from revcast.io import cut_lineage, new_run_dir, read_table, shared_dir
from revcast.operators import backtest as bt
from revcast.operators import canonical, evaluation, features, folds, forest, reports

log = logging.getLogger(__name__)

SERVICE_FOLDS = 20
SERVICE_TREES = 300
EDA_FOLDS = 10
EDA_TREES = 200


def _require_folder(folder: str) -> None:
    """Fail clearly when the input folder does not exist, in whichever store it is."""
    if not _exists(SparkSession.getActiveSession(), folder):
        raise FileNotFoundError(f"input folder not found: {folder}")


def _matrix(spark: SparkSession, folder: str, floor_targets: bool = True) -> DataFrame:
    lines = canonical.report_lines(read_table(spark, folder, "invoice_lines"))
    return features.training_matrix(reports.daily_revenue(lines), floor_targets=floor_targets)


def _country_matrix(spark: SparkSession, folder: str) -> DataFrame:
    lines = canonical.report_lines(read_table(spark, folder, "invoice_lines"))
    return features.training_matrix(reports.country_daily_revenue(lines), keys=["country"])


def _input_stamp(spark: SparkSession, folder: str) -> str:
    """Modification time and size of the line table, so a changed input gets a new model."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/invoice_lines.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return "missing"
    summary = fs.getContentSummary(path)
    return f"{fs.getFileStatus(path).getModificationTime()}:{summary.getLength()}:{summary.getFileCount()}"


def _where(folder: str) -> str:
    return os.path.abspath(folder) if "://" not in folder else folder.rstrip("/")


def _store_key(spark: SparkSession, folder: str, *params) -> str:
    fit = (forest.VERSION, forest.MAX_DEPTH, forest.SEED)
    text = "|".join([_where(folder), _input_stamp(spark, folder), *map(str, fit + params)])
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def model_store(spark: SparkSession, folder: str, name: str, *params) -> str:
    """Where the model ``name`` trained on ``folder`` (as it is now) with ``params`` is kept."""
    return f"{shared_dir(spark)}/models/{name}-{_store_key(spark, folder, *params)}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


POINTER_SCHEMA = "version string, kept_at bigint"


def stored_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the model kept at store ``path``, or None when none was kept."""
    if not _exists(spark, f"{path}/current"):
        return None
    pointers = spark.read.schema(POINTER_SCHEMA).json(f"{path}/current")
    return f"{path}/{pointers.orderBy(F.desc('kept_at'), 'version').first()['version']}"


def keep_model(spark: SparkSession, model: forest.VectorForest, path: str) -> str:
    """Save ``model`` into a new version folder of store ``path``, then point the store at it.

    The pointer is appended last, so a save that stops half-way is never read, and
    the latest pointer counts.  Earlier versions stay where they are.
    """
    version = uuid.uuid4().hex
    model.save(f"{path}/{version}")
    pointer = spark.createDataFrame([(version, time.time_ns())], POINTER_SCHEMA)
    pointer.coalesce(1).write.mode("append").json(f"{path}/current")
    return f"{path}/{version}"


def load_production_model(spark: SparkSession, path: str) -> forest.VectorForest:
    """Reload the model kept at store ``path``; an error when none was kept there."""
    version = stored_version(spark, path)
    if version is None:
        raise RuntimeError(f"no production model at {path}; run the service training first")
    return forest.VectorForest.load(spark, version)


# -- backtests -------------------------------------------------------------------------------

def log_target_backtest(matrix: DataFrame, k: int = SERVICE_FOLDS, trees: int = SERVICE_TREES,
                        keys: tuple[str, ...] = (), fold_table: DataFrame | None = None):
    """Per fold: fit on log targets, map back without flooring, score multi-output RMSE.

    Returns ``(scores, forests)``.
    """
    matrix = cut_lineage(matrix)
    fold_table = cut_lineage(fold_table if fold_table is not None else folds.time_series_folds(matrix, k))
    preds, forests = bt.backtest_predictions(
        matrix, fold_table, k, bt.log_scale, bt.invert_unfloored, keys, trees=trees
    )
    return bt.score_folds(preds, fold_table, "rmse", keys), forests


def raw_target_backtest(matrix: DataFrame, k: int = EDA_FOLDS, trees: int = EDA_TREES) -> DataFrame:
    """Per fold: fit on raw, unfloored targets and score mean absolute error."""
    matrix = cut_lineage(matrix)
    fold_table = cut_lineage(folds.time_series_folds(matrix, k))
    preds, _ = bt.backtest_predictions(matrix, fold_table, k, bt.raw_scale, bt.identity, trees=trees)
    return bt.score_folds(preds, fold_table, "mae")


def backtest_log_rmse(spark: SparkSession, folder: str, k: int = SERVICE_FOLDS,
                      trees: int = SERVICE_TREES) -> DataFrame:
    scores, _ = log_target_backtest(_matrix(spark, folder), k, trees)
    return scores.select("fold", "train_rows", "test_rows", "rmse")


def gapped_backtest_log_rmse(spark: SparkSession, folder: str, k: int = SERVICE_FOLDS,
                             trees: int = SERVICE_TREES) -> DataFrame:
    """The service backtest on leak-free folds; a fold that the gap leaves without training rows has no score."""
    matrix = cut_lineage(_matrix(spark, folder))
    fold_table = cut_lineage(folds.gapped_time_series_folds(matrix, k))
    sizes = bt.fold_sizes(fold_table).select("fold", "train_rows", "test_rows")
    trained = [row["fold"] for row in sizes.where("train_rows > 0").orderBy("fold").collect()]
    if not trained:
        return sizes.withColumn("rmse", F.lit(None).cast("double"))
    preds, _ = bt.backtest_predictions(matrix, fold_table, k, bt.log_scale, bt.invert_unfloored, trees=trees, only=trained)
    result = sizes.join(bt.score_folds(preds, fold_table, "rmse").select("fold", "rmse"), "fold", "left")
    log.info("mean rmse over %s gapped folds: %s", len(trained), result.agg(F.avg("rmse")).first()[0])
    return result


def backtest_raw_mae(spark: SparkSession, folder: str, k: int = EDA_FOLDS,
                     trees: int = EDA_TREES) -> DataFrame:
    scores = raw_target_backtest(_matrix(spark, folder, floor_targets=False), k, trees)
    return scores.select("fold", "train_rows", "test_rows", "mae")


def pooled_country_forecaster(spark: SparkSession, folder: str, k: int = SERVICE_FOLDS,
                              trees: int = SERVICE_TREES) -> DataFrame:
    """One forest pooled over every country's series, on folds cut by shared dates."""
    matrix = cut_lineage(_country_matrix(spark, folder))
    fold_table = folds.shared_date_folds(matrix, ("country",), k)
    scores, _ = log_target_backtest(matrix, k, trees, ("country",), fold_table)
    return scores.select("fold", "train_rows", "test_rows", "rmse")


# -- audit records ---------------------------------------------------------------------------

AUDIT_SCHEMA = "run_stamp string, audit_name string, avg_rmse double, folder string, input_stamp string"


def append_backtest_audit(spark: SparkSession, audit_dir: str, run_ts: _dt.datetime,
                          scores: DataFrame, folder: str) -> None:
    """Append one record (run stamp, audit name, plain mean RMSE) for a training run on ``folder`` as it is now."""
    ts = F.lit(run_ts).cast("timestamp_ntz")
    record = scores.agg(F.avg("rmse").alias("avg_rmse")).select(
        fc.run_stamp(ts).alias("run_stamp"), fc.backtest_audit_name(ts).alias("audit_name"), "avg_rmse",
        F.lit(_where(folder)).alias("folder"), F.lit(_input_stamp(spark, folder)).alias("input_stamp"),
    )
    record.coalesce(1).write.mode("append").json(audit_dir)


def read_backtest_audit(spark: SparkSession, audit_dir: str, folder: str) -> DataFrame:
    """Records of all training runs on the lines that ``folder`` holds now."""
    if not _exists(spark, audit_dir):
        return spark.createDataFrame([], "run_stamp string, audit_name string, avg_rmse double")
    records = spark.read.schema(AUDIT_SCHEMA).json(audit_dir)
    mine = records.where((F.col("folder") == _where(folder)) & (F.col("input_stamp") == _input_stamp(spark, folder)))
    return mine.select("run_stamp", "audit_name", "avg_rmse")


# -- the service start-up run ----------------------------------------------------------------

def service_training(spark: SparkSession, folder: str, run_dir: str, audit_dir: str,
                     model_path: str, k: int = SERVICE_FOLDS, trees: int = SERVICE_TREES,
                     run_ts: _dt.datetime | None = None) -> DataFrame:
    """Backtest the service forecaster, write reports, audit record and production model.

    Returns the per-fold table (fold, train_rows, test_rows, test_start,
    test_end, rmse), read back from ``run_dir``.  The fold-``k`` forest becomes
    the production model, without a refit on all rows.
    """
    _require_folder(folder)
    run_ts = run_ts or _dt.datetime.now().replace(microsecond=0)
    lines = canonical.report_lines(read_table(spark, folder, "invoice_lines"))
    daily = cut_lineage(reports.daily_revenue(lines))
    reports.write_report(daily, f"{run_dir}/daily_revenue", "date")
    reports.write_report(reports.country_revenue(lines), f"{run_dir}/country_revenue", "rank")
    matrix = cut_lineage(features.training_matrix(daily))
    if matrix.count() < k + 1:
        raise ValueError(f"the service backtest needs at least {k + 1} training rows")
    scores, forests = log_target_backtest(matrix, k, trees)
    scores.write.mode("errorifexists").parquet(f"{run_dir}/folds")
    result = spark.read.parquet(f"{run_dir}/folds")
    append_backtest_audit(spark, audit_dir, run_ts, result, folder)
    keep_model(spark, forests[k], model_path)
    return result.select("fold", "train_rows", "test_rows", "test_start", "test_end", "rmse")


def service_training_run(spark: SparkSession, folder: str) -> DataFrame:
    """Service start-up over ``folder``; outputs go under the shared folder."""
    run_dir = new_run_dir(spark, "service-run")
    return service_training(
        spark, folder, run_dir, f"{shared_dir(spark)}/audit/backtest",
        model_store(spark, folder, "production", SERVICE_FOLDS, SERVICE_TREES),
    )


def backtest_audit_record(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all service training runs on the lines of ``folder``; the service is trained first where there is none."""
    audit_dir = f"{shared_dir(spark)}/audit/backtest"
    if read_backtest_audit(spark, audit_dir, folder).isEmpty():
        service_training_run(spark, folder)
    return read_backtest_audit(spark, audit_dir, folder)


def production_path(spark: SparkSession, folder: str, k: int = SERVICE_FOLDS, trees: int = SERVICE_TREES,
                    refit: bool = False) -> str:
    """Where the production model of ``folder`` is kept."""
    return model_store(spark, folder, "production-refit" if refit else "production", k, trees)


def train_production_model(spark: SparkSession, folder: str, k: int = SERVICE_FOLDS,
                           trees: int = SERVICE_TREES, refit: bool = False) -> str:
    """Make sure that ``folder`` has a production model; returns where it is kept.

    By default it is the last backtest fold's forest: fit on the rows before the
    last test block, log targets, as the service training run keeps it.  With
    ``refit`` it is fit on every training row instead, so it has seen the most
    recent block too.
    """
    path = production_path(spark, folder, k, trees, refit)
    if stored_version(spark, path) is None:
        matrix = cut_lineage(_matrix(spark, folder))
        if refit:
            model = forest.fit_forest(matrix.withColumn("targets", bt.log_scale(F.col("targets"))), trees=trees)
        else:
            fold_table = cut_lineage(folds.time_series_folds(matrix, k))
            model = bt.fit_fold_forests(matrix, fold_table, k, bt.log_scale, trees=trees, only=[k])[k]
        keep_model(spark, model, path)
    return path


def refit_production_model(spark: SparkSession, folder: str, trees: int = SERVICE_TREES) -> DataFrame:
    """Fit the service forecaster on every training row and keep it for serving; describes the kept model."""
    matrix = cut_lineage(_matrix(spark, folder))
    rows = matrix.agg(F.count("*").alias("train_rows"), F.min("date").alias("train_start"), F.max("date").alias("train_end"))
    if rows.first()["train_rows"] == 0:
        raise ValueError("no training rows to refit the production model on")
    model = forest.fit_forest(matrix.withColumn("targets", bt.log_scale(F.col("targets"))), trees=trees)
    keep_model(spark, model, production_path(spark, folder, trees=trees, refit=True))
    return rows.withColumn("top_driver", F.lit(forest.top_driver(model, spark).first()["top_driver"]))


def production_model(spark: SparkSession, folder: str) -> DataFrame:
    """Persist (or find) the production model, reload it, and describe what was reloaded."""
    path = train_production_model(spark, folder)
    model = load_production_model(spark, path)
    return model.leaves.groupBy().agg(
        F.count_distinct("tree").cast("int").alias("trees"), F.count(F.lit(1)).alias("leaves")
    ).select(F.lit(path).alias("model_path"), "trees", "leaves")


# -- single fits -----------------------------------------------------------------------------

def full_matrix_forest(spark: SparkSession, folder: str, trees: int = SERVICE_TREES,
                       matrix: DataFrame | None = None) -> forest.VectorForest:
    """One forest on every training-matrix row, log targets (the forecaster's full fit).

    Kept in the model store, so the fit, its predictions and its importances
    come from one model.  ``matrix`` is the training matrix, if it is at hand.
    """
    path = model_store(spark, folder, "full-matrix", trees)
    if stored_version(spark, path) is None:
        matrix = cut_lineage(_matrix(spark, folder)) if matrix is None else matrix
        model = forest.fit_forest(matrix.withColumn("targets", bt.log_scale(F.col("targets"))), trees=trees)
        keep_model(spark, model, path)
    return load_production_model(spark, path)


def forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the service forest on the whole matrix; per tree, its leaves and the rows they hold."""
    model = full_matrix_forest(spark, folder)
    return model.leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("leaves")).orderBy("tree")


def forest_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on every matrix row and predict every origin, mapped back and floored at 0."""
    matrix = cut_lineage(_matrix(spark, folder))  # fit and scored from one pass over the lines
    pred = forest.predict(full_matrix_forest(spark, folder, matrix=matrix), matrix, ["date"])
    return pred.select("date", evaluation.invert_log(F.col("predictions"), floor=True).alias("predictions"))


def top_driver(spark: SparkSession, folder: str) -> DataFrame:
    """The most important input of the full-matrix forest."""
    return forest.top_driver(full_matrix_forest(spark, folder), spark)


def eda_backtest(spark: SparkSession, folder: str, run_dir: str) -> DataFrame:
    """Exploration backtest: 10 folds of a 200-tree forest on raw targets, scored by MAE.

    Writes the fold table and a summary (mean fold MAE and the naive monthly
    baseline MAE, which is in monthly units) under ``run_dir``.
    """
    scores = raw_target_backtest(_matrix(spark, folder, floor_targets=False), EDA_FOLDS, EDA_TREES)
    scores.write.mode("errorifexists").parquet(f"{run_dir}/folds")
    result = spark.read.parquet(f"{run_dir}/folds")
    lines = canonical.report_lines(read_table(spark, folder, "invoice_lines"))
    baseline = reports.naive_baseline_mae(reports.monthly_revenue(lines))
    summary = result.agg(F.lit("mean_fold_mae").alias("metric"), F.avg("mae").alias("value")).unionByName(
        baseline.select(F.lit("naive_monthly_mae").alias("metric"), F.col("mae").alias("value"))
    )
    summary.coalesce(1).write.mode("errorifexists").json(f"{run_dir}/summary")
    for row in spark.read.json(f"{run_dir}/summary").collect():
        log.info("%s: %s", row["metric"], row["value"])
    return result.select("fold", "train_rows", "test_rows", "mae")


def eda_backtest_run(spark: SparkSession, folder: str) -> DataFrame:
    return eda_backtest(spark, folder, new_run_dir(spark, "eda-backtest"))
