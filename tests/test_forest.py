"""Laws of the multi-output forest, its backtests and the incremental ingest."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from revcast import FEATURES
from revcast.operators import backtest as bt
from revcast.operators import evaluation, features, folds, forest
from revcast.plans import incremental

TREES = 12


def _daily(spark, n=260, seed=3, constant=None):
    """A made-up daily revenue series with gaps every sixth day."""
    rng = random.Random(seed)
    start = dt.date(2021, 1, 1)
    rows = []
    for i in range(n):
        v = constant if constant is not None else 100 + 50 * math.sin(i / 9) + rng.uniform(-30, 30)
        rows.append((start + dt.timedelta(days=i + i // 6), float(v)))
    return spark.createDataFrame(rows, "date date, total_value double")


def _fit_predict(spark, matrix):
    logm = matrix.withColumn("targets", bt.log_scale(F.col("targets")))
    model = forest.fit_forest(logm, trees=TREES)
    pred = forest.predict(model, matrix, ["date"])
    return model, pred.select("date", evaluation.invert_log(F.col("predictions"), floor=True).alias("p"))


def test_predictions_are_finite_non_negative_and_inside_training_range(spark):
    matrix = features.training_matrix(_daily(spark)).cache()
    _, pred = _fit_predict(spark, matrix)
    rows = pred.collect()
    assert len(rows) == matrix.count()
    targets = [r.targets for r in matrix.collect()]
    lo = [min(t[s] for t in targets) for s in range(90)]
    hi = [max(t[s] for t in targets) for s in range(90)]
    for r in rows:
        assert len(r.p) == 90
        for s, v in enumerate(r.p):
            assert math.isfinite(v) and v >= 0
            assert lo[s] * (1 - 1e-9) - 1e-9 <= v <= hi[s] * (1 + 1e-9) + 1e-9


def test_constant_series_predicts_the_constant(spark):
    matrix = features.training_matrix(_daily(spark, constant=250.0))
    _, pred = _fit_predict(spark, matrix)
    for r in pred.collect():
        assert all(v == pytest.approx(250.0, rel=1e-6) for v in r.p)


def test_equal_feature_rows_get_equal_predictions(spark):
    matrix = features.training_matrix(_daily(spark)).cache()
    model, _ = _fit_predict(spark, matrix)
    row = matrix.select(*FEATURES).first()
    twins = spark.createDataFrame([(1, *row), (2, *row)], ["request_id", *FEATURES])
    got = [r.predictions for r in forest.predict(model, twins, ["request_id"]).collect()]
    assert got[0] == got[1]


def test_planted_driver_is_named(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        x = rng.uniform(0, 100)
        rows.append((dt.date(2020, 1, 1) + dt.timedelta(days=i), 1.0, 1.0, 1.0, x, 1.0, 1, 1, [x * 2] * 90))
    m = spark.createDataFrame(rows, ["date", *FEATURES, "targets"])
    model = forest.fit_forest(m, trees=TREES)
    assert forest.top_driver(model, spark).first().top_driver == "lag_60"
    assert forest.top_driver(None, spark).first().top_driver == "historical lags"


def test_trees_grow_until_leaves_are_pure(spark):
    rng = random.Random(8)
    rows = [(dt.date(2020, 1, 1) + dt.timedelta(days=i), *[rng.random() for _ in FEATURES], [float(i)] * 90) for i in range(600)]
    model = forest.fit_forest(spark.createDataFrame(rows, ["date", *FEATURES, "targets"]), trees=2)
    assert all(r["count"] > 300 for r in model.leaves.groupBy("tree").count().collect())


def test_save_then_load_scores_the_same(spark, tmp_path):
    matrix = features.training_matrix(_daily(spark)).cache()
    model, _ = _fit_predict(spark, matrix)
    model.save(str(tmp_path / "model"))
    again = forest.VectorForest.load(spark, str(tmp_path / "model"))
    a = {r.date: r.predictions for r in forest.predict(model, matrix, ["date"]).collect()}
    b = {r.date: r.predictions for r in forest.predict(again, matrix, ["date"]).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k], rel=1e-12)


def test_backtest_trains_only_on_earlier_rows(spark):
    matrix = features.training_matrix(_daily(spark)).cache()
    fold_table = folds.time_series_folds(matrix, 4).cache()
    for f in range(1, 5):
        train = bt.fold_rows(matrix, fold_table, f, "train", ()).agg(F.max("date")).first()[0]
        test = bt.fold_rows(matrix, fold_table, f, "test", ()).agg(F.min("date")).first()[0]
        assert train < test
    forests = bt.fit_fold_forests(matrix, fold_table, 4, trees=TREES, only=[3, 4])
    preds = bt.fold_predictions(matrix, fold_table, forests, bt.invert_unfloored)
    scores = bt.score_folds(preds, fold_table, "rmse").collect()
    assert [r.fold for r in scores] == [3, 4]
    assert all(math.isfinite(r.rmse) and r.rmse >= 0 for r in scores)


LINE_SCHEMA = (
    "source_path string, row_in_file int, landed_at timestamp_ntz, country string, customer_id bigint, "
    "invoice string, price double, total_price double, stream_id string, streamid string, "
    "times_viewed bigint, timesviewed bigint, year int, month int, day int"
)


def test_incremental_ingest_survives_a_stop_between_data_and_commit(spark, tmp_path):
    t = [dt.datetime(2022, 1, d) for d in (1, 2, 3)]
    feed = spark.createDataFrame(
        [(f"incoming/f{i}.json", t[i], 10, 200, ["price"]) for i in range(3)],
        "path string, landed_at timestamp_ntz, byte_size bigint, fetch_status int, fields array<string>",
    )
    rows = []
    for i in range(3):
        for r in range(1, 5):
            rows.append((f"incoming/f{i}.json", r, t[i], "X", None, "1", float(r), None, "S", None, 1, None,
                         2021, 2, 30 if r == 4 else r))
    rows.append(rows[0])
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    table = str(tmp_path / "tx")
    assert incremental.ingest_new_files(spark, feed, lines, table, max_files=1) == 1
    pending = incremental.pending_files(spark, feed, table)
    incremental.load_unit(spark, feed, lines, pending.limit(1), table, commit=False)
    assert incremental.read_table(spark, table).count() == 3
    final = incremental.ingest_until_current(spark, feed, lines, table, files_per_run=1)
    keys = [(r.source_path, r.row_in_file) for r in final.collect()]
    assert len(keys) == len(set(keys)) == 9
    assert incremental.ingest_new_files(spark, feed, lines, table) == 0


def test_join_path_matches_broadcast_path(spark, monkeypatch):
    matrix = features.training_matrix(_daily(spark)).cache()
    model, _ = _fit_predict(spark, matrix)
    fast = {r.date: r.predictions for r in forest.predict(model, matrix, ["date"]).collect()}
    monkeypatch.setattr(forest, "BROADCAST_LEAF_BYTES", 0)
    joined = {r.date: r.predictions for r in forest.predict(model, matrix, ["date"]).collect()}
    assert fast.keys() == joined.keys()
    for k in fast:
        assert fast[k] == pytest.approx(joined[k], rel=1e-9)


def test_production_model_is_fold_k_by_default_and_refit_on_request(spark, mid_folder):
    from revcast.plans import training

    def produced(**how):
        path = training.train_production_model(spark, mid_folder, k=4, trees=TREES, **how)
        return training.load_production_model(spark, path)

    kept, refit = produced(), produced(refit=True)
    matrix = training._matrix(spark, mid_folder)
    a = {r.date: r.predictions for r in forest.predict(kept, matrix, ["date"]).collect()}
    b = {r.date: r.predictions for r in forest.predict(refit, matrix, ["date"]).collect()}
    assert a.keys() == b.keys() and any(a[d] != b[d] for d in a)
    again = produced()
    c = {r.date: r.predictions for r in forest.predict(again, matrix, ["date"]).collect()}
    assert all(c[d] == pytest.approx(a[d], rel=1e-12) for d in a)
    with pytest.raises(RuntimeError, match="no production model"):
        training.load_production_model(spark, "/nonexistent/model")


def test_a_later_model_replaces_the_kept_one(spark, tmp_path):
    from revcast.plans import training

    matrix = features.training_matrix(_daily(spark))
    model, _ = _fit_predict(spark, matrix)
    store = str(tmp_path / "store")
    assert training.stored_version(spark, store) is None
    first = training.keep_model(spark, model, store)
    second = training.keep_model(spark, model, store)
    assert second != first and second == training.stored_version(spark, store)
    assert training.load_production_model(spark, store).leaf_rows == model.leaf_rows


def test_incremental_load_equals_one_shot_ingest(spark, mid_folder):
    from revcast.plans import batch, jobs

    loaded = jobs.incremental_ingest_restart(spark, mid_folder)
    once = batch.transactions(spark, mid_folder)
    assert loaded.count() == once.count()
    assert loaded.select("source_path", "row_in_file").distinct().count() == loaded.count()
    assert loaded.exceptAll(once.select(*loaded.columns)).count() == 0


def test_every_value_of_one_series_can_be_a_split(spark):
    """Two targets that change at each of 600 values: only leaves of one value fit them all."""
    order = random.Random(9).sample(range(600), 600)
    rows = [(dt.date(2020, 1, 1) + dt.timedelta(days=i), float(v), *[0.0] * 4, 1, 1, [float(v % 2), float(v)]) for i, v in enumerate(order)]
    matrix = spark.createDataFrame(rows, ["date", *FEATURES, "targets"])
    model = forest.fit_forest(matrix, trees=5, outputs=2)
    coarse = forest.fit_forest(matrix, trees=5, outputs=2, max_bins=64)
    assert model.leaves.count() > 1.5 * coarse.leaves.count()


def test_splits_follow_single_steps_not_only_their_mean(spark):
    """The mean of these targets is constant, so only a look at single steps tells the two halves apart."""
    rng = random.Random(10)
    rows = []
    for i in range(300):
        side = i % 2
        rows.append((dt.date(2020, 1, 1) + dt.timedelta(days=i), float(side), *[rng.random() for _ in range(4)], 1, 1, [10.0 * side] * 45 + [10.0 - 10.0 * side] * 45))
    matrix = spark.createDataFrame(rows, ["date", *FEATURES, "targets"])
    model = forest.fit_forest(matrix, trees=TREES)
    for row in forest.predict(model, matrix, [FEATURES[0], "date"]).collect():
        assert row["predictions"][0] == pytest.approx(10 * row[FEATURES[0]], abs=0.5)
    assert forest.top_driver(model, spark).first()["top_driver"] == FEATURES[0]


def test_many_series_can_split_at_every_value(spark):
    """Two series with 600 values that all need a leaf of their own."""
    order = random.Random(11).sample(range(600), 600)
    rows = [(dt.date(2020, 1, 1) + dt.timedelta(days=i // 2), "AB"[i % 2], float(v), *[0.0] * 4, 1, 1, [float(v % 2), float(v)]) for i, v in enumerate(order)]
    matrix = spark.createDataFrame(rows, ["date", "country", *FEATURES, "targets"])
    model = forest.fit_forest(matrix, trees=5, outputs=2)
    assert all(row["count"] > 300 for row in model.leaves.groupBy("tree").count().collect())


def test_a_forest_keeps_each_target_vector_once(spark):
    matrix = features.training_matrix(_daily(spark)).cache()
    model, _ = _fit_predict(spark, matrix)
    assert model.targets.count() == matrix.count()
    assert "array<double>" not in dict(model.leaves.dtypes).values()


def test_jobs_of_a_fit_do_not_follow_the_depth_of_its_trees(spark):
    rng = random.Random(12)
    rows = [(dt.date(2020, 1, 1) + dt.timedelta(days=i), *[rng.random() for _ in FEATURES], [rng.random()] * 90) for i in range(400)]
    matrix = spark.createDataFrame(rows, ["date", *FEATURES, "targets"])
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup
    before = max(jobs(None), default=-1)
    forest.fit_forest(matrix, trees=10)
    assert max(jobs(None)) - before <= 12


def test_trees_of_few_rows_grow_side_by_side(spark):
    """Samples of few rows must not all be gathered in one task."""
    rows = spark.range(40).select(*[(F.col("id") * (i + 1) % 7).cast("double").alias(c) for i, c in enumerate(FEATURES)], F.array(F.col("id").cast("double")).alias("targets"))
    grown = forest.fit_forest(rows, trees=8, outputs=1).trees
    assert grown.count() == 8 and grown.select(F.spark_partition_id()).distinct().count() > 1


def test_rows_are_dealt_to_sets_of_trees_not_to_each_tree(spark, monkeypatch):
    rows = spark.range(40).select(*[(F.col("id") * (i + 1) % 7).cast("double").alias(c) for i, c in enumerate(FEATURES)], F.array(F.col("id").cast("double")).alias("targets"))
    grouped, dealt = type(rows.groupBy()), []
    apply = grouped.applyInArrow
    monkeypatch.setattr(grouped, "applyInArrow", lambda self, *args: dealt.append(self._df.count()) or apply(self, *args))
    sets = 4 * spark.sparkContext.defaultParallelism
    model = forest.fit_forest(rows, trees=4 * sets, outputs=1)
    assert dealt == [40 * sets]
    assert model.trees.select("tree").distinct().count() == 4 * sets
