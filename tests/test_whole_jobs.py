"""Whole jobs over a small folder of made-up tables, with results worked out by hand.

Two countries sell on each of 230 days: A for 100, B for 50.  So every forecast is
flat, and every error is zero.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from revcast import FEATURES
from revcast.io import shared_dir
from revcast.plans import batch, jobs, training

DAYS = [dt.date(2021, 1, 1) + dt.timedelta(days=i) for i in range(230)]
LINES = (
    "source_path string, row_in_file int, landed_at timestamp_ntz, country string, customer_id bigint, "
    "invoice string, price double, total_price double, stream_id string, streamid string, "
    "times_viewed bigint, timesviewed bigint, year int, month int, day int"
)
ASKED = dict(zip(FEATURES, (150.0, 0.0, 150.0, 150.0, 150.0, 7, 3), strict=True))
REQUESTS = [
    (1, "t1", "A", json.dumps(ASKED)),
    (2, "t2", None, json.dumps(ASKED)),
    (3, "t3", "A", json.dumps(ASKED | {"lag_30": "abc"})),
    (4, "t4", None, json.dumps(ASKED) + " x"),
    (5, "t5", None, json.dumps(ASKED) * 2),
    (6, "t6", None, "{}"),
    (7, "t7", None, None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    landed = dt.datetime(2022, 1, 1)
    lines = [
        ("incoming/a.json", 2 * i + k + 1, landed, country, 7, str(i), price, None, "S", None, 1, None, day.year, day.month, day.day)
        for i, day in enumerate(DAYS)
        for k, (country, price) in enumerate((("A", 100.0), ("B", 50.0)))
    ]
    lines.append(("incoming/a.json", 999, landed, "A", 7, "x", 5.0, None, "S", None, 1, None, 2021, 13, None))
    spark.createDataFrame(lines, LINES).write.parquet(f"{base}/invoice_lines.parquet")
    feed = [("incoming/a.json", landed, 10, 200, ["price", "country"])]
    spark.createDataFrame(feed, "path string, landed_at timestamp_ntz, byte_size bigint, fetch_status int, fields array<string>").write.parquet(f"{base}/feed_files.parquet")
    record = json.dumps({"country": "C", "price": 1.5, "stream_id": "S", "year": 2022, "month": 6, "day": 1, "invoice": "9", "customer_id": 3, "times_viewed": 2})
    spark.createDataFrame([("incoming/b.json", 1, landed, record)], "source_path string, record_no int, landed_at timestamp_ntz, payload string").write.parquet(f"{base}/landing_records.parquet")
    spark.createDataFrame([(*row[:2], dt.datetime(2022, 10, row[0]), *row[2:]) for row in REQUESTS], "request_id bigint, client_token string, submitted_at timestamp_ntz, country string, payload string").write.parquet(f"{base}/scenarios.parquet")
    spark.createDataFrame([(2, 1, landed, "m", " A text. ")], "request_id bigint, attempt int, generated_at timestamp_ntz, model_tag string, text string").write.parquet(f"{base}/completions.parquet")
    return base


def test_training_runs_keep_their_records_and_the_last_model(spark, folder):
    before = {row["run_stamp"] for row in training.backtest_audit_record(spark, folder).collect()}
    path = training.production_path(spark, folder)
    model = training.stored_version(spark, path)
    folds = training.service_training_run(spark, folder).collect()
    assert [(row["fold"], row["train_rows"], row["test_rows"]) for row in folds] == [(f, 10 + 2 * (f - 1), 2) for f in range(1, 21)]
    assert folds[-1]["test_end"] == DAYS[139] and all(row["rmse"] == pytest.approx(0, abs=1e-6) for row in folds)
    after = training.backtest_audit_record(spark, folder).collect()
    assert before < {row["run_stamp"] for row in after}
    assert all(row["audit_name"] == f"rmse used RFR after splits {row['run_stamp']}.json" for row in after)
    assert training.stored_version(spark, path) not in (None, model)
    assert training.read_backtest_audit(spark, f"{shared_dir(spark)}/audit/backtest", f"{folder}/elsewhere").isEmpty()


def test_gapped_folds_without_training_rows_have_no_score(spark, folder):
    rows = training.gapped_backtest_log_rmse(spark, folder, k=4, trees=3).collect()
    assert [(row["train_rows"], row["test_rows"], row["rmse"]) for row in rows] == [(0, 10, None)] * 4


def test_backtests_of_flat_series(spark, folder):
    for job, score in ((training.backtest_log_rmse, "rmse"), (training.backtest_raw_mae, "mae")):
        rows = job(spark, folder, k=4, trees=3).collect()
        assert [(row["train_rows"], row["test_rows"]) for row in rows] == [(10, 10), (20, 10), (30, 10), (40, 10)]
        assert all(row[score] == pytest.approx(0, abs=1e-6) for row in rows)
    pooled = [training.pooled_country_forecaster(spark, folder, k=4, trees=3).collect() for _ in range(2)]
    assert [(row["train_rows"], row["test_rows"]) for row in pooled[0]] == [(20, 20), (40, 20), (60, 20), (80, 20)]
    assert pooled[0] == pooled[1]
    assert len(training.eda_backtest_run(spark, folder).collect()) == 10


def test_stand_in_forecast_texts(spark, folder):
    wide = batch.forecast_wide(spark, folder).collect()
    assert len(wide) == 50 and wide[0]["Day 1"] == wide[0]["Day 90"] == 150
    prompt = batch.summary_prompt(spark, folder).first()["prompt"]
    assert all(text in prompt for text in ("13500.0", "150.0", "day 1 ", "historical lags"))
    record = batch.forecast_record(spark, folder).first()
    read = json.loads(record["record"])
    assert read["predictions"] == [150.0] * 90 and read["metrics"]["total_projected_demand"] == record["total_projected_demand"] == 13500
    assert (record["status"], record["forecast_horizon_days"], record["peak_day"]) == ("success", 90, 1)


def test_series_by_country(spark, folder):
    matrix = batch.country_training_matrix(spark, folder)
    assert {row["country"]: row["count"] for row in matrix.groupBy("country").count().collect()} == {"A": 50, "B": 50}
    assert matrix.where("country = 'B'").first()["targets"] == [50.0] * 90
    folds = batch.country_time_series_folds(spark, folder)
    last = folds.where("fold = 20 and role = 'test'").agg(F.min("date"), F.max("date"), F.count("*")).first()
    assert tuple(last) == (DAYS[138], DAYS[139], 4)


def test_folds_of_nothing_are_an_error(spark):
    from revcast.operators import folds

    none = spark.createDataFrame([], "country string, date date")
    for table in (folds.time_series_folds(none, 20), folds.shared_date_folds(none, ("country",), 20)):
        with pytest.raises(Exception, match="more than 20 rows"):
            table.collect()


def test_reports_and_unions(spark, folder):
    monthly = jobs.eda_revenue_reports(spark, folder).orderBy("month_year").collect()
    assert len(monthly) == 8 and monthly[0]["total_revenue"] == 31 * 150
    assert {row["month"] for row in batch.seasonal_revenue(spark, folder).collect()} == set(range(1, 9))
    both = batch.union_all_sources(spark, folder)
    assert both.where("country = 'C' and price = 1.5 and source_path = 'incoming/b.json'").count() == 1
    assert both.where("source_path = 'incoming/a.json'").count() >= 460


def test_numbers_and_objects_are_read_strictly(spark):
    from revcast.functions.json_text import json_object, number, whole_number

    texts = ["12", " 12.5 ", "12D", "Infinity", "NaN", "1e3", "9007199254740993", "9223372036854775807", "2.0", "07", "-.5", "1e999", "", None]
    rows = spark.createDataFrame([(text,) for text in texts], "t string").select(number(F.col("t")), whole_number(F.col("t"), "bigint")).collect()
    assert [row[0] for row in rows] == [12, 12.5, None, None, None, 1000, 9007199254740992, 2.0**63, 2, 7, -0.5, None, None, None]
    assert [row[1] for row in rows] == [12, None, None, None, None, 1000, 9007199254740993, 2**63 - 1, 2, 7, None, None, None, None]
    texts = ['{"a":1}', ' {"a":{}} ', '{"a":1} x', "{}{}", "{}], [{}", "{}} , {", '{}, "b":{}', "[1]", "1", "", "null", None]
    rows = spark.createDataFrame([(text,) for text in texts], "t string").select(json_object(F.col("t")).isNotNull()).collect()
    assert [row[0] for row in rows] == [True, True] + [False] * 10


def test_numbers_beyond_a_double_keep_their_record(spark, tmp_path):
    """Made up for the test: a price that no double holds, an invoice number written as a number, and text that isn't JSON."""
    files = [("a.json", '[{"price": 1e999, "invoice": 536365, "customer_id": 12.0, "year": 2021, "month": 3, "day": 1}, {"price": 2.50}]'), ("b.json", '[{"price": Infinity}]')]
    lines = jobs.load_raw_files(spark.createDataFrame(files, "path string, content string"), str(tmp_path / "out")).orderBy("row_in_file").collect()
    assert [(row["source_path"], row["row_in_file"], row["price"], row["invoice"], row["customer_id"]) for row in lines] == [("a.json", 1, None, "536365", 12), ("a.json", 2, 2.5, None, None)]


def test_streamed_reports_do_not_depend_on_how_lines_arrive(spark, folder, tmp_path, monkeypatch):
    from revcast.streaming import jobs as streams

    monkeypatch.setattr(streams, "COMPACT_BATCHES", 2)
    lines = spark.read.parquet(f"{folder}/invoice_lines.parquet")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for part in ("row_in_file % 3 = 0", "row_in_file < 200", "row_in_file > 100", "true"):
        lines.where(part).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(lines.schema).parquet(landing)
        streams.start_daily_revenue(stream, out, str(tmp_path / "checkpoint")).awaitTermination()
    daily = {tuple(row) for row in streams.read_daily_revenue(spark, out).collect()}
    assert daily == {(day, 150.0, 2, 2, 2, 2) for day in DAYS}
    by_country = {tuple(row) for row in streams.read_country_daily_revenue(spark, out).collect()}
    assert by_country == {(c, day, v, 1, 1, 1) for day in DAYS for c, v in (("A", 100.0), ("B", 50.0))}


def test_lines_are_dealt_out_before_copies_are_removed(spark, small_folder):
    """No aggregate may gather all rows of an input split, which are hardly ever copies."""
    from revcast.io import read_table
    from revcast.operators import canonical

    lines = canonical.report_lines(read_table(spark, small_folder, "invoice_lines"))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "HashAggregate" not in plan[plan.index("Exchange"):]


def test_a_task_looks_for_copies_among_a_bounded_number_of_rows(spark):
    from revcast.io import ROWS_TOGETHER, once

    rows = spark.range(12 * ROWS_TOGETHER)
    sizes = once(rows.union(rows.limit(1000)), "id").groupBy(F.spark_partition_id()).count().collect()
    assert sum(row["count"] for row in sizes) == 12 * ROWS_TOGETHER
    assert max(row["count"] for row in sizes) < 1.2 * ROWS_TOGETHER


def test_a_forest_is_fit_and_scored_from_one_pass_over_the_lines(spark, folder, monkeypatch, tmp_path):
    passes, matrix = [], training._matrix
    monkeypatch.setattr(training, "_matrix", lambda *args, **kwargs: passes.append(args) or matrix(*args, **kwargs))
    monkeypatch.setattr(training, "model_store", lambda *args: f"{tmp_path}/store")  # holds no model yet
    assert training.forest_predict(spark, folder).count() == 50
    assert len(passes) == 1
