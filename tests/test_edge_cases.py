"""Small hand-built inputs for the behaviours that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from revcast.functions import forecast as fc
from revcast.operators import canonical, evaluation, features, folds, reports
from revcast.sources import landing, records

LINE_SCHEMA = (
    "source_path string, row_in_file int, landed_at timestamp_ntz, country string, customer_id bigint, "
    "invoice string, price double, total_price double, stream_id string, streamid string, "
    "times_viewed bigint, timesviewed bigint, year int, month int, day int"
)
T0 = dt.datetime(2021, 1, 1, 9, 0)


# Invoice lines, request bodies, completions and records in this module are made up for the test.
def line(path="incoming/a.csv", row=1, country="France", invoice="1", price=1.0, total_price=None,
         stream_id="S", streamid=None, views=1, timesviewed=None, y=2021, m=1, d=4):
    return (path, row, T0, country, None, invoice, price, total_price, stream_id, streamid, views,
            timesviewed, y, m, d)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_canonical_value_wins_and_alias_fills_gaps(spark):
    df = lines_df(spark, [
        line(row=1, price=2.0, total_price=3.0, stream_id="A", streamid="B", views=4, timesviewed=5),
        line(row=2, price=None, total_price=3.0, stream_id=None, streamid="B", views=None, timesviewed=5),
        line(row=3, price=float("nan"), total_price=7.0),
        line(row=4, price=float("nan"), total_price=float("nan")),
        line(row=5, price=None, total_price=None, stream_id=None, views=None),
    ])
    got = {r.row_in_file: r for r in canonical.unify_aliases(df).collect()}
    assert (got[1].price, got[1].stream_id, got[1].times_viewed) == (2.0, "A", 4)
    assert (got[2].price, got[2].stream_id, got[2].times_viewed) == (3.0, "B", 5)
    assert got[3].price == 7.0
    assert got[4].price is None
    assert got[5].price is None and got[5].stream_id is None and got[5].times_viewed is None
    assert "total_price" not in canonical.unify_aliases(df).columns


def test_sale_date_status(spark):
    df = lines_df(spark, [
        line(row=1, y=2021, m=2, d=30), line(row=2, y=2020, m=2, d=29), line(row=3, y=2021, m=2, d=29),
        line(row=4, y=2021, m=4, d=31), line(row=5, y=2021, m=13, d=1), line(row=6, y=2021, m=1, d=0),
        line(row=7, y=None, m=1, d=1), line(row=8, y=2021, m=12, d=31),
    ])
    got = {r.row_in_file: (r.status, r.date) for r in canonical.sale_date_validation(df).collect()}
    assert got[1] == ("impossible", None)
    assert got[2] == ("ok", dt.date(2020, 2, 29))
    assert got[3][0] == got[4][0] == got[5][0] == got[6][0] == "impossible"
    assert got[7] == ("missing", None)
    assert got[8] == ("ok", dt.date(2021, 12, 31))


def test_impossible_dates_are_quarantined_and_missing_parts_kept(spark):
    df = lines_df(spark, [line(row=1, d=30, m=2), line(row=2, d=None), line(row=3)])
    tx, quarantine = canonical.ingest_transactions(df)
    assert sorted(r.row_in_file for r in tx.collect()) == [2, 3]
    assert [r.row_in_file for r in quarantine.collect()] == [1]
    assert tx.columns == list(canonical.CANONICAL_COLUMNS)


def test_reports_drop_null_keys_and_sum_all_null_day_to_zero(spark):
    df = lines_df(spark, [
        line(row=1, country=None, price=5.0, d=4),
        line(row=2, country="France", price=None, d=5),
        line(row=3, country="france", price=1.0, d=4, invoice=None),
        line(row=4, country=" France", price=2.0, d=None),
        line(row=5, country="France", price=-3.0, d=4),
        line(row=5, country="France", price=-3.0, d=4),
        line(path="incoming/archive/a.csv", row=1, country="France", price=100.0, d=4),
        line(path="incoming/a.JSON", row=1, country="France", price=100.0, d=4),
    ])
    lines = canonical.report_lines(df)
    daily = {r.date.day: r for r in reports.daily_revenue(lines).collect()}
    assert set(daily) == {4, 5}
    assert daily[4].total_value == pytest.approx(3.0)
    assert daily[4].transaction_count == 3 and daily[4].country_count == 2
    assert daily[4].invoices_count == 2
    assert daily[5].total_value == 0.0 and daily[5].transaction_count == 0
    countries = {r.country: r for r in reports.country_revenue(lines).collect()}
    assert set(countries) == {"France", "france", " France"}
    assert countries[" France"].total_value == 2.0
    assert [r.country for r in sorted(countries.values(), key=lambda r: r.rank)] == [" France", "france", "France"]


def test_several_lines_on_one_invoice_each_count(spark):
    df = lines_df(spark, [line(row=i, invoice="7") for i in range(1, 4)])
    r = reports.daily_revenue(canonical.report_lines(df)).first()
    assert r.invoices_count == 3


def _series(spark, n, start=dt.date(2020, 1, 1), step_days=1, value=None):
    rows = [(start + dt.timedelta(days=i * step_days), float(value if value is not None else i))
            for i in range(n)]
    return spark.createDataFrame(rows, "date date, total_value double")


def test_lags_and_leads_count_rows_not_days(spark):
    daily = _series(spark, 100, step_days=3)
    feats = {r.date: r for r in features.daily_features(daily).collect()}
    d = dt.date(2020, 1, 1) + dt.timedelta(days=95 * 3)
    assert feats[d].lag_30 == 65.0 and feats[d].lag_90 == 5.0
    first = feats[dt.date(2020, 1, 1)]
    assert first.rolling_std_1Mon is None and first.rolling_mn_1Mon == 0.0
    assert feats[dt.date(2020, 1, 1) + dt.timedelta(days=29 * 3)].rolling_mn_1Mon == pytest.approx(14.5)
    leads = {r.date: r.targets for r in features.lead_targets(daily).collect()}
    assert leads[dt.date(2020, 1, 1)][:3] == [1.0, 2.0, 3.0]
    assert leads[dt.date(2020, 1, 1) + dt.timedelta(days=99 * 3)] == []


@pytest.mark.parametrize("n,rows", [(180, 0), (181, 1), (201, 21)])
def test_training_rows_from_observed_dates(spark, n, rows):
    assert features.training_matrix(_series(spark, n)).count() == rows


def test_negative_day_kept_in_features_floored_in_targets(spark):
    daily = spark.createDataFrame(
        [(dt.date(2020, 1, 1) + dt.timedelta(days=i), -5.0 if i == 100 else 1.0) for i in range(200)],
        "date date, total_value double",
    )
    m = {r.date: r for r in features.training_matrix(daily).collect()}
    origin = dt.date(2020, 1, 1) + dt.timedelta(days=99)
    assert m[origin].targets[0] == 0.0
    later = dt.date(2020, 1, 1) + dt.timedelta(days=130)
    feats = {r.date: r for r in features.daily_features(daily).collect()}
    assert feats[later].lag_30 == -5.0


def test_only_201_rows_allow_20_folds(spark):
    ok = features.training_matrix(_series(spark, 201))
    f = folds.time_series_folds(ok, 20)
    sizes = {r.fold: r for r in f.groupBy("fold").agg(
        F.count_if(F.col("role") == "train").alias("train"), F.count_if(F.col("role") == "test").alias("test")
    ).collect()}
    assert sizes[1].train == 1 and sizes[1].test == 1 and sizes[20].train == 20
    short = features.training_matrix(_series(spark, 200))
    with pytest.raises(Exception, match="more than 20 rows"):
        folds.time_series_folds(short, 20).collect()


def test_fold_sizes_follow_the_rule(spark):
    m = features.training_matrix(_series(spark, 180 + 315))
    f = folds.time_series_folds(m, 20)
    sizes = {r.fold: (r.train, r.test) for r in f.groupBy("fold").agg(
        F.count_if(F.col("role") == "train").alias("train"), F.count_if(F.col("role") == "test").alias("test")
    ).collect()}
    assert sizes[1] == (15, 15) and sizes[20] == (300, 15)
    g = folds.gapped_time_series_folds(m, 20, 90)
    first_test = g.where("fold = 7 AND role = 'test'").agg(F.min("date")).first()[0]
    last_train = g.where("fold = 7 AND role = 'train'").agg(F.max("date")).first()[0]
    assert (first_test - last_train).days == 91


def test_mean_of_step_rmse_differs_from_pooled(spark):
    scored = spark.createDataFrame(
        [(dt.date(2020, 1, d), [1.0, 0.0], [0.0, 0.0]) for d in (1, 2)],
        "date date, predictions array<double>, actuals array<double>",
    )
    fold_rows = spark.createDataFrame([(1, dt.date(2020, 1, d), "test") for d in (1, 2)],
                                      "fold int, date date, role string")
    r = evaluation.multi_output_rmse(scored, fold_rows).first()
    assert r.rmse == pytest.approx(0.5) and r.test_rows == 2
    assert evaluation.multi_output_mae(scored, fold_rows).first().mae == pytest.approx(0.5)


def _forecast(spark, values):
    return spark.createDataFrame([(dt.date(2020, 1, 1), values)], "date date, predictions array<double>")


def test_all_zero_forecast_is_flat_with_peak_on_step_one(spark):
    f = _forecast(spark, [0.0] * 90)
    assert fc.peak(f).first().peak_day == 1
    assert fc.trend_classification(f).first().trend == "flat"


def test_first_tied_peak_wins_and_thresholds_are_strict(spark):
    values = [1.0] * 90
    values[10] = values[40] = 9.0
    assert fc.peak(_forecast(spark, values)).first().peak_day == 11
    up = [1.0] * 30 + [1.0] * 30 + [1.0501] * 30
    flat = [1.0] * 60 + [1.05] * 30
    assert fc.trend_classification(_forecast(spark, up)).first().trend == "upward"
    assert fc.trend_classification(_forecast(spark, flat)).first().trend == "flat"
    down = [1.0] * 60 + [0.9] * 30
    assert fc.trend_classification(_forecast(spark, down)).first().trend_label == "a downward trajectory (-10.0%)"


def test_money_text_forms(spark):
    df = spark.createDataFrame([(19845.1,), (5000.0,), (-1234.5,), (1234567.891,)], "x double")
    got = df.select(fc.money_summary_text(F.col("x")).alias("s"), fc.money_headline_text(F.col("x")).alias("h"))
    rows = [(r.s, r.h) for r in got.collect()]
    assert rows == [("19,845.1", "19,845.10"), ("5,000.0", "5,000.00"), ("-1,234.5", "-1,234.50"),
                    ("1,234,567.89", "1,234,567.89")]


def test_summary_template(spark):
    values = [100.0] * 90
    values[46] = 500.0
    fields = fc.summary_fields(_forecast(spark, values).withColumn("month", F.lit(7)).withColumn(
        "quarter", F.lit(None).cast("int")))
    r = fields.first()
    assert (r.total_volume, r.peak_day, r.month, r.quarter, r.top_driver) == (9400.0, 47, "7", "N/A",
                                                                              "historical lags")
    text = fc.executive_summary(fields).first().executive_summary
    assert text == ("Over the next 90 days, projected revenue total is $9,400.0 with a daily average of "
                    "$104.44 following a steady, flat trajectory. Peak demand is expected on Day 47 at $500.0.")


# The request bodies below are made up for the test.
REQUESTS = [
    (1, '{"rolling_mn_1Mon": 1, "rolling_std_1Mon": 2, "lag_30": 3, "lag_60": 4, "lag_90": 5, "month": 7, "quarter": 3}'),
    (2, '{"rolling_mn_1Mon": 1, "lag_30": 3, "lag_90": 5, "month": 7, "quarter": 3, "extra": [1, 2]}'),
    (3, '{"rolling_mn_1Mon": "1", "rolling_std_1Mon": null, "lag_30": 3, "lag_60": 4, "lag_90": 5, "month": 7, "quarter": 3}'),
    (4, '{"rolling_mn_1Mon": 1, "rolling_std_1Mon'),
    (5, None),
    (6, '  {"quarter": 9, "month": 13, "lag_90": -5, "lag_60": 4, "lag_30": 3, "rolling_std_1Mon": 2, "rolling_mn_1Mon": 1}  '),
    (7, '[1, 2]'),
    (8, '{}'),
]


def _requests(spark):
    rows = [(i, f"t{i}", T0, None, p) for i, p in REQUESTS]
    return spark.createDataFrame(rows, "request_id bigint, client_token string, submitted_at timestamp_ntz, "
                                       "country string, payload string")


LANDING_SCHEMA = "source_path string, record_no int, landed_at timestamp_ntz, payload string"


def test_parse_landing_records(spark):
    # Record texts are made up for the test.
    rows = [
        ("incoming/x.json", 1, T0, ' {"country": "Cura\\u00e7ao", "price": "1.50", "year": 2022.0, "month": "07", "day": 5, "invoice": "C12", "customer_id": "NA", "TimesViewed": 3} '),
        ("incoming/x.json", 2, T0, '{"country": "", "total_price": 2, "year": 2022, "month": 2, "day": 30}'),
        ("incoming/x.json", 3, T0, '{"country": "Spain", "price": "NaN", "total_price": 4'),
        ("incoming/x.json", 4, T0, '[]'),
        ("incoming/x.json", 5, T0, '{"country": "Spain", "price": "abc", "total_price": 4, "StreamID": "S1", "year": 2022, "month": 1, "day": 1}'),
        ("incoming/x.json", 5, T0, '{"country": "Spain", "price": "abc", "total_price": 4, "StreamID": "S1", "year": 2022, "month": 1, "day": 1}'),
    ]
    lines, rejects = records.parse_landing_records(spark.createDataFrame(rows, LANDING_SCHEMA))
    got = {r.record_no: r for r in lines.collect()}
    assert set(got) == {1, 5}
    r1 = got[1]
    assert (r1.country, r1.price, r1.year, r1.month, r1.times_viewed, r1.customer_id, r1.invoice) == (
        "Curaçao", 1.5, 2022, 7, 3, None, "C12")
    assert r1.date == dt.date(2022, 7, 5)
    assert (got[5].price, got[5].stream_id) == (4.0, "S1")
    reasons = {r.record_no: r.reason for r in rejects.collect()}
    assert reasons == {2: "impossible_date", 3: "not_object", 4: "not_object"}


def test_file_selection_is_case_sensitive_and_top_level(spark):
    feed = spark.createDataFrame([
        ("incoming/a.json", T0, 1, 200, ["price"]), ("incoming/b.JSON", T0, 1, 200, ["price"]),
        ("incoming/archive/c.json", T0, 1, 200, ["price"]), ("incoming/tmp/d.json.tmp", T0, 1, 200, None),
        ("incoming/e.csv", T0, None, 404, None), ("incoming/f.md", T0, 1, 200, None),
        ("incoming/g.csv", T0, 1, None, None),
    ], "path string, landed_at timestamp_ntz, byte_size bigint, fetch_status int, fields array<string>")
    assert sorted(r.path for r in landing.scan_file_set(feed).collect()) == [
        "incoming/a.json", "incoming/e.csv", "incoming/g.csv"]
    assert sorted(r.path for r in landing.failed_fetch_report(feed).collect()) == ["incoming/e.csv", "incoming/g.csv"]


def test_raw_files_become_a_daily_report(spark, tmp_path):
    from revcast.plans import jobs
    from revcast.sources import raw_files

    folder = tmp_path / "in"
    folder.mkdir()
    files = {
        "a.csv": 'price,country,year,month,day,comment\r\n10.5,"A, ""x""\nB",2022,"05",3,c\r\n\r\n2,C,2022,5,3\r\n',
        "b.csv": "day,month,year,total_price,country,StreamID\n3,5,2022,1e1,C,S\n30,2,2022,1,C,S",
        "c.json": '[{"year": 2022, "month": 5, "day": 4.0, "price": "7", "country": "\\u00e9"}, {"price": 1, "other": {"a": [1]}}]',
        "cut.json": '[{"price": 5}, {"pri',
        "object.json": '{"price": 5}',
        "long.csv": "price\n1,2\n",
        "empty.json": "[]",
        "bare.csv": "price,country",
        "none.csv": "\r\n",
        "notes.txt": "price\n1",
        "UPPER.JSON": "[]",
    }
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    (folder / "latin.csv").write_bytes(b"price\n\xe9")
    out = str(tmp_path / "out")
    lines = jobs.load_raw_files(raw_files.read_folder(spark, str(folder)), out)
    found = sorted((r.source_path, r.row_in_file, r.price, r.country, r.day) for r in lines.collect())
    assert found == [
        ("incoming/a.csv", 1, 10.5, 'A, "x"\nB', 3), ("incoming/a.csv", 2, 2.0, "C", 3), ("incoming/b.csv", 1, 10.0, "C", 3),
        ("incoming/c.json", 1, 7.0, "é", 4), ("incoming/c.json", 2, 1.0, None, None),
    ]
    skipped = {r.source_path for r in spark.read.parquet(f"{out}/skipped_files").collect()}
    assert skipped == {f"incoming/{name}" for name in ("cut.json", "object.json", "long.csv", "none.csv", "latin.csv")}
    assert spark.read.parquet(f"{out}/quarantine").count() == 1
    daily = {str(r.date): (r.total_value, r.country_count) for r in reports.daily_revenue(lines).collect()}
    assert daily == {"2022-05-03": (22.5, 2), "2022-05-04": (7.0, 1)}


def test_log_targets_and_inversion(spark):
    m = spark.createDataFrame([(dt.date(2020, 1, 1), [0.0, 1.0, math.e - 1])], "date date, targets array<double>")
    lt = features.log_targets(m).first().log_targets
    assert lt == pytest.approx([0.0, math.log(2.0), 1.0])
    inv = evaluation.invert_predictions(
        spark.createDataFrame([(dt.date(2020, 1, 1), [-1.0, 0.0, 1.0])], "date date, log_predictions array<double>")
    ).first()
    assert inv.serving == pytest.approx([0.0, 0.0, math.e - 1])
    assert inv.backtest[0] < 0
