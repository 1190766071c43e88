"""Forecasts of the next selling days and reports on deliveries and customers, with values worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from revcast.io import read_table
from revcast.operators import canonical, customers, deliveries, outlook
from revcast.plans import batch
from revcast.plans import outlook as plans

DAY = dt.date(2021, 3, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def test_landed_lines_are_those_of_all_sources(spark, small_folder):
    found, expected = plans.landed_lines(spark, small_folder), batch.union_all_sources(spark, small_folder)
    assert found.where("landed_at is null").isEmpty()
    found = found.drop("landed_at")
    assert found.columns == expected.columns and found.count() > 0
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_only_series_with_all_lags_are_forecast(spark, monkeypatch):
    monkeypatch.setattr(outlook, "POOLED_TREES", 3)
    rows = [(name, day(i), float(i % 7)) for name, n in (("long", 200), ("just", 91), ("short", 90)) for i in range(n)]
    daily = spark.createDataFrame(rows, "country string, date date, total_value double")
    found = {row["country"]: row for row in outlook.forecast_series(daily, ("country",)).collect()}
    assert {name: row["origin_date"] for name, row in found.items()} == {"long": day(199), "just": day(90)}
    assert all(len(row["predictions"]) == 90 and all(0 <= value <= 6 for value in row["predictions"]) for row in found.values())
    assert outlook.forecast_series(daily.where("country = 'just'"), ("country",)) is None


def test_parts_add_up_to_the_whole(spark):
    parts = spark.createDataFrame([("a", [1.0, 0.0, 2.0]), ("b", [3.0, 0.0, 0.0])], "country string, predictions array<double>")
    found = {row["country"]: row for row in outlook.reconcile(parts, [8.0, 5.0, 0.0]).collect()}
    assert found["a"]["predictions"] == [2.0, 2.5, 0.0] and found["b"]["predictions"] == [6.0, 2.5, 0.0]
    assert found["a"]["base_predictions"] == [1.0, 0.0, 2.0]
    assert outlook.reconcile(parts.limit(0), [8.0]).columns == ["country", "base_predictions", "predictions"]


def test_parts_have_every_date(spark):
    daily = spark.createDataFrame([("a", day(0), 1.0), ("b", day(5), 2.0)], "country string, date date, total_value double")
    found = {tuple(row) for row in outlook.with_every_date(daily, "country").collect()}
    assert found == {("a", day(0), 1.0), ("a", day(5), 0.0), ("b", day(0), 0.0), ("b", day(5), 2.0)}


def test_ranges_cover_nine_tenths_of_the_errors(spark):
    """Twenty past forecasts of 0 and, on the log scale, errors of 1 to 20 hundredths in the first step."""
    past = [([0.0, 0.0], [math.expm1(i / 100), 0.0]) for i in range(1, 21)]
    rows = outlook.forecast_ranges([9.0, 0.0], spark.createDataFrame(past, "predictions array<double>, actuals array<double>")).orderBy("step").collect()
    assert [(row["step"], row["prediction"], row["tested"]) for row in rows] == [(0, 9.0, 20), (1, 9.0, 20), (2, 0.0, 20)]
    assert [row["margin"] for row in rows] == pytest.approx([0.18, 0.18, 0.0])
    assert rows[1]["low"] == pytest.approx(10 * math.exp(-0.18) - 1) and rows[1]["high"] == pytest.approx(10 * math.exp(0.18) - 1)
    none = outlook.forecast_ranges([9.0], spark.createDataFrame([], "predictions array<double>, actuals array<double>")).collect()
    assert {tuple(row) for row in none} == {(0, 9.0, None, None, None, 0), (1, 9.0, None, None, None, 0)}


def test_drift_of_past_forecasts(spark):
    daily = spark.createDataFrame(
        [(None, day(0), 5.0), (None, day(2), 10.0), (None, day(3), -4.0), (None, day(9), 20.0), ("X", day(3), 7.0)], "country string, date date, total_value double")
    nan = float("nan")
    made = spark.createDataFrame(
        [
            (1, None, day(0), [12.0, 3.0, nan, 9.0]), (2, None, day(1), [None, 1.0, 14.0, 9.0]), (3, "X", day(0), [-1.0]), (4, "x", day(0), [1.0]),
            (5, None, day(9), [1.0]), (6, None, None, [1.0]), (7, None, day(0), None), (8, None, day(2), [1.0]),
        ], "forecast_id bigint, country string, origin_date date, predictions array<double>")
    found = {row["forecast_id"]: tuple(row)[3:] for row in outlook.forecast_drift(made, daily).collect()}
    assert found[1] == pytest.approx((2, 15.0, 10.0, 50.0, math.sqrt((4 + 9) / 2)))
    assert found[2] == pytest.approx((2, 15.0, 20.0, -25.0, math.sqrt((1 + 36) / 2)))
    assert found[3] == pytest.approx((1, -1.0, 7.0, -800 / 7, 8.0))
    assert found[4] == found[5] == (0, None, None, None, None)
    assert found[8] == (1, 1.0, 0.0, None, 1.0) and found.keys() == {1, 2, 3, 4, 5, 8}


def lines_of(spark, files):
    """Canonical lines of made-up ``files``: (path, day of landing, lines as country, invoice and price)."""
    rows = [(path, i, country, None, invoice, price, None, None, 2021, 3, 1, DAY, dt.datetime(2021, 4, landed))
            for path, landed, lines in files for i, (country, invoice, price) in enumerate(lines, 1)]
    schema = ("source_path string, row_in_file int, country string, customer_id bigint, invoice string, price double, stream_id string, "
              "times_viewed bigint, year int, month int, day int, date date, landed_at timestamp_ntz")
    assert schema.split()[0:24:2] == list(canonical.CANONICAL_COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_files_with_the_same_lines_are_found(spark):
    a, b = ("A", "1", 2.0), ("B", None, None)
    files = [("late", 9, [a, b, a]), ("first", 2, [b, a, a]), ("again", 2, [a, a, b]), ("fewer", 3, [a, b]), ("other", 1, [a, b, b]), ("null-left", 4, [(None, "A", 0.0)]), ("null-right", 5, [("A", None, -0.0)]), ("zero", 6, [("A", None, 0.0)])]
    found = {row["source_path"]: tuple(row)[1:] for row in deliveries.repeated_deliveries(lines_of(spark, files)).collect()}
    assert found == {
        "late": (3, 4.0, "again", True), "first": (3, 4.0, "again", True), "again": (3, 4.0, "again", False), "fewer": (2, 2.0, "fewer", False),
        "other": (3, 2.0, "other", False), "null-left": (1, 0.0, "null-left", False), "null-right": (1, 0.0, "null-right", False), "zero": (1, 0.0, "null-right", True),
    }


def test_late_revenue(spark):
    rows = [(dt.date(2021, 1, 5), 60.0, "2021-01-31 23:59:59"), (dt.date(2021, 1, 9), 30.0, "2021-03-01 00:00:00"), (dt.date(2021, 1, 9), None, "2021-03-09 00:00:00"),
            (dt.date(2021, 1, 9), 10.0, "2021-04-01 00:00:00"), (None, 5.0, "2021-04-01 00:00:00"), (dt.date(2021, 2, 1), 1.0, "2021-01-01 00:00:00"), (dt.date(2021, 2, 1), -1.0, "2021-02-01 00:00:00")]
    lines = spark.createDataFrame(rows, "date date, price double, landed_at string").withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz"))
    found = [(str(row[0])[:7], str(row[1])[:7], *row[2:]) for row in deliveries.late_revenue(lines).orderBy("month_year", "landed_month").collect()]
    assert found == [("2021-01", "2021-01", 60.0, 1, 60.0, 60.0), ("2021-01", "2021-03", 30.0, 2, 90.0, 90.0), ("2021-01", "2021-04", 10.0, 1, 100.0, 100.0),
                     ("2021-02", "2021-01", 1.0, 1, 1.0, None), ("2021-02", "2021-02", -1.0, 1, 0.0, None)]


def test_customers_of_any_span(spark, small_folder):
    rows = [(day(0), 1), (day(0), 1), (day(0), 2), (day(3), None), (day(40), 2), (day(40), 3), (None, 9)]
    sketches = customers.customer_sketches(spark.createDataFrame(rows, "date date, customer_id bigint")).cache()
    assert [tuple(row)[1:] for row in customers.active_customers(sketches).orderBy("date").collect()] == [(2, 2, 2), (0, 2, 2), (2, 3, 3)]
    assert [customers.customers_of(sketches, str(day(a)), str(day(b))).first()[0] for a, b in ((0, 3), (1, 40), (4, 9))] == [2, 2, 0]
    lines = canonical.report_lines(read_table(spark, small_folder, "invoice_lines"), extra=("customer_id",)).where("date is not null")
    exact = {row["date"]: set(row["ids"]) for row in lines.groupBy("date").agg(F.collect_set("customer_id").alias("ids")).collect()}
    dates, found = sorted(exact), {row["date"]: row for row in plans.active_customers(spark, small_folder).collect()}
    assert found.keys() == exact.keys()
    for i, date in enumerate(dates):
        for name, first in (("customers_day", i), ("customers_30", max(0, i - 29)), ("customers_to_date", 0)):
            count = len(set().union(*(exact[d] for d in dates[first : i + 1])))
            assert abs(found[date][name] - count) <= max(1, 0.05 * count)
