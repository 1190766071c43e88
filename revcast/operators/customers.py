"""Distinct customers over any span of dates, from one small summary per date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcast.operators.features import WINDOW_ROWS

SKETCH_BITS = 14
"""Logarithm of a sketch's counters.  Counts are off by about 0.8%, small ones not at all."""


def customer_sketches(lines: DataFrame) -> DataFrame:
    """A mergeable sketch of the customers of each date in ``lines`` (date, customer_id): date and customers.

    A sketch has a bounded size whatever the number of lines, and is filled within each task
    before the shuffle.  Lines without a customer only make sure that their date has a row.
    """
    return lines.where("date is not null").groupBy("date").agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers"))


def customers_of(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """Distinct customers from ``first`` to ``last``, both included: one row with customers, 0 if there are none."""
    span = sketches.where(F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return span.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0)).alias("customers"))


def active_customers(sketches: DataFrame) -> DataFrame:
    """Customers of each date, of its last 30 observed dates, and of all dates so far."""
    by_date = Window.orderBy("date")

    def over(first: int) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg("customers").over(by_date.rowsBetween(first, Window.currentRow)))

    return sketches.select(
        "date", F.hll_sketch_estimate("customers").alias("customers_day"),
        over(1 - WINDOW_ROWS).alias("customers_30"), over(Window.unboundedPreceding).alias("customers_to_date"),
    )
