"""Expanding-window time-series folds.

For ``n`` rows in date order (0-based index ``i``) and ``k`` folds, ``t = n div
(k + 1)``.  Fold ``f`` (1..k) tests rows ``n - (k-f+1)t <= i < n - (k-f)t`` and
trains on rows ``i < n - (k-f+1)t - gap``.  With ``gap = 0`` training targets
may reach into the test period; ``gap = horizon`` removes that leak.

Fold membership is computed with ``explode(sequence(1, k))`` and a range test,
never a cross join; the row index comes from the sorted distinct dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast.operators.features import MATRIX_CTE


def _indexed(dates: DataFrame, k: int) -> DataFrame:
    """Index distinct dates 0..n-1 in order and attach ``n``; an error for ``k`` dates or fewer, none included.

    The dates are gathered in one row, at most one entry per calendar day.
    """
    gathered = dates.agg(F.array_sort(F.collect_list("date")).alias("_dates"))
    enough = F.when(F.size("_dates") > k, F.col("_dates")).otherwise(
        F.raise_error(F.lit(f"time-series folds need more than {k} rows")).cast("array<date>")
    )
    return gathered.select(F.size("_dates").alias("_n"), F.posexplode(enough).alias("_i", "date"))


def _roles(indexed: DataFrame, k: int, gap: int) -> DataFrame:
    n, i = F.col("_n"), F.col("_i")
    t = F.floor(n / F.lit(k + 1))
    f = F.col("fold")
    test_lo = n - (F.lit(k) - f + 1) * t
    test_hi = n - (F.lit(k) - f) * t
    role = (
        F.when((i >= test_lo) & (i < test_hi), F.lit("test"))
        .when(i < test_lo - F.lit(gap), F.lit("train"))
    )
    return (
        indexed.select("*", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("fold"))
        .select(F.col("fold").cast("int").alias("fold"), "date", role.alias("role"))
        .where(F.col("role").isNotNull())
    )


def time_series_folds(matrix: DataFrame, k: int = 20, gap: int = 0) -> DataFrame:
    """(fold, date, role) for every matrix row in a fold's training or test set.

    ``matrix`` has one row per date.  An error is raised when it has ``k`` or
    fewer rows.
    """
    return _roles(_indexed(matrix.select("date"), k), k, gap)


def gapped_time_series_folds(matrix: DataFrame, k: int = 20, gap: int = 90) -> DataFrame:
    """Leak-free folds: ``gap`` rows between each training set and its test block."""
    return time_series_folds(matrix, k, gap)


def shared_date_folds(matrix: DataFrame, keys: tuple[str, ...] = ("country",), k: int = 20,
                      gap: int = 0) -> DataFrame:
    """Folds over many series, cut on their shared distinct dates.

    The distinct origin dates of all series take the place of rows in the fold
    rule, so no series trains on a date that another series is tested on or
    later.  Returns (fold, *keys, date, role).
    """
    dates = matrix.select("date").distinct()
    roles = _roles(_indexed(dates, k), k, gap)
    return roles.join(matrix.select(*keys, "date"), "date").select("fold", *keys, "date", "role")


# -- reference SQL (DuckDB, tables registered as views under their names) --------------------



def folds_sql(k: int, gap: int) -> str:
    """Fold membership of the training matrix in DuckDB SQL (CTE ``folds``)."""
    return MATRIX_CTE + f""", indexed AS (
  SELECT date, row_number() OVER (ORDER BY date) - 1 AS i, count(*) OVER () AS n FROM matrix
), folds AS (
  SELECT CAST(f.fold AS INTEGER) AS fold, date,
         CASE WHEN i >= n - ({k} - f.fold + 1) * (n // {k + 1}) AND i < n - ({k} - f.fold) * (n // {k + 1})
              THEN 'test'
              WHEN i < n - ({k} - f.fold + 1) * (n // {k + 1}) - {gap} THEN 'train' END AS role
  FROM indexed, (SELECT range AS fold FROM range(1, {k + 1})) f)
"""


TIME_SERIES_FOLDS_SQL = folds_sql(20, 0) + "SELECT * FROM folds WHERE role IS NOT NULL"

GAPPED_TIME_SERIES_FOLDS_SQL = folds_sql(20, 90) + "SELECT * FROM folds WHERE role IS NOT NULL"
