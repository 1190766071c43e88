"""Structured Streaming versions of ingest, the daily revenue report and request scoring.

Every job writes through ``foreachBatch`` into ``<out>/.../batch=<id>/`` with
overwrite, so a micro-batch replayed after a restart rewrites its own output
and never doubles it; progress lives in the query's checkpoint folder.  Copies
that arrive in a later batch are removed against what earlier batches wrote.
Nothing is dropped for lateness: no watermark bounds which rows are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revcast.functions import scenarios as sc
from revcast.io import cut_lineage, once
from revcast.operators import canonical, forest
from revcast.plans import scoring
from revcast.sources import landing, records

def _earlier(spark: SparkSession, path: str, batch_id: int, cols: list[str]) -> DataFrame | None:
    try:
        done = spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    return done.where(F.col("batch") < batch_id).select(*cols)


def _new_only(batch: DataFrame, spark: SparkSession, path: str, batch_id: int, keys: list[str]) -> DataFrame:
    earlier = _earlier(spark, path, batch_id, keys)
    return batch if earlier is None else batch.join(earlier, keys, "left_anti")


# -- landing records -------------------------------------------------------------------------

def _replays_removed(spark: SparkSession, batch: DataFrame, replayed: list[str], out_dir: str,
                     batch_id: int, keys: list[str]) -> DataFrame:
    """Drop records of files seen in earlier batches that those batches already wrote.

    Only the replayed files' earlier output is read: the path list is pushed
    down to the Parquet scan, so the check does not grow with the whole table.
    """
    fresh = batch
    for table in ("lines", "rejects"):
        earlier = _earlier(spark, f"{out_dir}/{table}", batch_id, keys)
        if earlier is not None:
            fresh = fresh.join(earlier.where(F.col("source_path").isin(replayed)), keys, "left_anti")
    return fresh


def start_landing_ingest(records_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Parse landing records as they arrive; append lines and rejects, once per record.

    ``records_stream`` has the landing_records columns.  Output:
    ``out_dir/lines`` and ``out_dir/rejects``, partitioned by batch, and
    ``out_dir/files``, the paths each batch saw, which tells a replayed file
    from a new one without reading the line table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keys = ["source_path", "record_no"]
        batch = batch.cache()
        paths = batch.select("source_path").distinct()
        seen_log = _earlier(spark, f"{out_dir}/files", batch_id, ["source_path"])
        fresh = batch
        if seen_log is not None:
            replayed = [r[0] for r in paths.join(seen_log.distinct(), "source_path").collect()]
            if replayed:
                fresh = _replays_removed(spark, batch, replayed, out_dir, batch_id, keys)
        lines, rejects = records.parse_landing_records(fresh)
        lines.write.mode("overwrite").parquet(f"{out_dir}/lines/batch={batch_id}")
        rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects/batch={batch_id}")
        paths.write.mode("overwrite").parquet(f"{out_dir}/files/batch={batch_id}")
        batch.unpersist()

    writer = records_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_landing_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/lines").drop("batch")


# -- daily revenue ---------------------------------------------------------------------------

COMPACT_BATCHES = 20
"""After so many batches their sums are added up into one table."""

_SUMS = ("value", "priced", "invoiced", "views")


def start_daily_revenue(lines_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep sums per (date, country) as invoice lines arrive.

    A log holds the runs of consecutive rows that came of each file, one for a file
    that came whole, so what is kept grows with files and days, not with lines.  Lines
    within a logged run are copies.  Each batch writes the sums of its own new lines,
    and a late line adds to its own date.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.where(landing.is_data_file(F.col("source_path")))
        came = _earlier(spark, f"{out_dir}/files", batch_id, ["source_path", "first_row", "last_row"])
        fresh = canonical.report_lines(batch)
        if came is not None:
            again = (fresh["source_path"] == came["source_path"]) & fresh["row_in_file"].between(came["first_row"], came["last_row"])
            fresh = fresh.join(came, again, "left_anti")
        groups = fresh.where(F.col("date").isNotNull()).groupBy("date", "country").agg(
            F.sum("price").alias("value"),
            F.count("price").alias("priced"),
            F.count("invoice").alias("invoiced"),
            F.sum("times_viewed").alias("views"),
        )
        groups.write.mode("overwrite").parquet(f"{out_dir}/updates/batch={batch_id}")
        _row_runs(lines).write.mode("overwrite").parquet(f"{out_dir}/files/batch={batch_id}")
        if batch_id % COMPACT_BATCHES == COMPACT_BATCHES - 1:
            _country_sums(spark, out_dir, batch_id).write.mode("overwrite").parquet(f"{out_dir}/totals/batch={batch_id}")

    writer = lines_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _row_runs(lines: DataFrame) -> DataFrame:
    """Runs of consecutive rows of each file: source_path, first_row, last_row."""
    rows = once(lines.select("source_path", "row_in_file"), "source_path", "row_in_file", table=lines)
    place = F.row_number().over(Window.partitionBy("source_path").orderBy("row_in_file"))
    runs = rows.withColumn("run", F.col("row_in_file") - place).groupBy("source_path", "run")
    return runs.agg(F.min("row_in_file").alias("first_row"), F.max("row_in_file").alias("last_row")).drop("run")


def _country_sums(spark: SparkSession, out_dir: str, before: int = 1 << 62) -> DataFrame:
    """Sums per (date, country) over all batches: the latest totals written before batch ``before``, and later updates."""
    columns = ["date", "country", *_SUMS]
    parts = spark.read.parquet(f"{out_dir}/updates")
    totals = _earlier(spark, f"{out_dir}/totals", before, ["batch", *columns])
    if totals is not None and (last := totals.agg(F.max("batch")).first()[0]) is not None:
        parts = parts.where(F.col("batch") > last).unionByName(totals.where(F.col("batch") == last))
    return parts.groupBy("date", "country").agg(*[F.sum(name).alias(name) for name in _SUMS])


def read_country_daily_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """The daily report of each named country as of the last batch."""
    return _country_sums(spark, out_dir).where("country is not null").select(
        "country",
        "date",
        F.coalesce("value", F.lit(0.0)).alias("total_value"),
        F.col("priced").cast("bigint").alias("transaction_count"),
        F.col("invoiced").cast("bigint").alias("invoices_count"),
        F.coalesce("views", F.lit(0)).cast("bigint").alias("times_viewed"),
    )


def read_daily_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """The daily report as of the last batch."""
    return _country_sums(spark, out_dir).groupBy("date").agg(
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("total_value"),
        F.sum("priced").cast("bigint").alias("transaction_count"),
        F.count("country").alias("country_count"),
        F.sum("invoiced").cast("bigint").alias("invoices_count"),
        F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("times_viewed"),
    )


# -- request scoring -------------------------------------------------------------------------

def start_scenario_scoring(requests_stream: DataFrame, completions: DataFrame,
                           model: forest.VectorForest, out_dir: str, checkpoint_dir: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Score requests as they arrive with one model; records, rejects and audit per batch.

    A request replayed with the same ``request_id`` is scored once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        once = batch.dropDuplicates(["request_id"])
        fresh = _new_only(once, spark, f"{out_dir}/records", batch_id, ["request_id"])
        fresh = _new_only(fresh, spark, f"{out_dir}/rejects", batch_id, ["request_id"])
        checked = cut_lineage(sc.check_requests(fresh, keep=("submitted_at",)))
        scored = scoring.score_with(model, scoring.feature_rows(checked), scoring.CONTEXT)
        scoring.forecast_records(scored, completions).write.mode("overwrite").parquet(f"{out_dir}/records/batch={batch_id}")
        scoring.rejects_of(checked).write.mode("overwrite").parquet(f"{out_dir}/rejects/batch={batch_id}")
        written = spark.read.parquet(f"{out_dir}/records/batch={batch_id}")
        scoring.append_forecast_audit(written, f"{out_dir}/audit/batch={batch_id}", mode="overwrite")

    writer = requests_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_scored(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/records").drop("batch").select(*scoring.RECORD_COLUMNS)
