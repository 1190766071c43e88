"""Table loading and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs that persist state (audit records, models, stream checkpoints, staged
    tables) keep it under this folder so that any executor can read it after a
    failure.  It is an error to run such a job without the setting.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        folder = tempfile.mkdtemp(prefix="revcast-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder for one run of ``purpose`` under the shared folder."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


ROWS_TOGETHER = 500_000
"""Rows among which one task looks for copies."""
DIRECT_PARTITIONS = 200
"""Spark writes rows straight to up to so many partitions; for more it gathers those of an input split in memory first."""


def once(rows: DataFrame, *keys: str, table: DataFrame | None = None) -> DataFrame:
    """``rows`` without copies; rows equal in ``keys``, which few rows share, are whole-row copies.

    Rows are dealt out by their keys first.  ``distinct`` alone would gather every row of an
    input split in memory before the shuffle, where nearly none of them is a copy.  A task holds
    its rows in memory, so the number of tasks grows with that of the rows.  They are counted in
    ``table``, if given: the stored table that ``rows`` come from, of which only the file footers are read.
    """
    count = (rows if table is None else table).count()
    parts = max(min(-(-count // ROWS_TOGETHER), DIRECT_PARTITIONS), -(-count // (4 * ROWS_TOGETHER)))
    if parts > 1:
        return rows.repartition(max(parts, rows.sparkSession.sparkContext.defaultParallelism), *keys).distinct()
    return rows.repartition(*keys).distinct()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder so a lost executor recomputes from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
