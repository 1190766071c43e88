"""Binary files that tasks write into a folder all executors share.

A task that is run again writes a file of its own.  Only the names that reach the
written manifest count, so what a lost or repeated attempt left is never read.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame


def create(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Open a new file of a unique name in ``folder``; returns its path and the open file."""
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", store.open_output_stream(f"{base}/{name}", compression=None)


def open_file(path: str) -> pa.NativeFile:
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)


def write_manifest(rows: DataFrame, folder: str) -> DataFrame:
    """Run the job that writes the files and keep its rows, one for each file, beside them."""
    rows.write.mode("errorifexists").parquet(f"{folder}/manifest")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/manifest")
