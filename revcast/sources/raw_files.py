"""Whole CSV and JSON files, each with its own fields, as one record per row.

A JSON file is one array of objects; a CSV file is a header line and its records.
Both become JSON records by field name, so files whose fields differ in order or
spelling go through the same parsing as landed lines.
"""

from __future__ import annotations

import csv
import io
import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SCHEMA = "source_path string, record_no int, payload string, problem string"


def split_file(path: str, content: str | None) -> list[str]:
    """Records of one file as JSON text; a ValueError if it isn't of its form.

    Numbers become the text that they were written as, so none is rounded or too large.
    """
    if content is None:
        raise ValueError("no content")
    if path.endswith(".json"):
        records = json.loads(content, parse_constant=_refuse, parse_float=str, parse_int=str)
        if not isinstance(records, list) or not all(isinstance(record, dict) for record in records):
            raise ValueError("not an array of objects")
        return [json.dumps(record) for record in records]
    csv.field_size_limit(sys.maxsize)
    try:
        rows = [row for row in csv.reader(io.StringIO(content, newline=""), strict=True) if row]
    except csv.Error as error:
        raise ValueError(str(error)) from error
    if not rows:
        raise ValueError("no header")
    header, *records = rows
    if any(len(record) > len(header) for record in records):
        raise ValueError("a record longer than the header")
    return [json.dumps(dict(zip(header, record, strict=False))) for record in records]


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def split_files(files: DataFrame) -> DataFrame:
    """Records of all data files in ``files`` (path, content): source_path, record_no, payload, problem.

    Names ending in ``.json`` or ``.csv`` are data files.  One that can't be read is skipped
    whole: it has a single row that states the problem.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist(), strict=True):
                try:
                    found = [(number, payload, None) for number, payload in enumerate(split_file(path, content), 1)]
                except (ValueError, RecursionError) as error:
                    found = [(None, None, str(error))]
                if found:
                    numbers, payloads, problems = zip(*found, strict=True)
                    columns = [pa.array([path] * len(found)), pa.array(numbers, pa.int32()), pa.array(payloads, pa.string()), pa.array(problems, pa.string())]
                    yield pa.RecordBatch.from_arrays(columns, ["source_path", "record_no", "payload", "problem"])

    return files.where(F.col("path").rlike(r"\.(json|csv)$")).select("path", "content").mapInArrow(split, _SCHEMA)


def read_folder(spark: SparkSession, folder: str, prefix: str = "incoming/") -> DataFrame:
    """Files of ``folder`` as they are: path (``prefix`` and the name), landed_at and content (null if not UTF-8)."""
    files = spark.read.format("binaryFile").load(folder)
    return files.select(
        F.concat(F.lit(prefix), F.substring_index("path", "/", -1)).alias("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        F.when(F.is_valid_utf8(F.col("content").cast("string")), F.col("content").cast("string")).alias("content"),
    )
