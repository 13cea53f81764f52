"""Text-file sources and the console sink.

Lines are read as written: no header handling, no quoting, one row per line in a
column named ``line``. Parsing happens afterwards, in :mod:`eventide.operators.ingest`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of text files, one row per line."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of text files dropped into a folder, one row per line."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).select(F.col("value").alias("line"))


def print_reports(reports: DataFrame, text_col: str = "report", order_col: str = "window_end") -> None:
    """Print report text blocks in window order, as written (newlines kept).

    Rows reach the driver one partition at a time, so only one partition of reports is
    held there at once.
    """
    for row in reports.orderBy(order_col).select(text_col).toLocalIterator():
        print(row[0], end="")


def print_rows(rows: DataFrame) -> None:
    """Print every row as tab-separated text under a line of column names.

    Rows reach the driver one partition at a time.
    """
    print("\t".join(rows.columns))
    for row in rows.toLocalIterator():
        print("\t".join("" if value is None else str(value) for value in row))
