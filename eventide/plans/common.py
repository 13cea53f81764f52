"""Shared pieces of the jobs: typed inputs from a tables folder and the quarantine step."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import ingest
from eventide.session import work_dir
from eventide.sources.tables import read_table


def behaviors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid behaviour rows of ``behavior_lines``; invalid lines are left out."""
    return ingest.behavior_events(read_table(spark, tables_dir, "behavior_lines"), on_error="drop")


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid request rows of ``access_log_lines``; invalid lines are left out."""
    return ingest.access_log_events(read_table(spark, tables_dir, "access_log_lines"), on_error="drop")


def quarantine_behavior_lines(spark: SparkSession, tables_dir: str, folder: str | None = None) -> tuple[str, int]:
    """Write the invalid behaviour lines to a quarantine folder; return it and the count."""
    folder = folder or os.path.join(work_dir(spark, "behavior-quarantine"), "rejects")
    rejects = ingest.behavior_rejects(read_table(spark, tables_dir, "behavior_lines"))
    return folder, ingest.write_quarantine(rejects, folder)


def quarantine_access_log_lines(spark: SparkSession, tables_dir: str, folder: str | None = None) -> tuple[str, int]:
    """Write the invalid access-log lines to a quarantine folder; return it and the count."""
    folder = folder or os.path.join(work_dir(spark, "access-log-quarantine"), "rejects")
    rejects = ingest.access_log_rejects(read_table(spark, tables_dir, "access_log_lines"))
    return folder, ingest.write_quarantine(rejects, folder)
