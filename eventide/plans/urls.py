"""Access-log jobs: hot URLs, hot client IPs and distinct visitors per URL.

Defaults follow the shop's original job: GET requests, 1-minute windows every
5 seconds, top 5. URLs are the raw token, query string included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.report import URLS, ReportStyle
from eventide.functions.timefmt import duration_us, utc_date
from eventide.operators.ingest import access_log_events
from eventide.operators.patterns import sessions
from eventide.operators.windows import ranking_report, sliding_counts, top_n
from eventide.plans.common import quarantine_access_log_lines, requests
from eventide.sources.tables import read_table

GET = "GET"


def url_window_counts(rows: DataFrame, method: str | None = GET, size: str = "1 minute",
                      slide: str = "5 seconds") -> DataFrame:
    """Requests per URL and sliding window: ``window_end, url, cnt``."""
    where = F.col("method") == method if method is not None else None
    return sliding_counts(rows, "url", size=size, slide=slide, where=where)


def hot_urls(rows: DataFrame, n: int = 5, size: str = "1 minute", slide: str = "5 seconds",
             method: str = GET) -> DataFrame:
    """Every ``slide``, the ``n`` URLs requested most by ``method`` in the past ``size``."""
    counts = sliding_counts(rows, "url", size=size, slide=slide, where=F.col("method") == method, best=n)
    return top_n(counts, "window_end", "url", n).select("window_end", "rank", "url", "cnt")


def hot_urls_report(rows: DataFrame, n: int = 5, style: ReportStyle = URLS,
                    size: str = "1 minute", slide: str = "5 seconds") -> DataFrame:
    """The hot-URL ranking of each window as one printable text block."""
    return ranking_report(hot_urls(rows, n, size, slide), "url", style)


def hot_ips(rows: DataFrame, n: int = 5, size: str = "1 minute", slide: str = "5 seconds") -> DataFrame:
    """Every ``slide``, the ``n`` client IPs with most requests of any method."""
    counts = sliding_counts(rows, "ip", size=size, slide=slide, best=n)
    return top_n(counts, "window_end", "ip", n).select("window_end", "rank", "ip", "cnt")


def url_distinct_ips(rows: DataFrame, method: str = GET, lg_k: int = 14) -> DataFrame:
    """Approximate distinct client IPs per URL and UTC day, from HLL sketches.

    Small counts come out exact because the sketch keeps individual hashes until it
    fills; the sketch aggregate merges map-side, so a hot URL does not gather its IPs in
    one task.
    """
    gets = rows.where(F.col("method") == method)
    return (gets.groupBy(utc_date(F.col("ts")).alias("day"), "url")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("ip", lg_k)).alias("ips_est")))


def url_sessions(rows: DataFrame, gap: str = "30 minutes", bucket: str = "1 hour") -> DataFrame:
    """Request sessions per client IP, split by ``gap`` of inactivity.

    Every valid request counts, whatever its method. Requests are ordered by time, ties
    by URL; a request ``gap`` or more after the IP's previous one starts a new session.
    One row per session: ``ip, session_no, session_start, session_end`` (first and last
    request times), ``requests``, ``first_url`` and ``last_url``.
    """
    order = F.struct(F.col("_us"), F.col("url"))
    numbered = sessions(rows.select("ip", "url", F.unix_micros("ts").alias("_us")), "ip", "_us", "url",
                        duration_us(gap), duration_us(bucket))
    return (numbered.groupBy("ip", "session_no")
            .agg(F.timestamp_micros(F.min("_us")).alias("session_start"),
                 F.timestamp_micros(F.max("_us")).alias("session_end"),
                 F.count(F.lit(1)).alias("requests"),
                 F.min_by("url", order).alias("first_url"), F.max_by("url", order).alias("last_url")))


def session_conversion(rows: DataFrame, steps: Sequence[str] = ("cart", "order"), gap: str = "30 minutes",
                       bucket: str = "1 hour") -> DataFrame:
    """Whether each request session of a client IP reached a cart or order page.

    Sessions are those of :func:`url_sessions`. A page belongs to ``steps`` when its path,
    without the query string, has a piece that is exactly one of them. One row per session:
    ``ip, session_start, entry_url`` (of the first request; of several at that time, the
    smallest) and ``converted``.
    """
    pieces = F.split(F.substring_index("url", "?", 1), "/")
    requests = rows.select("ip", "url", F.unix_micros("ts").alias("_us"),
                           F.arrays_overlap(pieces, F.array(*map(F.lit, steps))).alias("_step"))
    return (sessions(requests, "ip", "_us", "url", duration_us(gap), duration_us(bucket)).groupBy("ip", "session_no")
            .agg(F.timestamp_micros(F.min("_us")).alias("session_start"),
                 F.min_by("url", F.struct("_us", "url")).alias("entry_url"), F.bool_or("_step").alias("converted"))
            .drop("session_no"))


# Runners over a tables folder -------------------------------------------------------

def run_access_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed request rows of all valid lines; the invalid ones go to a quarantine."""
    quarantine_access_log_lines(spark, tables_dir)
    return requests(spark, tables_dir)


def run_access_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid access-log lines, written to a quarantine folder and read back."""
    folder, _ = quarantine_access_log_lines(spark, tables_dir)
    return spark.read.parquet(folder)


def run_hot_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    quarantine_access_log_lines(spark, tables_dir)
    return hot_urls(requests(spark, tables_dir))


def run_hot_urls_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_urls_report(requests(spark, tables_dir))


def run_url_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return url_window_counts(requests(spark, tables_dir))


def run_hot_urls_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_urls(requests(spark, tables_dir), size="12 hours", slide="1 hour")


def run_hot_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_ips(requests(spark, tables_dir))


def run_url_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return url_sessions(requests(spark, tables_dir))


def run_session_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion of the sessions over the logs of both web servers."""
    lines = read_table(spark, tables_dir, "access_log_lines").unionByName(read_table(spark, tables_dir, "shop_log_lines"))
    return session_conversion(access_log_events(lines, on_error="drop"))


def run_url_distinct_ips_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return url_distinct_ips(requests(spark, tables_dir))
