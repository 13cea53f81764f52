"""Searches in the shop, and whether they led to an item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.timefmt import duration_us, floor_to
from eventide.operators.ingest import access_log_events
from eventide.plans.urls import GET
from eventide.sources.tables import read_table

SEARCH = "/search?"
ITEM = "/item/"
TERM = "q="


def search_term(url):
    """What follows ``q=`` in a search URL, as written; null for any other URL."""
    pieces = F.split(F.substr(url, F.lit(len(SEARCH) + 1)), "&")
    found = F.get(F.filter(pieces, lambda piece: piece.startswith(TERM)), F.lit(0))
    return F.when(url.startswith(SEARCH), F.substr(found, F.lit(len(TERM) + 1)))


def search_clicks(rows: DataFrame, within: str = "30 minutes", bucket: str = "1 hour") -> DataFrame:
    """Per search term, how often it was searched and how often an item was opened next: ``term, searches, clicked``.

    Requests of one client IP at one time for one term are one search. It is clicked if the IP opens
    an item at that time or less than ``within`` later, and before its next search for another term.

    An IP's requests are looked at per ``bucket`` (at least ``within``), each with a copy of the requests that
    follow it within reach, so that a busy IP is spread over tasks.
    """
    reach, length = duration_us(within), duration_us(bucket)
    if length < reach:
        raise ValueError("the bucket must be at least as long as the time for a click")
    # ``back`` falls as time goes on: sorted by it, what is later than a request has been read before it.
    back = -F.unix_micros("ts")
    pages = (rows.where(F.col("method") == GET)
             .select("ip", back.alias("back"), search_term(F.col("url")).alias("term"), F.col("url").startswith(ITEM).alias("item"))
             .where(F.col("item") | F.col("term").isNotNull()))
    start = floor_to(-F.col("back"), length)
    own, copy = F.struct(start.alias("bucket"), F.lit(True).alias("own")), F.struct((start - length).alias("bucket"), F.lit(False).alias("own"))
    spread = (pages.withColumn("part", F.explode(F.when(-F.col("back") - start < reach, F.array(own, copy)).otherwise(F.array(own))))
              .select("ip", "part.*", "back", "term", "item").repartition("ip", "bucket").distinct())

    moment = Window.partitionBy("ip", "bucket", "back")
    later = Window.partitionBy("ip", "bucket").orderBy("back").rangeBetween(Window.unboundedPreceding, -1)
    from_now = later.rangeBetween(Window.unboundedPreceding, 0)
    searched = F.when(F.col("term").isNotNull(), F.struct("back", "low", "high"))
    one_term = (F.col("next.low") == F.col("next.high")) & (F.col("next.low") == F.col("term"))
    marked = (spread.withColumn("low", F.min("term").over(moment)).withColumn("high", F.max("term").over(moment))
              .withColumn("next", F.last(searched, ignorenulls=True).over(later))
              .withColumn("click", F.last(F.when(F.col("item"), F.col("back")), ignorenulls=True).over(from_now)))
    # Where the next search is for the same term alone, the first change after that one counts.
    turn = F.when(~(one_term & (F.col("low") == F.col("high"))), F.col("next.back"))
    ends = marked.withColumn("turn", F.last(turn, ignorenulls=True).over(later))
    other = F.when(one_term, F.col("turn")).otherwise(F.col("next.back"))
    clicked = (F.col("back") - F.col("click") < reach) & (other.isNull() | (F.col("click") > other))
    return (ends.where(F.col("own") & F.col("term").isNotNull()).groupBy("term")
            .agg(F.count(F.lit(1)).alias("searches"), F.count_if(clicked).alias("clicked")))


def run_search_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches in the logs of both web servers."""
    lines = read_table(spark, tables_dir, "access_log_lines").unionByName(read_table(spark, tables_dir, "shop_log_lines"))
    return search_clicks(access_log_events(lines, on_error="drop"))
