"""Behaviour-line jobs: hot items and the other sliding-window rankings of the shop.

Each job has a DataFrame-level core that takes typed behaviour rows (see
:func:`eventide.operators.ingest.behavior_events`) and a runner of
``(spark, tables_dir)`` that reads ``behavior_lines`` from a tables folder.
Defaults follow the shop's original job: page views (``pv``), 1-hour windows every
5 minutes, top 3.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.report import ITEMS, ReportStyle
from eventide.functions.timefmt import duration_us, floor_to, utc_date
from eventide.operators.windows import ranking_report, sliding_counts, top_n, tumbling_counts
from eventide.plans.common import behaviors, quarantine_behavior_lines
from eventide.sources.tables import read_table

PAGE_VIEW = "pv"
BUY = "buy"


def window_counts(rows: DataFrame, key: str = "item_id", behavior: str | None = PAGE_VIEW,
                  size: str = "1 hour", slide: str = "5 minutes", method: str = "panes",
                  best: int | None = None) -> DataFrame:
    """Count lines per key and sliding window; ``behavior=None`` counts every line."""
    where = F.col("behavior") == behavior if behavior is not None else None
    return sliding_counts(rows, key, size=size, slide=slide, where=where, method=method, best=best)


def hot_keys(rows: DataFrame, key: str = "item_id", n: int = 3, behavior: str | None = PAGE_VIEW,
             size: str = "1 hour", slide: str = "5 minutes", method: str = "panes") -> DataFrame:
    """Top ``n`` keys per window: ``window_end, rank, <key>, cnt``."""
    counts = window_counts(rows, key, behavior, size, slide, method, best=n)
    return top_n(counts, "window_end", key, n).select("window_end", "rank", key, "cnt")


def hot_items(rows: DataFrame, n: int = 3, size: str = "1 hour", slide: str = "5 minutes",
              behavior: str = PAGE_VIEW) -> DataFrame:
    """Every ``slide``, the ``n`` items with most ``behavior`` lines in the past ``size``."""
    return hot_keys(rows, "item_id", n, behavior, size, slide)


def hot_items_report(rows: DataFrame, n: int = 3, style: ReportStyle = ITEMS,
                     size: str = "1 hour", slide: str = "5 minutes") -> DataFrame:
    """The hot-items ranking of each window as one printable text block."""
    return ranking_report(hot_items(rows, n, size, slide), "item_id", style)


def hot_items_per_category(rows: DataFrame, n: int = 3, size: str = "1 hour",
                           slide: str = "5 minutes") -> DataFrame:
    """Top ``n`` items of each category per window."""
    counts = sliding_counts(rows, ["category_id", "item_id"], size=size, slide=slide,
                            where=F.col("behavior") == PAGE_VIEW)
    return (top_n(counts, ["window_end", "category_id"], "item_id", n)
            .select("window_end", "category_id", "rank", "item_id", "cnt"))


def hot_items_daily(rows: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most viewed items of each UTC calendar day."""
    counts = tumbling_counts(rows, "item_id", utc_date(F.col("ts")), "day",
                             where=F.col("behavior") == PAGE_VIEW)
    return top_n(counts, "day", "item_id", n).select("day", "rank", "item_id", "cnt")


def window_distinct_users(rows: DataFrame, size: str = "1 hour", slide: str = "5 minutes",
                          lg_k: int = 14) -> DataFrame:
    """Approximate distinct viewers per sliding window, from mergeable HLL sketches.

    One sketch per pane is built with partial aggregation, then the ``size / slide``
    pane sketches of each window are unioned; no per-user state crosses the shuffle.
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    if size_us % slide_us:
        raise ValueError("size must be a multiple of slide")
    views = rows.where(F.col("behavior") == PAGE_VIEW)
    pane = floor_to(F.unix_micros("ts"), slide_us)
    panes = views.groupBy(pane.alias("pane_us")).agg(F.hll_sketch_agg("user_id", lg_k).alias("sk"))
    ends = F.sequence(F.col("pane_us") + slide_us, F.col("pane_us") + size_us, F.lit(slide_us))
    return (panes.select(F.explode(ends).alias("end_us"), "sk")
            .groupBy("end_us").agg(F.hll_union_agg("sk", True).alias("sk"))
            .select(F.timestamp_micros("end_us").alias("window_end"),
                    F.hll_sketch_estimate("sk").alias("users_est")))


def hot_items_approx(rows: DataFrame, n: int = 3, size: str = "1 hour", slide: str = "5 minutes",
                     max_items: int = 10000, candidates: int | None = None) -> DataFrame:
    """Hot items from bounded-memory frequent-item sketches instead of exact counts.

    Each pane gets one sketch tracking at most ``max_items`` items (built with partial
    aggregation, so a hot pane is sketched map-side); a window combines the sketches of
    its panes and estimates its top ``candidates`` (``n`` and 50 more, if not given), which
    are then ranked by estimate, ties by item. The estimate of an item is within about ``3.5 / max_items`` of the
    window's total page views.
    """
    candidates = max(candidates or n + 50, n)
    max_items = max(max_items, candidates)
    size_us, slide_us = duration_us(size), duration_us(slide)
    if size_us % slide_us:
        raise ValueError("size must be a multiple of slide")
    views = rows.where(F.col("behavior") == PAGE_VIEW)
    pane = floor_to(F.unix_micros("ts"), slide_us)
    sketch = F.call_function("approx_top_k_accumulate", F.col("item_id"), F.lit(max_items))
    panes = views.groupBy(pane.alias("pane_us")).agg(sketch.alias("sk"))
    ends = F.sequence(F.col("pane_us") + slide_us, F.col("pane_us") + size_us, F.lit(slide_us))
    combined = (panes.select(F.explode(ends).alias("end_us"), "sk").groupBy("end_us")
                .agg(F.call_function("approx_top_k_combine", F.col("sk"), F.lit(max_items)).alias("sk")))
    top = combined.select(F.timestamp_micros("end_us").alias("window_end"),
                          F.explode(F.call_function("approx_top_k_estimate", F.col("sk"), F.lit(candidates)))
                          .alias("e"))
    est = top.select("window_end", F.col("e.item").cast("bigint").alias("item_id"),
                     F.col("e.count").cast("bigint").alias("cnt"))
    return (top_n(est, "window_end", "item_id", n)
            .select("window_end", "rank", "item_id", F.col("cnt").alias("est_cnt")))


def item_conversion_daily(rows: DataFrame) -> DataFrame:
    """Per UTC day and item: views, carts, favourites, buys and buys per view.

    Only the exact behaviour values count; a row per day and item with any of them.
    ``buy_per_view`` is null for an item bought without being viewed that day.
    """
    b = F.col("behavior")
    counted = (rows.where(b.isin(PAGE_VIEW, "cart", "fav", BUY))
               .groupBy(utc_date(F.col("ts")).alias("day"), "item_id")
               .agg(F.count_if(b == PAGE_VIEW).alias("views"), F.count_if(b == "cart").alias("carts"),
                    F.count_if(b == "fav").alias("favs"), F.count_if(b == BUY).alias("buys")))
    return counted.withColumn("buy_per_view", F.when(F.col("views") > 0, F.col("buys") / F.col("views")))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Distinct raw lines that occur two or more times, with how often."""
    return (lines.groupBy("line").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


# Runners over a tables folder -------------------------------------------------------

def run_behavior_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed behaviour rows of all valid lines; the invalid ones go to a quarantine."""
    quarantine_behavior_lines(spark, tables_dir)
    return behaviors(spark, tables_dir)


def run_behavior_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid behaviour lines, written to a quarantine folder and read back."""
    folder, _ = quarantine_behavior_lines(spark, tables_dir)
    return spark.read.parquet(folder)


def run_hot_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    quarantine_behavior_lines(spark, tables_dir)
    return hot_items(behaviors(spark, tables_dir))


def run_hot_items_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_items_report(behaviors(spark, tables_dir))


def run_item_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_counts(behaviors(spark, tables_dir), "item_id")


def run_hot_items_bought(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_items(behaviors(spark, tables_dir), behavior=BUY)


def run_hot_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_keys(behaviors(spark, tables_dir), "category_id", 3)


def run_hot_items_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_items_per_category(behaviors(spark, tables_dir))


def run_behavior_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_counts(behaviors(spark, tables_dir), "behavior", behavior=None)


def run_hot_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_keys(behaviors(spark, tables_dir), "user_id", 3)


def run_hot_items_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_items_daily(behaviors(spark, tables_dir))


def run_hot_items_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_items_approx(behaviors(spark, tables_dir))


def run_item_conversion_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_conversion_daily(behaviors(spark, tables_dir))


def run_window_distinct_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_distinct_users(behaviors(spark, tables_dir))


def run_behavior_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_lines(read_table(spark, tables_dir, "behavior_lines"))

