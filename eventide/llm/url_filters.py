"""Captured web pages judged by the block list as it stood when each was fetched.

A list changes over time: an entry is added, taken off, added again. Its dated changes become
validity intervals, and each capture is matched with the intervals in force at its fetch time
(an as-of join). An entry names a host, with its subdomains, or a host and the beginning of a
path; the most specific entry in force decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.llm.tables import only_known

LONGEST_HOST = 253  # characters of a host name


def intervals(entries: DataFrame) -> DataFrame:
    """``entries`` (``pattern``, ``action``, ``listed_at``) as ``pattern``, ``action``, ``valid_from``, ``valid_to``.

    A change holds until the pattern's next one, the last one without end (null). Of several
    changes of a pattern at one time, the one whose action sorts last counts. Rows without a
    pattern, an action or a time are no changes. A pattern's final slash is left out: ``host/ads/``
    covers what ``host/ads`` does.
    """
    changes = (entries.where("pattern IS NOT NULL AND action IS NOT NULL AND listed_at IS NOT NULL")
               .withColumn("pattern", F.regexp_replace(F.lower("pattern"), "/$", "")).where("pattern <> ''")
               .groupBy("pattern", F.col("listed_at").alias("valid_from"))
               .agg(F.max("action").alias("action")))
    later = F.lead("valid_from").over(Window.partitionBy("pattern").orderBy("valid_from"))
    return changes.withColumn("valid_to", later)


def host_of(url: Column) -> Column:
    """The URL's host in lower case, without user, port or a final dot."""
    authority = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)
    return F.lower(F.regexp_replace(F.regexp_replace(authority, r"^.*@", ""), r"\.?(:[0-9]*)?$", ""))


def parent_hosts(host: Column) -> Column:
    """The host and all hosts above it; none for a text that is too long for a host name."""
    labels = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return F.when(F.length(host) <= LONGEST_HOST, parents)


def listed_patterns(visits: DataFrame, listed: DataFrame) -> DataFrame:
    """``visits`` (with ``url``) once for each pattern that covers the URL and may be in the list.

    URLs meet the listed hosts first. Of a path only as many leading parts are built as entries
    of that host have, so a very long one costs no more than its length.
    """
    parts = F.size(F.split("pattern", "/")) - 1
    hosts = listed.groupBy(F.substring_index("pattern", "/", 1).alias("host")).agg(F.collect_set(parts).alias("depths"))
    under = visits.withColumn("host", F.explode(parent_hosts(host_of(F.col("url")))))
    path = F.lower(F.regexp_extract("url", r"^[^:]*://[^/?#]*/([^?#]*)", 1))
    met = only_known(under, hosts, "host").join(hosts, "host").withColumn("parts", F.split(path, "/"))
    fitting = F.filter("depths", lambda d: d <= F.size("parts"))
    pattern = F.explode(F.transform(fitting, lambda d: F.array_join(F.concat(F.array("host"), F.slice("parts", 1, d)), "/")))
    return met.select(*visits.columns, pattern.alias("pattern"))


def judge_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url",
                   time_col: str = "fetched_at") -> DataFrame:
    """One row per capture with the entry that decided and its action; ``allow`` where none is in force.

    ``blocked`` is true for the action ``block``. The longest matching pattern decides.
    Captures without a URL, host or fetch time match nothing, nor do those whose host is longer than a name can be. Captures are reduced to their
    different URLs and times first, so a page fetched very often is matched once.
    """
    own = captures.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"),
                          F.col(time_col).alias("fetched_at"))
    different = own.select("url", "fetched_at").where("url IS NOT NULL AND fetched_at IS NOT NULL").distinct()
    listed = intervals(entries)
    in_force = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    decided = (listed_patterns(different, listed).join(listed, "pattern").where(in_force)
               .groupBy("url", "fetched_at")
               .agg(F.max(F.struct(F.length("pattern").alias("size"), "pattern", "action", "valid_from")).alias("entry")))
    return own.join(decided, ["url", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", F.col("entry.pattern").alias("pattern"), F.col("entry.valid_from").alias("listed_at"),
        F.coalesce("entry.action", F.lit("allow")).alias("action"),
        (F.coalesce("entry.action", F.lit("allow")) == "block").alias("blocked"))
