"""Connected components of a table of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import written


def _starred(links: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of each node to its smallest neighbour (or itself).

    With ``larger`` a node's larger neighbours are re-tied, otherwise its smaller ones and
    itself; doing both in turn ends in one star per component.
    """
    if larger:
        sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    tied = sides.join(least, "a")
    if larger:
        tied = tied.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    return tied.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node that ``links`` (``a``, ``b``) ties.

    Each pass is written to the shared folder, which keeps plans short and survives a lost
    executor. The number of passes grows with the logarithm of the longest chain of links.
    """
    links, before = written(links.where("a <> b").distinct(), "links"), None
    while True:
        links = written(_starred(_starred(links, True), False), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
