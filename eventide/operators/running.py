"""Running values over one order of all rows, spread over tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timefmt import floor_to

MERGES = {
    "max": (F.max, F.greatest),
    "sum": (F.sum, lambda near, far: F.coalesce(near, F.lit(0)) + F.coalesce(far, F.lit(0))),
}


def over_earlier(rows: DataFrame, order: str, value: str, merge: str, blocks: Sequence[int]) -> DataFrame:
    """``rows`` with ``earlier``: the ``merge`` (max or sum) of ``value`` over all rows with a smaller ``order``.

    One window over all rows would be a single task. So ``order``, a whole number, is cut into blocks
    of length ``blocks[0]``, and what lies before a block comes from one summary row per block. These
    summaries are treated alike with the next length; those of the last one go through one task.
    """
    total, both = MERGES[merge]
    if not blocks:
        before = Window.orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
        return rows.withColumn("earlier", total(value).over(before))
    cut = rows.withColumn("_block", floor_to(F.col(order), blocks[0]))
    before = Window.partitionBy("_block").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    sums = cut.groupBy(F.col("_block").alias("at")).agg(total(value).alias("sum"))
    far = over_earlier(sums, "at", "sum", merge, blocks[1:]).select(F.col("at").alias("_block"), F.col("earlier").alias("_far"))
    return (cut.withColumn("_near", total(value).over(before)).join(far, "_block")
            .select(*rows.columns, both(F.col("_near"), F.col("_far")).alias("earlier")))
