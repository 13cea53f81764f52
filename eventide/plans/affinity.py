"""Which items go together: items viewed by the same users on the same day.

Two items are together once per *basket*, the different items that a user viewed on one UTC day.
For each item only its best partners are wanted, so most pairs need not be counted:

* A pair is together at most as often as its rarer item is in baskets. Each item is first counted
  with the most common items alone. Its n-th best count there is a floor: a partner in fewer
  baskets cannot be among the n best. A pair is counted only if it can matter to one of its items.
* A basket's pairs grow with the square of its size. The few largest baskets are never paired.
  Each item has a bit for each of them, and what they add to a pair is the number of common bits.
  Items with equal bits are alike in this, so only sets of bits are compared, at most 1,024.
* Other large baskets are split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.timefmt import utc_date
from eventide.plans.common import behaviors
from eventide.session import checkpoint_root

COMMON_ITEMS = 200  # counted with every item first
LARGE_BASKET = 1000  # items; larger baskets are split, but for the largest ones
LARGEST_BASKETS = 10


def items_viewed_together(rows: DataFrame, n: int = 3) -> DataFrame:
    """For each item, the ``n`` items most often viewed by the same users on the same day.

    Returns ``item_id, rank, other_item_id, together``; ranks order by ``together`` descending,
    then by ``other_item_id``. An item without partners gives no row.
    """
    checkpoint_root(rows.sparkSession)
    views = rows.where(F.col("behavior") == "pv").select(F.struct("user_id", utc_date(F.col("ts")).alias("day")).alias("basket"), "item_id").distinct().checkpoint()
    sizes = views.groupBy("basket").agg(F.count("*").alias("size"))
    largest = [r.basket for r in sizes.where(F.col("size") > LARGE_BASKET).orderBy(F.desc("size"), "basket").limit(LARGEST_BASKETS).collect()]
    bit = F.lit(0)
    for number, basket in enumerate(largest):
        same = (F.col("basket.user_id") == basket.user_id) & (F.col("basket.day") == F.lit(basket.day))
        bit = F.when(same, 1 << number).otherwise(bit)
    seen = views.withColumn("bit", bit)
    items = seen.groupBy("item_id").agg(F.count("*").alias("baskets"), F.bit_or("bit").alias("bits")).checkpoint()
    seen = (seen.where("bit = 0").select("basket", "item_id").join(items, "item_id").join(sizes, "basket")
            .where("size > 1").checkpoint())

    common = items.orderBy(F.desc("baskets"), "item_id").limit(COMMON_ITEMS).select("item_id")
    marked = seen.join(F.broadcast(common.withColumn("common", F.lit(True))), "item_id", "left")
    with_common = _pairs(marked, marked.where("common"), F.col("item_id") != F.col("other_item_id"))
    best = Window.partitionBy("item_id").orderBy(F.desc("together"))
    floors = (with_common.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == n)
              .select("item_id", F.col("together").alias("floor")))
    others = marked.where("common IS NULL").join(floors, "item_id", "left").na.fill(0, ["floor"])
    may_matter = (F.col("item_id") < F.col("other_item_id")) & (
        (F.col("other_baskets") >= F.col("floor")) | (F.col("baskets") >= F.col("other_floor")))
    rare = _pairs(others, others, may_matter)

    both = ["item_id", "other_item_id", "together"]
    turned = [F.col("other_item_id").alias("item_id"), F.col("item_id").alias("other_item_id"), "together"]
    # A pair with one common item was counted from the other one only; a pair of two common ones from both.
    half = with_common.join(F.broadcast(common), "item_id", "left_anti")
    found = with_common.select(*both).unionByName(half.select(*turned)).unionByName(rare.select(*both)).unionByName(rare.select(*turned))
    if largest:
        found = _with_largest(found, items, n)
    first = Window.partitionBy("item_id").orderBy(F.desc("together"), "other_item_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= n).select("item_id", "rank", "other_item_id", "together")


def _pairs(left: DataFrame, right: DataFrame, where) -> DataFrame:
    """How often items of ``left`` and of ``right`` share a basket, for pairs that meet a condition.

    The left items of a large basket are dealt into parts; the right ones go to every part.
    """
    parts = F.ceil(F.col("size") / LARGE_BASKET).cast("int")
    left = left.withColumn("part", F.pmod(F.xxhash64("item_id"), parts).cast("int")).drop("size")
    right = right.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("size")
    right = right.select("basket", "part", *[F.col(c).alias(f"other_{c}") for c in right.columns if c not in ("basket", "part")])
    return left.join(right, ["basket", "part"]).where(where).groupBy("item_id", "other_item_id").agg(F.count("*").alias("together"))


def _with_largest(found: DataFrame, items: DataFrame, n: int) -> DataFrame:
    """``found`` with what the largest baskets add, and with the best pairs of these baskets alone."""
    bits = items.select("item_id", "bits")
    other = bits.select(F.col("item_id").alias("other_item_id"), F.col("bits").alias("other_bits"))
    shared = F.bit_count(F.col("bits").bitwiseAND(F.col("other_bits"))).cast("long")
    total = found.join(bits, "item_id").join(other, "other_item_id").select(
        "item_id", "other_item_id", (F.col("together") + shared).alias("together"))
    # Of items with equal bits the smallest ids come first; one more than wanted, as an item is not its own partner.
    smallest = Window.partitionBy("other_bits").orderBy("other_item_id")
    heads = other.where("other_bits > 0").withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= n + 1)
    sets = bits.where("bits > 0").select("bits").distinct()
    by_bits = Window.partitionBy("bits").orderBy(F.desc("together"), "other_item_id")
    candidates = (sets.join(F.broadcast(heads), F.col("bits").bitwiseAND(F.col("other_bits")) > 0)
                  .select("bits", "other_item_id", shared.alias("together"))
                  .withColumn("place", F.row_number().over(by_bits)).where(F.col("place") <= n + 1).drop("place"))
    alone = bits.join(F.broadcast(candidates), "bits").where("item_id <> other_item_id").select("item_id", "other_item_id", "together")
    return total.unionByName(alone).groupBy("item_id", "other_item_id").agg(F.max("together").alias("together"))


def run_items_viewed_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item, the three items most often viewed by the same users on the same day."""
    return items_viewed_together(behaviors(spark, tables_dir))
