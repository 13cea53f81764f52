"""Items that a user may want to buy, from what all users viewed, put in carts, marked and bought.

The behaviour is implicit feedback: how much a user did with an item tells how sure it is that they
care for it. Alternating least squares factorises the table of users and items into vectors, spread
over the cluster, and each user gets the items whose vectors fit theirs best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.plans.common import behaviors
from eventide.session import checkpoint_root

WEIGHTS = {"pv": 1.0, "fav": 2.0, "cart": 3.0, "buy": 5.0}

# Users are scored against so many items, those with the longest vectors, before all items are tried.
HEADS = (512, 4096, 32768)


def interest(rows: DataFrame) -> DataFrame:
    """``user_id, item_id, weight, bought`` of every pair with a known behaviour.

    Behaviours add up by weight; the logarithm keeps a script that opens one page a million times in bounds.
    """
    weight = F.coalesce(*[F.when(F.col("behavior") == b, F.lit(w)) for b, w in WEIGHTS.items()])
    return (rows.where(F.col("behavior").isin(*WEIGHTS)).groupBy("user_id", "item_id")
            .agg(F.log1p(F.sum(weight)).cast("float").alias("weight"), F.max(F.col("behavior") == "buy").alias("bought")))


def numbered(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Each value of ``key`` once, with a number from 0 without large gaps, as the factorisation takes 32-bit ids.

    A value's number follows from its place in its part of the table and the sizes of the parts before.
    """
    place = F.monotonically_increasing_id()
    placed = rows.select(key).distinct().select(key, F.shiftright(place, 33).alias("part"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("place")).checkpoint()
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    parts = placed.groupBy("part").agg(F.count("*").alias("size")).select("part", before.alias("before"))
    return placed.join(F.broadcast(parts), "part").select(key, (F.col("place") + F.col("before")).cast("int").alias(name))


def best_of_longest(model: ALSModel, users: DataFrame) -> DataFrame:
    """``user, item, score`` of the best items of each row of ``users`` (``user, features, wanted``: how many).

    No score exceeds the product of both vectors' lengths. So a user is done as soon as the items tried so far,
    longest vectors first, hold enough that the next one cannot beat. Users for whom the last of ``HEADS``
    is not enough get a single row instead, with item -1.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    longest = (model.itemFactors.select("id", "features", length.alias("length")).orderBy(F.desc("length"), "id")
               .limit(HEADS[-1] + 1).toPandas())
    heads, head = HEADS, users.sparkSession.sparkContext.broadcast(
        (longest["id"].to_numpy(), np.array(longest["features"].tolist(), float), longest["length"].to_numpy()))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, vectors, lengths = head.value
        for batch in batches:
            found = []
            slices = [(n, same[at:at + 256]) for n, same in batch.groupby("wanted") for at in range(0, len(same), 256)]
            for n, some in slices:
                left, own = some["user"].to_numpy(), np.array(some["features"].tolist(), float)
                for tried in heads:
                    last = tried >= len(ids)
                    if not len(left) or n > tried and not last:
                        continue
                    scores = own @ vectors[:tried].T
                    best = np.argpartition(-scores, min(n, scores.shape[1]) - 1, axis=1)[:, :n]
                    lowest = np.take_along_axis(scores, best, axis=1).min(axis=1)
                    done = last | (lowest >= np.linalg.norm(own, axis=1) * lengths[min(tried, len(ids) - 1)])
                    # Added up in single precision, as the model does, so that scores do not depend on the way taken.
                    best, score = best[done], np.zeros(best[done].shape, np.float32)
                    for k in range(own.shape[1]):
                        score += (own[done, k, None] * vectors[best, k]).astype(np.float32)
                    found.append((np.repeat(left[done], best.shape[1]), ids[best].ravel(), score.ravel()))
                    left, own = left[~done], own[~done]
                found.append((left, np.full(len(left), -1), np.zeros(len(left), np.float32)))
            if found:
                yield pd.DataFrame(dict(zip(("user", "item", "score"), map(np.concatenate, zip(*found)))))

    return users.select("user", "features", "wanted").mapInPandas(search, "user int, item int, score float")


def best_new_items(model: ALSModel, bought: DataFrame, n: int) -> DataFrame:
    """``user, item, score, rank``: the ``n`` best items of each user of the model, without those in ``bought``.

    Of the n + b best items at least n are left for a user who bought b. Users are scored with others that
    bought about as many, so that one who bought very much makes no long lists for the rest.
    """
    level = F.ceil(F.log2(F.coalesce("count", F.lit(0)) + 1))
    users = (model.userFactors.withColumnRenamed("id", "user").join(bought.groupBy("user").count(), "user", "left")
             .select("user", "features", (F.pow(F.lit(2), level) + n - 1).cast("int").alias("wanted")))
    tried = best_of_longest(model, users).checkpoint()
    found = tried.where("item >= 0")
    rest = users.join(tried.where("item < 0"), "user", "left_semi").select("user", "wanted").checkpoint()
    for (wanted,) in rest.select("wanted").distinct().orderBy("wanted").collect():
        best = model.recommendForUserSubset(rest.where(F.col("wanted") == wanted), wanted)
        found = found.unionByName(best.select("user", F.inline("recommendations")).toDF("user", "item", "score"))
    first = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    return (found.join(bought, ["user", "item"], "left_anti").withColumn("rank", F.row_number().over(first))
            .where(F.col("rank") <= n))


def item_recommendations(rows: DataFrame, n: int = 10, rank: int = 16, passes: int = 8, regularisation: float = 1.0,
                         confidence: float = 10.0, seed: int = 17) -> DataFrame:
    """Up to ``n`` items for each user, best first, none of which they have bought: ``user_id, rank, item_id, score``.

    Users without a known behaviour get none. Fewer than ``n`` items are given only where no more are left.
    """
    checkpoint_root(rows.sparkSession)
    pairs = interest(rows).checkpoint()
    if pairs.isEmpty():
        return rows.sparkSession.createDataFrame([], "user_id long, rank int, item_id long, score float")
    users, items = numbered(pairs, "user_id", "user"), numbered(pairs, "item_id", "item")
    known = pairs.join(users, "user_id").join(items, "item_id").select("user", "item", "weight", "bought").checkpoint()
    model = ALS(userCol="user", itemCol="item", ratingCol="weight", implicitPrefs=True, rank=rank, maxIter=passes,
                regParam=regularisation, alpha=confidence, seed=seed).fit(known)
    ranked = best_new_items(model, known.where("bought").select("user", "item").checkpoint(), n)
    return ranked.join(users, "user").join(items, "item").select("user_id", "rank", "item_id", "score")


def run_item_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten items for every user."""
    return item_recommendations(behaviors(spark, tables_dir))
