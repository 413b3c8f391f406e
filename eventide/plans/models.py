"""Models trained on the two streams with Spark ML.

* :func:`item_recommendations` — implicit-feedback ALS on (customer, item) interaction
  strengths: each view counts 1, each purchase ``purchase_weight``.  Factors are trained
  distributed; recommendations skip items the customer already bought.
* :func:`purchase_propensity_model` — logistic regression scoring how likely a view is followed
  by a purchase of the same item by the same customer within an hour.  It learns from the table of
  :mod:`eventide.plans.training`, whose counts end before each view; the last ``holdout`` share of
  the time span is held out.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import MICROS_PER_SECOND
from eventide.operators.indexing import dense_index
from eventide.plans.inputs import Inputs
from eventide.plans.training import COUNTS, OUTCOME_SECONDS, views_with_outcome
from eventide.session import work_root

#: So many item factors, the longest, go to every task that looks for recommendations.
LONGEST = 8192


def interactions(purchases: DataFrame, views: DataFrame, purchase_weight: float = 5.0) -> DataFrame:
    """(customerid, itemid, strength, bought) per pair with at least one view or purchase."""
    keys = ["customerid", "itemid"]
    p = purchases.select(*keys, F.lit(purchase_weight).alias("w"), F.lit(1).alias("b"))
    v = views.select(*keys, F.lit(1.0).alias("w"), F.lit(0).alias("b"))
    both = p.unionByName(v).filter(F.col("customerid").isNotNull() & F.col("itemid").isNotNull())
    return both.groupBy(*keys).agg(F.sum("w").alias("strength"), (F.max("b") == 1).alias("bought"))


def fit_recommender(pairs: DataFrame, rank: int = 16, max_iter: int = 10, reg: float = 0.05,
                    alpha: float = 2.0, seed: int = 7):
    """Index ids densely and fit implicit ALS; returns (model, user index, item index)."""
    users = dense_index(pairs, "customerid", "user")
    items = dense_index(pairs, "itemid", "item")
    data = pairs.join(users, "customerid").join(items, "itemid")
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, alpha=alpha, implicitPrefs=True, userCol="user",
              itemCol="item", ratingCol="strength", coldStartStrategy="drop", seed=seed, checkpointInterval=5)
    return als.fit(data), users, items


def best_of_longest(model, wanted: DataFrame, longest: int = LONGEST) -> DataFrame:
    """Each user's ``wanted`` best items, for users whose best items are sure to have the longest factors.

    A score is at most the product of both factors' lengths.  So once a user's last wanted score among
    the ``longest`` items reaches that bound for the next shorter factor, no other item can beat it.
    Returns (user, wanted, items, scores), best first; items and scores are null for all other users.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    top = model.itemFactors.withColumn("length", length).orderBy(F.desc("length"), "id").limit(longest + 1).collect()
    next_length = top[longest].length * (1 + 1e-5) if len(top) > longest else None  # a little more, for rounding
    ids = np.array([r.id for r in top[:longest]], "int32")
    factors = np.array([r.features for r in top[:longest]], "float32")

    def search(frames):
        for frame in frames:
            frame = frame.sort_values("wanted", ignore_index=True)  # users of a piece want similar numbers
            items, scores = [], []
            for start in range(0, len(frame), 512):
                piece = frame.iloc[start:start + 512]
                users = np.stack(piece["features"]).astype("float32")
                found = users @ factors.T
                k = min(int(piece["wanted"].max()), len(ids))
                best = np.argpartition(-found, k - 1, axis=1)[:, :k]
                best = np.take_along_axis(best, np.argsort(-np.take_along_axis(found, best, 1), 1), 1)
                for row, places, n, own in zip(found, best, piece["wanted"], np.linalg.norm(users, axis=1)):
                    sure = next_length is None or n <= len(ids) and row[places[n - 1]] >= own * next_length
                    items.append(ids[places[:n]] if sure else None)
                    scores.append(row[places[:n]] if sure else None)
            yield frame[["user", "wanted"]].assign(items=items, scores=scores)

    rows = wanted.join(model.userFactors.withColumnRenamed("id", "user"), "user").select("user", "wanted", "features")
    return rows.mapInPandas(search, "user int, wanted int, items array<int>, scores array<float>")


def recommend(model, users: DataFrame, items: DataFrame, pairs: DataFrame, top: int = 10, longest: int = LONGEST) -> DataFrame:
    """Top ``top`` items per customer not already bought: (customerid, rank, itemid, score)."""
    # whoever bought n items needs top + n candidates
    wanted = users.join(pairs.filter("bought").groupBy("customerid").count(), "customerid", "left").select(
        "user", (F.coalesce("count", F.lit(0)) + top).cast("int").alias("wanted"))
    found = best_of_longest(model, wanted, longest).checkpoint(eager=True)
    parts = [found.select("user", F.explode(F.arrays_zip("items", "scores")).alias("r")).select(
        "user", F.col("r.items").alias("item"), F.col("r.scores").alias("score"))]
    # the few others are compared with every item, in groups that want similar numbers
    rest = found.filter("items IS NULL")
    most, low, limit = rest.agg(F.max("wanted")).first()[0] or 0, 0, 2 * top
    while low < most:
        group = rest.filter((F.col("wanted") > low) & (F.col("wanted") <= limit)).select("user")
        parts.append(model.recommendForUserSubset(group, limit).select("user", F.explode("recommendations").alias("r")).select(
            "user", "r.item", F.col("r.rating").alias("score")))
        low, limit = limit, 2 * limit
    recs = reduce(DataFrame.unionByName, parts).join(users, "user").join(items, "item")
    bought = pairs.filter("bought").select("customerid", "itemid")
    fresh = recs.join(bought, ["customerid", "itemid"], "left_anti")
    w = Window.partitionBy("customerid").orderBy(F.col("score").desc(), F.col("itemid").asc())
    ranked = fresh.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)
    return ranked.select("customerid", "rank", "itemid", F.col("score").cast("double").alias("score"))


def item_recommendations(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Up to ``top`` recommended items per customer from views and purchases (implicit ALS)."""
    work_root(spark)
    inputs = Inputs(spark, tables_dir)
    pairs = interactions(inputs.purchases(), inputs.views()).checkpoint(eager=True)
    model, users, items = fit_recommender(pairs)
    return recommend(model, users, items, pairs, top)


# ---- purchase propensity --------------------------------------------------------------------

FEATURES = [f"log_{name}" for name in COUNTS] + ["customer_conversion", "item_conversion"]


def propensity_features(views: DataFrame) -> DataFrame:
    """Add the feature columns, all made from the counts of the day before each view."""
    return views.withColumns({f"log_{name}": F.log1p(name) for name in COUNTS} | {
        f"{key}_conversion": F.col(f"{key}_purchases") / (F.col(f"{key}_views") + 1.0) for key in ("customer", "item")})


def purchase_propensity_model(spark: SparkSession, tables_dir: str, holdout: float = 0.2) -> DataFrame:
    """Every view with its purchase-propensity score, its label (null while its hour is not over) and whether it was held out.

    The model learns from views whose outcome was known when the held-out time began.
    """
    work_root(spark)
    inputs = Inputs(spark, tables_dir)
    data = propensity_features(views_with_outcome(inputs.purchases(), inputs.views())).withColumns(
        {"label": F.col("bought").cast("double"), "micros": F.unix_micros("view_time")}).checkpoint(eager=True)
    lo, hi = data.agg(F.min("micros"), F.max("micros")).first()
    cutoff = lo + int((hi - lo) * (1.0 - holdout))
    train = data.where(F.col("label").isNotNull() & (F.col("micros") + OUTCOME_SECONDS * MICROS_PER_SECOND < cutoff))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    return pipeline.fit(train).transform(data).select(
        "partition", "sequenceNumber", "customerid", "itemid", F.col("view_time").alias("enqueuedTime"), "label",
        (F.col("micros") >= cutoff).alias("heldout"), F.element_at(_to_array("probability"), 2).alias("score"))


def _to_array(col: str):
    from pyspark.ml.functions import vector_to_array
    return vector_to_array(F.col(col))
