"""Training data for purchase prediction: what was known at each view, and what came of it.

Every count of a view looks at the day before it only, so neither later activity nor the purchase
that decides the outcome can reach a model through its inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.payload import DECODED_PURCHASES_SQL, DECODED_VIEWS_SQL
from eventide.functions.time import MICROS_PER_SECOND
from eventide.operators.intervals import lookback
from eventide.operators.ordering import counts_before, in_blocks
from eventide.plans.inputs import Inputs

OUTCOME_SECONDS = 3600
HISTORY_SECONDS = 86_400
COUNTS = ("customer_views", "customer_purchases", "item_views", "item_purchases", "pair_views")


def activity_before(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Add the views and purchases of ``key`` in the day before each message, from messages in blocks."""
    measures = {f"{name}_views": F.col("viewed"), f"{name}_purchases": 1 - F.col("viewed")}
    return counts_before(rows.withColumns(measures), None, [key, "block"], "micros", HISTORY_SECONDS, list(measures))


def views_with_outcome(purchases: DataFrame, views: DataFrame) -> DataFrame:
    """One row per view with ``bought`` and the counts of the day before it, from decoded messages.

    A message landed twice counts once.  ``bought`` is null while the hour after the view is not over.
    """
    message, pair = ["partition", "sequenceNumber"], ["customerid", "itemid"]
    last = purchases.agg(F.max("enqueuedTime").alias("last"))
    views, purchases = (m.select(*message, *pair, F.col("enqueuedTime").alias("view_time"), F.lit(viewed).alias("viewed"))
                        for m, viewed in ((views, 1), (purchases, 0)))
    rows = views.unionAll(purchases).where("customerid IS NOT NULL AND itemid IS NOT NULL")
    # All messages are shuffled twice, by item and by customer.  The copies of a message have the same item and time.
    copies = Window.partitionBy("itemid", "block", "micros", "viewed", *message).orderBy("customerid")
    rows = in_blocks(rows, ["itemid"], "view_time", HISTORY_SECONDS).withColumn("copy", F.row_number().over(copies)).where("copy = 1")
    rows = activity_before(rows, "itemid", "item").where("own").drop("own", "block", "micros", "copy")
    rows = in_blocks(rows, ["customerid"], "view_time", HISTORY_SECONDS, OUTCOME_SECONDS)
    rows = activity_before(rows, "customerid", "customer")
    pair_block = [*pair, "block"]
    rows = counts_before(rows.withColumn("pair_views", F.col("viewed")), None, pair_block, "micros", HISTORY_SECONDS, ["pair_views"])
    rows = lookback(rows.withColumn("purchase_time", F.when(F.col("viewed") == 0, F.col("view_time"))), None, pair_block,
                    "micros", "purchase_time", OUTCOME_SECONDS, {"later": "count"}, forward=True).where("own AND viewed = 1")
    over = F.unix_micros("view_time") + OUTCOME_SECONDS * MICROS_PER_SECOND <= F.unix_micros("last")
    bought = F.when(F.col("later") > 0, True).when(over, False)
    return rows.crossJoin(F.broadcast(last)).select(*message, *pair, "view_time", bought.alias("bought"), *COUNTS)  # one row


def view_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per view: whether its customer bought the item within the hour, and the activity counts of the day before."""
    inputs = Inputs(spark, tables_dir)
    return views_with_outcome(inputs.purchases(), inputs.views())


VIEW_TRAINING_TABLE_SQL = f"""
WITH p AS (SELECT DISTINCT partition, sequenceNumber, customerid, itemid, enqueuedTime AS t FROM ({DECODED_PURCHASES_SQL})
           WHERE customerid IS NOT NULL AND itemid IS NOT NULL),
v AS (SELECT DISTINCT partition, sequenceNumber, customerid, itemid, enqueuedTime AS t FROM ({DECODED_VIEWS_SQL})
      WHERE customerid IS NOT NULL AND itemid IS NOT NULL),
e AS (SELECT customerid, itemid, t, 1 AS viewed FROM v UNION ALL SELECT customerid, itemid, t, 0 FROM p),
c AS (SELECT v.partition, v.sequenceNumber, count(*) FILTER (e.viewed = 1) AS views, count(*) FILTER (e.viewed = 0) AS purchases,
             count(*) FILTER (e.viewed = 1 AND e.itemid = v.itemid) AS pair_views
      FROM v JOIN e ON e.customerid = v.customerid AND e.t >= v.t - INTERVAL 24 HOUR AND e.t < v.t GROUP BY ALL),
i AS (SELECT v.partition, v.sequenceNumber, count(*) FILTER (e.viewed = 1) AS views, count(*) FILTER (e.viewed = 0) AS purchases
      FROM v JOIN e ON e.itemid = v.itemid AND e.t >= v.t - INTERVAL 24 HOUR AND e.t < v.t GROUP BY ALL),
b AS (SELECT DISTINCT v.partition, v.sequenceNumber, true AS bought
      FROM v JOIN p ON p.customerid = v.customerid AND p.itemid = v.itemid AND p.t >= v.t AND p.t <= v.t + INTERVAL 1 HOUR)
SELECT partition, sequenceNumber, customerid, itemid, t AS view_time,
       CASE WHEN b.bought THEN true WHEN t + INTERVAL 1 HOUR <= (SELECT max(enqueuedTime) FROM purchase_messages) THEN false END AS bought,
       coalesce(c.views, 0) AS customer_views, coalesce(c.purchases, 0) AS customer_purchases, coalesce(i.views, 0) AS item_views,
       coalesce(i.purchases, 0) AS item_purchases, coalesce(c.pair_views, 0) AS pair_views
FROM v LEFT JOIN c USING (partition, sequenceNumber) LEFT JOIN i USING (partition, sequenceNumber) LEFT JOIN b USING (partition, sequenceNumber)
"""
