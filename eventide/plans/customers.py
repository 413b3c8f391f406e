"""Customer- and transaction-level views of the purchase and view streams.

Per-key reductions use aggregate functions that combine map-side (``min_by``, ``max_by``,
counts and sums), so a customer or transaction with many messages never gathers them in one
task.  Ordered look-backs per customer go through clock blocks
(:func:`eventide.operators.ordering.previous_in_order`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.payload import DECODED_PURCHASES_SQL, DECODED_VIEWS_SQL
from eventide.functions.time import seconds_between
from eventide.operators.ordering import previous_in_order
from eventide.plans.inputs import Inputs


def first_copies(purchases: DataFrame) -> DataFrame:
    """One row per non-null transactionid: the fields of its first copy (least enqueue time,
    then partition, then sequence number), ``first_time`` and the number of ``copies``."""
    order = F.struct("enqueuedTime", "partition", "sequenceNumber")
    fields = F.struct("customerid", "itemid", "state", "totalsaleamount", "enqueuedTime")
    agg = purchases.filter(F.col("transactionid").isNotNull()).groupBy("transactionid").agg(
        F.min_by(fields, order).alias("_first"), F.count(F.lit(1)).alias("copies"))
    return agg.select(
        "transactionid", "_first.customerid", "_first.itemid", "_first.state", "_first.totalsaleamount",
        F.col("_first.enqueuedTime").alias("first_time"), "copies")


def dedupe_purchase_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchase stream reduced to one row per transaction."""
    return first_copies(Inputs(spark, tables_dir).purchases())


def last_purchase_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest purchase time and number of purchase messages per customer (null one group)."""
    return Inputs(spark, tables_dir).purchases().groupBy("customerid").agg(
        F.max("enqueuedTime").alias("last_transaction"), F.count(F.lit(1)).alias("purchases"))


def first_purchase_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's first purchase (least time, then smaller transactionid)."""
    p = Inputs(spark, tables_dir).purchases().filter(
        F.col("customerid").isNotNull() & F.col("transactionid").isNotNull())
    first = F.min_by(F.struct("enqueuedTime", "transactionid", "itemid", "state", "totalsaleamount"),
                     F.struct("enqueuedTime", "transactionid"))
    return p.groupBy("customerid").agg(first.alias("_f")).select(
        "customerid", F.col("_f.enqueuedTime").alias("first_time"), "_f.transactionid", "_f.itemid",
        "_f.state", "_f.totalsaleamount")


def purchase_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction with its customer's previous transaction and the gap in seconds."""
    t = first_copies(Inputs(spark, tables_dir).purchases()).filter(F.col("customerid").isNotNull())
    t = t.select("customerid", "transactionid", "first_time")
    with_prev = previous_in_order(t, "customerid", "first_time", "transactionid", ["transactionid", "first_time"])
    return with_prev.select(
        "customerid", "transactionid", "first_time",
        F.col("prev_transactionid"), F.col("prev_first_time").alias("prev_time"),
        seconds_between("first_time", "prev_first_time").alias("gap_seconds"))


def customer_rfm(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Recency (days), frequency and monetary value per buyer as of ``as_of``.

    Without ``as_of`` the time of the latest transaction in the data is used.  The cut-off is
    a one-row table joined by broadcast, so it is computed once and never collected.
    """
    t = first_copies(Inputs(spark, tables_dir).purchases()).filter(F.col("customerid").isNotNull())
    if as_of is None:
        cutoff = t.agg(F.max("first_time").alias("_as_of"))
    else:
        cutoff = spark.range(1).select(F.lit(as_of).cast("timestamp").alias("_as_of"))
    t = t.join(F.broadcast(cutoff), F.col("first_time") <= F.col("_as_of"), "inner")
    return t.groupBy("customerid", "_as_of").agg(
        F.max("first_time").alias("_latest"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("totalsaleamount").alias("monetary")).select(
        "customerid", (seconds_between("_as_of", "_latest") / F.lit(86_400.0)).alias("recency_days"),
        "frequency", "monetary")


def customer_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per customer over both streams: views, purchases, spend, items, first and last seen."""
    inputs = Inputs(spark, tables_dir)
    p = inputs.purchases().select("customerid", "enqueuedTime", F.lit(0).alias("v"), F.lit(1).alias("b"),
                                  "totalsaleamount", F.lit(None).cast("bigint").alias("view_item"))
    v = inputs.views().select("customerid", "enqueuedTime", F.lit(1).alias("v"), F.lit(0).alias("b"),
                              F.lit(None).cast("double").alias("totalsaleamount"), F.col("itemid").alias("view_item"))
    both = p.unionByName(v).filter(F.col("customerid").isNotNull())
    return both.groupBy("customerid").agg(
        F.sum("v").cast("long").alias("views"), F.sum("b").cast("long").alias("purchases"),
        F.sum("totalsaleamount").alias("spend"), F.countDistinct("view_item").alias("items_viewed"),
        F.min("enqueuedTime").alias("first_seen"), F.max("enqueuedTime").alias("last_seen"))


def abandoned_item_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(customer, item) pairs viewed but never bought, with view counts and first and last view."""
    inputs = Inputs(spark, tables_dir)
    keys = ["customerid", "itemid"]
    v = inputs.views().filter(F.col("customerid").isNotNull() & F.col("itemid").isNotNull())
    bought = inputs.purchases().filter(F.col("customerid").isNotNull() & F.col("itemid").isNotNull()).select(*keys)
    viewed = v.groupBy(*keys).agg(F.count(F.lit(1)).alias("views"), F.min("enqueuedTime").alias("first_view"),
                                  F.max("enqueuedTime").alias("last_view"))
    return viewed.join(bought, keys, "left_anti")


def heavy_view_customers(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` customers by views, with their share of all view messages."""
    v = Inputs(spark, tables_dir).views()
    total = v.agg(F.count(F.lit(1)).alias("_total"))
    counts = v.filter(F.col("customerid").isNotNull()).groupBy("customerid").agg(F.count(F.lit(1)).alias("views"))
    leaders = counts.orderBy(F.col("views").desc(), F.col("customerid").asc()).limit(top)
    ranked = leaders.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("views").desc(), F.col("customerid").asc())).cast("int"))
    return ranked.join(F.broadcast(total), F.lit(True), "inner").select(
        "rank", "customerid", "views", (F.col("views") / F.col("_total")).alias("share"))


DEDUPE_PURCHASE_MESSAGES_SQL = f"""
SELECT transactionid, f.customerid, f.itemid, f.state, f.totalsaleamount, first_time, copies FROM (
  SELECT transactionid, arg_min(struct_pack(customerid, itemid, state, totalsaleamount), o) AS f,
         min(enqueuedTime) AS first_time, count(*) AS copies
  FROM (SELECT *, (epoch_us(enqueuedTime), partition, sequenceNumber) AS o FROM ({DECODED_PURCHASES_SQL}))
  WHERE transactionid IS NOT NULL GROUP BY transactionid
)
"""

LAST_PURCHASE_PER_CUSTOMER_SQL = f"""
SELECT customerid, max(enqueuedTime) AS last_transaction, count(*) AS purchases
FROM ({DECODED_PURCHASES_SQL}) GROUP BY customerid
"""

FIRST_PURCHASE_PER_CUSTOMER_SQL = f"""
SELECT customerid, first_time, f.transactionid, f.itemid, f.state, f.totalsaleamount FROM (
  SELECT customerid, min(enqueuedTime) AS first_time,
         arg_min(struct_pack(transactionid, itemid, state, totalsaleamount), o) AS f
  FROM (SELECT *, (epoch_us(enqueuedTime), transactionid) AS o FROM ({DECODED_PURCHASES_SQL}))
  WHERE customerid IS NOT NULL AND transactionid IS NOT NULL GROUP BY customerid
)
"""

PURCHASE_INTERVALS_SQL = f"""
SELECT customerid, transactionid, first_time,
       lag(transactionid) OVER w AS prev_transactionid, lag(first_time) OVER w AS prev_time,
       (epoch_us(first_time) - epoch_us(lag(first_time) OVER w)) / 1e6 AS gap_seconds
FROM ({DEDUPE_PURCHASE_MESSAGES_SQL}) WHERE customerid IS NOT NULL
WINDOW w AS (PARTITION BY customerid ORDER BY first_time, transactionid)
"""

CUSTOMER_RFM_SQL = f"""
WITH t AS (SELECT * FROM ({DEDUPE_PURCHASE_MESSAGES_SQL}) WHERE customerid IS NOT NULL),
a AS (SELECT max(first_time) AS as_of FROM t)
SELECT customerid, (epoch_us(any_value(a.as_of)) - epoch_us(max(first_time))) / 1e6 / 86400 AS recency_days,
       count(*) AS frequency, sum(totalsaleamount) AS monetary
FROM t, a WHERE first_time <= a.as_of GROUP BY customerid
"""

CUSTOMER_ACTIVITY_SUMMARY_SQL = f"""
SELECT customerid, count(*) FILTER (WHERE v = 1) AS views, count(*) FILTER (WHERE v = 0) AS purchases,
       sum(totalsaleamount) AS spend, count(DISTINCT view_item) AS items_viewed,
       min(enqueuedTime) AS first_seen, max(enqueuedTime) AS last_seen
FROM (SELECT customerid, enqueuedTime, 0 AS v, totalsaleamount, NULL::BIGINT AS view_item FROM ({DECODED_PURCHASES_SQL})
      UNION ALL
      SELECT customerid, enqueuedTime, 1 AS v, NULL::DOUBLE, itemid FROM ({DECODED_VIEWS_SQL}))
WHERE customerid IS NOT NULL GROUP BY customerid
"""

ABANDONED_ITEM_VIEWS_SQL = f"""
SELECT customerid, itemid, count(*) AS views, min(enqueuedTime) AS first_view, max(enqueuedTime) AS last_view
FROM ({DECODED_VIEWS_SQL}) v
WHERE customerid IS NOT NULL AND itemid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({DECODED_PURCHASES_SQL}) p WHERE p.customerid = v.customerid AND p.itemid = v.itemid)
GROUP BY customerid, itemid
"""

HEAVY_VIEW_CUSTOMERS_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, customerid, views, views / (SELECT count(*) FROM view_messages) AS share FROM (
  SELECT customerid, views, row_number() OVER (ORDER BY views DESC, customerid ASC) AS rank
  FROM (SELECT customerid, count(*) AS views FROM ({DECODED_VIEWS_SQL}) WHERE customerid IS NOT NULL GROUP BY 1)
) WHERE rank <= 20
"""
