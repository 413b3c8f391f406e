"""Daily and clock-bucketed reports over both streams.

Days are UTC calendar days of the enqueue time (the landing's partition day) unless a job says
New York.  Distinct counts use Spark's two-phase distinct aggregation (the first shuffle is on
day and id, so one busy customer is spread out); estimates use HyperLogLog++ sketches, which
merge map-side and stay a few KB per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.payload import DECODED_PURCHASES_SQL, DECODED_VIEWS_SQL
from eventide.functions.time import floor_to, utc_date, wall_time
from eventide.plans.inputs import Inputs


def daily_purchase_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day: messages, distinct transactions, repeated messages, id-less ones, sales."""
    p = Inputs(spark, tables_dir).purchases().withColumn("day", utc_date("enqueuedTime"))
    agg = p.groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("transactionid").alias("transactions"),
        F.count("transactionid").alias("_with_id"),
        F.sum("totalsaleamount").alias("total_sales"))
    return agg.select(
        "day", "messages", "transactions",
        (F.col("_with_id") - F.col("transactions")).alias("repeated"),
        (F.col("messages") - F.col("_with_id")).alias("no_id"),
        "total_sales")


def _active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(day, customerid, is_view) for every message with a customer, both streams."""
    inputs = Inputs(spark, tables_dir)
    p = inputs.purchases().select(utc_date("enqueuedTime").alias("day"), "customerid", F.lit(False).alias("is_view"))
    v = inputs.views().select(utc_date("enqueuedTime").alias("day"), "customerid", F.lit(True).alias("is_view"))
    return p.unionByName(v).filter(F.col("customerid").isNotNull())


def approx_daily_active_customers(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct active customers per UTC day across purchases and views."""
    return _active(spark, tables_dir).groupBy("day").agg(
        F.approx_count_distinct("customerid", rsd).cast("double").alias("customers_estimate"))


def daily_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: viewers, buyers, buyers who also viewed, and purchase messages."""
    per_customer = _active(spark, tables_dir).groupBy("day", "customerid").agg(
        F.max(F.col("is_view").cast("int")).alias("viewed"),
        F.max((~F.col("is_view")).cast("int")).alias("bought"),
        F.sum((~F.col("is_view")).cast("long")).alias("purchase_rows"))
    return per_customer.groupBy("day").agg(
        F.sum("viewed").cast("long").alias("viewers"),
        F.sum("bought").cast("long").alias("buyers"),
        F.sum(F.col("viewed") * F.col("bought")).cast("long").alias("viewing_buyers"),
        F.sum("purchase_rows").cast("long").alias("purchases"))


def top_viewed_items_per_day(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` most viewed items of each UTC day."""
    v = Inputs(spark, tables_dir).views().filter(F.col("itemid").isNotNull())
    counts = v.groupBy(utc_date("enqueuedTime").alias("day"), "itemid").agg(F.count(F.lit(1)).alias("views"))
    w = Window.partitionBy("day").orderBy(F.col("views").desc(), F.col("itemid").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)
    return ranked.select("day", "rank", "itemid", "views")


def sales_by_local_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and sales per New York wall-clock hour (the repeated autumn hour holds both)."""
    p = Inputs(spark, tables_dir).purchases()
    return p.groupBy(floor_to(wall_time("enqueuedTime"), 3600).alias("local_hour")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("totalsaleamount").alias("total_sales"))


def view_bursts(spark: SparkSession, tables_dir: str, threshold: int = 30) -> DataFrame:
    """Customers with ``threshold`` or more views within one UTC clock minute."""
    v = Inputs(spark, tables_dir).views().filter(F.col("customerid").isNotNull())
    per_minute = v.groupBy("customerid", floor_to("enqueuedTime", 60).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("views"), F.countDistinct("itemid").alias("items"))
    return per_minute.filter(F.col("views") >= threshold)


_UTC_DAY = "CAST(timezone('UTC', enqueuedTime) AS DATE)"

DAILY_PURCHASE_RECONCILIATION_SQL = f"""
SELECT {_UTC_DAY} AS day, count(*) AS messages, count(DISTINCT transactionid) AS transactions,
       count(transactionid) - count(DISTINCT transactionid) AS repeated,
       count(*) - count(transactionid) AS no_id, sum(totalsaleamount) AS total_sales
FROM ({DECODED_PURCHASES_SQL}) GROUP BY 1
"""

_ACTIVE_SQL = f"""
SELECT {_UTC_DAY} AS day, customerid, false AS is_view FROM ({DECODED_PURCHASES_SQL}) WHERE customerid IS NOT NULL
UNION ALL
SELECT {_UTC_DAY} AS day, customerid, true AS is_view FROM ({DECODED_VIEWS_SQL}) WHERE customerid IS NOT NULL
"""

APPROX_DAILY_ACTIVE_CUSTOMERS_SQL = f"""
SELECT day, CAST(count(DISTINCT customerid) AS DOUBLE) AS customers_estimate FROM ({_ACTIVE_SQL}) GROUP BY day
"""

DAILY_FUNNEL_SQL = f"""
WITH a AS ({_ACTIVE_SQL}),
c AS (SELECT day, customerid, bool_or(is_view) AS v, bool_or(NOT is_view) AS b,
             count(*) FILTER (WHERE NOT is_view) AS n FROM a GROUP BY day, customerid)
SELECT day, count(*) FILTER (WHERE v) AS viewers, count(*) FILTER (WHERE b) AS buyers,
       count(*) FILTER (WHERE v AND b) AS viewing_buyers, sum(n) AS purchases
FROM c GROUP BY day
"""

TOP_VIEWED_ITEMS_PER_DAY_SQL = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, itemid, views FROM (
  SELECT day, itemid, views, row_number() OVER (PARTITION BY day ORDER BY views DESC, itemid ASC) AS rank
  FROM (SELECT {_UTC_DAY} AS day, itemid, count(*) AS views FROM ({DECODED_VIEWS_SQL})
        WHERE itemid IS NOT NULL GROUP BY 1, 2)
) WHERE rank <= 10
"""

SALES_BY_LOCAL_HOUR_SQL = f"""
SELECT date_trunc('hour', timezone('America/New_York', enqueuedTime)) AS local_hour,
       count(*) AS purchases, sum(totalsaleamount) AS total_sales
FROM ({DECODED_PURCHASES_SQL}) GROUP BY 1
"""

VIEW_BURSTS_SQL = f"""
SELECT customerid, date_trunc('minute', timezone('UTC', enqueuedTime)) AS minute_start,
       count(*) AS views, count(DISTINCT itemid) AS items
FROM ({DECODED_VIEWS_SQL}) WHERE customerid IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 30
"""
