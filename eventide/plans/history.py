"""Reports over the full purchase history: earlier purchases with the message stream merged in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import MICROS_PER_DAY, utc_date, wall_date
from eventide.plans.inputs import Inputs
from eventide.plans.upserts import UPSERT_PURCHASE_LEDGER_SQL, ledger_changes, merge_purchases
from eventide.session import run_folder


def purchase_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchase ledger with all purchase messages merged in by transactionid."""
    inputs = Inputs(spark, tables_dir)
    return merge_purchases(inputs.table("purchase_ledger"), ledger_changes(inputs.purchases()))


def buyer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many buyers of each first-purchase week buy again in later weeks; weeks are named by their Monday.

    Customers are reduced to one row per week in which they bought before anything is joined.
    """
    day = utc_date("transactiontime")
    weeks = (purchase_history(spark, tables_dir).where("customerid is not null")
             .select("customerid", F.date_sub(day, F.weekday(day)).alias("week")).distinct())
    per_customer = weeks.groupBy("customerid").agg(F.min("week").alias("cohort_week"), F.collect_set("week").alias("weeks"))
    buyers = (per_customer.select("cohort_week", F.explode("weeks").alias("week"))
              .groupBy("cohort_week", "week").agg(F.count("*").alias("buyers")))
    # every customer buys in the cohort's own week, so its buyers are the whole cohort
    sizes = buyers.where("week = cohort_week").select("cohort_week", F.col("buyers").alias("cohort_size"))
    return buyers.join(sizes, "cohort_week").withColumn("retention", F.col("buyers") / F.col("cohort_size"))


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of items that one customer bought on the same New York day, with their lift over chance.

    The baskets are written once, as four steps read them.
    """
    path = f"{run_folder(spark, 'items_bought_together')}/baskets"
    (purchase_history(spark, tables_dir).where("customerid is not null and itemid is not null")
     .select("customerid", wall_date("transactiontime").alias("day"), "itemid").distinct().write.parquet(path))
    bought = spark.read.parquet(path)
    baskets = bought.select("customerid", "day").distinct().agg(F.count("*").alias("n"))
    holding = bought.groupBy("itemid").agg(F.count("*").alias("holding"))
    a, b = (bought.withColumnRenamed("itemid", name) for name in ("item_a", "item_b"))
    pairs = a.join(b, ["customerid", "day"]).where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count("*").alias("baskets"))
    return (pairs.join(holding.toDF("item_a", "a"), "item_a").join(holding.toDF("item_b", "b"), "item_b")
            .crossJoin(F.broadcast(baskets))  # one row
            .select("item_a", "item_b", "baskets", (F.col("baskets") * F.col("n") / (F.col("a").cast("double") * F.col("b"))).alias("lift")))


def repurchase_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of buyers that have not bought again, by full days since their first purchase (Kaplan-Meier).

    Customers without a second purchase count as at risk up to the last purchase of the history.  Only the
    first two purchases of a customer are moved, however many there are.
    """
    rows = purchase_history(spark, tables_dir).where("customerid is not null and transactionid is not null")
    bought = rows.groupBy("customerid", "transactionid").agg(F.min("transactiontime").alias("time"))
    order = Window.partitionBy("customerid").orderBy("time", "transactionid")
    first_two = bought.withColumn("place", F.row_number().over(order)).where("place <= 2")
    ends = rows.agg(F.max("transactiontime").alias("end"))
    micros = F.unix_micros(F.coalesce("second", "end")) - F.unix_micros("first")
    waits = (first_two.groupBy("customerid").agg(F.min("time").alias("first"), F.max(F.when(F.col("place") == 2, F.col("time"))).alias("second"))
             .crossJoin(F.broadcast(ends))  # one row
             .groupBy(F.floor(micros / MICROS_PER_DAY).alias("days")).agg(F.count("*").alias("leaving"), F.count("second").alias("returned")))
    # one row per day of the history from here on
    at_risk = waits.withColumn("at_risk", F.sum("leaving").over(Window.orderBy(F.desc("days"))))
    stay = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days"))
    return at_risk.where("returned > 0").select("days", "at_risk", "returned", stay.alias("survival"))


BUYER_COHORT_RETENTION_SQL = f"""
WITH w AS (SELECT DISTINCT customerid, date_trunc('week', transactiontime AT TIME ZONE 'UTC')::DATE AS week
           FROM ({UPSERT_PURCHASE_LEDGER_SQL}) WHERE customerid IS NOT NULL),
c AS (SELECT *, min(week) OVER (PARTITION BY customerid) AS cohort_week FROM w),
s AS (SELECT cohort_week, count(DISTINCT customerid) AS cohort_size FROM c GROUP BY ALL)
SELECT cohort_week, week, count(*) AS buyers, cohort_size, count(*) / cohort_size AS retention
FROM c JOIN s USING (cohort_week) GROUP BY cohort_week, week, cohort_size
"""

ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH i AS (SELECT DISTINCT customerid, (transactiontime AT TIME ZONE 'America/New_York')::DATE AS day, itemid
           FROM ({UPSERT_PURCHASE_LEDGER_SQL}) WHERE customerid IS NOT NULL AND itemid IS NOT NULL),
h AS (SELECT itemid, count(*) AS n FROM i GROUP BY ALL)
SELECT x.itemid AS item_a, y.itemid AS item_b, count(*) AS baskets,
       count(*) * (SELECT count(*) FROM (SELECT DISTINCT customerid, day FROM i))::DOUBLE / (a.n * b.n) AS lift
FROM i x JOIN i y ON x.customerid = y.customerid AND x.day = y.day AND x.itemid < y.itemid
JOIN h a ON a.itemid = x.itemid JOIN h b ON b.itemid = y.itemid GROUP BY x.itemid, y.itemid, a.n, b.n
"""

REPURCHASE_SURVIVAL_SQL = f"""
WITH p AS (SELECT customerid, transactionid, min(transactiontime) AS t FROM ({UPSERT_PURCHASE_LEDGER_SQL})
           WHERE customerid IS NOT NULL AND transactionid IS NOT NULL GROUP BY ALL),
e AS (SELECT max(transactiontime) AS t FROM ({UPSERT_PURCHASE_LEDGER_SQL}) WHERE customerid IS NOT NULL AND transactionid IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY customerid ORDER BY t, transactionid) AS r FROM p),
w AS (SELECT a.customerid, b.t IS NOT NULL AS back,
             (epoch_us(coalesce(b.t, (SELECT t FROM e))) - epoch_us(a.t)) // 86400000000 AS days
      FROM o a LEFT JOIN o b ON b.customerid = a.customerid AND b.r = 2 WHERE a.r = 1),
d AS (SELECT x.days, (SELECT count(*) FROM w WHERE w.days >= x.days) AS at_risk, x.returned
      FROM (SELECT days, count(*) AS returned FROM w WHERE back GROUP BY days) x)
SELECT days, at_risk, returned, (SELECT exp(sum(ln(1 - y.returned / y.at_risk))) FROM d y WHERE y.days <= d.days) AS survival
FROM d
"""
