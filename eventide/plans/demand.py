"""Browsing against buying per territory.

Views carry no state.  Each takes the state of its customer's latest purchase up to then, however long
ago that was, so a later purchase never moves an earlier view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.payload import DECODED_PURCHASES_SQL, DECODED_VIEWS_SQL
from eventide.functions.time import MICROS_PER_SECOND, utc_date
from eventide.operators.enrich import enrich, pin_dimension
from eventide.operators.ordering import prior_max
from eventide.plans.inputs import Inputs
from eventide.sources.territories import FULL_FILE, PARSED_TERRITORIES_SQL

BLOCK_SECONDS = 600


def placed_views(purchases: DataFrame, views: DataFrame) -> DataFrame:
    """``enqueuedTime, customerid, state`` per view, with the state last bought from (null if there is none).

    Purchases at the very time of a view count; of several at one time, the greatest state does.
    """
    micros = F.unix_micros("enqueuedTime")
    bought = purchases.where("customerid IS NOT NULL AND state IS NOT NULL").select(
        "enqueuedTime", "customerid", (2 * micros).alias("place"), F.struct("enqueuedTime", "state").alias("last"))
    viewed = views.select("enqueuedTime", "customerid", (2 * micros + 1).alias("place"))  # just after purchases of the same time
    found = prior_max(viewed.unionByName(bought, allowMissingColumns=True), ["customerid"], "place", "last", "latest",
                      block=2 * BLOCK_SECONDS * MICROS_PER_SECOND)
    return found.where("last IS NULL").select("enqueuedTime", "customerid", F.col("latest.state").alias("state"))


def territory_demand_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, viewers, purchases and sales per UTC day and territory; what no territory covers counts under null."""
    inputs = Inputs(spark, tables_dir)
    purchases = inputs.purchases()
    browsed = placed_views(purchases, inputs.views()).select("enqueuedTime", "state", F.lit(1).alias("view"), F.col("customerid").alias("viewer"))
    sold = purchases.select("enqueuedTime", "state", F.lit(1).alias("purchase"), "totalsaleamount")
    rows = enrich(browsed.unionByName(sold, allowMissingColumns=True), pin_dimension(inputs.territories(FULL_FILE)), on=("state", "state"), how="left")
    return rows.groupBy(utc_date("enqueuedTime").alias("day"), "territory").agg(
        F.count("view").alias("views"), F.countDistinct("viewer").alias("viewers"), F.count("purchase").alias("purchases"),
        F.sum("totalsaleamount").alias("total_sales"))


TERRITORY_DEMAND_REPORT_SQL = f"""
WITH p AS MATERIALIZED ({DECODED_PURCHASES_SQL}),
s AS (SELECT customerid, enqueuedTime AS t, max(state) AS state FROM p WHERE customerid IS NOT NULL AND state IS NOT NULL GROUP BY ALL),
v AS (SELECT v.enqueuedTime, s.state, v.customerid AS viewer, 1 AS view, NULL AS purchase, NULL::DOUBLE AS amount
      FROM ({DECODED_VIEWS_SQL}) v ASOF LEFT JOIN s ON v.customerid = s.customerid AND v.enqueuedTime >= s.t),
r AS (SELECT * FROM v UNION ALL SELECT enqueuedTime, state, NULL, NULL, 1, totalsaleamount FROM p)
SELECT CAST(timezone('UTC', enqueuedTime) AS DATE) AS day, territory, count(view) AS views, count(DISTINCT viewer) AS viewers,
       count(purchase) AS purchases, sum(amount) AS total_sales
FROM r LEFT JOIN (SELECT state, territory FROM ({PARSED_TERRITORIES_SQL}) WHERE file_name = '{FULL_FILE}') t ON r.state = t.state GROUP BY ALL
"""
