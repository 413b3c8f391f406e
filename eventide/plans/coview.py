"""Items browsed right after a purchase: the stream-stream interval join and its batch reports.

A purchase and a view pair when the same (non-null) customer views a different (non-null) item
at or up to 30 s after the purchase, both bounds inclusive.

* :func:`views_after_purchase` / :func:`views_after_purchase_left` run the join on two
  watermarked streams (Spark's symmetric hash join).  The band and the 30 s watermarks bound the
  join state: a purchase is dropped from state, or emitted null-padded by the left join, once
  the watermark passes its time plus the band.  On a finite replay an end-of-input marker
  (:class:`eventide.streaming.replay.Replay`) moves the watermark past everything at the end.
* The batch reports use :func:`eventide.operators.intervals.band_join`, which buckets time so a
  customer with a flood of views is split across many join groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.payload import DECODED_PURCHASES_SQL, DECODED_VIEWS_SQL, decode_purchases, decode_views
from eventide.functions.time import floor_to
from eventide.operators.enrich import enrich, pin_dimension
from eventide.operators.graph import connected_components, weighted_page_rank
from eventide.operators.intervals import band_join
from eventide.plans.inputs import Inputs
from eventide.session import run_folder
from eventide.sources.territories import FULL_FILE, PARSED_TERRITORIES_SQL
from eventide.streaming.replay import Replay, end_purchase_body, end_view_body
from eventide.streaming.sinks import append_table, run_to_end

BAND_SECONDS = 30
OUTPUT = ["territory", "customerid", "transaction_item", "view_item", "view_time", "trans_time"]


def interval_join_streams(purchases: DataFrame, views: DataFrame, territories: DataFrame, how: str = "inner",
                          band_s: int = BAND_SECONDS, delay: str = "30 seconds") -> DataFrame:
    """Watermarked purchase-view interval join, then an inner join to the territory rows.

    Time is cut into stretches as long as the band, which are part of the join key, so that one busy
    customer spreads over many state partitions.  A purchase stays in its own stretch; a view goes to
    its own and the one before, which between them hold every purchase that it can follow.
    """
    seconds = F.unix_seconds("enqueuedTime")
    stretch = seconds - F.pmod(seconds, F.lit(int(band_s)))
    trans = purchases.withWatermark("enqueuedTime", delay).withColumn("stretch", stretch).alias("trans")
    view = (views.withWatermark("enqueuedTime", delay)
            .withColumn("stretch", F.explode(F.array(stretch, stretch - int(band_s)))).alias("view"))
    cond = ((F.col("trans.customerid") == F.col("view.customerid"))
            & (F.col("trans.stretch") == F.col("view.stretch"))
            & (F.col("trans.itemid") != F.col("view.itemid"))
            & (F.col("view.enqueuedTime") >= F.col("trans.enqueuedTime"))
            & (F.col("view.enqueuedTime") <= F.col("trans.enqueuedTime") + F.expr(f"INTERVAL {int(band_s)} SECONDS")))
    pairs = trans.join(view, cond, "leftOuter" if how == "left" else "inner")
    dim = territories.alias("territory")
    enriched = pairs.join(dim, F.col("territory.state") == F.col("trans.state"), "inner")
    return enriched.select(
        F.col("territory.territory").alias("territory"), F.col("trans.customerid").alias("customerid"),
        F.col("trans.itemid").alias("transaction_item"), F.col("view.itemid").alias("view_item"),
        F.col("view.enqueuedTime").alias("view_time"), F.col("trans.enqueuedTime").alias("trans_time"))


def start_views_after_purchase(spark: SparkSession, tables_dir: str, folder: str, how: str = "inner",
                               end_of_input: bool = False, trigger: dict | None = None,
                               max_files_per_trigger: int | None = None, purchase_source: DataFrame | None = None,
                               view_source: DataFrame | None = None) -> StreamingQuery:
    """Start the interval join; rows are appended to ``folder/result``.

    ``purchase_source`` and ``view_source`` are any streams of hub messages; a hub without one is replayed.

    With ``end_of_input`` both replays get their end marker before the start, so the run ends
    with every padded row emitted and later data is dropped; use that only for complete input and
    without a per-trigger cap (see :func:`run_views_after_purchase_to_end`).
    """
    inputs = Inputs(spark, tables_dir)
    purchases = Replay(spark, inputs.path("purchase_messages"), f"{folder}/purchase_source", max_files_per_trigger)
    views = Replay(spark, inputs.path("view_messages"), f"{folder}/view_source", max_files_per_trigger)
    if end_of_input:
        purchases.end(end_purchase_body())
        views.end(end_view_body())
    p = decode_purchases(purchases.stream() if purchase_source is None else purchase_source, inputs.purchase_schema, with_local=False)
    v = decode_views(views.stream() if view_source is None else view_source, inputs.view_schema, with_day=False)
    result = interval_join_streams(p, v, pin_dimension(inputs.territories(FULL_FILE)), how=how)
    return append_table(result, f"{folder}/result", f"{folder}/checkpoint", trigger=trigger)


def run_views_after_purchase_to_end(spark: SparkSession, tables_dir: str, folder: str, how: str = "inner",
                                    max_files_per_trigger: int | None = None) -> None:
    """Run the interval join over both whole replays and flush every padded row.

    With a per-trigger cap the data is consumed first and the end markers follow in a restart
    from the same checkpoint, so the markers never overtake data.
    """
    if max_files_per_trigger is None:
        run_to_end(start_views_after_purchase(spark, tables_dir, folder, how=how, end_of_input=True))
        return
    run_to_end(start_views_after_purchase(spark, tables_dir, folder, how, end_of_input=False,
                                          max_files_per_trigger=max_files_per_trigger))
    inputs = Inputs(spark, tables_dir)
    Replay(spark, inputs.path("purchase_messages"), f"{folder}/purchase_source").end(end_purchase_body())
    Replay(spark, inputs.path("view_messages"), f"{folder}/view_source").end(end_view_body())
    run_to_end(start_views_after_purchase(spark, tables_dir, folder, how, end_of_input=False,
                                          max_files_per_trigger=max_files_per_trigger))


def _finite(spark: SparkSession, tables_dir: str, how: str) -> DataFrame:
    folder = run_folder(spark, f"views_after_purchase_{how}")
    run_views_after_purchase_to_end(spark, tables_dir, folder, how)
    return spark.read.parquet(f"{folder}/result")


def views_after_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Other items each buyer viewed within 30 s after a purchase, with the purchase territory."""
    return _finite(spark, tables_dir, "inner")


def views_after_purchase_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`views_after_purchase`, plus one null-padded row per purchase without such views."""
    return _finite(spark, tables_dir, "left")


def coview_pairs(purchases: DataFrame, views: DataFrame, band_s: int = BAND_SECONDS) -> DataFrame:
    """Batch purchase-view pairs: (partition, sequenceNumber, state, customerid, transaction_item,
    view_item, trans_time, view_time)."""
    residual = F.col("l.itemid") != F.col("r.itemid")
    joined = band_join(purchases, views, ["customerid"], "enqueuedTime", "enqueuedTime", 0, band_s, residual)
    return joined.select(
        F.col("l.partition").alias("partition"), F.col("l.sequenceNumber").alias("sequenceNumber"),
        F.col("l.state").alias("state"), F.col("l.customerid").alias("customerid"),
        F.col("l.itemid").alias("transaction_item"), F.col("r.itemid").alias("view_item"),
        F.col("l.enqueuedTime").alias("trans_time"), F.col("r.enqueuedTime").alias("view_time"))


def _pairs(spark: SparkSession, tables_dir: str) -> tuple[Inputs, DataFrame]:
    inputs = Inputs(spark, tables_dir)
    return inputs, coview_pairs(inputs.purchases(), inputs.views())


def coviewed_after_purchase_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each other item is viewed within 30 s after buying an item, and by how many buyers."""
    _, pairs = _pairs(spark, tables_dir)
    return pairs.groupBy("transaction_item", "view_item").agg(
        F.count(F.lit(1)).alias("pairs"), F.countDistinct("customerid").alias("buyers"))


def post_purchase_views_by_territory_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per territory and UTC hour: purchase-view pairs and distinct purchases with such views."""
    inputs, pairs = _pairs(spark, tables_dir)
    joined = enrich(pairs, pin_dimension(inputs.territories(FULL_FILE)), on=("state", "state"))
    return joined.groupBy("territory", floor_to("trans_time", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.countDistinct("partition", "sequenceNumber").alias("purchases"))


def item_coview_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of items linked by post-purchase browsing (connected components)."""
    _, pairs = _pairs(spark, tables_dir)
    edges = pairs.select("transaction_item", "view_item").distinct()
    comps = connected_components(edges, "transaction_item", "view_item")
    return comps.select(F.col("node").alias("itemid"), "component", "size")


def item_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items ranked by how much browsing after purchases leads to them, directly and through other items."""
    _, pairs = _pairs(spark, tables_dir)
    edges = pairs.groupBy(F.col("transaction_item").alias("src"), F.col("view_item").alias("dst")).agg(F.count("*").alias("weight"))
    return weighted_page_rank(edges, run_folder(spark, "item_importance")).select(F.col("node").alias("itemid"), F.col("rank").alias("importance"))


_PAIRS_SQL = f"""
SELECT p.partition, p.sequenceNumber, p.state, p.customerid, p.itemid AS transaction_item, v.itemid AS view_item,
       p.enqueuedTime AS trans_time, v.enqueuedTime AS view_time
FROM ({DECODED_PURCHASES_SQL}) p JOIN ({DECODED_VIEWS_SQL}) v
  ON p.customerid = v.customerid AND p.itemid <> v.itemid
 AND v.enqueuedTime >= p.enqueuedTime AND v.enqueuedTime <= p.enqueuedTime + INTERVAL 30 SECOND
"""

_FULL_TERRITORIES_SQL = f"(SELECT state, territory FROM ({PARSED_TERRITORIES_SQL}) WHERE file_name = '{FULL_FILE}')"

VIEWS_AFTER_PURCHASE_SQL = f"""
SELECT t.territory, x.customerid, x.transaction_item, x.view_item, x.view_time, x.trans_time
FROM ({_PAIRS_SQL}) x JOIN {_FULL_TERRITORIES_SQL} t ON x.state = t.state
"""

VIEWS_AFTER_PURCHASE_LEFT_SQL = f"""
SELECT t.territory, p.customerid, p.itemid AS transaction_item, v.itemid AS view_item,
       v.enqueuedTime AS view_time, p.enqueuedTime AS trans_time
FROM ({DECODED_PURCHASES_SQL}) p LEFT JOIN ({DECODED_VIEWS_SQL}) v
  ON p.customerid = v.customerid AND p.itemid <> v.itemid
 AND v.enqueuedTime >= p.enqueuedTime AND v.enqueuedTime <= p.enqueuedTime + INTERVAL 30 SECOND
JOIN {_FULL_TERRITORIES_SQL} t ON p.state = t.state
"""

COVIEWED_AFTER_PURCHASE_COUNTS_SQL = f"""
SELECT transaction_item, view_item, count(*) AS pairs, count(DISTINCT customerid) AS buyers
FROM ({_PAIRS_SQL}) GROUP BY 1, 2
"""

POST_PURCHASE_VIEWS_BY_TERRITORY_HOURLY_SQL = f"""
SELECT t.territory, date_trunc('hour', timezone('UTC', x.trans_time)) AS hour_start, count(*) AS pairs,
       count(DISTINCT (x.partition, x.sequenceNumber)) AS purchases
FROM ({_PAIRS_SQL}) x JOIN {_FULL_TERRITORIES_SQL} t ON x.state = t.state GROUP BY 1, 2
"""

ITEM_COVIEW_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS (
  SELECT DISTINCT transaction_item AS a, view_item AS b FROM ({_PAIRS_SQL})
  UNION SELECT DISTINCT view_item, transaction_item FROM ({_PAIRS_SQL})
),
reach(node, other) AS (
  SELECT a, a FROM e
  UNION
  SELECT r.node, e.b FROM reach r JOIN e ON r.other = e.a
),
comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
SELECT node AS itemid, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""
