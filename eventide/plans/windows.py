"""Event-time windows over the streams, emitted once per window when it is final.

The stream carries a 30 s watermark on the enqueue time; a window's row is appended to the
output table when the watermark passes the window end, and its state is dropped.  Messages that
arrive behind the watermark may miss their window, which is the price of bounded state.  A
finite replay ends with a marker (:class:`eventide.streaming.replay.Replay`) so that the last
windows close too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.payload import DECODED_PURCHASES_SQL, DECODED_VIEWS_SQL, decode_purchases, decode_views
from eventide.plans.inputs import Inputs
from eventide.session import run_folder
from eventide.streaming.replay import Replay, end_purchase_body, end_view_body
from eventide.streaming.sinks import append_table, run_to_end

DELAY = "30 seconds"


def state_hourly(purchases: DataFrame, delay: str = DELAY) -> DataFrame:
    """Purchases and sales per state in tumbling UTC hours, final windows only."""
    w = purchases.withWatermark("enqueuedTime", delay).groupBy("state", F.window("enqueuedTime", "1 hour")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("totalsaleamount").alias("total_sales"))
    return w.select("state", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "purchases", "total_sales")


def item_sliding(views: DataFrame, length: str = "10 minutes", slide: str = "5 minutes",
                 delay: str = DELAY) -> DataFrame:
    """Views per item in sliding windows, final windows only."""
    v = views.filter(F.col("itemid").isNotNull()).withWatermark("enqueuedTime", delay)
    w = v.groupBy("itemid", F.window("enqueuedTime", length, slide)).agg(F.count(F.lit(1)).alias("views"))
    return w.select("itemid", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "views")


def start_windowed(spark: SparkSession, tables_dir: str, folder: str, kind: str, end_of_input: bool = False,
                   trigger: dict | None = None, max_files_per_trigger: int | None = None,
                   source: DataFrame | None = None) -> StreamingQuery:
    """Start a windowed aggregate (``kind`` is ``state_hourly`` or ``item_sliding``) over ``source``,
    any stream of hub messages, or a replay of its hub, appending final windows to ``folder/result``.

    ``end_of_input`` closes the stream for good: the watermark passes all later data, so set it
    only when nothing more will come.  It applies to replays.
    """
    inputs = Inputs(spark, tables_dir)
    if kind == "state_hourly":
        replay = Replay(spark, inputs.path("purchase_messages"), f"{folder}/source", max_files_per_trigger)
        if end_of_input:
            replay.end(end_purchase_body())
        result = state_hourly(decode_purchases(replay.stream() if source is None else source, inputs.purchase_schema, with_local=False))
    elif kind == "item_sliding":
        replay = Replay(spark, inputs.path("view_messages"), f"{folder}/source", max_files_per_trigger)
        if end_of_input:
            replay.end(end_view_body())
        result = item_sliding(decode_views(replay.stream() if source is None else source, inputs.view_schema, with_day=False))
    else:
        raise ValueError(f"unknown windowed aggregate {kind!r}")
    return append_table(result, f"{folder}/result", f"{folder}/checkpoint", trigger=trigger)


def run_windowed_to_end(spark: SparkSession, tables_dir: str, folder: str, kind: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Run a windowed aggregate over the whole replay and emit every window.

    Unthrottled, the end marker goes in with the data (one micro-batch plus the closing no-data
    batch).  With a per-trigger cap the data is consumed first, in as many micro-batches as it
    takes, and the marker follows in a restart from the same checkpoint, so no data row is ever
    behind a watermark raised by the marker.
    """
    if max_files_per_trigger is None:
        run_to_end(start_windowed(spark, tables_dir, folder, kind, end_of_input=True))
        return
    run_to_end(start_windowed(spark, tables_dir, folder, kind, end_of_input=False,
                              max_files_per_trigger=max_files_per_trigger))
    hub = "purchase_messages" if kind == "state_hourly" else "view_messages"
    replay = Replay(spark, Inputs(spark, tables_dir).path(hub), f"{folder}/source", max_files_per_trigger)
    replay.end(end_purchase_body() if kind == "state_hourly" else end_view_body())
    run_to_end(start_windowed(spark, tables_dir, folder, kind, end_of_input=False,
                              max_files_per_trigger=max_files_per_trigger))


def _finite(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    folder = run_folder(spark, kind)
    run_windowed_to_end(spark, tables_dir, folder, kind)
    return spark.read.parquet(f"{folder}/result")


def sales_by_state_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per state in tumbling one-hour windows, each written once when final."""
    return _finite(spark, tables_dir, "state_hourly")


def view_counts_per_item_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item views in ten-minute windows sliding every five minutes, each written once when final."""
    return _finite(spark, tables_dir, "item_sliding")


SALES_BY_STATE_HOURLY_SQL = f"""
SELECT state, time_bucket(INTERVAL 1 HOUR, timezone('UTC', enqueuedTime)) AS window_start,
       time_bucket(INTERVAL 1 HOUR, timezone('UTC', enqueuedTime)) + INTERVAL 1 HOUR AS window_end,
       count(*) AS purchases, sum(totalsaleamount) AS total_sales
FROM ({DECODED_PURCHASES_SQL}) GROUP BY 1, 2, 3
"""

VIEW_COUNTS_PER_ITEM_SLIDING_SQL = f"""
SELECT itemid, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS views
FROM (SELECT itemid, time_bucket(INTERVAL 5 MINUTE, timezone('UTC', enqueuedTime)) - s.o AS window_start
      FROM ({DECODED_VIEWS_SQL}) v, (VALUES (INTERVAL 0 MINUTE), (INTERVAL 5 MINUTE)) s(o)
      WHERE itemid IS NOT NULL)
GROUP BY 1, 2
"""
