"""Stored summaries of the view stream that stay small and can be merged.

Daily viewer sketches: one HyperLogLog sketch per item and day.  Sketches of any days unite into the sketch
of all their viewers, so questions about ranges of days never go back to the messages.

Frequent items: a table of at most ``COUNTERS`` items with view counts (the Misra-Gries summary).  When a
micro-batch brings more items than that, the largest count without a place is taken off all counts, which
keeps every count within ``n / COUNTERS`` of the truth after n views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.payload import DECODED_VIEWS_SQL, decode_views
from eventide.operators.upsert import create_table, merge_into
from eventide.plans.inputs import Inputs
from eventide.plans.upserts import view_name
from eventide.session import run_folder
from eventide.sources.messages import table_stream
from eventide.streaming.sinks import read_snapshot, run_to_end

# ---- daily viewers --------------------------------------------------------------------------

#: Sketches of 2^12 registers: estimates lie within about 1.6 per cent of the truth (one standard error).
SKETCH_SIZE = 12
SKETCH_SCHEMA = "day DATE, itemid BIGINT, viewers BINARY"
SKETCH_MERGE_SQL = """
SELECT day, itemid, hll_union_agg(viewers) AS viewers
FROM (SELECT * FROM {base} UNION ALL SELECT * FROM {changes}) GROUP BY day, itemid
"""


def daily_viewers(views: DataFrame) -> DataFrame:
    """One sketch of the distinct viewers per item and UTC day, from decoded views."""
    return (views.where("customerid IS NOT NULL AND itemid IS NOT NULL").withColumnRenamed("utc_day", "day")
            .groupBy("day", "itemid").agg(F.hll_sketch_agg("customerid", SKETCH_SIZE).alias("viewers")))


def viewers_between(sketches: DataFrame, first_day, last_day) -> DataFrame:
    """``itemid, viewers_estimate``: distinct viewers over all days from ``first_day`` to ``last_day``."""
    chosen = sketches.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return chosen.groupBy("itemid").agg(F.hll_sketch_estimate(F.hll_union_agg("viewers")).cast("double").alias("viewers_estimate"))


def rolling_viewers(sketches: DataFrame, days: int = 7) -> DataFrame:
    """``day, itemid, viewers_estimate`` over the ``days`` days that end on each day up to the last one stored."""
    last = sketches.agg(F.max("day").alias("last"))
    ends = F.sequence("day", F.least(F.date_add("day", days - 1), "last"))
    reached = sketches.crossJoin(F.broadcast(last)).select(F.explode(ends).alias("day"), "itemid", "viewers")  # one row
    return reached.groupBy("day", "itemid").agg(F.hll_sketch_estimate(F.hll_union_agg("viewers")).cast("double").alias("viewers_estimate"))


def _start_summary(spark: SparkSession, tables_dir: str, folder: str, schema: str, merge_sql: str, summarise, view: str,
                   trigger: dict | None, source: DataFrame | None, max_files_per_trigger: int | None) -> StreamingQuery:
    """Start a stream that merges what ``summarise`` makes of each micro-batch of views into ``folder/summary``."""
    inputs = Inputs(spark, tables_dir)
    create_table(spark.createDataFrame([], schema), f"{folder}/summary")
    into_summary = merge_into(spark, f"{folder}/summary", merge_sql, view)
    stream = source if source is not None else table_stream(spark, inputs.path("view_messages"), max_files_per_trigger)
    return (decode_views(stream, inputs.view_schema).writeStream.option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(lambda batch, batch_id: into_summary(summarise(batch), batch_id)).start())


def start_daily_viewers(spark: SparkSession, tables_dir: str, folder: str, view: str | None = None, trigger: dict | None = None,
                        source: DataFrame | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream that keeps one viewer sketch per item and day in ``folder/summary``.

    ``source`` is any stream of view messages; without it the view table is replayed.
    """
    return _start_summary(spark, tables_dir, folder, SKETCH_SCHEMA, SKETCH_MERGE_SQL, daily_viewers, view or view_name("daily_viewers", folder),
                          trigger, source, max_files_per_trigger)


def weekly_viewers_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct viewers of each item over the seven days up to each day, from the stored sketches."""
    folder = run_folder(spark, "weekly_viewers_per_item")
    run_to_end(start_daily_viewers(spark, tables_dir, folder))
    return rolling_viewers(read_snapshot(spark, f"{folder}/summary"))


# ---- frequent items -------------------------------------------------------------------------

COUNTERS = 20_000
#: Items with this share of all views are reported.
SHARE = 0.001
COUNT_SCHEMA = "itemid BIGINT, views BIGINT"


def frequent_merge_sql(counters: int = COUNTERS) -> str:
    """Merge statement of the counts; the row without an item holds the number of all views."""
    return f"""
WITH counted AS (
  SELECT itemid, sum(views) AS views FROM (SELECT * FROM {{base}} UNION ALL SELECT * FROM {{changes}}) GROUP BY itemid
), top AS (SELECT * FROM counted WHERE itemid IS NOT NULL ORDER BY views DESC LIMIT {counters + 1}),
spare AS (SELECT CASE WHEN count(*) > {counters} THEN min(views) ELSE 0 END AS views FROM top)
SELECT itemid, top.views - spare.views AS views FROM top CROSS JOIN spare WHERE top.views > spare.views
UNION ALL
SELECT itemid, views FROM counted WHERE itemid IS NULL
"""


def item_view_counts(views: DataFrame) -> DataFrame:
    """Views per item, and of all items together in a row without one."""
    counts = views.where("itemid IS NOT NULL").groupBy("itemid").agg(F.count("*").alias("views"))
    return counts.unionByName(counts.agg(F.sum("views").alias("views")).where("views > 0").withColumn("itemid", F.lit(None).cast("bigint")))


def frequent_items(summary: DataFrame, counters: int = COUNTERS, share: float = SHARE) -> DataFrame:
    """Items with at least ``share`` of all views so far.

    Counts fall short by up to 1 / ``counters`` of all views, so items short of the share by no more than that
    may be listed too.
    """
    total = summary.where("itemid IS NULL").select(F.col("views").alias("all_views"))
    return (summary.where("itemid IS NOT NULL").crossJoin(F.broadcast(total))  # one row
            .where(F.col("views") >= (share - 1 / counters) * F.col("all_views"))
            .select("itemid", F.col("views").alias("views_estimate")))


def start_frequent_items(spark: SparkSession, tables_dir: str, folder: str, view: str | None = None, counters: int = COUNTERS,
                         trigger: dict | None = None, source: DataFrame | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream that counts frequently viewed items in ``folder/summary``, in at most ``counters`` rows.

    ``frequent_items`` of the SQL view, or of the newest result, gives the items at any time.
    """
    return _start_summary(spark, tables_dir, folder, COUNT_SCHEMA, frequent_merge_sql(counters), item_view_counts,
                          view or view_name("frequent_items", folder), trigger, source, max_files_per_trigger)


def frequent_items_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The items that draw at least a thousandth of all views, once the whole view stream is read."""
    folder = run_folder(spark, "frequent_items_live")
    run_to_end(start_frequent_items(spark, tables_dir, folder))
    return frequent_items(read_snapshot(spark, f"{folder}/summary"))


VIEWERS_OF_SEVEN_DAYS_SQL = f"""
WITH v AS (SELECT DISTINCT CAST(timezone('UTC', enqueuedTime) AS DATE) AS seen, itemid, customerid
           FROM ({DECODED_VIEWS_SQL}) WHERE customerid IS NOT NULL AND itemid IS NOT NULL),
d AS (SELECT seen + CAST(n AS INTEGER) AS day, itemid, customerid FROM v, range(7) r(n))
SELECT day, itemid, count(DISTINCT customerid) AS viewers FROM d WHERE day <= (SELECT max(seen) FROM v) GROUP BY day, itemid
"""
"""The exact numbers that the weekly estimates come close to."""

ITEM_VIEW_COUNTS_SQL = f"SELECT itemid, count(*) AS views FROM ({DECODED_VIEWS_SQL}) WHERE itemid IS NOT NULL GROUP BY itemid"
"""The exact numbers that the frequent items' estimates come close to."""
