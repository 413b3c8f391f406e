"""Keyed tables fed from the purchase and view streams by micro-batch upserts.

:func:`start_purchase_upserts` runs one ``foreachBatch`` query over the purchase hub.  Each
micro-batch is persisted once and merged into two targets, in order:

1. the last-purchase table: the batch's latest purchase time per customer, overwriting
   unconditionally (``keep_newest=False``) or never moving a time backwards (``keep_newest=True``);
2. the purchase ledger: every purchase by transactionid, the last-arriving message deciding.

Both targets and their database are created when absent and shown by SQL views.  A micro-batch
replayed after a failure merges into the same earlier tables again, so replays change nothing, and
the checkpoint makes a restart resume without loss or repeats.
"""

from __future__ import annotations

import re

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.payload import DECODED_PURCHASES_SQL, DECODED_VIEWS_SQL, decode_purchases, decode_views
from eventide.operators.upsert import (
    ARRIVALS, LAST_TIME_MERGE_SQL, LAST_VIEW_MERGE_SQL, LEDGER_MERGE_SQL, NEWEST_TIME_MERGE_SQL, create_table, merge_into,
    point_view)
from eventide.plans.inputs import Inputs
from eventide.session import run_folder
from eventide.sources.messages import table_stream
from eventide.streaming.sinks import read_snapshot, run_to_end

DATABASE = "retail"
LEDGER_COLUMNS = ("customerid", "itemid", "transactiontime", "transactionid")
LAST_VIEW_SCHEMA = "customerid BIGINT, last_view_time TIMESTAMP, last_item BIGINT, views BIGINT"


def ledger_changes(purchases: DataFrame) -> DataFrame:
    """Purchase rows as ledger change rows (the UTC enqueue time is the transaction time)."""
    return purchases.select("customerid", "itemid", F.col("enqueuedTime").alias("transactiontime"),
                            "transactionid", "partition", "sequenceNumber")


def merge_purchases(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """A ledger of purchases with changes merged in at once."""
    base = ledger.select(*LEDGER_COLUMNS, F.lit(None).cast(ARRIVALS).alias("arrivals"))
    return ledger.sparkSession.sql(LEDGER_MERGE_SQL, base=base, changes=changes).select(*LEDGER_COLUMNS)


def batch_last_purchase(purchases: DataFrame) -> DataFrame:
    """The latest purchase time per customer within one batch (null customer one group)."""
    return purchases.groupBy("customerid").agg(F.max("enqueuedTime").alias("last_transaction"))


def view_name(table: str, folder: str) -> str:
    """A view that belongs to the run in ``folder`` alone."""
    return f"{DATABASE}." + re.sub(r"\W", "_", f"{table}_{folder.rstrip('/').rsplit('/', 1)[-1]}")


def start_purchase_upserts(spark: SparkSession, tables_dir: str, folder: str, keep_newest: bool = False,
                           views: tuple[str, str] | None = None, trigger: dict | None = None,
                           source: DataFrame | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the two-target upsert stream; targets live in ``folder/last`` and ``folder/ledger``.

    ``source`` is any stream of hub messages; without it the purchase table is replayed.  ``views``
    are the SQL views (``database.name``) of the last-purchase table and the ledger, by default
    named after the folder.
    """
    inputs = Inputs(spark, tables_dir)
    last, ledger = f"{folder}/last", f"{folder}/ledger"
    create_table(inputs.table("buyer_last_seen"), last)
    create_table(inputs.table("purchase_ledger").withColumn("arrivals", F.lit(None).cast(ARRIVALS)), ledger)
    last_view, ledger_view = views or (view_name("buyer_last_seen", folder), view_name("purchase_ledger", folder))
    into_last = merge_into(spark, last, NEWEST_TIME_MERGE_SQL if keep_newest else LAST_TIME_MERGE_SQL, last_view)
    into_ledger = merge_into(spark, ledger, LEDGER_MERGE_SQL, ledger_view, ", ".join(LEDGER_COLUMNS))
    stream = source if source is not None else table_stream(spark, inputs.path("purchase_messages"), max_files_per_trigger)
    purchases = decode_purchases(stream, inputs.purchase_schema, with_local=False)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            into_last(batch_last_purchase(batch), batch_id)
            into_ledger(ledger_changes(batch), batch_id)
        finally:
            batch.unpersist()

    return (purchases.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**(trigger or {"availableNow": True})).foreachBatch(merge).start())


def _run_upserts(spark: SparkSession, tables_dir: str, keep_newest: bool) -> str:
    folder = run_folder(spark, "purchase_upserts")
    run_to_end(start_purchase_upserts(spark, tables_dir, folder, keep_newest=keep_newest))
    return folder


def upsert_purchase_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchase ledger after merging the whole purchase stream by transactionid."""
    folder = _run_upserts(spark, tables_dir, keep_newest=False)
    return read_snapshot(spark, f"{folder}/ledger").select(*LEDGER_COLUMNS)


def last_purchase_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last-purchase table after unconditional per-micro-batch overwrites."""
    return read_snapshot(spark, f"{_run_upserts(spark, tables_dir, keep_newest=False)}/last")


def last_purchase_upsert_newest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last-purchase table merged so that no customer's time moves backwards."""
    return read_snapshot(spark, f"{_run_upserts(spark, tables_dir, keep_newest=True)}/last")


def backfill_purchase_ledger(spark: SparkSession, tables_dir: str, view: str | None = None) -> DataFrame:
    """Merge the whole purchase table into the ledger in one batch run, as a new version.

    The given ``purchase_ledger`` is only read.  The SQL view ``view`` (``database.name``) is pointed
    at the new version once its write has committed, so a failed run leaves readers with the old one,
    and rerunning on the same inputs gives the same table.
    """
    inputs = Inputs(spark, tables_dir)
    folder = run_folder(spark, "backfill_purchase_ledger")
    path = f"{folder}/purchase_ledger.parquet"
    merge_purchases(inputs.table("purchase_ledger"), ledger_changes(inputs.purchases())).write.parquet(path)
    point_view(spark, view or view_name("purchase_ledger", folder), path)
    return spark.read.parquet(path)


def compact_keyed_table(spark: SparkSession, tables_dir: str, view: str | None = None) -> DataFrame:
    """Fold the finished batches of a change log into a new snapshot of the purchase ledger.

    ``ledger_batch_log`` says which batches finished and which of them the old snapshot already
    holds.  The new snapshot is written beside a new batch log in which it holds them all, so a
    later run applies only newer batches.  The SQL view ``view`` (``database.name``) then moves
    from the old snapshot to the new one.
    """
    inputs = Inputs(spark, tables_dir)
    folder = run_folder(spark, "compact_keyed_table")
    batches = inputs.table("ledger_batch_log")
    pending = batches.groupBy("batch_id").agg(F.bool_or("in_snapshot").alias("held")).where("not held")
    # a change's place among all changes: its batch, then its row there
    place = F.shiftleft("batch_id", 32) + F.col("row_no")
    changes = (inputs.table("ledger_change_log").join(pending, "batch_id", "left_semi").dropDuplicates(["batch_id", "row_no"])
               .select(*LEDGER_COLUMNS, F.lit(0).alias("partition"), place.alias("sequenceNumber")))
    path = f"{folder}/purchase_ledger.parquet"
    merge_purchases(inputs.table("purchase_ledger"), changes).write.parquet(path)
    batches.withColumn("in_snapshot", F.lit(True)).write.parquet(f"{folder}/ledger_batch_log.parquet")
    point_view(spark, view or view_name("purchase_ledger", folder), path)
    return spark.read.parquet(path)


def audit_last_purchase_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers whose last-purchase entry differs from their latest purchase in the ledger, and how."""
    inputs = Inputs(spark, tables_dir)
    recorded = inputs.table("buyer_last_seen").groupBy("customerid").agg(F.max("last_transaction").alias("recorded_time"))
    bought = inputs.table("purchase_ledger").groupBy("customerid").agg(F.max("transactiontime").alias("ledger_time"))
    both = recorded.where("customerid is not null").join(bought.where("customerid is not null"), "customerid", "full")
    problem = (F.when(F.col("recorded_time").isNull(), "missing").when(F.col("ledger_time").isNull(), "unknown")
               .when(F.col("recorded_time") < F.col("ledger_time"), "behind").otherwise("ahead"))
    return both.where("not recorded_time <=> ledger_time").withColumn("problem", problem)


# ---- last view per customer -----------------------------------------------------------------

def batch_last_view(views: DataFrame) -> DataFrame:
    """Per customer within one batch: the latest view (greatest item at that time) and the count."""
    v = views.filter(F.col("customerid").isNotNull())
    return v.groupBy("customerid").agg(
        F.max(F.struct(F.col("enqueuedTime").alias("t"), F.col("itemid").alias("item"))).alias("last"),
        F.count(F.lit(1)).alias("views"))


def start_last_view(spark: SparkSession, tables_dir: str, folder: str, trigger: dict | None = None,
                    source: DataFrame | None = None, max_files_per_trigger: int | None = None,
                    view: str | None = None) -> StreamingQuery:
    """Start the stream that keeps each customer's most recent view in ``folder/last_view``.

    ``source`` and ``view`` are as in :func:`start_purchase_upserts`.
    """
    inputs = Inputs(spark, tables_dir)
    create_table(spark.createDataFrame([], LAST_VIEW_SCHEMA), f"{folder}/last_view")
    into_table = merge_into(spark, f"{folder}/last_view", LAST_VIEW_MERGE_SQL, view or view_name("last_view", folder))
    stream = source if source is not None else table_stream(spark, inputs.path("view_messages"), max_files_per_trigger)
    views = decode_views(stream, inputs.view_schema, with_day=False)
    return (views.writeStream.option("checkpointLocation", f"{folder}/checkpoint").trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(lambda batch, batch_id: into_table(batch_last_view(batch), batch_id)).start())


def last_view_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's most recent view time and item, and view count, over the view stream."""
    folder = run_folder(spark, "last_view_per_customer")
    run_to_end(start_last_view(spark, tables_dir, folder))
    return read_snapshot(spark, f"{folder}/last_view")


UPSERT_PURCHASE_LEDGER_SQL = """
WITH src AS (SELECT customerid, itemid, enqueuedTime AS transactiontime, transactionid, partition, sequenceNumber
             FROM ({decoded})),
latest AS (
  SELECT transactionid,
         CASE WHEN min(partition) = max(partition)
              THEN arg_max(struct_pack(customerid, itemid, transactiontime), sequenceNumber)
              ELSE arg_max(struct_pack(customerid, itemid, transactiontime),
                           (epoch_us(transactiontime), partition, sequenceNumber)) END AS v
  FROM src WHERE transactionid IS NOT NULL GROUP BY transactionid)
SELECT CASE WHEN l.transactionid IS NULL THEN b.customerid ELSE l.v.customerid END AS customerid,
       CASE WHEN l.transactionid IS NULL THEN b.itemid ELSE l.v.itemid END AS itemid,
       CASE WHEN l.transactionid IS NULL THEN b.transactiontime ELSE l.v.transactiontime END AS transactiontime,
       b.transactionid
FROM purchase_ledger b LEFT JOIN latest l ON b.transactionid = l.transactionid
UNION ALL
SELECT l.v.customerid, l.v.itemid, l.v.transactiontime, l.transactionid FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM purchase_ledger b WHERE b.transactionid = l.transactionid)
UNION ALL
SELECT customerid, itemid, transactiontime, transactionid FROM src WHERE transactionid IS NULL
"""

COMPACT_KEYED_TABLE_SQL = """
WITH src AS (SELECT DISTINCT * FROM ledger_change_log WHERE batch_id IN (
               SELECT batch_id FROM ledger_batch_log GROUP BY batch_id HAVING NOT bool_or(in_snapshot))),
ranked AS (SELECT *, row_number() OVER (PARTITION BY transactionid ORDER BY batch_id DESC, row_no DESC) AS r FROM src),
latest AS (SELECT * FROM ranked WHERE transactionid IS NOT NULL AND r = 1)
SELECT customerid, itemid, transactiontime, transactionid FROM src WHERE transactionid IS NULL
UNION ALL
SELECT l.customerid, l.itemid, l.transactiontime, l.transactionid
FROM latest l LEFT JOIN purchase_ledger b ON b.transactionid = l.transactionid
UNION ALL
SELECT customerid, itemid, transactiontime, transactionid FROM purchase_ledger b
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.transactionid = b.transactionid)
"""

AUDIT_LAST_PURCHASE_TABLE_SQL = """
SELECT * FROM (
  SELECT customerid, max(seen) AS recorded_time, max(bought) AS ledger_time,
         CASE WHEN max(seen) IS NULL THEN 'missing' WHEN max(bought) IS NULL THEN 'unknown'
              WHEN max(seen) < max(bought) THEN 'behind' ELSE 'ahead' END AS problem
  FROM (SELECT customerid, last_transaction AS seen, NULL AS bought FROM buyer_last_seen
        UNION ALL SELECT customerid, NULL, transactiontime FROM purchase_ledger)
  WHERE customerid IS NOT NULL GROUP BY customerid)
WHERE recorded_time IS DISTINCT FROM ledger_time
"""

LAST_PURCHASE_UPSERT_NEWEST_SQL = """
WITH p AS (SELECT customerid, enqueuedTime AS t FROM ({decoded})),
latest AS (SELECT customerid, max(t) AS t FROM (
             SELECT customerid, last_transaction AS t FROM buyer_last_seen WHERE customerid IS NOT NULL
             UNION ALL SELECT customerid, t FROM p WHERE customerid IS NOT NULL) GROUP BY customerid)
SELECT b.customerid, CASE WHEN b.customerid IS NULL THEN b.last_transaction ELSE l.t END AS last_transaction
FROM buyer_last_seen b LEFT JOIN latest l ON b.customerid = l.customerid
UNION ALL
SELECT l.customerid, l.t FROM latest l WHERE NOT EXISTS (SELECT 1 FROM buyer_last_seen b WHERE b.customerid = l.customerid)
UNION ALL
SELECT NULL, max(t) FROM p WHERE customerid IS NULL HAVING count(*) > 0
"""

LAST_VIEW_PER_CUSTOMER_SQL = """
SELECT customerid, max(enqueuedTime) AS last_view_time,
       max(itemid) FILTER (WHERE enqueuedTime = t_max) AS last_item, count(*) AS views
FROM (SELECT *, max(enqueuedTime) OVER (PARTITION BY customerid) AS t_max FROM ({decoded_views}))
WHERE customerid IS NOT NULL GROUP BY customerid
"""

UPSERT_PURCHASE_LEDGER_SQL = UPSERT_PURCHASE_LEDGER_SQL.format(decoded=DECODED_PURCHASES_SQL)
BACKFILL_PURCHASE_LEDGER_SQL = UPSERT_PURCHASE_LEDGER_SQL
LAST_PURCHASE_UPSERT_NEWEST_SQL = LAST_PURCHASE_UPSERT_NEWEST_SQL.format(decoded=DECODED_PURCHASES_SQL)
LAST_VIEW_PER_CUSTOMER_SQL = LAST_VIEW_PER_CUSTOMER_SQL.format(decoded_views=DECODED_VIEWS_SQL)
