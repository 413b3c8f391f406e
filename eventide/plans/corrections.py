"""Published daily sales that stay right while late and redelivered purchases arrive.

Two tables are kept.  ``first_copies`` holds, per transaction and day of arrival, the earliest copy that
arrived on that day.  ``totals`` holds signed changes: on which day of arrival how many transactions and
how much in sales entered or left a day of sale.  A micro-batch looks only at the transactions it
brings, and adds the difference between their changes with and without it.  That gives the same totals wherever
the stream is cut, in whatever order its parts arrive.  What was known on any day is the sum of the changes up to it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.payload import DECODED_PURCHASES_SQL, decode_purchases
from eventide.functions.time import utc_date
from eventide.operators.upsert import create_table, merge_into
from eventide.plans.inputs import Inputs
from eventide.plans.upserts import view_name
from eventide.session import run_folder
from eventide.sources.messages import table_stream
from eventide.streaming.sinks import batch_table, newest_batch, read_snapshot, run_to_end

#: Sales are added up as decimals, so that taking an amount back leaves no trace of it.  Amounts of 10^28 and more count as missing.
AMOUNT = "DECIMAL(38, 9)"
COPIES_SCHEMA = ("transactionid BIGINT, known_on DATE, "
                 f"copy STRUCT<enqueuedTime: TIMESTAMP, partition: INT, sequenceNumber: BIGINT, amount: {AMOUNT}>")
COPIES_MERGE_SQL = """
SELECT transactionid, known_on, min(copy) AS copy
FROM (SELECT * FROM {base} UNION ALL SELECT * FROM {changes}) GROUP BY transactionid, known_on
"""
TOTALS_SCHEMA = f"known_on DATE, day DATE, transactions BIGINT, amounts BIGINT, sales {AMOUNT}"
TOTALS_MERGE_SQL = f"""
SELECT known_on, day, sum(transactions) AS transactions, sum(amounts) AS amounts, CAST(sum(sales) AS {AMOUNT}) AS sales
FROM (SELECT * FROM {{base}} UNION ALL SELECT * FROM {{changes}}) GROUP BY known_on, day
"""


def arrived(purchases: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Decoded purchases with ``known_on``, the UTC date on which the hub received them (their own time if unknown)."""
    message = ["partition", "sequenceNumber"]
    return (purchases.join(arrivals.select(*message, "arrived_at").dropDuplicates(message), message, "left")
            .withColumn("known_on", utc_date(F.coalesce("arrived_at", "enqueuedTime"))))


def first_copy_by_arrival(purchases: DataFrame) -> DataFrame:
    """The earliest copy of each transaction among those that arrived on the same day."""
    amount = F.expr(f"try_cast(totalsaleamount AS {AMOUNT})").alias("amount")
    return (purchases.where("transactionid IS NOT NULL").groupBy("transactionid", "known_on")
            .agg(F.min(F.struct("enqueuedTime", "partition", "sequenceNumber", amount)).alias("copy")))


def signed_changes(copies: DataFrame, sign: int = 1) -> DataFrame:
    """What each transaction adds to its day of sale, and takes back when an earlier copy replaces the one known so far."""
    order = Window.partitionBy("transactionid").orderBy("known_on")
    before = F.min("copy").over(order.rowsBetween(Window.unboundedPreceding, -1))
    steps = copies.withColumn("before", before).where("before IS NULL OR copy < before")
    turns = steps.select("known_on", F.explode(F.array(F.struct("copy", F.lit(sign).alias("sign")),
                                                       F.struct(F.col("before").alias("copy"), F.lit(-sign).alias("sign")))).alias("turn"))
    amount, signed = F.col("turn.copy.amount"), F.col("turn.sign")
    return turns.where("turn.copy IS NOT NULL").groupBy("known_on", utc_date("turn.copy.enqueuedTime").alias("day")).agg(
        F.sum(signed).alias("transactions"), F.sum(F.when(amount.isNotNull(), signed).otherwise(0)).alias("amounts"),
        F.coalesce(F.sum(F.when(signed > 0, amount).otherwise(-amount)), F.lit(0)).cast(AMOUNT).alias("sales"))


def known_totals(totals: DataFrame) -> DataFrame:
    """``known_on, day, transactions, total_sales`` for every day of arrival and every day of sale known by then."""
    dates = totals.select("known_on").distinct()
    order = Window.partitionBy("day").orderBy("known_on")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = totals.where("day IS NOT NULL").select(
        "day", "known_on", F.lead("known_on").over(order).alias("next"), *[F.sum(c).over(upto).alias(c) for c in ("transactions", "amounts", "sales")])
    last = dates.agg(F.max("known_on").alias("last"))
    holds = F.sequence("known_on", F.coalesce(F.date_sub("next", 1), "last"))
    return (sums.where("transactions > 0").crossJoin(F.broadcast(last))  # one row
            .withColumn("known_on", F.explode(holds)).join(dates, "known_on", "left_semi")
            .select("known_on", "day", "transactions", F.when(F.col("amounts") > 0, F.col("sales").cast("double")).alias("total_sales")))


def start_daily_corrections(spark: SparkSession, tables_dir: str, folder: str, view: str | None = None, trigger: dict | None = None,
                            source: DataFrame | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream that keeps ``folder/first_copies`` and ``folder/totals`` up to date with every micro-batch.

    ``source`` is any stream of purchase messages; without it the purchase table is replayed.  A replayed
    micro-batch starts from the same earlier tables again and changes nothing.  ``known_totals`` of the
    SQL view, or of the newest result, gives the published figures at any time.
    """
    inputs = Inputs(spark, tables_dir)
    copies, totals = f"{folder}/first_copies", f"{folder}/totals"
    create_table(spark.createDataFrame([], COPIES_SCHEMA), copies)
    create_table(spark.createDataFrame([], TOTALS_SCHEMA), totals)
    into_copies = merge_into(spark, copies, COPIES_MERGE_SQL, view_name("first_copies", folder))
    into_totals = merge_into(spark, totals, TOTALS_MERGE_SQL, view or view_name("daily_totals", folder))

    def correct(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = arrived(batch, inputs.table("purchase_arrivals")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            new = first_copy_by_arrival(batch)
            stored = session.read.parquet(batch_table(copies, newest_batch(session, copies, before=batch_id)))
            old = stored.join(new.select("transactionid").distinct(), "transactionid", "left_semi")
            merged = session.sql(COPIES_MERGE_SQL, base=old, changes=new)
            # a day counts as known as soon as any message arrives on it, readable or not
            days = batch.select("known_on").distinct().selectExpr(
                "known_on", "CAST(NULL AS DATE) AS day", "0L AS transactions", "0L AS amounts", f"CAST(0 AS {AMOUNT}) AS sales")
            into_totals(signed_changes(merged).unionAll(signed_changes(old, -1)).unionAll(days), batch_id)
            into_copies(new, batch_id)
        finally:
            batch.unpersist()

    stream = source if source is not None else table_stream(spark, inputs.path("purchase_messages"), max_files_per_trigger)
    return (decode_purchases(stream, inputs.purchase_schema, with_local=False).writeStream.option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**(trigger or {"availableNow": True})).foreachBatch(correct).start())


def correct_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions and sales per day of sale, as known on each day on which purchase messages arrived."""
    folder = run_folder(spark, "correct_daily_sales")
    run_to_end(start_daily_corrections(spark, tables_dir, folder))
    return known_totals(read_snapshot(spark, f"{folder}/totals"))


CORRECT_DAILY_SALES_SQL = f"""
WITH m AS (SELECT d.*, CAST(timezone('UTC', coalesce(a.arrived_at, d.enqueuedTime)) AS DATE) AS arrived
           FROM ({DECODED_PURCHASES_SQL}) d LEFT JOIN purchase_arrivals a USING (partition, sequenceNumber)),
k AS (SELECT DISTINCT arrived AS known_on FROM m),
f AS (SELECT known_on, transactionid, min(enqueuedTime) AS first_time,
             arg_min(struct_pack(totalsaleamount), (epoch_us(enqueuedTime), partition, sequenceNumber)) AS copy
      FROM k JOIN m ON arrived <= known_on WHERE transactionid IS NOT NULL GROUP BY ALL)
SELECT known_on, CAST(timezone('UTC', first_time) AS DATE) AS day, count(*) AS transactions, sum(copy.totalsaleamount) AS total_sales
FROM f GROUP BY ALL
"""
