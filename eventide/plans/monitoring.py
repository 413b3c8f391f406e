"""Monitoring the input streams: late arrivals and per-partition progress.

A message is late when an earlier message of its hub partition (lower sequence number) already
carried an enqueue time more than the allowed lateness after its own.  Those are the messages a
watermarked job may drop.  The running maximum per partition is computed in sequence blocks
(:func:`eventide.operators.ordering.prior_max`), so a partition holding a crawler's share of
the traffic is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import seconds_between
from eventide.operators.ordering import prior_max
from eventide.plans.inputs import Inputs
from eventide.session import run_folder

STREAMS = (("purchase", "purchase_messages"), ("view", "view_messages"))


def _envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    parts = [inputs.messages(table).select(F.lit(stream).alias("stream"), "partition", "sequenceNumber", "enqueuedTime")
             for stream, table in STREAMS]
    return parts[0].unionByName(parts[1])


def late_messages(envelopes: DataFrame, lateness_s: float = 30.0) -> DataFrame:
    """Rows whose enqueue time lies more than ``lateness_s`` behind an earlier message of their
    stream and partition, with ``lag_seconds``."""
    with_prior = prior_max(envelopes, ["stream", "partition"], "sequenceNumber", "enqueuedTime")
    lag = seconds_between("prior_max", "enqueuedTime")
    return with_prior.filter(lag > F.lit(lateness_s)).select(
        "stream", "partition", "sequenceNumber", "enqueuedTime", lag.alias("lag_seconds"))


def late_message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late messages of both streams, written to their own quarantine table."""
    path = f"{run_folder(spark, 'late_message_quarantine')}/quarantine"
    late_messages(_envelopes(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def partition_progress_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stream and partition: messages, positions, repeats, last position, time range, late rows."""
    env = _envelopes(spark, tables_dir)
    stats = env.groupBy("stream", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("sequenceNumber").alias("positions"),
        F.max("sequenceNumber").alias("max_sequence"),
        F.min("enqueuedTime").alias("first_time"),
        F.max("enqueuedTime").alias("last_time"))
    late = late_messages(env).groupBy("stream", "partition").agg(F.count(F.lit(1)).alias("late"))
    return stats.join(late, ["stream", "partition"], "left").select(
        "stream", "partition", "messages", "positions",
        (F.col("messages") - F.col("positions")).alias("repeated"),
        "max_sequence", "first_time", "last_time", F.coalesce("late", F.lit(0)).alias("late"))


_ENVELOPES_SQL = """
SELECT 'purchase' AS stream, partition, sequenceNumber, enqueuedTime FROM purchase_messages
UNION ALL
SELECT 'view' AS stream, partition, sequenceNumber, enqueuedTime FROM view_messages
"""

LATE_MESSAGE_QUARANTINE_SQL = f"""
SELECT stream, partition, sequenceNumber, enqueuedTime,
       (epoch_us(prior_max) - epoch_us(enqueuedTime)) / 1e6 AS lag_seconds
FROM (SELECT *, max(enqueuedTime) OVER (PARTITION BY stream, partition ORDER BY sequenceNumber
                                        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM ({_ENVELOPES_SQL}))
WHERE (epoch_us(prior_max) - epoch_us(enqueuedTime)) > 30000000
"""

PARTITION_PROGRESS_REPORT_SQL = f"""
SELECT s.stream, s.partition, messages, positions, messages - positions AS repeated, max_sequence,
       first_time, last_time, coalesce(l.late, 0) AS late
FROM (SELECT stream, partition, count(*) AS messages, count(DISTINCT sequenceNumber) AS positions,
             max(sequenceNumber) AS max_sequence, min(enqueuedTime) AS first_time, max(enqueuedTime) AS last_time
      FROM ({_ENVELOPES_SQL}) GROUP BY 1, 2) s
LEFT JOIN (SELECT stream, partition, count(*) AS late FROM ({LATE_MESSAGE_QUARANTINE_SQL}) GROUP BY 1, 2) l
  ON s.stream = l.stream AND s.partition = l.partition
"""
