"""Upkeep of landed tables: fewer files per day, and wider payload schemas.

Both jobs read a landed table, write a new one beside it and then point an SQL view at the result, so
readers of the view see either all of the old table or all of the new one.  The landing itself goes on
appending to its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.functions.payload import DECODED_PURCHASES_SQL, PURCHASE_FIELDS, PURCHASE_ROOT, parse_payload
from eventide.operators.upsert import point_view
from eventide.plans.inputs import Inputs
from eventide.plans.landing import LANDED_COLUMNS, land_messages, read_landed
from eventide.plans.upserts import view_name
from eventide.session import run_folder
from eventide.sources.samples import sample_schema

EXTENDED_SAMPLE = "purchase_sample_extended.json"
#: Messages that one file of a compacted day holds, about.
ROWS_PER_FILE = 1_000_000


def compact_landed(spark: SparkSession, landed: DataFrame, landing: str, target: str, view: str,
                   rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite landed messages as few files per day, each hub message once, and return what ``view`` then shows.

    ``landed`` is what readers see so far: the table in the folder ``landing``, or the view of an earlier run.
    The new table in ``target`` holds each hub partition up to a position.  Messages of a partition land in
    the order of their sequence numbers, so the view adds those that the landing has appended, or will
    append, behind these positions, until the next run takes them in.
    """
    held = landed.groupBy("partition").agg(F.max("sequenceNumber").alias("last")).collect()  # one row per hub partition
    place = " ".join(f"WHEN {row.partition} THEN {row.last}" for row in held)
    newer = f"sequenceNumber > CASE partition {place} ELSE -1 END" if held else "true"
    rows = landed.where(f"NOT ({newer})")
    # copies of a message fall on the same day, so one shuffle brings them together and each day's files too
    days = rows.groupBy(F.col("dateColumn").alias("day")).agg(F.ceil(F.count("*") / rows_per_file).alias("files"))
    (rows.join(F.broadcast(days), F.col("dateColumn").eqNullSafe(F.col("day")))  # one row per day
     .withColumn("file", F.pmod(F.xxhash64("partition", "sequenceNumber"), "files"))
     .repartition("dateColumn", "file").dropDuplicates(["dateColumn", "file", "partition", "sequenceNumber"])
     .select(*LANDED_COLUMNS).write.partitionBy("dateColumn").parquet(target))
    point_view(spark, view, target, landing, columns=", ".join(LANDED_COLUMNS), where=newer)
    return spark.table(view)


def compact_landed_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed purchase table rewritten with few files per day and each hub message once."""
    landed, folder, _ = land_messages(spark, tables_dir, "purchase_messages", "compact_landed_purchases")
    return compact_landed(spark, landed, f"{folder}/table", f"{folder}/compacted", view_name("landed_purchases", folder))


def reparse_landed(spark: SparkSession, landed: DataFrame, schema: StructType, target: str, view: str) -> DataFrame:
    """Parse the text of landed messages again with another payload schema, and point ``view`` at the result.

    Every landed row comes back once, with its raw body and text for later schemas.  Messages that land
    meanwhile get in with the next run.
    """
    (landed.withColumn("data", parse_payload(F.col("json"), schema)).select(*LANDED_COLUMNS)
     .write.partitionBy("dateColumn").parquet(target))
    point_view(spark, view, target, columns=", ".join(LANDED_COLUMNS))
    return read_landed(spark, target, schema)


def reparse_landed_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed purchases with the members that only the extended sample document lists as columns too."""
    landed, folder, _ = land_messages(spark, tables_dir, "purchase_messages", "reparse_landed_purchases")
    schema = sample_schema(Inputs(spark, tables_dir).table("payload_samples"), EXTENDED_SAMPLE)
    wider = reparse_landed(spark, landed, schema, f"{folder}/reparsed", view_name("landed_purchases", folder))
    extra = [f for f in schema[PURCHASE_ROOT].dataType.names if f not in PURCHASE_FIELDS]
    return wider.select("partition", "sequenceNumber", "dateColumn", *(F.col(f"data.{PURCHASE_ROOT}.{f}") for f in (*PURCHASE_FIELDS, *extra)))


def _text_member(name: str) -> str:
    return (f"CASE WHEN json_type(t, '$.{name}') = 'VARCHAR' THEN json_extract_string(t, '$.{name}') "
            f"WHEN json_type(t, '$.{name}') <> 'NULL' THEN CAST(json_extract(t, '$.{name}') AS VARCHAR) END AS {name}")


REPARSE_LANDED_PURCHASES_SQL = DECODED_PURCHASES_SQL.replace(
    "SELECT partition, sequenceNumber, enqueuedTime,", "SELECT partition, sequenceNumber, CAST(timezone('UTC', enqueuedTime) AS DATE) AS dateColumn,", 1).replace(
    "AS totalsaleamount\n", f"AS totalsaleamount,\n       {_text_member('channel')},\n       {_text_member('currency')},\n       {_text_member('note')}\n", 1)

COMPACT_LANDED_PURCHASES_SQL = """
SELECT DISTINCT body, partition, "offset", sequenceNumber, partitionKey, timezone('America/New_York', enqueuedTime) AS enqueuedTime,
       CAST(timezone('UTC', enqueuedTime) AS DATE) AS dateColumn
FROM purchase_messages
"""
"""The landed messages without the columns that follow from the body."""
