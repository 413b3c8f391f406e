"""Routing the messages of both hubs by what they contain.

Producers now and then send a view to the purchase hub or the other way round.  One stream reads both
hubs and writes each message to the purchase table, the view table or the rejects, whichever fits its
payload, so a misrouted message still reaches the table it belongs to.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventide.functions.payload import PURCHASE_ROOT, VIEW_ROOT, body_text, parse_payload
from eventide.plans.inputs import Inputs
from eventide.session import run_folder
from eventide.sources.messages import from_positions, table_stream
from eventide.streaming.sinks import batch_table, run_to_end

#: Each hub's name, which is also its table's, and the payload member that its messages have.
ROOTS = {"purchase": PURCHASE_ROOT, "view": VIEW_ROOT}
REJECT = "reject"
ENVELOPE = ("hub", "partition", "sequenceNumber", "enqueuedTime")


def message_target(data: Column, hub: Column) -> Column:
    """The table for a parsed message: by its content, and by its hub if it holds both kinds."""
    target = F.lit(REJECT)
    for name, root in reversed(ROOTS.items()):
        target = F.when(data[root].isNotNull(), name).otherwise(target)
    for name, root in ROOTS.items():
        target = F.when((hub == name) & data[root].isNotNull(), name).otherwise(target)
    return target


def route_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    """Messages of both hubs (with ``hub``), with their parsed payload ``data`` and their ``target``."""
    parsed = messages.withColumn("data", parse_payload(body_text("body"), schema))
    return parsed.withColumn("target", message_target(F.col("data"), F.col("hub")))


def start_routing(spark: SparkSession, tables_dir: str, folder: str, sources: dict[str, DataFrame] | None = None,
                  starts: dict[str, dict[int, int]] | None = None, trigger: dict | None = None,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream that writes ``folder/purchase``, ``folder/view`` and ``folder/reject``.

    ``sources`` gives a stream of messages per hub (``purchase``, ``view``); a hub without one is replayed
    from its table.  ``starts`` gives, per hub, the first sequence number to read of each partition; what is
    not listed is read from its beginning.  Each micro-batch has its own folder in every table, which a
    replay after a failure writes anew.  Rejects keep their raw body.
    """
    inputs = Inputs(spark, tables_dir)
    schema = StructType(inputs.purchase_schema.fields + inputs.view_schema.fields)
    both = None
    for hub in ROOTS:
        stream = (sources or {}).get(hub)
        stream = stream if stream is not None else table_stream(spark, inputs.path(f"{hub}_messages"), max_files_per_trigger)
        stream = from_positions(stream, (starts or {}).get(hub)).withColumn("hub", F.lit(hub))
        both = stream if both is None else both.unionByName(stream)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for target, columns in {**{hub: f"data.{root}.*" for hub, root in ROOTS.items()}, REJECT: "body"}.items():
                (batch.where(F.col("target") == target).select(*ENVELOPE, columns)
                 .write.mode("overwrite").parquet(batch_table(f"{folder}/{target}", batch_id)))
        finally:
            batch.unpersist()

    return (route_messages(both, schema).writeStream.option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**(trigger or {"availableNow": True})).foreachBatch(write).start())


def read_routed(spark: SparkSession, folder: str) -> DataFrame:
    """All messages that were routed into the tables of ``folder``, with the table of each."""
    ids = {hub: ("customerid", "itemid") for hub in ROOTS} | {REJECT: ("NULL", "NULL")}
    tables = [spark.read.parquet(f"{folder}/{target}").selectExpr(
        *ENVELOPE, f"'{target}' AS target", f"CAST({customer} AS BIGINT) AS customerid", f"CAST({item} AS BIGINT) AS itemid")
        for target, (customer, item) in ids.items()]
    return tables[0].unionByName(tables[1]).unionByName(tables[2])


def route_hub_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of both hubs with the table it was written to and the ids it carries."""
    folder = run_folder(spark, "route_hub_messages")
    run_to_end(start_routing(spark, tables_dir, folder))
    return read_routed(spark, folder)


def _routed_sql(hub: str, other: str) -> str:
    def is_object(root: str) -> str:
        return f"json_type(j, '$.{root}') = 'OBJECT'"

    def field(name: str) -> str:
        return f"CASE WHEN json_type(o, '$.{name}') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(o, '$.{name}') AS BIGINT) END AS {name}"

    return f"""
SELECT '{hub}' AS hub, partition, sequenceNumber, enqueuedTime, target, {field("customerid")}, {field("itemid")}
FROM (
  SELECT *, CASE target WHEN 'purchase' THEN json_extract(j, '$.{PURCHASE_ROOT}') WHEN 'view' THEN json_extract(j, '$.{VIEW_ROOT}') END AS o
  FROM (
    SELECT *, CASE WHEN {is_object(ROOTS[hub])} THEN '{hub}' WHEN {is_object(ROOTS[other])} THEN '{other}' ELSE '{REJECT}' END AS target
    FROM (
      SELECT *, CASE WHEN json_valid(try(decode(body))) AND json_type(try(decode(body))) = 'OBJECT'
                     THEN CAST(try(decode(body)) AS JSON) END AS j
      FROM {hub}_messages)))
"""


ROUTE_HUB_MESSAGES_SQL = _routed_sql("purchase", "view") + "UNION ALL" + _routed_sql("view", "purchase")
