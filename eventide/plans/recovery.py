"""Recovering purchases that strict parsing leaves without some of their fields.

Producers now and then put a byte order mark before the payload, misspell the case of ``transaction``, leave
that level out, or quote numbers.  Such messages land with null fields and their sales are missing from every
total.  This job reads the incomplete messages again with looser rules and keeps what it finds apart from the
landed table, so each repair can be traced to its message.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from eventide.functions.payload import PURCHASE_FIELDS, PURCHASE_ROOT, body_text, parse_payload
from eventide.plans.inputs import Inputs
from eventide.session import run_folder

MESSAGE = ("partition", "sequenceNumber", "enqueuedTime")
_INTEGER = r"-?(?:0|[1-9][0-9]*)"
#: Text that counts as a number of each type: a whole JSON number, for integers one without fraction or exponent.
NUMBER_TEXT = {LongType(): rf"\A{_INTEGER}\z", DoubleType(): rf"\A{_INTEGER}(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"}


def object_text(body: Column) -> Column:
    """Message bytes from the first ``{`` on, as text; null if there is none."""
    start = F.instr(F.decode(body, "ISO-8859-1"), "{")  # one character per byte, so that stray bytes cannot hide it
    return F.when(start > 0, F.substring(body, start, F.length(body)).cast("string"))


def find_object(text: Column, name: str) -> Column:
    """The text of the object under the root member ``name``, else under one that differs in case only, else all of ``text``.

    Null if ``text`` is not exactly one JSON object.  Of several objects under ``name`` the last one counts,
    as in strict parsing; of those that differ in case, the first.
    """
    values, kinds = parse_payload(text, "MAP<STRING, STRING>"), parse_payload(text, "MAP<STRING, VARIANT>")
    # a string that holds an object's text is no object; only the variant can tell the two apart (null: repeated names)
    types = F.coalesce(F.transform(F.map_values(kinds), F.schema_of_variant), F.array().cast("array<string>"))
    members = F.arrays_zip(F.map_keys(values).alias("name"), F.map_values(values).alias("text"), types.alias("type"))
    objects = F.filter(members, lambda m: (F.lower(m["name"]) == name) & m["text"].startswith("{")
                       & F.coalesce(m["type"].startswith("OBJECT"), F.lit(True)))
    exact = F.filter(objects, lambda m: m["name"] == name)
    return F.when(values.isNotNull(), F.coalesce(F.try_element_at(exact, F.lit(-1))["text"], F.get(objects, F.lit(0))["text"], text))


def read_loosely(text: Column, fields: StructType) -> dict[str, Column]:
    """The fields of an object's text by name; quoted numbers count as numbers."""
    strict = parse_payload(text, fields)
    texts = parse_payload(text, StructType([StructField(f.name, StringType()) for f in fields]))
    return {f.name: F.coalesce(strict[f.name], F.when(texts[f.name].rlike(NUMBER_TEXT[f.dataType]), texts[f.name].try_cast(f.dataType)))
            if f.dataType in NUMBER_TEXT else strict[f.name] for f in fields}


def reread_incomplete(messages: DataFrame, schema: StructType) -> DataFrame:
    """Each message that strict parsing leaves without a field, once, as the looser rules read it.

    Gives the message's position, time and ``body``, the purchase fields, and ``recovered``: the names of the
    fields that only the looser rules fill, in ascending order.  Fields filled before keep their values.
    """
    fields = StructType([schema[PURCHASE_ROOT].dataType[name] for name in PURCHASE_FIELDS])
    strict = parse_payload(body_text("body"), schema)[PURCHASE_ROOT]
    missing = F.array_compact(F.array(*(F.when(strict[name].isNull(), name) for name in sorted(PURCHASE_FIELDS))))
    incomplete = (messages.select(*MESSAGE, "body", strict.alias("strict"), missing.alias("missing")).where(F.size("missing") > 0)
                  .dropDuplicates(["partition", "sequenceNumber"])
                  .withColumn("purchase", find_object(object_text(F.col("body")), PURCHASE_ROOT)))
    loose = read_loosely(F.col("purchase"), fields)
    found = incomplete.select(*MESSAGE, "body", "missing", *(F.coalesce(F.col("strict")[n], loose[n]).alias(n) for n in PURCHASE_FIELDS))
    filled = F.array_compact(F.array(*(F.when(F.col(n).isNotNull(), n) for n in PURCHASE_FIELDS)))
    return found.withColumn("recovered", F.array_intersect("missing", filled)).drop("missing")


def recover_purchases(messages: DataFrame, schema: StructType, folder: str) -> DataFrame:
    """Write ``folder/recovered`` and ``folder/unread`` and return the recovered purchases.

    ``unread`` takes the messages in which not one purchase field can be read, with their raw body.
    """
    read = reread_incomplete(messages, schema).persist(StorageLevel.MEMORY_AND_DISK)  # incomplete messages only
    try:
        read.where(F.size("recovered") > 0).drop("body").write.parquet(f"{folder}/recovered")
        read.where(F.coalesce(*(F.col(n).cast("string") for n in PURCHASE_FIELDS)).isNull()).select(*MESSAGE, "body").write.parquet(f"{folder}/unread")
    finally:
        read.unpersist()
    return messages.sparkSession.read.parquet(f"{folder}/recovered")


def recover_unread_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases whose fields a second, looser reading fills, with the names of those fields."""
    inputs = Inputs(spark, tables_dir)
    return recover_purchases(inputs.messages("purchase_messages"), inputs.purchase_schema, run_folder(spark, "recover_unread_purchases"))
