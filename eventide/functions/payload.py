"""Payload decoding: message bytes to typed fields.

The body is read as UTF-8 text and parsed with ``from_json`` against a fixed schema, which is
how the landing jobs read it.  Spark's parser gives the field semantics the jobs rely on:

* text that is not one JSON object (empty, truncated, invalid bytes, ``null``, ``[]``,
  markup) gives a null struct;
* member names match case-sensitively, so ``Transaction`` is not ``transaction``;
* a field of the wrong JSON type is null on its own (a quoted number is not a number; an
  integer is a valid double);
* a string field holding another JSON value gets that value's compact JSON text;
* unknown members are ignored.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from eventide.functions.time import utc_date, wall_time

# Declared payload schemas; the same types that Spark infers from the sample documents.
PURCHASE_PAYLOAD = (
    "STRUCT<transaction: STRUCT<customerid: BIGINT, itemid: BIGINT, state: STRING, "
    "totalsaleamount: DOUBLE, transactionid: BIGINT>>"
)
VIEW_PAYLOAD = "STRUCT<itemview: STRUCT<customerid: BIGINT, itemid: BIGINT>>"

PURCHASE_ROOT = "transaction"
VIEW_ROOT = "itemview"
PURCHASE_FIELDS = ("transactionid", "customerid", "itemid", "state", "totalsaleamount")
VIEW_FIELDS = ("customerid", "itemid")

#: Set behind a text in an array, this shows that the text before it was one whole value.
END_MARK = "\u0003 end of text"


def body_text(body: Column | str = "body") -> Column:
    """Message bytes as text (as they are; :func:`parse_payload` rejects invalid UTF-8)."""
    c = F.col(body) if isinstance(body, str) else body
    return c.cast("string")


def parse_payload(text: Column, schema: StructType | DataType | str) -> Column:
    """Parse text that is exactly one JSON object into a struct; anything else becomes null.

    Invalid UTF-8, text after the object, single quotes and numbers like ``NaN`` are not JSON.
    """
    if not isinstance(schema, str):
        schema = schema.simpleString() if not isinstance(schema, StructType) else schema
    followed = F.concat(F.lit("["), text, F.lit(f",{json.dumps(END_MARK)}]"))
    alone = F.get_json_object(followed, "$[1]") == END_MARK
    return F.from_json(F.when(F.is_valid_utf8(text) & alone, text), schema,
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def decode_messages(messages: DataFrame, schema: StructType | str, root: str, fields: tuple[str, ...],
                    keep: tuple[str, ...] = ("partition", "sequenceNumber", "enqueuedTime")) -> DataFrame:
    """Envelope rows to one row per message with the payload fields lifted to columns.

    Works on batch and streaming input alike; nothing is dropped.
    """
    data = parse_payload(body_text("body"), schema)
    lifted = [data[root][f].alias(f) for f in fields]
    return messages.select(*[F.col(k) for k in keep], *lifted)


def decode_purchases(messages: DataFrame, schema: StructType | str = PURCHASE_PAYLOAD,
                     with_local: bool = True) -> DataFrame:
    """Purchase messages to (partition, sequenceNumber, enqueuedTime, transactionid, customerid,
    itemid, state, totalsaleamount[, local_time, utc_day])."""
    out = decode_messages(messages, schema, PURCHASE_ROOT, PURCHASE_FIELDS)
    if with_local:
        out = out.withColumns({"local_time": wall_time("enqueuedTime"), "utc_day": utc_date("enqueuedTime")})
    return out


def decode_views(messages: DataFrame, schema: StructType | str = VIEW_PAYLOAD, with_day: bool = True) -> DataFrame:
    """View messages to (partition, sequenceNumber, enqueuedTime, customerid, itemid[, utc_day])."""
    out = decode_messages(messages, schema, VIEW_ROOT, VIEW_FIELDS)
    if with_day:
        out = out.withColumn("utc_day", utc_date("enqueuedTime"))
    return out


# DuckDB statements that decode the same way, used as test oracles.  They read the raw
# tables `purchase_messages` and `view_messages`.
_JSON_TEXT = "try(decode(body))"

DECODED_PURCHASES_SQL = f"""
SELECT partition, sequenceNumber, enqueuedTime,
       CASE WHEN json_type(t, '$.transactionid') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract(t, '$.transactionid') AS BIGINT) END AS transactionid,
       CASE WHEN json_type(t, '$.customerid') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract(t, '$.customerid') AS BIGINT) END AS customerid,
       CASE WHEN json_type(t, '$.itemid') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract(t, '$.itemid') AS BIGINT) END AS itemid,
       CASE WHEN json_type(t, '$.state') = 'VARCHAR' THEN json_extract_string(t, '$.state')
            WHEN json_type(t, '$.state') IN ('NULL') OR json_type(t, '$.state') IS NULL THEN NULL
            ELSE CAST(json_extract(t, '$.state') AS VARCHAR) END AS state,
       CASE WHEN json_type(t, '$.totalsaleamount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(t, '$.totalsaleamount') AS DOUBLE) END AS totalsaleamount
FROM (
  SELECT *, CASE WHEN json_type(j, '$.transaction') = 'OBJECT' THEN json_extract(j, '$.transaction') END AS t
  FROM (
    SELECT *, CASE WHEN json_valid({_JSON_TEXT}) AND json_type({_JSON_TEXT}) = 'OBJECT'
                   THEN CAST({_JSON_TEXT} AS JSON) END AS j
    FROM purchase_messages
  )
)
"""

DECODED_VIEWS_SQL = f"""
SELECT partition, sequenceNumber, enqueuedTime,
       CASE WHEN json_type(t, '$.customerid') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract(t, '$.customerid') AS BIGINT) END AS customerid,
       CASE WHEN json_type(t, '$.itemid') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract(t, '$.itemid') AS BIGINT) END AS itemid
FROM (
  SELECT *, CASE WHEN json_type(j, '$.itemview') = 'OBJECT' THEN json_extract(j, '$.itemview') END AS t
  FROM (
    SELECT *, CASE WHEN json_valid({_JSON_TEXT}) AND json_type({_JSON_TEXT}) = 'OBJECT'
                   THEN CAST({_JSON_TEXT} AS JSON) END AS j
    FROM view_messages
  )
)
"""
