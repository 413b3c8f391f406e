"""Decoding and validating the raw inputs: message payloads, sample documents, territory files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.payload import (
    DECODED_PURCHASES_SQL, DECODED_VIEWS_SQL, PURCHASE_FIELDS, PURCHASE_PAYLOAD, PURCHASE_ROOT,
    VIEW_FIELDS, VIEW_PAYLOAD, VIEW_ROOT, body_text, decode_purchases, decode_views, parse_payload)
from eventide.plans.inputs import Inputs
from eventide.sources.samples import leaf_fields
from eventide.sources.territories import PARSED_TERRITORIES_SQL, TERRITORY_LINE_CONFLICTS_SQL, line_conflicts, parse_territory_lines


def decode_purchase_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase message with typed payload fields, New York wall time and UTC day."""
    return decode_purchases(Inputs(spark, tables_dir).messages("purchase_messages"), PURCHASE_PAYLOAD)


def decode_view_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item-view message with typed payload fields and UTC day."""
    return decode_views(Inputs(spark, tables_dir).messages("view_messages"), VIEW_PAYLOAD)


def parse_territory_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The territory files' lines as (file_name, line_no, state, territory) rows."""
    return parse_territory_lines(Inputs(spark, tables_dir).table("territory_file"))


def territory_line_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States listed more than once in a territory file, or listed without a territory."""
    return line_conflicts(parse_territory_file(spark, tables_dir))


def infer_payload_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leaf fields and inferred Spark types of every sample payload document."""
    return leaf_fields(Inputs(spark, tables_dir).table("payload_samples"))


def payload_outcomes(messages: DataFrame, schema: str, root: str, fields: tuple[str, ...]) -> DataFrame:
    """Classify each message: 'unparsable', 'no_root', 'incomplete' or 'complete'."""
    text = body_text("body")
    is_object = parse_payload(text, "MAP<STRING, STRING>").isNotNull()
    data = parse_payload(text, schema)[root]
    any_null = F.lit(False)
    for f in fields:
        any_null = any_null | data[f].isNull()
    outcome = (F.when(~is_object, "unparsable")
               .when(data.isNull(), "no_root")
               .when(any_null, "incomplete")
               .otherwise("complete"))
    return messages.select(outcome.alias("outcome"))


def payload_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message counts per stream and payload outcome, to validate both hubs."""
    inputs = Inputs(spark, tables_dir)
    p = payload_outcomes(inputs.messages("purchase_messages"), PURCHASE_PAYLOAD, PURCHASE_ROOT, PURCHASE_FIELDS)
    v = payload_outcomes(inputs.messages("view_messages"), VIEW_PAYLOAD, VIEW_ROOT, VIEW_FIELDS)
    both = p.withColumn("stream", F.lit("purchase")).unionByName(v.withColumn("stream", F.lit("view")))
    return both.groupBy("stream", "outcome").agg(F.count(F.lit(1)).alias("messages"))


DECODE_PURCHASE_MESSAGES_SQL = f"""
SELECT partition, sequenceNumber, enqueuedTime, transactionid, customerid, itemid, state, totalsaleamount,
       timezone('America/New_York', enqueuedTime) AS local_time,
       CAST(timezone('UTC', enqueuedTime) AS DATE) AS utc_day
FROM ({DECODED_PURCHASES_SQL}) p
"""

DECODE_VIEW_MESSAGES_SQL = f"""
SELECT partition, sequenceNumber, enqueuedTime, customerid, itemid,
       CAST(timezone('UTC', enqueuedTime) AS DATE) AS utc_day
FROM ({DECODED_VIEWS_SQL}) v
"""

PARSE_TERRITORY_FILE_SQL = PARSED_TERRITORIES_SQL

_OUTCOME_TEMPLATE = """
SELECT '{stream}' AS stream,
       CASE WHEN j IS NULL THEN 'unparsable'
            WHEN json_type(j, '$.{root}') IS DISTINCT FROM 'OBJECT' THEN 'no_root'
            WHEN {incomplete} THEN 'incomplete'
            ELSE 'complete' END AS outcome
FROM (
  SELECT CASE WHEN json_valid(try(decode(body))) AND json_type(try(decode(body))) = 'OBJECT'
              THEN CAST(try(decode(body)) AS JSON) END AS j
  FROM {table}
)
"""


def _incomplete_sql(root: str, fields: dict[str, tuple[str, ...]]) -> str:
    parts = []
    for f, types in fields.items():
        allowed = ", ".join(f"'{t}'" for t in types)
        parts.append(f"coalesce(json_type(j, '$.{root}.{f}'), 'NULL') NOT IN ({allowed})")
    return " OR ".join(parts)


_INT = ("BIGINT", "UBIGINT")
PAYLOAD_QUALITY_REPORT_SQL = f"""
SELECT stream, outcome, count(*) AS messages FROM (
{_OUTCOME_TEMPLATE.format(stream='purchase', root='transaction', table='purchase_messages', incomplete=_incomplete_sql(
    'transaction', {'transactionid': _INT, 'customerid': _INT, 'itemid': _INT,
                    'state': ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY'),
                    'totalsaleamount': _INT + ('DOUBLE',)}))}
UNION ALL
{_OUTCOME_TEMPLATE.format(stream='view', root='itemview', table='view_messages', incomplete=_incomplete_sql(
    'itemview', {'customerid': _INT, 'itemid': _INT}))}
) GROUP BY stream, outcome
"""

INFER_PAYLOAD_SCHEMA_SQL = """
SELECT file_name, field_path, spark_type, position FROM (
  SELECT file_name, substr(t.fullkey, 3) AS field_path, t.type AS json_type,
         CASE WHEN t.type IN ('BIGINT', 'UBIGINT') THEN 'bigint'
              WHEN t.type = 'DOUBLE' THEN 'double'
              WHEN t.type = 'BOOLEAN' THEN 'boolean'
              ELSE 'string' END AS spark_type,
         CAST(row_number() OVER (PARTITION BY file_name, t.path ORDER BY t.key) AS INTEGER) AS position
  FROM payload_samples, json_tree(doc) t
  WHERE t.key IS NOT NULL
) WHERE json_type NOT IN ('OBJECT', 'ARRAY')
"""
