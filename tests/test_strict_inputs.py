"""Inputs that must not be lost or misread: malformed payloads, deep documents, data after a restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.functions.payload import decode_purchases
from eventide.plans.decoding import payload_outcomes
from eventide.functions.payload import PURCHASE_FIELDS, PURCHASE_PAYLOAD, PURCHASE_ROOT
from eventide.plans.windows import start_windowed
from eventide.sources.samples import leaf_fields
from eventide.streaming.sinks import run_to_end

# Made-up bodies: one good message, then deliberately malformed ones.
GOOD = b'{"transaction": {"transactionid": 1, "customerid": 2, "itemid": 3, "state": "NY", "totalsaleamount": 4.5}}'
NOT_ONE_OBJECT = [GOOD + b" trailing", GOOD + b"] trailing", GOOD + b"}} trailing", GOOD + b"]", GOOD + b", 3", GOOD + b", 3] x", GOOD + GOOD,
                  GOOD.replace(b'"', b"'"), GOOD.replace(b"NY", b"N\xff"), b"", b"[]", b"null",
                  GOOD.replace(b"4.5", b"NaN")]
INCOMPLETE = [GOOD.replace(b"4.5", b'"NaN"'), GOOD.replace(b"4.5", b'"4.5"')]


def test_only_whole_json_objects_parse(spark):
    rows = [(i, bytearray(b)) for i, b in enumerate([GOOD, *NOT_ONE_OBJECT, *INCOMPLETE])]
    messages = spark.createDataFrame(rows, "sequenceNumber bigint, body binary").withColumns(
        {"partition": F.lit(0), "enqueuedTime": F.current_timestamp()})
    got = {r.sequenceNumber: r for r in decode_purchases(messages, with_local=False).collect()}
    assert got[0].transactionid == 1 and got[0].totalsaleamount == 4.5
    for i in range(1, len(NOT_ONE_OBJECT) + 1):
        assert got[i].totalsaleamount is None, NOT_ONE_OBJECT[i - 1]
    for i in range(len(NOT_ONE_OBJECT) + 1, len(rows)):
        assert got[i].totalsaleamount is None
    outcomes = payload_outcomes(messages, PURCHASE_PAYLOAD, PURCHASE_ROOT, PURCHASE_FIELDS).groupBy("outcome").count().collect()
    assert {r.outcome: r["count"] for r in outcomes} == {
        "complete": 1, "unparsable": len(NOT_ONE_OBJECT), "incomplete": len(INCOMPLETE)}


def test_deeply_nested_documents_keep_their_leaves(spark):
    doc = '{"a": ' * 40 + "1" + "}" * 40
    rows = leaf_fields(spark.createDataFrame([("deep.json", doc)], "file_name string, doc string")).collect()
    assert [(r.field_path, r.spark_type) for r in rows] == [(".".join("a" * 40), "bigint")]


def test_default_start_keeps_data_that_comes_after_a_restart(spark, tmp_path):
    tables, run = str(tmp_path / "tables"), str(tmp_path / "run")
    body = '{"transaction": {"transactionid": %d, "customerid": 2, "itemid": 3, "state": "NY", "totalsaleamount": 4.5}}'

    def purchase(number: int, time: str):
        return (spark.createDataFrame([(bytearray((body % number).encode()), 0, str(number), number, None)],
                                      "body binary, partition int, offset string, sequenceNumber bigint, partitionKey string")
                .withColumn("enqueuedTime", F.lit(time).cast("timestamp"))
                .select("body", "partition", "offset", "sequenceNumber", "enqueuedTime", "partitionKey"))

    sample = '{"transaction": {"transactionid": 1, "customerid": 1, "itemid": 1, "state": "NY", "totalsaleamount": 1.5}}'
    spark.createDataFrame([(1, "purchase_sample.json", sample)], "sample_id int, file_name string, doc string").write.parquet(
        f"{tables}/payload_samples.parquet")
    for number, time in enumerate(["2024-11-01 10:00:00", "2024-11-02 10:00:00", "2024-11-03 10:00:00"], 1):
        purchase(number, time).write.mode("append").parquet(f"{tables}/purchase_messages.parquet")
        run_to_end(start_windowed(spark, tables, run, "state_hourly"))
    rows = spark.read.parquet(f"{run}/result").collect()
    assert sorted(str(r.window_start) for r in rows) == ["2024-11-01 10:00:00", "2024-11-02 10:00:00"]
