"""Keyed tables and live results through restarts, replays and backfills."""

from __future__ import annotations

from eventide.operators.upsert import LAST_TIME_MERGE_SQL, NEWEST_TIME_MERGE_SQL, create_table, merge_into
from eventide.plans import sales, upserts
from eventide.streaming.sinks import read_snapshot, run_to_end
from tests.conftest import rows_of
from tests.helpers import at, envelopes, purchase


def test_last_purchase_replay_null_keys_and_order(spark, scratch):
    t1, t2 = at(0), at(-3600)
    batches = [spark.createDataFrame([(1, t), (None, t)], "customerid BIGINT, enqueuedTime TIMESTAMP") for t in (t1, t2)]
    results = []
    for number, merge_sql in enumerate([LAST_TIME_MERGE_SQL, NEWEST_TIME_MERGE_SQL]):
        root, view = f"{scratch}/last{number}", f"retail.last_seen_test_{number}"
        create_table(spark.createDataFrame([], "customerid BIGINT, last_transaction TIMESTAMP"), root)
        into = merge_into(spark, root, merge_sql, view)
        for batch_id in (0, 1, 1):  # a replayed batch changes nothing
            into(upserts.batch_last_purchase(batches[batch_id]), batch_id)
        results.append(rows_of(read_snapshot(spark, root)))
        assert rows_of(spark.table(view)) == results[-1]
    # the unconditional overwrite follows the later batch even though its time is older
    assert results == [sorted([(1, t2), (None, t1), (None, t2)], key=repr), sorted([(1, t1), (None, t1), (None, t2)], key=repr)]


def test_ledger_is_the_same_however_the_stream_is_cut(spark, small, scratch):
    """One id on two hub partitions, late messages, and a restart after each micro-batch."""
    # made-up purchases: body, partition, sequence number, time
    rows = [(purchase(1, 1, 10, "NY", 1.0), 0, 1, at(10)), (purchase(1, 1, 11, "NY", 1.0), 0, 2, at(3)), (purchase(1, 1, 12, "NY", 1.0), 1, 1, at(5)),
            (purchase(2, 2, 20, "NY", 1.0), 0, 3, at(9)), (purchase(2, 2, 21, "NY", 1.0), 0, 4, at(8)), (purchase(None, 3, 30, "NY", 1.0), 0, 5, at(1))]
    old = [(7, 70, at(-9), 1), (8, 80, at(-9), 1), (9, 90, at(-9), 5), (9, 91, at(-9), None)]
    want = sorted([(1, 10, at(10), 1)] * 2 + [(2, 21, at(8), 2), (3, 30, at(1), None), *old[2:]], key=repr)
    for number, cuts in enumerate([[6], [1, 1, 4], [2, 1, 3], [1, 1, 1, 1, 1, 1]]):
        tables, run = f"{scratch}/cut{number}", f"{scratch}/cutrun{number}"
        for name in ("payload_samples", "buyer_last_seen"):
            spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
        spark.createDataFrame(old, "customerid BIGINT, itemid BIGINT, transactiontime TIMESTAMP, transactionid BIGINT").write.parquet(
            f"{tables}/purchase_ledger.parquet")
        start = 0
        for size in cuts:
            envelopes(spark, rows[start:start + size]).coalesce(1).write.mode("append").parquet(f"{tables}/purchase_messages.parquet")
            start += size
            run_to_end(upserts.start_purchase_upserts(spark, tables, run))
        assert rows_of(spark.table(upserts.view_name("purchase_ledger", run))) == want
        assert rows_of(upserts.backfill_purchase_ledger(spark, tables)) == want


def test_live_result_skips_an_uncommitted_snapshot(spark, small, scratch):
    folder = f"{scratch}/live"
    run_to_end(sales.start_running_total(spark, small, folder, "state"))
    want = rows_of(read_snapshot(spark, f"{folder}/result"))
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{folder}/result/batch_id=99")
    assert want and rows_of(read_snapshot(spark, f"{folder}/result")) == want
