"""Streaming behaviour: band edges, null padding, restarts, replays, start positions, caps."""

from __future__ import annotations

import uuid

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.plans import  sales, territory
from eventide.plans.coview import start_views_after_purchase
from eventide.plans.inputs import Inputs
from eventide.streaming.sinks import read_snapshot, run_to_end
from tests.conftest import rows_of
from tests.helpers import at, purchase, view, write_table


def _tables(spark, small, scratch, purchases, views=()):
    """A tables folder with made-up message tables and the small territory and sample tables."""
    folder = f"{scratch}/tables-{uuid.uuid4().hex[:8]}"
    for name in ("territory_file", "payload_samples", "purchase_ledger", "buyer_last_seen"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    write_table(spark, purchases, f"{folder}/purchase_messages.parquet")
    write_table(spark, list(views) or [(view(1, 1), 0, 0, at(-10_000))], f"{folder}/view_messages.parquet")
    return folder


def test_interval_join_band_edges_and_padding(spark, small, scratch):
    # made-up purchases at t=0 for customers 1..4 in a listed state (NY)
    purchases = [(purchase(1, 1, 100, "NY", 1.0), 0, 0, at(0)),
                 (purchase(2, 2, 200, "NY", 1.0), 0, 1, at(0)),
                 (purchase(3, None, 300, "NY", 1.0), 0, 2, at(0)),
                 (purchase(4, 4, None, "NY", 1.0), 0, 3, at(0))]
    views = [(view(1, 101), 0, 0, at(-1)), (view(1, 102), 0, 1, at(0)), (view(1, 103), 0, 2, at(30)),
             (view(1, 104), 0, 3, at(30.000001)), (view(2, 200), 0, 4, at(5)), (view(4, 400), 0, 5, at(5))]
    tables = _tables(spark, small, scratch, purchases, views)
    inner, left = f"{scratch}/{uuid.uuid4().hex}", f"{scratch}/{uuid.uuid4().hex}"
    run_to_end(start_views_after_purchase(spark, tables, inner, how="inner", end_of_input=True))
    run_to_end(start_views_after_purchase(spark, tables, left, how="left", end_of_input=True))
    got = {(r.customerid, r.view_item) for r in spark.read.parquet(f"{inner}/result").collect()}
    assert got == {(1, 102), (1, 103)}
    padded = {(r.customerid, r.transaction_item) for r in spark.read.parquet(f"{left}/result").collect()
              if r.view_item is None}
    # same item only, null customer and null item each give one padded row
    assert padded == {(2, 200), (None, 300), (4, None)}


def test_running_total_restart_counts_nothing_twice(spark, small, scratch):
    src = spark.read.parquet(f"{small}/purchase_messages.parquet")
    tables = _tables(spark, small, scratch, [(purchase(0, 0, 0, "NY", 0.0), 0, 0, at(0))])
    first, second = src.filter("partition < 2"), src.filter("partition >= 2")
    path = f"{tables}/purchase_messages.parquet"
    first.write.mode("overwrite").parquet(path)
    folder = f"{scratch}/{uuid.uuid4().hex}"
    run_to_end(sales.start_running_total(spark, tables, folder, "state"))
    second.write.mode("append").parquet(path)
    run_to_end(sales.start_running_total(spark, tables, folder, "state"))
    got = read_snapshot(spark, f"{folder}/result")
    want = sales.state_totals(Inputs(spark, small).purchases())
    assert rows_of(got) == rows_of(want)


def test_live_totals_are_queryable_while_running(spark, small):
    live = sales.live_running_total(spark, small, "territory", trigger={"processingTime": "1 second"})
    try:
        live.query.processAllAvailable()
        got = live.result()
        assert rows_of(got) == rows_of(sales.territory_totals(Inputs(spark, small).purchases(),
                                                              Inputs(spark, small).territories()))
        assert live.query.isActive
    finally:
        live.stop()


def test_interval_join_state_is_dropped_behind_the_watermark(spark, small, scratch):
    folder = f"{scratch}/{uuid.uuid4().hex}"
    query = run_to_end(start_views_after_purchase(spark, small, folder, how="left", end_of_input=True))
    last = query.lastProgress["stateOperators"][0]
    # after the end marker only the marker messages may remain in the join state; a view is held in two stretches of time
    assert last["numRowsTotal"] <= 3, last


def test_delimited_reader_reads_a_territory_text_file(spark, small, scratch):
    from eventide.sources.territories import read_delimited
    lines = spark.read.parquet(f"{small}/territory_file.parquet").filter(
        "file_name = 'territories_partial.txt'").orderBy("line_no").select("line").collect()
    path = f"{scratch}/{uuid.uuid4().hex}.txt"
    with open(path, "w") as fh:
        fh.write("\n".join(r.line for r in lines) + "\n")
    df = read_delimited(spark, path)
    assert df.columns == ["state", "territory"]
    assert df.filter("state = 'MA'").first().territory == "Prairie"


def _time_ordered_tables(spark, small, scratch, chunks=3):
    """Both hubs staged as several files written in enqueue-time order (one per micro-batch)."""
    import time as _time
    folder = f"{scratch}/tables-{uuid.uuid4().hex[:8]}"
    for name in ("territory_file", "payload_samples"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    for hub in ("purchase_messages", "view_messages"):
        msgs = spark.read.parquet(f"{small}/{hub}.parquet")
        ordered = msgs.withColumn("_rank", F.ntile(chunks).over(
            Window.orderBy("enqueuedTime", "partition", "sequenceNumber")))
        for i in range(1, chunks + 1):
            ordered.filter(F.col("_rank") == i).drop("_rank").coalesce(1).write.mode("append").parquet(
                f"{folder}/{hub}.parquet")
            _time.sleep(1.1)  # distinct modification times keep the arrival order
    return folder


def test_throttled_replays_give_the_batch_answer(spark, small, scratch):
    from eventide.plans import coview as cv, windows as wn
    from tests.conftest import oracle_rows
    tables = _time_ordered_tables(spark, small, scratch)
    folder = f"{scratch}/{uuid.uuid4().hex}"
    wn.run_windowed_to_end(spark, tables, folder, "state_hourly", max_files_per_trigger=1)
    assert rows_of(spark.read.parquet(f"{folder}/result")) == oracle_rows(small, wn.SALES_BY_STATE_HOURLY_SQL)
    folder = f"{scratch}/{uuid.uuid4().hex}"
    cv.run_views_after_purchase_to_end(spark, tables, folder, "left", max_files_per_trigger=1)
    got = rows_of(spark.read.parquet(f"{folder}/result"))
    assert got == oracle_rows(small, cv.VIEWS_AFTER_PURCHASE_LEFT_SQL)
