"""Routing, landed-table upkeep and erasure: their laws, restarts, and comparison with SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventide.plans import erasure, landed, routing, upserts
from eventide.streaming.sinks import run_to_end
from tests.conftest import assert_same_rows
from tests.helpers import at, envelopes, purchase, view


def copy_tables(spark, source, target, *names):
    for name in names:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")


def test_messages_reach_the_table_of_their_content(spark, small, scratch):
    tables, run = f"{scratch}/route", f"{scratch}/route-run"
    copy_tables(spark, small, tables, "payload_samples")
    both = purchase(1, 5, 50, "NY", 1.0)[:-1] + b', "itemview": {"customerid": 6, "itemid": 60}}'
    # made-up messages, some of them misrouted or malformed
    bodies = [purchase(1, 2, 3, "NY", 1.0), view(4, 5), both, b'{"transaction": {}}', b'{"transaction": "x"}', b"\xff{}", b"", view(None, 7) + b"] x"]
    for hub in ("purchase", "view"):
        envelopes(spark, [(b, 0, i, at(i)) for i, b in enumerate(bodies)]).write.parquet(f"{tables}/{hub}_messages.parquet")
    for _ in range(2):  # the second run is a restart without new data
        run_to_end(routing.start_routing(spark, tables, run, starts={"view": {0: 1}}))
    got = {(r.hub, r.sequenceNumber): (r.target, r.customerid) for r in routing.read_routed(spark, run).collect()}
    want = [("purchase", 2), ("view", 4), None, ("purchase", None), *[("reject", None)] * 4]
    assert [got["purchase", i] for i in range(8)] == want[:2] + [("purchase", 5)] + want[3:]
    assert ("view", 0) not in got and [got["view", i] for i in range(1, 8)] == want[1:2] + [("view", 6)] + want[3:]
    assert routing.read_routed(spark, run).count() == 15
    assert {bytes(r.body) for r in spark.read.parquet(f"{run}/reject").collect()} == {bytes(b) for b in bodies[4:]}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_routing_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(routing.route_hub_messages(spark, tables), tables, routing.ROUTE_HUB_MESSAGES_SQL)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_reparsing_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(landed.reparse_landed_purchases(spark, tables), tables, landed.REPARSE_LANDED_PURCHASES_SQL)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_erasure_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(erasure.erase_customers(spark, tables), tables, erasure.ERASE_CUSTOMERS_SQL)


def test_erased_customers_stay_away(spark, small, scratch):
    target, again = f"{scratch}/erased", f"{scratch}/erased-again"
    first = {r.table_name: r for r in erasure.erase(spark, small, erasure.FREQUENT_BUYERS, target).collect()}
    assert all(r.rows_before == r.rows_erased + r.rows_left for r in first.values()) and first["purchase_messages"].rows_erased
    assert all(r.rows_erased == 0 and r.rows_before == first[r.table_name].rows_left
               for r in erasure.erase(spark, target, erasure.FREQUENT_BUYERS, again).collect())
    copy_tables(spark, small, target, "ledger_batch_log")
    folded = upserts.compact_keyed_table(spark, target)
    assert folded.count() and not folded.where(F.col("customerid").isin(*erasure.FREQUENT_BUYERS)).count()
    assert all(r.rows_erased == 0 for r in erasure.erase(spark, small, [], f"{scratch}/erased-none").collect())


def test_ids_count_as_whole_numbers_only(spark):
    texts = ['{"a": 123}', '"123"', "1234", "x123y", "0123", "12 3", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(erasure.mentions(F.col("t"), [123]).alias("m")).collect()
    assert [r.m for r in got] == [True, True, False, True, False, False, False]
