"""Browsing paths, item ranks and corrected totals against brute force."""

from __future__ import annotations

import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.functions.payload import DECODED_VIEWS_SQL
from eventide.operators.graph import weighted_page_rank
from eventide.operators.intervals import lookback
from eventide.operators.ordering import counts_before, in_blocks
from eventide.plans import corrections, coview, paths, training
from eventide.plans.coview import COVIEWED_AFTER_PURCHASE_COUNTS_SQL
from eventide.plans.customers import DEDUPE_PURCHASE_MESSAGES_SQL
from eventide.streaming.sinks import read_snapshot, run_to_end
from tests.conftest import assert_same_rows, duck, oracle_rows, rows_of
from tests.helpers import at, envelopes, purchase, view

PATHS_SQL = f"""
WITH b AS (SELECT transactionid, customerid, first_time FROM ({DEDUPE_PURCHASE_MESSAGES_SQL}) WHERE customerid IS NOT NULL),
s AS (SELECT transactionid, b.customerid, itemid, min(enqueuedTime) AS seen FROM b JOIN ({DECODED_VIEWS_SQL}) v
      ON v.customerid = b.customerid AND enqueuedTime >= first_time - INTERVAL 24 HOUR AND enqueuedTime <= first_time
      WHERE itemid IS NOT NULL GROUP BY ALL)
SELECT customerid, list(itemid ORDER BY seen, itemid) FROM s GROUP BY transactionid, customerid
"""


def followed(all_paths: list, least: int, head: tuple = ()) -> dict:
    """Grow lists depth first, keeping what is left of each path behind the list so far."""
    buyers: dict = {}
    for customer, path in all_paths:
        for item in path:
            buyers.setdefault(item, set()).add(customer)
    found = {}
    for item, who in buyers.items():
        if len(who) >= least:
            found[(*head, item)] = len(who)
            found |= followed([(c, p[p.index(item) + 1:]) for c, p in all_paths if item in p], least, (*head, item))
    return found


def check_paths(spark, tables: str) -> dict:
    buyers = duck(tables).execute(f"SELECT count(DISTINCT customerid) FROM ({DEDUPE_PURCHASE_MESSAGES_SQL})").fetchone()[0]
    want = {k: n for k, n in followed(duck(tables).execute(PATHS_SQL).fetchall(), paths.least_buyers(buyers)).items() if len(k) > 1}
    assert dict(rows_of(paths.browsing_paths_before_purchase(spark, tables))) == want
    return want


@pytest.mark.parametrize("which", ["small", "odd"])
def test_browsing_paths_equal_brute_force(spark, request, which):
    assert check_paths(spark, request.getfixturevalue(which))


def test_long_paths_ties_and_several_purchases(spark, small, scratch):
    """Made-up customers who view few items over and over, some at equal times, and buy up to three times."""
    draw, tables = random.Random(3), f"{scratch}/paths"
    spark.read.parquet(f"{small}/payload_samples.parquet").write.parquet(f"{tables}/payload_samples.parquet")
    views = [(view(c, draw.randint(1, 6)), 0, 20 * c + i, at(draw.randint(0, 12) * 10_000)) for c in range(12) for i in range(20)]
    bought = [(purchase(3 * c + i, c, 1, "NY", 1.0), 0, 3 * c + i, at(draw.randint(8, 12) * 10_000)) for c in range(12) for i in range(c % 4)]
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name, rows in (("view_messages", views + views[:9]), ("purchase_messages", bought)):
        envelopes(spark, rows).write.parquet(f"{tables}/{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables}/{name}.parquet/*.parquet'")
    want = {k: n for k, n in followed(con.execute(PATHS_SQL).fetchall(), 2).items() if len(k) > 1}
    assert max(map(len, want)) >= 4
    assert dict(rows_of(paths.browsing_paths_before_purchase(spark, tables))) == want


def dense_ranks(edges: list) -> dict:
    """The exact solution, by solving the linear equations."""
    nodes = sorted({n for a, b, _ in edges for n in (a, b)})
    place, size = {n: i for i, n in enumerate(nodes)}, len(nodes)
    flow = np.zeros((size, size))
    for a, b, w in edges:
        flow[place[b], place[a]] += w
    out = flow.sum(axis=0)
    flow = np.where(out > 0, flow / np.where(out > 0, out, 1), 1 / size)
    return dict(zip(nodes, np.linalg.solve(np.eye(size) - 0.85 * flow, np.full(size, 0.15 / size))))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_item_importance_equals_the_exact_solution(spark, request, which):
    tables = request.getfixturevalue(which)
    want = dense_ranks([r[:3] for r in oracle_rows(tables, COVIEWED_AFTER_PURCHASE_COUNTS_SQL)])
    got = {r.itemid: r.importance for r in coview.item_importance(spark, tables).collect()}
    assert got.keys() == want.keys() and abs(sum(got.values()) - 1) < 1e-4
    assert all(abs(got[n] - r) <= 0.01 * r for n, r in want.items())


def test_ranks_with_a_hub_a_cycle_and_no_edges(spark, scratch):
    edges = [(i, 0, 1.0) for i in range(1, 40)] + [(0, 1, 3.0), (0, 2, 1.0), (50, 51, 2.0), (51, 50, 2.0), (7, 7, 1.0)]
    schema = "src bigint, dst bigint, weight double"
    got = {r.node: r.rank for r in weighted_page_rank(spark.createDataFrame(edges, schema), f"{scratch}/hub").collect()}
    assert all(abs(got[n] - r) <= 0.005 * r for n, r in dense_ranks(edges).items())
    assert weighted_page_rank(spark.createDataFrame([], schema), f"{scratch}/none").collect() == []


def test_counts_before_cross_blocks_and_leave_out_the_time_itself(spark):
    draw = random.Random(4)
    asked, events = ([(draw.randint(1, 2), at(draw.randint(0, 60))) for _ in range(80)] for _ in range(2))
    rows = spark.createDataFrame(asked, "k int, t timestamp")
    got = counts_before(rows, spark.createDataFrame(events, "k int, t timestamp").withColumn("n", F.lit(1)), ["k"], "t", 20, ["n"], block_seconds=7)
    assert rows_of(got) == sorted(((k, t, sum(k == j and 0 < (t - u).total_seconds() <= 20 for j, u in events)) for k, t in asked), key=repr)


def test_counts_before_shuffle_rows_and_events_once(spark):
    draw = random.Random(5)
    asked, events = ([(draw.randint(1, 2), at(draw.randint(0, 90))) for _ in range(80)] for _ in range(2))
    rows = spark.createDataFrame(asked, "k int, t timestamp")
    got = counts_before(rows, spark.createDataFrame(events, "k int, t timestamp").withColumn("n", F.lit(1)), ["k"], "t", 20, ["n"])
    assert got._jdf.queryExecution().sparkPlan().toString().count("Window ") == 1
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert rows_of(got) == sorted(((k, t, sum(k == j and 0 < (t - u).total_seconds() <= 20 for j, u in events)) for k, t in asked), key=repr)


def test_rows_in_blocks_see_all_around_them(spark):
    draw = random.Random(6)
    rows = [(i, draw.randint(1, 2), at(draw.randint(0, 60)), draw.random() < 0.5) for i in range(120)]
    placed = in_blocks(spark.createDataFrame(rows, "id int, k int, t timestamp, bought boolean"), ["k"], "t", 20, 9, block_seconds=7)
    placed = placed.withColumns({"n": F.lit(1), "bought_at": F.when(F.col("bought"), F.col("t"))})
    got = lookback(counts_before(placed, None, ["k", "block"], "micros", 20, ["n"]), None, ["k", "block"], "micros", "bought_at", 9,
                   {"later": "count", "latest": "max_time"}, forward=True).where("own").select("id", "n", "later", "latest")
    ahead = {i: [u for _, j, u, b in rows if b and k == j and 0 <= (u - t).total_seconds() <= 9] for i, k, t, _ in rows}
    assert rows_of(got) == sorted(((i, sum(k == j and 0 < (t - u).total_seconds() <= 20 for _, j, u, _ in rows), len(ahead[i]),
                                    max(ahead[i], default=None)) for i, k, t, _ in rows), key=repr)


def test_training_table_reads_the_views_once_per_count(spark, small):
    plan = training.view_training_table(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("view_messages.parquet") <= 4  # the rows themselves, and the views of a pair, a customer and an item


def test_training_table_shuffles_all_messages_twice(spark, small):
    plan = training.view_training_table(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("view_messages.parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 2  # by item and by customer


def test_totals_are_right_after_every_batch(spark, small, scratch):
    """The stream in four parts, cut across partitions and days of arrival, with one micro-batch replayed."""
    tables, run = f"{scratch}/corrected", f"{scratch}/corrected-run"
    for name in ("payload_samples", "purchase_arrivals"):
        spark.read.parquet(f"{small}/{name}.parquet").coalesce(1).write.parquet(f"{tables}/{name}.parquet")
    messages = spark.read.parquet(f"{small}/purchase_messages.parquet")
    for part in (2, 0, 3, 1):
        messages.where(f"pmod(hash(sequenceNumber), 4) = {part}").coalesce(1).write.mode("append").parquet(f"{tables}/purchase_messages.parquet")
        run_to_end(corrections.start_daily_corrections(spark, tables, run))
        got = rows_of(corrections.known_totals(read_snapshot(spark, f"{run}/totals")))
        assert got == rows_of(corrections.correct_daily_sales(spark, tables))
    assert_same_rows(corrections.known_totals(read_snapshot(spark, f"{run}/totals")), small, corrections.CORRECT_DAILY_SALES_SQL)
