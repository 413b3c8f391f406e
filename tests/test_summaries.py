"""Stored summaries against exact counts, however the stream is cut."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventide.operators.upsert import create_table, merge_into
from eventide.plans import summaries, territory
from eventide.streaming.sinks import read_snapshot, run_to_end
from tests.conftest import oracle_rows, rows_of
from tests.helpers import at, envelopes, purchase, view


@pytest.mark.parametrize("which", ["small", "odd"])
def test_weekly_viewers_are_close_to_exact(spark, request, which):
    tables = request.getfixturevalue(which)
    exact = {r[:2]: r[2] for r in oracle_rows(tables, summaries.VIEWERS_OF_SEVEN_DAYS_SQL)}
    got = {r[:2]: r[2] for r in rows_of(summaries.weekly_viewers_per_item(spark, tables))}
    assert got.keys() == exact.keys() and all(abs(got[k] - n) <= 0.1 * n for k, n in exact.items())


def test_large_and_late_days_unite(spark, small, scratch):
    """Made-up views: 9000 customers over three days, half of them again the next day, arriving in two runs out of order."""
    tables, run = f"{scratch}/sketch", f"{scratch}/sketch-run"
    spark.read.parquet(f"{small}/payload_samples.parquet").write.parquet(f"{tables}/payload_samples.parquet")
    rows = [(view(c, 1), 0, d * 9000 + c, at(86400 * d + c / 1000)) for d in range(3) for c in range(d * 3000, d * 3000 + 4500)]
    random.Random(1).shuffle(rows)
    for half in (rows[::2], rows[1::2]):
        envelopes(spark, half).write.mode("append").parquet(f"{tables}/view_messages.parquet")
        run_to_end(summaries.start_daily_viewers(spark, tables, run))
    stored = read_snapshot(spark, f"{run}/summary")
    assert stored.count() == 3
    assert abs(summaries.viewers_between(stored, "2024-11-01", "2024-11-03").first().viewers_estimate - 10500) < 1050
    assert abs(summaries.viewers_between(stored, "2024-11-02", "2024-11-02").first().viewers_estimate - 4500) < 450


@pytest.mark.parametrize("which", ["small", "odd"])
def test_frequent_items_on_the_whole_stream(spark, request, which):
    tables = request.getfixturevalue(which)
    exact = dict(oracle_rows(tables, summaries.ITEM_VIEW_COUNTS_SQL))
    total = sum(exact.values())
    got = dict(rows_of(summaries.frequent_items_live(spark, tables)))
    assert {i for i, n in exact.items() if n >= 0.001 * total} <= got.keys() <= {i for i, n in exact.items() if n >= 0.0009 * total}
    assert all(abs(n - exact[i]) <= 0.0001 * total for i, n in got.items())


def test_frequent_items_keep_their_bounds_in_little_room(spark, scratch):
    """Made-up views in ten micro-batches, with far more items than counters."""
    draw, counters, exact, total = random.Random(2), 20, {}, 0
    root = f"{scratch}/frequent"
    create_table(spark.createDataFrame([], summaries.COUNT_SCHEMA), root)
    into = merge_into(spark, root, summaries.frequent_merge_sql(counters), "retail.frequent_items_test")
    for batch_id in range(10):
        items = [draw.choice([1, 2, 3, draw.randint(4, 3000), draw.randint(4, 3000)]) for _ in range(300)] + [None]
        for item in filter(None, items):
            exact[item], total = exact.get(item, 0) + 1, total + 1
        for _ in range(2):  # each micro-batch is replayed once
            into(summaries.item_view_counts(spark.createDataFrame([(i,) for i in items], "itemid bigint")), batch_id)
        summary = spark.table("retail.frequent_items_test")
        got = {r.itemid: r.views_estimate for r in summaries.frequent_items(summary, counters, 0.12).collect()}
        assert summary.count() <= counters + 1
        assert {i for i, n in exact.items() if n >= 0.12 * total} <= got.keys()
        assert all(exact[i] - total / counters <= n <= exact[i] for i, n in got.items())
    assert got.keys() == {1, 2, 3}


def test_planted_sales_jump_is_found(spark, small, scratch):
    """Made-up purchases: one an hour for ten days in two states, one of them with a jump."""
    tables = f"{scratch}/jump"
    for name in ("payload_samples", "territory_file"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
    rows = [(purchase(i, 1, 1, state, 10.0 + (i % 5 if state == "NY" else 0) + (500 if i == 100 and state == "NY" else 0)), 0, 2 * i + k, at(3600 * i))
            for i in range(240) for k, state in enumerate(["NY", "CA"])]
    envelopes(spark, rows).write.parquet(f"{tables}/purchase_messages.parquet")
    found = territory.hourly_sales_anomalies(spark, tables).collect()
    states = territory.purchase_territory_enrichment(spark, tables).where("state = 'NY'").select("territory").distinct()
    assert {(r.territory, r.hour_start) for r in found} == {(r.territory, at(360_000)) for r in states.collect()}
    assert all(r.sales > 500 and 10 <= r.expected <= 14 for r in found)
