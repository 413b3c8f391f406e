"""Operators against brute-force Python versions on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from eventide.operators.graph import connected_components
from eventide.operators.indexing import dense_index
from eventide.operators.intervals import band_join, lookback
from eventide.operators.ordering import previous_in_order, prior_max

BASE = dt.datetime(2024, 11, 1)


def test_prior_max_matches_brute_force_across_blocks(spark):
    rnd = random.Random(1)
    rows = []
    for part in range(3):
        for seq in range(60):
            for _ in range(rnd.choice([1, 1, 2])):  # some positions repeated (copies)
                rows.append((part, seq, BASE + dt.timedelta(seconds=rnd.randint(0, 500))))
    df = spark.createDataFrame(rows, "partition INT, seq BIGINT, t TIMESTAMP")
    got = {(r.partition, r.seq, r.t, r.prior_max) for r in prior_max(df, ["partition"], "seq", "t", block=7).collect()}
    want = set()
    for p, s, t in rows:
        earlier = [u for q, v, u in rows if q == p and v < s]
        want.add((p, s, t, max(earlier) if earlier else None))
    assert got == want


def test_band_join_and_lookback_match_brute_force(spark):
    rnd = random.Random(2)
    left = [(rnd.choice([1, 2, None]), BASE + dt.timedelta(seconds=rnd.randint(0, 300))) for _ in range(80)]
    right = [(rnd.choice([1, 2, None]), BASE + dt.timedelta(seconds=rnd.randint(0, 300))) for _ in range(80)]
    l_df = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(left)], "id INT, k BIGINT, t TIMESTAMP")
    r_df = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(right)], "rid INT, k BIGINT, t TIMESTAMP")
    pairs = band_join(l_df, r_df, ["k"], "t", "t", 0, 30).select("l.id", "r.rid").collect()
    want = {(i, j) for i, (k, t) in enumerate(left) for j, (k2, t2) in enumerate(right)
            if k is not None and k == k2 and t <= t2 <= t + dt.timedelta(seconds=30)}
    assert {(r.id, r.rid) for r in pairs} == want and len(pairs) == len(want)
    back = lookback(l_df, r_df, ["k"], "t", "t", 45, {"last": "max_time", "n": "count"}).collect()
    for r in back:
        k, t = left[r.id]
        hits = [t2 for k2, t2 in right if k is not None and k2 == k and t - dt.timedelta(seconds=45) <= t2 <= t]
        assert r.n == len(hits) and r.last == (max(hits) if hits else None)
    ahead = lookback(l_df, r_df, ["k"], "t", "t", 45, {"n": "count"}, forward=True).collect()
    for r in ahead:
        k, t = left[r.id]
        assert r.n == sum(1 for k2, t2 in right if k is not None and k2 == k
                          and t <= t2 <= t + dt.timedelta(seconds=45))


def test_previous_in_order_crosses_blocks(spark):
    rows = [(1, i, BASE + dt.timedelta(hours=7 * i)) for i in range(10)] + [(2, 100, BASE)]
    df = spark.createDataFrame(rows, "c BIGINT, id BIGINT, t TIMESTAMP")
    got = {r.id: r.prev_id for r in previous_in_order(df, "c", "t", "id", ["id"], block_seconds=86_400).collect()}
    assert got == {0: None, **{i: i - 1 for i in range(1, 10)}, 100: None}


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(rnd.randint(1, 40), rnd.randint(1, 40)) for _ in range(35)]
    edges = [(a, b) for a, b in edges if a != b]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    comp = {n: find(n) for n in nodes}
    size = {c: sum(1 for n in nodes if comp[n] == c) for c in comp.values()}
    df = spark.createDataFrame(edges, "src BIGINT, dst BIGINT")
    got = {(r.node, r.component, r.size) for r in connected_components(df).collect()}
    assert got == {(n, comp[n], size[comp[n]]) for n in nodes}


def test_dense_index_is_a_bijection(spark):
    ids = spark.createDataFrame([(x,) for x in [5, 10**12, 7, 5, None, -3]], "k BIGINT")
    got = sorted((r.k, r.idx) for r in dense_index(ids, "k", buckets=4).collect())
    assert sorted(i for _, i in got) == [0, 1, 2, 3] and sorted(k for k, _ in got) == [-3, 5, 7, 10**12]
