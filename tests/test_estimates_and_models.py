"""Estimates within their stated error, models against held-out data, and plan shape."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.plans import daily, models, sales, territory
from eventide.plans.inputs import Inputs
from tests.conftest import oracle_rows
from eventide.plans.daily import APPROX_DAILY_ACTIVE_CUSTOMERS_SQL


def test_daily_active_estimates_within_five_percent(spark, odd):
    got = {r.day: r.customers_estimate for r in daily.approx_daily_active_customers(spark, odd).collect()}
    want = dict(oracle_rows(odd, APPROX_DAILY_ACTIVE_CUSTOMERS_SQL))
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_amount_quantiles_meet_rank_bound(spark, small):
    inputs = Inputs(spark, small)
    from eventide.operators.enrich import enrich
    joined = enrich(inputs.purchases(), inputs.territories(), on=("state", "state")).filter(
        F.col("totalsaleamount").isNotNull())
    amounts = {}
    for r in joined.select("territory", "totalsaleamount").collect():
        amounts.setdefault(r.territory, []).append(r.totalsaleamount)
    for r in territory.approx_amount_quantiles_by_territory(spark, small).collect():
        values = sorted(amounts[r.territory])
        n = len(values)
        assert r.amounts == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks), (r.territory, q)


def test_recommendations_skip_bought_items(spark, small):
    recs = models.item_recommendations(spark, small)
    per_customer = recs.groupBy("customerid").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("r"))
    assert per_customer.count() > 0 and per_customer.filter("n > 10 OR r > 10").count() == 0
    bought = Inputs(spark, small).purchases().select("customerid", "itemid").distinct()
    assert recs.join(bought, ["customerid", "itemid"]).count() == 0


def test_items_with_the_longest_factors_give_the_same_recommendations(spark, small):
    inputs = Inputs(spark, small)
    pairs = models.interactions(inputs.purchases(), inputs.views()).checkpoint()
    model, users, items = models.fit_recommender(pairs, rank=4, max_iter=3)
    wanted = users.withColumn("wanted", F.lit(10))
    sure = {r.user: r.scores for r in models.best_of_longest(model, wanted, longest=300).collect() if r.items}
    every = {r.user: [x.rating for x in r.recommendations] for r in model.recommendForUserSubset(users, 10).collect()}
    assert len(sure) > len(every) / 2
    assert all(abs(a - b) < 1e-5 for user, scores in sure.items() for a, b in zip(scores, every[user], strict=True))
    few, all_items = ({(r.customerid, r.rank): r.score for r in models.recommend(model, users, items, pairs, longest=n).collect()}
                      for n in (30, 10**6))
    assert few.keys() == all_items.keys() and all(abs(few[k] - all_items[k]) < 1e-5 for k in few)


def test_propensity_model_beats_chance_on_held_out_views(spark):
    import os
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    scored = models.purchase_propensity_model(spark, tables).filter("heldout AND label IS NOT NULL")  # views of the last hour have no outcome yet
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scored)
    assert auc > 0.6, auc
