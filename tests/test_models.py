"""Laws of the model jobs: ALS factors, scoring, top-N lists, persistence, tuning."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkrec.operators import als, prepare
from sparkrec.plans import evaluation, models, profiling


@pytest.fixture(scope="module")
def sides(spark, sf001):
    return profiling.usable_time_sides(spark, sf001)


def test_als_factors_cover_train_ids(spark, sf001, sides):
    train, _ = sides
    f = models.als_fit(spark, sf001)
    rows = f.collect()
    assert all(len(r.features) == 10 for r in rows)
    assert all(min(r.features) >= 0 and not any(math.isnan(x) for x in r.features) for r in rows)
    users = {r.id for r in rows if r.side == "user"}
    items = {r.id for r in rows if r.side == "item"}
    assert users == {r.user_id for r in train.select("user_id").distinct().collect()}
    assert items == {r.item_id for r in train.select("item_id").distinct().collect()}


def test_als_beats_mean_on_known_pairs(spark, sf01):
    # At the smallest scales most known test pairs belong to users with a handful of
    # train ratings, where ALS loses to the mean; the law is checked at sf0.1.
    train, test = profiling.usable_time_sides(spark, sf01)
    known = prepare.filter_known_pairs(train, test)
    model = models.fitted_als(spark, sf01)
    scored = als.predict(model, known)
    err = F.col("prediction") - F.col("rating")
    als_rmse = scored.select(F.sqrt(F.avg(err * err))).first()[0]
    mu = train.select(F.avg("rating")).first()[0]
    mean_rmse = known.select(F.sqrt(F.avg((F.lit(mu) - F.col("rating")) ** 2))).first()[0]
    assert als_rmse < mean_rmse


def test_predictions_are_factor_dot_products(spark, sf001):
    pred = models.als_predict(spark, sf001)
    f = {(r.side, r.id): np.array(r.features, dtype=np.float64) for r in models.als_fit(spark, sf001).collect()}
    rows = pred.collect()
    assert rows, "expected scored rows"
    for r in rows[:500]:
        dot = float(f[("user", r.user_id)] @ f[("item", r.item_id)])
        assert r.prediction >= 0
        assert math.isclose(r.prediction, dot, rel_tol=1e-5, abs_tol=1e-6)
    known = profiling.filter_known_pairs(spark, sf001)
    assert pred.drop("prediction").exceptAll(known).count() == 0
    assert known.exceptAll(pred.drop("prediction")).count() == 0


def test_top_n_matches_brute_force(spark, sf001):
    recs = models.recommend_all_users(spark, sf001)
    f = models.als_fit(spark, sf001).collect()
    items = [(r.id, np.array(r.features, dtype=np.float32)) for r in f if r.side == "item"]
    ids = np.array([i for i, _ in items])
    mat = np.stack([v for _, v in items])
    users = {r.id: np.array(r.features, dtype=np.float32) for r in f if r.side == "user"}
    by_user: dict = {}
    for r in recs.collect():
        by_user.setdefault(r.user_id, []).append(r)
    assert set(by_user) == set(users)
    for uid in list(users)[:200]:
        got = sorted(by_user[uid], key=lambda r: r.rank)
        assert [r.rank for r in got] == list(range(1, min(10, len(ids)) + 1))
        scores = mat @ users[uid]
        tenth = got[-1].score
        assert all(a.score >= b.score for a, b in zip(got, got[1:]))
        assert scores.max() <= got[0].score * (1 + 1e-5) + 1e-6
        assert (scores > tenth * (1 + 1e-5) + 1e-6).sum() <= len(got)


def test_recommend_for_users_is_subset(spark, sf001):
    five = models.recommend_for_users(spark, sf001)
    all5 = als.recommend_all_users(models.fitted_als(spark, sf001), n=5)
    chosen = five.select("user_id").distinct()
    expected = all5.join(chosen, "user_id", "left_semi")
    assert five.select("user_id", "rank", "item_id").exceptAll(expected.select("user_id", "rank", "item_id")).count() == 0


def test_saved_model_rescores_identically(spark, sf001, sides):
    _, test = sides
    back = models.rescore_saved_model(spark, sf001)
    before = als.predict(models.fitted_als(spark, sf001), prepare.prepare_splits(
        profiling.tables.ratings(spark, sf001), mode="time").filter("side = 'test'").drop("side"))
    assert back.exceptAll(before.select("user_id", "item_id", "rating", "prediction")).count() == 0
    assert back.count() == before.count()


def test_fit_keeps_shuffles_of_one_iteration_only(spark):
    rows = spark.range(4000).selectExpr("id % 80 as user_id", "id % 50 as item_id", "cast(1 + id % 5 as float) as rating")
    store = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    before = store.shuffleStatuses().size()
    model = als.fit_als(rows, als.AlsSettings(rank=2, max_iter=9))
    assert model.userFactors.count() == 80
    # Two of the last iteration, and a few for the ratings; every iteration has two.
    assert store.shuffleStatuses().size() - before <= 12


def test_blocks_grow_with_the_ratings_only():
    assert als.block_count(1) == als.block_count(als.BLOCKS * als.BLOCK_RATINGS) == als.BLOCKS
    assert als.block_count(20 * als.BLOCK_RATINGS + 1) == 21
    assert als.build_als(als.AlsSettings()).getNumUserBlocks() == als.BLOCKS


def test_load_of_missing_folder_fails(scratch_dir):
    with pytest.raises(Exception):
        als.load_model(scratch_dir + "/nothing-here")


def test_evaluate_model_agrees_with_parts(spark, sf001):
    row = models.evaluate_model(spark, sf001).first()
    assert row.rmse >= row.mae >= 0
    for v in (row.precision_at_k, row.recall_at_k, row.ndcg_at_k):
        assert 0.0 <= v <= 1.0
    errs = models.als_predict(spark, sf001)
    # Both columns are floats: their difference is taken in double precision, or rounding shows.
    error = F.col("prediction").cast("double") - F.col("rating").cast("double")
    rmse = errs.select(F.sqrt(F.avg(error ** 2))).first()[0]
    assert math.isclose(row.rmse, rmse, rel_tol=1e-9)


def test_clipped_and_fallback_errors(spark, sf001):
    c = models.als_clipped_errors(spark, sf001).first()
    assert c.rmse_clipped <= c.rmse_raw + 1e-12 and c.mae_clipped <= c.mae_raw + 1e-12
    fb = models.als_mean_fallback_errors(spark, sf001).first()
    unseen = profiling.unseen_test_rows(spark, sf001).first()
    gm = evaluation.global_mean_baseline(spark, sf001).first()
    assert fb.n_fallback == unseen.dropped_rows
    assert fb.n_scored == gm.n_scored


def test_biased_mf_beats_global_mean(spark, sf001):
    params = models.biased_mf_fit(spark, sf001)
    assert params.filter("side = 'global'").count() == 1
    assert params.filter("side <> 'global' and size(factors) <> 50").count() == 0
    ev = models.biased_mf_evaluate(spark, sf001).first()
    gm = evaluation.global_mean_baseline(spark, sf001).first()
    assert ev.rmse < gm.rmse
    assert ev.rmse >= ev.mae >= 0
    assert ev.n_scored == gm.n_scored


def test_rows_are_scored_without_a_sort(spark, sf001):
    model = models.fitted_als(spark, sf001)
    _, test = profiling.usable_time_sides(spark, sf001)
    scored = als.predict(model, test)
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    theirs = model.transform(test).select(*scored.columns)
    assert scored.exceptAll(theirs).isEmpty() and theirs.exceptAll(scored).isEmpty()
