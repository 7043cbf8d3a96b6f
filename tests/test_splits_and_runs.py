"""Random splits keep their rules, and the end-to-end runs leave complete outputs."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sparkrec.operators import als, prepare
from sparkrec.plans import profiling, runs
from sparkrec.session import run_folder
from sparkrec.sources import sinks, tables


def test_equal_rows_share_a_side_when_prepared(spark, sf001):
    split = runs.prepare_splits(spark, sf001)
    sides = split.groupBy(*prepare.RATING_COLUMNS).agg(F.count_distinct("side").alias("sides"), F.count(F.lit(1)).alias("n"))
    assert sides.filter("sides > 1").isEmpty() and not sides.filter("n > 1").isEmpty()
    kept = prepare.filter_active_users(tables.ratings(spark, sf001))
    assert split.drop("side").exceptAll(kept).isEmpty() and split.count() == kept.count()
    assert abs(split.filter("side = 'train'").count() / split.count() - 0.8) < 0.01


def _plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def _one_heavy_user(spark):
    rows = [(1, k, 3.0, k) for k in range(500)] + [(2, k, 4.0, None) for k in range(5)] + [(3, None, None, 1)] * 30  # made up for the test
    return spark.createDataFrame(rows, "user_id long, item_id long, rating float, ts long")


def test_active_users_are_kept_without_a_sort(spark):
    kept = prepare.filter_active_users(_one_heavy_user(spark))
    assert "ShuffledHashJoin" in _plan(kept) and "Sort" not in _plan(kept)
    assert Counter(r.user_id for r in kept.collect()) == {1: 500}


@pytest.mark.parametrize("mode, rows", [("random", 500), ("time", 500)])
def test_splits_are_prepared_without_a_sort(spark, mode, rows):
    split = prepare.prepare_splits(_one_heavy_user(spark), mode=mode)
    assert "ShuffledHashJoin" in _plan(split) and "Sort" not in _plan(split)
    assert split.count() == rows


@pytest.mark.parametrize("chunk", [3, 100_000])
def test_random_split_decides_copies_one_by_one(spark, monkeypatch, chunk):
    monkeypatch.setattr(prepare, "_REPEAT_CHUNK", chunk)
    rows = [(1, 2, 3.0, None)] * 1_000 + [(1, None, 3.0, k) for k in range(1_000)]  # made up for the test
    ratings = spark.createDataFrame(rows, "user_id long, item_id long, rating float, ts long")
    split = prepare.random_split(ratings).collect()
    assert Counter(tuple(r)[:4] for r in split) == Counter(rows)
    again = prepare.random_split(ratings.repartition(7)).collect()
    assert Counter(map(tuple, split)) == Counter(map(tuple, again))
    assert Counter(map(tuple, split)) != Counter(map(tuple, prepare.random_split(ratings, seed=7).collect()))
    copies = [r.side for r in split if r.item_id == 2]
    assert 0.75 < copies.count("train") / len(copies) < 0.85


def test_experiment_run_leaves_report_lists_and_model(spark, sf0001):
    row = runs.experiment_run(spark, sf0001).first()
    out = f"{run_folder(spark, sf0001)}/experiment"
    stats = profiling.dataset_stats(spark, sf0001).first()
    assert all(row[c] == stats[c] for c in stats.asDict())
    kept = prepare.filter_active_users(prepare.usable_rows(tables.ratings(spark, sf0001)))
    assert row.train_rows + row.test_rows == kept.count()
    assert all(math.isfinite(v) for v in row.asDict().values())
    assert all(0 <= row[c] <= 1 for c in ("precision_at_k", "recall_at_k", "ndcg_at_k"))
    model = als.load_model(f"{out}/model")
    lists = sinks.read_recs_jsonl(spark, f"{out}/recommendations")
    assert lists.count() == model.userFactors.count() and lists.filter(F.size("recommendations") != 10).isEmpty()
    assert spark.read.parquet(f"{out}/rating_distribution").count() == profiling.rating_distribution(spark, sf0001).count()


def test_cluster_run_leaves_metrics_lists_and_model(spark, sf0001):
    row = runs.cluster_als_run(spark, sf0001).first()
    out = f"{run_folder(spark, sf0001)}/cluster"
    ratings = tables.ratings(spark, sf0001)
    assert row.n_ratings == ratings.count() and row.n_movies == ratings.select("item_id").distinct().count()
    kept = prepare.filter_active_users(prepare.usable_rows(ratings))
    assert row.n_ratings_after_filter == kept.count() == row.train_rows + row.test_rows
    assert row.n_users_after_filter == kept.select("user_id").distinct().count()
    assert math.isfinite(row.rmse) and row.rmse >= row.mae > 0
    assert sinks.read_recs_parquet(spark, f"{out}/recommendations").count() == als.load_model(f"{out}/model").userFactors.count()
    assert sinks.read_top_items_csv(spark, f"{out}/top_items").count() <= 10


def test_model_comparison_scores_all_models(spark, sf0001):
    rows = {r.model: r for r in runs.model_comparison(spark, sf0001).collect()}
    assert set(rows) == {"global_mean", "als", "biased_mf", "item_knn"}
    assert all(r.rmse >= r.mae > 0 and r.n_scored > 0 for r in rows.values())


def test_users_are_joined_once_when_splits_are_prepared(spark, scratch_dir, monkeypatch):
    _one_heavy_user(spark).write.parquet(f"{scratch_dir}/ratings.parquet")
    joined, keep = [], prepare.filter_active_users
    monkeypatch.setattr(prepare, "filter_active_users", lambda *a: joined.append(a) or keep(*a))
    assert runs.prepare_splits(spark, scratch_dir, mode="time").count() == 500
    report = spark.read.json(f"{run_folder(spark, scratch_dir)}/prepared_time/report").first()
    assert (report.kept_users, report.kept_rows, report.train_rows, report.test_rows) == (1, 500, 500, 0)
    assert len(joined) == 1


def test_experiment_works_lists_out_once(spark, sf0001, monkeypatch):
    made, lists = [], als.recommend_all_users
    monkeypatch.setattr(als, "recommend_all_users", lambda *a, **k: made.append(a) or lists(*a, **k))
    runs.experiment_run(spark, sf0001)
    assert len(made) == 1
