"""Published lists, tables and reports: ties, versions, overwriting."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sparkrec.operators import als
from sparkrec.plans import models, profiling
from sparkrec.session import run_folder
from sparkrec.sources import sinks, tables


def test_items_with_equal_factors_rank_by_id(spark, sf001):
    twins = defaultdict(list)
    for r in models.als_fit(spark, sf001).filter("side = 'item'").collect():
        twins[tuple(r.features)].append(r.id)
    lower = {i: {j for j in ids if j < i} for ids in twins.values() for i in ids}
    lists = defaultdict(list)
    for r in models.recommend_all_users(spark, sf001).orderBy("user_id", "rank").collect():
        lists[r.user_id].append(r.item_id)
    assert any(lower.values()) and lists
    for items in lists.values():
        assert len(items) == len(set(items)) == 10
        assert all(lower[i] <= set(items[:k]) for k, i in enumerate(items))


def test_a_cut_among_many_equal_items_keeps_the_lowest_ids(spark):
    # Made-up ratings for the test: both users rate all items alike.
    rows = [(u, i, 4.0) for u in (1, 2) for i in range(100, 130)]
    model = als.fit_als(spark.createDataFrame(rows, "user_id long, item_id long, rating float"), als.AlsSettings(num_item_blocks=1))
    got = als.recommend_all_users(model, 3).orderBy("user_id", "rank").collect()
    assert [(r.user_id, r.rank, r.item_id) for r in got] == [(u, k + 1, 100 + k) for u in (1, 2) for k in range(3)]


def test_changed_ratings_get_a_new_model(spark, scratch_dir):
    # Made-up ratings for the test, before 2018.
    for n in (2, 3):
        rows = [(u, 10 * u, 4.0, 1_000_000_000) for u in range(n)]
        ratings = spark.createDataFrame(rows, "user_id long, item_id long, rating float, ts long")
        ratings.write.mode("overwrite").parquet(f"{scratch_dir}/ratings.parquet")
        assert models.fitted_als(spark, scratch_dir).userFactors.count() == n
        assert models.fitted_als(spark, scratch_dir) is models.fitted_als(spark, scratch_dir)


def test_published_lists_agree(spark, sf001):
    recs = models.publish_recommendations(spark, sf001)
    expected = models.recommend_all_users(spark, sf001)
    assert recs.exceptAll(expected).isEmpty() and expected.exceptAll(recs).isEmpty()
    lines = sinks.read_recs_jsonl(spark, f"{run_folder(spark, sf001)}/recommendations_jsonl")
    assert lines.select(F.sum(F.size("recommendations"))).first()[0] == recs.count()


def test_new_version_replaces_the_old_only_when_complete(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    sinks.publish_version(spark.range(3), path)
    before = sinks.read_current(spark, path)
    with pytest.raises(Exception, match="stopped"):
        sinks.publish_version(spark.range(9).filter(F.assert_true(F.col("id") < 5, "stopped").isNull()), path)
    assert sinks.read_current(spark, path).count() == 3
    sinks.publish_version(spark.range(5), path)
    assert sinks.read_current(spark, path).count() == 5
    assert before.count() == 3


def test_writers_overwrite(spark, scratch_dir):
    for n in (4, 2):
        sinks.write_report(spark.range(n), f"{scratch_dir}/report")
        sinks.write_single_csv(spark.range(n), f"{scratch_dir}/csv")
    assert sinks.read_report(spark, f"{scratch_dir}/report", spark.range(1).schema).count() == 2
    assert spark.read.csv(f"{scratch_dir}/csv", header=True).count() == 2


def test_validation_keeps_every_row_and_counts_reasons(spark, sf001):
    rows = profiling.validate_ratings(spark, sf001)
    given = tables.ratings(spark, sf001)
    assert rows.drop("reason").exceptAll(given).isEmpty() and rows.count() == given.count()
    counts = spark.read.json(f"{run_folder(spark, sf001)}/validation/counts").collect()
    assert {(r.reason, r["count"]) for r in counts} == {tuple(r) for r in rows.groupBy("reason").count().collect()}


def test_checked_lists_are_the_published_ones(spark, sf0001, scratch_dir, monkeypatch):
    made, lists = [], als.recommend_all_users
    monkeypatch.setattr(als, "recommend_all_users", lambda *a, **k: made.append(a) or lists(*a, **k))
    sides = profiling.usable_time_sides(spark, sf0001)
    model = models.fitted_als(spark, sf0001)
    assert models.publish_checked_model(model, *sides, scratch_dir, rmse_target=9.0, precision_target=0.0).first().published
    assert len(made) == 1
    published = models.published_lists(spark, scratch_dir)
    assert published.exceptAll(lists(model, n=10)).isEmpty() and published.count() == 10 * model.userFactors.count()
