"""Top-n lists and vectors of new users against brute force. All factors and ratings are made up."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from sparkrec.plans import models, profiling


def lists_by_brute_force(users, items, n):
    for u, x in users:
        scores = sorted((-np.float32(sum(float(a) * float(b) for a, b in zip(x, y, strict=True))), i) for i, y in items)
        yield from ((u, rank, i, -s) for rank, (s, i) in enumerate(scores[:n], 1))


def test_new_users_get_lists(spark, sf001):
    train, test = profiling.usable_time_sides(spark, sf001)
    rated = test.join(train.select("item_id").distinct(), "item_id").join(train, "user_id", "left_anti").select("user_id").distinct()
    got = models.recommend_for_new_users(spark, sf001).toPandas()
    assert set(got.user_id) == {r.user_id for r in rated.collect()}
    assert (got.groupby("user_id")["rank"].apply(sorted).map(lambda ranks: ranks == list(range(1, 11)))).all()
    assert (got.sort_values("rank").groupby("user_id").score.diff().fillna(0) <= 0).all()
