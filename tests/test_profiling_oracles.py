"""Profiling and preparation jobs agree with their SQL statements on real tables."""

from __future__ import annotations

import pytest

from sparkrec.plans import profiling
from tests.oracle_support import assert_same_rows

JOBS = [
    ("dataset_stats", profiling.dataset_stats),
    ("rating_distribution", profiling.rating_distribution),
    ("user_activity_summary", profiling.user_activity_summary),
    ("top_items", profiling.top_items),
    ("preparation_stats", profiling.preparation_stats),
    ("matrix_stats", profiling.matrix_stats),
    ("item_rating_stats", profiling.item_rating_stats),
    ("user_rating_stats", profiling.user_rating_stats),
    ("ratings_per_year", profiling.ratings_per_year),
    ("orphan_ratings", profiling.orphan_ratings),
    ("duplicate_rating_report", profiling.duplicate_rating_report),
    ("genre_rating_stats", profiling.genre_rating_stats),
    ("filter_active_users", profiling.filter_active_users),
    ("time_split", profiling.time_split),
    ("attach_item_metadata", profiling.attach_item_metadata),
    ("filter_known_pairs", profiling.filter_known_pairs),
    ("unseen_test_rows", profiling.unseen_test_rows),
    ("dedupe_ratings", profiling.dedupe_ratings),
    ("validate_ratings", profiling.validate_ratings),
]


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_matches_sql(spark, sf001, name, job):
    assert_same_rows(job(spark, sf001), sf001, name)


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job):
    assert_same_rows(job(spark, odd_dir), odd_dir, name)
