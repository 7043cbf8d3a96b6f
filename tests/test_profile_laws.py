"""Jobs without an SQL statement: brute-force and error-bound checks."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict

from pyspark.sql import functions as F

from sparkrec.operators import prepare, profile
from sparkrec.plans import profiling
from sparkrec.sources import tables


def _normal(tag):
    if tag is None:
        return None
    t = re.sub(r"\s+", " ", unicodedata.normalize("NFKC", tag).lower()).strip(" ")
    return t or None


def test_tag_counts_match_brute_force(spark, sf001):
    rows = tables.tags(spark, sf001).collect()
    groups = defaultdict(lambda: [0, set(), set()])
    for r in rows:
        t = _normal(r.tag)
        if t is None:
            continue
        g = groups[t]
        g[0] += 1
        g[1].add(r.user_id)
        g[2].add(r.item_id)
    expected = {t: (g[0], len(g[1]), len(g[2])) for t, g in groups.items()}
    got = {r.tag: (r.n_rows, r.n_users, r.n_items) for r in profiling.tag_counts(spark, sf001).collect()}
    assert got == expected


def test_tag_forms_collapse(spark):
    # Made-up tags for the test: case, spacing and Unicode composition variants.
    df = spark.createDataFrame(
        [(1, 1, "Sci-Fi", 1), (2, 1, "  sci-fi ", 1), (3, 2, "ｓｃｉ－ｆｉ", 1), (4, 2, "sci fi", 1),
         (5, 3, "Café", 1), (6, 3, "café", 1), (7, 3, "   ", 1), (8, 3, None, 1)],
        "user_id long, item_id long, tag string, ts long",
    )
    got = {r.tag: r.n_rows for r in profile.tag_counts(df).collect()}
    assert got["sci-fi"] == 3
    assert got["sci fi"] == 1
    assert sum(v for k, v in got.items() if k.startswith("caf")) == 2
    assert "" not in got and None not in got


def test_approx_counts_within_two_percent(spark, sf001):
    r = tables.ratings(spark, sf001)
    est = profiling.approx_dataset_counts(spark, sf001).first()
    exact = r.select(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("user_id").alias("u"),
        F.count_distinct("item_id").alias("i"),
    ).first()
    pairs = r.filter("item_id is not null").select("user_id", "item_id").distinct().count()
    assert est.n_rows == exact.n
    for a, b in ((est.approx_users, exact.u), (est.approx_items, exact.i), (est.approx_pairs, pairs)):
        assert abs(a - b) <= 0.02 * b


def test_activity_quantiles_within_rank_bounds(spark, sf001):
    per_user = sorted(r.n for r in profile.ratings_per_user(tables.ratings(spark, sf001)).collect())
    u = len(per_user)
    got = profiling.approx_user_activity_quantiles(spark, sf001).orderBy("q").collect()
    assert [r.q for r in got] == [0.25, 0.5, 0.75, 0.9, 0.99]
    assert all(a.value <= b.value for a, b in zip(got, got[1:]))
    for r in got:
        lo, hi = max(1, int(r.q * u - 0.01 * u)), min(u, int(r.q * u + 0.01 * u) + 1)
        assert r.value in per_user[lo - 1 : hi]


def test_time_split_date_share(spark, sf001):
    row = profiling.approx_time_split_date(spark, sf001).first()
    assert abs(row.share_below - 0.8) <= 0.005


def test_random_split_is_complete_and_stable(spark, sf001):
    r = tables.ratings(spark, sf001)
    a = prepare.random_split(r)
    b = prepare.random_split(r.repartition(13))
    assert a.count() == r.count()
    assert a.drop("side").exceptAll(r).count() == 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    share = a.filter("side = 'train'").count() / a.count()
    assert abs(share - 0.8) <= 0.01
    other = prepare.random_split(r, seed=7)
    assert a.exceptAll(other).count() > 0


def test_time_split_ignores_session_zone(spark, sf001):
    before = profiling.ratings_per_year(spark, sf001).collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        after = profiling.ratings_per_year(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert sorted(before) == sorted(after)


def test_validate_reasons_partition_input(spark, odd_dir):
    out = profiling.validate_ratings(spark, odd_dir)
    clean = out.filter("reason is null")
    assert out.count() == tables.ratings(spark, odd_dir).count()
    assert clean.count() == clean.distinct().count()


def test_approx_similarity_error_bounds(spark, sf001):
    from sparkrec.plans import evaluation

    exact = {(r.item_i, r.item_j): r.sim for r in evaluation.item_similarity(spark, sf001).collect()}
    approx = {(r.item_i, r.item_j): r.sim for r in evaluation.approx_item_similarity(spark, sf001).collect()}
    strong = [k for k, v in exact.items() if v >= 0.5]
    missing = [k for k in strong if k not in approx]
    assert len(missing) <= 0.01 * max(1, len(strong))
    for k, v in approx.items():
        assert 0 < v <= 1
        assert approx[(k[1], k[0])] == v
        if exact.get(k, 0.0) >= 0.5:
            assert abs(v - exact[k]) <= 0.1 * exact[k]
        else:
            assert v <= 1.1 * exact.get(k, 0.0) + 1e-12
