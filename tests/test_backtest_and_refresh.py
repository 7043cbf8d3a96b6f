"""Yearly backtest, genre fallback, quality gate and nightly refresh. Small rows are made up for the tests."""

from __future__ import annotations

import math
from datetime import UTC, datetime

import pytest

from sparkrec.operators import als, genre_fallback
from sparkrec.plans import models, profiling, refresh
from sparkrec.session import shared_dir
from sparkrec.sources import sinks, tables
from tests.oracle_support import assert_same_rows

RATINGS = "user_id long, item_id long, rating float, ts long"


def test_backtest_counts_match_brute_force(spark, sf0001):
    rows = [
        (r.user_id, r.item_id, r.rating, datetime.fromtimestamp(r.ts, UTC).year)
        for r in tables.ratings(spark, sf0001).collect()
        if None not in tuple(r) and 0 <= r.ts <= 9_999_999_999
    ]
    got = models.yearly_backtest(spark, sf0001).orderBy("year").collect()
    assert [r.year for r in got] == sorted({y for *_, y in rows if y >= 2018})
    for r in got:
        train = [x for x in rows if x[3] < r.year]
        users, items = {u for u, *_ in train}, {i for _, i, *_ in train}
        test = [x for x in rows if x[3] == r.year]
        scored = [x for u, i, x, _ in test if u in users and i in items]
        assert (r.train_rows, r.test_rows, r.n_scored) == (len(train), len(test), len(scored))
        mean = sum(x for _, _, x, _ in train) / len(train)
        if scored:
            assert math.isclose(r.mean_rmse, math.sqrt(sum((x - mean) ** 2 for x in scored) / len(scored)), rel_tol=1e-9)
            assert math.isfinite(r.als_rmse)
        else:
            assert r.mean_rmse is None and r.als_rmse is None


@pytest.mark.parametrize("table_set", ["sf001", "odd_dir"])
def test_genre_fallback_matches_sql(spark, request, table_set):
    folder = request.getfixturevalue(table_set)
    assert_same_rows(models.genre_fallback_predict(spark, folder), folder, "genre_fallback_predict")


def test_genre_fallback_matches_its_definition(spark):
    shared_dir(spark)
    genres = {1: "A|B", 2: "b", 3: "C|a|A|", 4: "(no genres listed)", 5: "D", 7: "B|C"}
    train = [(1, 1, 5.0, 0), (1, 2, 2.0, 0), (1, 2, 2.0, 0), (2, 3, 4.0, 0), (2, 4, 1.0, 0), (2, 6, 3.0, 0)]
    test = [(1, 7, 1.0, 9), (1, 7, 1.0, 9), (1, 5, 1.0, 9), (3, 1, 1.0, 9), (3, 8, 1.0, 9), (2, 7, 4.0, 9), (1, 1, 3.0, 9)]
    words = {i: {w.lower() for w in g.split("|") if w and w[0] != "("} for i, g in genres.items()}

    def expected(user, item):
        own = [r for r in train if r[0] == user] or train
        a = words.get(item, set())
        likeness = [len(a & words.get(i, set())) / math.sqrt(len(a) * len(words[i])) if a and words.get(i) else 0 for _, i, *_ in own]
        if not sum(likeness):
            return sum(r[2] for r in train) / len(train)
        return sum(s * r[2] for s, r in zip(likeness, own, strict=True)) / sum(likeness)

    movies = spark.createDataFrame([(i, "", g) for i, g in genres.items()], "item_id long, title string, genres string")
    got = genre_fallback.predict_from_genres(spark.createDataFrame(train, RATINGS), spark.createDataFrame(test, RATINGS), movies).collect()
    assert sorted(tuple(r)[:4] for r in got) == sorted(test[:-1])  # the last is known
    assert all(math.isclose(r.prediction, expected(r.user_id, r.item_id)) for r in got)


def test_gate_replaces_model_and_lists_together_or_neither(spark, sf0001, scratch_dir):
    train, test = profiling.usable_time_sides(spark, sf0001)
    model = models.fitted_als(spark, sf0001)
    other = als.fit_als(train, als.AlsSettings(rank=3, max_iter=1))
    publish = lambda m, rmse, precision: models.publish_checked_model(m, train, test, scratch_dir, rmse, precision).first()
    assert not publish(model, 0.0, 0.0).published
    assert models.published_model(spark, scratch_dir) is None and models.published_lists(spark, scratch_dir) is None
    assert publish(model, 99.0, 0.0).published
    for missed in ((0.0, 0.0), (99.0, 1.1)):
        assert not publish(other, *missed).published
        assert models.published_model(spark, scratch_dir).rank == model.rank
    lists = models.published_lists(spark, scratch_dir)
    assert lists.exceptAll(als.recommend_all_users(model)).isEmpty()
    assert publish(other, 99.0, 0.0).published and models.published_model(spark, scratch_dir).rank == 3
    assert spark.read.json(f"{scratch_dir}/decisions").count() == 5


def stored(spark, place):
    return {name: sorted(map(tuple, t.collect()), key=repr) for name, t in refresh.stored_tables(spark, place).items()}


def test_refresh_takes_nothing_twice(spark, scratch_dir, monkeypatch):
    ratings = [(1, 10, 3.0, 100), (1, 10, 4.0, 50), (2, 10, 1.0, 100), (2, 20, None, 5), (3, 20, 2.0, 100)]
    initial = {
        "ratings": spark.createDataFrame(ratings, RATINGS),
        "movies": spark.createDataFrame([(10, "Old", "A"), (20, "Kept", "B")], "item_id long, title string, genres string"),
        "tags": spark.createDataFrame([(1, 10, "x", 1), (1, 10, "x", 1)], "user_id long, item_id long, tag string, ts long"),
    }
    files = {
        "uploads/ratings/a.csv": ["userId,movieId,rating,timestamp", "3,20,5.0,200", "4,10,2.5,150", "x,10,2.5,150"],
        "uploads/tags/a.csv": ["userId,movieId,tag,timestamp", '7,10,"a, b",3'],
        "catalogue/movies_update.csv": ["movieId,title,genres", "10,New,A|C", "30,Third,C"],
    }
    frame = lambda files: spark.createDataFrame(
        [(f, k, line) for f, lines in files.items() for k, line in enumerate(lines, 1)], "file string, line_no long, line string"
    )
    events = lambda rows: spark.createDataFrame(rows, "event_id long, user_id long, item_id long, rating float, ts long")
    feed = [(1, 1, 10, 0.5, 10), (1, 1, 10, 0.5, 10), (2, 2, 10, None, 300), (3, 2, 10, 4.0, 200), (4, 9, 20, 3.0, 1)]
    run = lambda files, feed: {r.table_name: tuple(r)[1:] for r in refresh.refresh(spark, scratch_dir, initial, frame(files), events(feed)).collect()}

    with monkeypatch.context() as patch:  # a run that stops before its tables are published
        patch.setattr(sinks, "make_current", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            run(files, feed)
    assert refresh.stored_tables(spark, scratch_dir) == {}

    assert run(files, feed) == {"ratings": (5, 2, 4), "movies": (2, 2, 3), "tags": (2, 1, 3)}
    first = stored(spark, scratch_dir)
    assert first["ratings"] == [(1, 10, 0.5, 10), (3, 20, 5.0, 200), (4, 10, 2.5, 150), (9, 20, 3.0, 1)]
    assert first["movies"] == [(10, "New", "A|C"), (20, "Kept", "B"), (30, "Third", "C")]
    assert first["tags"] == [(1, 10, "x", 1), (1, 10, "x", 1), (7, 10, "a, b", 3)]
    [version] = sinks.versions(spark, scratch_dir)
    assert spark.read.parquet(f"{version}/rejected_ratings").select("line").collect() == [("x,10,2.5,150",)]

    assert run(files, feed) == {"ratings": (4, 0, 4), "movies": (3, 0, 3), "tags": (3, 0, 3)}
    assert stored(spark, scratch_dir) == first

    # An old event never outranks a newer upload again.
    files["uploads/ratings/b.csv"] = ["userId,movieId,rating,timestamp", "1,10,5.0,900"]
    assert run(files, [*feed, (5, 4, 10, None, 1)])["ratings"] == (4, 1, 3)
    assert stored(spark, scratch_dir)["ratings"] == [(1, 10, 5.0, 900), (3, 20, 5.0, 200), (9, 20, 3.0, 1)]


def test_refresh_agrees_with_the_single_jobs(spark, sf0001):
    from sparkrec.plans import ingest

    got = {r.table_name: r for r in refresh.refresh_stored_tables(spark, sf0001).collect()}
    assert got["ratings"].rows_accepted == ingest.ingest_rating_uploads(spark, sf0001).count()
    assert got["tags"].rows_accepted == ingest.ingest_tag_uploads(spark, sf0001).count()
    assert got["tags"].rows_after == got["tags"].rows_before + got["tags"].rows_accepted
    assert got["movies"].rows_after == ingest.ingest_catalogue_update(spark, sf0001).count()
    assert got["ratings"].rows_before == tables.ratings(spark, sf0001).count()
