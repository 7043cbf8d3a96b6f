"""Profiling the rating store: sizes, distributions, per-user and per-item summaries.

Each summary is one aggregate plan. Per-key aggregates run partial-then-final, so a
hot user or item is combined map-side before the shuffle. One-row figures from two
tables are combined with scalar subqueries rather than joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.functions.columns import TS_UPPER_BOUND, normalise_tag, utc_date_of_epoch


def _count_rows():
    return F.count(F.lit(1))


def dataset_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Headline figures of the raw ratings and the catalogue, in one row.

    ``n_movies`` counts distinct rated item ids with NULL counting as one value when
    present; ``n_titles`` counts catalogue rows. Rating figures cover non-null ratings,
    off-scale values included.
    """
    rating = F.col("rating").cast("double")
    n_titles = movies.select(_count_rows()).scalar()
    return ratings.select(
        _count_rows().alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        (
            F.count_distinct("item_id")
            + F.max(F.col("item_id").isNull().cast("long"))
        ).alias("n_movies"),
        n_titles.alias("n_titles"),
        F.min(rating).alias("min_rating"),
        F.max(rating).alias("max_rating"),
        F.avg(rating).alias("avg_rating"),
    )


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Row count per rating value (NULL is one value), ascending, NULL first."""
    return (
        ratings.groupBy("rating")
        .agg(_count_rows().alias("count"))
        .orderBy(F.col("rating").asc_nulls_first())
    )


def ratings_per_user(ratings: DataFrame) -> DataFrame:
    """``user_id, n``: each user's number of non-null ratings (0 when all are NULL)."""
    return ratings.groupBy("user_id").agg(F.count("rating").alias("n"))


def user_activity_summary(ratings: DataFrame) -> DataFrame:
    """Min, max, median and mean of ratings per user, in one row.

    The median is exact and interpolated, then truncated toward zero. Spark's exact
    percentile keeps a value-to-frequency map, whose size is the number of distinct
    activity counts, so it stays small however many users there are.
    """
    per_user = ratings_per_user(ratings)
    return per_user.select(
        F.min("n").alias("min_ratings_per_user"),
        F.max("n").alias("max_ratings_per_user"),
        F.floor(F.median("n")).cast("long").alias("median_ratings_per_user"),
        F.avg("n").alias("mean_ratings_per_user"),
    )


def top_items(ratings: DataFrame, movies: DataFrame, n: int = 10, min_ratings: int = 50) -> DataFrame:
    """The ``n`` most-rated catalogue movies with at least ``min_ratings`` ratings.

    Ratings are aggregated per item before the join to the catalogue (item ids are
    unique there), so the join sees one row per item. Ties break by ascending id.
    """
    per_item = (
        ratings.filter(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(
            F.count("rating").alias("num_ratings"),
            F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        )
        .filter(F.col("num_ratings") >= min_ratings)
    )
    best = (
        per_item.join(movies.select("item_id", "title"), "item_id", "inner")
        .orderBy(F.col("num_ratings").desc(), F.col("item_id").asc())
        .limit(n)
    )
    order = Window.orderBy(F.col("num_ratings").desc(), F.col("item_id").asc())
    return best.select(
        F.row_number().over(order).alias("rank"),
        "item_id",
        "title",
        "num_ratings",
        "avg_rating",
    )


def preparation_stats(ratings: DataFrame, min_ratings: int = 20, boundary: int = 1514764800) -> DataFrame:
    """Users and rows before and after the active-user filter, and time-split sizes.

    One aggregate per user carries every count, so the filter needs no join: the
    second aggregate sums the per-user counts of active users.
    """
    ts = F.col("ts")
    per_user = ratings.groupBy("user_id").agg(
        _count_rows().alias("n_rows"),
        F.count("rating").alias("n_ratings"),
        F.count_if(ts < boundary).alias("n_train"),
        F.count_if(ts >= boundary).alias("n_test"),
    )
    active = F.col("n_ratings") >= min_ratings

    def kept(c):
        return F.coalesce(F.sum(F.when(active, F.col(c))), F.lit(0)).cast("long")

    return per_user.select(
        _count_rows().alias("users_before"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("rows_before"),
        F.count_if(active).alias("users_after"),
        kept("n_rows").alias("rows_after"),
        kept("n_train").alias("train_rows"),
        kept("n_test").alias("test_rows"),
    )


def matrix_stats(train: DataFrame) -> DataFrame:
    """Shape, stored cells and density (percent) of the user-by-item matrix."""
    cells = train.select("user_id", "item_id").distinct()
    return cells.select(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        _count_rows().alias("n_cells"),
    ).select(
        "n_users",
        "n_items",
        "n_cells",
        F.coalesce(
            F.try_divide(F.col("n_cells") * 100.0, (F.col("n_users") * F.col("n_items")).cast("double")),
            F.lit(0.0),
        ).alias("density_pct"),
    )


def item_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per catalogue movie: rows, ratings, raters, mean rating and time range."""
    per_item = ratings.groupBy("item_id").agg(
        _count_rows().alias("n_rows"),
        F.count("rating").alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    joined = movies.select("item_id", "title", "genres").join(per_item, "item_id", "left")
    return joined.select(
        "item_id",
        "title",
        "genres",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_ratings", F.lit(0)).cast("long").alias("n_ratings"),
        F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users"),
        "avg_rating",
        "first_ts",
        "last_ts",
    )


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user: rows, ratings, distinct items, mean rating and time range."""
    return ratings.groupBy("user_id").agg(
        _count_rows().alias("n_rows"),
        F.count("rating").alias("n_ratings"),
        F.count_distinct("item_id").alias("n_items"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def ratings_per_year(ratings: DataFrame) -> DataFrame:
    """Rows, raters and mean rating per UTC year of ts, with the cumulative row share.

    Only ts in [0, 9999999999] count. The running share is a window over the few
    yearly rows left after aggregation.
    """
    per_year = (
        ratings.filter((F.col("ts") >= 0) & (F.col("ts") < TS_UPPER_BOUND))
        .withColumn("year", F.year(utc_date_of_epoch(F.col("ts"))))
        .groupBy("year")
        .agg(
            _count_rows().alias("n_rows"),
            F.count_distinct("user_id").alias("n_users"),
            F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        )
    )
    running = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    return per_year.select(
        F.col("year").cast("int").alias("year"),
        "n_rows",
        "n_users",
        "avg_rating",
        (F.sum("n_rows").over(running) / F.sum("n_rows").over(everything)).alias("cum_share"),
    )


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated item ids missing from the catalogue, with their rating activity."""
    return (
        ratings.filter(F.col("item_id").isNotNull())
        .join(movies.select("item_id"), "item_id", "left_anti")
        .groupBy("item_id")
        .agg(
            _count_rows().alias("n_rows"),
            F.count_distinct("user_id").alias("n_users"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def duplicate_rating_report(ratings: DataFrame) -> DataFrame:
    """(user, item) pairs rated more than once and how their rows differ.

    Two partial aggregates: exact copies first (so a huge copy group collapses
    map-side), then the pair. ``n_exact`` counts every row of a copy group of two or
    more.
    """
    copies = (
        ratings.filter(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
        .groupBy("user_id", "item_id", "rating", "ts")
        .agg(_count_rows().alias("c"))
    )
    return (
        copies.groupBy("user_id", "item_id")
        .agg(
            F.sum("c").cast("long").alias("n_rows"),
            F.coalesce(F.sum(F.when(F.col("c") >= 2, F.col("c"))), F.lit(0)).cast("long").alias("n_exact"),
            F.count_distinct("rating").alias("n_values"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .filter(F.col("n_rows") >= 2)
    )


def movie_genres(movies: DataFrame) -> DataFrame:
    """``item_id, genre``: each distinct trimmed, lower-cased genre of each movie."""
    pieces = F.transform(F.split(F.col("genres"), r"\|"), lambda g: F.lower(F.trim(g)))
    cleaned = F.array_distinct(F.filter(pieces, lambda g: g != ""))
    return movies.select("item_id", F.explode(cleaned).alias("genre"))


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Movies, ratings and mean rating per genre, genres compared without case.

    Ratings are first reduced to one row per item, then joined to the (catalogue-
    sized) item-genre table, so the large side is never multiplied by genre count.
    """
    per_item = (
        ratings.filter(F.col("rating").isNotNull())
        .groupBy("item_id")
        .agg(_count_rows().alias("n"), F.sum(F.col("rating").cast("double")).alias("s"))
    )
    genres = movie_genres(movies)
    return (
        genres.join(per_item, "item_id", "left")
        .groupBy("genre")
        .agg(
            F.count_distinct("item_id").alias("n_movies"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_ratings"),
            F.try_divide(F.sum("s"), F.sum("n")).alias("avg_rating"),
        )
    )


def normalised_tags(tags: DataFrame) -> DataFrame:
    """Tags in normal form; NULL and empty tags are dropped."""
    return tags.withColumn("tag", normalise_tag(F.col("tag"))).filter(F.col("tag").isNotNull())


def tag_counts(tags: DataFrame) -> DataFrame:
    """Rows, users and items per normalised tag."""
    return (
        normalised_tags(tags)
        .groupBy("tag")
        .agg(
            _count_rows().alias("n_rows"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("item_id").alias("n_items"),
        )
    )


def item_top_tags(tags: DataFrame, movies: DataFrame, n: int = 5) -> DataFrame:
    """Each tagged movie's ``n`` most used normalised tags, with the movie's title.

    Ranked by distinct users, then rows, then tag text. The rank filter on
    ``row_number`` lets Spark cut each item's list to ``n`` before the window shuffle.
    """
    per_tag = (
        normalised_tags(tags)
        .groupBy("item_id", "tag")
        .agg(F.count_distinct("user_id").alias("n_users"), _count_rows().alias("n_rows"))
    )
    order = Window.partitionBy("item_id").orderBy(
        F.col("n_users").desc(), F.col("n_rows").desc(), F.col("tag").asc()
    )
    ranked = per_tag.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    return ranked.join(movies.select("item_id", "title"), "item_id", "left").select(
        "item_id", "rank", "tag", "n_users", "n_rows", "title"
    )


def approx_dataset_counts(ratings: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Exact row count and HLL-sketch estimates of distinct users, items and pairs.

    Each estimate is a fixed-size DataSketches HLL sketch (2^16 buckets, relative
    standard error about 0.4%) merged across partitions, so the cost is one scan and
    a few kilobytes per task, whatever the table size. Pairs are sketched by a 64-bit
    hash of (user, item), so hash collisions stay negligible.
    """
    pair = F.when(F.col("item_id").isNotNull(), F.xxhash64("user_id", "item_id"))

    def estimate(c):
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k))

    return ratings.select(
        _count_rows().alias("n_rows"),
        estimate(F.col("user_id")).alias("approx_users"),
        estimate(F.col("item_id")).alias("approx_items"),
        estimate(pair).alias("approx_pairs"),
    )


ACTIVITY_QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]


def approx_user_activity_quantiles(
    ratings: DataFrame, quantiles=ACTIVITY_QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of ratings per user, one row per quantile.

    ``percentile_approx`` keeps a mergeable sketch with rank error 1/accuracy, so no
    full sort of the users is needed.
    """
    per_user = ratings_per_user(ratings)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    values = per_user.select(F.percentile_approx("n", list(quantiles), accuracy).alias("v"))
    return values.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("value"))).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.value").cast("long").alias("value")
    )


def approx_time_split_date(ratings: DataFrame, share: float = 0.8, accuracy: int = 10_000) -> DataFrame:
    """A rating time below which about ``share`` of plausible ratings lie.

    The candidate comes from ``percentile_approx`` (a real ts value); the exact share
    below it is then counted in a second pass that reads it as a scalar subquery.
    """
    plausible = ratings.filter((F.col("ts") > 0) & (F.col("ts") < TS_UPPER_BOUND)).select("ts")
    candidate = plausible.select(F.percentile_approx("ts", share, accuracy)).scalar()
    return (
        plausible.select(
            candidate.alias("split_ts"),
            F.try_divide(F.count_if(F.col("ts") < candidate), _count_rows()).alias("share_below"),
        )
        .select(
            F.col("split_ts").cast("long").alias("split_ts"),
            F.timestamp_seconds(F.col("split_ts")).alias("split_date"),
            F.col("share_below").cast("double").alias("share_below"),
        )
    )
