"""End-to-end runs: the local experiment, the model comparison, the cluster job and the
periodic refresh after new rating events.

Each run prepares one split, keeps it persisted for all its models, publishes its
outputs under the session's run folder and returns its report as a DataFrame. Every
write overwrites and raises on failure, so a failed run is visible.
"""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from sparkrec.operators import als, baselines, biased_mf, events, knn, metrics, prepare, profile
from sparkrec.plans.models import evaluate_als
from sparkrec.session import cut_lineage, run_folder
from sparkrec.sources import csv_files, sinks, tables

SEED = 42
MIN_USER_RATINGS = 20
TRAIN_SHARE = 0.8
K = 10
THRESHOLD = 4.0


def prepared_split(ratings: DataFrame, min_ratings: int = MIN_USER_RATINGS, ratio: float = TRAIN_SHARE, seed: int = SEED):
    """Usable rows of active users, split at random; both sides persisted."""
    kept = prepare.filter_active_users(prepare.usable_rows(ratings), min_ratings)
    train, test = prepare.random_sides(kept, ratio, seed)
    return train.persist(StorageLevel.MEMORY_AND_DISK), test.persist(StorageLevel.MEMORY_AND_DISK)


EXPERIMENT_SCHEMA = StructType(
    [
        StructField("n_ratings", LongType()),
        StructField("n_users", LongType()),
        StructField("n_movies", LongType()),
        StructField("n_titles", LongType()),
        StructField("min_rating", DoubleType()),
        StructField("max_rating", DoubleType()),
        StructField("avg_rating", DoubleType()),
        StructField("min_ratings_per_user", LongType()),
        StructField("max_ratings_per_user", LongType()),
        StructField("median_ratings_per_user", LongType()),
        StructField("mean_ratings_per_user", DoubleType()),
        StructField("train_rows", LongType()),
        StructField("test_rows", LongType()),
        StructField("global_mean", DoubleType()),
        StructField("naive_rmse", DoubleType()),
        StructField("naive_mae", DoubleType()),
        StructField("als_rmse", DoubleType()),
        StructField("als_mae", DoubleType()),
        StructField("precision_at_k", DoubleType()),
        StructField("recall_at_k", DoubleType()),
        StructField("ndcg_at_k", DoubleType()),
        StructField("rank", IntegerType()),
        StructField("max_iter", IntegerType()),
        StructField("reg_param", DoubleType()),
        StructField("min_user_ratings", IntegerType()),
        StructField("elapsed_seconds", DoubleType()),
    ]
)


def _inputs(spark: SparkSession, folder: str, csv: bool, inferred: bool) -> tuple[DataFrame, DataFrame]:
    """Ratings and catalogue from the folder's Parquet tables, or from its CSV files."""
    if csv:
        return csv_files.read_store(spark, folder, inferred)
    return tables.ratings(spark, folder), tables.movies(spark, folder)


def experiment_run(spark: SparkSession, folder: str, csv: bool = False) -> DataFrame:
    """Profile, prepare, score the mean baseline and ALS, publish lists, model and report.

    With ``csv`` it reads ``ratings.csv`` and ``movies.csv`` of the folder, with fixed types.
    """
    started = time.time()
    out = run_folder(spark, folder)
    ratings, movies = _inputs(spark, folder, csv, inferred=False)
    stats = profile.dataset_stats(ratings, movies).first()
    activity = profile.user_activity_summary(ratings).first()
    sinks.write_table(profile.rating_distribution(ratings), f"{out}/experiment/rating_distribution")
    sinks.write_single_csv(
        profile.top_items(ratings, movies, n=10, min_ratings=50).select("item_id", "title", "num_ratings", "avg_rating"),
        f"{out}/experiment/top_items",
    )
    settings = als.AlsSettings(seed=SEED)
    train, test = prepared_split(ratings)
    try:
        sizes = train.select(F.count(F.lit(1))).first()[0], test.select(F.count(F.lit(1))).first()[0]
        naive = baselines.global_mean_baseline(train, test).first()
        model = als.fit_als(train, settings)
        lists = cut_lineage(als.recommend_all_users(model, n=K))  # scored and published
        scores = evaluate_als(model, train, test, K, THRESHOLD, lists).first()
        sinks.write_recs_jsonl(lists, f"{out}/experiment/recommendations")
        als.save_model(model, f"{out}/experiment/model")
    finally:
        train.unpersist()
        test.unpersist()
    row = (
        *[stats[c] for c in ("n_ratings", "n_users", "n_movies", "n_titles", "min_rating", "max_rating", "avg_rating")],
        *[activity[c] for c in ("min_ratings_per_user", "max_ratings_per_user", "median_ratings_per_user", "mean_ratings_per_user")],
        sizes[0], sizes[1], naive.global_mean, naive.rmse, naive.mae,
        scores.rmse, scores.mae, scores.precision_at_k, scores.recall_at_k, scores.ndcg_at_k,
        settings.rank, settings.max_iter, float(settings.reg_param), MIN_USER_RATINGS,
        round(time.time() - started, 2),
    )
    report = spark.createDataFrame([row], EXPERIMENT_SCHEMA)
    sinks.write_report(report, f"{out}/experiment/report")
    return sinks.read_report(spark, f"{out}/experiment/report", EXPERIMENT_SCHEMA)


COMPARISON_SCHEMA = StructType(
    [
        StructField("model", StringType()),
        StructField("rmse", DoubleType()),
        StructField("mae", DoubleType()),
        StructField("n_scored", LongType()),
    ]
)


def compare_models(train: DataFrame, test: DataFrame) -> DataFrame:
    """One error row per model on a shared split: mean, ALS, biased MF, item KNN."""
    mean = baselines.global_mean_baseline(train, test).select(F.lit("global_mean").alias("model"), "rmse", "mae", "n_scored")
    model = als.fit_als(train, als.AlsSettings(seed=SEED))
    als_row = metrics.rating_errors(als.predict(model, test)).select(F.lit("als").alias("model"), "rmse", "mae", "n_scored")
    bmf = biased_mf.evaluate(biased_mf.fit(train), test).select(F.lit("biased_mf").alias("model"), "rmse", "mae", "n_scored")
    cells = knn.matrix_cells(train)
    known = prepare.filter_known_pairs(train, test)
    predicted = knn.knn_predict(cells, known, k=20, default=3.5)
    knn_row = metrics.rating_errors(known.join(predicted, ["user_id", "item_id"])).select(
        F.lit("item_knn").alias("model"), "rmse", "mae", "n_scored"
    )
    return mean.unionByName(als_row).unionByName(bmf).unionByName(knn_row)


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of the four models on one seeded 80/20 split, written with the run report."""
    train, test = prepared_split(tables.ratings(spark, folder))
    try:
        rows = compare_models(train, test).collect()
    finally:
        train.unpersist()
        test.unpersist()
    result = spark.createDataFrame([tuple(r) for r in rows], COMPARISON_SCHEMA)
    path = f"{run_folder(spark, folder)}/comparison/report"
    sinks.write_report(result, path)
    return sinks.read_report(spark, path, COMPARISON_SCHEMA)


CLUSTER_SCHEMA = StructType(
    [
        StructField("n_ratings", LongType()),
        StructField("n_users", LongType()),
        StructField("n_movies", LongType()),
        StructField("n_users_after_filter", LongType()),
        StructField("n_ratings_after_filter", LongType()),
        StructField("train_rows", LongType()),
        StructField("test_rows", LongType()),
        StructField("rmse", DoubleType()),
        StructField("mae", DoubleType()),
        StructField("training_time_seconds", DoubleType()),
        StructField("total_pipeline_seconds", DoubleType()),
    ]
)


def cluster_als_run(spark: SparkSession, folder: str, csv: bool = False) -> DataFrame:
    """The cluster job: counts, active-user filter, random split, ALS, publish everything.

    With ``csv`` it reads ``ratings.csv`` and ``movies.csv`` of the folder, with inferred types.
    """
    started = time.time()
    out = run_folder(spark, folder)
    ratings, movies = _inputs(spark, folder, csv, inferred=True)
    counts = ratings.select(
        F.count(F.lit(1)),
        F.count_distinct("user_id") + F.max(F.col("user_id").isNull().cast("long")),
        F.count_distinct("item_id") + F.max(F.col("item_id").isNull().cast("long")),
    ).first()
    kept = prepare.filter_active_users(prepare.usable_rows(ratings), MIN_USER_RATINGS)
    kept_counts = kept.select(F.count_distinct("user_id"), F.count(F.lit(1))).first()
    train, test = prepare.random_sides(kept, TRAIN_SHARE, SEED)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    test = test.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = train.count(), test.count()
        fit_started = time.time()
        model = als.fit_als(train, als.AlsSettings(seed=SEED))
        model.userFactors.count()
        training = round(time.time() - fit_started, 2)
        errors = metrics.rating_errors(als.predict(model, test)).first()
        top = profile.top_items(ratings, movies, n=10, min_ratings=1000).select("item_id", "title", "num_ratings", "avg_rating")
        sinks.write_single_csv(top, f"{out}/cluster/top_items")
        als.save_model(model, f"{out}/cluster/model")
        sinks.write_recs_parquet(als.recommend_all_users(model, n=K), f"{out}/cluster/recommendations")
    finally:
        train.unpersist()
        test.unpersist()
    row = (
        counts[0], counts[1], counts[2], kept_counts[0], kept_counts[1], sizes[0], sizes[1],
        errors.rmse, errors.mae, training, round(time.time() - started, 2),
    )
    report = spark.createDataFrame([row], CLUSTER_SCHEMA)
    sinks.write_report(report, f"{out}/cluster/metrics")
    return sinks.read_report(spark, f"{out}/cluster/metrics", CLUSTER_SCHEMA)


def refresh_recommendations_after_events(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change feed, refit ALS on the current ratings, republish top-10 lists.

    Returns the new lists with titles. The merged ratings are written as the new
    current table first, so the fit reads a stable input with a short lineage.
    """
    out = run_folder(spark, folder)
    merged = events.current_ratings(tables.ratings(spark, folder), tables.rating_events(spark, folder))
    sinks.write_table(merged, f"{out}/refresh/current_ratings")
    current = spark.read.parquet(f"{out}/refresh/current_ratings")
    model = als.fit_als(current, als.AlsSettings(seed=SEED))
    recs = als.recommend_all_users(model, n=K)
    sinks.write_recs_parquet(recs, f"{out}/refresh/recommendations_parquet")
    published = sinks.read_ranked_recs(spark, f"{out}/refresh/recommendations_parquet")
    sinks.write_recs_jsonl(published, f"{out}/refresh/recommendations_jsonl")
    return published.join(tables.movies(spark, folder).select("item_id", "title"), "item_id", "left").select(
        "user_id", "rank", "item_id", "score", "title"
    )


def prepare_splits(spark: SparkSession, folder: str, mode: str = "random") -> DataFrame:
    """Active-user filter and a seeded random (or time) split, kept as two tables.

    Writes the train and test tables and a one-row report of kept users, kept rows and
    side sizes; returns the rows of both stored tables with their side.
    """
    out = f"{run_folder(spark, folder)}/prepared_{mode}"
    split = prepare.prepare_splits(tables.ratings(spark, folder), MIN_USER_RATINGS, mode, TRAIN_SHARE, SEED)
    for side in ("train", "test"):
        sinks.write_table(split.filter(F.col("side") == side).drop("side"), f"{out}/{side}")
    train = spark.read.parquet(f"{out}/train")
    test = spark.read.parquet(f"{out}/test")
    report = prepare.active_users(tables.ratings(spark, folder), MIN_USER_RATINGS).select(
        F.count(F.lit(1)).alias("kept_users"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("kept_rows"),
        train.select(F.count(F.lit(1))).scalar().alias("train_rows"),
        test.select(F.count(F.lit(1))).scalar().alias("test_rows"),
    )
    sinks.write_report(report, f"{out}/report")
    return train.withColumn("side", F.lit("train")).unionByName(test.withColumn("side", F.lit("test")))
