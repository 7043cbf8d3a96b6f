"""Baseline, ranking-metric and item-KNN jobs over a folder of rating-store tables.

The train and test sides are the time split of usable rows at 2018-01-01 UTC; the
deterministic popularity lists stand in for a model's lists where a job evaluates
lists rather than a model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.operators import baselines, knn, metrics, prepare
from sparkrec.plans.profiling import usable_time_sides
from sparkrec.sources import tables

K = 10
THRESHOLD = 4.0
KNN_K = 20
KNN_DEFAULT = 3.5


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def popularity_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most-rated train movies, given to every train user."""
    train, _ = usable_time_sides(spark, folder)
    return baselines.popularity_recommendations(train, n=K)


def _popularity_per_user(spark: SparkSession, folder: str) -> DataFrame:
    train, test = usable_time_sides(spark, folder)
    lists = baselines.popularity_recommendations(train, n=K)
    return metrics.per_user_ranking_metrics(lists, test, k=K, threshold=THRESHOLD)


def per_user_ranking_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user hits, precision, recall and NDCG at 10 of the popularity lists."""
    return _popularity_per_user(spark, folder)


def precision_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Precision at 10 of the popularity lists against relevant test movies."""
    return metrics.precision_at_k(_popularity_per_user(spark, folder), k=K)


def recall_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Recall at 10 of the popularity lists."""
    return metrics.recall_at_k(_popularity_per_user(spark, folder))


def ndcg_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Graded NDCG at 10 of the popularity lists, the test rating as gain."""
    return metrics.ndcg_at_k(_popularity_per_user(spark, folder))


def relevant_items(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, the test movies rated 4.0 or higher."""
    _, test = usable_time_sides(spark, folder)
    return metrics.relevant_items(test, THRESHOLD)


def global_mean_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """The train mean scored against every test row."""
    train, test = usable_time_sides(spark, folder)
    return baselines.global_mean_baseline(train, test)


def rating_errors(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE and MAE of per-movie train means predicting test ratings."""
    train, test = usable_time_sides(spark, folder)
    return metrics.rating_errors(baselines.item_mean_predictions(train, test))


def interaction_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The train matrix with dense 0-based user and item indices."""
    train, _ = usable_time_sides(spark, folder)
    return knn.interaction_matrix(train, partitions=_shuffle_partitions(spark))


def _train_cells(spark: SparkSession, folder: str):
    train, test = usable_time_sides(spark, folder)
    return train, test, knn.matrix_cells(train)


def item_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Exact cosine similarity of every two co-rated movies over the train matrix."""
    _, _, cells = _train_cells(spark, folder)
    return knn.item_similarity(cells)


def approx_item_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled cosine similarity, right for pairs at or above 0.5."""
    _, _, cells = _train_cells(spark, folder)
    return knn.approx_item_similarity(cells, threshold=0.5)


def item_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Each movie's ten most similar movies, with their titles."""
    _, _, cells = _train_cells(spark, folder)
    top = knn.nearest_items(cells, n=10)
    titles = tables.movies(spark, folder).select(F.col("item_id").alias("item_j"), F.col("title").alias("title_j"))
    return top.join(titles, "item_j", "left").select("item_i", "rank", "item_j", "sim", "title_j")


def knn_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Item-KNN predictions (k 20) for every distinct known test pair."""
    train, test, cells = _train_cells(spark, folder)
    pairs = prepare.filter_known_pairs(train, test)
    return knn.knn_predict(cells, pairs, k=KNN_K, default=KNN_DEFAULT)


def knn_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE and MAE of item KNN over the known test rows, repeats counting."""
    train, test, cells = _train_cells(spark, folder)
    rows = prepare.filter_known_pairs(train, test)
    predicted = knn.knn_predict(cells, rows, k=KNN_K, default=KNN_DEFAULT)
    return metrics.rating_errors(rows.join(predicted, ["user_id", "item_id"]))
