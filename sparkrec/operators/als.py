"""Explicit-feedback ALS on MLlib: fit, score, recommend, persist.

MLlib's ALS partitions both factor matrices into blocks and solves each block's
normal equations on the executors; ``regParam`` is scaled by each user's and item's
number of ratings. Ids must fit 32 bits, which the rating store promises.

In every iteration a vector is shuffled once for each block that needs it. So blocks are few,
whatever the number of cores, and each iteration ends with a checkpoint, after which MLlib
deletes what was shuffled before.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.functions.columns import RATING_MAX, RATING_MIN
from sparkrec.operators.top_items import top_items
from sparkrec.session import shared_dir

#: Blocks of users, and of items, of a fit that has the cluster to itself.
BLOCKS = 8
#: Ratings that a block holds at most, on average: one task builds it in memory.
BLOCK_RATINGS = 75_000_000


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyper-parameters; the defaults are the production settings."""

    rank: int = 10
    max_iter: int = 10
    reg_param: float = 0.1
    nonnegative: bool = True
    seed: int = 42
    cold_start: str = "drop"
    num_user_blocks: int | None = None  # by default as many as ``block_count`` says
    num_item_blocks: int | None = None
    checkpoint_interval: int = 1


def block_count(ratings: int, fewest: int = BLOCKS) -> int:
    """Blocks for so many ratings: ``fewest``, or more if they would grow too large."""
    return max(fewest, -(-ratings // BLOCK_RATINGS))


def build_als(settings: AlsSettings, blocks: int = BLOCKS) -> ALS:
    """An unfitted explicit-feedback ALS estimator over ``user_id, item_id, rating``."""
    return ALS(
        rank=settings.rank,
        maxIter=settings.max_iter,
        regParam=settings.reg_param,
        nonnegative=settings.nonnegative,
        implicitPrefs=False,
        seed=settings.seed,
        coldStartStrategy=settings.cold_start,
        numUserBlocks=settings.num_user_blocks or blocks,
        numItemBlocks=settings.num_item_blocks or blocks,
        checkpointInterval=settings.checkpoint_interval,
        userCol="user_id",
        itemCol="item_id",
        ratingCol="rating",
    )


def training_rows(train: DataFrame) -> DataFrame:
    """The columns ALS reads, with 32-bit ids; every row counts as an observation."""
    return train.select(
        F.col("user_id").cast("int").alias("user_id"),
        F.col("item_id").cast("int").alias("item_id"),
        F.col("rating").cast("float").alias("rating"),
    )


def fit_als(train: DataFrame, settings: AlsSettings = AlsSettings()) -> ALSModel:
    """Fit ALS on usable train rows."""
    shared_dir(train.sparkSession)  # without a checkpoint folder nothing is deleted before the end
    given = settings.num_user_blocks and settings.num_item_blocks
    return build_als(settings, BLOCKS if given else block_count(train.count())).fit(training_rows(train))


def factors(model: ALSModel) -> DataFrame:
    """``side, id, features``: one row per user ('user') and per item ('item')."""
    users = model.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("long").alias("id"), "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), F.col("id").cast("long").alias("id"), "features")
    return users.unionByName(items)


def predict(model: ALSModel, rows: DataFrame, cold_start: str = "drop") -> DataFrame:
    """``rows`` plus ``prediction`` (float dot product, not clipped).

    With ``cold_start='drop'`` rows whose user or item has no factors are dropped;
    with ``'nan'`` they are kept with a NaN prediction. The factors are hashed and the rows pass
    by them, so a user with very many rows is never sorted in one task.
    """
    how = "inner" if cold_start == "drop" else "left"
    users = model.userFactors.select(F.col("id").cast("long").alias("user_id"), F.col("features").alias("_user"))
    items = model.itemFactors.select(F.col("id").cast("long").alias("item_id"), F.col("features").alias("_item"))
    found = rows.join(users.hint("shuffle_hash"), "user_id", how).join(items.hint("shuffle_hash"), "item_id", how)
    products = F.zip_with("_user", "_item", lambda p, q: p * q)
    score = F.aggregate(products, F.lit(0.0).cast("float"), lambda total, x: total + x)
    scored = found.select(*rows.columns, F.coalesce(score, F.lit(float("nan")).cast("float")).alias("prediction"))
    return scored.filter(~F.isnan("prediction")) if cold_start == "drop" else scored


def recommend_all_users(model: ALSModel, n: int = 10) -> DataFrame:
    """The ``n`` best-scoring items for every user with factors; rated items included."""
    return top_items(model.userFactors, model.itemFactors, n)


def recommend_for_users(model: ALSModel, users: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` items for the given users (column ``user_id``); unknown users get none."""
    chosen = users.select(F.col("user_id").alias("id")).distinct()
    return top_items(model.userFactors.join(chosen, "id", "left_semi"), model.itemFactors, n)


def save_model(model: ALSModel, path: str) -> None:
    """Persist the model's factors to ``path``, replacing an earlier model there."""
    model.write().overwrite().save(path)
    _factor_counts(model).write.json(f"{path}/factor_counts")


def load_model(path: str) -> ALSModel:
    """Restore a saved model; a missing or incomplete folder raises an error."""
    model = ALSModel.load(path)
    spark = model.userFactors.sparkSession
    if _factor_counts(model).first() != spark.read.schema("users long, items long").json(f"{path}/factor_counts").first():
        raise ValueError(f"the model in {path} is incomplete")
    return model


def _factor_counts(model: ALSModel) -> DataFrame:
    users = model.userFactors.select(F.count(F.lit(1)).alias("users"))
    return users.select("users", model.itemFactors.select(F.count(F.lit(1))).scalar().alias("items"))


def clipped_errors(predictions: DataFrame, low: float = RATING_MIN, high: float = RATING_MAX) -> DataFrame:
    """Errors before and after clipping predictions to the rating scale.

    Only rows whose rating lies on the scale are counted.
    """
    on_scale = predictions.filter((F.col("rating") >= low) & (F.col("rating") <= high))
    p = F.col("prediction").cast("double")
    r = F.col("rating").cast("double")
    clipped = F.least(F.lit(high), F.greatest(F.lit(low), p))
    return on_scale.select(
        F.count(F.lit(1)).alias("n_scored"),
        F.count_if(p < low).alias("n_below"),
        F.count_if(p > high).alias("n_above"),
        F.sqrt(F.avg((p - r) * (p - r))).alias("rmse_raw"),
        F.avg(F.abs(p - r)).alias("mae_raw"),
        F.sqrt(F.avg((clipped - r) * (clipped - r))).alias("rmse_clipped"),
        F.avg(F.abs(clipped - r)).alias("mae_clipped"),
    )


def mean_fallback_errors(model: ALSModel, train: DataFrame, test: DataFrame) -> DataFrame:
    """Score every test row: ALS where both ids have factors, else the train mean."""
    mu = train.select(F.avg(F.col("rating").cast("double"))).scalar()
    scored = predict(model, test, cold_start="nan")
    p = F.col("prediction").cast("double")
    fallback = F.isnan(p) | p.isNull()
    final = F.when(fallback, mu).otherwise(p)
    err = final - F.col("rating").cast("double")
    return scored.select(
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.count(F.lit(1)).alias("n_scored"),
        F.count_if(fallback).alias("n_fallback"),
    )
