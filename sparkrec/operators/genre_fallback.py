"""Predict ratings of new users and new movies from ratings of movies with similar genres.

The likeness of two movies is the number of genres they share over the root of the product of
their genre counts. As a sum over the shared genres it needs no pairs of movies or ratings:
each user's ratings are added up by genre once, each divided by the root of its movie's genre
count, and a prediction puts together the sums of the wanted movie's genres.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.operators.prepare import flag_unseen
from sparkrec.operators.profile import movie_genres
from sparkrec.session import cut_lineage

NO_GENRES = "(no genres listed)"


def _profile(ratings: DataFrame, genres: DataFrame, *keys: str) -> DataFrame:
    """Weighted sum of ratings, and sum of weights, of each genre (and key)."""
    return (
        ratings.join(genres, "item_id")
        .groupBy(*keys, "genre")
        .agg(F.sum(F.col("total") * F.col("weight")).alias("ratings"), F.sum(F.col("n") * F.col("weight")).alias("weights"))
    )


def predict_from_genres(train: DataFrame, test: DataFrame, movies: DataFrame) -> DataFrame:
    """The test rows whose user or item is not in train, unchanged, plus ``prediction``.

    A prediction is the mean of the user's train ratings, or of all train ratings if the user has
    none, weighted by the likeness of each rated movie's genres to those of the row's movie. It is
    the plain train mean where nothing is alike. All rows need a user, an item and a rating.
    """
    unseen = cut_lineage(flag_unseen(train, test).filter(~(F.col("user_known") & F.col("item_known"))))
    listed = movie_genres(movies).filter(F.col("genre") != NO_GENRES)
    size = listed.groupBy("item_id").agg(F.count(F.lit(1)).alias("size"))
    # The wanted movie's own genre count divides both sums of a mean, so it cancels out.
    genres = listed.join(size, "item_id").select("item_id", "genre", (1 / F.sqrt("size")).alias("weight"))
    rated = cut_lineage(
        train.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("double")).alias("total"))
    )
    per_item = rated.groupBy("item_id").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    wanted = unseen.select("user_id", "item_id", "user_known").distinct()
    of_user = rated.join(wanted.filter("user_known").select("user_id").distinct(), "user_id", "left_semi")
    asked = wanted.join(listed, "item_id")

    def mean(found: DataFrame) -> DataFrame:
        return found.groupBy("user_id", "item_id").agg(F.try_divide(F.sum("ratings"), F.sum("weights")).alias("prediction"))

    own = mean(asked.filter("user_known").join(_profile(of_user, genres, "user_id"), ["user_id", "genre"]))
    everyone = mean(asked.filter("not user_known").join(_profile(per_item, genres), "genre"))
    predicted = cut_lineage(own.unionByName(everyone))
    overall = train.select(F.avg(F.col("rating").cast("double"))).scalar()
    return unseen.join(predicted, ["user_id", "item_id"], "left").select(
        *test.columns, F.coalesce("prediction", overall).alias("prediction")
    )
