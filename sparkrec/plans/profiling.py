"""Profiling and preparation jobs over a folder of rating-store tables.

Each job takes a SparkSession and the folder holding the tables and returns the
result DataFrame. The SQL files in ``sql/`` state the same
results in plain SQL and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.operators import prepare, profile
from sparkrec.session import run_folder
from sparkrec.sources import sinks, tables


def usable_time_sides(spark: SparkSession, folder: str, date=prepare.DEFAULT_SPLIT_EPOCH):
    """Train and test sides of the time split over usable rating rows."""
    return prepare.time_sides(prepare.usable_rows(tables.ratings(spark, folder)), date)


def dataset_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Headline size and rating-range figures of ratings and the catalogue."""
    return profile.dataset_stats(tables.ratings(spark, folder), tables.movies(spark, folder))


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per rating value: the data behind the rating histogram."""
    return profile.rating_distribution(tables.ratings(spark, folder))


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Min, max, median and mean number of ratings per user."""
    return profile.user_activity_summary(tables.ratings(spark, folder))


def top_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most-rated catalogue movies with at least 50 ratings."""
    return profile.top_items(tables.ratings(spark, folder), tables.movies(spark, folder), n=10, min_ratings=50)


def preparation_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Users and rows kept by the active-user filter and the time-split sizes."""
    return profile.preparation_stats(tables.ratings(spark, folder), min_ratings=20)


def matrix_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Shape, cells and density of the train rating matrix."""
    train, _ = usable_time_sides(spark, folder)
    return profile.matrix_stats(train)


def item_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalogue movie rating activity, unrated movies included."""
    return profile.item_rating_stats(tables.ratings(spark, folder), tables.movies(spark, folder))


def user_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per user rating activity."""
    return profile.user_rating_stats(tables.ratings(spark, folder))


def ratings_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Rating volume per UTC year with the cumulative share, for picking a split date."""
    return profile.ratings_per_year(tables.ratings(spark, folder))


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rated item ids missing from the catalogue."""
    return profile.orphan_ratings(tables.ratings(spark, folder), tables.movies(spark, folder))


def duplicate_rating_report(spark: SparkSession, folder: str) -> DataFrame:
    """User-movie pairs rated more than once and how their rows differ."""
    return profile.duplicate_rating_report(tables.ratings(spark, folder))


def genre_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rating volume and mean rating per case-folded genre."""
    return profile.genre_rating_stats(tables.ratings(spark, folder), tables.movies(spark, folder))


def tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Uses of each normalised tag."""
    return profile.tag_counts(tables.tags(spark, folder))


def item_top_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Each tagged movie's five most used normalised tags with its title."""
    return profile.item_top_tags(tables.tags(spark, folder), tables.movies(spark, folder), n=5)


def approx_dataset_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct counts of users, items and pairs."""
    return profile.approx_dataset_counts(tables.ratings(spark, folder))


def approx_user_activity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of ratings per user."""
    return profile.approx_user_activity_quantiles(tables.ratings(spark, folder))


def approx_time_split_date(spark: SparkSession, folder: str) -> DataFrame:
    """The time below which 80% of plausible ratings lie."""
    return profile.approx_time_split_date(tables.ratings(spark, folder), share=0.8)


def filter_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of users with at least 20 non-null ratings."""
    return prepare.filter_active_users(tables.ratings(spark, folder), min_ratings=20)


def random_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 80/20 row-level split of all ratings."""
    return prepare.random_split(tables.ratings(spark, folder), ratio=0.8, seed=42)


def time_split(spark: SparkSession, folder: str) -> DataFrame:
    """Rows before 2018-01-01 UTC are train, the rest test; NULL times are dropped."""
    return prepare.time_split(tables.ratings(spark, folder))


def attach_item_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings with their movie's title and genres."""
    return prepare.attach_item_metadata(tables.ratings(spark, folder), tables.movies(spark, folder))


def filter_known_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows whose user and item both occur in train."""
    train, test = usable_time_sides(spark, folder)
    return prepare.filter_known_pairs(train, test)


def unseen_test_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows no factor model can score, by cause."""
    train, test = usable_time_sides(spark, folder)
    return prepare.unseen_test_rows(train, test)


def dedupe_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """One current rating per user and movie."""
    return prepare.dedupe_ratings(tables.ratings(spark, folder))


def validate_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating row with its rejection reason, or NULL when clean.

    One pass writes clean rows to the partition ``rejected=false``, the validated table,
    and the others with their reason to ``rejected=true``, the quarantine. The number of
    rows for each reason goes to a report. Returns the stored rows of both.
    """
    out = f"{run_folder(spark, folder)}/validation"
    checked = prepare.validate_ratings(tables.ratings(spark, folder), tables.movies(spark, folder))
    flagged = checked.withColumn("rejected", F.col("reason").isNotNull())
    sinks.write_table(flagged, f"{out}/ratings", partition_by=["rejected"])
    stored = spark.read.schema(flagged.schema).parquet(f"{out}/ratings")
    sinks.write_report(stored.groupBy("reason").count(), f"{out}/counts")
    return stored.drop("rejected")
