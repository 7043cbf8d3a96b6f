"""Readers for the rating store's tables.

Every table is one Parquet dataset under a folder: ``ratings``, ``movies``, ``tags``,
``csv_lines`` and ``rating_events``. Reading goes through ``spark.read.parquet`` so
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("ratings", "movies", "tags", "csv_lines", "rating_events")


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    """``user_id, item_id, rating, ts`` as submitted, dirty rows included."""
    return read_table(spark, folder, "ratings")


def movies(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue: ``item_id, title, genres``; ``item_id`` is unique."""
    return read_table(spark, folder, "movies")


def tags(spark: SparkSession, folder: str) -> DataFrame:
    """Free-text tags: ``user_id, item_id, tag, ts``."""
    return read_table(spark, folder, "tags")


def csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw uploaded CSV files, one row per physical line: ``file, line_no, line``."""
    return read_table(spark, folder, "csv_lines")


def rating_events(spark: SparkSession, folder: str) -> DataFrame:
    """The rating change feed: ``event_id, user_id, item_id, rating, ts, arrived_at``."""
    return read_table(spark, folder, "rating_events")
