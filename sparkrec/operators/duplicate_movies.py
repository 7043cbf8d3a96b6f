"""One id for movies that the catalogue lists more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.functions.columns import normalise_tag
from sparkrec.operators.monitoring import release_year
from sparkrec.session import cut_lineage


def replaced_ids(movies: DataFrame) -> DataFrame:
    """``item_id, kept_id`` of every movie that has the title and year of one with a lower id.

    Titles are compared in the normal form of tags, so case, spacing and Unicode form don't
    matter. Titles without a release year are never merged: they name too many different movies.
    """
    titled = movies.select("item_id", normalise_tag(F.col("title")).alias("form")).filter(
        release_year(F.col("form")).isNotNull()
    )
    groups = titled.groupBy("form").agg(F.min("item_id").alias("kept_id"), F.count(F.lit(1)).alias("n"))
    repeated = cut_lineage(groups.filter(F.col("n") > 1).drop("n"))
    return titled.join(repeated, "form").filter(F.col("item_id") != F.col("kept_id")).select("item_id", "kept_id")


def with_kept_ids(rows: DataFrame, replaced: DataFrame) -> DataFrame:
    """``rows`` with every replaced ``item_id`` changed to the kept one; no row is lost."""
    kept = F.coalesce("kept_id", "item_id").alias("item_id")
    return rows.join(replaced, "item_id", "left").select(*[kept if c == "item_id" else F.col(c) for c in rows.columns])


def without_replaced(movies: DataFrame, replaced: DataFrame) -> DataFrame:
    """The catalogue without the movies whose id was replaced."""
    return movies.join(replaced, "item_id", "left_anti").select(*movies.columns)
