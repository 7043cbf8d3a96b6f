"""Nightly job: bring stored ratings, tags and catalogue up to date at a place the caller chooses.

Each run writes all three tables anew, next to the old ones, and publishes them with one row, so
readers always see tables that belong together. What the run took in, files by name and events by
id, is part of the same version. So a run that stopped leaves nothing behind that counts, and a
rerun takes in nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.operators.events import current_ratings
from sparkrec.session import cut_lineage, tables_folder
from sparkrec.sources import csv_records, sinks, tables

STORED = ("ratings", "movies", "tags")
_RATING = ["user_id", "item_id", "rating", "ts"]
_TAG = ["user_id", "item_id", "tag", "ts"]


def stored_tables(spark: SparkSession, place: str) -> dict[str, DataFrame]:
    """The current ratings, movies and tags at ``place``, all of one version; none before the first run."""
    known = sinks.versions(spark, place)
    return {name: spark.read.parquet(f"{known[-1]}/{name}") for name in STORED} if known else {}


def _not_taken(spark: SparkSession, place: str, rows: DataFrame, record: str, key: str) -> DataFrame:
    """Rows whose ``key`` no published version has taken in."""
    paths = [f"{version}/{record}" for version in sinks.versions(spark, place)]
    return rows.join(spark.read.parquet(*paths).select(key), key, "left_anti") if paths else rows


def refresh(spark: SparkSession, place: str, initial: dict[str, DataFrame], lines: DataFrame, events: DataFrame) -> DataFrame:
    """Take uploaded CSV ``lines`` and rating ``events`` into the tables at ``place``.

    ``initial`` holds the tables to start from if ``place`` has none yet. Uploaded ratings join the
    stored ones, of which the latest counts for each user and item; events outrank both. Uploaded
    movies replace or join the catalogue, and uploaded tags are added. Records that are refused are
    kept with a reason in the version's ``rejected_...`` tables. A file is known by its path, and is
    never read again.

    Returns ``table_name, rows_before, rows_accepted, rows_after`` for each table.
    """
    before = stored_tables(spark, place) or initial
    new_lines = cut_lineage(_not_taken(spark, place, lines, "files_taken", "file"))
    new_events = _not_taken(spark, place, events, "events_taken", "event_id")
    uploads = {
        "ratings": csv_records.parse_rating_uploads(new_lines),
        "movies": csv_records.parse_catalogue_update(new_lines),
        "tags": csv_records.parse_tag_uploads(new_lines),
    }
    accepted = {name: cut_lineage(good) for name, (good, _) in uploads.items()}
    version = sinks.new_version(place)
    rated = before["ratings"].select(_RATING).unionByName(accepted["ratings"].select(_RATING))
    after = {
        "ratings": current_ratings(rated, new_events),
        "movies": csv_records.merge_catalogue(before["movies"], accepted["movies"]),
        "tags": before["tags"].select(_TAG).unionByName(accepted["tags"].select(_TAG)),
    }
    for name, table in after.items():
        table.write.parquet(f"{version}/{name}")
        uploads[name][1].write.parquet(f"{version}/rejected_{name}")
    new_lines.select("file").distinct().write.parquet(f"{version}/files_taken")
    new_events.select("event_id").distinct().write.parquet(f"{version}/events_taken")
    counts = [
        (name, before[name].count(), accepted[name].count(), spark.read.parquet(f"{version}/{name}").count()) for name in STORED
    ]
    report = spark.createDataFrame(counts, "table_name string, rows_before long, rows_accepted long, rows_after long")
    report.coalesce(1).write.json(f"{version}/report")
    sinks.make_current(spark, place, version)
    return report


def refresh_stored_tables(spark: SparkSession, folder: str, place: str | None = None) -> DataFrame:
    """Bring the tables stored at ``place`` up to date from the uploads and the feed in ``folder``.

    The first run at a place starts from the folder's own ratings, movies and tags. Without a
    ``place`` a new one is made for this run.
    """
    place = place or f"{tables_folder(spark, folder)}/stored-{uuid.uuid4().hex[:12]}"
    initial = {name: tables.read_table(spark, folder, name) for name in STORED}
    return refresh(spark, place, initial, tables.csv_lines(spark, folder), tables.rating_events(spark, folder))
