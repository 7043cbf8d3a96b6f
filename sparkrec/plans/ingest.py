"""Ingest and publish jobs: uploaded CSV lines in, change feed merged, results out.

Jobs that write do so under this session's run folder (see ``sparkrec.session``)
and return what they read back, so the returned rows are exactly what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from sparkrec.operators import events, profile
from sparkrec.plans.evaluation import popularity_recommendations
from sparkrec.session import run_folder
from sparkrec.sources import csv_records, sinks, tables


def _write_by_file(df: DataFrame, path: str, file_col: str = "file") -> None:
    """Replace, per uploaded file, that file's rows in the store at ``path``.

    Dynamic partition overwrite keyed by file makes the write idempotent: a rerun
    after a stop rewrites the same files' partitions instead of adding them twice.
    """
    (
        df.withColumn("upload_file", F.col(file_col))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("upload_file")
        .parquet(path)
    )


def scan_ratings_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Rating uploads with the fixed schema, one row per record line."""
    return csv_records.scan_ratings(tables.csv_lines(spark, folder))


def scan_movies_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue update file as (line_no, item_id, title, genres)."""
    return csv_records.scan_movies(tables.csv_lines(spark, folder))


def scan_tags_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Tag uploads with the fixed schema, one row per (possibly multi-line) record."""
    return csv_records.scan_tags(tables.csv_lines(spark, folder))


def scan_csv_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """The column types inference would give the rating uploads."""
    return csv_records.infer_rating_types(tables.csv_lines(spark, folder))


def ingest_rating_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Accept valid rating records into the store; quarantine the rest with a reason.

    Also writes per-file counts of accepted and rejected lines. Returns the accepted
    rows read back from the store.
    """
    out = run_folder(spark, folder)
    accepted, rejected = csv_records.parse_rating_uploads(tables.csv_lines(spark, folder))
    _write_by_file(accepted, f"{out}/ratings_store")
    _write_by_file(rejected, f"{out}/ratings_quarantine")
    stored = spark.read.parquet(f"{out}/ratings_store")
    quarantined = spark.read.parquet(f"{out}/ratings_quarantine")
    counts = (
        stored.groupBy("file").agg(F.count(F.lit(1)).alias("accepted"))
        .join(quarantined.groupBy("file").agg(F.count(F.lit(1)).alias("rejected")), "file", "full_outer")
        .na.fill(0, ["accepted", "rejected"])
    )
    counts.coalesce(1).write.mode("overwrite").json(f"{out}/ratings_ingest_counts")
    return stored.select("file", "line_no", "user_id", "item_id", "rating", "ts")


def ingest_tag_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Accept valid tag records into the tag store; quarantine the rest."""
    out = run_folder(spark, folder)
    accepted, rejected = csv_records.parse_tag_uploads(tables.csv_lines(spark, folder))
    _write_by_file(accepted, f"{out}/tags_store")
    _write_by_file(rejected, f"{out}/tags_quarantine")
    return spark.read.parquet(f"{out}/tags_store").select("file", "line_no", "user_id", "item_id", "tag", "ts")


def ingest_catalogue_update(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the catalogue update into the catalogue and publish a new version.

    Each run writes a complete new version and then makes it current, so a stop
    mid-write leaves the old catalogue; a rerun publishes the same catalogue again.
    """
    out = run_folder(spark, folder)
    valid, rejected = csv_records.parse_catalogue_update(tables.csv_lines(spark, folder))
    merged = csv_records.merge_catalogue(tables.movies(spark, folder), valid)
    sinks.write_table(rejected, f"{out}/catalogue_quarantine")
    sinks.publish_version(merged, f"{out}/catalogue")
    return sinks.read_current(spark, f"{out}/catalogue").select("item_id", "title", "genres")


def merge_rating_events(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated current ratings with the change feed applied; written as the new table."""
    merged = events.current_ratings(tables.ratings(spark, folder), tables.rating_events(spark, folder))
    path = f"{run_folder(spark, folder)}/current_ratings"
    sinks.write_table(merged, path)
    return spark.read.parquet(path)


def write_top_items_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the top-10 items (at least 50 ratings) as one CSV file and read it back."""
    top = profile.top_items(tables.ratings(spark, folder), tables.movies(spark, folder), n=10, min_ratings=50)
    rows = top.select("item_id", "title", "num_ratings", "avg_rating")
    path = f"{run_folder(spark, folder)}/top_items_csv"
    sinks.write_single_csv(rows, path)
    return sinks.read_top_items_csv(spark, path)


def write_recs_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Write the popularity lists as nested Parquet and read them back."""
    path = f"{run_folder(spark, folder)}/popularity_recs_parquet"
    sinks.write_recs_parquet(popularity_recommendations(spark, folder), path)
    return sinks.read_recs_parquet(spark, path)


def write_recs_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Write the popularity lists as JSON lines and read them back."""
    path = f"{run_folder(spark, folder)}/popularity_recs_jsonl"
    sinks.write_recs_jsonl(popularity_recommendations(spark, folder), path)
    return sinks.read_recs_jsonl(spark, path)


RUN_REPORT_SCHEMA = StructType(
    [
        StructField(
            "dataset_stats",
            StructType(
                [
                    StructField("n_ratings", LongType()),
                    StructField("n_users", LongType()),
                    StructField("n_movies", LongType()),
                    StructField("n_titles", LongType()),
                    StructField("min_rating", DoubleType()),
                    StructField("max_rating", DoubleType()),
                    StructField("avg_rating", DoubleType()),
                ]
            ),
        ),
        StructField(
            "user_activity",
            StructType(
                [
                    StructField("min_ratings_per_user", LongType()),
                    StructField("max_ratings_per_user", LongType()),
                    StructField("median_ratings_per_user", LongType()),
                    StructField("mean_ratings_per_user", DoubleType()),
                ]
            ),
        ),
    ]
)


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row with the dataset and user-activity figures as nested groups."""
    r = tables.ratings(spark, folder)
    stats = profile.dataset_stats(r, tables.movies(spark, folder))
    activity = profile.user_activity_summary(r)
    return stats.select(
        F.struct(*stats.columns).alias("dataset_stats"),
        activity.select(F.struct(*activity.columns)).scalar().alias("user_activity"),
    )


def write_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the run report as JSON and read it back."""
    path = f"{run_folder(spark, folder)}/run_report"
    sinks.write_report(run_report(spark, folder), path)
    return sinks.read_report(spark, path, RUN_REPORT_SCHEMA)
