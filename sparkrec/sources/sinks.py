"""Writers for published results, each with a matching reader.

Every writer but ``publish_version`` overwrites its target folder, and all raise on failure; executors write their
own part files, so nothing passes through the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# CSV options that make text round-trip exactly: quotes inside fields are doubled,
# and edge spaces are kept on write (Spark trims them by default).
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}
CSV_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "mode": "FAILFAST"}

TOP_ITEMS_SCHEMA = StructType(
    [
        StructField("item_id", LongType()),
        StructField("title", StringType()),
        StructField("num_ratings", LongType()),
        StructField("avg_rating", DoubleType()),
    ]
)


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write a small, bounded result as exactly one CSV file with a header.

    ``coalesce(1)`` is only for results whose size is bounded by a parameter (such as
    a top-n list); it keeps the upstream plan parallel.
    """
    df.coalesce(1).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_top_items_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOP_ITEMS_SCHEMA).options(**CSV_READ_OPTIONS).csv(path)


def nested_lists(recs: DataFrame, score_field: str, score_type: str) -> DataFrame:
    """One row per user with a best-first array of ``(item_id, <score_field>)``.

    Each user's array is bounded by the list length ``n``.
    """
    entry = F.struct(F.col("rank"), F.col("item_id"), F.col("score"))
    return recs.groupBy("user_id").agg(F.array_sort(F.collect_list(entry)).alias("_l")).select(
        "user_id",
        F.transform(
            "_l",
            lambda e: F.struct(
                e["item_id"].cast("long").alias("item_id"), e["score"].cast(score_type).alias(score_field)
            ),
        ).alias("recommendations"),
    )


RECS_PARQUET_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField(
            "recommendations",
            ArrayType(StructType([StructField("item_id", LongType()), StructField("rating", FloatType())])),
        ),
    ]
)
RECS_JSON_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField(
            "recommendations",
            ArrayType(StructType([StructField("item_id", LongType()), StructField("score", DoubleType())])),
        ),
    ]
)


def write_recs_parquet(recs: DataFrame, path: str) -> None:
    """Nested Parquet: ``user_id`` and a best-first list of ``(item_id, rating)``."""
    nested_lists(recs, "rating", "float").write.mode("overwrite").parquet(path)


def read_recs_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RECS_PARQUET_SCHEMA).parquet(path)


def read_ranked_recs(spark: SparkSession, path: str) -> DataFrame:
    """Lists written by ``write_recs_parquet`` as ``user_id, rank, item_id, score`` again."""
    return read_recs_parquet(spark, path).select("user_id", F.posexplode("recommendations").alias("pos", "r")).select(
        "user_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("r.item_id").alias("item_id"),
        F.col("r.rating").alias("score"),
    )


def write_recs_jsonl(recs: DataFrame, path: str) -> None:
    """JSON lines: ``user_id`` and a best-first list of ``{item_id, score}``."""
    nested_lists(recs, "score", "double").write.mode("overwrite").json(path)


def read_recs_jsonl(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RECS_JSON_SCHEMA).json(path)


def write_report(report: DataFrame, path: str) -> None:
    """A run report (one or a few rows, nested groups allowed) as JSON lines."""
    report.coalesce(1).write.mode("overwrite").json(path)


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table as Parquet, replacing the folder."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def new_version(path: str) -> str:
    """A fresh folder for the next version of what is published at ``path``; nobody reads it yet."""
    return f"{path}/versions/{uuid.uuid4().hex}"


def make_current(spark: SparkSession, path: str, version: str) -> None:
    """Publish all that was written to the folder ``version``, at once.

    The switch is one appended row, so a stop at any point leaves a complete version current.
    Earlier versions stay for those who still read them.
    """
    entry = spark.range(1).select(F.lit(version.rpartition("/")[2]).alias("version"), F.current_timestamp().alias("published_at"))
    entry.write.mode("append").parquet(f"{path}/published")


def versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of all published versions, the current one last; none if nothing was published."""
    place = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/published")
    if not place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place):
        return []
    rows = spark.read.schema("version string, published_at timestamp").parquet(f"{path}/published")
    return [f"{path}/versions/{r.version}" for r in rows.orderBy("published_at", "version").collect()]


def publish_version(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new version of the table at ``path``, then make it the current one."""
    version = new_version(path)
    df.write.parquet(version)
    make_current(df.sparkSession, path, version)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The version of the table at ``path`` that was published last."""
    return spark.read.parquet(versions(spark, path)[-1])
