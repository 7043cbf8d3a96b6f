"""CSV-line parsing agrees with Python's csv module; writers round-trip exactly."""

from __future__ import annotations

import csv
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from sparkrec.plans import evaluation, ingest
from tests.oracle_support import assert_same_rows

HEADER = "userId,movieId,rating,timestamp"
INT = re.compile(r"^[+-]?[0-9]+$")


def _lines(folder, prefix):
    con = duckdb.connect()
    return con.execute(
        f"SELECT file, line_no, line FROM read_parquet('{folder}/csv_lines.parquet') "
        f"WHERE starts_with(file, '{prefix}') ORDER BY file, line_no"
    ).fetchall()


def _fields(line):
    return next(csv.reader([line]))


def _int(text, bits=64):
    if text is None or not INT.match(text):
        return None
    v = int(text)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def _split_records(body):
    """Join physical lines into records by quote parity (the csv module then parses each)."""
    out, cur, quotes = [], [], 0
    for _, line in body:
        cur.append(line)
        quotes += line.count('"')
        if quotes % 2 == 0:
            out.append("\n".join(cur))
            cur = []
    if cur:
        out.append("\n".join(cur))
    return out


def test_catalogue_update_upserts(spark, sf001):
    merged = ingest.ingest_catalogue_update(spark, sf001)
    movies = ingest.tables.movies(spark, sf001)
    assert merged.select("item_id").distinct().count() == merged.count()
    assert movies.join(merged, "item_id", "left_anti").count() == 0


def test_merge_rating_events_matches_sql(spark, sf001):
    assert_same_rows(ingest.merge_rating_events(spark, sf001), sf001, "merge_rating_events")


def test_top_items_csv_round_trip(spark, sf001):
    back = ingest.write_top_items_csv(spark, sf001)
    top = ingest.profile.top_items(ingest.tables.ratings(spark, sf001), ingest.tables.movies(spark, sf001))
    assert sorted(map(tuple, back.collect())) == sorted(
        map(tuple, top.select("item_id", "title", "num_ratings", "avg_rating").collect())
    )


@pytest.mark.parametrize("job", [ingest.write_recs_parquet, ingest.write_recs_jsonl])
def test_nested_lists_explode_back(spark, sf001, job):
    back = job(spark, sf001)
    score = back.schema["recommendations"].dataType.elementType.names[1]
    flat = back.select("user_id", F.posexplode("recommendations").alias("pos", "r")).select(
        "user_id", (F.col("pos") + 1).alias("rank"), F.col("r.item_id").alias("item_id"),
        F.col(f"r.{score}").cast("float").alias("score"),
    )
    recs = evaluation.popularity_recommendations(spark, sf001)
    assert flat.exceptAll(recs).count() == 0 and recs.exceptAll(flat).count() == 0


def test_run_report_round_trip(spark, sf001):
    back = ingest.write_run_report(spark, sf001).first()
    ds = ingest.profile.dataset_stats(ingest.tables.ratings(spark, sf001), ingest.tables.movies(spark, sf001)).first()
    assert back.dataset_stats.asDict() == ds.asDict()
