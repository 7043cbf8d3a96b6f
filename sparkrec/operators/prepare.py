"""Preparing ratings for modelling: cleaning, filtering and splitting.

Every function maps DataFrames to DataFrames. Filters compare raw columns with literals so
that they reach the Parquet scan. Membership tests are joins with a key table that is
written first: AQE can then split the rows of a hot key, which it cannot do while the keys
are still being aggregated in the same plan. They are hash joins on the keys, so the rows
pass by without being sorted, however many of them one user has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.functions.columns import (
    DEFAULT_SPLIT_EPOCH,
    TS_UPPER_BOUND,
    epoch_of_utc,
    on_half_step_scale,
    usable,
)
from sparkrec.session import cut_lineage

RATING_COLUMNS = ["user_id", "item_id", "rating", "ts"]

# Exact copies are re-emitted in chunks of at most this many rows per generated row,
# so that even a copy group holding a large share of the table never builds one
# oversized array.
_REPEAT_CHUNK = 100_000


def usable_rows(ratings: DataFrame) -> DataFrame:
    """Rows with a user, an item and a rating; off-scale ratings are kept."""
    return ratings.filter(usable())


def key_table(keys: DataFrame) -> DataFrame:
    """Distinct keys to join many rows with: written first, and hashed in the join."""
    return cut_lineage(keys).hint("shuffle_hash")


def active_users(ratings: DataFrame, min_ratings: int = 20) -> DataFrame:
    """``user_id, n_rows`` of users with at least ``min_ratings`` non-null ratings."""
    counts = ratings.groupBy("user_id").agg(F.count("rating").alias("n"), F.count(F.lit(1)).alias("n_rows"))
    return counts.filter(F.col("user_id").isNotNull() & (F.col("n") >= min_ratings)).select("user_id", "n_rows")


def filter_active_users(ratings: DataFrame, min_ratings: int = 20) -> DataFrame:
    """Keep every row of users with at least ``min_ratings`` non-null ratings.

    The bound is inclusive and repeated rows count each time. Rows with NULL fields of
    active users are kept; items are not filtered. One partial aggregate per user, then
    a semi join back to the ratings (no window, so a hot user never lands in one sort).
    """
    return ratings.join(key_table(active_users(ratings, min_ratings).select("user_id")), "user_id", "left_semi")


def split_boundary(date: str | int = DEFAULT_SPLIT_EPOCH) -> int:
    """Epoch second of a split date given as text (UTC) or as an epoch second."""
    return date if isinstance(date, int) else epoch_of_utc(date)


def time_side(ts: Column, boundary: int) -> Column:
    """'train' before the boundary, 'test' at or after it, NULL for a NULL time."""
    return F.when(ts < boundary, "train").when(ts >= boundary, "test")


def time_split(ratings: DataFrame, date: str | int = DEFAULT_SPLIT_EPOCH) -> DataFrame:
    """Label each row 'train' (ts below the date) or 'test' (at or after it).

    Rows with a NULL ts are in neither side and are dropped. ``ts`` is compared as an
    epoch second whatever its size, so the result never depends on the session zone.
    """
    boundary = split_boundary(date)
    return ratings.filter(F.col("ts").isNotNull()).withColumn("side", time_side(F.col("ts"), boundary))


def time_sides(ratings: DataFrame, date: str | int = DEFAULT_SPLIT_EPOCH) -> tuple[DataFrame, DataFrame]:
    """The train and test sides of ``time_split`` as two DataFrames.

    Each side is a plain range filter on ``ts`` that Parquet can push down, so taking
    both sides costs two pruned scans and no shuffle.
    """
    boundary = split_boundary(date)
    return ratings.filter(F.col("ts") < boundary), ratings.filter(F.col("ts") >= boundary)


def random_side(columns: list[str], ratio: float, seed: int) -> Column:
    """'train' with probability ``ratio``, else 'test', by a seeded 64-bit hash of the columns."""
    h = F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 32))
    return F.when(h < F.lit(int(ratio * (1 << 32))), "train").otherwise("test")


def random_split(ratings: DataFrame, ratio: float = 0.8, seed: int = 42) -> DataFrame:
    """Label every row 'train' with probability ``ratio``, else 'test', independently of other rows.

    The decision hashes the row's own values and its number among exact copies. It never depends
    on partitioning or row order, so a rerun on the same data gives the same split, and copies of a
    row can fall on different sides. Copies are counted and written out again, not sorted.
    """
    columns = ratings.columns
    counted = ratings.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    first = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"), F.lit(_REPEAT_CHUNK).cast("long")))
    numbered = counted.withColumn("_first", first).withColumn(
        "_copy", F.explode(F.sequence("_first", F.least(F.col("_n"), F.col("_first") + (_REPEAT_CHUNK - 1))))
    )
    return numbered.select(*columns, random_side([*columns, "_copy"], ratio, seed).alias("side"))


def random_sides(ratings: DataFrame, ratio: float = 0.8, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Random train and test sides, decided by each row's values alone.

    Copies of a row share a side, so no test row is also in train, and nothing is shuffled.
    """
    side = random_side(ratings.columns, ratio, seed)
    return ratings.filter(side == "train"), ratings.filter(side == "test")


def prepare_splits(
    ratings: DataFrame,
    min_ratings: int = 20,
    mode: str = "random",
    ratio: float = 0.8,
    seed: int = 42,
    date: str | int = DEFAULT_SPLIT_EPOCH,
) -> DataFrame:
    """Active-user filter, then a random or time split; one row per kept row and side.

    The random side depends on the seed and a row's values only, so equal rows share a side.
    """
    kept = filter_active_users(ratings, min_ratings)
    if mode == "random":
        return kept.withColumn("side", random_side(ratings.columns, ratio, seed))
    if mode == "time":
        return time_split(kept, date)
    raise ValueError(f"unknown split mode {mode!r}; use 'random' or 'time'")


def attach_item_metadata(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Inner join of ratings to the catalogue; ratings of unknown movies drop out."""
    return ratings.join(movies.select("item_id", "title", "genres"), "item_id", "inner")


def known_users(train: DataFrame) -> DataFrame:
    return key_table(train.select("user_id").distinct())


def known_items(train: DataFrame) -> DataFrame:
    return key_table(train.select("item_id").distinct())


def filter_known_pairs(train: DataFrame, test: DataFrame) -> DataFrame:
    """Test rows whose user and item both occur somewhere in train."""
    return (
        test.join(known_users(train), "user_id", "left_semi")
        .join(known_items(train), "item_id", "left_semi")
        .select(*test.columns)
    )


def flag_unseen(train: DataFrame, test: DataFrame) -> DataFrame:
    """Test rows with ``user_known`` and ``item_known`` flags from train."""
    users = known_users(train).withColumn("user_known", F.lit(True))
    items = known_items(train).withColumn("item_known", F.lit(True))
    return (
        test.join(users, "user_id", "left")
        .join(items, "item_id", "left")
        .withColumn("user_known", F.coalesce("user_known", F.lit(False)))
        .withColumn("item_known", F.coalesce("item_known", F.lit(False)))
    )


def unseen_test_rows(train: DataFrame, test: DataFrame) -> DataFrame:
    """How many test rows no factor model can score, split by cause."""
    flagged = flag_unseen(train, test)
    out = flagged.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(~F.col("user_known")).alias("unseen_user_rows"),
        F.count_if(~F.col("item_known")).alias("unseen_item_rows"),
        F.count_if(~(F.col("user_known") & F.col("item_known"))).alias("dropped_rows"),
    )
    return out.select(
        "test_rows",
        "unseen_user_rows",
        "unseen_item_rows",
        "dropped_rows",
        (F.col("test_rows") - F.col("dropped_rows")).alias("kept_rows"),
        F.coalesce(F.try_divide(F.col("dropped_rows"), F.col("test_rows")), F.lit(0.0))
        .cast("double")
        .alias("dropped_share"),
    )


def dedupe_ratings(ratings: DataFrame) -> DataFrame:
    """One current row per (user, item): the latest ts wins, then the highest rating.

    A NULL ts ranks below every value. This is a single partial-then-final aggregate on
    the pair, so repeated pairs are combined map-side before the shuffle.
    """
    latest = F.max(
        F.struct(
            F.col("ts").isNotNull().alias("has_ts"),
            F.col("ts").alias("ts"),
            F.col("rating").alias("rating"),
        )
    )
    return (
        ratings.filter(usable())
        .groupBy("user_id", "item_id")
        .agg(latest.alias("m"))
        .select("user_id", "item_id", F.col("m.rating").alias("rating"), F.col("m.ts").alias("ts"))
    )


# Rejection reasons of validate_ratings, in the order they are tested.
REJECTION_REASONS = ["null_item", "null_rating", "null_ts", "off_scale", "bad_ts", "unknown_item", "repeat"]


def validate_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Tag every rating row with the first rejection reason that applies, or NULL.

    Reasons, in order: null_item, null_rating, null_ts, off_scale, bad_ts,
    unknown_item, repeat. Of n identical rows that pass every earlier check, n-1 are
    tagged 'repeat'. Identical rows are interchangeable, so the copies are counted with
    a partial aggregate and re-emitted (one clean row plus n-1 repeats) instead of being
    ranked in a window, which would put a hot copy group into a single sort.
    """
    catalogue = movies.select("item_id").distinct().withColumn("known_item", F.lit(True))
    checked = ratings.join(catalogue, "item_id", "left").select(
        *RATING_COLUMNS,
        F.when(F.col("item_id").isNull(), "null_item")
        .when(F.col("rating").isNull(), "null_rating")
        .when(F.col("ts").isNull(), "null_ts")
        .when(~on_half_step_scale(F.col("rating")), "off_scale")
        .when((F.col("ts") <= 0) | (F.col("ts") >= TS_UPPER_BOUND), "bad_ts")
        .when(F.col("known_item").isNull(), "unknown_item")
        .alias("reason"),
    )
    rejected = checked.filter(F.col("reason").isNotNull())
    copies = (
        checked.filter(F.col("reason").isNull())
        .groupBy(*RATING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    clean = copies.select(*RATING_COLUMNS, F.lit(None).cast("string").alias("reason"))
    extra = F.col("n") - 1
    repeats = (
        copies.filter(extra > 0)
        .select(
            *RATING_COLUMNS,
            extra.alias("extra"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.floor((extra - 1) / _REPEAT_CHUNK).cast("long"))).alias("chunk"),
        )
        .select(
            *RATING_COLUMNS,
            F.explode(
                F.sequence(
                    F.lit(1).cast("long"),
                    F.least(F.lit(_REPEAT_CHUNK).cast("long"), F.col("extra") - F.col("chunk") * _REPEAT_CHUNK),
                )
            ).alias("_"),
        )
        .select(*RATING_COLUMNS, F.lit("repeat").alias("reason"))
    )
    return rejected.unionByName(clean).unionByName(repeats)
