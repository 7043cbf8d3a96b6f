"""Column expressions shared by the jobs.

All of them are built-in Spark SQL expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Seconds in a UTC day; dates are derived arithmetically so that no result depends on
# the session time zone.
SECONDS_PER_DAY = 86400

# Epoch second of 2018-01-01 00:00:00 UTC, the default time-split boundary.
DEFAULT_SPLIT_EPOCH = 1514764800

# Rating scale: 0.5 to 5.0 stars in half steps.
RATING_MIN = 0.5
RATING_MAX = 5.0

# A plausible epoch-second time is above 0 and below this bound (larger values are
# almost always milliseconds).
TS_UPPER_BOUND = 10_000_000_000


def usable(user: str = "user_id", item: str = "item_id", rating: str = "rating") -> Column:
    """Rows a model can learn from: user, item and rating all present."""
    return F.col(user).isNotNull() & F.col(item).isNotNull() & F.col(rating).isNotNull()


def on_half_step_scale(rating: Column) -> Column:
    """True when a rating is one of 0.5, 1.0, ..., 5.0."""
    doubled = rating.cast("double") * 2
    return (
        (doubled >= 1)
        & (doubled <= 10)
        & (doubled == F.floor(doubled))
    )


def utc_date_of_epoch(ts: Column) -> Column:
    """UTC calendar date of an epoch-second value, independent of the session zone."""
    return F.date_from_unix_date(F.floor(ts / SECONDS_PER_DAY).cast("int"))


def epoch_of_utc(date_text: str) -> int:
    """Epoch second of ``'YYYY-MM-DD'`` or ``'YYYY-MM-DD HH:MM:SS'`` read as UTC."""
    from datetime import datetime, timezone

    fmt = "%Y-%m-%d %H:%M:%S" if " " in date_text.strip() else "%Y-%m-%d"
    moment = datetime.strptime(date_text.strip(), fmt).replace(tzinfo=timezone.utc)
    return int(moment.timestamp())


def clip_to_scale(x: Column, low: float = RATING_MIN, high: float = RATING_MAX) -> Column:
    """Clip a prediction to the rating scale; NULL stays NULL."""
    return F.when(x.isNull(), None).otherwise(F.least(F.lit(high), F.greatest(F.lit(low), x)))


def strip_edges(x: Column) -> Column:
    """Remove leading and trailing white space, including tabs and carriage returns."""
    return F.regexp_replace(x, r"^\s+|\s+$", "")


@F.pandas_udf(StringType())
def nfkc(text: pd.Series) -> pd.Series:
    """Unicode NFKC form of each string (Arrow-batched; ASCII strings pass through)."""
    return text.map(
        lambda t: t if t is None or t.isascii() else unicodedata.normalize("NFKC", t),
        na_action="ignore",
    )


def normalise_tag(tag: Column) -> Column:
    """Normal form of a free-text tag.

    Unicode NFKC, lower case, every run of white space collapsed to one space and the
    edges trimmed. Punctuation and hyphens are kept, so "sci-fi" and "sci fi" differ.
    An empty result becomes NULL.
    """
    folded = F.lower(nfkc(tag))
    collapsed = F.regexp_replace(folded, r"(?U)\s+", " ")
    trimmed = F.regexp_replace(collapsed, r"^ | $", "")
    return F.when(trimmed == "", None).otherwise(trimmed)
