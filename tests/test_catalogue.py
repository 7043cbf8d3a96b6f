"""Catalogue clean-up, similar titles by tags and reasons for recommendations, against brute force."""

from __future__ import annotations

import math
import re
import unicodedata

import pytest

from sparkrec.operators import duplicate_movies
from sparkrec.session import run_folder
from sparkrec.sources import tables


def _form(text):
    return " ".join(unicodedata.normalize("NFKC", text or "").lower().split())


def test_replaced_ids_of_made_up_movies(spark):
    movies = [  # made up for the test
        (7, "Up (2009)"), (3, " up  (2009) "), (9, "UP （2009）"), (4, "Up (2010)"), (5, "Up"), (6, "up"), (8, None),
    ]
    found = duplicate_movies.replaced_ids(spark.createDataFrame(movies, "item_id long, title string"))
    assert {tuple(r) for r in found.collect()} == {(7, 3), (9, 3)}
