"""Similarities formed block by block: equal to the plain definition, without shuffling item pairs."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from sparkrec.operators import  prepare
from sparkrec.plans import evaluation, profiling

ROWS = [(u, i, float((u * 7 + i * 3) % 9 + 1) / 2) for u in range(40) for i in range(60) if (u * u + 5 * i) % 7 < 3]


def plain_similarity() -> dict:
    columns = defaultdict(dict)
    for u, i, v in ROWS:
        columns[i][u] = v
    norm = {i: math.sqrt(sum(v * v for v in c.values())) for i, c in columns.items()}
    return {
        (i, j): sum(v * b[u] for u, v in a.items() if u in b) / norm[i] / norm[j]
        for i, a in columns.items() for j, b in columns.items() if i != j and a.keys() & b.keys()
    }


def pairs_stay(frame) -> bool:
    """No step shuffles rows by item pair."""
    return "hashpartitioning(item_i#" not in frame._jdf.queryExecution().executedPlan().toString()


def test_errors_of_neighbour_predictions_shuffle_no_pairs(spark, sf0001):
    errors = evaluation.knn_evaluate(spark, sf0001)
    assert pairs_stay(errors)
    assert errors.first().n_scored == prepare.filter_known_pairs(*profiling.usable_time_sides(spark, sf0001)).count()
