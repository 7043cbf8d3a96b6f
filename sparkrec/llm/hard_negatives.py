"""Mine hard negatives: rows of another label that score almost as high as a true match.

Scores are inner products. One more coordinate brings all candidates to the same length, so
that the largest inner product belongs to the nearest candidate, and distances bound scores.
Candidates are dealt into blocks, and each block becomes a cover tree: every node has a
centre and a radius that covers all below it, and radii shrink level by level. A query
descends from the root; a node is skipped if its radius keeps all its scores outside the
wanted window. The leaves left are verified exactly, best bound first, until none can still
change the answer.

Queries and trees meet in blocks of bounded size on both sides.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Candidates of one tree, and queries that meet a tree at a time, on average.
TREE_ROWS, QUERY_ROWS = 16_384, 2_048
#: Radii shrink by this factor from level to level.
_SHRINK = 1.3
#: Candidates that a leaf may hold.
_LEAF = 64
#: Queries that descend side by side.
_SIDE_BY_SIDE = 128
#: Up to here whole numbers are exact as double; beyond the second, a score may not fit 64 bits.
_EXACT, _LARGEST = float(1 << 53), float(1 << 62)


@dataclass
class CoverTree:
    """Candidates in tree order, and the nodes of all levels; a node's candidates lie side by side."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray  # position of each node's centre
    radius: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    parent: np.ndarray
    levels: np.ndarray  # where each level's nodes begin, and the end of the last
    leaf: np.ndarray

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, *astuple(self))
        return out.getvalue()

    @staticmethod
    def from_bytes(data: bytes) -> CoverTree:
        with np.load(io.BytesIO(data)) as arrays:
            return CoverTree(*(arrays[f"arr_{k}"] for k in range(len(arrays.files))))


def _numbers(vectors: np.ndarray) -> np.ndarray:
    """Double where all scores are exact in it, since that multiplies much faster; else whole numbers."""
    longest = (vectors.astype(float) ** 2).sum(1).max(initial=0)
    return vectors.astype(float) if longest < _EXACT else vectors.astype(np.int64)


def build_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> CoverTree:
    """Cover tree over whole-number vectors, one to a row."""
    x = vectors.astype(float)
    square = (x**2).sum(1)
    extra = np.sqrt(square.max(initial=0) - square)  # the coordinate that makes all equally long
    lifted = np.column_stack([x, extra])
    order = np.arange(len(x))

    def distances(centre: int, members: np.ndarray) -> np.ndarray:
        return np.sqrt(((lifted[members] - lifted[centre]) ** 2).sum(1))

    far = distances(0, order)
    nodes = [(0, far.max(), 0, len(order), -1, len(order) <= _LEAF)]  # centre, radius, begin, end, parent, leaf
    levels, away = [0, 1], {0: far}
    reach = far.max()
    while levels[-1] > levels[-2]:
        reach /= _SHRINK
        for node in range(levels[-2], levels[-1]):
            centre, radius, begin, end, _, leaf = nodes[node]
            if leaf:
                continue
            left, dist, groups = order[begin:end].copy(), away.pop(node), []
            while len(left):  # the node's own centre first, then whoever is not covered yet
                near = dist <= reach
                groups.append((centre, left[near], dist[near]))
                left = left[~near]
                if len(left):
                    centre = int(left[0])
                    dist = distances(centre, left)
            at = begin
            for centre, members, dist in groups:
                order[at : at + len(members)] = members
                small = len(members) <= _LEAF or radius == 0
                if not small:
                    away[len(nodes)] = dist
                nodes.append((centre, dist.max(), at, at + len(members), node, small))
                at += len(members)
        levels.append(len(nodes))
    centre, radius, begin, end, parent, leaf = (np.array(column) for column in zip(*nodes, strict=True))
    place = np.argsort(order)
    return CoverTree(
        ids[order], labels[order], vectors[order], place[centre], radius, begin, end, parent, np.array(levels), leaf
    )


def search_tree(
    tree: CoverTree, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its best ``k`` candidates with scores from ``low`` to ``high``: number, ids, scores.

    ``same_label`` asks for candidates of the query's label, else for all others. A query's own id
    never counts. Higher scores come first, then smaller ids.
    """
    points, asked = _numbers(tree.vectors), _numbers(vectors)
    if asked.dtype != points.dtype:
        points, asked = tree.vectors.astype(np.int64), vectors.astype(np.int64)
    centres = points[tree.centre].astype(float)
    long = float((points.astype(float) ** 2).sum(1).max())
    for a in range(0, len(asked), _SIDE_BY_SIDE):
        part = slice(a, a + _SIDE_BY_SIDE)
        some, lo, hi = asked[part].astype(float), low[part, None].astype(float), high[part, None].astype(float)
        sums = (some**2).sum(1)[:, None] + long
        slack = 1e-9 * sums
        alive = np.zeros((len(some), len(centres)), bool)
        best = np.zeros(alive.shape)
        alive[:, 0] = True
        best[:, 0] = np.inf
        for start, stop in zip(tree.levels[1:-1], tree.levels[2:], strict=True):
            open_ = start + np.flatnonzero(alive[:, tree.parent[start:stop]].any(0))
            away = np.sqrt(np.maximum(sums - 2 * some @ centres[open_].T, 0))
            # A candidate at distance d scores (sums - d^2) / 2.
            most = (sums - np.maximum(away - tree.radius[open_], 0) ** 2) / 2 + slack
            least = (sums - (away + tree.radius[open_]) ** 2) / 2 - slack
            alive[:, open_] = alive[:, tree.parent[open_]] & (most >= lo) & (least <= hi)
            best[:, open_] = most
        for q in range(len(some)):
            leaves = np.flatnonzero(alive[q] & tree.leaf)
            leaves = leaves[np.argsort(-best[q, leaves], kind="stable")]
            found, scores, at, step = np.zeros(0, np.int64), np.zeros(0, points.dtype), 0, 8
            while at < len(leaves) and (len(found) < k or best[q, leaves[at]] >= scores[-1]):
                own = leaves[at : at + step]
                size = tree.end[own] - tree.begin[own]
                members = np.arange(size.sum()) + np.repeat(tree.begin[own] - np.cumsum(size) + size, size)
                right = (tree.labels[members] == labels[a + q]) == same_label
                members = members[right & (tree.ids[members] != ids[a + q])]
                score = points[members] @ asked[a + q]
                inside = (score >= low[a + q]) & (score <= high[a + q])
                found, scores = np.concatenate([found, members[inside]]), np.concatenate([scores, score[inside]])
                first = np.lexsort((tree.ids[found], -scores))[:k]
                found, scores = found[first], scores[first]
                at, step = at + step, 2 * step
            yield a + q, tree.ids[found], scores.astype(np.int64)


def whole_vectors(rows: DataFrame, scale: float = 256.0) -> DataFrame:
    """``vec_id, label, vector``: each component ``x`` as the whole number ``floor(scale * x)``.

    Rows with a null id, label, vector or component are left out, as are those with a component
    that is not finite or so large that scores would not fit 64 bits. Of several rows with one id
    the first by label and vector stays.
    """
    scaled = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    size = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(F.lit(scale) * x.cast("double") - 1, F.lit(2.0)))
    usable = rows.filter("vec_id is not null and label is not null and embedding is not null").filter(
        F.coalesce((size < _LARGEST) & ~F.isnan(size), F.lit(False))
    )
    return (
        usable.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), scaled.alias("vector"))).alias("r"))
        .select("vec_id", "r.label", "r.vector")
    )


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def _best(trees: DataFrame, blocks: int, queries: DataFrame, width: int, same_label: bool, k: int) -> DataFrame:
    """``vec_id, low, high, found_id, score, rank``: the best ``k`` candidates of each query."""

    def search(tree: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(tree) and len(asked):
            low, high = asked["low"].to_numpy(np.int64), asked["high"].to_numpy(np.int64)
            ids, labels = asked["vec_id"].to_numpy(np.int64), asked["label"].to_numpy(np.int64)
            known = CoverTree.from_bytes(tree["tree"].iat[0])
            for q, found, scores in search_tree(known, ids, labels, _matrix(asked["vector"], width), low, high, same_label, k):
                out += [(ids[q], low[q], high[q], i, s) for i, s in zip(found.tolist(), scores.tolist(), strict=True)]
        return pd.DataFrame(out, columns=["vec_id", "low", "high", "found_id", "score"])

    groups = max(1, -(-queries.count() // QUERY_ROWS))
    asked = queries.withColumns(
        {"part": F.pmod(F.xxhash64("vec_id", "high"), F.lit(groups)), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))}
    )
    known = trees.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    found = (
        known.groupBy("block", "part")
        .cogroup(asked.groupBy("block", "part"))
        .applyInPandas(search, "vec_id long, low long, high long, found_id long, score long")
    )
    order = Window.partitionBy("vec_id", "high").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100, scale: float = 256.0
) -> DataFrame:
    """Negatives of each anchor and positive whose score is ``least`` to ``most`` per cent of the positive's.

    ``rows`` needs ``vec_id, embedding, label``; other columns are ignored, and ``whole_vectors``
    says which rows take part and how they are scaled. ``anchors`` is a condition on ``vec_id``.
    An anchor's positives are the ``positives`` best other rows of its label; the negatives are the
    ``negatives`` best rows of other labels in the window. Higher scores come first, then smaller
    ids. Shorter vectors count as ending in zeros. Returns ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``; pairs without any negative have no row.
    """
    vectors = whole_vectors(rows, scale).checkpoint()
    total, width = vectors.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    blocks = max(1, -(-total // TREE_ROWS))

    def build(own: pd.DataFrame) -> pd.DataFrame:
        tree = build_tree(own["vec_id"].to_numpy(np.int64), own["label"].to_numpy(np.int64), _matrix(own["vector"], width))
        return pd.DataFrame({"block": own["block"].iloc[:1].to_numpy(), "tree": [tree.to_bytes()]})

    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    trees = dealt.groupBy("block").applyInPandas(build, "block int, tree binary").checkpoint()
    asked = vectors.filter(anchors)
    any_score = {"low": F.lit(-(1 << 62)).cast("long"), "high": F.lit(1 << 62).cast("long")}
    matches = _best(trees, blocks, asked.withColumns(any_score), width, True, positives).select(
        "vec_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")
    ).checkpoint()
    exact = F.col("positive_score").cast("decimal(20,0)")
    window = {
        "low": F.ceil(exact * least / 100).cast("long"),
        "high": F.floor(exact * most / 100).cast("long"),
    }
    scored = matches.withColumns(window).filter("low <= high")
    found = _best(trees, blocks, asked.join(scored.select("vec_id", "low", "high").distinct(), "vec_id"), width, False, negatives)
    return scored.join(found, ["vec_id", "low", "high"]).select(
        F.col("vec_id").alias("anchor_id"),
        "positive_id",
        F.col("rank").cast("int").alias("rank"),
        F.col("found_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
