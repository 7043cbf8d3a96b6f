"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. An n-gram's vector binds its letters:
each is rotated by its place and they are multiplied. A text's vector bundles, that is adds,
the vectors of its n-grams; a language's prototype bundles those of its texts. A text gets
the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
UNKNOWN = "und"
_SIZE = 3
_NOT_LETTERS = re.compile(r"[\W\d_]+")
#: N-gram vectors a task keeps, one byte a dimension.
_KEPT = 60_000
#: Characters whose n-grams are counted at a time.
_BLOCK = 1 << 20


class NgramSpace:
    """Vectors of letter n-grams, made when first asked for."""

    def __init__(self, dimensions: int = DIMENSIONS):
        self.dimensions = dimensions
        self.letters: dict[int, np.ndarray] = {}
        self._clear()

    def _clear(self) -> None:
        self.codes = np.zeros(0, np.uint64)
        self.vectors = np.zeros((0, self.dimensions), np.int8)

    def _letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            signs = np.random.default_rng(code).integers(0, 2, self.dimensions, np.int8)
            self.letters[code] = 2 * signs - 1
        return self.letters[code]

    def _ngram(self, code: int) -> np.ndarray:
        out = np.ones(self.dimensions, np.int8)
        for place in range(_SIZE):
            out = out * np.roll(self._letter(code >> 21 * place & 0x1FFFFF), place)
        return out

    def bundle(self, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Sum of the n-grams' vectors, each as often as it was counted; ``codes`` ascend."""
        if len(self.codes) > _KEPT:
            self._clear()
        new = codes[~np.isin(codes, self.codes, assume_unique=True)]
        if len(new) > _KEPT:
            return sum(self.bundle(codes[a : a + _KEPT], counts[a : a + _KEPT]) for a in range(0, len(codes), _KEPT))
        if len(new):
            all_codes = np.concatenate((self.codes, new))
            order = np.argsort(all_codes)
            made = np.array([self._ngram(int(c)) for c in new], np.int8)
            self.codes, self.vectors = all_codes[order], np.concatenate((self.vectors, made))[order]
        rows = self.vectors[np.searchsorted(self.codes, codes)]
        return counts.astype(np.float32) @ rows.astype(np.float32)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of a text's letter n-grams; a blank stands between words and at the ends."""
    letters = _NOT_LETTERS.sub(" ", text.lower()).strip()
    if not any(map(str.isalpha, letters)):  # numbers such as ½ or Ⅳ may be left
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    points = np.frombuffer(f" {letters} ".encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    parts = []
    for a in range(0, len(points) - _SIZE + 1, _BLOCK):
        x = points[a : a + _BLOCK + _SIZE - 1]
        n = len(x) - _SIZE + 1
        code = sum(x[_SIZE - 1 - place :][:n] << np.uint64(21 * place) for place in range(_SIZE))
        parts.append(np.unique(code, return_counts=True))
    if len(parts) == 1:
        return parts[0]
    codes, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return codes, np.bincount(place, np.concatenate([p[1] for p in parts])).astype(np.int64)


def fit_languages(docs: DataFrame, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """Prototype of each language in ``lang``, of length 1, from all rows of ``docs``.

    Rows without a language or without letters add nothing. Texts weigh alike however long
    they are. Tasks send one vector for each language they read, and languages are few.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        space, sums = NgramSpace(dimensions), {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                codes, counts = ngram_counts(text)
                if len(codes):
                    sums.setdefault(lang, []).append((codes, counts / np.sqrt((counts**2).sum())))
            for lang, found in sums.items():
                codes, place = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
                weights = np.bincount(place, np.concatenate([w for _, w in found]))
                vector = space.bundle(codes, weights).astype(float)
                yield pd.DataFrame({"lang": lang, "place": np.arange(dimensions), "value": vector})
            sums.clear()

    rows = (
        docs.filter("lang is not null and text is not null")
        .select("lang", "text")
        .mapInPandas(run, "lang string, place int, value double")
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .toPandas()
        .sort_values(["lang", "place"])
    )
    sums = {lang: own["value"].to_numpy() for lang, own in rows.groupby("lang")}
    return {lang: v / max(np.linalg.norm(v), 1e-9) for lang, v in sums.items()}


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score``: the nearest language of each whole text and its cosine, 0 at least.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. One row per input row.
    A null text, or one without any letter, is ``und`` with score 0, as is every text when no
    language was learned. Equal cosines go to the first language by name.
    """
    names = sorted(prototypes)
    dimensions = len(prototypes[names[0]]) if names else DIMENSIONS
    matrix = np.array([prototypes[n] for n in names], np.float32).reshape(len(names), dimensions)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space = NgramSpace(dimensions)
        for batch in batches:
            found = []
            for text in batch["text"].to_pylist():
                codes, counts = ngram_counts(text or "")
                if not len(codes) or not names:
                    found.append((UNKNOWN, 0.0))
                    continue
                vector = space.bundle(codes, counts)
                cosine = matrix @ vector / max(float(np.linalg.norm(vector)), 1e-9)
                best = int(cosine.argmax())
                found.append((names[best], min(1.0, max(0.0, float(cosine[best])))))
            columns = [pa.array([f[k] for f in found], kind) for k, kind in enumerate((pa.string(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
