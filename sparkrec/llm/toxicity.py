"""Toxicity scores from a weighted lexicon, matched by an Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters of other scripts and digits or signs
that stand for letters become plain letters, everything else a blank. The lexicon is learned
from labelled documents. One pass of the automaton finds all its terms; phrases that use a
term harmlessly cancel it. The weights found are set against the text's length and turned
into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters of other scripts that look like the Latin ones below them.
LOOK_ALIKE = "авеікмнорстухјѕԁɡһԛԝɑαβεικνορτυχ"
LATIN_FORM = "abeikmhopctyxjsdghqwaabeikvoptux"
#: Digits and signs written for letters.
WRITTEN_FOR = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: Clean documents that need to use a phrase, for it to excuse the term in it.
_EXCUSED_BY = 5

#: Full-width letters stand for plain ones. Accents stay: they tell words of other languages apart.
_FULL_WIDTH = {chr(ord(c) + 0xFEE0): c for c in "abcdefghijklmnopqrstuvwxyz"}
_FOLD = str.maketrans(_FULL_WIDTH | dict(zip(LOOK_ALIKE, LATIN_FORM, strict=True)) | WRITTEN_FOR)
_BLANK = re.compile(r"[\W\d_]+")


def fold(text: str) -> str:
    """Plain lower-case words between single blanks, with a blank at both ends."""
    return f" {_BLANK.sub(' ', text.lower().translate(_FOLD)).strip()} "


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the terms, harmless phrases, and the coefficients of the final score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    coefficients: tuple[float, ...] = (0.0, 0.0, 0.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(f" {term} ", (weight, 0))
        for phrase in self.exceptions:
            inside = sum(self.weights.get(w, 0.0) for w in phrase.split())
            if inside and phrase not in self.weights:
                found.add_word(f" {phrase} ", (-inside, len(phrase)))
        found.make_automaton()
        return found

    def score(self, text: str | None, automaton: ahocorasick.Automaton) -> float:
        base, *slopes = self.coefficients
        z = base + sum(a * b for a, b in zip(slopes, _features(fold(text or ""), automaton), strict=True))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def _features(folded: str, automaton: ahocorasick.Automaton) -> tuple[float, float]:
    """Total weight of the terms found, and that weight for each hundred words, both damped."""
    total, excused = 0.0, -1
    for end, (weight, size) in automaton.iter(folded) if len(automaton) else ():
        if size:  # a phrase excuses its terms, unless one before did so
            if end - size <= excused:
                continue
            excused = end
        total += weight
    total = max(0.0, total)
    return math.log1p(total), math.log1p(100 * total / (folded.count(" ") + 50))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows: int = 20_000,
    terms: int = 2_000,
    exceptions: Sequence[str] = (),
) -> ToxicityModel:
    """Learn lexicon and score from documents with a 0/1 label ``toxic``.

    ``labels`` has ``doc_id, toxic``; null labels don't count. At most ``rows`` labelled
    documents are used, chosen by a hash of ``doc_id``, and at most ``terms`` terms kept, so
    what is broadcast stays small however large the corpus is. Pairs of neighbouring words that hold a
    term, but only ever stand in clean documents, excuse it; ``exceptions`` adds phrases to them. Without labelled documents
    of both kinds every text scores one half or less.
    """
    sample = (
        labels.filter("doc_id is not null and toxic is not null")
        .select("doc_id", F.col("toxic").cast("int").alias("_toxic"))
        .orderBy(F.xxhash64("doc_id"), "_toxic")
        .limit(rows)
    )
    train = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "_toxic")

    def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter = Counter()
            for text, toxic in zip(batch["text"], batch["_toxic"], strict=True):
                seen.update((w, toxic) for w in set(fold(text or "").split()))
                seen[("", toxic)] += 1  # documents
            if seen:
                yield pd.DataFrame([(w, int(t == 1), n) for (w, t), n in seen.items()], columns=["term", "toxic", "n"])

    counts = (
        train.mapInPandas(count_terms, "term string, toxic int, n long")
        .groupBy("term")
        .agg(F.sum(F.expr("n * toxic")).alias("toxic"), F.sum(F.expr("n * (1 - toxic)")).alias("clean"))
        .checkpoint()
    )
    total = counts.filter("term = ''").first()
    if not total or not total.toxic or not total.clean:
        return ToxicityModel({}, tuple(exceptions), (-2.0, 0.0, 0.0))
    share = total.toxic / (total.toxic + total.clean)
    expected = (F.col("toxic") + F.col("clean")) * F.lit(share)
    found = (
        counts.filter("term <> '' and toxic >= 4")
        .withColumn("excess", (F.col("toxic") - expected) / F.sqrt(expected + 1))
        .filter("excess > 4")
        .withColumn("weight", F.log((F.col("toxic") + 0.5) / total.toxic) - F.log((F.col("clean") + 0.5) / total.clean))
        .orderBy(F.desc("excess"), "term")
        .limit(terms)
    )
    weights = {r.term: r.weight for r in found.collect()}

    def count_phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter = Counter()
            for text, toxic in zip(batch["text"], batch["_toxic"], strict=True):
                words = fold(text or "").split()
                seen.update({(f"{a} {b}", toxic) for a, b in zip(words, words[1:], strict=False) if a in weights or b in weights})
            yield pd.DataFrame([(p, int(t == 1), n) for (p, t), n in seen.items()], columns=["phrase", "toxic", "n"])

    phrases = train.mapInPandas(count_phrases, "phrase string, toxic int, n long").groupBy("phrase").agg(
        F.sum("n").alias("n"), F.max("toxic").alias("toxic")
    )
    harmless = phrases.filter((F.col("toxic") == 0) & (F.col("n") >= _EXCUSED_BY)).orderBy(F.desc("n"), "phrase").limit(terms)
    model = ToxicityModel(weights, (*exceptions, *(r.phrase for r in harmless.collect())))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = model.automaton()
        for batch in batches:
            x = [_features(fold(t or ""), automaton) for t in batch["text"]]
            yield pd.DataFrame(x, columns=["total", "density"]).assign(toxic=batch["_toxic"].to_numpy())

    points = train.mapInPandas(measure, "total double, density double, toxic int").toPandas()
    return ToxicityModel(model.weights, model.exceptions, _logistic(points))


def _logistic(points: pd.DataFrame) -> tuple[float, ...]:
    """Logistic regression by Newton steps, slightly damped so that clean splits stay finite."""
    x = np.column_stack([np.ones(len(points)), points["total"], points["density"]])
    y, b = points["toxic"].to_numpy(float), np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        slope = x.T @ (y - p) - 0.1 * b
        b += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
    return tuple(b.tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score``: how likely each whole text is toxic, from 0 to 1.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. One row per input row.
    A null, empty or wordless text holds no terms and scores as such texts do.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            scores = pa.array([model.score(text, automaton) for text in batch["text"].to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], scores], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more."""
    model = fit_toxicity(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            yield batch.filter(pa.array([model.score(t, automaton) < threshold for t in batch["text"].to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
