"""The corpus pipeline on a small folder with odd rows. All texts are made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sparkrec.llm.jobs import tokenizer_path
from sparkrec.session import shared_dir

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("bdfgklmn") + rng.choice("aeiou") + rng.choice(["st", "rk", "ld"]) + rng.choice("aeiou") for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(21)
    place = str(tmp_path_factory.mktemp("corpus"))
    passage, item = prose(rng, 70), prose(rng, 30)
    texts = {k: prose(rng, 120) for k in range(200)}
    for k in range(0, 200, 5):
        texts[k] = f"grobian {texts[k]} grobian"  # toxic
    texts[301] = texts[1]  # an exact copy
    texts[302], texts[303] = f"{prose(rng, 60)} {passage}", f"{passage} {prose(rng, 60)}"
    texts[304] = f"{prose(rng, 60)} {item} {prose(rng, 60)}"  # a leak
    texts[305], texts[306], texts[307] = None, "", "x" * 200_000
    rows = [(k, t, "aa", None, len(t or ""), "clash") for k, t in texts.items()] + [(None, prose(rng, 90), None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{place}/documents.parquet")
    spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(200)], "doc_id long, toxic int").write.parquet(f"{place}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{place}/benchmark.parquet")
    return place, texts, passage


def test_each_stage_keeps_what_it_should(spark, folder):
    place, texts, passage = folder
    shared_dir(spark)
    docs = spark.read.parquet(f"{place}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, place).checkpoint()
        assert docs.columns == columns
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    clean = {k for k in texts if k >= 200 or k % 5} | {None}
    assert set(left["toxicity"]) == clean
    # One of the rows without any word stays: they share a fingerprint.
    once = clean - {301, 306}
    assert set(left["near_duplicates"]) == once
    assert left["repeated_passages"][303] == texts[303].removeprefix(passage).strip() and left["repeated_passages"][302] == texts[302]
    assert set(left["benchmark_leaks"]) == once - {304}


def test_the_whole_run_packs_every_token_that_is_left(spark, folder):
    from tokenizers import Tokenizer

    pieces = corpus_pipeline.run(spark, folder[0]).toPandas()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    own = pieces[pieces.doc_id == 302].sort_values("start")
    ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
    assert ids == [*tokenizer.encode(folder[1][302], add_special_tokens=False).ids, 1]
    assert pieces.groupby("sequence_id").length.sum().max() <= 2048


def test_a_run_over_empty_tables(spark, folder, scratch_dir):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder[0]}/{name}.parquet").filter(F.lit(False)).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
