"""Jobs over a folder of text tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm import (
    alignment,
    decontamination,
    language,
    main_text,
    packing,
    passage_dedup,
    simhash,
    suffix_dedup,
    toxicity,
    warc,
)
from sparkrec.session import shared_dir
from sparkrec.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _part_of(doc_id: Column, parts: int) -> Column:
    """Which of so many parts a document falls in, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(parts))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens; one row per piece."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and component of near-duplicates of every document."""
    shared_dir(spark)
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from learning."""
    shared_dir(spark)
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs, labels.filter(_part_of(F.col("doc_id"), 5) != 0))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        (_part_of(F.col("doc_id"), 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    shared_dir(spark)
    left = passage_dedup.remove_repeated_passages(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of them is held out from learning."""
    docs = read_table(spark, folder, "documents")
    prototypes = language.fit_languages(docs.filter(_part_of(F.col("doc_id"), 3) != 1))
    return language.identify_language(docs, prototypes).select(
        "doc_id", (_part_of(F.col("doc_id"), 3) == 1).alias("held_out"), "lang_pred", "score"
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 50-byte strings that an earlier one has."""
    shared_dir(spark)
    left = suffix_dedup.remove_repeated_bytes(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold an item of the benchmark, and how much of it."""
    shared_dir(spark)
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records, read the archives back and list every capture.

    Archives and index runs go to a new folder under the shared one, and stay there.
    """
    place = f"{shared_dir(spark)}/web-archive-{uuid.uuid4().hex[:12]}"
    warc.write_archives(read_table(spark, folder, "pages"), f"{place}/archives", captured_at="2026-01-01T00:00:00Z")
    captures = warc.index_archives(spark, f"{place}/archives", f"{place}/runs")
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    found = main_text.extract_main_text(read_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer go together in every document."""
    shared_dir(spark)
    return alignment.align_tokenizers(
        read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    )
