"""Turn raw documents into training sequences: filter, deduplicate, decontaminate, pack.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet
and read again as the next stage's input. ``run`` applies all stages to a folder's documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sparkrec.llm.decontamination import without_leaks
from sparkrec.llm.jobs import tokenizer_path
from sparkrec.llm.packing import pack_documents
from sparkrec.llm.passage_dedup import documents_without_repeats
from sparkrec.llm.simhash import one_of_each
from sparkrec.llm.toxicity import without_toxic
from sparkrec.session import shared_dir
from sparkrec.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that are more likely toxic than not, as the folder's labels mark it."""
    shared_dir(spark)
    return without_toxic(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    shared_dir(spark)
    return one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 or more words that an earlier document already has."""
    shared_dir(spark)
    return documents_without_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that hold an item of the folder's benchmark."""
    shared_dir(spark)
    return without_leaks(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into token sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on ``documents``; what each keeps goes to a new folder under the shared one."""
    place = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = read_table(spark, folder, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}-{name}")
        docs = spark.read.parquet(f"{place}/{number}-{name}")
    return docs
