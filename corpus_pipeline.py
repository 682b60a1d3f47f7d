"""Prepare a document table for language-model training, stage by stage.

Each stage reads what the one before it wrote. Quality rules drop bad documents,
near-duplicate groups keep one document each, long repeated strings are cut out
of the texts, documents that carry benchmark passages are dropped, and the rest
is encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringdex.llm import decontaminate, pieces, quality, repeats, simhash
from ringdex.llm.text import read_benchmark, read_documents
from ringdex.session import scratch_path

PASSAGE_WORDS = 51              # repeated passages of so many words are cut out


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.keep_first(docs)


def repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of over 50 words that occur more than once out of the texts."""
    shortest = 2 * PASSAGE_WORDS - 1  # bytes: one for each word and each space between them
    return repeats.without_repeats(docs, window=shortest, least_words=PASSAGE_WORDS)


def benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that carry passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_benchmark(spark, tables_dir))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document: doc_id, n_tokens, ids, and the text decoded from them."""
    return pieces.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_strings", repeated_strings),
    ("benchmark_passages", benchmark_passages),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; every result is written before the next stage reads it."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, f"pipeline-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
