"""Runnable corpus jobs: each reads tables from a folder and returns a DataFrame.

Jobs that need a tokenizer take its folder from the environment variable
TOKENIZER_DIR unless it is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ringdex.llm import (decontaminate, language, language_model, packing, pieces, quality, repeats, sharding,
                         simhash, token_counts, token_files)
from ringdex.llm.text import read_benchmark, read_documents


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into eight shards in a reproducible random order."""
    return sharding.assign_shards(read_documents(spark, tables_dir))


def encode_pieces(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode all documents with a SentencePiece model and decode them again."""
    return pieces.encode_and_decode(read_documents(spark, tables_dir), _tokenizer("piece_bpe_32k.model", tokenizers))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a language model learned from four fifths of them."""
    return language_model.held_out_scores(read_documents(spark, tables_dir))


def find_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the long strings that occur more than once."""
    return repeats.repeat_report(read_documents(spark, tables_dir))


def write_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token-id files and report them as read back."""
    return token_files.round_trip(read_documents(spark, tables_dir), _tokenizer("byte_bpe_50k.json", tokenizers))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in three bits or fewer."""
    return simhash.near_duplicates(read_documents(spark, tables_dir))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that carry passages of the benchmark, with the items."""
    return decontaminate.contaminated(read_documents(spark, tables_dir), read_benchmark(spark, tables_dir))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    return quality.quality_report(read_documents(spark, tables_dir))


def count_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Words and word-piece tokens of every document."""
    return token_counts.count_tokens(read_documents(spark, tables_dir), _tokenizer("piece_bpe_32k.model", tokenizers))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    return language.held_out_predictions(read_documents(spark, tables_dir))


def pack_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Pack the token ids of all documents into sequences of 1,024."""
    return packing.packing_report(read_documents(spark, tables_dir), _tokenizer("byte_bpe_50k.json", tokenizers))
