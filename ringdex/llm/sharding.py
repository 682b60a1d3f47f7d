"""Reproducible shuffle of a table into shards.

Rows get global numbers 0..N-1 in id order. A Feistel network keyed by a seed
permutes the numbers: its domain is the smallest even power of two that holds
N, and a value that lands at N or above is permuted again until it falls inside
(cycle walking), so the result is a permutation of 0..N-1. The permuted number
p gives shard p mod S and slot p div S: shard sizes differ by one at most, slots
have no gaps, and the place of any row follows from its number, N and the seed
alone, without looking at other rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringdex.session import materialize

ROUNDS = 6


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    """Round function: a 64-bit finalizer over the half block and the round key."""
    x = (x + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def permute(numbers: np.ndarray, total: int, seed: int) -> np.ndarray:
    """Image of each number in 0..total-1 under the permutation for this seed."""
    half = max(1, ((max(total, 2) - 1).bit_length() + 1) // 2)
    bits, mask = np.uint64(half), np.uint64((1 << half) - 1)
    keys = [(seed * 0x9E3779B97F4A7C15 + r * 0xBF58476D1CE4E5B9) % 2**64 for r in range(1, ROUNDS + 1)]
    out = np.asarray(numbers).astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> bits, out[todo] & mask
        for key in keys:
            left, right = right, left ^ (_mix(right, key) & mask)
        out[todo] = (left << bits) | right
        todo = todo[out[todo] >= total]
    return out.astype(np.int64)


def number_rows(df: DataFrame, order: list[str]) -> DataFrame:
    """Add row_number: 0..N-1 in the order of these columns, without a single-task sort.

    Range partitions are written out once, so that their bounds stay the same
    when a lost task runs again; one count per partition then gives the offsets.
    """
    parts = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order)
                        .select("*", F.spark_partition_id().alias("_part"),
                                (F.monotonically_increasing_id() % F.lit(1 << 33)).alias("_place")))
    counts = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return (parts.join(F.broadcast(starts), "_part")  # one row per partition
            .withColumn("row_number", F.col("_start") + F.col("_place")).drop("_part", "_place", "_start"))


def assign_shards(docs: DataFrame, shards: int = 8, seed: int = 20240229, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: size, text_crc32, law ("rows"), shard, slot, grown_shard, row_number.

    size is the text's UTF-8 length plus one; a null text counts as empty, as
    it does in the checksum. Shards hold equal numbers of rows, one apart at
    most; grown_shard is null because under this law another shard moves all
    rows. Rows are numbered by id, then checksum and size: rows equal in all
    three are interchangeable, and null ids come first. An empty table gives
    no rows. Other columns of the input are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    slim = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    numbered = number_rows(slim, ["doc_id", "text_crc32", "size"])
    total = numbered.count()

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), total, seed))

    return (numbered.withColumn("_place", place("row_number"))
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
                    (F.col("_place") % shards).cast("int").alias("shard"),
                    F.expr(f"_place div {shards}").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard"), "row_number"))
