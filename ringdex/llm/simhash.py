"""Near-duplicate groups by SimHash fingerprints.

Fingerprints within a few bits of each other are found exactly. The 64 bits are
cut into radius + 2 blocks; two fingerprints within the radius agree on at least
two whole blocks, so rows meet under keys made of two blocks. Each key is a tile
that is compared in full with exclusive-or and bit counts. A key with more rows
than a tile holds is cut by population count into several tiles, and pairs of
tiles whose counts differ by more than the radius are skipped: their members
cannot be close. A tile returns only the links that join parts not joined yet,
never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringdex.llm.text import map_rows
from ringdex.operators.components import connected_components
from ringdex.session import materialize

TILE_ROWS = 2048
# Bit values of every byte, lowest first, to turn byte histograms into bit counts.
BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a text without words.

    A-Z are lowered, words are split at ASCII white space and repeats count. A
    bit is 1 if it is set in more than half of the shingles' XXH64 values.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    rows = zip(*(words[i:] for i in range(min(shingle, len(words)))), strict=False)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, rows), repeat(42)), np.dtype("<u8"))
    octets = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(octets[:, i], minlength=256) @ BYTE_BITS for i in range(8)])
    return int(sum(1 << i for i in np.flatnonzero(counts * 2 > len(hashes)).tolist()))


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fp): fp holds the 64 bits as a signed long."""
    def make():
        def step(ids, texts):
            found = np.array([fingerprint(t, shingle) for t in texts], np.uint64).astype(np.int64)
            return {"doc_id": ids, "fp": found}
        return step
    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_rows(slim, make, "doc_id long, fp long")


def _block_keys(radius: int) -> list:
    """Key columns of a fingerprint: every pair out of radius + 2 blocks."""
    edges = [round(i * 64 / (radius + 2)) for i in range(radius + 3)]
    blocks = [F.shiftrightunsigned("fp", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1))
              for lo, hi in zip(edges, edges[1:], strict=False)]
    return [F.xxhash64(F.lit(i), x, y) for i, (x, y) in enumerate(combinations(blocks, 2))]


def _tile_links(radius: int):
    def compare(units: np.ndarray, bits: np.ndarray) -> list[tuple[int, int]]:
        """Links that join the close members of each unit; rows of a unit stand together."""
        starts = np.flatnonzero(np.r_[True, (units[1:] != units[:-1]).any(axis=1)])
        ends = np.repeat(np.r_[starts[1:], len(bits)], np.diff(np.r_[starts, len(bits)]))
        part, links, apart = np.arange(len(bits)), [], 1
        left = np.flatnonzero(part + 1 < ends)
        while len(left):  # all pairs that stand `apart` rows from each other, in every unit at once
            right = left + apart
            close = (np.bitwise_count(bits[left] ^ bits[right]) <= radius) & (part[left] != part[right])
            for pair in zip(left[close].tolist(), right[close].tolist(), strict=True):
                i, j = pair
                while part[i] != i:
                    i = part[i]
                while part[j] != j:
                    j = part[j]
                if i != j:
                    part[max(i, j)] = min(i, j)
                    links.append(pair)
            if close.any():
                while (part != part[part]).any():
                    part = part[part]
            apart += 1
            left = left[left + apart < ends[left]]
        return links

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, bits = np.empty((0, 3), np.int64), np.empty(0, np.uint64)
        for batch in batches:
            cols = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
            units = np.concatenate([units, np.stack(cols[:3], axis=1)])
            bits = np.concatenate([bits, cols[3].astype(np.uint64)])
            last = int(np.flatnonzero((units != units[-1]).any(axis=1))[-1] + 1) if (units != units[-1]).any() else 0
            yield _edges(compare(units[:last], bits[:last]) if last else [], bits)
            units, bits = units[last:], bits[last:]  # the last unit may go on in the next batch
        if len(bits):
            yield _edges(compare(units, bits), bits)

    def _edges(links: list[tuple[int, int]], bits: np.ndarray) -> pa.RecordBatch:
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_pydict({"a": bits[ends[:, 0]].astype(np.int64), "b": bits[ends[:, 1]].astype(np.int64)})
    return run


def close_links(distinct: DataFrame, radius: int = 3, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (a, b) whose components equal those of all pairs within `radius` bits; `distinct` has fp once each."""
    keyed = distinct.select("fp", F.bit_count("fp").cast("long").alias("ones"),
                            F.explode(F.array(*_block_keys(radius))).alias("key"))
    crowded = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > tile_rows).select("key")
    tiles = (keyed.join(crowded, "key").groupBy("key", "ones").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("key").agg(F.collect_list(F.struct(  # at most 65 population counts
                 "ones", F.ceil(F.col("n") / tile_rows).alias("parts"))).alias("tiles")))
    mine = "ones * 1000000000 + pmod(xxhash64(fp), filter(tiles, t -> t.ones = ones)[0].parts)"
    near = (f"flatten(transform(filter(tiles, t -> abs(t.ones - ones) <= {radius}), "
            "t -> transform(sequence(0, t.parts - 1), p -> t.ones * 1000000000 + p)))")
    pairs = F.expr(f"IF(tiles IS NULL, array(named_struct('lo', -1L, 'hi', -1L)), transform({near}, "
                   f"o -> named_struct('lo', least(o, {mine}), 'hi', greatest(o, {mine}))))")
    units = (keyed.join(tiles, "key", "left").select("fp", "key", F.explode(pairs).alias("u"))
             .select("key", F.col("u.lo").alias("lo"), F.col("u.hi").alias("hi"), "fp"))
    return (units.repartition("key", "lo", "hi").sortWithinPartitions("key", "lo", "hi")
            .mapInArrow(_tile_links(radius), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    component_id is the smallest doc_id reachable over links of at most
    `radius` differing bits, the document's own included. Null and empty texts
    have fingerprint zero and link like any other, repeated rows stay separate
    rows of one group, and an empty table gives no rows. Only the id and text
    columns are read.
    """
    found = materialize(fingerprints(docs, shingle, id_col, text_col))
    distinct = materialize(found.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(close_links(distinct.select("fp"), radius)).withColumnRenamed("node", "fp")
    linked = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("component", "fp"))
    least = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = linked.join(least, "root").select("fp", "component_id")
    return (found.join(groups, "fp")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id; columns stay as they are.

    A document without an id always stays. Rows with equal ids stay if their
    texts differ; equal rows are kept once.
    """
    text = F.xxhash64(text_col)
    groups = (near_duplicates(docs.select(text.alias("_text"), text_col), shingle, radius, "_text", text_col)
              .select(F.col("doc_id").alias("_text"), F.col("component_id").alias("_group")).distinct())
    members = materialize(docs.select(F.col(id_col).alias("_id"), text.alias("_text")).distinct().join(groups, "_text"))
    first = materialize(members.groupBy("_group").agg(F.min("_id").alias("_first")))
    gone = members.join(first, "_group").where("_id <> _first").select("_id", "_text")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("_id"), text.alias("_text"))  # own names cannot clash inside
    return rows.join(gone, ["_id", "_text"], "left_anti").select("row.*").dropDuplicates([id_col, text_col])
