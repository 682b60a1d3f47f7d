"""Find documents that carry passages of a benchmark, word substitutions included.

Spaced seeds: a mask names the word positions that count and ignores the rest,
so a hash over them survives a changed word at an ignored place. Any stretch of
13 aligned words with at most two changed ones holds an intact seed of one of
the two masks (the tests try every placement). Hashes of the benchmark items and
of the documents are joined, and each shared hash is verified by comparing the
words around it.

Documents are scanned once. A bit filter of fixed size, built from the
benchmark's hashes, drops nearly all document hashes before the join; what it
lets through by chance is removed by the join itself.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringdex.llm.text import map_rows

WINDOW = 13          # words that must align
CHANGED = 2          # of which at most so many may differ
MASKS = ((0, 1, 2, 4, 6, 7), (0, 2, 6, 7, 8, 9))
FILTER_BITS = 23     # the filter holds 2^23 bits: 1 MB for any benchmark
PROBES = 3
WORD = regex.compile(r"\w+")


def word_codes(text: bytes | None) -> np.ndarray:
    """A 64-bit code per word; case and punctuation do not count."""
    words = WORD.findall((text or b"").decode("utf-8", "replace").lower())
    return np.fromiter(map(xxhash.xxh64_intdigest, map(str.encode, words)), np.uint64, len(words))


def seeds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word position of every seed of every mask."""
    hashes, places = [], []
    for m, mask in enumerate(MASKS):
        n = len(codes) - mask[-1]
        if n > 0:
            h = np.full(n, m + 1, np.uint64)
            for at in mask:
                h = (h ^ codes[at:at + n]) * np.uint64(0x9E3779B97F4A7C15)
                h ^= h >> np.uint64(31)
            hashes.append(h)
            places.append(np.arange(n))
    return (np.concatenate(hashes), np.concatenate(places)) if hashes else (np.empty(0, np.uint64), np.empty(0, int))


def _around(codes: np.ndarray, places: np.ndarray, beyond: int) -> np.ndarray:
    """The words from WINDOW - 1 before each place to WINDOW - 1 after it; `beyond` stands outside the text."""
    padded = np.pad(codes, WINDOW - 1, constant_values=beyond)
    return np.lib.stride_tricks.sliding_window_view(padded, 2 * WINDOW - 1)[places]


def _seed_rows(df: DataFrame, name: str, beyond: int, kept: np.ndarray | None) -> DataFrame:
    """(name, seed, place, words) for the seeds in each text that pass the filter."""
    def make():
        def step(ids, texts):
            rows, hashes, places, words = [], [np.empty(0, np.uint64)], [np.empty(0, np.int64)], []
            for i, text in enumerate(texts):
                codes = word_codes(text)
                if len(codes) < WINDOW:
                    continue
                h, at = seeds(codes)
                if kept is not None:
                    ok = reduce(np.logical_and, (_probe(kept, h, k) for k in range(PROBES)))
                    h, at = h[ok], at[ok]
                if len(h):
                    rows += [i] * len(h)
                    hashes.append(h)
                    places.append(at)
                    words.append(_around(codes, at, beyond))
            flat = np.concatenate(words).reshape(-1) if words else np.empty(0, np.uint64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * (2 * WINDOW - 1), pa.int32()),
                                             pa.array(flat.astype(np.int64)))
            return {name: ids.take(pa.array(rows, pa.int64())), "seed": np.concatenate(hashes).astype(np.int64),
                    "place": np.concatenate(places), name + "_words": lists}
        return step
    return map_rows(df, make, f"{name} long, seed long, place long, {name}_words array<long>")


def _probe(bits: np.ndarray, h: np.ndarray, k: int) -> np.ndarray:
    at = (h >> np.uint64(k * 20)) & np.uint64((1 << FILTER_BITS) - 1)
    return (bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def _filter(items: DataFrame) -> np.ndarray:
    """Bit filter over all benchmark seeds: 2^FILTER_BITS bits, however large the benchmark."""
    at = [F.shiftrightunsigned("seed", k * 20).bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) for k in range(PROBES)]
    words = (items.select(F.explode(F.array(*at)).alias("at"))
             .groupBy(F.shiftright("at", 6).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, CAST(at % 64 AS INT)))").alias("bits")))
    out = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    for row in words.collect():  # at most 2^(FILTER_BITS - 6) rows
        out[row["word"]] = row["bits"] % 2**64
    return out


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents that carry benchmark passages: doc_id, item_id, first_word, matched, seeds.

    A document is listed with an item if 13 words in a row of both, at the same
    distance, agree in at least 11. first_word is the word position of the
    first such place, matched the most words that agree there, seeds the number
    of verified hits. Documents that carry nothing have no row. Texts under 13
    words, null texts among them, are too short to tell; a repeated doc_id
    counts as one document; rows without an id are not reported.
    """
    items = _seed_rows(benchmark.select(F.col(item_col).cast("long"), F.col(item_text)), "item_id", 1, None)
    hits = _seed_rows(docs.select(F.col(id_col).cast("long"), F.col(text_col)), "doc_id", 2, _filter(items))
    same = "zip_with(doc_id_words, item_id_words, (x, y) -> IF(x = y, 1, 0))"
    best = (f"transform(array({same}), s -> array_max(transform(sequence(1, {WINDOW}), "
            f"i -> aggregate(slice(s, i, {WINDOW}), 0, (n, x) -> n + x))))[0]")
    return (hits.join(items.drop("place"), "seed").select("doc_id", "item_id", "place", F.expr(best).alias("matched"))
            .where((F.col("matched") >= WINDOW - CHANGED) & F.col("doc_id").isNotNull())
            .groupBy("doc_id", "item_id")
            .agg(F.min("place").alias("first_word"), F.max("matched").alias("matched"),
                 F.count(F.lit(1)).alias("seeds")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that carry no benchmark passage, with their columns as they are.

    Each row is judged by its text alone; its id may be missing or repeated.
    """
    text = F.xxhash64(text_col)
    found = (contaminated(docs.select(text.alias("_text"), text_col), benchmark, "_text", text_col)
             .select(F.col("doc_id").alias("_text")).distinct())
    rows = docs.select(F.struct("*").alias("row"), text.alias("_text"))  # own names cannot clash inside
    return rows.join(found, "_text", "left_anti").select("row.*")
