"""Remove long byte strings that occur more than once in a corpus.

Every window of 400 bytes, or of another length, is assigned to its minimizer, the 32-byte string in it
with the least hash. Equal windows have equal minimizers, so neighbouring
windows with a common minimizer travel together as one piece, and pieces only
need comparing with pieces of the same minimizer. Minimizers that occur once are
dropped; that is most of a normal corpus.

Pieces of the same minimizer are indexed together by the run-length form of
their Burrows-Wheeler transform. The longest match of each position elsewhere in
the index is computed at the first and last position of each run only; along the
text, every other position's match is one shorter than that of the position
before it. Matches as long as a window mark repeated windows.

A minimizer shared by very many different pieces is split further by minimizers
of half a window, and then by the whole window, where counting equal pieces is
enough. No group is cut short.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringdex.llm.text import SPACE, map_rows, steps
from ringdex.session import drop_scratch, materialize, scratch_path

WINDOW = 400
GROUP_PIECES = 1000         # a group with more different pieces is split further
BLOCK = 500_000             # bytes of pieces that are indexed together, whole groups only
SEGMENT = 1 << 20           # windows of a text that are cut at a time
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def minimizer_lengths(window: int) -> tuple[int, int, int]:
    """Each is for the groups that are too large under the one before."""
    if window < 80:
        raise ValueError("windows need 80 bytes at least")
    return 32, window // 16 * 8, window


def _polynomials(values: np.ndarray, size: int) -> np.ndarray:
    """A polynomial of every `size` neighbouring values, from running sums; odd factors have inverses modulo 2^64."""
    factor = 0x9E3779B97F4A7C15
    up, down = (np.cumprod(np.r_[np.uint64(1), np.full(len(values), f, np.uint64)]) for f in (factor, pow(factor, -1, 2**64)))
    sums = np.r_[np.uint64(0), np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:-1])]
    return (sums[size:] - sums[:-size]) * down[:max(len(sums) - size, 0)]


def _hashes(data: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of every string of `size` bytes."""
    if size > 64:
        h = _polynomials(data, size)
    else:
        words = np.ndarray(len(data) - 7, "<u8", data.tobytes(), strides=(1,))
        h = np.zeros(len(data) - size + 1, np.uint64)
        for at in range(0, size, 8):
            h = (h ^ words[at:at + len(h)]) * np.uint64(0xD6E8FEB86659FD93)
            h ^= h >> np.uint64(32)
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def cut_pieces(text: bytes, gram: int, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and minimizer hash of each piece of a text."""
    out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for begin in range(0, len(text) - window + 1, SEGMENT):
        data = np.frombuffer(text[begin:begin + SEGMENT + window - 1], np.uint8)
        h, span = _hashes(data, gram), window - gram + 1
        # Least hash of each window, the leftmost of equal ones: block-wise running minima from both sides.
        place = np.arange(len(h), dtype=np.uint64)
        key = np.pad((h >> np.uint64(21) << np.uint64(21)) | place, (0, -len(h) % span), constant_values=2**64 - 1)
        blocks = key.reshape(-1, span)
        ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
        windows = len(data) - window + 1
        least = (np.minimum(behind[:windows], ahead[span - 1:span - 1 + windows]) & np.uint64((1 << 21) - 1)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        out.append((first + begin, np.diff(np.r_[first, windows]), h[least[first]]))
    return tuple(np.concatenate(c) for c in zip(*out, strict=True))


def _suffix_order(text: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix array by prefix doubling, and the ranks of all strings of 1, 2, 4, ... symbols."""
    ranks, size = [text.astype(np.int64)], 1
    while True:
        last = ranks[-1]
        pair = (last << 32) | np.r_[last[size:] + 1, np.zeros(min(size, len(last)), np.int64)]
        order = np.argsort(pair, kind="stable")
        new = np.empty(len(last), np.int64)
        new[order] = np.cumsum(np.r_[0, np.diff(pair[order]) != 0])
        size *= 2
        if new[order[-1]] == len(last) - 1:
            return order, ranks
        ranks.append(new)


def _common_prefix(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at a and at b."""
    a, b, length, n = a.copy(), b.copy(), np.zeros(len(a), np.int64), len(ranks[0])
    for level in range(len(ranks) - 1, -1, -1):
        same = (a < n) & (b < n)
        same[same] = ranks[level][a[same]] == ranks[level][b[same]]
        for x in (a, b, length):
            x[same] += 1 << level
    return length


def longest_matches(text: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest string that starts there and also somewhere else."""
    order, ranks = _suffix_order(text)
    before = np.where(order > 0, text[order - 1], -1)  # the Burrows-Wheeler transform
    place, best = np.arange(len(text)), np.zeros(len(text), np.int64)
    edge = np.flatnonzero(before[1:] != before[:-1]) + 1  # first places of runs, but for the first run
    for own, other in ((edge, edge - 1), (edge - 1, edge)):  # run heads look up, run ends look down
        sampled, known = np.zeros(len(text), bool), np.zeros(len(text), np.int64)
        outer = order[0] if own is edge else order[-1]       # has no neighbour on this side
        sampled[order[own]] = sampled[outer] = True
        known[order[own]] = _common_prefix(ranks, order[own], order[other])
        source = np.maximum.accumulate(np.where(sampled, place, 0))
        best = np.maximum(best, known[source] - (place - source))
    return best


def _mark_block(pieces: list[tuple[bytes, bytes]], window: int) -> Iterator[tuple[bytes, int, int]]:
    """(piece, first window, windows) for the windows that occur twice in these different pieces."""
    sizes = np.array([len(content) + 1 for _, content in pieces])
    text = np.frombuffer(b"".join(content + b"\0" for _, content in pieces), np.uint8).astype(np.int64) + 1
    ends = np.cumsum(sizes)
    text[ends - 1] = 0  # matches do not cross this separator
    long = longest_matches(text) >= window
    for (name, content), start in zip(pieces, (ends - sizes).tolist(), strict=True):
        windows = np.r_[False, long[start:start + len(content) - window + 1], False]
        edges = np.flatnonzero(windows[1:] != windows[:-1]).reshape(-1, 2)
        yield from ((name, a, b - a) for a, b in edges.tolist())


def _index_groups(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Rows (gram, piece, content) sorted by gram, to marked windows; groups are never split between blocks."""
    def flush(block):
        piece, first, windows = zip(*found, strict=True) if (found := [*_mark_block(block, window)]) else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(piece, pa.binary()), pa.array(first, pa.int64()), pa.array(windows, pa.int64())],
                                          ["piece", "first", "windows"])
    block, size, group, last = [], 0, [], None
    for gram, piece, content in (r for b in batches for r in zip(*(b.column(i).to_pylist() for i in range(3)), strict=True)):
        if gram != last:
            if len(group) > 1:  # windows within one piece all differ
                block += group
                size += sum(len(c) for _, c in group)
            if size > BLOCK:
                yield flush(block)
                block, size = [], 0
            group, last = [], gram
        group.append((piece, content))
    if block := block + (group if len(group) > 1 else []):
        yield flush(block)


def _pieces(texts: DataFrame, gram: int, window: int, with_content: bool) -> DataFrame:
    """Pieces of (owner, content, grams): all, or those whose minimizer is in `grams` if that is not null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                cols: list[list] = [[] for _ in range(5)]
                for owner, text, grams in zip(*(part.column(i).to_pylist() for i in range(3)), strict=True):
                    first, windows, hashes = cut_pieces(text, gram, window)
                    hashes = hashes.astype(np.int64)
                    if grams is not None:
                        keep = np.isin(hashes, np.array(grams, np.int64))
                        first, windows, hashes = first[keep], windows[keep], hashes[keep]
                    for f, w, h in zip(first.tolist(), windows.tolist(), hashes.tolist(), strict=True):
                        content = text[f:f + w + window - 1]
                        name = xxhash.xxh3_128_digest(content)
                        for col, value in zip(cols, (h, name, content) if with_content else (owner, name, f, w), strict=False):
                            col.append(value)
                kinds = (pa.int64(), pa.binary(), pa.binary()) if with_content else (pa.binary(), pa.binary(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(cols, kinds, strict=False)],
                                                 names[:len(kinds)])
    names = ["gram", "piece", "content"] if with_content else ["owner", "piece", "at", "n"]
    return texts.select("owner", "content", "grams").mapInArrow(
        run, "gram long, piece binary, content binary" if with_content else "owner binary, piece binary, at long, n long")


def _repeated(texts: DataFrame, window: int, level: int = 0) -> DataFrame:
    """(owner, first, windows): runs of windows that occur again, in this or another of these different texts."""
    gram = minimizer_lengths(window)[level]
    places = _pieces(texts, gram, window, False)
    contents = (_pieces(texts, gram, window, True).groupBy("piece")
                .agg(F.first("gram").alias("gram"), F.first("content").alias("content"), F.count(F.lit(1)).alias("copies")))
    path = scratch_path(texts.sparkSession, "pieces")
    contents.write.option("compression", "zstd").parquet(path)
    contents = texts.sparkSession.read.parquet(path)
    whole = contents.where("copies > 1").select("piece", F.lit(0).cast("long").alias("first"), F.lit(None).cast("long").alias("windows"))
    marks = whole
    if gram < window:
        groups = contents.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
        several = contents.join(groups, "gram")
        indexed = (several.where(F.col("kinds") <= GROUP_PIECES).select("gram", "piece", "content")
                   .repartition("gram").sortWithinPartitions("gram")
                   .mapInArrow(lambda batches: _index_groups(batches, window), "piece binary, first long, windows long"))
        marks = materialize(marks.unionByName(indexed))
        crowded = several.where((F.col("kinds") > GROUP_PIECES)).select(
            F.col("piece").alias("owner"), "content", F.lit(None).cast("array<long>").alias("grams"))
        if groups.where(F.col("kinds") > GROUP_PIECES).isEmpty():
            drop_scratch(texts.sparkSession, path)
        else:
            marks = marks.unionByName(_repeated(crowded, window, level + 1).withColumnRenamed("owner", "piece"))
    return places.join(marks, "piece").select(
        "owner", (F.col("at") + F.col("first")).alias("first"), F.coalesce("windows", "n").alias("windows"))


def repeated_spans(docs: DataFrame, text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """(text_key, text, copies, spans) for every different text that holds strings found elsewhere.

    text is binary, copies counts the rows that have it, spans are the byte ranges (start, end) in which every window
    is repeated, ascending; their ends may overlap. text_key is the MD5 of the text.
    """
    spark = docs.sparkSession
    raw = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    keyed = docs.select(F.unhex(F.md5(raw)).alias("text_key"), raw.alias("text")).where(F.octet_length("text") >= window)

    def make():
        def step(keys, texts):
            found = [cut_pieces(t, minimizer_lengths(window)[0], window) for t in texts]
            rows = np.repeat(np.arange(len(texts)), [len(f[0]) for f in found])
            return {"text_key": keys.take(pa.array(rows)), "at": np.concatenate([f[0] for f in found]),
                    "gram": np.concatenate([f[2] for f in found]).astype(np.int64)}
        return step
    all_minimizers = scratch_path(spark, "minimizers")
    map_rows(keyed, make, "text_key binary, at long, gram long").write.option("compression", "zstd").parquet(all_minimizers)
    minimizers = spark.read.parquet(all_minimizers)
    place = F.xxhash64("text_key", "at")  # the same for equal texts, which need no comparing
    # Written first, so that the join has two plain sides and Spark can split a minimizer that many texts share.
    shared = materialize(minimizers.groupBy("gram").agg(F.min(place).alias("a"), F.max(place).alias("b"))
                         .where("a <> b").select("gram"))
    wanted = minimizers.join(shared, "gram").groupBy("text_key").agg(F.collect_set("gram").alias("grams"))
    texts = keyed.groupBy("text_key").agg(F.first("text").alias("content"), F.count(F.lit(1)).alias("copies"))
    path = scratch_path(spark, "texts-with-repeats")
    texts.join(wanted, "text_key").write.option("compression", "zstd").parquet(path)
    texts = spark.read.parquet(path)
    drop_scratch(spark, all_minimizers)
    runs = _repeated(texts.withColumnRenamed("text_key", "owner"), window)
    byte_runs = F.array_sort(F.collect_set(F.struct(F.col("first").alias("start"), (F.col("first") + F.col("windows") + window - 1).alias("end"))))
    merged = F.expr(f"""aggregate(runs, CAST(array() AS array<struct<start: bigint, end: bigint>>), (done, r) ->
        IF(size(done) > 0 AND r.start <= element_at(done, -1).end - {window - 1},
           concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start,
                  'end', greatest(element_at(done, -1).end, r.end)))),
           concat(done, array(r))))""")
    spans = runs.groupBy(F.col("owner").alias("text_key")).agg(byte_runs.alias("runs")).select("text_key", merged.alias("spans"))
    return texts.join(spans, "text_key").select("text_key", F.col("content").alias("text"), "copies", "spans")


def word_passages(text: bytes, start: int, end: int, length: int) -> tuple[np.ndarray, list[int], list[int]]:
    """Hash, start and end of every passage of `length` words within text[start:end].

    A word that the span's edge cuts between two letters or digits does not count.
    """
    def inside_word(at: int) -> bool:
        return 0 < at < len(text) and all(c > 127 or chr(c).isalnum() for c in text[at - 1:at + 1])
    words = [m.span() for m in WORD.finditer(text, start, end)]
    words = words[inside_word(start):len(words) - inside_word(end)]
    if len(words) < length:
        return np.empty(0, np.uint64), [], []
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, (text[a:b] for a, b in words), repeat(7)), np.uint64, len(words))
    return _polynomials(hashes, length), [a for a, _ in words[:len(words) - length + 1]], [b for _, b in words[length - 1:]]


def repeated_passages(spans: DataFrame, length: int) -> DataFrame:
    """Narrow the spans down to passages of `length` words and more that occur as a whole somewhere else.

    Neighbouring strings of a span may have been found in different places, so
    the span itself need not occur again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, text, parts in (r for b in batches for s in steps(b) for r in zip(*(c.to_pylist() for c in s.columns), strict=True)):
            for start, end in ((p["start"], p["end"]) for p in parts):
                hashes, first, last = word_passages(text, start, end, length)
                yield pa.RecordBatch.from_arrays([pa.array([key] * len(first), pa.binary()), pa.array(hashes.astype(np.int64)),
                                                  pa.array(first, pa.int64()), pa.array(last, pa.int64())], ["text_key", "hash", "start", "end"])
    spark, path = spans.sparkSession, scratch_path(spans.sparkSession, "passages")
    (spans.select("text_key", "text", "spans").mapInArrow(run, "text_key binary, hash long, start long, end long")
     .write.option("compression", "zstd").parquet(path))
    passages = spark.read.parquet(path)
    place = F.xxhash64("text_key", "start")  # ends of spans may overlap, so that a place is listed twice
    again = passages.groupBy("hash").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a <> b").select("hash")
    found = passages.join(again, "hash").groupBy("text_key").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    return spans.drop("spans").join(found, "text_key")


def _cut(with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256
        for batch in batches:
            rows = []
            for key, text, spans in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                gone: list[list[int]] = []
                for start, end in ((s["start"], s["end"]) for s in spans):
                    if gone and start <= gone[-1][1]:
                        gone[-1][1] = max(end, gone[-1][1])
                    else:
                        gone.append([start, end])
                if not gone:
                    continue
                edges = [0, *(x for span in gone for x in span), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((key, len(text) - len(kept), len(gone), sha256(kept).hexdigest(),
                             kept.decode("utf-8", "ignore") if with_text else None))
            cols = zip(*rows, strict=True) if rows else [()] * 5
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(cols, kinds, strict=True)],
                                             ["text_key", "n_removed", "n_spans", "kept_sha256", "kept_text"])
    return run


def remove_repeats(docs: DataFrame, text_col: str = "text", with_text: bool = False,
                   window: int = WINDOW, least_words: int = 0) -> DataFrame:
    """Add `_r` to every row: n_bytes, n_removed, n_spans, kept_sha256 and, on demand, kept_text.

    Each byte covered by a string of `window` bytes that also starts anywhere else
    in the input, the same text included, is removed; matches do not cross texts.
    Null texts count as empty. Of equal texts of that length and more nothing is
    left. A character cut by the edge of a removed string is left out of kept_text.
    With `least_words`, only passages of so many whole words and more that occur
    again as a whole are removed; `window` must not exceed their bytes.
    """
    raw = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    spans = repeated_spans(docs, text_col, window)
    if least_words:
        spans = repeated_passages(spans, least_words)
    cut = spans.where("copies = 1").select("text_key", "text", "spans").mapInArrow(
        _cut(with_text), "text_key binary, n_removed long, n_spans long, kept_sha256 string, kept_text string")
    long = F.octet_length(text_col) >= window
    if least_words:
        long &= F.regexp_count(F.col(text_col), F.lit(f"[^{SPACE}]+")) >= least_words
    copied = (docs.where(long)
              .groupBy(F.unhex(F.md5(raw)).alias("text_key"), F.octet_length(raw).cast("long").alias("n_removed"))
              .agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
              .select("text_key", "n_removed", F.lit(1).cast("long").alias("n_spans"), F.sha2(F.lit(""), 256).alias("kept_sha256"),
                      F.lit("" if with_text else None).cast("string").alias("kept_text")))
    changes = cut.unionByName(copied).select(F.col("text_key").alias("_key"), F.struct(
        "n_removed", "n_spans", "kept_sha256", "kept_text").alias("_change"))
    own = docs.select(*(docs.columns if with_text else [c for c in docs.columns if c != text_col]),
                      F.unhex(F.md5(raw)).alias("_key"), F.octet_length(raw).cast("long").alias("_bytes"), F.sha2(raw, 256).alias("_sha"))
    result = F.struct(F.col("_bytes").alias("n_bytes"), F.coalesce("_change.n_removed", F.lit(0)).alias("n_removed"),
                      F.coalesce("_change.n_spans", F.lit(0)).alias("n_spans"),
                      F.coalesce("_change.kept_sha256", "_sha").alias("kept_sha256"), F.col("_change.kept_text").alias("kept_text"))
    return own.join(changes, "_key", "left").withColumn("_r", result).drop("_key", "_bytes", "_sha", "_change")


def repeat_report(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    return remove_repeats(docs.select("doc_id", "text")).select(
        "doc_id", *(f"_r.{n}" for n in ("n_bytes", "n_removed", "n_spans", "kept_sha256")))


def without_repeats(docs: DataFrame, window: int = WINDOW, least_words: int = 0) -> DataFrame:
    """The documents with repeated strings cut out of text, and n_chars counted anew where text changed."""
    others = F.struct(*(f"`{c}`" for c in docs.columns if c != "text")).alias("row")  # own names cannot clash inside
    cut = remove_repeats(docs.select(others, "text"), with_text=True, window=window, least_words=least_words)
    changed = F.col("_r.n_removed") > 0
    new = {"text": F.when(changed, F.col("_r.kept_text")).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(changed, F.char_length("_r.kept_text").cast("long")).otherwise(F.col("row.n_chars"))
    return cut.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
