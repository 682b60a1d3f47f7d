"""Find stretches of a text that repeat the same words over and over.

A run is a stretch of words with a smallest period q, three periods and 24 words
long at least, that no neighbouring word extends. Periods are searched in dyadic
scales. At each scale the text is cut into blocks of half the shortest period; a
run then holds three neighbouring blocks that return at the distance of its
period. The sum of squared differences between a block and every place in the
window after it is a convolution, computed exactly with number-theoretic
transforms: zero means that all words are equal. Distances at which neighbouring
blocks return are extended word by word to the ends of the run.

Words of a run return within one period, so only stretches whose words all
return soon enough are searched. That is next to nothing of ordinary prose.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringdex.llm.text import map_rows

LEAST_WORDS, LEAST_PERIODS = 24, 3
CHUNK = 1 << 22  # numbers that are transformed at a time
# Two primes p with roots of unity for every power of two up to 2^23, and a generator of each. A sum of squared
# differences is below their product for texts of up to a million different words, so it is zero if both rests are.
PRIMES, GENERATORS = np.array([998244353, 2013265921], np.uint64), (3, 31)
P = PRIMES.reshape(2, 1, 1, 1)


@cache
def _roots(half: int, inverse: bool) -> np.ndarray:
    """Powers 0..half-1 of a root of unity of order 2 * half, for both primes."""
    out = np.ones((2, half), np.uint64)
    for row, p, g in zip(out, PRIMES.tolist(), GENERATORS, strict=True):
        root, n = pow(g, (p - 1) // (2 * half) * (-1 if inverse else 1), p), 1
        while n < half:
            row[n:2 * n] = row[:n] * np.uint64(pow(root, n, p)) % np.uint64(p)
            n *= 2
    return out.reshape(2, 1, 1, half)


def _transform(a: np.ndarray) -> np.ndarray:
    """Transform the rows of (2, rows, size); the result stays in bit-reversed order."""
    shape, half = a.shape, a.shape[2] // 2
    while half:
        a = a.reshape(2, shape[1], -1, 2, half)
        x, y = a[:, :, :, 0], a[:, :, :, 1]
        a = np.stack([(x + y) % P, (x + P - y) % P * _roots(half, False) % P], axis=3)
        half //= 2
    return a.reshape(shape)


def _transform_back(a: np.ndarray) -> np.ndarray:
    shape, half = a.shape, 1
    while half < shape[2]:
        a = a.reshape(2, shape[1], -1, 2, half)
        x, y = a[:, :, :, 0], a[:, :, :, 1] * _roots(half, True) % P
        a = np.stack([(x + y) % P, (x + P - y) % P], axis=3)
        half *= 2
    scale = np.array([pow(shape[2], -1, p) for p in PRIMES.tolist()], np.uint64).reshape(2, 1, 1)
    return a.reshape(shape) * scale % P[..., 0]


def returns(words: np.ndarray, size: int, low: int, high: int) -> np.ndarray:
    """[block, d]: whether the block of `size` words stands again low + d words on, for distances below high."""
    blocks, span = len(words) // size, 1 << (high - low + size - 2).bit_length()
    padded = np.r_[words, np.full(high + span, words.max() + 1)].astype(np.uint64)  # equals no word of a block
    squares = np.r_[np.uint64(0), np.cumsum(padded * padded)]
    found = np.empty((blocks, high - low), bool)
    most = max(1, CHUNK // span)
    for first in range(0, blocks, most):
        at = np.arange(first, min(first + most, blocks)) * size
        block = np.zeros((len(at), span), np.uint64)
        block[:, :size] = padded[at[:, None] + np.arange(size)[::-1]]
        window = padded[at[:, None] + low + np.arange(span)]
        product = _transform(np.broadcast_to(block, (2, *block.shape))) * _transform(np.broadcast_to(window, (2, *window.shape)))
        crossed = _transform_back(product % P[..., 0])[:, :, size - 1:size - 1 + high - low]
        there = at[:, None] + low + np.arange(high - low)
        total = (squares[at + size] - squares[at])[:, None] + squares[there + size] - squares[there]
        found[at // size] = (total % P[..., 0] == 2 * crossed % P[..., 0]).all(axis=0)
    return found


def _extend(same: np.ndarray) -> int:
    """How many of these comparisons hold before the first that fails."""
    return len(same) if same.all() else int(same.argmin())


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run among these word numbers, by start, then period."""
    n, runs = len(words), {}
    if n < LEAST_WORDS:
        return []
    order = np.argsort(words, kind="stable")
    apart = np.diff(order)
    apart[words[order[1:]] != words[order[:-1]]] = n
    back = np.full(n, n)      # distance to the next place of the same word
    back[order[:-1]] = apart
    low, high, size = 1, 16, 4  # the shortest runs repeat 16 words and more
    while LEAST_PERIODS * low <= n:
        soon = np.r_[False, back < high, False]
        for start, end in np.flatnonzero(soon[1:] != soon[:-1]).reshape(-1, 2).tolist():
            if end - start < max(2 * low, 16) or any(s <= start and end <= s + length for s, length, _ in runs.values()):
                continue      # too short, or all of it belongs to a run of a shorter period
            found = returns(words[start:min(end + high, n)], size, low, high)[:(end - start) // size]
            edge = np.diff(np.pad(found.T.astype(np.int8), ((0, 0), (1, 1))), axis=1)
            (distance, first), last = np.nonzero(edge == 1), np.nonzero(edge == -1)[1]
            likely = (last - first >= 3) & ((last - first + 2) * size > 2 * (distance + low))
            for d, a, b in zip((distance[likely] + low).tolist(), (start + first[likely] * size).tolist(),
                               (start + last[likely] * size).tolist(), strict=True):
                if any(s <= a and b + d <= s + length and d % period == 0 for s, length, period in runs.values()):
                    continue
                reach = min(a, size)
                a -= _extend((words[a - reach:a] == words[a - reach + d:a + d])[::-1])
                reach = min(n - b - d, size)
                b += _extend(words[b:b + reach] == words[b + d:b + d + reach])
                if b + d - a >= max(LEAST_WORDS, LEAST_PERIODS * d):
                    runs[a, b + d - a] = (a, b + d - a, d)
        low, high, size = high, 2 * high, high // 2
    return sorted(runs.values(), key=lambda r: (r[0], r[2]))


def collapse(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's runs, and its text with each run cut down to one period: doc_id, runs, text.

    runs is an array of (start, length, period) in words, by start, then period;
    words are numbered from 0. A word goes if any run holds it after that run's
    first period. The words left are joined by single spaces. Null and empty texts
    have no runs and give an empty text. Each row stands for itself, so repeated
    rows and rows without an id stay; other columns are not read.
    """
    def make():
        def step(ids, texts):
            runs, left = [], []
            for words in ((t or b"").split() for t in texts):
                known: dict[bytes, int] = {}
                found = find_runs(np.array([known.setdefault(w, len(known)) for w in words], np.int64)) if len(words) >= LEAST_WORDS else []
                if found:
                    keep = np.ones(len(words), bool)
                    for start, length, period in found:
                        keep[start + period:start + length] = False
                    words = [words[i] for i in np.flatnonzero(keep).tolist()]
                runs.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in found])
                left.append(b" ".join(words))
            return {"doc_id": ids, "runs": pa.array(runs, run_type), "text": pa.array(left, pa.binary()).cast(pa.string())}
        return step
    run_type = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
    return map_rows(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col)), make,
                    "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string")


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: the number of its runs, the one with most periods, and digests of runs and text.

    The run with the greatest exact length / period comes first, ties going to the
    smallest start, then period; its four columns are null if there is no run.
    """
    top = F.expr("""reduce(runs, element_at(runs, 1), (best, r) ->
        IF(r.length * best.period > best.length * r.period, r, best))""")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return (collapse(docs).withColumn("top", F.when(F.size("runs") > 0, top))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
                    F.expr("1000 * top.length div top.period").alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")))
