"""Pack the token ids of documents into training sequences of one length.

Every full window of a document becomes a sequence by itself. What is left over,
less than a window each, is dealt to as many windows as its total needs by
multiway differencing (Karmarkar and Karp 1982): each leftover begins as a
partial partition with one filled window, and the two partitions with the
greatest imbalance are merged again and again, the fullest windows of one with
the emptiest of the other. The windows come out nearly equal; if one exceeds the
capacity, the leftovers are dealt again to more windows. The longest leftovers
are held back and cut to fill the gaps, so that nearly all others stay whole.

Leftovers are packed as they stream through a task, some hundreds at a time, so
neither a task nor the driver ever holds a whole table.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringdex.llm.text import steps
from ringdex.llm.token_files import encoder

CAPACITY = 1024
GROUP = 1000        # leftovers that are packed together
HELD_BACK = 0.05    # share of the leftover tokens that may be cut to fill gaps, doubled if the rest does not fit
SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def spread(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each item, such that the windows' totals are nearly equal."""
    if not len(sizes):
        return np.empty(0, np.int64)
    after = np.full(len(sizes), -1)  # windows are linked lists of items

    def begin(items):
        """A partial partition whose windows hold one item each, the largest first, or none."""
        loads, first = np.zeros(windows, np.int64), np.full(windows, -1)
        loads[:len(items)], first[:len(items)] = sizes[items], items
        return loads - loads[-1], first, first.copy()

    order = np.argsort(-sizes, kind="stable")
    # While a window is empty, the first partition has the greatest imbalance and takes the next item.
    full = begin(order[:windows])
    heap = [(-int(full[0][0]), -1, full), *((-int(sizes[i]), i, None) for i in order[windows:].tolist())]
    heapq.heapify(heap)
    made = len(sizes)
    while len(heap) > 1:
        (a, a_first, a_last), (b, b_first, b_last) = (
            part or begin(np.array([item])) for _, item, part in (heapq.heappop(heap), heapq.heappop(heap)))
        b, b_first, b_last = b[::-1], b_first[::-1], b_last[::-1]
        both = (a_first >= 0) & (b_first >= 0)
        after[a_last[both]] = b_first[both]
        loads = a + b
        rank = np.argsort(-loads, kind="stable")
        loads = loads[rank] - loads[rank[-1]]
        merged = loads, np.where(a_first >= 0, a_first, b_first)[rank], np.where(b_first >= 0, b_last, a_last)[rank]
        heapq.heappush(heap, (-int(loads[0]), made, merged))
        made += 1
    found = np.empty(len(sizes), np.int64)
    for window, item in enumerate(heap[0][2][1].tolist()):
        while item >= 0:
            found[item] = window
            item = int(after[item])
    return found


def fill_windows(sizes: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows of (item, start, length) that hold every item, most of them whole; no item exceeds the capacity."""
    all_sizes = np.array(sizes, np.int64)
    order = np.argsort(-all_sizes, kind="stable")
    least, share = -(-int(all_sizes.sum()) // capacity), HELD_BACK
    count = least
    while True:
        held = int(np.searchsorted(np.cumsum(all_sizes[order]), share * all_sizes.sum(), "right"))
        spare, whole = order[:held].tolist(), np.sort(order[held:])
        dealt = spread(all_sizes[whole], count)
        loads = np.bincount(dealt, all_sizes[whole], minlength=count).astype(np.int64)
        if loads.max() <= capacity:
            break
        count += 1
        if count > least + 1 + least // 200:  # these sizes do not fit together: cut more of them
            count, share = least, min(2 * share, 1)
    windows: list[list[tuple[int, int, int]]] = [[] for _ in range(count)]
    for item, window in zip(whole.tolist(), dealt.tolist(), strict=True):
        windows[window].append((item, 0, sizes[item]))
    todo = [(item, 0) for item in reversed(spare)]
    for window, room in enumerate((capacity - loads).tolist()):
        while room and todo:
            item, start = todo.pop()
            length = min(room, sizes[item] - start)
            windows[window].append((item, start, length))
            room -= length
            if start + length < sizes[item]:
                todo.append((item, start + length))
    return [w for w in windows if w]


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Pieces of packed sequences: doc_id, start, ids, doc_tokens, sequence_id, offset.

    `ids` holds the piece's token ids as little-endian unsigned 32-bit integers.
    start counts the document's ids before the piece, offset the ids of the
    sequence before it. doc_tokens counts all ids of the document with `end_id`,
    which closes each one. A null text counts as empty, so its document is the end
    id alone. Repeated rows and rows without an id are packed like any other, an
    empty table gives no pieces, and other columns are not read. Sequence ids are
    unique, not consecutive. Rows that come in another order are packed otherwise:
    write a table of unsure order before packing it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, end_id.to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        left: list[tuple] = []  # (doc_id, start, ids, doc_tokens) of less than a window

        def emit():
            out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)
            rows.clear()
            return out

        def pack_left():
            nonlocal sequence
            for window in fill_windows([len(ids) // 4 for _, _, ids, _ in left], capacity):
                offset = 0
                for item, start, length in window:
                    doc_id, before, ids, total = left[item]
                    rows.append((doc_id, before + start, ids[4 * start:4 * (start + length)], total, sequence, offset))
                    offset += length
                sequence += 1
            left.clear()

        for doc_id, text in (r for b in batches for s in steps(b) for r in zip(*(c.to_pylist() for c in s.columns), strict=True)):
            ids = encode([text or ""])[0] + end
            total = len(ids) // 4
            cut = total - total % capacity
            for start in range(0, cut, capacity):
                rows.append((doc_id, start, ids[4 * start:4 * (start + capacity)], total, sequence, 0))
                sequence += 1
                if len(rows) >= 2 * GROUP:
                    yield emit()
            if cut < total:
                left.append((doc_id, cut, ids[4 * cut:], total))
            if len(left) == GROUP:
                pack_left()
                yield emit()
        if left:
            pack_left()
        if rows:
            yield emit()

    names = [part.split()[0] for part in SCHEMA.split(", ")]
    kinds = [pa.binary() if n == "ids" else pa.int64() for n in names]
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, SCHEMA)


def packing_report(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Where each piece of each document lies, with the length and the checksum of its ids."""
    return pack(docs, tokenizer).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")
