"""Rows that hold atom and bond arrays, as arrays over all structures of an Arrow batch, and back."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ringdex.functions.graphs import CODES, Graphs
from ringdex.functions.smiles import ELEMENTS

STEP_SIZE = 1 << 18  # atoms, or letters of text, that a step holds at a time


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, some at a time: as many as the texts or arrays of the second column allow."""
    for batch in batches:
        sized = batch.column(1)
        sizes = pc.list_value_length(sized) if pa.types.is_list(sized.type) else pc.utf8_length(sized)
        ends, start = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False), dtype=np.int64), 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + STEP_SIZE, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def map_pieces(df: DataFrame, step: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply `step` to the pieces of `df`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            yield pa.RecordBatch.from_pydict(step(piece))
    return df.mapInArrow(run, schema)


def listed(sizes: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Flat values as one list per row."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), values)


def structs(columns: dict) -> pa.StructArray:
    return pa.StructArray.from_arrays([v if isinstance(v, pa.Array) else pa.array(v, pa.bool_() if v.dtype == bool else pa.int32())
                                       for v in columns.values()], list(columns))


def from_rows(atoms: pa.ListArray, bonds: pa.ListArray) -> Graphs:
    n, m = (pc.list_value_length(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in (atoms, bonds))
    at, bd = ({f.name: column for f, column in zip(c.type.value_type, c.flatten().flatten())} for c in (atoms, bonds))
    elements = at.pop("el").dictionary_encode()
    codes = np.array([CODES[s] for s in elements.dictionary.to_pylist()], np.int64)[elements.indices.to_numpy()]
    at = {"el": codes} | {k: v.to_numpy(zero_copy_only=False) for k, v in at.items()}
    start = np.repeat(np.cumsum(n) - n, m) - 1
    bd = {k: v.to_numpy().astype(np.int64) for k, v in bd.items()}
    return Graphs(n, m, {k: v if v.dtype == bool else v.astype(np.int64) for k, v in at.items()},
                  {k: v + start if k in "abf" else v for k, v in bd.items()})


def to_rows(g: Graphs) -> tuple[pa.ListArray, pa.ListArray]:
    start = np.repeat(g.start, g.m) - 1
    return (listed(g.n, structs({"el": symbols(g.atoms["el"])} | {k: g.atoms[k] for k in ("ar", "chg", "iso", "h", "chi")})),
            listed(g.m, structs({k: g.bonds[k] - start if k in "abf" else g.bonds[k] for k in ("a", "b", "o", "d", "f", "pa", "pb")})))


def per_structure(g: Graphs, flags: np.ndarray) -> np.ndarray:
    return np.bincount(g.of[flags], minlength=len(g.n))


def symbols(codes: np.ndarray) -> pa.Array:
    return pa.array(ELEMENTS).take(pa.array(codes))
