"""Substructure search: where a query structure lies inside others.

A search reads the query atom by atom, in the order of writing. Every partial
match is a row that holds the structure atoms found so far; the next query atom
turns it into one row for each neighbour that fits. The rows of many structures
grow together. Where they become too many, a part of them is followed up first, so
structures with very many matches need no more memory. Nothing is shuffled until
the matches of a text are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringdex.functions.graphs import Graphs, ranges
from ringdex.functions.reader import graphs, read
from ringdex.functions.smiles import ELEMENTS
from ringdex.operators.arrays import listed, pieces
from ringdex.operators.graph import distinct_texts

SINGLE, DOUBLE, AROMATIC = 1, 2, 4
ALTERNATING = [(i, (i + 1) % 6, DOUBLE if i % 2 else SINGLE) for i in range(6)]  # a Kekule ring of six atoms
STEP_ROWS = 1 << 18  # partial matches that are made at a time


def find_atoms(g: Graphs, types: np.ndarray, kinds: np.ndarray, atoms: list[int], bonds: list[tuple[int, int, int]]) -> Iterator[np.ndarray]:
    """Every way to lay the query onto the structures, as rows of structure atoms in the order of the query's.

    `types` and `kinds` tell the structures' atoms and bonds apart. `atoms` are the
    query atoms' types; `bonds` joins them by place and kind.
    """
    size = len(g.of)
    joined = np.sort((g.src * size + g.dst) * 8 + kinds[g.bond])
    todo = [np.flatnonzero(types == atoms[0])[:, None]]
    while todo:
        found = todo.pop()
        i = found.shape[1]
        if i == len(atoms):
            yield found
        if i == len(atoms) or not len(found):
            continue
        # Bonds to query atoms placed already: one leads to the candidates, the others must be there too.
        back = [(min(a, b), k) for a, b, k in bonds if max(a, b) == i]
        source = found[:, back[0][0]] if back else g.of[found[:, 0]]
        first, several = (g.first[source], g.degree[source]) if back else (g.start[source], g.n[source])
        now = max(1, int(np.searchsorted(np.cumsum(several), STEP_ROWS, "right")))
        if now < len(found):
            todo.append(found[now:])
        row, new = np.repeat(np.arange(now), several[:now]), ranges(first[:now], several[:now])
        if back:
            fits = kinds[g.bond[new]] == back[0][1]
            row, new = row[fits], g.dst[new[fits]]
        fits = types[new] == atoms[i]
        row, new = row[fits], new[fits]
        fits = (found[row] != new[:, None]).all(axis=1)
        for a, k in back[1:]:
            wanted = (found[row, a] * size + new) * 8 + k
            fits &= joined[np.minimum(np.searchsorted(joined, wanted), len(joined) - 1)] == wanted
        todo.append(np.column_stack([found[row[fits]], new[fits]]))


def typed(g: Graphs) -> tuple[np.ndarray, np.ndarray]:
    """The atoms' types and the bonds' kinds.

    An atom's type is its element and charge. Bonds are single, double, triple or
    aromatic; aromatic ones lie on a cycle and are written so, or belong to a ring
    of six whose bonds alternate between single and double.
    """
    size, a, b, ring = len(g.of), g.bonds["a"], g.bonds["b"], g.rings()[0]
    kinds = np.where((g.bonds["o"] == AROMATIC) & ~ring, SINGLE, g.bonds["o"])
    several = np.bincount(g.of[a[ring & (kinds == DOUBLE)]], minlength=len(g.n)) > 2
    aromatic = np.zeros(len(a), bool)
    for found in find_atoms(g, several[g.of], kinds, [True] * 6, ALTERNATING):
        beside = np.roll(found, -1, axis=1)
        aromatic |= np.isin(a * size + b, np.minimum(found, beside) * size + np.maximum(found, beside))
    return g.atoms["el"] + len(ELEMENTS) * g.atoms["chg"], np.where(aromatic, AROMATIC, kinds)


def read_query(text: str) -> tuple[str, list[int], list[tuple[int, int, int]]]:
    """A query's text, the types of its atoms, and its bonds by place and kind."""
    valid, atoms, bonds = read([text])
    if not valid[0]:
        raise ValueError(f"not valid as a structure: {text!r}")
    g = graphs(atoms, bonds)
    types, kinds = typed(g)
    return text, types.tolist(), list(zip(g.bonds["a"].tolist(), g.bonds["b"].tolist(), kinds.tolist(), strict=True))


def substructures(structures: DataFrame, queries: list[str]) -> DataFrame:
    """(query, smiles_iso, matches): which structures contain each query, and on how many different sets of atoms.

    Element, charge and kind of bond must agree; hydrogens, stereo, isotopes and
    further bonds don't matter. Queries are SMILES, read as the structures are; an invalid one is an error.
    """
    sought = [read_query(q) for q in dict.fromkeys(queries)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            g = graphs(*read(piece.column(0).to_pylist())[1:])
            types, kinds = typed(g)
            for query, atoms, bonds in sought:
                for found in find_atoms(g, types, kinds, atoms, bonds):
                    if len(found):
                        of = g.of[found[:, 0]]
                        places = np.sort(found - g.start[of][:, None] + 1, axis=1)
                        yield pa.RecordBatch.from_pydict({
                            "query": pa.array([query] * len(found)), "smiles_iso": piece.column(0).take(pa.array(of)),
                            "found": listed(np.full(len(found), len(atoms)), pa.array(places.ravel(), pa.int32()))})
    found = (distinct_texts(structures).select("smiles_iso", F.col("smiles_iso").alias("_sized"))
             .mapInArrow(run, "query string, smiles_iso string, found array<int>"))
    return found.distinct().groupBy("query", "smiles_iso").agg(F.count(F.lit(1)).alias("matches"))
