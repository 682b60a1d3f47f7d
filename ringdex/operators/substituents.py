"""Split structures into their ring scaffold and the groups that hang on it."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringdex.functions.graphs import CODES, Graphs
from ringdex.functions.reader import graphs, read
from ringdex.functions.smiles import ELEMENTS
from ringdex.operators.arrays import map_pieces
from ringdex.operators.graph import distinct_texts

H = CODES["H"]


@lru_cache(1 << 14)
def hill_formula(counts: tuple[tuple[int, int], ...]) -> str:
    """Formula in Hill order of (element code, count) pairs."""
    found = {ELEMENTS[el]: n for el, n in counts if n}
    first = [el for el in ("C", "H") if el in found] if "C" in found else []
    return "".join(el if found[el] == 1 else f"{el}{found[el]}" for el in [*first, *sorted(found.keys() - set(first))])


def scaffold_atoms(g: Graphs) -> np.ndarray:
    """Atoms on cycles, on paths between cycles, and those that hang on these by a double bond alone."""
    heavy, component, system = g.atoms["el"] != H, g.components(), g.rings()[1]
    size = np.bincount(component, heavy, len(component))[component]
    most = np.zeros(len(g.n))
    np.maximum.at(most, g.of, size)
    core = g.prune(heavy & (size == most[g.of]), system >= 0)
    a, b, double = g.bonds["a"], g.bonds["b"], g.bonds["o"] == 2
    held = np.zeros(len(core), bool)
    held[a[double & core[b]]] = held[b[double & core[a]]] = True
    return core | (held & heavy & (g.near(heavy) == 1))


def substituents(registry: DataFrame) -> DataFrame:
    """One row per group: smiles_iso, scaffold_atom, substituent_atom, atoms, formula.

    Only the component with most heavy atoms counts, or each of several. Atoms are
    numbered as written; the bond that is cut adds no hydrogen, and hydrogens
    written out belong to the group of their neighbour.
    """
    def step(piece: pa.RecordBatch) -> dict:
        g = graphs(*read(piece.column(0).to_pylist())[1:])
        scaffold, el, a, b = scaffold_atoms(g), g.atoms["el"], g.bonds["a"], g.bonds["b"]
        group = g.components(~scaffold[a] & ~scaffold[b])
        cut = scaffold[a] != scaffold[b]
        inner, outer = np.where(scaffold[a], a, b)[cut], np.where(scaffold[a], b, a)[cut]
        inner, outer = inner[el[outer] != H], outer[el[outer] != H]
        kinds, n = np.unique(group[~scaffold] * len(ELEMENTS) + el[~scaffold], return_counts=True)
        hydrogens = np.bincount(group, g.atoms["h"], len(group)).astype(np.int64)
        counts = {top: [] for top in group[outer].tolist()}
        for kind, several in zip(kinds.tolist(), n.tolist()):
            if kind // len(ELEMENTS) in counts:
                counts[kind // len(ELEMENTS)].append((kind % len(ELEMENTS), several))
        sizes, formulas = {}, {}
        for top, found in counts.items():
            heavy = [(el, several) for el, several in found if el != H]
            sizes[top] = sum(several for _, several in heavy)
            formulas[top] = hill_formula((*heavy, (H, int(hydrogens[top]) + dict(found).get(H, 0))))
        tops, start = group[outer].tolist(), g.start[g.of[outer]] - 1
        return {"smiles_iso": piece.column(0).take(pa.array(g.of[outer])), "scaffold_atom": pa.array(inner - start, pa.int32()),
                "substituent_atom": pa.array(outer - start, pa.int32()), "atoms": pa.array([sizes[t] for t in tops], pa.int32()),
                "formula": pa.array([formulas[t] for t in tops], pa.string())}
    return map_pieces(distinct_texts(registry).select("smiles_iso", F.col("smiles_iso").alias("_sized")), step,
                      "smiles_iso string, scaffold_atom int, substituent_atom int, atoms int, formula string")
