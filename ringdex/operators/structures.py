"""Structure graphs, standardization and layered identity keys.

Each structure is one row holding its atom and bond arrays. Work is done once
per distinct structure text and joined back to the IDs by the callers. A step
reads the rows of an Arrow batch as arrays over all their atoms and bonds (see
ringdex.functions.graphs), so a structure costs little more than its atoms.

Layered keys (coarse to fine), from neighbour refinement (Morgan;
Weisfeiler-Lehman): each atom starts from its layer's label and is replaced
by a hash of itself and its neighbours' sorted labels until a round adds no
new class; the layer key digests the sorted labels together with the key of
the layer before, so equal keys at a finer layer imply equal keys at every
coarser one. Bond orders are not hashed: hydrogen counts carry that
information, so Kekule and aromatic spellings agree.

  H1  degree, ring-bond count, ring-system size, component size
  H2  + element
  H3  + hydrogen count, charge
  H4  + isotope, tetrahedral and double-bond parity relative to neighbours
        ranked by their H3 label and isotopes; centres whose neighbours tie are
        told apart by how they stand to each other (cis and trans on a ring)

H5 is the H4 recipe applied to the structure exactly as given (all
components, charges untouched).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringdex.functions import chem as C
from ringdex.functions.graphs import CODES, Graphs
from ringdex.functions.reader import graphs, read
from ringdex.operators.arrays import from_rows, listed, map_pieces, per_structure, to_rows
from ringdex.operators.graph import settle
from ringdex.operators.molfiles import with_molfile

GRAPH = ("GA array<struct<el:string,ar:boolean,chg:int,iso:int,h:int,chi:int>>, "
         "GB array<struct<a:int,b:int,o:int,d:int,f:int,pa:int,pb:int>>, GO array<int>")
KEYS = "H1 string, H2 string, H3 string, H4 string, H5 string, std_ok boolean"


def _e(sql: str):
    return F.expr(sql)


# Graph construction --------------------------------------------------------

def _folded(g: Graphs) -> dict:
    """Columns GA, GB and GO of structures whose ordinary hydrogens become counts; GO numbers the atoms left as they were written."""
    out, kept = g.fold_hydrogens()
    atoms, bonds = to_rows(out)
    written = np.arange(len(g.of)) - g.start[g.of] + 1
    return {"GA": atoms, "GB": bonds, "GO": listed(out.n, pa.array(written[kept], pa.int32()))}


def smiles_graph(df: DataFrame, text: str) -> DataFrame:
    """(text, parsed, GA, GB, GO): atoms and bonds of SMILES column `text`, and whether it is valid."""
    def step(piece: pa.RecordBatch) -> dict:
        valid, atoms, bonds = read(piece.column(0).to_pylist())
        return {text: piece.column(0), "parsed": pa.array(valid)} | _folded(graphs(atoms, bonds))
    return map_pieces(df.select(text, F.col(text).alias("_sized")), step, f"`{text}` string, parsed boolean, {GRAPH}")


def molfile_graph(df: DataFrame, text: str) -> DataFrame:
    """(text, parsed, GA, GB, GO): atoms and bonds of molfile column `text`, and whether it is valid."""
    def step(piece: pa.RecordBatch) -> dict:
        return {text: piece.column(0), "parsed": piece.column(3)} | _folded(from_rows(piece.column(1), piece.column(2)))

    g = with_molfile(df, text)
    # Molfile parity ranks neighbours by atom number with implicit hydrogen last.
    bonds = ("transform(_mbd, x -> named_struct('a', least(x.a, x.b), 'b', greatest(x.a, x.b), "
             "'o', IF(x.t IN (1, 2, 3, 4), x.t, 1), 'd', 0, 'f', x.a, "
             "'pa', greatest(x.a, x.b) - 100000, 'pb', least(x.a, x.b) - 100000))")
    g = settle(g.withColumn("GB", F.when(F.col("_ok"), _e(bonds))))
    atoms0 = ("transform(_mat, (a, i) -> named_struct('el', a.el, "
              "'ar', exists(GB, x -> x.o = 4 AND (x.a = i + 1 OR x.b = i + 1)), 'chg', a.chg, 'iso', a.iso, "
              "'h', 0, 'chi', IF(a.par IN (1, 2), a.par, 0)))")
    g = settle(g.withColumn("GA", F.when(F.col("_ok"), _e(atoms0))))
    g = settle(g.withColumn("_vs", _e(C.valence_sums("GA", "GB"))))
    g = settle(g.withColumn("_ih", _e(C.implicit_h("GA", "_vs"))))
    g = g.withColumn("GA", _e("transform(GA, (a, i) -> named_struct('el', a.el, 'ar', a.ar, "
                             "'chg', a.chg, 'iso', a.iso, 'h', _ih[i], 'chi', a.chi))"))
    g = g.select(text, *[F.coalesce(c, F.expr(f"CAST(array() AS array<{kind}>)")).alias(c) for c, kind in
                         (("GA", C.ATOM_TYPE), ("GB", C.BOND_TYPE))], F.col("_ok").alias("parsed"))
    return map_pieces(g, step, f"`{text}` string, parsed boolean, {GRAPH}")


# Standardization and keys --------------------------------------------------

def standardize(graphs: DataFrame) -> DataFrame:
    """(_text, parsed, std_ok, components, heavy_atoms, parent_heavy_atoms, charge, parent_charge) of structures.

    Keeps the component with the most heavy atoms (ties are settled by what
    the components are, not by where they are written), removes a proton from protonated nitrogen and adds one to anionic O, N or
    S unless the anion sits next to a positive centre without hydrogen (nitro,
    N-oxide, betaine). An atom above its largest default valence makes the
    structure unstandardized; the raw graph is then used as is.
    """
    def step(piece: pa.RecordBatch) -> dict:
        g = from_rows(piece.column(1), piece.column(2))
        std, _, ok = g.standardized()
        counts = {"components": per_structure(g, g.components() == np.arange(len(g.of)))}
        for name, x in (("", g), ("parent_", std)):
            counts[f"{name}heavy_atoms"] = per_structure(x, x.atoms["el"] != CODES["H"])
            counts[f"{name}charge"] = np.bincount(x.of, x.atoms["chg"], len(x.n))
        order = ("components", "heavy_atoms", "parent_heavy_atoms", "charge", "parent_charge")
        return {"_text": piece.column(0), "parsed": piece.column(3), "std_ok": pa.array(ok)} | {k: pa.array(counts[k].astype(np.int32)) for k in order}
    return map_pieces(graphs.select("_text", "GA", "GB", "parsed"), step, "_text string, parsed boolean, std_ok boolean, components int, heavy_atoms int, "
                      "parent_heavy_atoms int, charge int, parent_charge int")


def layered_keys(g: Graphs) -> tuple[dict, Graphs, np.ndarray]:
    """H1 to H5 and std_ok of structures, their standardized graphs, and the atoms that these keep."""
    std, kept, ok = g.standardized()
    layers, _ = std.keys()
    # H5 hashes the graph as given; when standardizing changed nothing that is the graph just hashed.
    changed = g.any(~kept)
    changed[std.of[(std.atoms["chg"] != g.atoms["chg"][kept]) | (std.atoms["h"] != g.atoms["h"][kept])]] = True
    given, which = list(layers[3]), np.flatnonzero(changed)
    if len(which):
        for i, key in zip(which.tolist(), g.take(which).keys()[0][3]):
            given[i] = key
    return dict(zip(("H1", "H2", "H3", "H4", "H5"), [*layers, given])) | {"std_ok": ok}, std, kept


def layered_hashes(graphs: DataFrame) -> DataFrame:
    """(_text, H1..H5, std_ok) of parsed structures."""
    def step(piece: pa.RecordBatch) -> dict:
        return {"_text": piece.column(0)} | layered_keys(from_rows(piece.column(1), piece.column(2)))[0]
    return map_pieces(graphs.select("_text", "GA", "GB"), step, f"_text string, {KEYS}")


def raw_hashes(graphs: DataFrame) -> DataFrame:
    """(_text, H5) of parsed structures: the finest key of the graph as given."""
    def step(piece: pa.RecordBatch) -> dict:
        return {"_text": piece.column(0), "H5": from_rows(piece.column(1), piece.column(2)).keys()[0][3]}
    return map_pieces(graphs.select("_text", "GA", "GB"), step, "_text string, H5 string")
