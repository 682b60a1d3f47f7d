"""Structures as atom and bond arrays, and the shape counts derived from them.

`with_graph` parses a SMILES column: atoms, bonds, hydrogen counts and a
validity flag. Derived tables (atom rows, bond rows, formulas, size counts)
are projections and explodes of those arrays, so a structure never leaves
its row and no step shuffles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringdex.functions import smiles as S
from ringdex.functions.reader import graphs, read
from ringdex.operators.arrays import listed, map_pieces, structs, symbols

def settle(df: DataFrame) -> DataFrame:
    """Evaluate every column once before later expressions use them.

    Later steps read parse arrays inside lambdas (per atom, per bond). Catalyst
    would otherwise inline the producing expression into each lambda call and
    recompute it per element; a one-element explode is a plan node that
    projections cannot be merged through.
    """
    return df.select(F.explode(F.array(F.struct("*"))).alias("_r")).select("_r.*")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin rows over spark.sql.shuffle.partitions tasks before CPU-heavy parsing.

    Parsing costs per row, not per byte: a few megabytes of short texts are
    many rows, and byte-sized splits or AQE-coalesced partitions would leave
    them in one task. An explicit partition count is kept as given by AQE.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(n, df.sparkSession.sparkContext.defaultParallelism))


def with_graph(df: DataFrame, text: str, hydrogens: bool = True, tree: bool = False) -> DataFrame:
    """(text, valid, _at, _bd, _hy, _g): the parse of SMILES column `text`; the arrays of an invalid text are empty.

    valid: the text is well-formed SMILES (every character part of a token,
    balanced branches that hold something, bonds and ring labels attached to
    atoms, ring labels paired and between atoms not bonded yet, bracket atoms
    well-formed with a real element).
    _at: atoms; _bd: bonds (a < b, order, direction); _hy: hydrogens, only with `hydrogens`.
    _g, only with `tree`, holds each atom's component and ring system (labelled by
    their first atom, 0 outside rings) and whether each bond lies on a cycle.
    """
    def step(piece: pa.RecordBatch) -> dict:
        valid, atoms, bonds = read(piece.column(0).to_pylist())
        n, m = atoms["n"], bonds["n"]
        out = {text: piece.column(0), "valid": pa.array(valid),
               "_at": listed(n, structs({"el": symbols(atoms["el"])} | {k: atoms[k] for k in ("ar", "chg", "iso", "chi")})),
               "_bd": listed(m, structs({k: bonds[k] for k in ("a", "b", "order", "dir")}))}
        if hydrogens:
            out["_hy"] = listed(n, pa.array(atoms["h"], pa.int32()))
        if tree:
            g = graphs(atoms, bonds)
            ring, system = g.rings()
            start = g.start[g.of] - 1
            out["_g"] = structs({"cm": listed(n, pa.array(g.components() - start, pa.int32())),
                                 "rs": listed(n, pa.array(np.where(system < 0, 0, system - start), pa.int32())),
                                 "rb": listed(m, pa.array(ring))})
        return out
    schema = (f"`{text}` string, valid boolean, _at array<struct<el:string,ar:boolean,chg:int,iso:int,chi:int>>, "
              "_bd array<struct<a:int,b:int,order:int,dir:int>>")
    return map_pieces(df.select(text, F.col(text).alias("_sized")), step, schema + ", _hy array<int>" * hydrogens
                      + ", _g struct<cm:array<int>,rs:array<int>,rb:array<boolean>>" * tree)


def validity_status(text: str = "smiles_iso") -> F.Column:
    return (F.when(F.col(text).isNull(), "missing")
            .when(F.col("valid"), "valid").otherwise("invalid"))


def per_text(registry: DataFrame, compute) -> DataFrame:
    """Run `compute` once per distinct non-null text and join its columns back to every row.

    Repeated texts (a control compound can be a tenth of the registry) are
    parsed once; the join back is on the text, and AQE splits a hot one.
    """
    done = compute(distinct_texts(registry)).withColumnRenamed("smiles_iso", "_text")
    return registry.join(done, registry["smiles_iso"] == done["_text"], "left").drop("_text")


def validity(registry: DataFrame) -> DataFrame:
    """Per registry row: missing, invalid or valid SMILES."""
    def compute(texts: DataFrame) -> DataFrame:
        tokens = settle(texts.withColumn("_tk", F.expr(S.tokens_sql("smiles_iso"))))
        return tokens.select("smiles_iso", F.expr(S.valid_sql("_tk")).alias("valid"))
    valid = per_text(registry, compute)
    return valid.select("sample_id", "smiles_iso", validity_status("smiles_iso").alias("status"))


def distinct_texts(registry: DataFrame) -> DataFrame:
    """Distinct non-null structure texts, spread over tasks."""
    return spread(registry.where(F.col("smiles_iso").isNotNull()).select("smiles_iso").distinct())


def distinct_valid(registry: DataFrame, hydrogens: bool = True, tree: bool = False) -> DataFrame:
    """Distinct non-null structure texts that parse, with their parse columns."""
    return with_graph(distinct_texts(registry), "smiles_iso", hydrogens, tree).where("valid")


def atom_rows(registry: DataFrame) -> DataFrame:
    """One row per atom of each distinct valid structure text."""
    z = F.posexplode(F.arrays_zip(F.col("_at").alias("a"), F.col("_hy").alias("h")))
    return (distinct_valid(registry).select("smiles_iso", z.alias("i", "z"))
            .select("smiles_iso", (F.col("i") + 1).cast("int").alias("atom"),
                    F.col("z.a.el").alias("element"), F.col("z.a.ar").alias("aromatic"),
                    F.col("z.a.chg").cast("int").alias("charge"), F.col("z.a.iso").cast("int").alias("isotope"),
                    F.col("z.h").cast("int").alias("hydrogens"), F.col("z.a.chi").cast("int").alias("stereo")))


def bond_rows(registry: DataFrame) -> DataFrame:
    """One row per bond of each distinct valid structure text (a < b)."""
    return (distinct_valid(registry, hydrogens=False).select("smiles_iso", F.explode("_bd").alias("b"))
            .select("smiles_iso", F.col("b.a").cast("int").alias("a"), F.col("b.b").cast("int").alias("b"),
                    F.col("b.order").cast("int").alias("bond_order"), F.col("b.dir").cast("int").alias("direction")))


_ELEMENT_COUNTS = """transform(array_distinct(_el), e -> named_struct('el', e, 'n', size(filter(_el, x -> x = e))))"""


def formula_sql() -> str:
    """Hill formula from the atom and hydrogen arrays of a parsed row."""
    counts = (f"concat(filter({_ELEMENT_COUNTS}, c -> c.el <> 'H'), "
              "array(named_struct('el', 'H', 'n', size(filter(_el, x -> x = 'H')) + aggregate(_hy, 0, (a, h) -> a + h))))")
    has_c = "array_contains(_el, 'C')"
    keyed = (f"transform(filter({counts}, c -> c.n > 0), c -> named_struct("
             f"'k', CASE WHEN {has_c} AND c.el = 'C' THEN 0 WHEN {has_c} AND c.el = 'H' THEN 1 ELSE 2 END, "
             "'el', c.el, 'n', c.n))")
    return (f"array_join(transform(array_sort({keyed}), c -> "
            "concat(c.el, IF(c.n = 1, '', CAST(c.n AS STRING)))), '')")


def formulas(registry: DataFrame) -> DataFrame:
    """Molecular formula (Hill order, implicit hydrogens included) per registry row."""
    def compute(texts: DataFrame) -> DataFrame:
        parsed = with_graph(texts, "smiles_iso").withColumn("_el", F.expr("transform(_at, a -> a.el)"))
        return parsed.select("smiles_iso", F.when(F.col("valid"), F.expr(formula_sql())).alias("formula"))
    return per_text(registry, compute).select("sample_id", "smiles_iso", "formula")


def with_rings(df: DataFrame) -> DataFrame:
    """Add to a frame parsed with `tree`: which bonds lie on a cycle (_rb) and the ring system of every atom (_rs)."""
    return df.withColumn("_rb", F.col("_g.rb")).withColumn("_rs", F.col("_g.rs"))


def sizes(registry: DataFrame) -> DataFrame:
    """Size and shape counts per distinct valid structure text."""
    g = with_rings(distinct_valid(registry, hydrogens=False, tree=True))
    n_bonds = F.size("_bd")
    comps = F.size(F.array_distinct("_g.cm"))
    return g.select(
        "smiles_iso",
        F.expr("size(filter(_at, a -> a.el <> 'H'))").cast("int").alias("heavy_atoms"),
        n_bonds.cast("int").alias("bonds"),
        comps.cast("int").alias("components"),
        (n_bonds - F.size("_at") + comps).cast("int").alias("rings"),
        F.expr("size(array_distinct(filter(_rs, r -> r > 0)))").cast("int").alias("ring_systems"),
        F.expr("aggregate(_at, 0, (s, a) -> s + a.chg)").cast("int").alias("net_charge"),
        F.expr("size(filter(_at, a -> a.chi > 0))").cast("int").alias("stereo_centres"),
        F.length("smiles_iso").cast("int").alias("text_length"))


def element_census(registry: DataFrame) -> DataFrame:
    """Per element: distinct valid texts containing it and its total atom count."""
    per_text = (distinct_valid(registry, hydrogens=False).withColumn("_el", F.expr("transform(_at, a -> a.el)"))
                .select(F.explode(F.expr(_ELEMENT_COUNTS)).alias("c")))
    return (per_text.groupBy(F.col("c.el").alias("element"))
            .agg(F.count(F.lit(1)).alias("structures"), F.sum("c.n").cast("long").alias("atoms")))


_ATOM_TOKEN = r"(\[[^\[\]]*\]|Cl|Br|[BCNOPSFIbcnops])"


def counterion_census(registry: DataFrame) -> DataFrame:
    """Components other than the main one (most written atoms, first on ties).

    Components are the dot-separated parts of the text. Counted in-row per
    text first, so the shuffle carries one row per (text, component).
    """
    comps = "split(smiles_iso, '[.]', -1)"
    sizes_ = f"transform({comps}, c -> size(regexp_extract_all(c, '{_ATOM_TOKEN.replace(chr(92), chr(92) * 2)}', 0)))"
    main = f"-array_max(transform({sizes_}, (n, i) -> named_struct('n', n, 'neg', -i))).neg"
    others = f"filter({comps}, (c, i) -> i <> {main})"
    per_text = (distinct_valid(registry, hydrogens=False).select(F.expr(others).alias("o"))
                .select(F.explode(F.expr("transform(array_distinct(o), c -> named_struct('c', c, "
                                         "'n', size(filter(o, x -> x = c))))")).alias("x")))
    return (per_text.groupBy(F.col("x.c").alias("component"))
            .agg(F.count(F.lit(1)).alias("structures"), F.sum("x.n").cast("long").alias("occurrences")))
