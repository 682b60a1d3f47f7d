"""Valences of the atoms in per-structure atom and bond arrays, as Spark SQL.

A graph is two columns: atoms `array<struct<el, ar, chg, iso, h, chi>>`
(element, aromatic, charge, isotope, hydrogen count, tetrahedral mark 0/1/2)
and bonds `array<struct<a, b, o, d, f, pa, pb>>` (a < b, order 1/2/3 or 4 for
aromatic, direction mark 0/1/2, the endpoint written first, and the bond's
place in the neighbour order of a and of b: where it was written in SMILES,
by atom number in a molfile; an implicit hydrogen takes place 0). `{A}`, `{B}`
below stand for their names.
"""

from __future__ import annotations

from ringdex.functions.smiles import DEFAULT_VALENCES, _sql_str, count_ends

ATOM_TYPE = "struct<el:string,ar:boolean,chg:int,iso:int,h:int,chi:int>"
BOND_TYPE = "struct<a:int,b:int,o:int,d:int,f:int,pa:int,pb:int>"


def _valences(el: str) -> str:
    cases = " ".join(f"WHEN {_sql_str(k)} THEN array({', '.join(map(str, v))})"
                     for k, v in DEFAULT_VALENCES.items())
    return f"CASE {el} {cases} ELSE cast(array() as array<int>) END"


def weight(b: str) -> str:
    """Valence contribution of a bond: single and aromatic 1, double 2, triple 3."""
    return f"IF({b}.o IN (2, 3), {b}.o, 1)"


def valence_sums(A: str, B: str) -> str:
    ends = f"flatten(transform({B}, x -> flatten(array_repeat(IF(x.a = x.b, array(x.a), array(x.a, x.b)), {weight('x')}))))"
    return count_ends(ends, f"size({A})")


def implicit_h(A: str, VS: str) -> str:
    """Hydrogens implied by default valences, for atoms read without a count.

    Aromatic atoms take the lowest valence minus bonds minus one; charged N, O,
    P, S shift their valence by the charge and B or C lose it.
    """
    vals = _valences("a.el")
    low = f"coalesce(({vals})[0], 0)"
    shift = "IF(a.el IN ('N', 'O', 'P', 'S'), a.chg, -abs(a.chg))"
    return (f"transform({A}, (a, i) -> CASE "
            f"WHEN a.chg <> 0 THEN IF(size({vals}) = 0, 0, greatest({low} + {shift} - {VS}[i], 0)) "
            f"WHEN a.ar THEN greatest({low} - {VS}[i] - 1, 0) "
            f"ELSE coalesce(array_min(filter({vals}, x -> x >= {VS}[i])) - {VS}[i], 0) END)")
