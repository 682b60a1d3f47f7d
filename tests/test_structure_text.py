"""SMILES and molfile jobs agree with plain-Python statements of the same rules."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from ringdex import jobs
from tests import brute
from tests.conftest import tables

SETS = ["0.01", "odd"]


def registry_texts(sf):
    t = pq.read_table(f"{tables(sf)}/sample_registry.parquet").to_pandas()
    return t


@pytest.mark.parametrize("sf", SETS)
def test_validity(spark, sf):
    got = Counter((r.sample_id, r.smiles_iso, r.status) for r in jobs.structure_validity(spark, tables(sf)).collect())
    t = registry_texts(sf)
    want = Counter()
    for sid, s in zip(t.sample_id, t.smiles_iso):
        s = None if s is None or s != s else s
        status = "missing" if s is None else ("valid" if brute.parse(s) else "invalid")
        want[(sid, s, status)] += 1
    assert got == want


@pytest.mark.parametrize("sf", SETS)
def test_formula(spark, sf):
    got = Counter((r.sample_id, r.formula) for r in jobs.molecular_formula(spark, tables(sf)).collect())
    t = registry_texts(sf)
    want = Counter((sid, brute.formula(s if isinstance(s, str) else None)) for sid, s in zip(t.sample_id, t.smiles_iso))
    assert got == want


def valid_texts(sf):
    t = registry_texts(sf)
    return sorted({s for s in t.smiles_iso if isinstance(s, str) and brute.parse(s)})


@pytest.mark.parametrize("sf", SETS)
def test_atoms_and_bonds(spark, sf):
    atoms = {(r.smiles_iso, r.atom): (r.element, r.aromatic, r.charge, r.isotope, r.hydrogens, r.stereo)
             for r in jobs.smiles_atoms(spark, tables(sf)).collect()}
    bonds = Counter((r.smiles_iso, r.a, r.b, r.bond_order, r.direction)
                    for r in jobs.smiles_bonds(spark, tables(sf)).collect())
    want_atoms, want_bonds = {}, Counter()
    for s in valid_texts(sf):
        a, b = brute.parse(s)
        h = brute.hydrogens(a, b)
        for i, x in enumerate(a):
            want_atoms[(s, i + 1)] = (x["el"], x["ar"], x["chg"], x["iso"], h[i], x["chi"])
        for bd in b:
            d = {"/": 1, "\\": 2}.get(bd[2], 0)
            want_bonds[(s, min(bd[0], bd[1]), max(bd[0], bd[1]), brute.bond_order(a, bd), d)] += 1
    assert atoms == want_atoms
    assert bonds == want_bonds


@pytest.mark.parametrize("sf", SETS)
def test_sizes(spark, sf):
    got = {r.smiles_iso: r.asDict() for r in jobs.structure_size(spark, tables(sf)).collect()}
    texts = valid_texts(sf)
    assert set(got) == set(texts)
    for s in texts:
        row = dict(got[s]); row.pop("smiles_iso")
        assert row == brute.size_row(s), s


@pytest.mark.parametrize("sf", SETS)
def test_census(spark, sf):
    texts = valid_texts(sf)
    el_s, el_n, ion_s, ion_n = Counter(), Counter(), Counter(), Counter()
    for s in texts:
        atoms, _ = brute.parse(s)
        c = Counter(a["el"] for a in atoms)
        for e, n in c.items():
            el_s[e] += 1; el_n[e] += n
        comps = s.split(".")
        sizes = [sum(1 for k, _ in brute.tokenize(p) if k == "A") for p in comps]
        main = sizes.index(max(sizes))
        others = Counter(p for i, p in enumerate(comps) if i != main)
        for p, n in others.items():
            ion_s[p] += 1; ion_n[p] += n
    got = {r.element: (r.structures, r.atoms) for r in jobs.element_census(spark, tables(sf)).collect()}
    assert got == {e: (el_s[e], el_n[e]) for e in el_s}
    got = {r.component: (r.structures, r.occurrences) for r in jobs.counterion_census(spark, tables(sf)).collect()}
    assert got == {p: (ion_s[p], ion_n[p]) for p in ion_s}


@pytest.mark.parametrize("sf", SETS)
def test_molfile_validity(spark, sf):
    t = pq.read_table(f"{tables(sf)}/compound_structures.parquet").to_pandas()
    want = {k: brute.molfile_status(v if isinstance(v, str) else None) for k, v in zip(t.molregno, t.molfile)}
    got = {r.molregno: (r.status, r.atoms, r.bonds) for r in jobs.molfile_validity(spark, tables(sf)).collect()}
    assert got == want
    n_atoms = sum(v[1] for v in want.values() if v[0] == "ok")
    n_bonds = sum(v[2] for v in want.values() if v[0] == "ok")
    assert jobs.molfile_atoms(spark, tables(sf)).count() == n_atoms
    assert jobs.molfile_bonds(spark, tables(sf)).count() == n_bonds
