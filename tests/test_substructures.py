"""Substructure search against plain backtracking over every registry structure."""

import pytest

from ringdex import jobs
from ringdex.functions.reader import graphs, read
from ringdex.operators import substructures as sub
from ringdex.operators.substructures import substructures
from ringdex.sources.tables import read_table
from tests import brute
from tests.conftest import tables


def graph(text):
    """Atom types and {atom: {neighbour: kind}}, or None for invalid texts."""
    parsed = brute.parse(text)
    if parsed is None:
        return None
    atoms, bonds = parsed
    near = {i: {} for i in range(1, len(atoms) + 1)}
    for b in bonds:
        near[b[0]][b[1]] = near[b[1]][b[0]] = brute.bond_order(atoms, b)

    def reaches(a, b):
        seen, todo = {a}, [a]
        while todo:
            u = todo.pop()
            new = {v for v in near[u] if {u, v} != {a, b}} - seen
            seen |= new
            todo += new
        return b in seen

    rings, kinds = set(), {i: dict(n) for i, n in near.items()}
    in_ring = {(a, b): reaches(a, b) for a in near for b in near[a] if a < b and near[a][b] in (2, 4)}

    def walk(path):
        if len(path) == 6:
            if near[path[-1]].get(path[0]) == 1:
                rings.update(frozenset(p) for p in zip(path, path[1:] + path[:1], strict=True))
            return
        for v, kind in near[path[-1]].items():
            if v not in path and kind == (2 if len(path) % 2 else 1):
                walk([*path, v])
    if sum(in_ring.values()) > 2:
        for start in near:
            walk([start])
    for a in near:
        for b in near[a]:
            if frozenset((a, b)) in rings:
                kinds[a][b] = 4
            elif near[a][b] == 4 and not in_ring[min(a, b), max(a, b)]:
                kinds[a][b] = 1
    return [(t["el"], t["chg"]) for t in atoms], kinds


def count(query, target):
    (qa, qn), (ta, tn), found = query, target, set()

    def place(at):
        i = len(at) + 1
        if i > len(qa):
            found.add(frozenset(at))
            return
        for t in range(1, len(ta) + 1):
            if t not in at and ta[t - 1] == qa[i - 1] and all(tn[t].get(at[j - 1]) == k for j, k in qn[i].items() if j < i):
                place([*at, t])
    place([])
    return len(found)


def expected(texts, queries):
    graphs = {t: g for t in texts if t is not None and (g := graph(t)) is not None}
    return {(q, t): n for q in queries for t, g in graphs.items() if (n := count(graph(q), g))}


def test_registry_search(spark):
    texts = {r[0] for r in read_table(spark, tables(), "sample_registry").select("smiles_iso").distinct().collect()}
    got = {(r.query, r.smiles_iso): r.matches for r in jobs.substructure_search(spark, tables()).collect()}
    assert got == expected(texts, jobs.SEARCHED)


def test_spellings_and_odd_texts(spark):
    texts = ["C1=CC=CC=C1C(N)=O", "c1ccccc1C(=O)N", "C1=CC=CCC1C(=O)N", "c1ccccc1-c1ccccc1", "cc", "CC", "C1=CC2=CC=CC=C2C=C1", "OCCO.OCCO",
             "[O-]CCO", "", "C(", None, "OCCOCCO", "C1CCCCC1", "OCCO.OCCO", "C1=CC=C1"]
    queries = ["c1ccccc1", "C1=CC=CC=C1C(=O)N", "cc", "C=C", "OCCO", "O.O", "C"]
    got = substructures(spark.createDataFrame([(t,) for t in texts], "smiles_iso string"), queries)
    assert {(r.query, r.smiles_iso): r.matches for r in got.collect()} == expected(set(texts), queries)
    with pytest.raises(ValueError, match="not valid"):
        substructures(spark.createDataFrame([("C",)], "smiles_iso string"), ["C("])


def test_many_matches_are_followed_up_in_parts(monkeypatch):
    monkeypatch.setattr(sub, "STEP_ROWS", 50)
    query, star = "CC(C)(C)C", "C" + "(C)" * 12 + "C"
    g = graphs(*read([star, "CCO"])[1:])
    parts = list(sub.find_atoms(g, *sub.typed(g), *sub.read_query(query)[1:]))
    assert max(len(p) for p in parts) <= 50 and len({frozenset(row) for p in parts for row in p.tolist()}) == count(graph(query), graph(star))
