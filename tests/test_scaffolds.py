"""Ring scaffolds of whole structures against plain Python, on structures made up for these tests."""

from collections import defaultdict
from itertools import combinations

import pytest

from ringdex.operators.substituents import substituents
from ringdex.plans import indexing
from tests.brute import bond_order, hydrogens, parse

TEXTS = ["C(C1CC1)(C1CC1)C(C1CC1)(C1CC1)C1CC1", "C1CC1CC1CCC(CC1)Cc1ccncc1", "O=C1CCCC1C(=O)C1CC1", "c1ccccc1Cc1ccncc1",
         "C1CC12CCC2C1CCC1", "[H]C1CC1C1CCC1.Cl", "C1CC1.C1CCC1CCC1CC1C", "C1CC1" * 7, "C1CC1C(C)(C)(C)C.C1CCC1", "c1ccccc1C=C", "CCO", "C1C"]


def components(atoms, links):
    left, found = set(atoms), []
    while left:
        todo, part = [left.pop()], set()
        while todo:
            part.add(a := todo.pop())
            for b in links[a] & left:
                left.discard(b)
                todo.append(b)
        found.append(part)
    return found


def scaffolds_by_hand(text):
    """{set of ring systems: atoms as written} of a structure's main component, lone benzene left out."""
    atoms, bonds = parse(text)
    heavy = {i + 1 for i, a in enumerate(atoms) if a["el"] != "H"}
    links = defaultdict(set)
    for a, b, _ in bonds:
        if {a, b} <= heavy:
            links[a].add(b)
            links[b].add(a)
    main = max(components(heavy, links), key=len)
    rings = defaultdict(set)
    for a in main:
        for b in links[a]:
            without = {k: v - ({b} if k == a else {a} if k == b else set()) for k, v in links.items()}
            if any({a, b} <= part for part in components(main, defaultdict(set, without))):
                rings[a].add(b)
    systems, found = components(rings, rings), {}
    for size in range(1, len(systems) + 1):
        for chosen in combinations(range(len(systems)), size):
            inside = set().union(*(systems[i] for i in chosen))
            kept = {a for a in main if a in inside or a not in rings}
            while gone := {a for a in kept if a not in inside and len(links[a] & kept) < 2}:
                kept -= gone
            if len(components(kept, defaultdict(set, {a: links[a] & kept for a in kept}))) > 1:
                continue
            double = {frozenset(b[:2]) for b in bonds if bond_order(atoms, b) == 2}
            kept |= {a for a in main - kept if len(links[a]) == 1 and any(frozenset((a, b)) in double for b in links[a] & kept)}
            if not (len(kept) == 6 and all(atoms[a - 1]["ar"] and atoms[a - 1]["el"] == "C" for a in kept)):
                found[frozenset(chosen)] = frozenset(kept)
    return found


@pytest.fixture(scope="module")
def fragments(spark):
    rows = spark.createDataFrame([(t, str(i)) for i, t in enumerate(TEXTS)], "STRUCTURE string, STRUC_ID string")
    return indexing.fragments_by_text(rows).cache()


def test_atoms_of_every_scaffold(spark, fragments):
    found = defaultdict(list)
    for r in fragments.collect():
        found[r.STRUCTURE].append(frozenset(r.parent_atoms))
    for text in TEXTS[:-1]:
        want = scaffolds_by_hand(text)
        assert sorted(map(sorted, found[text])) == sorted(map(sorted, want.values())), text
    atoms = defaultdict(set)
    for r in indexing.parent_atoms(fragments).collect():
        assert r.atom not in atoms[r.STRUCTURE, r.fragment_key]
        atoms[r.STRUCTURE, r.fragment_key].add(r.atom)
    assert {a for (t, _), part in atoms.items() if t == TEXTS[0] for a in part} == set(range(1, 18))


def test_sets_grown_as_rows_are_the_same(spark, fragments):
    rows = spark.createDataFrame([(TEXTS[0], "a"), (TEXTS[7], "b"), (TEXTS[1], "c")], "STRUCTURE string, STRUC_ID string")
    _, grown = indexing.annotate_texts(rows, in_row=4)
    key = ("_text", "fragment_key", "parent_atoms", "systems")
    want = fragments.withColumnRenamed("STRUCTURE", "_text").where(fragments.STRUCTURE.isin(TEXTS[0], TEXTS[7], TEXTS[1]))
    assert sorted(map(tuple, grown.select(*key).collect())) == sorted(map(tuple, want.select(*key).collect()))


def test_fragments_without_the_keys_of_their_structures(spark):
    rows = spark.createDataFrame([(t, str(i)) for i, t in enumerate(TEXTS)], "STRUCTURE string, STRUC_ID string")
    graphs = indexing.parsed_texts(rows).where("parsed")
    keyed, plain = (indexing.with_fragments(graphs, keyed=keyed) for keyed in (True, False))
    assert set(keyed.columns) - set(plain.columns) == {*indexing.HASHES, "std_ok"}
    assert sorted(plain.select("_text", "fragments").collect()) == sorted(keyed.select("_text", "fragments").collect())


def test_extensions_by_one_system(fragments):
    key = {(r.STRUCTURE, frozenset(r.parent_atoms)): r.fragment_key for r in fragments.collect()}
    want = defaultdict(set)
    for text in TEXTS[:-1]:
        sets = scaffolds_by_hand(text)
        for small, large in ((s, t) for s in sets for t in sets if s < t and len(t) == len(s) + 1):
            want[key[text, sets[small]], key[text, sets[large]], len(large)].add(text)
    found = {(r.smaller, r.larger, r.ring_systems): r.structures for r in indexing.scaffold_extensions(fragments).collect()}
    assert found == {k: len(v) for k, v in want.items()} and found


def groups_by_hand(text):
    """{(scaffold atom, group atom, heavy atoms, element counts)} over all components of the greatest size."""
    atoms, bonds = parse(text)
    links = defaultdict(set)
    for a, b, _ in bonds:
        links[a].add(b)
        links[b].add(a)
    heavy = {i + 1 for i, a in enumerate(atoms) if a["el"] != "H"}
    parts, counts, found = components(range(1, len(atoms) + 1), links), hydrogens(atoms, bonds), set()
    double = {frozenset(b[:2]) for b in bonds if bond_order(atoms, b) == 2}
    for part in (p for p in parts if len(p & heavy) == max(len(q & heavy) for q in parts)):
        def on_cycle(a, b):
            without = defaultdict(set, {k: links[k] - ({b} if k == a else {a} if k == b else set()) for k in part})
            return any({a, b} <= c for c in components(part, without))
        cyclic = {a for a in part for b in links[a] if on_cycle(a, b)}
        core = part & heavy if cyclic else set()
        while gone := {a for a in core if a not in cyclic and len(links[a] & core) < 2}:
            core -= gone
        core |= {a for a in (part & heavy) - core if len(links[a] & heavy) == 1 and any(frozenset((a, b)) in double for b in links[a] & core)}
        for group in components(part - core, defaultdict(set, {a: links[a] - core for a in part - core})):
            for a in group & heavy:
                for b in links[a] & core:
                    elements = [atoms[i - 1]["el"] for i in group] + ["H"] * sum(counts[i - 1] for i in group)
                    order = sorted(set(elements), key=lambda e: (("C" in elements) and {"C": -2, "H": -1}.get(e, 0), e))
                    formula = "".join(e + (str(n) if (n := elements.count(e)) > 1 else "") for e in order)
                    found.add((text, b, a, len(group & heavy), formula))
    return found


def test_groups_on_the_scaffold(spark):
    texts = [*TEXTS, "c1ccccc1", "Cc1ccccc1", "OC(=O)c1ccc(cc1)C([H])([2H])N.CC", "C1CC1C.C1CC1O", "ClC1CC1C(=O)C2CC2C(F)(F)F", "O=C=C1CC1", "BrC1CC1[N+](=O)[O-]", "C1CC"]
    rows = spark.createDataFrame([("s", t) for t in [*texts, texts[0]]] + [("s", None)], "sample_id string, smiles_iso string")
    found = [tuple(r) for r in substituents(rows).collect()]
    assert len(found) == len(set(found)) and set(found) == {row for t in texts if parse(t) for row in groups_by_hand(t)}
