"""Structures read as arrays, many at a time."""

import numpy as np
from pyspark.sql import functions as F

from ringdex.functions import graphs as G
from ringdex.functions.reader import graphs, read
from ringdex.operators import arrays, graph
from ringdex.operators.structures import layered_keys

TEXTS = ["CC(=O)[O-].[Na+]", "C[C@H]1CC[C@@H](C)CC1", "F/C=C/Cl", "C" * 300 + "O", "[13CH3][C@H](C)O", "C1CC1C(C)(C)(C)C", "[H]C([H])Br"]
MALFORMED = ["C[", "C(", "C()C", "C11", "=C", "C=", "C..C", "[Xx]", "CC)C", "C C", "", "C%1", "[C@@H+", "C1CC"]


def test_hashes_are_those_of_spark(spark):
    row = spark.range(1).select(F.expr("xxhash64(-5L, 7, 'Cl', 'N', -1)").alias("h")).first()
    h = G.hash_int(7, G.hash_long(-5))
    h = G.hash_int(-1, G.hash_symbol(np.array([G.CODES["N"]]), G.hash_symbol(np.array([G.CODES["Cl"]]), h)))
    assert int(h.view(np.int64)[0]) == row.h


def test_keys_do_not_depend_on_the_batch():
    together = layered_keys(graphs(*read(TEXTS)[1:]))[0]
    for i, text in enumerate(TEXTS):
        alone = layered_keys(graphs(*read([text])[1:]))[0]
        assert all(alone[k][0] == together[k][i] for k in together)


def test_refining_equals_plain_python():
    texts = ["C" + "(C)" * 7 + "(N)" * 5, "CC(C)(CO)C1CC1CC", "C" * 40, "C", "C1CC1C(C1CC1)(C1CC1)C1CC1"]
    g = graphs(*read(texts)[1:])
    want = []
    for s, n in zip(g.start.tolist(), g.n.tolist()):
        beside = [g.dst[g.first[i]:g.first[i] + g.degree[i]].tolist() for i in range(s, s + n)]
        labels, more = dict(enumerate(G.hash_int(g.atoms["el"])[s:s + n], s)), True
        while more and len(set(labels.values())) < n:
            new = {}
            for i, near in enumerate(beside, s):
                new[i] = G.hash_long(labels[i].view(np.int64))[0]
                for label in sorted(labels[j].view(np.int64) for j in near):
                    new[i] = G.hash_long(label, np.array([new[i]]))[0]
            more = len(set(new.values())) > len(set(labels.values()))
            labels = new if more else labels
        want += labels.values()
    assert g.refine(G.hash_int(g.atoms["el"])).tolist() == want


def test_a_round_hashes_each_place_among_the_neighbours_once(monkeypatch):
    g, calls, plain = graphs(*read(["C" * 300 + "O"])[1:]), [], G.hash_long
    monkeypatch.setattr(G, "hash_long", lambda *columns: calls.append(1) or plain(*columns))
    g.refine(G.hash_int(g.degree))
    assert len(calls) <= 3 * 152  # own label and up to two neighbours; half the chain's length in rounds


def test_graphs_survive_rows():
    g = graphs(*read(TEXTS)[1:])
    atoms, bonds = arrays.to_rows(g)
    back = arrays.from_rows(atoms.slice(2), bonds.slice(2))
    assert arrays.to_rows(back)[1].equals(bonds.slice(2))
    assert layered_keys(back)[0]["H4"] == layered_keys(g)[0]["H4"][2:]


def test_reader_and_validity_agree(spark):
    rows = spark.createDataFrame([(t, t) for t in TEXTS + MALFORMED], "sample_id string, smiles_iso string")
    status = {r.smiles_iso: r.status for r in graph.validity(rows).collect()}
    assert status == {t: "valid" for t in TEXTS} | {t: "invalid" for t in MALFORMED}
    assert read(list(status))[0].tolist() == [s == "valid" for s in status.values()]
