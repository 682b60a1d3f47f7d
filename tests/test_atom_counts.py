"""Counts per atom, and the bonds that lie on cycles."""

from pyspark.sql import functions as F

from ringdex.functions.smiles import count_ends
from ringdex.operators.graph import with_graph, with_rings


def test_count_ends(spark):
    rows = spark.createDataFrame([([3, 1, 3, 3], 4), ([], 2), ([], 0)], "ends array<int>, n int")
    assert [r.c for r in rows.select(F.expr(count_ends("ends", "n")).alias("c")).collect()] == [[1, 0, 3, 0], [0, 0], []]


def test_ring_bonds(spark):
    # Bonds on cycles, by their atoms: a ring with a tail, a ring closed inside a branch, a spiro
    # pair, fused rings, and a ring whose parts are written apart.
    expected = {
        "CC1CC1C": {(2, 3), (3, 4), (2, 4)},
        "C1C(CC1)C": {(1, 2), (2, 3), (3, 4), (1, 4)},
        "C1CC12CC2": {(1, 2), (2, 3), (1, 3), (3, 4), (4, 5), (3, 5)},
        "C1CC2C1CC2": {(1, 2), (2, 3), (3, 4), (1, 4), (4, 5), (5, 6), (3, 6)},
        "C12.C1C2": {(1, 2), (2, 3), (1, 3)},
        "CC.CC": set(),
    }
    texts = spark.createDataFrame([(t,) for t in expected], "t string")
    rings = with_rings(with_graph(texts, "t", hydrogens=False, tree=True))
    found = {r.t: {(b.a, b.b) for b, ring in zip(r._bd, r._rb) if ring} for r in rings.select("t", "_bd", "_rb").collect()}
    assert found == expected
