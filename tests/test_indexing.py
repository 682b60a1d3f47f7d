"""Golden structure cases for keys, standardization, fragments and outcomes."""

import pytest

from ringdex.plans import indexing

CASES = ["CCO", "OCC", "CCN", "c1ccccc1", "C1=CC=CC=C1", "C1CCCCC1", "C[C@H](N)O", "C[C@@H](N)O",
         "N[C@@H](C)O", "F/C=C/F", "F/C=C\\F", "CC(=O)O", "CC(=O)[O-].[Na+]", "C[N+](=O)[O-]",
         "C1CCC2CCCCC2C1", "C1CCC(C1)C1CCCC1", "c1ccccc1Cc1ccncc1", "c1ccncc1Cc1ccncc1",
         "C1CC1CC1CCC(CC1)Cc1ccncc1", "CC1CCCCC1=O", "C1CC1C(C)(C)(C)C", "C1CC1" * 11,
         "C1CC(", "C1CC", "?", "", None, "c1ccoc1C"]


@pytest.fixture(scope="module")
def rows(spark):
    df = spark.createDataFrame([(s, f"ID{i}") for i, s in enumerate(CASES)] + [("CCO", "DUP")],
                               "STRUCTURE string, STRUC_ID string")
    out = {r.STRUC_ID: r for r in indexing.annotate(df).collect()}
    return {("DUP" if k == "DUP" else CASES[int(k[2:])]): v for k, v in out.items()}


def keys(r):
    return [r.H1, r.H2, r.H3, r.H4, r.H5]


def nfrag(r):
    return len(r.FRAGMENTS or {})


def test_equal_and_split_layers(rows):
    assert keys(rows["CCO"]) == keys(rows["OCC"]) == keys(rows["DUP"])
    assert rows["CCO"].H1 == rows["CCN"].H1 and rows["CCO"].H2 != rows["CCN"].H2
    assert keys(rows["c1ccccc1"]) == keys(rows["C1=CC=CC=C1"])
    assert rows["c1ccccc1"].H2 == rows["C1CCCCC1"].H2 and rows["c1ccccc1"].H3 != rows["C1CCCCC1"].H3
    assert rows["C[C@H](N)O"].H3 == rows["C[C@@H](N)O"].H3 and rows["C[C@H](N)O"].H4 != rows["C[C@@H](N)O"].H4
    assert rows["C[C@H](N)O"].H4 == rows["N[C@@H](C)O"].H4
    assert rows["F/C=C/F"].H3 == rows["F/C=C\\F"].H3 and rows["F/C=C/F"].H4 != rows["F/C=C\\F"].H4
    assert keys(rows["CC(=O)O"])[:4] == keys(rows["CC(=O)[O-].[Na+]"])[:4]
    assert rows["CC(=O)O"].H5 != rows["CC(=O)[O-].[Na+]"].H5
    assert rows["C[N+](=O)[O-]"].H5 == rows["C[N+](=O)[O-]"].H4
    assert rows["C1CCC2CCCCC2C1"].H1 != rows["C1CCC(C1)C1CCCC1"].H1


def test_fragments_and_outcomes(rows):
    assert rows["CCO"].status == "no_fragments" and rows["c1ccccc1"].status == "no_fragments"
    expected = {"C1CCC2CCCCC2C1": 1, "C1CCC(C1)C1CCCC1": 2, "c1ccccc1Cc1ccncc1": 2, "c1ccncc1Cc1ccncc1": 2,
                "C1CC1CC1CCC(CC1)Cc1ccncc1": 6, "CC1CCCCC1=O": 1, "c1ccoc1C": 1}
    for text, n in expected.items():
        assert rows[text].status == "ok" and nfrag(rows[text]) == n, text
    assert rows["C1CC1C(C)(C)(C)C"].status == "unstandardized" and nfrag(rows["C1CC1C(C)(C)(C)C"]) == 1
    # 11 equal rings in a chain: one key per length of the stretch cut from it, inside or at an end alike.
    assert rows["C1CC1" * 11].status == "ok" and nfrag(rows["C1CC1" * 11]) == 11 and rows["C1CC1" * 11].H1
    for text in ["C1CC(", "C1CC", "?", ""]:
        assert rows[text].status == "invalid" and keys(rows[text]) == [None] * 5
    assert rows[None].status == "missing"


def test_fragment_table_shape(spark, rows):
    df = spark.createDataFrame([("c1ccncc1Cc1ccncc1", "A"), ("CCO", "B"), ("?", "C")],
                               "STRUCTURE string, STRUC_ID string")
    table = indexing.fragment_table(indexing.annotate(df)).collect()
    per = {}
    for r in table:
        per.setdefault(r.STRUC_ID, []).append(r)
    assert len(per["A"]) == 2 and all(r.FRAGMENT_H4 for r in per["A"])
    assert len(per["B"]) == 1 and per["B"][0].FRAGMENT_H4 is None and per["B"][0].H1
    assert len(per["C"]) == 1 and per["C"][0].H1 is None


def test_ring_closure_stereo(spark):
    # One stereo centre written with its ring digit in two places; the third is the mirror image.
    df = spark.createDataFrame([("C[C@@H]1CCCO1", "A"), ("C[C@H]1OCCC1", "B"), ("C[C@H]1CCCO1", "C")],
                               "STRUCTURE string, STRUC_ID string")
    r = {x.STRUC_ID: x for x in indexing.annotate(df).collect()}
    assert r["A"].H3 == r["B"].H3 == r["C"].H3
    assert r["A"].H4 == r["B"].H4
    assert r["A"].H4 != r["C"].H4


def test_keys_ignore_how_a_structure_is_written(spark):
    same = [("C[C@](N)([H])O", "C[C@@H](N)O"), ("[H][C@](C)(N)O", "[C@H](C)(N)O"), ("CO.CN", "CN.CO"),
            ("C[C@H](N)O.C[C@@H](N)O", "C[C@@H](N)O.C[C@H](N)O")]
    df = spark.createDataFrame([(t, t) for pair in same for t in pair], "STRUCTURE string, STRUC_ID string")
    found = {r.STRUC_ID: keys(r) for r in indexing.structure_keys(df).collect()}
    for a, b in same:
        assert found[a] == found[b], (a, b)
