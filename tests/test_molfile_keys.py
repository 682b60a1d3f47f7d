"""Molfile and SMILES spellings of one structure get the same keys and fragments."""

from ringdex.plans import indexing


def molfile(atoms, bonds, charges=()):
    """A V2000 molfile with a blank first line (made up for the test)."""
    lines = ["", "  test", "", f"{len(atoms):3d}{len(bonds):3d}  0  0  0  0  0  0  0  0999 V2000"]
    for el in atoms:
        lines.append(f"{0.0:10.4f}{0.0:10.4f}{0.0:10.4f} {el:<3} 0  0  0  0  0  0  0  0  0  0  0  0")
    for a, b, t in bonds:
        lines.append(f"{a:3d}{b:3d}{t:3d}  0")
    if charges:
        lines.append("M  CHG" + f"{len(charges):3d}" + "".join(f"{a:4d}{c:4d}" for a, c in charges))
    lines.append("M  END")
    return "\r\n".join(lines)


def test_molfile_matches_smiles(spark):
    pairs = {
        "OCC": molfile(["O", "C", "C"], [(1, 2, 1), (2, 3, 1)]),
        "O1CC1": molfile(["O", "C", "C"], [(1, 2, 1), (2, 3, 1), (3, 1, 1)]),
        "c1ccncc1CC1CCCC1": molfile(["C", "C", "C", "N", "C", "C", "C", "C", "C", "C", "C", "C"],
                                    [(1, 2, 4), (2, 3, 4), (3, 4, 4), (4, 5, 4), (5, 6, 4), (6, 1, 4),
                                     (6, 7, 1), (7, 8, 1), (8, 9, 1), (9, 10, 1), (10, 11, 1), (11, 12, 1),
                                     (12, 8, 1)]),
        "CC(=O)[O-].[Na+]": molfile(["C", "C", "O", "O", "Na", "H"],
                                    [(1, 2, 1), (2, 3, 2), (2, 4, 1), (1, 6, 1)], charges=[(4, -1), (5, 1)]),
    }
    smiles = spark.createDataFrame([(s, s) for s in pairs], "STRUCTURE string, STRUC_ID string")
    mols = spark.createDataFrame([(m, s) for s, m in pairs.items()], "STRUCTURE string, STRUC_ID string")
    a = {r.STRUC_ID: r for r in indexing.annotate(smiles).collect()}
    b = {r.STRUC_ID: r for r in indexing.annotate(mols, kind="molfile").collect()}
    for s in pairs:
        assert b[s].status == a[s].status, s
        assert [b[s].H1, b[s].H2, b[s].H3, b[s].H4, b[s].H5] == [a[s].H1, a[s].H2, a[s].H3, a[s].H4, a[s].H5], s
        assert set((b[s].FRAGMENTS or {}).keys()) == set((a[s].FRAGMENTS or {}).keys()), s
    assert len(a["c1ccncc1CC1CCCC1"].FRAGMENTS) == 3
