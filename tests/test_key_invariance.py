"""Identity keys do not depend on how a structure is written, and tell stereo forms apart."""

import random

import pytest
from pyspark.sql import functions as F

from ringdex.operators import graph
from ringdex.plans import indexing
from ringdex.sources.tables import read_table
from tests.brute import parse
from tests.conftest import tables
from tests.rewrite import rewritten

# The forms in a row are different molecules; those in one string, parted by blanks, are one.
FORMS = [
    ["C/C=C/CC CC/C=C/C C(\\C)=C/CC", "C/C=C\\CC CC/C=C\\C", "CC=CCC"],
    ["[13CH3][C@H](C)O", "[13CH3][C@@H](C)O", "[13CH3]C(C)O"],
    ["C[C@H](C)O CC(C)O C[C@@H](C)O"],
    ["F/C=C/F.F/C=C\\F F/C=C\\F.F/C=C/F"],
    ["C[C@H]1CC[C@@H](C)CC1 C[C@@H]1CC[C@H](C)CC1", "C[C@H]1CC[C@H](C)CC1", "CC1CCC(C)CC1 C[C@H]1CCC(C)CC1"],
    ["N[C@@H](C)C(=O)O", "N[C@H](C)C(=O)O"],
    ["C/1=C/CCCCCC1 C1=C/CCCCCC\\1", "C/1=C\\CCCCCC1 C1=C/CCCCCC/1"],
    ["C1CC/C=C/CCC1"],
]


def keys(spark, texts):
    rows = spark.createDataFrame([(t, t) for t in texts], "STRUCTURE string, STRUC_ID string")
    return {r.STRUCTURE: tuple(r[h] for h in indexing.HASHES) for r in indexing.structure_keys(rows).collect()}


def test_keys_do_not_depend_on_writing_order(spark):
    rng = random.Random(3)
    registry = read_table(spark, tables("0.01"), "sample_registry").where("length(smiles_iso) < 90").select("smiles_iso").distinct()
    marked = [r[0] for r in registry.where(r"smiles_iso RLIKE '[@/\\\\]'").orderBy(F.xxhash64("smiles_iso")).limit(260).collect()
              if parse(r[0])]
    assert len(marked) >= 200
    same = {t: [rewritten(t, rng) for _ in range(2)] for t in marked}
    groups = [[s.split() for s in row] for row in FORMS]
    found = keys(spark, {t for k, v in same.items() for t in (k, *v)} | {t for row in groups for s in row for t in s})
    wrong = [(t, o) for t, others in same.items() for o in others if found[t] != found[o]]
    assert not wrong, (len(wrong), wrong[:5])
    for row in groups:
        kinds = [{found[t] for t in spellings} for spellings in row]
        assert all(len(k) == 1 for k in kinds), row
        assert len({k.pop()[3] for k in kinds}) == len(row), row


@pytest.mark.parametrize("text", ["C()", "C11", "C1C1", "C12CC12", "C(C", "C)C", "", " C", "C=", "=C", "C=(C)C", "C..C", ".C", "C%1", "[]", "[Xx]",
                                  "[CH3", "C1CC", "1CC1", "C(=)C", "C[se]C", "c1ccccc1", "C1CC1", "C%12CC%12", "CC.C", "[13CH4]", "[NH4+]", "C(C)(C)C"])
def test_validity_follows_the_written_rules(text):
    valid = {"c1ccccc1", "C1CC1", "C%12CC%12", "CC.C", "[13CH4]", "[NH4+]", "C(C)(C)C", "C[se]C"}
    assert (parse(text) is not None) == (text in valid)


def test_validity_job_equals_the_plain_parser(spark):
    rng = random.Random(9)
    parts = ["C", "c", "(", ")", "()", "1", "2", "%12", "=", "/", ".", "[CH2]", "[]", "[Zz]", "Cl", "N", "C1", "C1", " ", "B", "x"]
    texts = {"".join(rng.choices(parts, weights=[9] + [2] * 20, k=rng.randint(0, 7))) for _ in range(3000)}
    rows = spark.createDataFrame([("s", t) for t in texts], "sample_id string, smiles_iso string")
    for row in graph.validity(rows).collect():
        assert (row.status == "valid") == (parse(row.smiles_iso) is not None), row.smiles_iso
