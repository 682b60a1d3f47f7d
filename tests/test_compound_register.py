"""Compound numbers last, are shared by the forms of a compound, and do not depend on how changes arrive."""

import datetime as dt

from ringdex.streaming import compounds

T0 = dt.datetime(2015, 1, 1)
CHANGE = "change_id long, sample_id string, op string, smiles_iso string, changed_at timestamp, received_at timestamp"


def test_numbers_last_and_are_shared(spark, tmp_path):
    # Made-up samples: an acid and its salt, two mirror images, an invalid text and a missing one.
    registry = spark.createDataFrame(
        [("acid", "CC(=O)O"), ("left", "C[C@H](N)O"), ("bad", "C(("), ("none", None), ("twice", "CCC"), ("twice", "CCCC")],
        "sample_id string, smiles_iso string").selectExpr("*", "timestamp'2014-01-01' AS registered")
    folder = str(tmp_path / "register")
    compounds.create_register(registry, folder)

    def merge(*steps):
        rows = [(n, s, op, text, T0 + dt.timedelta(hours=n), T0) for n, s, op, text in steps]
        compounds.merge_samples(spark.createDataFrame(rows, CHANGE), folder)

    def present():
        return {r.sample_id: (r.compound_id, r.novel) for r in compounds.read_register(spark, folder, registry).collect()}

    before = present()
    assert before["bad"] == before["none"] == (None, None)
    assert {before[s][1] for s in ("acid", "left", "twice")} == {False}

    merge((1, "salt", "INSERT", "[Na+].CC(=O)[O-]"), (2, "right", "INSERT", "C[C@@H](N)O"), (3, "gone", "INSERT", "c1ccccc1"),
          (4, "other", "INSERT", "CCC"), (5, "more", "INSERT", "CCCC"), (6, "odd", "moved", "CCCCCCC"))
    after = present()
    assert {s: after[s] for s in before} == before
    assert after["salt"] == before["acid"]
    assert after["right"][1] and after["right"][0] != after["left"][0]
    assert after["other"][0] != after["more"][0]
    assert not after["other"][1] and not after["more"][1]  # both rows of the repeated sample count as known
    assert "odd" not in after

    gone = after["gone"]
    merge((7, "gone", "DELETE", None))
    merge((8, "new", "INSERT", "CCCCN"), (9, "back", "INSERT", "C1=CC=CC=C1"), (3, "gone", "INSERT", "c1ccccc1"))
    last = present()
    assert "gone" not in last
    assert last["back"] == gone == (gone[0], True)  # the number waited for its compound
    numbers = [last[s][0] for s in ("acid", "left", "right", "other", "more", "new", "back")]
    assert len(set(numbers)) == len(numbers)
