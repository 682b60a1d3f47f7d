"""Tables maintained by streams equal one run over everything, however the input arrives."""

import datetime as dt
import re
from ringdex.streaming import dictionary
from ringdex.streaming import history as kept

T0 = dt.datetime(2015, 1, 1)
CHANGE = "change_id long, sample_id string, op string, smiles_iso string, changed_at timestamp, received_at timestamp"


def rows(df):
    return sorted(map(repr, df.collect()))


def test_dictionary_does_not_depend_on_arrival(spark, tmp_path):
    # Made-up keys: one with a text, one without, and new ones whose texts differ.
    store = spark.createDataFrame([("has", "C1CC1"), ("has", "C1CCC1"), ("none", None), ("", "x"), (None, "y")],
                                  "fragment_h4 string, fragment_smiles string")
    files = [[("has", "A"), ("new", "C"), ("none", "")], [("new", "B"), ("new", "B"), ("none", "N"), ("bare", "")],
             [("has", "C1CC1"), ("new", "C"), ("new ", "C"), ("none", "M")]]
    lines = ["\n".join(["STRUC_ID\tH1", *(f"S\t1\t2\t3\t4\t5\t{k}\t{t}" for k, t in f), "S\t1\t2\t3\t4\t5", "S", "a\tb", ""]) for f in files]
    want = [("bare", None, False, 0, 0), ("has", "C1CC1", True, 2, 1), ("new", "B", False, 4, 2), ("new ", "C", False, 1, 0),
            ("none", "M", True, 2, 1)]
    for order in ([0, 1, 2], [2, 1, 0]):
        run = tmp_path / "".join(map(str, order))
        table, landing, ck = str(run / "table"), run / "landing", str(run / "ck")
        landing.mkdir(parents=True)
        dictionary.create_dictionary(store, table)
        for i in order:  # each file is found by a stream that starts again
            (landing / f"{i}.tsv").write_text(lines[i])
            dictionary.extend_dictionary(dictionary.line_stream(spark, str(landing)), table, ck)
        got = sorted(map(tuple, dictionary.read_dictionary(spark, table).collect()))
        assert got == [w for w in want if w[0] != "bare"]  # a line with seven fields is no row

        batch = spark.createDataFrame([("S\t1\t2\t3\t4\t5\tnew\tA",)], "line string")
        for _ in range(2):  # a batch that runs again is not counted again
            dictionary.merge_lines(batch, table, "again")
        assert ("new", "A", False, 5, 4) in map(tuple, dictionary.read_dictionary(spark, table).collect())
