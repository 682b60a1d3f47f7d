"""The annotator hook: set-up once per task, per-row errors isolated."""

from ringdex.plans.hooks import map_structures


def test_errors_become_id_only_rows(spark):
    # Made-up structures for the test; "BAD" makes the stub annotator raise.
    df = spark.createDataFrame([("CCO", "a"), ("BAD", "b"), (None, "c"), ("CCN", "d")],
                               "STRUCTURE string, STRUC_ID string").repartition(2)

    def factory():
        def annotate(text):
            if text == "BAD":
                raise RuntimeError("cannot parse")
            return {"H1": text.lower(), "H5": text, "FRAGMENTS": {"k": text}}
        return annotate

    rows = {r.STRUC_ID: r for r in map_structures(df, factory).collect()}
    assert rows["a"].status == "ok" and rows["a"].H1 == "cco" and rows["a"].FRAGMENTS == {"k": "CCO"}
    assert rows["b"].status == "invalid" and rows["b"].H1 is None
    assert rows["c"].status == "missing"
    assert len(rows) == 4
