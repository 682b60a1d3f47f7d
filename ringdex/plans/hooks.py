"""Running a user-supplied structure annotator over a structure table.

For teams that bring their own chemistry toolkit: `factory()` is called once
per task (so expensive set-up such as loading a toolkit or a model happens
once per partition, on the executor), and the annotator it returns is called
per structure. An exception on one structure becomes an ID-only row with
status 'invalid' instead of failing the task. Rows travel to Python in Arrow
batches.

An annotator takes the structure text and returns a dict with any of
H1..H5 and FRAGMENTS (a dict of fragment key to text).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

ANNOTATED_SCHEMA = ("STRUC_ID string, H1 string, H2 string, H3 string, H4 string, H5 string, "
                    "FRAGMENTS map<string,string>, status string")

Annotator = Callable[[str], dict]


def map_structures(structures: DataFrame, factory: Callable[[], Annotator]) -> DataFrame:
    """Annotate every (STRUCTURE, STRUC_ID) row with `factory()`'s annotator."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        annotate = factory()
        for pdf in batches:
            out = []
            for sid, text in zip(pdf["STRUC_ID"], pdf["STRUCTURE"]):
                row = {"STRUC_ID": sid, "H1": None, "H2": None, "H3": None, "H4": None, "H5": None,
                       "FRAGMENTS": None, "status": "missing" if text is None else "invalid"}
                if text is not None:
                    try:
                        got = annotate(text)
                        row.update({k: got.get(k) for k in ("H1", "H2", "H3", "H4", "H5", "FRAGMENTS")})
                        row["status"] = "ok" if row["FRAGMENTS"] else "no_fragments"
                    except Exception:
                        pass
                out.append(row)
            yield pd.DataFrame(out, columns=["STRUC_ID", "H1", "H2", "H3", "H4", "H5", "FRAGMENTS", "status"])
    return structures.select("STRUCTURE", "STRUC_ID").mapInPandas(run, ANNOTATED_SCHEMA)


def text_key_annotator() -> Annotator:
    """A toolkit-free example annotator keyed on the text.

    H5 digests the text as given; H1..H4 digest its largest dot-separated part
    (the likely parent), so salt forms written with the same parent text share
    them. Text with blanks or control characters is rejected.
    """
    def digest(s: str) -> str:
        return hashlib.sha256(s.encode("utf-8")).hexdigest()[:16]

    def annotate(text: str) -> dict:
        if not text or any(c.isspace() or ord(c) < 32 for c in text):
            raise ValueError("not a structure text")
        parent = max(text.split("."), key=len)
        key = digest(parent)
        return {"H1": key, "H2": key, "H3": key, "H4": key, "H5": digest(text), "FRAGMENTS": None}
    return annotate
