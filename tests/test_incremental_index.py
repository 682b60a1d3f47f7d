"""The streamed fragment index equals a batch indexing of the registry after all changes."""

from collections import Counter

from pyspark.sql import functions as F

from ringdex import jobs
from ringdex.plans import indexing
from tests.conftest import tables


def test_index_matches_final_registry(spark):
    d = tables("0.001")
    streamed = jobs.incremental_fragment_index(spark, d)
    final = jobs.registry_change_apply(spark, d).select(F.col("smiles_iso").alias("STRUCTURE"),
                                                         F.col("sample_id").alias("STRUC_ID"))
    batch = indexing.fragment_table(indexing.annotate(final))
    # Fragment texts are fixed per indexing run; the keys are the identity compared here.
    cols = ["STRUC_ID", "H1", "H2", "H3", "H4", "H5", "FRAGMENT_H4"]
    assert Counter(tuple(r) for r in streamed.select(cols).collect()) == \
        Counter(tuple(r) for r in batch.select(cols).collect())
