"""The registry split key: a bag-preserving, stable, balanced ten-way split by sample."""

from collections import Counter

import pytest

from ringdex import jobs
from ringdex.sources.tables import read_table
from tests.conftest import tables


@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_slices(spark, sf):
    reg = read_table(spark, tables(sf), "sample_registry")
    rows = jobs.registry_range_scan(spark, tables(sf)).collect()
    assert Counter((r.sample_id, r.smiles_iso, r.registered) for r in rows) == \
        Counter((r.sample_id, r.smiles_iso, r.registered) for r in reg.collect())
    per_sample = {}
    for r in rows:
        assert 0 <= r.slice <= 9
        assert per_sample.setdefault(r.sample_id, r.slice) == r.slice
    if len(rows) >= 1000:
        assert max(Counter(r.slice for r in rows).values()) <= 0.15 * len(rows)
    again = {r.sample_id: r.slice for r in jobs.registry_range_scan(spark, tables(sf)).collect()}
    assert again == per_sample
