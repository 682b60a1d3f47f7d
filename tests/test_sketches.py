"""Approximate and graph reports checked against exact brute force on the stored tables."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from ringdex import jobs
from ringdex.operators.sketches import similar_structures
from tests.conftest import tables

SETS = ["0.01", "odd"]


def store(sf):
    return pq.read_table(f"{tables(sf)}/fragment_store.parquet").to_pandas()


def present(v):
    return isinstance(v, str) and v != ""


@pytest.mark.parametrize("sf", SETS)
def test_heavy_hitters(spark, sf):
    s = store(sf)
    keys = [k for k in s.fragment_h4 if present(k)]
    n = len(keys)
    true = defaultdict(int)
    for k in keys:
        true[k] += 1
    got = {r.fragment_h4: r.est_rows for r in jobs.approx_fragment_heavy_hitters(spark, tables(sf)).collect()}
    for k, c in true.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - true[k]) <= 0.001 * n


@pytest.mark.parametrize("sf", SETS)
def test_similar_structures(spark, sf):
    s = store(sf)
    sets = defaultdict(set)
    for h4, k in zip(s.h4, s.fragment_h4):
        if present(h4) and present(k):
            sets[h4].add(k)
    sets = {h: v for h, v in sets.items() if len(v) >= 2}
    rows = jobs.approx_similar_structures(spark, tables(sf)).collect()
    per = defaultdict(int)
    for r in rows:
        a, b = sets[r.h4], sets[r.neighbour]
        true = len(a & b) / len(a | b)
        assert r.h4 != r.neighbour and true >= 0.5 and abs(true - r.jaccard) < 1e-12
        per[r.h4] += 1
    assert max(per.values(), default=0) <= 10
    # Structures with any partner at 0.5 or more, by brute force over key-sharing pairs.
    by_key = defaultdict(list)
    for h, ks in sets.items():
        for k in ks:
            by_key[k].append(h)
    has_partner = set()
    for h, ks in sets.items():
        cands = {o for k in ks for o in by_key[k] if o != h}
        if any(len(ks & sets[o]) / len(ks | sets[o]) >= 0.5 for o in cands):
            has_partner.add(h)
    if has_partner:
        assert len(has_partner & set(per)) >= 0.9 * len(has_partner)


@pytest.mark.parametrize("sf", SETS)
def test_scaffold_clusters(spark, sf):
    s = store(sf)
    ids = sorted(set(s.id))
    holders = defaultdict(set)
    for i, k in zip(s.id, s.fragment_h4):
        if present(k):
            holders[k].add(i)
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for k, hs in holders.items():
        if len(hs) <= 1000:
            hs = sorted(hs)
            for o in hs[1:]:
                a, b = find(hs[0]), find(o)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    comp = defaultdict(list)
    for i in ids:
        comp[find(i)].append(i)
    want = {i: (min(m), len(m)) for m in comp.values() for i in m}
    got = {r.id: (r.cluster, r.size) for r in jobs.scaffold_clusters(spark, tables(sf)).collect()}
    assert got == want


@pytest.mark.parametrize("sf", SETS)
def test_approx_distinct_within_two_percent(spark, sf):
    reg = pq.read_table(f"{tables(sf)}/sample_registry.parquet").to_pandas()
    row = jobs.approx_distinct_structures(spark, tables(sf)).collect()[0]
    true_s = reg.smiles_iso.dropna().nunique()
    true_i = reg.sample_id.nunique()
    assert abs(row.distinct_structures - true_s) <= 0.02 * true_s
    assert abs(row.distinct_samples - true_i) <= 0.02 * true_i
    assert row.rows == len(reg)


def test_partners_are_found_among_crowded_buckets(spark):
    # Made-up sets: all hold two common keys, and each has exactly one partner that shares two more.
    rows = [(f"{pair}-{side}", key) for pair in range(4000) for side in "ab"
            for key in ("common1", "common2", f"x{pair}", f"y{pair}", f"own{pair}{side}")]
    store = spark.createDataFrame(rows, "h4 string, fragment_h4 string")
    found = similar_structures(store).collect()
    assert all(r.h4.split("-")[0] == r.neighbour.split("-")[0] and r.jaccard == 4 / 6 for r in found)
    assert len(found) >= 0.9 * 8000
