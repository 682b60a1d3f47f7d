"""Scaffold enrichment against exact fractions."""

from fractions import Fraction
from math import comb

import pytest

from ringdex import jobs
from ringdex.operators.enrichment import scaffold_enrichment, tail_probability
from ringdex.sources.tables import read_table
from tests.conftest import tables


def exact(found, drawn, carriers, total):
    ways = sum(comb(carriers, i) * comb(total - carriers, drawn - i) for i in range(found, min(drawn, carriers) + 1))
    return float(Fraction(ways, comb(total, drawn)))


def test_tail_for_every_small_case():
    for total in range(1, 13):
        for drawn in range(1, total + 1):
            for carriers in range(1, total + 1):
                for found in range(max(1, drawn + carriers - total), min(drawn, carriers) + 1):
                    case = (found, drawn, carriers, total)
                    assert tail_probability(*case) == pytest.approx(exact(*case), rel=1e-9, abs=1e-12), case
    assert tail_probability(60, 500, 900, 40_000) == pytest.approx(exact(60, 500, 900, 40_000), rel=1e-8)


@pytest.mark.parametrize("sf", ["0.001", "odd"])
def test_against_plain_counting(spark, sf):
    lists = read_table(spark, tables(sf), "sample_id_lines").select("list_file", "value").collect()
    store = read_table(spark, tables(sf), "fragment_store").select("id", "fragment_h4").collect()
    ids, keys, want = {r.id for r in store}, {}, {}
    for r in store:
        if r.fragment_h4:
            keys.setdefault(r.fragment_h4, set()).add(r.id)
    for name in {r.list_file for r in lists}:
        members = {r.value for r in lists if r.list_file == name} & ids
        for key, carriers in keys.items():
            if n := len(members & carriers):
                want[name, key] = (n, len(members) * len(carriers) / len(ids), exact(n, len(members), len(carriers), len(ids)))
    got = {(r.list_file, r.fragment_h4): (r.members, r.expected, r.p_value) for r in jobs.scaffold_enrichment(spark, tables(sf)).collect()}
    assert got.keys() == want.keys() and want
    for pair, row in want.items():
        assert got[pair] == pytest.approx(row, rel=1e-7), pair


def test_empty_tables_give_no_rows(spark):
    lists, store = (read_table(spark, tables(), n).limit(0) for n in ("sample_id_lines", "fragment_store"))
    assert scaffold_enrichment(lists, store).count() == 0
