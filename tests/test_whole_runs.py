"""Whole runs, streamed requests and scaffold covers, on rows made up for these tests."""

import datetime as dt
import random
from collections import defaultdict

from ringdex.operators.cover import scaffold_cover

# Invented IDs: blanks, quotes and carriage returns are kept; the last four cannot stand in a part file.
IDS = ["S1", " S 2 ", '"S3', "S4\r", "S\r5", "S6\\", "S1", "", "STRUC_ID", "S\t8", "S\n9"]
REGISTRY = [(s, t, None) for s, t in zip(IDS, ["c1ccncc1CC1CC1", "CCO", "C1CC1", "C(", "C1CCC1", "N", "CCO", "C1CC1CC1CCC1", "C", "C1CC1C1CCC1", "?"])]


def greedy(sets):
    left, chosen = set().union(*sets.values()), {}
    while left:
        best = min(sets, key=lambda i: (-len(sets[i] & left), i))
        chosen[best] = sets[best] & left
        left -= sets[best]
    return chosen


def test_cover_equals_greedy_choice(spark):
    rng, sets = random.Random(6), defaultdict(set)
    for i in range(300):
        sets[f"s{i}" if i else ""] |= {f"k{min(int(rng.expovariate(0.02)), 250)}" for _ in range(rng.randint(1, 9))}
    rows = [(i, k) for i, keys in sets.items() for k in [*keys, next(iter(keys)), "", None]]
    table = spark.createDataFrame(rows, "id string, fragment_h4 string")
    want = {(k, i) for i, keys in greedy(sets).items() for k in keys}
    found = [tuple(r) for r in scaffold_cover(table).collect()]
    assert len(found) == len(set(found)) and set(found) == want
    assert scaffold_cover(table.limit(0)).collect() == []
