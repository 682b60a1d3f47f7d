"""Choose few structures that together carry every ring scaffold of the load table.

Greedy choice takes the structure that carries most keys not covered yet, ties
going to the smallest id, and starts over. A structure that comes first among
all those it shares an uncovered key with will be taken with just the keys it
has now, whatever is taken elsewhere before it. So each round takes all such
structures at once, and the result is that of taking them one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringdex.operators.store import key_sets
from ringdex.session import materialize


def scaffold_cover(store: DataFrame) -> DataFrame:
    """(fragment_h4, id): every key with the chosen structure that covers it.

    A round groups the remaining (id, key) pairs twice; only the number of pairs
    left reaches the driver. Rounds follow the longest chain of structures in
    which each had to wait for a better one beside it.
    """
    left, found = materialize(key_sets(store, "id")), None
    while not left.isEmpty():
        gains = left.groupBy("id").agg(F.count(F.lit(1)).alias("gain"))
        best = materialize(left.join(gains, "id").groupBy("fragment_h4")
                           .agg(F.min(F.struct(-F.col("gain"), "id")).alias("b"))
                           .select("fragment_h4", "b.id", (-F.col("b.col1")).alias("gain")))
        # A structure that is the best for all the keys it would add meets no better one.
        chosen = best.groupBy("id", "gain").agg(F.count(F.lit(1)).alias("n")).where("n = gain").select("id")
        taken = materialize(best.join(chosen, "id").select("fragment_h4", "id"))
        found = taken if found is None else found.unionByName(taken)
        left = materialize(left.join(taken.select("fragment_h4"), "fragment_h4", "left_anti"))
    return left.select("fragment_h4", "id") if found is None else found
