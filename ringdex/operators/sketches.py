"""Approximate and graph reports over the fragment load table.

heavy_hitters: Spark's mergeable top-k sketch, whose memory is bounded by the
number of keys it tracks.

similar_structures: MinHash signatures of each structure's fragment-key set,
banded locality-sensitive hashing, then exact Jaccard on the candidates.
Identical sets are matched directly. No bucket emits all of its pairs: each
member is compared with a bounded number of bucket leaders, chosen by a
per-bucket top-k that Spark computes map-side before the shuffle. Every band also
has deeper buckets over more hash values, so close sets still meet where a
shallow bucket holds far more members than leaders.

scaffold_clusters: connected components of ids linked by shared, not overly
common, fragment keys.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringdex.operators.components import connected_components
from ringdex.operators.store import key_sets, present


def heavy_hitters(store: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Fragment keys holding at least `share` of present fragment rows, with estimated counts.

    One pass with Spark's top-k sketch, whose error shrinks with the number of
    `tracked` keys (well under 0.1% of all rows for 10,000). Keys are reported
    when the estimate reaches 0.75 x share of the rows: every key at `share`
    qualifies and none under half of it.
    """
    least = 0.75 * share
    found = (store.where(present("fragment_h4"))
             .agg(F.expr(f"approx_top_k(fragment_h4, {math.ceil(1 / least)}, {tracked})").alias("top"),
                  F.count(F.lit(1)).alias("n")))
    return (found.select(F.explode("top").alias("t"), "n").where(F.col("t.count") >= least * F.col("n"))
            .select(F.col("t.item").alias("fragment_h4"), F.col("t.count").cast("double").alias("est_rows")))


def _top(df: DataFrame, group: list[str], order: list, k: int) -> DataFrame:
    """The first k rows per group; planned with a map-side per-group limit."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def similar_structures(store: DataFrame, k: int = 10, threshold: float = 0.5, bands: int = 20,
                       depths: tuple[int, ...] = (2, 3, 5), leaders: int = 12) -> DataFrame:
    """Up to k neighbours per structure (h4) with fragment-set Jaccard >= threshold, stated exactly."""
    sets = (key_sets(store, "h4").groupBy("h4").agg(F.array_sort(F.collect_list("fragment_h4")).alias("s"))
            .where(F.size("s") >= 2))
    # Identical sets: every member is paired with its set's first members.
    firsts = _top(sets, ["s"], [F.col("h4")], k + 1).select("s", F.col("h4").alias("neighbour"))
    same = (sets.join(firsts, "s").where(F.col("h4") != F.col("neighbour"))
            .select("h4", "neighbour", F.lit(1.0).alias("jaccard")))
    # Distinct sets: MinHash bands, bounded candidates per bucket, exact Jaccard.
    distinct_sets = sets.select("s").distinct().withColumn("sh", F.xxhash64("s"))
    step = min(depths)
    sig = F.expr(f"transform(sequence(1, {bands * step + max(depths)}), i -> array_min(transform(s, x -> xxhash64(x, i))))")
    buckets = F.array(*(F.xxhash64(F.lit(band), F.lit(depth), F.slice("sig", band * step + 1, depth))
                        for band in range(bands) for depth in depths))
    banded = distinct_sets.withColumn("sig", sig).select("s", "sh", F.explode(buckets).alias("bucket"))
    heads = _top(banded, ["bucket"], [F.col("sh")], leaders).select("bucket", F.col("s").alias("t"))
    directed = banded.join(heads, "bucket").where(F.col("s") != F.col("t")).select("s", "t")
    pairs = directed.unionByName(directed.select(F.col("t").alias("s"), F.col("s").alias("t"))).distinct()
    jac = (F.size(F.array_intersect("s", "t")) / F.size(F.array_union("s", "t")))
    close = pairs.withColumn("jaccard", jac).where(F.col("jaccard") >= threshold)
    # The best neighbours are chosen per set, before the structures that share a set are joined.
    best = _top(close, ["s"], [F.col("jaccard").desc(), F.col("t")], k)
    named = _top(best.join(firsts.select(F.col("s").alias("t"), "neighbour"), "t"), ["s"],
                 [F.col("jaccard").desc(), F.col("neighbour")], k)
    across = sets.join(named, "s").select("h4", "neighbour", "jaccard")
    both = same.unionByName(across).where(F.col("h4") != F.col("neighbour")).dropDuplicates(["h4", "neighbour"])
    return _top(both, ["h4"], [F.col("jaccard").desc(), F.col("neighbour")], k)


def scaffold_clusters(store: DataFrame, max_ids: int = 1000) -> DataFrame:
    """Connected components of ids linked through fragment keys carried by at most max_ids ids.

    Every id is linked to the smallest id of each eligible key, which connects
    the same ids as linking all pairs. Ids without eligible keys stand alone.
    Returns id, cluster (smallest id of the component) and size.
    """
    pairs = key_sets(store, "id")
    heads = (pairs.groupBy("fragment_h4").agg(F.min("id").alias("head"), F.count(F.lit(1)).alias("n"))
             .where(F.col("n") <= max_ids).select("fragment_h4", "head"))
    found = connected_components(pairs.join(heads, "fragment_h4"), "id", "head").withColumnRenamed("node", "id")
    labels = (store.select("id").distinct().join(found, "id", "left")
              .select("id", F.coalesce("component", "id").alias("cluster")))
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "cluster").select("id", "cluster", "size")
