"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringdex.session import materialize


def _least_parent(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("least_parent"))


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node on an edge between two different nodes.

    The component is the smallest node value reachable. Alternating star
    contraction (Kiveris et al. 2014): every edge points from a larger node to
    a smaller one, and each round hangs children on the smallest node known to
    their parents until nothing changes. Rounds grow with the logarithm of the
    longest chain. Edges stay in tables throughout; only a count and a checksum
    reach the driver. Null ends and self-links are ignored.
    """
    links = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent")).distinct())
    links, before = materialize(links), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("child", "parent"))).first()
        if tuple(state) == before:
            return links.select(F.col("child").alias("node"), F.col("parent").alias("component")).unionByName(
                links.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct())
        before = tuple(state)
        up = _least_parent(links).withColumnRenamed("child", "parent")
        lifted = (links.join(up, "parent", "left")
                  .select("child", F.coalesce("least_parent", "parent").alias("parent")).distinct())
        joined = lifted.join(_least_parent(lifted), "child")
        links = materialize(joined.select("child", F.col("least_parent").alias("parent")).unionByName(
            joined.where(F.col("parent") != F.col("least_parent"))
            .select(F.col("parent").alias("child"), F.col("least_parent").alias("parent"))).distinct())
