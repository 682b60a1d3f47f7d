"""Prefix trie of conversations: which openings are shared, and what sharing them saves.

A node stands for a sequence of first turns; its members are the conversations
that begin with it. Prefixes are compared by running exclusive-or sums of
position-keyed hashes, which can be taken in pieces: a conversation of any length
is spread over many tasks.

Totals over subtrees are gathered in bands of fixed height. A node adds its own
values to its ancestors within its band only. The nodes at the top of each band
then form a trie of a sixteenth of the height, which is summed the same way, and
their finished totals go to the ancestors within the band above. So no row is
copied more than sixteen times, and the rounds grow with the logarithm of the
longest conversation. Below a node with a single member nothing is shared, so
only shared nodes take part.

A node is named by its smallest member and its depth; the text of its last turn
is that conversation's turn at this place.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringdex.session import materialize

BAND = 16
PIECE = 1024      # turns, and ids in a list, that are handled as one group
HOT_SHARE = 1000  # at most so many nodes hold over a thousandth of all prefixes
KEY = ["depth", "x", "y"]


def number_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, one, two, chars): turns numbered from 1, with two hashes and the length of their text.

    Turns are ordered by `turn`, null first, then role and text. Null roles and
    texts count as empty; repeated rows are turns of their own.
    """
    order = ["conv_id", "turn", "role", "text"]
    plain = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
    rows = materialize(plain.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", F.xxhash64(F.lit(1), "role", "text").alias("one"), F.xxhash64(F.lit(2), "role", "text").alias("two"),
        F.char_length("text").cast("long").alias("chars"), F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("at")))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (rows.groupBy("conv_id", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
              .select("conv_id", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift")))
    return rows.join(pieces, ["conv_id", "part"]).select(
        "conv_id", (F.col("at") + F.col("shift")).alias("place"), "one", "two", "chars")


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, x, y, up_x, up_y, chars): the keys of every prefix and of the prefix before it."""
    block = F.expr(f"place div {PIECE}")
    rows = turns.select("conv_id", "place", "chars", block.alias("block"),
                        *(F.xxhash64("place", h).alias(n) for h, n in (("one", "own_x"), ("two", "own_y"))))
    running = Window.partitionBy("conv_id", "block").orderBy("place")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("conv_id", "block").agg(F.bit_xor("own_x").alias("x"), F.bit_xor("own_y").alias("y"))
              .select("conv_id", "block", F.bit_xor("x").over(earlier).alias("x0"), F.bit_xor("y").over(earlier).alias("y0"))
              .where("block > 0"))

    def total(own: str, start: str) -> Column:
        return F.col(own).bitwiseXOR(F.coalesce(F.col(start), F.lit(0)))
    return (rows.withColumns({"x": F.bit_xor("own_x").over(running), "y": F.bit_xor("own_y").over(running)})
            .join(before, ["conv_id", "block"], "left")
            .select("conv_id", F.col("place").alias("depth"), total("x", "x0").alias("x"), total("y", "y0").alias("y"), "own_x", "own_y", "chars")
            .select("conv_id", *KEY, F.expr("x ^ own_x").alias("up_x"), F.expr("y ^ own_y").alias("up_y"), "chars"))


def _names(prefixes: DataFrame, shared: DataFrame) -> DataFrame:
    """(conv_id, depth, name): the smallest member of the node, for each prefix that is shared."""
    least = F.lit(prefixes.count() / HOT_SHARE)
    nodes = shared.select(*KEY, F.col("conv_id").alias("name"), "n_convs")
    # Nodes with very many members are few, so they are sent to the prefixes; the others meet them by key.
    found = prefixes.select("conv_id", *KEY).join(
        F.broadcast(nodes.where(F.col("n_convs") > least).drop("n_convs")), KEY, "left")
    rest = found.where("name IS NULL").drop("name").join(nodes.where(F.col("n_convs") <= least).drop("n_convs"), KEY)
    return found.where("name IS NOT NULL").select("conv_id", "depth", "name").unionByName(rest.select("conv_id", "depth", "name"))


def _subtree_sums(own: DataFrame, names: DataFrame, deepest: int, step: int = 1) -> DataFrame:
    """Sums of n_leaves and saved_tokens over all subtrees; `own` has nodes at depths 1, 1 + step, ..."""
    band = BAND * step

    def give(rows: DataFrame, first: str, last: str) -> DataFrame:
        """Copy the rows' values to their ancestors at these depths."""
        copies = rows.select("conv_id", "n_leaves", "saved_tokens", F.expr(f"explode(sequence({first}, {last}, {step}L))").alias("depth"))
        return copies.join(names, ["conv_id", "depth"]).select(F.col("name").alias("conv_id"), "depth", "n_leaves", "saved_tokens")

    def add_up(rows: DataFrame) -> DataFrame:
        return rows.groupBy("conv_id", "depth").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    inside = add_up(give(own, f"depth - (depth - 1) % {band}", "depth"))
    if deepest <= band:
        return inside
    inside, top = materialize(inside), F.expr(f"(depth - 1) % {band} = 0")
    finished = materialize(_subtree_sums(inside.where(top), names, deepest, band))
    below = give(finished.where("depth > 1"), f"depth - {band - step}", f"depth - {step}")
    return finished.unionByName(add_up(inside.where(~top).unionByName(below)))


def _digests(ends: DataFrame) -> DataFrame:
    """(depth, x, y, ends_sha256): digest of the ascending, comma-joined ids of each node's whole conversations."""
    order = [*KEY, "conv_id"]
    lists = (ends.repartitionByRange(*order).sortWithinPartitions(*order)
             .select(*order, F.expr(f"monotonically_increasing_id() div {PIECE}").alias("piece"))
             .groupBy(*KEY, "piece").agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, sha256()
        for batch in batches:
            done = []
            for *key, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key == last:
                    state.update(b",")
                else:
                    if last is not None:
                        done.append((*last, state.hexdigest()))
                    last, state = key, sha256()
                state.update(ids.encode())
            yield batch_of(done)
        if last is not None:
            yield batch_of([(*last, state.hexdigest())])

    def batch_of(rows):
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        cols = zip(*rows, strict=True) if rows else [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(cols, kinds, strict=True)], [*KEY, "ends_sha256"])

    return (lists.repartition(*KEY).sortWithinPartitions(*KEY, "piece").select(*KEY, "ids")
            .mapInArrow(run, "depth long, x long, y long, ends_sha256 string"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node, from turns as `number_turns` gives them.

    conv_id (the smallest member) and depth name the node, parent_conv_id and
    depth - 1 its parent. n_convs counts members, n_children its children, n_leaves
    the childless nodes in its subtree, itself included. saved_tokens sums, over the
    subtree, what sharing saves: the characters of each node's last turn for every
    member but one. ends_sha256 is the digest of the ids of the conversations that
    end at the node, ascending and comma-joined.

    `conversations` lists all ids once and adds those without turns, which end at
    the root. Without any conversation there is no node.
    """
    prefixes = materialize(_prefixes(turns))
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*KEY)).alias("last"))
    if conversations is not None:
        last = conversations.select("conv_id").join(last, "conv_id", "left")
    ends = materialize(last.select("conv_id", *(F.coalesce(f"last.{k}", F.lit(0).cast("long")).alias(k) for k in KEY)))
    zero = F.lit(0).cast("long")
    root = (ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
            .select(*(zero.alias(k) for k in KEY), "conv_id", "n_convs", zero.alias("up_x"), zero.alias("up_y"), zero.alias("chars")))
    nodes = materialize(prefixes.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("up_x").alias("up_x"),
        F.first("up_y").alias("up_y"), F.first("chars").alias("chars")).unionByName(root))
    children = (nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_x").alias("x"), F.col("up_y").alias("y"))
                .agg(F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single")))
    shared = materialize(nodes.where("n_convs > 1").join(children, KEY, "left").select(
        *KEY, "conv_id", "n_convs", F.expr("IF(n_children IS NULL, 1L, single)").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")))
    names = materialize(_names(prefixes, shared.where("depth > 0")))
    deepest = shared.agg(F.max("depth")).first()[0] or 0
    below = _subtree_sums(shared.where("depth > 0"), names, deepest).unionByName(
        shared.agg(F.min("conv_id").alias("conv_id"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
        .where("conv_id IS NOT NULL").select("conv_id", zero.alias("depth"), "n_leaves", "saved_tokens"))
    parents = names.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("name").alias("parent"))
    start = nodes.where("depth = 0").select(F.lit(1).cast("long").alias("depth"), F.col("conv_id").alias("root"))
    return (nodes.join(children.select(*KEY, "n_children"), KEY, "left").join(_digests(ends), KEY, "left")
            .join(below, ["conv_id", "depth"], "left").join(parents, ["conv_id", "depth"], "left").join(F.broadcast(start), "depth", "left")
            .select("conv_id", "depth",
                    F.when(F.col("depth") > 0, F.coalesce("root", "parent", "conv_id")).alias("parent_conv_id"), "n_convs",
                    F.coalesce("n_children", zero).alias("n_children"), F.coalesce("n_leaves", F.lit(1).cast("long")).alias("n_leaves"),
                    F.coalesce("saved_tokens", zero).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
