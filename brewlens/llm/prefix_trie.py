"""The trie of all conversations: which beginnings they share, and what sharing saves.

A node is a sequence of turns (role, text) that some conversation starts with; the root is the
empty one. Each turn is reduced to two hashes and its length, and a node is told by 128 bits made
of the hashes of its turns at their places. Texts themselves aren't shuffled.

Counts are summed up towards the root in flat arrays. A minimal perfect hash gives the nodes of a
shard the slots 0, 1, ... and each slot keeps its node's digest, so that a digest from elsewhere is
told from the shard's own. Counts are scattered to the slots, an array holds the slot of each
node's parent, and the deepest nodes are added to their parents first.

A shard holds whole subtrees. Nodes that very many conversations share, as the root or a common
first turn, would make a subtree too large. They form the crown, which is cut off: it has a
bounded number of nodes, and is summed up last, from what the subtrees below it give.

Defined results: turns follow by number, NULL first; those with equal numbers by role and a hash
of the text. NULL roles and texts count as empty. Turns without a conv_id belong to no conversation.
Repeated rows are repeated turns. Without conversations there is no root. Extra columns don't
matter. The turns of one conversation are kept in one shard, at about 100 bytes each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workers import ship_package
from .near_duplicates import ODD, mix
from .staging import stored

# A node belongs to the crown if more than so many conversations share it, and more than this
# share of all turns; so the crown has at most 1 / CROWN_SHARE nodes.
CROWN_MEMBERS = 1000
CROWN_SHARE = 1e-5
TURNS_PER_SHARD = 200_000
IDS_TOGETHER = 10_000
NODE = "a long, b long, above_a long, above_b long, depth long, conv_id long, n_convs long, chars long, ends_sha256 string"
SUMMED = f"{NODE}, parent_conv_id long, n_children long, n_leaves long, saved_tokens long"
NOTHING = hashlib.sha256().hexdigest()


def gathered(first: DataFrame, second: DataFrame) -> DataFrame:
    """The rows of both, dealt by conversation. Left to itself, Spark 4.1 takes the partitions of two parts
    that were each dealt by conversation for those of the whole, also after merging them differently."""
    return first.union(second).repartition("conv_id")


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for every beginning of every conversation, the empty one included: its digest and that
    of the beginning without the last turn, depth, length of the last text, and whether the
    conversation ends there."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.lit(1).alias("said"), "turn", role.alias("role"), F.xxhash64(role, text).alias("hash"),
        F.xxhash64(F.lit(1), role, text).alias("check"), F.length(text).cast("long").alias("chars"))
    named = [ids.where("conv_id IS NOT NULL").select("conv_id").distinct() for ids in (turns, conversations)]
    empty = gathered(*named).distinct().selectExpr("conv_id", "0", "NULL", "NULL", "0L", "0L", "0L")
    order = Window.partitionBy("conv_id").orderBy("said", "turn", "role", "hash")
    placed = gathered(said, empty).withColumn("depth", (F.row_number().over(order) - 1).cast("long"))

    def at_place(turn: str) -> Column:
        return F.when(F.col("said") == 1, F.xxhash64("depth", turn)).otherwise(F.lit(0).cast("long"))

    placed = placed.select("*", at_place("hash").alias("x"), at_place("check").alias("y"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.select(
        "conv_id", "depth", "chars", "x", "y", F.bit_xor("x").over(so_far).alias("a"),
        F.bit_xor("y").over(so_far).alias("b"), F.lead("depth").over(order).isNull().alias("ends")).select(
        "conv_id", "depth", "chars", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("above_a"),
        F.col("b").bitwiseXOR(F.col("y")).alias("above_b"), "ends")


class SlotTable:
    """A minimal perfect hash of distinct digests: each has a slot below their number. Digests
    that share a place are hashed again on the next level."""

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self.a, self.b = np.zeros_like(a), np.zeros_like(b)
        self.levels: list[np.ndarray] = []
        left, used = np.arange(len(a)), 0
        while len(left):
            size = 2 * len(left)
            place = self.place(a[left], b[left], len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            slots = np.where(alone, used + np.cumsum(alone) - 1, -1)
            own = slots[place]
            found = own >= 0
            self.a[own[found]], self.b[own[found]] = a[left[found]], b[left[found]]
            self.levels.append(slots)
            left, used = left[~found], used + int(alone.sum())

    @staticmethod
    def place(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        hashed = mix(a.view(np.uint64) + mix((b.view(np.uint64) + np.uint64(level)) * ODD))
        return (hashed % np.uint64(size)).astype(np.int64)

    def slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those that aren't in the table."""
        found = np.full(len(a), -1)
        for level, slots in enumerate(self.levels):
            left = np.flatnonzero(found < 0)
            found[left] = slots[self.place(a[left], b[left], level, len(slots))]
        known = found >= 0
        known[known] = (self.a[found[known]] == a[known]) & (self.b[found[known]] == b[known])
        return np.where(known, found, -1)


def summed_up(nodes: pd.DataFrame) -> pd.DataFrame:
    """The nodes (distinct) with sums over their subtrees, as far as these are among them.
    ``n_children``, ``n_leaves`` and ``saved_tokens``, if given, are what other subtrees add."""
    a, b = nodes["a"].to_numpy(), nodes["b"].to_numpy()
    table = SlotTable(a, b)
    slot, n = table.slots(a, b), len(nodes)

    def scattered(values: np.ndarray) -> np.ndarray:
        flat = np.zeros(n, np.int64)
        flat[slot] = values
        return flat

    def given(name: str) -> np.ndarray:
        return scattered(nodes[name].to_numpy() if name in nodes else np.zeros(n, np.int64))

    parent = scattered(table.slots(nodes["above_a"].to_numpy(), nodes["above_b"].to_numpy()))
    depth, owner = scattered(nodes["depth"].to_numpy()), scattered(nodes["conv_id"].to_numpy())
    parent[depth == 0] = -1
    inside = parent >= 0
    children = given("n_children") + np.bincount(parent[inside], minlength=n)
    leaves = given("n_leaves") + (children == 0)
    saved = given("saved_tokens") + scattered((nodes["n_convs"] * nodes["chars"] - nodes["chars"]).to_numpy())
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[inside[level]]
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    above = pd.array(owner[parent], dtype="Int64") if n else pd.array([], dtype="Int64")
    above[~inside] = pd.NA
    return nodes.assign(parent_conv_id=above[slot], n_children=children[slot], n_leaves=leaves[slot],
                        saved_tokens=saved[slot])


def crown_ends(ends: DataFrame) -> DataFrame:
    """a, b and ends_sha256 of nodes at which any number of conversations (a, b, conv_id) end. Their
    ids are listed in many tasks; one then reads the lists in order."""
    def lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            part = np.arange(len(batch)) // IDS_TOGETHER
            yield (batch.assign(ids=batch["conv_id"].astype(str))
                        .groupby(["a", "b", part], sort=False)
                        .agg(first=("conv_id", "first"), ids=("ids", ",".join)).reset_index(["a", "b"]))

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, so_far = None, hashlib.sha256()
        for batch in batches:
            for a, b, ids in zip(batch["a"], batch["b"], batch["ids"], strict=True):
                if node == (a, b):
                    so_far.update(b",")
                else:
                    if node:
                        yield pd.DataFrame([(*node, so_far.hexdigest())], columns=["a", "b", "ends_sha256"])
                    node, so_far = (a, b), hashlib.sha256()
                so_far.update(ids.encode())
        if node:
            yield pd.DataFrame([(*node, so_far.hexdigest())], columns=["a", "b", "ends_sha256"])

    ordered = ends.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
    listed = ordered.mapInPandas(lists, "a long, b long, first long, ids string")
    return (listed.repartition("a", "b").sortWithinPartitions("a", "b", "first")
                  .mapInPandas(digests, "a long, b long, ends_sha256 string"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of ``turns`` (conv_id, turn, role, text), a row each.

    conv_id is the smallest member, the conversations that start with the node; parent_conv_id that
    of the node without its last turn. n_convs counts members, n_children next nodes, and n_leaves
    the nodes without children in the subtree. saved_tokens sums over the subtree what is saved by
    keeping a node's last text once, in characters. ends_sha256 digests the comma-joined ids of
    members without further turns. ``conversations`` (conv_id) may name some that have no turns.
    """
    ship_package(turns.sparkSession)
    rows = stored(prefixes(turns, conversations or turns), "prefixes")
    total = rows.count()
    node = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
            *(F.first(c).alias(c) for c in ("above_a", "above_b", "depth", "chars"))]
    crown = stored(rows.groupBy("a", "b").agg(*node).where(
        F.col("n_convs") > max(CROWN_MEMBERS, int(total * CROWN_SHARE))), "crown")
    digests = F.broadcast(crown.select("a", "b"))

    # The first node below the crown names the subtree, and so the shard.
    below = rows.join(digests, ["a", "b"], "left_anti")
    path = Window.partitionBy("conv_id").orderBy("depth")
    shards = total // TURNS_PER_SHARD + 1
    placed = below.withColumn("shard", F.pmod(F.xxhash64(F.first("a").over(path)), F.lit(shards)))
    ids = F.transform(F.array_sort(F.collect_list(F.when(F.col("ends"), F.col("conv_id")))), lambda i: i.cast("string"))
    nodes = placed.groupBy("shard", "a", "b").agg(*node, F.sha2(F.array_join(ids, ","), 256).alias("ends_sha256"))
    columns = [c.split()[0] for c in NODE.split(", ")]
    subtrees = stored(nodes.select("shard", *columns).groupBy("shard").applyInPandas(
        lambda shard: summed_up(shard.drop(columns="shard")), SUMMED), "subtrees")

    tops = subtrees.where("parent_conv_id IS NULL").groupBy("above_a", "above_b").agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved_tokens")).toDF("a", "b", "n_children", "n_leaves", "saved_tokens")
    ended = crown_ends(rows.where("ends").join(digests, ["a", "b"]).select("a", "b", "conv_id"))
    whole = (crown.join(tops, ["a", "b"], "left").join(ended, ["a", "b"], "left")
                  .fillna(0, ["n_children", "n_leaves", "saved_tokens"]).fillna(NOTHING, ["ends_sha256"]))
    top = whole.groupBy().applyInPandas(summed_up, SUMMED)
    parents = F.broadcast(crown.select(F.col("a").alias("above_a"), F.col("b").alias("above_b"),
                                       F.col("conv_id").alias("crown_conv_id")))
    every = subtrees.join(parents, ["above_a", "above_b"], "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "crown_conv_id"))
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return every.select(result).union(top.select(result))
