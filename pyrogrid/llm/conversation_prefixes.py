"""Conversation prefix trie: which beginnings many conversations share, and what computing them once saves.

A conversation is a sequence of turns, each known by a hash of its role and text. Sequences are sorted
and cut into ranges, so that each task holds a shard of the trie: a ternary search tree over its own
turns, numbered in order. Sequences enter it from the median outwards, which keeps it balanced, and one
pass from the last node to the first adds up members, leaves and savings.

Neighbouring shards only share the nodes that the last sequence of one and the first of the next begin
with. These few are merged, and what both shards counted is taken off them and their ancestors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyrogrid.session import ensure_checkpoint_dir

_NODE = ("shard int, first_path boolean, last_path boolean, key long, parent_key long, depth long, conv_id long, parent_conv_id long, "
         "n_convs long, n_children long, n_leaves long, saved_tokens long, length long, ends_sha256 string")


class _Shard:
    """A ternary search tree: node i stands for one prefix, and its parent has a smaller number."""

    def __init__(self) -> None:
        self.turn, self.lower, self.higher, self.onward = [-1], [-1], [-1], [-1]
        self.parent, self.depth, self.length = [-1], [0], [0]
        self.members, self.first, self.ends = [0], [None], [None]

    def _add(self, parent: int, turn: int, length: int) -> int:
        for column, value in ((self.turn, turn), (self.lower, -1), (self.higher, -1), (self.onward, -1), (self.parent, parent),
                              (self.depth, self.depth[parent] + 1), (self.length, length), (self.members, 0), (self.first, None), (self.ends, None)):
            column.append(value)
        return len(self.turn) - 1

    def _child(self, parent: int, turn: int, length: int) -> int:
        """The node that one more turn leads to; a new one if there is none yet."""
        node = self.onward[parent]
        if node < 0:
            self.onward[parent] = node = self._add(parent, turn, length)
        while self.turn[node] != turn:
            side = self.lower if turn < self.turn[node] else self.higher
            if side[node] < 0:
                side[node] = self._add(parent, turn, length)
            node = side[node]
        return node

    def insert(self, turns: list[int], lengths: list[int], members: int, first: int, ends: str) -> None:
        """Add a sequence that so many conversations have, the least of which is ``first``."""
        node = 0
        for k in range(len(turns) + 1):
            if k:
                node = self._child(node, turns[k - 1], lengths[k - 1])
            self.members[node] += members
            if self.first[node] is None or first < self.first[node]:
                self.first[node] = first
        self.ends[node] = ends

    def path(self, turns: list[int]) -> list[int]:
        """The nodes of a sequence that is in the tree, from the root on."""
        nodes = [0]
        for turn in turns:
            nodes.append(self._child(nodes[-1], turn, 0))
        return nodes


def _key(parent: int, turn: int) -> int:
    """A 64-bit name for a prefix, the same in every shard."""
    digest = hashlib.blake2b(f"{parent},{turn}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[int], int, int, str]]:
    """Each distinct sequence of sorted rows with its lengths, number of conversations, the first of them and a digest of all."""
    turns, members = None, 0
    for batch in batches:
        for conv, found, sizes in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turns", "lengths")), strict=True):
            if members and found == turns:
                digest.update(f",{conv}".encode())
                members += 1
                continue
            if members:
                yield turns, lengths, members, first, digest.hexdigest()
            turns, lengths, members, first, digest = found, sizes, 1, conv, hashlib.sha256(str(conv).encode())
    if members:
        yield turns, lengths, members, first, digest.hexdigest()


def _build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of one range of sequences, which arrive sorted by turns and conversation."""
    found = list(_sequences(batches))
    if not found:
        return
    names, codes = np.unique(np.concatenate([np.array(turns, dtype=np.int64) for turns, *_ in found]), return_inverse=True)
    cuts = np.cumsum([len(turns) for turns, *_ in found])[:-1]
    coded = [c.tolist() for c in np.split(codes, cuts)]
    tree, ranges = _Shard(), [(0, len(found))]
    while ranges:
        start, end = ranges.pop()
        if start < end:
            median = (start + end) // 2
            tree.insert(coded[median], *found[median][1:])
            ranges += [(start, median), (median + 1, end)]

    size = len(tree.turn)
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node in range(size - 1, -1, -1):
        leaves[node] = leaves[node] or 1
        saved[node] += (tree.members[node] - 1) * tree.length[node]
        if node:
            parent = tree.parent[node]
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]

    # Only nodes at either edge can be in another shard too, and only these and their children need keys.
    edges = [tree.path(coded[0]), tree.path(coded[-1])]
    keys = {0: 0}
    for path in edges:
        for parent, node in zip(path, path[1:], strict=False):
            keys[node] = _key(keys[parent], int(names[tree.turn[node]]))
    first_path, last_path = map(set, edges)
    shard = TaskContext.get().partitionId()
    nodes = range(size)
    columns = [[shard] * size, [n in first_path for n in nodes], [n in last_path for n in nodes], [keys.get(n) for n in nodes],
               [keys.get(p) for p in tree.parent], tree.depth, tree.first, [tree.first[p] if p >= 0 else None for p in tree.parent],
               tree.members, children, leaves, saved, tree.length, tree.ends]
    types = [pa.int32(), pa.bool_(), pa.bool_(), *[pa.int64()] * 10, pa.string()]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [c.split()[0] for c in _NODE.split(", ")])


def _counted_twice(nodes: DataFrame) -> DataFrame:
    """What to add to nodes that neighbouring shards share, for all that both counted in their subtrees."""
    following = nodes.select("shard").distinct().withColumn("next", F.lead("shard").over(Window.orderBy("shard")))
    last = nodes.filter("last_path").join(following, "shard").select("key", "depth", "length", "next", (F.col("n_children") == 0).alias("leaf"))
    shared = last.join(nodes.filter("first_path").select("key", F.col("shard").alias("next")), ["key", "next"])
    whole = Window.partitionBy("next")
    deeper = whole.orderBy(F.desc("depth"))
    return shared.select(
        "key", F.when(F.col("depth") < F.max("depth").over(whole), -1).otherwise(0).alias("n_children"),
        F.when(F.max_by("leaf", "depth").over(whole), -1).otherwise(0).alias("n_leaves"), F.sum("length").over(deeper).alias("saved_tokens"))


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the trie of ``turns`` (conv_id, turn, role, text).

    A node is a sequence of turns that conversations begin with; its ``conv_id``, the least of these, and
    its ``depth`` name it. ``n_convs`` conversations begin so, ``n_children`` nodes follow and
    ``n_leaves`` end its subtree. ``saved_tokens`` counts the characters that needn't be read again if
    every prefix of the subtree is read once, and ``ends_sha256`` is a digest of those that end here.

    Turns are ordered by ``turn``, null first, and equal numbers by role and text. Null roles and texts
    are empty ones, and repeated rows are turns of their own. ``conversations`` (conv_id) may name
    conversations without turns, which belong to the root. Rows without a ``conv_id``, a whole number, are
    left out; other columns play no part. Without conversations there is no node. Long texts only count
    by hash and length. All conversations with the same turns pass through one task, one by one.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.xxhash64(role, text).alias("id"), F.char_length(text).alias("length"))
    listed = turns.filter("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("all"))
    if conversations is not None:
        named = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        listed = listed.join(named, "conv_id", "full")
    every = F.coalesce("all", F.array().cast(listed.schema["all"].dataType))
    sequences = listed.select("conv_id", every["id"].alias("turns"), every["length"].alias("lengths"))
    nodes = sequences.repartitionByRange("turns").sortWithinPartitions("turns", "conv_id").mapInArrow(_build_shard, _NODE).checkpoint()

    edge = nodes.filter("key is not null")
    sums = ["n_children", "n_leaves", "saved_tokens"]
    merged = edge.unionByName(_counted_twice(edge), allowMissingColumns=True).groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"), *[F.sum(c).alias(c) for c in sums], F.max("ends_sha256").alias("ends_sha256")).checkpoint()
    inner = nodes.filter("key is null").drop("shard", "first_path", "last_path", "key", "length")
    both = inner.unionByName(merged.drop("key"), allowMissingColumns=True)
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("merged"))
    return both.join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("merged", "parent_conv_id").alias("parent_conv_id"), "n_convs", *sums,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
