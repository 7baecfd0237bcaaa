"""The tree of shared conversation beginnings, with what a cache of common prefixes would save.

Every distinct conversation becomes a path of turn digests.  Sorted paths are dealt out in ranges; each shard writes its part of
the tree as balanced parentheses, one pair per node.  The excess of open over closed parentheses is kept with its least value in
ever larger blocks, which finds the close of every node and so its subtree.  Ranks of the pairs without content count leaves, and
running totals along the parentheses give members and savings.

Only the first and the last path of a shard can have nodes that other shards hold too.  These spines leave their shard
with what hangs on them, and are merged by their prefix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assistlog.llm.working import saved, small, small_batches

SHARD_TURNS = 500_000
ID_RANGE = 1 << 16
DIGEST = 16
NO_ENDS = hashlib.sha256(b"").hexdigest()
NONE = np.iinfo(np.int64).max
ROWS = 50_000
FIGURES = "conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
NODES = f"depth long, {FIGURES}, ends_sha256 string, parent_conv_id long, parent binary, chars long, spine array<binary>"


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """The matching close of each open parenthesis: the first later place with a smaller excess.

    ``least[k]`` holds the least excess of each block of 2^k places.  A search climbs to larger blocks until one reaches low enough, then
    descends to the place; all searches go together.
    """
    least = [excess]
    while len(least[-1]) > 1:
        below = np.append(least[-1], [len(excess)] * (len(least[-1]) % 2))
        least.append(np.minimum(below[::2], below[1::2]))
    target, at = excess[opens], opens + 1
    level, place = np.full(len(opens), -1), np.zeros(len(opens), np.int64)
    for k, block in enumerate(least):
        for _ in range(2):  # a block, then the right one of its pair
            left = np.flatnonzero((level < 0) & (at < len(block)))
            hit = left[block[at[left]] < target[left]]
            level[hit], place[hit] = k, at[hit]
            at = at | 1
        at = at // 2 + 1
    for k in range(len(least) - 1, 0, -1):
        down = np.flatnonzero(level == k)
        left = 2 * place[down]
        place[down], level[down] = left + (least[k - 1][left] >= target[down]), k - 1
    return place


class _Paths:
    """The sorted distinct conversations of a shard; pieces of one conversation's ids come one after the other."""

    def __init__(self, batches: Iterable[pa.RecordBatch]):
        self.paths, self.chars, self.count, self.first, self.ends = [], [], [], [], []
        digest = None
        for batch in batches:
            for path, chars, ids, n, first in zip(*(batch[c].to_pylist() for c in ("path", "chars", "ids", "n", "first"))):
                if self.paths and path == self.paths[-1]:
                    digest.update(b"," + ids.encode())
                    self.count[-1] += n
                    self.first[-1] = min(self.first[-1], first)
                    self.ends[-1] = digest.hexdigest()
                    continue
                digest = hashlib.sha256(ids.encode())
                for values, value in ((self.paths, path), (self.chars, chars), (self.count, n), (self.first, first), (self.ends, digest.hexdigest())):
                    values.append(value)

    def shared(self) -> tuple[np.ndarray, np.ndarray]:
        """The length of each path and how many turns it shares with the one before."""
        turns = np.frombuffer(b"".join(self.paths), np.uint64).reshape(-1, 2)
        depth = np.array([len(p) // DIGEST for p in self.paths])
        start = np.cumsum(depth) - depth
        common, rows, k = np.zeros(len(depth), np.int64), np.arange(1, len(depth)), 0
        while len(rows):
            rows = rows[(depth[rows] > k) & (depth[rows - 1] > k)]
            rows = rows[(turns[start[rows] + k] == turns[start[rows - 1] + k]).all(axis=1)]
            k += 1
            common[rows] = k
        return depth, common


def _prefixes(path: bytes) -> list[bytes]:
    """Identifies the node at each depth of a path."""
    digest, names = hashlib.sha256(), []
    for at in range(0, len(path) + 1, DIGEST):
        names.append(digest.digest()[:DIGEST])
        digest.update(path[at : at + DIGEST])
    return names


def _shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of a shard; those on its spines carry only what hangs on them."""
    held = _Paths(batches)
    if not held.paths:
        return
    path_depth, common = held.shared()
    before = np.concatenate([[0], path_depth[:-1]])
    runs = np.column_stack([before - common, path_depth - common]).ravel()
    parens = np.repeat(np.concatenate([[1], np.tile([0, 1], len(path_depth)), [0]]), np.concatenate([[1], runs, [path_depth[-1] + 1]]))
    excess = np.cumsum(2 * parens - 1)
    opens = np.flatnonzero(parens)
    size, order = len(opens), np.arange(len(opens))
    depth = excess[opens] - 1
    end = np.cumsum(parens)[find_close(excess, opens)]

    by_depth = np.sort(depth * size + order)
    parent = by_depth[np.searchsorted(by_depth, (depth - 1) * size + order) - 1] % size
    parent[0] = -1

    new = path_depth - common
    last = np.cumsum(new)  # the node at which each path ends
    own = np.zeros(size, np.int64)
    own[last] = held.count
    least = np.full(size, NONE)
    least[last] = held.first
    ends = np.full(size, NO_ENDS, object)
    ends[last] = held.ends
    flat = np.concatenate([[0], *(np.asarray(c, np.int64) for c in held.chars)])
    row = np.repeat(np.arange(len(new)), new)
    chars = np.zeros(size, np.int64)
    chars[1:] = flat[(np.cumsum(path_depth) - path_depth)[row] + depth[1:]]

    spine = np.zeros(size, bool)
    spine[: path_depth[0] + 1] = True
    names = dict(enumerate(_prefixes(held.paths[0])))
    node = last[-1]
    for name in reversed(_prefixes(held.paths[-1])):
        spine[node], names[node], node = True, name, parent[node]

    below = lambda values: (lambda run: run[end] - run[order])(np.concatenate([[0], np.cumsum(values)]))
    convs = below(own)
    leaves = below(parens[opens + 1] == 0)
    savings = below(np.where(spine, 0, (convs - 1) * chars))
    children = np.bincount(parent[1:], minlength=size)
    levels = np.split(by_depth % size, np.flatnonzero(np.diff(by_depth // size)) + 1)
    for nodes in reversed(levels[1:]):
        nodes = nodes[~spine[nodes]]
        np.minimum.at(least, parent[nodes], least[nodes])

    tops = np.flatnonzero(~spine & spine[parent])
    for values, start in ((convs, own), (leaves, 0), (savings, 0), (children, 0)):
        hanging = np.where(spine, start, 0)
        np.add.at(hanging, parent[tops], 1 if values is children else values[tops])
        values[spine] = hanging[spine]

    above = {n: names[parent[n]] for n in names if n}
    chains = {n: _chain(n, parent, names) for n in names}
    for at in range(0, size, ROWS):
        part = slice(at, at + ROWS)
        nodes, on_spine = order[part], spine[part]
        known = ~on_spine & ~spine[parent[part]]
        parents = [None if k else names.get(parent[n]) if n else None for n, k in zip(nodes.tolist(), known.tolist())]
        yield pa.record_batch(
            {
                "depth": depth[part],
                "conv_id": pa.array(least[part], mask=least[part] == NONE),
                "n_convs": convs[part],
                "n_children": children[part],
                "n_leaves": leaves[part],
                "saved_tokens": savings[part],
                "ends_sha256": pa.array(ends[part], pa.string()),
                "parent_conv_id": pa.array(least[parent[part]], mask=~known),
                "parent": pa.array(parents, pa.binary()),
                "chars": chars[part],
                "spine": pa.array([chains.get(n) for n in nodes.tolist()], pa.list_(pa.binary())),
            }
        )


def _merged(spines: DataFrame) -> DataFrame:
    """One row per spine node with the figures of its whole subtree.

    A node's figures go to all nodes above it: first members and children, then leaves and savings, which need those.
    """
    add = lambda *names: [F.sum(n).alias(n) for n in names]
    nodes = spines.withColumn("node", F.element_at("spine", -1)).groupBy("node").agg(
        *(F.max(c).alias(c) for c in ("depth", "chars", "parent", "spine")),
        F.min("conv_id").alias("conv_id"),
        F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))), F.lit(NO_ENDS)).alias("ends_sha256"),
        *add("n_convs", "n_children", "n_leaves", "saved_tokens"),
    )
    nodes = saved(nodes, "spines")
    up = nodes.select("depth", "conv_id", "n_convs", "n_children", F.posexplode("spine").alias("at", "node"))
    own = F.when(F.col("at") == F.col("depth"), F.col("n_children")).when(F.col("at") == F.col("depth") - 1, 1).otherwise(0)
    up = up.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum(own).alias("n_children"))
    nodes = saved(nodes.drop("conv_id", "n_convs", "n_children").join(up, "node"), "spine-members")
    up = nodes.select(
        F.explode("spine").alias("node"),
        (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
    )
    return nodes.drop("n_leaves", "saved_tokens").join(up.groupBy("node").agg(*add("n_leaves", "saved_tokens")), "node")


def _chain(node: int, parent: np.ndarray, names: dict[int, bytes]) -> list[bytes]:
    chain = []
    while node >= 0:
        chain.append(names[node])
        node = parent[node]
    return chain[::-1]


def prefix_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """One row per distinct beginning of a conversation: its ``depth`` in turns and the smallest id that has it, ``conv_id``.

    ``turns_col`` is an array of structs of ``role`` and ``text``; null roles and texts are empty, and null or empty arrays are
    conversations of no turns, which end at the root.  ``parent_conv_id`` names the beginning one turn shorter (null for the root), ``n_convs`` counts
    the conversations that begin like this, ``n_children`` and ``n_leaves`` the nodes right below and the childless ones in the
    subtree.  ``saved_tokens`` sums over the subtree the code points of each node's last text for every member but one.
    ``ends_sha256`` is the digest of the ids that end here, in numeric order and joined by commas.  Rows that repeat an id count as
    conversations of their own; rows without an id are left out.  An empty table has no nodes.
    """
    small_batches(conversations.sparkSession)
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    turn = lambda t: F.substring(F.sha2(F.concat(F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t)), 256), 1, 2 * DIGEST)
    turns = F.coalesce(F.col(turns_col), F.array().cast(conversations.schema[turns_col].dataType))
    paths = conversations.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"),
        F.unhex(F.array_join(F.transform(turns, turn), "")).alias("path"),
        F.transform(turns, lambda t: F.char_length(text(t)).cast("long")).alias("chars"),
    )
    # A range of ids holds few enough to be sorted and joined at once, however many conversations are alike.
    some = paths.groupBy("path", F.floor(F.col("id") / ID_RANGE).alias("range")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("id")), lambda i: i.cast("string")), ",").alias("ids"),
        F.count("*").alias("n"),
        F.min("id").alias("first"),
        F.any_value("chars").alias("chars"),
    )
    some = saved(some, "paths")
    shards = 1 + (some.agg(F.sum(F.size("chars"))).first()[0] or 0) // SHARD_TURNS
    dealt = some.repartitionByRange(shards, "path").sortWithinPartitions("path", "range")
    nodes = saved(dealt.mapInArrow(_shard, NODES), "nodes")

    spines = saved(_merged(nodes.where("spine is not null")), "merged-spines")
    columns = ["conv_id", "depth", "parent_conv_id", "parent", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    rows = nodes.where("spine is null").select(*columns).unionByName(spines.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns))
    above = small(spines.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above")))
    found = F.coalesce("parent_conv_id", "_above").alias("parent_conv_id")
    return rows.join(above, "parent", "left").select(*(found if c == "parent_conv_id" else c for c in columns if c != "parent"))
