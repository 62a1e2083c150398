"""Prefix trie of conversations: which openings they share, and what computing each once would save.

Every turn becomes a digest of its role and text, every conversation the sequence of
its digests.  Sequences are sorted into range shards; each shard numbers its turns by a
dictionary and inserts its sequences into a ternary search tree, medians first, which
keeps the tree balanced.  One traversal adds up members, leaves and savings.  Only the
nodes on a shard's first and last sequence can occur in other shards too; their sums
are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.llm.common import join_groups, map_batches, stored, text_of

#: Turns, and conversations without any, in one shard.
TURNS_PER_SHARD = 200_000

#: Nodes handed to Spark together.
NODES_PER_BATCH = 20_000

#: Bytes of a turn's digest.
DIGEST = 16

NODE_FIELDS = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, "
    "ends_sha256 string, node binary, parent binary, shard int, ends string"
)


def conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and its turns in order, each as a digest and the UTF-8 bytes of its text.

    Turns are ordered by turn number, NULL first, and equal numbers by digest.  A NULL role or text
    counts as empty; rows without a conv_id belong to no conversation and are left out.
    """
    role, text = text_of("role"), text_of()
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"), digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    listed = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["digest"].alias("digest"), t["bytes"].alias("bytes")))
    return turns.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(listed.alias("turns"))


@dataclass
class TernaryTree:
    """Ternary search tree over numbered turns; node 0 is the root of the trie.

    Every other node is a turn with smaller and larger siblings on its left and right
    and the turns that follow it below.
    """

    turn: list[int] = field(default_factory=lambda: [-1])
    left: list[int] = field(default_factory=lambda: [0])
    right: list[int] = field(default_factory=lambda: [0])
    below: list[int] = field(default_factory=lambda: [0])

    def insert(self, sequence: list[int]) -> list[int]:
        """Nodes that the sequence passes, the root first, made where they are missing."""
        at, path = 0, [0]
        for turn in sequence:
            links, owner = self.below, at
            while (node := links[owner]) and self.turn[node] != turn:
                links, owner = (self.left if turn < self.turn[node] else self.right), node
            if not node:
                node = links[owner] = len(self.turn)
                self.turn.append(turn)
                for empty in (self.left, self.right, self.below):
                    empty.append(0)
            path.append(node)
            at = node
        return path

    def preorder(self) -> Iterator[tuple[int, int]]:
        """Every node after its parent, with that parent."""
        waiting = [(0, -1)]
        while waiting:
            node, parent = waiting.pop()
            yield node, parent
            if node:
                waiting.extend((sibling, parent) for sibling in (self.right[node], self.left[node]) if sibling)
            if self.below[node]:
                waiting.append((self.below[node], node))


def medians_first(count: int) -> Iterator[int]:
    """0 to ``count`` - 1, the middle of every range before its halves."""
    waiting = [(0, count)]
    while waiting:
        low, high = waiting.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            waiting += [(middle + 1, high), (low, middle)]


def shard_nodes(shard: int, ids: list[int], paths: list[bytes], sizes: list[list[int]], before: int, after: int) -> Iterator[tuple]:
    """Trie nodes of one shard, whose conversations are sorted by path and id, as rows of NODE_FIELDS.

    ``before`` and ``after`` say how many turns the first path shares with the shard before, and the
    last with the one after; -1 without such a shard.  What a shared node adds to
    its ancestors is counted where it occurs first, as a leaf where it occurs last, so
    that the sums of several shards add up.
    """
    turns = lambda path: [path[i : i + DIGEST] for i in range(0, len(path), DIGEST)]
    code = {digest: n for n, digest in enumerate(sorted({digest for path in set(paths) for digest in turns(path)}))}
    starts = [i for i in range(len(paths)) if not i or paths[i] != paths[i - 1]]
    stops = [*starts[1:], len(paths)]
    tree = TernaryTree()
    ends: dict[int, tuple[int, int]] = {}
    size, members, least = [0], [0], [ids[0]]
    first: list[int] = []
    last: list[int] = []
    for n in medians_first(len(starts)):
        start, stop = starts[n], stops[n]
        path = tree.insert([code[digest] for digest in turns(paths[start])])
        fresh = len(tree.turn) - len(size)
        size += sizes[start][len(path) - 1 - fresh :]
        members += [0] * fresh
        least += [ids[start]] * fresh
        for node in path:
            members[node] += stop - start
            least[node] = min(least[node], ids[start])
        ends[path[-1]] = (start, stop)
        first = path if not n else first
        last = path if n == len(starts) - 1 else last
    met = set(first[: before + 1])
    going_on = set(last[: after + 1])
    order = list(tree.preorder())
    parents = dict(order)
    children, leaves, saved, depth = ([0] * len(members) for _ in range(4))
    for node, parent in order[1:]:
        depth[node] = depth[parent] + 1
    for node, parent in reversed(order):
        if not tree.below[node] and node not in going_on:
            leaves[node] += 1
        saved[node] += (members[node] - (node not in met)) * size[node]
        if node:
            children[parent] += node not in met
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
    names: dict[int, bytes] = {}
    for path, shared, whole in ((first, before, paths[0]), (last, after, paths[-1])):
        name = hashlib.sha256()
        for at in range(shared + 1):
            name.update(whole[(at - 1) * DIGEST : at * DIGEST] if at else b"")
            names[path[at]] = name.digest()
    for node, parent in order:
        start, stop = ends.get(node, (0, 0))
        listed = ",".join(map(str, ids[start:stop]))
        shared = node in names
        digest = None if shared else hashlib.sha256(listed.encode()).hexdigest()
        above = names.get(parent)
        least_above = None if parent < 0 or above else least[parent]
        yield least[node], depth[node], least_above, members[node], children[node], leaves[node], saved[node], digest, names.get(node), above, shard, listed if shared else None


def _shared_turns(one: Column, other: Column) -> Column:
    """Turns that two paths have in common at their beginning; NULL if one is missing."""
    digest = lambda path, n: F.substring(path, n * DIGEST + 1, F.lit(DIGEST))
    most = F.least(F.octet_length(one), F.octet_length(other)) / DIGEST
    count = lambda shared, n: F.when((shared == n) & (digest(one, n) == digest(other, n)), n + 1).otherwise(shared)
    shared = F.when(most == 0, 0).otherwise(F.aggregate(F.sequence(F.lit(0), most.cast("int") - 1), F.lit(0), count))
    return F.when(one.isNotNull() & other.isNotNull(), shared)


def nodes_by_shard(rows: DataFrame) -> DataFrame:
    """Trie nodes of every shard of ``rows`` (conv_id, path, sizes, shard), with the names of those that other shards hold too."""
    by_shard = Window.orderBy("shard")
    ends = rows.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    before, after = _shared_turns(F.lag("high").over(by_shard), F.col("low")), _shared_turns(F.lead("low").over(by_shard), F.col("high"))
    shared = ends.select("shard", F.coalesce(before, F.lit(-1)).alias("before"), F.coalesce(after, F.lit(-1)).alias("after"))
    names = [f.split()[0] for f in NODE_FIELDS.split(", ")]
    kinds = dict(conv_id=pa.int64(), shard=pa.int32(), node=pa.binary(), parent=pa.binary(), ends_sha256=pa.string(), ends=pa.string())

    def batch(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kinds.get(name, pa.int64())) for name, column in zip(names, zip(*found, strict=True), strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for rows in batches for record in zip(*(column.to_pylist() for column in rows.columns), strict=True))
        for (shard, before, after), group in groupby(records, key=lambda record: record[:3]):
            _, _, _, paths, ids, sizes = zip(*group, strict=True)
            nodes = shard_nodes(shard, ids, paths, sizes, before, after)
            while found := list(islice(nodes, NODES_PER_BATCH)):
                yield batch(found)

    placed = rows.join(shared, "shard").repartition("shard").sortWithinPartitions("shard", "path", "conv_id")
    return map_batches(placed.select("shard", "before", "after", "path", "conv_id", "sizes"), run, NODE_FIELDS)


def _joined_ends(nodes: DataFrame) -> DataFrame:
    """ends_sha256 of nodes whose ids several shards list, read one shard's list after the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for rows in batches for record in zip(*(column.to_pylist() for column in rows.columns), strict=True))
        for node, group in groupby(records, key=lambda record: record[0]):
            digest = hashlib.sha256()
            for n, (_, _, listed) in enumerate(group):
                digest.update(f",{listed}".encode() if n else listed.encode())
            yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [digest.hexdigest()]})

    listed = nodes.filter("ends <> ''").select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard")
    return map_batches(listed, run, "node binary, ends_sha256 string")


def merged_nodes(nodes: DataFrame) -> DataFrame:
    """Nodes of all shards, those with a name merged, each with the smallest member of its parent."""
    nodes = stored(nodes, "trie-nodes")
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    merged = nodes.filter("node IS NOT NULL").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"), *(F.sum(name).alias(name) for name in sums)
    )
    nobody = F.sha2(F.lit("").cast("binary"), 256)
    tops = stored(merged.join(_joined_ends(nodes), "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nobody)), "shared-nodes")
    own = ("conv_id", "depth", *sums, "ends_sha256")
    below = nodes.filter("node IS NULL AND parent IS NOT NULL").select("parent", *own).unionByName(tops.filter("parent IS NOT NULL").select("parent", *own))
    parents = tops.filter("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("size"))
    total = parents.agg(F.sum("size")).first()[0] or 0
    columns = ("conv_id", "depth", "parent_conv_id", *sums, "ends_sha256")
    alone = nodes.filter("node IS NULL AND parent IS NULL").select(*columns)
    roots = tops.filter("parent IS NULL").withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns)
    return alone.unionByName(roots).unionByName(join_groups(below, parents, "parent", "size", total).select(*columns))


def prefix_nodes(sequences: DataFrame) -> DataFrame:
    """Nodes of the trie of all conversations, given as by ``conversations``.

    Returns, per distinct opening of so many turns: conv_id, the smallest id of its members;
    depth; parent_conv_id (NULL for the root); n_convs; n_children; n_leaves; saved_tokens, what
    its subtree would save if each text were processed once, in bytes; and
    ends_sha256 of the ids that end there.  A conversation takes 24 bytes a turn in one task,
    however long its texts.  Equal conversations spread over shards by id.  No rows give no rows.
    """
    weight = F.greatest(F.size("turns"), F.lit(1)).cast("long")
    path = F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["digest"])), ""))
    rows = stored(sequences.select("conv_id", path.alias("path"), F.transform("turns", lambda t: t["bytes"]).alias("sizes"), weight.alias("weight")), "conversations")
    shards = (rows.agg(F.sum("weight")).first()[0] or 0) // TURNS_PER_SHARD + 1
    ranged = rows.drop("weight").repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    return merged_nodes(nodes_by_shard(stored(ranged.withColumn("shard", F.spark_partition_id()), "conversation-shards")))
