"""Conversations as a tree of shared beginnings, with figures for each node.

A conversation is a path: one entry for each turn, made of a hash of its role
and text and of the text's length. Equal conversations share one path. Paths
are dealt to shards by range. The shortest beginnings that tell neighbouring
shards apart are broadcast as a tree, the skeleton: only its nodes can have
members in several shards. A shard goes through its paths in order and finishes
every other node; what it finds below a skeleton node is a partial sum. Those
sums are added up, and the skeleton is then finished in the same way.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthline.llm.storage import stored

#: Bytes of one turn in a path: a hash of 16 and the text's length in 8.
ENTRY = 24
#: Bytes of paths in one shard, where the session's shuffle partitions would hold more.
SHARD_BYTES = 32 << 20
#: Paths sampled for each shard's bound, and the turns of each that the sample keeps.
SAMPLED_PATHS, SAMPLED_TURNS = 20, 1024

SUMS = "n_convs long, conv_id long, n_children long, n_leaves long, saved_bytes long"
PARTIAL = f"path binary, {SUMS}"
NODE = f"node binary, parent binary, depth long, parent_conv_id long, {SUMS}"


class Tree(NamedTuple):
    """``nodes``: one row for each node. ``ends``: the ``node`` at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path`` of every conversation; a turn costs 24 bytes however long its text is."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    entry = F.concat(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")),
                     F.lpad(F.hex(F.octet_length(text).cast("long")), 16, "0"))
    rows = turns.select("conv_id", F.struct(F.col("turn"), entry.alias("entry")).alias("at"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["at"].dataType).alias("at")))
    ordered = F.transform(F.array_sort(F.collect_list("at")), lambda t: t["entry"])
    return rows.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("path"))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths begin with alike."""
    n = 0
    while n < len(a) and a[n:n + ENTRY] == b[n:n + ENTRY]:
        n += ENTRY
    return n // ENTRY


def shard_bounds(paths: DataFrame) -> list[bytes]:
    """Beginnings of sampled paths that split all paths into shards of about equal size."""
    size = paths.agg(F.count(F.lit(1)).alias("paths"), F.sum(F.length("path")).alias("bytes")).first()
    shards = max(int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions")), (size.bytes or 0) // SHARD_BYTES)
    share = min(1.0, shards * SAMPLED_PATHS / max(size.paths, 1))
    sampled = paths.where(F.pmod(F.xxhash64("path"), F.lit(1 << 30)) < int(share * (1 << 30)))
    found = sorted({bytes(r.path) for r in sampled.select(F.substring("path", 1, SAMPLED_TURNS * ENTRY).alias("path")).collect()})
    step = max(1, len(found) // shards)
    return [found[i][:(shared_turns(found[i - 1], found[i]) + 1) * ENTRY] for i in range(step, len(found), step)]


def skeleton_of(bounds: list[bytes]) -> dict:
    """The tree of the bounds: each node maps a turn's entry to the node below."""
    root: dict = {}
    for bound in bounds:
        node = root
        for i in range(0, len(bound), ENTRY):
            node = node.setdefault(bound[i:i + ENTRY], {})
    return root


class Node:
    """A node whose paths are being read."""

    __slots__ = ("key", "last", "skeleton", "sums", "waiting")

    def __init__(self, key, last: bytes, skeleton: dict | None):
        self.key, self.last, self.skeleton = key, last, skeleton
        self.sums, self.waiting = [0, None, 0, 0, 0], []

    def add(self, sums: list) -> None:
        ours = self.sums
        first = sums[1] if ours[1] is None else ours[1] if sums[1] is None else min(ours[1], sums[1])
        self.sums = [ours[0] + sums[0], first, *[a + b for a, b in zip(ours[2:], sums[2:])]]


def finish_nodes(rows: Iterator[tuple], skeleton: dict | None) -> Iterator[tuple]:
    """Nodes of the paths in ``rows``, which come in order with what ends at each or was summed up before.

    Gives (None, node) for a finished node and (path, sums) for one of the
    skeleton. Children of a skeleton node name it, as its smallest member isn't
    known yet. Held are the nodes on the current path and their children.
    """
    stack, path = [Node(hashlib.md5(), b"", skeleton)], b""

    def close(path: bytes) -> Iterator[tuple]:
        node, above = stack.pop(), stack[-1] if stack else None
        if node.skeleton is not None:
            yield path, node.sums
            return
        n, first, children, leaves, saved = node.sums
        node.sums = [n, first, children, leaves if children else 1, saved + (n - 1) * int.from_bytes(node.last[16:])]
        for child in node.waiting:
            child[3] = first
            yield None, child
        done = [node.key.digest(), None, len(stack), None, *node.sums]
        if above is None:
            yield None, done
            return
        above.add([n, first, 1, *node.sums[3:]])
        if above.skeleton is None:
            above.waiting.append(done)
        else:
            done[1] = above.key.digest()
            yield None, done

    for new, sums in rows:
        shared = shared_turns(path, new)
        while len(stack) > shared + 1:
            yield from close(path[:(len(stack) - 1) * ENTRY])
        for i in range(shared * ENTRY, len(new), ENTRY):
            above, entry = stack[-1], new[i:i + ENTRY]
            key = above.key.copy()
            key.update(entry)
            stack.append(Node(key, entry, above.skeleton.get(entry) if above.skeleton is not None else None))
        stack[-1].add(sums)
        path = new
    if stack[0].sums[0] or len(stack) > 1:
        while stack:
            yield from close(path[:(len(stack) - 1) * ENTRY])


def path_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(batch["path"].to_pylist(), zip(*[batch[c.split()[0]].to_pylist() for c in SUMS.split(", ")]))


def finished(sorted_paths: DataFrame, bounds: list[bytes] | None) -> DataFrame:
    """``finish_nodes`` on each partition; without bounds there is no skeleton."""
    shared = sorted_paths.sparkSession.sparkContext.broadcast(bounds)
    names = [c.split()[0] for c in f"path binary, {NODE}".split(", ")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        skeleton, held = None if shared.value is None else skeleton_of(shared.value), []
        types = [pa.binary()] * 3 + [pa.int64()] * 7

        def made() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)

        for path, values in finish_nodes(path_rows(batches), skeleton):
            held.append((None, *values) if path is None else (path, None, None, None, None, *values))
            if len(held) == 10_000:
                yield made()
                held.clear()
        if held:
            yield made()

    return sorted_paths.mapInArrow(work, f"path binary, {NODE}")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> Tree:
    """The tree of all beginnings of conversations, given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns count in order, null first, equal ones by a hash of their contents; a
    null role or text is an empty one. ``conversations`` may name ``conv_id``s
    without any turn: they end at the root. Rows without ``conv_id`` are left
    out, repeated rows are repeated turns, and no conversations give no nodes.

    A node has its ``depth`` in turns, ``conv_id`` (the smallest of its members),
    that of its parent, ``n_convs``, ``n_children``, ``n_leaves`` below or at it,
    and ``saved_bytes``: text that needn't be held again in its subtree, where each
    node stores its last text once. ``node`` is a hash of the path, as in ``ends``.
    """
    every = stored(conversation_paths(turns, conversations), "conversation-paths")
    zero = F.lit(0).cast("long")
    paths = stored(every.groupBy("path").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").cast("long").alias("conv_id"))
                   .select("*", *[zero.alias(c) for c in ("n_children", "n_leaves", "saved_bytes")]), "distinct-paths")
    bounds = shard_bounds(paths)
    shared = paths.sparkSession.sparkContext.broadcast(bounds)

    def with_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = [bisect_right(shared.value, p) for p in batch["path"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(shards, pa.int32()), *batch.columns], ["shard", *batch.schema.names])

    dealt = (paths.mapInArrow(with_shard, f"shard int, {PARTIAL}")
             .repartition(len(bounds) + 1, "shard").sortWithinPartitions("path"))
    found = stored(finished(dealt.drop("shard"), bounds), "conversation-nodes")
    partial = found.where("path is not null").groupBy("path").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")])
    # As many rows as the skeleton has nodes, which the driver held before.
    skeleton = stored(finished(partial.coalesce(1).sortWithinPartitions("path"), None).drop("path"), "skeleton-nodes")
    above = skeleton.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    others = (found.where("path is null").drop("path").join(above, "parent", "left")
              .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).drop("above"))
    return Tree(skeleton.unionByName(others).drop("parent"), every.select("conv_id", F.unhex(F.md5("path")).alias("node")))


def member_digests(ends: DataFrame) -> DataFrame:
    """For each ``node``: the SHA-256 of the ids of conversations that end there, ascending and comma-joined.

    The ids of one node are first joined in pieces, then hashed piece by piece as
    they arrive in order, so that no task holds all ids of a common conversation.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [(node, [i for _, i in rows]) for node, rows in
                    groupby(zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist()), lambda r: r[0])]
            if runs:
                yield pa.RecordBatch.from_arrays([
                    pa.array([node for node, _ in runs], pa.binary()), pa.array([ids[0] for _, ids in runs], pa.int64()),
                    pa.array([",".join(map(str, ids)) for _, ids in runs])], ["node", "first", "ids"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((node, ids) for b in batches for node, ids in zip(b["node"].to_pylist(), b["ids"].to_pylist()))
        for node, pieces in groupby(rows, lambda r: r[0]):
            digest = hashlib.sha256(next(pieces)[1].encode())
            for _, ids in pieces:
                digest.update(f",{ids}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    pieces = (ends.select("node", F.col("conv_id").cast("long")).repartitionByRange("node", "conv_id")
              .sortWithinPartitions("node", "conv_id").mapInArrow(joined, "node binary, first long, ids string"))
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(hashed, "node binary, ends_sha256 string")
