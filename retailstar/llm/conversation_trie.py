"""The prefix tree of a conversation table: which openings are shared, by how
many conversations, and how much text a cache of them would save.

Every sequence of first turns is a node.  Nodes are found by truncation: from
the longest conversations down, those that end at a depth join the nodes that
survived from below, each loses its last turn, and equal rests merge.  A task
does this for a range of conversations in order of their turns, so that most
nodes lie in one task.  Only the prefixes of a range's first and last
conversation can go on in another range; they come back as partial sums, at
most two per task and depth, and are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.text import written

NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")
# Of nodes that may go on in other ranges: their key and what they still need.
PARTS = NODES + ", open boolean, key binary, parent_key binary, size long, ends string"
ROOT = b""


@dataclass(slots=True)
class Node:
    """Members and subtree of a prefix; ``path`` and ``sizes`` belong to any
    conversation that starts with it."""
    conv_id: int
    path: list[bytes]
    sizes: list[int]
    ends: list[int] = field(default_factory=list)
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0


def conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, an array of (digest, size), from one row per
    turn (conv_id, turn, role, text).

    Turns are ordered by number, NULL first, ties by role and digest.  NULL
    roles and texts are empty; rows without a conv_id belong nowhere.  The
    digest stands for role and text, ``size`` counts the text's code points.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    turn = F.struct("turn", role.alias("role"), F.unhex(F.substring(digest, 1, 32)).alias("digest"), F.length(text).alias("size"))
    return (turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .withColumn("turns", F.transform("turns", lambda t: F.struct(t.digest.alias("digest"), t["size"].alias("size")))))


def _paths(convs: DataFrame) -> DataFrame:
    """Each conversation's prefixes as digests that chain all turns so far."""
    def chain(batches):
        for batch in batches:
            paths, sizes = [], []
            for turns in batch.column("turns").to_pylist():
                key, path = ROOT, []
                for turn in turns:
                    key = hashlib.blake2b(key + turn["digest"], digest_size=16).digest()
                    path.append(key)
                paths.append(path)
                sizes.append([turn["size"] for turn in turns])
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(paths, pa.list_(pa.binary())),
                                              pa.array(sizes, pa.list_(pa.int32()))], ["conv_id", "path", "sizes"])
    return convs.select("conv_id", "turns").mapInArrow(chain, "conv_id long, path array<binary>, sizes array<int>")


def _digest(ends: str) -> str:
    return hashlib.sha256(ends.encode()).hexdigest()


def _truncate(batches):
    """The nodes of a sorted range of conversations."""
    ended: list[Node] = []
    for batch in batches:
        for conv, path, sizes in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "sizes"))):
            if not ended or ended[-1].path != path:
                ended.append(Node(conv, path, sizes))
            ended[-1].ends.append(conv)
    if not ended:
        return
    unfinished = {ROOT, *ended[0].path, *ended[-1].path}
    levels: dict[int, dict[bytes, Node]] = defaultdict(dict)
    for node in ended:
        node.n_convs = len(node.ends)
        levels[len(node.path)][node.path[-1] if node.path else ROOT] = node
    for depth in range(max(levels), -1, -1):
        rows, above = [], levels[depth - 1]
        nodes = levels.pop(depth)
        for key, node in nodes.items():
            if not depth:
                break
            rest = node.path[depth - 2] if depth > 1 else ROOT
            parent = above.get(rest)
            if parent is None:
                parent = above[rest] = Node(node.conv_id, node.path, node.sizes)
            parent.n_convs += node.n_convs
            parent.conv_id = min(parent.conv_id, node.conv_id)
            if key not in unfinished:
                node.saved += (node.n_convs - 1) * node.sizes[depth - 1]
                node.n_leaves = node.n_leaves or 1
                parent.n_children += 1
                parent.n_leaves += node.n_leaves
                parent.saved += node.saved
        for key, node in nodes.items():
            rest = None if not depth else node.path[depth - 2] if depth > 1 else ROOT
            ends, is_open = ",".join(map(str, node.ends)), key in unfinished
            rows.append((node.conv_id, depth, None if rest is None or rest in unfinished else above[rest].conv_id,
                         node.n_convs, node.n_children, node.n_leaves, node.saved, None if is_open else _digest(ends),
                         is_open, key if is_open else None, rest if rest in unfinished else None,
                         node.sizes[depth - 1] if depth else 0, ends if is_open else None))
        yield _batch(rows, PARTS)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(zip(*rows), fields)],
                                      [name for name, _ in fields])


def _merge(batches):
    """The same truncation over the summed partial nodes."""
    levels: dict[int, dict[bytes, dict]] = defaultdict(dict)
    for batch in batches:
        for node in batch.to_pylist():
            levels[node["depth"]][node["key"]] = node
    for depth in sorted(levels, reverse=True):
        for node in levels[depth].values():
            node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
            node["n_leaves"] = node["n_leaves"] or 1
            if depth:
                parent = levels[depth - 1][node["parent_key"]]
                node["parent_conv_id"] = parent["conv_id"]
                parent["n_children"] += 1
                parent["n_leaves"] += node["n_leaves"]
                parent["saved_tokens"] += node["saved_tokens"]
        yield pa.RecordBatch.from_pylist(list(levels[depth].values()), pa.schema(
            [("key", pa.binary())] + [(c, pa.int64()) for c in (
                "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]))


def _joined_digests(batches):
    """SHA-256 of each key's texts, joined in order; a key may have many."""
    key, digest = None, None
    for batch in batches:
        for now, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if now != key:
                if digest:
                    yield _batch([(key, digest.hexdigest())], "key binary, ends_sha256 string")
                key, digest = now, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
    if digest:
        yield _batch([(key, digest.hexdigest())], "key binary, ends_sha256 string")


def prefix_nodes(convs: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns in ``convs`` (conv_id,
    turns as ``conversations`` gives them).

    ``conv_id`` is the smallest conversation that starts with the node's
    turns, ``parent_conv_id`` that of the node without the last turn (NULL for
    the empty root); ``n_convs`` counts such conversations, ``n_children`` and
    ``n_leaves`` the nodes right below and the childless ones of the subtree.
    ``saved_tokens`` sums (n_convs - 1) x text length over the subtree, and
    ``ends_sha256`` digests the ids of conversations that end at the node, in
    order.  A conversation without turns ends at the root; a table without
    conversations has no nodes.  The turn digests of one conversation must fit
    in a task, the conversations that share an opening need not.
    """
    spark = convs.sparkSession
    ordered = _paths(convs).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    parts = written(spark, ordered.mapInArrow(_truncate, PARTS), "prefix-nodes")
    partial = parts.where("open")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = (partial.groupBy("key").agg(F.min("conv_id").alias("conv_id"), *(F.first(c).alias(c) for c in ("depth", "parent_key", "size")), *sums)
              .repartition(1).mapInArrow(_merge, "key binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
                                                 "n_children long, n_leaves long, saved_tokens long"))
    merged = written(spark, merged, "shared-nodes")
    ends = (partial.where("ends != ''").select("key", "conv_id", "ends").repartition("key").sortWithinPartitions("key", "conv_id")
            .mapInArrow(_joined_digests, "key binary, ends_sha256 string"))
    columns = [c.split()[0] for c in NODES.split(", ")]
    shared = merged.join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    whole = (parts.where("not open").join(parents, "parent_key", "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_parent")))
    return whole.select(columns).unionByName(shared.select(columns))
