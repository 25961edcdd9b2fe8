"""Prefix trie of conversations, with totals of every subtree.

Conversations that begin with the same turns share the nodes of these turns.  A
training run that packs them as a tree processes each shared turn once, and the totals
tell where that saves most.

A node's own numbers come from one aggregation.  Totals of whole subtrees are built by
centroid decomposition of the edges to the parents.  The centroid of a component is its
deepest node with over half of the component's weight below it.  Its total is added to
every node on the way up to the top of the component, and the component falls apart
into what lies above the centroid and the subtrees of its children, each with half the
weight at most.  So the number of steps grows with the logarithm of the weight, however
deep the trie is.  Components of many nodes are split by joins; as soon as they are
small, many of them are decomposed together in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import md5, sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrichlab.session import checkpoint_root

#: Most nodes of a component that is decomposed within one task, and about as many nodes are dealt to one.
MOST_NODES = 20_000
ROOT = b"\0" * 16
VALUES = ["n_leaves", "saved_tokens"]


class Trie(NamedTuple):
    """`nodes` has one row per node; `ends` gives every conversation the `node` of its last turn."""

    nodes: DataFrame
    ends: DataFrame


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of all prefixes from the hashes of single turns, which come in order; depth 0 starts anew."""
    last = ROOT
    for batch in batches:
        nodes, parents = [], []
        for depth, turn in zip(batch.column("depth").to_pylist(), batch.column("turn").to_pylist(), strict=True):
            parents.append(last if depth else None)
            last = md5(last + turn).digest() if depth else ROOT
            nodes.append(last)
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in ("conv_id", "depth", "left", "chars")] + [pa.array(nodes, pa.binary()), pa.array(parents, pa.binary())],
            names=["conv_id", "depth", "left", "chars", "node", "parent"])


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and prefix: its node, the parent's, and how many prefixes are `left` with it."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.lit(1).alias("kind"), "turn",
        F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("hash"), F.length(text).cast("long").alias("chars"))
    starts = turns.select("conv_id").union(conversations.select("conv_id")).where("conv_id IS NOT NULL").distinct().select(
        F.col("conv_id").cast("long"), F.lit(0), F.lit(None), F.lit(None), F.lit(0).cast("long"))
    own = Window.partitionBy("conv_id")
    return (
        rows.union(starts)
        .withColumn("depth", (F.row_number().over(own.orderBy("kind", "turn", "hash")) - 1).cast("long"))
        .withColumn("left", F.count("*").over(own) - F.col("depth"))
        .select("conv_id", "depth", "left", "chars", F.col("hash").alias("turn"))
        .sortWithinPartitions("conv_id", "depth")
        .mapInArrow(_chain, "conv_id bigint, depth bigint, left bigint, chars bigint, node binary, parent binary")
    )


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """Build the trie of `turns` (`conv_id`, `turn`, `role`, `text`).

    `conversations` may name further `conv_id`s that have no turns; they end at the root.
    Turns are ordered by `turn`, null first, and in a tie by a hash of role and text; null
    roles and texts are empty.  Rows without a `conv_id` are ignored, repeated rows are
    repeated turns, and an empty table has no nodes.

    A node has `node`, its `depth` (0 for the root), `conv_id`, the smallest of the `n_convs`
    conversations that begin with it, `parent_conv_id`, `n_children`, and the totals over its
    subtree: `n_leaves` and `saved_tokens`, the characters that needn't be processed again.
    """
    checkpoint_root(turns.sparkSession)
    rows = prefixes(turns, turns.select("conv_id").limit(0) if conversations is None else conversations).checkpoint()
    nodes = rows.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.first("chars").alias("chars"), F.sum("left").alias("weight"),
    ).checkpoint()
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    known = (
        nodes.join(children, "node", "left").join(parents, "parent", "left").na.fill(0, ["n_children"])
        .withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("chars")})
    )
    totals = subtree_totals(known, rows.where("parent IS NOT NULL").select("conv_id", "parent", "node"))
    return Trie(totals.drop("parent", "chars", "weight"), rows.where("left = 1").select("conv_id", "node"))


def subtree_totals(nodes: DataFrame, steps: DataFrame, most_nodes: int = MOST_NODES) -> DataFrame:
    """Replace each node's own `n_leaves` and `saved_tokens` by their sums over its subtree.

    `weight` is the sum over the subtree of `n_convs`, and `steps` names for every conversation
    (`conv_id`) each `node` that it passes and the `parent` before it.
    """
    found = nodes.withColumns({"_component": F.lit(ROOT), "_sums": F.array(F.lit(0).cast("long"), F.lit(0).cast("long"))}).checkpoint()
    small = []
    while True:
        sizes = found.groupBy("_component").agg(F.count("*").alias("n"), F.max("weight").alias("_all"))
        large = sizes.where(F.col("n") > most_nodes).drop("n").checkpoint()
        if large.isEmpty():
            break
        small.append(found.join(large, "_component", "left_anti"))
        found = _split_at_centroids(found.join(large, "_component"), steps).checkpoint()
    found = reduce(DataFrame.unionByName, small, found)
    groups = found.count() // most_nodes + 1
    columns = [c for c in found.columns if c not in ("_component", "_sums")]
    return (
        found.groupBy(F.pmod(F.xxhash64("_component"), F.lit(groups)))
        .applyInArrow(lambda table: _decompose(table).select(columns), found.select(columns).schema)
    )


def _split_at_centroids(nodes: DataFrame, steps: DataFrame) -> DataFrame:
    """Take one step in every component; `_all` is its whole weight."""
    # Over half of the weight lies below each node of one path, which ends at the centroid.
    on_path = 2 * F.col("weight") > F.col("_all")
    centroids = nodes.where(on_path).groupBy("_component").agg(F.max_by(F.struct("node", "depth", "weight"), "depth").alias("_c"))
    below = (
        steps.join(centroids.select("_component", F.col("_c.node").alias("parent")), "parent")
        .select("_component", "conv_id", F.col("node").alias("_child"))
    )
    placed = (
        nodes.join(centroids, "_component")
        # A node lies below the centroid if any of its conversations passes both.
        .join(below, ["_component", "conv_id"], "left")
        .withColumn("_child", F.when(F.col("depth") > F.col("_c.depth"), F.col("_child")))
        .withColumn("_is_c", F.col("node") == F.col("_c.node"))
    )
    totals = placed.where("_is_c OR _child IS NOT NULL").groupBy("_component").agg(*[F.sum(v).alias(f"_{v}") for v in VALUES])
    return placed.join(totals, "_component").select(
        *[c for c in nodes.columns if c not in ("weight", "_all", "_component", "_sums", *VALUES)],
        # A centroid's total is complete: it stays behind alone, without a value of its own.
        *[F.when(F.col("_is_c"), 0).otherwise(F.col(v)).alias(v) for v in VALUES],
        (F.col("weight") - F.when(on_path & ~F.col("_is_c"), F.col("_c.weight")).otherwise(0)).alias("weight"),
        F.when(F.col("_is_c"), F.col("node")).otherwise(F.coalesce("_child", "_component")).alias("_component"),
        F.array(*[F.col("_sums")[i] + F.when(on_path, F.col(f"_{v}")).otherwise(0) for i, v in enumerate(VALUES)]).alias("_sums"),
    )


def _decompose(table: pa.Table) -> pa.Table:
    """Complete the totals of whole components, all of them step by step together."""
    table = table.combine_chunks()
    n = table.num_rows
    label = table.column("_component").chunk(0).dictionary_encode().indices.to_numpy().astype(np.int64)
    parent = pc.index_in(table.column("parent"), table.column("node")).fill_null(n).to_numpy().astype(np.int64)
    parent[np.append(label, -1)[parent] != label] = n  # a removed centroid
    depth, weight = table.column("depth").to_numpy(), table.column("weight").to_numpy().copy()
    values = np.stack([table.column(v).to_numpy() for v in VALUES])
    sums = np.stack(table.column("_sums").chunk(0).flatten().to_numpy().reshape(-1, len(VALUES)).T)
    first, end = _intervals(parent, weight)
    left = np.arange(n)
    while len(left):
        label[left] = np.unique(label[left], return_inverse=True)[1]
        own = label[left]
        whole = np.zeros(own.max() + 1, np.int64)
        np.maximum.at(whole, own, weight[left])
        path = left[2 * weight[left] > whole[own]]
        path = path[np.argsort(depth[path], kind="stable")]
        centroid = np.zeros(len(whole), np.int64)
        centroid[label[path]] = path  # the deepest comes last
        c = centroid[own]
        below = (first[left] >= first[c]) & (first[left] < end[c])
        for value, total in zip(values, sums, strict=True):
            found = np.zeros(len(whole), np.int64)
            np.add.at(found, own[below], value[left[below]])
            total[path] += found[label[path]]
        weight[path] -= weight[centroid][label[path]]
        # Intervals of other components may lie between these, so a component's number comes first.
        place = own * n + first[left]
        inner = below & (left != c)
        tops = np.sort(place[inner & (parent[left] == c)])
        label[left[inner]] = len(whole) + np.searchsorted(tops, place[inner], "right") - 1
        left = left[left != c]
    for v, total in zip(VALUES, sums, strict=True):
        table = table.set_column(table.schema.get_field_index(v), v, pa.array(total))
    return table


def _intervals(parent: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An interval for each node that holds those of all nodes below it, and of no others."""
    n = len(parent)
    order = np.argsort(parent, kind="stable")
    ahead = np.cumsum(weight[order]) - weight[order]
    heads = np.concatenate(([True], np.diff(parent[order]) != 0))
    first = np.zeros(n + 1, np.int64)
    first[order] = ahead - ahead[heads][np.cumsum(heads) - 1] + 1
    up = np.append(parent, n)
    while (up < n).any():  # each step doubles the distance
        first, up = first + first[up], up[up]
    first = first[:n]
    ascending = np.sort(first)
    return np.searchsorted(ascending, first), np.searchsorted(ascending, first + weight)


def ends_digest(ends: DataFrame) -> DataFrame:
    """Per `node`, the SHA-256 of the ids of all conversations that end there, ascending and comma-joined.

    Ids stream through the hash in order, so that no task holds all ids of a node.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, sha256()
        for batch in batches:
            done = []
            for own, conv_id in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
                if own != node:
                    if node is not None:
                        done.append((node, running.hexdigest()))
                    node, running = own, sha256(str(conv_id).encode())
                else:
                    running.update(f",{conv_id}".encode())
            yield _rows(done)
        if node is not None:
            yield _rows([(node, running.hexdigest())])

    def _rows(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], names=["node", "ends_sha256"])

    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(digest, "node binary, ends_sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie with a digest of the conversations that end at each."""
    trie = conversation_trie(turns, conversations)
    return trie.nodes.join(ends_digest(trie.ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
