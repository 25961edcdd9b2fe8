"""The trie equals one that is built with plain dictionaries."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from enrichlab.llm import conversation_trie
from enrichlab.llm.conversation_trie import trie_report

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain(turns, others=()):
    talks = defaultdict(list, {c: [] for c in others})
    for conv_id, turn, role, text, *_ in sorted(turns, key=lambda r: (-1 if r[1] is None else r[1])):
        if conv_id is not None:
            talks[conv_id].append((role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, talk in talks.items():
        for d in range(len(talk) + 1):
            members[tuple(talk[:d])].append(conv_id)
        ends[tuple(talk)].append(conv_id)
    children, below = defaultdict(list), {}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        below[node] = (
            sum(below[c][0] for c in children[node]) if children[node] else 1, own + sum(below[c][1] for c in children[node]))
    return sorted((
        min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]), *below[node],
        sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
    ) for node, own in members.items())


@pytest.mark.parametrize("most_nodes", [2, 15, 20_000])
def test_equals_the_plain_version(spark, monkeypatch, most_nodes):
    monkeypatch.setattr(conversation_trie.subtree_totals, "__defaults__", (most_nodes,))
    rng = np.random.default_rng(most_nodes)
    # Made-up chat turns.
    turns = [
        (c, t if t else None, ["user", "assistant", None][t % 3], ["yes", "", None, "a longer, é reply"][rng.integers(0, 2 + (t > 2))], "x")
        for c in range(40) for t in range(rng.integers(1, 7))
    ]
    turns += [(100 + c, t, "user", f"again {t}", "x") for c in range(12) for t in range(9)]
    turns += [(200, t, "user", "a long talk", "x") for t in range(70)] + [(None, 1, "user", "nobody", "x")]
    got = trie_report(spark.createDataFrame(turns, TURNS).repartition(5), spark.createDataFrame([(300,), (301,), (0,)], "conv_id long"))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == plain(turns, (300, 301))


@pytest.mark.parametrize("seed", range(20))
def test_decomposes_random_forests(seed):
    rng = np.random.default_rng(seed)
    n = 600
    parent = np.array([-1, *(rng.integers(max(0, i - rng.integers(1, 40)), i) if rng.random() > 0.02 else -1 for i in range(1, n))])
    convs, leaves, saved = rng.integers(1, 9, n), rng.integers(0, 2, n), rng.integers(0, 99, n)
    weight, totals, depth, top = convs.copy(), np.stack([leaves, saved]), np.zeros(n, int), np.arange(n)
    for i in range(1, n):
        if parent[i] >= 0:
            depth[i], top[i] = depth[parent[i]] + 1, top[parent[i]]
    for i in range(n - 1, 0, -1):
        if parent[i] >= 0:
            weight[parent[i]] += weight[i]
            totals[:, parent[i]] += totals[:, i]
    order = rng.permutation(n)
    table = pa.table({
        "node": [b"%d" % i for i in order], "parent": [b"%d" % parent[i] if parent[i] >= 0 else None for i in order],
        "_component": [b"%d" % top[i] for i in order], "depth": depth[order], "weight": weight[order],
        "n_leaves": leaves[order], "saved_tokens": saved[order], "_sums": [[0, 0]] * n,
    })
    got = conversation_trie._decompose(table)
    assert (np.stack([got.column(v).to_numpy() for v in ("n_leaves", "saved_tokens")]) == totals[:, order]).all()


def test_empty_and_repeated(spark):
    assert trie_report(spark.createDataFrame([], TURNS)).collect() == []
    turns = [(5, 1, "user", "hello", "x")] * 3  # made-up turns
    assert sorted(map(tuple, trie_report(spark.createDataFrame(turns, TURNS)).collect())) == plain(turns)
