"""Mixed sources reach their weights without losing a document."""

import math
from collections import Counter

import pytest

from enrichlab.llm.mixing import find_exponent, mix_sources


def corpus(spark):
    rows = [(i, "w " * 10, "big", i) for i in range(800)] + [(1000 + i, "w " * 10, "mid", i) for i in range(200)]
    rows += [(2000 + i, "w " * 10, None, i) for i in range(100)] + [(3000, None, "big", 0), (3001, "", "none", 0), (None, "w", "mid", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, block long").repartition(3)


def test_weights_and_blocks(spark):
    docs = corpus(spark)
    got = mix_sources(docs, most_passes=4.0, block_tokens=1500).collect()
    assert {r.doc_id for r in got} == {r.doc_id for r in docs.collect()}
    assert len(set((r.doc_id, r["pass"]) for r in got)) == len(got)
    passes = {s: sum(r.n_tokens for r in got if r.source == s) / t for s, t in (("big", 8000), ("mid", 2001), (None, 1000))}
    exponent = 1 - math.log(4) / math.log(8)
    for source, tokens in (("big", 8000), ("mid", 2001), (None, 1000)):
        assert passes[source] == pytest.approx((8000 / tokens) ** (1 - exponent), abs=0.02)
    blocks = Counter((r.block, r.source) for r in got if r.n_tokens > 1)
    for source in ("big", "mid", None):
        sizes = [n for (_, s), n in blocks.items() if s == source]
        assert max(sizes) - min(sizes) <= 3 and len(sizes) == max(b for b, _ in blocks) + 1


def test_exponent_meets_entropy(spark):
    shares = spark.createDataFrame([(0.7,), (0.2,), (0.1,)], "share double")
    x = find_exponent(shares, entropy=1.0)
    weights = [s**x / sum(t**x for t in (0.7, 0.2, 0.1)) for s in (0.7, 0.2, 0.1)]
    assert -sum(w * math.log(w) for w in weights) == pytest.approx(1.0, abs=1e-4)
    assert find_exponent(shares, entropy=5.0) == 0 and find_exponent(shares, entropy=0.1) == 1
    assert find_exponent(shares, most_passes=1.0) == pytest.approx(1, abs=1e-4)
    assert find_exponent(shares, most_passes=100.0) == 0


def test_empty_table(spark):
    assert mix_sources(corpus(spark).limit(0)).collect() == []
