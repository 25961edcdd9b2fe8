"""Passage removal against a plain search for every window."""

import random
import re

import numpy as np

from enrichlab.llm.repeated_passages import pack, remove_repeated_passages, unpack


def expected(rows, size):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    first = {}
    for (doc, _), own in zip(rows, words):
        for i in range(len(own) - size + 1):
            window = tuple(own[i : i + size])
            first[window] = min(first.get(window, doc), doc)
    out = []
    for (doc, _), own in zip(rows, words):
        gone = {i + j for i in range(len(own) - size + 1) if first[tuple(own[i : i + size])] < doc for j in range(size)}
        out.append((doc, len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    return sorted(out)


def test_matches_plain_search(spark):
    rng = random.Random(5)
    make = lambda n: [rng.choice(["a", "The", "été", "w,", "z" * 30]) if rng.random() < 0.3 else f"w{rng.randrange(99)}" for _ in range(n)]
    passages = [make(n) for n in (12, 13, 14, 40, 100)]
    texts = [None, "", "\n \t", "one", " ".join(make(13)), " ".join(["be"] * 60), " ".join(["be"] * 30)]
    for _ in range(60):
        texts.append(rng.choice([" ", "\n", "  \t"]).join(make(rng.randrange(30)) + rng.choice(passages) + make(rng.randrange(20)) + rng.choice(passages)[:20]))
    texts += texts[-5:]
    rng.shuffle(texts)
    rows = [(i * 7 - 100, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, b"x") for r in rows], "doc_id long, text string, starts binary").repartition(5)
    for size in (13, 5):
        got = sorted((r.doc_id, r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(docs, size).collect())
        assert got == expected(rows, size)


def test_null_and_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(None, text), (4, text), (4, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(docs).collect()) == [(0, 20), (4, 0), (4, 0)]
    assert remove_repeated_passages(docs.limit(0)).collect() == []


def test_packed_numbers_return():
    for values in ([], [0], [-5, 0, 3, 3, 2**40, 2**63 - 1]):
        assert list(unpack(pack(np.array(values, np.int64)))) == values
