"""Benchmark search against a plain search for every window."""

import random
import re

import pytest

from enrichlab.llm.decontamination import drop_contaminated, find_benchmark_passages

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    words, hit, found = words_of(text), set(), set()
    for name, item in items:
        own = words_of(item)
        size = min(10, len(own))
        for i in range(len(own) - size + 1) if size else ():
            for j in range(len(words) - size + 1):
                if words[j : j + size] == own[i : i + size]:
                    hit |= set(range(j, j + size))
                    found |= {str(name)} if name is not None else set()
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("pass_chars", [10**6, 150])
def test_hits_match_plain_search(spark, pass_chars):
    rng = random.Random(1)
    vocabulary = ["the", "of", "Élan", "été", "x1", "and", "in", "zu"]
    make = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(1, make(14)), (2, make(30)), (10, make(10)), (3, "the of in"), (4, ""), (5, None), (None, make(12)), (6, make(11)), (6, make(11)), (7, "Solo")]
    texts = [None, "", "...", "the", "solo; SOLO", "The of-in THE of in", make(9)]
    texts += [f"{make(rng.randint(0, 9))}, {item} {make(3)}" for _, item in items if item]
    texts += [" ".join((item or "").split()[k : k + 10]) + "!" for _, item in items for k in (0, 1, 4)]
    texts += [make(400)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, hits string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in find_benchmark_passages(docs, benchmark, pass_chars=pass_chars).collect()}
    assert got == {i: expected(t, items) for i, t in enumerate(texts)}
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {(r.doc_id, r.hits) for r in clean.collect()} == {(i, "x") for i, (_, n, _) in got.items() if not n}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit) for r in find_benchmark_passages(docs, none).collect()] == [(2, 0)]
    assert find_benchmark_passages(docs.limit(0), none).collect() == []
