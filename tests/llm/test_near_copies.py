"""The n-gram join against a comparison of every pair."""

import random
import re

import pytest

from enrichlab.llm.near_copies import jaccard_components, small_limit


def expected(rows, words=3, percent=90):
    sets = []
    for _, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}
        sets.append(grams or ({tuple(found)} if found else set()))
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc, _), g in zip(rows, group):
        least[g] = min(least.get(g, doc), doc)
    return sorted((doc, len(s), least[g]) for (doc, _), s, g in zip(rows, sets, group))


@pytest.mark.parametrize("percent", [90, 80])
def test_components_match_all_pairs(spark, percent):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", " \n ", "One two", "one TWO", "a", "é É", "é é"]
    for size in [5, 9, 11, 12, 18, 20, 21, 22, 24, 40, 80, 200, 600]:
        base = [rng.choice(words) for _ in range(size)]
        for copy in range(9):
            changed = list(base)
            for _ in range(rng.randint(0, max(1, size // 60))):
                where = rng.randrange(len(changed))
                changed[where : where + 1] = rng.choice([[], [rng.choice(words)], [rng.choice(words)] * 2])
            texts.append(" ".join(changed[copy % 2 :]))
    rng.shuffle(texts)
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string").repartition(3)
    got = sorted(tuple(r) for r in jaccard_components(docs, percent=percent).collect())
    assert got == expected(rows, percent=percent)


def test_long_lists_are_compared_in_blocks(spark):
    base = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join(base[:i] + [f"new{i}"] + base[i + 1 :])) for i in range(25)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in jaccard_components(docs, tile=4).collect()) == expected(rows)


def test_no_pair_of_short_copies_is_missed(spark):
    rows = []
    for pair in range(3000):
        text = [f"p{pair}w{i}" for i in range(20)]
        rows += [(2 * pair, " ".join(text)), (2 * pair + 1, " ".join(["first", *text[1:-1], "last"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    # 16 of 20 different shingles are common to both.
    assert all(r.component_id == r.doc_id // 2 * 2 for r in jaccard_components(docs, percent=80).collect())


def test_empty_table(spark):
    assert jaccard_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_small_sets_differ_in_one_shingle_each():
    assert small_limit(90) == 19
