"""Importance resampling equals a plain version of its definition."""

import re
import zlib
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from enrichlab.llm import resampling
from enrichlab.llm.resampling import extend_crc32, noise, rank_highest, resample

DOCS = "doc_id long, text string, rank string"


def plain(docs, target, percent, least_words, longest, buckets):
    def runs(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        found = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(f.encode()) % buckets for f in found]

    s, t = (Counter(b for text in texts for b in runs(text)[1]) for texts in ([d[1] for d in docs], target))
    all_s, all_t = sum(s.values()), sum(t.values())
    rows = []
    for doc_id, text, *_ in docs:
        n_words, found = runs(text)
        weight = sum(floor(1000 * log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets)))) for b in found)
        rows.append([doc_id, len(found), weight, weight + noise(doc_id, 2024), n_words])
    able = sorted((r for r in rows if r[4] >= least_words), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(able[: len(able) * percent // 100])}
    return sorted((*r[:4], ranks.get(r[0])) for r in rows)


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_the_plain_version(spark, monkeypatch, longest):
    monkeypatch.setattr(resampling, "SEGMENT_ROWS", 40)  # several segments for a few rows
    rng = np.random.default_rng(1)
    vocabulary = ["Été", "the", "The", "a-b", "x1", "word", "über", "z" * 70, "日本語", "of"]
    docs = [(i, " ".join(rng.choice(vocabulary, rng.integers(0, 30))), "x") for i in range(400)]
    docs += [(900, None, None), (901, "", "x"), (902, "?! \x00 \n", "x"), (903, "the of " * 30_000, "x")]
    target = ["the of word", None, "", "Über the x1"]
    got = resample(
        spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame([(t,) for t in target], "text string"),
        percent=30, least_words=10, longest=longest, buckets=50)
    assert sorted(tuple(r) for r in got.collect()) == plain(docs, target, 30, 10, longest, 50)


def test_ranks_have_no_gaps_among_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(resampling, "SEGMENT_ROWS", 50)
    rows = [(7 if i % 3 else None, 5, i) for i in range(600)] + [(i, 10 - i, 600 + i) for i in range(10)]
    got = rank_highest(spark.createDataFrame(rows, "doc_id long, score long, _row long").repartition(6), 300).collect()
    assert sorted(r.rank for r in got if r.rank) == list(range(1, 301))
    assert [r.doc_id for r in sorted((r for r in got if r.rank), key=lambda r: r.rank)][:6] == [0, 1, 2, 3, 4, 5]
    assert len(got) == 610


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a b", "x")], DOCS)
    assert resample(none, some).collect() == []
    assert resample(some, none, least_words=1, percent=100).collect()[0].rank == 1


def test_checksums_of_many_words():
    words = [b"", b"a", b"word", b"x" * 47, b"y" * 48, b"z" * 49, b"q" * 500]
    ends = np.cumsum([len(w) for w in words])
    data = np.frombuffer(b"".join(words), np.uint8)
    crc = extend_crc32(np.full(len(words), zlib.crc32(b"so "), np.uint32), data, ends - [len(w) for w in words], ends)
    assert crc.tolist() == [zlib.crc32(b"so " + w) for w in words]
