"""The rules' measures against plain Python, and the verdict against known labels."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from enrichlab.llm.quality_rules import fit_label_model, judge_quality
from enrichlab.llm.tables import read

WORD = r"[^\x20\x09-\x0D]+"


def expected(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines = text.split("\n")
    copies = sum(bool(re.search(WORD, line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated)


def test_measures_match_plain_python(spark):
    texts = [
        None, "", " \n\t", "é à|b #c", "a\na\n\na \na\n \n ", "one two three four five six seven eight " * 3,
        "x " * 20, "a b c d e f g h i a b c d e f g h", "\n\n", "last line\nlast line", "ab\x0bcd\x0c\x1fé f",
    ]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r.doc_id: r for r in judge_quality(docs).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected(text), text
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_verdict_agrees_with_labels(spark, sf01):
    labels = read(spark, sf01, "labels").withColumnRenamed("quality", "label")
    shares = dict(
        judge_quality(read(spark, sf01, "documents")).where("n_words >= 20").join(labels, "doc_id")
        .groupBy("label").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert shares[1] > 0.98 and shares[0] < 0.1


def test_one_fault_outweighs_many_good_votes():
    good = fit_label_model(["022", "200", "222", "221", "202"], [50, 50, 900, 20, 3]).quality
    assert good[0] < 0.1 and good[1] < 0.1 and good[2] > 0.9 and good[3] > 0.9


def test_an_unreliable_rule_is_overruled():
    rng = np.random.default_rng(1)
    fault = rng.choice(5, 20_000, p=[0.8, 0.05, 0.05, 0.05, 0.05])
    votes = np.where(fault[:, None] == np.arange(1, 6), rng.random((20_000, 5)) < 0.95, rng.random((20_000, 5)) < 0.005)
    votes[:, 4] = rng.random(20_000) < 0.2  # the last rule votes bad on every fifth text, whatever its quality
    patterns = Counter("".join("0" if bad else "2" for bad in row) for row in votes)
    model = fit_label_model(list(patterns), list(patterns.values()))
    quality = dict(zip(patterns, model.quality))
    assert abs(model.false_alarms[4] - 0.2) < 0.02 and model.false_alarms[:4].max() < 0.02
    assert quality["22220"] > 0.8 and all(quality[p] < 0.2 for p in ("02222", "20222", "22022", "22202", "02220"))


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string")).collect() == []
