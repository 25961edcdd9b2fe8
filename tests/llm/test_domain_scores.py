"""The two language models against counts in plain Python, and what their difference tells."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from enrichlab.llm.domain_scores import WEIGHTS, score_domain
from enrichlab.llm.tables import read


def test_losses_match_plain_counts(spark):
    texts = {1: "the cat sat on the mat", 2: "The cat, ran", 3: None, 4: "", 5: "a dog sat on the cat", 6: "zebra"}
    docs = spark.createDataFrame([(*r, 0.0) for r in texts.items()], "doc_id long, text string, score double").repartition(3)
    target = spark.createDataFrame([(1,), (2,), (2,), (9,), (None,)], "doc_id long")
    words = {d: re.findall(r"\S+", (t or "").lower()) for d, t in texts.items()}
    counts = [Counter(), Counter()]
    for d, own in words.items():
        counts[d in (1, 2)].update([*own, *zip(own, own[1:])])
    size = len(counts[0] | counts[1])
    for row in score_domain(docs, target).collect():
        own = words[row.doc_id]
        left = [Counter(c) for c in counts]
        left[row.doc_id in (1, 2)].subtract([*own, *zip(own, own[1:])])
        for count, loss in zip(left, (row.background_loss, row.target_loss)):
            total = max(1, sum(count.values()))
            losses = [-math.log(
                WEIGHTS[2] / size + WEIGHTS[1] * count[w] / total + (WEIGHTS[0] * count[own[i - 1], w] / max(1, count[own[i - 1]]) if i else 0)
            ) for i, w in enumerate(own)]
            assert loss == pytest.approx(sum(losses) / len(own) if own else 0)
        assert row.n_words == len(own) and row.score == pytest.approx(row.background_loss - row.target_loss)


def test_good_texts_score_higher(spark, sf01):
    docs, labels = read(spark, sf01, "documents"), read(spark, sf01, "labels")
    learnt = labels.where("quality = 1 AND doc_id % 2 = 0")
    scores = score_domain(docs, learnt).join(labels.where("doc_id % 2 = 1"), "doc_id")
    means = dict(scores.groupBy("quality").agg(F.avg("score")).collect())
    assert means[1] > means[0]


def test_good_texts_score_alike_in_and_out_of_the_target_set(spark, sf01):
    docs, labels = read(spark, sf01, "documents"), read(spark, sf01, "labels").where("quality = 1")
    half = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    scores = score_domain(docs, labels.where(half)).join(labels, "doc_id").groupBy(half.alias("inside")).agg(F.median("score"))
    inside, outside = (dict(scores.collect())[side] for side in (True, False))
    assert abs(inside - outside) < 0.5


def test_rare_entries_count_among_very_many(spark):
    docs = spark.range(60).selectExpr("id AS doc_id", "array_join(transform(sequence(1, 10000), i -> concat(id DIV 2, 'w', i)), ' ') AS text")
    each = 10_000 + 9_999
    first = WEIGHTS[1] / (59 * each) + WEIGHTS[2] / (30 * each)  # the other text with the same words is left
    expected = -(math.log(first) + 9_999 * math.log(first + WEIGHTS[0])) / 10_000
    for row in score_domain(docs, docs.select("doc_id").limit(0)).collect():
        assert row.background_loss == pytest.approx(expected)


def test_empty_tables_and_one_text(spark):
    docs = spark.createDataFrame([(1, "a b a b c")], "doc_id long, text string")
    ids = docs.select("doc_id")
    assert score_domain(docs.limit(0), ids).collect() == []
    assert score_domain(docs, ids).count() == 1
