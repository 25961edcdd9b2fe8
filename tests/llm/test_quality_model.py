"""The classifier on held-out labels, and its parts on small texts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from enrichlab.llm.quality_model import SIZE, _row, fit_quality_model, pool, quality_scores, tokens
from enrichlab.llm.tables import read


def test_held_out_accuracy(spark, sf01):
    labels = read(spark, sf01, "labels").where("quality IS NOT NULL")
    rows = quality_scores(spark, sf01).join(labels, "doc_id").where("held_out").select("quality", "predicted", "score").collect()
    right = {q: np.mean([r.predicted == r.quality for r in rows if r.quality == q]) for q in (0, 1)}
    assert right[0] > 0.7 and right[1] > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_tokens_keep_their_order():
    hashes, bounds = tokens(pa.array(["a,b!! a", None, "!!", "a"]))
    assert list(np.diff(bounds)) == [5, 0, 1, 1]
    assert hashes[0] == hashes[4] == hashes[6] and hashes[3] == hashes[5] and len(set(hashes)) == 4


def test_pooling_matches_plain_means(monkeypatch):
    monkeypatch.setattr("enrichlab.llm.quality_model.SLICE", 4)
    texts = pa.array(["a b c d e f g h i j k", "", "x x x", None, "q", "a b c d e f g h"])
    vectors = np.random.default_rng(1).normal(size=(1 << 15, SIZE)).astype(np.float32)
    got, (hashes, bounds) = pool(texts, vectors), tokens(texts)
    for i in range(len(texts)):
        own = vectors[_row(hashes[bounds[i] : bounds[i + 1]])]
        if len(own):
            assert np.allclose(got[i, :SIZE], own.mean(axis=0), atol=1e-4)
            assert np.allclose(got[i, SIZE : 2 * SIZE], own.std(axis=0), atol=1e-3)
            assert np.isclose(got[i, 2 * SIZE], (own[:-1] * own[1:]).sum() / len(own), atol=1e-3)


def test_labels_of_one_kind_or_none(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (None, "c"), (1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 1), (None, 0), (7, 0), (2, None)], "doc_id long, quality int")
    assert {r.score for r in fit_quality_model(docs, labels).score(docs.withColumn("score", F.lit("x"))).collect()} == {1.0}
    assert {r.score for r in fit_quality_model(docs, labels.limit(0)).score(docs).collect()} == {0.5}
    assert fit_quality_model(docs.limit(0), labels).score(docs.limit(0)).collect() == []
