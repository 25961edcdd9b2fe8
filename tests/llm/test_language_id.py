"""The byte network learns languages, and its gradient is right."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from enrichlab.llm.language_id import (
    WINDOW, ByteNetwork, document_languages, fit_languages, identify_languages, slopes, windows,
)
from enrichlab.llm.tables import read
from enrichlab.llm.words import text_buffer

DOCS = "doc_id long, text string, lang string, score string"


def test_windows_cover_whole_texts():
    texts = ["a" * 300, "", None, "é" * 64, "b"]
    found = windows(*text_buffer(pa.array(texts)))
    assert [bytes(w).rstrip(b"\0").decode() for w in found] == ["a" * 128, "a" * 128, "a" * 44, "", "", "é" * 64, "b"]


def test_gradient_equals_small_steps():
    rng = np.random.default_rng(3)
    net = ByteNetwork.fresh(["a", "b", "c"], rng)
    for name in ("embedding", "out", "offset"):
        setattr(net, name, getattr(net, name).astype(float))
    net.filters, net.biases = ([w.astype(float) + 0.05 for w in part] for part in (net.filters, net.biases))
    x, y = rng.integers(0, 256, (5, WINDOW)), np.array([0, 2, 1, 1, 0])

    def loss():
        return -net.log_probabilities(net.pooled(x)[0])[np.arange(5), y].mean()

    for weight, slope in zip(net.weights, slopes(net, x, y), strict=True):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before, weight[at] = weight[at], weight[at] + 1e-6
        up = loss()
        weight[at] = before - 1e-6
        assert np.isclose((up - loss()) / 2e-6, slope[at], rtol=1e-3)
        weight[at] = before


def test_held_out_accuracy(spark, sf01):
    truth = read(spark, sf01, "documents").select("doc_id", "lang")
    got = document_languages(spark, sf01).join(truth, "doc_id").where("held_out AND lang_pred != 'und'")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_odd_rows(spark):
    rows = [(i, "le chat et la souris" if i % 2 else "the cat and the mouse", "fr" if i % 2 else "en", "x") for i in range(60)]
    rows += [(100, None, "fr", "x"), (101, "", None, "x"), (102, "12 + 34 !", "en", "x"), (None, "the mouse", None, "x"), (1, "the cat", "en", "x"),
             (103, "la souris et le chat " * 50_000, None, "x")]
    docs = spark.createDataFrame(rows, DOCS)
    got = identify_languages(docs, fit_languages(docs)).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    by_text = {r.text: r.lang_pred for r in got}
    assert [by_text[t] for t in (None, "", "12 + 34 !", "the mouse", rows[-1][1])] == ["und", "und", "und", "en", "fr"]
    none = spark.createDataFrame([], DOCS)
    assert fit_languages(none) is None and identify_languages(none, None).collect() == []
    assert identify_languages(docs, None).where("lang_pred != 'und'").isEmpty()
