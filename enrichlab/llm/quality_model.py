"""Quality classifier on random-indexing word vectors and a two-layer network.

Random indexing gives each token a sparse random index vector, and a token's word
vector is the sum of the index vectors of its neighbours all over the corpus.  All
documents take part, and since tokens are hashed to a fixed number of rows, the
vectors have a fixed size.  A document is the mean and the spread of its tokens'
vectors, with how alike neighbours are.  A network with one hidden layer learns the
labels from that, and a temperature fitted on rows that it didn't learn from turns
its output into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlab.llm.tables import read
from enrichlab.llm.words import PUNCTUATION, WHITESPACE, map_texts, mix, pieces, split_words

ROWS = 1 << 15
SIZE = 32
NEIGHBOURS = (1, 2)
#: Most labelled documents that the network learns from: those with the smallest hashed ids.
MOST_LABELS = 20_000
HIDDEN = 32
SLICE = 1 << 17
#: Everything but ASCII punctuation, so that runs of punctuation become tokens.
NOT_PUNCTUATION = bytes(b for b in range(256) if b not in PUNCTUATION or b in WHITESPACE)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and runs of punctuation, in order, and each text's bounds in them."""
    words, marks = split_words(texts, PUNCTUATION), split_words(texts, NOT_PUNCTUATION)
    hashes = np.empty(len(words.hashes) + len(marks.hashes), np.uint64)
    hashes[np.arange(len(words.hashes)) + np.searchsorted(marks.starts, words.starts)] = words.hashes
    hashes[np.arange(len(marks.hashes)) + np.searchsorted(words.starts, marks.starts)] = marks.hashes
    return hashes, words.bounds + marks.bounds


def _row(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(ROWS)).astype(np.int64)


def _index_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums index vectors of neighbours by token row, over all texts of a task."""
    total = np.zeros(ROWS * SIZE)
    for batch in pieces(batches):
        hashes, bounds = tokens(batch.column("text"))
        text = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
        for start in range(0, len(hashes), SLICE * 8):
            own = slice(start, start + SLICE * 8 + max(NEIGHBOURS))
            row, place, of = _row(hashes[own]) * SIZE, mix(hashes[own]), text[own]
            dims = [((place >> np.uint64(s)) % np.uint64(SIZE)).astype(np.int64) for s in (0, 20)]
            signs = [1.0 - 2.0 * ((place >> np.uint64(s)) & np.uint64(1)).astype(float) for s in (40, 41)]
            for step in NEIGHBOURS:
                near = np.flatnonzero(of[:-step] == of[step:])
                near = near[near < SLICE * 8]
                for dim, sign in zip(dims, signs, strict=True):
                    total += np.bincount(row[near] + dim[near + step], sign[near + step], len(total))
                    total += np.bincount(row[near + step] + dim[near], sign[near], len(total))
    for part, values in enumerate(total.reshape(64, -1)):
        yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([values.astype(np.float32).tobytes()])], names=["part", "sums"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the tasks' sums part by part; memory doesn't grow with the number of tasks."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, sums in zip(*(batch.column(c).to_pylist() for c in ("part", "sums")), strict=True):
            total[part] = total.get(part, 0) + np.frombuffer(sums, np.float32).astype(float)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(total), pa.int64()), pa.array([v.astype(np.float32).tobytes() for v in total.values()], pa.binary())],
        names=["part", "sums"])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """A unit vector for each token row, from all documents."""
    parts = (
        docs.select("text").mapInArrow(_index_neighbours, "part bigint, sums binary")
        .repartition("part").mapInArrow(_add_up, "part bigint, sums binary").toArrow()
    )
    vectors = np.zeros((64, ROWS * SIZE // 64), np.float32)
    for part, sums in zip(*(parts.column(c).to_pylist() for c in ("part", "sums")), strict=True):
        vectors[part] = np.frombuffer(sums, np.float32)
    vectors = vectors.reshape(ROWS, SIZE)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The features of each text: mean, spread, likeness of neighbours and logarithmic length."""
    hashes, bounds = tokens(texts)
    rows, counts = _row(hashes), np.diff(bounds)
    sums = np.zeros((len(counts), 2 * SIZE + 1), np.float32)
    for start in range(0, len(rows), SLICE):
        own = vectors[rows[start : start + SLICE + 1]]
        alike = np.einsum("ij,ij->i", own[:-1], own[1:])
        own = own[:SLICE]
        alike = np.append(alike, 0)[: len(own)]
        ends = bounds[1:][(bounds[1:] > start) & (bounds[1:] <= start + len(own)) & (counts > 0)] - 1 - start
        alike[ends] = 0  # the next token belongs to another text
        first = int(np.searchsorted(bounds, start, "right")) - 1
        last = int(np.searchsorted(bounds, start + len(own), "left"))
        texts_here = np.arange(first, last)[counts[first:last] > 0]
        heads = np.maximum(bounds[texts_here] - start, 0)
        sums[texts_here] += np.add.reduceat(np.hstack([own, own * own, alike[:, None]]), heads, axis=0)
    n = np.maximum(counts, 1)[:, None]
    mean, square = sums[:, :SIZE] / n, sums[:, SIZE : 2 * SIZE] / n
    return np.hstack([mean, np.sqrt(np.maximum(square - mean**2, 0)), sums[:, -1:] / n, np.log1p(counts)[:, None] / 10]).astype(np.float32)


@dataclass
class Network:
    """Standardised features, one hidden layer, a logit and its temperature."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return (np.tanh((x - self.centre) / self.scale @ w1 + b1) @ w2 + b2)[:, 0]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def _loss(logits: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - y * logits))


def train(x: np.ndarray, y: np.ndarray, epochs: int = 60, rate: float = 3e-3, decay: float = 1e-4) -> Network:
    """Fit the network with Adam on four fifths of the rows, and its temperature on the rest."""
    rng = np.random.default_rng(7)
    order = rng.permutation(len(x))
    aside, used = order[: len(x) // 5], order[len(x) // 5 :]
    x, y = x.astype(float), y.astype(float)
    net = Network(x[used].mean(axis=0), x[used].std(axis=0) + 1e-3, [
        rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, (HIDDEN, 1)), np.zeros(1),
    ])
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in net.weights]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(used), max(1, len(used) // 128)):
            step += 1
            own = (x[rows] - net.centre) / net.scale
            hidden = np.tanh(own @ net.weights[0] + net.weights[1])
            error = (1 / (1 + np.exp(-np.clip(hidden @ net.weights[2] + net.weights[3], -30, 30))) - y[rows, None]) / len(rows)
            back = error @ net.weights[2].T * (1 - hidden**2)
            for w, (m, v), slope in zip(net.weights, moments, (own.T @ back, back.sum(0), hidden.T @ error, error.sum(0)), strict=True):
                slope = slope + decay * w
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(aside):
        logits = net.logits(x[aside])
        net.temperature = min(np.geomspace(0.5, 10, 60), key=lambda t: _loss(logits / t, y[aside]))
    return net


@dataclass
class QualityModel:
    """Scores texts; without labels of both kinds, every text gets the share of good labels."""

    vectors: np.ndarray
    network: Network | None
    share: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        if self.network is None:
            return np.full(len(texts), self.share)
        return self.network.probabilities(pool(texts, self.vectors))

    def score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """The columns of `docs` and the probability that each text is good, in `column`."""
        shared = docs.sparkSession.sparkContext.broadcast(self)
        return map_texts(
            docs, lambda batch: {column: shared.value.probabilities(batch.column("text"))}, [(column, "double")], docs.columns)


def fit_quality_model(docs: DataFrame, labels: DataFrame, most_labels: int = MOST_LABELS) -> QualityModel:
    """Learn `labels.quality` (1 good, 0 bad) from the texts of `docs`.

    Word vectors come from all documents, the network from at most `most_labels`
    labelled ones.  Null and empty texts are texts without tokens and can be learnt
    from too.  Null labels and ids are ignored; of conflicting labels the lower counts.
    """
    vectors = word_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    chosen = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels)
    )
    # At most `most_labels` pairs of numbers: small enough to broadcast at any scale.
    rows = map_texts(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"),
        lambda batch: {"x": list(pool(batch.column("text"), shared.value))}, [("x", "array<float>")], ["doc_id", "quality"],
    ).toArrow().sort_by("doc_id")
    shared.destroy()
    y = rows.column("quality").to_numpy().astype(float)
    share = float(y.mean()) if len(y) else 0.5
    if len(np.unique(y)) < 2:
        return QualityModel(vectors, None, share)
    return QualityModel(vectors, train(np.stack(rows.column("x").to_numpy()), y), share)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document; a fifth of the labels is held out from learning."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality_model(docs, read(spark, data_dir, "labels").where(~held_out))
    return model.score(docs).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
