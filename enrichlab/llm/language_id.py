"""Language identification with a small convolutional network over bytes.

A text is cut into windows of a fixed number of bytes, all of it and not only its
beginning.  Filters of several widths slide over each window, the strongest answer of
each filter counts, and a softmax layer turns these into a probability for each
language.  A text's language is the one that its windows favour together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrichlab.llm.tables import read
from enrichlab.llm.words import map_texts, text_buffer

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 24
EMBEDDING = 8
#: Most labelled documents that the network learns from, shared out evenly to the languages.
MOST_DOCUMENTS = 8000
#: Most windows that are learnt from one document; they lie all over the text.
MOST_WINDOWS = 3
#: Windows that are worked on at once.
BATCH = 1024
UNKNOWN = "und"


def windows(data: np.ndarray, offsets: np.ndarray, chosen: np.ndarray | None = None) -> np.ndarray:
    """Windows of every text, or those `chosen`, one row of bytes each; zeros fill up a text's last one."""
    text, at = window_places(offsets) if chosen is None else chosen
    places = at[:, None] + np.arange(WINDOW)
    inside = places < offsets[1:][text][:, None]
    return np.where(inside, data[np.where(inside, places, 0)], 0) if len(data) else np.zeros((len(at), WINDOW), np.uint8)


def window_places(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text and the first byte of each window; an empty text has one too."""
    counts = np.maximum(1, -(-np.diff(offsets) // WINDOW))
    text = np.repeat(np.arange(len(counts)), counts)
    return text, offsets[:-1][text] + (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW


@dataclass
class ByteNetwork:
    """Byte embedding, one filter bank per width, and a softmax layer over the languages."""

    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    out: np.ndarray
    offset: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], rng: np.random.Generator) -> ByteNetwork:
        def draw(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        return cls(
            languages, draw(256, EMBEDDING, scale=0.5), [draw(w * EMBEDDING, FILTERS, scale=(w * EMBEDDING) ** -0.5) for w in WIDTHS],
            [np.zeros(FILTERS, np.float32) for _ in WIDTHS], draw(FILTERS * len(WIDTHS), len(languages), scale=0.1),
            np.zeros(len(languages), np.float32))

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, *self.biases, self.out, self.offset]

    def pooled(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest answer of each filter in each window, and where it is."""
        embedded = self.embedding[x].reshape(len(x), -1)
        best, places = [], []
        for width, filters, bias in zip(WIDTHS, self.filters, self.biases, strict=True):
            runs = np.lib.stride_tricks.sliding_window_view(embedded, width * EMBEDDING, axis=1)[:, ::EMBEDDING]
            answers = np.ascontiguousarray(runs).reshape(-1, width * EMBEDDING) @ filters
            answers = answers.reshape(len(x), -1, FILTERS)
            at = answers.argmax(axis=1)
            places.append(at)
            best.append(np.take_along_axis(answers, at[:, None], axis=1)[:, 0] + bias)
        return np.maximum(np.hstack(best), 0), np.hstack(places)

    def log_probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.out + self.offset
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's language and the mean probability that its windows give it."""
        data, offsets = text_buffer(texts)
        text, at = window_places(offsets)
        logs, chances = np.zeros((2, len(texts), len(self.languages)))
        for start in range(0, len(text), BATCH):
            own = slice(start, start + BATCH)
            found = self.log_probabilities(self.pooled(windows(data, offsets, (text[own], at[own])))[0])
            np.add.at(logs, text[own], found)
            np.add.at(chances, text[own], np.exp(found))
        best = logs.argmax(axis=1)
        score = chances[np.arange(len(texts)), best] / np.maximum(np.bincount(text, minlength=len(texts)), 1)
        return np.array(self.languages, object)[best], np.clip(score, 0, 1)


def slopes(net: ByteNetwork, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """The gradient of the mean cross-entropy for all weights; only the strongest places pass it on."""
    pooled, places = net.pooled(x)
    error = np.exp(net.log_probabilities(pooled))
    error[np.arange(len(y)), y] -= 1
    error /= len(y)
    back = (error @ net.out.T) * (pooled > 0)
    embedding = np.zeros_like(net.embedding)
    filters, biases = [], []
    for i, (width, own) in enumerate(zip(WIDTHS, net.filters, strict=True)):
        part = slice(i * FILTERS, (i + 1) * FILTERS)
        runs = x[np.arange(len(x))[:, None, None], places[:, part, None] + np.arange(width)]  # window, filter, byte
        filters.append(np.einsum("nf,nfd->df", back[:, part], net.embedding[runs].reshape(len(x), FILTERS, -1)))
        biases.append(back[:, part].sum(axis=0))
        np.add.at(embedding, runs, back[:, part, None, None] * own.T.reshape(1, FILTERS, width, EMBEDDING))
    return [embedding, *filters, *biases, pooled.T @ error, error.sum(axis=0)]


def train(x: np.ndarray, y: np.ndarray, languages: list[str], epochs: int = 6, rate: float = 4e-3) -> ByteNetwork:
    """Fit the network to windows `x` and language numbers `y` with Adam."""
    rng = np.random.default_rng(11)
    net = ByteNetwork.fresh(languages, rng)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights]
    step = 0
    for _ in range(max(epochs, 600 // max(1, len(x) // 64))):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 64)):
            step += 1
            for w, (m, v), slope in zip(net.weights, moments, slopes(net, x[rows], y[rows]), strict=True):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def fit_languages(docs: DataFrame, most_documents: int = MOST_DOCUMENTS) -> ByteNetwork | None:
    """Learn the languages of `docs` (`doc_id`, `text`, `lang`), or return None if none has one.

    Every language gives equally many documents, those with the smallest hashed ids, and at most
    `most_documents` are used together.  Rows without a text, id or language are ignored.
    """
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL AND doc_id IS NOT NULL")
    languages = known.select("lang").distinct().count()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    # The number of ids is bounded, so they can be broadcast at any scale.
    chosen = known.select("doc_id", "lang").withColumn("_place", place).where(F.col("_place") <= most_documents // max(languages, 1)).select("doc_id").distinct()

    def sample(batch: pa.RecordBatch) -> dict[str, object]:
        data, offsets = text_buffer(batch.column("text"))
        text, at = window_places(offsets)
        counts = np.bincount(text, minlength=batch.num_rows)
        order = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        # Equally many windows before each taken one.
        taken = (order + 1) * MOST_WINDOWS // counts[text] > order * MOST_WINDOWS // counts[text]
        found = windows(data, offsets, (text[taken], at[taken])).astype(np.uint8)
        ends = np.cumsum(np.bincount(text[taken], minlength=batch.num_rows))
        return {"windows": [found[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends, strict=True)]}

    rows = map_texts(
        known.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id"), sample, [("windows", "binary")], ["doc_id", "lang"],
    ).toArrow().sort_by([("doc_id", "ascending"), ("lang", "ascending")])
    if not rows.num_rows:
        return None
    found = [np.frombuffer(w, np.uint8).reshape(-1, WINDOW) for w in rows.column("windows").to_pylist()]
    names, numbers = np.unique(rows.column("lang").to_pylist(), return_inverse=True)
    return train(np.concatenate(found), np.repeat(numbers, [len(w) for w in found]), names.tolist())


def identify_languages(docs: DataFrame, net: ByteNetwork | None) -> DataFrame:
    """The columns of `docs`, `lang_pred` and its `score` from 0 to 1, which replace columns of these names.

    Null texts and texts without a letter are `und` with the score 0, and so is everything
    if there is no network.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def predict(batch: pa.RecordBatch) -> dict[str, object]:
        texts = batch.column("text")
        lettered = pc.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
        if shared.value is None or not len(texts):
            return {"lang_pred": [UNKNOWN] * len(texts), "score": np.zeros(len(texts))}
        names, score = shared.value.predict(texts)
        return {"lang_pred": np.where(lettered, names, UNKNOWN).tolist(), "score": np.where(lettered, score, 0)}

    return map_texts(docs, predict, [("lang_pred", "string"), ("score", "double")], docs.columns)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from learning."""
    docs = read(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    net = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), net).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
