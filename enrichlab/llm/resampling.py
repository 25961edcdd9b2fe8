"""Draw the documents that are most like a target corpus, by importance resampling.

Every word run of a text falls into one of a fixed number of buckets.  How often a
bucket occurs in the target and in the documents gives its gain, and a text's weight
is the sum of the gains of its runs.  Adding random noise from the Gumbel
distribution to the weights and taking the highest scores draws documents without
replacement in proportion to their weights.

The highest scores are ranked by parallel sorting by regular sampling.  Every task
sorts its own scores, regular samples of these runs give the borders of segments of
about equal size, each segment is brought together and sorted, and the number of rows
in the segments before it completes the ranks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import sha256
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrichlab.llm.tables import read
from enrichlab.llm.words import PUNCTUATION, map_texts, pieces, split_words
from enrichlab.session import checkpoint_root

BUCKETS = 10_000
#: Rows of a segment on average, until there are `MOST_SEGMENTS`; larger ones are sorted on disk.
SEGMENT_ROWS = 10_000
MOST_SEGMENTS = 4096
#: Samples for each segment.
SAMPLES = 32
#: Words of more bytes have their checksum taken one by one.
LONG_WORD = 48
RUN_BITS = 33

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
CRC_TABLE = np.arange(256, dtype=np.uint32)
for _ in range(8):
    CRC_TABLE = np.where(CRC_TABLE & 1, CRC_TABLE >> 1 ^ 0xEDB88320, CRC_TABLE >> 1).astype(np.uint32)


def extend_crc32(crc: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of many strings at once, each longer by one slice of `data`."""
    sizes = ends - starts
    order = np.argsort(-np.minimum(sizes, LONG_WORD + 1), kind="stable")
    long, short = np.split(order, [int((sizes > LONG_WORD).sum())])
    result = crc.copy()
    for i in long:
        result[i] = zlib.crc32(data[starts[i] : ends[i]], int(crc[i]))
    state, at, left = ~crc[short], starts[short], sizes[short]
    for step in range(int(left[0]) if len(left) else 0):
        n = int(np.searchsorted(-left, -step))
        own = state[:n]
        state[:n] = CRC_TABLE[(own ^ data[at[:n] + step]) & 255] ^ own >> 8
    result[short] = ~state
    return result


def text_features(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket and the text of every run of 1 to `longest` words, and each text's number of words."""
    words = split_words(texts, PUNCTUATION, lower=True)
    data, text_of = LOWER[words.data], words.text_of
    at, crc = np.arange(len(text_of)), np.zeros(len(text_of), np.uint32)
    found = []
    for more in range(longest):
        if more:
            inside = at + more < len(text_of)
            inside[inside] = text_of[at[inside] + more] == text_of[at[inside]]
            at, crc = at[inside], extend_crc32(crc[inside], np.full(1, 32, np.uint8), np.zeros(inside.sum(), int), np.ones(inside.sum(), int))
        crc = extend_crc32(crc, data, words.starts[at + more], words.ends[at + more])
        found.append((crc % np.uint32(buckets), text_of[at]))
    return *(np.concatenate(part) for part in zip(*found, strict=True)), words.counts


def bucket_counts(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in pieces(batches):
            total += np.bincount(text_features(batch.column("text"), longest, buckets)[0], minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "n"])

    sums = docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[sums.column("bucket").to_numpy()] = sums.column("n").to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target, smoothed by one."""
    n, all_source, all_target = len(source), float(source.sum()), float(target.sum())
    return np.array([
        floor(1000 * log((t + 1.0) * (all_source + n) / ((s + 1.0) * (all_target + n))))
        for s, t in zip(source.tolist(), target.tolist(), strict=True)
    ], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Thousandths of a Gumbel variate that `doc_id` and `seed` decide."""
    h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return floor(-1000 * log(-log((h + 0.5) / 4294967296)))


def rank_highest(scored: DataFrame, drawn: int) -> DataFrame:
    """Add `rank`: 1 to `drawn` for the highest `score`s, ties to the smaller `doc_id`, and null for all others.

    Rows need the number `_row` to tell repeated ones apart.
    """
    scored = scored.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)))
    order = [F.col("score").desc(), F.col("_id"), F.col("_row")]
    rows = scored.count()
    segments = min(rows // SEGMENT_ROWS + 1, MOST_SEGMENTS)
    stride = max(1, rows // (SAMPLES * segments))
    place = F.monotonically_increasing_id()
    run, within = F.shiftright(place, RUN_BITS), place.bitwiseAND(F.lit((1 << RUN_BITS) - 1))
    samples = (
        scored.select("score", "_id", "_row").sortWithinPartitions(*order)
        # Runs start at different places, so that many short ones are sampled as evenly as a few long ones.
        .where((within + run * 40503) % stride == 0).toArrow()
    )
    keys = [-samples.column("score").to_numpy(), samples.column("_id").to_numpy(), samples.column("_row").to_numpy()]
    ascending = np.lexsort(keys[::-1])
    splitters = [key[ascending[len(ascending) // segments :: max(1, len(ascending) // segments)][: segments - 1]] for key in keys]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = len(splitters[0])
        for batch in batches:
            own = [-batch.column("score").to_numpy(), batch.column("_id").to_numpy(), batch.column("_row").to_numpy()]
            together = np.lexsort([np.concatenate(pair) for pair in zip(splitters, own, strict=True)][::-1])
            segment = np.empty(len(together), np.int64)
            segment[together] = np.cumsum(together < first)
            yield batch.append_column("_segment", pa.array(segment[first:]))

    dealt = scored.mapInArrow(assign, f"{_ddl(scored)}, _segment bigint")
    counts = dict(dealt.groupBy("_segment").count().collect())
    before = np.concatenate(([0], np.cumsum([counts.get(i, 0) for i in range(segments)]))).tolist()
    used = F.element_at(F.array(*[F.lit(n) for n in before]), F.col("_segment").cast("int") + 1) < drawn
    position = F.row_number().over(Window.partitionBy("_segment").orderBy(*order))
    rank = position + F.element_at(F.array(*[F.lit(n) for n in before]), F.col("_segment").cast("int") + 1)
    ranked = dealt.where(used).withColumn("rank", rank.cast("long")).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    others = dealt.where(~used).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).drop("_id", "_segment")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """Draw `percent` of the documents of at least `least_words` words, those most like `target` likeliest.

    Reads `doc_id` (an integer) and `text` of `docs` and `text` of `target`, and returns a row for
    every row of `docs`: `doc_id`, `n_features`, `weight`, `score` and `rank` (1 for the first
    drawn, null for those not drawn).  A null or empty text has no words and the weight 0.
    Repeated rows are drawn each by itself; a null id comes after all others in a tie.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    gains = spark.sparkContext.broadcast(bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets)))

    def weigh(batch: pa.RecordBatch) -> dict[str, object]:
        found, text, words = text_features(batch.column("text"), longest, buckets)
        weight = np.zeros(batch.num_rows, np.int64)
        np.add.at(weight, text, gains.value[found])
        return {
            "n_words": words, "n_features": np.bincount(text, minlength=batch.num_rows), "weight": weight,
            "score": weight + np.array([noise(i, seed) for i in batch.column("doc_id").to_pylist()], np.int64),
        }

    fields = [(name, "bigint") for name in ("n_words", "n_features", "weight", "score")]
    scored = (
        map_texts(docs.select("doc_id", "text"), weigh, fields, ["doc_id"])
        .withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    )
    eligible = scored.where(F.col("n_words") >= least_words)
    ranked = rank_highest(eligible, eligible.count() * percent // 100)
    others = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts."""
    return resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
