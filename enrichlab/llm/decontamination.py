"""Find benchmark passages in documents with Wu-Manber multi-pattern search over words.

The patterns are the windows of ten consecutive words of each benchmark item.  A
shift table tells, for each block of three words, how far it lies at least from
the end of any pattern.  The search looks at one block in every stride of eight
words: if no pattern holds it, no pattern can end in that stride, and it is
skipped.  Elsewhere only positions with shift 0 remain; the block found there
selects a bucket of patterns, which are compared word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlab.llm.tables import read
from enrichlab.llm.words import PUNCTUATION, Words, combine, map_texts, split_words

WINDOW = 10
BLOCK = 3
TABLE_BITS = 18
#: Benchmark text that is searched for at once; larger benchmarks take further passes.
PASS_CHARS = 32_000_000


def _block(hashes: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """The hash of the `size` words that end at each position."""
    value = hashes[ends]
    for back in range(1, size):
        value = combine(hashes[ends - back], value)
    return value


class PatternGroup:
    """Search tables for all patterns of one length in words."""

    def __init__(self, patterns: np.ndarray, items: np.ndarray):
        self.length = patterns.shape[1]
        self.block = min(BLOCK, self.length)
        self.stride = self.length - self.block + 1
        flat, ends = patterns.ravel(), np.arange(len(patterns)) * self.length + self.length - 1
        self.shifts = np.full(1 << TABLE_BITS, self.stride, np.uint8)
        for shift in reversed(range(self.stride)):
            self.shifts[self._slot(_block(flat, ends - shift, self.block))] = shift
        suffix = _block(flat, ends, self.block)
        order = np.argsort(suffix, kind="stable")
        self.suffixes, self.patterns, self.items = suffix[order], patterns[order], items[order]

    @staticmethod
    def _slot(block: np.ndarray) -> np.ndarray:
        return (block >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First word and pattern number of every occurrence in a batch of texts."""
        hashes, n = words.hashes, len(words.hashes)
        looked = np.arange(self.length - 1, n, self.stride)
        shift = self.shifts[self._slot(_block(hashes, looked, self.block))]
        looked, shift = looked[shift < self.stride], shift[shift < self.stride].astype(np.int64)
        left = self.stride - shift
        ends = np.repeat(looked + shift - np.cumsum(left) + left, left) + np.arange(left.sum())
        ends = ends[ends < n]
        block = _block(hashes, ends, self.block)
        zero = self.shifts[self._slot(block)] == 0
        ends, block = ends[zero], block[zero]
        low, high = (np.searchsorted(self.suffixes, block, side) for side in ("left", "right"))
        starts = ends - self.length + 1
        inside = (low < high) & (words.text_of[starts] == words.text_of[ends])
        low, high, starts = low[inside], high[inside], starts[inside]
        found = []
        while len(low):
            same = np.ones(len(low), bool)
            for i in range(self.length):
                same[same] = self.patterns[low[same], i] == hashes[starts[same] + i]
            found.append((starts[same], low[same]))
            low = low + 1
            more = low < high
            low, high, starts = low[more], high[more], starts[more]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def build_patterns(texts: pa.Array, window: int = WINDOW) -> list[PatternGroup]:
    """Search tables for the windows of each item; an item of fewer words is one pattern."""
    words = split_words(texts, PUNCTUATION, lower=True)
    at, _ = words.windows(window)
    groups = [PatternGroup(words.hashes[at[:, None] + np.arange(window)], words.text_of[at])] if len(at) else []
    for length in range(1, window):
        items = np.flatnonzero(words.counts == length)
        if len(items):
            groups.append(PatternGroup(words.hashes[words.bounds[items][:, None] + np.arange(length)], items))
    return groups


def _search(batch: pa.RecordBatch, groups: list[PatternGroup], names: np.ndarray, first: bool) -> dict[str, object]:
    words = split_words(batch.column("text"), PUNCTUATION, lower=True)
    change = np.zeros(len(words.hashes) + 1, np.int64)
    pairs = []
    for group in groups:
        starts, patterns = group.occurrences(words)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + group.length, -1)
        pairs.append(np.stack([words.text_of[starts], group.items[patterns]]))
    hit = np.cumsum(change[:-1]) > 0
    if not first:  # hits of earlier passes count once
        for i, bits in enumerate(batch.column("hits").to_pylist()):
            if bits:
                hit[words.bounds[i] : words.bounds[i + 1]] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=words.counts[i]).astype(bool)
    n_hit = words.per_text(hit)
    items = [[] for _ in range(batch.num_rows)] if first else [list(x) for x in batch.column("item_ids").to_pylist()]
    for text, item in np.unique(np.concatenate(pairs, axis=1), axis=1).T if pairs else ():
        if names[item] is not None:
            items[text].append(names[item])
    return {
        "n_words": words.counts, "n_hit": n_hit, "item_ids": [sorted(set(x)) for x in items],
        "hits": [np.packbits(hit[words.bounds[i] : words.bounds[i + 1]]).tobytes() if n_hit[i] else b"" for i in range(batch.num_rows)],
    }


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, pass_chars: int = PASS_CHARS) -> DataFrame:
    """Search every document for passages of `benchmark` (`item_id`, `text`).

    Returns the columns of `docs` with `n_words`, `n_hit` (words inside an
    occurrence), `item_ids` (the occurring items, as sorted texts) and `hits` (a bit
    per word); these take the place of columns of the same name.  Null, empty and
    blank texts have no words, on either side.  Repeated items count once, and an
    item without an id marks words but isn't listed.  The benchmark reaches the
    tasks in passes of at most `pass_chars` characters or one item each.
    """
    items = benchmark.where(F.length("text") > 0).select(F.col("item_id").cast("string").alias("item"), "text")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-total // pass_chars) or 1
    found = docs
    for i in range(passes):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == i) if passes > 1 else items
        table = own.toArrow()
        groups = build_patterns(table.column("text"), window)
        shared = docs.sparkSession.sparkContext.broadcast((groups, np.array(table.column("item").to_pylist(), object)))
        found = map_texts(
            found, lambda batch, first=i == 0, shared=shared: _search(batch, *shared.value, first),
            [("n_words", "bigint"), ("n_hit", "bigint"), ("item_ids", "array<string>"), ("hits", "binary")], found.columns,
        )
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with their own columns, that hold no passage of the benchmark."""
    names = {c: f"own_{i}" for i, c in enumerate(docs.columns) if c != "text"}
    clean = find_benchmark_passages(docs.withColumnsRenamed(names), benchmark).where("n_hit = 0")
    return clean.select(*[F.col(names.get(c, c)).alias(c) for c in docs.columns])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the words and items of the benchmark that it holds."""
    found = find_benchmark_passages(
        read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "item_ids",
    )
