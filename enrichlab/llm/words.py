"""Words and word windows of whole Arrow batches, as flat numpy arrays.

Everything that compares texts word by word works on 64-bit word hashes.  They
are computed for a whole batch at once, straight from Arrow's text buffer, in
blocks of bounded size, so that one very long text needs no more scratch memory
than many short ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

WHITESPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
#: ASCII bytes other than letters and digits; bytes of non-ASCII characters belong to words.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())

BLOCK_BYTES = 1 << 20
#: Text that is worked on at once.
PIECE_BYTES = 4 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15 | 3
_POWERS: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash for an ordered pair of hashes."""
    x = a * np.uint64(0xC2B2AE3D27D4EB4F)
    x += b * np.uint64(0x165667B19E3779F9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def _byte_values(separators: bytes, lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    if lower:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64."""
    if not _POWERS or len(_POWERS[0]) < n:
        _POWERS[:] = [
            np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(n, m, np.uint64))))
            for m in (_MULTIPLIER, pow(_MULTIPLIER, -1, 2**64))
        ]
    return _POWERS[0], _POWERS[1]


@dataclass
class Words:
    """All words of a batch of texts, in order."""

    data: np.ndarray  # the texts' bytes
    offsets: np.ndarray  # of each text in data, and the end
    starts: np.ndarray  # of each word in data
    ends: np.ndarray
    bounds: np.ndarray  # of each text in the arrays of words, and the end
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text_of(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.bounds) - 1, dtype=np.int32), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions at which `size` words of one text start, and the hashes of those windows."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        hashes, span = self.hashes, 1
        while span < size:  # two overlapping shorter windows make a longer one
            step = min(span, size - span)
            hashes, span = combine(hashes[:-step], hashes[step:]), span + step
        inside = np.ones(n, bool)
        for back in range(1, size):
            ends = self.bounds[1:-1] - back
            inside[ends[(ends >= 0) & (ends < n)]] = False
        # A text shorter than the window lets windows of earlier texts run past it.
        at = np.flatnonzero(inside)
        if (self.counts < size).any():
            last = np.repeat(self.bounds[1:], self.counts)
            at = at[at + size <= last[at]]
        return at, hashes[at]

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per word over each text."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def bytes_per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow text array and each text's offset in them; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False) -> Words:
    """Words are the longest runs of bytes that aren't separators; `lower` folds A-Z."""
    data, offsets = text_buffer(texts)
    apart = np.zeros(256, bool)
    apart[list(separators)] = True
    inside = ~apart[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][np.diff(offsets) > 0]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    last = inside
    last[:-1] &= ~inside[1:] | first[1:]
    ends = np.flatnonzero(last) + 1
    values = _byte_values(separators, lower)
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(starts, starts[at] + BLOCK_BYTES)))
        begin, end = int(starts[at]), int(ends[stop - 1])
        up, down = _powers(max(BLOCK_BYTES, end - begin))
        own = values[data[begin:end]]
        own *= up[: end - begin]
        hashes[at:stop] = np.add.reduceat(own, starts[at:stop] - begin) * down[starts[at:stop] - begin]
        at = stop
    hashes = mix(hashes)
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), hashes)


def pieces(batches: Iterator[pa.RecordBatch], most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `most` bytes of text, or one longer text."""
    for batch in batches:
        ends = text_buffer(batch.column("text"))[1][1:]
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def map_texts(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], dict[str, object]],
    fields: list[tuple[str, str]],
    keep: list[str],
) -> DataFrame:
    """The kept columns of `df` and those that `compute` makes from each batch of texts.

    A new column takes the place of a kept one of the same name.
    """
    names = {name for name, _ in fields}
    keep = [c for c in keep if c not in names]
    schema = T.StructType([df.schema[c] for c in keep] + [
        T.StructField(name, T._parse_datatype_string(kind)) for name, kind in fields
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            made = compute(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in keep] + [pa.array(made[name], ARROW[kind]) for name, kind in fields],
                names=keep + [name for name, _ in fields],
            )

    return df.mapInArrow(run, schema)


ARROW = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(), "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()), "array<bigint>": pa.list_(pa.int64()), "array<float>": pa.list_(pa.float32()),
}
