"""Token ids of a corpus in grammar-compressed shards with random access.

Each shard holds the ids of consecutive documents, compressed by Re-Pair: the most
frequent pairs of neighbouring ids become new symbols, again and again, until that
hardly shortens the sequence.  A pair never crosses the end of a document, so any
document can be decoded alone from its slice of the sequence and the shard's rules.
The stored expansion lengths tell how many ids a slice stands for without decoding it.

The files are a Parquet table with a row for each shard, so that Spark writes and reads
them on any storage and finishes a write as a whole or not at all.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from enrichlab.llm.tables import read
from enrichlab.llm.words import pieces, text_buffer
from enrichlab.session import fresh_work_dir

END_ID = 2
#: New symbols of one pass, the fewest uses that pay for one, and the saving that ends the passes.
PASS_RULES = 2048
LEAST_USES = 16
LEAST_SAVING = 0.02
MOST_CACHED = 1_000_000
#: Length of the hashes by which pairs are counted.
SLOT_BITS = 18
#: Spaces between two visible characters: no token of byte-level BPE crosses the start of one.
BREAK = re.compile(r"(?<=\S) (?=\S)")
#: Latin and Cyrillic letters, as every version of Unicode has them.
LETTERS = "".join(chr(x) for x in (*range(0x250), *range(0x400, 0x482)) if chr(x).isalpha())
#: How tokens spell bytes, and a space among them.
BYTES, SPACE = ByteLevel(add_prefix_space=False, use_regex=False), "\u0120"


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the lists, one after another, and the bounds of each list in them."""
    return np.fromiter(chain.from_iterable(lists), "<u4"), np.cumsum([0, *map(len, lists)])


def joined(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Slices of `data`, one after another."""
    ends = np.cumsum(sizes)
    return data[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]


class Remembered:
    """Strings and their ids, each encoded once until too many are known.

    The ids of all known strings follow each other; `known` numbers the strings and `bounds` has their places.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.bounds = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def places(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each string start in `ids`, and how many they are."""
        strings = strings.dictionary_encode()
        distinct = strings.dictionary.to_numpy(zero_copy_only=False).tolist()
        number = np.array([self.known.get(x, -1) for x in distinct], np.int64)
        new = np.flatnonzero(number < 0)
        if len(self.known) + len(new) > MOST_CACHED:
            self._forget()
            new = np.arange(len(distinct))
        unknown, numbers = [distinct[i] for i in new.tolist()], range(len(self.known), len(self.known) + len(new))
        number[new] = numbers
        self.known.update(zip(unknown, numbers, strict=True))
        ids, bounds = flat(self.encode(unknown))
        self.bounds = np.concatenate([self.bounds, len(self.ids) + bounds[1:]])
        self.ids = np.concatenate([self.ids, ids])
        number = number[np.asarray(strings.indices)]
        return self.bounds[number], self.bounds[number + 1] - self.bounds[number]


class Encoder:
    """Encodes texts word by word and remembers the ids of words."""

    def __init__(self, specification: str):
        self.tokenizer = Tokenizer.from_str(specification)
        self.words, self.others = Remembered(self._merged), Remembered(self._encoded)

    def _encoded(self, texts: list[str]) -> list[list[int]]:
        return [self.tokenizer.encode(x, add_special_tokens=False).ids for x in texts]

    def _merged(self, words: list[str]) -> list[list[int]]:
        """The ids of words that follow a space: letters are never split, so their bytes can be merged at once."""
        merge = self.tokenizer.model.tokenize
        foreign = " ".join(x for x in words if not x.isascii())
        spelled = iter(BYTES.pre_tokenize_str(" " + foreign)[0][0].split(SPACE)[1:])
        return [[token.id for token in merge(SPACE + (x if x.isascii() else next(spelled)))] for x in words]

    def _after_space(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pieces that follow a space, and each one's bounds.

        The letters that a piece starts with are encoded apart from the rest: no token
        crosses from a letter to a digit, a mark or white space.
        """
        data, offsets = text_buffer(pieces)
        rest = np.asarray(pc.binary_length(pc.utf8_ltrim(pieces, LETTERS)))
        cut = offsets[1:] - rest
        follows = np.append(data, 0)[cut]  # the first byte after the letters
        apart = (cut > offsets[:-1]) & ((rest == 0) | (follows < 128))
        halves = np.append(np.stack([offsets[:-1], cut], axis=1).ravel(), offsets[-1:])
        halves = pa.LargeStringArray.from_buffers(len(halves) - 1, pa.py_buffer(halves), pa.py_buffer(data))
        chosen = 2 * np.arange(len(pieces))
        starts, sizes = np.zeros((2, len(pieces), 2), np.int64)
        starts[apart, 0], sizes[apart, 0] = self.words.places(halves.take(pa.array(chosen[apart])))
        rests = halves.take(pa.array(chosen[apart] + 1))
        whole = pc.binary_join_element_wise("", pieces.filter(pa.array(~apart)), " ").cast(rests.type)
        order = np.concatenate([np.flatnonzero(apart), np.flatnonzero(~apart)])
        starts[order, 1], sizes[order, 1] = self.others.places(pa.concat_arrays([rests, whole]))
        starts[:, 1] += len(self.words.ids)
        ids = joined(np.concatenate([self.words.ids, self.others.ids]), starts.ravel(), sizes.ravel())
        return ids, np.concatenate(([0], np.cumsum(sizes.sum(axis=1))))

    def encode_together(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, as the tokenizer gives them for each whole text, and the bounds of each text in them."""
        texts = texts.fill_null("").cast(pa.string())
        split = pc.split_pattern(texts, " ")
        pieces = split.flatten().dictionary_encode()
        inner = np.asarray(pc.binary_length(pc.utf8_trim_whitespace(pieces.dictionary)))
        odd = (inner == 0) | (inner < np.asarray(pc.binary_length(pieces.dictionary)))
        if odd.any():
            # Next to other white space, a single space may belong to a longer token.
            rows = np.unique(np.searchsorted(split.offsets, np.flatnonzero(odd[np.asarray(pieces.indices)]), "right") - 1)
            again = pa.array([BREAK.split(x) for x in texts.take(pa.array(rows)).to_pylist()], split.type)
            order = np.arange(len(texts))
            order[rows] = len(texts) + np.arange(len(rows))
            split = pa.concat_arrays([split, again]).take(pa.array(order))
            pieces = split.flatten().dictionary_encode()
        offsets, piece = np.asarray(split.offsets), np.array(pieces.indices, np.int64)
        heads = offsets[:-1]  # no space stands before the first piece of a text
        first, first_bounds = flat(self._encoded(pieces.dictionary.take(pa.array(piece[heads])).to_pylist()))
        follows = np.ones(len(piece), bool)
        follows[heads] = False
        used = np.bincount(piece[follows], minlength=len(pieces.dictionary)) > 0
        ids, bounds = self._after_space(pieces.dictionary.filter(pa.array(used)))
        piece = (np.cumsum(used) - 1)[piece]
        piece[heads] = len(bounds) - 1 + np.arange(len(heads))
        bounds = np.concatenate([bounds, len(ids) + first_bounds[1:]])
        sizes = np.diff(bounds)[piece]
        ids = joined(np.concatenate([ids, first]), bounds[piece], sizes)
        return ids, np.concatenate(([0], np.cumsum(sizes)))[offsets]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        ids, bounds = self.encode_together(pa.array(texts, pa.string()))
        return [ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]


@lru_cache(1)
def encoder_for(specification: str) -> Encoder:
    """One encoder for each Python worker, so that tasks share what it remembers."""
    return Encoder(specification)


def slots_of(pairs: np.ndarray) -> np.ndarray:
    """A short hash of each pair."""
    return ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def compress(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Re-Pair over documents at `bounds`: the sequence, its bounds, the rules' pairs and the first new symbol."""
    first = int(ids.max()) + 1 if len(ids) else 0
    sequence, rules = ids.astype(np.uint64), []
    last = np.zeros(len(ids), bool)
    last[bounds[1:] - 1] = True
    symbols = first
    while len(sequence) > 1:
        pairs = sequence[:-1] << np.uint64(32) | sequence[1:]
        # Pairs are first counted by a short hash, so that only those that may be frequent are sorted.
        slot = slots_of(pairs)
        slot[last[:-1]] = 1 << SLOT_BITS  # no pair crosses the end of a document
        slots = np.bincount(slot, minlength=(1 << SLOT_BITS) + 1)
        slots[-1] = 0
        least = max(LEAST_USES, int(np.partition(slots, -PASS_RULES)[-PASS_RULES]) * 3 // 4)
        while True:
            at = np.flatnonzero((slots >= least)[slot])
            found, uses = np.unique(pairs[at], return_counts=True)
            often = np.flatnonzero(uses >= least)
            if len(often) >= PASS_RULES or least == LEAST_USES:
                break
            least = max(LEAST_USES, least // 2)
        if len(often) > PASS_RULES:
            often = often[np.argsort(-uses[often], kind="stable")[:PASS_RULES]]
        if not len(often):
            break
        # Of pairs with the same hash, one becomes a symbol now and the others in later passes.
        chosen = found[often]
        own, at_first = np.unique(slots_of(chosen), return_index=True)
        chosen = chosen[at_first]
        rule_of = np.zeros(len(slots), np.int64)
        rule_of[own] = np.arange(len(chosen))
        rule = rule_of[slot[at]]
        same = chosen[rule] == pairs[at]
        at, rule = at[same], rule[same]
        # Of overlapping pairs in a row, every other one is replaced.
        run = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1] + 1)))
        turn = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
        at, rule = at[turn % 2 == 0], rule[turn % 2 == 0]
        rules.append(np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], axis=1))
        sequence[at] = rule.astype(np.uint64) + np.uint64(symbols)
        last[at] = last[at + 1]
        keep = np.ones(len(sequence), bool)
        keep[at + 1] = False
        sequence, last = sequence[keep], last[keep]
        symbols += len(chosen)
        if len(at) < LEAST_SAVING * len(keep):
            break
    pairs = np.concatenate(rules) if rules else np.zeros((0, 2))
    return sequence.astype("<u4"), np.concatenate(([0], np.flatnonzero(last) + 1)), pairs.astype("<u4"), first


def expansions(rules: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids that each new symbol stands for, one after another, and their lengths."""
    data, known = rules.astype("<u4").tobytes(), []
    for at, (left, right) in enumerate(rules.tolist()):
        known.append(
            (known[left - first] if left >= first else data[8 * at : 8 * at + 4])
            + (known[right - first] if right >= first else data[8 * at + 4 : 8 * at + 8])
        )
    return np.frombuffer(b"".join(known), "<u4"), np.array([len(k) // 4 for k in known], "<u4")


def decode(sequence: np.ndarray, expanded: np.ndarray, lengths: np.ndarray, first: int) -> np.ndarray:
    """The ids of a shard's sequence or of any slice of it."""
    new = sequence >= first
    symbol = np.where(new, sequence.astype(np.int64) - first, 0)
    if not new.any():
        return sequence
    sizes = np.where(new, lengths.astype(np.int64)[symbol], 1)
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    ends = np.cumsum(sizes)
    source = np.repeat(np.where(new, starts[symbol], 0) - (ends - sizes), sizes) + np.arange(ends[-1])
    out = expanded[np.minimum(source, len(expanded) - 1)]
    out[(ends - 1)[~new]] = sequence[~new]
    return out


def _write_shards(specification: Broadcast, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = encoder_for(specification.value), TaskContext.get().partitionId()
        for number, batch in enumerate(pieces(batches)):
            ids, bounds = encoder.encode_together(batch.column("text"))
            ids, bounds = np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
            sequence, places, rules, first = compress(ids, bounds)
            row = {
                "shard": part << 33 | number, "n_tokens": int(bounds[-1]), "doc_ids": batch.column("doc_id").to_pylist(),
                "places": places.tolist(), "first_symbol": first, "rules": rules.tobytes(),
                "lengths": expansions(rules, first)[1].tobytes(), "sequence": sequence.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row], SHARD)

    return run


SHARD = pa.schema([
    ("shard", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("places", pa.list_(pa.int64())),
    ("first_symbol", pa.int64()), ("rules", pa.binary()), ("lengths", pa.binary()), ("sequence", pa.binary()),
])
SHARD_TYPES = (
    "shard bigint, n_tokens bigint, doc_ids array<bigint>, places array<bigint>, first_symbol bigint, "
    "rules binary, lengths binary, sequence binary"
)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every text of `docs` (`doc_id`, `text`) and write the shards to a new folder.

    Documents follow each other by doc_id, null first; of repeated ids, by text.  Each
    ends with `end_id`; a null or empty text has only that.
    The tokenizer's file is read here and sent to the tasks.
    """
    specification = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text())
    (
        docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
        .mapInArrow(_write_shards(specification, end_id), SHARD_TYPES).write.parquet(folder)
    )


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
            expanded, lengths = expansions(rules, row["first_symbol"])
            sequence, places = np.frombuffer(row["sequence"], "<u4"), row["places"]
            sizes = np.ones(len(sequence), np.int64)
            new = sequence >= row["first_symbol"]
            sizes[new] = lengths[sequence[new].astype(np.int64) - row["first_symbol"]]
            bounds = np.concatenate(([0], np.cumsum(sizes)))[places]
            data = memoryview(decode(sequence, expanded, lengths, row["first_symbol"]).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([
                pa.array([row["shard"]] * (len(bounds) - 1), pa.int64()), pa.array(row["doc_ids"], pa.int64()), pa.array(bounds[:-1]),
                pa.array(np.diff(bounds)), pa.array([zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.int64()),
            ], names=["shard", "doc_id", "inside", "n_tokens", "ids_crc32"])


def summarize_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode all shards: for each document its first position in the corpus, its ids and their checksum."""
    shards = spark.read.parquet(folder)
    # One row for each shard of several million ids.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))
    documents = shards.mapInArrow(_read_shards, "shard bigint, doc_id bigint, inside bigint, n_tokens bigint, ids_crc32 bigint")
    return documents.join(starts, "shard").select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def grammar_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and return what reading them back gives."""
    folder = fresh_work_dir(spark, "tokens")
    write_token_files(read(spark, data_dir, "documents"), folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return summarize_token_files(spark, folder)
