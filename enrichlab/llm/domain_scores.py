"""Cross-entropy difference: how much better a target model predicts a text than a background one.

Both models are bigram models over the same table of words and word pairs, with the
same smoothing; they differ only in whose texts they counted.  The table grows with
the texts and is never held as a whole.  Documents are dealt to pieces.  Each piece
sends its own words and pairs with their counts to hash ranges, where they are added
up, and gets the sums of just these entries back to score its documents.  No document
is scored with its own words: its counts are taken out of the model that they went into,
so that texts inside and outside the target set compare.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlab.llm.repeated_passages import pack, unpack
from enrichlab.llm.tables import read
from enrichlab.llm.words import Words, combine, split_words
from enrichlab.session import checkpoint_root, repartition_unions

#: Characters of text in a piece, on average.
PIECE_CHARS = 12 << 20
#: Bits of an entry's key.
KEY_BITS = 56
#: Weights of the pair, the single word and the uniform chance.
WEIGHTS = (0.6, 0.35, 0.05)


def _pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of neighbouring words of a text: the place of its second word, and its hash."""
    at, hashes = words.windows(2)
    return at + 1, combine(hashes, np.full(1, 2, np.uint64))


def _entries(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The key of each word and then of each pair, and the place of each pair's second word."""
    at, pairs = _pairs(words)
    return (np.concatenate([words.hashes, pairs]) >> np.uint64(64 - KEY_BITS)).view(np.int64), at


def _ranges(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each hash range starts in ascending keys, and the end."""
    return np.concatenate(([0], np.searchsorted(keys, np.arange(1, parts) * (2**KEY_BITS // parts)), [len(keys)]))


def _pack_counts(counts: np.ndarray) -> bytes:
    return pa.compress(counts.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpack_counts(packed: bytes, entries: int) -> np.ndarray:
    """One row for each entry: its counts in background and target texts."""
    planes = np.frombuffer(pa.decompress(packed, 16 * entries, "zstd", asbytes=True), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").reshape(-1, 2)


def _is_target(docs: pa.Table, targets: pa.Table) -> np.ndarray:
    return pc.is_in(docs.column("doc_id"), pc.drop_null(targets.column("doc_id"))).to_numpy()


def _count(parts: int):
    """Counts the words and pairs of one piece, by hash range, for target and other texts."""

    def run(docs: pa.Table, targets: pa.Table) -> pa.Table:
        rows = []
        if docs.num_rows:
            words = split_words(docs.column("text"), lower=True)
            target = _is_target(docs, targets)[words.text_of]
            found, at = _entries(words)
            keys, entry = np.unique(found, return_inverse=True)
            both = np.bincount(2 * entry + np.concatenate([target, target[at]]), minlength=2 * len(keys)).reshape(-1, 2)
            ends = _ranges(keys, parts)
            rows = [
                {"part": i, "piece": docs.column("piece")[0].as_py(), "keys": pack(keys[a:b]), "counts": _pack_counts(both[a:b])}
                for i, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if b > a
            ]
        return pa.Table.from_pylist(rows, pa.schema([("part", pa.int32()), ("piece", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())]))

    return run


def _merge(table: pa.Table) -> pa.Table:
    """Adds up one hash range and answers each piece with the sums of its entries; the first row has the range's totals."""
    keys = [unpack(k) for k in table.column("keys").to_pylist()]
    counts = np.concatenate([_unpack_counts(c, len(k)) for c, k in zip(table.column("counts").to_pylist(), keys, strict=True)])
    ends = np.cumsum([len(k) for k in keys])
    key = np.concatenate(keys)
    order = np.argsort(key, kind="stable")
    new = np.concatenate(([True], np.diff(key[order]) != 0))
    sums = np.add.reduceat(counts[order], np.flatnonzero(new), axis=0)
    entry = np.empty(len(key), np.int64)
    entry[order] = np.cumsum(new) - 1
    totals = np.zeros((3, len(keys)), np.int64)
    totals[:, 0] = len(sums), *sums.sum(axis=0)
    return pa.table({
        "part": table.column("part"), "piece": table.column("piece"),
        "counts": pa.array([_pack_counts(sums[entry[b - len(k) : b]]) for k, b in zip(keys, ends, strict=True)], pa.binary()),
        "entries": totals[0], "background": totals[1], "target": totals[2],
    })


def _score(parts: int, entries: int, totals: np.ndarray):
    """Scores the documents of one piece by the sums of its entries, less each document's own counts."""

    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        words = split_words(docs.column("text"), lower=True)
        losses = np.zeros((2, docs.num_rows))
        if len(words.hashes):
            found, at = _entries(words)
            keys, entry = np.unique(found, return_inverse=True)
            # Ranges and keys ascend alike.
            packed = answers.filter(pc.field("counts").is_valid()).sort_by("part").column("counts").to_pylist()
            sizes = np.diff(_ranges(keys, parts))
            counts = np.concatenate([_unpack_counts(c, n) for c, n in zip(packed, sizes[sizes > 0], strict=True)]).T
            text, target = words.text_of, _is_target(docs, answers)
            of = np.concatenate([text, text[at]]).astype(np.int64)
            _, which, own = np.unique(of * len(keys) + entry, return_inverse=True, return_counts=True)
            found = counts[:, entry]
            found[target[of].astype(int), np.arange(len(of))] -= own[which]
            single, pairs = found[:, : len(text)], found[:, len(text) :]
            others = np.repeat(totals[:, None], docs.num_rows, axis=1)
            others[target.astype(int), np.arange(docs.num_rows)] -= words.counts + np.maximum(words.counts - 1, 0)
            chance = WEIGHTS[1] * single / np.maximum(others, 1)[:, text] + WEIGHTS[2] / entries
            chance[:, at] += WEIGHTS[0] * pairs / np.maximum(single[:, at - 1], 1)
            total = np.concatenate([np.zeros((2, 1)), np.cumsum(-np.log(chance), axis=1)], axis=1)
            losses = (total[:, words.bounds[1:]] - total[:, words.bounds[:-1]]) / np.maximum(words.counts, 1)
        background, target = losses
        return pa.table({
            "doc_id": docs.column("doc_id"), "n_words": words.counts,
            "target_loss": target, "background_loss": background, "score": background - target,
        })

    return run


def score_domain(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Score every document by background loss minus target loss per word.

    The texts of `target_ids` (`doc_id`) make the target model, all others the background, and
    each is scored as if it had been left out.
    Reads `doc_id` and `text` and returns `doc_id`, `n_words`, both losses and `score`;
    above 0, a text is more like the target texts.  Texts without words score 0.
    Repeated rows keep their rows; other columns are ignored.
    """
    spark = repartition_unions(docs.sparkSession)
    checkpoint_root(spark)
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    chars = docs.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    piece = F.pmod(F.xxhash64("doc_id"), F.lit(chars // PIECE_CHARS + 1)).alias("piece")
    texts = docs.select(piece, "doc_id", "text").groupBy("piece")
    targets = target_ids.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType)).distinct().select(piece, "doc_id")
    answers = (
        texts.cogroup(targets.groupBy("piece")).applyInArrow(_count(parts), "part int, piece bigint, keys binary, counts binary")
        .groupBy("part").applyInArrow(_merge, "part int, piece bigint, counts binary, entries bigint, background bigint, target bigint")
        .checkpoint()
    )
    entries, *totals = (x or 0 for x in answers.agg(F.sum("entries"), F.sum("background"), F.sum("target")).first())
    known = answers.select("piece", "part", "counts").unionByName(targets, allowMissingColumns=True)
    return texts.cogroup(known.groupBy("piece")).applyInArrow(
        _score(parts, entries, np.maximum(totals, 1)),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words bigint, target_loss double, background_loss double, score double")


def cross_entropy_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document resembles those labelled good and harmless."""
    target = read(spark, data_dir, "labels").where("quality = 1 AND toxic = 0")
    return score_domain(read(spark, data_dir, "documents"), target)
