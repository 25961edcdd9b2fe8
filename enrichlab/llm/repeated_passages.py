"""Remove passages that repeat an earlier document, by grouping equal word windows.

A passage of the shortest length that counts, or longer, repeats exactly where all its
windows of that length do.  So every window is hashed, equal hashes meet in one group, and
all but those of the first document repeat a passage.  Windows are dealt to parts by a
prefix of variable length: one word is enough where few windows start with it, and
frequent beginnings are split by longer prefixes until a part fits in memory.
Neighbouring repeated windows join to maximal repeats in the text.

Before windows leave a task, only those of the first document there are kept open: the
others are known to repeat it.  A passage in a third of all documents so costs one window
per task rather than one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlab.llm.filters import KeyFilter
from enrichlab.llm.tables import read
from enrichlab.llm.words import Words, combine, map_texts, mix, pieces, split_words
from enrichlab.session import checkpoint_root

MIN_WORDS = 13
PREFIXES = (1, 2, 4)
BUCKETS = 1 << 14
#: Stands for a null doc_id, which counts as the largest.
LAST = 2**63 - 1


def pack(ascending: np.ndarray) -> bytes:
    """Ascending numbers as compressed differences, byte plane by byte plane."""
    steps = np.diff(ascending.astype(np.int64), prepend=np.int64(0)).view(np.uint8).reshape(-1, 8).T
    return len(ascending).to_bytes(8, "little") + pa.compress(steps.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    steps = np.frombuffer(pa.decompress(packed[8:], n * 8, "zstd", asbytes=True), np.uint8).reshape(8, n).T
    return np.cumsum(np.ascontiguousarray(steps).view(np.int64).ravel())


def _prefixes(words: Words, at: np.ndarray) -> Iterator[np.ndarray]:
    """The bucket of each suffix by its first one, two and four words."""
    hashes, span = words.hashes, 1
    for length in PREFIXES:
        while span < length:
            hashes, span = combine(hashes[:-span], hashes[span:]), span * 2
        yield (hashes[at] >> np.uint64(50)).astype(np.int64)


def _count_prefixes(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(PREFIXES), BUCKETS), np.int64)
        for batch in pieces(batches):
            words = split_words(batch.column("text"))
            at = words.windows(min_words)[0]
            for level, bucket in enumerate(_prefixes(words, at)):
                total[level] += np.bincount(bucket, minlength=BUCKETS)
        used = np.flatnonzero(total.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used])], names=["bucket", "suffixes"])

    return run


def _grow(min_words: int, parts: int, crowded: np.ndarray):
    """Deals each batch's suffixes to parts; repeats within the batch are settled on the spot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            batch = batch.take(pc.sort_indices(batch.column("doc_id")))
            ids = batch.column("doc_id").to_numpy()
            words = split_words(batch.column("text"))
            at, path = words.windows(min_words)
            if not len(at):
                continue
            text = words.text_of[at]
            order = np.argsort(path, kind="stable")
            ordered = path[order]
            head = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
            first = np.repeat(ids[text[order[head]]], np.diff(np.append(head, len(order))))
            settled = np.zeros(len(at), bool)
            settled[order] = ids[text[order]] > first

            part = path.copy()
            open_ = np.ones(len(at), bool)
            for level, bucket in enumerate(_prefixes(words, at)):
                fits = open_ & ~crowded[level][bucket]
                part[fits] = mix((bucket[fits] + (level << 32)).astype(np.uint64))
                open_ &= ~fits
            part = (part % np.uint64(parts)).astype(np.uint16 if parts < 1 << 16 else np.int64)

            for repeats in (False, True):
                own = np.flatnonzero(settled == repeats)
                own = own[np.argsort(part[own], kind="stable")] if not repeats else own
                ends = np.searchsorted(part[own], np.arange(parts + 1)) if not repeats else np.array([0, len(own)])
                rows = []
                for i in np.flatnonzero(np.diff(ends)):
                    mine = own[ends[i] : ends[i + 1]]
                    texts, counts = np.unique(text[mine], return_counts=True)
                    rows.append((
                        int(i) if not repeats else int(part[mine[0]]), b"" if repeats else path[mine].tobytes(),
                        pack(at[mine]), pack(ids[texts]), pack(words.bounds[texts]), pack(np.cumsum(counts)),
                    ))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, t) for x, t in zip(zip(*rows), [pa.int32(), *[pa.binary()] * 5], strict=True)],
                        names=["part", "paths", "words", "ids", "bounds", "counts"])

    return run


def _leaves(table: pa.Table, parts: int) -> pa.Table:
    """Positions at which a passage of an earlier document starts, packed by ranges of documents."""
    paths, ids, places = [], [], []
    for row in table.select(["paths", "words", "ids", "bounds", "counts"]).to_pylist():
        counts = np.diff(unpack(row["counts"]), prepend=0)
        paths.append(np.frombuffer(row["paths"], np.uint64))
        ids.append(np.repeat(unpack(row["ids"]), counts))
        places.append((unpack(row["words"]) - np.repeat(unpack(row["bounds"]), counts)).astype(np.uint32))
    settled = [i for i, p in enumerate(paths) if not len(p)]
    live = [i for i, p in enumerate(paths) if len(p)]
    out = [(ids[i], places[i]) for i in settled]
    if live:
        path, doc, place = (np.concatenate([x[i] for i in live]) for x in (paths, ids, places))
        order = np.lexsort((doc, path))
        path, doc, place = path[order], doc[order], place[order]
        head = np.flatnonzero(np.concatenate(([True], path[1:] != path[:-1])))
        repeats = doc > np.repeat(doc[head], np.diff(np.append(head, len(path))))
        out.append((doc[repeats], place[repeats]))
    doc, place = (np.concatenate([x[i] for x in out]) for i in (0, 1))
    part = mix(doc.astype(np.uint64)) % np.uint64(parts)
    order = np.lexsort((doc, part))
    part, doc, place = part[order], doc[order], place[order]
    ends = np.searchsorted(part, np.arange(parts + 1))
    rows = []
    for i in np.flatnonzero(np.diff(ends)):
        own = slice(ends[i], ends[i + 1])
        ids, counts = np.unique(doc[own], return_counts=True)
        rows.append({"part": int(i), "ids": pack(ids), "counts": pack(np.cumsum(counts)), "starts": place[own].tobytes()})
    return pa.Table.from_pylist(rows, pa.schema([("part", pa.int32()), ("ids", pa.binary()), ("counts", pa.binary()), ("starts", pa.binary())]))


def _by_document(table: pa.Table) -> pa.Table:
    """One row for each document of a range, with all its positions."""
    rows = table.select(["ids", "counts", "starts"]).to_pylist()
    doc = np.concatenate([np.repeat(unpack(r["ids"]), np.diff(unpack(r["counts"]), prepend=0)) for r in rows])
    place = np.frombuffer(b"".join(r["starts"] for r in rows), np.uint32)
    order = np.argsort(doc, kind="stable")
    doc, place = doc[order], place[order]
    head = np.flatnonzero(np.concatenate(([True], doc[1:] != doc[:-1])))
    ends = np.append(head, len(doc))[1:]
    return pa.table({
        "doc_id": doc[head],
        "starts": pa.array([place[a:b].tobytes() for a, b in zip(head, ends, strict=True)], pa.binary()),
    })


def _cut(batch: pa.RecordBatch, min_words: int) -> dict[str, object]:
    """Each text without the words of repeated passages; every text ends with a space here."""
    words = split_words(batch.column("text"))
    change = np.zeros(len(words.hashes) + min_words + 1, np.int64)
    if "starts" in batch.schema.names:
        for i, starts in enumerate(batch.column("starts").to_pylist()):
            if starts:
                at = np.frombuffer(starts, np.uint32).astype(np.int64)
                at = at[at + min_words <= words.counts[i]] + words.bounds[i]
                np.add.at(change, at, 1)
                np.add.at(change, at + min_words, -1)
    removed = np.cumsum(change)[: len(words.hashes)] > 0
    edge = np.zeros(len(words.data) + 1, np.int8)
    edge[words.starts[~removed]] = 1
    stop = words.ends[~removed] + 1
    edge[stop] -= 1
    keep = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    data = words.data.copy()
    data[words.ends] = 0x20
    sizes = words.bytes_per_text(keep)
    kept = data[keep].tobytes()
    ends = np.cumsum(sizes)
    return {
        "n_words": words.counts, "n_removed": words.per_text(removed),
        "text": [kept[a : b - 1].decode() if b > a else "" for a, b in zip(ends - sizes, ends, strict=True)],
    }


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Cut every passage of `min_words` words or more that a document with a smaller doc_id holds.

    Reads `doc_id` and `text` and returns `doc_id`, `n_words`, `n_removed` and `text`,
    the words that are left joined by one space.  All passages are judged on the
    texts as they came.  Null, empty and blank texts have no words.  A null doc_id
    counts as the largest; rows with the same doc_id count as one document, so they
    don't repeat each other.  Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.coalesce("doc_id", F.lit(LAST)).alias("doc_id"), "text")
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = (
        texts.select("text").mapInArrow(_count_prefixes(min_words), "bucket bigint, suffixes bigint")
        .groupBy("bucket").agg(F.sum("suffixes").alias("suffixes")).toArrow()
    )
    suffixes = np.zeros(len(PREFIXES) * BUCKETS, np.int64)
    suffixes[counts.column("bucket").to_numpy()] = counts.column("suffixes").to_numpy()
    suffixes = suffixes.reshape(len(PREFIXES), BUCKETS)
    crowded = suffixes > suffixes[0].sum() / (20 * parts)
    repeats = (
        texts.mapInArrow(_grow(min_words, parts, crowded),
                         "part int, paths binary, words binary, ids binary, bounds binary, counts binary")
        .groupBy("part").applyInArrow(lambda table: _leaves(table, parts), "part int, ids binary, counts binary, starts binary")
        .groupBy("part").applyInArrow(_by_document, "doc_id bigint, starts binary").checkpoint()
    )
    ended = texts.withColumn("text", F.concat("text", F.lit(" ")))
    fields = [("n_words", "bigint"), ("n_removed", "bigint"), ("text", "string")]
    listed = KeyFilter(repeats.select("doc_id"), "doc_id")
    cut = lambda batch: _cut(batch, min_words)
    return map_texts(listed.unlisted(ended), cut, fields, ["doc_id"]).union(
        map_texts(listed.likely(ended).join(repeats, "doc_id", "left"), cut, fields, ["doc_id"])
    ).withColumn("doc_id", F.nullif("doc_id", F.lit(LAST)))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier documents."""
    cleaned = remove_repeated_passages(read(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
