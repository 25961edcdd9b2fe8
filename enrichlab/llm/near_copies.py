"""Exact Jaccard self-join of documents on their sets of word n-grams.

The join is size-aware.  Every document becomes a set of n-gram hashes, and equal
sets become one node, so that exact copies cost one row.  Two linked sets always
share a signature:

* A small set lists its fixed-size subsets: itself, and itself less one n-gram.
* A large set writes to the inverted lists of its rarest n-grams: one more than it
  can lack in a linked set.  All sets order n-grams alike, so the rarest n-gram that
  two linked sets share is among these in both.

A set is small while linked sets become equal by taking at most one n-gram from
each (`small_limit`).  Small sets near the limit do both.  The sets of each list are
compared by sketches, which never miss a link, and what may be linked joins to a
family.  Each family is then scanned with the sets themselves, and every pair in it
that isn't connected yet is compared exactly.  Lists and families larger than `TILE`
are compared in blocks, so that no task holds a whole one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlab.llm.filters import KeyFilter
from enrichlab.llm.tables import read
from enrichlab.llm.words import combine, map_texts, mix, pieces, split_words
from enrichlab.operators.graph import connected_components
from enrichlab.session import checkpoint_root

#: Most sets of one list or family, less those of the other half, that are compared in one block.
TILE = 2048
#: Counters that tell common n-grams from rare ones.  N-grams that share a counter only make lists longer.
COUNTERS = 1 << 22
#: Rows in which a task's counters are sent.
SLICES = 64
#: Classes of set sizes for each step from a set to the largest one that it can be linked with.
SIZE_STEPS = 8
#: Most entries of inverted lists that one task sorts.
RANGE_ENTRIES = 1 << 22


def _apart(size: int, other: int, percent: int) -> int:
    """Most n-grams that two linked sets of these sizes can differ in."""
    return floor((100 - percent) * (size + other) / (100 + percent))


def _largest_partner(size: int, percent: int) -> int:
    return floor(100 * size / percent)


@cache
def small_limit(percent: int) -> int:
    """The largest size up to which subsets are listed.

    Up to it, linked sets become equal by taking at most one n-gram from each.
    """
    size = 0
    while True:
        n = size + 1
        fits = all(n - (n + s - _apart(n, s, percent)) / 2 < 2 for s in range(1, n + 1) if _largest_partner(s, percent) >= n)
        if n > 1000 or not fits:
            return size
        size = n


def shingle_sets(texts: pa.Array, words: int, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each text, one text after another, and each text's count.

    A text of fewer words has one n-gram, all its words; without words it has none.
    """
    found = split_words(texts, lower=lower)
    at, hashes = found.windows(words)
    counts = np.maximum(found.counts - words + 1, 0)
    short = np.flatnonzero((found.counts > 0) & (found.counts < words))
    if len(short):
        own = [found.hashes[found.bounds[i] : found.bounds[i + 1]] for i in short]
        whole = [np.uint64(len(x)) + np.bitwise_xor.reduce(combine(x, np.arange(len(x), dtype=np.uint64))) for x in own]
        hashes = np.insert(hashes, np.cumsum(counts)[short], mix(np.array(whole, np.uint64)))
        counts[short] = 1
    ends = np.cumsum(counts)
    new = np.ones(len(hashes), bool)
    for start, end in zip(ends - counts, ends, strict=True):
        hashes[start:end].sort()
    new[1:] = hashes[1:] != hashes[:-1]
    new[(ends - counts)[counts > 0]] = True
    total = np.concatenate(([0], np.cumsum(new)))
    return hashes[new], total[ends] - total[ends - counts]


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def _counter(grams: np.ndarray) -> np.ndarray:
    return (grams % np.uint64(COUNTERS)).astype(np.int64)


def _count(words: int):
    """Counts the texts that hold the n-grams of each counter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in pieces(batches):
            total += np.bincount(_counter(shingle_sets(batch.column("text"), words)[0]), minlength=COUNTERS)
        used = [(i, own) for i, own in enumerate(total.reshape(SLICES, -1)) if own.any()]
        yield pa.RecordBatch.from_arrays([
            pa.array([i for i, _ in used], pa.int32()),
            pa.array([pa.compress(own.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True) for _, own in used], pa.binary()),
        ], names=["slice", "counts"])

    return run


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the tasks' counters slice by slice; memory doesn't grow with the number of tasks."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for i, packed in zip(*(batch.column(c).to_pylist() for c in ("slice", "counts")), strict=True):
            own = total.setdefault(i, np.zeros(COUNTERS // SLICES, np.int64))
            planes = np.frombuffer(pa.decompress(packed, own.nbytes, "zstd", asbytes=True), np.uint8).reshape(8, -1)
            own += np.ascontiguousarray(planes.T).view(np.int64).ravel()
    # Past 2**31 texts, all are equally common.
    yield pa.RecordBatch.from_arrays([
        pa.array(list(total), pa.int32()),
        pa.array([np.minimum(own, 2**31 - 1).astype(np.int32).tobytes() for own in total.values()], pa.binary()),
    ], names=["slice", "counts"])


def common_grams(docs: DataFrame, words: int) -> np.ndarray:
    """How common the n-grams of each counter are in the column `text`."""
    found = (
        docs.select("text").mapInArrow(_count(words), "slice int, counts binary")
        .repartition("slice").mapInArrow(_add_counts, "slice int, counts binary").toArrow().to_pylist()
    )
    total = np.zeros((SLICES, COUNTERS // SLICES), np.int32)
    for row in found:
        total[row["slice"]] = np.frombuffer(row["counts"], np.int32)
    return total.ravel()


def signatures(grams: np.ndarray, counts: np.ndarray, percent: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of each set, and the number of the set that each belongs to."""
    limit = small_limit(percent)
    spread = mix(grams ^ np.uint64(0x5851F42D4C957F2D))
    owner = np.repeat(np.arange(len(counts)), counts)
    sums = _sums(spread, counts)
    small = np.flatnonzero((counts > 0) & (counts <= limit))
    inside = counts[owner] <= limit

    posts = 100 * counts // percent > limit
    # The sort is stable, so that equally common n-grams stay in the order of their hashes.
    order = np.argsort(owner << 32 | common[_counter(grams)], kind="stable")
    place = np.arange(len(grams)) - np.repeat(np.cumsum(counts) - counts, counts)
    rarest = order[posts[owner] & (place <= ((100 - percent) * counts // 100)[owner])]
    return (
        np.concatenate([mix(sums[small]), mix(sums[owner[inside]] - spread[inside]), spread[rarest]]),
        np.concatenate([small, owner[inside], owner[rarest]]),
    )


def sketches(grams: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Each set's size and a row of bits, at least two for each n-gram, that every n-gram flips one of.

    Two sets differ in at least as many n-grams as bits.  The two halves of a row,
    combined by XOR, are the set's row of half the length.
    """
    bits = 64 << np.ceil(np.log2(np.maximum(counts, 32) / 32)).astype(np.int64)
    ends = np.cumsum(bits)
    at = np.repeat(ends - bits, counts) + (mix(grams) & np.repeat(bits - 1, counts).astype(np.uint64)).astype(np.int64)
    rows = np.packbits((np.bincount(at, minlength=int(bits.sum())) & 1).astype(bool), bitorder="little").view(np.uint64)
    starts = (ends - bits) // 64
    return _slices(np.insert(rows, starts, counts.astype(np.uint64)), np.append(starts + np.arange(len(bits)), len(rows) + len(bits)) * 8)


def _nodes(batch: pa.RecordBatch, words: int, percent: int, common: np.ndarray) -> dict[str, object]:
    grams, counts = shingle_sets(batch.column("text"), words)
    node = mix(_sums(mix(grams), counts) + counts.astype(np.uint64)).view(np.int64)
    found, sets = signatures(grams, counts, percent, common)
    order = np.argsort(sets, kind="stable")
    ends = np.cumsum(np.bincount(sets, minlength=len(counts))) * 8
    return {
        "node": node, "n_shingles": counts,
        "signatures": _slices(found[order], np.concatenate(([0], ends))), "sketch": sketches(grams, counts),
    }


def _slices(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary array whose entries are consecutive slices of `values`."""
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))]
    ).cast(pa.binary())


def _size_classes(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Classes of set sizes; those of linked sets are at most `SIZE_STEPS` + 1 apart."""
    step = max(np.log(100 / percent), 1e-3) / SIZE_STEPS
    return np.minimum(np.log(np.maximum(sizes, 1)) / step, 2**16 - 1).astype(np.uint16)


def _deal(parts: int, percent: int):
    """Collects each batch's postings by list range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = batch.column("signatures")
            lengths = np.diff(np.frombuffer(data.buffers()[1], np.int32)[data.offset : data.offset + len(data) + 1]) // 8
            found = np.frombuffer(b"".join(data.to_pylist()), np.uint64)
            node = np.repeat(batch.column("node").to_numpy(), lengths)
            sizes = np.repeat(_size_classes(batch.column("n_shingles").to_numpy(), percent), lengths)
            part = (found % np.uint64(parts)).astype(np.uint16 if parts < 1 << 16 else np.int64)
            order = np.argsort(part, kind="stable")
            ends = np.concatenate(([0], np.cumsum(np.bincount(part, minlength=parts))))
            full = np.flatnonzero(np.diff(ends))
            # Within a range, 32 bits tell lists apart: a rare mix-up costs a comparison, not a link.
            short = (found >> np.uint64(32)).astype(np.uint32)
            yield pa.RecordBatch.from_arrays([
                pa.array(full, pa.int32()),
                _slices(short[order], ends * 4).take(pa.array(full)),
                _slices(node[order], ends * 8).take(pa.array(full)),
                _slices(sizes[order], ends * 2).take(pa.array(full)),
            ], names=["part", "signatures", "nodes", "sizes"])

    return run


def _lists(table: pa.Table) -> pa.Table:
    """The nodes of each inverted list in one range that has two or more; lists of the same nodes get the same name.

    A list is cut between sets where the next larger one is too large to be linked with any before it.
    """
    found, node, size = (
        np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        for name, kind in (("signatures", np.uint32), ("nodes", np.int64), ("sizes", np.uint16))
    )
    order = np.lexsort((node, size, found))
    found, node, size = found[order], node[order], size[order].astype(np.int64)
    new = np.concatenate(([True], (found[1:] != found[:-1]) | (node[1:] != node[:-1])))
    found, node, size = found[new], node[new], size[new]
    starts = np.flatnonzero(np.concatenate(([True], (found[1:] != found[:-1]) | (np.diff(size) > SIZE_STEPS + 1))))
    sizes = np.diff(np.append(starts, len(found)))
    names = np.add.reduceat(mix(node.view(np.uint64)), starts).view(np.int64)
    several = np.repeat(sizes > 1, sizes)
    names, node = np.repeat(names, sizes)[several], node[several]
    _, once = np.unique(np.stack([names, node]), axis=1, return_index=True)
    return pa.table({"component": names[once], "node": node[once]})


class Sets:
    """Sets as sorted n-gram hashes."""

    def __init__(self, values: list[bytes]):
        self.sets = [np.frombuffer(v, np.uint64) for v in values]
        self.sizes = np.array([len(s) for s in self.sets])

    def linked(self, at: int, near: np.ndarray, percent: int) -> np.ndarray:
        """Which of the sets `near` are linked with the set `at`."""
        own, sizes = self.sets[at], self.sizes
        flat = np.concatenate([self.sets[i] for i in near])
        place = np.minimum(np.searchsorted(own, flat), sizes[at] - 1)
        common = np.add.reduceat((own[place] == flat).astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
        return 100 * common >= percent * (sizes[near] + sizes[at] - common)


class Sketches:
    """Sets as `sketches`, by which some more of them look linked."""

    def __init__(self, values: list[bytes]):
        rows = [np.frombuffer(v, np.uint64) for v in values]
        self.sizes = np.array([r[0] for r in rows]).astype(np.int64)
        self.lengths = np.array([len(r) - 1 for r in rows])
        self.place = np.zeros(len(rows), np.int64)
        self.rows = {}
        for length in np.unique(self.lengths):
            own = np.flatnonzero(self.lengths == length)
            self.place[own] = np.arange(len(own))
            self.rows[length] = np.stack([rows[i][1:] for i in own])

    def linked(self, at: int, near: np.ndarray, percent: int) -> np.ndarray:
        """Which of the sets `near` may be linked with the set `at`."""
        own = self.rows[self.lengths[at]][self.place[at]]
        apart = np.zeros(len(near), np.int64)
        for length in np.unique(self.lengths[near]):
            these = self.lengths[near] == length
            short = min(length, len(own))
            others = np.bitwise_xor.reduce(self.rows[length][self.place[near[these]]].reshape(these.sum(), -1, short), axis=1)
            apart[these] = np.bitwise_count(others ^ np.bitwise_xor.reduce(own.reshape(-1, short), axis=0)).sum(axis=1)
        return (100 + percent) * apart <= (100 - percent) * (self.sizes[near] + self.sizes[at])


def _links(nodes: np.ndarray, sets: Sets | Sketches, percent: int) -> Iterator[tuple[int, int]]:
    """Edges that connect the linked sets of one block: each pair is compared unless it is connected already."""
    left, sizes = np.arange(len(nodes)), sets.sizes
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = left[(100 * np.minimum(sizes[left], sizes[at]) >= percent * np.maximum(sizes[left], sizes[at]))]
            if not len(near):
                continue
            linked = near[sets.linked(at, near, percent)]
            for i in linked:
                yield int(nodes[at]), int(nodes[i])
            queue += list(linked)
            left = left[~np.isin(left, linked)]


def _scan(kind: type[Sets | Sketches], percent: int):
    """Compares the sets of each block; rows arrive sorted by block, and a block may span batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[int, int, bytes]] = []
        edges: list[tuple[int, int]] = []

        def close() -> None:
            if len(kept) > 1:
                edges.extend(_links(np.array([k[1] for k in kept]), kind([k[2] for k in kept]), percent))
            kept.clear()

        def flush() -> pa.RecordBatch:
            rows = list(dict.fromkeys(edges))
            edges.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], pa.int64()) for i in (0, 1)], names=["a", "b"])

        for batch in batches:
            for key, node, value in zip(*(batch.column(c).to_pylist() for c in ("block", "node", "value")), strict=True):
                if kept and kept[0][0] != key:
                    close()
                kept.append((key, node, value))
            yield flush()
        close()
        yield flush()

    return run


def _blocks(groups: DataFrame, tile: int) -> DataFrame:
    """`groups` (`component`, `node`) with the blocks in which each node meets all others of its group."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / tile).alias("tiles"))
    # Tile i joins the blocks (i, j) and (j, i) for all j, so that every pair of tiles meets.
    own = F.pmod(F.xxhash64("node"), "tiles")
    blocks = F.transform(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1),
                         lambda other: F.xxhash64("component", F.least(own, other), F.greatest(own, other)))
    return groups.join(sizes, "component").select("node", blocks.alias("blocks"))


def _compare(sets: DataFrame, kind: type[Sets | Sketches], percent: int) -> DataFrame:
    """Edges between linked sets (`node`, `blocks`, `value`) that share a block."""
    return (
        sets.select(F.explode("blocks").alias("block"), "node", "value")
        .repartition("block").sortWithinPartitions("block")
        .mapInArrow(_scan(kind, percent), "a bigint, b bigint")
    )


def jaccard_components(docs: DataFrame, words: int = 3, percent: int = 90, tile: int = TILE) -> DataFrame:
    """Link documents whose n-gram sets have a Jaccard similarity of `percent`/100 or more.

    Reads `doc_id` and `text` and returns `doc_id`, `n_shingles` (the set's size) and
    `component_id`, the smallest doc_id that links lead to, the document's own
    included.  Documents without words (null, empty or blank text) link with nothing.
    Repeated doc_ids keep their rows; a null doc_id takes part in links, and names a
    component only if it has no other id.  Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    common = spark.sparkContext.broadcast(common_grams(docs, words))
    nodes = map_texts(
        docs.select("doc_id", "text"), lambda batch: _nodes(batch, words, percent, common.value),
        [("node", "bigint"), ("n_shingles", "bigint"), ("signatures", "binary"), ("sketch", "binary")], ["doc_id"],
    ).checkpoint()
    entries = nodes.agg(F.sum(F.length("signatures").cast("long"))).first()[0] or 0
    parts = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), entries // (8 * RANGE_ENTRIES))
    lists = (
        nodes.where("n_shingles > 0").select("node", "n_shingles", "signatures")
        .mapInArrow(_deal(parts, percent), "part int, signatures binary, nodes binary, sizes binary")
        .groupBy("part").applyInArrow(_lists, "component bigint, node bigint").distinct().checkpoint()
    )
    listed = KeyFilter(lists.select("node").distinct(), "node").likely(nodes.select("node", "sketch"))
    sketched = _blocks(lists, tile).join(listed.groupBy("node").agg(F.min("sketch").alias("value")), "node")
    families = connected_components(_compare(sketched, Sketches, percent), "a", "b")
    families = families.union(families.select("component", "component").distinct())
    # One document of each node brings its set; only those texts are read again.
    chosen = (
        nodes.select("node", "doc_id").join(_blocks(families, tile), "node")
        .groupBy("node", "blocks").agg(F.min("doc_id").alias("chosen_id"))
        .select("node", "chosen_id", "blocks").checkpoint()
    )
    texts = KeyFilter(chosen.select(F.col("chosen_id").alias("doc_id")), "doc_id").likely(docs.select("doc_id", "text"))
    sets = map_texts(
        texts.join(chosen, F.col("doc_id").eqNullSafe(F.col("chosen_id"))).select("node", "blocks", "text"),
        lambda batch: _set_bytes(batch, words), [("own", "bigint"), ("value", "binary")], ["node", "blocks"],
    ).where("node = own")
    linked = connected_components(_compare(sets, Sets, percent), "a", "b")
    named = (
        nodes.select("doc_id", "node", "n_shingles").join(linked, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    least = named.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "component", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def _set_bytes(batch: pa.RecordBatch, words: int) -> dict[str, object]:
    grams, counts = shingle_sets(batch.column("text"), words)
    own = mix(_sums(mix(grams), counts) + counts.astype(np.uint64)).view(np.int64)
    return {"own": own, "value": _slices(grams, np.concatenate(([0], np.cumsum(counts))) * 8)}


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents: three-word n-grams, similarity 0.9."""
    return jaccard_components(read(spark, data_dir, "documents"))
