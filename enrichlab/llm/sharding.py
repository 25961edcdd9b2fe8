"""Balanced shards by consistent hashing with bounded loads.

Every shard has several points on a ring, and a document belongs to the first point
clockwise of its hash.  Shards hold a fixed number of documents; what overflows a
full shard continues clockwise to the next one with room.  Sizes are so equal to
within one document, while a change of the number of shards moves few documents.

Documents are never walked one by one.  All documents between two points share
their way around the ring, so it is enough to count them per arc, to let the
counts flow on the driver (a few numbers per arc, however large the corpus), and to
give each document the shard that its rank within its arc falls to.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrichlab.llm.tables import read

POINTS = 32
#: Documents that are ranked in one group.
GROUP_ROWS = 50_000


def ring_points(shards: int, points: int, cells: int) -> list[tuple[int, int]]:
    """The ring's taken cells in order, each with its shard; a cell taken twice keeps the lower shard.

    A point keeps its place on the ring when the ring is cut into more cells.
    """
    taken: dict[int, int] = {}
    for shard in range(shards):
        for point in range(points):
            cell = int.from_bytes(blake2b(f"{shard}/{point}".encode(), digest_size=8).digest(), "big") * cells >> 64
            taken.setdefault(cell, shard)
    return sorted(taken.items())


def fill_shards(owners: list[int], counts: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Let the documents of each arc flow clockwise until all have a place.

    Returns runs of (arc, first rank, end rank, shard, first slot).  Shards hold
    equal numbers, the first ones one more where the total doesn't divide.
    """
    total = sum(counts)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used = [0] * shards
    waiting = [[(arc, 0, count)] if count else [] for arc, count in enumerate(counts)]
    runs = []
    while any(waiting):
        moved: list[list[tuple[int, int, int]]] = [[] for _ in waiting]
        for at, queue in enumerate(waiting):
            shard = owners[at]
            for arc, start, end in queue:
                taken = min(end - start, room[shard] - used[shard])
                if taken:
                    runs.append((arc, start, start + taken, shard, used[shard]))
                    used[shard] += taken
                if start + taken < end:
                    moved[(at + 1) % len(waiting)].append((arc, start + taken, end))
        waiting = moved
    return runs


def assign_shards(docs: DataFrame, shards: int = 16, points: int = POINTS) -> DataFrame:
    """Put every document into one of `shards` shards of equal numbers of documents.

    Returns the columns of `docs` with `size` (UTF-8 bytes of the text and 1),
    `text_crc32`, `shard` and `slot`, which counts from 0 without gaps in each shard;
    these take the place of columns of the same name.  The place on the ring comes
    from `doc_id`; a null id has one too.  A null text counts as empty.  Repeated rows
    all get a place, as far from each other as their shard allows.
    """
    spark = docs.sparkSession
    cells = 1 << max(10, (8 * shards * points - 1).bit_length())
    taken = ring_points(shards, points, cells)
    arc_of, arc = [], 0
    for cell in range(cells):
        while arc < len(taken) and taken[arc][0] < cell:
            arc += 1
        arc_of.append(arc % len(taken))
    text = F.coalesce("text", F.lit(""))
    groups = docs.count() // (len(taken) * GROUP_ROWS) + 1
    placed = (
        docs.withColumns({"size": (F.octet_length(text) + 1).cast("long"), "text_crc32": F.crc32(text.cast("binary"))})
        .withColumns({
            "_arc": F.element_at(F.expr(f"array({','.join(map(str, arc_of))})"),
                                 F.shiftrightunsigned(F.xxhash64("doc_id"), 65 - cells.bit_length()).cast("int") + 1),
            "_group": F.pmod(F.xxhash64("doc_id", "text_crc32", F.lit(1)), F.lit(groups)),
        })
    )
    counts = placed.groupBy("_arc", "_group").count()
    sums = {r["_arc"]: r["n"] for r in counts.groupBy("_arc").agg(F.sum("count").alias("n")).collect()}
    runs = fill_shards([shard for _, shard in taken], [sums.get(i, 0) for i in range(len(taken))], shards)
    # At most one run for each arc and one more for each shard that fills up.
    values = ",".join(str(run) for run in runs) or "(0, 0, 0, 0, 0)"
    places = spark.sql(f"SELECT * FROM VALUES {values} AS runs(_arc, _start, _end, shard, _slot)")
    before = Window.partitionBy("_arc").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    # First all rows, then all first copies of them, and so on: copies lie apart and the order has no pattern.
    copies = Window.partitionBy("_arc", "_group", "doc_id", "text_crc32", "size").orderBy("size")
    order = Window.partitionBy("_arc", "_group").orderBy("_copy", F.xxhash64("doc_id", F.lit(2)), "doc_id", "text_crc32", "size")
    return (
        placed.drop("shard", "slot").repartition("_arc", "_group").withColumn("_copy", F.row_number().over(copies)).withColumn("_rank", F.row_number().over(order) - 1)
        .join(offsets, ["_arc", "_group"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
        .join(F.broadcast(places), "_arc").where("_rank >= _start AND _rank < _end")
        .withColumn("slot", (F.col("_slot") + F.col("_rank") - F.col("_start")).cast("long"))
        .withColumn("shard", F.col("shard").cast("int"))
        .select(*[c for c in placed.columns if c not in ("shard", "slot", "_arc", "_group")], "shard", "slot")
    )


def bounded_load_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document among 16 shards of equal numbers of documents."""
    return assign_shards(read(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
