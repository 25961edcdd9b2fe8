"""Global positions in a total order, computed without a single-partition window.

A window with ORDER BY and no PARTITION BY sends every row to one task.
Instead the rows are range-partitioned on the order columns and sorted within
partitions; a reliable checkpoint pins that layout (range bounds are sampled,
so a recomputation could move rows).  Per-partition row counts, one small row
per partition, give each partition's offset, and a row's position is its
partition offset plus its index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INDEX_BITS = 33


def global_positions(df: DataFrame, order: list[Column], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Add `name`: the 0-based position of each row in `order` (a total order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _INDEX_BITS) - 1)))
        .checkpoint(eager=True)
    )
    counts = laid_out.groupBy("_pid").agg(F.count(F.lit(1)).alias("c")).collect()
    offsets, running = {}, 0
    for pid, c in sorted((r["_pid"], r["c"]) for r in counts):
        offsets[pid] = running
        running += c
    if not offsets:
        return laid_out.drop("_pid", "_idx").withColumn(name, F.lit(None).cast("long"))
    table = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))])
    return laid_out.withColumn(name, (table[F.col("_pid")] + F.col("_idx")).cast("long")).drop("_pid", "_idx")


def quantile_score(position: Column, total: Column, buckets: int = 5) -> Column:
    """buckets - floor(buckets * i / n): the top of the order scores highest."""
    return (F.lit(buckets) - F.floor(F.lit(buckets) * position / total)).cast("int")
