"""Temperature mixing of sources, realised as blocks with the wanted weights.

A source's weight is its share of all tokens raised to an exponent: 1 keeps the
shares, 0 gives every source the same weight.  The exponent is found by bisection,
so that the weights reach a wanted entropy or so that no source is passed more
often than allowed.  The largest source is passed once, and smaller ones as often
as their weight asks, the last time in part.  No document is lost.

Each source's documents are put in a random order.  The copies are spread evenly
over blocks, so that every block has all sources at their weights.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrichlab.llm.tables import read

MOST_PASSES = 2.0
BLOCK_TOKENS = 10_000_000
#: Documents whose tokens are summed up in one group.
GROUP_ROWS = 50_000
STEPS = 16


def _bisect(totals: DataFrame, measure: Callable[[float], Column], wanted: float) -> float:
    """The largest exponent from 0 to 1 whose measure is at least `wanted`, or else 0.

    The measure falls as the exponent grows.  Each job halves the range four times:
    it evaluates all exponents that the four steps could ask for.
    """
    low, high = 0.0, 1.0
    for _ in range(6):
        tried = [low + (high - low) * i / STEPS for i in range(STEPS + 1)]
        values = totals.agg(*[measure(x).alias(f"m{i}") for i, x in enumerate(tried)]).first()
        reached = [i for i, value in enumerate(values) if value is not None and value >= wanted]
        if not reached:
            return low
        if reached[-1] == STEPS:
            return high
        low, high = tried[reached[-1]], tried[reached[-1] + 1]
    return low


def find_exponent(totals: DataFrame, most_passes: float = MOST_PASSES, entropy: float | None = None) -> float:
    """The exponent for `totals` (`share` of each source, above 0).

    With `entropy` (in nats), the weights reach it; an entropy beyond that of equal
    weights gives equal weights.  Otherwise the smallest source is passed at most
    `most_passes` times.
    """
    if entropy is not None:
        def weights(x: float) -> Column:
            power = F.pow("share", F.lit(x))
            return F.log(F.sum(power)) - x * F.sum(power * F.log("share")) / F.sum(power)

        return _bisect(totals, weights, entropy)
    # The number of passes falls towards 1; its negative inverse turns the limit into a lower bound from the other end.
    return 1 - _bisect(totals, lambda x: -F.pow(F.max("share") / F.min("share"), F.lit(x)), -most_passes * (1 + 1e-9))


def mix_sources(
    docs: DataFrame, most_passes: float = MOST_PASSES, entropy: float | None = None, block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Repeat documents until their sources have their weights, and deal them to blocks.

    Returns the columns of `docs` with `n_tokens` (words), `pass` (from 0), `block` and
    `place`, a random number by which to order a block; these take the place of
    columns of the same name.  Null is a source like any other.  Documents without
    words come once.  Repeated rows are passed like different ones.
    """
    own = docs.select(*[c for c in docs.columns if c not in ("n_tokens", "pass", "block", "place")]).withColumn(
        "n_tokens", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long"))
    groups = docs.count() // GROUP_ROWS + 1
    order = F.xxhash64("doc_id", "text", F.lit(7))
    own = own.withColumns({"_order": order, "_group": F.pmod(order, F.lit(groups))})
    summed = own.groupBy("source", "_group").agg(F.sum("n_tokens").alias("_tokens")).checkpoint()
    totals = summed.groupBy("source").agg(F.sum("_tokens").alias("_all")).where("_all > 0")
    everything = totals.agg(F.sum("_all"), F.max("_all")).first()
    total, largest = everything[0] or 1, everything[1] or 1
    exponent = find_exponent(totals.select((F.col("_all") / total).alias("share")), most_passes, entropy)

    passes = totals.withColumn("_passes", F.pow(F.lit(largest) / F.col("_all"), F.lit(1 - exponent)))
    budget = passes.agg(F.sum(F.col("_all") * F.col("_passes"))).first()[0] or 0
    blocks = int(budget // block_tokens) + 1
    before = Window.partitionBy("source").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        summed.withColumn("_before", F.coalesce(F.sum("_tokens").over(before), F.lit(0))).drop("_tokens").alias("o")
        .join(passes.alias("p"), F.expr("o.source <=> p.source"), "left")
        .select(F.col("o.source").alias("_source"), F.col("_group").alias("_of"), "_before", F.coalesce("_all", F.lit(1)).alias("_all"),
                F.coalesce("_passes", F.lit(1.0)).alias("_passes"))
    )
    inside = Window.partitionBy("source", "_group").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    # How far into its source a document starts, from 0 to 1.
    start = (F.col("_before") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))) / F.col("_all")
    copies = F.when(F.col("n_tokens") == 0, 1).otherwise(
        F.floor("_passes") + (F.col("_start") < F.col("_passes") - F.floor("_passes")).cast("long"))
    return (
        own.join(offsets, (F.col("source").eqNullSafe(F.col("_source"))) & (F.col("_group") == F.col("_of")))
        .withColumn("_start", start)
        .withColumn("pass", F.explode(F.sequence(F.lit(0), (copies - 1).cast("int"))))
        .withColumn("block", F.least(F.floor((F.col("pass") + F.col("_start")) / F.col("_passes") * blocks), F.lit(blocks - 1)).cast("long"))
        .withColumn("place", F.xxhash64("_order", "pass"))
        .drop("_order", "_group", "_source", "_of", "_before", "_all", "_passes", "_start")
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every pass over every document goes when no source is passed more than twice."""
    return mix_sources(read(spark, data_dir, "documents")).select("doc_id", "source", "n_tokens", "pass", "block", "place")
