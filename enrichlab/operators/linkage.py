"""Find businesses that are kept twice under different ids.

Only businesses that share some evidence are compared: a name with or without its last
word together with a city, a trade name or a postcode, or an address, or contacts.  Within
such a block businesses are sorted, and each meets the `NEIGHBOURS` next ones, so that
work grows in proportion to the businesses however common a name is.

Each pair becomes a pattern of fields that agree, differ or are missing.  Expectation-
maximisation learns from the counts of all patterns how often each field agrees within
the same business and between different ones, and gives every pattern its probability.
No pair needs a label: pairs put together at random show how different businesses compare.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrichlab.functions.keys import with_tax_key

NEIGHBOURS = 20
#: Within a block, businesses are sorted by these.
ORDER = ("legal_name", "street", "trade_name", "id")
#: Compared fields besides the legal name.
FIELDS = ("trade_name", "contacts", "street", "street_number", "postcode", "district", "city", "segment", "sub_segment")


def business_records(entities: DataFrame, details: DataFrame) -> DataFrame:
    """One record per key with both a master and a detail row; among differing rows the smallest counts."""
    def one_each(df: DataFrame, columns: list[str]) -> DataFrame:
        kept = with_tax_key(df).where("tax_key IS NOT NULL")
        return kept.groupBy("tax_key").agg(F.min(F.struct(*columns)).alias("r")).select("tax_key", "r.*")

    detail_fields = ["legal_name", "trade_name", "contacts"]
    master = one_each(entities, [f for f in FIELDS if f not in detail_fields])
    return master.join(one_each(details, detail_fields), "tax_key").withColumnRenamed("tax_key", "id")


def _plain(column: str) -> F.Column:
    """Lower case with single spaces; empty text is missing."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(column), r"\s+", " ")), F.lit(""))


def _blocks() -> F.Column:
    """The blocks of a record, hashed; a block that lacks a part is null."""
    names = [F.col("legal_name"), F.regexp_replace("legal_name", " [^ ]+$", "")]
    parts = [(name, F.lit(kind), F.col(kind)) for name in names for kind in ("city", "trade_name", "postcode")]
    parts += [(F.lit("address"), F.col("postcode"), F.col("street_number")), (F.lit("contacts"), F.col("contacts"), F.lit(""))]
    blocks = [F.when(a.isNotNull() & b.isNotNull() & c.isNotNull(), F.xxhash64(a, b, c)) for a, b, c in parts]
    return F.array_distinct(F.array_compact(F.array(*blocks)))


def _comparable(records: DataFrame) -> DataFrame:
    """Records as they are compared and shuffled: fields that are only tested for equality become 64-bit hashes."""
    def short(field: str) -> F.Column:
        text = _plain(field)
        return text if field in ORDER else F.when(text.isNotNull(), F.xxhash64(text))

    return records.select("id", *[short(f).alias(f) for f in ("legal_name", *FIELDS)])


def random_pairs(records: DataFrame) -> DataFrame:
    """Each record with one that has nothing to do with it."""
    one = F.struct("id", "legal_name", *FIELDS)
    place = F.xxhash64("id")
    groups = records.count() // 10_000 + 1
    following = Window.partitionBy(F.pmod(place, F.lit(groups))).orderBy(place)
    return _comparable(records).select(one.alias("a"), F.lead(one).over(following).alias("b")).where("b IS NOT NULL")


def candidate_pairs(records: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Pairs of records that share a block, the smaller id first, each pair once: the ids `a.id` and `b.id`, and the `pattern`.

    Fields are compared where two records meet, so that pairs are shuffled without them.
    """
    plain = _comparable(records)
    one = F.struct("id", "legal_name", *FIELDS)
    following = Window.partitionBy("block").orderBy(*ORDER).rowsBetween(1, neighbours)
    met = (
        plain.withColumn("block", F.explode(_blocks()))
        .select(one.alias("a"), F.collect_list(one).over(following).alias("next"))
        .select("a", F.explode("next").alias("b")).where("a.id != b.id")
    )
    first, second = (F.struct(pick("a.id", "b.id").alias("id")) for pick in (F.least, F.greatest))
    return met.select(first.alias("a"), second.alias("b"), _pattern().alias("pattern")).distinct()


def _pattern() -> F.Column:
    """One digit per field: 0 missing, 1 different, 2 equal, and 3 for a name that continues the other."""
    a, b = F.col("a.legal_name"), F.col("b.legal_name")
    longer = F.startswith(a, F.concat(b, F.lit(" "))) | F.startswith(b, F.concat(a, F.lit(" ")))
    name = F.when(a == b, 2).when(longer, 3).when(a != b, 1).otherwise(0)
    others = [F.when(F.col(f"a.{f}") == F.col(f"b.{f}"), 2).when(F.col(f"a.{f}") != F.col(f"b.{f}"), 1).otherwise(0) for f in FIELDS]
    return F.concat(*[c.cast("string") for c in (name, *others)])


def learn_patterns(counts: dict[str, int], apart: dict[str, int], steps: int = 200) -> dict[str, float]:
    """The probability of each pattern to come from one business kept twice.

    `counts` are those of all candidates, `apart` those of pairs of different businesses.
    """
    if not counts:
        return {}
    patterns = [*counts, *apart]
    levels = np.array([[int(c) for c in pattern] for pattern in patterns])
    n = np.array([*counts.values(), *apart.values()], float)
    candidate = np.arange(len(n)) < len(counts)
    seen = levels[:, :, None] == np.arange(1, 4)  # pattern, field, level; a missing field says nothing
    # Start from the patterns that mostly agree.
    known = np.maximum((levels > 0).sum(axis=1), 1)
    same = np.clip((levels > 1).sum(axis=1) / known, 0.02, 0.98) ** 2 * candidate
    for _ in range(steps):
        logs = []
        for share in (same, 1 - same):
            weight = n * share
            found = np.einsum("p,pfl->fl", weight, seen) + 0.1
            chance = found / found.sum(axis=1, keepdims=True)
            logs.append(np.einsum("pfl,fl->p", seen, np.log(chance)) + np.log(((weight * candidate).sum() + 0.1) / n[candidate].sum()))
        before, same = same, candidate / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
        if np.abs(before - same).max() < 1e-6:
            break
    return dict(zip(counts, same.tolist(), strict=False))


def duplicate_records(records: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of `records` (`id`, `legal_name` and `FIELDS`) that are the same business with a probability of `least`.

    Returns `id_a`, `id_b` and `p_same`.  Ids are no evidence.  Missing fields count neither
    way, and a record without any block meets no other.
    """
    pairs = candidate_pairs(records).select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"), "pattern").checkpoint()
    # At most 4 * 3^9 patterns exist, however many pairs there are.
    counts, apart = (
        {r["pattern"]: r["count"] for r in own.groupBy("pattern").count().orderBy("pattern").collect()}
        for own in (pairs, random_pairs(records).select(_pattern().alias("pattern"))))
    learnt = learn_patterns(counts, apart)
    likely = [(pattern, p) for pattern, p in learnt.items() if p >= least]
    table = records.sparkSession.createDataFrame(likely, "pattern string, p_same double")
    return pairs.join(F.broadcast(table), "pattern").select("id_a", "id_b", "p_same")
