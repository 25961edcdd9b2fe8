"""Inputs beyond sizes that are easy to assume: long chains, many categories, large sets."""

from pyspark.sql import functions as F

from enrichlab.operators import analytics, lookups, sales
from enrichlab.operators.params import FeatureParams
from enrichlab.operators.profile import entity_profile
from enrichlab.plans.catalog import FIELD_NAMES
from enrichlab.session import checkpoint_root
from enrichlab.sources.tables import Tables


def test_contact_groups_follow_a_long_chain(spark):
    """Made-up contacts: each business shares an address with the next one."""
    rows = [(f"{i:014d}", f"A <p{i}@example.com>; 1 | B <p{i + 1}@example.com>; 2") for i in range(1, 301)]
    details = spark.createDataFrame(rows + [("900", "C <alone@example.com>; 3")], "tax_id string, contacts string")
    groups = analytics.contact_groups(details).collect()
    assert len(groups) == 300 and {(r["group_id"], r["group_size"]) for r in groups} == {(f"{1:014d}", 300)}


def test_baskets_hold_more_categories_than_one_mask(spark):
    names = [f"FS - {i:03d}" for i in range(70)]
    products = spark.createDataFrame([(i, "FS", n) for i, n in enumerate(names)], "sku long, commodity string, category string")
    lines = spark.range(70).select(
        F.col("id").alias("line_id"), F.lit("191").alias("tax_id"), F.lit("DSR-1").alias("seller"),
        F.to_date(F.lit("2025-06-01")).alias("sale_date"), F.col("id").alias("sku"),
        F.lit(1).cast("decimal(18,3)").alias("volume"), F.lit(1).cast("decimal(18,2)").alias("revenue"),
    )
    p = FeatureParams(as_of="2025-06-30", categories=tuple(names))
    (row,) = sales.entity_features(lines, products, p).collect()
    assert row["basket_3m"] == row["basket_12m"] == " | ".join(names)


def test_category_sets_stop_at_the_largest_size(spark):
    checkpoint_root(spark)
    baskets = spark.createDataFrame([([f"c{i:02d}" for i in range(30)],)] * 5 + [(["c00", "x"],), ([],)], "items array<string>")
    sets = analytics.frequent_category_sets(baskets, min_support=0.5, max_size=2).collect()
    assert len(sets) == 30 * 29 // 2 and {len(r["items"]) for r in sets} == {2}
    assert {(r["support_count"], r["support"]) for r in sets} == {(5, 5 / 6)}
    assert analytics.frequent_category_sets(baskets.where("false"), 0.5, 3).count() == 0


def test_lookup_copies_change_nothing(spark, sf001):
    """One business with 100 exact copies of its rows in every lookup."""
    t, p = Tables(spark, sf001), FeatureParams(as_of="2025-06-30")
    key = lookups.keyed(t.entity_details).join(lookups.keyed(t.portfolio), "tax_key", "left_semi").agg(F.min("tax_key"))
    only = spark.createDataFrame(key.collect(), "tax_key string")
    copied = {}
    for name in ("entities", "entity_details", "portfolio", "scores", "suggestions", "registry"):
        rows = getattr(t, name)
        own = lookups.keyed(rows).join(only, "tax_key", "left_semi").select(*rows.columns)
        copied[name] = rows.union(own.crossJoin(spark.range(100)).select(*rows.columns))
    fields = [f for f in FIELD_NAMES if f not in sales.FEATURE_COLUMNS and f != "churned"]
    want, got = (entity_profile(x, p, fields, keys=only).collect() for x in (t, Tables(spark, sf001, copied)))
    assert len(want) > 0 and sorted(map(str, want)) == sorted(map(str, got))
