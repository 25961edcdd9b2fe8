"""feature_changes equals a field-by-field comparison of two feature tables."""

import datetime as dt

from enrichlab.operators import analytics, buyers, sales
from enrichlab.operators.params import FeatureParams
from enrichlab.sources.tables import Tables
from tests.oracle import data_dir


def test_feature_changes_brute_force(spark):
    t = Tables(spark, data_dir("sf0.001"))
    a_day, b_day = dt.date(2024, 12, 31), dt.date(2025, 6, 30)
    a = {r["tax_key"]: r.asDict() for r in sales.entity_features(t.sell_out, t.products, FeatureParams(a_day)).collect()}
    b = {r["tax_key"]: r.asDict() for r in sales.entity_features(t.sell_out, t.products, FeatureParams(b_day)).collect()}
    want = {}
    for k in set(a) | set(b):
        ra, rb = a.get(k, {}), b.get(k, {})
        changed = [c for c in analytics.FEATURE_FIELDS if ra.get(c) != rb.get(c)]
        if changed:
            want[k] = changed
    got = {r["tax_key"]: list(r["changed"]) for r in analytics.feature_changes(t.sell_out, t.products, a_day, b_day).collect()}
    assert got == want


def test_changed_profile_fields_compare_sets_of_values(spark):
    def profiles(*rows):
        return spark.createDataFrame(rows, "tax_key string, status string, score double")

    before = profiles(("same", "A", 1.0), ("same", None, float("nan")), ("one", "A", 1.0), ("crossed", "A", 1.0), ("crossed", "B", 2.0), ("gone", None, 1.0))
    after = profiles(("same", None, float("nan")), ("same", "A", 1.0), ("one", "A", None), ("crossed", "A", 2.0), ("crossed", "B", 1.0), ("added", "A", 1.0))
    got = {r["tax_key"]: r["changed"] for r in buyers.changed_fields(before, after, ["status", "score"]).collect()}
    assert got == {"one": ["score"], "gone": ["status", "score"], "added": ["status", "score"]}
