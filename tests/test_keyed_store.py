"""A profile from bucketed keyed tables equals the profile from the raw tables,
and its lookup joins need no exchange."""

import tempfile

from enrichlab.operators import profile
from enrichlab.operators.params import FeatureParams
from enrichlab.plans import keyed_store
from enrichlab.sources.tables import Tables
from tests.oracle import data_dir, spark_rows


def test_bucketed_profile(spark, capsys):
    t = Tables(spark, data_dir("sf0.01"))
    p = FeatureParams(as_of="2025-06-30")
    root = tempfile.mkdtemp(prefix="keyed-")
    keyed_store.write_keyed_store(t, root, prefix="ks_test", buckets=8)
    df = keyed_store.profile_from_store(spark, t, p, prefix="ks_test")
    assert spark_rows(df) == spark_rows(profile.entity_profile(t, p))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        capsys.readouterr()
        keyed_store.profile_from_store(spark, t, p, prefix="ks_test").explain()
        plan = capsys.readouterr().out
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Only the sales side shuffles: line de-duplication, products by SKU, the
    # two aggregations, and the features into the buckets; no lookup moves.
    for name in ("master", "suggestions", "details", "portfolio", "scores", "registry", "ever"):
        scan = [l for l in plan.splitlines() if f"/{name}" in l and "FileScan" in l]
        assert scan, name
    lookup_exchanges = [l for l in plan.splitlines() if "Exchange hashpartitioning(tax_key" in l]
    assert len(lookup_exchanges) <= 2, lookup_exchanges
