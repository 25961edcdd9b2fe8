"""Physical plans: pruning, pushdown, one scan of the facts, no Python or Cartesian steps."""

import tempfile

from enrichlab.operators import buyers, lookups, profile, sales
from enrichlab.operators.params import FeatureParams
from enrichlab.plans import batch, features, reports, requests
from enrichlab.sources.tables import Tables
from tests.oracle import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_features_plan(spark, capsys):
    plan = _plan(features.entity_features(spark, data_dir("sf0.001")), capsys)
    assert plan.count("sell_out.parquet") == 1
    assert "LessThanOrEqual(sale_date,2025-06-30)" in plan
    assert not any(f in plan for f in FORBIDDEN)


def test_trailing_window_reaches_the_scan(spark, capsys):
    plan = _plan(features.trailing_volume(spark, data_dir("sf0.001")), capsys)
    assert "GreaterThanOrEqual(sale_date,2024-06-30)" in plan
    assert "ReadSchema: struct<line_id:bigint,tax_id:string,seller:string,sale_date:date,sku:bigint,volume:decimal(18,3),revenue:decimal(18,2)>" not in plan


def test_profile_reads_only_needed_sources(spark, capsys):
    t = Tables(spark, data_dir("sf0.001"))
    names_only = profile.entity_profile(t, FeatureParams(as_of="2025-06-30"), fields=["legal_name"])
    plan = _plan(names_only, capsys)
    assert "entity_details.parquet" in plan
    for table in ("sell_out", "portfolio", "scores", "registry", "suggestions"):
        assert f"{table}.parquet" not in plan


def test_request_enrichment_has_no_python_or_cartesian_steps(spark, capsys):
    plan = _plan(requests.enrich_request_rows(spark, data_dir("sf0.001")), capsys)
    assert plan.count("sell_out.parquet") == 1
    assert not any(f in plan for f in FORBIDDEN)


def test_clean_lines_give_the_same_features_without_another_distinct(spark, sf001, capsys):
    t, p = Tables(spark, sf001), FeatureParams(as_of="2025-06-30")
    path, _ = batch.write_clean_sell_out(t.sell_out, tempfile.mkdtemp(prefix="clean-lines-"))
    clean = spark.read.parquet(path)
    keys = lookups.master_keys(t.entities)
    for only in (None, keys):
        got, want = (sales.entity_features(x, t.products, p, keys=only) for x in (clean, t.sell_out))
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    capsys.readouterr()
    sales.sale_lines(clean, p.as_of, columns=["volume"]).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "regexp_replace" not in plan


def test_reports_scan_the_sale_lines_once(spark, sf001, capsys):
    for job in (reports.seller_reach, reports.top_seller_changes, reports.churned_by_consultant,
                reports.consultant_portfolio_summary, reports.status_transitions):
        capsys.readouterr()
        job(spark, sf001).explain()
        assert capsys.readouterr().out.count("sell_out.parquet") == 1, job.__name__


def test_keys_repeated_for_a_join_are_never_broadcast(spark, sf001, capsys):
    """Their estimated size leaves out the repetition, so that a broadcast could fill the driver."""
    t = Tables(spark, sf001)
    capsys.readouterr()
    sales.lines_of_buyers(t.sell_out, lookups.master_keys(t.entities), FeatureParams(as_of="2025-06-30").as_of).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_suggested_keys_are_found_without_a_broadcast_of_the_master(spark, sf001, capsys):
    capsys.readouterr()
    requests.suggest_tax_ids(spark, sf001).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_consultants_sales_need_no_distinct_after_the_join(spark, sf001, capsys):
    t = Tables(spark, sf001)
    capsys.readouterr()
    buyers.consultant_sales_history(t.sell_out, t.portfolio, FeatureParams(as_of="2025-06-30").as_of).explain("extended")
    assert "distinct" not in capsys.readouterr().out.split("== Optimized Logical Plan ==")[1]
