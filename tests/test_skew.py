"""Skewed inputs: one buyer with a third of all lines, one line reloaded many times."""

import os
import re
import tempfile

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from enrichlab.operators import lookups, sales
from enrichlab.operators.params import FeatureParams
from enrichlab.plans import features
from enrichlab.sources.tables import Tables
from tests.oracle import TABLES, assert_same, data_dir


def _skewed_folder():
    src = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="skewed-")
    for t in TABLES:
        path = os.path.join(src, f"{t}.parquet")
        if os.path.exists(path) and t != "sell_out":
            pq.write_table(pq.read_table(path), os.path.join(out, f"{t}.parquet"))
    so = pq.read_table(os.path.join(src, "sell_out.parquet"))
    n = so.num_rows
    # A hot buyer: half as many extra lines as the table has, all with one id.
    hot = so.slice(0, n // 2)
    hot = hot.set_column(hot.schema.get_field_index("line_id"), "line_id", pc.add(hot["line_id"], 10_000_000))
    hot = hot.set_column(hot.schema.get_field_index("tax_id"), "tax_id", pa.array(["00.123.456/0001-89"] * hot.num_rows))
    # One line reloaded 400 times (exact copies).
    copies = pa.concat_tables([so.slice(1, 1)] * 400)
    pq.write_table(pa.concat_tables([so, hot, copies]), os.path.join(out, "sell_out.parquet"))
    return out


def test_features_on_skewed_lines(spark, capsys):
    folder = _skewed_folder()
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    df = features.entity_features(spark, folder)
    assert_same(df, con, features.ENTITY_FEATURES_SQL)
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out
    # No exchange routes rows by line_id alone (which would gather all copies
    # of a line in one task); the line DISTINCT runs as a map-side partial
    # aggregate and a final one around its exchange.
    assert not re.search(r"hashpartitioning\(line_id#\d+L?, \d+\)", plan)
    distinct_steps = re.findall(r"HashAggregate\(keys=\[[^\]]*line_id#\d+L?[^\]]*\], functions=\[\]", plan)
    assert len(distinct_steps) >= 2


def test_requested_features_spread_a_large_buyer(spark, capsys):
    """Without broadcasts, no exchange of sale lines gathers a buyer in one task."""
    folder = _skewed_folder()
    t, p = Tables(spark, folder), FeatureParams(as_of="2025-06-30")
    keys = lookups.master_keys(t.entities).union(spark.createDataFrame([("00123456000189",)], "tax_key string"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        some = sales.entity_features(t.sell_out, t.products, p, keys=keys)
        want = sales.entity_features(t.sell_out, t.products, p).join(keys, "tax_key", "left_semi")
        assert sorted(map(str, some.collect())) == sorted(map(str, want.collect()))
        capsys.readouterr()
        sales.lines_of_buyers(t.sell_out, keys, p.as_of).explain()
        plan = capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    of_lines = plan[:plan.index("sell_out.parquet")]
    assert re.search(r"hashpartitioning\(tax_key#\d+, part#\d+, \d+\)", of_lines)
    assert not re.search(r"hashpartitioning\(tax_key#\d+, \d+\)", of_lines)
