"""Published tables serve the other jobs by name and are replaced whole."""

from pyspark.sql import functions as F

from enrichlab.operators import profile
from enrichlab.operators.params import FeatureParams
from enrichlab.plans import star_schema
from enrichlab.plans.profile import ENTITY_PROFILE_SQL
from enrichlab.sources.catalog import CatalogTables, publish_table
from enrichlab.sources.tables import Tables
from tests.oracle import assert_same, data_dir, duck


def test_profile_from_the_catalog(spark, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS star_test LOCATION '{tmp_path}'")
    for _ in range(2):  # again over the same input
        star_schema.publish(Tables(spark, data_dir("sf0.01")), "star_test")
    con = duck(data_dir("sf0.01"))
    assert_same(star_schema.monthly_load(spark, "star_test"), con, star_schema.PUBLISH_STAR_SCHEMA_SQL)
    tables = CatalogTables(spark, "star_test")
    assert_same(profile.entity_profile(tables, FeatureParams(as_of="2025-06-30")), con, ENTITY_PROFILE_SQL)
    for name in star_schema.LOOKUPS:
        assert_same(getattr(tables, name), con, f"SELECT * FROM {name}")
    some = tables.sell_out.where(F.col("sale_month").between(202401, 202402))
    assert {f.split("sale_month=")[1].split("/")[0] for f in some.inputFiles()} == {"202401", "202402"}


def test_a_name_keeps_its_old_rows_until_the_new_ones_are_complete(spark, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS star_stop LOCATION '{tmp_path}'")
    publish_table(spark.range(5), "star_stop", "numbers")
    broken = spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stop")).cast("long")).alias("id"))
    try:
        publish_table(broken, "star_stop", "numbers")
    except Exception as problem:
        assert "stop" in str(problem)
    assert spark.table("star_stop.numbers").count() == 5
    publish_table(spark.range(7), "star_stop", "numbers")
    assert spark.table("star_stop.numbers").count() == 7
