"""Publish clean sale lines, their months and all lookups as catalog tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlab.plans.batch import SELL_OUT_CLEAN_SQL, clean_sell_out
from enrichlab.session import fresh_work_dir
from enrichlab.sources.catalog import publish_table
from enrichlab.sources.tables import SCHEMAS, Tables

LOOKUPS = (
    "products", "entities", "entity_details", "portfolio", "scores", "suggestions", "registry", "activities", "regions",
)


def _month(day) -> F.Column:
    return (F.year(day) * 100 + F.month(day)).cast("int")


def months_between(sales: DataFrame) -> DataFrame:
    """One row per calendar month from the first sale to the last, with the months 2 and 11 before it."""
    first_day = F.to_date(F.concat("from", F.lit("01")), "yyyyMMdd"), F.to_date(F.concat("to", F.lit("01")), "yyyyMMdd")
    return (
        sales.agg(F.min("sale_month").alias("from"), F.max("sale_month").alias("to")).where("from IS NOT NULL")
        .select(F.explode(F.sequence(*first_day, F.expr("INTERVAL 1 MONTH"))).alias("day"))
        .select(_month("day").alias("month"), *[_month(F.add_months("day", -n)).alias(f"minus_{n}") for n in (2, 11)])
    )


def publish(tables: Tables, database: str) -> None:
    """Publish `sales`, `months` and the nine lookups in `database`, each replaced whole.

    Sale lines lie in one folder per `sale_month`, so that a range of months reads no others.
    """
    spark = tables.spark
    clean, _ = clean_sell_out(tables.sell_out)
    columns = ["line_id", "tax_key", *[f.name for f in SCHEMAS["sell_out"].fields[1:]]]
    publish_table(clean.select(*columns, _month("sale_date").alias("sale_month")), database, "sales", partition_by="sale_month")
    publish_table(months_between(spark.table(f"`{database}`.sales")), database, "months")
    for name in LOOKUPS:
        publish_table(getattr(tables, name), database, name)


def monthly_load(spark: SparkSession, database: str) -> DataFrame:
    """Per published month: its sale lines, their volume, and the lines whose product is unknown."""
    sales, months, products = (spark.table(f"`{database}`.{name}") for name in ("sales", "months", "products"))
    known = products.where("sku IS NOT NULL").select("sku", F.lit(1).alias("known")).distinct()
    # Adding up per product first leaves few rows to join.
    by_sku = sales.groupBy("sale_month", "sku").agg(F.count("*").alias("n"), F.sum("volume").alias("v"))
    sums = by_sku.join(known, "sku", "left").groupBy(F.col("sale_month").alias("month")).agg(
        F.sum("n").alias("n_lines"), F.sum("v").cast("decimal(28,3)").alias("volume"),
        F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0)).alias("n_unknown_sku"))
    return months.join(sums, "month", "left").select(
        "month", "minus_2", "minus_11", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), "volume",
        F.coalesce("n_unknown_sku", F.lit(0)).alias("n_unknown_sku"))


def publish_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all tables in a new database in the shared work folder, and report its months from there."""
    database = f"sales_star_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE `{database}` LOCATION '{fresh_work_dir(spark, 'star_schema')}'")
    publish(Tables(spark, data_dir), database)
    return monthly_load(spark, database)


PUBLISH_STAR_SCHEMA_SQL = f"""
WITH l AS (SELECT *, date_trunc('month', sale_date) AS day FROM ({SELL_OUT_CLEAN_SQL})),
m AS (SELECT unnest(generate_series(CAST(min(day) AS TIMESTAMP), CAST(max(day) AS TIMESTAMP), INTERVAL 1 MONTH)) AS day FROM l)
SELECT CAST(strftime(m.day, '%Y%m') AS INTEGER) AS month,
  CAST(strftime(m.day - INTERVAL 2 MONTH, '%Y%m') AS INTEGER) AS minus_2,
  CAST(strftime(m.day - INTERVAL 11 MONTH, '%Y%m') AS INTEGER) AS minus_11,
  count(l.line_id) AS n_lines, CAST(sum(l.volume) AS DECIMAL(28,3)) AS volume,
  count(l.line_id) FILTER (WHERE l.sku IS NULL OR l.sku NOT IN (SELECT sku FROM products WHERE sku IS NOT NULL)) AS n_unknown_sku
FROM m LEFT JOIN l ON l.day = m.day GROUP BY m.day
"""
