"""Registered stream jobs: each drains what is present now and returns its table.

The sources are the given Parquet tables read as file streams; in
production they point at landing folders that keep receiving files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enrichlab.plans.run import feature_params
from enrichlab.session import fresh_work_dir
from enrichlab.sources.tables import Tables, stream_path
from enrichlab.streaming import daily_sales, features, inbox


def drain_request_inbox(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Enrich and announce every request file of the inbox exactly once; returns the outbox."""
    t = Tables(spark, data_dir)
    return inbox.drain_request_inbox(
        spark, t, stream_path(data_dir, "request_rows"), fresh_work_dir(spark, "inbox"), feature_params(spark, as_of)
    )


def streaming_daily_sales(spark: SparkSession, data_dir: str, late_days: int = 7) -> DataFrame:
    """Daily volume, revenue, lines and late lines, maintained as lines stream in."""
    return daily_sales.run_daily_sales(
        spark, stream_path(data_dir, "sell_out"), fresh_work_dir(spark, "daily_sales"), late_days
    )


def incremental_entity_features(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The per-buyer feature table kept current from streaming sale lines."""
    t = Tables(spark, data_dir)
    return features.run_incremental_features(
        spark, stream_path(data_dir, "sell_out"), t, fresh_work_dir(spark, "features"), feature_params(spark, as_of)
    )


DAILY_SALES_SQL = """
WITH l AS (SELECT DISTINCT line_id, sale_date, volume, revenue, loaded_at FROM sell_out)
SELECT sale_date, CAST(sum(volume) AS DECIMAL(28,3)) AS volume, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue,
       count(*) AS n_lines,
       count(*) FILTER (WHERE loaded_at > CAST(sale_date AS TIMESTAMP) + INTERVAL 7 DAY) AS n_late
FROM l GROUP BY sale_date
"""
STREAMING_DAILY_SALES_SQL = DAILY_SALES_SQL
