"""Readers of the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enrichlab.session import repartition_unions


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return repartition_unions(spark).read.parquet(f"{data_dir}/{name}.parquet")
