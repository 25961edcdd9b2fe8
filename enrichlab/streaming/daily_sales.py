"""Daily volume and revenue maintained while sale lines stream in.

Each trigger adds one row per sale date it touches; reading the table sums
them.  A line counts once and corrects its day however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlab.sources.tables import SCHEMAS
from enrichlab.streaming.merge_table import MergeTable, SeenLines, add_new_lines

LINE_COLUMNS = ["line_id", "sale_date", "volume", "revenue", "loaded_at"]


def daily_totals(lines: DataFrame, late_days: int) -> DataFrame:
    """Totals of distinct lines per sale date; late lines arrive over `late_days` days after it."""
    late = F.col("loaded_at") > (
        F.col("sale_date").cast("timestamp") + F.make_interval(days=F.lit(late_days))
    )
    return lines.groupBy("sale_date").agg(
        F.sum("volume").alias("volume"),
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(late, 1)).alias("n_late"),
    )


def merge_days(parts: DataFrame) -> DataFrame:
    return parts.groupBy("sale_date").agg(*[F.sum(c).alias(c) for c in ("volume", "revenue", "n_lines", "n_late")])


def daily_table(root: str) -> MergeTable:
    return MergeTable(f"{root}/daily", merge_days)


def run_daily_sales(
    spark: SparkSession,
    source_dir: str,
    root: str,
    late_days: int = 7,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame | None:
    """Process every sale-line file now in `source_dir`; returns the daily table."""
    reader = spark.readStream.schema(SCHEMAS["sell_out"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    table, seen = daily_table(root), SeenLines(f"{root}/seen")

    def on_batch(lines: DataFrame, trigger: int) -> None:
        add_new_lines(lines, trigger, seen, table, lambda fresh: daily_totals(fresh, late_days))

    query = (
        reader.parquet(source_dir).select(*LINE_COLUMNS)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.read(spark)
