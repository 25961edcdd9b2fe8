"""Incremental per-buyer features over streaming sale lines.

With the run parameters fixed, a line's contribution to each feature never
changes.  Each trigger therefore adds mergeable partial rows per (key, seller)
for the buyers that received lines (see `sales.seller_partials`), and the
features are derived from those rows, never from the line history.  A very large
buyer costs as many rows per trigger as it has sellers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlab.functions.keys import with_tax_key
from enrichlab.operators import sales
from enrichlab.operators.params import FeatureParams
from enrichlab.sources.tables import SCHEMAS, Tables
from enrichlab.streaming.merge_table import MergeTable, SeenLines, add_new_lines


def partials_table(root: str) -> MergeTable:
    return MergeTable(f"{root}/partials", sales.merge_partials)


def read_features(spark: SparkSession, root: str, p: FeatureParams) -> DataFrame | None:
    """The feature table as of the last trigger."""
    partials = partials_table(root).read(spark)
    return None if partials is None else sales.rollup_features(partials, p)


def run_incremental_features(
    spark: SparkSession,
    source_dir: str,
    tables: Tables,
    root: str,
    p: FeatureParams,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame | None:
    """Process every sale-line file now in `source_dir`; returns the feature table."""
    reader = spark.readStream.schema(SCHEMAS["sell_out"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    table, seen = partials_table(root), SeenLines(f"{root}/seen")
    products = tables.products

    def on_batch(lines: DataFrame, trigger: int) -> None:
        keyed = with_tax_key(lines).where(F.col("tax_key").isNotNull() & (F.col("sale_date") <= F.lit(p.as_of)))
        add_new_lines(
            keyed.select(*sales.LINE_COLUMNS, "loaded_at"), trigger, seen, table,
            lambda fresh: sales.seller_partials(sales.with_product(fresh, products), p),
        )

    query = (
        reader.parquet(source_dir)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_features(spark, root, p)
