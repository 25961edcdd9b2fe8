"""Stream tables kept as mergeable rows, and the lines already counted in them.

Both write one folder per trigger and never change a folder of an earlier
trigger.  A trigger that stopped half-way is run again by Spark with the same
number and the same input, and replaces only its own folders, so nothing is
lost or counted twice wherever it stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlab.sources.storage import read_parquet_or_none

TRIGGERS_PER_SPAN = 50


@dataclass(frozen=True)
class MergeTable:
    """Rows whose parts `merge` combines; reading merges the parts of all triggers.

    The first trigger of a span of triggers also takes over everything merged so
    far.  The newest span is therefore the whole table, and a read opens at most
    TRIGGERS_PER_SPAN folders however long the stream runs.  A span counts once
    its first trigger has been entered in `spans`.
    """

    root: str
    merge: Callable[[DataFrame], DataFrame]

    def add(self, rows: DataFrame, trigger: int) -> None:
        spark = rows.sparkSession
        span = trigger // TRIGGERS_PER_SPAN
        opens = trigger % TRIGGERS_PER_SPAN == 0
        if opens:
            before = self._read_span(spark, span - 1) if span else None
            rows = self._merged(rows if before is None else before.unionByName(rows))
        rows.write.mode("overwrite").parquet(f"{self._span(span)}/trigger={trigger}")
        if opens:
            spark.range(span, span + 1).toDF("span").coalesce(1).write.mode("append").parquet(f"{self.root}/spans")

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The merged table, or None before the first trigger."""
        spans = read_parquet_or_none(spark, f"{self.root}/spans")
        newest = None if spans is None else spans.agg(F.max("span")).first()[0]
        return None if newest is None else self._merged(self._read_span(spark, newest))

    def _span(self, span: int) -> str:
        return f"{self.root}/rows/{span}"

    def _read_span(self, spark: SparkSession, span: int) -> DataFrame:
        return spark.read.parquet(self._span(span)).drop("trigger")

    def _merged(self, rows: DataFrame) -> DataFrame:
        """Merged rows with the types of their parts (sums would widen decimals each time)."""
        merged = self.merge(rows)
        return merged.select(*[F.col(f.name).cast(f.dataType) for f in rows.schema])


@dataclass(frozen=True)
class SeenLines:
    """Ids of all counted lines by load month.

    Copies of a line share `loaded_at`, so a trigger compares its lines only with
    those loaded in the same months, and a line may arrive any time later.  Months
    keep both the folders that a trigger writes and those that it reads few.
    """

    root: str

    def unseen(self, lines: DataFrame, trigger: int) -> DataFrame:
        """The distinct lines that no earlier trigger has counted."""
        spark = lines.sparkSession
        lines = lines.distinct()
        # One row per calendar month.
        months = [r[0] for r in lines.select(_load_month()).distinct().collect()]
        if not months:
            return lines
        seen = read_parquet_or_none(spark, f"{self.root}/load_month={{{','.join(months)}}}", base_path=self.root)
        if seen is None:
            return lines
        return lines.join(seen.where(F.col("trigger") < trigger).select("line_id"), "line_id", "left_anti")

    def add(self, lines: DataFrame, trigger: int) -> None:
        (
            lines.select("line_id", _load_month(), F.lit(trigger).alias("trigger"))
            .repartitionByRange("load_month", "line_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_month", "trigger")
            .parquet(self.root)
        )


def _load_month():
    return F.coalesce(F.date_format("loaded_at", "yyyy-MM"), F.lit("none")).alias("load_month")


def add_new_lines(lines: DataFrame, trigger: int, seen: SeenLines, table: MergeTable,
                  summarize: Callable[[DataFrame], DataFrame]) -> None:
    """Count the lines of one trigger that are new in `table`, summarized by `summarize`."""
    fresh = seen.unseen(lines, trigger).persist()
    try:
        seen.add(fresh, trigger)
        table.add(summarize(fresh), trigger)
    finally:
        fresh.unpersist()
