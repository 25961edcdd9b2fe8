"""Input tables with declared schemas.

Every table is read with its schema declared up front, so a malformed file
fails loudly instead of silently changing a column's type, and the Parquet
scan receives pushed-down filters and a pruned read schema.
"""

from __future__ import annotations

import copy
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from enrichlab.session import repartition_unions

S, L, I, D, DT, TS = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.DateType(),
    T.TimestampType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "sell_out": _schema(
        ("line_id", L),
        ("tax_id", S),
        ("seller", S),
        ("sale_date", DT),
        ("sku", L),
        ("volume", T.DecimalType(18, 3)),
        ("revenue", T.DecimalType(18, 2)),
        ("loaded_at", TS),
    ),
    "products": _schema(
        ("sku", L), ("product_name", S), ("commodity", S), ("category", S)
    ),
    "entities": _schema(
        *[
            (n, S)
            for n in (
                "tax_id segment sub_segment eotm_class churn_risk rfm_class "
                "stored_status state mesoregion city postcode district street "
                "street_number main_distributor nearest_distributor micro_flag "
                "focus_flag active_flag potential_flag cfs_flag"
            ).split()
        ]
    ),
    "entity_details": _schema(
        ("tax_id", S), ("trade_name", S), ("legal_name", S), ("contacts", S)
    ),
    "portfolio": _schema(
        ("tax_id", S),
        ("consultant", S),
        ("portfolio_cluster", S),
        ("assigned_on", DT),
        ("released_on", DT),
    ),
    "scores": _schema(("tax_id", L), ("win_score", D), ("potential_sku_count", L)),
    "suggestions": _schema(("tax_id", S), ("suggested_basket", T.ArrayType(S))),
    "registry": _schema(
        ("tax_id", S),
        ("activity_code", L),
        ("city_code", I),
        ("registration_status", S),
        ("opened_on", DT),
    ),
    "activities": _schema(("activity_code", L), ("activity", S)),
    "regions": _schema(
        ("city_code", I), ("city", S), ("state", S), ("sales_region", S)
    ),
    "request_rows": _schema(
        ("file_name", S),
        ("modified_at", TS),
        ("sheet_index", I),
        ("row_no", I),
        ("raw_id", S),
    ),
    "responses": _schema(
        ("response_id", L),
        ("submitted_at", TS),
        ("request_id", S),
        ("email", S),
        ("selection", S),
    ),
    "request_workbooks": _schema(("file_name", S), ("modified_at", TS), ("content", T.BinaryType())),
    "response_workbooks": _schema(("file_name", S), ("modified_at", TS), ("content", T.BinaryType())),
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def stream_path(base_dir: str, name: str) -> str:
    """One input table as the source of a file stream, be it a single file or a folder of files.

    Spark takes a plain path for a folder and fails on a single file; a pattern fits both.
    """
    return os.path.join(base_dir, f"{{{name}.parquet}}")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table from `base_dir` with its declared schema."""
    return repartition_unions(spark).read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the input tables of one data folder: `Tables(spark, d).sell_out`."""

    def __init__(self, spark: SparkSession, base_dir: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def replaced(self, **tables: DataFrame) -> Tables:
        """The same tables, but for those given."""
        other = copy.copy(self)
        other._cache = self._cache | tables
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
