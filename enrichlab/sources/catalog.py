"""Input tables published under catalog names.

A published name is a view of one version of a table.  A new version is written whole as
a table of its own, and then the view is replaced in a single step, so that a run that
stops midway leaves every name with its old rows or its new ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from enrichlab.session import repartition_unions
from enrichlab.sources.tables import SCHEMAS, Tables


def publish_table(df: DataFrame, database: str, name: str, partition_by: str | None = None) -> None:
    """Replace the rows of `database`.`name` by those of `df`.

    Earlier versions stay, for jobs that still read them, as `<name>__<version>`.
    """
    spark = df.sparkSession
    version = f"`{database}`.`{name}__{uuid.uuid4().hex}`"
    writer = df.write.format("parquet")
    (writer.partitionBy(partition_by) if partition_by else writer).saveAsTable(version)
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT * FROM {version}")


class CatalogTables(Tables):
    """The input tables of a catalog database, for every job that takes `Tables`.

    Sale lines come from `sales`, where they are clean and have their buyer key.
    """

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(repartition_unions(spark), "")
        self.database = database

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name in self._cache:
            return self._cache[name]
        return self.spark.table(f"`{self.database}`.`{'sales' if name == 'sell_out' else name}`")
