"""Drain a request inbox as a file stream.

Files arriving in the inbox are read as a file stream (oldest first) with a
declared schema, either as Parquet shaped like `request_rows` or as .xlsx
workbooks through the `binaryFile` source, or as uploads of any kind, empty ones
included, through the library's own source.  Each micro-batch

  1. stores the rows of its files in the `received` table and the file names in
     a small table, both in folders of its own, so a replay adds nothing, then
  2. runs the batch enrichment over the received files that have no outbox
     row yet, which also retries files rejected earlier for a missing or
     conflicting response.  Unreadable workbooks are rejected with that reason.

The stream checkpoint remembers which inbox files were read; the outbox
remembers which files are finished.  Input files stay in place unless
archiving is requested.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlab.functions.text import request_id_from_name, trim_space
from enrichlab.operators.params import FeatureParams
from enrichlab.plans.batch import OutputPaths, read_outbox, run_batch
from enrichlab.sources.inbox import named_files, request_rows_of
from enrichlab.sources.storage import read_parquet_or_none
from enrichlab.sources.tables import SCHEMAS, Tables
from enrichlab.sources.uploads import UploadSource

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _store_received(rows: DataFrame, out_root: str, trigger: int) -> None:
    """Keep the rows and the file names of one trigger in folders of its own, which a replay replaces."""
    folder = f"{out_root}/received/trigger={trigger}"
    rows.repartitionByRange("file_name", "sheet_index", "row_no").write.mode("overwrite").parquet(folder)
    names = rows.sparkSession.read.parquet(folder).select("file_name").distinct()
    names.write.mode("overwrite").parquet(f"{out_root}/received_files/trigger={trigger}")


def pending_rows(spark: SparkSession, out_root: str) -> DataFrame | None:
    """Rows of received files that have no outbox row yet, as last received.

    The small list of received files tells which triggers brought pending files;
    only their rows are read.
    """
    files = read_parquet_or_none(spark, f"{out_root}/received_files")
    if files is None:
        return None
    pending = files.groupBy("file_name").agg(F.max("trigger").alias("trigger"))
    outbox = read_outbox(spark, OutputPaths(out_root))
    if outbox is not None:
        pending = pending.join(outbox.select("file_name"), "file_name", "left_anti")
    triggers = [r[0] for r in pending.select("trigger").distinct().collect()]
    rows = spark.read.parquet(f"{out_root}/received").where(F.col("trigger").isin(triggers))
    return rows.join(pending, ["file_name", "trigger"], "left_semi").drop("trigger")


def inbox_stream(spark: SparkSession, inbox: str, fmt: str = "parquet", max_files_per_trigger: int | None = None,
                 archive_dir: str | None = None, file_glob: str | None = None) -> DataFrame:
    reader = spark.readStream
    if file_glob and fmt == "parquet":
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    if fmt == "parquet":
        return reader.schema(SCHEMAS["request_rows"]).parquet(inbox)
    if fmt == "xlsx":
        return (
            reader.format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            .option("pathGlobFilter", file_glob or "*.xlsx")
            .load(inbox)
        )
    if fmt == "uploads":
        spark.dataSource.register(UploadSource)
        return spark.readStream.format(UploadSource.name()).load(inbox)
    raise ValueError(f"unknown inbox format {fmt!r}")


def drain_request_inbox(
    spark: SparkSession,
    tables: Tables,
    inbox: str,
    out_root: str,
    p: FeatureParams,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    archive_dir: str | None = None,
    export: bool = True,
    file_glob: str | None = None,
) -> DataFrame:
    """Process every file now in the inbox, then retry pending ones; returns the outbox."""
    checkpoint = posixpath.join(out_root, "_inbox_checkpoint")

    def on_batch(batch: DataFrame, trigger: int) -> None:
        rows = batch if fmt == "parquet" else request_rows_of(named_files(batch) if fmt == "xlsx" else batch)
        _store_received(rows, out_root, trigger)
        pending = pending_rows(batch.sparkSession, out_root)
        if pending is not None:
            run_batch(batch.sparkSession, tables, out_root, p, request_rows=pending, export=export)

    query = (
        inbox_stream(spark, inbox, fmt, max_files_per_trigger, archive_dir, file_glob)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # Files rejected in earlier runs get another chance even when no new
    # file arrived (availableNow runs no batch for an empty inbox).
    pending = pending_rows(spark, out_root)
    if pending is not None:
        run_batch(spark, tables, out_root, p, request_rows=pending, export=export)
    return read_outbox(spark, OutputPaths(out_root))


def answer_uploads(spark: SparkSession, tables: Tables, inbox: str, out_root: str, p: FeatureParams) -> DataFrame:
    """Answer every workbook uploaded to `inbox` and tell what became of each.

    `tables.responses` are the answers known now; a file that still waits for one is
    answered by the next run after it arrives.  Returns one row per uploaded file:
    `file_name`, `request_id`, `outcome` ('done', or why it isn't), the `email` that all its
    answers agree on, and the `row_count` of its result.
    """
    # Two answers that differ only in how they leave out a value are one.
    given = {c: F.nullif(c, F.lit("")) for c in ("email", "selection")}
    tables = tables.replaced(responses=tables.responses.withColumns(given))
    outbox = drain_request_inbox(spark, tables, inbox, out_root, p, fmt="uploads")
    done = None if outbox is None else outbox.select("file_name", "row_count", F.lit("done").alias("done"))
    files = read_parquet_or_none(spark, f"{out_root}/received_files")
    if files is None:
        return spark.createDataFrame([], "file_name string, request_id string, outcome string, email string, row_count bigint")
    files = files.select("file_name", request_id_from_name("file_name").alias("request_id")).distinct()
    rejected = spark.read.parquet(OutputPaths(out_root).rejects).select("file_name", "reason")
    email = F.coalesce("email", F.lit(""))  # an answer without an address differs from one with it
    contacts = tables.responses.groupBy(trim_space("request_id").alias("request_id")).agg(
        F.when(F.min(email) == F.max(email), F.nullif(F.min(email), F.lit(""))).alias("email"))
    # A file is in the outbox from the moment it is finished, so that counts more than an older reject.
    return (
        files.join(done, "file_name", "left").join(rejected, "file_name", "left").join(contacts, "request_id", "left")
        .select("file_name", "request_id", F.coalesce("done", "reason").alias("outcome"), "email", "row_count")
    )
