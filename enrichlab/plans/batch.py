"""The enrichment batch job and its outputs.

One run enriches every pending request file at once:

  1. pending files  = request files with no outbox row yet
  2. rejected files = no response, conflicting responses or no first-sheet
     rows; they are written to the rejects table and retried next run
  3. the profile is built only for the submitted keys and only from the
     sources the chosen fields need
  4. results are written per request file (Parquet partition per file, named by
     a hash of its name, so that any name works; a rerun replaces a file's rows)
  5. each file is exported as workbooks under fixed names, each replaced whole
  6. finally one outbox row per finished file is appended, skipping files
     already present; the outbox is what marks a file as done

A run that stops anywhere before step 6 leaves no outbox row, so the next run
redoes that file and overwrites the same outputs: no result or outbox row is
ever repeated.
"""

from __future__ import annotations

import posixpath
import uuid
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrichlab.operators import requests as rq
from enrichlab.operators import profile as prof_ops
from enrichlab.operators import ranking
from enrichlab.operators.params import FeatureParams
from enrichlab.plans import catalog
from enrichlab.plans.requests import MANIFEST_SQL, REJECTS_SQL, prepared_requests, requested_profile
from enrichlab.plans.run import feature_params
from enrichlab.session import checkpoint_root, fresh_work_dir
from enrichlab.sources import workbooks
from enrichlab.sources.storage import read_parquet_or_none, write_file
from enrichlab.sources.tables import Tables
from enrichlab.functions.keys import with_tax_key

OUTBOX_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("output_path", T.StringType()),
    ]
)
RESULT_COLUMNS = ["file_name", "request_id", "submitted_id", *catalog.FIELD_NAMES]


@dataclass(frozen=True)
class OutputPaths:
    root: str

    @property
    def results(self) -> str:
        return posixpath.join(self.root, "results")

    @property
    def exports(self) -> str:
        return posixpath.join(self.root, "exports")

    @property
    def export_index(self) -> str:
        return posixpath.join(self.root, "export_index")

    @property
    def outbox(self) -> str:
        return posixpath.join(self.root, "outbox")

    @property
    def rejects(self) -> str:
        return posixpath.join(self.root, "rejects")


def read_outbox(spark: SparkSession, paths: OutputPaths) -> DataFrame | None:
    return read_parquet_or_none(spark, paths.outbox, OUTBOX_SCHEMA)


def read_results(spark: SparkSession, paths: OutputPaths) -> DataFrame | None:
    df = read_parquet_or_none(spark, paths.results)
    return None if df is None else df.select(*RESULT_COLUMNS)


ROWS_PER_WORKBOOK = 50_000


def _write_part(export_root: str):
    """applyInPandas body: one part of a request file's rows -> one workbook."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        first = pdf.iloc[0]
        chosen = set(first["fields"])
        columns = ["submitted_id", *[f for f in catalog.FIELD_NAMES if f in chosen]]
        body = pdf.sort_values("position")[columns].astype(object)
        body = body.where(body.notna(), None)
        part = f"part-{first['part'] + 1:05d}-of-{first['parts']:05d}.xlsx"
        data = workbooks.workbook_bytes(columns, body.itertuples(index=False, name=None))
        write_file(export_root, posixpath.join(workbooks.safe_file_name(first["file_name"]), part), data)
        return pd.DataFrame({"file_name": [first["file_name"]], "row_count": [len(body)], "columns": [columns]})

    return run


def export_results(results: DataFrame, selection: DataFrame, export_root: str) -> DataFrame:
    """Write each request file's chosen columns as workbooks in a folder named after the file.

    Every workbook has the header and up to ROWS_PER_WORKBOOK rows, so no task
    holds a large file; most files have one.  Rows are in order of all their
    columns: writing again gives the same bytes.  `export_root` should be a new
    folder, so that no parts of an earlier, longer result lie beside the new ones.
    """
    order = [F.col(c) for c in ("file_name", "submitted_id", *catalog.FIELD_NAMES)]
    placed = ranking.global_positions(results, order)
    files = placed.groupBy("file_name").agg(
        F.min("position").alias("start"), F.ceil(F.count("*") / ROWS_PER_WORKBOOK).alias("parts")
    )
    part = F.floor((F.col("position") - F.col("start")) / ROWS_PER_WORKBOOK).alias("part")
    rows = placed.join(files.join(selection.select("file_name", "fields"), "file_name"), "file_name")
    written = rows.select("*", part).groupBy("file_name", "part").applyInPandas(
        _write_part(export_root), "file_name string, row_count bigint, columns array<string>"
    )
    return written.groupBy("file_name").agg(
        F.sum("row_count").alias("row_count"), F.first("columns").alias("columns")
    ).withColumn("output_path", F.concat(F.lit(export_root + "/"), F.translate("file_name", "/\\", "__")))


def run_batch(
    spark: SparkSession,
    t: Tables,
    out_root: str,
    p: FeatureParams,
    request_rows: DataFrame | None = None,
    export: bool = True,
) -> dict[str, DataFrame]:
    """Enrich all pending request files; returns the written tables read back."""
    checkpoint_root(spark)
    paths = OutputPaths(out_root)
    rows = request_rows if request_rows is not None else t.request_rows
    manifest = rq.request_manifest(rows)
    pending = rq.pending_files(manifest, read_outbox(spark, paths))

    rejected = rq.rejects(pending, rows, t.responses)
    rejected.write.mode("overwrite").parquet(paths.rejects)

    accepted, selection, reqs = prepared_requests(t, rows, pending)
    # The union of chosen fields is at most the 42 catalog fields.
    needed = {r[0] for r in selection.select(F.explode("fields")).distinct().collect()}
    needed = [f for f in catalog.FIELD_NAMES if f in needed]

    prof = requested_profile(t, p, reqs, fields=needed)
    result = rq.select_requested(
        rq.enrich_rows(reqs, prof), selection, keep=("file_name", "request_id", "submitted_id")
    )
    # Materialized once in the shared checkpoint folder: the per-file write,
    # the exports and the row counts all read it, and no one has to list the
    # result table's (one per request file) partition folders again.
    mine = result.select(*RESULT_COLUMNS).checkpoint(eager=True)
    # Range partitioning keeps small files in one task each and splits a very
    # large request file across several.
    (
        mine.withColumn("file_key", F.md5("file_name"))
        .repartitionByRange("file_key", "submitted_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_key")
        .parquet(paths.results)
    )

    if export:
        index = export_results(mine, selection, f"{paths.exports}/{uuid.uuid4().hex}")
    else:
        index = mine.groupBy("file_name").agg(F.count(F.lit(1)).alias("row_count")).select(
            "file_name",
            "row_count",
            F.lit(None).cast("array<string>").alias("columns"),
            F.concat(F.lit(paths.results + "/file_key="), F.md5("file_name")).alias("output_path"),
        )
    index.write.mode("overwrite").parquet(paths.export_index + "/run")
    index = spark.read.parquet(paths.export_index + "/run")

    finished = accepted.select("file_name", "request_id", "email").join(
        index.select("file_name", "row_count", "output_path"), "file_name", "inner"
    )
    current = read_outbox(spark, paths)
    if current is not None:
        finished = finished.join(current.select("file_name"), "file_name", "left_anti")
    finished.select(*OUTBOX_SCHEMA.fieldNames()).write.mode("append").parquet(paths.outbox)

    return {
        "results": mine,
        "outbox": read_outbox(spark, paths),
        "rejects": spark.read.parquet(paths.rejects),
        "exports": index,
    }


# ------------------------------------------------------- registered jobs --
def enrich_requests_batch(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Run the batch job into a fresh output folder; return the enriched rows."""
    out = run_batch(spark, Tables(spark, data_dir), fresh_work_dir(spark, "enrich"), feature_params(spark, as_of))
    return out["results"]


def notification_outbox(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Run the batch job twice over the same inputs; the outbox gains no row the second time."""
    t = Tables(spark, data_dir)
    root = fresh_work_dir(spark, "outbox")
    p = feature_params(spark, as_of)
    run_batch(spark, t, root, p, export=False)
    return run_batch(spark, t, root, p, export=False)["outbox"]


def export_request_results(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One workbook per request file with its chosen columns; returns what was written."""
    out = run_batch(spark, Tables(spark, data_dir), fresh_work_dir(spark, "export"), feature_params(spark, as_of))
    return out["exports"].select("file_name", "row_count", "columns")


def retire_requests(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Run the batch job; return the request files that its outbox doesn't list as finished."""
    t = Tables(spark, data_dir)
    done = run_batch(spark, t, fresh_work_dir(spark, "retire"), feature_params(spark, as_of), export=False)
    return rq.pending_files(rq.request_manifest(t.request_rows), done["outbox"])


def request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the request files that can't be answered, with one reason each, as a table."""
    t = Tables(spark, data_dir)
    table = OutputPaths(fresh_work_dir(spark, "rejects")).rejects
    rq.rejects(rq.request_manifest(t.request_rows), t.request_rows, t.responses).write.parquet(table)
    return spark.read.parquet(table)


# ------------------------------------------------------------ sale lines --
def clean_sell_out(sell_out: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean lines, quarantined lines): one row per line_id, keyed or quarantined.

    Copies of a line are exact, so a DISTINCT over all columns keeps one row
    per line; it collapses copies map-side before its shuffle.  The distinct
    lines are then range-partitioned on (sale_date, line_id), which groups
    dates for the write and splits even the busiest day across tasks.
    """
    cols = ["line_id", "tax_key", "tax_id", "seller", "sale_date", "sku", "volume", "revenue", "loaded_at"]
    keyed = with_tax_key(sell_out).select(*cols).distinct()
    ranged = keyed.repartitionByRange("sale_date", "line_id")
    clean = ranged.filter(F.col("tax_key").isNotNull()).select(*cols)
    quarantine = ranged.filter(F.col("tax_key").isNull()).select(
        *[c for c in cols if c != "tax_key"], F.lit("bad_tax_id").alias("reason")
    )
    return clean, quarantine


def write_clean_sell_out(sell_out: DataFrame, out_root: str) -> tuple[str, str]:
    clean, quarantine = clean_sell_out(sell_out)
    clean_path = posixpath.join(out_root, "sell_out_clean")
    q_path = posixpath.join(out_root, "sell_out_quarantine")
    (
        clean.withColumn("sale_month", (F.year("sale_date") * 100 + F.month("sale_date")).cast("int"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("sale_month")
        .parquet(clean_path)
    )
    quarantine.write.mode("overwrite").parquet(q_path)
    return clean_path, q_path


def sell_out_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate sale lines into a clean table (one row per line) and a quarantine."""
    from enrichlab.sources.tables import SCHEMAS

    t = Tables(spark, data_dir)
    clean_path, _ = write_clean_sell_out(t.sell_out, fresh_work_dir(spark, "sell_out_clean"))
    cols = [f.name for f in SCHEMAS["sell_out"].fields]
    cols.insert(1, "tax_key")
    return spark.read.parquet(clean_path).select(*cols)


# ------------------------------------------------------- dated snapshots --
def write_profile_snapshot(profile_df: DataFrame, as_of, table_path: str) -> None:
    """Replace the slice of `as_of` in a table of dated slices.

    The slice is written whole into a new folder and then published by one row in
    `versions`: a run that stops earlier leaves the previous slice in force.
    """
    spark = profile_df.sparkSession
    version = uuid.uuid4().hex
    profile_df.write.parquet(f"{table_path}/slices/{version}")
    published = spark.range(1).select(
        F.lit(as_of).cast("date").alias("snapshot_date"), F.lit(version).alias("version"),
        F.current_timestamp().alias("published_at"),
    )
    published.coalesce(1).write.mode("append").parquet(f"{table_path}/versions")


def read_profile_snapshot(spark: SparkSession, table_path: str, as_of) -> DataFrame | None:
    """The slice last published for `as_of`, or None."""
    versions = read_parquet_or_none(spark, f"{table_path}/versions")
    if versions is None:
        return None
    day = F.lit(as_of).cast("date")
    newest = versions.where(F.col("snapshot_date") == day).agg(F.max_by("version", "published_at")).first()[0]
    if newest is None:
        return None
    return spark.read.parquet(f"{table_path}/slices/{newest}").select(day.alias("snapshot_date"), "*")


def profile_snapshot_write(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Write the profile for as_of into a dated table and return that slice."""
    t = Tables(spark, data_dir)
    p = feature_params(spark, as_of)
    table = fresh_work_dir(spark, "profile_snapshots")
    write_profile_snapshot(prof_ops.entity_profile(t, p), p.as_of, table)
    return read_profile_snapshot(spark, table, p.as_of)


# Reference SQL (DuckDB) for the job outputs at the default parameters.
def _sql():
    from enrichlab.plans.profile import ENTITY_PROFILE_SQL
    from enrichlab.plans.requests import REQUEST_SELECTION_SQL, SELECT_REQUESTED_FIELDS_SQL

    cols = ", ".join(catalog.FIELD_NAMES)
    results = f"""
SELECT r.file_name, CASE WHEN strpos(r.file_name, '_') > 0 THEN split_part(r.file_name, '_', 1) ELSE r.file_name END AS request_id,
       r.submitted_id, {cols}
FROM ({SELECT_REQUESTED_FIELDS_SQL}) r
"""
    exports = f"""
WITH r AS ({SELECT_REQUESTED_FIELDS_SQL}), s AS ({REQUEST_SELECTION_SQL})
SELECT s.file_name, count(*) AS row_count, list_concat(['submitted_id'], s.fields) AS columns
FROM s JOIN r USING (file_name) GROUP BY s.file_name, s.fields
"""
    clean = """
SELECT DISTINCT line_id,
  CASE WHEN length(regexp_replace(tax_id, '[^0-9]', '', 'g')) BETWEEN 1 AND 14
       THEN lpad(regexp_replace(tax_id, '[^0-9]', '', 'g'), 14, '0') END AS tax_key,
  tax_id, seller, sale_date, sku, volume, revenue, loaded_at
FROM sell_out
WHERE length(regexp_replace(tax_id, '[^0-9]', '', 'g')) BETWEEN 1 AND 14
"""
    snapshot = f"SELECT DATE '2025-06-30' AS snapshot_date, * FROM ({ENTITY_PROFILE_SQL})"
    return results, exports, clean, snapshot


ENRICH_REQUESTS_BATCH_SQL, EXPORT_REQUEST_RESULTS_SQL, SELL_OUT_CLEAN_SQL, PROFILE_SNAPSHOT_WRITE_SQL = _sql()
REQUEST_REJECTS_SQL = REJECTS_SQL
RETIRE_REQUESTS_SQL = f"SELECT m.* FROM ({MANIFEST_SQL}) m SEMI JOIN ({REJECTS_SQL}) r USING (file_name)"
