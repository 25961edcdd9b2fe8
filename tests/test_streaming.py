"""Stream jobs fed file by file, stopped and restarted, equal the batch results."""

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from enrichlab.operators.params import FeatureParams
from enrichlab.plans import batch, features, streams
from enrichlab.plans.batch import ENRICH_REQUESTS_BATCH_SQL, OutputPaths, read_results
from enrichlab.sources.tables import Tables
from enrichlab.streaming import daily_sales, inbox, merge_table
from enrichlab.streaming import features as incremental
from tests.oracle import assert_same, data_dir, duck


def _write_groups(table, key_fn, folder, groups):
    """Write each group of rows as its own file, file times in group order."""
    os.makedirs(folder, exist_ok=True)
    for i, g in enumerate(groups):
        part = table.filter(key_fn(table, g))
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _sale_files(folder, groups):
    """Sale lines split into one file per group of load months."""
    so = pq.read_table(os.path.join(data_dir("sf0.01"), "sell_out.parquet"))
    key = pc.strftime(so["loaded_at"], format="%Y%m")
    _write_groups(so, lambda t, g: pc.is_in(key, pa.array(g)), folder, groups)


def _months():
    so = pq.read_table(os.path.join(data_dir("sf0.01"), "sell_out.parquet"), columns=["loaded_at"])
    return sorted(set(pc.strftime(so["loaded_at"], format="%Y%m").to_pylist()))


P = FeatureParams(as_of="2025-06-30")


def _run_both(spark, folder, root, **kw):
    t = Tables(spark, data_dir("sf0.01"))
    return (daily_sales.run_daily_sales(spark, folder, os.path.join(root, "daily"), **kw),
            incremental.run_incremental_features(spark, folder, t, os.path.join(root, "features"), P, **kw))


def _assert_complete(daily, feats):
    con = duck(data_dir("sf0.01"))
    assert_same(daily, con, streams.DAILY_SALES_SQL)
    assert_same(feats, con, features.ENTITY_FEATURES_SQL)


def test_sales_streams_count_every_line_when_newest_loads_come_first(spark, monkeypatch):
    monkeypatch.setattr(merge_table, "TRIGGERS_PER_SPAN", 2)
    src, root = tempfile.mkdtemp(prefix="sales-stream-"), tempfile.mkdtemp(prefix="sales-tables-")
    months = _months()
    groups = [months[i::5] for i in range(5)]
    _sale_files(src, groups[::-1])
    _assert_complete(*_run_both(spark, src, root, max_files_per_trigger=1))
    # A folder that was loaded before comes again under new names: nothing changes.
    _sale_files(os.path.join(src, "again"), groups[:1])
    os.rename(os.path.join(src, "again", "part-00000.parquet"), os.path.join(src, "again.parquet"))
    _assert_complete(*_run_both(spark, src, root))


@pytest.mark.parametrize("after", [False, True])
def test_sales_streams_stopped_at_each_write_lose_and_repeat_nothing(spark, monkeypatch, after):
    """Every write of a run fails once, before or after it has written its files."""
    monkeypatch.setattr(merge_table, "TRIGGERS_PER_SPAN", 2)
    src, root = tempfile.mkdtemp(prefix="sales-stream-"), tempfile.mkdtemp(prefix="sales-tables-")
    months = _months()
    _sale_files(src, [months[i::3] for i in range(3)])
    write, failed = DataFrameWriter.parquet, set()

    def stop_once(self, path, *args, **kw):
        if after:
            write(self, path, *args, **kw)
        if path not in failed:
            failed.add(path)
            raise RuntimeError("stopped for the test")
        if not after:
            write(self, path, *args, **kw)

    monkeypatch.setattr(DataFrameWriter, "parquet", stop_once)
    stops = 0
    while True:
        try:
            daily, feats = _run_both(spark, src, root, max_files_per_trigger=1)
            break
        except StreamingQueryException:
            stops += 1
            assert stops <= len(failed)
    assert stops >= 10
    _assert_complete(daily, feats)


def test_inbox_drain_retries_and_never_repeats(spark):
    d = data_dir("sf0.01")
    rows = pq.read_table(os.path.join(d, "request_rows.parquet"))
    names = sorted(set(rows["file_name"].to_pylist()))
    box = tempfile.mkdtemp(prefix="inbox-")
    out = tempfile.mkdtemp(prefix="inbox-out-")
    _write_groups(rows, lambda t, g: pc.equal(t["file_name"], g), box, names[: len(names) // 2])
    t = Tables(spark, d)
    late = t.responses.agg(F.min("request_id")).first()[0]
    early = Tables(spark, d, {"responses": t.responses.filter(F.col("request_id") != late)})
    p = FeatureParams(as_of="2025-06-30")
    inbox.drain_request_inbox(spark, early, box, out, p, max_files_per_trigger=3, export=False)
    # More files arrive, and so does the missing response.
    later = tempfile.mkdtemp(prefix="inbox-late-")
    _write_groups(rows, lambda t, g: pc.equal(t["file_name"], g), later, names[len(names) // 2:])
    for f in sorted(os.listdir(later)):
        os.rename(os.path.join(later, f), os.path.join(box, "z" + f))
    outbox = inbox.drain_request_inbox(spark, t, box, out, p, max_files_per_trigger=3, export=False)
    again = inbox.drain_request_inbox(spark, t, box, out, p, export=False)
    files = [r["file_name"] for r in again.collect()]
    assert len(files) == len(set(files)) == outbox.count()
    rejected = {r["file_name"] for r in batch.request_rejects(spark, d).collect()}
    assert set(files) == set(names) - rejected
    assert_same(read_results(spark, OutputPaths(out)), duck(d), ENRICH_REQUESTS_BATCH_SQL)


def test_workbook_inbox_equals_batch_over_the_same_workbooks(spark):
    from enrichlab.plans.batch import run_batch
    from enrichlab.sources import inbox as inbox_src
    from enrichlab.sources import workbooks

    d = data_dir("sf0.001")
    rows = pq.read_table(os.path.join(d, "request_rows.parquet")).to_pandas()
    box = tempfile.mkdtemp(prefix="xlsx-inbox-")
    for i, (name, grp) in enumerate(sorted(rows[rows.sheet_index == 0].groupby("file_name"))):
        grp = grp.sort_values("row_no")
        data = workbooks.workbook_bytes(["cnpj"], [[v] for v in grp["raw_id"]])
        path = os.path.join(box, name)
        with open(path, "wb") as fh:
            fh.write(data)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    t = Tables(spark, d)
    p = FeatureParams(as_of="2025-06-30")
    streamed = tempfile.mkdtemp(prefix="xlsx-out-")
    outbox = inbox.drain_request_inbox(spark, t, box, streamed, p, fmt="xlsx", max_files_per_trigger=4, export=False)
    batch_root = tempfile.mkdtemp(prefix="xlsx-batch-")
    ref = run_batch(spark, t, batch_root, p, request_rows=inbox_src.read_request_workbooks(spark, box), export=False)
    assert sorted(r["file_name"] for r in outbox.collect()) == sorted(r["file_name"] for r in ref["outbox"].collect())
    got = sorted(tuple(r) for r in read_results(spark, OutputPaths(streamed)).collect())
    want = sorted(tuple(r) for r in ref["results"].collect())
    assert got == want and len(got) > 0


STREAM_JOBS = {
    "drain_request_inbox": ("request_rows", None),
    "incremental_entity_features": ("sell_out", features.ENTITY_FEATURES_SQL),
    "streaming_daily_sales": ("sell_out", streams.DAILY_SALES_SQL),
}


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_stream_jobs_read_a_table_kept_as_a_folder_of_files(spark, job):
    table, sql = STREAM_JOBS[job]
    d, split = data_dir("sf0.001"), tempfile.mkdtemp(prefix="split-tables-")
    for name in os.listdir(d):
        if name != f"{table}.parquet":
            os.symlink(os.path.join(d, name), os.path.join(split, name))
    rows = pq.read_table(os.path.join(d, f"{table}.parquet"))
    os.makedirs(os.path.join(split, f"{table}.parquet"))
    half = len(rows) // 2
    for i, part in enumerate((rows[:half], rows[half:])):
        pq.write_table(part, os.path.join(split, f"{table}.parquet", f"part-{i}.parquet"))
    got = getattr(streams, job)(spark, split)
    if sql:
        assert_same(got, duck(d), sql)
    else:
        rejected = {r["file_name"] for r in batch.request_rejects(spark, d).collect()}
        assert sorted(r["file_name"] for r in got.collect()) == sorted(set(rows["file_name"].to_pylist()) - rejected)
