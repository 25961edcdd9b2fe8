"""Uploaded workbooks are answered once each, whatever they hold."""

import os

from enrichlab.operators.params import FeatureParams
from enrichlab.plans.batch import OutputPaths, read_results
from enrichlab.sources.inbox import scan_requests
from enrichlab.sources.tables import Tables
from enrichlab.sources.uploads import TASK_BYTES, UploadSource
from enrichlab.sources.workbooks import workbook_bytes
from enrichlab.streaming.inbox import answer_uploads

RESPONSES = "response_id long, submitted_at timestamp, request_id string, email string, selection string"


def _put(folder, name, data, time):
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(data)
    os.utime(path, (time, time))


def test_source_returns_every_file_once(spark, tmp_path):
    spark.dataSource.register(UploadSource)
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    os.makedirs(inbox)
    book = workbook_bytes(["CNPJ"], [["191"], ["12 3"]])
    _put(inbox, "a 1#é%.xlsx", book, 100)
    _put(inbox, "empty.xlsx", b"", 100)
    files = spark.read.format("uploads").load(inbox)
    assert sorted((r.file_name, r.raw_id, r.error) for r in scan_requests(files).collect()) == [
        ("a 1#é%.xlsx", "12 3", None), ("a 1#é%.xlsx", "191", None), ("empty.xlsx", None, "unreadable")]

    def drain():
        stream = spark.readStream.format("uploads").load(inbox).select("file_name")
        query = stream.writeStream.option("checkpointLocation", out + "-ckpt").trigger(availableNow=True).format("parquet").start(out)
        query.awaitTermination()
        return sorted(r.file_name for r in spark.read.parquet(out).collect())

    assert drain() == ["a 1#é%.xlsx", "empty.xlsx"]
    _put(inbox, "0 same time.xlsx", book, 100)
    _put(inbox, "later.xlsx", book, 200)
    assert drain() == drain() == ["0 same time.xlsx", "a 1#é%.xlsx", "empty.xlsx", "later.xlsx"]


def test_small_files_share_a_task(spark, tmp_path):
    spark.dataSource.register(UploadSource)
    for i in range(150):
        _put(str(tmp_path), f"{i}.xlsx", b"%d" % i, i)
    _put(str(tmp_path), "large.xlsx", bytes(TASK_BYTES + 1), 1)
    files = spark.read.format("uploads").load(str(tmp_path))
    assert files.rdd.getNumPartitions() <= 5
    sizes = {r.file_name: r.size for r in files.selectExpr("file_name", "length(content) AS size").collect()}
    assert sizes == {f"{i}.xlsx": len(str(i)) for i in range(150)} | {"large.xlsx": TASK_BYTES + 1}


def test_every_upload_has_an_outcome(spark, sf001, tmp_path):
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    os.makedirs(inbox)
    key = Tables(spark, sf001).entities.first().tax_id
    book = workbook_bytes(["name", "cnpj"], [["x", key], ["y", "no id"]])
    # Made-up requests and answers.
    _put(inbox, "1_fine.xlsx", book, 1)
    _put(inbox, "2_torn.xlsx", b"", 2)
    _put(inbox, "3_other.xlsx", workbook_bytes(["name"], [["x"]]), 3)
    _put(inbox, "4_waits.xlsx", book, 4)
    _put(inbox, "5_twice.xlsx", book, 5)
    _put(inbox, "6_blank.xlsx", workbook_bytes(["cnpj"], []), 6)
    answers = [(1, None, " 1", "a@x", "[]"), (2, None, "2", "b@x", None), (5, None, "5", "e@x", None), (6, None, "5", "f@x", None),
               (7, None, "6", None, None), (8, None, "3", "c@x", None), (9, None, "3", "c@x", "[]")]

    def run(rows):
        known = Tables(spark, sf001, {"responses": spark.createDataFrame(rows, RESPONSES)})
        found = answer_uploads(spark, known, inbox, out, FeatureParams(as_of="2025-06-30"))
        return {r.file_name[0]: (r.request_id, r.outcome, r.email, r.row_count) for r in found.collect()}

    want = {
        "1": ("1", "done", "a@x", 2), "2": ("2", "unreadable", "b@x", None), "3": ("3", "no_id_column", "c@x", None),
        "4": ("4", "no_response", None, None), "5": ("5", "conflicting_responses", None, None), "6": ("6", "no_rows", None, None),
    }
    assert run(answers) == want
    assert run([*answers, (10, None, "4", "d@x", None)]) == want | {"4": ("4", "done", "d@x", 2)}
    assert read_results(spark, OutputPaths(out)).groupBy("file_name").count().count() == 2
