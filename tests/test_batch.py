"""The batch job: per-file results, exports, rejects, outbox and reruns."""

import os
import tempfile
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from enrichlab.operators import requests as rq
from enrichlab.operators.params import FeatureParams
from enrichlab.plans import batch, catalog
from enrichlab.session import checkpoint_root
from enrichlab.sources import inbox as inbox_src
from enrichlab.sources import workbooks
from enrichlab.sources.tables import Tables
from tests.oracle import data_dir


def _parts(path):
    """Rows (row number, cells) of each workbook in an export's folder."""
    folder = path.replace("file:", "")
    return {name: workbooks.first_sheet_rows(_bytes(os.path.join(folder, name))) for name in sorted(os.listdir(folder))
            if name.endswith(".xlsx")}


def _bytes(path):
    with open(path, "rb") as fh:
        return fh.read()


def test_rerun_adds_no_outbox_rows_and_exports_match(spark):
    t = Tables(spark, data_dir("sf0.001"))
    root = tempfile.mkdtemp(prefix="enrich-test-")
    p = FeatureParams(as_of="2025-06-30")
    first = batch.run_batch(spark, t, root, p)
    ob1 = sorted(tuple(r) for r in first["outbox"].collect())
    results = first["results"]
    counts = {r["file_name"]: r["count"] for r in results.groupBy("file_name").count().collect()}
    rejected = {r["file_name"] for r in first["rejects"].collect()}
    second = batch.run_batch(spark, t, root, p)
    ob2 = sorted(tuple(r) for r in second["outbox"].collect())
    assert ob1 == ob2 and len(ob1) > 0
    assert len({r[0] for r in ob1}) == len(ob1)
    # Every finished file has a workbook with a header and row_count data rows.
    for file_name, _, _, row_count, path in ob1:
        (rows,) = _parts(path).values()
        header = list(rows[0][1].values())
        assert header[0] == "submitted_id"
        assert header[1:] == [f for f in catalog.FIELD_NAMES if f in header]
        assert rows[-1][0] - 1 == row_count == counts[file_name]
    # Rejected files have no outbox row.
    assert not rejected & {r[0] for r in ob1}


def test_late_response_is_retried(spark):
    base = Tables(spark, data_dir("sf0.001"))
    root = tempfile.mkdtemp(prefix="enrich-test-")
    p = FeatureParams(as_of="2025-06-30")
    first_id = base.responses.agg(F.min("request_id")).first()[0]
    early = Tables(spark, data_dir("sf0.001"), {"responses": base.responses.filter(F.col("request_id") != first_id)})
    out1 = batch.run_batch(spark, early, root, p, export=False)
    waiting = {r["file_name"] for r in out1["rejects"].filter(F.col("request_id") == first_id).collect()}
    assert waiting
    out2 = batch.run_batch(spark, base, root, p, export=False)
    done = {r["file_name"] for r in out2["outbox"].collect()}
    assert waiting <= done


def _handmade_workbook() -> bytes:
    """A workbook written by hand: shared and inline strings, a number, gaps, two sheets."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sheet1 = (
        f'<worksheet {ns}><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>name</t></is></c></row>'
        '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="C2"><v>7</v></c></row>'
        '<row r="4"><c r="A4"><v>123</v></c></row>'
        '<row r="5"><c r="B5" t="inlineStr"><is><t>no id here</t></is></c></row>'
        '<row r="6"><c r="A6" t="inlineStr"><is><t>00.100.153/0001-00</t></is></c></row>'
        '</sheetData></worksheet>'
    )
    sheet2 = f'<worksheet {ns}><sheetData><row r="2"><c r="A2"><v>999</v></c></row></sheetData></worksheet>'
    shared = f'<sst {ns}><si><t>cnpj</t></si><si><r><t>00100</t></r><r><t>735000197</t></r></si></sst>'
    wb = (
        f'<workbook {ns} {rns}><sheets><sheet name="a" sheetId="1" r:id="rId1"/>'
        '<sheet name="b" sheetId="2" r:id="rId2"/></sheets></workbook>'
    )
    rels = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="rId2" Type="worksheet" Target="/xl/worksheets/sheet2.xml"/></Relationships>'
    )
    import io

    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", shared)
        z.writestr("xl/worksheets/sheet1.xml", sheet1)
        z.writestr("xl/worksheets/sheet2.xml", sheet2)
    return buf.getvalue()


def test_request_workbooks_are_read_by_header_or_rejected(spark):
    """Made-up uploads: ids in another column, odd numbers, no id column, damaged files."""
    folder = tempfile.mkdtemp(prefix="inbox-test-")
    good = workbooks.workbook_bytes(["nome", "CNPJ"], [["a", Decimal("1E+30")], ["b", Decimal("191.0")], ["c", None]])
    uploads = {
        "7_lista.xlsx": _handmade_workbook(), "8_a b#1%20ção.xlsx": good, "9_x.xlsx": good[: len(good) // 2],
        "10_x.xlsx": b"PK", "11_x.xlsx": b"not a zip file", "12_x.xlsx": workbooks.workbook_bytes(["nome"], [["a"]]),
    }
    for name, data in uploads.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    rows = inbox_src.read_request_workbooks(spark, folder)
    got = sorted((r["file_name"], r["row_no"] or 0, r["raw_id"], r["error"]) for r in rows.collect())
    assert got == [
        ("10_x.xlsx", 0, None, "unreadable"),
        ("11_x.xlsx", 0, None, "unreadable"),
        ("12_x.xlsx", 0, None, "no_id_column"),
        ("7_lista.xlsx", 2, "00100735000197", None),
        ("7_lista.xlsx", 4, "123", None),
        ("7_lista.xlsx", 5, None, None),
        ("7_lista.xlsx", 6, "00.100.153/0001-00", None),
        ("8_a b#1%20ção.xlsx", 2, "1" + "0" * 30, None),
        ("8_a b#1%20ção.xlsx", 3, "191", None),
        ("8_a b#1%20ção.xlsx", 4, None, None),
        ("9_x.xlsx", 0, None, "unreadable"),
    ]
    answers = Tables(spark, data_dir("sf0.001")).responses
    rejects = rq.rejects(rq.request_manifest(rows), rows, answers).collect()
    reasons = {r["file_name"]: r["reason"] for r in rejects}
    assert reasons["9_x.xlsx"] == "unreadable" and reasons["12_x.xlsx"] == "no_id_column"


def test_workbook_round_trip():
    data = workbooks.workbook_bytes(["submitted_id", "win_score", "city"], [["00123", 0.5, "São <Paulo> & co"], ["9", None, None]])
    assert workbooks.first_sheet_rows(data)[1:] == [(2, {0: "00123", 1: "0.5", 2: "São <Paulo> & co"}), (3, {0: "9"})]


def test_clean_sell_out_splits_quarantine(spark):
    t = Tables(spark, data_dir("sf0.001"))
    clean, quarantine = batch.clean_sell_out(t.sell_out)
    n_lines = t.sell_out.select("line_id").distinct().count()
    assert clean.count() + quarantine.count() == n_lines
    assert clean.groupBy("line_id").count().filter("count > 1").count() == 0
    assert quarantine.filter(F.col("reason") != "bad_tax_id").count() == 0


def test_stopped_snapshot_leaves_the_previous_slice(spark, monkeypatch):
    table = tempfile.mkdtemp(prefix="snap-test-")
    prof = spark.createDataFrame([("a",), ("b",)], "tax_key string")

    def slices():
        days = ("2025-01-31", "2025-02-28")
        return [sorted(r["tax_key"] for r in batch.read_profile_snapshot(spark, table, d).collect()) for d in days]

    batch.write_profile_snapshot(prof, "2025-01-31", table)
    batch.write_profile_snapshot(prof.filter("tax_key = 'a'"), "2025-02-28", table)
    assert slices() == [["a", "b"], ["a"]]
    write = DataFrameWriter.parquet

    def stop_before_publishing(self, path, *args, **kw):
        if path.endswith("versions"):
            raise RuntimeError("stopped for the test")
        write(self, path, *args, **kw)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", stop_before_publishing)
        with pytest.raises(RuntimeError):
            batch.write_profile_snapshot(prof.filter("tax_key = 'b'"), "2025-01-31", table)
    assert slices() == [["a", "b"], ["a"]]
    batch.write_profile_snapshot(prof.filter("tax_key = 'b'"), "2025-01-31", table)
    assert slices() == [["b"], ["a"]]
    assert batch.read_profile_snapshot(spark, table, "2024-01-31") is None


def test_response_workbook_and_inbox_manifest(spark):
    folder = tempfile.mkdtemp(prefix="responses-")
    # Made-up form answers for the test.
    data = workbooks.workbook_bytes(
        ["Id", "Email", "Selecione os campos para enriquecimento dos CNPJs"],
        [["7", "a@example.com", '["Razão Social"]'], [" 8", None, "[]"]],
    )
    with open(os.path.join(folder, "respostas.xlsx"), "wb") as fh:
        fh.write(data)
    got = sorted((r["request_id"], r["email"], r["selection"]) for r in inbox_src.read_response_workbooks(spark, folder).collect())
    assert got == [(" 8", None, ""), ("7", "a@example.com", '"Razão Social"')]
    man = inbox_src.inbox_manifest(spark, folder).collect()
    assert [(r["file_name"], r["request_id"]) for r in man] == [("respostas.xlsx", "respostas.xlsx")]
    inbox_src.register_views({"answers_view": inbox_src.read_response_workbooks(spark, folder)})
    assert spark.sql("SELECT count(*) FROM answers_view").first()[0] == 2
    inbox_src.drop_views(spark, ["answers_view"])


def test_exports_of_any_name_and_size(spark, monkeypatch):
    """File names keep their characters, large files have several parts, writing again repeats every byte."""
    names = ["7_a b.xlsx", "7_ação.xlsx", "7_a#1.xlsx", "7_a%20b.xlsx", "7_a+b=c.xlsx"]
    fields = {f.name: f.dtype for f in catalog.FIELDS}
    blank = [F.lit(None).cast(t).alias(n) for n, t in fields.items() if n != "city"]
    rows = [(n, "7", str(i), f"city {i % 3}") for n in names for i in range(25 if n == names[0] else 2)]
    results = spark.createDataFrame(rows, "file_name string, request_id string, submitted_id string, city string")
    results = results.select("*", *blank).select(*batch.RESULT_COLUMNS)
    selection = spark.createDataFrame([(n, ["city"]) for n in names], "file_name string, fields array<string>")
    monkeypatch.setattr(batch, "ROWS_PER_WORKBOOK", 10)
    checkpoint_root(spark)
    root = tempfile.mkdtemp(prefix="export test #1-")
    index = {r["file_name"]: r for r in batch.export_results(results, selection, root).collect()}
    assert sorted(os.listdir(root)) == sorted(names) == sorted(index)
    before = {}
    for name, r in index.items():
        parts = _parts(r["output_path"])
        assert r["output_path"] == os.path.join(root, name) and r["columns"] == ["submitted_id", "city"]
        assert all(list(p[0][1].values()) == r["columns"] for p in parts.values())
        found = [tuple(cells.values()) for p in parts.values() for _, cells in p[1:]]
        assert sorted(found) == sorted(x[2:] for x in rows if x[0] == name) and len(found) == r["row_count"]
        before |= {(name, part): _bytes(os.path.join(r["output_path"], part)) for part in parts}
    assert [len(p) - 1 for p in _parts(os.path.join(root, names[0])).values()] == [10, 10, 5]
    batch.export_results(results, selection, root).collect()
    assert before == {key: _bytes(os.path.join(root, *key)) for key in before}


def test_empty_workbook_content_is_reported(spark):
    files = spark.createDataFrame([("1_a.xlsx", None, bytearray()), ("2_a.xlsx", None, None)],
                                  "file_name string, modified_at timestamp, content binary")
    found = inbox_src.scan_requests(files).collect() + inbox_src.scan_responses(files).collect()
    assert [r["error"] for r in found] == ["unreadable"] * 4


def test_a_shorter_rerun_leaves_only_its_own_parts(spark, monkeypatch):
    """A run that stopped before the outbox is repeated over fewer rows."""
    monkeypatch.setattr(batch, "ROWS_PER_WORKBOOK", 10)
    monkeypatch.setattr(batch, "read_outbox", lambda spark, paths: None)
    spark_rows = lambda n: spark.createDataFrame(
        [("7_ids.xlsx", None, 0, i + 2, str(i + 1)) for i in range(n)],
        "file_name string, modified_at timestamp, sheet_index int, row_no int, raw_id string")
    # A made-up form answer.
    answer = spark.createDataFrame([(1, None, "7", "a@x", "[]")], "response_id long, submitted_at timestamp, request_id string, email string, selection string")
    t = Tables(spark, data_dir("sf0.001")).replaced(responses=answer)
    root = tempfile.mkdtemp(prefix="shorter-")
    for n, sizes in ((25, [10, 10, 5]), (12, [10, 2])):
        index = batch.run_batch(spark, t, root, FeatureParams(as_of="2025-06-30"), request_rows=spark_rows(n))["exports"].first()
        assert index.row_count == n and [len(p) - 1 for p in _parts(index.output_path).values()] == sizes
