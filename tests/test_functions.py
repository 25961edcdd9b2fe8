"""Column expressions on small hand-built rows, odd values included."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from enrichlab.functions import dates
from enrichlab.functions.keys import digits_only, tax_key
from enrichlab.functions.text import (
    decode_flag,
    emails_in,
    format_list,
    full_address,
    parse_selection,
    request_id_from_name,
)
from enrichlab.operators.requests import field_of


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


def test_tax_key_spellings(spark):
    cases = {
        "12.345.678/0001-00": "12345678000100",
        "123": "00000000000123",
        "00000000000123": "00000000000123",
        " 12 345 678 0001 00\t": "12345678000100",
        "'00100735000197": "00100735000197",
        "n/a": None,
        "": None,
        None: None,
        "123456789012345": None,  # 15 digits
        "１２３": None,  # full-width digits are not ASCII digits
    }
    for raw, want in cases.items():
        assert _one(spark, tax_key, raw) == want, raw


def test_digits_only_keeps_leading_zeros(spark):
    assert _one(spark, digits_only, "00.123") == "00123"
    assert _one(spark, digits_only, "abc") == ""
    assert _one(spark, digits_only, None) is None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="0123456789./- abc", max_size=20), min_size=1, max_size=20))
def test_key_is_idempotent_and_ignores_punctuation(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(
        tax_key("v").alias("k"),
        tax_key(tax_key("v")).alias("kk"),
        tax_key(F.regexp_replace("v", "[^0-9]", "")).alias("k_digits"),
    ).collect()
    for r in rows:
        assert r["kk"] == r["k"]
        assert r["k_digits"] == r["k"]


def test_flags_address_and_lists(spark):
    for flag, want in [("Y", "Sim"), ("N", "Não"), ("y", "Não"), (" Y", "Não"), ("S", "Não"), (None, "Não")]:
        assert _one(spark, decode_flag, flag) == want
    df = spark.createDataFrame(
        [("Rua X", "S/N"), ("Rua X", None), (None, "12"), (None, None)], "street string, number string"
    )
    got = [r[0] for r in df.select(full_address("street", "number")).collect()]
    assert got == ["Rua X - S/N", "Rua X", "12", ""]
    arr = spark.createDataFrame([(["a", None, "b"],), ([],), (None,)], "a array<string>")
    assert [r[0] for r in arr.select(format_list("a")).collect()] == ["a | b", "", ""]


def test_request_id_and_selection(spark):
    assert _one(spark, request_id_from_name, "12_a_b.xlsx") == "12"
    assert _one(spark, request_id_from_name, "list.xlsx") == "list.xlsx"
    assert _one(spark, parse_selection, '["A", "B","A"]') == ["A", "B", "A"]
    assert _one(spark, parse_selection, "[]") == []
    assert _one(spark, parse_selection, None) is None
    assert _one(spark, parse_selection, '[ "Razão Social" ,, ""]') == ["Razão Social"]


def test_field_of_labels(spark):
    assert _one(spark, field_of, "Razão Social") == "legal_name"
    assert _one(spark, field_of, "razão social") is None  # form labels match exactly
    assert _one(spark, field_of, "UF") == "state"  # report column, any case
    assert _one(spark, field_of, "Legal_Name") == "legal_name"
    assert _one(spark, field_of, "Selecionar Todas As Colunas") == "*"
    assert _one(spark, field_of, "No Such Field") is None


def test_emails_in_contacts(spark):
    got = _one(spark, emails_in, "Ana <A@X.com >; 1 | Bo <b@y.com>; 2 | <>")
    assert got == ["a@x.com", "b@y.com"]


def test_month_arithmetic():
    assert dates.shift_month(202502, -2) == 202412
    assert dates.shift_month(202504, -11) == 202405
    assert dates.previous_month(dates.as_date("2025-01-15")) == 202412
    assert dates.add_months(dates.as_date("2025-05-31"), -3).isoformat() == "2025-02-28"
