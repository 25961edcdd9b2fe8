"""Strict matches against Python's regular expressions; all data here is made up for the test."""

import hashlib
import re

from enrichlab.llm.personal_data import KINDS, find_personal_data, personal_data_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text, kind):
    return [m.span() for m in re.finditer(PATTERNS[kind], text or "") if valid(kind, m[0])]


def test_strict_matches(spark):
    texts = [
        None, "", "é😀 a.b@c.de, x@y", "a@b.com_x@y.com@z.org", "@a.b a@.b %@-.-", "1.2.3.4.5 300.1.2.3 10.0.0.255.", "1.2.3 4.5.6.7",
        "4111 1111 1111 1111, 4111-1111-1111-1112 4111111111111111", "+1 (415) 555-0199. +12 +1234567890123456 ++49 30 1234567-", "7" * 9000,
        "1 2 " * 4000, "a.a" * 3000 + "@" + "b.c" * 3000, "tel 415 555 0199 or joe (at) mail.com", "0000000000000 card\n4111 1111\n1111 1111",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, email string")
    for row in find_personal_data(docs).collect():
        for kind in KINDS:
            assert [(x.start, x.end) for x in row[kind]] == expected(texts[row.doc_id], kind), (row.doc_id, kind)


def test_spans_of_all_documents(spark, sf001):
    rows = personal_data_spans(spark, sf001).collect()
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    assert len(rows) == len(texts)
    for row in rows:
        base = sorted((a, i, b) for i, kind in enumerate(KINDS) for a, b in expected(texts[row.doc_id], kind))
        listed = [f"{KINDS[i]}:{a}:{b}" for a, i, b in base]
        assert set(filter(None, listed)) <= set(row.spans.split(","))
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()


def test_loose_formats_are_added(spark):
    names = ["joe", "ann", "maria.lopez", "info", "tom", "k.smith", "sales"]
    texts = [f"Please call +1 ({200 + i}) 555-0{100 + i} or mail {names[i % 7]}@{names[i % 5]}.com today, order {i + 1000000} of 2024-01-{i % 28 + 1:02}" for i in range(400)]
    texts += ["Please call (415) 555-0199 today", "or mail joe (at) mail.com today", "order 1000777 of 2024-01-05"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    added = {r.doc_id: [texts[r.doc_id][x.start : x.end] for x in r.added] for r in find_personal_data(docs).collect()}
    assert added[400] == ["(415) 555-0199"] and added[401][0].startswith("joe (at) mail.com")
    assert not any(added[i] for i in [*range(400), 402])


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
