"""Shards are gapless, equal and stable."""

import zlib

from enrichlab.llm.sharding import assign_shards, fill_shards


def test_every_document_has_one_place(spark):
    rows = [(i, None if i % 7 == 0 else "é" * (i % 5), "x") for i in range(503)] + [(None, "a", "x")] * 40 + [(3, "a", "x")] * 9
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string").repartition(4)
    got = assign_shards(docs).collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in got) == sorted((r[0] or -1, r[1] or "") for r in rows)
    assert all(r.size == len((r.text or "").encode()) + 1 and r.text_crc32 == zlib.crc32((r.text or "").encode()) for r in got)
    slots = [sorted(r.slot for r in got if r.shard == s) for s in range(16)]
    assert all(own == list(range(len(own))) for own in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


def test_one_more_shard_moves_few_documents(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'a' AS text")
    old = assign_shards(docs, 16).select("doc_id", "shard")
    new = assign_shards(docs, 17).select("doc_id", "shard").withColumnRenamed("shard", "new")
    assert old.join(new, "doc_id").where("shard != new").count() < 0.2 * 20_000


def test_overflow_continues_clockwise():
    assert fill_shards([0, 1, 2], [5, 0, 1], 3) == [(0, 0, 2, 0, 0), (2, 0, 1, 2, 0), (0, 2, 4, 1, 0), (0, 4, 5, 2, 1)]


def test_empty_table(spark):
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string")).collect() == []
