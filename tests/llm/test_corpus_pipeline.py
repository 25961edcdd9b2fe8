"""Every stage keeps the documents' columns and works on what is left."""

import corpus_pipeline
from enrichlab.llm.tables import read


def test_stages_follow_each_other(spark, sf001):
    docs = read(spark, sf001, "documents")
    seen = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, sf001).checkpoint()
        assert docs.schema.names == before.schema.names, name
        assert docs.join(before, "doc_id", "left_anti").count() == 0
        seen.append(docs.select("doc_id").distinct().count())
    assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert read(spark, sf001, "documents").count() > seen[0] > seen[1] > seen[2] == seen[3]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf001).count() == docs.count()


def test_run_returns_shards(spark, sf001):
    result = corpus_pipeline.run(spark, sf001)
    assert {"doc_id", "text", "shard", "slot"} <= set(result.columns)
    assert result.select("shard").distinct().count() == 16


def test_copies_that_are_80_percent_alike_are_dropped(spark):
    words = [f"w{i}" for i in range(104)]
    # 90 of 110 and 80 of 120 different shingles are common with the first text.
    texts = [words, words[10:] + [f"x{i}" for i in range(10)], words[20:] + [f"y{i}" for i in range(20)]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()) == [0, 2]
