"""From raw documents to a sharded training corpus.

Each stage takes (spark, docs, data_dir) and works on all that the stage before it
kept.  `run` writes every stage's result and reads it again, so that a later stage
never repeats an earlier one, whatever happens to its executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlab.llm.decontamination import drop_contaminated
from enrichlab.llm.mixing import mix_sources
from enrichlab.llm.near_copies import jaccard_components
from enrichlab.llm.quality_model import fit_quality_model
from enrichlab.llm.sharding import assign_shards
from enrichlab.llm.tables import read
from enrichlab.session import fresh_work_dir

LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fit_quality_model(docs, read(spark, data_dir, "labels"))
    return model.score(docs, "_quality").where(F.col("_quality") >= LEAST_QUALITY).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group whose five-word shingles are 80% alike."""
    groups = jaccard_components(docs, words=5, percent=80)
    return docs.join(groups.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources, none more than twice, so that sources get their weights."""
    return mix_sources(docs).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document its shard and slot among 16 equal shards."""
    return assign_shards(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing sources to target weights", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of `data_dir`."""
    folder = fresh_work_dir(spark, "corpus")
    docs = read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
