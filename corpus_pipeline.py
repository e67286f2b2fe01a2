"""The training-corpus pipeline: from raw documents to shards of a mixed corpus.

Each stage reads all that the one before it kept. Toxic documents go, one
document of each group of near-duplicates stays, documents that contain
benchmark items go, sources are mixed to their target weights, and the result
is cut into shards of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm.decontaminate import without_benchmark
from orderlens.llm.mixing import mix_documents
from orderlens.llm.near_duplicates import without_near_duplicates
from orderlens.llm.sharding import assign_shards
from orderlens.llm.tables import corpus_table, stored
from orderlens.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_toxic(docs, corpus_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_benchmark(docs, corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mix_documents(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return assign_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each stage's result stored before the next."""
    docs = corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
