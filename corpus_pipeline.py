"""The corpus pipeline: from raw documents to packed token ids, one stage after another.

Each stage takes (spark, docs, tables_dir), where `docs` has the columns of the
documents table, and works on everything the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.leaks import without_leaks
from starmart.llm.mixing import mixed
from starmart.llm.packing import default_ranks, pack_documents
from starmart.llm.similar import one_of_each_group
from starmart.llm.stored import stored
from starmart.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject; it learns from the labels table."""
    return without_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document, those of small languages repeated until the languages' tokens meet their targets."""
    return mixed(docs)


def pack_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packed rows of token ids."""
    return pack_documents(docs, default_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing", mix_languages),
    ("token ids", pack_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs all stages on the documents table; every stage's result is written to the shared folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
