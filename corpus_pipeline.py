"""Prepares a corpus for training: good documents, one of each group of near duplicates, no personal data, mixed and packed.

Each stage takes the documents that the stage before kept, as a Parquet table, and
all but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statemint.llm.jaccard_join import first_of_groups
from statemint.llm.mixing import mixed_documents
from statemint.llm.packing import pack_sequences
from statemint.llm.pii import redact_personal_data
from statemint.llm.quality import keep_good_documents
from statemint.session import materialize


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that the quality rules reject."""
    return keep_good_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return first_of_groups(docs)


def private_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data by its kind."""
    return redact_personal_data(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources meet their target weights."""
    return mixed_documents(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences."""
    return pack_sequences(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("personal data", private_documents),
    ("source mix", mixed_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each result but the last is written before the next stage reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
