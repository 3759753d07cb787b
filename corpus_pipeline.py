"""From raw documents to packed training sequences, stage by stage.

Each stage takes all rows that the one before it kept and returns what it
keeps; between stages the documents are written to the shared folder and read
again, so a stage can be repeated alone and lost executors cost no earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.llm.exact_copies import without_exact_copies
from lodestar.llm.jobs import GOOD, quality_model
from lodestar.llm.mixing import mixed_documents
from lodestar.llm.near_duplicates import without_near_duplicates
from lodestar.llm.packing import packed_documents
from lodestar.llm.quality import quality_score
from lodestar.llm.storage import stored
from lodestar.sources.tables import load_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return docs.where(quality_score("text", quality_model(spark, tables_dir)) >= GOOD)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of identical texts, the one with the largest id."""
    return without_exact_copies(docs, keep="largest")


def dissimilar_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares at least 80% of its five-word shingles."""
    return without_near_duplicates(docs, shingle_words=5, percent=80)


def weighted_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The passages that a mix of the sources by weight takes."""
    return mixed_documents(docs, weights=(3, 1, 2), share=1.5, most=2)


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The tokens of all passages and their places in sequences of 1024."""
    return packed_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", dissimilar_documents),
    ("source mixing", weighted_documents),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``tables_dir``."""
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
