"""From raw documents to packed training sequences.

Each stage takes the documents that the one before left and returns documents
again; the last returns the packed token pieces. Between stages the documents are
written as Parquet, so a stage can be run again by itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortix.llm.documents import read_table
from cohortix.llm.packing import pack_documents
from cohortix.llm.quality_classifier import keep_likely_good
from cohortix.llm.quality_rules import keep_good_documents
from cohortix.llm.repeated_passages import drop_repeated_passages
from cohortix.llm.simhash import keep_first_of_each_group
from cohortix.sources.workspace import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that break the quality rules."""
    return keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier finds likely bad."""
    return keep_likely_good(docs, read_table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return keep_first_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has."""
    return drop_repeated_passages(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs what is left into training sequences."""
    return pack_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
