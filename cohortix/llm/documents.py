"""Reading the text tables and giving Spark's text columns to tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortix.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One text or vector table with the columns it has."""
    return spark.read.parquet(table_path(data_dir, name))


def text_bytes(text: str | Column = "text") -> Column:
    """The UTF-8 bytes of a text column, so that tasks need not decode them."""
    return (F.col(text) if isinstance(text, str) else text).cast("binary")
