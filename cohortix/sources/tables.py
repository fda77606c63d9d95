"""Reading the raw tables and handing tables between jobs.

Every table lives at ``<data_dir>/<name>.parquet`` (a single file or a
folder of part files). Reads always use the declared schema from
:mod:`cohortix.sources.schemas`, so a column that drifts in type fails
loudly instead of silently changing results.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortix.sources.schemas import TABLES


# How text is kept exactly in delimited files.
CSV_TEXT = {"nullValue": "\\N", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table with its declared schema."""
    if name not in TABLES:
        raise KeyError(f"unknown table {name!r}; known: {sorted(TABLES)}")
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def load_many(spark: SparkSession, data_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read several named tables; returns ``{name: DataFrame}``."""
    return {name: load(spark, data_dir, name) for name in names}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as comma-separated text with one header line.

    Doubles are written with Spark's shortest round-tripping representation,
    so reading back with the same schema restores the same values. Text keeps
    its spaces, quotes and line breaks; NULL is written as ``\\N`` and empty text as ``""``.
    """
    (
        df.write.mode("overwrite")
        .options(header="true", **CSV_TEXT)
        .option("emptyValue", '""')
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read delimited text with a header; declared schema when given, else inferred."""
    reader = spark.read.options(header="true", multiLine="true", mode="FAILFAST", **CSV_TEXT)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)
