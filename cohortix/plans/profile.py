"""Table profiles: row count and, per column, declared type and non-NULL count.

Each table is profiled in one aggregation (one pass, partial counts per
task), and the wide row is turned into one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortix.sources.schemas import TABLES
from cohortix.sources.tables import load


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: position (from 1), simple type name, row count and non-NULL count."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(f.name)).alias(f"__nn{i}") for i, f in enumerate(fields)])
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("column_position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"__nn{i}").alias("non_null_count"),
        )
        for i, f in enumerate(fields)
    ]
    return wide.select(F.lit(table_name).alias("table_name"), F.col("__rows").alias("row_count"), F.inline(F.array(*entries))).select(
        "table_name", "column_name", "column_position", "data_type", "row_count", "non_null_count"
    )


def table_profile(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """Profiles of the named tables (all eleven by default), read with declared schemas."""
    parts = [profile(load(spark, data_dir, n), n) for n in (names or list(TABLES))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of the eleven tables in ``data_dir``."""
    return table_profile(spark, data_dir)
