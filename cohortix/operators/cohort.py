"""Time filters and activity cohorts over event-like tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cohortix.functions.dates import ntz_literal
from cohortix.sources.workspace import materialize


def since(df: DataFrame, ts: str, start: str | dt.date | dt.datetime) -> DataFrame:
    """Rows whose ``ts`` is at or after ``start`` (midnight when given a day).

    NULL ``ts`` rows are dropped. The bound is a constant, so the filter is
    pushed into the Parquet scan.
    """
    return df.where(F.col(ts) >= ntz_literal(start))


def distinct_by(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key, for tables whose equal-key rows are whole-row copies.

    Planned as a hash aggregate with a map-side partial step, so a key
    copied many times is collapsed before the shuffle. Rows with text
    columns are made distinct on all columns (a hash aggregate on grouping
    keys), which equals keeping one row per key when equal keys are copies
    and avoids the sort-based aggregate that keeping the first of each text
    column needs.
    """
    keys = [key] if isinstance(key, str) else key
    if any(isinstance(f.dataType, StringType) for f in df.schema.fields if f.name not in keys):
        return df.distinct()
    return df.dropDuplicates(keys)


def count_by(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """Rows per key combination (NULL keys form their own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def activity_cohort(
    df: DataFrame,
    key: str,
    ts: str,
    start: str | dt.date | dt.datetime,
    more_than: int = 7,
    count_name: str = "num_sessions",
    row_key: str | None = "session_id",
    details: DataFrame | None = None,
) -> DataFrame:
    """In-window rows of keys with more than ``more_than`` in-window rows.

    Adds ``count_name``, the key's number of in-window rows. Rows are first
    made distinct on ``row_key``; NULL keys never qualify. ``details``, a
    table unique on ``key``, adds its columns (NULL where a key is missing).

    The per-key counts are written with their details to the work folder, and
    the rows join them once. Neither side of that join is an aggregate, so
    adaptive execution can split the rows of a very active key.
    """
    window = since(df, ts, start).where(F.col(key).isNotNull())
    if row_key is not None:
        window = distinct_by(window, row_key)
    counts = count_by(window, [key], count_name).where(F.col(count_name) > more_than)
    if details is not None:
        counts = counts.join(details, key, "left")
    return window.join(materialize(counts, "cohort-keys"), key, "inner")


def is_true(c: str | Column) -> Column:
    """True only when the value is true; NULL counts as false."""
    return (F.col(c) if isinstance(c, str) else c).eqNullSafe(F.lit(True))
