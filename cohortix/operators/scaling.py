"""Whole-table scaling without a whole-table window.

``MIN(x) OVER ()`` would move every row into one partition. Instead one
bounds row is aggregated (partial aggregates per partition, then a merge of
one row per partition) and read back as a scalar subquery: its size is one
row whatever the input size, and no join is planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounds_row(df: DataFrame, cols: list[str], stats: tuple[str, ...] = ("min", "max")) -> DataFrame:
    """One row holding ``<stat>__<col>`` for every column and statistic."""
    fns = {
        "min": F.min,
        "max": F.max,
        "avg": F.avg,
        "stddev_pop": F.stddev_pop,
    }
    return df.agg(*[fns[s](F.col(c).cast("double")).alias(f"{s}__{c}") for c in cols for s in stats])


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Adds the columns of a one-row DataFrame (an aggregate) to every row of ``df``.

    The row is packed into one struct and read as a single scalar subquery,
    computed once and folded into each row as a constant; no join is
    planned, so nothing is shuffled or sent as a broadcast table.
    """
    packed = one_row.select(F.struct(*one_row.columns).alias("__row")).scalar()
    return df.withColumn("__row", packed).select(
        *df.columns, *[F.col("__row")[c].alias(c) for c in one_row.columns]
    )


def with_bounds(df: DataFrame, bounds: DataFrame) -> DataFrame:
    """Attaches the single bounds row to every row."""
    return attach_row(df, bounds)


def moments_row(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row with the mean and population standard deviation of each column."""
    return bounds_row(df, cols, ("avg", "stddev_pop"))


def standardize(df: DataFrame, cols: list[str], prefix: str = "z_", moments: DataFrame | None = None) -> DataFrame:
    """Population z-scores ``(x - mean) / stddev_pop`` for each column.

    A constant column becomes 0 everywhere. Booleans count as 0 and 1. The
    z columns are added as ``<prefix><col>``. ``moments`` scales by the ``moments_row`` of other rows.
    """
    moments = moments_row(df, cols) if moments is None else moments
    z = {
        f"{prefix}{c}": F.when(F.col(f"stddev_pop__{c}") == 0, F.lit(0.0)).otherwise(
            (F.col(c).cast("double") - F.col(f"avg__{c}")) / F.col(f"stddev_pop__{c}")
        )
        for c in cols
    }
    return with_bounds(df, moments).withColumns(z).drop(*moments.columns)
