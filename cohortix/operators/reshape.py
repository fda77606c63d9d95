"""Wide-to-long reshaping in one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_from_columns(df: DataFrame, keep: list[str], rows: list[dict[str, Column]]) -> DataFrame:
    """Turns each input row into ``len(rows)`` output rows.

    ``rows`` holds, per output row, the new columns as expressions over the
    input. The rows are built as an array of structs and inlined, so the
    input is read once (unlike a union of one select per output row).
    """
    structs = [F.struct(*[expr.alias(name) for name, expr in r.items()]) for r in rows]
    return df.select(*keep, F.inline(F.array(*structs)))


def unpivot_columns(df: DataFrame, ids: list[str], cols: list[str], name: str, value: str) -> DataFrame:
    """Long form ``(ids..., name, value)`` of the chosen columns, cast to double."""
    return df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(ids, cols, name, value)
