"""Global ranks from a value histogram, and best-rank selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_histogram(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col`` with their row count and descending rank.

    ``rank = 1 + rows with a strictly greater value``, the same as SQL
    ``RANK() OVER (ORDER BY col DESC)``. Only the histogram (one row per
    distinct value) is ordered, never the rows themselves, so the cost of
    the window is bounded by the number of distinct values, which is small
    for rounded scores (at most 101 for hundredths in [0, 1]).
    """
    hist = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("user_count"))
    above = Window.orderBy(F.col(col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    return hist.withColumn("rank", (F.coalesce(F.sum("user_count").over(above), F.lit(0)) + 1).cast("bigint"))


def global_rank(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Adds a descending rank column for each ``{value_col: rank_col}``.

    Ties share a rank and leave a gap. Each histogram is folded into one
    ``value -> rank`` map, read as a scalar subquery and looked up per row;
    user-level rows are never sorted or moved to one partition. The row's size is bounded by
    the number of distinct values, so this is meant for columns with few of
    them, such as scores rounded to hundredths in [0, 1] (at most 101).
    """
    lookups = {}
    for col, rank_col in cols.items():
        hist = rank_histogram(df, col)
        ranks = hist.agg(F.map_from_entries(F.collect_list(F.struct(F.col(col), F.col("rank")))))
        lookups[rank_col] = F.element_at(ranks.scalar(), F.col(col))
    return df.withColumns(lookups)


def best_rank_label(df: DataFrame, ranks: dict[str, str], tie_label: str, name: str = "top_perk") -> DataFrame:
    """Label of the column whose rank is strictly the smallest, else ``tie_label``.

    ``ranks`` maps rank columns to labels. The (rank, label) pairs are sorted
    in an array per row; the first label wins only if its rank is below the
    second one's.
    """
    pairs = F.array_sort(
        F.array(*[F.struct(F.col(c).alias("r"), F.lit(label).alias("label")) for c, label in ranks.items()])
    )
    first, second = pairs.getItem(0), pairs.getItem(1)
    return df.withColumn(
        name, F.when(first["r"] < second["r"], first["label"]).otherwise(F.lit(tie_label))
    )
