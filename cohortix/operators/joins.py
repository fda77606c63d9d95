"""Left-join chains, dimension enrichment and filters before a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

SLOTS = 1 << 26  # 64 to a word, so that at most a million words are broadcast


def left_chain(root: DataFrame, steps: list[tuple[DataFrame, str]]) -> DataFrame:
    """Left-joins each ``(df, on)`` in turn, keeping rows that match nothing."""
    out = root
    for df, on in steps:
        out = out.join(df, on, "left")
    return out


def left_join_nullable_key(df: DataFrame, dims: list[DataFrame], key: str, row_key: str | None = None) -> DataFrame:
    """Left-joins dimension tables on a key that is often NULL.

    A NULL key matches nothing, but in a shuffle join every NULL-key row
    hashes to the same partition, which becomes one huge task when most
    rows lack the key (browsing sessions have no trip). For text keys, a
    NULL is replaced by a salt derived from ``row_key`` (all columns if none is given), prefixed
    with a control character no real key carries: it spreads those rows
    evenly and still matches nothing. The plan stays a single pass over
    ``df``. Other key types join as they are and rely on adaptive skew-join
    splitting. Dimension tables must be unique on ``key``.
    """
    if not isinstance(df.schema[key].dataType, StringType):
        return left_chain(df, [(dim, key) for dim in dims])
    salt = F.concat(F.lit("\u0000"), F.xxhash64(*([row_key] if row_key else df.columns)).cast("string"))
    out = df.withColumn("__join_key", F.coalesce(F.col(key), salt))
    for dim in dims:
        out = out.join(dim.withColumnRenamed(key, "__join_key"), "__join_key", "left")
    return out.drop("__join_key")


def may_match(df: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` occurs in ``others``, and a few more.

    The keys of ``others`` are marked in a bitmap that every task gets, so a
    large table is cut down to the rows of a small batch without being
    shuffled. Keys that share a slot with one of them stay too, so an exact
    join has to follow. The bitmap has a fixed greatest size; more keys only let more other rows through.
    """

    def slot() -> Column:
        return F.xxhash64(key).bitwiseAND(F.lit(SLOTS - 1))

    def bit() -> Column:
        return slot().bitwiseAND(F.lit(63)).cast("int")

    mark = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit())
    words = others.groupBy(F.shiftright(slot(), 6).alias("__word")).agg(F.bit_or(mark).alias("__bits"))
    near = df.withColumn("__word", F.shiftright(slot(), 6)).join(F.broadcast(words), "__word")
    return near.where(F.getbit("__bits", bit()) == 1).select(*df.columns)
