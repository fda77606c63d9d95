"""Reproducible shuffling into shards whose places can be computed.

Documents get global row numbers in the order of their ids. A Feistel
network permutes these numbers: two half-numbers take turns in being shifted
by a hash of the other half, which any key can undo and which needs no table.
The halves multiply to slightly more than the number of rows; a number that
lands beyond the last row is permuted again until it lands inside (cycle
walking). The permuted number gives shard (remainder) and slot (quotient), so
shards differ by one row at most, slots have no gaps, and the place of any
row follows from its number, the number of rows and the seed.

Defined cases: a NULL text has one byte of size like an empty one; rows
with the same or no id get numbers of their own, in any order; an empty table gives
an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortix.llm.documents import read_table
from cohortix.sources.workspace import materialize

ROUNDS = 6
SEED = 20_240_601
MOST_WALKS = 64


def number_rows(df: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """Adds ``row_number``, from 0 in the given order, and counts the rows.

    Rows are sorted into ranges; each keeps its place within its range, and
    one small table with the size of each range, which is broadcast, gives the rest.
    """
    placed = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns({"__range": F.spark_partition_id(), "__place": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)}),
        "numbered",
    )
    sizes = placed.groupBy("__range").agg(F.count(F.lit(1)).alias("size")).collect()  # one row for each range
    before, total = [], 0
    for r in sorted(sizes, key=lambda r: r["__range"]):
        before.append((r["__range"], total))
        total += r["size"]
    starts = df.sparkSession.createDataFrame(before, "__range int, __before long")
    return placed.join(F.broadcast(starts), "__range").withColumn("row_number", F.col("__before") + F.col("__place")).drop("__range", "__place", "__before"), total


def permute(number: Column, total: int, seed: int = SEED) -> Column:
    """The place of row ``number`` (0 to ``total`` - 1) in a shuffle of all rows."""
    low = max(1, math.isqrt(max(0, total - 1)) + 1)
    high = max(1, -(-total // low))

    def once(x: Column) -> Column:
        left, right = F.pmod(x, F.lit(low)), F.floor(x / F.lit(low)).cast("long")
        for i in range(ROUNDS):
            shift = F.xxhash64(right, F.lit(seed + i))
            size = F.lit(high if i % 2 else low)
            left, right = right, F.pmod(left + F.pmod(shift, size), size)
        return right * F.lit(low) + left

    walks = min(low * high - total, MOST_WALKS)
    placed = once(number.cast("long"))
    if walks > 0:
        placed = F.reduce(F.sequence(F.lit(1), F.lit(walks)), placed, lambda x, _: F.when(x < total, x).otherwise(once(x)))
    return F.when(placed < total, placed).otherwise(F.raise_error(F.lit("a row number walked too far")).cast("long"))


def shard_documents(docs: DataFrame, shards: int, seed: int = SEED) -> DataFrame:
    """``docs`` (with ``doc_id``) with ``row_number``, ``shard`` and ``slot``, which replace columns of these names."""
    numbered, total = number_rows(docs, "doc_id")
    place = permute(F.col("row_number"), total, seed)
    return (
        numbered.withColumn("__permuted", place)
        .withColumns({"shard": F.pmod("__permuted", F.lit(shards)).cast("int"), "slot": F.floor(F.col("__permuted") / shards).cast("long")})
        .drop("__permuted")
    )


def shards_job(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Where each document goes when the corpus is shuffled into equal shards for training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return shard_documents(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
