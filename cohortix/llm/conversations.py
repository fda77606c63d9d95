"""Turns of conversations in order, and checksums of ordered groups, for conversations of any length.

A conversation may hold a large part of all turns, so no step here needs a
whole one in memory. Turns without a ``conv_id`` belong to no conversation
and are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SPAN_BITS = 8


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text`` and ``place``, the turn's number in its conversation from 0.

    Turns are ordered by ``turn``, NULL first; turns that share it, by role and
    text. They are numbered within spans of the turn number, and each span
    starts at the count of the turns before it, so a long conversation is
    numbered by many tasks.
    """
    span = F.coalesce(F.shiftright("turn", _SPAN_BITS).cast("long"), F.lit(-(1 << 62)))
    turns = turns.where("conv_id is not null").select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text", span.alias("span"))
    earlier = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = turns.groupBy("conv_id", "span").count().select("conv_id", "span", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("conv_id", "span").orderBy("turn", "role", "text")) - 1
    return turns.withColumn("within", within).join(spans, ["conv_id", "span"]).select("conv_id", "turn", "role", "text", (F.col("start") + F.col("within")).alias("place"))


def ordered_digests(rows: DataFrame, keys: list[str], order: str, text: str, separator: str) -> DataFrame:
    """``sha256`` of each group's texts in order, joined by ``separator``; ``keys`` are integer columns without NULL.

    A checksum needs its texts one after the other, so each group is read by one
    task, but as a stream: memory does not grow with the group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            key = np.stack([batch[k].to_numpy(zero_copy_only=False) for k in keys], axis=1)
            texts = batch["__text"].to_pylist()
            starts = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]).any(axis=1)])) if len(key) else []
            done = []
            for a, b in zip(starts, [*starts[1:], len(key)]):
                joined = separator.encode().join(texts[a:b])
                if tuple(key[a]) == current:
                    digest.update(separator.encode() + joined)
                    continue
                if current is not None:
                    done.append((*current, digest.hexdigest()))
                current, digest = tuple(key[a]), hashlib.sha256(joined)
            yield table(done)
        if current is not None:
            yield table([(*current, digest.hexdigest())])

    def table(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [()] * (len(keys) + 1)
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:-1]), pa.array(columns[-1], pa.string())], [*keys, "sha256"])

    chosen = rows.select(*[F.col(k).cast("long").alias(k) for k in keys], F.col(order).alias("__order"), F.col(text).cast("binary").alias("__text"))
    return chosen.repartition(*keys).sortWithinPartitions(*keys, "__order").mapInArrow(run, ", ".join(f"{k} long" for k in keys) + ", sha256 string")
