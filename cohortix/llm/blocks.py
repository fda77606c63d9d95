"""Documents in blocks that exchange packed messages.

Finding text that documents share needs a hash of very many places in the
corpus to meet its equals. One row for each would cost far more than the text
itself. Here documents are grouped into blocks of bounded size by a hash of
their ids and texts; a block packs its hashes into one message for each bucket of the
hash space, the bucket answers each block, and the block reads its texts
again together with the answers. All steps are one Spark query, so the
shuffled texts are written once and read by every step, and a lost executor's
part is computed again.

A hash that occurs in very many documents is sent once for each block, not
once for each document, so a popular passage does not fill one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cohortix.llm import words
from cohortix.llm.documents import text_bytes

BLOCK_BYTES = 12 << 20
NO_ID = np.iinfo(np.int64).max


@dataclass
class Block:
    """One block's documents by ascending id; those without an id come last and share one rank."""

    number: int
    ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    carried: pa.Array

    @property
    def doc_id(self) -> pa.Array:
        return pa.array(self.ids, mask=self.ids == NO_ID)


def document_blocks(docs: DataFrame, carry: Sequence[str] = (), block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """Documents packed by block, and the number of blocks.

    A row holds the documents of one task that belong to one block: their ids,
    sizes, compressed texts and the columns named by ``carry``.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / block_bytes))
    carried = F.struct(*[F.col(f"`{c}`") for c in carry]) if carry else F.lit(None).cast("boolean")
    placed = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).cast("int").alias("block"), F.col("doc_id").cast("long").alias("id"), text_bytes().alias("text"), carried.alias("carried"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = np.argsort(batch["block"].to_numpy(), kind="stable")
            batch = batch.take(pa.array(order))
            block = batch["block"].to_numpy()
            data, offsets = words.flat(batch["text"])
            starts = np.flatnonzero(np.diff(block, prepend=-1))
            bounds = np.append(starts, len(block))
            texts = [pa.compress(data[offsets[i] : offsets[j]].tobytes(), "zstd", asbytes=True) for i, j in zip(bounds[:-1], bounds[1:])]
            carried = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), batch["carried"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(block[starts]), packed(pc.fill_null(batch["id"], NO_ID).to_numpy(), bounds), packed(np.diff(offsets), bounds), pa.array(texts, pa.binary()), carried],
                ["block", "ids", "sizes", "texts", "carried"],
            )
        words.give_back_memory()

    schema = StructType().add("block", "integer").add("ids", "binary").add("sizes", "binary").add("texts", "binary").add("carried", ArrayType(placed.schema["carried"].dataType))
    return placed.mapInArrow(pack, schema), count


def open_block(rows: pa.Table) -> Block:
    """Unpacks the documents of one block."""
    ids, counts = unpacked(rows["ids"], np.int64)
    sizes, _ = unpacked(rows["sizes"], np.int64)
    whole = np.concatenate([[0], np.cumsum(sizes)])
    ends = whole[np.cumsum(counts)]
    data = b"".join(pa.decompress(t, int(n), "zstd", asbytes=True) for t, n in zip(rows["texts"].to_pylist(), np.diff(ends, prepend=0)))
    order = np.argsort(ids, kind="stable")
    offsets = np.concatenate([[0], np.cumsum(sizes[order])])
    carried = pc.list_flatten(rows["carried"].combine_chunks()).take(pa.array(order))
    return Block(rows["block"][0].as_py(), ids[order], take_spans(np.frombuffer(data, np.uint8), whole[order], sizes[order]), offsets, carried)


def take_spans(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The values of some spans, one after the other."""
    ends = np.cumsum(sizes)
    out = np.empty(int(ends[-1]) if len(ends) else 0, values.dtype)
    step = 1 << 20
    i = 0
    while i < len(sizes):
        base = ends[i] - sizes[i]
        j = max(i + 1, int(np.searchsorted(ends, base + step, "right")))
        index = np.repeat(starts[i:j] - (ends[i:j] - sizes[i:j]), sizes[i:j])
        index += np.arange(base, ends[j - 1])
        out[base : ends[j - 1]] = values[index]
        i = j
    return out


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Cuts an array at ``bounds`` into binary values, one for each part."""
    values = np.ascontiguousarray(values)
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * values.itemsize).astype(np.int64)), pa.py_buffer(values)]).cast(pa.binary())


def unpacked(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """The values of packed binaries as one array, and how many each row holds."""
    if not len(column):
        return np.zeros(0, dtype), np.zeros(0, np.int64)
    whole = column.combine_chunks().cast(pa.large_binary())
    _, offsets, data = whole.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(whole) + 1, whole.offset * 8)
    size = np.dtype(dtype).itemsize
    return np.frombuffer((data or pa.py_buffer(b""))[int(offsets[0]) : int(offsets[-1])], dtype), np.diff(offsets) // size


def by_bucket(sender: int, bucket: np.ndarray, columns: dict[str, np.ndarray], names: tuple[str, str] = ("bucket", "sender")) -> pa.Table:
    """One message for each bucket, with the packed entries that belong to it."""
    order = np.argsort(bucket.astype(np.uint16) if len(bucket) and bucket.max() < 1 << 16 else bucket, kind="stable")
    ordered = bucket[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, np.int64)
    bounds = np.append(starts, len(ordered))
    return pa.table(
        {names[0]: pa.array(ordered[starts].astype(np.int32)), names[1]: pa.array(np.full(len(starts), sender, np.int32))}
        | {name: packed(values[order], bounds) for name, values in columns.items()}
    )


def first_of_equals(keys: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """For each entry the smallest rank among entries with the same key; ranks ascend."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(keys) else np.zeros(0, np.int64)
    out = np.empty(len(keys), ranks.dtype)
    out[order] = np.repeat(ranks[order][starts], np.diff(np.append(starts, len(keys))))
    return out


def send(blocks: DataFrame, step: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Runs ``step`` on every block of documents."""

    def run(docs: pa.Table) -> pa.Table:
        out = step(docs)
        words.give_back_memory()
        return out

    return blocks.groupBy("block").applyInArrow(run, schema)


def send_with(blocks: DataFrame, answers: DataFrame, step: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Runs ``step`` on every block together with the answers it got."""

    def run(docs: pa.Table, replies: pa.Table) -> pa.Table:
        out = step(docs, replies)
        words.give_back_memory()
        return out

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema)
