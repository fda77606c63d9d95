"""Token files: the ids of a corpus in document order, packed to few bits.

A file row holds the ids of consecutive documents in blocks of ``BLOCK`` ids.
Each block stores its minimum and the differences to it (frame of reference)
with the number of bits that fits ``PERCENTILE`` percent of them. The others are exceptions:
their low bits stay in place, and their high bits go to a list with
their positions. An index tells where each block's bits and exceptions begin, so any block can be
read alone. Files are Parquet, so every store that Spark writes to can hold them.

Defined cases: a NULL text is empty and has only the end token; rows with
the same or no id stand next to each other, those without an id first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortix.llm import words
from cohortix.llm.blocks import packed
from cohortix.llm.documents import read_table, text_bytes
from cohortix.llm.encoders import json_encoder, little_endian, vocabulary
from cohortix.sources.workspace import work_dir

BLOCK = 256
PERCENTILE = 95
COLUMNS = {
    "part": "int", "row": "int", "n_ids": "long", "doc_ids": "binary", "no_id": "int", "lengths": "binary", "minimum": "binary", "width": "binary",
    "block_start": "binary", "bits": "binary", "exception_start": "binary", "exception_at": "binary", "exception_high": "binary",
}


def pack_blocks(ids: np.ndarray) -> dict[str, np.ndarray]:
    """Packs ids into patched frame-of-reference blocks; the last one is filled up with its last id."""
    count = -(-len(ids) // BLOCK)
    values = np.concatenate([ids, np.full(count * BLOCK - len(ids), ids[-1] if len(ids) else 0)]).astype(np.uint32).reshape(count, BLOCK)
    low = values.min(axis=1) if count else np.zeros(0, np.uint32)
    values = values - low[:, None]
    common = np.partition(values, BLOCK * PERCENTILE // 100 - 1, axis=1)[:, BLOCK * PERCENTILE // 100 - 1] if count else low
    width = np.frexp(common.astype(float))[1].astype(np.uint8)
    bits = np.zeros((count, 32, BLOCK // 8), np.uint8)
    for i in range(int(width.max()) if count else 0):
        bits[:, i] = np.packbits((values >> np.uint32(i)).astype(np.uint8) & 1, axis=1)
    high = values >> width[:, None].astype(np.uint64)
    block, at = np.nonzero(high)
    return {
        "minimum": low,
        "width": width,
        "block_start": (np.cumsum(width, dtype=np.int64) - width).astype(np.uint32) * np.uint32(BLOCK // 8),
        "bits": bits[np.arange(32) < width[:, None]].reshape(-1),
        "exception_start": np.searchsorted(block, np.arange(count)).astype(np.uint32),
        "exception_at": at.astype(np.uint8),
        "exception_high": high[block, at].astype(np.uint32),
    }


def unpack_blocks(packed_ids: dict[str, np.ndarray], first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of the blocks from ``first`` to ``last`` (exclusive)."""
    width = packed_ids["width"][first:last]
    count = len(width)
    bits = np.zeros((count, 32, BLOCK // 8), np.uint8)
    if count:
        begin = int(packed_ids["block_start"][first])
        bits[np.arange(32) < width[:, None]] = packed_ids["bits"][begin : begin + int(width.sum()) * BLOCK // 8].reshape(-1, BLOCK // 8)
    values = np.zeros((count, BLOCK), np.uint32)
    for i in range(int(width.max()) if count else 0):
        values |= np.unpackbits(bits[:, i], axis=1).astype(np.uint32) << np.uint32(i)
    start = np.append(packed_ids["exception_start"], len(packed_ids["exception_at"])).astype(np.int64)[first : first + count + 1]
    if count:
        block = np.repeat(np.arange(count), np.diff(start))
        values[block, packed_ids["exception_at"][start[0] : start[-1]]] |= packed_ids["exception_high"][start[0] : start[-1]] << width[block].astype(np.uint32)
    return (values + packed_ids["minimum"][first:last, None]).reshape(-1)


def write_token_files(docs: DataFrame, path: str, tokenizer: bytes, end_id: int) -> None:
    """Encodes documents in the order of their ids, ends each with ``end_id`` and writes token files to ``path``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, row = json_encoder(tokenizer), 0
        for batch in batches:
            for i, j, data, offsets in words.slices(*words.flat(batch["text"])):
                ids, bounds = encoder(data, offsets)
                ids = np.insert(ids, bounds[1:], end_id)
                doc_ids = batch["doc_id"][i:j]
                blocks = pack_blocks(ids)
                one = {k: pa.array([v.tobytes()], pa.binary()) for k, v in blocks.items()}
                one |= {"row": pa.array([row], pa.int32()), "n_ids": pa.array([len(ids)], pa.int64()), "part": batch["part"][i : i + 1], "no_id": pa.array([doc_ids.null_count], pa.int32())}
                one |= {"doc_ids": pa.array([doc_ids.fill_null(0).to_numpy().tobytes()], pa.binary()), "lengths": pa.array([(np.diff(bounds) + 1).astype(np.uint32).tobytes()], pa.binary())}
                yield pa.RecordBatch.from_arrays([one[c] for c in COLUMNS], list(COLUMNS))
                row += 1

    ordered = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows = ordered.withColumn("part", F.spark_partition_id()).mapInArrow(encode, ", ".join(f"{k} {v}" for k, v in COLUMNS.items()))
    rows.write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``token_ids`` (packed 32-bit integers) of every document."""
    rows = spark.read.parquet(path)
    # One entry for each task that wrote; a task's own rows follow from a window over its rows.
    sizes = rows.groupBy("part").agg(F.sum("n_ids").alias("size")).collect()
    before, total = [], 0
    for r in sorted(sizes, key=lambda r: r["part"]):
        before.append((r["part"], total))
        total += r["size"]
    within = F.coalesce(F.sum("n_ids").over(Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    index = rows.select("part", "row", within.alias("within")).join(spark.createDataFrame(before, "part int, before long"), "part")
    rows = rows.join(index.select("part", "row", (F.col("before") + F.col("within")).alias("first")), ["part", "row"])
    kinds = {"minimum": np.uint32, "width": np.uint8, "block_start": np.uint32, "bits": np.uint8, "exception_start": np.uint32, "exception_at": np.uint8, "exception_high": np.uint32}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name, kind: np.frombuffer(batch[name][row].as_buffer(), kind)
                lengths = get("lengths", np.uint32).astype(np.int64)
                bounds = np.concatenate([[0], np.cumsum(lengths)])
                ids = unpack_blocks({k: get(k, kind) for k, kind in kinds.items()})[: bounds[-1]]
                n = len(lengths)
                no_id = np.arange(n) < batch["no_id"][row].as_py()
                start = pa.array(bounds[:-1] + batch["first"][row].as_py())
                yield pa.RecordBatch.from_arrays([pa.array(get("doc_ids", np.int64), mask=no_id), start, packed(little_endian(ids), bounds)], ["doc_id", "start", "token_ids"])

    return rows.mapInArrow(decode, "doc_id long, start long, token_ids binary")


def token_files_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the corpus as token files, reads them back and returns each document's place and checksum."""
    path = work_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, vocabulary("byte_bpe_50k.json", tokenizer_dir), 2)
    return read_token_files(spark, path).select(
        "doc_id", "start", F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32")
    )
