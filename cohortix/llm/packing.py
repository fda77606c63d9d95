"""Packing documents into training sequences of fixed capacity.

Texts become token ids; only documents longer than a sequence are cut, into
full pieces and a rest. Pieces are spread over groups of bounded size by a hash, and
each group is packed by itself with best-two-fit: a sequence is filled
greedily with the largest pieces that fit. Then its smallest piece may make
room for two unpacked ones that fill the larger gap better. A group
leaves at most a few sequences partly empty, out of thousands.

Defined cases: a NULL text is empty and has only the end token; repeated rows
are packed each; rows without an id are packed like others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortix.llm import words
from cohortix.llm.blocks import packed
from cohortix.llm.documents import read_table, text_bytes
from cohortix.llm.encoders import json_encoder, little_endian, vocabulary
from cohortix.sources.workspace import materialize

CAPACITY = 4096
GROUP_TOKENS = 12_000_000


def token_pieces(docs: DataFrame, tokenizer: bytes, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids`` (packed 32-bit integers) of every piece."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = json_encoder(tokenizer)
        for batch in batches:
            for i, j, data, offsets in words.slices(*words.flat(batch["text"])):
                ids, bounds = encoder(data, offsets)
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                count = -(-np.diff(bounds) // capacity)
                piece = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                start = piece * capacity
                cuts = np.append(np.repeat(bounds[:-1], count) + start, bounds[-1])
                doc_id = batch["doc_id"][i:j].take(pa.array(np.repeat(np.arange(j - i), count)))
                columns = [doc_id, pa.array(piece.astype(np.int32)), pa.array(start), pa.array(np.diff(cuts)), packed(little_endian(ids), cuts)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "token_ids"])

    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).mapInArrow(encode, "doc_id long, piece int, start long, length long, token_ids binary")


def best_two_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number of each piece, and its place there."""
    order = np.argsort(lengths, kind="stable")
    left = np.bincount(lengths, minlength=capacity + 1)
    next_of = np.concatenate([[0], np.cumsum(left)])[:-1]  # the next unpacked piece of each length, in order
    largest = np.maximum.accumulate(np.where(left > 0, np.arange(capacity + 1), 0))  # the largest unpacked length up to each
    sequence, place = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    number, packed_count = 0, 0

    def take(length: int) -> None:
        left[length] -= 1
        if not left[length]:
            below = largest[length - 1]
            stop = length + int(np.argmax(largest[length:] != length)) if largest[-1] != length else capacity + 1
            largest[length:stop] = below

    while packed_count < len(lengths):
        chosen, gap = [], capacity
        while gap and (fit := int(largest[gap])):
            chosen.append(fit)
            take(fit)
            gap -= fit
        if gap and len(chosen) > 1 and largest[-1]:
            smallest = chosen[-1]
            room = gap + smallest
            one = np.flatnonzero(left[1:room]) + 1
            two = largest[room - one]
            both = np.where((two > 0) & ((one != two) | (left[one] > 1)), one + two, 0)
            if len(both) and both.max() > smallest:
                best = int(np.argmax(both))
                pair = (int(one[best]), int(two[best]))
                chosen.pop()
                left[smallest] += 1
                if left[smallest] == 1:
                    above = largest[smallest:]
                    above[above < smallest] = smallest
                for length in pair:
                    chosen.append(length)
                    take(length)
        at = 0
        for length in chosen:
            row = order[next_of[length]]
            next_of[length] += 1
            sequence[row], place[row] = number, at
            at += length
        packed_count += len(chosen)
        number += 1
    return sequence, place


def pack_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (with ``length``, at least 1) with ``sequence_id`` and ``offset``; other columns are kept."""
    pieces = materialize(pieces, "pieces")
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    groups = max(1, math.ceil(tokens / GROUP_TOKENS))
    schema = StructType(pieces.schema.fields).add("sequence_id", "long").add("offset", "long")

    def pack(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        sequence, place = best_two_fit(rows["length"].to_numpy(), capacity)
        rows = rows.drop_columns("group")
        return rows.append_column("sequence_id", pa.array(sequence + (key[0].as_py() << 32))).append_column("offset", pa.array(place))

    spread = F.pmod(F.xxhash64("doc_id", "piece", F.lit(5)), F.lit(groups)).alias("group")
    return pieces.select("*", spread).groupBy("group").applyInArrow(pack, schema)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of the documents with its token ids and its place in a training sequence."""
    return pack_sequences(token_pieces(docs, vocabulary("word_bpe_49k.json", tokenizer_dir), 1))


def packed_sequences_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies when the corpus is packed into training sequences."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json", tokenizer_dir), 1)
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"))
    return pack_sequences(checked)
