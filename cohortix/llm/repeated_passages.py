"""Removing passages that an earlier document already has.

A passage counts if it is ``WINDOW`` (13) words or longer. Comparing every
13-word window of the corpus would shuffle several times the text, so a
difference cover thins them out. Positions 0, 1 and 3 of every seven words
are anchors, and the seven words from an anchor on are hashed. These residues
differ by every amount modulo seven, so wherever two equal windows start,
there are anchors at the same offset, below seven, in both, and the seven words from there
lie inside the window. Two documents with a common window therefore share an
anchor. Only windows around shared anchors are extended to their full
length, hashed and compared.

Documents and anchors meet through blocks (see ``blocks``): first anchors find out
whether another document has them, then the extended windows find out
whether an earlier document has them. Windows are judged on the input, not on
what other removals leave.

Defined cases: a NULL text has no words; a document without an id comes
after all others and loses nothing to documents like it; rows with the same id count as
one document. Equality of windows is equality of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortix.llm import words
from cohortix.llm.blocks import by_bucket, document_blocks, first_of_equals, open_block, packed, send, send_with, unpacked
from cohortix.llm.documents import read_table

WINDOW = 13
PERIOD = 7
COVER = np.isin(np.arange(PERIOD), [0, 1, 3])
ANCHOR = WINDOW - PERIOD + 1
BLOCK_BYTES = 6 << 20
CUT_BYTES = 1 << 20


def _anchors(first: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the anchors and the hashes of their words; positions count from each text's start."""
    place = np.arange(len(hashes)) - np.repeat(first[:-1], np.diff(first))
    at = np.flatnonzero(words.whole_ngrams(first, ANCHOR) & COVER[place % PERIOD][: max(0, len(hashes) - ANCHOR + 1)])
    return at, words.ngram_hashes(hashes, ANCHOR)[at]


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def _ask_anchors(buckets: int):
    """Sends each anchor of a block once to its bucket, as 32 bits; a rare false match only costs an extension."""

    def step(rows: pa.Table) -> pa.Table:
        docs = open_block(rows)
        _, _, first, hashes = words.hashed_words(docs.data, docs.offsets)
        keys = np.unique(_anchors(first, hashes)[1])
        return by_bucket(docs.number, _bucket(keys, buckets), {"keys": keys.astype(np.uint32)})

    return step


def _shared_anchors(messages: pa.Table) -> pa.Table:
    """Tells each block which of its anchors other blocks have too."""
    keys, sizes = unpacked(messages["keys"], np.uint32)
    shared = words.repeated(keys)
    senders = np.repeat(messages["sender"].to_numpy(), sizes)
    return by_bucket(messages["bucket"][0].as_py(), senders[shared], {"keys": keys[shared]}, ("block", "bucket"))


def _ask_windows(buckets: int):
    """Extends shared anchors to full windows and sends these, with the first document that has each."""

    def step(rows: pa.Table, answers: pa.Table) -> pa.Table:
        docs = open_block(rows)
        _, _, first, hashes = words.hashed_words(docs.data, docs.offsets)
        at, anchors = _anchors(first, hashes)
        known, sizes = unpacked(answers["keys"], np.uint32)
        known = known.astype(np.uint64) | (np.repeat(answers["bucket"].to_numpy().astype(np.uint64), sizes) << np.uint64(32))
        own = (anchors & np.uint64(0xFFFFFFFF)) | (_bucket(anchors, buckets).astype(np.uint64) << np.uint64(32))
        shared = at[np.isin(own, known)]
        near = np.zeros(len(hashes) + PERIOD, np.int64)
        near[shared + PERIOD] = 1
        near = np.cumsum(near)
        around = (near[PERIOD:] - near[:-PERIOD]) > 0  # a shared anchor among the PERIOD words up to here
        starts = np.flatnonzero(words.whole_ngrams(first, WINDOW))
        starts = starts[around[starts + PERIOD - 1]]
        keys = words.ngram_hashes(hashes, WINDOW)[starts]
        keys, kept = np.unique(keys, return_index=True)
        return by_bucket(docs.number, _bucket(keys, buckets), {"keys": keys, "first": docs.ids[words.owners(first)[starts[kept]]]})

    return step


def _earlier_windows(messages: pa.Table) -> pa.Table:
    """Tells each block which of its windows a document of another block has first."""
    keys, sizes = unpacked(messages["keys"], np.uint64)
    first, _ = unpacked(messages["first"], np.int64)
    senders = np.repeat(messages["sender"].to_numpy(), sizes)
    order = np.argsort(first, kind="stable")
    keys, first, senders = keys[order], first[order], senders[order]
    later = first_of_equals(keys, first) < first
    return by_bucket(messages["bucket"][0].as_py(), senders[later], {"keys": keys[later]}, ("block", "bucket"))


def _cut(data: np.ndarray, offsets: np.ndarray, begin: np.ndarray, first: np.ndarray, gone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that some texts keep, and where each text's begin; a removed word goes with the white space up to the next word."""
    last = np.zeros(len(begin), bool)
    last[first[1:][np.diff(first) > 0] - 1] = True
    stop = np.append(begin[1:], len(data))[: len(begin)]
    stop[last] = offsets[1:][np.diff(first) > 0]
    change = np.zeros(len(data) + 1, np.int32)
    change[begin[gone]] += 1
    np.subtract.at(change, stop[gone], 1)
    keep = np.cumsum(change[:-1], dtype=np.int32) == 0
    return data[keep], np.concatenate([[0], np.cumsum(keep, dtype=np.int32)])[offsets]


def _remove(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """Cuts the words of windows that an earlier document has out of each text."""
    docs = open_block(rows)
    ids, data, offsets = docs.ids, docs.data, docs.offsets
    begin, _, first, hashes = words.hashed_words(data, offsets)
    starts = np.flatnonzero(words.whole_ngrams(first, WINDOW))
    keys, owner = words.ngram_hashes(hashes, WINDOW)[starts], ids[words.owners(first)[starts]]
    known, _ = unpacked(answers["keys"], np.uint64)
    gone = words.covered(starts[(first_of_equals(keys, owner) < owner) | np.isin(keys, known)], WINDOW, len(begin))

    text, sizes = [], []
    for i, j, part, bounds in words.slices(data, offsets, CUT_BYTES):
        a, b = first[i], first[j]
        kept, ends = _cut(part, bounds, begin[a:b] - offsets[i], first[i : j + 1] - a, gone[a:b])
        text.append(kept)
        sizes.append(np.diff(ends))
    size = np.concatenate([[0], np.cumsum(np.concatenate([*sizes, np.zeros(0, np.int64)]))])
    removed = np.concatenate([[0], np.cumsum(gone)])
    return pa.table(
        {
            "doc_id": docs.doc_id,
            "text": packed(np.concatenate([*text, data[:0]]), size).cast(pa.string()),
            "n_words": pa.array(np.diff(first)),
            "n_removed": pa.array(removed[first[1:]] - removed[first[:-1]]),
            "carried": docs.carried,
        }
    )


def remove_repeated_passages(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the ``text`` that is left, ``n_words`` before, ``n_removed``, and ``carried``, a struct of other columns."""
    blocks, n = document_blocks(docs, carry, BLOCK_BYTES)
    anchors = send(blocks, _ask_anchors(n), "bucket int, sender int, keys binary")
    shared = anchors.groupBy("bucket").applyInArrow(_shared_anchors, "block int, bucket int, keys binary")
    windows = send_with(blocks, shared, _ask_windows(n), "bucket int, sender int, keys binary, first binary")
    earlier = windows.groupBy("bucket").applyInArrow(_earlier_windows, "block int, bucket int, keys binary")
    schema = StructType().add("doc_id", "long").add("text", "string").add("n_words", "long").add("n_removed", "long").add("carried", blocks.schema["carried"].dataType.elementType)
    return send_with(blocks, earlier, _remove, schema)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents without the passages that earlier ones have; ``n_chars`` follows the text."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    left = remove_repeated_passages(docs, others)
    columns = {"doc_id": F.col("doc_id"), "text": F.col("text")} | {c: F.col(f"carried.`{c}`") for c in others}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return left.select(*[columns[c].alias(c) for c in docs.columns])


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a checksum of the words that are left."""
    left = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    words_left = F.regexp_replace(F.btrim("text", F.lit(" \t\n\x0b\x0c\r")), r"[\x09-\x0D\x20]+", " ")
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words_left, 256).alias("kept_sha256"))
