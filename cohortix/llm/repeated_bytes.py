"""Removing byte strings that an earlier document already has, by suffix arrays.

Every ``LENGTH`` (50) byte string of the corpus belongs to a shard named by its
minimiser, the smallest hash among its 16-byte strings. Neighbouring strings
mostly share it, so a text falls into short segments, and equal strings reach the
same shard wherever they occur. Minimisers that only one document has are left out first.
A shard sorts the suffixes of its distinct segments (see ``suffix_sort``), except those whose
minimiser has surroundings that no other segment has: they share no string, and a growing corpus has ever more of them. In
that order, equal strings are neighbours with a common prefix of ``LENGTH`` bytes or more,
and the smallest id in such a run tells who had the string first.

A minimiser whose distinct segments would fill a shard, such as a template line in
ever new surroundings, is dealt out further: each of its strings goes to the shard named by a
hash of the whole string, where equal ones meet without sorting.

Documents and shards meet through blocks (see ``blocks``). A segment that very
many documents share is sent once for each block and sorted once.

Defined cases: a NULL text counts as empty; a document without an id comes after all
others; rows with the same id count as one document. Cut text that is
no longer valid UTF-8 is returned as bytes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortix.llm import words
from cohortix.llm.blocks import Block, by_bucket, document_blocks, first_of_equals, open_block, packed, send, send_with, take_spans, unpacked
from cohortix.llm.byte_bpe import _expand, _squeeze
from cohortix.llm.documents import read_table
from cohortix.llm.suffix_sort import sort_suffixes

LENGTH = 50
GRAM = 16
MOST_WINDOWS = 64
SHARD_BYTES = 64 << 20
# Bytes before and after a minimiser. Wherever it lies in a string, one of these surroundings lies in the string too.
AROUND = [(before, max(0, LENGTH - GRAM - before - 8)) for before in range(0, LENGTH - GRAM + 1, 9)]
SLICE = 1 << 16  # keeps the working arrays in the processor's cache


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on."""
    data = np.ascontiguousarray(data)
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)).copy()
    low = eight[:-8] * np.uint64(0x9E3779B97F4A7C15)
    low += eight[8:]
    low *= np.uint64(0xC2B2AE3D27D4EB4F)
    low ^= low >> np.uint64(32)
    low *= np.uint64(0x94D049BB133111EB)
    return low


def minimisers(data: np.ndarray) -> np.ndarray:
    """The minimiser of the ``LENGTH`` bytes from each position on."""
    count = len(data) - LENGTH + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    low = _gram_hashes(data)
    width, span = LENGTH - GRAM + 1, 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    return np.minimum(low[:count], low[width - span : width - span + count])


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First string, number of strings and minimiser of every segment."""
    starts, counts, keys = [], [], []
    for i, _, part, bounds in words.slices(data, offsets, SLICE):
        low = minimisers(part)
        inside = np.zeros(len(part) + 1, np.int32)
        whole = np.flatnonzero(np.diff(bounds) >= LENGTH)
        inside[bounds[whole]] += 1
        inside[bounds[whole + 1] - LENGTH + 1] -= 1
        valid = np.cumsum(inside)[: len(low)] > 0
        new = valid.copy()
        new[1:] &= ~valid[:-1] | (low[1:] != low[:-1])
        new[bounds[whole]] = True
        begin = np.flatnonzero(new)
        stop = np.append(begin[1:], len(low))
        total = np.concatenate([[0], np.cumsum(valid)])
        size = total[stop] - total[begin]
        parts = -(-size // MOST_WINDOWS)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts.append(np.repeat(begin, parts) + nth * MOST_WINDOWS + offsets[i])
        counts.append(np.minimum(np.repeat(size, parts) - nth * MOST_WINDOWS, MOST_WINDOWS))
        keys.append(np.repeat(low[begin], parts))
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(starts), np.concatenate(counts), np.concatenate(keys)


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((words.mix(keys) >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def _names(low: np.ndarray, buckets: int) -> np.ndarray:
    """Minimisers as their bucket and lower half, which is what messages hold of them."""
    return (low & np.uint64(0xFFFFFFFF)) | (_bucket(low, buckets).astype(np.uint64) << np.uint64(32))


def _segment_keys(docs: Block, alone: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, ...]:
    """Each segment's first byte, number of strings, minimiser, content hash, document id and whether it is a string on its own.

    ``alone`` tells which minimisers have their segments cut into single strings.
    """
    start, count, low = segments(docs.data, docs.offsets)
    single = alone(low)
    if single.any():
        parts = np.where(single, count, 1)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        start, count, low, single = np.repeat(start, parts) + nth, np.repeat(np.where(single, 1, count), parts), np.repeat(low, parts), np.repeat(single, parts)
    key = words.span_hashes(docs.data, start, start + count + LENGTH - 1)
    return start, count, low, key, docs.ids[np.searchsorted(docs.offsets, start, "right") - 1], single


def _large_minimisers(docs: Block, keys: np.ndarray, low: np.ndarray, start: np.ndarray, count: np.ndarray, least: float) -> np.ndarray:
    """Bytes of the distinct segments of each minimiser in ``keys``, or 0 where they are below ``least``."""
    sizes = np.zeros(len(keys), np.int64)
    at = np.searchsorted(keys, low)
    many = np.flatnonzero(np.bincount(at, count + LENGTH - 1, len(keys))[at] >= least) if len(keys) else at
    _, one = np.unique(words.span_hashes(docs.data, start[many], start[many] + count[many] + LENGTH - 1), return_index=True)
    np.add.at(sizes, at[many[one]], count[many[one]] + LENGTH - 1)
    return np.where(sizes >= least, sizes, 0)


def alike(text: np.ndarray, offsets: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Which segments have the surroundings of their minimiser ``low`` in common with another one.

    All that share a string do, while those that merely contain the same frequent phrase mostly do not.
    """
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for i, j, part, bounds in words.slices(text, offsets, SLICE):
        grams = _gram_hashes(part)
        segment = np.repeat(np.arange(j - i), np.diff(bounds))[: len(grams)]
        at = np.flatnonzero(grams == low[i:j][segment])
        segment = segment[at]
        for before, after in AROUND:
            inside = (at - before >= bounds[segment]) & (at + GRAM + after <= bounds[segment + 1])
            keys.append(words.span_hashes(part, at[inside] - before, at[inside] + GRAM + after))
            owners.append(segment[inside] + i)
    out = np.zeros(len(low), bool)
    out[np.concatenate(owners)[words.repeated(np.concatenate(keys))]] = True
    return out


def first_documents(text: np.ndarray, begin: np.ndarray, counts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For every string of every segment, the smallest id of a segment that has it.

    ``text`` holds the segments one after the other from ``begin`` on; ``first`` is each one's smallest id.
    """
    sizes = counts + LENGTH - 1
    place = begin + np.arange(len(begin))  # each segment is followed by a 0, and bytes count from 1
    marked = np.zeros(len(text) + len(begin), np.uint16)
    inside = np.ones(len(marked), bool)
    inside[place + sizes] = False
    marked[inside] = text.astype(np.uint16) + 1
    segment = np.repeat(np.arange(len(begin)), counts)
    at = np.arange(len(segment)) - np.repeat(np.cumsum(counts) - counts, counts)
    row = np.full(len(marked), -1, np.int64)
    row[place[segment] + at] = np.arange(len(segment))
    order = row[sort_suffixes(marked, LENGTH)]
    order = order[order >= 0]
    eight = np.ndarray((len(text) - 7,), "<u8", np.ascontiguousarray(text), strides=(1,))
    source = (begin[segment] + at)[order]
    same = np.ones(len(order) - 1, bool)
    for step in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        value = eight[source + step]
        same &= value[1:] == value[:-1]
    runs = np.flatnonzero(np.concatenate([[True], ~same]))
    out = np.empty(len(order), np.int64)
    out[order] = np.repeat(np.minimum.reduceat(first[segment][order], runs), np.diff(np.append(runs, len(order))))
    return out


def _answer(messages: pa.Table) -> pa.Table:
    """Tells each block which strings of its segments an earlier document has, as 64 flags for each segment."""
    keys, sizes = unpacked(messages["keys"], np.uint64)
    own, _ = unpacked(messages["first"], np.int64)
    counts, _ = unpacked(messages["counts"], np.uint8)
    text, _ = unpacked(_expand(messages["text"]), np.uint8)
    single = counts == 0
    counts = np.where(single, 1, counts.astype(np.int64))
    length = counts + LENGTH - 1
    begin = np.cumsum(length) - length
    _, one, which = np.unique(keys, return_index=True, return_inverse=True)
    first = np.full(len(one), np.iinfo(np.int64).max)
    np.minimum.at(first, which, own)

    # Only segments whose minimiser has several distinct ones can share strings with others.
    eight = text[begin[one][:, None] + np.arange(LENGTH)]
    low = minimisers(eight.reshape(-1))[::LENGTH] if len(one) else np.zeros(0, np.uint64)
    several = np.flatnonzero(~single[one])
    contested = several[words.repeated(low[several])]
    if len(contested):
        size = length[one[contested]]
        contested = contested[alike(take_spans(text, begin[one[contested]], size), np.concatenate([[0], np.cumsum(size)]), low[contested])]
    width = counts[one]
    earlier = np.repeat(first, width)
    bounds = np.concatenate([[0], np.cumsum(width)])
    if len(contested):
        chosen = one[contested]
        part = take_spans(text, begin[chosen], length[chosen])
        found = first_documents(part, np.cumsum(length[chosen]) - length[chosen], counts[chosen], first[contested])
        earlier[np.repeat(bounds[contested] - (np.cumsum(width[contested]) - width[contested]), width[contested]) + np.arange(len(found))] = found
    entry = np.repeat(np.arange(len(keys)), counts)
    at = np.arange(len(entry)) - np.repeat(np.cumsum(counts) - counts, counts)
    flags = (earlier[bounds[which[entry]] + at] < own[entry]).astype(np.uint64) << at.astype(np.uint64)
    flags = np.bitwise_or.reduceat(flags, np.cumsum(counts) - counts) if len(keys) else np.zeros(0, np.uint64)
    told = flags != 0
    bucket, senders = messages["bucket"][0].as_py(), np.repeat(messages["sender"].to_numpy(), sizes)
    answers = by_bucket(bucket, senders[told], {"keys": keys[told], "flags": flags[told]}, ("block", "bucket"))
    pairs = np.unique(np.stack([senders[single].astype(np.uint64), low[which[single]]]), axis=1)
    cut = by_bucket(bucket, pairs[0].astype(np.int64), {"cut": pairs[1]}, ("block", "bucket"))
    return pa.concat_tables([answers, cut], promote_options="default")


def remove_repeated_bytes(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``doc_id``, the ``bytes`` that are left, ``n_bytes`` before, ``n_removed`` and ``n_spans`` removed.

    No minimiser brings more than ``shard_bytes`` of distinct segments to one shard.
    """
    blocks, n = document_blocks(docs)
    least = shard_bytes / (2 * n)  # blocks below this add up to half the bound at most

    def ask_minimisers(rows: pa.Table) -> pa.Table:
        docs = open_block(rows)
        start, count, low = segments(docs.data, docs.offsets)
        keys, times = np.unique(low, return_counts=True)
        sizes, often = np.zeros(len(keys), np.int64), times * (MOST_WINDOWS + LENGTH - 1) >= least
        if often.any():
            some = np.flatnonzero(np.isin(low, keys[often]))
            sizes[often] = _large_minimisers(docs, keys[often], low[some], start[some], count[some], least)
        bucket, large = _bucket(keys, n), sizes > 0
        asked = by_bucket(docs.number, bucket, {"keys": keys.astype(np.uint32)})
        sized = by_bucket(docs.number, bucket[large], {"large": keys[large].astype(np.uint32), "sizes": sizes[large]})
        return pa.concat_tables([asked, sized], promote_options="default")

    def shared_minimisers(messages: pa.Table) -> pa.Table:
        keys, sizes = unpacked(messages["keys"], np.uint32)
        shared = words.repeated(keys)
        senders = np.repeat(messages["sender"].to_numpy(), sizes)
        large, which = np.unique(unpacked(messages["large"], np.uint32)[0], return_inverse=True)
        large = large[np.bincount(which, unpacked(messages["sizes"], np.int64)[0], len(large)) >= shard_bytes / 2]
        cut = shared & np.isin(keys, large)
        bucket = messages["bucket"][0].as_py()
        answers = [by_bucket(bucket, senders[rows], {name: keys[rows]}, ("block", "bucket")) for name, rows in (("keys", shared), ("cut", cut))]
        return pa.concat_tables(answers, promote_options="default")

    def ask_segments(rows: pa.Table, answers: pa.Table) -> pa.Table:
        docs = open_block(rows)
        buckets = answers["bucket"].to_numpy().astype(np.uint64) << np.uint64(32)
        known, cut = (values.astype(np.uint64) | np.repeat(buckets, sizes) for values, sizes in (unpacked(answers[c], np.uint32) for c in ("keys", "cut")))
        start, count, low, key, owner, single = _segment_keys(docs, lambda low: np.isin(_names(low, n), cut) if len(cut) else np.zeros(len(low), bool))
        shared = np.flatnonzero(np.isin(_names(low, n), known) | words.repeated(low))
        _, one = np.unique(key[shared], return_index=True)
        chosen = shared[one]
        bucket = _bucket(np.where(single, key, low)[chosen], n)
        chosen = chosen[np.argsort(bucket, kind="stable")]
        bucket, length = np.sort(bucket), count[chosen] + LENGTH - 1
        out = by_bucket(docs.number, bucket, {"keys": key[chosen], "first": owner[chosen], "counts": np.where(single, 0, count)[chosen].astype(np.uint8)})
        ends = np.concatenate([[0], np.cumsum(length)])[np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))]
        return out.append_column("text", _squeeze(packed(take_spans(docs.data, start[chosen], length), ends)))

    def remove(rows: pa.Table, answers: pa.Table) -> pa.Table:
        docs = open_block(rows)
        cut = np.unique(unpacked(answers["cut"], np.uint64)[0])
        start, count, _, key, owner, _ = _segment_keys(docs, lambda low: np.isin(low, cut))
        known, _ = unpacked(answers["keys"], np.uint64)
        flags, _ = unpacked(answers["flags"], np.uint64)
        order = np.argsort(known)
        told = np.zeros(len(key), np.uint64)
        if len(known):
            at = np.minimum(np.searchsorted(known[order], key), len(known) - 1)
            hit = known[order][at] == key
            told[hit] = flags[order][at[hit]]
        told[first_of_equals(key, owner) < owner] = np.uint64(2**64 - 1)
        some = np.flatnonzero(told)
        string = np.repeat(some, count[some])
        at = np.arange(len(string)) - np.repeat(np.cumsum(count[some]) - count[some], count[some])
        gone_from = (start[string] + at)[(told[string] >> at.astype(np.uint64)) & np.uint64(1) == 1]
        gone = words.covered(gone_from, LENGTH, len(docs.data))
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        starts = docs.offsets[:-1][np.diff(docs.offsets) > 0]
        opens[starts] = gone[starts]
        removed, spans = (np.concatenate([[0], np.cumsum(x)])[docs.offsets] for x in (gone, opens))
        return pa.table(
            {
                "doc_id": docs.doc_id,
                "bytes": packed(docs.data[~gone], docs.offsets - removed),
                "n_bytes": pa.array(np.diff(docs.offsets)),
                "n_removed": pa.array(np.diff(removed)),
                "n_spans": pa.array(np.diff(spans)),
            }
        )

    asked = send(blocks, ask_minimisers, "bucket int, sender int, keys binary, large binary, sizes binary")
    shared = asked.groupBy("bucket").applyInArrow(shared_minimisers, "block int, bucket int, keys binary, cut binary")
    sent = send_with(blocks, shared, ask_segments, "bucket int, sender int, keys binary, first binary, counts binary, text binary")
    answered = sent.groupBy("bucket").applyInArrow(_answer, "block int, bucket int, keys binary, flags binary, cut binary")
    return send_with(blocks, answered, remove, "doc_id long, bytes binary, n_bytes long, n_removed long, n_spans long")


def repeated_bytes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document repeat earlier ones, and a checksum of those that are left."""
    left = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("bytes", 256).alias("kept_sha256"))
