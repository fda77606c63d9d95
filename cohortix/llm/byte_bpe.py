"""Byte-level BPE that encodes every distinct word of the corpus once.

Documents lie in blocks (see ``blocks``). Each block cuts its texts into words with
positions and sends its distinct words to buckets by hash. A bucket encodes each distinct word once, whichever
blocks it came from, and answers with the ids. The block joins the ids to its words and
puts them back in order. Decoding looks every id up in the table of token
bytes, which has the size of the vocabulary.

Defined cases: a NULL text counts as empty and has no ids; repeated rows are
encoded alike; ids that are not in the vocabulary decode to nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from cohortix.llm import words
from cohortix.llm.blocks import by_bucket, document_blocks, open_block, packed, send, send_with, take_spans, unpacked
from cohortix.llm.documents import read_table
from cohortix.llm.encoders import little_endian, rank_encoding, token_bytes, vocabulary
from cohortix.llm.pieces import cut_pieces

BLOCK_BYTES = 12 << 20
SLICE_BYTES = 1 << 20
SLICE_DOCS = 500


def _squeeze(column: pa.Array) -> pa.Array:
    return pa.array([pa.compress(v, "zstd", asbytes=True) + len(v).to_bytes(8, "little") for v in column.to_pylist()], pa.binary())


def _expand(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return pa.chunked_array([pa.array([pa.decompress(v[:-8], int.from_bytes(v[-8:], "little"), "zstd", asbytes=True) for v in column.to_pylist()], pa.binary())])


def _distinct_words(rows: pa.Table, buckets: int):
    """A block's documents, its words, and its distinct words in the order in which it asks for them.

    Slices of the texts are reduced to their distinct words first, which bounds the working memory.
    """
    docs = open_block(rows)
    found, first, which, seen = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))], [np.zeros(1, np.int64)], [np.zeros(0, np.int32)], 0
    for i, _, data, offsets in words.slices(docs.data, docs.offsets, SLICE_BYTES):
        begin, end, bounds = cut_pieces(data, offsets)
        keys, one, inverse = np.unique(words.span_hashes(data, begin, end), return_index=True, return_inverse=True)
        found.append((keys, begin[one] + docs.offsets[i], end[one] + docs.offsets[i]))
        first.append(bounds[1:] + first[-1][-1])
        which.append((inverse + seen).astype(np.int32))
        seen += len(keys)
    keys, begin, end = (np.concatenate(column) for column in zip(*found))
    keys, one, merged = np.unique(keys, return_index=True, return_inverse=True)
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order))
    return docs, np.concatenate(first), begin[one][order], end[one][order], bucket[order], rank[merged][np.concatenate(which)]


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id`` and ``token_ids`` (packed unsigned 32-bit integers, little-endian) of every document."""
    blocks, n = document_blocks(docs, block_bytes=BLOCK_BYTES)

    def ask(rows: pa.Table) -> pa.Table:
        docs, _, begin, end, bucket, _ = _distinct_words(rows, n)
        sizes = end - begin
        out = by_bucket(docs.number, bucket, {"sizes": sizes.astype(np.uint32)})
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))]
        text = packed(take_spans(docs.data, begin, sizes), ends)
        return out.set_column(2, "sizes", _squeeze(out["sizes"])).append_column("text", _squeeze(text))

    def answer(messages: pa.Table) -> pa.Table:
        sizes, counts = unpacked(_expand(messages["sizes"]), np.uint32)
        text, _ = unpacked(_expand(messages["text"]), np.uint8)
        ends = np.cumsum(sizes, dtype=np.int64)
        begin = ends - sizes
        _, one, which = np.unique(words.span_hashes(text, begin, ends), return_index=True, return_inverse=True)
        encode, whole = rank_encoding(ranks).encode_ordinary, text.tobytes()
        ids = [encode(whole[a:b].decode()) for a, b in zip(begin[one].tolist(), ends[one].tolist())]
        length = np.fromiter(map(len, ids), np.int64, len(ids))
        start = np.cumsum(length) - length
        ids = np.fromiter((i for word in ids for i in word), np.uint32, int(length.sum()))
        bounds = np.concatenate([[0], np.cumsum(counts)])
        answered = take_spans(ids, start[which], length[which])
        id_bounds = np.concatenate([[0], np.cumsum(length[which])])[bounds]
        return pa.table(
            {
                "block": messages["sender"],
                "bucket": messages["bucket"],
                "lengths": _squeeze(packed(length[which].astype(np.uint32), bounds)),
                "ids": _squeeze(packed(answered, id_bounds)),
            }
        )

    def assemble(rows: pa.Table, answers: pa.Table) -> pa.Table:
        docs, first, _, _, _, word = _distinct_words(rows, n)
        answers = answers.sort_by("bucket")
        lengths, _ = unpacked(_expand(answers["lengths"]), np.uint32)
        ids, _ = unpacked(_expand(answers["ids"]), np.uint32)
        start = np.cumsum(lengths, dtype=np.int64) - lengths
        tokens, sizes = [], []
        for a in range(0, len(docs.ids), SLICE_DOCS):
            bounds = first[a : a + SLICE_DOCS + 1]
            asked = word[bounds[0] : bounds[-1]]
            length = lengths[asked].astype(np.int64)
            tokens.append(take_spans(ids, start[asked], length))
            sizes.append(np.diff(np.concatenate([[0], np.cumsum(length)])[bounds - bounds[0]]))
        total = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        return pa.table({"doc_id": docs.doc_id, "token_ids": packed(little_endian(np.concatenate(tokens)), total)})

    asked = send(blocks, ask, "bucket int, sender int, sizes binary, text binary")
    answered = asked.groupBy("bucket").applyInArrow(answer, "block int, bucket int, lengths binary, ids binary")
    return send_with(blocks, answered, assemble, "doc_id long, token_ids binary")


def decode(token_ids: Column, ranks: bytes) -> Column:
    """The bytes that packed token ids stand for."""

    def run(column: pa.Array) -> pa.Array:
        table = token_bytes(ranks) + [b""]
        size = np.fromiter(map(len, table), np.int64, len(table))
        start, text = np.cumsum(size) - size, np.frombuffer(b"".join(table), np.uint8)
        parts = []
        for _, _, data, offsets in words.slices(*words.flat(column)):
            ids = np.minimum(data.view("<u4"), len(table) - 1)
            total = np.concatenate([[0], np.cumsum(size[ids])])
            parts.append(packed(take_spans(text, start[ids], size[ids]), total[offsets // 4]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return F.arrow_udf(run, BinaryType())(token_ids)


def byte_bpe_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Checksums of each document's token ids and of the text they decode to."""
    ranks = vocabulary("byte_bpe_50k.tiktoken", tokenizer_dir)
    encoded = encode_documents(read_table(spark, data_dir, "documents"), ranks)
    return encoded.select(
        "doc_id",
        F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(decode(F.col("token_ids"), ranks), 256).alias("decoded_sha256"),
    )
