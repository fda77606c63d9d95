"""Public tokenisers as encoders of whole columns.

Vocabulary files are read once on the machine that starts the job and travel with it to the tasks;
they have a fixed size of a few MB. A Python worker keeps its encoder, and the
pieces it knows, from task to task.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
from collections.abc import Callable

import numpy as np

from cohortix.llm.pieces import PieceEncoder

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ENCODERS: dict[tuple[str, str], PieceEncoder] = {}


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """The content of a vocabulary file; its folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _kept(kind: str, content: bytes, make: Callable[[], PieceEncoder]) -> PieceEncoder:
    key = (kind, hashlib.md5(content).hexdigest())
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = make()
    return _ENCODERS[key]


def json_encoder(content: bytes) -> PieceEncoder:
    """An encoder for a ``tokenizers`` file; names of special tokens in a text are ordinary text."""

    def make() -> PieceEncoder:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        tokenizer = Tokenizer.from_str(content.decode())
        tokenizer.encode_special_tokens = True
        byte_level = tokenizer.normalizer is None
        encode = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        model, as_bytes = tokenizer.model, ByteLevel(add_prefix_space=False, use_regex=False)
        # The model knows each byte as a character of its own.
        names = {b: c for i in range(32, 0x180) for b, c in zip(chr(i).encode(), as_bytes.pre_tokenize_str(chr(i))[0][0])}
        table = "".join(names.get(b, "\n") for b in range(256))

        def encode_words(latin: list[str]) -> list[list[int]]:
            # The library takes longer to normalise and split a text than its model takes for the words, and these are whole.
            text = "\n".join(latin) if byte_level else "\n".join(latin).lower()
            return [[token.id for token in model.tokenize(word)] for word in codecs.charmap_decode(text.encode(), "strict", table)[0].split("\n")]

        return PieceEncoder(encode, "\n" if byte_level else " \x01 ", byte_level, encode_words)

    return _kept("json", content, make)


def token_bytes(content: bytes) -> list[bytes]:
    """The bytes of each token of a rank file, by id."""
    pairs = [line.split() for line in content.splitlines() if line]
    table = [b""] * (1 + max(int(rank) for _, rank in pairs))
    for token, rank in pairs:
        table[int(rank)] = base64.b64decode(token)
    return table


def rank_encoding(content: bytes):
    """A ``tiktoken`` encoding made of a rank file."""
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(token_bytes(content)) if t}, special_tokens={})


def little_endian(ids: np.ndarray) -> np.ndarray:
    """Ids as the unsigned 32-bit little-endian integers in which token columns store them."""
    return ids.astype("<u4", copy=False)
