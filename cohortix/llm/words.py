"""Whole columns of text as flat numpy arrays: words, n-grams and their hashes.

A word is a run of bytes other than space and the control characters 9 to
13. Arrow hands a task its texts as one buffer of UTF-8 bytes; the functions
here find and hash all words of that buffer at once, so no Python loop runs
per word. Hashes are 64 bits wide and depend on the bytes alone, so they are
the same in every task and on every machine.
"""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
SLICE_BYTES = 1 << 18  # working arrays of this many words stay in the processor's cache
LONG_SPAN = 128
_STEP = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}


def give_back_memory() -> None:
    """Returns freed memory to the system. Python workers outlive their tasks, several on each executor, and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim is not None:
        trim(0)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def flat(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts as one array, and where each text begins (one more entry for the end).

    NULL counts as an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = pc.fill_null(texts, b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(data: np.ndarray, offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts flat texts into runs of whole texts of about ``limit`` bytes, to bound working memory.

    Yields the first and last row (exclusive), the bytes and the offsets of each run.
    """
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield i, j, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j
    if len(data) > limit:
        give_back_memory()


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and the number of each text's first word (one more entry for the end)."""
    inside = ~BLANK[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    starts, ends = offsets[:-1], offsets[1:] - 1
    starts, ends = starts[starts < len(data)], ends[ends >= 0]
    first[starts], last[ends] = inside[starts], inside[ends]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return begin, end, np.searchsorted(begin, offsets)


def _powers(base: int, n: int) -> np.ndarray:
    table = _POWERS.get(base)
    if table is None or len(table) < n:
        size = max(n, _STEP * 2)
        table = np.full(size, base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _POWERS[base] = table
    return table


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in ascending order and may overlap.

    Short spans take differences of one running polynomial. Long texts with certain regular patterns
    are alike under any such polynomial, so spans of more than ``LONG_SPAN`` bytes are hashed one by one with BLAKE2.
    """
    out = np.empty(len(begin), np.uint64)
    i = 0
    while i < len(begin):
        j = max(i + 1, int(np.searchsorted(begin, begin[i] + _STEP, "right")))
        a, b = int(begin[i]), int(end[i:j].max())
        power, inverse = _powers(_BASE, b - a + 1), _powers(_INVERSE, b - a + 1)
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum((data[a:b].astype(np.uint64) + np.uint64(1)) * power[: b - a], out=total[1:])
        out[i:j] = (total[end[i:j] - a] - total[begin[i:j] - a]) * inverse[begin[i:j] - a]
        i = j
    out = mix(out + (end - begin).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    for i in np.flatnonzero(end - begin > LONG_SPAN):
        out[i] = int.from_bytes(hashlib.blake2b(data[begin[i] : end[i]], digest_size=8).digest(), "little")
    return out


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``word_spans`` of many texts, with the hash of each word."""
    parts, total = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(0, np.uint64))], 0
    for i, _, part, bounds in slices(data, offsets):
        begin, end, first = word_spans(part, bounds)
        parts.append((begin + offsets[i], end + offsets[i], first[1:] + total, span_hashes(part, begin, end)))
        total += len(begin)
    return tuple(np.concatenate(column) for column in zip(*parts))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of each run of ``n`` consecutive items, whichever texts they lie in."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    power = _powers(0xC2B2AE3D27D4EB4F, n + 1)
    for j in range(n):
        out += hashes[j : j + count] * power[j + 1]
    return mix(out)


def whole_ngrams(first_word: np.ndarray, n: int) -> np.ndarray:
    """Which runs of ``n`` consecutive words lie within one text, as booleans by first word."""
    total = int(first_word[-1])
    whole = np.ones(max(0, total - n + 1), bool)
    for back in range(1, n):
        cut = first_word[1:-1] - back
        whole[cut[(cut >= 0) & (cut < len(whole))]] = False
    return whole


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in a run of ``length`` that begins at one of ``starts``."""
    begun = np.cumsum(np.bincount(starts, minlength=total)[:total])
    begun[length:] -= begun[:-length].copy()
    return begun > 0


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    out = np.zeros(len(keys), bool)
    if len(keys) > 1:
        order = np.argsort(keys)
        ordered = keys[order]
        same = ordered[1:] == ordered[:-1]
        out[order[1:][same]] = True
        out[order[:-1][same]] = True
    return out


def owners(offsets: np.ndarray) -> np.ndarray:
    """The text number of every item, given where each text's items begin."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
