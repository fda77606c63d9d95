"""Tokenising large texts by their distinct pieces.

A text is cut where every tokeniser used here cuts as well: before the
single blank in front of a word, and after a word. Most pieces recur, so each distinct piece is
encoded once and its ids are looked up from then on, by a 64-bit hash. The
cutting, hashing and looking up run on whole arrays.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import chain

import numpy as np

from cohortix.llm import words
from cohortix.llm.blocks import take_spans

# U+0085 and U+00A0 have two bytes; these white space characters have three.
_WIDE_THREE = [int.from_bytes(chr(c).encode(), "big") for c in (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
_WIDE_LEAD = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
_SIGN = np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))
# Latin letters whose small forms are Latin letters too.
LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-įı-ſ]+")
_ALNUM = np.array([chr(i).isalnum() and i < 128 for i in range(256)])


def cut_pieces(data: np.ndarray, offsets: np.ndarray, blanks: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every piece, and the number of each text's first piece (one more entry for the end).

    With ``blanks`` the pieces cover the text: a word takes the space before it along,
    other white space stands alone, as byte-level tokenisers have it.
    Without, the pieces are the words.
    """
    begin, end, first = words.word_spans(data, offsets)
    if not blanks:
        return begin, end, first
    inner = np.ones(len(begin), bool)
    inner[np.flatnonzero(np.isin(begin, offsets))] = False
    gap = begin[inner] - 1
    cuts = np.zeros(len(data) + 1, bool)
    cuts[offsets] = cuts[end] = cuts[gap] = True
    cuts[gap[data[gap] != 32] + 1] = True
    if len(begin) and (wide := _wide_blanks(data)) is not None:
        # White space beyond ASCII can share a token with blanks next to it: such words stay joined.
        for near in (np.flatnonzero(wide[begin]), np.flatnonzero(wide[end - 1]) + 1):
            cuts[end[near[near > 0] - 1]] = False
            near = near[near < len(begin)]
            cuts[begin[near]] = cuts[np.maximum(begin[near] - 1, 0)] = False
        cuts[offsets] = True
    cuts = np.flatnonzero(cuts)
    return cuts[:-1], cuts[1:], np.searchsorted(cuts[:-1], offsets) if len(data) else np.zeros(len(offsets), np.int64)


def _wide_blanks(data: np.ndarray) -> np.ndarray | None:
    """Which bytes belong to white space characters beyond ASCII; None if there are none."""
    lead = np.flatnonzero(_WIDE_LEAD[data])
    if not len(lead):
        return None
    after = [data[np.minimum(lead + i, len(data) - 1)].astype(np.int64) for i in range(3)]
    two = np.isin((after[0] << 8) | after[1], [0xC285, 0xC2A0])
    three = np.isin((after[0] << 16) | (after[1] << 8) | after[2], _WIDE_THREE)
    if not (two | three).any():
        return None
    out = np.zeros(len(data) + 3, bool)
    for i in range(3):
        out[lead[three | (two & (i < 2))] + i] = True
    return out[: len(data)]


def cut_signs(data: np.ndarray, begin: np.ndarray, end: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cuts pieces further, before each ASCII sign that follows a Latin letter or a digit.

    Every tokeniser used here cuts there too. A word then is one piece, whatever
    punctuation follows it, so far fewer pieces are new.
    """
    at = np.flatnonzero(_SIGN[data[1:]] & ~_SIGN[data[:-1]] & ~words.BLANK[data[:-1]]) + 1
    last, lead = data[at - 1], data[np.maximum(at - 2, 0)]
    # U+00C0 to U+017F are letters of two bytes, but for the signs of multiplication and division. The small form of U+0130 ends in a mark.
    latin = (last >= 0x80) & (((lead == 0xC3) & (last != 0x97) & (last != 0xB7)) | ((lead == 0xC4) & (last != 0xB0)) | (lead == 0xC5))
    at = at[_ALNUM[last] | latin]
    piece = np.searchsorted(begin, at, "right") - 1
    inside = (piece >= 0) & (begin[piece] < at) & (at < end[piece]) if len(begin) else np.zeros(len(at), bool)
    at, piece = at[inside], piece[inside]
    cuts = np.searchsorted(piece, first)
    return np.insert(begin, piece + 1, at), np.insert(end, piece, at), first + cuts


class PieceEncoder:
    """Encodes texts with a function that encodes a list of strings, calling it once for most distinct pieces.

    ``separator`` is a string that always becomes one token of its own
    between two pieces; pieces are encoded many at a time, joined by it. Pieces that match
    ``LATIN_WORD`` go to ``encode_words`` instead, which need not split them. The
    memory for known pieces is fixed; a piece that was displaced is encoded again.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], separator: str, blanks: bool, encode_words: Callable[[list[str]], list[list[int]]], slots: int = 1 << 21):
        self.encode, self.separator, self.blanks, self.encode_words, self.slots = encode, separator, blanks, encode_words, slots
        (self.mark,) = encode([f"a{separator}a"])[0][1:-1]
        self.clear()

    def clear(self) -> None:
        self.keys, self.start, self.size = np.zeros(self.slots, np.uint64), np.zeros(self.slots, np.int64), np.zeros(self.slots, np.int64)
        self.ids, self.used = np.empty(self.slots, np.uint32), 0

    def _encode_new(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, one after the other, and how many each has."""
        own = self.separator.strip(" ")
        results: list = [None] * len(pieces)
        latin = [i for i, p in enumerate(pieces) if LATIN_WORD.fullmatch(p)]
        for i, ids in zip(latin, self.encode_words([pieces[i] for i in latin])):
            results[i] = ids
        plain = [i for i, p in enumerate(pieces) if results[i] is None and own not in p and not p.isspace()]
        groups = [plain[a : a + 500] for a in range(0, len(plain), 500)]
        for group, ids in zip(groups, self.encode([self.separator.join(pieces[i] for i in g) for g in groups])):
            ids = np.array(ids, np.uint32)
            marks = np.flatnonzero(ids == self.mark)
            if len(marks) == len(group) - 1:
                for i, a, b in zip(group, [0, *(marks + 1)], [*marks, len(ids)]):
                    results[i] = ids[a:b].tolist()
        rest = [i for i, r in enumerate(results) if r is None]
        for i, ids in zip(rest, self.encode([pieces[i] for i in rest])):
            results[i] = ids
        return np.fromiter(chain.from_iterable(results), np.uint32), np.fromiter(map(len, results), np.int64, len(results))

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some texts, one after the other, and where each text's ids begin (one more entry for the end)."""
        begin, end, first = cut_signs(data, *cut_pieces(data, offsets, self.blanks))
        keys = words.span_hashes(data, begin, end)
        slot = (keys & np.uint64(self.slots - 1)).astype(np.int64)
        start, size = self.start[slot], self.size[slot]
        new = np.flatnonzero(self.keys[slot] != keys)
        if len(new):
            _, one, which = np.unique(keys[new], return_index=True, return_inverse=True)
            at = new[one]
            text = data.tobytes()
            ids, counts = self._encode_new([text[a:b].decode() for a, b in zip(begin[at].tolist(), end[at].tolist())])
            while self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
            self.ids[self.used : self.used + len(ids)] = ids
            starts = self.used + np.cumsum(counts) - counts
            self.used += len(ids)
            start[new], size[new] = starts[which], counts[which]
            self.keys[slot[at]], self.start[slot[at]], self.size[slot[at]] = keys[at], starts, counts
        total = np.concatenate([[0], np.cumsum(size)])
        ids = take_spans(self.ids, start, size)
        if self.used > 8 * self.slots:
            self.clear()
        return ids, total[first]
