"""Sorting all suffixes of a text by induction, with queues that spill to disk.

A suffix is of type S if it is smaller than the one that starts a character later,
else L. The leftmost S suffix of each run (LMS) is sorted first. The
order of all others follows: going through the sorted suffixes upwards, each
hands the suffix before it, if L, to the queue of that suffix's first
character, and then the same downwards for type S. A queue receives its
suffixes in sorted order, so together the queues are a priority queue. They work on
whole arrays and move to temporary files beyond a set size. The text and the sorted
suffixes stay in memory, so callers bound the size of a text.
"""

from __future__ import annotations

import tempfile

import numpy as np

MEMORY = 256 << 20


class SuffixQueues:
    """One first-in first-out queue of suffixes for each first character."""

    def __init__(self, characters: int, memory: int = MEMORY):
        self.parts: list[list] = [[] for _ in range(characters)]
        self.memory, self.held, self.file = memory, 0, None

    def push(self, suffixes: np.ndarray, character: np.ndarray) -> None:
        """Appends suffixes, in order, to the queues of their first characters."""
        if not len(suffixes):
            return
        order = np.argsort(character, kind="stable")
        ordered, suffixes = character[order], suffixes[order]
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        for a, b in zip(starts, np.append(starts[1:], len(ordered))):
            self.parts[ordered[a]].append(suffixes[a:b])
        self.held += suffixes.nbytes
        if self.held > self.memory:
            self._spill()

    def _spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        self.file.seek(0, 2)
        for parts in self.parts:
            if any(isinstance(p, np.ndarray) for p in parts):
                for i, part in enumerate(parts):
                    if isinstance(part, np.ndarray):
                        parts[i] = (self.file.tell(), len(part))
                        self.file.write(part.tobytes())
        self.held = 0

    def pop(self, character: int) -> np.ndarray:
        """Empties one queue."""
        out = []
        for part in self.parts[character]:
            if isinstance(part, tuple):
                self.file.seek(part[0])
                part = np.frombuffer(self.file.read(part[1] * 8), np.int64)
            else:
                self.held -= part.nbytes
            out.append(part)
        self.parts[character] = []
        return np.concatenate(out) if out else np.zeros(0, np.int64)


def suffix_types(text: np.ndarray) -> np.ndarray:
    """True for type S; the text ends with a character smaller than all others, which is S."""
    change = np.ones(len(text), np.int8)
    change[:-1] = np.sign(text[1:].astype(np.int32) - text[:-1].astype(np.int32))
    place = np.where(change != 0, np.arange(len(text)), len(text))
    following = np.minimum.accumulate(place[::-1])[::-1]  # equal characters take the type of the next different one
    return change[following] > 0


def induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray, memory: int = MEMORY) -> np.ndarray:
    """All suffixes in order, given those of type S that follow an L in order."""
    characters = int(text.max()) + 1
    starts = np.searchsorted(text[seeds], np.arange(characters + 1))
    large, queues = [], SuffixQueues(characters, memory)
    for c in range(characters):
        waves, now = [], queues.pop(c)
        while len(now):
            waves.append(now)
            before = now[now > 0] - 1
            before = before[~small[before]]
            first = text[before]
            now = before[first == c]
            queues.push(before[first != c], first[first != c])
        before = seeds[starts[c] : starts[c + 1]] - 1
        before = before[before >= 0]
        queues.push(before, text[before])
        large.append(np.concatenate(waves) if waves else np.zeros(0, np.int64))

    out, queues = [], SuffixQueues(characters, memory)
    last = np.array([len(text) - 1])
    queues.push(last, text[last])
    for c in range(characters - 1, -1, -1):
        waves, now = [], queues.pop(c)
        while len(now):
            waves.append(now)
            before = now[now > 0] - 1
            before = before[small[before]]
            first = text[before]
            now = before[first == c]
            queues.push(before[first != c], first[first != c])
        before = large[c][::-1]
        before = before[before > 0] - 1
        before = before[small[before]]
        queues.push(before, text[before])
        out.append(np.concatenate([large[c], *[w[::-1] for w in reversed(waves)]]))
        large[c] = None
    return np.concatenate(out[::-1])


def name_stretches(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Ranks the stretches from each seed to the next by their characters and, where these are equal, types."""
    length = np.append(np.diff(seeds), 0) + 1
    typed = np.append(text.astype(np.uint64) * np.uint64(2) + small + np.uint64(1), np.zeros(8, np.uint64))
    names, done = np.zeros(len(seeds), np.int64), 0
    while done < length.max():
        rows = np.flatnonzero(length > done)
        key = np.zeros(len(rows), np.uint64)
        for i in range(done, done + 6):
            at = np.minimum(seeds[rows] + i, len(typed) - 1)
            key = (key << np.uint64(10)) | np.where(i < length[rows], typed[at], np.uint64(0))
        part = np.zeros(len(seeds), np.int64)
        part[rows] = np.unique(key, return_inverse=True)[1] + 1
        names = np.unique(names * (int(part.max()) + 1) + part, return_inverse=True)[1].astype(np.int64) if done else part - 1
        done += 6
    return names


def sort_names(names: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of the suffixes of a string of names, by their first ``depth`` names."""
    if depth <= 1 or len(names) < 2 or names.max() == len(names) - 1:
        return names
    ranks = sort_names(names, (depth + 1) // 2)
    step = (depth + 1) // 2
    follow = np.zeros(len(ranks), np.int64)
    follow[:-step] = ranks[step:] + 1
    pair = ranks * (int(ranks.max()) + 2) + follow
    return np.unique(pair, return_inverse=True)[1].astype(np.int64)


def sort_suffixes(text: np.ndarray, depth: int, memory: int = MEMORY) -> np.ndarray:
    """The suffixes of ``text`` (small integers) in the order of at least their first ``depth`` characters, which are below 500."""
    text = np.append(text.astype(np.uint16) + np.uint16(1), np.uint16(0))
    small = suffix_types(text)
    seeds = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(seeds):
        names = name_stretches(text, small, seeds)
        seeds = seeds[np.argsort(sort_names(names, depth // 2 + 1), kind="stable")]
    return induce(text, small, seeds, memory)[1:]
