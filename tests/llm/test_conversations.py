"""Conversation repair and the prefix tree against brute-force versions. All turns are made up, some deliberately faulty."""

from __future__ import annotations

import hashlib
import heapq
from collections import defaultdict

import numpy as np
import pytest

from cohortix.llm.conversation_repair import repair_conversations, report
from cohortix.llm.conversation_trie import prefix_tree
from cohortix.llm.conversations import number_turns, ordered_digests

COLUMNS = "conv_id long, turn long, role string, text string, stretch string, place int"  # the last two clash with working columns


def _turns() -> list[tuple]:
    """Conversations of every length up to 12, one of 700 turns, and rows without numbers, roles, texts or ids."""
    rng = np.random.default_rng(8)
    rows = []
    for conv in range(60):
        for turn in range(rng.integers(0, 13) if conv else 700):
            role = rng.choice(["user", "assistant"]) if rng.random() < 0.3 else ("user", "assistant")[turn % 2]
            text = rng.choice(["Yes.", "No", "", " \n", "é?", f"{turn}!", f"{turn} and", "Fine. \t"])
            rows.append((conv, int(turn * (1 + conv % 3)), "system" if rng.random() < 0.1 else role, str(text)))
    rows += [(70, None, "user", "Hm."), (70, 3, None, "x."), (70, 3, "user", None), (71, None, None, None), (None, 1, "user", "Lost."), (72, -5, "", "a."), (72, 9, "tool", "b.")]
    rows += [(73, 1, "user", "Twice."), (73, 1, "user", "Twice."), (74, 2, "user", "One."), (74, 2, "assistant", "Two.")]
    return [(c, t, None if r is None else str(r), x) for c, t, r, x in rows]


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame([(*r, "x", 1) for r in _turns()[::-1]], COLUMNS).repartition(4)


def _ordered() -> dict[int, list[tuple]]:
    found = defaultdict(list)
    for conv, *turn in _turns():
        if conv is not None:
            found[conv].append(tuple(turn))
    none_first = lambda v: (v is not None, v if v is not None else 0)
    text_first = lambda v: (v is not None, v or "")
    return {c: sorted(rows, key=lambda r: (none_first(r[0]), text_first(r[1]), text_first(r[2]))) for c, rows in found.items()}


def test_number_turns(turns):
    got = defaultdict(dict)
    for r in number_turns(turns).collect():
        got[r.conv_id][r.place] = (r.turn, r.role, r.text)
    assert {c: [rows[i] for i in range(len(rows))] for c, rows in got.items()} == _ordered()


def test_ordered_digests(spark):
    rows = spark.range(20_000).selectExpr("id % 3 AS a", "id % 2 AS b", "id AS n", "cast(id AS string) AS t")
    got = {(r.a, r.b): r.sha256 for r in ordered_digests(rows, ["a", "b"], "n", "t", ", ").collect()}
    text = lambda a, b: ", ".join(str(i) for i in range(20_000) if (i % 3, i % 2) == (a, b))
    assert got == {(a, b): hashlib.sha256(text(a, b).encode()).hexdigest() for a in range(3) for b in range(2)}


def _cheapest(rows: list[tuple]) -> tuple:
    """Faults of one conversation and its cheapest repair, by trying paths in order of cost and edits."""
    faults, seen = [], set()
    for _, role, text in rows:
        end = (text or "").rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    new = {"": "user", "s": "user", "u": "assistant", "a": "user"}
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, sound = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            return faults, cost, audit, list(sound)
        if (i, last) in done:
            continue
        done.add((i, last))
        heapq.heappush(heap, (cost + 3, audit + "I", i, new[last][0], (*sound, (new[last], ""))))
        if i < len(rows):
            _, role, text = rows[i]
            extra = 3 * (faults[i] == "truncated")
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last, sound))
            if faults[i] in ("", "truncated"):
                if role and last + role[:1] in ("s", "u", "su", "ua", "au"):
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, role[0], (*sound, (role, text))))
                heapq.heappush(heap, (cost + extra + 3, audit + "R", i + 1, new[last][0], (*sound, (new[last], text))))


def test_repair(turns):
    repaired = repair_conversations(turns).cache()
    stretches = defaultdict(dict)
    for r in repaired.collect():
        stretches[r.conv_id][r.stretch] = [tuple(t) for t in r.repaired]
    got = {r.conv_id: r for r in report(repaired).collect()}
    assert set(got) == set(_ordered()) and len(stretches[0]) == 3
    for conv, rows in _ordered().items():
        faults, cost, audit, sound = _cheapest(rows)
        r = got[conv]
        numbers = {t for t, _, _ in rows if t is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        initials = [(r or "")[:1] for _, r, _ in rows]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert (r.gaps, r.illegal, r.cost, r.audit) == (gaps, illegal, cost, audit), conv
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated"))), conv
        assert [t for _, s in sorted(stretches[conv].items()) for t in s] == sound, conv


def test_no_conversations(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert report(repair_conversations(empty)).count() == 0
    tree = prefix_tree(empty)
    assert tree.nodes.count() == tree.ends.count() == 0


def _alike() -> list[tuple]:
    """Conversations that share beginnings of up to 60 turns, two of them all their turns."""
    rows = []
    for conv in range(40):
        length, common = conv * 7 % 90, conv * 11 % 61
        rows += [(conv, t, "user", f"turn {t} é" if t < common else f"{conv % 7} {t}") for t in range(length)]
    return rows + [(90 + i, t, None, "same" * t or None) for i in range(2) for t in range(50)]


def test_prefix_tree(spark):
    members, sizes, ends, sequences = defaultdict(list), {(): 0}, {}, defaultdict(list)
    for conv, _, role, text in _alike():
        sequences[conv].append((role or "", text or ""))
    for conv in [*sorted({*sequences, 0, 300})]:
        turns = tuple(sequences.get(conv, ()))
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            sizes[turns[:d]] = len(turns[d - 1][1].encode()) if d else 0
        ends[conv] = turns
    name = lambda node: (members[node][0], len(node))
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * sizes[node] + sum(saved[c] for c in children[node])
    expected = {(*name(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), leaves[n], saved[n]) for n in members}
    tree = prefix_tree(spark.createDataFrame(_alike(), "conv_id long, turn int, role string, text string"), spark.createDataFrame([(300,), (0,), (None,)], "conv_id long"))
    got = [tuple(r) for r in tree.nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes").collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert {r.conv_id: (r.node_conv_id, r.depth) for r in tree.ends.collect()} == {c: name(n) for c, n in ends.items()}
