"""Repairing conversations whose turns are missing, empty, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. The cheapest edits that make a conversation
sound are found with precomputed block tables (the Four-Russians method). A
turn is one of nine symbols, by role and fault. What the rest of a
conversation costs depends on its symbols only through four numbers, one
for each state in which the turns so far may have ended. Less their minimum,
these take only a few dozen values, so a table holds, for each of them and every
block of ``BLOCK`` symbols, the costs before the block. Conversations are
looked up block by block from their end; then each block is expanded
backward from the costs after it, and its edits are read forward. Of equally
cheap edits the first in alphabetical order is taken at every turn, which gives the
alphabetically first list of edits.

A long conversation is cut into stretches of ``STRETCH`` turns. Each gives
its effect on every possible cost vector and state; these small summaries are chained per
conversation, then all stretches are edited independently.

Defined cases: turns without a ``conv_id`` are left out; NULL text is blank;
a turn with NULL or another role can only be given a new role or be deleted; turns that share
a turn number are ordered by role and text; other columns are ignored. An empty table gives no rows.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortix.llm.conversations import number_turns
from cohortix.sources.workspace import materialize

BLOCK = 4
STRETCH = 256
INSERT, REROLE, DELETE, CUT_OFF = 3, 3, 4, 3  # what an edit costs; a cut-off turn that stays costs CUT_OFF
BLANKS = " \t\n\x0b\x0c\r"

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_STATES = 4
_END = (0, 2 * INSERT, INSERT, 0)
_AFTER_NEW = (2, 2, 3, 2)  # the state after a new or changed turn, which is a user's except after a user
_KEPT = {(0, 0): 1, (0, 1): 2, (1, 1): 2, (2, 2): 3, (3, 1): 2}  # by state and role (system, user, assistant)
_FAULTY, _NONE = 8, 9  # symbols: role + 4 if cut off, a turn that must go, no turn


class Tables(NamedTuple):
    """Transitions between cost vectors, which are numbered from 0 (the end of a conversation)."""

    before: np.ndarray  # by vector and symbol: the vector before the turn
    block_before: np.ndarray  # the same by vector and block of symbols
    inserts: np.ndarray  # by vector after the turn, symbol and state: turns to insert before it,
    edit: np.ndarray  # what to do with the turn,
    to: np.ndarray  # and the state after it


def _turn(after: tuple[int, ...], symbol: int) -> tuple[list[int], list[tuple[int, int, int]]]:
    """The costs before a turn, and for each state the inserts, edit and next state that reach them."""
    options = []
    for state in range(_STATES):
        found = {"D": (DELETE + after[state], state)}
        if symbol != _FAULTY:
            cut_off, role = divmod(symbol, 4)
            if (state, role) in _KEPT:
                to = _KEPT[state, role]
                found["K"] = (cut_off * CUT_OFF + after[to], to)
            found["R"] = (cut_off * CUT_OFF + REROLE + after[_AFTER_NEW[state]], _AFTER_NEW[state])
        options.append(found)
    direct = [min(cost for cost, _ in found.values()) for found in options]
    one = [min(direct[s], INSERT + direct[_AFTER_NEW[s]]) for s in range(_STATES)]
    costs = [min(direct[s], INSERT + one[_AFTER_NEW[s]]) for s in range(_STATES)]
    steps = []
    for state in range(_STATES):
        at, inserted = state, 0
        while options[at]["D"][0] > costs[at] and INSERT + costs[_AFTER_NEW[at]] == costs[at]:
            at, inserted = _AFTER_NEW[at], inserted + 1
        edit = next(e for e in "DKR" if e in options[at] and options[at][e][0] == costs[at])
        steps.append((inserted, ord(edit), options[at][edit][1]))
    return costs, steps


@cache
def tables() -> Tables:
    """All cost vectors that can occur, and the transitions between them."""
    vectors, before, steps = {_END: 0}, [], []
    for vector in (queue := [_END]):
        row = []
        for symbol in range(_NONE):
            costs, step = _turn(vector, symbol)
            reached = tuple(c - min(costs) for c in costs)
            if reached not in vectors:
                vectors[reached] = len(vectors)
                queue.append(reached)
            row.append(vectors[reached])
            steps.append(step)
        before.append([*row, len(before)])
    before, steps = np.array(before, np.int16), np.array(steps).reshape(len(before), _NONE, _STATES, 3)
    steps = np.concatenate([steps, np.broadcast_to(np.stack([np.zeros(4, int), np.zeros(4, int), np.arange(4)], 1), (len(before), 1, 4, 3))], axis=1)
    block = np.arange(len(before), dtype=np.int16)[:, None]
    for _ in range(BLOCK):  # the symbol handled last is the first of the block, its highest digit
        block = before[block].transpose(0, 2, 1).reshape(len(before), -1)
    return Tables(before, block, *(np.ascontiguousarray(steps[..., i]) for i in range(3)))


def _grid(symbols: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One row of symbols for each list, padded in front to whole blocks, and the length of each list."""
    sizes = np.diff(symbols.offsets.to_numpy())
    width = -(-max(1, int(sizes.max(initial=0))) // BLOCK) * BLOCK
    grid = np.full((len(sizes), width), _NONE, np.int64)
    grid[np.arange(width) >= width - sizes[:, None]] = symbols.flatten().to_numpy()
    return grid, sizes


def _look_up(grid: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The cost vector before each row's symbols, and those after each of its blocks; ``after`` may hold several for each row."""
    codes = grid.reshape(len(grid), -1, BLOCK) @ (10 ** np.arange(BLOCK)[::-1])
    table, ends = tables().block_before, []
    for b in range(codes.shape[1] - 1, -1, -1):
        ends.append(after)
        after = table[after, codes[:, b].reshape(-1, *[1] * (after.ndim - 1))]
    return after, ends[::-1]


def _expand(grid: np.ndarray, after: np.ndarray, state: np.ndarray):
    """Yields for each turn of the grid its state, inserts and edit, and in the end the last state."""
    t = tables()
    _, ends = _look_up(grid, after)
    for b, vector in enumerate(ends):
        block = grid[:, b * BLOCK : (b + 1) * BLOCK]
        vectors = [vector]
        for j in range(BLOCK - 1, 0, -1):
            vectors.append(t.before[vectors[-1], block[:, j].reshape(-1, *[1] * (vector.ndim - 1))])
        for j, vector in enumerate(vectors[::-1]):
            at = vector, block[:, j].reshape(-1, *[1] * (vector.ndim - 1)), state
            yield state, t.inserts[at], t.edit[at]
            state = t.to[at]
    yield state, None, None


def _effect(symbols: pa.Array) -> pa.Array:
    """What a stretch makes of every cost vector after it, and of every state before it, as packed numbers."""
    grid, sizes = _grid(symbols)
    many = len(tables().before)
    before, _ = _look_up(grid, np.broadcast_to(np.arange(many), (len(grid), many)))
    shape = (len(grid), many, _STATES)
    *_, (state, _, _) = _expand(grid, np.broadcast_to(np.arange(many)[:, None], shape), np.broadcast_to(np.arange(_STATES), shape))
    pack = lambda rows, kind: pa.array([r.astype(kind).tobytes() for r in rows], pa.binary())
    return pa.StructArray.from_arrays([pack(before, np.int16), pack(state, np.int8)], ["before", "state"])


def _chain(stretches: pd.DataFrame) -> pd.DataFrame:
    """The cost vector after each stretch of one conversation, and the state before it."""
    stretches = stretches.sort_values("stretch")
    before = [np.frombuffer(b, np.int16) for b in stretches["before"]]
    state = [np.frombuffer(s, np.int8).reshape(-1, _STATES) for s in stretches["state"]]
    after = np.zeros(len(before), np.int32)
    for i in range(len(before) - 1, 0, -1):
        after[i - 1] = before[i][after[i]]
    at = np.zeros(len(before), np.int32)
    for i in range(len(before) - 1):
        at[i + 1] = state[i][after[i], at[i]]
    return pd.DataFrame({"conv_id": stretches["conv_id"], "stretch": stretches["stretch"], "after": after, "start": at})


def _edits(symbols: pa.Array, after: pa.Array, start: pa.Array, last: pa.Array) -> pa.Array:
    """The edits of each stretch, the turn that each resulting turn comes from (-1: none) and its new role (0: as it is, 1: user, 2: assistant)."""
    grid, sizes = _grid(symbols)
    real = grid != _NONE
    *turns, (state, _, _) = _expand(grid, after.to_numpy(), start.to_numpy())
    closing = np.where(last.to_numpy(zero_copy_only=False), np.array([0, 2, 1, 0])[state], 0)
    states = np.stack([s for s, _, _ in turns] + [state], 1)
    inserts = np.stack([i for _, i, _ in turns] + [closing], 1)
    edit = np.stack([e for _, _, e in turns] + [np.zeros_like(state)], 1)
    count = inserts + np.pad(real, ((0, 0), (0, 1)))
    flat, ends = count.ravel(), np.cumsum(count.ravel())
    letters = np.full(int(ends[-1]) if len(ends) else 0, ord("I"), np.uint8)
    source = np.full(len(letters), -1, np.int32)
    place = np.pad(np.arange(grid.shape[1]) - (grid.shape[1] - sizes[:, None]), ((0, 0), (0, 1))).ravel()
    turn = np.flatnonzero(np.pad(real, ((0, 0), (0, 1))).ravel())
    letters[ends[turn] - 1], source[ends[turn] - 1] = edit.ravel()[turn], place[turn]
    step = np.arange(len(letters)) - np.repeat(ends - flat, flat)  # how many turns were inserted just before
    role = np.where(letters == ord("K"), 0, 1 + (np.repeat(states.ravel() == 2, flat) + step) % 2)
    row = np.repeat(np.arange(len(grid)), count.sum(1))
    stays = letters != ord("D")
    cut_off = np.zeros(len(letters), bool)
    cut_off[ends[turn] - 1] = (grid[real] >= 4) & (grid[real] < _FAULTY)
    cost = np.array([0] * 256)
    cost[[ord(c) for c in "IRD"]] = INSERT, REROLE, DELETE
    total = np.bincount(row, cost[letters] + CUT_OFF * (cut_off & stays), len(grid)).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(count.sum(1))]).astype(np.int32)
    audit = pa.StringArray.from_buffers(len(grid), pa.py_buffer(bounds), pa.py_buffer(letters))
    left = np.concatenate([[0], np.cumsum(stays)])[bounds].astype(np.int32)
    lists = [pa.ListArray.from_arrays(pa.array(left), pa.array(v[stays].astype(np.int32))) for v in (source, role)]
    return pa.StructArray.from_arrays([pa.array(total), audit, *lists], ["cost", "audit", "source", "role"])


def _illegal(first: Column, second: Column) -> Column:
    """1 if a turn with the second initial may not follow one with the first."""
    return (~F.coalesce(F.concat(first, second).isin("su", "ua", "au"), F.lit(False))).cast("int")


def _stretches(turns: DataFrame) -> DataFrame:
    """Stretches of ordered turns with their faults and symbols."""
    blank = ~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    same = F.sha2(F.concat_ws("\x00", F.col("conv_id").cast("string"), F.length("role").cast("string"), "role", "text"), 256)
    turns = materialize(number_turns(turns).withColumn("same", F.when(~blank, same)), "turns")
    first = turns.where("same is not null").groupBy("same").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    ending = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = F.when(F.col("same").isNull(), "blank").when(F.col("place") > F.col("first"), "duplicate").when(~ending.isin(".", "!", "?"), "truncated")
    initial = F.coalesce(F.left("role", F.lit(1)), F.lit(""))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), _FAULTY).otherwise(role + F.when(F.col("fault") == "truncated", 4).otherwise(0))
    flagged = turns.join(materialize(first, "repeated-turns"), "same", "left").withColumn("fault", fault)
    turn = F.struct("place", "turn", "role", "text", "fault", initial.alias("initial"), symbol.cast("int").alias("symbol"))
    rows = flagged.groupBy("conv_id", F.floor(F.col("place") / STRETCH).alias("stretch")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    number = lambda kind: F.size(F.filter("turns", lambda t: t["fault"] == kind)).cast("long").alias(kind)
    pairs = F.zip_with(F.slice("turns", 2, STRETCH), "turns", lambda after, before: F.struct(before.alias("a"), after.alias("b")))
    pairs = F.filter(pairs, lambda p: p["b"].isNotNull())
    ends = lambda name: F.struct(F.get("turns", F.lit(0))[name].alias("first"), F.element_at("turns", -1)[name].alias("last"))
    return rows.select(
        "conv_id", "stretch", "turns", F.transform("turns", lambda t: t["symbol"]).alias("symbols"),
        number("blank"), number("duplicate"), number("truncated"),
        F.size(F.filter(pairs, lambda p: _illegal(p["a"]["initial"], p["b"]["initial"]) == 1)).cast("long").alias("illegal"),
        F.size(F.array_distinct(F.filter(F.transform("turns", lambda t: t["turn"]), lambda t: t.isNotNull()))).cast("long").alias("distinct_turns"),
        F.array_min(F.transform("turns", lambda t: t["turn"])).alias("first_turn"), F.array_max(F.transform("turns", lambda t: t["turn"])).alias("last_turn"),
        ends("initial").alias("initials"),
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest repair, one row for each stretch of up to ``STRETCH`` turns of a conversation.

    ``repaired`` holds the sound turns (role and text) in order, ``audit`` one letter for each edit (K keep, R new role,
    D delete, I insert), ``cost`` their cost. The other columns feed ``report``.
    """
    rows = materialize(_stretches(turns), "stretches")
    effect = F.arrow_udf(_effect, "struct<before: binary, state: binary>")
    edits = F.arrow_udf(_edits, "struct<cost: long, audit: string, source: array<int>, role: array<int>>")
    long = rows.where("stretch > 0").select("conv_id").distinct()
    effects = rows.join(long, "conv_id", "left_semi").select("conv_id", "stretch", effect("symbols").alias("e")).select("conv_id", "stretch", "e.*")
    schema = StructType().add("conv_id", rows.schema["conv_id"].dataType).add("stretch", "long").add("after", "integer").add("start", "integer")
    chained = materialize(effects.groupBy("conv_id").applyInPandas(_chain, schema), "chained")
    last = chained.groupBy("conv_id").agg(F.max("stretch").alias("stretch")).withColumn("last", F.lit(True))
    known = chained.join(last, ["conv_id", "stretch"], "left").withColumn("last", F.coalesce("last", F.lit(False)))
    rows = rows.join(known, ["conv_id", "stretch"], "left")
    state = [F.coalesce("after", F.lit(0)), F.coalesce("start", F.lit(0)), F.coalesce("last", F.lit(True))]
    rows = rows.withColumn("e", edits("symbols", *state))
    new_role = lambda source, role: F.when(role == 1, "user").when(role == 2, "assistant").otherwise(F.get("turns", source)["role"])
    turn = lambda source, role: F.struct(new_role(source, role).alias("role"), F.coalesce(F.get("turns", source)["text"], F.lit("")).alias("text"))
    repaired = F.zip_with("e.source", "e.role", turn).alias("repaired")
    return rows.select(*[c for c in rows.columns if c not in ("turns", "symbols", "after", "start", "last", "e")], "e.cost", "e.audit", repaired)


def report(repaired: DataFrame) -> DataFrame:
    """One row for each conversation: turn numbers missing (``gaps``), turns by fault, illegal role changes, and the cheapest edits."""
    order = Window.partitionBy("conv_id").orderBy("stretch")
    before, earlier = F.lag("initials.last").over(order), F.lag("last_turn").over(order)
    joined = repaired.drop("repaired").withColumns(
        {
            "illegal": F.col("illegal") + F.when(F.col("stretch") > 0, _illegal(before, F.col("initials.first"))).otherwise(0),
            "distinct_turns": F.col("distinct_turns") - F.when(earlier == F.col("first_turn"), 1).otherwise(0),
        }
    )
    parts = F.array_sort(F.collect_list(F.struct("stretch", "audit")))
    sums = [F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")]
    gaps = F.max("last_turn") - F.min("first_turn") + 1 - F.sum("distinct_turns")
    return joined.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).alias("gaps"), *sums, F.array_join(F.transform(parts, lambda p: p["audit"]), "").alias("audit"))
