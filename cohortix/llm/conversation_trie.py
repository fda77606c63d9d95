"""The prefix tree of conversations: which of them start alike, how far, and what sharing that would save.

A node is a distinct sequence of first turns; the root is the empty one. A node is
named by its depth and its smallest conversation. Turn ids lie in one column for each position, so that one ROLLUP over the
columns groups all prefixes at once; ``grouping_id`` tells their length. A row of
columns covers the first ``WIDTH`` turns. Longer conversations go on in further
blocks of columns, keyed by the node where the block before ended, and only while
they share it with others: from there on, a conversation that is alone is a plain chain. Later blocks are twice as
wide each time, so long common prefixes take few steps.

Sums over subtrees come from a second ROLLUP, over the nodes, from the last block to the first.

Defined cases: turns without a ``conv_id`` are left out; a NULL role or text counts as empty; turns are ordered
by turn number, NULL first, then role and text; other columns are ignored. Without conversations there
are no nodes. Equality of turns is equality of 128 bits of their SHA-256.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortix.llm.conversations import number_turns
from cohortix.sources.workspace import materialize

WIDTH = 8
MOST_COLUMNS = 32


class Tree(NamedTuple):
    """``nodes`` with their counts, and ``ends``: for every conversation the node (``node_conv_id``, ``depth``) of all its turns."""

    nodes: DataFrame
    ends: DataFrame


class _Block(NamedTuple):
    start: int
    width: int
    members: DataFrame
    nodes: DataFrame


def _rolled(rows: DataFrame, width: int, select: str) -> DataFrame:
    """Groups ``rows`` by node and every prefix of the turn columns; ``level`` is the length of the prefix, ``path`` its turns."""
    turns = ", ".join(f"t{i}" for i in range(width))
    groups = rows.sparkSession.sql(f"SELECT node, {turns}, {width} - bit_count(grouping_id()) AS level, {select} FROM {{rows}} GROUP BY node, ROLLUP({turns})", rows=rows)
    path = F.slice(F.array(*[f"t{i}" for i in range(width)]), F.lit(1), F.col("level"))
    # A conversation that has ended has no turn at the deeper levels, so these are no nodes.
    return groups.withColumn("path", path).where((F.col("level") == 0) | F.try_element_at("path", F.lit(-1)).isNotNull())


def _down(turns: DataFrame, members: DataFrame) -> list[_Block]:
    """The blocks of columns with all nodes that they hold, first to last."""
    blocks, start, width = [], 0, WIDTH
    while True:
        here = turns.where(F.col("place").between(start, start + width - 1))
        columns = here.join(members, "conv_id", "left_semi").groupBy("conv_id").agg(*[F.max(F.when(F.col("place") == start + i, F.col("id"))).alias(f"t{i}") for i in range(width)])
        rows = materialize(members.join(columns, "conv_id", "left"), "turn-columns")
        nodes = materialize(_rolled(rows, width, "min(conv_id) AS conv_id, count(*) AS n_convs, max(n_turns) AS longest"), "nodes")
        blocks.append(_Block(start, width, rows, nodes))
        start += width
        shared = nodes.where((F.col("level") == width) & (F.col("n_convs") > 1) & (F.col("longest") > start)).select("node", "path", F.col("conv_id").alias("next"))
        going = rows.where(F.col("n_turns") > start).withColumn("path", F.array(*[f"t{i}" for i in range(width)]))
        members = materialize(going.join(shared, ["node", "path"]).select("conv_id", "n_turns", F.col("next").alias("node")), "members")
        if members.isEmpty():
            return blocks
        width = min(2 * width, MOST_COLUMNS)


def _up(blocks: list[_Block]) -> list[DataFrame]:
    """The nodes of all blocks with their sums over subtrees."""
    found, below = [], None
    for start, width, _, nodes in blocks[::-1]:
        depth, full = F.col("level") + start, F.col("level") == width
        alone = full & (F.col("n_convs") == 1) & (F.col("longest") > depth)
        rows = nodes if start == 0 else nodes.where("level > 0")
        if below is None:
            rows = rows.withColumns({name: F.lit(None).cast("long") for name in ("leaves_below", "saved_below", "children_below")})
        else:
            rows = rows.join(below.withColumn("level", F.lit(width)), ["conv_id", "level"], "left")
        ends_here = (F.col("longest") == depth) | alone
        rows = rows.withColumns(
            {
                "depth": depth.cast("long"),
                "leaves": F.when(ends_here, 1).otherwise(F.coalesce("leaves_below", F.lit(0))),
                "saved": F.coalesce((F.col("n_convs") - 1) * F.try_element_at("path", F.lit(-1))["size"], F.lit(0)) + F.coalesce("saved_below", F.lit(0)),
                "children": F.when(alone, 1).otherwise(F.coalesce("children_below", F.lit(0))),
            }
        ).withColumnRenamed("level", "at")
        counts = ", ".join(f"count_if(at = {i})" for i in range(1, width + 1))
        own = "min_by(struct(conv_id, depth, n_convs, children), at) AS own"
        summed = materialize(_rolled(rows, width, f"{own}, sum(leaves) AS n_leaves, sum(saved) AS saved_bytes, array({counts}, 0) AS counts"), "sums")
        children = F.get("counts", F.col("level"))
        below = summed.where("level = 0").select(F.col("node").alias("conv_id"), F.col("n_leaves").alias("leaves_below"), F.col("saved_bytes").alias("saved_below"), children.alias("children_below"))
        parents = nodes.where("level > 0").select("node", F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
        kept = summed if start == 0 else summed.where("level > 0")
        deep = kept.where("level > 1").withColumn("parent", F.slice("path", F.lit(1), F.col("level") - 1)).join(parents, ["node", "parent"])
        top = kept.where("level <= 1").withColumn("parent_conv_id", F.when(F.col("level") == 1, F.col("node")))
        columns = ["own.conv_id", "own.depth", "parent_conv_id", "own.n_convs", (F.col("own.children") + children).alias("n_children"), "n_leaves", "saved_bytes"]
        found += [deep.select(*columns), top.select(*columns)]
    return found


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> Tree:
    """The tree of all conversations in ``turns``; ``conversations`` may name further ones (``conv_id``), which have no turns.

    Of a node, ``nodes`` has the smallest conversation (``conv_id``), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` of its subtree, and ``saved_bytes``: the text that its subtree would not repeat if
    each shared turn were stored once.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.left(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), F.lit(32)))
    turns = materialize(number_turns(turns).select("conv_id", "place", F.struct(digest.alias("digest"), F.octet_length(text).cast("long").alias("size")).alias("id")), "turn-ids")
    sizes = turns.groupBy("conv_id").agg(F.count("*").alias("n_turns"))
    if conversations is not None:
        sizes = conversations.where("conv_id is not null").select("conv_id").distinct().join(sizes, "conv_id", "full").select("conv_id", F.coalesce("n_turns", F.lit(0)).alias("n_turns"))
    sizes = materialize(sizes, "conversations")
    root = sizes.agg(F.min("conv_id")).first()[0]
    blocks = _down(turns, sizes.withColumn("node", F.lit(root).cast(sizes.schema["conv_id"].dataType)))

    nodes, ends, chains = _up(blocks), [], []
    for start, width, rows, found in blocks:
        last = start + width
        path = F.slice(F.array(*[f"t{i}" for i in range(width)]), F.lit(1), (F.col("n_turns") - start).cast("int"))
        names = found.select("node", "path", F.col("conv_id").alias("node_conv_id"))
        ends.append(rows.where(F.col("n_turns") <= last).withColumn("path", path).join(names, ["node", "path"]).select("conv_id", "node_conv_id", F.col("n_turns").alias("depth")))
        chains.append(found.where((F.col("level") == width) & (F.col("n_convs") == 1) & (F.col("longest") > last)).select("conv_id", F.lit(last).alias("last"), F.col("longest").alias("depth")))
    chains = materialize(reduce(DataFrame.union, chains), "chains")
    ends.append(chains.select("conv_id", F.col("conv_id").alias("node_conv_id"), "depth"))
    one, depth = F.lit(1).cast("long"), F.col("place") + 1
    alone = turns.join(chains.withColumnRenamed("depth", "n_turns"), "conv_id").where(F.col("place") >= F.col("last"))
    nodes.append(alone.select("conv_id", depth, "conv_id", one, (depth < F.col("n_turns")).cast("long"), one, F.lit(0).cast("long")))
    return Tree(reduce(DataFrame.union, nodes), reduce(DataFrame.union, ends))
