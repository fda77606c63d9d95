"""Approximate nearest neighbours by inner product on a neighbour graph.

The graph links each distinct vector to its nearest others. It starts from
leaves: random hyperplanes split the vectors into sets of bounded size in
which near vectors often meet, and several such splits are searched exactly.
NN-descent then improves it: the neighbours of a node, forwards and
backwards, are likely neighbours of each other, so Spark joins bring their
vectors together and keep the best links. Each pass follows links that no pass
has followed before, and passes go on until almost none are left. A query walks the graph greedily: it
expands the best nodes found so far until its best ``BEAM`` (at least ``k``) have all been expanded.

Links, too, go by the largest inner product, so vectors need not have the same
length. Copies of a vector are one node, and all of them are returned.

Defined cases: vectors that are NULL, all zero, or hold a NULL or non-finite
number take no part; an id that occurs twice is returned twice; with fewer than
``k`` candidates all that were reached are returned.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from cohortix.llm.documents import read_table
from cohortix.sources.workspace import materialize

LINKS = 32
LEAF = 4096
SPLITS = 12
JOINED = 12
SETTLED = 0.001
BEAM = 40
GROUP = 1024
GRAPH = "id long, near array<long>, scores array<double>, fresh array<boolean>"


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _lists(owner: np.ndarray, near: np.ndarray, scores: np.ndarray, fresh: np.ndarray | None = None) -> pa.Table:
    """The best distinct neighbours of each owner, best first; a link followed before is no longer fresh."""
    fresh = np.ones(len(owner), bool) if fresh is None else fresh
    order = np.lexsort((fresh, near, owner))
    owner, near, scores, fresh = owner[order], near[order], scores[order], fresh[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (near[1:] != near[:-1])
    owner, near, scores, fresh = owner[new], near[new], scores[new], fresh[new]
    order = np.lexsort((near, -scores, owner))
    owner, near, scores, fresh = owner[order], near[order], scores[order], fresh[order]
    starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]])) if len(owner) else np.zeros(0, np.int64)
    rank = np.arange(len(owner)) - np.repeat(starts, np.diff(np.append(starts, len(owner))))
    kept = rank < LINKS
    ids, bounds = owner[starts], np.append(np.searchsorted(np.flatnonzero(kept), starts), kept.sum()).astype(np.int32)
    lists = {name: pa.ListArray.from_arrays(bounds, pa.array(values[kept])) for name, values in (("near", near), ("scores", scores), ("fresh", fresh))}
    return pa.table({"id": ids} | lists)


def _flat_lists(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    near, scores, fresh = (rows[name].combine_chunks() for name in ("near", "scores", "fresh"))
    owner = np.repeat(rows["id"].to_numpy(), pc.list_value_length(near).to_numpy())
    return owner, pc.list_flatten(near).to_numpy(), pc.list_flatten(scores).to_numpy(), pc.list_flatten(fresh).to_numpy(zero_copy_only=False)


def usable_vectors(df: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that can be searched."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.select("vec_id", "embedding").where(F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def _merged(lists: DataFrame, groups: int) -> DataFrame:
    def merge(rows: pa.Table) -> pa.Table:
        return _lists(*_flat_lists(rows))

    return lists.select("*", F.pmod(F.xxhash64("id"), F.lit(groups)).alias("part")).groupBy("part").applyInArrow(merge, GRAPH)


def build_graph(vectors: DataFrame, seed: int = 11) -> DataFrame:
    """The neighbour graph of distinct vectors (``id``, ``embedding``): ``id``, ``near`` and ``scores``, best first."""
    count = vectors.count()
    groups = max(1, math.ceil(count / GROUP))
    bits = max(0, math.ceil(math.log2(max(1, count / LEAF))))

    def products(x: np.ndarray) -> np.ndarray:
        x = x.astype(np.float32)
        out = x @ x.T
        np.fill_diagonal(out, -np.inf)
        return out

    def codes(column: pa.Array) -> pa.Array:
        x = matrix(column)
        planes = np.random.default_rng(seed).normal(size=(x.shape[1], SPLITS * bits))
        sides = (x @ planes > 0).reshape(len(x), SPLITS, bits)
        leaves = (sides * (1 << np.arange(bits))).sum(axis=2).astype(np.int32)
        return pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * SPLITS, pa.array(leaves.reshape(-1)))

    def search_leaf(rows: pa.Table) -> pa.Table:
        ids, scores = rows["id"].to_numpy(), products(matrix(rows["embedding"]))
        most = min(LINKS, len(ids) - 1)
        best = np.argpartition(-scores, most - 1, axis=1)[:, :most] if most > 0 else np.zeros((len(ids), 0), np.int64)
        return _lists(np.repeat(ids, most), ids[best].reshape(-1), np.take_along_axis(scores, best, 1).astype(np.float64).reshape(-1))

    split = vectors.select("*", F.posexplode(F.arrow_udf(codes, ArrayType(IntegerType()))("embedding")).alias("split", "leaf"))
    sizes = materialize(split.groupBy("split", "leaf").agg(F.count(F.lit(1)).alias("size")), "leaf-sizes")
    parted = split.join(sizes, ["split", "leaf"]).withColumn("part", F.pmod(F.xxhash64("id", "split"), F.ceil(F.col("size") / LEAF)))
    graph = materialize(_merged(parted.select("id", "embedding", "split", "leaf", "part").groupBy("split", "leaf", "part").applyInArrow(search_leaf, GRAPH), groups), "graph")

    def join_neighbours(rows: pa.Table) -> pa.Table:
        """Links the neighbours of each node to each other where that betters their lists."""
        rows = rows.sort_by("node")
        node, ids, x = rows["node"].to_numpy(), rows["id"].to_numpy(), matrix(rows["embedding"])
        fresh, worst = rows["fresh"].to_numpy(zero_copy_only=False).astype(bool), rows["worst"].to_numpy()
        worst = np.where(np.isfinite(worst), worst + 1e-12 * np.abs(worst), worst)  # equal scores may differ by rounding
        bounds = np.append(np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]])), len(node))
        owner, near, found = [], [], []
        for a, b in zip(bounds[:-1], bounds[1:]):
            scores = x[a:b] @ x[a:b].T
            better = (scores > worst[a:b, None]) & (fresh[a:b, None] | fresh[a:b])
            np.fill_diagonal(better, False)
            one, other = np.nonzero(better)
            owner.append(ids[a:b][one])
            near.append(ids[a:b][other])
            found.append(scores[one, other])
        return _lists(np.concatenate(owner), np.concatenate(near), np.concatenate(found))

    def unfollowed(graph: DataFrame) -> float:
        """The share of links that no pass has followed."""
        fresh, links = graph.agg(F.sum(F.size(F.filter("fresh", lambda x: x))), F.sum(F.size("near"))).first()
        return fresh / links if links else 0.0

    while unfollowed(graph) > SETTLED:
        links = graph.select("id", F.posexplode(F.arrays_zip("near", "fresh")).alias("rank", "link")).select("id", "rank", "link.near", "link.fresh")
        turn = F.row_number().over(Window.partitionBy("id", "fresh").orderBy("rank"))
        followed = materialize(links.withColumn("turn", turn).where(~F.col("fresh") | (F.col("turn") <= JOINED)).drop("turn"), "links")
        back = Window.partitionBy("near", "fresh").orderBy("rank", "id")
        backward = followed.withColumn("n", F.row_number().over(back)).where(F.col("n") <= JOINED)
        both = followed.select(F.col("id").alias("node"), F.col("near").alias("id"), "fresh").union(backward.select(F.col("near").alias("node"), "id", "fresh"))
        members = both.groupBy("node", "id").agg(F.max("fresh").alias("fresh"))
        active = members.where("fresh").select("node").distinct()
        worst = F.when(F.size("scores") < LINKS, float("-inf")).otherwise(F.element_at("scores", -1)).alias("worst")
        known = vectors.join(graph.select("id", worst), "id")
        met = members.join(active, "node").join(known, "id").select("node", "id", "embedding", "fresh", "worst", F.pmod(F.xxhash64("node"), F.lit(groups)).alias("part"))
        better = met.groupBy("part").applyInArrow(join_neighbours, GRAPH)
        done = followed.groupBy("id").agg(F.collect_list("near").alias("done"))
        still = F.transform(F.arrays_zip("near", "fresh"), lambda x: x["fresh"] & ~F.array_contains("done", x["near"]))
        old = graph.join(done, "id", "left").select("id", "near", "scores", F.when(F.col("done").isNull(), F.col("fresh")).otherwise(still).alias("fresh"))
        graph = materialize(_merged(old.union(better), groups), "graph")
    return graph


def search(graph: DataFrame, vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The best nodes for each query (``query``, ``embedding`` and a node ``entry`` to start at): ``query``, ``id``, ``score``."""
    count = queries.count()
    groups = max(1, math.ceil(count / 256))
    part = F.pmod(F.xxhash64("query"), F.lit(groups)).alias("part")
    asked = materialize(queries.select("query", "embedding", part), "queries")
    schema = "query long, id long, score double, expanded boolean"

    def keep_best(queries: pa.Table, rows: pa.Table) -> pa.Table:
        """Scores new nodes and keeps each query's best; a node seen before stays expanded."""
        names = queries["query"].to_numpy()
        order = np.argsort(names)
        query, ids = rows["query"].to_numpy(), rows["id"].to_numpy()
        vector = matrix(queries["embedding"])[order][np.searchsorted(names[order], query)] if len(query) else np.zeros((0, 1))
        score = np.einsum("ij,ij->i", matrix(rows["embedding"]), vector) if len(query) else np.zeros(0)
        expanded = rows["expanded"].to_numpy(zero_copy_only=False).astype(bool)
        order = np.lexsort((~expanded, ids, query))
        query, ids, score, expanded = query[order], ids[order], score[order], expanded[order]
        new = np.ones(len(query), bool)
        new[1:] = (query[1:] != query[:-1]) | (ids[1:] != ids[:-1])
        query, ids, score, expanded = query[new], ids[new], score[new], expanded[new]
        order = np.lexsort((ids, -score, query))
        query, ids, score, expanded = query[order], ids[order], score[order], expanded[order]
        starts = np.searchsorted(query, query)
        kept = np.arange(len(query)) - starts < max(k + 1, BEAM)
        return pa.table({"query": query[kept], "id": ids[kept], "score": score[kept], "expanded": expanded[kept]})

    state = queries.select("query", F.col("entry").alias("id"), F.lit(False).alias("expanded"))
    while True:
        rows = state.join(vectors, "id").select("query", "id", "embedding", "expanded", part)
        best = materialize(asked.groupBy("part").cogroup(rows.groupBy("part")).applyInArrow(keep_best, schema), "search")
        ahead = best.where("not expanded")
        if ahead.isEmpty():
            return best.select("query", "id", "score")
        found = ahead.join(graph, "id").select("query", F.explode("near").alias("id"), F.lit(False).alias("expanded"))
        state = found.union(best.select("query", "id", F.lit(True).alias("expanded"))).groupBy("query", "id").agg(F.max("expanded").alias("expanded"))


def nearest(df: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest other rows for each of ``queries`` (some rows of ``df``): ``query_id``, ``rank``, ``vec_id``, ``score``."""
    rows, asked = usable_vectors(df), usable_vectors(queries)
    vectors = materialize(rows.groupBy("embedding").agg(F.min("vec_id").alias("id")).select("id", "embedding"), "vectors")
    graph = build_graph(vectors)
    starts = asked.join(vectors, "embedding").select(F.col("vec_id").alias("query"), "embedding", F.col("id").alias("entry")).distinct()
    found = search(graph, vectors, starts, k)
    place = Window.partitionBy("id").orderBy("vec_id")
    copies = rows.join(vectors, "embedding").select("id", "vec_id").withColumn("n", F.row_number().over(place)).where(F.col("n") <= k + 1).drop("n")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ranked = found.join(copies, "id").where("vec_id <> query").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias("query_id"), "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, found among all."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
