"""K-means for a range of cluster numbers at once.

Every pass over the points moves the centres of all models that have not settled,
so a range of fits costs little more than its slowest one. A model with more
clusters must not fit worse than one with fewer; where the usual start leads to that, the
model starts again from the smaller one's centres and the point farthest from
them, from where k-means can only improve. Tasks return sums for each
cluster; only these and the centres reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SETTLED = 1e-9


def _distances(batch: pa.RecordBatch, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The batch's points and their squared distances to each centre."""
    points = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1).astype(float)
    return points, ((points[:, None, :] - centers) ** 2).sum(axis=2)


def _step(points: DataFrame, models: dict[int, np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray, float, np.ndarray]]:
    """For each model the sizes and means of its clusters, its inertia, and the point farthest from its centre."""
    dims = [f"s{i}" for i in range(len(points.columns))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k, centers in models.items():
                x, d = _distances(batch, centers)
                nearest = d.argmin(axis=1)
                own = d[np.arange(len(x)), nearest]
                for cluster in np.unique(nearest):
                    inside = nearest == cluster
                    far = np.flatnonzero(inside)[own[inside].argmax()]
                    rows.append((k, cluster, inside.sum(), own[inside].sum(), {"d": own[far], "x": x[far].tolist()}, *x[inside].sum(axis=0)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(list(c)) for c in zip(*rows)], ["k", "cluster", "n", "inertia", "far", *dims])

    schema = "k long, cluster long, n long, inertia double, far struct<d: double, x: array<double>>, " + ", ".join(f"{d} double" for d in dims)
    sums = points.mapInArrow(run, schema).groupBy("k", "cluster").agg(F.sum("n").alias("n"), F.sum("inertia").alias("inertia"), F.max("far").alias("far"), *[F.sum(d).alias(d) for d in dims])
    found = {}
    rows = sums.collect()
    for k, centers in models.items():
        own = [r for r in rows if r.k == k]
        sizes, means = np.zeros(len(centers), np.int64), centers.copy()
        for r in own:
            sizes[r.cluster], means[r.cluster] = r.n, np.array([r[d] for d in dims]) / r.n
        found[k] = sizes, means, sum(r.inertia for r in own), np.array(max((r.far.d, r.far.x) for r in own)[1])
    return found


def _settle(points: DataFrame, models: dict[int, np.ndarray]) -> dict[int, tuple[np.ndarray, float, np.ndarray]]:
    """Moves centres to the means of their clusters until they stay; an empty cluster moves to the farthest point."""
    models, settled = dict(models), {}
    while models:
        for k, (sizes, means, inertia, far) in _step(points, models).items():
            if (sizes == 0).any():
                means[np.flatnonzero(sizes == 0)[0]] = far
            elif np.abs(means - models[k]).max() <= SETTLED * max(1.0, np.abs(means).max()):
                settled[k] = means, inertia, far
                del models[k]
                continue
            models[k] = means
    return settled


def fit_range(df: DataFrame, cols: list[str], least: int, most: int, seed: int = 0) -> dict[int, np.ndarray]:
    """Centres for every cluster number from ``least`` to ``most``; ``df`` has at least ``most`` distinct points and no NULL in ``cols``."""
    points = df.select(*cols)
    vectors = VectorAssembler(inputCols=cols, outputCol="features").transform(points).select("features").persist()
    starts = {}
    for k in range(least, most + 1):
        centers = np.array(KMeans(k=k, seed=seed, featuresCol="features").fit(vectors).clusterCenters())
        starts[k] = np.concatenate([centers, np.repeat(centers[:1], k - len(centers), axis=0)])
    vectors.unpersist()
    fits = _settle(points, starts)
    for k in range(least + 1, most + 1):
        centers, inertia, far = fits[k - 1]
        if fits[k][1] > inertia:
            fits |= _settle(points, {k: np.concatenate([centers, far[None]])})
    return {k: fits[k][0] for k in sorted(fits)}


def judge(df: DataFrame, cols: list[str], models: dict[int, np.ndarray]) -> dict[int, tuple[float, float]]:
    """Inertia and mean silhouette of each model, the latter by distances to centres instead of to all points."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k, centers in models.items():
                nearest = np.partition(_distances(batch, centers)[1], 1, axis=1)
                own, other = np.sqrt(nearest[:, 0]), np.sqrt(nearest[:, 1])
                width = np.divide(other - own, other, out=np.zeros(len(own)), where=other > 0)
                rows.append((k, len(own), nearest[:, 0].sum(), width.sum()))
            yield pa.RecordBatch.from_arrays([pa.array(list(c)) for c in zip(*rows)], ["k", "n", "inertia", "width"])

    sums = df.select(*cols).mapInArrow(run, "k long, n long, inertia double, width double").groupBy("k").agg(*[F.sum(c).alias(c) for c in ("n", "inertia", "width")])
    return {r.k: (r.inertia, r.width / r.n) for r in sums.collect()}
