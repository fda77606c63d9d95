"""K-means on DataFrame columns, refined to an exact Lloyd fixed point.

MLlib's k-means (k-means|| initialisation, Bahmani et al. 2012) does the
bulk of the fitting. Its stopping rule (centre movement below a tolerance)
can leave points nearer another cluster's mean than their own, so the fit is
followed by plain Lloyd steps, run as DataFrame aggregations, until the
centres reproduce themselves: then every point is assigned to its nearest
centre and every centre is the mean of its members. Only the k centres
travel to the driver; the points stay distributed, read from a table
so each step does not recompute their lineage.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def squared_distance(cols: list[str], center: list[float]) -> Column:
    """Squared Euclidean distance from the row's columns to one centre."""
    terms = [F.pow(F.col(c) - F.lit(float(v)), 2) for c, v in zip(cols, center)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def nearest_center(cols: list[str], centers: list[list[float]]) -> Column:
    """Index of the nearest centre, ties going to the lowest index."""
    dists = [squared_distance(cols, c) for c in centers]
    pairs = F.array(*[F.struct(d.alias("d"), F.lit(i).alias("i")) for i, d in enumerate(dists)])
    return F.array_min(pairs)["i"].cast("int")


def cluster_means(df: DataFrame, cols: list[str], label: str) -> dict[int, list[float]]:
    """Mean vector of each non-empty cluster (k rows to the driver)."""
    rows = df.groupBy(label).agg(*[F.avg(c).alias(c) for c in cols]).collect()
    return {int(r[label]): [float(r[c]) for c in cols] for r in rows}


def lloyd_refine(
    df: DataFrame, cols: list[str], centers: list[list[float]], tol: float = 1e-12
) -> list[list[float]]:
    """Lloyd steps until every centre equals the mean of its members.

    An empty cluster keeps its centre. Stops when no centre moves by more
    than ``tol`` relative to its scale. Each step lowers the total distance, so
    centres that come back mean that rounding keeps the steps going: an error.
    """
    current, seen = [list(c) for c in centers], set()
    while True:
        means = cluster_means(df.withColumn("__c", nearest_center(cols, current)), cols, "__c")
        moved = 0.0
        for i, m in means.items():
            scale = max(1.0, max(abs(v) for v in current[i]))
            moved = max(moved, max(abs(a - b) for a, b in zip(m, current[i])) / scale)
            current[i] = m
        if moved <= tol:
            return current
        if (state := tuple(map(tuple, current))) in seen:
            raise RuntimeError("k-means centres repeat without settling")
        seen.add(state)


def fit_kmeans(df: DataFrame, cols: list[str], k: int = 5, seed: int = 0, max_iter: int = 300) -> list[list[float]]:
    """Cluster centres of ``cols`` (no NULLs) by k-means under squared Euclidean distance."""
    vec = VectorAssembler(inputCols=cols, outputCol="__features").transform(df.select(*cols))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-9, featuresCol="__features").fit(vec)
    centers = [[float(v) for v in c] for c in model.clusterCenters()]
    return lloyd_refine(df, cols, centers)


def assign_clusters(
    df: DataFrame, key: str, cols: list[str], centers: list[list[float]], label: str = "cluster"
) -> DataFrame:
    """Each row's nearest centre, renumbered by cluster size (largest first), then smallest key.

    The renumbering makes labels reproducible for a given set of centres.
    """
    assigned = df.select(key, *cols).withColumn("__c", nearest_center(cols, centers))
    order = (
        assigned.groupBy("__c").agg(F.count(F.lit(1)).alias("n"), F.min(key).alias("first")).collect()
    )
    ranked = sorted(order, key=lambda r: (-r["n"], r["first"]))
    mapping = F.create_map(*[x for new, r in enumerate(ranked) for x in (F.lit(int(r["__c"])), F.lit(new))])
    return assigned.select(key, F.element_at(mapping, F.col("__c")).cast("int").alias(label))
