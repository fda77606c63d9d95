"""Placing new customers in the segments of the cohort, without fitting these again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortix.operators.kmeans import nearest_center, squared_distance
from cohortix.operators.scaling import moments_row, standardize
from cohortix.plans.segments import cluster_centers, prepare, segmented_cohort
from cohortix.plans.travel import FEATURE_COLUMNS, MORE_THAN, enriched_cohort, feature_bounds, features_from_metrics, load_travel_tables, user_metrics
from cohortix.sources.workspace import materialize, work_dir


def keep_segmentation(metrics: DataFrame, prepared: DataFrame, centers: DataFrame, path: str) -> None:
    """Writes what later runs need to place a customer: the bounds of the cohort's metrics, the mean and spread of its features, and the centres."""
    feature_bounds(metrics).write.mode("overwrite").parquet(f"{path}/bounds")
    moments_row(prepared, FEATURE_COLUMNS).write.mode("overwrite").parquet(f"{path}/moments")
    centers.write.mode("overwrite").parquet(f"{path}/centers")


def place_customers(metrics: DataFrame, users: DataFrame, path: str) -> DataFrame:
    """The nearest kept segment of each customer, and how far its centre is.

    Every figure the features are scaled by was kept with the segments, so a customer's
    place depends on nobody else in ``metrics``. Only the centres, one row for each
    segment, reach the driver. Without centres, ``cluster`` and ``distance`` are NULL.
    """
    kept = lambda name: metrics.sparkSession.read.parquet(f"{path}/{name}")
    features = prepare(features_from_metrics(metrics, users, bounds=kept("bounds")))
    z = standardize(features, FEATURE_COLUMNS, moments=kept("moments"))
    centers = sorted(kept("centers").select("cluster", "center").collect())
    if not centers:
        return z.select("user_id", "num_sessions", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance"))
    cols, places = [f"z_{c}" for c in FEATURE_COLUMNS], [list(c.center) for c in centers]
    labels = F.array(*[F.lit(c.cluster) for c in centers])
    nearest = F.array_min(F.array(*[squared_distance(cols, p) for p in places]))
    return z.select("user_id", "num_sessions", labels[nearest_center(cols, places)].alias("cluster"), F.sqrt(nearest).alias("distance"))


def run_new_customer_segments(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Job: fits the cohort's segments, keeps them in ``output_dir``, and places everyone with too few visits for the cohort."""
    t = load_travel_tables(spark, input_dir)
    metrics = materialize(user_metrics(enriched_cohort(t, more_than=0)), "all-user-metrics")
    cohort = metrics.where(F.col("num_sessions") > MORE_THAN)
    if cohort.isEmpty():
        prepared = prepare(features_from_metrics(cohort, t["users"]))
        centers = spark.createDataFrame([], "cluster int, user_count long, center array<double>")
    else:
        prepared, z, assignment = segmented_cohort(spark, input_dir)
        centers = cluster_centers(z, assignment)
    keep_segmentation(cohort, prepared, centers, output_dir)
    return place_customers(metrics.where(F.col("num_sessions") <= MORE_THAN), t["users"], output_dir)


def segment_new_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment of every new customer; what was fitted goes to a fresh work folder."""
    return run_new_customer_segments(spark, data_dir, work_dir(spark, "segmentation"))
