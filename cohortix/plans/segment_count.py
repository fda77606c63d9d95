"""How many customer segments are there? Fits with two to ten, to judge the usual five by."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortix.operators.kmeans_sweep import fit_range, judge
from cohortix.plans.segments import standardize_job
from cohortix.plans.travel import FEATURE_COLUMNS
from cohortix.sources.workspace import materialize

FEWEST, MOST = 2, 10
SCHEMA = "k int, centers array<array<double>>, inertia double, silhouette double"


def segment_count_choice(z: DataFrame, cols: list[str], fewest: int = FEWEST, most: int = MOST) -> DataFrame:
    """One row per number of segments: their centres, the inertia and the mean silhouette.

    ``z`` has one row per user; there is no row for more segments than users.
    """
    most = min(most, z.count())
    models = fit_range(z, cols, fewest, most) if most >= fewest else {}
    figures = judge(z, cols, models) if models else {}
    return z.sparkSession.createDataFrame([(k, centers.tolist(), *figures[k]) for k, centers in models.items()], SCHEMA)


def segment_count_choice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segmentations of the cohort into two to ten groups."""
    z = materialize(standardize_job(spark, data_dir), "zscores")
    return segment_count_choice(z, [f"z_{c}" for c in FEATURE_COLUMNS])
