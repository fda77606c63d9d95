"""Preparing features, z-scores, the tables behind the segment charts, and row order, on small tables or against pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from cohortix.operators.scaling import standardize
from cohortix.plans import funnel, perks, segments
from cohortix.plans.travel import FEATURE_COLUMNS


def test_encode_then_fill(spark):
    rows = [(1, "F", None, 1.5), (2, "O", True, None), (3, "M", False, 0.0), (4, "f", None, None), (None, None, None, None)]
    df = spark.createDataFrame(rows, "user_id long, gender string, married boolean, age double")
    encoded = segments.encode_category(df, "gender", segments.GENDER_FLAG)
    assert [r.gender for r in encoded.collect()] == [True, True, False, None, None]
    filled = [tuple(r) for r in segments.fill_missing(encoded).collect()]
    assert filled == [(1, True, False, 1.5), (2, True, True, 0.0), (3, False, False, 0.0), (4, False, False, 0.0), (0, False, False, 0.0)]


def test_z_scores(spark):
    df = spark.createDataFrame([(1, 7, True), (2, 7, False), (3, 7, False)], "x int, same int, flag boolean")
    got = standardize(df, ["x", "same", "flag"]).toPandas().sort_values("x")
    assert got.z_x.tolist() == pytest.approx([-(1.5**0.5), 0, 1.5**0.5]) and got.z_same.tolist() == [0, 0, 0]
    assert got.z_flag.tolist() == pytest.approx([2**0.5, -(0.5**0.5), -(0.5**0.5)])


@pytest.fixture(scope="module")
def clustered(spark):
    """Made-up prepared features with an assignment to three segments, one of them a single user."""
    rng = np.random.default_rng(7)
    table = pd.DataFrame({c: rng.exponential(3, 90) for c in FEATURE_COLUMNS})
    table["user_id"] = np.arange(90)
    for flag in ("gender", "married", "has_children"):
        table[flag] = rng.random(90) < 0.4
    cluster = pd.DataFrame({"user_id": table.user_id, "cluster": np.where(table.user_id == 5, 2, table.user_id % 2).astype(np.int32)})
    return spark.createDataFrame(table), spark.createDataFrame(cluster), table.merge(cluster, on="user_id")


def test_segment_sizes_and_means(clustered):
    prepared, assignment, table = clustered
    sizes = {r.cluster: r.user_count for r in segments.cluster_sizes(assignment).collect()}
    assert sizes == table.groupby("cluster").size().to_dict() and sizes[2] == 1
    for columns in (segments.PROFILED, FEATURE_COLUMNS):
        got = segments.group_means(prepared, assignment, columns).toPandas().set_index("cluster").sort_index()
        expected = table.astype(float).groupby("cluster")[columns].mean()
        assert np.allclose(got[columns], expected)


def test_segment_outliers(clustered):
    prepared, assignment, table = clustered
    long = segments.long_features(prepared, assignment)
    got = {(r.cluster, r.feature, r.user_id) for r in segments.box_outliers(long, segments.box_stats(long)).collect()}
    expected = set()
    for cluster, rows in table.groupby("cluster"):
        for feature in segments.PROFILED:
            low, high = rows[feature].astype(float).quantile([0.25, 0.75])
            beyond = (rows[feature] < low - 1.5 * (high - low)) | (rows[feature] > high + 1.5 * (high - low))
            expected |= {(cluster, feature, user) for user in rows.user_id[beyond]}
    assert got == expected and expected


def test_results_are_sorted(spark, small_dir):
    none_first = lambda r: tuple((v is not None, v if v is not None else 0) for v in (r[c] for c in funnel.ORDER))
    steps = [none_first(r) for r in funnel.ride_funnel_job(spark, small_dir).collect()]
    assert len(steps) > 100 and steps == sorted(steps, key=lambda r: [(known, str(v) if known and not isinstance(v, int) else v) for known, v in r])
    users = [r.user_id for r in perks.perk_assignment_job(spark, small_dir).select("user_id").collect()]
    assert len(users) > 10 and users == sorted(users)
