"""Queries without a SQL statement of their result, checked against brute force in pandas and numpy."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from cohortix.plans import experiments, funnel, ingest, perks, profile, rides, segments, travel
from cohortix.sources.schemas import TABLES
from tests.compare import duckdb_rows

PERK_LABELS = {
    "free_hotel_meals": "Free Hotel Meals",
    "free_checked_bag": "Free Checked Bag",
    "no_cancellation_fee": "No Cancellation Fee",
    "1_night_free_with_flight": "1 Night Free With Hotel",
    "exclusive_discount": "Exclusive Discount",
}


def _pd(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def test_perk_ranks_and_labels(spark, sf_dir):
    got = _pd(perks.perk_assignment_job(spark, sf_dir))
    assert got["user_id"].is_unique
    for p in PERK_LABELS:
        scores = got[f"score_{p}"].astype(float)
        expected = scores.map(lambda s: 1 + int((scores > s).sum()))
        assert (got[f"rank_{p}"] == expected).all(), p
    for _, row in got.iterrows():
        ranks = sorted((row[f"rank_{p}"], PERK_LABELS[p]) for p in PERK_LABELS)
        want = ranks[0][1] if ranks[0][0] < ranks[1][0] else "No Preferred Perk"
        assert row["top_perk"] == want


def test_score_histogram_matches_ranks(spark, sf_dir):
    assigned = _pd(perks.perk_assignment_job(spark, sf_dir))
    hist = _pd(perks.perk_score_histogram_job(spark, sf_dir))
    for p in PERK_LABELS:
        h = hist[hist["perk"] == p]
        counts = assigned[f"score_{p}"].value_counts()
        assert int(h["user_count"].sum()) == len(assigned)
        for _, r in h.iterrows():
            assert counts[r["score"]] == r["user_count"]
            ranks = assigned.loc[assigned[f"score_{p}"] == r["score"], f"rank_{p}"]
            assert (ranks == r["rank"]).all()


def test_perk_distribution_sums_to_cohort(spark, sf_dir):
    dist = _pd(perks.perk_distribution_job(spark, sf_dir))
    assigned = _pd(perks.perk_assignment_job(spark, sf_dir))
    assert int(dist["user_count"].sum()) == len(assigned)
    assert math.isclose(float(dist["share"].sum()), 1.0, rel_tol=1e-9)


def test_segments_are_a_kmeans_fixed_point(spark, sf_dir):
    z = _pd(segments.standardize_job(spark, sf_dir)).set_index("user_id")
    labels = _pd(segments.customer_segments_job(spark, sf_dir)).set_index("user_id")["cluster"]
    assert labels.index.is_unique and set(labels.index) == set(z.index)
    assert labels.nunique() <= 5
    x = z.loc[labels.index].to_numpy(dtype=float)
    means = {c: x[labels.to_numpy() == c].mean(axis=0) for c in sorted(labels.unique())}
    for xi, c in zip(x, labels.to_numpy()):
        own = ((xi - means[c]) ** 2).sum()
        best = min(((xi - m) ** 2).sum() for m in means.values())
        assert own <= best * (1 + 1e-6) + 1e-9


def test_cluster_box_stats_match_numpy(spark, sf_dir):
    prepared = _pd(segments.prepared_features_job(spark, sf_dir))
    labels = _pd(segments.customer_segments_job(spark, sf_dir))
    stats = _pd(segments.cluster_box_stats_job(spark, sf_dir))
    j = prepared.merge(labels, on="user_id")
    for _, r in stats.iterrows():
        v = np.sort(j.loc[j["cluster"] == r["cluster"], r["feature"]].astype(float).to_numpy())
        q1, med, q3 = np.quantile(v, [0.25, 0.5, 0.75])
        assert r["n"] == len(v)
        for a, b in ((r["q1"], q1), (r["median"], med), (r["q3"], q3)):
            assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert math.isclose(r["lower_whisker"], v[v >= lo].min(), rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(r["upper_whisker"], v[v <= hi].max(), rel_tol=1e-9, abs_tol=1e-12)


def test_box_stats_worked_example(spark):
    long = spark.createDataFrame(
        [(0, "f", 1, float(v)) for v in (1, 2, 3, 4, 100)], "cluster int, feature string, user_id int, value double"
    )
    r = segments.box_stats(long).collect()[0]
    assert (r["q1"], r["median"], r["q3"], r["lower_whisker"], r["upper_whisker"]) == (2.0, 3.0, 4.0, 1.0, 4.0)


def test_feature_export_round_trip(spark, sf_dir):
    exported = segments.user_features_export_job(spark, sf_dir)
    original = travel.user_features_job(spark, sf_dir)
    assert exported.columns == original.columns
    assert exported.exceptAll(original).count() == 0
    assert original.exceptAll(exported).count() == 0


def test_head_and_sample_rows(spark, sf_dir):
    features = _pd(segments.prepared_features_job(spark, sf_dir)).set_index("user_id")
    head = _pd(segments.head_rows_job(spark, sf_dir))
    assert list(head["user_id"]) == sorted(features.index)[:5]
    sample = _pd(segments.sample_rows_job(spark, sf_dir))
    again = _pd(segments.sample_rows_job(spark, sf_dir))
    assert len(sample) == 5 and sample["user_id"].is_unique
    assert set(sample["user_id"]) <= set(features.index)
    assert list(sample["user_id"]) == list(again["user_id"])


def test_table_profile_matches_pandas(spark, sf_dir):
    prof = _pd(profile.table_profile_job(spark, sf_dir))
    for name in ("sessions", "users", "ab_activity"):
        frame = pd.read_parquet(f"{sf_dir}/{name}.parquet")
        rows = prof[prof["table_name"] == name].sort_values("column_position")
        assert list(rows["column_name"]) == TABLES[name].fieldNames()
        assert (rows["row_count"] == len(frame)).all()
        for _, r in rows.iterrows():
            assert r["non_null_count"] == int(frame[r["column_name"]].notna().sum())
            assert r["data_type"] == TABLES[name][r["column_name"]].dataType.simpleString()


def test_ingest_counts_add_up(spark, odd_dir):
    out = _pd(ingest.ingest_travel_tables_job(spark, odd_dir)).set_index("table_name")
    for name in ("sessions", "users", "hotels", "flights"):
        frame = pd.read_parquet(f"{odd_dir}/{name}.parquet")
        distinct = len(frame.drop_duplicates())
        r = out.loc[name]
        assert r["rows_read"] == len(frame)
        assert r["rows_repeated"] == len(frame) - distinct
        assert r["rows_written"] + r["rows_quarantined"] == distinct


def test_funnel_dropoff_from_funnel(spark, sf_dir):
    f = _pd(funnel.ride_funnel_job(spark, sf_dir)).groupby("funnel_step")[["user_count", "ride_count"]].sum()
    d = _pd(funnel.funnel_dropoff_job(spark, sf_dir)).set_index("funnel_step")
    for step in range(7):
        assert d.loc[step, "user_count"] == f.loc[step, "user_count"]
        if step > 0:
            want = f.loc[step, "user_count"] / f.loc[step - 1, "user_count"]
            assert math.isclose(d.loc[step, "user_conv_prev"], want, rel_tol=1e-12)
            assert math.isclose(d.loc[step, "user_dropoff"], 1 - want, rel_tol=1e-9, abs_tol=1e-12)
    assert pd.isna(d.loc[0, "user_conv_prev"]) and pd.isna(d.loc[1, "ride_conv_first"])


def test_ab_impact_from_metrics(spark, sf_dir):
    m = _pd(experiments.ab_metrics_job(spark, sf_dir)).set_index("arm")
    imp = _pd(experiments.ab_impact_job(spark, sf_dir)).set_index("metric")
    a, b = m.loc["A"], m.loc["B"]
    pa, pb, na, nb = a["conversion_rate"], b["conversion_rate"], a["users"], b["users"]
    q = (a["buyers"] + b["buyers"]) / (na + nb)
    diff = pb - pa
    stat = diff / math.sqrt(q * (1 - q) * (1 / na + 1 / nb))
    se = math.sqrt(pa * (1 - pa) / na + pb * (1 - pb) / nb)
    r = imp.loc["conversion_rate"]
    assert math.isclose(r["difference"], diff, rel_tol=1e-9)
    assert math.isclose(r["statistic"], stat, rel_tol=1e-9)
    assert math.isclose(r["ci_low"], diff - 1.959964 * se, rel_tol=1e-9)
    assert math.isclose(r["p_value"], math.erfc(abs(stat) / math.sqrt(2)), rel_tol=1e-9)
    s = imp.loc["mean_spend"]
    se_s = math.sqrt(a["var_spend"] / na + b["var_spend"] / nb)
    assert math.isclose(s["statistic"], (b["mean_spend"] - a["mean_spend"]) / se_s, rel_tol=1e-9)


def test_approximate_jobs_are_close(spark, sf_dir):
    exact = _pd(rides.wait_times_job(spark, sf_dir)).set_index("request_hour")
    approx = _pd(rides.approx_wait_percentiles_job(spark, sf_dir)).set_index("request_hour")
    spread = (exact["p90_wait_s"] - exact["median_wait_s"]).abs().max()
    assert ((approx["median_wait_s"] - exact["median_wait_s"]).abs() <= spread).all()
    ef = _pd(funnel.ride_funnel_job(spark, sf_dir))
    af = _pd(funnel.approx_funnel_counts_job(spark, sf_dir))
    keys = ["funnel_step", "platform", "age_range", "download_dt"]
    j = ef.merge(af, on=keys, suffixes=("", "_a"))
    assert len(j) == len(ef)
    assert ((j["user_count_a"] - j["user_count"]).abs() <= 0.05 * j["user_count"] + 0.5).all()


def test_gender_value_counts_from_features(spark, sf_dir):
    features = _pd(travel.user_features_job(spark, sf_dir))
    counts = _pd(segments.gender_value_counts_job(spark, sf_dir)).set_index("gender")["user_count"]
    want = features["gender"].dropna().value_counts()
    assert counts.sort_index().to_dict() == want.sort_index().to_dict()


def test_activity_cohort_boundaries(spark):
    # Made-up sessions: one user with exactly 8 in-window sessions, one with 7,
    # one session a microsecond before the window, and a repeated row.
    rows = []
    for i in range(8):
        rows.append((f"a{i}", 1, f"2023-01-0{4 + (i % 5)} 00:00:00"))
    rows.append(("a0", 1, "2023-01-04 00:00:00"))
    for i in range(7):
        rows.append((f"b{i}", 2, "2023-02-01 10:00:00"))
    rows.append(("b7", 2, "2023-01-03 23:59:59.999999"))
    df = spark.createDataFrame(rows, "session_id string, user_id bigint, ts string").selectExpr(
        "session_id", "user_id", "CAST(ts AS TIMESTAMP_NTZ) AS session_start"
    )
    out = travel.cohort(df).collect()
    assert {r["user_id"] for r in out} == {1}
    assert len(out) == 8 and all(r["num_sessions"] == 8 for r in out)


def test_user_demographics_leap_day(spark):
    df = spark.createDataFrame(
        [(1, "2000-02-29"), (2, "2000-08-01"), (3, "2000-08-02"), (4, None)], "user_id bigint, b string"
    ).selectExpr(
        "user_id", "CAST(b AS DATE) AS birthdate", "'F' AS gender", "true AS married", "false AS has_children"
    )
    ages = {r["user_id"]: r["age"] for r in travel.user_demographics(df).collect()}
    assert ages == {1: 23, 2: 23, 3: 22, 4: None}


def test_duckdb_helper_reads_tables(sf_dir):
    cols, rows = duckdb_rows(sf_dir, "SELECT count(*) AS n FROM sessions")
    assert cols == ["n"] and rows[0][0] > 0


def test_fingerprint_detects_a_changed_value(spark):
    a = spark.createDataFrame([(1, 0.5, "x"), (2, None, "y")], "k int, v double, s string")
    b = spark.createDataFrame([(2, None, "y"), (1, 0.5, "x")], "k int, v double, s string")
    c = spark.createDataFrame([(1, 0.5000001, "x"), (2, None, "y")], "k int, v double, s string")
    assert segments._fingerprint(a) == segments._fingerprint(b)
    assert segments._fingerprint(a) != segments._fingerprint(c)


def test_feature_correlation_matches_numpy(spark, sf_dir):
    prepared = _pd(segments.prepared_features_job(spark, sf_dir))
    got = _pd(segments.feature_correlation_job(spark, sf_dir))
    assert len(got) == len(segments.PROFILED) ** 2
    x = prepared[segments.PROFILED].astype(float)
    for _, r in got.iterrows():
        a, b = x[r["feature_a"]].to_numpy(), x[r["feature_b"]].to_numpy()
        if a.std() == 0 or b.std() == 0:
            assert pd.isna(r["r"])
        else:
            assert math.isclose(r["r"], float(np.corrcoef(a, b)[0, 1]), rel_tol=1e-9, abs_tol=1e-12)
