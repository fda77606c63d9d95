"""Running totals, next events, payments, resampling, chi-square tails and segment counts against brute force, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortix.functions.stats import chi_square_p, upper_gamma_share
from cohortix.operators.kmeans_sweep import fit_range
from cohortix.operators.timeline import next_event, running_totals
from cohortix.plans import bookings, experiment_checks, payments, ride_load, riders, segment_count

START = dt.datetime(2023, 1, 30, 23, 58)


def _moments(rng, n: int, minutes: int) -> list[dt.datetime]:
    """Times on a coarse grid, so that many are equal or lie on the border of a minute, hour or day."""
    return [START + dt.timedelta(seconds=30 * int(i)) for i in rng.integers(0, 2 * minutes, n)]


def test_running_totals(spark):
    rng = np.random.default_rng(1)
    rows = [(t, int(rng.integers(-3, 4)), 1) for t in _moments(rng, 500, 4000)]
    got = running_totals(spark.createDataFrame(rows, "at timestamp_ntz, a long, b long"), "at", ["a", "b"]).collect()
    assert {r["at"]: (r.a, r.b) for r in got} == {t: (sum(a for u, a, _ in rows if u <= t), sum(u <= t for u, _, _ in rows)) for t, _, _ in rows}


def test_next_event(spark):
    rng = np.random.default_rng(2)
    rows = [(i, int(rng.integers(0, 3)), t) for i, t in enumerate(_moments(rng, 300, 9000))]
    events = [(int(rng.integers(0, 4)), t) for t in _moments(rng, 40, 9000)] + [(r[1], r[2]) for r in rows[:10]]
    got = next_event(spark.createDataFrame(rows, "id int, k int, at timestamp_ntz"), spark.createDataFrame(events, "k int, at timestamp_ntz"), "k", "at", "next").collect()
    assert {r.id: r.next for r in got} == {i: min((e for q, e in events if q == k and e > t), default=None) for i, k, t in rows}
    assert len(got) == len(rows)


def test_rides_that_follow_each_other_never_overlap(spark):
    t = lambda minutes: START + dt.timedelta(minutes=minutes)
    rides = [(t(0), t(2), t(62), None), (t(1), t(62), t(200), None), (t(5), None, None, t(4)), (t(70), None, None, None), (t(90), None, None, t(90))]
    df = spark.createDataFrame(rides, "request_ts timestamp_ntz, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, cancel_ts timestamp_ntz")
    got = [(r.hour_start.hour, r.peak_waiting, r.peak_on_road) for r in ride_load.concurrent_rides(df).orderBy("hour_start").collect()]
    assert got == [(23, 2, 0), (0, 1, 1), (1, 0, 1), (2, 0, 1), (3, 0, 1)]
    assert ride_load.concurrent_rides(df.where("false")).count() == 0


def test_hotspots_hold_every_request_once(spark, sf_dir):
    rng = np.random.default_rng(3)
    spots = [f"{a} {b}" for a, b in rng.normal([52.5, 13.4], [0.05, 5], (800, 2))] + ["52.5 13.4"] * 200
    odd = [None, "", "here", "91 0", "0 181", "1 2 3", "90 180", "-90 -180", " +1.5\t-.5 ", "1,5 2", "nan 1", "0 0"]
    df = spark.createDataFrame([(s, START, START) for s in spots + odd], "pickup_location string, request_ts timestamp_ntz, accept_ts timestamp_ntz")
    zones = ride_load.pickup_hotspots(df).toPandas()
    located = zones[zones.level.notna()]
    assert zones.requests.sum() == len(spots) + len(odd) and located.requests.sum() == len(spots) + 4
    assert ((located.requests * 100 <= located.requests.sum()) | (located.level == 20)).all() and located.level.nunique() > 3
    assert ride_load.pickup_hotspots(df.where("false")).count() == 0


def test_visit_at_the_moment_of_a_booking_is_in_no_path(spark):
    t = lambda hours: START + dt.timedelta(hours=hours)
    rows = [("a", 1, t(0), False, 3), ("b", 1, t(24), True, 9), ("c", 1, t(24), False, 5), ("d", 1, t(30), False, 7), ("e", 1, t(48), True, 1), ("f", 1, t(48), True, 1), ("g", 2, t(1), True, 1)]
    df = spark.createDataFrame([(s, u, a, b, False, False, n) for s, u, a, b, n in rows], "session_id string, user_id long, session_start timestamp_ntz, flight_booked boolean, hotel_booked boolean, cancellation boolean, page_clicks int")
    got = {r.session_id: (r.previous_booking, r.path_sessions, r.path_clicks, r.days_to_book) for r in bookings.booking_paths(df).collect()}
    assert got == {"b": (None, 1, 3, 1.0), "e": (t(24), 1, 7, 0.75), "f": (t(24), 1, 7, 0.75), "g": (None, 0, 0, None)}


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_every_charge_is_in_the_ledger_or_set_aside(spark, request, folder, tmp_path):
    data_dir, out = request.getfixturevalue(folder), str(tmp_path / "out")
    ledger = payments.run_payment_reconciliation(spark, data_dir, out)
    apart = spark.read.parquet(f"{out}/set_aside")
    charges = spark.read.parquet(f"{data_dir}/ride_transactions.parquet").distinct()
    approved = F.sum(F.when(F.col("charge_status") == "Approved", F.col("purchase_amount_usd")))
    total = lambda df, column: df.agg(column).first()[0] or 0
    assert total(ledger, F.sum("paid_usd")) + total(apart, approved) == total(charges, approved)
    assert total(ledger, F.sum(F.col("approved_charges") + F.col("failed_charges"))) + apart.count() == charges.count()
    assert {r.reason for r in apart.select("reason").distinct().collect()} <= {"unknown ride", "ride not completed"}


def test_chi_square_tail(spark):
    known = [(3.841458820694124, 1, 0.05), (18.307038053275146, 10, 0.05), (0.0, 3, 1.0), (2.0, 2, math.exp(-1)), (50.0, 2, math.exp(-25)), (700.0, 1, math.erfc(350**0.5)), (1000.0, 1000, 0.49405)]
    got = spark.createDataFrame([(i, s, d) for i, (s, d, _) in enumerate(known)] + [(90, None, 1), (91, 1.0, 0), (92, 1.0, None)], "i int, s double, d int")
    got = {r.i: r.p for r in got.select("i", chi_square_p("s", "d").alias("p")).collect()}
    assert [got[i] for i in range(len(known))] == pytest.approx([p for *_, p in known], rel=1e-4, abs=0)
    assert got[0] == pytest.approx(0.05, rel=1e-12) and got[5] == pytest.approx(known[5][2], rel=1e-10)
    assert got[90] is got[91] is got[92] is None
    assert upper_gamma_share(0.5, 1e-12) == pytest.approx(1 - math.erf(1e-6), rel=1e-12)


def _spend(rng, n: int) -> list[tuple]:
    spend = [round(float(v), 2) if rng.random() < 0.3 else None for v in rng.exponential(40, n)]
    return [("AB"[i % 2], s is not None, s or 0.0) for i, s in enumerate(spend)]


def test_resampled_totals_match_numpy(spark):
    rows = _spend(np.random.default_rng(4), 300)
    df = spark.createDataFrame(rows, "arm string, buyer boolean, spend double").withColumn("spend", F.col("spend").cast("decimal(20,2)"))
    got = {(r.resample, r.arm): (r.users, r.buyers, r.cents) for r in experiment_checks.resampled_totals(df, 50).collect()}
    again = {(r.resample, r.arm): (r.users, r.buyers, r.cents) for r in experiment_checks.resampled_totals(df.repartition(7), 50).collect()}
    groups: dict = {}
    for arm, buyer, spend in rows:
        groups[arm, buyer, round(spend * 100)] = groups.get((arm, buyer, round(spend * 100)), 0) + 1
    expected = np.zeros((2, 50, 3), np.int64)
    for (arm, buyer, cents), n in groups.items():
        times = np.random.default_rng(["AB".index(arm), buyer, cents, 0]).poisson(n, 50)
        expected["AB".index(arm)] += np.outer(times, [1, buyer, cents])
    assert got == again == {(r, arm): tuple(expected["AB".index(arm)][r]) for r in range(50) for arm in "AB"}


def test_bootstrap_covers_like_resampling_users(spark, sf_dir):
    """The interval bounds lie where resampling each user on its own puts them."""
    users = experiment_checks.user_spend(*[spark.read.parquet(f"{sf_dir}/{n}.parquet") for n in ("ab_activity", "ab_assignments")], dimensions=()).toPandas()
    rng, a, b = np.random.default_rng(5), *(users[users.arm == arm].spend.astype(float).to_numpy() for arm in "AB")
    draw = lambda x: (lambda k: (k @ np.stack([x > 0, x], 1)) / k.sum(1, keepdims=True))(rng.poisson(1, (4000, len(x))))
    difference = draw(b) - draw(a)
    got = {r.metric: r for r in experiment_checks.ab_bootstrap_interval_job(spark, sf_dir).collect()}
    for i, metric in enumerate(("conversion_rate", "mean_spend")):
        beyond = (difference[:, i] < got[metric].difference_low).mean(), (difference[:, i] > got[metric].difference_high).mean()
        assert all(0.01 < share < 0.04 for share in beyond)
        assert got[metric].lift_low < got[metric].lift < got[metric].lift_high


def test_no_bounds_without_a_control_group(spark):
    assigned = spark.createDataFrame([(1, "B", None, None, None, dt.date(2023, 1, 25))], "user_id long, arm string, device string, country string, gender string, join_dt date")
    activity = spark.createDataFrame([], "user_id long, dt date, device string, spent decimal(10,2)")
    for r in experiment_checks.bootstrap_intervals(activity, assigned).collect():
        assert r.difference is r.difference_low is r.lift_high is None
    tests = {r.dimension: r for r in experiment_checks.balance_check(assigned).collect()}
    assert set(tests) == {"arm", "device", "country", "gender", "join_dt"} and tests["arm"].statistic == 1 and tests["device"].p_value is None


def test_waiting_curve(spark):
    t = lambda days: START + dt.timedelta(days=days)
    downloads = spark.createDataFrame([("a", "ios"), ("a", "ios"), ("b", None)], "app_download_key string, platform string")
    signups = spark.createDataFrame([(1, "a", t(0)), (2, "a", t(0)), (3, "a", t(1)), (4, "a", t(9)), (5, "b", t(2)), (6, "?", t(2))], "user_id long, session_id string, signup_ts timestamp_ntz")
    rides = spark.createDataFrame([(1, t(-1)), (1, t(4)), (2, t(3.5)), (2, t(8)), (3, None), (5, t(10))], "user_id long, dropoff_ts timestamp_ntz")
    got = {(r.platform, r.day): (r.at_risk, r.first_rides, r.censored, r.share_waiting) for r in riders.time_to_first_ride(downloads, signups, rides).collect()}
    assert got == {("ios", 0): (4, 1, 0, 0.75), ("ios", 1): (3, 0, 1, 0.75), ("ios", 3): (2, 1, 0, 0.375), ("ios", 9): (1, 0, 1, 0.375), (None, 8): (2, 1, 1, 0.5)}


def test_words_of_reviews(spark):
    reviews = [(1, 1, "  Très BIEN!! très "), (1, 1, "  Très BIEN!! très "), (2, 5, "bien 😀bien l'été_x2y"), (3, 3, "meh"), (4, 2, None), (5, 4, "!!"), (6, 2, "́a")]
    got = {r.word: (r.bad_reviews, r.good_reviews, r.lift) for r in riders.review_terms(spark.createDataFrame(reviews, "review_id int, rating int, review string")).collect()}
    assert got == {"très": (1, 0, None), "très": (1, 0, None), "bien": (1, 1, 1.0), "l": (0, 1, 0.0), "été": (0, 1, 0.0), "x": (0, 1, 0.0), "y": (0, 1, 0.0), "a": (1, 0, None)}


def test_more_segments_never_fit_worse(spark):
    rng = np.random.default_rng(6)
    points = np.concatenate([rng.normal(c, 0.1, (60, 3)) for c in ([0, 0, 0], [5, 0, 0], [0, 5, 0])] + [[[40.0, 40, 40]]])
    df = spark.createDataFrame(points.tolist(), "x double, y double, z double")
    rows = segment_count.segment_count_choice(df, ["x", "y", "z"]).orderBy("k").collect()
    assert [r.k for r in rows] == list(range(2, 11))
    for before, r in zip([None, *rows], rows):
        distance = np.sqrt(((points[:, None] - np.array(r.centers)) ** 2).sum(2))
        nearest, ordered = distance.argmin(1), np.sort(distance, 1)
        assert r.inertia == pytest.approx((ordered[:, 0] ** 2).sum()) and (before is None or r.inertia <= before.inertia)
        assert r.silhouette == pytest.approx((1 - ordered[:, 0] / ordered[:, 1]).mean())
        assert all(np.allclose(points[nearest == i].mean(0), c) for i, c in enumerate(r.centers))
    assert rows[2].silhouette == max(r.silhouette for r in rows)
    assert segment_count.segment_count_choice(df.limit(1), ["x", "y", "z"]).count() == 0
    assert len(fit_range(df.limit(3), ["x", "y", "z"], 3, 3)[3]) == 3
