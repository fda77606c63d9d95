"""Demand and return forecasts, trips with records that disagree, and placed customers, on test tables and small made-up ones."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortix.operators.scaling import attach_row
from cohortix.plans import forecasts, new_customers, segments, travel, trips
from cohortix.sources.tables import load

HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)


def _expected(times: list[dt.datetime]) -> dict[dt.datetime, tuple[int | None, float]]:
    """The forecast by plain counting: the number of the week before, dealt out by earlier weeks' shares."""
    midnight = dt.datetime.combine(max(times).date(), dt.time()) + DAY
    start, out = midnight, {}
    while start >= min(times) + 14 * DAY:
        past = [t for t in times if t < start]
        last = sum(t >= start - 7 * DAY for t in past)
        for h in range(168):
            at = start + h * HOUR
            of_hour = sum(t.hour == at.hour for t in past)
            of_slot = sum((t.hour, t.weekday()) == (at.hour, at.weekday()) for t in past)
            share = (of_slot + 24 * (of_hour + 1) / (len(past) + 24)) / (len(past) + 168)
            out[at] = (sum(at <= t < at + HOUR for t in times) if start < midnight else None, last * share)
        start -= 7 * DAY
    return out


def test_demand_forecast_matches_plain_counting(spark):
    rng = np.random.default_rng(4)
    begin = dt.datetime(2021, 2, 3, 17, 20)
    times = [begin + dt.timedelta(minutes=int(m)) for m in rng.integers(0, 33 * 1440, 150)] + [begin]
    df = spark.createDataFrame([(t,) for t in times] + [(None,)], "request_ts timestamp_ntz")
    got = {r.hour_start: (r.requests, r.expected) for r in forecasts.demand_forecast(df).collect()}
    want = _expected(times)
    assert got.keys() == want.keys() and len(want) % 168 == 0
    assert all(got[h][0] == n and math.isclose(got[h][1], e, abs_tol=1e-12) for h, (n, e) in want.items())
    assert forecasts.demand_forecast(df.where("false")).count() == 0


def test_demand_forecast_beats_last_week_and_does_not_look_ahead(spark, sf_dir):
    rides = load(spark, sf_dir, "ride_requests")
    rows = forecasts.demand_forecast(rides).toPandas().set_index("hour_start")
    past = rows[rows.requests.notna()].astype(float)
    counts = rides.groupBy(F.date_trunc("hour", "request_ts").alias("h")).count().toPandas().set_index("h")["count"]
    week_before = counts.reindex(past.index - 7 * DAY, fill_value=0).to_numpy()
    assert ((past.requests - past.expected) ** 2).mean() < 0.8 * ((past.requests - week_before) ** 2).mean()
    assert rows.expected.notna().all() and (rows.expected >= 0).all() and rows.requests.isna().sum() == 168
    cut = past.index.min() + (len(past) // 336) * 7 * DAY
    latest = rides.orderBy(F.desc("request_ts")).limit(1)
    known = rides.where(F.col("request_ts") < F.lit(cut).cast("timestamp_ntz")).unionByName(latest)
    again = forecasts.demand_forecast(known).toPandas().set_index("hour_start").expected
    same = rows.index[rows.index < cut + 7 * DAY]
    assert len(same) > 168 and np.allclose(again[same], rows.expected[same], rtol=1e-12)


def test_return_forecast_is_better_than_the_overall_share(spark, sf_dir):
    rows = forecasts.return_forecast(load(spark, sf_dir, "sessions")).toPandas()
    p, share = rows.return_chance.clip(0.001, 0.999), rows.returned.mean()
    loss = -np.log(np.where(rows.returned, p, 1 - p)).mean()
    assert len(rows) >= 500 and loss < -share * math.log(share) - (1 - share) * math.log(1 - share)


def test_return_forecast_without_earlier_months(spark):
    rows = [("a", 1, dt.datetime(2023, 1, 5)), ("b", 1, dt.datetime(2023, 2, 1)), ("b", 1, dt.datetime(2023, 2, 1)), ("c", 2, dt.datetime(2023, 1, 31)), ("d", 3, dt.datetime(2023, 2, 2))]
    df = spark.createDataFrame(rows, "session_id string, user_id long, session_start timestamp_ntz")
    assert sorted(map(tuple, forecasts.return_forecast(df).collect())) == [(1, 1, True, 0.5), (2, 1, False, 0.5)]
    assert forecasts.return_forecast(df.where("false")).count() == 0


def test_trips_set_aside_name_the_wrong_record(spark, sf_dir):
    ledger, apart = trips.trip_ledger(*[load(spark, sf_dir, n) for n in ("sessions", "hotels", "flights")])
    sessions = load(spark, sf_dir, "sessions")
    some = [r.trip_id for r in ledger.where("outcome = 'kept'").orderBy("trip_id").limit(2).collect()]
    flights, hotels = load(spark, sf_dir, "flights"), load(spark, sf_dir, "hotels")
    without = F.col("trip_id").isin(some)
    changed, wrong = trips.trip_ledger(sessions.where(~F.coalesce(without, F.lit(False))), hotels, flights)
    got = {r.trip_id: (r.outcome, r.record, r.problem) for r in wrong.where(without).collect()}
    assert got == {t: ("unbooked", "booking", "missing") for t in some}
    _, wrong = trips.trip_ledger(sessions, hotels.where(~without), flights.where(~without))
    got = {(r.trip_id, r.record) for r in wrong.where(without & (F.col("problem") == "missing")).collect()}
    had = {(r.trip_id, n) for n, df in (("hotel", hotels), ("flight", flights)) for r in df.where(without).collect()}
    assert got == had and had
    outcomes = ("unbooked", "mismatched")
    assert {r.trip_id for r in apart.collect()} == {r.trip_id for r in ledger.where(F.col("outcome").isin(*outcomes)).collect()}


@pytest.fixture(scope="module")
def kept(spark, small_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("segmentation"))
    return path, new_customers.run_new_customer_segments(spark, small_dir, path).toPandas().set_index("user_id")


def test_every_new_customer_is_placed(spark, small_dir, kept):
    counts = travel.session_counts_job(spark, small_dir).toPandas().set_index("user_id").iloc[:, 0]
    assert kept[1].num_sessions.to_dict() == counts[counts <= 7].to_dict()
    assert kept[1].cluster.notna().all() and (kept[1].distance > 0).all()


def test_kept_figures_put_cohort_users_in_their_own_segments(spark, small_dir, kept):
    t = travel.load_travel_tables(spark, small_dir)
    metrics = travel.user_metrics(travel.enriched_cohort(t))
    placed = new_customers.place_customers(metrics, t["users"], kept[0]).toPandas().set_index("user_id")
    prepared, z, assignment = segments.segmented_cohort(spark, small_dir)
    own = assignment.toPandas().set_index("user_id").cluster
    assert placed.cluster.to_dict() == own.to_dict()
    center = attach_row(z, segments.cluster_centers(z, assignment).where("cluster = 0").agg(F.first("center").alias("center"))).join(assignment.where("cluster = 0"), "user_id").toPandas()
    want = np.sqrt(((center[[f"z_{c}" for c in travel.FEATURE_COLUMNS]].to_numpy(float) - np.array(center.center.tolist())) ** 2).sum(1))
    assert np.allclose(placed.distance[center.user_id], want)


def test_a_customer_is_placed_alike_alone(spark, small_dir, kept):
    t = travel.load_travel_tables(spark, small_dir)
    one = int(kept[1].index.min())
    metrics = travel.user_metrics(travel.enriched_cohort({**t, "sessions": t["sessions"].where(F.col("user_id") == one)}, more_than=0))
    row = new_customers.place_customers(metrics, t["users"], kept[0]).first()
    assert (row.cluster, row.num_sessions) == (kept[1].cluster[one], kept[1].num_sessions[one]) and math.isclose(row.distance, kept[1].distance[one])


def test_without_a_cohort_nobody_has_a_segment(spark, small_dir, tmp_path):
    t = travel.load_travel_tables(spark, small_dir)
    few = tmp_path / "tables"
    for name, df in t.items():
        (df.dropDuplicates(["user_id"]) if name == "sessions" else df).write.parquet(f"{few}/{name}.parquet")
    rows = new_customers.run_new_customer_segments(spark, str(few), str(tmp_path / "kept")).collect()
    assert rows and all(r.cluster is None and r.distance is None for r in rows)
