"""Each query against SQL that states its result, over the test tables and the odd-row copy."""

from __future__ import annotations

import pytest

from cohortix.plans import bookings, experiment_checks, experiments, forecasts, funnel, payments, perks, ride_load, riders, rides, travel, trips
from tests.compare import assert_same_rows

CASES = {
    "hourly_demand": (rides.hourly_demand_job, rides.HOURLY_DEMAND_SQL),
    "wait_times": (rides.wait_times_job, rides.WAIT_TIMES_SQL),
    "wait_cancellation": (rides.wait_cancellation_job, rides.WAIT_CANCELLATION_SQL),
    "driver_load": (rides.driver_load_job, rides.DRIVER_LOAD_SQL),
    "driver_wait_tiers": (rides.driver_wait_tiers_job, rides.DRIVER_WAIT_TIERS_SQL),
    "review_ratings": (rides.review_ratings_job, rides.REVIEW_RATINGS_SQL),
    "funnel_totals": (funnel.funnel_totals_job, funnel.FUNNEL_TOTALS_SQL),
    "ride_funnel": (funnel.ride_funnel_job, funnel.RIDE_FUNNEL_SQL),
    "ride_journey": (funnel.ride_journey_job, funnel.RIDE_JOURNEY_SQL),
    "funnel_by_segment": (funnel.funnel_by_segment_job, funnel.FUNNEL_BY_SEGMENT_SQL),
    "ab_metrics": (experiments.ab_metrics_job, experiments.AB_METRICS_SQL),
    "ab_daily_metrics": (experiments.ab_daily_metrics_job, experiments.AB_DAILY_METRICS_SQL),
    "ab_segment_metrics": (experiments.ab_segment_metrics_job, experiments.AB_SEGMENT_METRICS_SQL),
    "ab_spend_quantiles": (experiments.ab_spend_quantiles_job, experiments.AB_SPEND_QUANTILES_SQL),
    "filter_since": (travel.filter_since_job, travel.FILTER_SINCE_SQL),
    "session_hourly_activity": (travel.session_hourly_activity_job, travel.SESSION_HOURLY_ACTIVITY_SQL),
    "session_counts": (travel.session_counts_job, travel.SESSION_COUNTS_SQL),
    "activity_cohort": (travel.activity_cohort_job, travel.ACTIVITY_COHORT_SQL),
    "cohort_summary": (travel.cohort_summary_job, travel.COHORT_SUMMARY_SQL),
    "signup_retention": (travel.signup_retention_job, travel.SIGNUP_RETENTION_SQL),
    "user_booking_metrics": (travel.user_booking_metrics_job, travel.USER_BOOKING_METRICS_SQL),
    "session_flags": (travel.session_flags_job, travel.SESSION_FLAGS_SQL),
    "user_discount_metrics": (travel.user_discount_metrics_job, travel.USER_DISCOUNT_METRICS_SQL),
    "user_travel_metrics": (travel.user_travel_metrics_job, travel.USER_TRAVEL_METRICS_SQL),
    "user_features": (travel.user_features_job, travel.USER_FEATURES_SQL),
    "user_features_corrected": (travel.user_features_corrected_job, travel.USER_FEATURES_CORRECTED_SQL),
    "rule_scores": (perks.rule_scores_job, perks.RULE_SCORES_SQL),
    "user_demographics": (travel.user_demographics_job, travel.USER_DEMOGRAPHICS_SQL),
    "trip_distance": (travel.trip_distance_job, travel.TRIP_DISTANCE_SQL),
    "lifetime_spend": (travel.lifetime_spend_job, travel.LIFETIME_SPEND_SQL),
    "session_enrich": (travel.session_enrich_job, travel.SESSION_ENRICH_SQL),
    "cohort_sessions": (travel.cohort_sessions_job, travel.COHORT_SESSIONS_SQL),
    "concurrent_rides": (ride_load.concurrent_rides_job, ride_load.CONCURRENT_RIDES_SQL),
    "pickup_hotspots": (ride_load.pickup_hotspots_job, ride_load.PICKUP_HOTSPOTS_SQL),
    "booking_paths": (bookings.booking_paths_job, bookings.BOOKING_PATHS_SQL),
    "payment_reconciliation": (payments.payment_reconciliation_job, payments.PAYMENT_RECONCILIATION_SQL),
    "time_to_first_ride": (riders.time_to_first_ride_job, riders.TIME_TO_FIRST_RIDE_SQL),
    "review_terms": (riders.review_terms_job, riders.REVIEW_TERMS_SQL),
    "ab_balance_check": (lambda spark, data_dir: experiment_checks.ab_balance_check_job(spark, data_dir).drop("p_value"), experiment_checks.AB_BALANCE_SQL),
    "trip_ledger": (trips.trip_ledger_job, trips.TRIP_LEDGER_SQL),
    "return_forecast": (forecasts.return_forecast_job, forecasts.RETURN_FORECAST_SQL),
    "rider_revenue_cohorts": (payments.rider_revenue_cohorts_job, payments.RIDER_REVENUE_COHORTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
