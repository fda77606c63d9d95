"""What led to each travel booking: the customer's visits since their booking before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortix.functions.dates import duration_micros
from cohortix.operators.timeline import next_event
from cohortix.plans.travel import distinct_sessions
from cohortix.sources.tables import load
from cohortix.sources.workspace import materialize

DAY_MICROS = 86_400_000_000


def booking_paths(sessions: DataFrame) -> DataFrame:
    """One row per booking with the browsing visits between it and the customer's booking before.

    Visits look for the next booking instead of bookings looking back,
    so every visit is counted once. Visits are then reduced to one row for
    each booking time. Bookings of one customer at the same moment share a path; a
    visit at the very moment of a booking is in no path.
    """
    s = distinct_sessions(sessions.select("session_id", "user_id", "session_start", "flight_booked", "hotel_booked", "cancellation", "page_clicks"))
    booked, cancelled = F.col("flight_booked") | F.col("hotel_booked"), F.col("cancellation")
    bookings = materialize(s.where(~cancelled & booked).select("session_id", "user_id", "session_start"), "bookings")
    visits = s.where(~cancelled & ~booked).select("user_id", "session_start", "page_clicks")
    times = bookings.select("user_id", "session_start").distinct()
    previous = next_event(times, times, "user_id", "session_start", "next").where("next is not null")
    previous = previous.select("user_id", F.col("session_start").alias("previous_booking"), F.col("next").alias("session_start"))
    apart = visits.join(times, ["user_id", "session_start"], "left_anti")
    paths = (
        next_event(apart, times, "user_id", "session_start", "next")
        .where("next is not null")
        .groupBy("user_id", F.col("next").alias("session_start"))
        .agg(F.count(F.lit(1)).alias("path_sessions"), F.sum("page_clicks").alias("path_clicks"), F.min("session_start").alias("first_visit"))
    )
    found = bookings.join(previous, ["user_id", "session_start"], "left").join(paths, ["user_id", "session_start"], "left")
    return found.select(
        "session_id",
        "user_id",
        "session_start",
        "previous_booking",
        F.coalesce("path_sessions", F.lit(0)).alias("path_sessions"),
        F.coalesce("path_clicks", F.lit(0)).alias("path_clicks"),
        "first_visit",
        (duration_micros("first_visit", "session_start") / F.lit(DAY_MICROS)).cast("double").alias("days_to_book"),
    )


def booking_paths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The path to every booking."""
    return booking_paths(load(spark, data_dir, "sessions"))


BOOKING_PATHS_SQL = """
WITH s AS (SELECT DISTINCT session_id, user_id, session_start, flight_booked OR hotel_booked AS booked, page_clicks FROM sessions WHERE NOT cancellation),
b AS (SELECT s.*, (SELECT max(p.session_start) FROM s p WHERE p.booked AND p.user_id = s.user_id AND p.session_start < s.session_start) AS previous_booking
      FROM s WHERE booked)
SELECT b.session_id, b.user_id, b.session_start, b.previous_booking, count(v.session_id) AS path_sessions, coalesce(sum(v.page_clicks), 0) AS path_clicks,
       min(v.session_start) AS first_visit, (epoch_us(b.session_start) - epoch_us(min(v.session_start))) / 86400e6 AS days_to_book
FROM b LEFT JOIN s v ON NOT v.booked AND v.user_id = b.user_id AND v.session_start < b.session_start
                        AND (b.previous_booking IS NULL OR v.session_start > b.previous_booking)
GROUP BY b.session_id, b.user_id, b.session_start, b.previous_booking
"""
