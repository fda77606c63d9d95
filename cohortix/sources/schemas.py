"""Declared schemas of the eleven raw tables.

Reading with a declared schema (rather than inferring one) keeps column
types stable across files and lets Spark skip schema discovery on large
folders. Timestamps carry no zone, so they are ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MONEY = DecimalType(10, 2)
SHARE = DecimalType(3, 2)

APP_DOWNLOADS = _schema(
    ("app_download_key", StringType()),
    ("platform", StringType()),
    ("download_ts", TimestampNTZType()),
)

SIGNUPS = _schema(
    ("user_id", LongType()),
    ("session_id", StringType()),
    ("signup_ts", TimestampNTZType()),
    ("age_range", StringType()),
)

RIDE_REQUESTS = _schema(
    ("ride_id", LongType()),
    ("user_id", LongType()),
    ("driver_id", LongType()),
    ("request_ts", TimestampNTZType()),
    ("accept_ts", TimestampNTZType()),
    ("pickup_location", StringType()),
    ("destination_location", StringType()),
    ("pickup_ts", TimestampNTZType()),
    ("dropoff_ts", TimestampNTZType()),
    ("cancel_ts", TimestampNTZType()),
)

RIDE_TRANSACTIONS = _schema(
    ("ride_id", LongType()),
    ("purchase_amount_usd", MONEY),
    ("charge_status", StringType()),
    ("transaction_ts", TimestampNTZType()),
)

REVIEWS = _schema(
    ("review_id", LongType()),
    ("ride_id", LongType()),
    ("driver_id", LongType()),
    ("user_id", LongType()),
    ("rating", IntegerType()),
    ("review", StringType()),
)

USERS = _schema(
    ("user_id", LongType()),
    ("birthdate", DateType()),
    ("gender", StringType()),
    ("married", BooleanType()),
    ("has_children", BooleanType()),
    ("home_country", StringType()),
    ("home_city", StringType()),
    ("home_airport", StringType()),
    ("home_airport_lat", DoubleType()),
    ("home_airport_lon", DoubleType()),
    ("sign_up_date", DateType()),
)

SESSIONS = _schema(
    ("session_id", StringType()),
    ("user_id", LongType()),
    ("trip_id", StringType()),
    ("session_start", TimestampNTZType()),
    ("session_end", TimestampNTZType()),
    ("flight_discount", BooleanType()),
    ("hotel_discount", BooleanType()),
    ("flight_discount_amount", SHARE),
    ("hotel_discount_amount", SHARE),
    ("flight_booked", BooleanType()),
    ("hotel_booked", BooleanType()),
    ("page_clicks", IntegerType()),
    ("cancellation", BooleanType()),
)

HOTELS = _schema(
    ("trip_id", StringType()),
    ("hotel_name", StringType()),
    ("nights", IntegerType()),
    ("rooms", IntegerType()),
    ("check_in_time", TimestampNTZType()),
    ("check_out_time", TimestampNTZType()),
    ("hotel_per_room_usd", MONEY),
)

FLIGHTS = _schema(
    ("trip_id", StringType()),
    ("origin_airport", StringType()),
    ("destination", StringType()),
    ("destination_airport", StringType()),
    ("seats", IntegerType()),
    ("return_flight_booked", BooleanType()),
    ("departure_time", TimestampNTZType()),
    ("return_time", TimestampNTZType()),
    ("checked_bags", IntegerType()),
    ("trip_airline", StringType()),
    ("destination_airport_lat", DoubleType()),
    ("destination_airport_lon", DoubleType()),
    ("base_fare_usd", MONEY),
)

AB_ASSIGNMENTS = _schema(
    ("user_id", LongType()),
    ("arm", StringType()),
    ("join_dt", DateType()),
    ("device", StringType()),
    ("country", StringType()),
    ("gender", StringType()),
)

AB_ACTIVITY = _schema(
    ("user_id", LongType()),
    ("dt", DateType()),
    ("device", StringType()),
    ("spent", MONEY),
)

# Table name -> declared schema, in the order the studies introduce them.
TABLES: dict[str, StructType] = {
    "app_downloads": APP_DOWNLOADS,
    "signups": SIGNUPS,
    "ride_requests": RIDE_REQUESTS,
    "ride_transactions": RIDE_TRANSACTIONS,
    "reviews": REVIEWS,
    "users": USERS,
    "sessions": SESSIONS,
    "hotels": HOTELS,
    "flights": FLIGHTS,
    "ab_assignments": AB_ASSIGNMENTS,
    "ab_activity": AB_ACTIVITY,
}

RIDE_TABLES = ("app_downloads", "signups", "ride_requests", "ride_transactions", "reviews")
TRAVEL_TABLES = ("sessions", "users", "hotels", "flights")
AB_TABLES = ("ab_assignments", "ab_activity")
