"""Travel-site activity cohort, session extract and behavioural features.

The cohort is the users with more than seven sessions since the study
start; their in-window sessions are enriched with user, hotel and flight
details and reduced to one feature row per user.

Plan shape: sessions are made distinct on session_id and filtered by date
(pushed into the scan), per-user counts are a partial aggregation joined
back on user_id, users join on the same key, and hotels and flights join on
trip_id with browsing sessions (NULL trip_id) routed around the join so they
do not pile into one partition. Whole-cohort minima and maxima come from one
aggregated bounds row broadcast back, never from an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortix.functions.dates import completed_years, duration_seconds, seconds_field
from cohortix.functions.geo import haversine_km
from cohortix.functions.numeric import half_up_mean_hundredths, int_div, safe_div
from cohortix.operators.cohort import activity_cohort, count_by, distinct_by, is_true, since
from cohortix.operators.joins import left_join_nullable_key
from cohortix.sources.workspace import materialize
from cohortix.operators.scaling import attach_row, bounds_row, with_bounds
from cohortix.sources.schemas import FLIGHTS, HOTELS, SESSIONS, TRAVEL_TABLES, USERS
from cohortix.sources.tables import load_many

# Study parameters: sessions count from this day; the cohort needs more than
# MORE_THAN of them; ages are taken on AS_OF.
STUDY_START = "2023-01-04"
MORE_THAN = 7
AS_OF = "2023-08-01"

SESSION_COLUMNS = [f.name for f in SESSIONS.fields]
USER_COLUMNS = [f.name for f in USERS.fields if f.name != "user_id"]
HOTEL_COLUMNS = [f.name for f in HOTELS.fields if f.name != "trip_id"]
FLIGHT_COLUMNS = [f.name for f in FLIGHTS.fields if f.name != "trip_id"]

FEATURE_COLUMNS = [
    "user_id",
    "num_trips",
    "num_sessions",
    "age",
    "gender",
    "married",
    "has_children",
    "session_intencity_index",
    "bargain_hunter_index",
    "hotel_hunter_index",
    "booking_scaled",
    "cancellation_rate_scaled",
    "avg_distance_traveled_scaled",
    "avg_night_scaled",
    "avg_rooms_scaled",
    "avg_bags_scaled",
    "avg_amount_spent_scaled",
]

SCALED = {
    "booking_rate": "booking_scaled",
    "cancellation_rate": "cancellation_rate_scaled",
    "avg_distance_traveled": "avg_distance_traveled_scaled",
    "avg_night": "avg_night_scaled",
    "avg_rooms": "avg_rooms_scaled",
    "avg_bags": "avg_bags_scaled",
    "avg_amount_spent": "avg_amount_spent_scaled",
}


def load_travel_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four travel tables, read with their declared schemas."""
    return load_many(spark, data_dir, TRAVEL_TABLES)


def distinct_sessions(sessions: DataFrame) -> DataFrame:
    """One row per session_id (equal session_ids are whole-row copies)."""
    return distinct_by(sessions, "session_id")


def filter_since(sessions: DataFrame, start: str = STUDY_START) -> DataFrame:
    """Distinct sessions starting at or after ``start``."""
    return distinct_sessions(since(sessions, "session_start", start))


def session_counts(sessions: DataFrame, start: str = STUDY_START) -> DataFrame:
    """In-window sessions per user (NULL user_id as its own row).

    Equal session_ids are whole-row copies, so the three columns needed are
    projected before de-duplicating and the scan reads only those.
    """
    keys = sessions.select("session_id", "user_id", "session_start")
    return count_by(filter_since(keys, start), ["user_id"], "num_sessions")


def cohort(
    sessions: DataFrame, start: str = STUDY_START, more_than: int = MORE_THAN, users: DataFrame | None = None
) -> DataFrame:
    """In-window sessions of users with more than ``more_than`` of them, plus ``num_sessions`` and columns of ``users``."""
    return activity_cohort(sessions, "user_id", "session_start", start, more_than, details=users)


def cohort_summary(sessions: DataFrame, start: str = STUDY_START, more_than: int = MORE_THAN) -> DataFrame:
    """One row: cohort size, its sessions, the spread of session counts, and all active users."""
    counts = session_counts(sessions, start).where(F.col("user_id").isNotNull())
    in_cohort = F.col("num_sessions") > more_than
    stats = counts.agg(
        F.count_if(in_cohort).alias("cohort_users"),
        F.coalesce(F.sum(F.when(in_cohort, F.col("num_sessions"))), F.lit(0)).cast("bigint").alias("cohort_sessions"),
        F.min(F.when(in_cohort, F.col("num_sessions"))).alias("min_sessions"),
        F.max(F.when(in_cohort, F.col("num_sessions"))).alias("max_sessions"),
        F.count(F.lit(1)).alias("in_window_users"),
    )
    at_max = counts.join(F.broadcast(stats.select("max_sessions")), F.col("num_sessions") == F.col("max_sessions"))
    n_max = at_max.agg(F.count(F.lit(1)).alias("users_at_max"))
    return attach_row(stats, n_max).select(
        "cohort_users", "cohort_sessions", "min_sessions", "max_sessions", "users_at_max", "in_window_users"
    )


def session_flags(cohort_sessions: DataFrame) -> DataFrame:
    """Per session: booking, cancellation and discount flags (never NULL) and duration."""
    return cohort_sessions.select(
        "session_id",
        (is_true("flight_booked") & is_true("hotel_booked")).alias("booked_both"),
        (is_true("flight_booked") | is_true("hotel_booked")).alias("booked_any"),
        is_true("cancellation").alias("cancelled"),
        (is_true("flight_discount") | is_true("hotel_discount")).alias("any_discount"),
        duration_seconds("session_start", "session_end").alias("duration_seconds"),
        seconds_field("session_start", "session_end").alias("seconds_field"),
    )


def session_hourly_activity(sessions: DataFrame, start: str = STUDY_START) -> DataFrame:
    """In-window sessions and new bookings per ISO day of week (1 = Monday) and hour of start.

    A booking session books a flight or a hotel and is not a cancellation
    (a cancellation repeats its booking's flags). Groups are at most
    7 x 24, so the aggregation is partial per task and tiny after the shuffle.
    """
    s = filter_since(
        sessions.select("session_id", "session_start", "flight_booked", "hotel_booked", "cancellation"), start
    )
    booked = (is_true("flight_booked") | is_true("hotel_booked")) & ~is_true("cancellation")
    out = s.groupBy(
        (F.weekday("session_start") + 1).cast("int").alias("day_of_week"),
        F.hour("session_start").cast("int").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(booked).alias("bookings"),
        F.count_if(booked & is_true("flight_booked")).alias("flight_bookings"),
        F.count_if(booked & is_true("hotel_booked")).alias("hotel_bookings"),
        F.count_if(is_true("cancellation")).alias("cancellations"),
    )
    return out.withColumn("booking_rate", safe_div("bookings", "sessions"))


def user_demographics(users: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per users row: age in completed years on ``as_of`` and the profile fields."""
    return users.select(
        "user_id", completed_years("birthdate", as_of).alias("age"), "gender", "married", "has_children"
    )


def enrich(sessions: DataFrame, users: DataFrame, hotels: DataFrame, flights: DataFrame) -> DataFrame:
    """Sessions with their user's, hotel's and flight's columns (NULL when nothing matches).

    Users, hotels and flights are unique on their keys, so no row is
    multiplied. NULL keys skip the join instead of hashing to one partition.
    """
    with_users = left_join_nullable_key(sessions, [users], "user_id")
    return left_join_nullable_key(with_users, [hotels, flights], "trip_id", "session_id")


def enriched_sessions(
    sessions: DataFrame,
    users: DataFrame,
    hotels: DataFrame,
    flights: DataFrame,
    start: str = STUDY_START,
    more_than: int = MORE_THAN,
) -> DataFrame:
    """Cohort sessions with ``num_sessions`` and their user's, hotel's and flight's columns.

    Users join the per-user counts, so the sessions themselves join on user_id only once.
    """
    return left_join_nullable_key(cohort(sessions, start, more_than, users), [hotels, flights], "trip_id", "session_id")


def session_enrich(sessions: DataFrame, users: DataFrame, hotels: DataFrame, flights: DataFrame) -> DataFrame:
    """Every distinct session, any date, with user, hotel and flight details."""
    out = enrich(distinct_sessions(sessions), users, hotels, flights)
    return out.select(*SESSION_COLUMNS, *USER_COLUMNS, *HOTEL_COLUMNS, *FLIGHT_COLUMNS)


def cohort_extract(
    sessions: DataFrame,
    users: DataFrame,
    hotels: DataFrame,
    flights: DataFrame,
    start: str = STUDY_START,
    more_than: int = MORE_THAN,
) -> DataFrame:
    """The 42-column extract: cohort sessions with session count and all details."""
    out = enriched_sessions(sessions, users, hotels, flights, start, more_than)
    rest = [c for c in SESSION_COLUMNS if c != "session_id"]
    return out.select("session_id", "num_sessions", *rest, *USER_COLUMNS, *HOTEL_COLUMNS, *FLIGHT_COLUMNS)


def with_trip_distance(df: DataFrame, name: str = "distance_km") -> DataFrame:
    """Adds the home-airport to destination-airport great-circle distance in km."""
    return df.withColumn(
        name,
        haversine_km("home_airport_lat", "home_airport_lon", "destination_airport_lat", "destination_airport_lon"),
    )


def trip_distance(sessions: DataFrame, users: DataFrame, flights: DataFrame) -> DataFrame:
    """Distance per distinct (trip_id, user_id) of sessions whose trip has a flight."""
    pairs = (
        sessions.where(F.col("trip_id").isNotNull())
        .select("trip_id", "user_id")
        .dropDuplicates()
        .join(flights.select("trip_id", "destination_airport_lat", "destination_airport_lon"), "trip_id", "inner")
    )
    coords = users.select("user_id", "home_airport_lat", "home_airport_lon")
    out = left_join_nullable_key(pairs, [coords], "user_id")
    return with_trip_distance(out).select("trip_id", "user_id", "distance_km")


def lifetime_spend(sessions: DataFrame, hotels: DataFrame, flights: DataFrame) -> DataFrame:
    """Mean spend per qualifying session over each user's whole history.

    Spend is fare x seats + room price x rooms x nights, for sessions whose
    five parts are all present. Sums stay exact decimals, so ``above_1000``
    is an exact ``sum > 1000 x count`` test. Sessions are counted per user and
    trip before the joins, so an account's many browsing sessions are one row there.
    """
    s = (
        sessions.where(F.col("user_id").isNotNull())
        .select("session_id", "user_id", "trip_id")
        .distinct()
        .groupBy("user_id", "trip_id")
        .agg(F.count(F.lit(1)).cast("int").alias("__sessions"))
    )
    trips = left_join_nullable_key(
        s, [hotels.select("trip_id", "hotel_per_room_usd", "rooms", "nights"), flights.select("trip_id", "base_fare_usd", "seats")], "trip_id"
    )
    spend = F.col("base_fare_usd") * F.col("seats") + F.col("hotel_per_room_usd") * F.col("rooms") * F.col("nights")
    per_user = trips.groupBy("user_id").agg(
        F.sum(spend * F.col("__sessions")).alias("__total"),
        F.coalesce(F.sum(F.when(spend.isNotNull(), F.col("__sessions"))), F.lit(0)).alias("__n"),
    )
    return per_user.select(
        "user_id",
        F.try_divide(F.col("__total").cast("double"), F.col("__n")).alias("avg_amount_spent"),
        F.coalesce(F.col("__total") > F.col("__n") * 1000, F.lit(False)).alias("above_1000"),
    )


def enriched_cohort(
    t: dict[str, DataFrame], start: str = STUDY_START, more_than: int = MORE_THAN
) -> DataFrame:
    """Cohort sessions joined to the columns the per-user metrics and rules need."""
    users = t["users"].select("user_id", "home_airport_lat", "home_airport_lon")
    hotels = t["hotels"].select("trip_id", "nights", "rooms", "hotel_per_room_usd")
    flights = t["flights"].select(
        "trip_id", "seats", "checked_bags", "destination_airport_lat", "destination_airport_lon", "base_fare_usd"
    )
    return with_trip_distance(enriched_sessions(t["sessions"], users, hotels, flights, start, more_than))


def _booking_aggregates() -> list[Column]:
    """The metrics that need session columns alone."""
    num_trips = F.count("trip_id")
    booked = F.count_if(is_true("flight_booked") | is_true("hotel_booked"))
    booked_both = F.count_if(is_true("flight_booked") & is_true("hotel_booked"))
    return [
        num_trips.alias("num_trips"),
        F.count(F.lit(1)).alias("num_sessions"),
        F.avg(seconds_field("session_start", "session_end")).alias("avg_session"),
        F.avg(duration_seconds("session_start", "session_end")).alias("avg_session_total"),
        F.when(num_trips > 0, safe_div(booked_both, booked)).alias("booking_rate"),
        F.when(num_trips > 0, safe_div(F.count_if(is_true("cancellation")), booked)).alias("cancellation_rate"),
    ]


def booking_metrics(cohort_sessions: DataFrame) -> DataFrame:
    """Trips, sessions, mean session length, booking and cancellation rate per user."""
    return cohort_sessions.groupBy("user_id").agg(*_booking_aggregates())


def user_metrics(enriched: DataFrame) -> DataFrame:
    """All per-user behavioural metrics in one aggregation over cohort sessions.

    Booking and cancellation rates divide by sessions that booked anything
    and are NULL for users without trips; discount depths are exact half-up
    roundings of the mean to two places; per-session means divide by all
    sessions, trips or not. A zero or NULL divisor gives NULL.
    """
    n = F.count(F.lit(1))
    flight_amt_units = F.sum((F.col("flight_discount_amount") * 100).cast("bigint"))
    hotel_amt_units = F.sum((F.col("hotel_discount_amount") * 100).cast("bigint"))
    flight_saving = F.sum(F.col("flight_discount_amount") * F.col("base_fare_usd"))
    hotel_saving = F.sum(F.col("hotel_per_room_usd") * F.col("rooms") * F.col("hotel_discount_amount"))
    package = F.col("base_fare_usd") + F.col("hotel_per_room_usd") * F.col("rooms")
    agg = enriched.groupBy("user_id").agg(
        *_booking_aggregates(),
        safe_div(F.count_if(is_true("flight_discount")), n).alias("discount_flight_proportion"),
        (half_up_mean_hundredths(flight_amt_units, F.count("flight_discount_amount"), 100) / 100.0).alias(
            "average_flight_discount"
        ),
        safe_div(flight_saving, F.sum("distance_km")).alias("ads"),
        safe_div(F.count_if(is_true("hotel_discount")), n).alias("discount_hotel_proportion"),
        (half_up_mean_hundredths(hotel_amt_units, F.count("hotel_discount_amount"), 100) / 100.0).alias(
            "average_hotel_discount"
        ),
        F.when(F.sum("nights") > 0, safe_div(hotel_saving, F.sum("nights"))).alias("ads_night"),
        safe_div(F.sum("distance_km"), n).alias("avg_distance_traveled"),
        safe_div(F.sum("nights"), n).alias("avg_night"),
        safe_div(F.sum("rooms"), n).alias("avg_rooms"),
        safe_div(F.sum("checked_bags"), n).alias("avg_bags"),
        safe_div(F.sum(package), F.count(package)).alias("avg_amount_spent"),
    )
    return agg


def _mx(c: str) -> Column:
    return F.try_divide(F.col(c) - F.col(f"min__{c}"), F.col(f"max__{c}") - F.col(f"min__{c}"))


def _with_length(metrics: DataFrame, corrected: bool) -> DataFrame:
    return metrics.withColumn("__len", F.col("avg_session_total" if corrected else "avg_session"))


def feature_bounds(metrics: DataFrame, corrected: bool = False) -> DataFrame:
    """The one row of smallest and largest metrics that the features are scaled by."""
    m = _with_length(metrics, corrected)
    return attach_row(
        bounds_row(m, ["ads", "ads_night", *SCALED]),
        m.agg(F.max("num_sessions").alias("max__num_sessions"), F.max("__len").alias("max____len")),
    )


def features_from_metrics(
    metrics: DataFrame, users: DataFrame, corrected: bool = False, as_of: str = AS_OF, bounds: DataFrame | None = None
) -> DataFrame:
    """The 17-column feature row per user from the per-user metrics.

    ``session_intencity_index`` is (sessions div largest sessions) x
    (seconds field mean / its largest value), with an integer division, so
    the index is non-zero only for the users with the most sessions; the
    segmentation features are defined this way. ``corrected=True`` uses the
    fractional session ratio and the mean total session length instead.
    ``bounds`` scales by the ``feature_bounds`` of other users.
    """
    x = with_bounds(_with_length(metrics, corrected), feature_bounds(metrics, corrected) if bounds is None else bounds)
    if corrected:
        ratio = safe_div("num_sessions", "max__num_sessions")
    else:
        ratio = int_div("num_sessions", "max__num_sessions").cast("double")
    derived = x.select(
        "user_id",
        "num_trips",
        "num_sessions",
        (ratio * F.try_divide(F.col("__len"), F.col("max____len"))).alias("session_intencity_index"),
        (F.col("discount_flight_proportion") * F.col("average_flight_discount") * _mx("ads")).alias(
            "bargain_hunter_index"
        ),
        (F.col("discount_hotel_proportion") * F.col("average_hotel_discount") * _mx("ads_night")).alias(
            "hotel_hunter_index"
        ),
        *[_mx(src).alias(dst) for src, dst in SCALED.items()],
    )
    demo = user_demographics(users, as_of)
    return derived.join(demo, "user_id", "left").select(*FEATURE_COLUMNS)


def user_features(t: dict[str, DataFrame], corrected: bool = False, start: str = STUDY_START,
                  more_than: int = MORE_THAN, as_of: str = AS_OF) -> DataFrame:
    """Behavioural feature rows for the cohort, the input to segmentation.

    The per-user metrics (one row per cohort user, far fewer rows than
    sessions) are written to the shared work folder: the scaling bounds and
    the feature rows both read them, so the session joins and aggregation
    run once instead of once per reader.
    """
    metrics = materialize(user_metrics(enriched_cohort(t, start, more_than)), "user_metrics")
    return features_from_metrics(metrics, t["users"], corrected, as_of)


BOOKING_COLUMNS = ["user_id", "num_trips", "num_sessions", "avg_session", "booking_rate", "cancellation_rate"]
DISCOUNT_COLUMNS = [
    "user_id",
    "discount_flight_proportion",
    "average_flight_discount",
    "ads",
    "discount_hotel_proportion",
    "average_hotel_discount",
    "ads_night",
]
TRAVEL_COLUMNS = ["user_id", "avg_distance_traveled", "avg_night", "avg_rooms", "avg_bags", "avg_amount_spent"]


def signup_retention(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Share of the users of each sign-up month who visit in each later calendar month.

    Months run to the last one with any session, active or not. Sessions are
    reduced to one row per user and month before the join, so a busy account costs a few rows.
    """
    month = lambda c: F.trunc(F.col(c).cast("date"), "month")
    people = users.select("user_id", month("sign_up_date").alias("signup_month")).dropna().distinct()
    visits = sessions.select("user_id", month("session_start").alias("activity_month")).dropna().distinct()
    active = visits.join(people, "user_id").groupBy("signup_month", "activity_month").agg(F.count(F.lit(1)).alias("__active"))
    span = sessions.agg(F.min(month("session_start")).alias("__first"), F.max(month("session_start")).alias("__last"))
    begin = F.greatest(F.add_months("signup_month", 1), "__first")
    months = F.when(begin <= F.col("__last"), F.sequence(begin, F.col("__last"), F.expr("INTERVAL 1 MONTH")))
    grid = attach_row(people.groupBy("signup_month").agg(F.count(F.lit(1)).alias("cohort_users")), span).select(
        "signup_month", F.explode(months).alias("activity_month"), "cohort_users"
    )
    return grid.join(active, ["signup_month", "activity_month"], "left").select(
        "signup_month",
        "activity_month",
        F.months_between("activity_month", "signup_month").cast("int").alias("months_since"),
        "cohort_users",
        F.coalesce("__active", F.lit(0)).cast("bigint").alias("active_users"),
        (F.coalesce("__active", F.lit(0)) / F.col("cohort_users")).alias("retention"),
    )


# Jobs over a folder of tables.

def filter_since_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sessions since the study start."""
    return filter_since(load_travel_tables(spark, data_dir)["sessions"])


def session_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-window sessions per user."""
    return session_counts(load_travel_tables(spark, data_dir)["sessions"])


def session_hourly_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-window sessions and bookings by day of week and hour."""
    return session_hourly_activity(load_travel_tables(spark, data_dir)["sessions"])


def activity_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort sessions with their user's session count."""
    sessions = load_travel_tables(spark, data_dir)["sessions"]
    c = cohort(sessions.select("session_id", "user_id", "trip_id", "session_start"))
    return c.select("session_id", "user_id", "trip_id", "session_start", "num_sessions")


def session_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags and durations of cohort sessions."""
    return session_flags(cohort(load_travel_tables(spark, data_dir)["sessions"]))


def user_demographics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and profile fields of every user."""
    return user_demographics(load_travel_tables(spark, data_dir)["users"])


def trip_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance per (trip, user)."""
    t = load_travel_tables(spark, data_dir)
    return trip_distance(t["sessions"], t["users"], t["flights"])


def lifetime_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-history mean spend per user."""
    t = load_travel_tables(spark, data_dir)
    return lifetime_spend(t["sessions"], t["hotels"], t["flights"])


def run_cohort_sessions(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Job: read the four travel tables, write the extract, return it ordered by user_id."""
    t = load_travel_tables(spark, input_dir)
    cohort_extract(t["sessions"], t["users"], t["hotels"], t["flights"]).write.mode("overwrite").parquet(output_dir)
    return spark.read.parquet(output_dir).orderBy("user_id", "session_id")


def cohort_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort extract, written to a fresh work folder."""
    from cohortix.sources.workspace import work_dir

    return run_cohort_sessions(spark, data_dir, work_dir(spark, "cohort_sessions"))


def session_enrich_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sessions with details."""
    t = load_travel_tables(spark, data_dir)
    return session_enrich(t["sessions"], t["users"], t["hotels"], t["flights"])


def cohort_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort size and session-count spread."""
    return cohort_summary(load_travel_tables(spark, data_dir)["sessions"])


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_metrics(enriched_cohort(load_travel_tables(spark, data_dir)))


def user_booking_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, sessions, session seconds field, booking and cancellation rates per cohort user.

    All users are reduced to one row before the cohort is chosen, so no session joins anything.
    """
    sessions = load_travel_tables(spark, data_dir)["sessions"]
    used = [
        "session_id", "user_id", "trip_id", "session_start", "session_end", "flight_booked", "hotel_booked", "cancellation",
    ]
    visits = distinct_sessions(filter_since(sessions.select(*used))).where(F.col("user_id").isNotNull())
    return booking_metrics(visits).where(F.col("num_sessions") > MORE_THAN).select(*BOOKING_COLUMNS)


def user_discount_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount use and savings per km and per night per cohort user."""
    return _metrics(spark, data_dir).select(*DISCOUNT_COLUMNS)


def user_travel_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance, nights, rooms, bags per session and package spend per cohort user."""
    return _metrics(spark, data_dir).select(*TRAVEL_COLUMNS)


def signup_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of travel customers by month of sign-up."""
    t = load_travel_tables(spark, data_dir)
    return signup_retention(t["users"], t["sessions"])


def run_user_features(spark: SparkSession, input_dir: str, output_dir: str, corrected: bool = False) -> DataFrame:
    """Job: read the four travel tables, write the feature table, return it."""
    user_features(load_travel_tables(spark, input_dir), corrected).write.mode("overwrite").parquet(output_dir)
    return spark.read.parquet(output_dir)


def user_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, written to a fresh work folder."""
    from cohortix.sources.workspace import work_dir

    return run_user_features(spark, data_dir, work_dir(spark, "user_features"))


def user_features_corrected_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with the corrected session intensity index."""
    return user_features(load_travel_tables(spark, data_dir), corrected=True)


# DuckDB SQL over the raw tables stating what each query returns. Equal
# session_ids are whole-row copies, so DISTINCT * keeps each session once.

_WINDOW_SQL = "SELECT DISTINCT * FROM sessions WHERE session_start >= TIMESTAMP '2023-01-04 00:00:00'"

FILTER_SINCE_SQL = _WINDOW_SQL

SESSION_COUNTS_SQL = f"SELECT user_id, count(*) AS num_sessions FROM ({_WINDOW_SQL}) GROUP BY user_id"

_COHORT_SQL = f"""
w AS ({_WINDOW_SQL} AND user_id IS NOT NULL),
c AS (SELECT user_id, count(*) AS num_sessions FROM w GROUP BY user_id HAVING count(*) > 7),
k AS (SELECT w.*, c.num_sessions FROM w JOIN c ON c.user_id = w.user_id)
"""

ACTIVITY_COHORT_SQL = f"WITH {_COHORT_SQL} SELECT session_id, user_id, trip_id, session_start, num_sessions FROM k"

COHORT_SUMMARY_SQL = f"""
WITH w AS ({_WINDOW_SQL} AND user_id IS NOT NULL),
c AS (SELECT user_id, count(*) AS n FROM w GROUP BY user_id)
SELECT count_if(n > 7) AS cohort_users,
       coalesce(sum(n) FILTER (WHERE n > 7), 0) AS cohort_sessions,
       min(n) FILTER (WHERE n > 7) AS min_sessions,
       max(n) FILTER (WHERE n > 7) AS max_sessions,
       count_if(n = (SELECT max(n) FROM c WHERE n > 7)) AS users_at_max,
       count(*) AS in_window_users
FROM c
"""

USER_DEMOGRAPHICS_SQL = """
SELECT user_id,
       CAST(2023 - year(birthdate)
            - CASE WHEN month(birthdate) > 8 OR (month(birthdate) = 8 AND day(birthdate) > 1) THEN 1 ELSE 0 END
            AS INTEGER) AS age,
       gender, married, has_children
FROM users
"""

_HALF_CHORD_SQL = """
pow(sin(radians(f.destination_airport_lat - u.home_airport_lat) / 2), 2)
+ cos(radians(u.home_airport_lat)) * cos(radians(f.destination_airport_lat))
  * pow(sin(radians(f.destination_airport_lon - u.home_airport_lon) / 2), 2)
"""

TRIP_DISTANCE_SQL = f"""
WITH p AS (SELECT DISTINCT s.trip_id, s.user_id FROM sessions s JOIN flights f ON f.trip_id = s.trip_id),
h AS (SELECT p.trip_id, p.user_id,
             {_HALF_CHORD_SQL} AS a
      FROM p JOIN flights f ON f.trip_id = p.trip_id LEFT JOIN users u ON u.user_id = p.user_id)
SELECT trip_id, user_id, 2 * 6371 * asin(sqrt(CASE WHEN a > 1 THEN 1 ELSE a END)) AS distance_km FROM h
"""

LIFETIME_SPEND_SQL = """
WITH s AS (SELECT DISTINCT * FROM sessions WHERE user_id IS NOT NULL),
x AS (SELECT s.user_id,
             CASE WHEN f.base_fare_usd IS NOT NULL AND f.seats IS NOT NULL AND h.hotel_per_room_usd IS NOT NULL
                       AND h.rooms IS NOT NULL AND h.nights IS NOT NULL
                  THEN f.base_fare_usd * f.seats + h.hotel_per_room_usd * h.rooms * h.nights END AS amount
      FROM s LEFT JOIN flights f ON f.trip_id = s.trip_id LEFT JOIN hotels h ON h.trip_id = s.trip_id)
SELECT user_id, CAST(avg(amount) AS DOUBLE) AS avg_amount_spent, coalesce(avg(amount) > 1000, false) AS above_1000
FROM x GROUP BY user_id
"""

_ENRICH_SQL = """
LEFT JOIN users u ON u.user_id = s.user_id
LEFT JOIN hotels h ON h.trip_id = s.trip_id
LEFT JOIN flights f ON f.trip_id = s.trip_id
"""

SESSION_ENRICH_SQL = (
    "SELECT s.*, u.* EXCLUDE (user_id), h.* EXCLUDE (trip_id), f.* EXCLUDE (trip_id) "
    "FROM (SELECT DISTINCT * FROM sessions) s" + _ENRICH_SQL
)

COHORT_SESSIONS_SQL = (
    f"WITH {_COHORT_SQL} SELECT s.*, u.* EXCLUDE (user_id), h.* EXCLUDE (trip_id), f.* EXCLUDE (trip_id) "
    "FROM k s" + _ENRICH_SQL
)

SIGNUP_RETENTION_SQL = """
WITH u AS (SELECT DISTINCT user_id, CAST(date_trunc('month', sign_up_date) AS DATE) AS signup_month FROM users
           WHERE user_id IS NOT NULL AND sign_up_date IS NOT NULL),
a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', session_start) AS DATE) AS activity_month FROM sessions),
m AS (SELECT CAST(unnest(generate_series(min(activity_month), max(activity_month), INTERVAL 1 MONTH)) AS DATE)
             AS activity_month FROM a),
c AS (SELECT signup_month, count(*) AS cohort_users FROM u GROUP BY signup_month)
SELECT c.signup_month, m.activity_month,
       CAST(date_diff('month', c.signup_month, m.activity_month) AS INTEGER) AS months_since,
       c.cohort_users, count(a.user_id) AS active_users, count(a.user_id) / c.cohort_users AS retention
FROM c JOIN m ON m.activity_month > c.signup_month
JOIN u ON u.signup_month = c.signup_month
LEFT JOIN a ON a.user_id = u.user_id AND a.activity_month = m.activity_month
GROUP BY c.signup_month, m.activity_month, c.cohort_users
"""

USER_BOOKING_METRICS_SQL = f"""
WITH {_COHORT_SQL},
x AS (SELECT *, epoch_us(session_end) - epoch_us(session_start) AS us,
             flight_booked IS TRUE OR hotel_booked IS TRUE AS any_booked,
             flight_booked IS TRUE AND hotel_booked IS TRUE AS both_booked FROM k)
SELECT user_id, count(trip_id) AS num_trips, count(*) AS num_sessions, avg((us % 60000000) / 1e6) AS avg_session,
       CASE WHEN count(trip_id) > 0 AND count_if(any_booked) > 0
            THEN count_if(both_booked) / count_if(any_booked) END AS booking_rate,
       CASE WHEN count(trip_id) > 0 AND count_if(any_booked) > 0
            THEN count_if(cancellation IS TRUE) / count_if(any_booked) END AS cancellation_rate
FROM x GROUP BY user_id
"""

SESSION_FLAGS_SQL = f"""
WITH {_COHORT_SQL},
x AS (SELECT *, epoch_us(session_end) - epoch_us(session_start) AS us FROM k)
SELECT session_id, flight_booked IS TRUE AND hotel_booked IS TRUE AS booked_both,
       flight_booked IS TRUE OR hotel_booked IS TRUE AS booked_any, cancellation IS TRUE AS cancelled,
       flight_discount IS TRUE OR hotel_discount IS TRUE AS any_discount,
       us / 1e6 AS duration_seconds, (us % 60000000) / 1e6 AS seconds_field
FROM x
"""

# Cohort sessions with their trip and its distance.
COHORT_TRIPS_SQL = f"""
{_COHORT_SQL},
g AS (SELECT k.*, h.nights, h.rooms, h.hotel_per_room_usd, f.base_fare_usd, f.checked_bags, {_HALF_CHORD_SQL} AS a
      FROM k LEFT JOIN users u ON u.user_id = k.user_id
      LEFT JOIN hotels h ON h.trip_id = k.trip_id LEFT JOIN flights f ON f.trip_id = k.trip_id),
e AS (SELECT * EXCLUDE (a), 2 * 6371 * asin(sqrt(CASE WHEN a > 1 THEN 1 ELSE a END)) AS km FROM g)
"""

USER_DISCOUNT_METRICS_SQL = f"""
WITH {COHORT_TRIPS_SQL},
x AS (SELECT *, CAST(flight_discount_amount * 100 AS BIGINT) AS flight_cents,
             CAST(hotel_discount_amount * 100 AS BIGINT) AS hotel_cents FROM e)
SELECT user_id,
       count_if(flight_discount IS TRUE) / count(*) AS discount_flight_proportion,
       (2 * sum(flight_cents) + count(flight_cents)) // nullif(2 * count(flight_cents), 0) / 100 AS average_flight_discount,
       CAST(sum(flight_discount_amount * base_fare_usd) AS DOUBLE) / nullif(sum(km), 0) AS ads,
       count_if(hotel_discount IS TRUE) / count(*) AS discount_hotel_proportion,
       (2 * sum(hotel_cents) + count(hotel_cents)) // nullif(2 * count(hotel_cents), 0) / 100 AS average_hotel_discount,
       CASE WHEN sum(nights) > 0
            THEN CAST(sum(hotel_per_room_usd * rooms * hotel_discount_amount) AS DOUBLE) / sum(nights) END AS ads_night
FROM x GROUP BY user_id
"""

USER_TRAVEL_METRICS_SQL = f"""
WITH {COHORT_TRIPS_SQL}
SELECT user_id, sum(km) / count(*) AS avg_distance_traveled, sum(nights) / count(*) AS avg_night,
       sum(rooms) / count(*) AS avg_rooms, sum(checked_bags) / count(*) AS avg_bags,
       avg(CAST(base_fare_usd + hotel_per_room_usd * rooms AS DOUBLE)) AS avg_amount_spent
FROM e GROUP BY user_id
"""


def _features_sql(intensity: str) -> str:
    """The feature rows, with the formula of the session intensity index."""
    scaled = lambda c: f"({c} - min({c}) OVER ()) / nullif(max({c}) OVER () - min({c}) OVER (), 0)"
    return f"""
WITH {_COHORT_SQL},
t AS (SELECT user_id, avg((epoch_us(session_end) - epoch_us(session_start)) / 1e6) AS avg_total FROM k GROUP BY user_id),
m AS (SELECT * FROM ({USER_BOOKING_METRICS_SQL}) JOIN ({USER_DISCOUNT_METRICS_SQL}) USING (user_id)
      JOIN ({USER_TRAVEL_METRICS_SQL}) USING (user_id) JOIN t USING (user_id))
SELECT m.user_id, num_trips, num_sessions, d.age, d.gender, d.married, d.has_children,
       {intensity} AS session_intencity_index,
       discount_flight_proportion * average_flight_discount * {scaled("ads")} AS bargain_hunter_index,
       discount_hotel_proportion * average_hotel_discount * {scaled("ads_night")} AS hotel_hunter_index,
       {scaled("booking_rate")} AS booking_scaled, {scaled("cancellation_rate")} AS cancellation_rate_scaled,
       {scaled("avg_distance_traveled")} AS avg_distance_traveled_scaled, {scaled("avg_night")} AS avg_night_scaled,
       {scaled("avg_rooms")} AS avg_rooms_scaled, {scaled("avg_bags")} AS avg_bags_scaled,
       {scaled("avg_amount_spent")} AS avg_amount_spent_scaled
FROM m LEFT JOIN ({USER_DEMOGRAPHICS_SQL}) d ON d.user_id = m.user_id
"""


USER_FEATURES_SQL = _features_sql("(num_sessions // max(num_sessions) OVER ()) * (avg_session / nullif(max(avg_session) OVER (), 0))")
USER_FEATURES_CORRECTED_SQL = _features_sql("(num_sessions / max(num_sessions) OVER ()) * (avg_total / nullif(max(avg_total) OVER (), 0))")

SESSION_HOURLY_ACTIVITY_SQL = f"""
WITH s AS ({_WINDOW_SQL}),
b AS (SELECT *, (flight_booked IS TRUE OR hotel_booked IS TRUE) AND NOT (cancellation IS TRUE) AS booked FROM s)
SELECT CAST(isodow(session_start) AS INTEGER) AS day_of_week, CAST(hour(session_start) AS INTEGER) AS hour,
       count(*) AS sessions, count_if(booked) AS bookings,
       count_if(booked AND flight_booked IS TRUE) AS flight_bookings,
       count_if(booked AND hotel_booked IS TRUE) AS hotel_bookings,
       count_if(cancellation IS TRUE) AS cancellations,
       count_if(booked) / count(*) AS booking_rate
FROM b GROUP BY 1, 2
"""
