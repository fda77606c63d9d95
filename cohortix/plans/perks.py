"""Perk scoring and assignment for the travel cohort.

Each cohort user gets five perk scores: the mean per session of rule
weights that hold, rounded half up to two places. Users are ranked on each
score across the cohort (ties share a rank), and the perk with the
strictly best rank is assigned; a tie for best means no preferred perk.
Ranks come from per-score histograms (at most 101 values each), not from a
global sort of user rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortix.operators.cohort import is_true
from cohortix.operators.ranking import best_rank_label, global_rank, rank_histogram
from cohortix.operators.scaling import attach_row
from cohortix.operators.scoring import rule_scores
from cohortix.plans.travel import (
    AS_OF,
    COHORT_TRIPS_SQL,
    LIFETIME_SPEND_SQL,
    MORE_THAN,
    STUDY_START,
    USER_DEMOGRAPHICS_SQL,
    enriched_sessions,
    lifetime_spend,
    load_travel_tables,
    user_demographics,
    with_trip_distance,
)
from cohortix.sources.workspace import materialize

PERKS = [
    "free_hotel_meals",
    "free_checked_bag",
    "no_cancellation_fee",
    "1_night_free_with_flight",
    "exclusive_discount",
]

# Display label of each perk, in perk order; the night perk's label says
# "Hotel" although its column says "flight".
PERK_LABELS = {
    "free_hotel_meals": "Free Hotel Meals",
    "free_checked_bag": "Free Checked Bag",
    "no_cancellation_fee": "No Cancellation Fee",
    "1_night_free_with_flight": "1 Night Free With Hotel",
    "exclusive_discount": "Exclusive Discount",
}
NO_PREFERENCE = "No Preferred Perk"

# Rule thresholds.
SENIOR_AGE = 56
LONG_TRIP_KM = 1000.0
BIG_SPENDER_USD = 1000


def perk_rules(long_trip_km: float = LONG_TRIP_KM, senior_age: int = SENIOR_AGE) -> dict[str, list[tuple[Column, str]]]:
    """The five perks' rules and weights, as predicates over enriched sessions."""
    both_booked = F.col("flight_booked") & F.col("hotel_booked")
    return {
        "free_hotel_meals": [
            (F.col("rooms") >= 2, "0.5"),
            (F.col("has_children"), "0.3"),
            (F.col("age") >= senior_age, "0.2"),
        ],
        "free_checked_bag": [
            (F.col("checked_bags") >= 2, "0.7"),
            (F.col("distance_km") > long_trip_km, "0.3"),
        ],
        "no_cancellation_fee": [
            (is_true("cancellation"), "0.5"),
            (both_booked, "0.5"),
        ],
        "1_night_free_with_flight": [
            (F.col("nights") < 2, "0.5"),
            (both_booked, "0.5"),
        ],
        "exclusive_discount": [
            (F.col("above_1000"), "0.5"),
            (F.col("flight_discount") | F.col("hotel_discount"), "0.5"),
        ],
    }


def scoring_sessions(t: dict[str, DataFrame], start: str = STUDY_START, more_than: int = MORE_THAN,
                     as_of: str = AS_OF) -> DataFrame:
    """Cohort sessions with every column the perk rules read.

    Whole-history spend is aggregated per user over all sessions and joined
    on user_id next to the user's demographics, before the trip join. A user
    may have sessions and spend without a profile row.
    """
    demo = user_demographics(t["users"], as_of).select("user_id", "age", "has_children")
    coords = t["users"].select("user_id", "home_airport_lat", "home_airport_lon")
    spend = lifetime_spend(t["sessions"], t["hotels"], t["flights"]).select("user_id", "above_1000")
    users = coords.join(demo, "user_id", "left").join(spend, "user_id", "full")
    hotels = t["hotels"].select("trip_id", "rooms", "nights")
    flights = t["flights"].select("trip_id", "checked_bags", "destination_airport_lat", "destination_airport_lon")
    return with_trip_distance(enriched_sessions(t["sessions"], users, hotels, flights, start, more_than))


def perk_scores(t: dict[str, DataFrame], **params) -> DataFrame:
    """Five perk scores per cohort user, written once because every rank and histogram reads them."""
    return materialize(rule_scores(scoring_sessions(t, **params), "user_id", perk_rules()), "perk-scores")


def assign_perks(scores: DataFrame) -> DataFrame:
    """Scores with global ranks and the single best-ranked perk per user."""
    ranked = global_rank(scores, {f"score_{p}": f"rank_{p}" for p in PERKS})
    labelled = best_rank_label(ranked, {f"rank_{p}": PERK_LABELS[p] for p in PERKS}, NO_PREFERENCE)
    cols = ["user_id"] + [c for p in PERKS for c in (f"score_{p}", f"rank_{p}")] + ["top_perk"]
    return labelled.select(*cols)


def score_histogram(scores: DataFrame) -> DataFrame:
    """Users per perk and score value, with the rank that value holds."""
    parts = [
        rank_histogram(scores, f"score_{p}").select(
            F.lit(p).alias("perk"), F.col(f"score_{p}").alias("score"), "user_count", "rank"
        )
        for p in PERKS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def perk_distribution(assigned: DataFrame) -> DataFrame:
    """Users per assigned perk and their share of the cohort."""
    counts = assigned.groupBy("top_perk").agg(F.count(F.lit(1)).alias("user_count"))
    total = assigned.agg(F.count(F.lit(1)).alias("__total"))
    return attach_row(counts, total).select(
        "top_perk", "user_count", (F.col("user_count") / F.col("__total")).alias("share")
    )


def rule_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perk scores per cohort user."""
    return perk_scores(load_travel_tables(spark, data_dir))


def run_perk_assignment(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Job: read the four travel tables, write the perk table, return it ordered by user_id."""
    assign_perks(perk_scores(load_travel_tables(spark, input_dir))).write.mode("overwrite").parquet(output_dir)
    return spark.read.parquet(output_dir).orderBy("user_id")


def perk_assignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The perk table, written to a fresh work folder."""
    from cohortix.sources.workspace import work_dir

    return run_perk_assignment(spark, data_dir, work_dir(spark, "perk_assignment"))


def perk_score_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score histogram per perk."""
    return score_histogram(perk_scores(load_travel_tables(spark, data_dir)))


def perk_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assigned perk counts and shares."""
    return perk_distribution(assign_perks(perk_scores(load_travel_tables(spark, data_dir))))


# DuckDB SQL stating the scores: rule weights in tenths, means rounded half up to hundredths.
RULE_SCORES_SQL = f"""
WITH {COHORT_TRIPS_SQL},
r AS (SELECT e.user_id,
             5 * coalesce(rooms >= 2, false)::INT + 3 * coalesce(d.has_children, false)::INT
               + 2 * coalesce(d.age >= 56, false)::INT AS meals,
             7 * coalesce(checked_bags >= 2, false)::INT + 3 * coalesce(km > 1000, false)::INT AS bag,
             5 * coalesce(cancellation, false)::INT + 5 * coalesce(flight_booked AND hotel_booked, false)::INT AS fee,
             5 * coalesce(nights < 2, false)::INT + 5 * coalesce(flight_booked AND hotel_booked, false)::INT AS night,
             5 * coalesce(l.above_1000, false)::INT + 5 * coalesce(flight_discount OR hotel_discount, false)::INT AS discount
      FROM e LEFT JOIN ({USER_DEMOGRAPHICS_SQL}) d ON d.user_id = e.user_id
      LEFT JOIN ({LIFETIME_SPEND_SQL}) l ON l.user_id = e.user_id)
SELECT user_id,
       (20 * sum(meals) + count(*)) // (2 * count(*)) / 100 AS score_free_hotel_meals,
       (20 * sum(bag) + count(*)) // (2 * count(*)) / 100 AS score_free_checked_bag,
       (20 * sum(fee) + count(*)) // (2 * count(*)) / 100 AS score_no_cancellation_fee,
       (20 * sum(night) + count(*)) // (2 * count(*)) / 100 AS score_1_night_free_with_flight,
       (20 * sum(discount) + count(*)) // (2 * count(*)) / 100 AS score_exclusive_discount
FROM r GROUP BY user_id
"""
