"""Ride-app conversion funnel.

Seven stages per segment (platform, age range, download day): downloads,
signups, requested, accepted, completed, paid and reviewed, each counted as
distinct users and distinct rides.

The naive plan left-joins downloads, signups, rides, charges and reviews in
one chain and takes twelve distinct counts. Rides and reviews both join on
the user, so that chain multiplies every user's rides by their reviews.
Here the work is split into branches that never fan out:

* downloads matched to signups give each signed-up user's segment;
* rides are first reduced to one row of stage counts per user (a partial
  aggregation, so a very busy user costs nothing extra), then joined to
  the user's segment;
* reviews are made distinct per (user, ride) and joined to the segment.

The branch results are unioned and summed per segment, which keeps NULL
segment values as their own groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortix.functions.numeric import safe_div
from cohortix.operators.cohort import distinct_by
from cohortix.operators.reshape import rows_from_columns
from cohortix.sources.schemas import RIDE_TABLES
from cohortix.sources.tables import load_many
from cohortix.sources.workspace import materialize, work_dir

SEGMENT = ["platform", "age_range", "download_dt"]

# Funnel stages: step number, stage name, and the wide-form columns holding
# its user and ride counts (None where a stage has no ride count).
STAGES = [
    (0, "downloads", "total_user_downloads", None),
    (1, "signups", "total_users_signed_up", None),
    (2, "ride_requested", "total_users_ride_requested", "total_ride_requested"),
    (3, "ride_accepted", "total_users_ride_accepted", "total_ride_accepted"),
    (4, "ride_completed", "total_users_ride_completed", "total_ride_completed"),
    (5, "payment", "total_users_payment_completed", "total_ride_payment_completed"),
    (6, "review", "total_users_reviews", "total_ride_reviews"),
]

TOTAL_COLUMNS = [c for _, _, u, r in STAGES for c in (u, r) if c is not None]

APPROVED = "Approved"


def matched_downloads(downloads: DataFrame, signups: DataFrame) -> DataFrame:
    """Each download (once per key) with every signup whose session_id is its key.

    Columns: app_download_key, user_id (NULL without a signup), and the
    segment columns.
    """
    d = distinct_by(downloads.select("app_download_key", "platform", "download_ts"), "app_download_key")
    d = d.select("app_download_key", "platform", F.to_date("download_ts").alias("download_dt"))
    s = signups.select(F.col("session_id").alias("app_download_key"), "user_id", "age_range").dropDuplicates()
    return d.join(s, "app_download_key", "left")


def user_segments(matched: DataFrame) -> DataFrame:
    """Distinct (segment, user_id) pairs of signed-up users."""
    return matched.where(F.col("user_id").isNotNull()).select(*SEGMENT, "user_id").dropDuplicates()


def ride_stage_flags(rides: DataFrame, charges: DataFrame, reviews: DataFrame | None = None) -> DataFrame:
    """One row per ride_id with its stage flags.

    ``paid`` is true when some charge for the ride has status exactly
    ``Approved``; ``reviewed`` (when reviews are given) when some review
    names the ride. Rides are made distinct on ride_id, charges and reviews
    reduced to distinct ride ids, so repeated rows change nothing.
    """
    r = distinct_by(rides, "ride_id").where(F.col("ride_id").isNotNull())
    paid = (
        charges.where(F.col("charge_status") == APPROVED)
        .select("ride_id")
        .distinct()
        .withColumn("paid", F.lit(True))
    )
    out = r.join(paid, "ride_id", "left").withColumn("paid", F.coalesce("paid", F.lit(False)))
    if reviews is not None:
        rv = reviews.select("ride_id").distinct().withColumn("reviewed", F.lit(True))
        out = out.join(rv, "ride_id", "left").withColumn("reviewed", F.coalesce("reviewed", F.lit(False)))
    return out


def per_user_ride_counts(rides: DataFrame, charges: DataFrame) -> DataFrame:
    """Per user: rides requested, accepted, completed and paid (distinct ride ids)."""
    flagged = ride_stage_flags(rides.select("ride_id", "user_id", "accept_ts", "dropoff_ts"), charges)
    return flagged.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_requested"),
        F.count_if(F.col("accept_ts").isNotNull()).alias("n_accepted"),
        F.count_if(F.col("dropoff_ts").isNotNull()).alias("n_completed"),
        F.count_if(F.col("paid")).alias("n_paid"),
    )


def funnel_totals(
    downloads: DataFrame,
    signups: DataFrame,
    rides: DataFrame,
    charges: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Twelve distinct counts per segment, one row per segment holding a download.

    The matched downloads feed three branches (download counts, ride
    stages, reviews). They are written once to the shared work folder, so
    the download-signup join runs once instead of once per branch.
    """
    matched = materialize(matched_downloads(downloads, signups), "matched_downloads")
    segments = user_segments(matched)

    base = matched.groupBy(*SEGMENT).agg(
        F.count_distinct("app_download_key").alias("total_user_downloads"),
        F.count_distinct("user_id").alias("total_users_signed_up"),
    )

    per_user = per_user_ride_counts(rides, charges)
    ride_part = (
        segments.join(per_user, "user_id", "inner")
        .groupBy(*SEGMENT)
        .agg(
            F.count(F.lit(1)).alias("total_users_ride_requested"),
            F.sum("n_requested").alias("total_ride_requested"),
            F.count_if(F.col("n_accepted") > 0).alias("total_users_ride_accepted"),
            F.sum("n_accepted").alias("total_ride_accepted"),
            F.count_if(F.col("n_completed") > 0).alias("total_users_ride_completed"),
            F.sum("n_completed").alias("total_ride_completed"),
            F.count_if(F.col("n_paid") > 0).alias("total_users_payment_completed"),
            F.sum("n_paid").alias("total_ride_payment_completed"),
        )
    )

    reviewed = reviews.where(F.col("user_id").isNotNull()).select("user_id", "ride_id").dropDuplicates()
    review_part = (
        segments.join(reviewed, "user_id", "inner")
        .groupBy(*SEGMENT)
        .agg(
            F.count_distinct("user_id").alias("total_users_reviews"),
            F.count_distinct("ride_id").alias("total_ride_reviews"),
        )
    )

    parts = base.unionByName(ride_part, allowMissingColumns=True).unionByName(
        review_part, allowMissingColumns=True
    )
    return parts.groupBy(*SEGMENT).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in TOTAL_COLUMNS]
    )


def stages_from_totals(totals: DataFrame) -> DataFrame:
    """Seven stage rows per segment from the wide totals, zeros included."""
    rows = [
        {
            "funnel_step": F.lit(step).cast("int"),
            "funnel_name": F.lit(name),
            "user_count": F.col(users).cast("bigint"),
            "ride_count": (F.col(rides) if rides else F.lit(0)).cast("bigint"),
        }
        for step, name, users, rides in STAGES
    ]
    long = rows_from_columns(totals, SEGMENT, rows)
    return long.select("funnel_step", "funnel_name", *SEGMENT, "user_count", "ride_count")


def ride_funnel(
    downloads: DataFrame,
    signups: DataFrame,
    rides: DataFrame,
    charges: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """The funnel in long form: seven rows per segment holding a download."""
    return stages_from_totals(funnel_totals(downloads, signups, rides, charges, reviews))


def ride_funnel_approx(
    downloads: DataFrame,
    signups: DataFrame,
    rides: DataFrame,
    charges: DataFrame,
    reviews: DataFrame,
    rsd: float = 0.01,
) -> DataFrame:
    """The funnel with HyperLogLog++ distinct counts, for very large inputs.

    Every distinct count is a mergeable sketch (``approx_count_distinct``):
    partial sketches are built map-side and merged per segment. The joins
    still shuffle by user and ride, as in the exact funnel. Ride ids are unique per ride, so
    the per-user ride counts stay exact sums; the distinct user counts of
    downloads, signups and reviews are approximate.
    """
    matched = matched_downloads(downloads, signups)
    segments = user_segments(matched)
    base = matched.groupBy(*SEGMENT).agg(
        F.approx_count_distinct("app_download_key", rsd).alias("total_user_downloads"),
        F.approx_count_distinct("user_id", rsd).alias("total_users_signed_up"),
    )
    per_user = per_user_ride_counts(rides, charges)
    ride_part = (
        segments.join(per_user, "user_id", "inner")
        .groupBy(*SEGMENT)
        .agg(
            F.count(F.lit(1)).alias("total_users_ride_requested"),
            F.sum("n_requested").alias("total_ride_requested"),
            F.count_if(F.col("n_accepted") > 0).alias("total_users_ride_accepted"),
            F.sum("n_accepted").alias("total_ride_accepted"),
            F.count_if(F.col("n_completed") > 0).alias("total_users_ride_completed"),
            F.sum("n_completed").alias("total_ride_completed"),
            F.count_if(F.col("n_paid") > 0).alias("total_users_payment_completed"),
            F.sum("n_paid").alias("total_ride_payment_completed"),
        )
    )
    reviewed = reviews.where(F.col("user_id").isNotNull()).select("user_id", "ride_id")
    review_part = (
        segments.join(reviewed, "user_id", "inner")
        .groupBy(*SEGMENT)
        .agg(
            F.approx_count_distinct("user_id", rsd).alias("total_users_reviews"),
            F.approx_count_distinct("ride_id", rsd).alias("total_ride_reviews"),
        )
    )
    parts = base.unionByName(ride_part, allowMissingColumns=True).unionByName(
        review_part, allowMissingColumns=True
    )
    totals = parts.groupBy(*SEGMENT).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in TOTAL_COLUMNS]
    )
    return stages_from_totals(totals)


def funnel_rates(funnel: DataFrame, by: str | None = None, first_step: int = 0) -> DataFrame:
    """Stage-to-stage conversion and drop-off, overall or per one segment column.

    Counts are summed over the other segment columns. ``user_conv_first``
    divides by the user count at ``first_step`` (NULL before it); ride rates
    start at step 2, where rides first exist. A zero or NULL divisor gives
    NULL. The window runs over seven rows per segment value.
    """
    keys = [by] if by else []
    sums = funnel.groupBy(*keys, "funnel_step", "funnel_name").agg(
        F.sum("user_count").cast("bigint").alias("user_count"),
        F.sum("ride_count").cast("bigint").alias("ride_count"),
    )
    w = Window.partitionBy(*keys).orderBy("funnel_step")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    step = F.col("funnel_step")
    prev_users = F.lag("user_count").over(w)
    prev_rides = F.lag("ride_count").over(w)
    first_users = F.max(F.when(step == first_step, F.col("user_count"))).over(whole)
    first_rides = F.max(F.when(step == 2, F.col("ride_count"))).over(whole)
    user_conv_prev = safe_div("user_count", prev_users)
    return sums.select(
        *keys,
        "funnel_step",
        "funnel_name",
        "user_count",
        "ride_count",
        user_conv_prev.alias("user_conv_prev"),
        F.when(step >= first_step, safe_div("user_count", first_users)).alias("user_conv_first"),
        (F.lit(1.0) - user_conv_prev).alias("user_dropoff"),
        F.when(step >= 3, safe_div("ride_count", prev_rides)).alias("ride_conv_prev"),
        F.when(step >= 2, safe_div("ride_count", first_rides)).alias("ride_conv_first"),
    )


def funnel_by_segment(funnel: DataFrame) -> DataFrame:
    """Rates per platform and per age range, stacked with a ``dimension`` column.

    Age is known only after signup, so for age ranges ``user_conv_first``
    divides by the signup step.
    """
    cols = [
        "funnel_step",
        "funnel_name",
        "user_count",
        "ride_count",
        "user_conv_prev",
        "user_conv_first",
        "user_dropoff",
        "ride_conv_prev",
        "ride_conv_first",
    ]
    parts = []
    for dim, first in (("platform", 0), ("age_range", 1)):
        rates = funnel_rates(funnel, dim, first)
        parts.append(rates.select(F.lit(dim).alias("dimension"), F.col(dim).alias("segment_value"), *cols))
    return parts[0].unionByName(parts[1])


def ride_journey(
    downloads: DataFrame,
    signups: DataFrame,
    rides: DataFrame,
    charges: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """One row per ride with its rider's download segment and the stages it reached."""
    flagged = ride_stage_flags(
        rides.select("ride_id", "user_id", "accept_ts", "dropoff_ts", "cancel_ts"), charges, reviews
    )
    d = distinct_by(downloads.select("app_download_key", "platform", "download_ts"), "app_download_key")
    seg = (
        signups.select("user_id", F.col("session_id").alias("app_download_key"), "age_range")
        .where(F.col("user_id").isNotNull())
        .join(d, "app_download_key", "left")
        .select("user_id", "platform", "age_range", F.to_date("download_ts").alias("download_dt"))
        .dropDuplicates(["user_id"])
    )
    return flagged.join(seg, "user_id", "left").select(
        "ride_id",
        "user_id",
        "platform",
        "age_range",
        "download_dt",
        F.col("accept_ts").isNotNull().alias("accepted"),
        F.col("dropoff_ts").isNotNull().alias("completed"),
        F.col("cancel_ts").isNotNull().alias("cancelled"),
        F.col("paid"),
        F.col("reviewed"),
    )


def load_ride_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five ride tables, read with their declared schemas."""
    return load_many(spark, data_dir, RIDE_TABLES)


def _funnel_inputs(t: dict[str, DataFrame]) -> tuple[DataFrame, ...]:
    return (t["app_downloads"], t["signups"], t["ride_requests"], t["ride_transactions"], t["reviews"])


ORDER = ["funnel_step", "platform", "age_range", "download_dt"]


def run_ride_funnel(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Job: read the five ride tables, write the funnel table, return it ordered by step."""
    funnel = ride_funnel(*_funnel_inputs(load_ride_tables(spark, input_dir)))
    funnel.write.mode("overwrite").parquet(output_dir)
    return spark.read.parquet(output_dir).orderBy(*ORDER)


def ride_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel over the tables in ``data_dir``, written to a fresh work folder."""
    return run_ride_funnel(spark, data_dir, work_dir(spark, "ride_funnel"))


def funnel_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide funnel totals over the tables in ``data_dir``."""
    return funnel_totals(*_funnel_inputs(load_ride_tables(spark, data_dir)))


def funnel_dropoff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall funnel conversion and drop-off."""
    return funnel_rates(ride_funnel(*_funnel_inputs(load_ride_tables(spark, data_dir))))


def funnel_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel conversion per platform and per age range."""
    return funnel_by_segment(ride_funnel(*_funnel_inputs(load_ride_tables(spark, data_dir))))


def ride_journey_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ride journey flags with the rider's segment."""
    return ride_journey(*_funnel_inputs(load_ride_tables(spark, data_dir)))


def approx_funnel_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel with approximate distinct counts."""
    return ride_funnel_approx(*_funnel_inputs(load_ride_tables(spark, data_dir)))


# DuckDB SQL over the raw tables stating what the funnel returns. Each
# count is taken in its own branch so no branch multiplies another.

FUNNEL_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT app_download_key, platform, CAST(download_ts AS DATE) AS download_dt FROM app_downloads),
m AS (SELECT d.*, s.user_id, s.age_range FROM d
      LEFT JOIN (SELECT DISTINCT session_id, user_id, age_range FROM signups) s
      ON s.session_id = d.app_download_key),
seg AS (SELECT DISTINCT platform, age_range, download_dt, user_id FROM m WHERE user_id IS NOT NULL),
rides AS (SELECT DISTINCT ride_id, user_id, accept_ts IS NOT NULL AS acc, dropoff_ts IS NOT NULL AS done,
                 ride_id IN (SELECT ride_id FROM ride_transactions WHERE charge_status = 'Approved') AS paid
          FROM ride_requests),
rr AS (SELECT seg.platform, seg.age_range, seg.download_dt,
              count(DISTINCT seg.user_id) AS total_users_ride_requested,
              count(DISTINCT r.ride_id) AS total_ride_requested,
              count(DISTINCT CASE WHEN acc THEN seg.user_id END) AS total_users_ride_accepted,
              count(DISTINCT CASE WHEN acc THEN r.ride_id END) AS total_ride_accepted,
              count(DISTINCT CASE WHEN done THEN seg.user_id END) AS total_users_ride_completed,
              count(DISTINCT CASE WHEN done THEN r.ride_id END) AS total_ride_completed,
              count(DISTINCT CASE WHEN paid THEN seg.user_id END) AS total_users_payment_completed,
              count(DISTINCT CASE WHEN paid THEN r.ride_id END) AS total_ride_payment_completed
       FROM seg JOIN rides r ON r.user_id = seg.user_id
       GROUP BY ALL),
rv AS (SELECT seg.platform, seg.age_range, seg.download_dt,
              count(DISTINCT seg.user_id) AS total_users_reviews, count(DISTINCT v.ride_id) AS total_ride_reviews
       FROM seg JOIN reviews v ON v.user_id = seg.user_id GROUP BY ALL),
base AS (SELECT platform, age_range, download_dt,
                count(DISTINCT app_download_key) AS total_user_downloads,
                count(DISTINCT user_id) AS total_users_signed_up
         FROM m GROUP BY ALL)
SELECT base.platform, base.age_range, base.download_dt, total_user_downloads, total_users_signed_up,
       coalesce(total_users_ride_requested, 0) AS total_users_ride_requested,
       coalesce(total_ride_requested, 0) AS total_ride_requested,
       coalesce(total_users_ride_accepted, 0) AS total_users_ride_accepted,
       coalesce(total_ride_accepted, 0) AS total_ride_accepted,
       coalesce(total_users_ride_completed, 0) AS total_users_ride_completed,
       coalesce(total_ride_completed, 0) AS total_ride_completed,
       coalesce(total_users_payment_completed, 0) AS total_users_payment_completed,
       coalesce(total_ride_payment_completed, 0) AS total_ride_payment_completed,
       coalesce(total_users_reviews, 0) AS total_users_reviews,
       coalesce(total_ride_reviews, 0) AS total_ride_reviews
FROM base
LEFT JOIN rr ON base.platform IS NOT DISTINCT FROM rr.platform AND base.age_range IS NOT DISTINCT FROM rr.age_range
            AND base.download_dt IS NOT DISTINCT FROM rr.download_dt
LEFT JOIN rv ON base.platform IS NOT DISTINCT FROM rv.platform AND base.age_range IS NOT DISTINCT FROM rv.age_range
            AND base.download_dt IS NOT DISTINCT FROM rv.download_dt
"""

RIDE_FUNNEL_SQL = (
    "WITH t AS (" + FUNNEL_TOTALS_SQL + ")\n"
    + "\nUNION ALL\n".join(
        f"SELECT CAST({step} AS INTEGER) AS funnel_step, '{name}' AS funnel_name, platform, age_range, download_dt, "
        f"CAST({users} AS BIGINT) AS user_count, CAST({rides or 0} AS BIGINT) AS ride_count FROM t"
        for step, name, users, rides in STAGES
    )
)

RIDE_JOURNEY_SQL = """
WITH d AS (SELECT DISTINCT app_download_key, platform, CAST(download_ts AS DATE) AS download_dt FROM app_downloads),
u AS (SELECT s.user_id, s.age_range, d.platform, d.download_dt FROM (SELECT DISTINCT * FROM signups) s LEFT JOIN d ON d.app_download_key = s.session_id)
SELECT r.ride_id, r.user_id, u.platform, u.age_range, u.download_dt, r.accept_ts IS NOT NULL AS accepted, r.dropoff_ts IS NOT NULL AS completed,
       r.cancel_ts IS NOT NULL AS cancelled, EXISTS (FROM ride_transactions t WHERE t.ride_id = r.ride_id AND t.charge_status = 'Approved') AS paid,
       EXISTS (FROM reviews v WHERE v.ride_id = r.ride_id) AS reviewed
FROM (SELECT DISTINCT * FROM ride_requests) r LEFT JOIN u ON u.user_id = r.user_id
"""

# Age is known from signup on, so age ranges compare with step 1.
FUNNEL_BY_SEGMENT_SQL = f"""
WITH f AS ({RIDE_FUNNEL_SQL}),
s AS (SELECT 'platform' AS dimension, platform AS segment_value, funnel_step, funnel_name, sum(user_count) AS user_count, sum(ride_count) AS ride_count FROM f GROUP BY ALL
      UNION ALL SELECT 'age_range', age_range, funnel_step, funnel_name, sum(user_count), sum(ride_count) FROM f GROUP BY ALL),
p AS (SELECT a.*, b.user_count AS users_before, b.ride_count AS rides_before, c.user_count AS users_first, e.ride_count AS rides_first FROM s a
      LEFT JOIN s b ON b.dimension = a.dimension AND b.segment_value IS NOT DISTINCT FROM a.segment_value AND b.funnel_step = a.funnel_step - 1
      LEFT JOIN s c ON c.dimension = a.dimension AND c.segment_value IS NOT DISTINCT FROM a.segment_value
                       AND c.funnel_step = if(a.dimension = 'platform', 0, 1) AND a.funnel_step >= c.funnel_step
      LEFT JOIN s e ON e.dimension = a.dimension AND e.segment_value IS NOT DISTINCT FROM a.segment_value AND e.funnel_step = 2 AND a.funnel_step >= 2)
SELECT dimension, segment_value, funnel_step, funnel_name, user_count, ride_count, user_count / nullif(users_before, 0) AS user_conv_prev,
       user_count / nullif(users_first, 0) AS user_conv_first, 1 - user_count / nullif(users_before, 0) AS user_dropoff,
       CASE WHEN funnel_step >= 3 THEN ride_count / nullif(rides_before, 0) END AS ride_conv_prev, ride_count / nullif(rides_first, 0) AS ride_conv_first
FROM p
"""
