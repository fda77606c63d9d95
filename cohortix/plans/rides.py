"""Ride operations: demand by hour, waits for a driver, and cancellations by wait.

All three work on distinct ride ids, so a repeated ride row changes
nothing, and group by small keys (hour of day, wait band) with partial
aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortix.functions.dates import duration_micros, duration_seconds
from cohortix.functions.numeric import safe_div
from cohortix.operators.cohort import distinct_by
from cohortix.operators.quantiles import approx_quantiles, exact_quantiles
from cohortix.operators.scaling import attach_row
from cohortix.plans.funnel import matched_downloads, user_segments
from cohortix.sources.tables import load, load_many
from cohortix.sources.workspace import materialize

# Waits of this many whole minutes or more share the top band.
TOP_WAIT_BAND = 15


def hourly_demand(rides: DataFrame) -> DataFrame:
    """Requests per hour of day with accepted, completed and cancelled counts and shares."""
    used = rides.select("ride_id", "request_ts", "accept_ts", "dropoff_ts", "cancel_ts")
    r = distinct_by(used.where(F.col("request_ts").isNotNull()), "ride_id")
    out = r.groupBy(F.hour("request_ts").cast("int").alias("request_hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("accept_ts").isNotNull()).alias("accepted"),
        F.count_if(F.col("dropoff_ts").isNotNull()).alias("completed"),
        F.count_if(F.col("cancel_ts").isNotNull()).alias("cancelled"),
    )
    return out.withColumns(
        {"accepted_share": safe_div("accepted", "requests"), "completed_share": safe_div("completed", "requests")}
    )


def accepted_waits(rides: DataFrame) -> DataFrame:
    """Distinct accepted rides with their request hour and wait in seconds (negative kept)."""
    used = rides.select("ride_id", "request_ts", "accept_ts")
    r = distinct_by(used.where(F.col("request_ts").isNotNull() & F.col("accept_ts").isNotNull()), "ride_id")
    return r.select(
        F.hour("request_ts").cast("int").alias("request_hour"),
        duration_seconds("request_ts", "accept_ts").alias("wait_s"),
    )


def wait_times(rides: DataFrame, approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Mean, median and 90th percentile of the request-to-accept wait per request hour.

    The exact form interpolates linearly at ``(n - 1) p``; the approximate
    form returns sketch values within ``n / accuracy`` ranks of the target.
    """
    waits = accepted_waits(rides)
    probs, names = [0.5, 0.9], ["median_wait_s", "p90_wait_s"]
    if approximate:
        q = approx_quantiles(waits, ["request_hour"], "wait_s", probs, names, accuracy)
    else:
        q = exact_quantiles(waits, ["request_hour"], "wait_s", probs, names, accuracy)
    means = waits.groupBy("request_hour").agg(F.avg("wait_s").alias("mean_wait_s"))
    return q.join(means, "request_hour").select(
        "request_hour", F.col("n").alias("rides"), "mean_wait_s", *names
    )


def wait_cancellation(rides: DataFrame) -> DataFrame:
    """Share of accepted rides cancelled before pickup, by whole-minute wait band.

    Waits of 15 minutes or more share band 15; negative waits go to band -1.
    """
    used = rides.select("ride_id", "request_ts", "accept_ts", "pickup_ts", "cancel_ts")
    r = distinct_by(used.where(F.col("request_ts").isNotNull() & F.col("accept_ts").isNotNull()), "ride_id")
    us = duration_micros("request_ts", "accept_ts")
    minutes = F.floor(us / F.lit(60_000_000)).cast("int")
    band = F.when(us < 0, F.lit(-1)).when(minutes >= TOP_WAIT_BAND, F.lit(TOP_WAIT_BAND)).otherwise(minutes)
    out = r.groupBy(band.cast("int").alias("wait_band_min")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(F.col("cancel_ts").isNotNull() & F.col("pickup_ts").isNull()).alias("cancelled"),
    )
    return out.withColumn("cancelled_share", safe_div("cancelled", "rides"))


def driver_load(rides: DataFrame) -> DataFrame:
    """Per driver: rides requested, accepted, completed and cancelled, and their share of all requests.

    A few drivers take a large share of rides, so the per-driver counts are
    a hash aggregation with a map-side partial step (a busy driver costs one
    row per task before the shuffle). The all-rides total is a one-row
    aggregate read as a scalar subquery.
    """
    r = distinct_by(rides.select("ride_id", "driver_id", "accept_ts", "dropoff_ts", "cancel_ts"), "ride_id")
    r = r.where(F.col("ride_id").isNotNull())
    per_driver = r.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("accept_ts").isNotNull()).alias("accepted"),
        F.count_if(F.col("dropoff_ts").isNotNull()).alias("completed"),
        F.count_if(F.col("cancel_ts").isNotNull()).alias("cancelled"),
    )
    total = r.agg(F.count(F.lit(1)).alias("__all"))
    return attach_row(per_driver, total).select(
        "driver_id",
        "requests",
        "accepted",
        "completed",
        "cancelled",
        safe_div("accepted", "requests").alias("accepted_share"),
        safe_div("requests", "__all").alias("share_of_requests"),
    )


def driver_wait_tiers(rides: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Request-to-accept waits per driver volume tier, to see whether busy drivers accept faster.

    A driver's tier is floor(log2(requests)) over their distinct rides, so
    tier t holds drivers with 2^t to 2^(t+1) - 1 requests; tiers come from
    a per-driver aggregation, with no global ordering of drivers, and are
    written before the rides join them, so a busy driver's rides can be split. Per tier:
    drivers, accepted rides, mean wait, and the exact median and 90th
    percentile (the skew-safe quantiles, since one tier may hold most
    rides).
    """
    r = distinct_by(rides.select("ride_id", "driver_id", "request_ts", "accept_ts"), "ride_id")
    r = r.where(F.col("ride_id").isNotNull())
    tier = F.floor(F.log2(F.count(F.lit(1)))).cast("int")
    tiers = materialize(r.groupBy("driver_id").agg(tier.alias("volume_tier")), "driver-tiers")
    drivers = tiers.groupBy("volume_tier").agg(F.count(F.lit(1)).alias("drivers"))
    waits = (
        r.where(F.col("request_ts").isNotNull() & F.col("accept_ts").isNotNull())
        .join(tiers, "driver_id")
        .select("volume_tier", duration_seconds("request_ts", "accept_ts").alias("wait_s"))
    )
    probs, names = [0.5, 0.9], ["median_wait_s", "p90_wait_s"]
    q = exact_quantiles(waits, ["volume_tier"], "wait_s", probs, names, accuracy)
    means = waits.groupBy("volume_tier").agg(F.avg("wait_s").alias("mean_wait_s"))
    return q.join(means, "volume_tier").join(drivers, "volume_tier").select(
        "volume_tier",
        F.pow(F.lit(2), F.col("volume_tier")).cast("bigint").alias("min_requests"),
        "drivers",
        F.col("n").alias("rides"),
        "mean_wait_s",
        *names,
    )


def review_ratings(reviews: DataFrame, downloads: DataFrame, signups: DataFrame) -> DataFrame:
    """Reviews per rating within each reviewer platform and age range, with the share of the group.

    Each review (distinct review_id) takes the platform of the reviewer's
    download and the age range of their signup; reviewers with no matched
    download form the NULL groups. Reviews are reduced to counts per
    (user, rating) before joining the user segments, so a prolific reviewer
    adds one row per rating.
    """
    per_user = (
        distinct_by(reviews.select("review_id", "user_id", "rating"), "review_id")
        .groupBy("user_id", "rating")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    segments = (
        user_segments(matched_downloads(downloads, signups)).select("user_id", "platform", "age_range").dropDuplicates()
    )
    counts = (
        per_user.join(segments, "user_id", "left")
        .groupBy("platform", "age_range", "rating")
        .agg(F.sum("__n").cast("bigint").alias("reviews"))
    )
    group = Window.partitionBy("platform", "age_range")
    return counts.withColumn("share", F.col("reviews") / F.sum("reviews").over(group))


def hourly_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly demand over ``ride_requests`` in ``data_dir``."""
    return hourly_demand(load(spark, data_dir, "ride_requests"))


def wait_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact wait statistics per request hour."""
    return wait_times(load(spark, data_dir, "ride_requests"))


def approx_wait_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based wait percentiles per request hour."""
    return wait_times(load(spark, data_dir, "ride_requests"), approximate=True)


def wait_cancellation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation share by wait band."""
    return wait_cancellation(load(spark, data_dir, "ride_requests"))


def driver_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride volume and outcomes per driver."""
    return driver_load(load(spark, data_dir, "ride_requests"))


def driver_wait_tiers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wait statistics per driver volume tier."""
    return driver_wait_tiers(load(spark, data_dir, "ride_requests"))


def review_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating distribution per reviewer platform and age range."""
    t = load_many(spark, data_dir, ["reviews", "app_downloads", "signups"])
    return review_ratings(t["reviews"], t["app_downloads"], t["signups"])


# DuckDB SQL over the raw tables stating what each query returns.

HOURLY_DEMAND_SQL = """
WITH r AS (SELECT DISTINCT ride_id, request_ts, accept_ts, dropoff_ts, cancel_ts
           FROM ride_requests WHERE request_ts IS NOT NULL)
SELECT CAST(hour(request_ts) AS INTEGER) AS request_hour,
       count(*) AS requests,
       count(accept_ts) AS accepted,
       count(dropoff_ts) AS completed,
       count(cancel_ts) AS cancelled,
       count(accept_ts) / count(*) AS accepted_share,
       count(dropoff_ts) / count(*) AS completed_share
FROM r GROUP BY 1
"""

WAIT_TIMES_SQL = """
WITH r AS (SELECT DISTINCT ride_id, request_ts, accept_ts FROM ride_requests
           WHERE request_ts IS NOT NULL AND accept_ts IS NOT NULL),
w AS (SELECT CAST(hour(request_ts) AS INTEGER) AS request_hour,
             (epoch_us(accept_ts) - epoch_us(request_ts)) / 1e6 AS wait_s FROM r)
SELECT request_hour, count(*) AS rides, avg(wait_s) AS mean_wait_s,
       quantile_cont(wait_s, 0.5) AS median_wait_s, quantile_cont(wait_s, 0.9) AS p90_wait_s
FROM w GROUP BY 1
"""

WAIT_CANCELLATION_SQL = """
WITH r AS (SELECT DISTINCT ride_id, request_ts, accept_ts, pickup_ts, cancel_ts FROM ride_requests
           WHERE request_ts IS NOT NULL AND accept_ts IS NOT NULL),
b AS (SELECT CAST(CASE WHEN accept_ts < request_ts THEN -1
                       ELSE least(floor((epoch_us(accept_ts) - epoch_us(request_ts)) / 60e6), 15) END AS INTEGER)
             AS wait_band_min,
             cancel_ts IS NOT NULL AND pickup_ts IS NULL AS cancelled FROM r)
SELECT wait_band_min, count(*) AS rides, count_if(cancelled) AS cancelled,
       count_if(cancelled) / count(*) AS cancelled_share
FROM b GROUP BY 1
"""

DRIVER_LOAD_SQL = """
WITH r AS (SELECT DISTINCT ride_id, driver_id, accept_ts, dropoff_ts, cancel_ts FROM ride_requests
           WHERE ride_id IS NOT NULL)
SELECT driver_id, count(*) AS requests, count(accept_ts) AS accepted, count(dropoff_ts) AS completed,
       count(cancel_ts) AS cancelled, count(accept_ts) / count(*) AS accepted_share,
       count(*) / (SELECT count(*) FROM r) AS share_of_requests
FROM r GROUP BY driver_id
"""

REVIEW_RATINGS_SQL = """
WITH v AS (SELECT DISTINCT review_id, user_id, rating FROM reviews),
d AS (SELECT DISTINCT app_download_key, platform FROM app_downloads),
seg AS (SELECT DISTINCT s.user_id, d.platform, s.age_range
        FROM d JOIN signups s ON s.session_id = d.app_download_key WHERE s.user_id IS NOT NULL),
c AS (SELECT seg.platform, seg.age_range, v.rating, count(*) AS reviews
      FROM v LEFT JOIN seg ON seg.user_id = v.user_id GROUP BY ALL)
SELECT platform, age_range, rating, reviews, reviews / sum(reviews) OVER (PARTITION BY platform, age_range) AS share
FROM c
"""

DRIVER_WAIT_TIERS_SQL = """
WITH r AS (SELECT DISTINCT ride_id, driver_id, request_ts, accept_ts FROM ride_requests WHERE ride_id IS NOT NULL),
d AS (SELECT driver_id, CAST(floor(log2(count(*))) AS INTEGER) AS volume_tier FROM r GROUP BY driver_id),
td AS (SELECT volume_tier, count(*) AS drivers FROM d GROUP BY volume_tier),
w AS (SELECT d.volume_tier, (epoch_us(r.accept_ts) - epoch_us(r.request_ts)) / 1e6 AS wait_s
      FROM r JOIN d ON d.driver_id = r.driver_id
      WHERE r.request_ts IS NOT NULL AND r.accept_ts IS NOT NULL)
SELECT w.volume_tier, CAST(pow(2, w.volume_tier) AS BIGINT) AS min_requests, td.drivers, count(*) AS rides,
       avg(wait_s) AS mean_wait_s, quantile_cont(wait_s, 0.5) AS median_wait_s, quantile_cont(wait_s, 0.9) AS p90_wait_s
FROM w JOIN td ON td.volume_tier = w.volume_tier
GROUP BY w.volume_tier, td.drivers
"""
