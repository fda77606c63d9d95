"""How riders start and what they complain about: time to the first ride, and words of bad reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortix.functions.dates import duration_micros
from cohortix.functions.numeric import safe_div
from cohortix.operators.cohort import distinct_by
from cohortix.operators.scaling import attach_row
from cohortix.sources.tables import load
from cohortix.sources.workspace import materialize

DAY_MICROS = 86_400_000_000
# A letter and the letters and combining marks that follow it.
WORD = r"\p{L}[\p{L}\p{M}]*"


def time_to_first_ride(downloads: DataFrame, signups: DataFrame, rides: DataFrame) -> DataFrame:
    """Per platform, the Kaplan-Meier estimate of the share of riders who have not completed a ride by each day after signup.

    Riders who have not ridden are censored on the day on which the tables end. Riders are first
    counted by platform and day; the running sums and products then cover at most one row for each day.
    """
    platforms = downloads.select(F.col("app_download_key").alias("session_id"), "platform").distinct()
    first = rides.where(F.col("dropoff_ts").isNotNull()).groupBy("user_id").agg(F.min("dropoff_ts").alias("first_ride"))
    end = signups.agg(F.max("signup_ts").alias("ts")).union(rides.agg(F.max("dropoff_ts"))).agg(F.max("ts").alias("end"))
    riders = signups.select("user_id", "session_id", "signup_ts").join(first, "user_id", "left").join(platforms, "session_id", "left")
    until = F.floor(duration_micros("signup_ts", F.coalesce("first_ride", "end")) / F.lit(DAY_MICROS))
    days = attach_row(riders, end).groupBy("platform", F.greatest(until, F.lit(0)).cast("int").alias("day")).agg(
        F.count("first_ride").alias("first_rides"), F.count_if(F.col("first_ride").isNull()).alias("censored")
    )
    order = Window.partitionBy("platform").orderBy("day")
    later, upto = order.rowsBetween(0, Window.unboundedFollowing), order.rowsBetween(Window.unboundedPreceding, 0)
    risk = days.withColumn("at_risk", F.sum(F.col("first_rides") + F.col("censored")).over(later))
    return risk.select("platform", "day", "at_risk", "first_rides", "censored", F.product(1 - F.col("first_rides") / F.col("at_risk")).over(upto).alias("share_waiting"))


def review_terms(reviews: DataFrame) -> DataFrame:
    """Each word with the bad (1 or 2 stars) and good (4 or 5) reviews that contain it, and how much more often bad ones do.

    A review counts once for a word. Words are counted in each task before they are shuffled, so a very common word is cheap.
    """
    kind = F.when(F.col("rating") <= 2, "bad").when(F.col("rating") >= 4, "good")
    rated = distinct_by(reviews.select("review_id", "rating", "review"), "review_id").where(F.col("review").isNotNull() & F.col("rating").between(1, 5))
    rated = materialize(rated.select(kind.alias("kind"), "review").where("kind is not null"), "rated-reviews")
    counts = lambda: [F.count_if(F.col("kind") == k).alias(f"{k}_reviews") for k in ("bad", "good")]
    words = F.array_distinct(F.transform(F.regexp_extract_all("review", F.lit(WORD), F.lit(0)), F.lower))
    found = rated.select("kind", F.explode(words).alias("word")).groupBy("word").agg(*counts())
    total = rated.agg(*counts()).select(F.col("bad_reviews").alias("all_bad"), F.col("good_reviews").alias("all_good"))
    shares = attach_row(found, total).withColumns({"bad_share": safe_div("bad_reviews", "all_bad"), "good_share": safe_div("good_reviews", "all_good")})
    return shares.select("word", "bad_reviews", "good_reviews", "bad_share", "good_share", safe_div("bad_share", "good_share").alias("lift"))


def time_to_first_ride_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waiting curves from signup to the first completed ride."""
    return time_to_first_ride(*[load(spark, data_dir, n) for n in ("app_downloads", "signups", "ride_requests")])


def review_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of bad and good reviews."""
    return review_terms(load(spark, data_dir, "reviews"))


TIME_TO_FIRST_RIDE_SQL = """
WITH d AS (SELECT DISTINCT app_download_key, platform FROM app_downloads),
f AS (SELECT user_id, min(dropoff_ts) AS ride FROM ride_requests GROUP BY user_id),
u AS (SELECT d.platform, f.ride, greatest(0, floor((epoch_us(coalesce(f.ride, greatest((SELECT max(signup_ts) FROM signups), (SELECT max(dropoff_ts) FROM ride_requests))))
                                                    - epoch_us(s.signup_ts)) / 86400e6))::INTEGER AS day
      FROM signups s LEFT JOIN f ON f.user_id = s.user_id LEFT JOIN d ON d.app_download_key = s.session_id),
c AS (SELECT platform, day, count(ride) AS first_rides, count(*) - count(ride) AS censored FROM u GROUP BY ALL),
r AS (SELECT *, sum(first_rides + censored) OVER (PARTITION BY platform ORDER BY day DESC) AS at_risk FROM c)
SELECT platform, day, at_risk, first_rides, censored, product(1 - first_rides / at_risk) OVER (PARTITION BY platform ORDER BY day) AS share_waiting FROM r
"""

REVIEW_TERMS_SQL = r"""
WITH r AS (SELECT DISTINCT review_id, rating <= 2 AS bad, review FROM reviews WHERE review IS NOT NULL AND rating IN (1, 2, 4, 5)),
w AS (SELECT DISTINCT review_id, bad, lower(unnest(regexp_extract_all(review, '\p{L}[\p{L}\p{M}]*'))) AS word FROM r),
s AS (SELECT word, count_if(bad) AS bad_reviews, count_if(NOT bad) AS good_reviews, count_if(bad) / nullif((SELECT count_if(bad) FROM r), 0) AS bad_share,
             count_if(NOT bad) / nullif((SELECT count_if(NOT bad) FROM r), 0) AS good_share FROM w GROUP BY word)
SELECT *, bad_share / nullif(good_share, 0) AS lift FROM s
"""
