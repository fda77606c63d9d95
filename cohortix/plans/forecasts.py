"""What to expect next: ride requests by hour of the coming week, and customers who will visit again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortix.operators.cohort import distinct_by
from cohortix.operators.scaling import attach_row
from cohortix.sources.tables import load
from cohortix.sources.workspace import materialize

WEEK_HOURS = 168
LEARNED_MONTHS = 3
RECENT_MONTHS = 3
OVERALL_WEIGHT = 10  # users with the overall share that each group's share starts from


def demand_forecast(rides: DataFrame) -> DataFrame:
    """Requests in every clock hour, next to what was expected at the start of its week, up to the week ahead.

    Weeks end at the midnight after the latest request. The forecast is the number of requests in
    the week before, dealt out by the share that each hour of the week had in all
    earlier weeks. While these hold few requests, shares lean towards those of the hour of the day. A whole week's number
    follows growth at once and varies little, and shares get steadier with every week.

    Requests are counted by hour first. All windows run over these counts, whose number depends on the calendar only.
    """
    counted = materialize(
        rides.where("request_ts is not null").groupBy(F.date_trunc("hour", "request_ts").cast("timestamp_ntz").alias("hour_start")).agg(
            F.count(F.lit(1)).alias("requests"), F.min("request_ts").alias("first")
        ),
        "hourly-requests",
    )
    ends = counted.agg(F.min("first").alias("first"), F.date_add(F.to_date(F.max("hour_start")), 1).alias("midnight"))
    midnight = F.col("midnight").cast("timestamp_ntz")
    weeks = F.ceil(F.datediff("midnight", F.to_date("first")) / 7).cast("int")
    hours = F.sequence(F.date_sub("midnight", weeks * 7).cast("timestamp_ntz"), midnight + F.expr("interval 167 hours"), F.expr("interval 1 hour"))
    grid = ends.where("first is not null").select("first", "midnight", F.explode(hours).alias("hour_start"))
    day = F.datediff(F.to_date("hour_start"), "midnight")
    whole = grid.join(counted.drop("first"), "hour_start", "left").select(
        "hour_start",
        F.coalesce("requests", F.lit(0)).alias("requests"),
        F.floor(day / 7).cast("int").alias("week"),
        F.pmod(day, F.lit(7)).alias("day"),
        F.hour("hour_start").alias("hour"),
        "first",
        "midnight",
    )
    earlier = lambda *keys: Window.partitionBy(*keys).orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    by_day_hour = whole.groupBy("week", "hour").agg(F.sum("requests").alias("n")).select("week", "hour", F.sum("n").over(earlier("hour")).alias("hour_before"))
    by_week = whole.groupBy("week").agg(F.sum("requests").alias("n")).select(
        "week", F.sum("n").over(earlier()).alias("all_before"), F.lag("n").over(Window.orderBy("week")).alias("last_week")
    )
    slots = whole.withColumn("slot_before", F.sum("requests").over(earlier("day", "hour")))
    hour_share = (F.col("hour_before") + 1) / (F.col("all_before") + 24)
    share = (F.col("slot_before") + WEEK_HOURS * hour_share / 7) / (F.col("all_before") + WEEK_HOURS)
    week_start = F.date_add("midnight", F.col("week") * 7).cast("timestamp_ntz")
    return (
        slots.join(by_day_hour, ["week", "hour"])
        .join(by_week, "week")
        .where(week_start >= F.col("first") + F.expr("interval 14 days"))
        .select("hour_start", F.when(F.col("week") < 0, F.col("requests")).alias("requests"), (F.col("last_week") * share).alias("expected"))
    )


def return_forecast(sessions: DataFrame) -> DataFrame:
    """The chance that each customer visits in the latest month, judged from the months before, and whether they did.

    Customers are alike if their last visit is as many months ago and they came as
    often in the last ``RECENT_MONTHS`` months. The chance is the share of such customers who
    came again in each of the ``LEARNED_MONTHS`` months before; small groups lean towards the
    share of all. Without such months it is one half.

    Visits are counted by customer and month first, so a busy account is a few rows
    before customers are gathered. The table of shares has at most 63 rows and is broadcast.
    """
    month = lambda ts: F.year(ts) * 12 + F.month(ts)
    visits = distinct_by(sessions.where("user_id is not null").select("session_id", "user_id", "session_start"), "session_id")
    monthly = visits.where("session_start is not null").groupBy("user_id", month("session_start").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    monthly = attach_row(monthly, sessions.agg(month(F.max("session_start")).alias("target")))

    def state(back: int) -> list:
        upto = F.col("target") - back
        before = F.col("month") < upto
        return [
            F.sum(F.when(before, F.col("n"))).alias(f"visits_{back}"),
            F.max(F.when(before, F.col("month") - upto)).alias(f"last_{back}"),
            F.sum(F.when(before & (F.col("month") >= upto - RECENT_MONTHS), F.col("n"))).alias(f"recent_{back}"),
            F.max(F.col("month") == upto).alias(f"returned_{back}"),
        ]

    backs = range(LEARNED_MONTHS + 1)
    users = monthly.groupBy("user_id").agg(*[c for back in backs for c in state(back)])
    states = users.select(
        "user_id",
        F.inline(
            F.array(*[
                F.struct(
                    F.lit(back).alias("back"),
                    F.col(f"visits_{back}").alias("visits_before"),
                    F.least(-F.col(f"last_{back}"), F.lit(6)).alias("months_away"),
                    F.least(F.coalesce(f"recent_{back}", F.lit(0)), F.lit(8)).alias("recent_visits"),
                    F.col(f"returned_{back}").alias("returned"),
                )
                for back in backs
            ])
        ),
    )
    states = materialize(states.where("visits_before is not null"), "visit-states")
    alike = ["months_away", "recent_visits"]
    known = states.where("back > 0").groupBy(*alike).agg(F.count(F.lit(1)).alias("seen"), F.count_if("returned").alias("came"))
    overall = known.agg(F.coalesce(F.try_divide(F.sum("came"), F.sum("seen")), F.lit(0.5)).alias("overall"))
    now = attach_row(states.where("back = 0").join(F.broadcast(known), alike, "left"), overall)
    count = lambda c: F.coalesce(c, F.lit(0))
    chance = (count("came") + OVERALL_WEIGHT * F.col("overall")) / (count("seen") + OVERALL_WEIGHT)
    return now.select("user_id", "visits_before", "returned", chance.alias("return_chance"))


def demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected and actual ride requests by hour."""
    return demand_forecast(load(spark, data_dir, "ride_requests"))


def return_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's chance to visit in the latest month."""
    return return_forecast(load(spark, data_dir, "sessions"))


RETURN_FORECAST_SQL = """
WITH v AS (SELECT DISTINCT session_id, user_id, date_trunc('month', session_start)::DATE AS m FROM sessions),
t AS (SELECT max(m) AS target FROM v),
c AS (SELECT unnest(range(4)) AS back, (target - to_months(unnest(range(4))::INTEGER))::DATE AS upto FROM t),
s AS (SELECT user_id, back, count(*) FILTER (m < upto) AS visits_before, least(6, datediff('month', max(m) FILTER (m < upto), upto)) AS away,
             least(8, count(*) FILTER (m < upto AND m >= upto - INTERVAL 3 MONTH)) AS recent, bool_or(m = upto) AS returned
      FROM v, c GROUP BY user_id, back, upto HAVING min(m) < upto),
k AS (SELECT away, recent, count(*) AS seen, count(*) FILTER (returned) AS came FROM s WHERE back > 0 GROUP BY ALL),
o AS (SELECT coalesce(sum(came) / sum(seen), 0.5) AS overall FROM k)
SELECT user_id, visits_before, returned, (coalesce(came, 0) + 10 * overall) / (coalesce(seen, 0) + 10) AS return_chance
FROM s LEFT JOIN k USING (away, recent), o WHERE back = 0
"""
