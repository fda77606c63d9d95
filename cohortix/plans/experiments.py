"""Banner A/B test readouts.

Users are assigned to an arm ('A' control, 'B' treatment); purchases are
activity rows. Only purchases inside the test window with a known amount
and an assigned user count; equal rows are separate purchases (there is no
purchase key), so nothing is deduplicated. A user's spend is the sum of
their counted purchases, 0 for non-buyers.

Plan shape: purchases are summed per user first (a partial aggregation on
the user key), then left-joined to the assignments and summed per arm.
Every per-arm statistic is a moment (count, sum, sum of squares), so the
readout is one aggregation; the comparison between arms is arithmetic on a
two-row table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortix.functions.dates import date_literal
from cohortix.functions.numeric import safe_div
from cohortix.functions.stats import Z_975, two_sided_normal_p
from cohortix.operators.cohort import distinct_by
from cohortix.operators.quantiles import exact_quantiles
from cohortix.operators.reshape import rows_from_columns
from cohortix.sources.tables import load
from cohortix.sources.workspace import materialize, work_dir

# The test ran from the first to the last day below, both included.
WINDOW_START = "2023-01-25"
WINDOW_END = "2023-02-06"
CONTROL = "A"
TREATMENT = "B"
ARMS = (CONTROL, TREATMENT)
SEGMENT_DIMENSIONS = ("device", "country", "gender")

MONEY_TOTAL = "decimal(20,2)"


def counted_purchases(
    activity: DataFrame, assignments: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END
) -> DataFrame:
    """Purchases that count: in the window, known amount, assigned user. Repeats are kept."""
    users = distinct_by(assignments.select("user_id"), "user_id").where(F.col("user_id").isNotNull())
    a = activity.where(
        F.col("dt").between(date_literal(start), date_literal(end)) & F.col("spent").isNotNull()
    ).select("user_id", "dt", "spent")
    return a.join(users, "user_id", "left_semi")


def user_spend(
    activity: DataFrame,
    assignments: DataFrame,
    start: str = WINDOW_START,
    end: str = WINDOW_END,
    dimensions: tuple[str, ...] = SEGMENT_DIMENSIONS,
) -> DataFrame:
    """Every assigned user with arm, the given segment fields, spend (0 without purchases) and a buyer flag.

    Only the named assignment columns are read, so a readout per arm scans
    two columns of the assignments.
    """
    per_user = (
        counted_purchases(activity, assignments, start, end)
        .groupBy("user_id")
        .agg(F.sum("spent").cast(MONEY_TOTAL).alias("__spend"))
    )
    users = distinct_by(assignments.select("user_id", "arm", *dimensions), "user_id").where(
        F.col("user_id").isNotNull()
    )
    return users.join(per_user, "user_id", "left").select(
        "user_id",
        "arm",
        *dimensions,
        F.coalesce("__spend", F.lit(0).cast(MONEY_TOTAL)).alias("spend"),
        F.col("__spend").isNotNull().alias("buyer"),
    )


def ab_metrics(activity: DataFrame, assignments: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """Per arm: users, buyers, conversion rate, total, mean and sample variance of spend per user."""
    u = user_spend(activity, assignments, start, end, dimensions=())
    spend = F.col("spend").cast("double")
    return (
        u.groupBy("arm")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.count_if("buyer").alias("buyers"),
            F.sum("spend").cast(MONEY_TOTAL).alias("total_spend"),
            F.var_samp(spend).alias("var_spend"),
        )
        .select(
            "arm",
            "users",
            "buyers",
            safe_div("buyers", "users").alias("conversion_rate"),
            "total_spend",
            safe_div("total_spend", "users").alias("mean_spend"),
            F.when(F.col("users") >= 2, F.col("var_spend")).alias("var_spend"),
        )
    )


def ab_impact(metrics: DataFrame, control: str = CONTROL, treatment: str = TREATMENT) -> DataFrame:
    """Treatment minus control on conversion and mean spend, with lift, statistic, 95% interval and p-value.

    Conversion uses the pooled two-proportion z statistic and an unpooled
    standard error for the interval; spend uses Welch's statistic. Both
    p-values are two-sided normal tails (large samples). A zero divisor
    gives NULL.
    """
    def pick(arm: str, c: str):
        return F.max(F.when(F.col("arm") == arm, F.col(c).cast("double")))

    wide = metrics.agg(
        *[pick(arm, c).alias(f"{tag}_{c}") for arm, tag in ((control, "a"), (treatment, "b"))
          for c in ("users", "buyers", "conversion_rate", "mean_spend", "var_spend")]
    )
    na, nb = F.col("a_users"), F.col("b_users")
    pa, pb = F.col("a_conversion_rate"), F.col("b_conversion_rate")
    q = safe_div(F.col("a_buyers") + F.col("b_buyers"), na + nb)
    conv_diff = pb - pa
    conv_pooled_se = F.sqrt(q * (1 - q) * (safe_div(F.lit(1), na) + safe_div(F.lit(1), nb)))
    conv_se = F.sqrt(safe_div(pa * (1 - pa), na) + safe_div(pb * (1 - pb), nb))
    ma, mb = F.col("a_mean_spend"), F.col("b_mean_spend")
    spend_diff = mb - ma
    spend_se = F.sqrt(safe_div(F.col("a_var_spend"), na) + safe_div(F.col("b_var_spend"), nb))
    rows = [
        {
            "metric": F.lit("conversion_rate"),
            "control": pa,
            "treatment": pb,
            "difference": conv_diff,
            "lift": safe_div(conv_diff, pa),
            "statistic": safe_div(conv_diff, conv_pooled_se),
            "se": conv_se,
        },
        {
            "metric": F.lit("mean_spend"),
            "control": ma,
            "treatment": mb,
            "difference": spend_diff,
            "lift": safe_div(spend_diff, ma),
            "statistic": safe_div(spend_diff, spend_se),
            "se": spend_se,
        },
    ]
    long = rows_from_columns(wide, [], rows)
    return long.select(
        "metric",
        "control",
        "treatment",
        "difference",
        "lift",
        "statistic",
        (F.col("difference") - F.lit(Z_975) * F.col("se")).alias("ci_low"),
        (F.col("difference") + F.lit(Z_975) * F.col("se")).alias("ci_high"),
        two_sided_normal_p("statistic").alias("p_value"),
    )


def window_days(start: str = WINDOW_START, end: str = WINDOW_END) -> list[dt.date]:
    """Every day of the window, both ends included."""
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def ab_daily_metrics(
    activity: DataFrame, assignments: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END
) -> DataFrame:
    """Per arm and window day: buyers and spend that day, cumulative buyers and conversion.

    Cumulative buyers count each user on their first purchase day, so the
    running total is a sum over at most a window's worth of days per arm.
    """
    spark = activity.sparkSession
    users = distinct_by(assignments.select("user_id", "arm"), "user_id").where(
        F.col("user_id").isNotNull() & F.col("arm").isin(*ARMS)
    )
    purchases = counted_purchases(activity, assignments, start, end).join(users, "user_id")
    daily = purchases.groupBy("arm", "dt").agg(
        F.count_distinct("user_id").alias("buyers"), F.sum("spent").cast(MONEY_TOTAL).alias("spend")
    )
    firsts = (
        purchases.groupBy("user_id", "arm")
        .agg(F.min("dt").alias("dt"))
        .groupBy("arm", "dt")
        .agg(F.count(F.lit(1)).alias("new_buyers"))
    )
    sizes = users.groupBy("arm").agg(F.count(F.lit(1)).alias("arm_users"))
    grid = spark.createDataFrame([(a, d) for a in ARMS for d in window_days(start, end)], "arm string, dt date")
    joined = grid.join(daily, ["arm", "dt"], "left").join(firsts, ["arm", "dt"], "left").join(sizes, "arm", "left")
    running = Window.partitionBy("arm").orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = F.sum(F.coalesce("new_buyers", F.lit(0))).over(running).cast("bigint")
    return joined.select(
        "arm",
        "dt",
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
        F.coalesce("spend", F.lit(0).cast(MONEY_TOTAL)).alias("spend"),
        cumulative.alias("cumulative_buyers"),
        safe_div(cumulative, "arm_users").alias("cumulative_conversion"),
    )


def ab_segment_metrics(
    activity: DataFrame, assignments: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END
) -> DataFrame:
    """Per dimension (device, country, gender), segment value and arm: users, buyers and rates.

    Each user row is turned into one row per dimension in a single pass and
    grouped once.
    """
    u = user_spend(activity, assignments, start, end).where(F.col("arm").isin(*ARMS))
    rows = [{"dimension": F.lit(d), "segment_value": F.col(d)} for d in SEGMENT_DIMENSIONS]
    long = rows_from_columns(u.select("arm", "spend", "buyer", *SEGMENT_DIMENSIONS), ["arm", "spend", "buyer"], rows)
    agg = long.groupBy("dimension", "segment_value", "arm").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if("buyer").alias("buyers"),
        F.sum("spend").alias("__total"),
    )
    return agg.select(
        "dimension",
        "segment_value",
        "arm",
        "users",
        "buyers",
        safe_div("buyers", "users").alias("conversion_rate"),
        safe_div("__total", "users").alias("mean_spend"),
    )


def _ab(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "ab_activity"), load(spark, data_dir, "ab_assignments")


def spend_quantiles(
    activity: DataFrame, assignments: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END
) -> DataFrame:
    """Per arm: buyers, and the exact median and 90th percentile of what they spent (NULL without buyers)."""
    users = materialize(user_spend(activity, assignments, start, end, ()), "user-spend")
    names = ["median_spend", "p90_spend"]
    spread = exact_quantiles(users.where("buyer"), ["arm"], "spend", [0.5, 0.9], names)
    buyers = users.groupBy("arm").agg(F.count_if("buyer").alias("buyers"))
    return buyers.join(spread, buyers["arm"].eqNullSafe(spread["arm"]), "left").select(buyers["arm"], "buyers", *names)


def ab_spend_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend quantiles of the buyers in each arm."""
    return spend_quantiles(load(spark, data_dir, "ab_activity"), load(spark, data_dir, "ab_assignments"))


def ab_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readout per arm over the tables in ``data_dir``."""
    return ab_metrics(*_ab(spark, data_dir))


def run_ab_impact(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Job: read the two test tables, write the two-row impact readout, return it."""
    ab_impact(ab_metrics(*_ab(spark, input_dir))).write.mode("overwrite").parquet(output_dir)
    return spark.read.parquet(output_dir)


def ab_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impact readout written to a fresh work folder."""
    return run_ab_impact(spark, data_dir, work_dir(spark, "ab_impact"))


def ab_daily_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily readout per arm."""
    return ab_daily_metrics(*_ab(spark, data_dir))


def ab_segment_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readout per arm within device, country and gender groups."""
    return ab_segment_metrics(*_ab(spark, data_dir))


# DuckDB SQL over the raw tables stating what each readout returns.

_COUNTED_SQL = """
a AS (SELECT DISTINCT user_id, arm, device, country, gender FROM ab_assignments),
c AS (SELECT a.user_id, a.arm, x.dt, x.spent FROM ab_activity x JOIN a ON a.user_id = x.user_id
      WHERE x.spent IS NOT NULL AND x.dt BETWEEN DATE '2023-01-25' AND DATE '2023-02-06'),
u AS (SELECT a.user_id, a.arm, a.device, a.country, a.gender, count(c.user_id) > 0 AS buyer,
             coalesce(sum(c.spent), 0) AS spend
      FROM a LEFT JOIN c ON c.user_id = a.user_id GROUP BY ALL)
"""

AB_METRICS_SQL = (
    "WITH" + _COUNTED_SQL + """
SELECT arm, count(*) AS users, count_if(buyer) AS buyers, count_if(buyer) / count(*) AS conversion_rate,
       CAST(sum(spend) AS DECIMAL(20,2)) AS total_spend, CAST(sum(spend) AS DOUBLE) / count(*) AS mean_spend,
       var_samp(CAST(spend AS DOUBLE)) AS var_spend
FROM u GROUP BY arm
"""
)

AB_DAILY_METRICS_SQL = (
    "WITH" + _COUNTED_SQL + """,
days AS (SELECT CAST(d AS DATE) AS dt FROM range(DATE '2023-01-25', DATE '2023-02-07', INTERVAL 1 DAY) t(d)),
arms AS (SELECT * FROM (VALUES ('A'), ('B')) v(arm)),
sizes AS (SELECT arm, count(*) AS n FROM a GROUP BY arm),
daily AS (SELECT arm, dt, count(DISTINCT user_id) AS buyers, sum(spent) AS spend FROM c GROUP BY arm, dt),
firsts AS (SELECT arm, user_id, min(dt) AS first_dt FROM c GROUP BY arm, user_id),
grid AS (SELECT arms.arm, days.dt,
                (SELECT count(*) FROM firsts f WHERE f.arm = arms.arm AND f.first_dt <= days.dt) AS cumulative_buyers
         FROM arms CROSS JOIN days)
SELECT g.arm, g.dt, coalesce(daily.buyers, 0) AS buyers, CAST(coalesce(daily.spend, 0) AS DECIMAL(20,2)) AS spend,
       g.cumulative_buyers, g.cumulative_buyers / sizes.n AS cumulative_conversion
FROM grid g LEFT JOIN daily ON daily.arm = g.arm AND daily.dt = g.dt LEFT JOIN sizes ON sizes.arm = g.arm
"""
)

AB_SEGMENT_METRICS_SQL = (
    "WITH" + _COUNTED_SQL + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{d}' AS dimension, {d} AS segment_value, arm, count(*) AS users, count_if(buyer) AS buyers, "
        f"count_if(buyer) / count(*) AS conversion_rate, CAST(sum(spend) AS DOUBLE) / count(*) AS mean_spend "
        f"FROM u WHERE arm IN ('A', 'B') GROUP BY {d}, arm"
        for d in SEGMENT_DIMENSIONS
    )
)

AB_SPEND_QUANTILES_SQL = """
WITH p AS (SELECT user_id, CAST(sum(spent) AS DOUBLE) AS spend FROM ab_activity
           WHERE dt BETWEEN DATE '2023-01-25' AND DATE '2023-02-06' AND spent IS NOT NULL GROUP BY user_id),
u AS (SELECT DISTINCT user_id, arm FROM ab_assignments WHERE user_id IS NOT NULL)
SELECT arm, count(spend) AS buyers, quantile_cont(spend, 0.5) AS median_spend, quantile_cont(spend, 0.9) AS p90_spend
FROM u LEFT JOIN p ON p.user_id = u.user_id GROUP BY arm
"""
