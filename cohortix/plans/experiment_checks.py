"""Is the banner test to be trusted? Balance of its arms, and intervals that don't rely on normal means."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortix.functions.numeric import safe_div
from cohortix.functions.stats import chi_square_p
from cohortix.operators.scaling import attach_row
from cohortix.plans.experiments import ARMS, CONTROL, TREATMENT, ab_impact, ab_metrics, user_spend
from cohortix.sources.tables import load
from cohortix.sources.workspace import materialize

BALANCED = ("device", "country", "gender", "join_dt")
RESAMPLES = 8000


def balance_check(assignments: DataFrame, dimensions: tuple[str, ...] = BALANCED) -> DataFrame:
    """Pearson chi-square tests that the arms are equally large and alike in each dimension.

    The users are counted per dimension, value and arm in one aggregation; a missing value is a value of its own.
    """
    a, b = (F.count_if(F.col("arm") == arm).alias(name) for arm, name in zip(ARMS, "ab"))
    tested = assignments.where(F.col("arm").isin(*ARMS))
    values = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions])
    cells = tested.select("arm", F.explode(values).alias("v")).groupBy("v.dimension", "v.value").agg(a, b)
    all_users = tested.agg(a, b).select(F.col("a").alias("all_a"), F.col("b").alias("all_b"), (F.col("a") + F.col("b")).alias("users"))
    n = F.col("a") + F.col("b")
    off = lambda count, arm: F.pow(F.col(count) - F.col(arm) * n / F.col("users"), 2) / (F.col(arm) * n / F.col("users"))
    both = (F.col("all_a") > 0) & (F.col("all_b") > 0)
    alike = attach_row(cells, all_users).groupBy("dimension").agg(
        (F.count(F.lit(1)) - 1).cast("int").alias("degrees"), F.sum(F.when(both, off("a", "all_a") + off("b", "all_b"))).alias("statistic")
    )
    names = assignments.sparkSession.createDataFrame([(d,) for d in dimensions], "dimension string")
    alike = names.join(alike, "dimension", "left").select("dimension", F.coalesce("degrees", F.lit(-1)).alias("degrees"), F.when(F.col("degrees") > 0, F.col("statistic")).alias("statistic"))
    equal = all_users.select(F.lit("arm").alias("dimension"), F.lit(1).alias("degrees"), safe_div(F.pow(F.col("all_a") - F.col("all_b"), 2), "users").alias("statistic"))
    tests = attach_row(equal.unionByName(alike), all_users.select("users"))
    return tests.select("dimension", "users", "degrees", "statistic", chi_square_p("statistic", "degrees").alias("p_value"))


def resampled_totals(spend: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """Per resample and arm: ``users``, ``buyers`` and ``cents`` spent, with every user counted Poisson(1) times.

    ``spend`` has ``arm``, ``buyer`` and ``spend`` of every user. Users who are alike in all three count
    together: the sum of m independent Poisson(1) draws is one Poisson(m) draw. So the work grows with
    the number of different amounts, not of users. Each group's draws are seeded with its own values, which makes
    them the same on every run. All resamples are drawn in one pass, and tasks return sums.
    """
    groups = spend.groupBy("arm", "buyer", (F.col("spend") * 100).cast("long").alias("cents")).agg(F.count(F.lit(1)).alias("n"))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {arm: np.zeros((3, resamples), np.int64) for arm in ARMS}
        for batch in batches:
            for row in batch.to_pylist():
                seed = [ARMS.index(row["arm"]), row["buyer"], abs(row["cents"]), row["cents"] < 0]
                times = np.random.default_rng(seed).poisson(row["n"], resamples)
                sums[row["arm"]] += np.outer([1, row["buyer"], row["cents"]], times)
        for arm, (users, buyers, cents) in sums.items():
            yield pa.RecordBatch.from_pydict({"arm": [arm] * resamples, "resample": np.arange(resamples), "users": users, "buyers": buyers, "cents": cents})

    drawn = groups.where(F.col("arm").isin(*ARMS)).mapInArrow(draw, "arm string, resample long, users long, buyers long, cents long")
    return drawn.groupBy("resample", "arm").agg(*[F.sum(c).alias(c) for c in ("users", "buyers", "cents")])


def bootstrap_intervals(activity: DataFrame, assignments: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """The banner's effect on conversion and mean spend with the middle 95% of its resampled values."""
    effect = ab_impact(materialize(ab_metrics(activity, assignments), "arm-metrics")).select("metric", "difference", "lift")
    totals = resampled_totals(user_spend(activity, assignments, dimensions=()), resamples)
    of = lambda arm, c: F.max(F.when(F.col("arm") == arm, F.col(c)))
    rates = {"conversion_rate": safe_div("buyers", "users"), "mean_spend": safe_div("cents", F.col("users") * 100)}
    wide = totals.withColumns(rates).groupBy("resample").agg(*[of(arm, m).alias(f"{m}_{arm}") for m in rates for arm in (CONTROL, TREATMENT)])
    values = []
    for m in rates:
        control, treatment = F.col(f"{m}_{CONTROL}"), F.col(f"{m}_{TREATMENT}")
        values.append(F.struct(F.lit(m).alias("metric"), (treatment - control).alias("d"), safe_div(treatment - control, control).alias("l")))
    ends = lambda c: F.percentile(c, F.array(F.lit(0.025), F.lit(0.975)))
    found = wide.select(F.explode(F.array(*values)).alias("v")).select("v.*").groupBy("metric").agg(ends("d").alias("d"), ends("l").alias("l"))
    bound = lambda of, array, i, name: F.when(F.col(of).isNotNull(), F.get(array, F.lit(i))).alias(name)
    return effect.join(found, "metric", "left").select(
        "metric",
        "difference", bound("difference", "d", 0, "difference_low"), bound("difference", "d", 1, "difference_high"),
        "lift", bound("lift", "l", 0, "lift_low"), bound("lift", "l", 1, "lift_high"),
    )


def ab_balance_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance tests of the banner test's arms."""
    return balance_check(load(spark, data_dir, "ab_assignments"))


def ab_bootstrap_interval_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resampled intervals of the banner's effect."""
    return bootstrap_intervals(load(spark, data_dir, "ab_activity"), load(spark, data_dir, "ab_assignments"))


# All columns but the p-value, which SQL has no function for.
AB_BALANCE_SQL = """
WITH t AS (SELECT * FROM ab_assignments WHERE arm IN ('A', 'B')),
v AS (SELECT arm, unnest([{'d': 'device', 'x': device}, {'d': 'country', 'x': country}, {'d': 'gender', 'x': gender}, {'d': 'join_dt', 'x': join_dt::VARCHAR}]) AS v FROM t),
o AS (SELECT a.arm, x.d, x.x, count(v.arm) AS o FROM (SELECT DISTINCT v.d AS d, v.x AS x FROM v) x CROSS JOIN (VALUES ('A'), ('B')) a(arm)
      LEFT JOIN v ON v.arm = a.arm AND v.v.d = x.d AND v.v.x IS NOT DISTINCT FROM x.x GROUP BY ALL),
e AS (SELECT *, sum(o) OVER (PARTITION BY d, x) * sum(o) OVER (PARTITION BY d, arm) / sum(o) OVER (PARTITION BY d) AS e FROM o)
SELECT d AS dimension, (SELECT count(*) FROM t) AS users, CAST(count(*) // 2 - 1 AS INTEGER) AS degrees, sum((o - e) ** 2 / e) AS statistic FROM e GROUP BY d
UNION ALL
SELECT 'arm', count(*), 1, (count(*) FILTER (arm = 'A') - count(*) / 2) ** 2 / (count(*) / 2) + (count(*) FILTER (arm = 'B') - count(*) / 2) ** 2 / (count(*) / 2) FROM t
"""
