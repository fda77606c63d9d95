"""Money from rides: which completed rides were paid, and what riders bring in after signup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortix.functions.numeric import safe_div
from cohortix.operators.scaling import attach_row
from cohortix.plans.funnel import APPROVED
from cohortix.sources.tables import load, load_many
from cohortix.sources.workspace import materialize, work_dir

MONEY_TOTAL = "decimal(20,2)"


def reconcile_payments(rides: DataFrame, charges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Completed rides with what was charged for them, and the charges that belong to none.

    Charges equal in every column count once. They are summed per ride
    before the join. The second table holds each remaining charge with its ``reason``:
    ``unknown ride``, or ``ride not completed``. Approved charges of both tables add up to all approved charges.
    """
    charges = materialize(charges.distinct(), "charges")
    approved = F.col("charge_status") == APPROVED
    amount = F.col("purchase_amount_usd")
    per_ride = charges.groupBy("ride_id").agg(
        F.count_if(approved).alias("approved_charges"),
        F.count_if(~approved).alias("failed_charges"),
        F.sum(F.when(approved, amount)).cast(MONEY_TOTAL).alias("paid_usd"),
        F.max(F.when(~approved, amount)).alias("largest_failed"),
    )
    completed = rides.where(F.col("dropoff_ts").isNotNull()).select("ride_id")
    paid, failed = (F.coalesce(c, F.lit(0)).alias(c) for c in ("approved_charges", "failed_charges"))
    joined = completed.join(per_ride, "ride_id", "left").select("ride_id", paid, failed, F.coalesce("paid_usd", F.lit(0)).cast(MONEY_TOTAL).alias("paid_usd"), "largest_failed")
    outcome = (
        F.when(F.col("approved_charges") > 1, "overcharged")
        .when((F.col("approved_charges") == 1) & (F.col("failed_charges") > 0), "recovered")
        .when(F.col("approved_charges") == 1, "paid")
        .when(F.col("failed_charges") > 0, "declined")
        .otherwise("uncharged")
    )
    ledger = joined.select(
        "ride_id",
        "approved_charges",
        "failed_charges",
        "paid_usd",
        F.when(outcome == "declined", F.col("largest_failed")).otherwise(0).cast("decimal(10,2)").alias("open_usd"),
        outcome.alias("outcome"),
    )
    known = rides.select("ride_id", F.col("dropoff_ts").isNotNull().alias("completed"))
    apart = charges.join(known, "ride_id", "left").where(~F.coalesce("completed", F.lit(False)))
    reason = F.when(F.col("completed").isNull(), "unknown ride").otherwise("ride not completed")
    return ledger, apart.withColumn("reason", reason).drop("completed")


def run_payment_reconciliation(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Job: writes ``<output_dir>/ledger`` and ``<output_dir>/set_aside`` and returns the ledger."""
    t = load_many(spark, input_dir, ["ride_requests", "ride_transactions"])
    ledger, apart = reconcile_payments(t["ride_requests"], t["ride_transactions"])
    apart.write.mode("overwrite").parquet(f"{output_dir}/set_aside")
    ledger.write.mode("overwrite").parquet(f"{output_dir}/ledger")
    return spark.read.schema(ledger.schema).parquet(f"{output_dir}/ledger")


def revenue_cohorts(downloads: DataFrame, signups: DataFrame, rides: DataFrame, charges: DataFrame) -> DataFrame:
    """Revenue of each signup month and platform, by months since signup, quiet months included.

    Charges are summed per rider and month before they meet the riders' cohorts. Revenue rows and a
    grid of zeros are added up by cohort, so a cohort without a platform needs no special join. Charges from before the signup month count in month 0.
    """
    platforms = downloads.select(F.col("app_download_key").alias("session_id"), "platform").distinct()
    month = lambda c: F.trunc(F.to_date(c), "month")
    riders = signups.select("user_id", "session_id", month("signup_ts").alias("signup_month")).join(platforms, "session_id", "left")
    riders = materialize(riders.select("user_id", "platform", "signup_month"), "riders")
    paid = charges.where(F.col("charge_status") == APPROVED).distinct().groupBy("ride_id", month("transaction_ts").alias("paid_month")).agg(F.sum("purchase_amount_usd").alias("usd"))
    per_user = paid.join(rides.select("ride_id", "user_id"), "ride_id").groupBy("user_id", "paid_month").agg(F.sum("usd").alias("usd"))
    months = lambda a, b: ((F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)).cast("int")
    number = F.greatest(months("signup_month", "paid_month"), F.lit(0))
    cohort = ["platform", "signup_month"]
    counted = materialize(per_user.join(riders, "user_id").select("user_id", *cohort, number.alias("month_number"), "paid_month", "usd"), "rider-revenue")
    revenue = counted.groupBy("user_id", *cohort, "month_number").agg(F.sum("usd").alias("usd")).groupBy(*cohort, "month_number").agg(F.count(F.lit(1)).alias("paying"), F.sum("usd").alias("usd"))
    sizes = attach_row(riders.groupBy(*cohort).agg(F.count(F.lit(1)).alias("riders")), counted.agg(F.max("paid_month").alias("latest")))
    last = F.greatest(F.coalesce(months("signup_month", "latest"), F.lit(0)), F.lit(0))
    grid = sizes.select(*cohort, "riders", F.explode(F.sequence(F.lit(0), last)).alias("month_number"))
    whole = grid.unionByName(revenue, allowMissingColumns=True).groupBy(*cohort, "month_number").agg(
        F.max("riders").alias("riders"), F.coalesce(F.sum("paying"), F.lit(0)).alias("paying_riders"), F.coalesce(F.sum("usd"), F.lit(0)).cast(MONEY_TOTAL).alias("revenue_usd")
    )
    upto = Window.partitionBy(*cohort).orderBy("month_number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = whole.withColumn("cumulative_usd", F.sum("revenue_usd").over(upto).cast(MONEY_TOTAL))
    return whole.withColumn("cumulative_per_rider", safe_div("cumulative_usd", "riders"))


def payment_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of completed rides; both tables go to a fresh work folder."""
    return run_payment_reconciliation(spark, data_dir, work_dir(spark, "payment_reconciliation"))


def rider_revenue_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per rider by months since signup."""
    return revenue_cohorts(*[load(spark, data_dir, n) for n in ("app_downloads", "signups", "ride_requests", "ride_transactions")])


PAYMENT_RECONCILIATION_SQL = """
WITH c AS (SELECT DISTINCT * FROM ride_transactions),
a AS (SELECT r.ride_id, count(*) FILTER (charge_status = 'Approved') AS approved_charges, count(*) FILTER (charge_status <> 'Approved') AS failed_charges,
             coalesce(sum(purchase_amount_usd) FILTER (charge_status = 'Approved'), 0) AS paid_usd, max(purchase_amount_usd) AS largest
      FROM ride_requests r LEFT JOIN c ON c.ride_id = r.ride_id WHERE r.dropoff_ts IS NOT NULL GROUP BY r.ride_id)
SELECT ride_id, approved_charges, failed_charges, paid_usd, CASE WHEN approved_charges = 0 AND failed_charges > 0 THEN largest ELSE 0 END AS open_usd,
       CASE WHEN approved_charges > 1 THEN 'overcharged' WHEN approved_charges = 1 AND failed_charges > 0 THEN 'recovered'
            WHEN approved_charges = 1 THEN 'paid' WHEN failed_charges > 0 THEN 'declined' ELSE 'uncharged' END AS outcome
FROM a
"""

RIDER_REVENUE_COHORTS_SQL = """
WITH d AS (SELECT DISTINCT app_download_key, platform FROM app_downloads),
u AS (SELECT s.user_id, d.platform, date_trunc('month', s.signup_ts)::DATE AS signup_month FROM signups s LEFT JOIN d ON d.app_download_key = s.session_id),
c AS (SELECT DISTINCT * FROM ride_transactions WHERE charge_status = 'Approved'),
p AS (SELECT u.*, greatest(0, datediff('month', signup_month, c.transaction_ts::DATE)) AS month_number, c.purchase_amount_usd AS usd, c.transaction_ts
      FROM c JOIN ride_requests r ON r.ride_id = c.ride_id JOIN u ON u.user_id = r.user_id),
g AS (SELECT platform, signup_month, count(*) AS riders, greatest(0, coalesce(datediff('month', signup_month, (SELECT max(transaction_ts) FROM p)::DATE), 0)) AS last
      FROM u GROUP BY ALL),
m AS (SELECT g.*, unnest(range(last + 1)) AS month_number FROM g),
r AS (SELECT m.platform, m.signup_month, m.month_number::INTEGER AS month_number, m.riders, count(DISTINCT p.user_id) AS paying_riders, coalesce(sum(p.usd), 0) AS revenue_usd
      FROM m LEFT JOIN p ON p.platform IS NOT DISTINCT FROM m.platform AND p.signup_month = m.signup_month AND p.month_number = m.month_number GROUP BY ALL)
SELECT *, sum(revenue_usd) OVER w AS cumulative_usd, sum(revenue_usd) OVER w / riders AS cumulative_per_rider
FROM r WINDOW w AS (PARTITION BY platform, signup_month ORDER BY month_number)
"""
