"""Incremental maintenance: tables kept current as batches of new rows arrive.

Three maintained tables, each safe to re-run after a stop:

* the sessions table, merged batch by batch on session_id
  (:func:`apply_session_batch`);
* per-user activity totals, where each batch recomputes only the users it
  touches (:func:`apply_activity_batch`);
* the ride funnel, stored split by download day, where each batch
  recomputes and replaces only the days it touches
  (:func:`refresh_funnel_days`).

Batches are numbered in arrival order by the caller. Every write is an
overwrite of a folder named by the batch or by the day, so applying a batch
twice leaves the same files behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from cohortix.operators.joins import may_match
from cohortix.operators.upsert import compact, current, merge_batch, newest_per_key, stored_versions
from cohortix.plans.funnel import ride_funnel
from cohortix.sources.schemas import RIDE_TABLES, SESSIONS, TABLES
from cohortix.sources.workspace import materialize

SESSION_KEY = ["session_id"]
USER_KEY = ["user_id"]

ACTIVITY = StructType(
    [
        StructField("user_id", LongType()),
        StructField("num_sessions", LongType()),
        StructField("num_trips", LongType()),
        StructField("first_session_start", TimestampNTZType()),
        StructField("last_session_start", TimestampNTZType()),
        StructField("total_page_clicks", LongType()),
    ]
)

# The session columns that the totals need.
ACTIVITY_SOURCE = StructType([SESSIONS[c] for c in ("session_id", "user_id", "trip_id", "session_start", "page_clicks")])

FUNNEL_COLUMNS = ["funnel_step", "funnel_name", "platform", "age_range", "download_dt", "user_count", "ride_count"]


# Sessions and per-user activity.

def apply_session_batch(batch: DataFrame, root: str, batch_id: int) -> None:
    """Merges a batch of session rows into the sessions table at ``<root>/sessions``."""
    merge_batch(batch.select(*SESSIONS.fieldNames()), f"{root}/sessions", SESSION_KEY, batch_id)


def sessions_table(spark: SparkSession, root: str) -> DataFrame:
    """The merged sessions table: one row per session_id."""
    return current(spark, f"{root}/sessions", SESSIONS, SESSION_KEY)


def activity_totals(sessions: DataFrame) -> DataFrame:
    """Per non-NULL user_id: sessions, trips, first and last start, and page clicks.

    ``sessions`` must already hold one row per session_id.
    """
    return sessions.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("num_sessions"),
        F.count("trip_id").alias("num_trips"),
        F.min("session_start").alias("first_session_start"),
        F.max("session_start").alias("last_session_start"),
        F.coalesce(F.sum("page_clicks"), F.lit(0)).cast("bigint").alias("total_page_clicks"),
    )


def _combined(totals: DataFrame) -> DataFrame:
    """Adds up totals of the same user."""
    return totals.groupBy("user_id").agg(
        F.sum("num_sessions").alias("num_sessions"),
        F.sum("num_trips").alias("num_trips"),
        F.min("first_session_start").alias("first_session_start"),
        F.max("last_session_start").alias("last_session_start"),
        F.sum("total_page_clicks").alias("total_page_clicks"),
    )


def _recomputed_totals(spark: SparkSession, root: str, users: DataFrame, batch_id: int) -> DataFrame:
    """Totals of some users from all their sessions, as of a batch."""
    versions = stored_versions(spark, f"{root}/sessions", ACTIVITY_SOURCE, before=batch_id + 1)
    # A newer row of a session may name another user, so all rows of these users' sessions are compared.
    theirs = may_match(versions, may_match(versions, users, "user_id"), "session_id")
    return activity_totals(newest_per_key(theirs, SESSION_KEY)).join(users, USER_KEY, "left_semi")


def apply_activity_batch(spark: SparkSession, batch: DataFrame, root: str, batch_id: int) -> None:
    """Merges a session batch and refreshes the totals of the users it touches.

    Sessions seen for the first time are added to their users' totals as they
    were before this batch; a session that came before with the same values
    adds nothing. Where the batch changes a session, the totals of
    the user it named and the user it names are recomputed from their sessions.
    The totals go to ``<root>/activity`` under the same batch id, and all is
    compared with the tables as they were before the batch, so a replay after a
    stop between the two merges changes nothing. Stored rows that have nothing
    to do with the batch are read but not shuffled.
    """
    apply_session_batch(batch, root, batch_id)
    stored = spark.read.schema(ACTIVITY_SOURCE).parquet(f"{root}/sessions/log/batch_id={batch_id}")
    before = stored_versions(spark, f"{root}/sessions", ACTIVITY_SOURCE, before=batch_id)
    replaced = newest_per_key(may_match(before, stored, "session_id"), SESSION_KEY)
    values = [c for c in stored.columns if c not in SESSION_KEY]
    pairs = stored.join(replaced.select("session_id", F.struct(*values).alias("old")), SESSION_KEY, "left")
    new = F.col("old").isNull()
    changed = ~new & ~F.struct(*values).eqNullSafe(F.col("old"))
    named = F.array(
        F.struct("user_id", new.alias("new"), changed.alias("changed")),
        F.struct(F.col("old.user_id").alias("user_id"), F.lit(False).alias("new"), changed.alias("changed")),
    )
    rows = pairs.select(F.explode(named).alias("named"), "trip_id", "session_start", "page_clicks")
    added = F.col("named.new")
    touched = materialize(
        rows.where(F.col("named.user_id").isNotNull()).groupBy(F.col("named.user_id").alias("user_id")).agg(
            F.count_if(added).alias("num_sessions"),
            F.count(F.when(added, F.col("trip_id"))).alias("num_trips"),
            F.min(F.when(added, F.col("session_start"))).alias("first_session_start"),
            F.max(F.when(added, F.col("session_start"))).alias("last_session_start"),
            F.coalesce(F.sum(F.when(added, F.col("page_clicks"))), F.lit(0)).cast("bigint").alias("total_page_clicks"),
            F.bool_or("named.changed").alias("changed"),
        ),
        "touched-users",
    )
    growing = touched.where(~F.col("changed")).drop("changed")
    known = newest_per_key(may_match(stored_versions(spark, f"{root}/activity", ACTIVITY, before=batch_id), growing, "user_id"), USER_KEY)
    totals = _combined(growing.unionByName(known.join(growing, USER_KEY, "left_semi")))
    others = touched.where("changed").select("user_id")
    if not others.isEmpty():
        totals = totals.unionByName(_recomputed_totals(spark, root, others, batch_id))
    merge_batch(totals, f"{root}/activity", USER_KEY, batch_id)


def activity_table(spark: SparkSession, root: str) -> DataFrame:
    """The maintained per-user totals."""
    return current(spark, f"{root}/activity", ACTIVITY, USER_KEY)


def compact_sessions(spark: SparkSession, root: str, upto: int) -> None:
    """Folds the sessions batches up to ``upto`` into a snapshot."""
    compact(spark, f"{root}/sessions", SESSIONS, SESSION_KEY, upto)


def compact_activity(spark: SparkSession, root: str, upto: int) -> None:
    """Folds the totals batches up to ``upto`` into a snapshot."""
    compact(spark, f"{root}/activity", ACTIVITY, USER_KEY, upto)


# Ride funnel by download day.

def _raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Every batch of raw table ``name`` received so far (batch_id column dropped)."""
    schema = StructType([*TABLES[name].fields, StructField("batch_id", LongType())])
    return spark.read.schema(schema).parquet(f"{root}/raw/{name}").drop("batch_id")


def _matching(df: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """The rows of a large table whose key occurs in a smaller one; only these are shuffled."""
    return may_match(df, others, key).join(others, key, "left_semi")


def touched_days(batch: dict[str, DataFrame], seen: dict[str, DataFrame]) -> DataFrame:
    """Download days whose funnel rows a batch can change.

    A day changes when the batch brings one of its downloads, a signup of
    one of its downloads, or a ride, charge or review of a user who signed
    up from one of its downloads. ``seen`` holds every row received so far,
    the batch included.
    """
    rides_of_charges = _matching(seen["ride_requests"], batch["ride_transactions"].select("ride_id").distinct(), "ride_id")
    users = (
        batch["signups"].select("user_id")
        .unionByName(batch["ride_requests"].select("user_id"))
        .unionByName(rides_of_charges.select("user_id"))
        .unionByName(batch["reviews"].select("user_id"))
        .where(F.col("user_id").isNotNull())
        .distinct()
    )
    users = materialize(users, "touched-users")  # each list is read twice, for the filter and for the join
    keys = (
        batch["app_downloads"].select("app_download_key")
        .unionByName(batch["signups"].select(F.col("session_id").alias("app_download_key")))
        .unionByName(
            _matching(seen["signups"], users, "user_id").select(F.col("session_id").alias("app_download_key"))
        )
        .distinct()
    )
    keys = materialize(keys, "touched-keys")
    downloads = _matching(seen["app_downloads"], keys, "app_download_key")
    return downloads.select(F.to_date("download_ts").alias("download_dt")).distinct()


def refresh_funnel_days(spark: SparkSession, batch: dict[str, DataFrame], root: str, batch_id: int) -> None:
    """Adds a batch of the five ride tables and rewrites the funnel days it touches.

    The batch rows are kept at ``<root>/raw/<table>/batch_id=<n>``; the
    funnel table at ``<root>/funnel`` is split by download_dt, and only the
    touched days are recomputed, from the rows of those days' users, and
    replaced, by dynamic partition overwrite.
    """
    for name in RIDE_TABLES:
        batch[name].select(*TABLES[name].fieldNames()).write.mode("overwrite").parquet(
            f"{root}/raw/{name}/batch_id={batch_id}"
        )
    seen = {name: _raw(spark, root, name) for name in RIDE_TABLES}
    mine = {name: spark.read.schema(TABLES[name]).parquet(f"{root}/raw/{name}/batch_id={batch_id}") for name in RIDE_TABLES}
    days = materialize(touched_days(mine, seen), "touched-days")
    # At most one row per calendar day, so the day list is small at any scale.
    downloads = seen["app_downloads"].join(
        F.broadcast(days), F.to_date(seen["app_downloads"]["download_ts"]) == days["download_dt"], "left_semi"
    )
    keys = downloads.select(F.col("app_download_key").alias("session_id"))
    # The funnel joins all of these exactly, so a few rows too many do no harm here.
    signups = materialize(may_match(seen["signups"], keys, "session_id"), "touched-signups")
    users = signups.select("user_id")
    rides = may_match(seen["ride_requests"], users, "user_id")
    charges = may_match(seen["ride_transactions"], rides, "ride_id")
    reviews = may_match(seen["reviews"], users, "user_id")
    funnel = ride_funnel(downloads, signups, rides, charges, reviews)
    (
        funnel.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("download_dt")
        .parquet(f"{root}/funnel")
    )


def funnel_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored funnel table."""
    return spark.read.parquet(f"{root}/funnel").select(*FUNNEL_COLUMNS)
