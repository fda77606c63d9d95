"""Structured Streaming jobs over the raw tables.

Each job reads a table as a stream of files in arrival order, keeps its
progress in a checkpoint folder (so a restart neither loses nor repeats
rows), and accepts late rows of any age: no watermark drops anything, so
deduplication and per-key counts keep their keys in the state store, which
is partitioned by key across executors and held in RocksDB, so it can outgrow memory.

Two sink shapes are used:

* append-only tables (deduplicated sessions) go to the file sink, which is
  exactly-once with the checkpoint;
* running aggregates are emitted in update mode, and each micro-batch's
  changed rows are written to ``<sink>/log/batch_id=<n>``. Writing a batch
  again after a restart overwrites the same folder, so the sink is
  idempotent. :func:`latest_rows` reads the current table: the row of
  each key from its latest batch. Every ``SNAPSHOT_EVERY`` batches the
  current table is written as a snapshot, so that reading it costs the table and a few batches however long the stream runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortix.functions.dates import date_literal, ntz_literal
from cohortix.functions.numeric import safe_div
from cohortix.operators.upsert import compact, current

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# A batch saves the changes it made to the state instead of copying state files, and no key is looked up again only to count keys.
ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
SNAPSHOT_EVERY = 50


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keeps streaming state in RocksDB (off-heap, spills to disk) unless a provider is already chosen.

    Settings of RocksDB that the session has already are kept.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    for key, value in ROCKSDB_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def write_append(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Appends the stream's rows to a Parquet table, exactly once."""
    use_rocksdb_state(stream.sparkSession)
    return _start(stream.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint, available_now)


def write_changes(
    stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True, keys: list[str] | None = None, snapshot_every: int = SNAPSHOT_EVERY
) -> StreamingQuery:
    """Writes each micro-batch's updated aggregate rows to ``<sink>/log/batch_id=<n>``.

    With ``keys``, the columns the stream aggregates by, every ``snapshot_every``-th batch is followed by a snapshot.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/log/batch_id={batch_id}")
        if keys and (batch_id + 1) % snapshot_every == 0:
            compact(batch.sparkSession, sink, batch.schema, keys, batch_id)

    use_rocksdb_state(stream.sparkSession)
    return _start(stream.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint, available_now)


def latest_rows(spark: SparkSession, sink: str, keys: list[str], schema: str) -> DataFrame:
    """The current table behind a change sink: per key, its row from the latest batch. Empty before the first batch."""
    return current(spark, sink, StructType.fromDDL(schema), keys)


# Stream transformations (source stream in, result stream out).

def session_dedup(sessions: DataFrame) -> DataFrame:
    """Each session_id once; NULL ids dropped. State holds every id seen."""
    return sessions.where(F.col("session_id").isNotNull()).dropDuplicates(["session_id"])


def cohort_counts(sessions: DataFrame, start: str, more_than: int) -> DataFrame:
    """Running in-window distinct sessions per user, with the cohort flag."""
    window = session_dedup(sessions.where(F.col("session_start") >= ntz_literal(start)))
    counts = window.groupBy("user_id").agg(F.count(F.lit(1)).alias("num_sessions"))
    return counts.withColumn("in_cohort", F.col("num_sessions") > F.lit(more_than))


def ride_status_counts(rides: DataFrame) -> DataFrame:
    """Running distinct requests per request day with accepted, completed and cancelled counts."""
    r = rides.where(F.col("ride_id").isNotNull() & F.col("request_ts").isNotNull()).dropDuplicates(["ride_id"])
    return r.groupBy(F.to_date("request_ts").alias("request_dt")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("accept_ts").isNotNull()).alias("accepted"),
        F.count_if(F.col("dropoff_ts").isNotNull()).alias("completed"),
        F.count_if(F.col("cancel_ts").isNotNull()).alias("cancelled"),
    )


def download_key_events(downloads: DataFrame, signups: DataFrame) -> DataFrame:
    """Both streams as one running table keyed by (download key, user), in either arrival order.

    A download becomes the row (key, NULL user) holding its platform and
    day; a signup becomes the row (key, user_id). Each state row is bounded,
    however many signups name one key, and a signup that arrives before its
    download is matched when :func:`signup_conversion` reads the table.
    """
    d = downloads.select(
        F.col("app_download_key").alias("key"),
        F.lit(None).cast("bigint").alias("user_id"),
        F.lit(True).alias("is_download"),
        "platform",
        F.to_date("download_ts").alias("download_dt"),
    )
    s = signups.where(F.col("user_id").isNotNull()).select(
        F.col("session_id").alias("key"),
        "user_id",
        F.lit(False).alias("is_download"),
        F.lit(None).cast("string").alias("platform"),
        F.lit(None).cast("date").alias("download_dt"),
    )
    events = d.unionByName(s).where(F.col("key").isNotNull())
    return events.groupBy("key", "user_id").agg(
        F.max("is_download").alias("has_download"),
        F.max("platform").alias("platform"),
        F.min("download_dt").alias("download_dt"),
    )


def signup_conversion(per_key: DataFrame) -> DataFrame:
    """Downloads and matched signups per download day and platform, from the (key, user) table.

    Download rows and signup rows are joined on the key (a shuffle on the
    key, split by adaptive execution when one key is hot), then counted per
    day and platform.
    """
    downloads = per_key.where(F.col("user_id").isNull() & F.col("has_download")).select(
        "key", "platform", "download_dt"
    )
    users = per_key.where(F.col("user_id").isNotNull()).select("key", "user_id")
    matched = downloads.join(users, "key").groupBy("download_dt", "platform").agg(
        F.count_distinct("user_id").alias("signups")
    )
    counts = downloads.groupBy("download_dt", "platform").agg(F.count(F.lit(1)).alias("downloads"))
    out = counts.join(
        matched,
        counts["download_dt"].eqNullSafe(matched["download_dt"]) & counts["platform"].eqNullSafe(matched["platform"]),
        "left",
    ).select(
        counts["download_dt"],
        counts["platform"],
        "downloads",
        F.coalesce(matched["signups"], F.lit(0)).cast("bigint").alias("signups"),
    )
    return out.withColumn("signup_rate", safe_div("signups", "downloads"))


def ab_user_spend(activity: DataFrame, assignments: DataFrame, start: str, end: str) -> DataFrame:
    """Running spend per assigned user and arm over the window; the assignments are a static table."""
    arms = assignments.where(F.col("user_id").isNotNull()).select("user_id", "arm").dropDuplicates(["user_id"])
    a = activity.where(
        F.col("dt").between(date_literal(start), date_literal(end))
        & F.col("spent").isNotNull()
        & F.col("user_id").isNotNull()
    )
    return a.join(arms, "user_id").groupBy("user_id", "arm").agg(F.sum("spent").cast("decimal(20,2)").alias("spend"))


def ab_totals(user_spend: DataFrame, assignments: DataFrame, arms: tuple[str, ...]) -> DataFrame:
    """Buyers, total spend and conversion per arm from the per-user spend table."""
    sizes = (
        assignments.where(F.col("user_id").isNotNull())
        .select("user_id", "arm")
        .dropDuplicates(["user_id"])
        .groupBy("arm")
        .agg(F.count(F.lit(1)).alias("__users"))
        .where(F.col("arm").isin(*arms))
    )
    buys = user_spend.groupBy("arm").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("spend").cast("decimal(20,2)").alias("total_spend")
    )
    return sizes.join(buys, "arm", "left").select(
        "arm",
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
        F.coalesce("total_spend", F.lit(0).cast("decimal(20,2)")).alias("total_spend"),
        safe_div(F.coalesce("buyers", F.lit(0)), "__users").alias("conversion_rate"),
    )


def run_until_caught_up(start_query: Callable[[], StreamingQuery]) -> None:
    """Starts a query that processes everything available, then waits for it to stop."""
    q = start_query()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"streaming query failed: {q.exception()}")

