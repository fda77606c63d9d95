"""Streaming jobs: a stop and restart on the same checkpoint neither loses nor repeats rows,
late and repeated rows are handled, and signups may arrive before their download."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from cohortix.sources.schemas import TABLES
from cohortix.streaming import live


def _write(spark, rows, schema_ddl, name, path):
    # Made-up rows for the test, cast to the declared table schema.
    df = spark.createDataFrame(rows, schema_ddl)
    target = TABLES[name]
    for f in target.fields:
        if f.name not in df.columns:
            df = df.withColumn(f.name, F.lit(None))
    df.select(*[F.col(f.name).cast(f.dataType) for f in target.fields]).write.mode("overwrite").parquet(path)


def _stream(spark, source, name):
    return spark.readStream.schema(TABLES[name]).option("recursiveFileLookup", "true").parquet(source)


def test_session_counts_survive_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    ddl = "session_id string, user_id bigint, session_start string"
    _write(spark, [("a", 1, "2023-01-05 10:00:00"), ("b", 1, "2023-01-06 10:00:00")], ddl, "sessions", f"{root}/src/p1")

    def run():
        live.run_until_caught_up(
            lambda: live.write_changes(
                live.cohort_counts(_stream(spark, f"{root}/src", "sessions"), "2023-01-04", 1),
                f"{root}/sink",
                f"{root}/ckpt",
            )
        )

    run()
    # After the stop: a repeat of "a", a late in-window row, and one before the window.
    _write(
        spark,
        [("a", 1, "2023-01-05 10:00:00"), ("c", 1, "2023-01-04 00:00:00"), ("d", 2, "2023-01-03 23:59:59")],
        ddl,
        "sessions",
        f"{root}/src/p2",
    )
    run()
    got = {r["user_id"]: (r["num_sessions"], r["in_cohort"]) for r in
           live.latest_rows(spark, f"{root}/sink", ["user_id"], "user_id bigint, num_sessions bigint, in_cohort boolean").collect()}
    assert got == {1: (3, True)}


def test_signup_before_download_is_matched(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    _write(spark, [("k1", 10, "2021-03-01 10:00:00")], "session_id string, user_id bigint, signup_ts string",
           "signups", f"{root}/s/p1")
    _write(spark, [("k0", "ios", "2021-03-01 09:00:00")], "app_download_key string, platform string, download_ts string",
           "app_downloads", f"{root}/d/p1")

    def run():
        live.run_until_caught_up(
            lambda: live.write_changes(
                live.download_key_events(_stream(spark, f"{root}/d", "app_downloads"), _stream(spark, f"{root}/s", "signups")),
                f"{root}/sink",
                f"{root}/ckpt",
            )
        )

    run()
    _write(spark, [("k1", None, "2021-03-01 08:00:00"), ("k1", None, "2021-03-01 08:00:00")],
           "app_download_key string, platform string, download_ts string", "app_downloads", f"{root}/d/p2")
    run()
    per_key = live.latest_rows(
        spark, f"{root}/sink", ["key", "user_id"],
        "key string, user_id bigint, has_download boolean, platform string, download_dt date",
    )
    rows = {(r["platform"], r["downloads"], r["signups"]) for r in live.signup_conversion(per_key).collect()}
    assert rows == {("ios", 1, 0), (None, 1, 1)}


def test_snapshots_hold_the_current_table(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    ddl = "session_id string, user_id bigint, session_start string"
    schema = "user_id bigint, num_sessions bigint, in_cohort boolean"
    for part in range(5):
        rows = [(f"{part}-{user}", user, "2023-01-05 10:00:00") for user in range(part + 1)]
        _write(spark, rows, ddl, "sessions", f"{root}/src/p{part}")
        counts = live.cohort_counts(_stream(spark, f"{root}/src", "sessions"), "2023-01-04", 1)
        live.run_until_caught_up(lambda: live.write_changes(counts, f"{root}/sink", f"{root}/ckpt", keys=["user_id"], snapshot_every=2))
        got = {r.user_id: r.num_sessions for r in live.latest_rows(spark, f"{root}/sink", ["user_id"], schema).collect()}
        assert got == {user: part + 1 - user for user in range(part + 1)}
    assert {r.upto for r in spark.read.parquet(f"{root}/sink/base").select("upto").distinct().collect()} == {1, 3}
    # A snapshot alone serves the batches before it.
    assert sorted(r.user_id for r in spark.read.parquet(f"{root}/sink/base/upto=3").collect()) == [0, 1, 2, 3]
    assert live.latest_rows(spark, f"{root}/none", ["user_id"], schema).count() == 0


def test_state_looks_up_each_session_once_and_saves_changes(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    rows = [(f"s{i}", i % 3, "2023-01-05 10:00:00") for i in range(50)]
    _write(spark, rows, "session_id string, user_id bigint, session_start string", "sessions", f"{root}/src/p1")
    counts = live.cohort_counts(_stream(spark, f"{root}/src", "sessions"), "2023-01-04", 7)
    query = live.write_changes(counts, f"{root}/sink", f"{root}/ckpt")
    query.awaitTermination()
    dedupe = next(o for o in query.recentProgress[0]["stateOperators"] if o["operatorName"] == "dedupe")
    assert dedupe["numRowsUpdated"] == 50
    assert dedupe["customMetrics"]["rocksdbGetCount"] == 50
    assert list(Path(f"{root}/ckpt/state").rglob("*.changelog"))
