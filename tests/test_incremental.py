"""Incremental maintenance: merges replay without change, totals equal a recomputation,
and a funnel refresh rewrites only the download days a batch touches."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from cohortix.operators.joins import may_match
from cohortix.plans import funnel, incremental
from cohortix.sources.schemas import RIDE_TABLES, SESSIONS
from cohortix.sources.tables import load_many

SESSION_COLS = "session_id string, user_id bigint, trip_id string, session_start string, page_clicks int"


def _sessions(spark, rows):
    # Made-up sessions: only the columns the totals use are filled.
    df = spark.createDataFrame(rows, SESSION_COLS).withColumn(
        "session_start", F.col("session_start").cast("timestamp_ntz")
    )
    for f in SESSIONS.fields:
        if f.name not in df.columns:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in SESSIONS.fields])


def _rows(df, cols):
    rows = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple((x is None, str(x)) for x in t))


def test_session_merge_replays_and_totals_match(spark):
    root = tempfile.mkdtemp(prefix="upsert-")
    b0 = _sessions(spark, [("s1", 1, "t1", "2023-01-01 10:00:00", 5), ("s2", 1, None, "2023-01-02 10:00:00", None),
                           ("s3", 2, None, None, 3), ("s3", 2, None, None, 3)])
    # s2 moves to user 3 and s4 is new; user 1 must lose s2.
    b1 = _sessions(spark, [("s2", 3, "t9", "2023-02-01 09:00:00", 7), ("s4", 2, "t4", "2023-02-03 09:00:00", 1)])
    for i, b in enumerate([b0, b1]):
        for _ in range(2):
            incremental.apply_activity_batch(spark, b, root, i)
    merged = incremental.sessions_table(spark, root)
    assert _rows(merged, ["session_id", "user_id"]) == [("s1", 1), ("s2", 3), ("s3", 2), ("s4", 2)]
    expected = incremental.activity_totals(merged)
    cols = [f.name for f in incremental.ACTIVITY.fields]
    got = incremental.activity_table(spark, root)
    assert _rows(got, cols) == _rows(expected, cols)
    by_user = {r["user_id"]: r for r in got.collect()}
    assert by_user[1]["num_sessions"] == 1 and by_user[3]["total_page_clicks"] == 7
    assert by_user[2]["first_session_start"] is not None and by_user[2]["num_trips"] == 1

    incremental.compact_sessions(spark, root, 1)
    incremental.compact_sessions(spark, root, 1)
    incremental.apply_activity_batch(spark, b1, root, 1)
    assert _rows(incremental.sessions_table(spark, root), ["session_id", "user_id"]) == _rows(
        merged, ["session_id", "user_id"]
    )
    assert _rows(incremental.activity_table(spark, root), cols) == _rows(expected, cols)


def test_funnel_refresh_rewrites_only_touched_days(spark, small_dir):
    root = tempfile.mkdtemp(prefix="funnel-refresh-")
    tables = load_many(spark, small_dir, RIDE_TABLES)
    incremental.refresh_funnel_days(spark, dict(tables), root, 0)
    full = funnel.ride_funnel(*[tables[n] for n in RIDE_TABLES])
    cols = incremental.FUNNEL_COLUMNS
    assert _rows(incremental.funnel_table(spark, root), cols) == _rows(full, cols)

    before = {p: os.path.getmtime(p) for p in glob.glob(f"{root}/funnel/download_dt=*/*.parquet")}
    # A made-up download on a day the tables do not hold, with nothing else.
    new_download = spark.createDataFrame(
        [("f" * 32, "ios", "2030-06-01 12:00:00")], "app_download_key string, platform string, ts string"
    ).select("app_download_key", "platform", F.col("ts").cast("timestamp_ntz").alias("download_ts"))
    batch = {n: tables[n].limit(0) for n in RIDE_TABLES}
    batch["app_downloads"] = new_download
    for _ in range(2):
        incremental.refresh_funnel_days(spark, batch, root, 1)
    after = {p: os.path.getmtime(p) for p in glob.glob(f"{root}/funnel/download_dt=*/*.parquet")}
    assert {p: t for p, t in after.items() if "2030-06-01" not in p} == before
    new_day = incremental.funnel_table(spark, root).where(F.col("download_dt") == F.lit("2030-06-01").cast("date"))
    assert new_day.count() == 7
    assert _rows(new_day.where("funnel_step = 0"), ["user_count"]) == [(1,)]


def test_filter_before_a_join_keeps_all_matches_and_shuffles_no_large_table(spark):
    table = spark.range(100_000).withColumn("text", F.concat(F.lit("row "), "id"))
    few = spark.createDataFrame([(f"row {i * 7}",) for i in range(100)] + [(None,), ("row 7",)], "text string")
    near = may_match(table, few, "text")
    ids = {r.id for r in near.collect()}
    assert {i * 7 for i in range(100)} <= ids and len(ids) < 150
    assert near.columns == table.columns
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_totals_follow_sessions_that_change(spark):
    root = tempfile.mkdtemp(prefix="upsert-")
    first = [(f"s{i}", i % 4, None, f"2023-01-{i + 1:02} 10:00:00", i) for i in range(20)]
    # Sent again unchanged, moved to another user, its earliest start moved, its user lost, and new.
    second = [first[8], ("s9", 2, "t", "2022-12-01 10:00:00", 1), ("s0", 0, None, "2023-03-01 10:00:00", None),
              ("s7", None, None, "2023-01-08 10:00:00", 7), ("s30", 9, "t", None, None), ("s31", 1, None, "2023-02-01 10:00:00", 4)]
    for batch_id, rows in enumerate([first, second, second[:2]]):
        for _ in range(2):
            incremental.apply_activity_batch(spark, _sessions(spark, rows), root, batch_id)
        expected = incremental.activity_totals(incremental.sessions_table(spark, root))
        cols = [f.name for f in incremental.ACTIVITY.fields]
        assert _rows(incremental.activity_table(spark, root), cols) == _rows(expected, cols)
