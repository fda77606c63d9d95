"""Running totals and next-event look-ups along time, split by time range.

A window over a whole timeline, or over all rows of a very active key, would put
them into one task. Here rows are handled within short ranges, and
what a range needs from the others, one row for each range, is worked out apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(changes: DataFrame, ts: str, values: list[str]) -> DataFrame:
    """``ts`` and the total of each value up to and including that moment, one row for each distinct moment.

    Minutes are summed on their own; a minute starts from the sums of the earlier
    minutes of its day and of all earlier days, so the only window without
    a partition has one row for each calendar day.
    """
    day, minute = F.date_trunc("day", ts), F.date_trunc("minute", ts)
    moments = changes.groupBy(ts).agg(*[F.sum(v).alias(v) for v in values]).withColumns({"__minute": minute, "__day": day})
    upto = Window.partitionBy("__minute").orderBy(ts)
    minutes = moments.groupBy("__day", "__minute").agg(*[F.sum(v).alias(v) for v in values])
    days = minutes.groupBy("__day").agg(*[F.sum(v).alias(v) for v in values])
    before = lambda window, v: F.coalesce(F.sum(v).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = days.select("__day", *[before(Window.orderBy("__day"), v).alias(f"__day_{v}") for v in values])
    minutes = minutes.select("__day", "__minute", *[before(Window.partitionBy("__day").orderBy("__minute"), v).alias(f"__minute_{v}") for v in values])
    starts = minutes.join(days, "__day").drop("__day")
    return moments.join(starts, "__minute").select(ts, *[(F.sum(v).over(upto) + F.col(f"__minute_{v}") + F.col(f"__day_{v}")).alias(v) for v in values])


def next_event(rows: DataFrame, events: DataFrame, key: str, ts: str, name: str) -> DataFrame:
    """Adds ``name``: the time of the key's first event after each row, strictly; NULL if there is none.

    ``events`` has ``key`` and ``ts``. Rows and events meet by key and day. The
    first event after a day's end comes from a table of one row per key and day
    and joins the day's events, so a very active key is split by day.
    """
    day = F.to_date(ts).alias("__day")
    per_day = events.groupBy(key, day).agg(F.min(ts).alias("__first"))
    days = per_day.unionByName(rows.select(key, day).distinct(), allowMissingColumns=True).groupBy(key, "__day").agg(F.min("__first").alias("__first"))
    later = Window.partitionBy(key).orderBy(F.desc("__day")).rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(key, "__day", F.last("__first", True).over(later).alias("__event")).where("__event is not null")
    own = events.select(key, day, F.col(ts).alias("__event")).distinct()
    moments = carried.unionByName(own).withColumn("__at", F.col("__event"))
    row = F.struct(*[F.col(c) for c in rows.columns]).alias("__row")
    both = rows.select(key, day, F.col(ts).alias("__at"), row).unionByName(moments, allowMissingColumns=True)
    # From the latest to the earliest; at equal times rows come before events, so that these don't count for them.
    order = Window.partitionBy(key, "__day").orderBy(F.desc("__at"), F.col("__event").isNotNull())
    found = both.withColumn("__event", F.last("__event", True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return found.where("__row is not null").select("__row.*", F.col("__event").alias(name))


def spans(start: Column, end: Column, name: str) -> Column:
    """Two changes for a span that includes its start and excludes its end; none unless it ends after its start."""
    change = lambda at, by: F.struct(at.alias("at"), F.lit(by).cast("long").alias(name))
    return F.when(end > start, F.array(change(start, 1), change(end, -1))).otherwise(F.array())
