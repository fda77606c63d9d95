"""Date and duration Column builders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_literal(day: str | dt.date) -> Column:
    """A ``DATE`` literal."""
    return F.lit(str(day)).cast("date")


def ntz_literal(moment: str | dt.date | dt.datetime) -> Column:
    """A zone-less timestamp literal (midnight when given a day).

    Casting a string literal keeps the comparison in ``TIMESTAMP_NTZ`` so
    Catalyst folds it to a constant and pushes it into the Parquet scan.
    """
    text = moment.isoformat(sep=" ") if isinstance(moment, dt.datetime) else str(moment)
    return F.lit(text).cast("timestamp_ntz")


def completed_years(birth: str | Column, as_of: str | dt.date | Column) -> Column:
    """Age in completed years on ``as_of``.

    A birthday not yet reached in the ``as_of`` year subtracts one; a 29
    February birthday counts as reached on 1 March of other years. NULL in,
    NULL out.
    """
    b = _col(birth)
    d = as_of if isinstance(as_of, Column) else date_literal(as_of)
    before_birthday = (F.month(d) < F.month(b)) | ((F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    return (F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def duration_micros(start: str | Column, end: str | Column) -> Column:
    """Whole microseconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def duration_seconds(start: str | Column, end: str | Column) -> Column:
    """Seconds, with microsecond fraction, from ``start`` to ``end``; NULL if either is NULL."""
    return (duration_micros(start, end) / F.lit(MICROS_PER_SECOND)).cast("double")


def seconds_field(start: str | Column, end: str | Column) -> Column:
    """The seconds field of the duration: its seconds minus 60 times its whole minutes.

    The sign is kept, so 125.5 s gives 5.5 and -125.5 s gives -5.5. Computed
    on whole microseconds so the result is exact before the final division.
    """
    return ((duration_micros(start, end) % F.lit(MICROS_PER_MINUTE)) / F.lit(MICROS_PER_SECOND)).cast("double")
