"""Exact ratios, half-up rounding and safe division."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; NULL when either is NULL or ``den`` is zero."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def weight_scale(weights: list[Decimal | str | float]) -> int:
    """Smallest power of ten that turns every weight into a whole number of units."""
    scale = 1
    for w in weights:
        exponent = Decimal(str(w)).normalize().as_tuple().exponent
        scale = max(scale, 10 ** max(0, -int(exponent)))
    return scale


def half_up_mean_hundredths(units_total: str | Column, count: str | Column, scale: int) -> Column:
    """Hundredths of ``units_total / (scale * count)``, rounded half up, exactly.

    ``units_total`` is a non-negative whole number of ``1/scale`` units. All
    arithmetic is on integers, so a mean that falls exactly on a half
    hundredth always rounds up, whatever ``count`` is:
    ``floor((200 U + S n) / (2 S n))``.
    """
    u = _col(units_total).cast("bigint")
    n = _col(count).cast("bigint")
    return F.when(n > 0, int_div(u * 200 + n * scale, n * (2 * scale)))


def int_div(num: str | Column, den: str | Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``); NULL on a NULL operand."""
    return F.call_function("div", _col(num), _col(den))


def hundredths_to_decimal(hundredths: str | Column, precision: int = 3) -> Column:
    """Whole hundredths as an exact ``DECIMAL(precision, 2)``."""
    return (_col(hundredths).cast(f"decimal({precision + 2},0)") / F.lit(100)).cast(f"decimal({precision},2)")
