"""Tail probabilities for experiment readouts."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Two-sided 97.5% quantile of the standard normal, for 95% intervals.
Z_975 = 1.959964


@F.pandas_udf(DoubleType())
def _two_sided_normal_p(z: pd.Series) -> pd.Series:
    erfc = np.frompyfunc(lambda v: math.erfc(abs(v) / math.sqrt(2.0)), 1, 1)
    values = z.astype("float64")
    out = pd.Series(erfc(values.fillna(0.0).to_numpy()), index=z.index, dtype="float64")
    return out.where(values.notna() & np.isfinite(values))


def two_sided_normal_p(z: str | Column) -> Column:
    """Two-sided standard-normal tail probability ``P(|Z| >= |z|)``; NULL stays NULL.

    Spark has no built-in normal CDF, so this is a vectorised pandas UDF
    (``erfc``). It is applied to readout rows, one per metric, never to raw
    activity rows.
    """
    return _two_sided_normal_p(F.col(z) if isinstance(z, str) else z)


def upper_gamma_share(a: float, x: float) -> float:
    """The regularised upper incomplete gamma function Q(a, x), for a > 0 and x >= 0.

    Below x = a + 1 the power series of the lower part converges fast, above it the continued fraction of the upper part.
    """
    if x <= 0:
        return 1.0
    front = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x < a + 1:
        term = total = 1 / a
        n = a
        while term > total * 1e-17:
            n += 1
            term *= x / n
            total += term
        return max(0.0, 1 - front * total)
    b = x + 1 - a
    d = fraction = 1 / b
    c, i = 1e300, 0
    while True:
        i += 1
        step = i * (a - i)
        b += 2
        d = 1 / (step * d + b)
        c = b + step / c
        fraction *= c * d
        if abs(c * d - 1) < 1e-16 or i > 10_000:
            return front * fraction


@F.pandas_udf(DoubleType())
def _chi_square_p(statistic: pd.Series, degrees: pd.Series) -> pd.Series:
    known = statistic.notna() & degrees.notna() & (degrees > 0)
    out = pd.Series(np.nan, index=statistic.index, dtype="float64").astype(object).where(known, None)
    for i in np.flatnonzero(known):
        out.iloc[i] = upper_gamma_share(float(degrees.iloc[i]) / 2, float(statistic.iloc[i]) / 2)
    return out


def chi_square_p(statistic: str | Column, degrees: str | Column) -> Column:
    """The chance that a chi-square variable is at least ``statistic``; NULL if that is NULL or ``degrees`` isn't above 0.

    Like the normal tail, this is applied to readout rows only.
    """
    return _chi_square_p(*[F.col(c) if isinstance(c, str) else c for c in (statistic, degrees)])
