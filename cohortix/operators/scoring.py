"""Rule-based scores: the mean per row of the weights whose rules hold."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortix.functions.numeric import half_up_mean_hundredths, hundredths_to_decimal, weight_scale

Rule = tuple[Column, "Decimal | str"]


def rule_scores(df: DataFrame, key: str, rules: dict[str, list[Rule]], prefix: str = "score_") -> DataFrame:
    """Per key and rule set: mean over rows of the summed weights of rules that hold.

    A rule whose predicate is NULL adds nothing. Weights are exact decimals;
    they are turned into whole units so sums are integers, and each score is
    the mean rounded half up to two places as ``DECIMAL(3, 2)``. One
    aggregation computes every score, with map-side partial sums.
    """
    scale = weight_scale([w for rs in rules.values() for _, w in rs])
    units = {}
    for name, rs in rules.items():
        terms = [F.when(pred, F.lit(int(Decimal(str(w)) * scale))).otherwise(F.lit(0)) for pred, w in rs]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        units[name] = total
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("__n"), *[F.sum(u).cast("bigint").alias(f"__u_{n}") for n, u in units.items()]
    )
    return agg.select(
        key,
        *[
            hundredths_to_decimal(half_up_mean_hundredths(f"__u_{n}", "__n", scale)).alias(f"{prefix}{n}")
            for n in rules
        ],
    )
