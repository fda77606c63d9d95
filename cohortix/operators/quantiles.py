"""Grouped quantiles that never gather a whole group into one task.

``percentile`` keeps every value of a group in one aggregation buffer, and a
window ordered within a group sorts the whole group in one task; both break
when one group holds a large share of the rows. The exact method here works
in three distributed passes:

1. a mergeable quantile sketch (``percentile_approx``) per group brackets
   each target rank between two values whose ranks are within a small,
   guaranteed distance of it;
2. one aggregation counts, per group, the values below each bracket and
   inside it, and notes the nearest value on either side, since a target
   rank can lie one place outside;
3. only the values inside the brackets are reduced to (value, count) pairs
   and ranked, so ties collapse and the ranked set is a tiny fraction of
   the group.

The sketch bounds its rank error, so a target rank further outside is an
error. Interpolation is linear at position ``(n - 1) p`` of the sorted values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortix.operators.scaling import attach_row


def _join_on_keys(data: DataFrame, per_group: DataFrame, keys: list[str]) -> DataFrame:
    """Joins one-row-per-group statistics to the rows, NULL keys matching NULL keys."""
    if not keys:
        return attach_row(data, per_group)
    right = per_group.select(*[F.col(k).alias(f"__k_{k}") for k in keys], *[c for c in per_group.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__k_{k}")) for k in keys])
    return data.join(right, cond, "inner").drop(*[f"__k_{k}" for k in keys])


def approx_quantiles(
    df: DataFrame, keys: list[str], value: str, probs: list[float], names: list[str], accuracy: int = 10_000
) -> DataFrame:
    """Per group: row count ``n`` and sketch quantiles (actual values of the group).

    Each returned value's rank is within ``n / accuracy`` of ``p n``. Built
    from mergeable partial sketches, so memory per task is bounded.
    """
    data = df.where(F.col(value).isNotNull())
    q = F.percentile_approx(F.col(value).cast("double"), list(probs), accuracy)
    out = data.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return out.select(*keys, "n", *[F.col("__q")[i].alias(name) for i, name in enumerate(names)])


def exact_quantiles(
    df: DataFrame, keys: list[str], value: str, probs: list[float], names: list[str], accuracy: int = 10_000
) -> DataFrame:
    """Per group: row count ``n`` and exact interpolated quantiles, one column per name."""
    m = len(probs)
    data = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("__v"))
    delta = 4.0 / accuracy
    bracket_probs = [max(0.0, p - delta) for p in probs] + [min(1.0, p + delta) for p in probs]

    sketch = data.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"),
        F.percentile_approx("__v", bracket_probs, accuracy).alias("__b"),
    )

    # Pass 2: counts below and inside each bracket and the values next to it, on the full rows.
    joined = _join_on_keys(data, sketch, keys)
    lo = [F.col("__b")[i] for i in range(m)]
    hi = [F.col("__b")[m + i] for i in range(m)]
    counts = joined.groupBy(*keys).agg(
        F.first("__n").alias("__n"),
        F.first("__b").alias("__b"),
        *[F.count_if(F.col("__v") < lo[i]).alias(f"__below{i}") for i in range(m)],
        *[F.count_if((F.col("__v") >= lo[i]) & (F.col("__v") <= hi[i])).alias(f"__in{i}") for i in range(m)],
        *[F.max(F.when(F.col("__v") < lo[i], F.col("__v"))).alias(f"__prev{i}") for i in range(m)],
        *[F.min(F.when(F.col("__v") > hi[i], F.col("__v"))).alias(f"__next{i}") for i in range(m)],
    )
    n = F.col("__n")
    specs = []
    for i, p in enumerate(probs):
        pos = (n - 1).cast("double") * F.lit(p)
        k = F.floor(pos).cast("bigint")
        k2 = F.least(k + 1, n - 1)
        below, inside = F.col(f"__below{i}"), F.col(f"__in{i}")
        near = (below - 1 <= k) & (k < below + inside)
        specs.append(
            F.struct(
                F.lit(i).alias("i"),
                F.when(near, lo[i]).otherwise(F.raise_error(F.lit("a quantile lies outside its bracket")).cast("double")).alias("lo"),
                hi[i].alias("hi"),
                below.alias("below"),
                inside.alias("inside"),
                F.col(f"__prev{i}").alias("prev"),
                F.col(f"__next{i}").alias("next"),
                k.alias("k"),
                k2.alias("k2"),
                (pos - k).alias("frac"),
            )
        )
    plan = counts.select(*keys, "__n", F.array(*specs).alias("__spec"))

    # Pass 3: only values inside a bracket, collapsed to (value, count) and ranked.
    tagged = _join_on_keys(data, plan, keys).select(
        *keys,
        "__n",
        "__v",
        F.explode(F.filter("__spec", lambda s: (F.col("__v") >= s["lo"]) & (F.col("__v") <= s["hi"]))).alias("__s"),
    )
    grouped = tagged.groupBy(*keys, F.col("__s").alias("__s"), "__v").agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(*keys, "__s").orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = grouped.withColumn("__last", F.col("__s")["below"] + F.sum("__c").over(w) - 1).withColumn(
        "__first", F.col("__last") - F.col("__c") + 1
    )
    s = F.col("__s")

    def value_at(r: Column) -> Column:
        """The value of rank ``r``: next to the bracket, or among the ranked ones."""
        inside = (F.col("__first") <= r) & (F.col("__last") >= r)
        beside = F.when(r < s["below"], s["prev"]).when(r >= s["below"] + s["inside"], s["next"])
        return F.max(F.coalesce(beside, F.when(inside, F.col("__v"))))

    picked = ranked.groupBy(*keys, F.col("__s")["i"].alias("__i")).agg(
        value_at(s["k"]).alias("__vk"),
        value_at(s["k2"]).alias("__vk2"),
        F.first(s["frac"]).alias("__frac"),
    )
    q = F.col("__vk") + F.col("__frac") * (F.col("__vk2") - F.col("__vk"))
    q = F.when(F.col("__frac") == 0, F.col("__vk")).otherwise(q)
    wide = picked.groupBy(*keys).agg(*[F.max(F.when(F.col("__i") == i, q)).alias(names[i]) for i in range(m)])
    sizes = counts.select(*keys, F.col("__n").alias("n"))
    if not keys:
        return attach_row(sizes, wide).select("n", *names)
    return _join_on_keys(sizes, wide, keys).select(*keys, "n", *names)
