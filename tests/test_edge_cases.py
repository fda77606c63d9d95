"""Cases that the shared tables do not hold: constant features, odd text, small groups, missing profiles."""

from __future__ import annotations

import numpy as np
import pytest

from cohortix.operators.kmeans import lloyd_refine
from cohortix.operators.quantiles import exact_quantiles
from cohortix.plans.perks import perk_scores
from cohortix.plans.segments import feature_correlation
from cohortix.plans.travel import load_travel_tables
from cohortix.sources.tables import read_csv, write_csv


def test_correlation_with_a_constant_is_null(spark):
    df = spark.createDataFrame([(float(i), 2.0 * i, 5.0) for i in range(6)], "a double, b double, c double")
    got = {(r.feature_a, r.feature_b): r.r for r in feature_correlation(df, ["a", "b", "c"]).collect()}
    assert got["a", "b"] == pytest.approx(1.0) and got["a", "a"] == 1.0
    assert all(got[pair] is None for pair in got if "c" in pair)


def test_csv_keeps_text_exactly(spark, tmp_path):
    values = [" F", "f ", "", None, 'a "quoted" word', "two\nlines", "back\\slash", "comma, too"]
    df = spark.createDataFrame(list(enumerate(values)), "id int, text string")
    write_csv(df, str(tmp_path / "out"))
    got = {r.id: r.text for r in read_csv(spark, str(tmp_path / "out"), df.schema).collect()}
    assert got == dict(enumerate(values))


def test_quantiles_of_small_groups(spark):
    rng = np.random.default_rng(5)
    groups = {n: rng.integers(0, 50, n).astype(float).tolist() for n in range(1, 31)} | {99: [1.0, 2.0, 3.0, 4.0, 100.0]}
    df = spark.createDataFrame([(n, v) for n, vs in groups.items() for v in vs], "g int, v double")
    probs = [0.0, 0.1, 0.25, 0.35, 0.5, 0.9, 1.0]
    names = [f"q{i}" for i in range(len(probs))]
    for row in exact_quantiles(df, ["g"], "v", probs, names).collect():
        assert [row[name] for name in names] == pytest.approx(np.quantile(groups[row.g], probs).tolist())


def test_lloyd_steps_run_until_centres_settle(spark):
    # A chain of points makes the border between two clusters wander for many steps.
    points = [float(i) for i in range(60)]
    df = spark.createDataFrame([(p,) for p in points], "x double")
    centers = [c[0] for c in lloyd_refine(df, ["x"], [[0.0], [1.0]])]
    member = [min((abs(p - c), i) for i, c in enumerate(centers))[1] for p in points]
    for i, c in enumerate(centers):
        assert c == pytest.approx(np.mean([p for p, m in zip(points, member) if m == i]))


def test_big_spender_without_a_profile_keeps_the_score(spark, sf_dir):
    tables = load_travel_tables(spark, sf_dir)
    full = {r.user_id: r.score_exclusive_discount for r in perk_scores(tables).collect()}
    spender = max(full, key=lambda u: (full[u], -u))
    assert full[spender] >= 0.5
    without = tables | {"users": tables["users"].where(f"user_id <> {spender}")}
    got = {r.user_id: r.score_exclusive_discount for r in perk_scores(without).collect()}
    assert got == full
