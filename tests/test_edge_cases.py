"""Edge cases of the statistics operators: empty input, all NULL, constant columns and ties."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators.stats import (box_stats, covariance_aggs, equal_width_bin, exact_quantiles, moment_aggs)


def test_moments_of_constant_empty_and_null_columns(spark):
    df = spark.createDataFrame([(1, 5.0, None), (2, 5.0, None), (3, 5.0, None)], "id int, c double, z double")
    row = df.agg(*moment_aggs("c", "c_"), *moment_aggs("z", "z_")).first()
    assert (row["c_n"], row["c_mean"], row["c_sd"], row["c_skewness"], row["c_kurtosis"]) == (3, 5.0, 0.0, None, None)
    assert (row["z_n"], row["z_mean"], row["z_sd"], row["z_skewness"]) == (0, None, None, None)
    empty = df.filter("id > 10").agg(*moment_aggs("c", "c_")).first()
    assert empty["c_n"] == 0 and empty["c_mean"] is None


def test_covariance_with_a_constant_side_has_no_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (None, 3.0), (3.0, None)], "x double, y double")
    row = df.agg(*covariance_aggs("x", "y")).first()
    assert row["n"] == 2 and row["cov"] == 0.0 and row["r"] is None


def test_equal_width_bins_put_the_maximum_in_the_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (2.5,), (5.0,), (7.5,), (10.0,)], "v double")
    got = [r[0] for r in df.select(equal_width_bin(F.col("v"), 0.0, 2.5, 4)).collect()]
    assert got == [1, 2, 3, 4, 4]
    same = [r[0] for r in df.select(equal_width_bin(F.col("v"), 3.0, 0.0, 4)).collect()]
    assert same == [1, 1, 1, 1, 1]


def test_box_stats_with_ties_and_outliers(spark):
    # Made-up drum speeds: a tight cluster with two far values.
    vals = [10, 10, 10, 11, 12, 12, 13, 50, -30]
    df = spark.createDataFrame([("w", v) for v in vals] + [("w", None)], "g string, v long")
    row = box_stats(df, ["g"], "v").first()
    q1, med, q3 = np.percentile(vals, [25, 50, 75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = [v for v in vals if lo <= v <= hi]
    assert (row["n"], row["q1"], row["median"], row["q3"]) == (len(vals), q1, med, q3)
    assert (row["lower_whisker"], row["upper_whisker"]) == (min(inside), max(inside))
    assert row["outliers"] == len(vals) - len(inside)


@settings(max_examples=12, deadline=None)
@given(st.lists(st.integers(min_value=-5, max_value=5), min_size=1, max_size=40),
       st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.9, 1.0]))
def test_exact_quantiles_match_numpy(spark, values, p):
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v long")
    got = exact_quantiles(df, [], "v", {"q": p}).first()
    assert got["n"] == len(values)
    assert math.isclose(got["q"], float(np.percentile(values, 100 * p)), abs_tol=1e-9)


def test_grouped_kde_matches_numpy(spark):
    from strata.operators.stats import kde_on_grid
    rng = np.random.default_rng(1)
    # Made-up groups: two spread groups, one constant group (no density), one single value.
    rows = [("a", float(v)) for v in rng.integers(0, 20, 50)] + [("b", float(v)) for v in rng.normal(5, 2, 30)]
    rows += [("c", 3.0)] * 4 + [("d", 1.0)]
    got = kde_on_grid(spark.createDataFrame(rows, "g string, v double"), "v", 16, ["g"]).collect()
    assert {r["g"] for r in got} == {"a", "b"}
    for g in ("a", "b"):
        x = np.array([v for k, v in rows if k == g])
        n, s = len(x), x.std(ddof=1)
        h = (4 * s ** 5 / (3 * n)) ** 0.2
        grid = x.min() + np.arange(16) * (x.max() - x.min()) / 15
        want = np.exp(-((grid[:, None] - x[None, :]) / h) ** 2 / 2).sum(1) / np.sqrt(2 * np.pi) / (n * h)
        mine = sorted((r["i"], r["grid"], r["density"]) for r in got if r["g"] == g)
        assert [i for i, _, _ in mine] == list(range(16))
        assert np.allclose([d for _, _, d in mine], want) and np.allclose([v for _, v, _ in mine], grid)
